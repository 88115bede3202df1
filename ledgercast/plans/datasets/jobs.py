"""Write labels and datasets to the warehouse, and load them for training."""

from pyspark.sql import DataFrame

from ledgercast.config import DEFAULT_SETTINGS, SplitSettings
from ledgercast.plans.datasets.examples import join_examples
from ledgercast.plans.datasets.labels import build_validated_labels
from ledgercast.plans.datasets.periods import Dataset
from ledgercast.plans.features.jobs import load_registry, get_view_sources
from ledgercast.sources.warehouse import Warehouse


def publish_labels(warehouse: Warehouse) -> DataFrame:
    """Derive labels from the gold monthly table. They are stored separately so no feature view can serve them."""
    labels_table = warehouse.table("gold", "labels")
    labels_table.replace(
        build_validated_labels(warehouse.table("gold", "monthly").read())
    )
    return labels_table.read()


def load_dataset(
    warehouse: Warehouse, settings: SplitSettings = DEFAULT_SETTINGS.split
) -> Dataset:
    """Join the stored labels to the registered feature service's features and split the result."""
    gold = warehouse.read("gold")
    registry = load_registry(warehouse)
    return Dataset.of(
        join_examples(
            gold["labels"], get_view_sources(gold, registry), registry=registry
        ),
        settings,
    )


def export_sets(dataset: Dataset, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Overwrite one table for each of the three splits, and return the stored tables by name."""
    splits = {
        name: period.select(dataset.examples)
        for name, period in dataset.split.sets.items()
    }
    warehouse.publish("datasets", splits)
    return {name: warehouse.table("datasets", name).read() for name in splits}
