"""Jobs that register feature views and materialize the online store."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from ledgercast.errors import MissingInputError
from ledgercast.plans.features.online import OnlineStore
from ledgercast.plans.features.views import REGISTRY, FeatureRegistry
from ledgercast.session import parallel_map
from ledgercast.sources.schemas import validate_schema
from ledgercast.sources.warehouse import Warehouse


def get_view_sources(
    gold: Mapping[str, DataFrame], registry: FeatureRegistry = REGISTRY
) -> dict[str, DataFrame]:
    """Map each feature view name to its source gold table."""
    return {name: gold[view.table] for name, view in registry.views.items()}


def register_views(
    gold: Mapping[str, DataFrame],
    warehouse: Warehouse,
    registry: FeatureRegistry = REGISTRY,
) -> None:
    """Validate view schemas against gold and check that all services resolve, then overwrite the stored registry."""
    for name, source_df in get_view_sources(gold, registry).items():
        validate_schema(source_df, registry.views[name].schema, f"feature view {name}")
    for service in registry.services:
        registry.resolve(service)
    warehouse.document("features", "registry").write(registry.to_json())


def load_registry(warehouse: Warehouse) -> FeatureRegistry:
    payload = warehouse.document("features", "registry").read()
    if payload is None:
        raise MissingInputError(["features/registry"], warehouse.root)
    return FeatureRegistry.from_json(payload)


def materialize_online_store(
    gold: Mapping[str, DataFrame], warehouse: Warehouse, end_date: date | None = None
) -> OnlineStore:
    """Load every registered view into the online store through ``end_date``, or through the latest data if omitted."""
    store = OnlineStore(warehouse, load_registry(warehouse))
    sources = get_view_sources(gold, store.registry)
    parallel_map(
        warehouse.spark, lambda name: store.load(name, sources[name], end_date), sources
    )
    return store
