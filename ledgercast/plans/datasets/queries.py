"""Queries that build labels, examples and splits directly from a source directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgercast.plans.datasets import jobs, periods, reports
from ledgercast.plans.datasets.examples import (
    build_validated_examples,
    build_series_examples,
)
from ledgercast.plans.features.views import MODEL_FEATURES
from ledgercast.plans.gold.queries import monthly_flows, read_monthly
from ledgercast.sources.scratch import stage, stage_compressed
from ledgercast.sources.warehouse import Warehouse


def read_examples(
    spark: SparkSession, source: str, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Lazily build examples with the given features. If ``features`` is empty, return only the labels."""
    return build_series_examples(
        read_monthly(spark, source, dict.fromkeys([*features, "outflow_amount"])),
        features,
    )


def read_dataset(
    spark: SparkSession, source: str, features: Sequence[str] = MODEL_FEATURES
) -> periods.Dataset:
    """Materialize examples with the given features and split them chronologically."""
    return periods.Dataset.of(stage_compressed(read_examples(spark, source, features)))


def outflow_labels(spark: SparkSession, source: str) -> DataFrame:
    """Publish monthly flows to a scratch warehouse, then derive, publish and return the labels."""
    warehouse = Warehouse.scratch(spark)
    warehouse.publish("gold", {"monthly": monthly_flows(spark, source)})
    return jobs.publish_labels(warehouse)


def training_dataset(spark: SparkSession, source: str) -> DataFrame:
    """Return every label with its point-in-time model features, validated for completeness."""
    return build_validated_examples(read_monthly(spark, source, MODEL_FEATURES))


def chronological_split(spark: SparkSession, source: str) -> DataFrame:
    """Return the split assignment for each month."""
    monthly_counts = stage(
        periods.count_rows_by_month(read_examples(spark, source, features=()))
    )
    return reports.describe_months(
        monthly_counts, periods.Split.cut(periods.Period.from_counts(monthly_counts))
    )


def export_split_datasets(spark: SparkSession, source: str) -> DataFrame:
    """Export the training, validation and test sets and return a summary of each."""
    return reports.describe_sets(
        jobs.export_sets(read_dataset(spark, source), Warehouse.scratch(spark))
    )


def expanding_folds(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the expanding-window cross-validation folds within the training period."""
    dataset = read_dataset(spark, source, features=())
    return reports.describe_folds(
        dataset.examples, periods.expanding_folds(dataset.split.train)
    )


def outflow_percentiles_approx(spark: SparkSession, source: str) -> DataFrame:
    """Return the approximate median and 99th percentile of the target for each month."""
    return reports.target_percentiles(read_examples(spark, source, features=()))
