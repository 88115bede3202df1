"""Queries that build responses to logged requests, catalogs and champion forecasts directly from a source folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgercast.plans.datasets.examples import select_labelled_examples
from ledgercast.plans.datasets.labels import TARGET, with_target
from ledgercast.plans.datasets.periods import Dataset, Period
from ledgercast.plans.datasets.queries import (
    read_dataset,
    read_examples,
    training_dataset,
)
from ledgercast.plans.evaluation.forecasts import DAMPED_MEAN, Forecaster
from ledgercast.plans.features.views import MODEL_FEATURES, MONTHLY_VIEW
from ledgercast.plans.gold.queries import gold_account, read_monthly
from ledgercast.plans.models.candidates import FOREST, ModelCandidate
from ledgercast.plans.models.fitting import FittingSet
from ledgercast.plans.models.registry import ModelRegistry
from ledgercast.plans.serving import catalog, history
from ledgercast.sources.inputs import read_log
from ledgercast.sources.scratch import stage
from ledgercast.sources.warehouse import Warehouse


def _read_labels(spark: SparkSession, source: str) -> DataFrame:
    return read_examples(spark, source, features=())


def _read_account_entries(spark: SparkSession, source: str) -> DataFrame:
    return catalog.build_account_entries(
        gold_account(spark, source), _read_labels(spark, source)
    )


def account_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Return all accounts, ranked by numeric id, with their attributes and labelled month range."""
    return catalog.add_account_positions(_read_account_entries(spark, source))


def month_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Return the reference months available for forecasting, ranked newest first."""
    dataset = read_dataset(spark, source, features=())
    entries_df = catalog.build_account_entries(
        gold_account(spark, source), dataset.examples
    )
    return catalog.build_month_entries(dataset.examples, entries_df, dataset.split)


def account_search(
    spark: SparkSession, source: str, searches: Sequence[catalog.AccountSearch]
) -> DataFrame:
    """Return one page of results and the total hit count for each search."""
    pages_df = catalog.paginate_searches(_read_account_entries(spark, source), searches)
    return pages_df.selectExpr(
        "search_no", "position", "total", "account_id", "district_name", "last_month"
    )


def account_sample(spark: SparkSession, source: str) -> DataFrame:
    """Return a small, reproducible random sample of accounts for each month."""
    return catalog.sample_accounts(stage(_read_labels(spark, source)))
