"""Queries that fit models on a source folder's ledger and analyze its tracked runs."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from ledgercast.config import DEFAULT_SETTINGS, Settings
from ledgercast.plans.datasets.periods import Dataset
from ledgercast.plans.datasets.queries import read_dataset, training_dataset
from ledgercast.plans.evaluation.forecasts import forecast
from ledgercast.plans.models.candidates import (
    BOOSTING,
    CANDIDATES,
    FOREST,
    LINEAR,
    SUBSAMPLED_BOOSTING,
    ModelCandidate,
)
from ledgercast.plans.models.fitting import FittingSet
from ledgercast.plans.models.registry import CHALLENGER, ModelRegistry
from ledgercast.session import parallel_map
from ledgercast.sources.inputs import read_log
from ledgercast.sources.warehouse import Warehouse


def linear_regression_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Return least-squares forecasts for all three dataset splits, using median-imputed, standardized features."""
    dataset = read_dataset(spark, source)
    examples_df = (dataset.split.fitting + dataset.split.test).select(dataset.examples)
    return forecast(
        examples_df, FittingSet.final(dataset).fit(LINEAR), clip=False
    ).selectExpr(
        "account_id",
        "event_timestamp",
        f"{dataset.split.name_of()} AS split",
        "actual",
        "baseline",
        "predicted",
    )
