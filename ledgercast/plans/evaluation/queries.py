"""Queries for evaluating a forecaster on the test set built from a source directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgercast.plans.datasets.periods import expanding_folds
from ledgercast.plans.datasets.queries import read_dataset
from ledgercast.plans.evaluation.forecasts import (
    BASELINE,
    DAMPED_MEAN,
    Forecaster,
    forecast,
)


def _score_test_set(spark: SparkSession, source: str, model: Forecaster) -> DataFrame:
    features = list(dict.fromkeys([*BASELINE.inputs, *model.inputs]))
    return forecast(read_dataset(spark, source, features).test, model)
