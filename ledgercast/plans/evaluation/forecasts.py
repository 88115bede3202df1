"""The forecaster protocol and baseline forecasters that require no training."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from ledgercast.plans.datasets.labels import TARGET


class Forecaster(Protocol):
    """Interface for predicting next month's outflow from the feature columns in ``inputs``."""

    @property
    def inputs(self) -> Sequence[str]: ...

    def predict(self, df: DataFrame) -> DataFrame:
        """Add an unclipped ``predicted`` column in currency units."""


@dataclass(frozen=True)
class SqlForecaster:
    """A forecaster defined by a SQL expression."""

    expression: str
    inputs: tuple[str, ...]

    def predict(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"{self.expression} AS predicted")


NAIVE_FORECASTS = {
    "naive_persistencia": SqlForecaster("outflow_amount", ("outflow_amount",)),
    "naive_media_3m": SqlForecaster("outflow_3m_avg", ("outflow_3m_avg",)),
}
# Baseline reported with every forecast: the three-month mean, falling back to the current month's outflow if null.
BASELINE = SqlForecaster(
    "coalesce(outflow_3m_avg, outflow_amount)", ("outflow_3m_avg", "outflow_amount")
)
# Default when no trained model is provided. Spending is right-skewed, so most months fall below their mean.
DAMPED_MEAN = SqlForecaster(f"0.9D * {BASELINE.expression}", BASELINE.inputs)


def forecast(df: DataFrame, model: Forecaster, clip: bool = True) -> DataFrame:
    """Add ``baseline`` and ``predicted`` (floored at 0 if ``clip``). Rename the target, if present, to ``actual``."""
    prediction_expr = "IF(predicted < 0, 0, predicted)" if clip else "predicted"
    scored_df = model.predict(df).withColumnRenamed(TARGET, "actual")
    return scored_df.selectExpr(
        "* EXCEPT (predicted)",
        f"{BASELINE.expression} AS baseline",
        f"{prediction_expr} AS predicted",
    )
