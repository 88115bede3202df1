"""Train a candidate model on one period of a dataset and evaluate it on another."""

import math
import threading
import time
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from ledgercast.config import DEFAULT_SETTINGS, TrainingSettings
from ledgercast.functions.sql import columns
from ledgercast.operators.ordered import exact_quantiles
from ledgercast.plans.datasets.examples import get_feature_names
from ledgercast.plans.datasets.labels import EXAMPLE_KEY, TARGET
from ledgercast.plans.datasets.periods import Dataset, Period
from ledgercast.plans.evaluation.forecasts import Forecaster
from ledgercast.plans.evaluation.metrics import regression_errors
from ledgercast.plans.features.views import OPTIONAL_FEATURES
from ledgercast.plans.models.candidates import ModelCandidate, Params
from ledgercast.plans.models.forest import (
    AS_STORED,
    BinnedDataset,
    RowOrder,
    TreeRegressor,
)
from ledgercast.plans.models.model import Model, feature_array
from ledgercast.sources.scratch import materialize

# Each partition sends one histogram per tree node, which costs about as much as reading this many rows.
ROWS_PER_HISTOGRAM = 10_000
MAX_ROWS_PER_PARTITION = 1_000_000
MAX_ROWS_TO_COPY = 500_000


def _choose_num_partitions(num_rows: int) -> int:
    """Choose a partition count that balances scan and histogram transfer costs, never using a single partition."""
    return max(
        2,
        round(math.sqrt(num_rows / ROWS_PER_HISTOGRAM)),
        math.ceil(num_rows / MAX_ROWS_PER_PARTITION),
    )


def _compute_fill_values(examples: DataFrame, period: Period) -> dict[str, float]:
    """Compute imputation values within the period: exact medians for nullable features, fallback means for the rest."""
    features = get_feature_names(examples)
    stats_template = f"struct(avg({{0}}) FILTER (WHERE {period.holds()}) AS mean, any({{0}} IS NULL) AS gaps)"
    profile = examples.selectExpr(*map(stats_template.format, features)).first()
    nullable_features = [
        name
        for name, stats in zip(features, profile)
        if stats.gaps or name in OPTIONAL_FEATURES
    ]
    medians = (
        exact_quantiles(period.select(examples), nullable_features, 0.5)
        if nullable_features
        else {}
    )
    return {name: stats.mean or 0.0 for name, stats in zip(features, profile)} | medians


@dataclass(frozen=True)
class FittingSet:
    """Training data, prepared once and reused across fits.

    Nulls are imputed with the exact median of these rows only. Partitioning and ordering depend only on the row count
    and keys, so a given seed produces the same trees regardless of input order or cluster.

    A small set is materialized in that layout. A large set is read directly from the examples, which should already be
    materialized: tree models apply ``order`` only to the binned data, and least squares only sums over rows, so row
    order affects nothing beyond floating-point rounding.
    """

    rows: DataFrame
    fills: dict[str, float]
    order: RowOrder = AS_STORED
    _binned: dict[tuple[bool, int], BinnedDataset] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _binning: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False, compare=False
    )

    @classmethod
    def of(cls, examples: DataFrame, period: Period) -> "FittingSet":
        fill_values = _compute_fill_values(examples, period)
        order = RowOrder(tuple(EXAMPLE_KEY), _choose_num_partitions(period.rows))
        train_df = period.select(examples).select(
            *EXAMPLE_KEY, feature_array(fill_values).alias("features"), TARGET
        )
        if period.rows > MAX_ROWS_TO_COPY:
            return cls(train_df, fill_values, order)
        return cls(materialize(order.arrange(train_df).drop(*EXAMPLE_KEY)), fill_values)

    @classmethod
    def final(cls, dataset: Dataset) -> "FittingSet":
        """Build the combined training and validation set used to refit a model after hyperparameter tuning."""
        return cls.of(dataset.examples, dataset.split.fitting)

    def fit(
        self,
        candidate: ModelCandidate,
        params: Params | None = None,
        settings: TrainingSettings = DEFAULT_SETTINGS.training,
    ) -> Model:
        """Fit with the candidate's defaults, overridden by ``params``."""
        log_target = settings.log_target and candidate.learns_log
        match candidate.stages({**candidate.defaults, **(params or {})}, settings.seed):
            case [TreeRegressor() as regressor]:
                pipeline_model = PipelineModel(
                    [regressor.fit_binned(self._in_bins(log_target, regressor.seed))]
                )
            case stages:
                train_df = self._labelled(log_target).withColumn(
                    "features", array_to_vector("features")
                )
                pipeline_model = Pipeline(stages=stages).fit(train_df)
        return Model(candidate.name, self.fills, log_target, [1.0], [pipeline_model])

    def prepare(
        self,
        candidates: Iterable[ModelCandidate],
        settings: TrainingSettings = DEFAULT_SETTINGS.training,
    ) -> None:
        """Materialize the binned blocks for tree-based candidates up front instead of on their first fit."""
        for candidate in candidates:
            match candidate.stages(candidate.defaults, settings.seed):
                case [TreeRegressor() as regressor]:
                    binned = self._in_bins(
                        settings.log_target and candidate.learns_log, regressor.seed
                    )
                    binned.blocks(regressor.block_count(binned))

    def _labelled(self, log_target: bool) -> DataFrame:
        label_expr = f"log1p(greatest({TARGET}, 0))" if log_target else TARGET
        return self.rows.selectExpr(
            *self.order.keys, "features", f"{label_expr} AS label"
        )

    def _in_bins(self, log_target: bool, seed: int) -> BinnedDataset:
        with self._binning:
            if (log_target, seed) not in self._binned:
                self._binned[log_target, seed] = BinnedDataset(
                    self._labelled(log_target), seed, self.order
                )
            return self._binned[log_target, seed]


def errors(model: Forecaster, examples: DataFrame) -> dict[str, float | None]:
    """Compute ``mae``, ``rmse`` and ``r2`` for the unclipped forecasts, on the original currency scale."""
    predictions = model.predict(examples).withColumnRenamed(TARGET, "actual")
    return predictions.agg(*columns(regression_errors("predicted"))).first().asDict()


@dataclass(frozen=True)
class TrialResult:
    """Holdout metrics and fit time for one set of hyperparameters."""

    params: Params
    errors: dict[str, float | None]
    fit_seconds: float


def fit_and_evaluate(
    candidate: ModelCandidate,
    params: Params,
    fitting: FittingSet,
    holdout_df: DataFrame,
    settings: TrainingSettings,
) -> tuple[Model, TrialResult]:
    start_time = time.monotonic()
    model = fitting.fit(candidate, params, settings)
    fit_seconds = time.monotonic() - start_time
    return model, TrialResult(params, errors(model, holdout_df), fit_seconds)
