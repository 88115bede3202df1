"""Tests for model fitting, tuning, training and promotion, using examples with a known signal."""

import json
import math
import shutil
from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from ledgercast.plans.datasets.labels import TARGET
from ledgercast.plans.datasets.periods import Dataset
from ledgercast.plans.evaluation.forecasts import BASELINE
from ledgercast.plans.models.candidates import (
    BOOSTING,
    CANDIDATES,
    FOREST,
    LINEAR,
    SUBSAMPLED_BOOSTING,
    ParamRange,
)
from ledgercast.plans.models.fitting import FittingSet, errors
from ledgercast.plans.models.registry import ModelRegistry
from tests.builders import SIGNAL_FEATURES, make_timestamp, make_signal_examples
from tests.compare import assert_rows

# The signal is simple enough for a few small trees to learn.
SMALL_FOREST = replace(
    FOREST,
    defaults={"trees": 3, "max_depth": 2, "min_leaf": 5, "feature_share": 1.0},
    grid={"max_depth": (1, 2, 5)},
    ranges={"max_depth": ParamRange(4, 5)},
)
SMALL_ENSEMBLE_PARAMS = {"trees": 10, "max_depth": 4}


@pytest.fixture(scope="module")
def dataset(spark):
    return Dataset.of(make_signal_examples(spark))


@pytest.fixture(scope="module")
def fitting(dataset):
    return FittingSet.final(dataset)


@pytest.fixture(scope="module")
def linear(fitting):
    return fitting.fit(LINEAR)


@pytest.fixture(scope="module")
def forest(fitting):
    return fitting.fit(FOREST, SMALL_ENSEMBLE_PARAMS)


def test_least_squares_reaches_optimum_with_collinear_features(
    dataset, fitting, linear
):
    train_df = dataset.split.fitting.select(dataset.examples)
    train_pdf = train_df.toPandas()
    features = train_pdf[list(SIGNAL_FEATURES)]
    assert fitting.fills == pytest.approx(
        features.mean().to_dict() | {"min_balance": features.min_balance.median()}
    )
    design_matrix = np.column_stack(
        [features.fillna(features.median()), np.ones(len(train_pdf))]
    )
    residuals = (
        design_matrix @ np.linalg.lstsq(design_matrix, train_pdf[TARGET])[0]
        - train_pdf[TARGET]
    )
    assert errors(linear, train_df)["rmse"] == pytest.approx(
        math.sqrt(np.mean(residuals**2)), rel=1e-6
    )


@pytest.mark.parametrize(
    "candidate",
    [FOREST, BOOSTING, SUBSAMPLED_BOOSTING],
    ids=lambda candidate: candidate.name,
)
def test_tree_models_beat_baseline_on_held_out_months(dataset, fitting, candidate):
    assert (
        errors(fitting.fit(candidate, SMALL_ENSEMBLE_PARAMS), dataset.test)["mae"]
        < 0.25 * errors(BASELINE, dataset.test)["mae"]
    )


def corrupt_labels(dataset, period):
    """Return the dataset with its rows reordered and its labels set to -1 within the given period."""
    label_expr = f"IF({period.holds()}, -1, {TARGET}) AS {TARGET}"
    return Dataset.of(
        dataset.examples.selectExpr(f"* EXCEPT ({TARGET})", label_expr).repartition(3)
    )


def test_fit_is_independent_of_test_labels_and_row_order(dataset, forest):
    refitted_model = FittingSet.final(corrupt_labels(dataset, dataset.split.test)).fit(
        FOREST, SMALL_ENSEMBLE_PARAMS
    )
    assert_rows(
        refitted_model.predict(dataset.test), forest.predict(dataset.test).collect()
    )


def test_fit_is_independent_of_parallelism(dataset, forest, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1000)
    refitted_model = FittingSet.final(dataset).fit(FOREST, SMALL_ENSEMBLE_PARAMS)
    assert_rows(
        refitted_model.predict(dataset.test), forest.predict(dataset.test).collect()
    )


def test_binned_data_is_materialized_once_per_fitting_set(dataset, monkeypatch):
    materialized_dfs = []
    fitting = FittingSet.final(dataset)
    monkeypatch.setattr(
        "ledgercast.plans.models.forest.materialize",
        lambda df: materialized_dfs.append(df) or df,
    )
    for depth in (1, 2):
        fitting.fit(SMALL_FOREST, {"max_depth": depth})
    assert len(materialized_dfs) == 1


def test_fit_handles_negative_labels_and_all_null_features(dataset):
    override_exprs = ("double(NULL) AS avg_balance", f"{TARGET} - 5000 AS {TARGET}")
    edge_case_df = dataset.examples.selectExpr(f"* EXCEPT ({TARGET})", *override_exprs)
    assert math.isfinite(
        errors(
            FittingSet.final(Dataset.of(edge_case_df)).fit(SMALL_FOREST), edge_case_df
        )["mae"]
    )


def test_reloaded_model_produces_identical_forecasts(dataset, forest, warehouse):
    registry = ModelRegistry(warehouse)
    loaded_model = ModelRegistry(warehouse).load(
        registry.register(registry.store(forest))
    )
    assert (
        sum(part.stages[-1].getNumTrees for part in loaded_model.parts)
        == SMALL_ENSEMBLE_PARAMS["trees"]
    )
    assert_rows(
        loaded_model.predict(dataset.test), forest.predict(dataset.test).collect()
    )


@pytest.mark.parametrize(
    "candidate", CANDIDATES[1:], ids=lambda candidate: candidate.name
)
def test_trials_are_reproducible_distinct_and_within_search_space(candidate):
    trials = candidate.grid_trials(8, seed=42)
    assert trials[0] == candidate.defaults and len(set(map(json.dumps, trials))) == 9
    assert (
        trials == candidate.grid_trials(8, seed=42) != candidate.grid_trials(8, seed=1)
    )
    assert candidate.range_trials(30, seed=42)[:3] == candidate.range_trials(3, seed=42)
    for trial in candidate.range_trials(30, seed=42):
        assert all(
            bounds.low <= trial[name] <= bounds.high
            for name, bounds in candidate.ranges.items()
        )
