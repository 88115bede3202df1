"""Tests for single-block and multi-block training of gradient-boosted trees."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from ledgercast.plans.models.candidates import BOOSTING
from tests.builders import make_df

SETTINGS = {"trees": 8, "learning_rate": 0.3, "max_depth": 3, "min_leaf": 5}


@pytest.fixture(scope="module")
def rows(spark):
    """Return training data whose label depends on the first three features; the fourth is noise and the last is constant."""
    rng = np.random.default_rng(1)
    features = np.column_stack([rng.integers(20, size=(4000, 4)), np.ones(4000)])
    labels = (
        features[:, 0]
        + 3 * (features[:, 1] > 9) * np.sin(features[:, 2])
        + rng.random(4000)
    )
    df = make_df(
        spark,
        "features array<double>, label double",
        zip(features.tolist(), labels.tolist()),
    )
    return (
        df.select(array_to_vector("features").alias("features"), "label")
        .repartition(4)
        .localCheckpoint()
    )


def fit_model(train_df, **overrides):
    [estimator] = BOOSTING.stages(SETTINGS | overrides, 42)
    return estimator.fit(train_df)


def forecasts(model, df):
    return [row.prediction for row in model.transform(df).collect()]


def test_predictions_match_mllib_gbt(rows):
    # MLlib fits each tree to twice the residual, so half the step size gives the same learning rate.
    mllib_model = GBTRegressor(
        maxIter=8, stepSize=0.15, maxDepth=3, minInstancesPerNode=5
    ).fit(rows)
    model = fit_model(rows)
    assert forecasts(model, rows) == pytest.approx(
        forecasts(mllib_model, rows), abs=1e-8
    )
    assert model.featureImportances[0] > 0.5 and model.featureImportances[4] == 0


def test_single_block_job_count_does_not_grow_with_boosting_rounds(spark, rows):
    tracker = spark.sparkContext.statusTracker()
    previous_job_id = max(tracker.getJobIdsForGroup())
    assert fit_model(rows, trees=40).getNumTrees == 40
    assert max(tracker.getJobIdsForGroup()) - previous_job_id < 10


def test_save_and_load_preserves_predictions(rows, tmp_path):
    model = PipelineModel([fit_model(rows)])
    model.save(path := str(tmp_path / "model"))
    assert forecasts(PipelineModel.load(path), rows) == forecasts(model, rows)


def test_deep_tree_has_zero_mean_residual_per_leaf(rows):
    predictions_df = fit_model(rows, trees=1, max_depth=10, min_leaf=1).transform(rows)
    leaves = predictions_df.groupBy("prediction").avg("label").collect()
    assert len(leaves) > 512 and all(
        prediction == pytest.approx(mean_label, abs=1e-8)
        for prediction, mean_label in leaves
    )


def test_row_share_subsamples_training_rows(rows):
    def count_leaves(min_leaf):
        return len(
            set(
                forecasts(
                    fit_model(rows, trees=1, row_share=0.5, min_leaf=min_leaf), rows
                )
            )
        )

    assert (count_leaves(900), count_leaves(1100)) == (2, 1)
