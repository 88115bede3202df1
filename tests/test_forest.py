"""Tests for random forest training on single and multiple row blocks."""

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor

from ledgercast.plans.models import forest
from ledgercast.plans.models.candidates import FOREST
from tests.builders import make_df

SETTINGS = {"trees": 12, "max_depth": 6, "min_leaf": 5, "feature_share": 0.5}


@pytest.fixture(scope="module")
def rows(spark):
    """Return training data whose label depends on the first two features; the third is noise and the last is constant."""
    features = np.column_stack(
        [np.random.default_rng(1).random((4000, 3)), np.ones(4000)]
    )
    labels = 10 * features[:, 0] + 3 * (features[:, 1] > 0.5)
    df = make_df(
        spark,
        "features array<double>, label double",
        zip(features.tolist(), labels.tolist()),
    )
    return (
        df.select(array_to_vector("features").alias("features"), "label")
        .repartition(8)
        .localCheckpoint()
    )


@pytest.fixture(params=[4000, 1500], ids=["one_block", "three_blocks"])
def blocks(request, monkeypatch):
    monkeypatch.setattr(forest, "ROWS_PER_BLOCK", request.param)
    monkeypatch.setattr(forest, "NODES_PER_HISTOGRAM", 12)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)


def fit_model(df, **overrides):
    [estimator] = FOREST.stages(SETTINGS | overrides, 42)
    return estimator.fit(df)


def error(model, df):
    return model.transform(df).selectExpr("avg(abs(prediction - label))").first()[0]


def test_forest_error_and_feature_importances_are_close_to_mllib(rows, blocks):
    mllib_forest = RandomForestRegressor(
        numTrees=12,
        maxDepth=6,
        minInstancesPerNode=5,
        featureSubsetStrategy="all",
        seed=42,
    )
    model = fit_model(rows, feature_share=1.0)
    mllib_forest = mllib_forest.fit(rows)
    assert error(model, rows) == pytest.approx(error(mllib_forest, rows), rel=0.15)
    assert list(model.featureImportances) == pytest.approx(
        list(mllib_forest.featureImportances.toArray()), abs=0.01
    )
    assert model.featureImportances[3] == 0


def test_trees_respect_max_depth_and_min_leaf_size(rows, blocks):
    def get_leaf_predictions(**overrides):
        return (
            fit_model(rows, trees=1, feature_share=1.0, **overrides)
            .transform(rows)
            .select("prediction")
            .distinct()
        )

    assert get_leaf_predictions(max_depth=2).count() == 4
    assert get_leaf_predictions(min_leaf=1500).count() == 2


def test_multi_block_trees_and_histogram_counts_are_independent_of_parallelism(
    rows, monkeypatch
):
    monkeypatch.setattr(forest, "ROWS_PER_BLOCK", 1500)
    trees_per_run = []
    histogram_counts = []
    original_union_all = forest.union_all

    def union_all_spy(dfs):
        union_df = original_union_all(dfs)
        histogram_counts.append(union_df.count())
        return union_df

    monkeypatch.setattr(forest, "union_all", union_all_spy)
    for cores in (1, 100):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        trees_per_run.append(fit_model(rows, trees=3, max_depth=3).trees)
    assert (
        trees_per_run[0] == trees_per_run[1]
        and len({nodes for nodes, _ in trees_per_run[0]}) == 3
    )
    assert histogram_counts == [3 * 3] * 6
