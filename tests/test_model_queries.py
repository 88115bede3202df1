"""Tests for the model queries, using tables large enough to train on.

By default, each test uses a few small trees. ``python -m pytest -m full_models`` runs the tests with the full model
settings instead, which takes over half an hour.
"""

import json
import os
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest

from ledgercast.config import DEFAULT_SETTINGS, Settings, TuningSettings
from ledgercast.definitions import load_sql_definition
from ledgercast.plans.features.views import MODEL_FEATURES
from ledgercast.plans.models import queries
from ledgercast.plans.models.candidates import (
    BOOSTING,
    FOREST,
    LINEAR,
    SUBSAMPLED_BOOSTING,
    ParamRange,
)
from tests.compare import connect

SOURCE = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def downsize_candidate(candidate, **overrides):
    search_space = {
        "grid": {"max_depth": (2, 3, 4)},
        "ranges": {"max_depth": ParamRange(1, 3)},
    }
    return replace(
        candidate, defaults={**candidate.defaults, **overrides}, **search_space
    )


FULL_CONFIG = SimpleNamespace(
    forest=FOREST,
    boosters=(BOOSTING, SUBSAMPLED_BOOSTING),
    draws=8,
    settings=DEFAULT_SETTINGS,
)
SMALL_CONFIG = SimpleNamespace(
    forest=downsize_candidate(FOREST, trees=8, max_depth=7),
    boosters=tuple(
        downsize_candidate(booster, trees=3, max_depth=5, learning_rate=0.3)
        for booster in FULL_CONFIG.boosters
    ),
    draws=2,
    settings=Settings(tuning=TuningSettings(trials=1, folds=2)),
)


@pytest.fixture(
    params=[
        pytest.param(SMALL_CONFIG, id="small"),
        pytest.param(FULL_CONFIG, id="full", marks=pytest.mark.full_models),
    ]
)
def models(request):
    return SimpleNamespace(
        **vars(request.param),
        all=(LINEAR, request.param.forest, *request.param.boosters)
    )


@pytest.fixture
def result(spark):
    return lambda query, *args: query(spark, SOURCE, *args).toPandas()


def absolute_errors(pdf, forecast_col):
    assert np.isfinite(pdf[forecast_col]).all()
    return (pdf[forecast_col] - pdf.actual).abs()


def test_linear_model_matches_least_squares_solution(result):
    predictions_pdf = result(queries.linear_regression_forecast).query(
        "split != 'teste'"
    )
    with connect(SOURCE) as conn:
        train_pdf = predictions_pdf.merge(
            conn.sql(load_sql_definition("training_dataset"))
            .to_arrow_table()
            .to_pandas()
        )
    features = train_pdf[list(MODEL_FEATURES)]
    design_matrix = np.column_stack(
        [features.fillna(features.median()), np.ones(len(train_pdf))]
    )
    ols_predictions = (
        design_matrix @ np.linalg.lstsq(design_matrix, train_pdf.actual)[0]
    )
    assert np.linalg.norm(train_pdf.predicted - train_pdf.actual) == pytest.approx(
        np.linalg.norm(ols_predictions - train_pdf.actual), rel=1e-4
    )
    assert train_pdf.predicted.mean() == pytest.approx(train_pdf.actual.mean())
