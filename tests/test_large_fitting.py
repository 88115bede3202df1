"""Tests for fitting models on datasets too large to be worth copying."""

import pytest

from ledgercast.plans.datasets.periods import Dataset
from ledgercast.plans.models import fitting
from ledgercast.plans.models.candidates import FOREST, LINEAR, SUBSAMPLED_BOOSTING
from ledgercast.plans.models.fitting import FittingSet, errors
from ledgercast.sources.scratch import stage
from tests.builders import make_signal_examples


@pytest.fixture(scope="module")
def dataset(spark):
    return Dataset.of(stage(make_signal_examples(spark).repartition(3)))


@pytest.fixture(scope="module")
def copied(dataset):
    return FittingSet.final(dataset)


@pytest.fixture(scope="module")
def in_place(dataset):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(fitting, "MAX_ROWS_TO_COPY", 0)
        return FittingSet.final(dataset)


def test_least_squares_reads_large_dataset_in_place(dataset, copied, in_place):
    assert set(in_place.rows.inputFiles()) == set(dataset.examples.inputFiles())
    expected = errors(copied.fit(LINEAR), dataset.test)
    assert errors(in_place.fit(LINEAR), dataset.test) == pytest.approx(
        expected, rel=1e-6
    )


@pytest.mark.parametrize(
    "candidate", [FOREST, SUBSAMPLED_BOOSTING], ids=lambda candidate: candidate.name
)
def test_sorting_only_binned_rows_produces_identical_trees(
    copied, in_place, candidate, monkeypatch
):
    monkeypatch.setattr("ledgercast.plans.models.forest.ROWS_FOR_EDGES", 100)
    expected, actual = (
        fitting_set.fit(candidate, {"trees": 2}).parts[0].stages[-1]
        for fitting_set in (copied, in_place)
    )
    assert (actual.edges, actual.trees) == (expected.edges, expected.trees)
