"""Test optimizations that avoid redundant work during retraining."""

import numpy as np
import pyarrow as pa
import pytest

from ledgercast.plans.datasets.periods import Dataset
from ledgercast.plans.models import forest
from ledgercast.plans.models.fitting import FittingSet
from tests.builders import make_timestamp


@pytest.mark.parametrize("least_rows", [0, 100])
def test_separate_histograms_for_large_nodes_produce_identical_trees(
    monkeypatch, least_rows
):
    rng = np.random.default_rng(3)
    bins = rng.integers(forest.MAX_BINS, size=(20_000, 5), dtype=np.uint8)
    labels = rng.random(20_000)
    block = pa.record_batch(
        {
            "block": [0],
            "position": [0],
            "bins": [bins.tobytes()],
            "labels": [labels.tobytes()],
        }
    )
    monkeypatch.setattr(forest, "NODES_PER_HISTOGRAM", 12)

    def grow_trees(threshold):
        monkeypatch.setattr(forest, "MIN_ROWS_TO_COUNT_ALONE", threshold)
        return [
            tree.to_pylist()
            for tree in forest._grow_trees(
                [block], forest.Growth(5, 3, 9, 20, 1), range(2)
            )
        ]

    assert grow_trees(least_rows) == grow_trees(len(labels) + 1)
