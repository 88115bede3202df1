"""Tests for tree levels with thousands of nodes, as produced by the largest depths in a hyperparameter search."""

import tracemalloc

import numpy as np

from ledgercast.plans.models.forest import MAX_BINS, NODES_PER_HISTOGRAM, Growth


def test_wide_level_splits_match_per_node_splits_with_peak_memory_below_histogram_size():
    growth = Growth(9, 5, 20, 2, 1)
    rng = np.random.default_rng(1)
    shape = (5, NODES_PER_HISTOGRAM - 1, MAX_BINS)
    histogram = rng.integers(3, size=shape) * (1 + 1j * rng.random(shape))
    candidate_features = growth.tried_features(0, 11, 0, shape[1])
    per_node_splits = [
        growth.best_splits(histogram[:, [node]], candidate_features[:, [node]])
        for node in range(shape[1])
    ]
    tracemalloc.start()
    try:
        splits = growth.best_splits(histogram, candidate_features)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert splits.tobytes() == np.concatenate(per_node_splits).tobytes()
    assert peak_bytes < histogram.nbytes
