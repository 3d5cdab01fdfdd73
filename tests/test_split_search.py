"""Tests for finding the best split at each tree node."""

import tracemalloc

import numpy as np
import pytest

from presslake.models.binned import NUM_BINS, best_splits


def compute_histogram(bins, targets):
    return np.array(
        [
            [np.bincount(column, weights, NUM_BINS) for column in bins]
            for weights in (None, targets)
        ]
    )


@pytest.mark.parametrize("least_rows", [1, 20])
def test_best_split_minimises_squared_error(least_rows):
    rng = np.random.default_rng(1)
    bins = rng.integers(NUM_BINS, size=(6, 60))
    targets = rng.integers(-4, 5, size=60)
    errors = {
        (feature, threshold): sum(
            child.var() * len(child)
            for child in (targets[column <= threshold], targets[column > threshold])
        )
        for feature, column in enumerate(bins)
        for threshold in range(NUM_BINS)
        if least_rows <= (column <= threshold).sum() <= 60 - least_rows
    }
    splits = best_splits(
        [compute_histogram(bins, np.ones(60)), compute_histogram(bins, targets)],
        least_rows,
    )
    assert splits.nodes.tolist() == [1]
    assert (splits.features[0], splits.bins[0]) == min(errors, key=errors.get)


def test_split_search_peak_memory_is_below_three_times_histogram_size():
    rng = np.random.default_rng(2)
    wide_histogram = compute_histogram(
        rng.integers(NUM_BINS, size=(710, 100)), rng.normal(size=100)
    )
    tracemalloc.start()
    try:
        best_splits([wide_histogram], least_rows=1)
        assert tracemalloc.get_traced_memory()[1] < 3 * wide_histogram.nbytes
    finally:
        tracemalloc.stop()
