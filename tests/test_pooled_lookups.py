"""Tests for histograms pooled across blocks and bin lookups batched across trees."""

import numpy as np
import pytest

from presslake.models import boosting, forest
from presslake.models.binned import NUM_BINS, BinnedBlock, Tree

STUMP = Tree.leaf(0.0).split(np.array([0]), np.array([1]), np.array([15]), np.zeros(2))


def random_block(block_id, size):
    rng = np.random.default_rng(block_id)
    labels = rng.integers(2, size=size, dtype=np.uint8)
    bins = rng.integers(NUM_BINS, size=(5, size), dtype=np.uint8)
    return BinnedBlock(block_id, labels, bins, np.ones((1, size), np.uint8))


@pytest.mark.parametrize("leaves", [[0], [2], [1, 2]])
@pytest.mark.parametrize("sizes", [[], [1, 40], [700, 900], [40_000, 50_000]])
def test_pooled_histograms_equal_sum_of_block_histograms(sizes, leaves):
    pairs = [
        (random_block(block_id, size), np.linspace(-2, 2, size)[None])
        for block_id, size in enumerate(sizes)
    ]
    step_args = [[]], np.arange(5), 1.0, (42, 1), {0: (STUMP, np.array(leaves))}
    block_histograms = (
        np.asarray(boosting._compute_block_histograms(*step_args, *pair))
        for pair in pairs
    )
    expected = sum(block_histograms, np.zeros((len(leaves), 2, 5, NUM_BINS)))
    assert np.array_equal(
        boosting._compute_pooled_histograms(*step_args, iter(pairs)), expected
    )


@pytest.mark.parametrize("size", [1, forest.ROWS_PER_LOOKUP, 2000])
def test_sampled_rows_get_bins_for_their_leaf_feature_subset(size):
    block = random_block(0, size)
    feature_subsets = np.array([[0, 1], [4, 2], [3, 0]])
    subset_ids = np.array([2, 1])
    bootstrap_counts = np.random.default_rng(1).poisson(size=(3, size)).astype(np.uint8)
    active_trees = [
        (STUMP, np.array([1, 2]), subset_ids, counts) for counts in bootstrap_counts
    ]
    actual = forest._entries(
        block, np.ascontiguousarray(block.bins.T), active_trees, feature_subsets
    )
    leaf_indices = (block.bins[1] > 15).astype(int)
    for (entries, actual_leaf_indices), counts in zip(
        actual, bootstrap_counts, strict=True
    ):
        rows = np.flatnonzero(counts)
        assert actual_leaf_indices.tolist() == leaf_indices[rows].tolist()
        assert entries.tolist() == [
            [
                leaf_indices[row],
                block.labels[row],
                counts[row],
                *block.bins[feature_subsets[subset_ids[leaf_indices[row]]], row],
            ]
            for row in rows
        ]
