"""Test packed boosting histograms and the chunked transfer of blocks to tasks."""

from types import SimpleNamespace

import numpy as np
import pytest

from presslake.models import boosting
from presslake.models.binned import NUM_BINS, BinnedBlock, Tree

ROOT = {0: (Tree.leaf(0.0), np.zeros(1, int))}


def compute_root_histograms(bins, labels, margins):
    block = BinnedBlock(0, labels, bins, np.ones((1, len(labels)), np.uint8))
    return boosting._compute_block_histograms(
        [[]], np.arange(len(bins)), 1.0, (42, 1), ROOT, block, margins[None]
    )


def test_histograms_are_independent_of_block_boundaries():
    rng = np.random.default_rng(1)
    bins = rng.integers(NUM_BINS, size=(5, 3000), dtype=np.uint8)
    columns = bins, rng.integers(2, size=3000), rng.normal(size=3000)
    first, rest = (
        compute_root_histograms(*(column[..., row_slice] for column in columns))
        for row_slice in (slice(70), slice(70, None))
    )
    assert np.array_equal(first + rest, compute_root_histograms(*columns))


@pytest.mark.parametrize("label", [0, 1])
@pytest.mark.parametrize("size", [30_000, 65_534, 65_535, 65_536, 140_000])
def test_extreme_targets_in_one_bin_do_not_overflow(size, label):
    sign = 2 * label - 1
    histogram = compute_root_histograms(
        np.zeros((3, size), np.uint8), np.full(size, label), np.full(size, -50.0 * sign)
    )
    for multiplier, summed in enumerate(
        (histogram, histogram + histogram, histogram + histogram + histogram), 1
    ):
        assert np.asarray(summed)[0, :, :, 0].tolist() == [
            [multiplier * size] * 3,
            [4 * sign * multiplier * size] * 3,
        ]


def test_blocks_split_into_bounded_chunks_and_reassemble():
    bins = np.random.default_rng(2).integers(NUM_BINS, size=(700, 3000), dtype=np.uint8)
    block = BinnedBlock(7, np.ones(3000, np.uint8), bins, np.ones((1, 3000), np.uint8))
    chunks = boosting._split_block_with_margins(
        SimpleNamespace(value=[[Tree.leaf(0.25)]]), block
    )
    assert max(chunk.nbytes for chunk in chunks[1:]) <= boosting.BYTES_PER_STRIP
    reassembled = list(boosting._reassemble_blocks(iter(chunks * 2)))
    assert [restored.number for restored, _ in reassembled] == [7, 7]
    assert all(
        (restored.bins == bins).all() and (margins == 0.25).all()
        for restored, margins in reassembled
    )


@pytest.mark.parametrize("target", [-4, 4, 4 - boosting.TARGET_UNIT])
@pytest.mark.parametrize("fullest", [1022, 1023, 1024, 1025, 5000])
def test_paired_feature_histograms_are_exact_in_float64(monkeypatch, fullest, target):
    rng = np.random.default_rng(3)
    row_indices = np.arange(6000)
    original_bincount = np.bincount
    bincount_calls = []
    bins = rng.integers(1, NUM_BINS, size=(5, 6000), dtype=np.uint8)
    targets = rng.uniform(-4, 4, 6000)
    bins[1, :fullest], targets[:fullest] = 0, target
    weights = (
        np.rint(targets / boosting.TARGET_UNIT).astype(np.int64) << boosting.COUNT_BITS
    ) + 1
    monkeypatch.setattr(
        np,
        "bincount",
        lambda *args, **kwargs: bincount_calls.append(args)
        or original_bincount(*args, **kwargs),
    )
    histogram = boosting._counted(
        bins, np.arange(5), 1, row_indices, np.zeros_like(row_indices), targets
    )
    assert histogram.cells[0].tolist() == [
        [weights[column == bin_index].sum() for bin_index in range(NUM_BINS)]
        for column in bins
    ]
    assert len(bincount_calls) == 2
