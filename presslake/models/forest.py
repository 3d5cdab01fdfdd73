"""Random forest for large datasets, with the bootstrapping, binning and splits of Spark's `RandomForestClassifier`.

In Spark's implementation, every task shuffles a full histogram per node, even though a deep node
holds only a few of the task's rows. Here each task sends either histograms or binned rows, whichever
is smaller, and a single shuffle grows all trees by one level.
"""

from collections.abc import Iterator, Sequence
from itertools import batched
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from presslake.models.binned import (
    NUM_BINS,
    BinnedBlock,
    Tree,
    TreeEnsemble,
    best_splits,
    compute_bin_bounds,
    binned_blocks,
)
from presslake.models.training_set import TrainingSet
from presslake.models.workers import tune_worker_memory
from presslake.operators.sizing import cached
from presslake.schemas import REAL
from presslake.settings import LearningSettings

# A tree's active leaves are evaluated in groups of this size, so a leaf's index in its group fits in one byte.
LEAVES_PER_GROUP = 256
# Number of random feature subsets sampled per level. Each leaf is assigned one of them.
NUM_FEATURE_SUBSETS = 4096
# Lookups are batched so that the bins of one batch of rows stay in the CPU cache for a whole batch of trees.
ROWS_PER_LOOKUP = 768
TREES_PER_LOOKUP = 20

_HISTOGRAM_SCHEMA = "tree bigint, first bigint, is_summed boolean, tally binary"
_SPLIT_SCHEMA = (
    "tree bigint, place bigint, feature bigint, bin bigint, left double, right double"
)


def train_random_forest(train: TrainingSet, settings: LearningSettings) -> TreeEnsemble:
    """Train trees on bootstrap samples of all rows, considering sqrt(number of features) features per node."""
    bounds = compute_bin_bounds(train, settings.seed)
    rng = np.random.default_rng(settings.seed)
    trees = [Tree.leaf(train.class_sizes[REAL] / train.size)] * settings.forest_trees
    active_leaves = [np.zeros(1, np.int32)] * len(trees)
    with train.slots, cached(
        _with_bootstrap_counts(binned_blocks(train, bounds), settings)
    ) as blocks_df:
        for _ in range(settings.forest_depth):
            if not any(map(len, active_leaves)):
                break
            feature_subsets = _sample_feature_subsets(rng, len(bounds))
            subset_ids = [
                rng.integers(NUM_FEATURE_SUBSETS, size=len(leaves), dtype=np.int16)
                for leaves in active_leaves
            ]
            splits = _find_level_splits(
                blocks_df,
                list(zip(trees, active_leaves, subset_ids, strict=True)),
                feature_subsets,
            )
            offsets = np.searchsorted(
                splits["tree"].to_numpy(), np.arange(len(trees) + 1)
            )
            for tree_id, tree in enumerate(trees):
                _, leaf_indices, features, bins, *child_probs = map(
                    np.asarray, splits[offsets[tree_id] : offsets[tree_id + 1]].columns
                )
                probs = np.column_stack(child_probs).ravel()
                trees[tree_id] = tree.split(
                    active_leaves[tree_id][leaf_indices], features, bins, probs
                )
                active_leaves[tree_id] = len(tree.left) + np.flatnonzero(
                    (probs > 0) & (probs < 1)
                ).astype(np.int32)
    return TreeEnsemble([tree.unbinned(bounds) for tree in trees], is_boosted=False)


def _sample_feature_subsets(rng: np.random.Generator, num_features: int) -> np.ndarray:
    """Sample feature subsets as prefixes of random permutations, sorting only the keys in each prefix."""
    keys = rng.random((NUM_FEATURE_SUBSETS, num_features))
    subset_size = ceil(sqrt(num_features))
    selected = keys.argpartition(subset_size - 1)[:, :subset_size]
    return np.take_along_axis(
        selected, np.take_along_axis(keys, selected, axis=1).argsort(), axis=1
    )


def _with_bootstrap_counts(
    blocks_df: DataFrame, settings: LearningSettings
) -> DataFrame:
    """Add `draws`, a packed (trees, rows) matrix counting each row's occurrences in each tree's bootstrap sample."""

    def sample_counts(block_id: int, num_rows: int) -> bytes:
        rngs = (
            np.random.default_rng([settings.seed, tree_id, block_id])
            for tree_id in range(settings.forest_trees)
        )
        return b"".join(
            rng.poisson(size=num_rows).astype(np.uint8).tobytes() for rng in rngs
        )

    @arrow_udf("binary")
    def bootstrap(block_ids: pa.Array, row_counts: pa.Array) -> pa.Array:
        return pa.array(
            map(sample_counts, block_ids.to_pylist(), row_counts.to_pylist()),
            pa.binary(),
        )

    return blocks_df.withColumn("draws", bootstrap("number", length("labels")))


def _find_level_splits(
    blocks_df: DataFrame,
    tree_states: Sequence[tuple[Tree, np.ndarray, np.ndarray]],
    feature_subsets: np.ndarray,
) -> pa.Table:
    """Find the best splits for the current level, sorted by tree and leaf index.

    Each tree state holds a tree, its active leaves and each leaf's index into `feature_subsets`.
    """
    broadcast_state = blocks_df.sparkSession.sparkContext.broadcast(
        (tree_states, feature_subsets)
    )
    subset_size = feature_subsets.shape[1]

    def compute_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tune_worker_memory()
        tree_states, feature_subsets = broadcast_state.value
        for packed in (row for batch in batches for row in batch.to_pylist()):
            bootstrap_counts = np.frombuffer(packed.pop("draws"), np.uint8).reshape(
                len(tree_states), -1
            )
            block = BinnedBlock.unpacked(**packed)
            row_bins = np.ascontiguousarray(block.bins.T)
            for tree_ids in batched(range(len(tree_states)), TREES_PER_LOOKUP):
                tree_batch = [
                    (*tree_states[tree_id], bootstrap_counts[tree_id])
                    for tree_id in tree_ids
                ]
                for tree_id, (entries, leaf_indices) in zip(
                    tree_ids,
                    _entries(block, row_bins, tree_batch, feature_subsets),
                    strict=True,
                ):
                    if len(entries):
                        yield _batch_by_leaf_group(
                            tree_id, entries, leaf_indices, len(tree_states[tree_id][1])
                        )

    def find_group_splits(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tune_worker_memory()
        (tree_states, feature_subsets), (tree_id, group_start) = (
            broadcast_state.value,
            (scalar.as_py() for scalar in key),
        )
        subset_ids = tree_states[tree_id][2][
            group_start : group_start + LEAVES_PER_GROUP
        ]
        histograms = np.zeros((len(subset_ids), 2, subset_size, NUM_BINS))
        for batch in batches:
            records = batch.to_pylist()
            for partial_histogram in (
                row["tally"] for row in records if row["is_summed"]
            ):
                histograms += np.frombuffer(partial_histogram, np.uint32).reshape(
                    histograms.shape
                )
            entries = np.frombuffer(
                b"".join(row["tally"] for row in records if not row["is_summed"]),
                np.uint8,
            )
            if len(entries):
                histograms += _build_histograms(
                    entries.reshape(-1, 3 + subset_size), len(subset_ids)
                )
        nodes, features, bins, _, probs = best_splits(histograms, least_rows=1)
        columns = [
            np.full(len(nodes), tree_id),
            group_start + nodes,
            feature_subsets[subset_ids[nodes], features],
            bins,
            *probs.T,
        ]
        yield pa.record_batch(
            columns, ["tree", "place", "feature", "bin", "left", "right"]
        )

    try:
        splits_df = (
            blocks_df.mapInArrow(compute_partial_stats, _HISTOGRAM_SCHEMA)
            .groupBy("tree", "first")
            .applyInArrow(find_group_splits, _SPLIT_SCHEMA)
        )
        return splits_df.toArrow().sort_by(
            [("tree", "ascending"), ("place", "ascending")]
        )
    finally:
        broadcast_state.destroy()


def _entries(
    block: BinnedBlock,
    row_bins: np.ndarray,
    tree_batch: Sequence[tuple[Tree, np.ndarray, np.ndarray, np.ndarray]],
    feature_subsets: np.ndarray,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return, per tree, the histogram entries and leaf indices of the sampled rows in its active leaves.

    Each item of `tree_batch` holds a tree, its active leaves, their feature subset IDs and its bootstrap counts.
    """
    batch_bounds = np.arange(0, len(row_bins) + ROWS_PER_LOOKUP, ROWS_PER_LOOKUP)
    lookups = []
    row_offsets = (
        np.arange(ROWS_PER_LOOKUP)[:, None].repeat(feature_subsets.shape[1], axis=1)
        * row_bins.shape[1]
    )
    for tree, leaves, subset_ids, bootstrap_counts in tree_batch:
        row_indices, leaf_indices = tree.rows_in(
            leaves, block.bins, np.flatnonzero(bootstrap_counts > 0)
        )
        entries = np.empty((len(row_indices), 3 + feature_subsets.shape[1]), np.uint8)
        entries.T[:3] = (
            leaf_indices % LEAVES_PER_GROUP,
            block.labels.take(row_indices),
            bootstrap_counts.take(row_indices),
        )
        lookups.append(
            (
                entries,
                leaf_indices,
                feature_subsets[subset_ids],
                row_indices % ROWS_PER_LOOKUP,
                row_indices.searchsorted(batch_bounds).tolist(),
            )
        )
    for batch_id, start in enumerate(batch_bounds[:-1].tolist()):
        bins = row_bins[start : start + ROWS_PER_LOOKUP].ravel()
        for entries, leaf_indices, features, row_indices, entry_offsets in lookups:
            batch_slice = slice(entry_offsets[batch_id], entry_offsets[batch_id + 1])
            flat_indices = features.take(leaf_indices[batch_slice], axis=0)
            flat_indices += row_offsets.take(row_indices[batch_slice], axis=0)
            entries[batch_slice, 3:] = bins.take(flat_indices, mode="wrap")
    return [lookup[:2] for lookup in lookups]


def _batch_by_leaf_group(
    tree_id: int, entries: np.ndarray, leaf_indices: np.ndarray, num_leaves: int
) -> pa.RecordBatch:
    """Build one record per group of active leaves, holding its raw entries or their histograms, whichever is smaller."""
    group_starts = range(0, num_leaves, LEAVES_PER_GROUP)
    records = []
    group_ids = (leaf_indices // LEAVES_PER_GROUP).astype(
        np.min_scalar_type(len(group_starts))
    )
    sorted_entries = (
        entries.take(group_ids.argsort(kind="stable"), axis=0)
        if len(group_starts) > 1
        else entries
    )
    end_offsets = np.bincount(group_ids, minlength=len(group_starts)).cumsum()
    for group_start, group_entries in zip(
        group_starts, np.split(sorted_entries, end_offsets[:-1]), strict=True
    ):
        group_size = min(LEAVES_PER_GROUP, num_leaves - group_start)
        is_summed = (
            len(group_entries) > group_size * 2 * NUM_BINS * np.uint32().itemsize
        )
        payload = (
            _build_histograms(group_entries, group_size).astype(np.uint32)
            if is_summed
            else group_entries
        )
        records.append(
            {
                "tree": tree_id,
                "first": group_start,
                "is_summed": is_summed,
                "tally": payload.tobytes(),
            }
        )
    return pa.RecordBatch.from_pylist(records)


def _build_histograms(entries: np.ndarray, num_leaves: int) -> np.ndarray:
    """Build per-leaf histograms from entries of the form (leaf index, label, bootstrap count, *bins)."""
    columns = np.ascontiguousarray(entries.T)
    (leaf_indices, labels, bootstrap_counts), bins = (
        columns[:3].astype(np.uint16),
        columns[3:],
    )
    offsets = (2 * leaf_indices + labels) * NUM_BINS
    weights = bootstrap_counts.astype(float)
    histograms = np.empty((num_leaves, 2, len(bins), NUM_BINS))
    # Process one feature at a time so the counts stay in the CPU cache.
    for feature, flat_indices in enumerate(offsets + bins):
        histograms[:, :, feature] = np.bincount(
            flat_indices, weights, num_leaves * 2 * NUM_BINS
        ).reshape(num_leaves, 2, NUM_BINS)
    histograms[:, 0] += histograms[:, 1]
    return histograms
