"""Large-scale gradient boosting with the same loss, bins and leaf values as Spark's `GBTClassifier`.

`GBTClassifier` reads four bytes per feature per row at every level. This implementation uses one byte
and builds histograms only for the smaller child of each split, deriving the sibling's by subtraction
from the parent. Models trained on subsets of the same rows share bins and grow each level in one pass.
"""

import pickle
from collections.abc import Callable, Generator, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial, reduce
from math import ceil, log, log2
from operator import add
from typing import Self

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel, cloudpickle

from presslake.models.binned import (
    NUM_BINS,
    BinnedBlock,
    Splits,
    Tree,
    TreeEnsemble,
    best_splits,
    compute_bin_bounds,
    binned_blocks,
)
from presslake.models.lockstep import fit_with_shared_passes
from presslake.models.training_set import TrainingSet
from presslake.models.workers import warm_up_allocator, tune_worker_memory
from presslake.settings import LearningSettings

# Number of trees between refreshes of the cached margins. In between, tasks apply the uncached trees on the fly.
TREES_PER_CACHE = 10
# Checkpoint interval, in cache refreshes. Later refreshes apply only the trees added since the checkpoint.
CACHES_PER_CHECKPOINT = 6
MOST_HISTOGRAMS_PER_SUM = 32
# Transferring the histograms of this many leaves costs about as much as rereading a block.
LEAVES_PER_TEAM = 8
SEARCH_THREADS = 4
# Bins transfer to a worker several times faster in chunks of about this size than as a single array.
BYTES_PER_STRIP = 512 * 1024
# Minimum rows per leaf at which a joint histogram of two features saves more than it costs to marginalize.
PAIRS_FROM_ROWS = 500
# Approximate number of values per feature batch, sized to fit in the CPU cache.
VALUES_PER_BAND = 262_144

# Each int64 cell packs a row count in its low bits and a fixed-point target sum, in multiples of TARGET_UNIT,
# in its high bits. Targets range from -4 to 4.
COUNT_BITS = 16
MOST_ROWS_PER_TALLY = 2**COUNT_BITS - 1
TARGET_UNIT = 2.0**-29
# Feature pairs are accumulated in float64 for speed, with the target sum in the low bits and the count above it.
# This is exact below MOST_ROWS_PER_DOUBLE rows per bin. Features with larger bins are accumulated individually in int64.
SUM_BITS = 42
MOST_ROWS_PER_DOUBLE = 1023

# A partially grown tree and the leaves that need histograms.
TreeLevel = tuple[Tree, np.ndarray]
# Row indices, or None to select all rows.
RowIndices = np.ndarray | None


@dataclass(frozen=True)
class PackedHistograms:
    """Histograms stored as bit-packed `cells` of shape (leaves, features, bins)."""

    cells: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """Row count per leaf."""
        return (self.cells[:, 0] & MOST_ROWS_PER_TALLY).sum(axis=1)

    def __array__(
        self, dtype: np.dtype | None = None, copy: bool | None = None
    ) -> np.ndarray:
        """Unpack into a (leaves, 2, features, bins) array of row counts followed by target sums."""
        histograms = np.empty((len(self.cells), 2, *self.cells.shape[1:]), dtype)
        for (counts, sums), cells in zip(histograms, self.cells, strict=True):
            counts[:] = cells & MOST_ROWS_PER_TALLY
            np.multiply(cells >> COUNT_BITS, TARGET_UNIT, out=sums)
        return histograms

    def __add__(self, other: Self | np.ndarray) -> Self | np.ndarray:
        """Add histograms, keeping the result packed if both operands are packed and the cells cannot overflow."""
        if (
            isinstance(other, PackedHistograms)
            and (self.sizes + other.sizes).max() <= MOST_ROWS_PER_TALLY
        ):
            return PackedHistograms(self.cells + other.cells)
        return np.add(self, other)


@dataclass(frozen=True)
class _PickleByValue:
    """Wrapper that pickles `value` with its function and class code, which a broadcast would only pickle by reference."""

    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


class _GroupedBlockCache(dict[int, RDD]):
    """Cached block RDDs, keyed by the number of model groups (`teams`) they are partitioned for.

    Each group's tasks read several blocks and persist them, so later passes avoid fetching from other executors.
    """

    def __missing__(self, teams: int) -> RDD:
        group_blocks = self[1].coalesce(self[1].getNumPartitions() // teams)
        self[teams] = group_blocks.context.union([group_blocks] * teams).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        return self[teams]


def fit_boosted_ensembles(
    train: TrainingSet,
    parts: Sequence[TrainingSet],
    settings: LearningSettings,
    max_depth: int,
    subsample_rate: float,
    least_rows: int,
) -> list[TreeEnsemble]:
    """Fit boosted trees with log loss on each subset of `train` in `parts`, sampling rows and features at `subsample_rate`."""
    bounds = compute_bin_bounds(train, settings.seed)
    rng = np.random.default_rng(settings.seed)
    blocks = binned_blocks(train, bounds, parts).rdd.map(
        lambda row: BinnedBlock.unpacked(*row)
    )
    models = [[] for _ in parts]
    thread_pool = ThreadPoolExecutor(SEARCH_THREADS)
    find_splits = partial(best_splits, least_rows=least_rows, each=thread_pool.map)
    # Broadcast the histogram function once, since pickling and unpickling it would add significant overhead to every pass.
    broadcast_histogram_fn = blocks.context.broadcast(
        _PickleByValue(_compute_group_histograms)
    )

    def add_trees(cached: _GroupedBlockCache, iteration: int) -> None:
        uncached_tree_fields = [
            list(map(vars, trees[iteration - iteration % TREES_PER_CACHE :]))
            for trees in models
        ]
        features = np.sort(
            rng.permutation(len(bounds))[: int(np.ceil(subsample_rate * len(bounds)))]
        )
        run_pass = partial(
            _aggregate_histograms,
            cached,
            broadcast_histogram_fn,
            (
                uncached_tree_fields,
                features,
                subsample_rate,
                (settings.seed, iteration),
            ),
        )
        new_trees = fit_with_shared_passes(
            [_grow_tree(features, max_depth, find_splits) for _ in parts], run_pass
        )
        for trees, tree in zip(models, new_trees, strict=True):
            trees.append(
                replace(tree, value=tree.value * settings.learning_rate)
                if trees
                else tree
            )

    warm_up_allocator()
    with thread_pool, ExitStack() as cleanup:
        cleanup.callback(broadcast_histogram_fn.destroy)
        checkpoint_rdd, checkpoint_iteration = None, 0
        for start in range(0, settings.boosted_trees, TREES_PER_CACHE):
            broadcast_trees = blocks.context.broadcast(
                _PickleByValue([trees[checkpoint_iteration:] for trees in models])
            )
            cleanup.callback(broadcast_trees.destroy)
            # Build each cache from the checkpoint rather than the previous cache to redistribute blocks across executors.
            # Otherwise, blocks concentrated on one executor would queue there on every pass.
            if checkpoint_rdd is None:
                scored_blocks = blocks.flatMap(
                    partial(_split_block_with_margins, broadcast_trees)
                )
            else:
                scored_blocks = checkpoint_rdd.mapPartitions(
                    partial(_update_margins, broadcast_trees)
                )
            cached = _GroupedBlockCache(
                {1: scored_blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)}
            )
            if start % (TREES_PER_CACHE * CACHES_PER_CHECKPOINT) == 0:
                scored_blocks.checkpoint()
                checkpoint_rdd, checkpoint_iteration = scored_blocks, start
            try:
                for iteration in range(
                    start, min(start + TREES_PER_CACHE, settings.boosted_trees)
                ):
                    add_trees(cached, iteration)
            finally:
                for cached_rdd in cached.values():
                    cached_rdd.unpersist()
    return [
        TreeEnsemble([tree.unbinned(bounds) for tree in trees], is_boosted=True)
        for trees in models
    ]


def _grow_tree(
    features: np.ndarray, max_depth: int, find_splits: Callable[..., Splits]
) -> Generator[TreeLevel, np.ndarray, Tree]:
    """Grow a regression tree level by level, yielding each level and receiving its histograms via `send`."""
    leaves = np.zeros(1, int)
    histograms = list((yield Tree.leaf(0.0), leaves))
    row_count, target_sum = histograms[0][:, 0].sum(axis=1)
    tree = Tree.leaf(target_sum / max(row_count, 1))
    while tree.depth < max_depth and len((splits := find_splits(histograms)).nodes):
        parents = leaves[splits.nodes]
        split_indices = np.arange(len(splits.nodes))
        leaves = len(tree.left) + np.arange(2 * len(split_indices))
        tree = tree.split(parents, features[splits.features], splits.bins, splits.means)
        if tree.depth < max_depth:
            smaller_sides = splits.sizes.argmin(axis=1)
            child_histograms = yield tree, leaves[2 * split_indices + smaller_sides]
            parent_histograms, histograms = [
                histograms[node] for node in splits.nodes
            ], []
            for remainder, child, is_right in zip(
                parent_histograms, child_histograms, smaller_sides, strict=True
            ):
                remainder -= child
                histograms += [remainder, child] if is_right else [child, remainder]
    return tree


def _aggregate_histograms(
    cached: _GroupedBlockCache,
    counter: Broadcast,
    step: tuple,
    asked: Mapping[int, TreeLevel],
) -> list[np.ndarray]:
    """Compute the requested leaf histograms for every model in `asked` in a single pass."""
    num_blocks = cached[1].getNumPartitions()
    leaf_counts = [len(leaves) for _, leaves in asked.values()]
    reduce_depth = 1 + int(log(num_blocks, MOST_HISTOGRAMS_PER_SUM))
    # With many leaves, split the models into groups. Each task reads more blocks but returns only its group's histograms.
    num_groups = min(
        len(asked), num_blocks, 2 ** int(log2(ceil(sum(leaf_counts) / LEAVES_PER_TEAM)))
    )
    requests = {model: (vars(tree), leaves) for model, (tree, leaves) in asked.items()}
    groups = [
        {model: requests[model] for model in group.tolist()}
        for group in np.array_split(list(asked), num_groups)
    ]
    task_histograms = cached[num_groups].mapPartitionsWithIndex(
        lambda *task: counter.value(step, groups, num_blocks // num_groups, *task)
    )
    totals = (
        reduce(_merged, task_histograms.collect())
        if reduce_depth == 1
        else task_histograms.treeReduce(_merged, reduce_depth)
    )
    model_offsets = (
        np.cumsum(group_counts)[:-1]
        for group_counts in np.array_split(leaf_counts, num_groups)
    )
    return [
        histograms
        for group, offsets in enumerate(model_offsets)
        for histograms in np.split(
            np.asarray(_deserialize_histograms(totals[group])), offsets
        )
    ]


def _compute_group_histograms(
    step: tuple,
    teams: Sequence[Mapping[int, tuple]],
    tasks_each: int,
    task: int,
    pieces: Iterator,
) -> Iterator[dict[int, np.ndarray]]:
    """Yield the histograms for this task's model group, keyed by group index.

    With a single group, each task has one block and needs no pooling. `step` holds the leading arguments
    of `_compute_block_histograms`. Trees are passed as field dicts to avoid pickling their class code.
    """
    group, (uncached_tree_fields, *sampling_args) = task // tasks_each, step
    uncached_trees = [
        [Tree(**fields) for fields in trees] for trees in uncached_tree_fields
    ]
    requests = {
        model: (Tree(**fields), leaves)
        for model, (fields, leaves) in teams[group].items()
    }
    if len(teams) > 1:
        yield {
            group: _serialize_histograms(
                _compute_pooled_histograms(
                    uncached_trees, *sampling_args, requests, _reassemble_blocks(pieces)
                )
            )
        }
    else:
        yield from (
            {
                group: _serialize_histograms(
                    _compute_block_histograms(
                        uncached_trees, *sampling_args, requests, *scored_block
                    )
                )
            }
            for scored_block in _reassemble_blocks(pieces)
        )


def _merged(
    one: dict[int, np.ndarray], other: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    return (
        one
        | other
        | {
            group: _serialize_histograms(
                _deserialize_histograms(one[group])
                + _deserialize_histograms(other[group])
            )
            for group in one
            if group in other
        }
    )


def _serialize_histograms(tally: PackedHistograms | np.ndarray) -> np.ndarray:
    """Return the underlying array, since returning one of this package's objects from a task also pickles its class code."""
    return tally.cells if isinstance(tally, PackedHistograms) else tally


def _deserialize_histograms(serialized: np.ndarray) -> PackedHistograms | np.ndarray:
    return PackedHistograms(serialized) if serialized.dtype == np.int64 else serialized


def _split_block_with_margins(
    models: Broadcast, block: BinnedBlock, earlier: np.ndarray | float = 0.0
) -> list:
    """Split a block into a header tuple of its non-bin fields and margins, followed by chunks of its bins.

    The margins are the base margins in `earlier` plus the predictions of the trees in `models`.
    """
    margins = np.full(block.members.shape, earlier)
    for model_margins, trees in zip(margins, models.value, strict=True):
        for tree in trees:
            model_margins += tree.values_by_node(block.bins)
    return [
        (block.number, block.labels, block.members, block.bins.shape, margins),
        *_split_bins(block.bins),
    ]


def _update_margins(models: Broadcast, pieces: Iterator) -> Iterator:
    for block, margins in _reassemble_blocks(pieces):
        yield from _split_block_with_margins(models, block, margins)


def _reassemble_blocks(pieces: Iterator) -> Iterator[tuple[BinnedBlock, np.ndarray]]:
    """Rebuild (block, margins) pairs from the output of `_split_block_with_margins`."""
    for partition_id, labels, members, shape, margins in pieces:
        bins = np.empty(shape, np.uint8)
        for chunk in _split_bins(bins):
            chunk[:] = next(pieces)
        yield BinnedBlock(partition_id, labels, bins, members), margins


def _split_bins(bins: np.ndarray) -> list[np.ndarray]:
    return np.array_split(bins, 1 + bins.nbytes // BYTES_PER_STRIP)


def _compute_block_histograms(
    uncached_trees: Sequence[Sequence[Tree]],
    features: np.ndarray,
    subsample_rate: float,
    seed_and_iteration: tuple[int, int],
    asked: Mapping[int, TreeLevel],
    block: BinnedBlock,
    cached_margins: np.ndarray,
) -> PackedHistograms | np.ndarray:
    """Compute one block's partial histograms for the leaves in `asked`."""
    rows, leaf_positions, targets = _entries(
        uncached_trees, subsample_rate, seed_and_iteration, asked, block, cached_margins
    )
    build_histograms = partial(
        _counted, block.bins, features, sum(len(leaves) for _, leaves in asked.values())
    )
    return reduce(
        add,
        (
            build_histograms(rows[batch], leaf_positions[batch], targets[batch])
            for batch in _batch_slices(len(rows))
        ),
    )


def _compute_pooled_histograms(
    uncached_trees: Sequence[Sequence[Tree]],
    features: np.ndarray,
    subsample_rate: float,
    seed_and_iteration: tuple[int, int],
    asked: Mapping[int, TreeLevel],
    blocks: Iterator[tuple[BinnedBlock, np.ndarray]],
) -> PackedHistograms | np.ndarray:
    """Compute the combined histograms of several `blocks`, pooling their rows because each has few rows per leaf."""
    num_leaves = sum(len(leaves) for _, leaves in asked.values())
    block_samples = []
    for block, margins in blocks:
        rows, leaf_positions, targets = _entries(
            uncached_trees, subsample_rate, seed_and_iteration, asked, block, margins
        )
        block_samples.append((_take_rows(block.bins, rows), leaf_positions, targets))
    if not block_samples:
        return PackedHistograms(
            np.zeros((num_leaves, len(features), NUM_BINS), np.int64)
        )
    bins, leaf_positions, targets = map(np.hstack, zip(*block_samples, strict=True))
    batches = _batch_slices(len(leaf_positions))
    return reduce(
        add,
        (
            _counted(
                bins[:, batch],
                features,
                num_leaves,
                None,
                leaf_positions[batch],
                targets[batch],
            )
            for batch in batches
        ),
    )


def _batch_slices(rows: int) -> list[slice]:
    """Return row slices small enough not to overflow a packed count. There is always at least one, even for zero rows."""
    return [
        slice(start, start + MOST_ROWS_PER_TALLY)
        for start in range(0, max(rows, 1), MOST_ROWS_PER_TALLY)
    ]


def _entries(
    uncached_trees: Sequence[Sequence[Tree]],
    subsample_rate: float,
    seed_and_iteration: tuple[int, int],
    asked: Mapping[int, TreeLevel],
    block: BinnedBlock,
    cached_margins: np.ndarray,
) -> list[np.ndarray]:
    """Return the row indices, leaf positions and targets of the block's sampled rows that reach the leaves in `asked`.

    The first tree fits the labels encoded as -1 or +1. Later trees fit the pseudo-residuals.
    """
    tune_worker_memory()
    (seed, iteration), entries, leaf_offset = seed_and_iteration, [], 0
    for model, (tree, leaves) in asked.items():
        subset_rows = np.flatnonzero(block.members[model])
        sampled_rows = subset_rows[
            np.random.default_rng([seed, iteration, block.number]).random(
                len(subset_rows)
            )
            < subsample_rate
        ]
        rows, leaf_positions = tree.rows_in(leaves, block.bins, sampled_rows)
        signed_labels = 2.0 * block.labels[rows] - 1
        margins = sum(
            (
                uncached_tree.values_of(block.bins, rows)
                for uncached_tree in uncached_trees[model]
            ),
            cached_margins[model, rows],
        )
        entries.append(
            (
                rows,
                leaf_offset + leaf_positions,
                (
                    4 * signed_labels / (1 + np.exp(2 * signed_labels * margins))
                    if iteration
                    else signed_labels
                ),
            )
        )
        leaf_offset += len(leaves)
    return list(map(np.concatenate, zip(*entries, strict=True)))


def _counted(
    bins: np.ndarray,
    features: np.ndarray,
    leaves: int,
    rows: RowIndices,
    places: np.ndarray,
    targets: np.ndarray,
) -> PackedHistograms:
    """Build packed histograms of `rows` by leaf position (`places`). One addition updates both the count and target sum."""
    quantized_targets = np.rint(targets / TARGET_UNIT)
    packed_cells = np.empty((leaves, len(features), NUM_BINS), np.int64)
    sum_weights = (
        _sum_weights_by_column_pair
        if len(places) >= leaves * PAIRS_FROM_ROWS
        else _sum_weights_by_column
    )
    leaf_offsets = (places * NUM_BINS).astype(
        np.min_scalar_type(leaves * NUM_BINS * NUM_BINS)
    )
    float_weights = quantized_targets + 2.0**SUM_BITS
    batch_size = 2 * ceil(VALUES_PER_BAND / 2 / max(len(places), bins.shape[1], 1))
    num_paired = len(features) // 2 * 2
    totals = np.zeros((len(features), leaves, NUM_BINS))
    for batch in (
        slice(start, min(start + batch_size, num_paired))
        for start in range(0, num_paired, batch_size)
    ):
        sum_weights(
            bins[features[batch]], rows, leaf_offsets, float_weights, totals[batch]
        )
    needs_int_fallback = totals.max(axis=(1, 2)) >= MOST_ROWS_PER_DOUBLE * 2.0**SUM_BITS
    needs_int_fallback[num_paired:] = True
    totals[needs_int_fallback] = 0
    for leaf, cells in enumerate(packed_cells):
        int_totals = totals[:, leaf].astype(np.int64)
        counts = (int_totals + 2 ** (SUM_BITS - 1)) >> SUM_BITS
        np.add((int_totals - (counts << SUM_BITS)) << COUNT_BITS, counts, out=cells)
    int_weights = (quantized_targets.astype(np.int64) << COUNT_BITS) + 1
    for feature_index in np.flatnonzero(needs_int_fallback).tolist():
        cells = np.zeros(leaves * NUM_BINS, np.int64)
        np.add.at(
            cells,
            (leaf_offsets + _take_rows(bins[features[feature_index]], rows)).astype(
                np.intp
            ),
            int_weights,
        )
        packed_cells[:, feature_index] = cells.reshape(leaves, NUM_BINS)
    return PackedHistograms(packed_cells)


def _sum_weights_by_column_pair(
    columns: np.ndarray,
    rows: RowIndices,
    starts: np.ndarray,
    weights: np.ndarray,
    totals: np.ndarray,
) -> None:
    """Write the summed `weights` of `rows` to `totals` by column, leaf and bin, using one joint histogram per column pair."""
    cells_per_column = totals[0].size
    ones = np.ones(NUM_BINS)
    joint_indices = np.multiply(columns[::2], cells_per_column, dtype=starts.dtype)
    joint_indices += columns[1::2]
    joint_indices = _take_rows(joint_indices, rows)
    joint_indices += starts
    # The (first bin, leaf, second bin) layout lets a single dot product marginalize out either bin axis.
    for cell_indices, first_totals, second_totals in zip(
        joint_indices, totals[::2], totals[1::2], strict=True
    ):
        joint_histogram = np.bincount(
            cell_indices, weights, NUM_BINS * cells_per_column
        )
        first_totals.T[:] = (
            joint_histogram.reshape(cells_per_column, NUM_BINS)
            .dot(ones)
            .reshape(NUM_BINS, -1)
        )
        ones.dot(
            joint_histogram.reshape(NUM_BINS, cells_per_column),
            out=second_totals.ravel(),
        )


def _sum_weights_by_column(
    columns: np.ndarray,
    rows: RowIndices,
    starts: np.ndarray,
    weights: np.ndarray,
    totals: np.ndarray,
) -> None:
    """Compute the same totals as `_sum_weights_by_column_pair`, using one histogram per column."""
    for cell_indices, column_totals in zip(
        _take_rows(columns, rows) + starts, totals.reshape(len(totals), -1), strict=True
    ):
        column_totals[:] = np.bincount(cell_indices, weights, len(column_totals))


def _take_rows(columns: np.ndarray, rows: RowIndices) -> np.ndarray:
    """Select `rows` from each column. Indices are always in range, and `mode="wrap"` is twice as fast as bounds checking."""
    return columns if rows is None else columns.take(rows, axis=-1, mode="wrap")
