"""Shared utilities for large-scale tree learners: uint8 feature binning, split search and tree structures."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, fields, replace
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, spark_partition_id

from presslake.features.matrices import collect_sorted
from presslake.models.training_set import VECTOR, TrainingSet, membership_flags

# As in Spark ML, bin bounds are quantiles of a sample of about BIN_SAMPLE_ROWS rows. All rows are then binned for training.
NUM_BINS = 32
BIN_SAMPLE_ROWS = 10_000
# Smaller reductions in squared error are just floating-point noise.
MIN_SPLIT_GAIN = 1e-9
# Approximate number of histogram cells per split search batch, sized to fit in the CPU cache.
CELLS_PER_SEARCH = 32_768

_CUMSUM_MATRIX = np.triu(np.ones((NUM_BINS, NUM_BINS)))


class BinnedBlock(NamedTuple):
    """One partition's `labels`, `bins` of shape (features, rows) and `members` flags of shape (subsets, rows).

    `number` is the partition ID and is used to seed random sampling.
    """

    number: int
    labels: np.ndarray
    bins: np.ndarray
    members: np.ndarray

    @classmethod
    def unpacked(
        cls, partition_id: int, labels: bytes, bins: bytes, members: bytes
    ) -> Self:
        """Deserialize a block from a row produced by `binned_blocks`."""
        matrices = (
            np.frombuffer(packed, np.uint8).reshape(-1, len(labels))
            for packed in (bins, members)
        )
        return cls(partition_id, np.frombuffer(labels, np.uint8), *matrices)


class Splits(NamedTuple):
    """Best split per splittable node: its feature, the last bin that goes left, and each child's size and mean target."""

    nodes: np.ndarray
    features: np.ndarray
    bins: np.ndarray
    sizes: np.ndarray
    means: np.ndarray


@dataclass(frozen=True, eq=False)
class Tree:
    """Array-backed decision tree. A row moves to `left`, or to `left + 1` if its feature exceeds the threshold.

    Leaves point to themselves. During training, thresholds are bin indices.
    """

    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    @classmethod
    def leaf(cls, value: float) -> Self:
        """Create a single-leaf tree that predicts `value` for every row."""
        return cls(
            0,
            np.zeros(1, np.int32),
            np.full(1, NUM_BINS - 1, np.uint8),
            np.zeros(1, np.int32),
            np.array([value]),
        )

    def split(
        self,
        nodes: np.ndarray,
        features: np.ndarray,
        bins: np.ndarray,
        values: np.ndarray,
    ) -> Self:
        """Return a copy with each leaf in `nodes` split in two. The new leaves are appended and predict `values`."""
        leaves = len(self.left) + np.arange(2 * len(nodes), dtype=np.int32)
        feature = np.append(self.feature, np.zeros_like(leaves))
        left = np.append(self.left, leaves)
        threshold = np.append(
            self.threshold, np.full(len(leaves), NUM_BINS - 1, np.uint8)
        )
        feature[nodes], threshold[nodes], left[nodes] = features, bins, leaves[::2]
        return Tree(
            self.depth + 1, feature, threshold, left, np.append(self.value, values)
        )

    def unbinned(self, bounds: np.ndarray) -> Self:
        """Return a copy with thresholds converted from bin indices to raw feature values."""
        return replace(self, threshold=bounds[self.feature, self.threshold])

    def leaves_of(self, columns: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the leaf index for each of `rows` in a (features, rows) matrix."""
        if columns.flags.f_contiguous:
            flat_values = columns.T.ravel()
            feature_offsets = self.feature.astype(np.intp)
            row_offsets = rows * len(columns)
        else:
            flat_values = columns.ravel()
            feature_offsets = self.feature.astype(np.intp) * columns.shape[1]
            row_offsets = rows
        nodes = np.zeros(len(rows), np.intp)
        left = self.left.astype(np.intp)
        # Node indices are always in range, and mode="wrap" is twice as fast as bounds checking.
        for _ in range(self.depth):
            values = flat_values.take(
                feature_offsets.take(nodes, mode="wrap") + row_offsets
            )
            nodes = left.take(nodes, mode="wrap") + (
                values > self.threshold.take(nodes, mode="wrap")
            )
        return nodes

    def rows_in(
        self, leaves: np.ndarray, columns: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `rows` that reach one of `leaves`, and the position of each row's leaf within `leaves`."""
        position_by_node = np.full(len(self.left), -1)
        position_by_node[leaves] = np.arange(len(leaves))
        leaf_positions = position_by_node[self.leaves_of(columns, rows)]
        return rows[leaf_positions >= 0], leaf_positions[leaf_positions >= 0]

    def values_of(
        self, columns: np.ndarray, rows: np.ndarray | None = None
    ) -> np.ndarray:
        """Return predictions for `rows`, or for all rows if `rows` is None."""
        return self.value[
            self.leaves_of(
                columns, np.arange(columns.shape[1]) if rows is None else rows
            )
        ]

    def values_by_node(self, columns: np.ndarray) -> np.ndarray:
        """Predict all rows with one vectorized comparison per node. Equivalent to `values_of`, but faster for small trees."""
        nodes = np.zeros(columns.shape[1], np.min_scalar_type(len(self.left)))
        for node in np.flatnonzero(self.left != np.arange(len(self.left))).tolist():
            left_offset = nodes.dtype.type(self.left[node] - node)
            goes_right = columns[self.feature[node]] > self.threshold[node]
            nodes += (nodes == node).view(np.uint8) * (
                left_offset + goes_right.view(np.uint8)
            )
        return self.value.take(nodes)


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """Ensemble whose tree predictions sum to half the log-odds if `is_boosted`, and otherwise average to the probability."""

    trees: Sequence[Tree]
    is_boosted: bool
    uid: str = field(default_factory=lambda: uuid.uuid4().hex)

    def probability(self) -> Column:
        """Return the predicted probability that each row's feature vector belongs to a real article."""
        broadcast_trees = self.shared_trees
        is_boosted = self.is_boosted

        @arrow_udf("double")
        def tree_probability(vectors: pa.Array) -> pa.Array:
            columns = to_feature_matrix(vectors)
            prediction_sum = sum(
                tree.values_of(columns) for tree in broadcast_trees.value
            )
            return pa.array(
                1 / (1 + np.exp(-2 * prediction_sum))
                if is_boosted
                else prediction_sum / len(broadcast_trees.value)
            )

        return tree_probability(vector_to_array(VECTOR))

    @cached_property
    def shared_trees(self) -> Broadcast:
        """Broadcast of the trees, cached so each executor receives them only once."""
        return SparkSession.active().sparkContext.broadcast(self.trees)

    def save(self, path: str) -> None:
        """Write the ensemble as Parquet, one row per tree, to the new folder `path`."""
        num_trees = len(self.trees)
        columns = {
            tree_field.name: [getattr(tree, tree_field.name) for tree in self.trees]
            for tree_field in fields(Tree)
        }
        columns |= {
            "tree": range(num_trees),
            "is_boosted": [self.is_boosted] * num_trees,
            "uid": [self.uid] * num_trees,
        }
        SparkSession.active().createDataFrame(pa.table(columns)).write.parquet(path)

    @classmethod
    def load(cls, path: str) -> Self:
        """Load an ensemble written to `path` by `save`."""
        table = collect_sorted(SparkSession.active().read.parquet(path), "tree")
        field_arrays = (
            table[tree_field.name].to_numpy() for tree_field in fields(Tree)
        )
        return cls(
            list(map(Tree, *field_arrays)),
            table["is_boosted"][0].as_py(),
            table["uid"][0].as_py(),
        )


def to_feature_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length Arrow lists to a (features, rows) matrix."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1).T


def compute_bin_bounds(train: TrainingSet, seed: int) -> np.ndarray:
    """Compute each feature's upper bin bounds as midpoints between sampled values, padding unused bins with infinity."""

    def compute_feature_bounds(column: np.ndarray) -> np.ndarray:
        values, counts = np.unique(column, return_counts=True)
        cut_indices = np.arange(len(values) - 1)
        if len(values) > NUM_BINS:
            quantile_indices = np.searchsorted(
                counts.cumsum(), np.arange(1, NUM_BINS) * len(column) / NUM_BINS
            )
            cut_indices = np.unique(quantile_indices.clip(max=cut_indices[-1]))
        return np.pad(
            (values[cut_indices] + values[cut_indices + 1]) / 2,
            (0, NUM_BINS - len(cut_indices)),
            constant_values=np.inf,
        )

    sample = train.rows.sample(min(1.0, BIN_SAMPLE_ROWS / train.size), seed).select(
        vector_to_array(VECTOR)
    )
    return np.array(
        [
            compute_feature_bounds(column)
            for column in to_feature_matrix(sample.toArrow()[0].combine_chunks())
        ]
    )


def assign_bins(columns: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Bin a (features, rows) matrix. A value's bin index is the number of its feature's `bounds` that it exceeds."""
    above_bound_masks = (
        np.ascontiguousarray(column) > upper[:, None]
        for column, upper in zip(columns, bounds, strict=True)
    )
    return np.array(
        [mask.view(np.uint8).sum(axis=0, dtype=np.uint8) for mask in above_bound_masks]
    )


def binned_blocks(
    train: TrainingSet, bounds: np.ndarray, parts: Sequence[TrainingSet] = ()
) -> DataFrame:
    """Build one serialized `BinnedBlock` per partition. Block size is bounded by the training set's partition size."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, bins, members = [], [], []
        for batch in batches:
            labels.append(batch["label"].to_numpy().astype(np.uint8))
            bins.append(assign_bins(to_feature_matrix(batch["x"]), bounds))
            members.append(to_feature_matrix(batch["members"]).astype(np.uint8))
        if labels:
            packed = [
                [np.hstack(chunks).tobytes()] for chunks in (labels, bins, members)
            ]
            yield pa.record_batch(packed, ["labels", "bins", "members"])

    rows = train.rows.select(
        "label", vector_to_array(VECTOR).alias("x"), membership_flags(parts or [train])
    )
    blocks = rows.mapInArrow(
        pack_partition, "labels binary, bins binary, members binary"
    )
    return blocks.select(spark_partition_id().alias("number"), "*")


def best_splits(
    histograms: Sequence[np.ndarray], least_rows: int, each: Callable = map
) -> Splits:
    """Find the split per node that most reduces squared error, which is equivalent to Gini impurity for binary labels.

    `histograms` holds each node's row counts followed by its target sums, by feature and bin.
    When there are many nodes, they are searched in batches using `each`, which can be a thread pool's `map`.
    """
    batch_size = 1 + CELLS_PER_SEARCH // histograms[0].size
    starts = range(0, len(histograms), batch_size)
    each = each if len(histograms) > 2 * batch_size else map
    batch_splits = each(
        lambda start: _find_splits_from_histograms(
            start, histograms[start : start + batch_size], least_rows
        ),
        starts,
    )
    return Splits(*map(np.concatenate, zip(*batch_splits, strict=True)))


def _find_splits_from_histograms(
    node_offset: int, histograms: Sequence[np.ndarray], least_rows: int
) -> Splits:
    # Multiplying by an upper triangular matrix of ones is several times faster than `cumsum`.
    cumulative = (np.reshape(histograms, (-1, NUM_BINS)) @ _CUMSUM_MATRIX).reshape(
        len(histograms), 2, -1
    )
    left_counts = cumulative[:, 0]
    left_sums = cumulative[:, 1]
    total_counts = left_counts[:, -1:]
    total_sums = left_sums[:, -1:]
    gains = left_sums * total_counts
    scratch = total_sums * left_counts
    gains -= scratch
    gains *= gains
    np.subtract(total_counts, left_counts, out=scratch)
    scratch *= left_counts
    scratch *= total_counts
    np.copyto(
        scratch,
        np.inf,
        where=(left_counts < max(least_rows, 1))
        | (left_counts > total_counts - max(least_rows, 1)),
    )
    gains /= scratch
    best_indices = gains.argmax(axis=1)
    nodes = np.flatnonzero(
        gains[np.arange(len(best_indices)), best_indices] > MIN_SPLIT_GAIN
    )
    left_stats = cumulative[nodes, :, best_indices[nodes]]
    child_stats = np.stack([left_stats, cumulative[nodes, :, -1] - left_stats], axis=-1)
    return Splits(
        node_offset + nodes,
        *np.divmod(best_indices[nodes], NUM_BINS),
        child_stats[:, 0],
        child_stats[:, 1] / child_stats[:, 0],
    )
