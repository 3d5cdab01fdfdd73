"""Utilities for small matrices: per-batch sparse matrices, distributed sums and Arrow conversions."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Per-partition matrices are split into blocks of this many elements, which are reduced in parallel.
CELLS_PER_BLOCK = 50_000
# Eigenvalues below this fraction of the largest are treated as numerical noise.
RANK_TOLERANCE = 1e-11
# Dense multiplication is faster for columns that are non-zero in more than this fraction of rows.
MIN_DENSE_FRACTION = 0.06
MATMUL_THREADS = 4


@dataclass(frozen=True)
class SparseRowMatrix:
    """A sparse matrix with `height` rows in coordinate (COO) format, with entries sorted by row."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` by row, given one value per non-zero entry."""
        return np.bincount(self.rows, values, self.height)

    def normalised(self, column_weights: np.ndarray) -> Self:
        """Scale each column by its weight, then L2-normalise each row."""
        weighted = self.values * column_weights[self.columns]
        return replace(
            self, values=weighted / np.sqrt(self.row_sums(weighted**2))[self.rows]
        )

    def transposed(self, num_cols: int) -> Self:
        """Return the transpose of this matrix."""
        order = np.argsort(self.columns, kind="stable")
        return SparseRowMatrix(
            num_cols, self.columns[order], self.rows[order], self.values[order]
        )

    def add_half_gram(self, half_gram: np.ndarray) -> None:
        """Update square `half_gram` in place so that `half_gram + half_gram.T` increases by these rows' Gram matrix."""
        num_cols = len(half_gram)
        is_dense_col = (
            np.bincount(self.columns, minlength=num_cols)
            > MIN_DENSE_FRACTION * self.height
        )
        dense_mask = is_dense_col[self.columns]
        dense = np.zeros((self.height, is_dense_col.sum()))
        dense[
            self.rows[dense_mask], is_dense_col.cumsum()[self.columns[dense_mask]] - 1
        ] = self.values[dense_mask]
        rows = self.rows[~dense_mask]
        columns = self.columns[~dense_mask]
        values = self.values[~dense_mask]
        dense_products = (
            SparseRowMatrix(self.height, rows, columns, values).transposed(num_cols)
            @ dense
        )
        dense_products[is_dense_col] = dense.T @ dense / 2
        half_gram[is_dense_col] += dense_products.T

        # Multiply each sparse entry by itself and by later entries in its row. Iterate by column for cache locality.
        half_gram[np.diag_indices(num_cols)] += (
            np.bincount(columns, values**2, num_cols) / 2
        )
        remaining_in_row = (
            np.searchsorted(rows, rows, "right") - np.arange(len(rows)) - 1
        )
        order = columns.argsort(kind="stable")
        for column, entry_indices in enumerate(
            np.split(order, np.searchsorted(columns[order], np.arange(1, num_cols)))
        ):
            pair_counts = remaining_in_row[entry_indices]
            pair_indices = (
                entry_indices + 1 + pair_counts - pair_counts.cumsum()
            ).repeat(pair_counts)
            pair_indices += np.arange(len(pair_indices))
            np.add.at(
                half_gram[column],
                columns[pair_indices],
                values[pair_indices] * values[entry_indices].repeat(pair_counts),
            )

    def __matmul__(self, matrix: np.ndarray) -> np.ndarray:
        # Multiply row by row so that identical rows give identical results regardless of batch composition.
        row_offsets = np.searchsorted(self.rows, np.arange(self.height + 1)).tolist()
        product = np.empty((self.height, matrix.shape[1]))
        for row, (start, end) in enumerate(pairwise(row_offsets)):
            product[row] = self.values[start:end] @ matrix[self.columns[start:end]]
        return product


def sum_batch_matrices(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply `batch_fn` to each record batch of `df` and sum the matrices it yields."""
    return sum_partition_arrays(
        df,
        lambda batches: sum(
            (matrix for batch in batches for matrix in batch_fn(batch)), np.zeros(shape)
        ),
    ).reshape(shape)


def sum_partition_arrays(
    df: DataFrame, partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray]
) -> np.ndarray:
    """Apply `partition_fn` to each partition of `df` and return the flattened element-wise sum.

    Only the final sum is collected to the driver, so the collect cost is independent of the partition count.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = partition_fn(batches).ravel()
        for start in range(0, partial_sums.size, CELLS_PER_BLOCK):
            yield pa.record_batch(
                {
                    "block": [start],
                    "sums": [partial_sums[start : start + CELLS_PER_BLOCK].tobytes()],
                }
            )

    def merge_partial_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = sum(
            np.frombuffer(buffer)
            for batch in batches
            for buffer in batch["sums"].to_pylist()
        )
        yield pa.record_batch({"block": [key[0].as_py()], "sums": [sums.tobytes()]})

    schema = "block bigint, sums binary"
    block_sums_df = (
        df.mapInArrow(compute_partial_sums, schema)
        .groupBy("block")
        .applyInArrow(merge_partial_sums, schema)
    )
    return np.frombuffer(
        b"".join(collect_sorted(block_sums_df, "block")["sums"].to_pylist())
    )


def product_in_bands(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute `left @ right` in parallel row blocks, since Spark applications usually limit BLAS to one thread."""
    with ThreadPoolExecutor(MATMUL_THREADS) as pool:
        return np.vstack(
            list(
                pool.map(
                    lambda row_block: row_block @ right,
                    np.array_split(left, MATMUL_THREADS),
                )
            )
        )


def compute_significant_eigenpairs(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return eigenvalues and eigenvectors in descending eigenvalue order, dropping those below the rank tolerance."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    significant_indices = np.flatnonzero(
        eigenvalues > RANK_TOLERANCE * eigenvalues.max(initial=0)
    )[::-1]
    return eigenvalues[significant_indices], eigenvectors[:, significant_indices]


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def to_matrix(list_array: pa.ChunkedArray, num_cols: int) -> np.ndarray:
    """Convert Arrow lists of length `num_cols` to a float64 matrix with one row per list."""
    return (
        list_array.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, num_cols)
    )


def collect_sorted(df: DataFrame, sort_col: str) -> pa.Table:
    """Collect a small DataFrame, such as a fitted transformer's parameters, as an Arrow table sorted by `sort_col`."""
    return df.toArrow().sort_by(sort_col)
