"""Exact top-k inner product search using column-wise branch and bound (de Vries et al., 2002).

Queries and candidates are hash-partitioned into blocks, and each pair of blocks is a bounded unit of
work with candidates in columnar layout. Scores are accumulated a few dimensions at a time, and a pair
is pruned once the upper bound from its residual norms shows it cannot reach the query's top k.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from presslake.llm.arrays import expand_counts

VALUES_PER_BLOCK = 2 * 1024**2
MIN_CANDIDATES_PER_BLOCK = 4096
DIMENSIONS_PER_STEP = 16
QUERIES_PER_BATCH = 64
CANDIDATES_PER_BATCH = 1024
SPARSE_DENSITY_THRESHOLD = 1 / 32
INT64_LIMITS = np.iinfo(np.int64)


def quantise_vector(vector: Column | str, scale: int) -> Column:
    """Quantise each component x to floor(scale * x); return null for a null vector or any null or non-finite x."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    skip_own_id: bool = True,
    values_per_block: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return up to `k` highest-scoring candidates per query as (query_id, rank, vec_id, score).

    Ids and components are integers, so scores are exact, but are clamped to the int64 range. Ties are
    broken by ascending id. Rows with a null id, vector or component are excluded. Shorter vectors are
    zero-padded. Queries are deduplicated; candidates are not. Other columns are ignored.
    `values_per_block` limits memory per task and does not affect the result.
    """
    queries = (
        _select_valid_vectors(queries, id_column, vector_column)
        .distinct()
        .withColumn("variant", xxhash64("vector"))
    )
    candidates = _select_valid_vectors(candidates, id_column, vector_column)
    (num_queries, query_dim), (num_candidates, candidate_dim) = (
        df.agg(count("*"), F.max(size("vector"))).first()
        for df in (queries, candidates)
    )
    rows_per_block = max(
        1, values_per_block // max(query_dim or 1, candidate_dim or 1, k)
    )
    num_query_blocks = 1 + num_queries // rows_per_block
    cores_per_query_block = (
        candidates.sparkSession.sparkContext.defaultParallelism // num_query_blocks
    )
    num_candidate_blocks = max(
        1 + num_candidates // rows_per_block,
        min(cores_per_query_block, num_candidates // MIN_CANDIDATES_PER_BLOCK),
    )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_tile(query_block, candidate_block, k, skip_own_id)

    left = _replicate_to_tiles(
        queries,
        "query_block",
        num_query_blocks,
        "candidate_block",
        num_candidate_blocks,
    )
    right = _replicate_to_tiles(
        candidates,
        "candidate_block",
        num_candidate_blocks,
        "query_block",
        num_query_blocks,
    )
    local_top_k_df = left.cogroup(right).applyInArrow(
        search, "query_id long, variant long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "variant").orderBy(desc("score"), "vec_id")
    )
    return local_top_k_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = df.select(
        df[id_column].cast("long").alias("id"),
        df[vector_column].cast("array<long>").alias("vector"),
    )
    return df.filter(col("id").isNotNull() & forall("vector", lambda x: x.isNotNull()))


def _replicate_to_tiles(
    df: DataFrame,
    block_column: str,
    num_blocks: int,
    other_block_column: str,
    num_other_blocks: int,
):
    """Hash-partition rows into blocks, replicate them for each block on the other side, and group by block pair."""
    df = df.withColumn(
        block_column, pmod(xxhash64("id", "vector"), lit(num_blocks)).cast("int")
    )
    df = df.withColumn(
        other_block_column, explode(sequence(lit(0), lit(num_other_blocks - 1)))
    )
    return df.groupBy("query_block", "candidate_block")


class Columns(NamedTuple):
    """Vectors in columnar layout: `values` has a row per dimension, `left_over` a row of residual norms per step."""

    values: np.ndarray
    left_over: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "Columns":
        squared_norms = np.add.reduceat(
            values.astype(float) ** 2, range(0, len(values), DIMENSIONS_PER_STEP)
        )
        residual_squared_norms = np.cumulative_sum(
            squared_norms[::-1], axis=0, include_initial=True
        )[-2::-1]
        return cls(values, np.sqrt(residual_squared_norms) * (1 + 1e-9))

    def part(self, vector_slice: slice) -> "Columns":
        return Columns(self.values[:, vector_slice], self.left_over[:, vector_slice])


def find_pairs_meeting_threshold(
    queries: Columns, candidates: Columns, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return (query indices, candidate indices, scores) for all pairs scoring at least their query's threshold.

    By the Cauchy-Schwarz inequality, the remaining dimensions add at most the product of the residual
    norms. Scoring uses a dense matrix until most pairs are pruned, then switches to a sparse pair list.
    """
    steps = enumerate(
        slice(start, start + DIMENSIONS_PER_STEP)
        for start in range(0, len(queries.values), DIMENSIONS_PER_STEP)
    )
    scores = 0
    for step, dimensions in steps:
        scores = scores + queries.values[dimensions].T @ candidates.values[dimensions]
        is_active = thresholds[:, None] - scores <= np.outer(
            queries.left_over[step], candidates.left_over[step]
        )
        if np.count_nonzero(is_active) < SPARSE_DENSITY_THRESHOLD * is_active.size:
            break
    query_idx, candidate_idx = np.divmod(np.flatnonzero(is_active), is_active.shape[1])
    scores = scores[query_idx, candidate_idx]
    for step, dimensions in steps:
        scores = scores + (
            queries.values[dimensions, query_idx]
            * candidates.values[dimensions, candidate_idx]
        ).sum(axis=0)
        is_active = (
            thresholds[query_idx] - scores
            <= queries.left_over[step, query_idx]
            * candidates.left_over[step, candidate_idx]
        )
        query_idx = query_idx[is_active]
        candidate_idx = candidate_idx[is_active]
        scores = scores[is_active]
    return query_idx, candidate_idx, scores


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    candidates = candidates.sort_by("id")
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    query_vectors, candidate_vectors = _to_columnar(
        queries["vector"], candidates["vector"]
    )
    results = [np.zeros((3, 0), np.int64)]
    for start in range(0, len(query_ids), QUERIES_PER_BATCH):
        batch = slice(start, start + QUERIES_PER_BATCH)
        query_idx, candidate_idx, scores = _select_top_k(
            query_vectors.part(batch),
            candidate_vectors,
            k,
            query_ids[batch] if skip_own_id else None,
            candidate_ids,
        )
        results.append(
            np.stack(
                [
                    start + query_idx,
                    candidate_idx,
                    np.clip(scores, INT64_LIMITS.min, INT64_LIMITS.max).astype(
                        np.int64
                    ),
                ]
            )
        )
    query_idx, candidate_idx, scores = np.hstack(results)
    variants = queries["variant"].to_numpy()[query_idx]
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "variant": variants,
            "vec_id": candidate_ids[candidate_idx],
            "score": scores,
        }
    )


def _select_top_k(
    queries: Columns,
    candidates: Columns,
    k: int,
    excluded_ids: np.ndarray | None,
    candidate_ids: np.ndarray,
) -> list:
    """Select the top k candidates per query. Candidates must be sorted by ascending id so ties go to the lower id."""
    thresholds = np.full(queries.values.shape[1], -np.inf, queries.values.dtype)
    top_k, start = [np.zeros(0, np.int64), np.zeros(0, np.int64), thresholds[:0]], 0
    while start < len(candidate_ids):
        # Keep early batches small because their pruning thresholds are the loosest.
        end = start + min(CANDIDATES_PER_BATCH, 3 * start + 4 * k + 1)
        query_idx, candidate_idx, scores = find_pairs_meeting_threshold(
            queries, candidates.part(slice(start, end)), thresholds
        )
        allowed = (
            slice(None)
            if excluded_ids is None
            else excluded_ids[query_idx] != candidate_ids[start + candidate_idx]
        )
        merged = [
            np.append(old, new[allowed])
            for old, new in zip(
                top_k, (query_idx, start + candidate_idx, scores), strict=True
            )
        ]
        order = np.lexsort((-merged[2], merged[0]))
        _, rank = expand_counts(np.bincount(merged[0]))
        top_k, kth_idx = [column[order[rank < k]] for column in merged], order[
            rank == k - 1
        ]
        thresholds[merged[0][kth_idx]] = merged[2][kth_idx] + 1
        start = end
    return top_k


def _to_columnar(
    queries: pa.ChunkedArray, candidates: pa.ChunkedArray
) -> list[Columns]:
    """Convert both inputs to columnar layout, highest-energy dimensions first, using doubles if all sums stay exact."""
    arrays = [vectors.combine_chunks() for vectors in (queries, candidates)]
    lengths = [vectors.value_lengths().to_numpy() for vectors in arrays]
    matrices = [
        np.zeros(
            (max(sizes.max(initial=1) for sizes in lengths), len(vectors)), np.int64
        )
        for vectors in arrays
    ]
    for matrix, vectors, vector_lengths in zip(matrices, arrays, lengths, strict=True):
        matrix.T[np.arange(len(matrix)) < vector_lengths[:, None]] = (
            vectors.flatten().to_numpy()
        )
    query_squares, candidate_squares = (
        matrix.astype(float) ** 2 for matrix in matrices
    )
    exact_dtype = (
        float
        if query_squares.sum(axis=0).max(initial=1)
        * candidate_squares.sum(axis=0).max(initial=1)
        < 2.0**100
        else object
    )
    order = np.argsort(
        -query_squares.sum(axis=1) * candidate_squares.sum(axis=1), kind="stable"
    )
    return [Columns.of(matrix[order].astype(exact_dtype)) for matrix in matrices]
