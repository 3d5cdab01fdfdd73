"""Fit multiple regularized logistic regressions on the same principal components in shared passes.

The components are centered and uncorrelated, so a quarter of each one's variance bounds the curvature
of the mean log loss. This gives safe step sizes without a line search for accelerated proximal gradient
descent (FISTA; Beck and Teboulle, 2009) with adaptive restart (O'Donoghue and Candès, 2015).
"""

from collections.abc import Iterator
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

# Convergence threshold for the gradient of the mean objective, per standard deviation of each component.
TOLERANCE = 1e-7
BLOCK_SIZE_BYTES = 512 * 1024


def fit_models_jointly(
    rows: DataFrame,
    variances: np.ndarray,
    component_counts: np.ndarray,
    l1: np.ndarray,
    l2: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Fit on `label` and `components`, returning one column per model: its weights, then its unpenalized intercept.

    Model `i` uses the first `component_counts[i]` components. It minimizes the mean log loss plus `l1[i]`
    times the L1 norm of its weights plus `l2[i]` times half their squared L2 norm.
    """
    num_components = len(variances)
    num_models = len(component_counts)
    active_mask = np.vstack(
        [
            np.arange(num_components)[:, None] < component_counts,
            np.ones(num_models, bool),
        ]
    )
    curvature = np.append(variances, 1)[:, None] / 4
    penalty_mask = np.append(np.ones(num_components), 0)[:, None]
    weights = np.zeros(active_mask.shape)
    lookahead = np.zeros(active_mask.shape)
    steps_since_restart = np.zeros(num_models)
    blocks = _to_matrix_blocks(rows, num_components).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        num_rows = blocks.map(len).sum()
        for _ in range(max_iterations):
            prox_input = (
                curvature * lookahead
                - _aggregate_gradients(blocks, lookahead) / num_rows
            )
            new_weights = (
                active_mask
                * np.sign(prox_input)
                * np.maximum(np.abs(prox_input) - penalty_mask * l1, 0)
                / (curvature + penalty_mask * l2)
            )
            prox_step, weight_delta, weights = (
                new_weights - lookahead,
                new_weights - weights,
                new_weights,
            )
            if np.abs(prox_step * np.sqrt(curvature) / 2).max() <= TOLERANCE:
                break
            steps_since_restart = np.where(
                (curvature * prox_step * weight_delta).sum(axis=0) < 0,
                0,
                steps_since_restart + 1,
            )
            lookahead = (
                weights + steps_since_restart / (steps_since_restart + 3) * weight_delta
            )
    finally:
        blocks.unpersist()
    return weights


def _to_matrix_blocks(rows: DataFrame, num_components: int) -> RDD:
    """Convert rows to an RDD of matrices whose columns are the components, a constant 1 for the intercept, and the label."""
    rows_per_block = 1 + BLOCK_SIZE_BYTES // (8 * num_components)

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(start, rows_per_block)
            for batch in batches
            for start in range(0, len(batch), rows_per_block)
        ):
            components = (
                chunk["components"].flatten().to_numpy().reshape(-1, num_components)
            )
            block = np.column_stack(
                [components, np.ones(len(chunk)), chunk["label"].to_numpy()]
            )
            yield pa.record_batch({"block": [block.tobytes()]})

    return rows.mapInArrow(pack_blocks, "block binary").rdd.map(
        lambda row: np.frombuffer(row.block).reshape(-1, num_components + 2)
    )


def _aggregate_gradients(blocks: RDD, weights: np.ndarray) -> np.ndarray:
    def compute_block_gradients(block: np.ndarray) -> np.ndarray:
        design_matrix = block[:, :-1]
        labels = block[:, -1:]
        return design_matrix.T @ (
            (1 + np.tanh(design_matrix @ weights / 2)) / 2 - labels
        )

    return blocks.map(compute_block_gradients).reduce(add)
