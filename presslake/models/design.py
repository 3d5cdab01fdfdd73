"""Cached design matrix shared by linear models, each trained on its own standardised subset of the rows."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from presslake.features.matrices import sum_partition_arrays
from presslake.models.binned import to_feature_matrix
from presslake.models.scorers import LinearModel
from presslake.models.training_set import VECTOR, TrainingSet, membership_flags
from presslake.models.workers import tune_worker_memory
from presslake.operators.sizing import cached

# Rows are cached between passes in blocks of about this size, which the JVM transfers as raw bytes.
BLOCK_SIZE_BYTES = 256 * 1024
BLOCKS_PER_CHUNK = 64


class Scaling(NamedTuple):
    """Standardisation parameters for one subset. Weights apply to standardised features, with the intercept last."""

    mean: np.ndarray
    scale: np.ndarray

    def unscaled(self, weights: np.ndarray) -> np.ndarray:
        """Convert `weights` to the original feature scale, preserving the margins."""
        coefficients = weights[:-1] * self.scale
        return np.append(coefficients, weights[-1] - coefficients @ self.mean)

    def model(self, weights: np.ndarray) -> LinearModel:
        """Build a model on the original feature scale from standardised `weights`."""
        *coefficients, intercept = self.unscaled(weights).tolist()
        return LinearModel(coefficients, intercept)

    def gram(
        self, features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
    ) -> np.ndarray:
        """Compute the weighted Gram matrix of the columns [standardised `features`, 1, `targets`]."""
        augmented = np.empty((len(features), len(self.mean) + 2))
        np.subtract(features, self.mean, out=augmented[:, :-2])
        augmented[:, :-2] *= self.scale
        augmented[:, -2], augmented[:, -1] = 1, targets
        if (sample_weights < 0).any():
            return augmented.T @ (augmented * sample_weights[:, None])
        augmented *= np.sqrt(sample_weights)[:, None]
        return augmented.T @ augmented


class Chunk(NamedTuple):
    """Features and labels for a batch of rows, with one membership mask per subset in `members`."""

    values: np.ndarray
    labels: np.ndarray
    members: np.ndarray

    def margins(self, unscaled_weights: np.ndarray) -> np.ndarray:
        """Compute the margins for each weight vector; a positive margin means the row is classified correctly."""
        return (unscaled_weights[:, :-1] @ self.values.T + unscaled_weights[:, -1:]) * (
            2 * self.labels - 1
        )


@dataclass(frozen=True)
class DesignMatrix:
    """Cached row `blocks` and the standardisation parameters of each training subset."""

    blocks: DataFrame
    scalings: Sequence[Scaling]

    @property
    def size(self) -> int:
        """The number of model weights, including the intercept."""
        return len(self.scalings[0].mean) + 1

    def summed(
        self, matrix_fn: Callable[[Chunk], Iterable[np.ndarray]], num_matrices: int
    ) -> Iterator[np.ndarray]:
        """Sum each matrix from `matrix_fn` over all chunks in one pass.

        The matrices are square, of order `size` + 1. Only their upper triangles are collected, then mirrored.
        """
        num_features, dim = self.size - 1, self.size + 1

        def sum_upper_triangles(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            tune_worker_memory()
            sums = np.zeros((num_matrices, dim, dim))
            packed = (
                row
                for batch in batches
                for row in zip(batch["block"], batch["height"].to_pylist(), strict=True)
            )
            for blocks in batched(packed, BLOCKS_PER_CHUNK):
                rows = np.vstack(
                    [
                        np.frombuffer(block.as_buffer()).reshape(height, -1)
                        for block, height in blocks
                    ]
                )
                chunk = Chunk(
                    rows[:, :num_features],
                    rows[:, num_features].astype(int),
                    rows[:, num_features + 1 :].T > 0,
                )
                for total, matrix in zip(sums, matrix_fn(chunk), strict=True):
                    total += matrix
            upper_mask = np.tri(dim, dtype=bool).T
            return np.array([total[upper_mask] for total in sums])

        upper_mask = np.tri(dim, dtype=bool).T
        for triangle in sum_partition_arrays(self.blocks, sum_upper_triangles).reshape(
            num_matrices, -1
        ):
            matrix = np.empty((dim, dim))
            matrix[upper_mask] = matrix.T[upper_mask] = triangle
            yield matrix


@contextmanager
def packed_design(
    train: TrainingSet, parts: Sequence[TrainingSet]
) -> Iterator[DesignMatrix]:
    """Yield a cached design matrix, scanning `train` once for the statistics of all `parts` and once to pack it."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = (
                to_feature_matrix(batch["x"]).T,
                batch["label"].to_numpy()[:, None],
                to_feature_matrix(batch["members"]).T,
            )
            rows_per_block = 1 + BLOCK_SIZE_BYTES // (
                8 * sum(array.shape[1] for array in arrays)
            )
            for start in range(0, len(batch), rows_per_block):
                block = np.hstack(
                    [array[start : start + rows_per_block] for array in arrays]
                )
                yield pa.record_batch(
                    {"block": [block.tobytes()], "height": [len(block)]}
                )

    scalings = [Scaling(*stats) for stats in train.standardisations(parts)]
    features_df = train.rows.select(
        vector_to_array(VECTOR).alias("x"), "label", membership_flags(parts)
    )
    with train.slots, cached(
        features_df.mapInArrow(pack_blocks, "block binary, height bigint")
    ) as blocks_df:
        yield DesignMatrix(blocks_df, scalings)
