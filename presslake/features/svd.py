"""Truncated singular value decomposition (SVD) of the uncentred TF-IDF matrix.

Uses randomized subspace iteration (Halko, Martinsson and Tropp, 2011), which takes four passes
over the data, whereas the Lanczos solver behind Spark's `computeSVD` takes one pass for each of
its hundreds of iterations. A large corpus is scanned only once to build the term-by-term Gram
matrix, and the same iterations run on that. Driver memory does not grow with the corpus.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from presslake.errors import InvalidInputError
from presslake.features.matrices import (
    SparseRowMatrix,
    product_in_bands,
    compute_significant_eigenpairs,
    sum_partition_arrays,
    sum_batch_matrices,
)
from presslake.features.tfidf import TfIdf
from presslake.features.tokens import text_bytes, iter_text_chunks, tokenise
from presslake.functions.numbers import total
from presslake.operators.sizing import scanned_bytes
from presslake.session import checkpointed

REFINING_PASSES = 3
# Oversampling: extra basis vectors beyond the requested components. Text has a flat spectrum, so it needs many.
SPARE_DIRECTIONS = 200
# Each task returns a full matrix of partial sums, so it needs enough rows to amortise that cost.
LEAST_ROWS_PER_TASK = 2000
MOST_ROWS_PER_TASK = 200_000
MAX_BASIS_BYTES = 512 * 1024**2
# At or above this input size, computing the Gram matrix is cheaper than four passes. Each task holds one in memory.
GRAM_FROM_BYTES = 32 * 1024**2
MAX_GRAM_BYTES = 256 * 1024**2

# Dtypes for serialising a chunk of weights into one row, which the JVM passes through as raw bytes.
_PACKED_TYPES = {"rows": np.uint16, "columns": np.int32, "values": np.float64}

MatrixProduct = Callable[[SparseRowMatrix, np.ndarray], np.ndarray]


def compute_top_singular_vectors(
    documents: DataFrame, tfidf: TfIdf, components: int, seed: int
) -> np.ndarray:
    """Return the top right singular vectors of the TF-IDF matrix, by descending singular value.

    The result has one row per term and `components` columns. Columns beyond the matrix's rank are 0.
    """
    vocab_size = len(tfidf.terms)
    basis_size = min(vocab_size, components + SPARE_DIRECTIONS)
    if vocab_size * max(basis_size, components) * 8 > MAX_BASIS_BYTES:
        raise InvalidInputError(
            f"{vocab_size} terms by {components} components are too many to send to every task."
        )
    singular_vectors = np.zeros((vocab_size, components))
    if not vocab_size:
        return singular_vectors

    if (
        scanned_bytes(documents) >= GRAM_FROM_BYTES
        and vocab_size * vocab_size * 8 <= MAX_GRAM_BYTES
    ):
        gram = _compute_gram_matrix(documents, tfidf)
        apply_gram = partial(product_in_bands, gram)
        project_gram = lambda basis: basis.T @ product_in_bands(gram, basis)
    else:
        run_pass = partial(_sum_products, _pack_weights(documents, tfidf))
        apply_gram = lambda basis: run_pass(basis, _gram_times_basis, basis.shape)
        project_gram = lambda basis: run_pass(
            basis, _projected_gram_matrix, (basis.shape[1],) * 2
        )
    basis = (
        np.random.default_rng(seed).standard_normal((vocab_size, basis_size))
        if basis_size < vocab_size
        else np.eye(vocab_size)
    )
    # A basis that covers the whole vocabulary, or that loses rank, spans all documents and is exact.
    for _ in range(REFINING_PASSES if basis_size < vocab_size else 0):
        basis = _refine_basis(basis, apply_gram(basis))
        if basis.shape[1] < basis_size:
            break

    # The final pass rotates the basis so that its components are uncorrelated and sorted by eigenvalue.
    basis = basis @ _inverse_sqrt(basis.T @ basis)
    _, eigenvectors = compute_significant_eigenpairs(project_gram(basis))
    top_vectors = basis @ eigenvectors[:, :components]
    largest_loadings = np.take_along_axis(
        top_vectors, np.abs(top_vectors).argmax(axis=0, keepdims=True), axis=0
    )
    singular_vectors[:, : top_vectors.shape[1]] = top_vectors * np.sign(
        largest_loadings
    )
    return singular_vectors


def _compute_gram_matrix(documents: DataFrame, tfidf: TfIdf) -> np.ndarray:
    """Compute the term-by-term Gram matrix of the weights. Each task returns only the upper triangle."""
    vocab_size = len(tfidf.terms)
    row_ends = np.arange(vocab_size, 0, -1).cumsum()

    def compute_upper_triangle(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        half_gram = np.zeros((vocab_size, vocab_size))
        triangle = np.empty(row_ends[-1])
        for texts in iter_text_chunks(batches):
            tfidf.weigh(tokenise(texts)).add_half_gram(half_gram)
        for term_index, row in enumerate(np.split(triangle, row_ends[:-1])):
            row[:] = (
                half_gram[term_index, term_index:] + half_gram[term_index:, term_index]
            )
        return triangle

    texts_df = documents.select(text_bytes("content")).coalesce(
        documents.sparkSession.sparkContext.defaultParallelism
    )
    gram = np.empty((vocab_size, vocab_size))
    for term_index, row in enumerate(
        np.split(sum_partition_arrays(texts_df, compute_upper_triangle), row_ends[:-1])
    ):
        gram[term_index, term_index:] = gram[term_index:, term_index] = row
    return gram


def _pack_weights(documents: DataFrame, tfidf: TfIdf) -> DataFrame:
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in iter_text_chunks(batches):
            matrix = tfidf.weigh(tokenise(texts))
            packed = {
                name: [getattr(matrix, name).astype(dtype).tobytes()]
                for name, dtype in _PACKED_TYPES.items()
            }
            yield pa.record_batch({"height": [matrix.height], **packed})

    schema = "height bigint, rows binary, columns binary, values binary"
    weights_df = checkpointed(
        documents.select(text_bytes("content")).mapInArrow(pack_partition, schema)
    )
    num_rows = weights_df.agg(total("height")).first()[0]
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    return weights_df.coalesce(
        1
        + max(
            min(num_rows // LEAST_ROWS_PER_TASK, parallelism - 1),
            num_rows // MOST_ROWS_PER_TASK,
        )
    )


def _sum_products(
    weights: DataFrame,
    basis: np.ndarray,
    product: MatrixProduct,
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum `product` over all chunks of weights in a single pass."""
    broadcast_basis = weights.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(basis)
    )

    def iter_products(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for packed in batch.to_pylist():
            arrays = (
                np.frombuffer(packed[name], dtype)
                for name, dtype in _PACKED_TYPES.items()
            )
            yield product(
                SparseRowMatrix(packed["height"], *arrays), broadcast_basis.value
            )

    try:
        return sum_batch_matrices(weights, iter_products, shape)
    finally:
        broadcast_basis.destroy()


def _gram_times_basis(cells: SparseRowMatrix, basis: np.ndarray) -> np.ndarray:
    return cells.transposed(len(basis)) @ (cells @ basis)


def _projected_gram_matrix(cells: SparseRowMatrix, basis: np.ndarray) -> np.ndarray:
    projected = cells @ basis
    return projected.T @ projected


def _refine_basis(basis: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Return the eigenvectors of the Gram matrix's Nystrom approximation, given `sketch = gram @ basis`."""
    factor = sketch @ _inverse_sqrt(basis.T @ sketch)
    return factor @ _inverse_sqrt(factor.T @ factor)


def _inverse_sqrt(gram: np.ndarray) -> np.ndarray:
    eigenvalues, eigenvectors = compute_significant_eigenpairs(gram)
    return eigenvectors / np.sqrt(eigenvalues)
