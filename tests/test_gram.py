"""Tests for computing singular vectors in a single pass over a large corpus."""

import numpy as np
import pyarrow as pa
import pytest

from presslake.features import svd
from presslake.features.matrices import SparseRowMatrix, product_in_bands
from presslake.features.tfidf import TfIdf
from presslake.sources.tables import create_local_dataframe


@pytest.mark.parametrize("filled", [0, 0.02, 1, np.geomspace(0.005, 1, 60)])
def test_sparse_gram_matrix_matches_dense_product(filled):
    rng = np.random.default_rng(1)
    half_gram = np.zeros((60, 60))
    matrix = rng.normal(size=(300, 60)) * (rng.random((300, 60)) < filled)
    SparseRowMatrix(300, *matrix.nonzero(), matrix[matrix != 0]).add_half_gram(
        half_gram
    )
    assert half_gram + half_gram.T == pytest.approx(matrix.T @ matrix)


def test_gram_path_returns_same_singular_vectors_without_checkpointing(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    texts = [
        (" ".join(f"w{term_id}" for term_id in rng.zipf(1.2, 40) % 400),)
        for _ in range(500)
    ]
    documents_df = create_local_dataframe(spark, texts, "content string").coalesce(2)
    tfidf = TfIdf(pa.array([f"w{term_id}" for term_id in range(400)]), np.ones(400))
    expected = svd.compute_top_singular_vectors(documents_df, tfidf, 10, seed=42)
    monkeypatch.setattr(svd, "GRAM_FROM_BYTES", 0)
    monkeypatch.delattr(svd, "checkpointed")
    assert svd.compute_top_singular_vectors(
        documents_df, tfidf, 10, seed=42
    ) == pytest.approx(expected, abs=1e-8)


@pytest.mark.parametrize("height", [1, 3, 50])
def test_blockwise_product_matches_full_matmul(height):
    rng = np.random.default_rng(3)
    left = rng.normal(size=(height, 20))
    right = rng.normal(size=(20, 7))
    assert product_in_bands(left, right) == pytest.approx(left @ right, abs=1e-12)
