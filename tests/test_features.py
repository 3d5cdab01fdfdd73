"""Tests for tokenisation, SVD, embeddings and feature assembly against NumPy references."""

import random
import sys
import unicodedata
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.errors import PythonException
from pyspark.sql.functions import col, length, lit, size

from presslake.errors import MissingInputError
from presslake.features import tfidf
from presslake.features.embeddings import TokenEmbedder
from presslake.features.featurizer import Featurizer
from presslake.features.neural import NeuralEmbedder, encode_text
from presslake.features.scaling import fit_scaler, standardise_features
from presslake.features.style import with_style_features
from presslake.features.tokens import text_bytes, tokenise
from presslake.operators.samples import build_raw_documents
from presslake.plans import features, features_sql
from presslake.schemas import ARTICLE_KEY
from presslake.settings import LearningSettings
from presslake.sources.documents import StoredDocument
from presslake.sources.tables import create_local_dataframe, read_articles, read_table
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    fetch_sql_rows,
)
from tests.odd_tables import write_all_tables

# Pickle this module by value so workers can load the stub encoder regardless of the working directory.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def load_encoder():
    """Return a stub encoder whose vectors start with the text length and the batch size."""
    return lambda texts: np.array(
        [[len(text), len(texts)] + [0.5] * 382 for text in texts]
    )


def index_by_key(rows):
    return {tuple(row[:2]): row[2:] for row in rows}


def build_weight_matrix(data_dir, document_keys):
    weights = fetch_sql_rows(data_dir, features_sql.TFIDF_WEIGHTS)
    row_index = {key: i for i, key in enumerate(document_keys)}
    column_index = {
        term: i for i, term in enumerate(sorted({entry[2] for entry in weights}))
    }
    matrix = np.zeros((len(row_index), len(column_index)))
    for label, article_id, term, _, weight in weights:
        matrix[row_index[label, article_id], column_index[term]] = weight
    return matrix


def test_tokenise_extracts_runs_of_letters_numbers_and_underscores():
    rng = random.Random(2)
    alphabet = "aB7_ ,'\n\x00\u00a0“–éİΣß新½²Ⅷ😱𝐀\u0301\u200b"
    texts = [
        "",
        *("".join(rng.choices(alphabet, k=rng.randrange(25))) for _ in range(2000)),
    ]
    occurrences = tokenise(pa.array([text.encode() for text in texts]))
    expected = [
        (row, "".join(run))
        for row, text in enumerate(texts)
        for is_token, run in groupby(
            text.lower(),
            lambda char: char == "_" or unicodedata.category(char)[0] in "LN",
        )
        if is_token
    ]
    assert (
        list(
            zip(
                occurrences.rows,
                occurrences.names.take(occurrences.terms).to_pylist(),
                strict=True,
            )
        )
        == expected
    )


def test_invalid_bytes_split_tokens_and_bigrams_do_not_span_documents():
    # The invalid UTF-8 byte is synthetic test data.
    occurrences = tokenise(pa.array([b"One\xfftwo", b"", b"three"])).with_pairs()
    assert sorted(occurrences.names.take(occurrences.terms).to_pylist()) == [
        "one",
        "one two",
        "three",
        "two",
    ]


@pytest.mark.parametrize(("max_terms", "is_proven"), [(300, True), (10**6, False)])
def test_candidate_term_pruning_preserves_vocabulary(
    spark, medium_dir, monkeypatch, max_terms, is_proven
):
    documents_df = build_raw_documents(read_articles(spark, medium_dir)).repartition(5)
    expected = collect_rows(tfidf.fit_vocabulary(documents_df, max_terms))
    monkeypatch.setattr(tfidf, "SHORTLIST_FROM_BYTES", 0)
    assert (
        tfidf.find_candidate_terms(
            documents_df.select(text_bytes("content")), max_terms
        )
        is not None
    ) == is_proven
    assert_same_rows(tfidf.fit_vocabulary(documents_df, max_terms), expected)


def test_vocabulary_finds_global_top_term_not_ranked_first_in_any_partition(
    spark, monkeypatch
):
    monkeypatch.setattr(tfidf, "SHORTLIST_FROM_BYTES", 0)
    local_terms_expr = (
        "repeat(concat('aa', id, ' bb', id, ' cc', id, ' aa', id, ' '), 5)"
    )
    documents_df = spark.range(0, 8, 1, 8).selectExpr(
        f"concat({local_terms_expr}, 'everywhere everywhere') AS content"
    )
    assert collect_rows(
        tfidf.fit_vocabulary(documents_df, 1).select("term", "occurrences")
    ) == [("everywhere", 16)]


def test_svd_components_capture_energy_of_exact_decomposition(spark, medium_dir):
    reduced = index_by_key(features.tfidf_svd_features(spark, medium_dir).collect())
    vectors = np.array([vector for (vector,) in reduced.values()])
    matrix = build_weight_matrix(medium_dir, reduced)
    top_eigenvalues = np.linalg.eigvalsh(matrix @ matrix.T)[::-1][:300]
    energies = (vectors**2).sum(axis=0)
    assert vectors.shape == (len(matrix), 300)
    assert (
        0.99 * top_eigenvalues.sum()
        <= energies.sum()
        <= top_eigenvalues.sum() * (1 + 1e-12)
    )
    assert energies[:5] == pytest.approx(top_eigenvalues[:5], rel=1e-3)
    assert (np.diff(energies) <= 1e-9).all()
    assert np.linalg.norm(vectors, axis=1).max() <= 1 + 1e-12


def test_svd_of_low_rank_matrix_is_lossless_and_zero_padded(spark, odd_dir):
    reduced = index_by_key(features.tfidf_svd_features(spark, odd_dir).collect())
    vectors = np.array([vector for (vector,) in reduced.values()])
    matrix = build_weight_matrix(odd_dir, reduced)
    assert vectors @ vectors.T == pytest.approx(matrix @ matrix.T, abs=1e-8)
    assert not vectors[:, np.linalg.matrix_rank(matrix) :].any()
    assert reduced[0, 100] == reduced[0, 129] == reduced[1, 7]
    assert not any(reduced[0, 10][0])


def test_svd_features_are_empty_for_empty_corpus(spark, empty_dir):
    assert features.tfidf_svd_features(spark, empty_dir).isEmpty()


def test_documents_without_terms_or_known_tokens_get_zero_vectors(spark, tmp_path):
    data_dir = write_all_tables(
        tmp_path,
        {"fake_articles": [(1, None, None, None, None), (2, "a ?", "b", None, None)]},
    )
    assert_same_rows(
        features.tfidf_svd_features(spark, data_dir),
        [(0, n, [0.0] * 300) for n in (1, 2)],
    )
    assert_same_rows(
        features.sentence_embeddings(spark, data_dir),
        [(0, n, 0, [0.0] * 384) for n in (1, 2)],
    )
    assert features.tfidf_weights(spark, data_dir).isEmpty()


def test_embeddings_match_sql_when_token_table_exceeds_broadcast_limit(spark, odd_dir):
    embedder = TokenEmbedder(
        read_table(spark, odd_dir, "token_vectors"), max_broadcast_tokens=2
    )
    embedded_df = embedder.embed(
        build_raw_documents(read_articles(spark, odd_dir)), ARTICLE_KEY
    )
    assert_matches_sql(
        embedded_df.drop("content"), odd_dir, features_sql.SENTENCE_EMBEDDINGS
    )


def test_tokenisation_is_identical_with_and_without_broadcast(spark):
    vectors_df = create_local_dataframe(
        spark, [("news", [1.0] * 384)], "token string, vector array<float>"
    )
    texts_df = create_local_dataframe(
        spark, [(1, "news\U00031350"), (2, "NEWS\u0301")], "id int, content string"
    )
    assert_same_rows(
        *(TokenEmbedder(vectors_df, limit).embed(texts_df, ["id"]) for limit in (0, 1))
    )


def test_neural_embeddings_query_encodes_all_articles(spark, data_dir):
    expected_df = build_raw_documents(read_articles(spark, data_dir)).select(
        *ARTICLE_KEY, length("content"), lit(384)
    )
    embedded_df = features.neural_embeddings(spark, data_dir, load_encoder)
    assert_same_rows(
        embedded_df.select(
            *ARTICLE_KEY, col("embedding")[0].cast("int"), size("embedding")
        ),
        expected_df,
    )


def test_loading_saved_featurizer_restores_encoder(spark, tmp_path):
    texts_df = create_local_dataframe(
        spark, [(1, "first words"), (2, "last")], "id int, content string"
    )
    store = StoredDocument(spark, str(tmp_path))
    Featurizer.fit(
        texts_df, NeuralEmbedder(f"{__name__}:load_encoder"), store, LearningSettings()
    )
    vectors = dict(
        Featurizer.load(spark, store.current_folder())
        .transform(texts_df, ["id"])
        .collect()
    )
    assert (len(vectors[2]), vectors[2][0], vectors[2][383]) == (710, 4, 0.5)
    with pytest.raises(MissingInputError, match="no_such_encoder"):
        NeuralEmbedder(f"{__name__}:no_such_encoder").embed(texts_df)


def test_custom_encoder_receives_untruncated_texts_in_batches_of_32(spark):
    texts_df = create_local_dataframe(
        spark, [(None,), *(("x" * n * 1000,) for n in range(69, 0, -1))], "text string"
    ).coalesce(1)
    rows = texts_df.select("text", encode_text(col("text"), load_encoder)).collect()
    assert all(
        vector[0] == len(text or "") and vector[2:] == [0.5] * 382
        for text, vector in rows
    )
    assert sorted(vector[1] for _, vector in rows) == [6] * 6 + [32] * 64


def test_rejects_encoder_with_wrong_dimension(spark):
    invalid_embedding = encode_text(
        lit("text"), lambda: lambda texts: np.zeros((len(texts), 3))
    )
    with pytest.raises(PythonException, match="384 values"):
        spark.range(1).select(invalid_embedding).collect()


def test_fitted_scaler_standardises_new_rows_and_zeroes_constant_features(spark):
    # With 49 rows per partition, the merged mean 1 / 49 * 49 is not exactly 1 in floating point.
    train_df = spark.range(0, 196, 1, 4).selectExpr(
        "1 + 2 * (id % 2) AS varying", "1 AS constant"
    )
    unseen_df = create_local_dataframe(spark, [(5, 9)], "varying int, constant int")
    assert_same_rows(
        standardise_features(unseen_df, fit_scaler(train_df, unseen_df.columns)),
        [(3.0, 0.0)],
    )


def test_featurizer_concatenates_three_blocks_fitted_on_training_rows_only(
    spark, odd_dir, tmp_path
):
    documents_df = build_raw_documents(read_articles(spark, odd_dir))
    embedder = TokenEmbedder(read_table(spark, odd_dir, "token_vectors"))
    store = StoredDocument(spark, str(tmp_path))
    featurizer = Featurizer.fit(
        documents_df.filter("label = 1"), embedder, store, LearningSettings()
    )
    features_df = featurizer.transform(documents_df, ARTICLE_KEY)

    terms = featurizer.reducer.tfidf.terms.to_pylist()
    assert "officials said" in terms and "padded" not in terms
    embeddings = index_by_key(fetch_sql_rows(odd_dir, features_sql.SENTENCE_EMBEDDINGS))
    style_features = index_by_key(
        collect_rows(with_style_features(documents_df).drop("content"))
    )
    reduced = {key: np.zeros(300) for key in style_features}
    for label, article_id, term, _, weight in featurizer.reducer.tfidf.weights(
        documents_df, *ARTICLE_KEY
    ).collect():
        reduced[label, article_id] += (
            weight * featurizer.reducer.directions[terms.index(term)]
        )
    expected = [
        (*key, [*embeddings[key][1], *reduced[key], *map(float, style_features[key])])
        for key in style_features
    ]
    assert_same_rows(features_df, expected)
    assert (
        get_physical_plan(features_df.filter("label = 1")).count("ArrowEvalPython") == 1
    )
    assert "mean_vector" not in get_physical_plan(features_df)
    assert featurizer.widths == {"embedding": 384, "reduced": 300, "style": 26}
    assert_same_rows(
        Featurizer.load(spark, store.current_folder()).transform(
            documents_df, ARTICLE_KEY
        ),
        expected,
    )
