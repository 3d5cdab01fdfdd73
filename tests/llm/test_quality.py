"""Test the byte-level quality classifier: gradients, full-text scoring and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from presslake.llm import quality, queries
from presslake.llm.arrays import flatten_bytes
from presslake.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    compute_gradients,
    train_network,
)
from presslake.llm.quality import fit_quality_network, with_quality_score
from presslake.sources.tables import create_local_dataframe
from tests.helpers import get_physical_plan
from tests.llm.samples import (
    collect_sorted_by_id,
    documents,
    generate_text,
    read_parquet_rows,
)

# Synthetic data: every other text is deliberately corrupted with symbols.
TEXTS = [
    generate_text(n, 60) if n % 2 else generate_text(n, 60).replace(" ", "$$$ ")
    for n in range(40)
]
LABELS = [n % 2 for n in range(40)]


@pytest.fixture(scope="module")
def network():
    return train_network(
        *flatten_bytes(pa.array(TEXTS)), np.array(LABELS), steps=60, seed=1
    )


def scores(network, texts):
    return network.probabilities(*flatten_bytes(pa.array(texts)))


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(0)
    weights = ByteNetwork(*(rng.normal(0, 0.2, param.shape) for param in network))
    data = rng.integers(256, size=3 * CHUNK_BYTES).astype(np.uint8)
    labels = np.array([1, 0, 1])

    def compute_loss(model):
        probability = model.probabilities(data, np.arange(4) * CHUNK_BYTES)
        return -np.log(np.where(labels == 1, probability, 1 - probability)).mean()

    gradients = compute_gradients(
        weights, data.reshape(3, -1).T.astype(np.int64), labels
    )
    for name, gradient in gradients._asdict().items():
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss(
            weights._replace(**{name: getattr(weights, name) + perturbation})
        ) - compute_loss(weights)
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_noise_anywhere_in_long_text_lowers_score(network):
    clean = generate_text(100, 400)
    noise = "ba$$$ " * 40
    variants = [
        clean,
        noise + clean,
        clean[:1200] + noise + clean[1200:],
        clean + noise,
    ]
    clean_score, *noisy_scores = scores(network, variants)
    assert max(noisy_scores) < clean_score


def test_score_is_independent_of_other_texts_in_batch(network):
    texts = ["", "ba", TEXTS[0], TEXTS[1]]
    assert scores(network, texts) == pytest.approx(
        [scores(network, [text])[0] for text in texts], abs=1e-12
    )


def test_handles_edge_cases_and_column_name_collisions(spark, network):
    texts = [None, "", TEXTS[0], TEXTS[0], generate_text(0, 150_000)]
    scored_df = with_quality_score(
        documents(spark, texts).withColumn("score", lit("mine")), network
    )
    null_score, empty_score, noisy_score, duplicate_score, long_text_score = (
        row.score for row in collect_sorted_by_id(scored_df)
    )
    assert 0 <= null_score <= 1 and null_score == pytest.approx(empty_score)
    assert (
        noisy_score == pytest.approx(duplicate_score)
        and noisy_score < 0.1 < 0.9 < long_text_score
    )
    assert with_quality_score(documents(spark, []), network).collect() == []


def test_scoring_does_not_shuffle(spark, small_dir, network):
    assert "Exchange" not in get_physical_plan(
        with_quality_score(
            spark.read.parquet(f"{small_dir}/documents.parquet"), network
        )
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(
        quality,
        "train_network",
        lambda data, bounds, labels, *_: (data.tobytes(), labels.tolist()),
    )
    labels_df = create_local_dataframe(
        spark,
        [*enumerate(LABELS), (0, 0), (1, None), (2, 7), (None, 1), (99, 1)],
        "doc_id long, quality int",
    )
    assert len(fit_quality_network(documents(spark, TEXTS), labels_df)[1]) == len(TEXTS)
    single_partition, multi_partition = (
        fit_quality_network(
            documents(spark, TEXTS, num_partitions), labels_df, max_rows=9
        )
        for num_partitions in (1, 5)
    )
    assert single_partition == multi_partition and len(single_partition[1]) == 9
    assert (
        1000
        < len(
            fit_quality_network(documents(spark, TEXTS), labels_df, max_bytes=2000)[0]
        )
        <= 2000
    )


def test_all_texts_pass_when_trained_without_labels(spark):
    network = fit_quality_network(
        documents(spark, TEXTS),
        create_local_dataframe(spark, [], "doc_id long, quality int"),
    )
    assert scores(network, TEXTS[:2]) == pytest.approx([0.88, 0.88], abs=0.005)


def test_query_is_accurate_on_held_out_labels(spark, medium_dir):
    rows = collect_sorted_by_id(queries.quality_scores(spark, medium_dir))
    assert [row.doc_id for row in rows] == sorted(
        row["doc_id"] for row in read_parquet_rows(medium_dir, "documents")
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_parquet_rows(medium_dir, "labels")
    }
    for label, min_recall in ((1, 0.98), (0, 0.8)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and true_labels.get(row.doc_id) == label
                ]
            )
            >= min_recall
        )


def test_held_out_labels_are_excluded_from_training(spark, small_dir, monkeypatch):
    monkeypatch.setattr(
        queries,
        "fit_quality_network",
        lambda _, labels_df: [row.doc_id for row in labels_df.collect()],
    )
    hash_buckets = {
        zlib.crc32(str(doc_id).encode()) % 4
        for doc_id in queries.train_quality_network(spark, small_dir)
    }
    assert hash_buckets == {0, 1, 3}
