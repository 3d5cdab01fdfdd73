"""Tests for counting vocabulary terms without materializing or shuffling out-of-vocabulary terms."""

import random

import pyarrow as pa

from presslake.features import tfidf, tokens


def test_bigram_counts_by_id_match_materialized_bigram_counts():
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices(["aa", "bb", "cc", "é"], k=rng.randrange(6))).encode()
        for _ in range(200)
    ]
    vocabulary = pa.array(
        ["aa", "aa aa", "aa zz", "bb cc", "cc", "zz", "zz bb", "é aa"]
    )
    for batch in (texts, [b""], [b"aa"], [b"bb", b"cc"]):
        occurrences = tokens.tokenise(pa.array(batch))
        actual = occurrences.counts_with_pairs(vocabulary)
        expected = occurrences.with_pairs().counts(vocabulary)
        for attr in ("rows", "columns", "values"):
            assert getattr(actual, attr).tolist() == getattr(expected, attr).tolist()


def test_task_emits_one_row_per_matched_candidate_term():
    batches = [pa.record_batch({"text_bytes": [b"one two one", b"three"]})] * 5
    term_counts = pa.Table.from_batches(
        tfidf._count_terms(pa.array(["one", "two one", "four"]), iter(batches))
    )
    assert term_counts.to_pydict() == {
        "term": ["one", "two one"],
        "occurrences": [10, 5],
        "doc_freq": [5, 5],
    }
