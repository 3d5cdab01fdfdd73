"""Test automaton-based benchmark overlap detection against a brute-force n-gram lookup."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from presslake.llm import queries
from presslake.llm.decontamination import count_overlap_words, with_benchmark_overlap
from presslake.sources.tables import create_local_dataframe
from tests.helpers import get_physical_plan
from tests.llm.samples import (
    collect_sorted_by_id,
    documents,
    generate_text,
    read_parquet_rows,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def words_of(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def brute_force_contamination(texts, items):
    """Yield the word count, overlapping word count and matched benchmark item IDs for each text."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[words[start : start + 10]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for words in map(words_of, texts):
        matches = [
            (start, size)
            for size in ngram_sizes
            for start in range(len(words) - size + 1)
            if words[start : start + size] in ngram_index
        ]
        matched_ids = {
            item_id
            for start, size in matches
            for item_id in ngram_index[words[start : start + size]]
        } - {None}
        yield len(words), len(
            {start + n for start, size in matches for n in range(size)}
        ), sorted(map(str, matched_ids))


def summary(df):
    rows = collect_sorted_by_id(
        df.withColumn("hit", count_overlap_words(col("overlap")))
    )
    return [(row.overlap.n_words, row.hit, row.overlap.item_ids) for row in rows]


@pytest.mark.parametrize("max_pattern_bytes", [10**6, 700])
def test_edge_cases_match_brute_force_with_single_or_multiple_automata(
    spark, max_pattern_bytes
):
    question = generate_text(1, 25)
    words = question.split()
    items = [
        (9, question),
        (10, question),
        (9, "Yes, SIR"),
        (2, "sir"),
        (3, ""),
        (4, None),
        (None, "no id"),
        (5, "?!"),
    ]
    texts = [
        *(
            None,
            "",
            "...",
            "sirloin dosir",
            "yes_sir yes\nsir",
            "NO ID",
            "SÍR",
            question,
            question,
        ),
        *(
            " ".join(words[:9]),
            ", ".join(words[3:13]),
            f"{generate_text(2, 50_000)} {' -- '.join(words[5:])} {generate_text(3, 9)}",
        ),
    ]
    docs_df = documents(spark, texts).withColumns(
        {"overlap": lit("mine"), "pattern": lit(1)}
    )
    overlap_df = with_benchmark_overlap(
        docs_df,
        create_local_dataframe(spark, items, BENCHMARK_SCHEMA),
        max_pattern_bytes=max_pattern_bytes,
    )
    assert summary(overlap_df) == list(brute_force_contamination(texts, items))


def test_span_offsets_refer_to_original_text(spark):
    # Synthetic benchmark item.
    benchmark_df = create_local_dataframe(
        spark,
        [(1, "Where is Málaga?", "In Spain")],
        "item_id long, question string, answer string",
    )
    text = "😀 Q:  WHERE is\n Málaga... in   spain! é -- In Spain"
    [row] = with_benchmark_overlap(
        documents(spark, [text]), benchmark_df, item_text_columns=["question", "answer"]
    ).collect()
    assert [text[span.start : span.end] for span in row.overlap.spans] == [
        "WHERE is\n Málaga... in   spain",
        "In Spain",
    ]


def test_handles_empty_tables(spark):
    empty_benchmark_df = create_local_dataframe(spark, [], BENCHMARK_SCHEMA)
    assert summary(
        with_benchmark_overlap(documents(spark, ["two words"]), empty_benchmark_df)
    ) == [(2, 0, [])]
    assert (
        summary(
            with_benchmark_overlap(
                documents(spark, []),
                create_local_dataframe(spark, [(1, "x")], BENCHMARK_SCHEMA),
            )
        )
        == []
    )


def test_texts_are_scanned_once_and_not_shuffled(spark, small_dir):
    tables = (
        queries.read_corpus_table(spark, small_dir, name)
        for name in ("documents", "benchmark")
    )
    plan = get_physical_plan(
        with_benchmark_overlap(*tables).select(
            "overlap.n_words", count_overlap_words(col("overlap"))
        )
    )
    assert "Exchange" not in plan and plan.count("find_passages") == 1


def test_query_matches_brute_force(spark, medium_dir):
    doc_rows = read_parquet_rows(medium_dir, "documents")
    items = [
        (row["item_id"], row["text"])
        for row in read_parquet_rows(medium_dir, "benchmark")
    ]
    expected = [
        (
            row["doc_id"],
            word_count,
            overlap_count,
            len(matched_ids),
            hashlib.sha256(",".join(matched_ids).encode()).hexdigest(),
            overlap_count > 0,
        )
        for row, (word_count, overlap_count, matched_ids) in zip(
            doc_rows,
            brute_force_contamination([row["text"] for row in doc_rows], items),
        )
    ]
    assert any(row[-1] for row in expected)
    assert list(
        map(
            tuple,
            collect_sorted_by_id(queries.benchmark_contamination(spark, medium_dir)),
        )
    ) == sorted(expected)
