"""Test suffix arrays and substring deduplication against brute-force Python implementations."""

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from presslake.llm import queries
from presslake.llm.anchors import WINDOWS_PER_BATCH, iter_anchored_segments
from presslake.llm.repeats import remove_duplicate_substrings
from presslake.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from presslake.sources.tables import create_local_dataframe
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    collect_sorted_by_id,
    documents,
    generate_text,
    read_parquet_rows,
)


def brute_force_remove_repeats(texts, window):
    """Yield the removed byte ranges and the remaining bytes for each text."""
    contents = [(text or "").encode() for text in texts]
    window_counts = Counter(
        content[offset : offset + window]
        for content in contents
        for offset in range(len(content) - window + 1)
    )
    for content in contents:
        duplicate_mask = bytearray(len(content))
        for offset in range(len(content) - window + 1):
            if window_counts[content[offset : offset + window]] > 1:
                duplicate_mask[offset : offset + window] = b"\1" * window
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        yield [
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ], kept_bytes


def collect_removed_and_kept(df):
    return [
        ([tuple(span) for span in row.removed], row.kept)
        for row in collect_sorted_by_id(df)
    ]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(1, 4), min_size=1, max_size=8), st.integers(1, 60)
        ),
        max_size=8,
    )
)
def test_suffix_array_and_lcp_match_brute_force(repeated_patterns):
    content = bytes(
        [
            *(
                symbol
                for pattern, count in repeated_patterns
                for symbol in pattern * count
            ),
            0,
        ]
    )
    text = np.frombuffer(content, np.uint8).astype(np.uint16)
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == sorted(
        range(len(content)), key=lambda offset: content[offset:]
    )
    predecessors, lcp_lengths = compute_permuted_lcp(text, suffix_array)
    expected = [
        len(commonprefix([content[offset:-1], content[predecessor:-1]]))
        for offset, predecessor in enumerate(predecessors)
    ]
    assert lcp_lengths.tolist() == expected


def test_suffix_array_matches_brute_force_on_long_text():
    content = (
        generate_text(1, 6000) + "a" * 300 + generate_text(1, 50)
    ).encode() + b"\0"
    suffix_array = build_suffix_array(
        np.frombuffer(content, np.uint8).astype(np.uint16)
    )
    assert suffix_array.tolist() == sorted(
        range(len(content)), key=lambda offset: content[offset : offset + 1000]
    )


def test_identical_windows_share_an_anchor_regardless_of_position():
    contents = [
        generate_text(2, 9000).encode(),
        b"",
        b"short",
        b"x" + generate_text(2, 9000).encode(),
        b"ab" * 500,
    ]
    bounds = np.cumsum([0, *map(len, contents)])
    assert bounds[-1] > 3 * WINDOWS_PER_BATCH
    anchor_by_window, position_counts = {}, Counter()
    for segments in iter_anchored_segments(
        np.frombuffer(b"".join(contents), np.uint8), bounds, 40, 10
    ):
        for row, start, num_windows, anchor, _ in zip(*segments):
            for offset in range(start, start + num_windows):
                assert (
                    anchor_by_window.setdefault(
                        contents[row][offset : offset + 40], anchor
                    )
                    == anchor
                )
                position_counts[row, offset] += 1
    assert position_counts == {
        (row, offset): 1
        for row, content in enumerate(contents)
        for offset in range(len(content) - 39)
    }


def test_handles_edge_cases_and_window_length_boundary(spark):
    exact_window = generate_text(3, 99).encode().hex()[:200]
    below_window = generate_text(4, 99).encode().hex()[:199]
    split_window = generate_text(5, 99).encode().hex()[:200]
    texts = [
        *(None, "", "tiny", "tiny", "a" * 200, "b" * 201, "la " * 4000),
        *(
            f"<{exact_window}>",
            f"[{exact_window}]",
            f"<{below_window}>",
            f"[{below_window}]",
        ),
        *(split_window, "x" * 150 + split_window[:100], split_window[100:] + "y" * 150),
        f"{generate_text(6, 60)} | {generate_text(7, 30)} | {generate_text(6, 60)}",
        *(
            generate_text(8, 30_000),
            generate_text(8, 20_000) + "!",
            generate_text(9, 500),
        ),
    ]
    result = collect_removed_and_kept(
        remove_duplicate_substrings(documents(spark, texts))
    )
    assert result == list(brute_force_remove_repeats(texts, 200))
    assert [spans for spans, _ in result[7:12]] == [[(1, 201)], [(1, 201)], [], [], []]


def test_splitting_skewed_anchors_preserves_result(spark):
    rng = random.Random(0)
    passage = generate_text(10, 20)
    line = generate_text(11, 4)
    texts = [
        f"{generate_text(n, 9)}{rng.choice([passage, line])}{generate_text(-n, 9)}"
        for n in range(100, 300)
    ]
    texts += texts[:5] + [
        "".join(rng.choices("ab", weights=[9, 1], k=300)) for _ in range(30)
    ]
    result_df = remove_duplicate_substrings(
        documents(spark, texts), window=40, shard_bytes=600
    )
    assert collect_removed_and_kept(result_df) == list(
        brute_force_remove_repeats(texts, 40)
    )


def test_handles_null_and_duplicate_ids_and_column_name_collisions(spark):
    rows = [
        (None, generate_text(1, 80)),
        (None, generate_text(2, 80)),
        (7, generate_text(3, 80)),
        (7, generate_text(3, 80)),
        (7, generate_text(4, 80)),
    ]
    colliding_columns = {
        name: lit("mine")
        for name in ("kept", "removed", "owner", "ranges", "start", "bytes")
    }
    result = remove_duplicate_substrings(
        create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA).withColumns(
            colliding_columns
        )
    ).collect()
    assert Counter(
        (row.doc_id, row.text, row.kept.decode(), row.owner) for row in result
    ) == Counter(
        (doc_id, text, "" if text == generate_text(3, 80) else text, "mine")
        for doc_id, text in rows
    )


def test_whole_characters_preserves_valid_utf8(spark):
    # The characters after the passage share their first UTF-8 byte, and those before it share their last.
    passage = generate_text(12, 60)
    result_df = remove_duplicate_substrings(
        documents(spark, [f"1é{passage}ä2", f"3ũ{passage}ö4"]), whole_characters=True
    )
    assert [row.kept.decode() for row in collect_sorted_by_id(result_df)] == [
        "12",
        "34",
    ]


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_table_and_null_text(spark, texts):
    assert collect_removed_and_kept(
        remove_duplicate_substrings(documents(spark, texts))
    ) == [([], b"")] * len(texts)


def test_query_matches_brute_force(spark, small_dir):
    doc_rows = read_parquet_rows(small_dir, "documents")
    expected = [
        (
            row["doc_id"],
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for row, (spans, kept_bytes) in zip(
            doc_rows, brute_force_remove_repeats([row["text"] for row in doc_rows], 200)
        )
        for size in [len(row["text"].encode())]
    ]
    assert list(
        map(tuple, collect_sorted_by_id(queries.repeated_passages(spark, small_dir)))
    ) == sorted(expected)
