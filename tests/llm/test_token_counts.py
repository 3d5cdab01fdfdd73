"""Test transducer-based token counts against the tokenizers and tiktoken libraries."""

import base64
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from presslake.errors import InvalidInputError
from presslake.llm import queries
from presslake.llm.state_scan import SYMBOLS_PER_BATCH, compose_prefixes, transduce
from presslake.llm.token_counts import (
    TokenCounter,
    character_kinds,
    read_tokenizer,
    resolve_tokenizer_path,
    with_token_counts,
)
from presslake.llm.transducers import MergeCounter
from tests.helpers import get_physical_plan
from tests.llm.samples import (
    collect_sorted_by_id,
    documents,
    generate_text,
    read_parquet_rows,
)

FRAGMENTS = [
    *"'stmdrvle aS1\n\t!=é中😀²\xa0\x85\x1c\0",
    "  ",
    "re",
    "ll",
    "<|endoftext|>",
    "<|endof",
    "\U00031350",
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library_counts(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda texts: [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.fixture(scope="module")
def counter(path):
    return TokenCounter(*read_tokenizer(path), character_kinds())


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
        | st.text(max_size=80),
        max_size=20,
    )
)
def test_counts_match_tokenizers_for_arbitrary_text(counter, library_counts, texts):
    assert counter.count(pa.array(texts, pa.string())).tolist() == library_counts(texts)


@pytest.mark.parametrize("unit", ["a", "=", " ", "\n", "ab", "ÃÂ", "0", "中", "'l"])
def test_words_spanning_multiple_chunks(counter, library_counts, unit):
    texts = [
        prefix + unit * repeats
        for prefix in ("", "x", " -")
        for repeats in (63, 64, 65, 5001)
    ]
    assert counter.count(pa.array(texts)).tolist() == library_counts(texts)


def test_resetting_full_transition_table_mid_word_preserves_count(path, library_counts):
    word = generate_text(1, 100_000).replace(" ", "")
    assert len(word) > SYMBOLS_PER_BATCH
    transducer = MergeCounter(read_tokenizer(path)[0], most_rows=10)
    assert [
        transduce(transducer, np.frombuffer(word.encode(), np.uint8).astype(np.uint16))[
            :-1
        ].sum()
    ] == library_counts([word])


def test_prefix_scan_composes_transitions_in_order():
    transitions = np.random.default_rng(0).permuted(
        np.tile(np.arange(5), (37, 1)), axis=1
    )
    states = np.arange(5)
    for transition, composed in zip(transitions, compose_prefixes(transitions)):
        states = transition[states]
        assert composed.tolist() == states.tolist()


def test_edge_case_rows_and_column_name_conflicts(spark, path, library_counts):
    texts = [
        None,
        "",
        " ",
        "same",
        "same",
        "<|endoftext|>",
        "we'r",
        "e here",
        generate_text(2, 200_000),
    ]
    counts_df = with_token_counts(
        documents(spark, texts).withColumn("n_tokens", lit("mine")), path
    )
    assert [row.n_tokens for row in collect_sorted_by_id(counts_df)] == library_counts(
        texts
    )
    assert with_token_counts(documents(spark, []), path).collect() == []


def test_token_counting_does_not_shuffle(spark, small_dir, path):
    assert "Exchange" not in get_physical_plan(
        with_token_counts(spark.read.parquet(f"{small_dir}/documents.parquet"), path)
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_rank_file_counts_match_tiktoken(small_dir, name):
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    encoding = tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    texts = [row["text"] for row in read_parquet_rows(small_dir, "documents")]
    texts += [
        "".join(random.Random(seed).choices(FRAGMENTS, k=40)) for seed in range(500)
    ]
    counter = TokenCounter(
        *read_tokenizer(resolve_tokenizer_path(name)), character_kinds()
    )
    assert counter.count(pa.array(texts)).tolist() == [
        len(encoding.encode_ordinary(text)) for text in texts
    ]


def test_rejects_rank_file_with_unreachable_token(tmp_path):
    (tmp_path / "gap.tiktoken").write_bytes(base64.b64encode(b"abc") + b" 256\n")
    with pytest.raises(InvalidInputError, match="no merge makes"):
        read_tokenizer(str(tmp_path / "gap.tiktoken"))


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(InvalidInputError):
        read_tokenizer(resolve_tokenizer_path("word_bpe_49k.json"))


def test_query_matches_tokenizers(spark, medium_dir, library_counts):
    rows = read_parquet_rows(medium_dir, "documents")
    counts = library_counts(row["text"] for row in rows)
    expected = [
        (row["doc_id"], len(row["text"].encode()), count, count > 1024)
        for row, count in zip(rows, counts)
    ]
    assert list(
        map(tuple, collect_sorted_by_id(queries.token_counts(spark, medium_dir)))
    ) == sorted(expected)
