"""Benchmark decontamination: an Aho-Corasick automaton finds all benchmark n-grams in one scan of each text.

Documents and benchmark items use the same normalisation: A-Z is lower-cased, and words are runs of
ASCII letters, digits and non-ASCII characters, joined by single spaces.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    xxhash64,
)

from presslake.llm.arrays import iter_byte_values
from presslake.llm.staging import materialise

WINDOW_WORDS = 10
MAX_PATTERN_BYTES = 8 * 1024**2

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BYTE_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

SPAN_FIELDS = ("first_word", "end_word", "start", "end")
OVERLAP_SCHEMA = f"n_words long, item_ids array<string>, spans array<struct<{': long, '.join(SPAN_FIELDS)}: long>>"


def with_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_columns: Sequence[str] = ("text",),
    max_pattern_bytes: int = MAX_PATTERN_BYTES,
) -> DataFrame:
    """Add an `overlap` struct with each text's `n_words`, the sorted matching `item_ids` and their `spans`.

    Searches for every n-gram of `window` words in each of `item_text_columns` (e.g. question and
    answer); shorter values must match in full. A span is a maximal run of matched words,
    [first_word, end_word), with its code point offsets in the original text, [start, end).

    Null text has zero words. An item with a null id still matches but is omitted from `item_ids`,
    and ids are deduplicated. Returns one row per input row, replacing any existing `overlap` column.

    The automaton is broadcast to avoid shuffling the documents. It takes about 40 bytes of worker
    memory per pattern byte. A benchmark larger than `max_pattern_bytes` is sharded across several
    automata, which are applied sequentially and give the same result.
    """
    patterns = _build_ngram_patterns(benchmark, window, item_column, item_text_columns)
    total_bytes = F.sum(
        octet_length("pattern") + coalesce(octet_length("item"), lit(0))
    )
    num_shards = 1 + (patterns.agg(total_bytes).first()[0] or 0) // max_pattern_bytes

    def scan_with_shard(df: DataFrame, shard: int) -> DataFrame:
        shard_patterns = patterns.filter(
            pmod(xxhash64("pattern", "item"), lit(num_shards)) == shard
        ).collect()
        automaton = df.sparkSession.sparkContext.broadcast(
            _build_automaton(shard_patterns)
        )
        df, previous_overlap = (
            (materialise(df, "scanned"), col("overlap")) if shard else (df, None)
        )
        return df.withColumn(
            "overlap", _find_overlap(df[text_column], previous_overlap, automaton)
        )

    return reduce(scan_with_shard, range(num_shards), documents)


def count_overlap_words(overlap: Column) -> Column:
    """Count the words covered by the spans of an `overlap` struct."""
    return aggregate(
        overlap["spans"],
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )


def _build_ngram_patterns(
    benchmark: DataFrame, window: int, item_column: str, text_columns: Sequence[str]
) -> DataFrame:
    """Return distinct (pattern, item) pairs, with each n-gram padded by spaces to match whole words only."""
    texts = benchmark.select(
        benchmark[item_column].cast("string").alias("item"),
        explode(array(*text_columns)).alias("text"),
    )
    lowercased = translate("text", UPPER_CASE, UPPER_CASE.lower())
    items = texts.select(
        "item", regexp_extract_all(lowercased, lit(WORD_PATTERN), 0).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    ngrams = transform(
        starts, lambda start: array_join(F.slice("words", start, window), " ")
    )
    item_ngrams = items.filter(size("words") > 0).select(
        "item", explode(ngrams).alias("words")
    )
    return item_ngrams.select(
        concat(lit(" "), "words", lit(" ")).alias("pattern"), "item"
    ).distinct()


def _build_automaton(
    patterns: Iterable[tuple[str, str | None]],
) -> ahocorasick.Automaton:
    """Build an automaton over UTF-8 bytes, decoded as Latin-1, that maps a pattern to its word count and item ids."""
    ids_by_pattern = defaultdict(list)
    for pattern, item_id in patterns:
        ids_by_pattern[pattern] += [] if item_id is None else [item_id]
    automaton = ahocorasick.Automaton()
    for pattern, item_ids in ids_by_pattern.items():
        automaton.add_word(
            pattern.encode().decode("latin-1"),
            (pattern.count(" ") - 1, tuple(item_ids)),
        )
    automaton.make_automaton()
    return automaton


def _find_overlap(text: Column, earlier: Column | None, automaton: Broadcast) -> Column:
    spans_type = pa.list_(pa.struct(dict.fromkeys(SPAN_FIELDS, pa.int64())))
    overlap_type = pa.struct(
        {"n_words": pa.int64(), "item_ids": pa.list_(pa.string()), "spans": spans_type}
    )

    @arrow_udf(OVERLAP_SCHEMA)
    def find_passages(texts: pa.Array, *previous_overlaps: pa.Array) -> pa.Array:
        overlaps = [
            _scan_text(content, automaton.value) for content in iter_byte_values(texts)
        ]
        for column in previous_overlaps:
            overlaps = list(map(_merge_overlap_results, overlaps, column.to_pylist()))
        return pa.array(overlaps, overlap_type)

    return find_passages(text) if earlier is None else find_passages(text, earlier)


def _scan_text(content: bytes, automaton: ahocorasick.Automaton) -> dict:
    translated = content.translate(BYTE_NORMALISATION_TABLE)
    words = translated.split()
    normalised = b" ".join([b"", *words, b""])
    matches = (
        list(automaton.iter(normalised.decode("latin-1"))) if len(automaton) else []
    )
    if not matches:
        return {"n_words": len(words), "item_ids": [], "spans": []}

    # A match ends on the space after its last word, and the n-th space comes before word n.
    space_offsets = np.flatnonzero(np.frombuffer(normalised, np.uint8) == 0x20)
    end_words = np.searchsorted(space_offsets, [end for end, _ in matches])
    first_words = end_words - [length for _, (length, _) in matches]
    is_char_start = np.frombuffer(content, np.uint8) & 0xC0 != 0x80
    in_word = np.frombuffer(translated, np.uint8)[is_char_start] != 0x20
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    spans = np.column_stack(
        [first_words, end_words, starts[first_words], ends[end_words - 1]]
    ).tolist()
    matched_ids = set().union(*(item_ids for _, (_, item_ids) in matches))
    return {
        "n_words": len(words),
        "item_ids": sorted(matched_ids),
        "spans": list(_merge_spans(spans)),
    }


def _merge_overlap_results(new: dict, earlier: dict) -> dict:
    spans = [*new["spans"], *(tuple(span.values()) for span in earlier["spans"])]
    return new | {
        "item_ids": sorted({*new["item_ids"], *earlier["item_ids"]}),
        "spans": list(_merge_spans(spans)),
    }


def _merge_spans(spans: list[Sequence[int]]) -> Iterator[tuple[int, ...]]:
    """Merge spans with overlapping or adjacent word ranges."""
    current = None
    for first_word, end_word, start, end in sorted(spans):
        if current and first_word <= current[1]:
            current = (
                current[0],
                max(current[1], end_word),
                current[2],
                max(current[3], end),
            )
            continue
        if current:
            yield current
        current = first_word, end_word, start, end
    if current:
        yield current
