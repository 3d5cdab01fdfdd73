"""The most frequent words per class, counted exactly or estimated in bounded memory.

A word is a token that consists only of the letters a-z, has at least three of them and is not a stop word.
"""

from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_first, col, desc

from presslake.features.tokens import iter_chunks, text_bytes, tokenise
from presslake.operators.ordering import top_rows_per_group
from presslake.operators.sizing import broadcast_if_small

PLAIN_WORD_PATTERN = "^[a-z]{3,}$"
WORD_COUNT_SCHEMA = "label int, word string, occurrences bigint"
# Number of counters per task and label. Keeps the undercount below 0.01% of the label's total word count.
MAX_TRACKED_WORDS = 10_000


def top_words(raw: DataFrame, stop_words: DataFrame, count: int = 200) -> DataFrame:
    """Return the most frequent words per label, with word-cloud weights relative to the top word."""
    counts = (
        _partial_counts(raw, stop_words)
        .groupBy("label", "word")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    top_counts = top_rows_per_group(
        counts, "label", [desc("occurrences"), asc("word")], count
    )
    weight = col("occurrences") / F.max("occurrences").over(Window.partitionBy("label"))
    return top_counts.select(
        "label", "place", "word", "occurrences", weight.alias("weight")
    )


def estimated_top_words(
    raw: DataFrame, stop_words: DataFrame, count: int = 20
) -> DataFrame:
    """Estimate the most frequent words per label without storing or shuffling the vocabulary's long tail."""
    # The row with a null word holds the label's total word count, so it ranks first.
    estimates = (
        _partial_counts(raw, stop_words)
        .mapInPandas(_sketch_frequent_words, WORD_COUNT_SCHEMA)
        .groupBy("label", "word")
        .agg(F.sum("occurrences").alias("estimate"))
    )
    return (
        top_rows_per_group(
            estimates, "label", [desc("estimate"), asc_nulls_first("word")], count + 1
        )
        .withColumn("total_words", F.max("estimate").over(Window.partitionBy("label")))
        .where(col("word").isNotNull())
        .select(
            "label",
            (col("place") - 1).alias("place"),
            "word",
            "estimate",
            "total_words",
        )
    )


def _partial_counts(raw: DataFrame, stop_words: DataFrame) -> DataFrame:
    counts = raw.select("label", text_bytes("text")).mapInArrow(
        _count_words, WORD_COUNT_SCHEMA
    )
    return counts.join(broadcast_if_small(stop_words), "word", "left_anti").select(
        *counts.columns
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        chunk
        for batch in batches
        for group in _split_by_label(batch)
        for chunk in iter_chunks(group)
    ):
        tokens = tokenise(chunk["text_bytes"])
        label = pa.repeat(chunk["label"][0], len(tokens.names))
        counts = pa.record_batch(
            {"label": label, "word": tokens.names, "occurrences": tokens.totals()}
        )
        yield counts.filter(pc.match_substring_regex(tokens.names, PLAIN_WORD_PATTERN))


def _sketch_frequent_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield this task's Misra-Gries summary per label, plus a null-word row with the label's exact total."""
    summaries, totals = {}, Counter()
    for label, counts in (
        group for batch in batches for group in batch.groupby("label")
    ):
        totals[label] += counts["occurrences"].sum()
        updates = counts.assign(credit=counts["occurrences"])
        merged = (
            pd.concat([summaries.get(label), updates])
            .groupby(["label", "word"], as_index=False, sort=False)
            .sum()
        )
        ranked = merged.sort_values("credit", ascending=False)
        decrement = (
            ranked["credit"].iloc[MAX_TRACKED_WORDS]
            if len(ranked) > MAX_TRACKED_WORDS
            else 0
        )
        summaries[label] = ranked.assign(credit=ranked["credit"] - decrement).head(
            MAX_TRACKED_WORDS
        )
    for label, summary in summaries.items():
        yield summary.drop(columns="credit")
        yield pd.DataFrame(
            {"label": [label], "word": [None], "occurrences": [totals[label]]}
        )


def _split_by_label(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        batch.filter(pc.equal(batch["label"], label))
        for label in batch["label"].unique()
    )
