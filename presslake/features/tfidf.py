"""TF-IDF over unigrams and bigrams, with smoothed IDF and L2-normalised rows."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, log, row_number

from presslake.features.matrices import SparseRowMatrix, collect_sorted
from presslake.features.tokens import (
    TermOccurrences,
    iter_chunks,
    text_bytes,
    iter_text_chunks,
    tokenise,
)
from presslake.operators.sizing import scanned_bytes

SHORTEST_TOKEN = 2

# The number of rare bigrams grows with the corpus. At or above this input size they are pruned before the
# shuffle, at the cost of an extra scan that selects SHORTLIST_FACTOR times the vocabulary size in candidates.
SHORTLIST_FROM_BYTES = 32 * 1024**2
SHORTLIST_FACTOR = 4


def fit_vocabulary(documents: DataFrame, max_terms: int) -> DataFrame:
    """Return the `max_terms` most frequent terms with their counts and IDF, breaking ties by code point.

    Spark's built-in vectorizer breaks ties arbitrarily and omits the +1 from the IDF.
    """
    texts_df = documents.select(text_bytes("content"))
    shortlist = (
        find_candidate_terms(texts_df, max_terms)
        if scanned_bytes(documents) >= SHORTLIST_FROM_BYTES
        else None
    )
    top_terms_df = (
        texts_df.mapInArrow(
            partial(_count_terms, shortlist),
            "term string, occurrences bigint, doc_freq bigint",
        )
        .groupBy("term")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("doc_freq").alias("doc_freq"),
        )
        .orderBy(desc("occurrences"), "term")
        .limit(max_terms)
    )
    corpus_size = documents.agg(count("*")).scalar()
    return top_terms_df.withColumn(
        "term_index", row_number().over(Window.orderBy("term")) - 1
    ).select(
        "term",
        "term_index",
        "occurrences",
        "doc_freq",
        (log((1 + corpus_size) / (1 + col("doc_freq"))) + 1).alias("idf"),
    )


def find_candidate_terms(texts: DataFrame, max_terms: int) -> pa.Array | None:
    """Return a superset of the `max_terms` most frequent terms, or None if that cannot be guaranteed.

    Each chunk emits only the amount by which its top terms exceed a count threshold. A term's true
    count is then at least its summed surplus and at most that plus the summed thresholds.
    """
    max_candidates = SHORTLIST_FACTOR * max_terms

    def iter_surplus_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk_terms in map(_extract_terms, iter_text_chunks(batches)):
            counts = chunk_terms.totals()
            threshold = (
                np.partition(counts, -max_candidates)[-max_candidates]
                if len(counts) > max_candidates
                else 0
            )
            yield pa.record_batch(
                {"term": chunk_terms.names, "surplus": counts - threshold}
            ).filter(counts > threshold)
            yield pa.record_batch(
                {"term": pa.nulls(1, pa.string()), "surplus": [threshold]}
            )

    surplus_df = (
        texts.mapInArrow(iter_surplus_counts, "term string, surplus bigint")
        .groupBy("term")
        .agg(F.sum("surplus").alias("n"))
    )
    candidates = dict(
        surplus_df.orderBy(isnotnull("term"), desc("n")).take(max_candidates + 1)
    )
    threshold_sum = candidates.pop(None, 0)
    lower_bounds = list(candidates.values())
    excluded_upper_bound = threshold_sum + (
        lower_bounds[-1] if len(lower_bounds) == max_candidates else 0
    )
    return (
        pa.array(list(candidates))
        if len(lower_bounds) >= max_terms
        and lower_bounds[max_terms - 1] > excluded_upper_bound
        else None
    )


@dataclass(frozen=True)
class TfIdf:
    """A fitted TF-IDF model, small enough to send to every task so that weights need no shuffle."""

    terms: pa.Array
    idf: np.ndarray

    @classmethod
    def of(cls, vocabulary_df: DataFrame) -> Self:
        """Build the model from the output of `fit_vocabulary`."""
        vocabulary = collect_sorted(
            vocabulary_df.select("term", "term_index", "idf"), "term_index"
        )
        return cls(
            vocabulary["term"].combine_chunks().cast(pa.string()),
            vocabulary["idf"].to_numpy(),
        )

    def weights(self, rows: DataFrame, *key: str) -> DataFrame:
        """Return one row per document and vocabulary term in it, with term frequency `tf` and TF-IDF `weight`."""

        def compute_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (chunk for batch in batches for chunk in iter_chunks(batch)):
                counts = _filter_short_tokens(
                    tokenise(chunk["text_bytes"])
                ).counts_with_pairs(self.terms)
                yield pa.record_batch(
                    {
                        **{name: chunk[name].take(counts.rows) for name in key},
                        "term": self.terms.take(counts.columns),
                        "tf": counts.values.astype(np.int32),
                        "weight": counts.normalised(self.idf).values,
                    }
                )

        schema = (
            f"{rows.select(*key).schema.toDDL()}, term string, tf int, weight double"
        )
        return rows.select(*key, text_bytes("content")).mapInArrow(
            compute_weights, schema
        )

    def weigh(self, tokens: TermOccurrences) -> SparseRowMatrix:
        """Return the TF-IDF matrix of a tokenised chunk, for use inside a task."""
        return (
            _filter_short_tokens(tokens)
            .counts_with_pairs(self.terms)
            .normalised(self.idf)
        )


def _extract_terms(texts: pa.Array) -> TermOccurrences:
    return _filter_short_tokens(tokenise(texts)).with_pairs()


def _filter_short_tokens(tokens: TermOccurrences) -> TermOccurrences:
    return tokens.only(pc.greater_equal(pc.utf8_length(tokens.names), SHORTEST_TOKEN))


def _count_terms(
    shortlist: pa.Array | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_count_batch(
        terms: pa.Array, occurrences: np.ndarray, doc_freq: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {"term": terms, "occurrences": occurrences, "doc_freq": doc_freq}
        ).filter(doc_freq > 0)

    if shortlist is None:
        for chunk_terms in map(_extract_terms, iter_text_chunks(batches)):
            yield build_count_batch(
                chunk_terms.names,
                chunk_terms.totals(),
                np.bincount(
                    chunk_terms.counts().columns, minlength=len(chunk_terms.names)
                ),
            )
        return
    occurrences, doc_freq = np.zeros((2, len(shortlist)), np.int64)
    for texts in iter_text_chunks(batches):
        counts = _filter_short_tokens(tokenise(texts)).counts_with_pairs(shortlist)
        np.add.at(occurrences, counts.columns, counts.values)
        doc_freq += np.bincount(counts.columns, minlength=len(shortlist))
    yield build_count_batch(shortlist, occurrences, doc_freq)
