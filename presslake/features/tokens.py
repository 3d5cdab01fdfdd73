"""Batch tokenisation inside Arrow tasks.

A token is a maximal run of Unicode letters, numbers or underscores in the lower-cased text.
Spark's regular expressions and `explode` give the same result, but create a string and a row per
occurrence. Dictionary-encoding a batch's tokens and counting the integer IDs is several times faster.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from presslake.features.matrices import SparseRowMatrix

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)

# These limits bound a task's working memory regardless of text length and the session's Arrow batch size.
TEXTS_PER_CHUNK = 2000
BYTES_PER_CHUNK = 4 * 1024**2

_TOKEN = re.compile(r"\w+")
_BLANK_ASCII_SEPARATORS = bytes(
    code if code > 127 or _TOKEN.match(chr(code)) else ord(" ") for code in range(256)
)


def text_bytes(column: str) -> Column:
    """Cast a text column to the binary format that `tokenise` expects, treating null as empty."""
    return coalesce(column, lit("")).cast("binary").alias("text_bytes")


def iter_chunks(batch: Batch) -> Iterator[Batch]:
    """Yield zero-copy slices of `batch`, bounded in rows and bytes. An oversized text gets its own slice."""
    for start in range(0, len(batch), TEXTS_PER_CHUNK):
        chunk = batch.slice(start, TEXTS_PER_CHUNK)
        if len(chunk) == 1 or chunk.nbytes <= BYTES_PER_CHUNK:
            yield chunk
        else:
            yield from iter_chunks(chunk[: len(chunk) // 2])
            yield from iter_chunks(chunk[len(chunk) // 2 :])


def iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Iterate over the `text_bytes` column of a task's batches in bounded chunks."""
    return (texts for batch in batches for texts in iter_chunks(batch["text_bytes"]))


@dataclass(frozen=True)
class TermOccurrences:
    """Term occurrences in a batch of `texts` documents, each stored as a row index and an index into `names`."""

    texts: int
    names: pa.Array
    rows: np.ndarray
    terms: np.ndarray

    def only(self, name_mask: pa.BooleanArray) -> Self:
        """Filter the occurrences with a boolean mask over `names`."""
        occurrence_mask = name_mask.to_numpy(zero_copy_only=False)[self.terms]
        return TermOccurrences(
            self.texts,
            self.names,
            self.rows[occurrence_mask],
            self.terms[occurrence_mask],
        )

    def with_pairs(self) -> Self:
        """Return these occurrences plus a space-joined bigram for each pair of adjacent tokens in a text."""
        num_terms = len(self.names)
        same_text = self.rows[:-1] == self.rows[1:]
        bigrams = pa.array(
            (self.terms[:-1].astype(np.int64) * num_terms + self.terms[1:])[same_text]
        ).dictionary_encode()
        first, second = np.divmod(bigrams.dictionary.to_numpy(), num_terms)
        bigram_names = pc.binary_join_element_wise(
            self.names.take(first), self.names.take(second), " "
        )
        return TermOccurrences(
            self.texts,
            pa.concat_arrays([self.names, bigram_names]),
            np.concatenate([self.rows, self.rows[1:][same_text]]),
            np.concatenate([self.terms, bigrams.indices.to_numpy() + num_terms]),
        )

    def totals(self) -> np.ndarray:
        """Return the total count of each term in `names`."""
        return np.bincount(self.terms, minlength=len(self.names))

    def counts(self, vocabulary: pa.Array | None = None) -> SparseRowMatrix:
        """Return the document-term count matrix over `vocabulary`, which defaults to `names`."""
        rows = self.rows
        columns = self.terms
        num_columns = len(self.names)
        if vocabulary is not None:
            indices = _lookup_indices(self.names, vocabulary)[self.terms]
            rows = rows[indices >= 0]
            columns = indices[indices >= 0]
            num_columns = len(vocabulary)
        return self._counted(rows, columns, num_columns)

    def counts_with_pairs(self, vocabulary: pa.Array) -> SparseRowMatrix:
        """Compute `with_pairs().counts(vocabulary)` using integer bigram IDs, without building bigram strings."""
        num_terms = len(self.names)
        vocab_tokens = pc.split_pattern(vocabulary, " ")
        token_ids = _lookup_indices(vocab_tokens.flatten(), self.names).astype(np.int64)
        offsets = vocab_tokens.offsets.to_numpy()
        first = token_ids[offsets[:-1]]
        second = token_ids[offsets[1:] - 1]
        vocab_bigram_ids = np.where(
            (np.diff(offsets) == 2) & (first >= 0) & (second >= 0),
            first * num_terms + second,
            -1,
        )
        bigram_indices = _lookup_indices(
            pa.array(self.terms[:-1].astype(np.int64) * num_terms + self.terms[1:]),
            pa.array(vocab_bigram_ids),
        )
        unigram_indices = _lookup_indices(self.names, vocabulary)[self.terms]
        indices = np.concatenate(
            [
                unigram_indices,
                np.where(self.rows[:-1] == self.rows[1:], bigram_indices, -1),
            ]
        )
        rows = np.concatenate([self.rows, self.rows[1:]])
        matched = np.flatnonzero(indices >= 0)
        return self._counted(rows[matched], indices[matched], len(vocabulary))

    def _counted(
        self, rows: np.ndarray, columns: np.ndarray, num_columns: int
    ) -> SparseRowMatrix:
        flat_indices, counts = np.unique(
            rows * num_columns + columns, return_counts=True
        )
        return SparseRowMatrix(
            self.texts, *np.divmod(flat_indices, num_columns), counts
        )


def tokenise(texts: pa.Array) -> TermOccurrences:
    """Tokenise UTF-8 `texts`, preserving token order. Invalid bytes act as separators."""
    lowercased = (
        text.decode(errors="replace").lower().encode() for text in texts.to_pylist()
    )
    space_delimited = [text.translate(_BLANK_ASCII_SEPARATORS) for text in lowercased]
    segments = pc.ascii_split_whitespace(pa.array(space_delimited, pa.string()))
    encoded_segments = segments.flatten().dictionary_encode()
    # Segments may still contain non-ASCII separators, so apply the regex once per distinct segment.
    segment_tokens = pa.array(
        map(_TOKEN.findall, encoded_segments.dictionary.to_pylist()),
        pa.list_(pa.string()),
    )
    encoded_tokens = segment_tokens.flatten().dictionary_encode()
    token_ids = pa.ListArray.from_arrays(
        segment_tokens.offsets, encoded_tokens.indices
    ).take(encoded_segments.indices)
    rows = pc.list_parent_indices(segments).take(pc.list_parent_indices(token_ids))
    return TermOccurrences(
        len(texts),
        encoded_tokens.dictionary,
        rows.to_numpy(),
        token_ids.flatten().to_numpy(),
    )


def _lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is missing."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()
