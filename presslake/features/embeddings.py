"""Sentence embeddings computed by mean pooling pretrained token vectors."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    forall,
    lit,
    size,
)

from presslake.features.matrices import collect_sorted, to_list_array, to_matrix
from presslake.features.tokens import TermOccurrences, iter_chunks, text_bytes, tokenise
from presslake.sources.store import StoredTable, fingerprint_content

EMBEDDING_DIM = 384
# About 150 MB of vectors. A larger table is joined to the tokens instead of being broadcast.
MAX_BROADCAST_TOKENS = 50_000


def filter_valid_vectors(token_vectors: DataFrame) -> DataFrame:
    """Keep only tokens whose vector has exactly 384 values, all finite."""
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    return token_vectors.filter((size("vector") == EMBEDDING_DIM) & is_finite).select(
        "token", "vector"
    )


def mean_pool_vectors(
    tokens: TermOccurrences, vocabulary: pa.Array, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the in-vocabulary token count and mean token vector for each text in a tokenised chunk."""
    term_counts = tokens.counts(vocabulary)
    known_counts = term_counts.row_sums(term_counts.values).astype(np.int32)
    return known_counts, term_counts @ vectors / np.maximum(known_counts, 1)[:, None]


class TokenEmbedder:
    """Embeds texts using a token vector table. `lookup` holds the broadcast table, or None if it is too large."""

    def __init__(
        self, token_vectors: DataFrame, max_broadcast_tokens: int = MAX_BROADCAST_TOKENS
    ):
        self.vectors = filter_valid_vectors(token_vectors)
        self.lookup = None
        if self.vectors.count() <= max_broadcast_tokens:
            table = collect_sorted(self.vectors, "token")
            lookup = table["token"].combine_chunks(), to_matrix(
                table["vector"], EMBEDDING_DIM
            )
            self.lookup = token_vectors.sparkSession.sparkContext.broadcast(lookup)

    def embed(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Add `known_tokens` and `embedding` (all zeros if no token is known). `key_cols` must be a unique key."""
        return (
            self._by_join(df, key_cols) if self.lookup is None else self._in_place(df)
        )

    def save(self, folder: str) -> dict:
        """Save the vectors to `folder` and return the metadata for `load_embedder`."""
        table = StoredTable(self.vectors.sparkSession, f"{folder}/token_vectors")
        table.replace(self.vectors)
        return {"token_vectors": table.path}

    def state(self) -> str:
        """Return a fingerprint of the vectors, used to invalidate features built from different ones."""
        return fingerprint_content(self.vectors)

    def _in_place(self, df: DataFrame) -> DataFrame:
        broadcast_lookup = self.lookup

        @arrow_udf("known_tokens int, embedding array<double>")
        def mean_pool(texts: pa.Array) -> pa.Array:
            pooled_chunks = (
                mean_pool_vectors(tokenise(chunk), *broadcast_lookup.value)
                for chunk in iter_chunks(texts)
            )
            known_counts, embeddings = map(
                np.concatenate, zip(*pooled_chunks, strict=True)
            )
            return pa.StructArray.from_arrays(
                [known_counts, to_list_array(embeddings)], ["known_tokens", "embedding"]
            )

        return df.withColumn("embedded", mean_pool(text_bytes("content"))).select(
            *df.columns, "embedded.*"
        )

    def _by_join(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in (chunk for batch in batches for chunk in iter_chunks(batch)):
                tokens = tokenise(chunk["text_bytes"])
                term_counts = tokens.counts()
                keys = {name: chunk[name].take(term_counts.rows) for name in key_cols}
                yield pa.record_batch(
                    {
                        **keys,
                        "token": tokens.names.take(term_counts.columns),
                        "count": term_counts.values,
                    }
                )

        # Pre-aggregate counts so that even the most frequent token has at most one row per text in the join.
        schema = f"{df.select(*key_cols).schema.toDDL()}, token string, count bigint"
        token_counts_df = df.select(*key_cols, text_bytes("content")).mapInArrow(
            count_tokens, schema
        )
        weighted_mean = vector_to_array(
            Summarizer.mean(array_to_vector("vector"), col("count").cast("double"))
        )
        embeddings_df = (
            token_counts_df.join(self.vectors, "token")
            .groupBy(*key_cols)
            .agg(
                F.sum("count").cast("int").alias("known_tokens"),
                weighted_mean.alias("embedding"),
            )
        )
        return df.join(embeddings_df, list(key_cols), "left").select(
            *df.columns,
            coalesce("known_tokens", lit(0)).alias("known_tokens"),
            coalesce("embedding", array_repeat(lit(0.0), EMBEDDING_DIM)).alias(
                "embedding"
            ),
        )
