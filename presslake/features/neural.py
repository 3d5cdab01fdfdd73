"""Sentence embeddings from a user-supplied neural encoder."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from pkgutil import resolve_name

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from presslake.errors import MissingInputError
from presslake.features.embeddings import EMBEDDING_DIM
from presslake.features.matrices import to_list_array

BATCH_SIZE = 32

Encoder = Callable[[list[str]], np.ndarray]


def encode_text(
    text_col: Column, load_encoder: Callable[[], Encoder], batch_size: int = BATCH_SIZE
) -> Column:
    """Encode each text as an unnormalised 384-dimensional vector, treating null as an empty string.

    `load_encoder` runs once per task and returns a function that maps a list of texts to a matrix with
    one row per text, such as the `encode` method of a sentence-embedding model.
    """

    @arrow_udf("array<double>")
    def encode_chunks(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = load_encoder()
        for chunk in chunks:
            texts = chunk.to_pylist()
            vectors = np.empty((len(texts), EMBEDDING_DIM))
            # Batch texts of similar length together to minimise padding.
            for indices in batched(
                sorted(range(len(texts)), key=lambda i: len(texts[i])), batch_size
            ):
                batch_vectors = np.asarray(encode([texts[i] for i in indices]))
                if batch_vectors.shape != (len(indices), EMBEDDING_DIM):
                    raise ValueError(
                        f"The encoder gave shape {batch_vectors.shape}, not {EMBEDDING_DIM} values per text."
                    )
                vectors[list(indices)] = batch_vectors
            yield to_list_array(vectors)

    return encode_chunks(make_valid_utf8(coalesce(text_col, lit(""))))


@dataclass(frozen=True)
class NeuralEmbedder:
    """Embeds texts with the encoder returned by `loader`, an import path of the form `module:function`.

    Saved models store this path so that they can score new texts later. The module must be importable
    on the executors, and the path must change whenever the encoder does.
    """

    loader: str

    def embed(self, df: DataFrame, key_cols: Sequence[str] = ()) -> DataFrame:
        """Add an `embedding` column computed from `content`. `key_cols` is unused because no join is needed."""
        try:
            load_encoder = resolve_name(self.loader)
        except (AttributeError, ImportError, ValueError) as error:
            raise MissingInputError(
                f"The sentence encoder {self.loader} cannot be found: {error}."
            ) from error
        return df.withColumn("embedding", encode_text(col("content"), load_encoder))

    def save(self, folder: str) -> dict:
        """Return the metadata for `load_embedder`. The encoder's weights are not copied."""
        return {"loader": self.loader}

    def state(self) -> str:
        """Return the loader path as a fingerprint, used to invalidate features built with a different encoder."""
        return self.loader
