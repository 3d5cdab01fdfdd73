"""Assemble the sentence embedding, SVD-reduced TF-IDF and style features into one feature vector."""

from collections.abc import Sequence
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, concat

from presslake.features.embeddings import (
    EMBEDDING_DIM,
    TokenEmbedder,
    mean_pool_vectors,
)
from presslake.features.matrices import collect_sorted, to_list_array, to_matrix
from presslake.features.neural import NeuralEmbedder
from presslake.features.style import STYLE_FEATURES, with_style_features
from presslake.features.svd import compute_top_singular_vectors
from presslake.features.tfidf import TfIdf, fit_vocabulary
from presslake.features.tokens import TermOccurrences, iter_chunks, text_bytes, tokenise
from presslake.session import run_concurrently
from presslake.settings import LearningSettings
from presslake.sources.documents import StoredDocument, read_document
from presslake.sources.store import StoredTable

Embedder = TokenEmbedder | NeuralEmbedder


def save_vocabulary(documents_df: DataFrame, folder: str, max_terms: int) -> DataFrame:
    """Fit the TF-IDF vocabulary on `documents_df`, save it to `folder` and return the saved table."""
    return StoredTable(documents_df.sparkSession, f"{folder}/vocabulary").stored(
        fit_vocabulary(documents_df, max_terms)
    )


class SvdReducer:
    """Projects TF-IDF vectors onto their top singular vectors (truncated SVD)."""

    def __init__(self, spark: SparkSession, tfidf: TfIdf, singular_vectors: np.ndarray):
        self.tfidf = tfidf
        self.directions = singular_vectors
        self._shared = spark.sparkContext.broadcast(singular_vectors)

    @classmethod
    def fit(
        cls, documents_df: DataFrame, folder: str, settings: LearningSettings
    ) -> Self:
        """Fit the vocabulary and singular vectors on `documents_df` and save both to `folder`."""
        spark = documents_df.sparkSession
        tfidf = TfIdf.of(save_vocabulary(documents_df, folder, settings.max_terms))
        singular_vectors = compute_top_singular_vectors(
            documents_df, tfidf, settings.components, settings.seed
        )
        loadings = pa.table(
            {
                "term_index": np.arange(len(singular_vectors)),
                "loadings": to_list_array(singular_vectors),
            }
        )
        StoredTable(spark, f"{folder}/directions").replace(
            spark.createDataFrame(loadings)
        )
        return cls(spark, tfidf, singular_vectors)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, components: int) -> Self:
        """Load the reducer that `fit` saved to `folder`."""
        loadings = collect_sorted(
            StoredTable(spark, f"{folder}/directions").read(), "term_index"
        )["loadings"]
        tfidf = TfIdf.of(StoredTable(spark, f"{folder}/vocabulary").read())
        return cls(spark, tfidf, to_matrix(loadings, components))

    def reduce(self, df: DataFrame) -> DataFrame:
        """Add the `reduced` array column, which is all zeros for texts with no in-vocabulary terms."""
        return df.withColumn("reduced", self.projection())

    def projection(self, token_lookup: Broadcast | None = None) -> Column:
        """Return the SVD projection of `content`, prepending its embedding if a lookup is given. Tokenises once."""
        tfidf = self.tfidf
        broadcast_components = self._shared

        def compute_feature_blocks(tokens: TermOccurrences) -> list[np.ndarray]:
            embedding = (
                []
                if token_lookup is None
                else [mean_pool_vectors(tokens, *token_lookup.value)[1]]
            )
            return [*embedding, tfidf.weigh(tokens) @ broadcast_components.value]

        @arrow_udf("array<double>")
        def project(texts: pa.Array) -> pa.Array:
            return to_list_array(
                np.block(
                    [
                        compute_feature_blocks(tokenise(chunk))
                        for chunk in iter_chunks(texts)
                    ]
                )
            )

        return project(text_bytes("content"))


class Featurizer:
    """Fitted transformers, saved together in `folder` so that a model can reference the version it was trained with."""

    def __init__(self, embedder: Embedder, reducer: SvdReducer, folder: str):
        self.embedder = embedder
        self.reducer = reducer
        self.folder = folder

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        embedder: Embedder,
        metadata_store: StoredDocument,
        settings: LearningSettings,
    ) -> Self:
        """Fit on the training data only and save the result as a new version in `metadata_store`."""
        folder = metadata_store.next_folder()
        reducer, embedder_metadata = run_concurrently(
            metadata_store.spark,
            [
                lambda: SvdReducer.fit(train_df, folder, settings),
                lambda: embedder.save(folder),
            ],
        )
        featurizer = cls(embedder, reducer, folder)
        metadata_store.replace(
            {"embedder": embedder_metadata, "widths": featurizer.widths}, folder
        )
        return featurizer

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the transformers saved in `folder`, raising if any are missing."""
        metadata = read_document(spark, folder)
        embedder, reducer = run_concurrently(
            spark,
            [
                lambda: load_embedder(spark, metadata["embedder"]),
                lambda: SvdReducer.load(spark, folder, metadata["widths"]["reduced"]),
            ],
        )
        return cls(embedder, reducer, folder)

    @property
    def widths(self) -> dict[str, int]:
        """The dimension of each block of `features`, in order."""
        return {
            "embedding": EMBEDDING_DIM,
            "reduced": self.reducer.directions.shape[1],
            "style": len(STYLE_FEATURES),
        }

    def transform(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Replace `content`, which must not be null, with an unscaled `features` column."""
        if (
            isinstance(self.embedder, TokenEmbedder)
            and self.embedder.lookup is not None
        ):
            base_df = df
            semantic_features = self.reducer.projection(self.embedder.lookup)
        else:
            base_df = self.embedder.embed(df, key_cols)
            semantic_features = concat("embedding", self.reducer.projection())
        features = concat(semantic_features, array(*STYLE_FEATURES))
        return with_style_features(base_df).select(
            *df.drop("content").columns, features.alias("features")
        )


def load_embedder(spark: SparkSession, metadata: dict) -> Embedder:
    """Load an embedder from the metadata returned by its `save` method."""
    if "token_vectors" in metadata:
        return TokenEmbedder(StoredTable(spark, metadata["token_vectors"]).read())
    return NeuralEmbedder(metadata["loader"])
