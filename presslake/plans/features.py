"""Feature extraction queries over the title and text of each raw article."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from presslake.features.embeddings import TokenEmbedder
from presslake.features.featurizer import SvdReducer, save_vocabulary
from presslake.features.neural import Encoder, encode_text
from presslake.features.scaling import fit_scaler, standardise_features
from presslake.features.style import STYLE_FEATURES, with_style_features
from presslake.features.tfidf import TfIdf
from presslake.operators.samples import build_raw_documents
from presslake.operators.sizing import spread
from presslake.schemas import ARTICLE_KEY
from presslake.session import checkpointed, new_work_folder
from presslake.settings import DEFAULT_SETTINGS, LearningSettings
from presslake.sources.store import StoredTable
from presslake.sources.tables import read_articles, read_table


def handcrafted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 26 style features for each document."""
    return with_style_features(_load_documents(spark, data_dir)).drop("content")


def feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the style features to zero mean and unit variance, saving the scaler for reuse."""
    features = checkpointed(handcrafted_features(spark, data_dir))
    scaler_table = StoredTable(
        spark, f"{new_work_folder(spark, 'transformers')}/scaler"
    )
    return standardise_features(
        features, scaler_table.stored(fit_scaler(features, STYLE_FEATURES))
    )


def tfidf_vocabulary(
    spark: SparkSession, data_dir: str, settings: LearningSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit and save a vocabulary of the most frequent unigrams and bigrams with their IDF values."""
    return save_vocabulary(
        _load_documents(spark, data_dir),
        new_work_folder(spark, "transformers"),
        settings.max_terms,
    )


def tfidf_weights(
    spark: SparkSession, data_dir: str, settings: LearningSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute L2-normalised TF-IDF weights, with one row per vocabulary term found in each document."""
    return TfIdf.of(tfidf_vocabulary(spark, data_dir, settings)).weights(
        _load_documents(spark, data_dir), *ARTICLE_KEY
    )


def tfidf_request_weights(
    spark: SparkSession, data_dir: str, settings: LearningSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute TF-IDF weights for check requests using the vocabulary fitted on the articles."""
    requests = read_table(spark, data_dir, "check_requests").select(
        "request_id", col("text").alias("content")
    )
    tfidf = TfIdf.of(tfidf_vocabulary(spark, data_dir, settings))
    return tfidf.weights(requests.distinct(), "request_id").drop("tf")


def tfidf_svd_features(
    spark: SparkSession, data_dir: str, settings: LearningSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reduce TF-IDF weights with SVD (300 components by default), saving the fitted transformers."""
    documents = _load_documents(spark, data_dir)
    reducer = SvdReducer.fit(
        documents, new_work_folder(spark, "transformers"), settings
    )
    return reducer.reduce(documents).drop("content")


def sentence_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each document by mean-pooling its pretrained token vectors."""
    embedder = TokenEmbedder(read_table(spark, data_dir, "token_vectors"))
    return embedder.embed(_load_documents(spark, data_dir), ARTICLE_KEY).drop("content")


def neural_embeddings(
    spark: SparkSession, data_dir: str, load_encoder: Callable[[], Encoder]
) -> DataFrame:
    """Embed documents in batches of 32 with the sentence encoder returned by `load_encoder`."""
    return _load_documents(spark, data_dir).select(
        *ARTICLE_KEY, encode_text(col("content"), load_encoder).alias("embedding")
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_raw_documents(spread(read_articles(spark, data_dir)))
