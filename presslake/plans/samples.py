"""Queries that build learning samples from the class tables and assign them to splits and folds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from presslake.jobs.samples import SampleStore
from presslake.operators import splits
from presslake.operators.samples import build_sample_keys
from presslake.plans.lake import build_silver
from presslake.schemas import ARTICLE_KEY
from presslake.session import checkpointed, new_work_folder
from presslake.settings import DEFAULT_SETTINGS, LearningSettings
from presslake.sources.tables import read_articles, read_table


def learning_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and return one labelled text sample per distinct article."""
    return _write_samples(spark, data_dir, DEFAULT_SETTINGS.seed).table.read()


def stratified_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SETTINGS.seed
) -> DataFrame:
    """Write an exact 60/20/20 split stratified by class and return each sample's assignment."""
    sample_store = _write_samples(spark, data_dir, seed)
    sample_store.split()
    return sample_store.splits.read().select(*ARTICLE_KEY, "split")


def split_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fake and real samples in each stratified split."""
    return splits.split_label_counts(_load_sample_keys(spark, data_dir))


def stable_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SETTINGS.seed
) -> DataFrame:
    """Split samples roughly 60/20/20 by content hash, so assignments stay stable as the corpus grows."""
    return _load_sample_keys(
        spark, data_dir, split=splits.hash_split(col("content"), seed)
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SETTINGS.seed
) -> DataFrame:
    """Assign each sample a stratified fold and a balanced class weight."""
    return splits.with_folds_and_weights(
        checkpointed(_load_sample_keys(spark, data_dir)), DEFAULT_SETTINGS.folds, seed
    )


def _write_samples(spark: SparkSession, data_dir: str, seed: int) -> SampleStore:
    root = new_work_folder(spark, "samples")
    sample_store = SampleStore(spark, root, LearningSettings(seed=seed))
    sample_store.build(build_silver(spark, data_dir, root))
    return sample_store


def _load_sample_keys(
    spark: SparkSession, data_dir: str, **from_content: Column
) -> DataFrame:
    return build_sample_keys(
        read_articles(spark, data_dir),
        read_table(spark, data_dir, "subject_map"),
        **from_content
    )
