"""Stage intermediate tables in shared storage so they survive executor loss."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from presslake.session import new_scratch_folder

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def changed_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a Spark session setting, restoring it on exit."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete the shuffle files of each write in this context as soon as the write completes.

    Otherwise they remain until the next garbage collection, and a multi-step job needs enough
    disk space for all of its shuffles at once.
    """
    return changed_setting(spark, SHUFFLE_CLEANUP_SETTING, "true")


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new Parquet table and return a DataFrame that reads from it."""
    with eager_shuffle_cleanup(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Materialise `df` to a temporary table that lasts until the application ends.

    Unlike a checkpoint, the table is columnar, so downstream reads benefit from column pruning.
    """
    return write_and_reload(df, f"{new_scratch_folder(df.sparkSession, label)}/rows")
