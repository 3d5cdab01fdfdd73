"""Spark session setup, shared scratch storage and concurrent job submission."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from presslake.errors import MissingInputError
from presslake.sources import folders

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 12

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def object_store_settings(endpoint: str) -> dict[str, str]:
    """Return Spark settings that point `s3a://` paths at an S3-compatible store.

    Access keys are resolved by the connector's credential provider chain, so this code never handles them.
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(
            not endpoint.startswith("http://")
        ).lower(),
    }


def build_session(
    app_name: str = "presslake",
    *,
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library defaults, extended or overridden by `settings`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, setting it as Spark's checkpoint directory if unset.

    If no folder is configured, only local mode falls back to a temporary one.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise MissingInputError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="presslake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder for a job with no explicit root."""
    return f"{shared_folder(spark)}/presslake/{prefix}-{uuid.uuid4().hex}"


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder under the shared folder, to be deleted when the application exits."""
    path = new_work_folder(spark, prefix)
    folders.create_temp_folder(spark, path)
    return path


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder so the result survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    Each thread inherits the caller's job group, so cancelling that group cancels them all.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
