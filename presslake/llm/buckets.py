"""Read and write bucketed Parquet tables, which join on their bucket key without a shuffle.

Spark stores a table's bucket count only in its catalog. This module saves it in a sidecar file and
registers a table name only while writing or opening the table, so any later session can use the bucketing.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from presslake.errors import InvalidInputError
from presslake.llm.staging import changed_setting, eager_shuffle_cleanup
from presslake.operators.sizing import LEAST_BYTES_PER_TASK, scanned_bytes
from presslake.sources import folders

BYTES_PER_BUCKET = 16 * 1024**2
LAYOUT_FILE = "_buckets.json"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"


def write_bucketed(rows: DataFrame, path: str, key: str) -> None:
    """Write `rows`, the result of an aggregation by `key`, to a new directory with one file per bucket.

    The shuffle partition count is set to the bucket count, so the aggregation's shuffle is the only one.
    """
    spark = rows.sparkSession
    num_buckets = _estimate_bucket_count(rows)
    if folders.exists(spark, path):
        raise InvalidInputError(f"{path} exists already.")
    with _temporary_table_name(spark) as name, changed_setting(
        spark, PARTITIONS_SETTING, num_buckets
    ), eager_shuffle_cleanup(spark):
        location = folders.qualify_path(spark, path)
        rows.write.bucketBy(num_buckets, key).saveAsTable(
            name, "parquet", path=location, compression="zstd"
        )
    folders.create_json_atomically(
        spark,
        f"{path}/{LAYOUT_FILE}",
        {"key": key, "buckets": num_buckets, "schema": rows.schema.toDDL()},
    )


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read the bucketed table at `path`, falling back to a plain Parquet read if it has no layout file."""
    if not folders.exists(spark, f"{path}/{LAYOUT_FILE}"):
        return spark.read.parquet(path)
    layout = folders.read_json(spark, f"{path}/{LAYOUT_FILE}")
    location = (
        folders.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temporary_table_name(spark) as name:
        bucket_clause = (
            f"CLUSTERED BY (`{layout['key']}`) INTO {layout['buckets']:d} BUCKETS"
        )
        spark.sql(
            f"CREATE TABLE {name} ({layout['schema']}) USING parquet {bucket_clause} LOCATION '{location}'"
        )
        return spark.table(name)


def _estimate_bucket_count(rows: DataFrame) -> int:
    """Choose a bucket count that bounds bucket size and uses the available cores.

    Falls back to the session's shuffle partition count if the input size is unknown.
    """
    spark = rows.sparkSession
    size_bytes = scanned_bytes(rows)
    if size_bytes >= 2**63 - 1:
        num_buckets = int(spark.conf.get(PARTITIONS_SETTING))
    else:
        parallelism = min(
            spark.sparkContext.defaultParallelism, size_bytes // LEAST_BYTES_PER_TASK
        )
        num_buckets = max(1 + size_bytes // BYTES_PER_BUCKET, parallelism)
    return min(num_buckets, int(spark.conf.get(MAX_BUCKETS_SETTING)))


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its files in place."""
    name = f"bucketed_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
