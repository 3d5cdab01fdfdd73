"""Deduplicate uploads by file name and build ingest requests from them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, max_by, min_by

from presslake.functions.dates import format_iso_utc
from presslake.operators.sizing import materialise_and_broadcast_if_small

# Rows with the same values in these columns are duplicates.
UPLOAD_KEY = ["file_name", "last_modified"]
LISTING_COLUMNS = (*UPLOAD_KEY, "file_size", "etag")


def latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the metadata of the latest upload (the current version) for each file name."""
    return _deduplicate_by_file_name(uploads, max_by)


def first_uploads(uploads: DataFrame) -> DataFrame:
    """Return the metadata of the earliest upload for each file name."""
    return _deduplicate_by_file_name(uploads, min_by)


def _deduplicate_by_file_name(
    uploads: DataFrame, agg_func: Callable[[str, str], Column]
) -> DataFrame:
    # Aggregate instead of using a window, so frequently re-uploaded files are reduced before the shuffle.
    # Rows with the same name and timestamp are duplicates, so aggregating each column separately is consistent.
    return uploads.groupBy("file_name").agg(
        *(agg_func(name, "last_modified").alias(name) for name in LISTING_COLUMNS[1:])
    )


def get_latest_files(uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each file name, deduplicated and with all its columns.

    Selection uses only file names and timestamps. File contents are shuffled only for duplicated
    uploads, provided the set of file names with multiple rows is small enough to broadcast.
    """
    upload_counts = uploads.groupBy(*UPLOAD_KEY).count()
    latest_df = upload_counts.groupBy("file_name").agg(
        F.max("last_modified").alias("latest"),
        max_by("count", "last_modified").alias("rows"),
        F.sum("count").alias("all"),
    )
    joined_df = uploads.join(
        materialise_and_broadcast_if_small(latest_df.filter(col("all") > 1)),
        "file_name",
        "left",
    )
    current_df = joined_df.filter(
        col("last_modified") == coalesce("latest", "last_modified")
    ).fillna(1, ["rows"])
    deduped_df = current_df.filter(col("rows") > 1).select(*uploads.columns).distinct()
    return (
        current_df.filter(col("rows") == 1).select(*uploads.columns).union(deduped_df)
    )


def build_ingest_requests(uploads: DataFrame) -> DataFrame:
    """Add a deterministic `run_key` to each upload, so a reissued request gets the same key."""
    run_key = concat_ws(
        "_", lit("ingest"), "file_name", format_iso_utc(col("last_modified"))
    )
    return uploads.withColumn("run_key", run_key)
