"""Streaming ingestion from the landing zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from presslake.jobs.bronze import BronzeFiles
from presslake.jobs.landing import LandingCursor
from presslake.operators.sizing import materialise_and_broadcast_if_small, cached
from presslake.operators.uploads import UPLOAD_KEY, first_uploads, build_ingest_requests
from presslake.sources.landing import read_landing_folder
from presslake.streaming.runner import start_stream


def watch_landing_zone(
    uploads_df: DataFrame,
    root: str,
    processed_df: DataFrame | None = None,
    *,
    continuous: bool = False,
) -> StreamingQuery:
    """Create one ingest request per new file name in the stream `uploads_df` and copy the file to bronze.

    `processed_df` lists the file names processed before the first run. Each request describes the earliest
    upload of its file name; if that upload arrives late, both the request and the copy are corrected.
    """
    LandingCursor(uploads_df.sparkSession, root).begin(processed_df)
    return start_stream(
        uploads_df,
        lambda batch_df: _request_new_files(batch_df, root),
        f"{root}/progress/landing",
        continuous=continuous,
    )


def watch_landing_folder(
    spark: SparkSession,
    folder: str,
    root: str,
    processed_df: DataFrame | None = None,
    *,
    continuous: bool = False,
) -> StreamingQuery:
    """Ingest the files that appear under `folder` in the same way as `watch_landing_zone`.

    Spark's file stream source skips some file names, so a rate source is used to poll the folder instead.
    """
    LandingCursor(spark, root).begin(processed_df)
    trigger_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )

    def poll(batch_df: DataFrame) -> None:
        _request_new_files(read_landing_folder(batch_df.sparkSession, folder), root)

    return start_stream(
        trigger_df, poll, f"{root}/progress/landing_folder", continuous=continuous
    )


def _request_new_files(batch_df: DataFrame, root: str) -> None:
    spark = batch_df.sparkSession
    cursor = LandingCursor(spark, root)
    with cached(first_uploads(batch_df)) as listing_df:
        new_files_df = materialise_and_broadcast_if_small(
            cursor.unrequested(listing_df, listing_df.count())
        )
    # Copy first: once a request is recorded, a replayed batch no longer treats its file as new.
    BronzeFiles(spark, root).copy(batch_df.join(new_files_df, UPLOAD_KEY, "left_semi"))
    cursor.record(build_ingest_requests(new_files_df))
