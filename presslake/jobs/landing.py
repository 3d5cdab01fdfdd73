"""Landing zone cursor that tracks processed file names and their ingest requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from presslake.functions.dates import format_iso_utc
from presslake.operators.sizing import prune_history
from presslake.operators.uploads import build_ingest_requests, latest_uploads
from presslake.session import checkpointed
from presslake.sources.store import StoredTable
from presslake.sources.tables import create_local_dataframe

CURSOR_SCHEMA = "file_name string, last_modified timestamp, file_size bigint, etag string, run_key string, is_correction boolean"


class LandingCursor:
    """Stores each processed file name and its ingest request in one row, so a single write records both.

    Files processed before the cursor was created have no request: their other columns are null.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = StoredTable(spark, f"{root}/landing/cursor", live=True)

    def begin(self, processed_df: DataFrame | None = None) -> None:
        """Create the cursor from the names in `handled`, unless it exists already."""
        if self.table.exists():
            return
        cursor_df = create_local_dataframe(self.table.spark, [], CURSOR_SCHEMA)
        if processed_df is not None:
            cursor_df = cursor_df.unionByName(
                processed_df.select("file_name"), allowMissingColumns=True
            )
        self.table.replace(cursor_df)

    def poll(self, uploads_df: DataFrame) -> DataFrame:
        """Record and return an ingest request for the latest upload of each unprocessed file name."""
        self.begin()
        new_uploads_df = latest_uploads(uploads_df).join(
            self.handled_names(), "file_name", "left_anti"
        )
        requests_df = checkpointed(build_ingest_requests(new_uploads_df))
        self.record(requests_df.withColumn("is_correction", lit(False)))
        return requests_df

    def unrequested(self, uploads_df: DataFrame, upload_count: int) -> DataFrame:
        """Return uploads with a new file name, plus corrections: uploads older than the one already requested.

        `uploads_df` must have one row per file name.
        """
        cursor_df = self.table.read().select("file_name", "last_modified")
        cursor_df = prune_history(
            cursor_df, uploads_df, ["file_name"], upload_count
        ).toDF("handled", "handled_upload")
        joined_df = uploads_df.join(
            cursor_df, col("file_name") == col("handled"), "left"
        )
        pending_df = joined_df.filter(
            col("handled").isNull() | (col("last_modified") < col("handled_upload"))
        )
        return pending_df.select(
            *uploads_df.columns, col("handled").isNotNull().alias("is_correction")
        )

    def record(self, requests_df: DataFrame) -> None:
        """Append `requests_df` to the cursor, or upsert it by file name if it contains corrections."""
        request_count, correction_count = requests_df.agg(
            count("*"), count_if("is_correction")
        ).first()
        if correction_count:
            self.table.replace(
                self.table.read()
                .join(requests_df, "file_name", "left_anti")
                .unionByName(requests_df)
            )
        elif request_count:
            self.table.append(requests_df)

    def handled_names(self) -> DataFrame:
        """Return the processed file names, which will not be requested again."""
        return self.table.read().select("file_name")

    def requests(self) -> DataFrame:
        """Return the recorded ingest requests, at most one per file name."""
        return self.table.read().filter(col("run_key").isNotNull())

    def latest_upload(self) -> str | None:
        """Return the ISO timestamp of the latest processed upload, or None if unknown."""
        return self.table.read().agg(format_iso_utc(F.max("last_modified"))).first()[0]
