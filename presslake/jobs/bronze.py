"""Bronze layer: byte-for-byte copies of landed files, and the records parsed from the class files.

Files are stored as rows of a Parquet table rather than as separate objects, so millions of small
uploads are compacted into a few large files, a large upload is split into parts that are read in
parallel, and any file name is safe. Each run that copies files is a numbered delivery.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    greatest,
    lit,
    min_by,
    struct,
    when,
)

from presslake.functions.numbers import total
from presslake.functions.verdicts import is_fake, is_real
from presslake.operators.sizing import materialise_and_broadcast_if_small
from presslake.operators.uploads import UPLOAD_KEY, get_latest_files, latest_uploads
from presslake.schemas import RAW_FIELDS
from presslake.session import run_concurrently
from presslake.sources.class_files import (
    ARTICLE,
    MALFORMED_RECORD,
    REJECTED_FILE,
    REJECTION_REASONS,
    class_label,
    parse_class_files,
)
from presslake.sources.landing import read_upload_parts
from presslake.sources.store import WriteReceipt, StoredTable, fingerprint_content

log = logging.getLogger(__name__)

COPY_KEY = ["file_name", "delivery"]


class BronzeFiles:
    """Versioned storage for landed files. The most recently stored version of a file supersedes the others."""

    def __init__(self, spark: SparkSession, root: str):
        self.copies = StoredTable(spark, f"{root}/bronze/files")
        self.manifest = StoredTable(spark, f"{root}/bronze/manifest")
        self._states: dict[str, dict] = {}

    def ingest(self, uploads_df: DataFrame) -> WriteReceipt:
        """Copy the uploads, refresh the manifest and return the manifest's write receipt."""
        self.copy(uploads_df)
        state = self.state()
        if self.manifest.is_built_from(state):
            return self.manifest.receipt()
        file_name = col("file_name")
        readable_df = self._current().filter(col("sha256").isNotNull())
        manifest_df = readable_df.select(
            file_name.alias("original_name"),
            file_name.alias("bronze_name"),
            "file_size",
            "sha256",
        )
        return self.manifest.replace(manifest_df, state, total_bytes=total("file_size"))

    def copy(self, uploads_df: DataFrame) -> None:
        """Append the latest upload for each file name, unless it is already the current version in bronze.

        An unreadable upload is recorded and logged, then retried the next time it appears in the input.
        """
        files_df = get_latest_files(uploads_df)
        delivery = 1
        if self.copies.exists():
            existing_df = self._current().filter(col("sha256").isNotNull())
            pending_df = materialise_and_broadcast_if_small(
                latest_uploads(uploads_df)
                .select(*UPLOAD_KEY)
                .join(existing_df, UPLOAD_KEY, "left_anti")
            )
            if pending_df.isEmpty():
                return
            files_df = files_df.join(pending_df, UPLOAD_KEY, "left_semi")
            delivery = _get_latest_delivery(self._entries()) + 1
        self.copies.append(
            read_upload_parts(files_df).withColumn("delivery", lit(delivery))
        )
        if (
            unreadable_count := self._entries()
            .filter((col("delivery") == delivery) & col("sha256").isNull())
            .count()
        ):
            log.warning(
                "Skipped %d unreadable file(s); they have no sha256 in %s",
                unreadable_count,
                self.copies.path,
            )

    def files(self) -> DataFrame:
        """Return the parts of the current file versions. Concatenating `content` in `part` order rebuilds a file."""
        unreadable_df = self._entries().filter(col("sha256").isNull()).select(*COPY_KEY)
        excluded_df = self.replaced().select(*COPY_KEY).union(unreadable_df)
        return self.copies.read().join(
            materialise_and_broadcast_if_small(excluded_df), COPY_KEY, "left_anti"
        )

    def replaced(self) -> DataFrame:
        """Return the superseded file versions, with each file's latest delivery as `replaced_in`."""
        current_df = self._current().select(
            "file_name", col("delivery").alias("replaced_in")
        )
        return (
            self._entries()
            .select(*COPY_KEY)
            .join(current_df, "file_name")
            .filter("delivery < replaced_in")
        )

    def unreadable(self) -> DataFrame:
        """Return the name and modification time of each file whose current upload could not be read."""
        return self._current().filter(col("sha256").isNull()).select(*UPLOAD_KEY)

    def state(self) -> dict:
        """Return a fingerprint of the current files and the last `delivery` that changed a class file (0 if none)."""
        table_state = self.copies.state()
        if table_state not in self._states:
            queries = [
                lambda: fingerprint_content(
                    self._current().select("file_name", "sha256")
                ),
                self._last_class_delivery,
            ]
            self._states = {
                table_state: dict(
                    zip(
                        ["files", "delivery"],
                        run_concurrently(self.copies.spark, queries),
                    )
                )
            }
        return self._states[table_state]

    def _last_class_delivery(self) -> int:
        entries_df = self._entries().filter(class_label(col("file_name")).isNotNull())
        # A file that stays unreadable is recorded on every run, but only its first entry counts as a change.
        delivery = when(col("sha256").isNull(), F.min("delivery")).otherwise(
            F.max("delivery")
        )
        return _get_latest_delivery(
            entries_df.groupBy(*UPLOAD_KEY, "sha256").agg(delivery.alias("delivery"))
        )

    def _entries(self) -> DataFrame:
        return (
            self.copies.read()
            .filter("is_last")
            .select(*COPY_KEY, "last_modified", "file_size", "sha256")
        )

    def _current(self) -> DataFrame:
        latest_version = F.max(
            struct("delivery", "last_modified", "file_size", "sha256")
        )
        return (
            self._entries()
            .groupBy("file_name")
            .agg(latest_version.alias("copy"))
            .select("file_name", "copy.*")
        )


class BronzeRecords:
    """Records parsed from the class files, partitioned by delivery and outcome to allow partition pruning."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = StoredTable(
            spark, f"{root}/bronze/records", partition_by=("delivery", "outcome")
        )
        self.files = BronzeFiles(spark, root)

    def extract(
        self, parts_df: DataFrame, deliveries: range = range(1, 2)
    ) -> WriteReceipt:
        """Parse and store the class files of `deliveries`. The receipt has parsed, malformed and rejected counts."""
        parts_df = parts_df.filter(
            col("delivery").between(deliveries.start, deliveries.stop - 1)
        )
        # The initial load creates the table; incremental loads write only their own delivery partitions.
        new_partitions = None
        if deliveries.start > 1:
            new_partitions = [
                self.table.partition(row.delivery)
                for row in parts_df.select("delivery").distinct().collect()
            ]
        metrics = {
            f"{class_name}_{metric_name}": count_if(
                (col("outcome") == outcome) & class_filter
            )
            for class_name, class_filter in (("fake", is_fake()), ("real", is_real()))
            for metric_name, outcome in (
                ("records", ARTICLE),
                ("malformed", MALFORMED_RECORD),
                ("rejections", REJECTED_FILE),
            )
        }
        records_df = parse_class_files(parts_df, "delivery")
        return self.table.replace(
            records_df, {"delivery": deliveries.stop - 1}, new_partitions, **metrics
        )

    def last_delivery(self) -> int | None:
        """Return the last extracted delivery (the high-water mark), or None if nothing has been extracted."""
        return (
            self.table.receipt().built_from["delivery"] if self.table.exists() else None
        )

    def articles(self) -> DataFrame:
        """Return the well-formed raw records, including duplicates."""
        return self._accepted(ARTICLE).select("file_name", "label", *RAW_FIELDS)

    def changed_since(self, delivery: int) -> DataFrame:
        """Return the records added or superseded after `delivery`."""
        replaced_df = materialise_and_broadcast_if_small(
            self.files.replaced().filter(col("replaced_in") > delivery)
        )
        records_df = (
            self.table.read()
            .filter(col("outcome") == ARTICLE)
            .join(replaced_df, COPY_KEY, "left")
        )
        return records_df.filter(greatest("delivery", "replaced_in") > delivery)

    def malformed_records(self) -> DataFrame:
        """Return the records that do not have exactly four fields, with their source file name."""
        return self._accepted(MALFORMED_RECORD).select("file_name", "record")

    def rejected_files(self) -> DataFrame:
        """Return the class files that could not be parsed at all, with the rejection reason."""
        return self._rejections().select("file_name", "reason")

    def problems(self) -> DataFrame:
        """Count file rejections and malformed records by file and reason."""
        errors_df = self._rejections().union(
            self._accepted(MALFORMED_RECORD).select(*self._rejections().columns)
        )
        return errors_df.groupBy(*errors_df.columns).agg(
            count("*").alias("occurrences")
        )

    def _rejections(self) -> DataFrame:
        most_severe_reason = min_by(
            "reason", array_position(lit(list(REJECTION_REASONS)), col("reason"))
        )
        rejected_df = self._without_replaced(
            self.table.read().filter(col("outcome") == REJECTED_FILE)
        )
        return rejected_df.groupBy("file_name", "label", "outcome").agg(
            most_severe_reason.alias("reason")
        )

    def _accepted(self, outcome: str) -> DataFrame:
        """Return the current rows with the given outcome. A rejection in any part excludes the whole file."""
        records_df = self.table.read()
        rejected_df = materialise_and_broadcast_if_small(
            records_df.filter(col("outcome") == REJECTED_FILE).select(*COPY_KEY)
        )
        return self._without_replaced(
            records_df.filter(col("outcome") == outcome)
        ).join(rejected_df, COPY_KEY, "left_anti")

    def _without_replaced(self, df: DataFrame) -> DataFrame:
        if self.last_delivery() <= 1:
            return df
        return df.join(
            materialise_and_broadcast_if_small(self.files.replaced()),
            COPY_KEY,
            "left_anti",
        )


def _get_latest_delivery(entries_df: DataFrame) -> int:
    return entries_df.agg(F.max("delivery")).first()[0] or 0
