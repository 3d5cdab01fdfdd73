"""Tables stored as plain folders that any Spark reader can open, each with a receipt from the stage that wrote it.

An overwrite is staged next to its table and swapped in once complete, so a job can read the table it
is overwriting and a failed write leaves existing data intact. Output from earlier runs is never
deleted: it is archived in `_replaced` next to the table, for a retention policy to expire. Each table
supports only one writer at a time.
"""

import hashlib
import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial, reduce
from threading import Thread

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import bit_xor, count, lit, xxhash64
from pyspark.sql.types import StructType

from presslake.errors import MissingInputError
from presslake.session import run_concurrently
from presslake.sources import folders

log = logging.getLogger(__name__)

RECEIPT_FILE = "_receipt.json"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
METRICS_WAIT_SECONDS = 600


@dataclass(frozen=True)
class WriteReceipt:
    """Metadata for a write to the whole table or to `partitions`. `built_from` is the fingerprint of its inputs."""

    path: str
    records: int
    bytes_written: int
    metrics: dict
    built_from: str | dict | None
    partitions: list[str] | None
    application: str = field(repr=False)
    schema: dict = field(repr=False)

    @property
    def columns(self) -> list[str]:
        """The names of the stored columns, in order."""
        return [column["name"] for column in self.schema["fields"]]


@dataclass(frozen=True)
class StoredTable:
    """A table in the folder `path`, on local disk or any storage Spark can access.

    A `live` table is repeatedly overwritten by a stream. Superseded versions written by the running
    application are deleted instead of archived.
    """

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    live: bool = False

    def replace(
        self,
        rows: DataFrame,
        built_from: str | dict | None = None,
        partitions: Sequence[str] | None = None,
        **metrics: Column,
    ) -> WriteReceipt:
        """Overwrite the table, or only the folders in `partitions`, collecting `metrics` during the write."""
        self._begin()
        observation = Observation()
        self._writer(rows.observe(observation, *_build_metric_columns(metrics))).save(
            self._pending
        )
        for partition in partitions or ():
            folders.create_folder(self.spark, f"{self._pending}/{partition}")
        return self._finish(
            rows, _get_observed_metrics(observation), built_from, partitions
        )

    def replace_by_partition(
        self,
        partition_dfs: Mapping[str, DataFrame],
        built_from: str | dict | None = None,
        **metrics: Column,
    ) -> WriteReceipt:
        """Overwrite a table that has a single partition column, given one DataFrame per partition value.

        With `replace`, Spark sorts each task's rows by that column, which spills when rows are wide.
        This method writes directly to the partition folders and computes `metrics` from the written data.
        """
        (partition_col,) = self.partition_by

        def write_partition(value: str, rows: DataFrame) -> DataFrame:
            folder = f"{self._pending}/{self.partition(value)}"
            output_df = rows.drop(partition_col)
            output_df.write.save(folder, self.file_format, **self.options)
            written_df = self.spark.read.load(
                folder, self.file_format, output_df.schema, **self.options
            )
            return written_df.withColumn(partition_col, lit(value)).select(
                *rows.columns
            )

        self._begin()
        rows = reduce(
            DataFrame.union,
            run_concurrently(
                self.spark,
                (partial(write_partition, *item) for item in partition_dfs.items()),
            ),
        )
        return self._finish(
            rows,
            rows.agg(*_build_metric_columns(metrics)).first().asDict(),
            built_from,
            None,
        )

    def stored(self, rows: DataFrame, built_from: str | None = None) -> DataFrame:
        """Overwrite the table with `rows` and read it back."""
        self.replace(rows, built_from)
        return self.read()

    def append(self, rows: DataFrame) -> None:
        """Append `rows`, creating the table if needed. Appends are not atomic, so callers must deduplicate by key."""
        if not self.exists():
            self.replace(rows)
            return
        # A unique attempt ID prevents this write from committing files left behind by a crashed one.
        self._writer(rows).option(
            "mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31
        ).save(self.path)

    def read(self) -> DataFrame:
        """Read the table using the schema recorded in its receipt."""
        receipt = self.receipt()
        reader = self.spark.read.format(self.file_format).schema(
            StructType.fromJson(receipt.schema)
        )
        return reader.options(**self.options).load(self.path).select(*receipt.columns)

    def exists(self) -> bool:
        """Return whether any write has committed. For the table's writer only, as it resumes an interrupted commit."""
        self._publish()
        return folders.exists(self.spark, f"{self.path}/{RECEIPT_FILE}")

    def receipt(self) -> WriteReceipt:
        """Return the receipt of the latest overwrite. Raise if there is none or a commit is incomplete."""
        receipt = self._receipt_in(self.path)
        if receipt is None or self._receipt_in(self._pending):
            raise MissingInputError(
                f"There is no finished table at {self.path}; build it first."
            )
        return receipt

    def files(self) -> list[str]:
        """List the table's data files. Raise if the latest build did not succeed."""
        df = self.read()
        if folders.exists(self.spark, self._pending):
            raise MissingInputError(
                f"The latest build of {self.path} did not finish; run it again."
            )
        return df.inputFiles()

    def state(self) -> str:
        """Return the table's current fingerprint for downstream stages to record. Raise in the same cases as `files`."""
        return fingerprint_files(self.files())

    def is_built_from(self, inputs: str | dict) -> bool:
        """Return whether the latest build completed and its input fingerprint matches `inputs`."""
        return (
            self.exists()
            and not folders.exists(self.spark, self._pending)
            and self.receipt().built_from == inputs
        )

    def partition(self, *values: object) -> str:
        """Return the relative partition path for the given values of the leading partition columns."""
        pairs = zip(self.partition_by, values)
        return "/".join(
            f"{column}={NULL_PARTITION if value is None else value}"
            for column, value in pairs
        )

    @property
    def _pending(self) -> str:
        parent, slash, name = self.path.rstrip("/").rpartition("/")
        return f"{parent}{slash}_{name}.pending"

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        writer = rows.write.mode("append").format(self.file_format)
        return writer.options(**self.options).partitionBy(*self.partition_by)

    def _begin(self) -> None:
        self._publish()
        self._set_aside(self._pending)
        folders.create_folder(self.spark, self._pending)

    def _finish(
        self,
        rows: DataFrame,
        metrics: dict,
        built_from: str | dict | None,
        partitions: Sequence[str] | None,
    ) -> WriteReceipt:
        size = folders.size_in_bytes(self.spark, self._pending)
        receipt_fields = (
            metrics.pop("records"),
            size,
            metrics,
            built_from,
            None if partitions is None else list(partitions),
        )
        receipt = WriteReceipt(
            self.path,
            *receipt_fields,
            self.spark.sparkContext.applicationId,
            rows.schema.jsonValue(),
        )
        folders.create_json_atomically(
            self.spark, f"{self._pending}/{RECEIPT_FILE}", asdict(receipt)
        )
        self._publish()
        log.info(
            "Wrote %s: %d records, %d bytes, columns %s %s",
            self.path,
            receipt.records,
            size,
            rows.columns,
            metrics,
        )
        return receipt

    def _receipt_in(self, folder: str) -> WriteReceipt | None:
        path = f"{folder}/{RECEIPT_FILE}"
        return (
            WriteReceipt(**folders.read_json(self.spark, path))
            if folders.exists(self.spark, path)
            else None
        )

    def _publish(self) -> None:
        """Commit a completed staged write by moving it into place, resuming if previously interrupted."""
        staged_receipt = self._receipt_in(self._pending)
        if staged_receipt is None:
            return
        if staged_receipt.partitions is None:
            previous_receipt = self._receipt_in(self.path) if self.live else None
            if (
                previous_receipt
                and previous_receipt.application
                == self.spark.sparkContext.applicationId
            ):
                folders.delete_owned_folder(self.spark, self.path)
            self._set_aside(self.path)
            folders.move(self.spark, self._pending, self.path)
            return
        for name in (*staged_receipt.partitions, RECEIPT_FILE):
            if folders.exists(self.spark, f"{self._pending}/{name}"):
                self._set_aside(f"{self.path}/{name}")
                folders.move(
                    self.spark, f"{self._pending}/{name}", f"{self.path}/{name}"
                )
        if staged_receipt.application == self.spark.sparkContext.applicationId:
            folders.delete_owned_folder(self.spark, self._pending)
        self._set_aside(self._pending)

    def _set_aside(self, path: str) -> None:
        if folders.exists(self.spark, path):
            parent, slash, _ = self.path.rstrip("/").rpartition("/")
            relative_path = path.removeprefix(parent + slash)
            folders.move(
                self.spark,
                path,
                f"{parent}{slash}_replaced/{uuid.uuid4().hex}/{relative_path}",
            )


def fingerprint_files(files: Iterable[str]) -> str:
    """Fingerprint data files by path. This identifies their content because Spark never reuses a file name."""
    return hashlib.sha256("\n".join(sorted(files)).encode()).hexdigest()


def fingerprint_content(df: DataFrame) -> str:
    """Return an order-independent fingerprint of a DataFrame whose rows are distinct."""
    num_rows, checksum = df.agg(count("*"), bit_xor(xxhash64(*df.columns))).first()
    return f"{num_rows}:{checksum}"


def _build_metric_columns(metrics: Mapping[str, Column]) -> list[Column]:
    return [
        count("*").alias("records"),
        *(metric.alias(name) for name, metric in metrics.items()),
    ]


def _get_observed_metrics(observation: Observation) -> dict:
    # Metrics arrive through a listener after the write. If the listener fails, `get` blocks forever.
    metrics = {}
    metrics_thread = Thread(target=lambda: metrics.update(observation.get), daemon=True)
    metrics_thread.start()
    metrics_thread.join(METRICS_WAIT_SECONDS)
    if not metrics:
        raise TimeoutError(
            "Spark did not report the metrics of a write, so it is left unfinished."
        )
    return metrics
