"""List the uploads in a landing folder and read their content in size-limited parts, as DataFrames.

Spark's file sources skip empty files and names that start with `_` or `.`, and load each file into a
single value limited to 2 GB. Landing folders are therefore listed and read on executors with PyArrow.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched
from urllib.parse import quote, urlencode

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    length,
    lit,
    sha2,
    timestamp_micros,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from presslake.functions.numbers import total
from presslake.session import checkpointed
from presslake.sources import folders
from presslake.sources.class_files import split_file
from presslake.sources.tables import create_local_dataframe

LISTING_SCHEMA = "file_name string, is_folder boolean, micros bigint, file_size bigint"
PARTS_SCHEMA = (
    "file_name string, last_modified timestamp, part int, header binary, content binary, "
    "is_last boolean, file_size bigint, sha256 string"
)
ENTRIES_PER_BATCH = 10_000
BYTES_PER_BATCH = 16 * 1024**2
BYTES_PER_TASK = 256 * 1024**2
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
FILE_OPEN_COST_BYTES = 256 * 1024


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file under `folder`, regardless of name or size, or no rows if the folder is missing.

    Instead of `content`, each row has a `zone` column with the landing zone URI. Top-level folders are
    distributed across tasks and listed recursively.
    """
    zone_uri = _to_arrow_uri(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(LISTING_SCHEMA))

    def list_children(parents_df: DataFrame, recursive: bool) -> DataFrame:
        def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = [
                name for batch in batches for name in batch["file_name"].to_pylist()
            ]
            for entries in batched(
                _entries(zone_uri, names, recursive), ENTRIES_PER_BATCH
            ):
                yield pa.record_batch(list(zip(*entries, strict=True)), schema=schema)

        return parents_df.mapInArrow(list_entries, LISTING_SCHEMA)

    top_level_df = checkpointed(
        list_children(
            create_local_dataframe(spark, [("",)], "file_name string"), recursive=False
        )
    )
    nested_df = list_children(
        top_level_df.where("is_folder").repartition(
            spark.sparkContext.defaultParallelism
        ),
        recursive=True,
    )
    return checkpointed(top_level_df.where(~col("is_folder")).union(nested_df)).select(
        "file_name",
        timestamp_micros("micros").alias("last_modified"),
        "file_size",
        concat_ws("-", F.hex("micros"), F.hex("file_size")).alias("etag"),
        lit(zone_uri).alias("zone"),
    )


def read_upload_parts(uploads_df: DataFrame) -> DataFrame:
    """Read deduplicated uploads as numbered parts, from either their `content` column or their `zone`.

    A file's last part includes its size and SHA-256; both are null if the file could not be fully
    read. Each file is streamed by a single task because the digest must be computed sequentially.
    """
    schema = to_arrow_schema(StructType.fromDDL(PARTS_SCHEMA))
    if "content" in uploads_df.columns:
        content = col("content")
        single_part_cols = (
            lit(0),
            lit(None).cast("binary"),
            content,
            lit(True),
            length(content).cast("bigint"),
        )
        return uploads_df.select(
            "file_name", "last_modified", *single_part_cols, sha2(content, 256)
        ).toDF(*schema.names)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for upload in (upload for batch in batches for upload in batch.to_pylist()):
            for part in _read_parts(upload["zone"], upload["file_name"]):
                rows.append(upload | part)
                if (
                    buffered_bytes := buffered_bytes + len(part["content"] or b"")
                ) >= BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    num_files, total_bytes = uploads_df.agg(count("*"), total("file_size")).first()
    parallelism = uploads_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        1,
        min(
            num_files,
            max(
                parallelism,
                (total_bytes + num_files * FILE_OPEN_COST_BYTES) // BYTES_PER_TASK,
            ),
        ),
    )
    partitioned_df = uploads_df.select(
        "zone", "file_name", "last_modified"
    ).repartitionByRange(num_tasks, "file_name")
    return partitioned_df.mapInArrow(read_files, PARTS_SCHEMA)


def _to_arrow_uri(spark: SparkSession, folder: str) -> str:
    """Convert `folder` to a PyArrow URI, using the session's S3 endpoint for S3A paths."""
    scheme, _, path = folders.qualify_path(spark, folder).partition(":")
    if scheme != "s3a":
        return f"{scheme}:{quote(path, safe='/:@')}"
    query_params = {}
    if endpoint := spark.conf.get("spark.hadoop.fs.s3a.endpoint", None):
        protocol, _, address = endpoint.rpartition("://")
        query_params = {"endpoint_override": address, "scheme": protocol or "https"}
    return f"s3:{quote(path)}?{urlencode(query_params)}"


def _entries(zone_uri: str, parents: list[str], recursive: bool) -> Iterator[tuple]:
    """Yield the files and subfolders in `parents` or, if `recursive`, only the files at every depth."""
    fs, root = FileSystem.from_uri(zone_uri)
    while parents:
        parent = parents.pop()
        for entry in fs.get_file_info(
            FileSelector(f"{root}/{parent}", allow_not_found=True)
        ):
            name = parent + entry.base_name
            if entry.type != FileType.Directory:
                yield name, False, (entry.mtime_ns or 0) // 1000, entry.size or 0
            elif recursive:
                parents.append(f"{name}/")
            else:
                yield f"{name}/", True, None, None


def _read_parts(zone_uri: str, file_name: str) -> Iterator[dict]:
    fs, root = FileSystem.from_uri(zone_uri)
    digest = hashlib.sha256()
    size = 0
    pending_part = {"part": 0, "header": None, "content": b"", "is_last": False}
    try:
        with fs.open_input_stream(f"{root}/{file_name}", compression=None) as stream:
            for part_index, (header, content) in enumerate(
                split_file(file_name, stream)
            ):
                if part_index:
                    yield pending_part
                pending_part = {
                    "part": part_index,
                    "header": header,
                    "content": content,
                    "is_last": False,
                }
                digest.update(content)
                size += len(content)
    except OSError:
        yield pending_part | {"content": None, "is_last": True}
    else:
        yield pending_part | {
            "is_last": True,
            "file_size": size,
            "sha256": digest.hexdigest(),
        }
