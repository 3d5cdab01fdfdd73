"""Read and write WARC 1.1 (ISO 28500) records as rows with binary `header` and `payload` columns.

`header` holds everything before the payload: the WARC fields and, for HTTP records, the HTTP headers.
Concatenating `header`, `payload` and two CRLFs reproduces the record exactly.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    concat,
    concat_ws,
    conv,
    get,
    lit,
    lpad,
    regexp_extract_all,
    replace,
    sha1,
    substring_index,
    transform,
    translate,
)

from presslake.errors import InvalidInputError
from presslake.llm.arrays import iter_byte_values
from presslake.llm.staging import eager_shuffle_cleanup
from presslake.session import run_concurrently
from presslake.sources import folders

CRLF = "\r\n"
RECORD_END = 2 * CRLF
EXTENSIONS = {"gzip": ".warc.gz", "none": ".warc"}
BATCH_SIZE_BYTES = 8 * 1024**2
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "position": pa.int64(),
        "header": pa.binary(),
        "payload": pa.binary(),
    }
)

CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")


def build_warc_header(fields: dict[str, Column | str], http_headers: Column) -> Column:
    """Build a record's header bytes, omitting null fields and percent-encoding line breaks in column values."""
    lines = []
    for name, value in fields.items():
        if isinstance(value, Column):
            value = replace(
                replace(value.cast("string"), lit("\r"), lit("%0D")),
                lit("\n"),
                lit("%0A"),
            )
        lines.append(concat(lit(f"{name}: "), lit(value)))
    return concat_ws(CRLF, lit("WARC/1.1"), *lines, lit(""), http_headers).cast(
        "binary"
    )


def extract_warc_field(header: Column, name: str) -> Column:
    """Return the value of a WARC field, or null if it is absent. HTTP headers are not searched."""
    fields = substring_index(header.cast("string"), RECORD_END, 1)
    return get(
        regexp_extract_all(
            fields, lit(rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)"), 1
        ),
        0,
    )


def base32_sha1(content: Column) -> Column:
    """Return the WARC-style Base32 SHA-1 without the `sha1:` prefix. Every 10 hex digits map to 8 Base32 digits."""
    groups = regexp_extract_all(sha1(content), lit(".{10}"), 0)
    digits = array_join(
        transform(groups, lambda group: lpad(conv(group, 16, 32), 8, "0")), ""
    )
    return translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def write_warc_files(
    records: DataFrame, folder: str, *, compression: str = "gzip"
) -> None:
    """Write one WARC file per partition into a new folder; `compression` is `gzip` or `none`.

    With gzip, each record is a separate gzip member, so other tools can index and seek within the file.
    Null headers and payloads are treated as empty. Spark's text writer passes the bytes through
    unchanged, and its commit protocol keeps output from failed tasks out of the folder.
    """
    if compression not in EXTENSIONS:
        raise InvalidInputError(f"compression must be one of {', '.join(EXTENSIONS)}.")
    spark = records.sparkSession
    record = concat(*(coalesce(name, lit(b"")) for name in ("header", "payload")))
    content, separator = (
        (_gzip_member(record), "\0") if compression == "gzip" else (record, RECORD_END)
    )
    with eager_shuffle_cleanup(spark):
        records.select(content.cast("string")).write.text(
            folder, compression="none", lineSep=separator
        )
    stems = (
        f"{folder}/{name[:-4]}"
        for name in folders.list_child_names(spark, folder)
        if name.endswith(".txt")
    )
    run_concurrently(
        spark,
        (
            partial(folders.move, spark, f"{stem}.txt", stem + EXTENSIONS[compression])
            for stem in stems
        ),
    )


def read_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all plain or gzipped WARC files under `folder` as (file, position, header, payload) rows.

    Each task loads a whole file, which must be under 2 GB on disk, and parses it record by record.
    Empty files yield no records. A corrupt file raises an error naming the file rather than dropping records.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return files.select("path", "content").mapInArrow(
        _parse_warc_batches, "file string, position long, header binary, payload binary"
    )


def _gzip_member(record: Column) -> Column:
    """Compress a record as a gzip member, omitting the trailing zero byte that the writer adds as its separator."""

    @arrow_udf("binary")
    def compress_records(records: pa.Array) -> pa.Array:
        members = (
            gzip.compress(content + RECORD_END.encode(), 6, mtime=0)
            for content in iter_byte_values(records)
        )
        # A member ends with the high byte of its uncompressed size, which is nonzero from 16 MiB up.
        # In that case, append an empty member so the output still ends in a zero byte.
        padded_members = (
            member + gzip.compress(b"", mtime=0) if member[-1] else member
            for member in members
        )
        return pa.array(
            (member[:-1] for member in padded_members), pa.binary(), size=len(records)
        )

    return compress_records(record)


def _parse_warc_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            try:
                records = _iter_records(
                    gzip.GzipFile(fileobj=stream)
                    if stream.peek(2)[:2] == b"\x1f\x8b"
                    else stream
                )
                for position, (header, payload) in enumerate(records):
                    rows.append(
                        {
                            "file": path,
                            "position": position,
                            "header": header,
                            "payload": payload,
                        }
                    )
                    if (
                        buffered_bytes := buffered_bytes + len(header) + len(payload)
                    ) >= BATCH_SIZE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
            except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
                raise InvalidInputError(
                    f"{path} is not a whole WARC file: {error}"
                ) from error
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _iter_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield (header, payload) pairs, delimited by Content-Length so payloads can safely contain WARC-like data."""
    for first_line in filter(bytes.strip, stream):
        lines = [first_line]
        while lines[-1].strip(b"\r\n"):
            lines.append(stream.readline())
        fields = b"".join(lines)
        length_match = CONTENT_LENGTH_PATTERN.search(fields)
        if not fields.startswith(b"WARC/") or not length_match:
            raise ValueError("a record lacks its version or length")
        block = stream.read(int(length_match[1]))
        if len(block) < int(length_match[1]):
            raise ValueError("the last record is cut off")
        separator_match = HTTP_CONTENT_TYPE_PATTERN.search(
            fields
        ) and BLANK_LINE_PATTERN.search(block)
        payload_offset = separator_match.end() if separator_match else 0
        yield fields + block[:payload_offset], block[payload_offset:]
