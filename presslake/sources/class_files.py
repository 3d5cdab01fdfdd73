"""Parse article records from the class CSV files, labelling them by file name.

Uploads are stored in a binary column, which Spark's CSV reader cannot read. That reader would also
miss truncated or incorrectly encoded files, so `parse_class_files` splits uploads into
records and fields with regular expressions.
"""

import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    element_at,
    get,
    is_valid_utf8,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from presslake.functions.numbers import total
from presslake.schemas import CLASS_FILES, RAW_FIELDS

ARTICLE = "article"
MALFORMED_RECORD = "malformed_record"
REJECTED_FILE = "rejected_file"
# Ordered from most to least severe.
REJECTION_REASONS = (
    "unreadable",
    "invalid_utf8",
    "empty",
    "ends_inside_quote",
    "wrong_header",
)

PART_BYTES = 1024**2
# A quoted field still unterminated after this many bytes is treated as truncated.
MAX_RECORD_BYTES = 512 * 1024**2

# A single task reads a file of this size in about a second, so repartitioning it would not help.
LEAST_BYTES_SHARED_OUT = 16 * 1024**2

# RFC 4180 with LF or CRLF line endings. Possessive quantifiers keep matching linear and avoid stack overflows.
_LINE_END = r"\r?(?:\n|\z)"
_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!"))(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD = f"{_FIELD}(?:,{_FIELD})*+"
# If no record matches, a quote is unterminated and the rest of the file becomes the final match.
_NEXT_RECORD = rf"\G(?:\A\uFEFF)?+({_RECORD}|(?s:.++)){_LINE_END}"
_WHOLE_RECORDS = re.compile(
    rf"(?:\xEF\xBB\xBF)?+(?:{_RECORD}\r?\n)*+".replace(r"\z", r"\Z").encode()
)
_HEADER_LINE = re.compile(
    rf"(?:\xEF\xBB\xBF)?+(?:\r?\n)*+({_RECORD}\r?\n)".replace(r"\z", r"\Z").encode()
)


def class_label(file_name: Column) -> Column:
    """Derive the label from a file's base name, or return null if it is not a class file."""
    base_name = substring_index(file_name, "/", -1)
    return coalesce(
        *(when(base_name == name, label) for label, name in CLASS_FILES.items())
    )


def parse_class_files(parts: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse the class files in `parts` (from `read_upload_parts`), preserving `passthrough_columns`.

    `outcome` classifies each row as an article with its four fields, a malformed record with its
    raw text in `record`, or a rejected file. The last two include a `reason`.
    """
    records = _parse_and_rebalance_records(parts, passthrough_columns).withColumn(
        "fields", _split_fields(col("record"))
    )
    fields, reason = col("fields"), col("reason")
    is_well_formed = size(fields) == len(RAW_FIELDS)
    field_columns = (
        when(
            is_well_formed, _unquote_field(element_at(fields, col("positions")[name]))
        ).alias(name)
        for name in RAW_FIELDS
    )
    outcome = (
        when(is_well_formed, ARTICLE)
        .when(reason.isNull(), MALFORMED_RECORD)
        .otherwise(REJECTED_FILE)
    )
    return records.select(
        "file_name",
        *passthrough_columns,
        "label",
        *field_columns,
        outcome.alias("outcome"),
        coalesce(reason, when(~is_well_formed, "wrong_field_count")).alias("reason"),
        when(~is_well_formed, col("record")).alias("record"),
    )


def _parse_and_rebalance_records(
    parts: DataFrame, passthrough_columns: tuple[str, ...]
) -> DataFrame:
    """Parse all parts, repartitioning only records from unsplit files that exceed the per-core size threshold."""
    parallelism = parts.sparkSession.sparkContext.defaultParallelism
    unsplit_size = coalesce(when(col("part") == 0, col("file_size")), lit(0))
    max_unsplit_size, total_bytes = parts.agg(
        coalesce(F.max(unsplit_size), lit(0)), total("file_size")
    ).first()
    skew_threshold = max(LEAST_BYTES_SHARED_OUT, total_bytes // parallelism)
    if max_unsplit_size <= skew_threshold:
        return _parse_records(parts, passthrough_columns)
    rebalanced = _parse_records(
        parts.filter(unsplit_size > skew_threshold), passthrough_columns
    ).repartition(parallelism, "number")
    return _parse_records(
        parts.filter(unsplit_size <= skew_threshold), passthrough_columns
    ).union(rebalanced)


def _parse_records(files: DataFrame, passthrough_columns: tuple[str, ...]) -> DataFrame:
    """Return one row per record with its header's field positions, or one row per rejected part with a `reason`."""
    text = concat(coalesce("header", lit(b"")), "content").cast("string")
    files = files.withColumn("body", text)
    text = col("body")
    lines = col("lines")
    header = col("header")
    parsed_files = (
        files.withColumn("label", class_label(col("file_name")))
        .filter(col("label").isNotNull())
        .withColumn(
            "lines", array_remove(regexp_extract_all(text, lit(_NEXT_RECORD), 1), "")
        )
        .withColumn("header", transform(_split_fields(get(lines, 0)), _unquote_field))
    )
    rejection_checks = (
        text.isNull(),
        ~is_valid_utf8(text),
        size(lines) == 0,
        ~try_element_at(lines, lit(-1)).rlike(rf"\A{_RECORD}\r?\z"),
        ~sort_array(header).eqNullSafe(lit(sorted(RAW_FIELDS))),
    )
    reason = coalesce(
        *(
            when(check, name)
            for check, name in zip(rejection_checks, REJECTION_REASONS, strict=True)
        )
    )
    positions = struct(
        *(array_position(header, name).cast("int").alias(name) for name in RAW_FIELDS)
    )
    data_lines = when(col("reason").isNull(), F.slice(lines, 2, size(lines)))
    return (
        parsed_files.withColumns({"reason": reason, "positions": positions})
        .select(
            "file_name",
            *passthrough_columns,
            "label",
            "reason",
            "positions",
            posexplode_outer(data_lines).alias("number", "record"),
        )
        .filter(col("record").isNotNull() | col("reason").isNotNull())
    )


def _split_fields(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_FIELD}),"), 1)


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)


def split_file(
    file_name: str, stream: BinaryIO
) -> Iterator[tuple[bytes | None, bytes]]:
    """Yield (header, content) parts of about `PART_BYTES` each; the contents concatenate to the original file.

    Class files are split on record boundaries, and parts after the first carry the header line, so each
    part can be parsed independently.
    """
    is_class_file = file_name.rpartition("/")[2] in CLASS_FILES.values()
    header = None
    buffer = b""
    while chunk := stream.read(max(PART_BYTES, len(buffer))):
        end = (
            _WHOLE_RECORDS.match(buffer).end()
            if is_class_file and len(buffer) < MAX_RECORD_BYTES
            else len(buffer)
        )
        header_match = (
            _HEADER_LINE.match(buffer, 0, end) if is_class_file and not header else None
        )
        if end and (
            header
            or header_match
            or not is_class_file
            or len(buffer) >= MAX_RECORD_BYTES
        ):
            yield header, buffer[:end]
            header = header_match[1] if header_match else header
            buffer = buffer[end:]
        buffer += chunk
    yield header, buffer
