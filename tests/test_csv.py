"""Test per-class CSV parsing and CSV exports with edge-case values. The malformed files are synthetic."""

import csv
import io
import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from presslake.schemas import CLASS_FILE_SCHEMA, RAW_FIELDS
from presslake.sources.class_files import split_file, parse_class_files
from presslake.sources.csv_export import LOSSLESS_CSV_OPTIONS, export_csv, read_export
from presslake.sources.landing import read_upload_parts
from presslake.sources.tables import create_local_dataframe
from tests.helpers import assert_same_rows, collect_rows
from tests.odd_tables import BOM, HEADER

FRAGMENTS = [
    "a",
    "é",
    "😱",
    " ",
    "\t",
    ",",
    '"',
    '""',
    "\\",
    '\\"',
    "\n",
    "\r",
    "\r\n",
    "#",
    "null",
    "\u2028",
    "\ufeff",
]


def random_records(count, seed):
    rng = random.Random(seed)
    return [
        tuple("".join(rng.choices(FRAGMENTS, k=rng.randrange(5))) for _ in RAW_FIELDS)
        for _ in range(count)
    ]


def replace_empty_with_null(records):
    return [tuple(value or None for value in record) for record in records]


def to_csv_bytes(records, **dialect):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, **dialect).writerows([RAW_FIELDS, *records])
    return buffer.getvalue().encode()


def parse(spark, *contents):
    files = [(f"{i}/Fake.csv", None, content) for i, content in enumerate(contents)]
    uploads_df = create_local_dataframe(
        spark, files, "file_name string, last_modified timestamp, content binary"
    )
    return parse_class_files(read_upload_parts(uploads_df))


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parser_round_trips_csv_writer_output(spark, quoting, line_end):
    records = random_records(400, seed=quoting)
    parsed_df = parse(
        spark, BOM + to_csv_bytes(records, quoting=quoting, lineterminator=line_end)
    )
    assert_same_rows(parsed_df.select(*RAW_FIELDS), replace_empty_with_null(records))


def test_large_file_records_are_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("presslake.sources.class_files.LEAST_BYTES_SHARED_OUT", 0)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    large_file_records = random_records(2000, seed=1)
    small_file_records = random_records(5, seed=2)
    parsed_rows = collect_rows(
        parse(
            spark, to_csv_bytes(large_file_records), to_csv_bytes(small_file_records)
        ).select(spark_partition_id(), *RAW_FIELDS)
    )
    assert_same_rows(
        [row[1:] for row in parsed_rows],
        replace_empty_with_null(large_file_records + small_file_records),
    )
    assert max(Counter(row[0] for row in parsed_rows).values()) < 700


def test_very_large_field_is_not_truncated(spark):
    text = 'say "yes",\n' * 300_000
    assert collect_rows(
        parse(spark, to_csv_bytes([("t", text, "s", "d")])).select("text")
    ) == [(text,)]


@pytest.mark.parametrize(
    ("content", "reason"),
    [
        (None, "unreadable"),
        (b"", "empty"),
        (BOM + b"\r\n\n", "empty"),
        (HEADER + b"a,\xff,c,d\n", "invalid_utf8"),
        (HEADER + b'a,b,c,d\n"open', "ends_inside_quote"),
        (HEADER + b'a,b,c,"open""\nmore,of,the,same\n', "ends_inside_quote"),
        (b"title,text,subject\na,b,c\n", "wrong_header"),
        (b"title,text,subject,date,\na,b,c,d,\n", "wrong_header"),
        (b"title,title,subject,date\na,b,c,d\n", "wrong_header"),
        (b"Title,text,subject, date\na,b,c,d\n", "wrong_header"),
    ],
)
def test_invalid_file_yields_rejection_reason_and_no_records(spark, content, reason):
    assert collect_rows(parse(spark, content).select("outcome", "reason")) == [
        ("rejected_file", reason)
    ]


def test_malformed_record_or_stray_quote_does_not_affect_adjacent_records(spark):
    parsed_df = parse(spark, HEADER + b'a 5" disk,b,c,d\nshort,one\n\ne,f,g,h')
    assert collect_rows(parsed_df.select("outcome", "title", "record")) == [
        ("article", 'a 5" disk', None),
        ("malformed_record", None, "short,one"),
        ("article", "e", None),
    ]


@pytest.mark.parametrize("part_bytes", [1, 50, 1000])
def test_splitting_file_preserves_records(spark, monkeypatch, part_bytes):
    monkeypatch.setattr("presslake.sources.class_files.PART_BYTES", part_bytes)
    csv_body = to_csv_bytes(random_records(200, seed=3)).partition(b"\n")[2]
    file_content = (
        BOM
        + b'\r\n"title",text,subject,date\n'
        + csv_body
        + b'a 5" disk,b,c,d\n\nshort\n'
        + csv_body
    )
    parts = list(split_file("Fake.csv", io.BytesIO(file_content)))
    assert b"".join(content for _, content in parts) == file_content and len(parts) > 5
    parsed_df = parse(spark, *((header or b"") + content for header, content in parts))
    assert_same_rows(
        parsed_df.drop("file_name"), parse(spark, file_content).drop("file_name")
    )


def test_export_overwrites_previous_output_and_round_trips(spark, tmp_path):
    records = [
        *random_records(3000, seed=7),
        (None, None, None, None),
        ("nul\x00", "\x00", "x" * 100_000, ""),
    ]
    path = str(tmp_path / "export")
    export_csv(
        create_local_dataframe(spark, random_records(3, seed=8), CLASS_FILE_SCHEMA),
        path,
    )
    export_csv(create_local_dataframe(spark, records, CLASS_FILE_SCHEMA), path)
    export_df = read_export(spark, path)
    assert_same_rows(export_df, replace_empty_with_null(records))
    assert_same_rows(
        export_df.select("date"),
        [record[3:] for record in replace_empty_with_null(records)],
    )
    assert (
        export_df.count()
        == spark.read.options(**LOSSLESS_CSV_OPTIONS).csv(path).count()
        == len(records)
    )
