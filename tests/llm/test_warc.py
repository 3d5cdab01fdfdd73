"""Test the content-addressed archive and WARC files: exact round trips, revisit records and corruption."""

import base64
import gzip
import hashlib
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, substring

from presslake.errors import InvalidInputError
from presslake.llm import buckets, queries, warc_archive
from presslake.llm.warc_archive import ContentArchive, build_page_index
from presslake.llm.warc_records import (
    read_warc_files,
    extract_warc_field,
    write_warc_files,
)
from presslake.sources.tables import create_local_dataframe
from tests.helpers import get_physical_plan
from tests.llm.samples import generate_text, read_parquet_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def record(fields, block):
    return b"WARC/1.0\r\n%bcontent-length:  %d\r\n\r\n%b\r\n\r\n" % (
        fields,
        len(block),
        block,
    )


# Synthetic records with unusual header formatting, a folded field, non-UTF-8 bytes and a nested record.
WARC_RESPONSE_HEADERS = (
    b"WARC-Type: response\r\nContent-Type: application/http;msgtype=response\r\n"
)
THIRD_PARTY_RECORDS = [
    record(
        b"warc-type:warcinfo\r\nX-Note: caf\xe9\r\n  folded\r\n",
        b"software: none\r\n\r\n",
    ),
    record(
        WARC_RESPONSE_HEADERS,
        b"HTTP/1.0 200 OK\r\nX-Copy: 1\r\n\r\n" + bytes(range(256)),
    ),
    record(
        WARC_RESPONSE_HEADERS,
        b"HTTP/1.0 200 OK\r\nX-Copy: 2\r\n\r\n" + bytes(range(256)),
    ),
    record(b"WARC-Type: resource\r\n", record(WARC_RESPONSE_HEADERS, b"inner")),
    record(b"WARC-Type: metadata\r\n", b""),
    record(b"WARC-Type: metadata\r\n", b""),
]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_round_trip_is_byte_exact_and_deduplicates_payloads(spark, tmp_path, pack):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "crawl.warc").write_bytes(
        b"".join(map(pack, THIRD_PARTY_RECORDS))
    )
    archive = ContentArchive(spark, str(tmp_path / "archive"))
    archive.store_records(read_warc_files(spark, str(tmp_path / "in")))
    assert pq.read_table(tmp_path / "archive" / "payloads").num_rows == 3

    restored_df = archive.records().repartition(1).sortWithinPartitions("position")
    write_warc_files(restored_df, str(tmp_path / "out"))
    assert [
        gzip.decompress(file.read_bytes()) for file in (tmp_path / "out").glob("part-*")
    ] == [b"".join(THIRD_PARTY_RECORDS)]
    fields = restored_df.select(
        *(extract_warc_field(col("header"), name) for name in ("WARC-Type", "X-Copy"))
    ).collect()
    assert fields[:2] == [("warcinfo", None), ("response", None)]


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    raw_records = [
        *THIRD_PARTY_RECORDS[:2],
        record(b"WARC-Type: resource\r\n", b"x" * 2**24),
        *THIRD_PARTY_RECORDS[2:],
    ]
    records_df = create_local_dataframe(
        spark,
        [(raw_record[:-4], None) for raw_record in raw_records],
        "header binary, payload binary",
    ).coalesce(1)
    write_warc_files(records_df, str(tmp_path / "out"))
    (file,) = (tmp_path / "out").glob("*.warc.gz")
    remaining, members = file.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert list(filter(None, members)) == raw_records
    assert read_warc_files(spark, str(tmp_path / "out")).count() == len(raw_records)
    with pytest.raises(InvalidInputError):
        write_warc_files(records_df, str(tmp_path / "other"), compression="bzip2")


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_revisits_with_edge_case_rows_and_column_name_conflicts(
    spark, tmp_path, min_revisit_bytes
):
    long_text = generate_text(1, 300_000)
    rows = [
        (1, "u", "säme"),
        (9, "u\r\nWARC-Type: forged", "säme"),
        (4, None, "säme"),
        (4, None, "säme"),
        (None, "u", "säme"),
    ]
    rows += [
        (2, "u", None),
        (3, "u", ""),
        (5, "u", long_text),
        (6, "u", "\r\n\r\nWARC/1.1\r\n"),
        (6, "u", "\r\n\r\nWARC/1.1\r\n"),
    ]
    conflicting_columns = {
        name: lit("mine") for name in ("payload", "digest", "address", "size")
    }
    archive = ContentArchive(spark, str(tmp_path / "archive"))
    archive.store_pages(
        create_local_dataframe(spark, rows, PAGES_SCHEMA).withColumns(
            conflicting_columns
        ),
        min_revisit_bytes=min_revisit_bytes,
    )
    write_warc_files(archive.records(), str(tmp_path / "warc"), compression="none")

    refers_to = {1: 9, 4: 9} | ({} if min_revisit_bytes else {2: 3})
    assert Counter(
        map(
            tuple,
            build_page_index(read_warc_files(spark, str(tmp_path / "warc"))).collect(),
        )
    ) == Counter(
        (
            page_id,
            len((html or "").encode()),
            digest(html),
            "revisit" if page_id in refers_to else "response",
            refers_to.get(page_id),
        )
        for page_id, _, html in rows
    )


@pytest.mark.parametrize("copies_per_salt", [10, 1000])
def test_rebuilding_records_does_not_shuffle_payloads(
    spark, tmp_path, monkeypatch, session_settings, copies_per_salt
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(warc_archive, "COPIES_PER_SALT", copies_per_salt)
    monkeypatch.setattr(buckets, "BYTES_PER_BUCKET", 4000)
    rows = [
        (b"%d" % n, generate_text(n if n % 3 else 0, 20).encode()) for n in range(300)
    ]
    create_local_dataframe(spark, rows, "header binary, payload binary").write.parquet(
        str(tmp_path / "records")
    )
    archive = ContentArchive(spark, str(tmp_path / "reader's archive"))
    tables_before = spark.catalog.listTables()
    archive.store_records(spark.read.parquet(str(tmp_path / "records")))

    assert sorted(archive.records().collect()) == sorted(rows)
    plan = get_physical_plan(archive.records())
    assert "Bucketed: true" in plan and (
        "_salt" in plan if copies_per_salt == 10 else plan.count("Exchange") == 1
    )
    assert spark.catalog.listTables() == tables_before
    with pytest.raises(InvalidInputError, match="exists already"):
        archive.store_records(archive.records())


def test_write_fails_on_hash_collision(spark, tmp_path, monkeypatch):
    # Stub the digest to force a collision between the payloads.
    monkeypatch.setattr(
        warc_archive, "_address", lambda payload: substring(payload, 1, 1)
    )
    records_df = create_local_dataframe(
        spark, [(b"", b"one"), (b"", b"other")], "header binary, payload binary"
    )
    with pytest.raises(Exception, match="same SHA-256"):
        ContentArchive(spark, str(tmp_path / "archive")).store_records(records_df)


def test_read_fails_on_payload_hash_mismatch(spark, tmp_path):
    # Deliberately corrupted: the address is the hash of a different payload.
    address = hashlib.sha256(b"original").digest()
    pq.write_table(
        pa.table({"header": [b"WARC/1.1"], "address": [address]}), tmp_path / "headers"
    )
    pq.write_table(
        pa.table({"payload": [b"changed"], "address": [address]}), tmp_path / "payloads"
    )
    with pytest.raises(PySparkException, match="intact payload"):
        ContentArchive(spark, str(tmp_path)).records().collect()


@pytest.mark.parametrize(
    "content",
    [
        THIRD_PARTY_RECORDS[1][:-20],
        gzip.compress(THIRD_PARTY_RECORDS[1])[:-20],
        b"plain text",
    ],
)
def test_corrupt_file_error_includes_file_name(spark, tmp_path, content):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(PySparkException, match="damaged.warc is not a whole WARC file"):
        read_warc_files(spark, str(tmp_path)).collect()


def test_empty_table(spark, tmp_path):
    create_local_dataframe(spark, [], PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert queries.archived_pages(spark, str(tmp_path)).collect() == []


def test_query_indexes_every_page(spark, medium_dir):
    pages = sorted(
        (page["page_id"], page["html"])
        for page in read_parquet_rows(medium_dir, "pages")
    )
    max_id_by_html = {html: page_id for page_id, html in pages}
    expected = [
        (
            page_id,
            len(html.encode()),
            digest(html),
            *(
                ("response", None)
                if max_id_by_html[html] == page_id
                else ("revisit", max_id_by_html[html])
            ),
        )
        for page_id, html in pages
    ]
    assert (
        sorted(map(tuple, queries.archived_pages(spark, medium_dir).collect()))
        == expected
    )
