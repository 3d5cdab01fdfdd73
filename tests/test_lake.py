"""Tests that lake jobs are idempotent, resume after interruption and fail on missing upstream stages."""

import hashlib
import logging
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from presslake.errors import InvalidInputError, MissingInputError
from presslake.jobs.bronze import BronzeFiles
from presslake.jobs.gold import Gold, query_lake
from presslake.jobs.lake import DataLake
from presslake.jobs.landing import LandingCursor
from presslake.jobs.silver import MergeReport, SilverLayer
from presslake.operators.uploads import get_latest_files
from presslake.plans import lake as queries
from presslake.plans import lake_sql
from presslake.schemas import CURATED_COLUMNS, TABLE_SCHEMAS
from presslake.sources.landing import read_landing_folder
from presslake.sources.tables import create_local_dataframe, read_articles, read_table
from tests import odd_tables
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    fetch_sql_rows,
)
from tests.odd_tables import HEADER, make_timestamp


def make_uploads_df(spark, *files):
    rows = [
        (name, make_timestamp(hour), len(content or b""), "tag", content)
        for name, hour, content in files
    ]
    return create_local_dataframe(spark, rows, TABLE_SCHEMAS["landing_files"])


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def make_class_csv(*titles_and_years):
    return (
        HEADER
        + "".join(
            f"{title},text,US,{year}-03-05\n" for title, year in titles_and_years
        ).encode()
    )


def test_poll_requests_runs_only_for_new_file_names(spark, tmp_path):
    cursor = LandingCursor(spark, str(tmp_path))
    cursor.begin(create_local_dataframe(spark, [("old",)], "file_name string"))
    first_poll_df = cursor.poll(
        make_uploads_df(spark, ("old", 9, b""), ("a", 1, b""), ("a", 3, None))
    )
    assert collect_rows(first_poll_df.select("run_key")) == [
        ("ingest_a_2018-03-11T03:30:00.000000+00:00",)
    ]
    assert cursor.poll(make_uploads_df(spark, ("a", 5, b"again"))).isEmpty()
    assert (
        cursor.poll(make_uploads_df(spark, ("a", 5, b"again"), ("A", 2, b""))).count()
        == 1
    )
    assert_same_rows(cursor.handled_names(), [("old",), ("a",), ("A",)])
    assert cursor.latest_upload() == "2018-03-11T03:30:00.000000+00:00"


def test_bronze_ingest_replaces_older_versions_and_is_idempotent(
    spark, tmp_path, caplog
):
    bronze = BronzeFiles(spark, str(tmp_path))
    bronze.ingest(
        make_uploads_df(
            spark,
            ("a", 1, b"one"),
            ("b", 1, b"kept"),
            ("c", 1, b"lost"),
            ("d", 1, None),
        )
    )
    updates_df = make_uploads_df(
        spark, ("a", 2, b"\x00\xff"), ("b", 1, b"kept"), ("c", 2, None), ("d", 1, b"")
    )
    receipt = bronze.ingest(updates_df)
    expected_contents = {"a": b"\x00\xff", "b": b"kept", "d": b""}
    assert (
        dict(collect_rows(bronze.files().select("file_name", "content")))
        == expected_contents
    )
    expected_manifest = [
        (name, name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in expected_contents.items()
    ]
    assert_same_rows(bronze.manifest.read(), expected_manifest)
    assert (receipt.records, receipt.metrics) == (3, {"total_bytes": 6})
    assert collect_rows(bronze.unreadable()) == [("c", make_timestamp(2))]
    assert "unreadable" in caplog.text
    assert bronze.ingest(updates_df) == receipt
    assert bronze.copies.read().filter("content IS NOT NULL").count() == 5


def test_content_of_files_uploaded_once_is_not_shuffled(spark, small_dir):
    single_upload_plan = get_physical_plan(
        get_latest_files(read_table(spark, small_dir, "landing_files"))
    ).split("\n   +- ")[0]
    assert (
        "content" in single_upload_plan
        and "Exchange hashpartitioning" not in single_upload_plan
    )


def test_silver_build_reports_missing_table_or_column(spark, tmp_path):
    with pytest.raises(MissingInputError, match="fake_articles"):
        queries.silver_build(spark, str(tmp_path))
    odd_tables.write_all_tables(tmp_path, {})
    pq.write_table(
        pa.table({"article_id": [1], "title": ["t"], "text": ["x"]}),
        tmp_path / "true_articles.parquet",
    )
    with pytest.raises(
        InvalidInputError, match="true_articles lacks the column.* subject, date"
    ):
        queries.silver_build(spark, str(tmp_path))


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_incremental_merge_matches_full_build(
    spark, odd_dir, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(
        "presslake.operators.sizing.MAX_BROADCAST_KEYS", broadcast_limit
    )
    raw_df = read_articles(spark, odd_dir)
    subject_map_df = read_table(spark, odd_dir, "subject_map")
    expected = fetch_sql_rows(odd_dir, lake_sql.SILVER_STREAM)
    silver = SilverLayer(spark, str(tmp_path))
    initial_count = silver.merge(
        raw_df.filter("article_id % 2 = 0"), subject_map_df
    ).inserted
    assert silver.merge(raw_df, subject_map_df) == MergeReport(
        inserted=len(expected) - initial_count, already_known=initial_count
    )
    assert silver.merge(raw_df, subject_map_df) == MergeReport(
        inserted=0, already_known=len(expected)
    )
    assert_same_rows(silver.articles().select(*CURATED_COLUMNS), expected)


def test_gold_publish_requires_silver(spark, tmp_path):
    with pytest.raises(MissingInputError, match="silver"):
        Gold(spark, str(tmp_path)).publish(SilverLayer(spark, str(tmp_path)))


def test_republishing_replaces_registered_table(spark, odd_dir, small_dir, tmp_path):
    root = str(tmp_path / "it's a lake")
    gold = Gold(spark, root, schema="republished")
    gold.publish(queries.build_silver(spark, small_dir, root))
    silver = queries.build_silver(spark, odd_dir, root)
    assert gold.publish(silver) == gold.publish(silver)
    published_df = spark.table("republished.news_dataset")
    assert_same_rows(
        published_df.select("article_id", *CURATED_COLUMNS),
        fetch_sql_rows(odd_dir, lake_sql.SILVER_BUILD),
    )
    assert "PartitionFilters: [isnotnull(year" in get_physical_plan(
        published_df.filter("year = '2017'")
    )
    assert {
        spark.read.parquet(table.path).count() for table in (silver.table, gold.table)
    } == {published_df.count()}


def test_query_lake_reads_latest_published_data_without_modifying_files(
    spark, odd_dir, small_dir, tmp_path
):
    root = str(tmp_path)
    sql = queries.ARTICLES_PER_LABEL
    with pytest.raises(MissingInputError, match="gold"):
        query_lake(spark, root, sql)
    for data_dir in (small_dir, odd_dir):
        Gold(spark, root, schema="of_another_job").publish(
            queries.build_silver(spark, data_dir, root)
        )
        mtimes_before = get_file_mtimes(tmp_path)
        assert_same_rows(
            query_lake(spark.newSession(), root, sql),
            fetch_sql_rows(data_dir, lake_sql.GOLD_SQL_QUERY),
        )
        assert get_file_mtimes(tmp_path) == mtimes_before


def test_failed_table_registration_warns_and_preserves_data(
    spark, odd_dir, tmp_path, caplog
):
    spark.range(3).write.saveAsTable("default.someone_elses")
    gold = Gold(spark, str(tmp_path), schema="default", name="someone_elses")
    with caplog.at_level(logging.WARNING):
        receipt = gold.publish(queries.build_silver(spark, odd_dir, str(tmp_path)))
    assert "Could not register" in caplog.text
    assert gold.articles().count() == receipt.records > 0
    assert spark.table("default.someone_elses").count() == 3


def test_interrupted_refresh_resumes_without_duplicates(
    spark, odd_dir, tmp_path, monkeypatch
):
    uploads_df = read_table(spark, odd_dir, "landing_files")
    lake = DataLake(spark, str(tmp_path), read_table(spark, odd_dir, "subject_map"))

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(SilverLayer, "build", raise_interrupted)
        with pytest.raises(InterruptedError):
            lake.refresh(uploads_df)
    with pytest.raises(MissingInputError, match="silver stage"):
        lake.refresh(only="gold")
    records_receipt = lake.records.table.receipt()

    receipts = lake.refresh(uploads_df)
    assert receipts["records"] == records_receipt
    assert [
        records_receipt.metrics[f"{class_name}_{metric}"]
        for metric in ("records", "malformed")
        for class_name in ("fake", "real")
    ] == [5, 1, 1, 1]
    assert lake.records.rejected_files().count() == 4
    assert collect_rows(lake.bronze.unreadable()) == [
        ("lost/True.csv", make_timestamp(9))
    ]
    assert lake.refresh(uploads_df) == receipts
    assert_same_rows(
        lake.gold.articles().select(*CURATED_COLUMNS),
        fetch_sql_rows(odd_dir, lake_sql.LAKE_REFRESH),
    )
    assert_same_rows(
        lake.records.malformed_records(),
        [("a b/é/True.csv", "1,2"), ("again/Fake.csv", "1,2,3,4,5")],
    )
    assert ("cut/Fake.csv", "ends_inside_quote") in collect_rows(
        lake.records.rejected_files()
    )


def test_refresh_handles_missing_landing_folder_then_new_and_overwritten_file(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing zone"
    lake = DataLake(spark, str(tmp_path / "lake"))
    assert (
        lake.refresh(read_landing_folder(spark, str(landing_dir)))["gold"].records == 0
    )

    upload_path = landing_dir / "night desk" / "True.csv"
    upload_path.parent.mkdir(parents=True)
    for mtime, title in enumerate([b"first", b"second"], 1):
        upload_path.write_bytes(HEADER + title + b",text,worldnews,2017-03-05\n")
        os.utime(upload_path, (mtime, mtime))
        lake.refresh(read_landing_folder(spark, str(landing_dir)))
    assert collect_rows(lake.bronze.manifest.read().select("bronze_name")) == [
        ("night desk/True.csv",)
    ]
    assert collect_rows(
        lake.gold.articles().select("title", "subject", "year_month")
    ) == [("second", "World", "2017-03")]


def test_every_landing_file_is_ingested_or_reported(spark, tmp_path):
    landing_dir, lake = tmp_path / "landing #1 100%", DataLake(
        spark, str(tmp_path / "lake")
    )
    files = {
        "_desk/Fake.csv": make_class_csv(("hidden", 2017)),
        "b/c/True.csv": b"",
        ".note": b"a",
        "_n é.txt.gz": b"\xff",
    }
    for name, content in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(content)
    (landing_dir / "lost").write_bytes(b"vanishes once it is listed")
    listing_df = read_landing_folder(spark, str(landing_dir))
    (landing_dir / "lost").unlink()

    lake.refresh(listing_df)
    expected_manifest = [
        (name, name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert_same_rows(lake.bronze.manifest.read(), expected_manifest)
    assert collect_rows(lake.bronze.unreadable().select("file_name")) == [("lost",)]
    assert collect_rows(lake.records.rejected_files()) == [("b/c/True.csv", "empty")]
    assert collect_rows(lake.gold.articles().select("title")) == [("hidden",)]


def test_large_csv_is_processed_in_chunks(spark, tmp_path):
    texts = [f'{i} said "yes",\n\n' * 500 for i in range(600)]
    body = "".join(f'"{text.replace('"', '""')}",t,US,\r\n' for text in texts).encode()
    csv_bytes = (
        b"\xef\xbb\xbf\ntext,title,subject,date\ncut,short\n" + body + b"1,2,3,4,5"
    )
    # The second file is deliberately truncated, which is detectable only in its last chunk.
    files = {"Fake.csv": csv_bytes, "True.csv": csv_bytes + b'\n"open'}
    (tmp_path / "landing").mkdir()
    for name, content in files.items():
        (tmp_path / "landing" / name).write_bytes(content)

    lake = DataLake(spark, str(tmp_path / "lake"))
    lake.refresh(read_landing_folder(spark, str(tmp_path / "landing")))
    chunks = [
        row.content
        for row in lake.bronze.files()
        .filter("file_name = 'Fake.csv'")
        .orderBy("part")
        .collect()
    ]
    assert b"".join(chunks) == csv_bytes and max(map(len, chunks)) < len(csv_bytes) / 3
    assert_same_rows(
        lake.gold.articles().select("text", "label"), [(text, 0) for text in texts]
    )
    assert_same_rows(
        lake.records.malformed_records(),
        [("Fake.csv", "cut,short"), ("Fake.csv", "1,2,3,4,5")],
    )
    assert collect_rows(lake.records.rejected_files()) == [
        ("True.csv", "ends_inside_quote")
    ]


def test_incremental_refresh_writes_only_affected_tables_and_partitions(
    spark, tmp_path
):
    lake = DataLake(spark, str(tmp_path))
    uploads = [
        ("a/Fake.csv", 1, make_class_csv(("old", 2015), ("both", 2016))),
        ("b/Fake.csv", 1, make_class_csv(("both", 2016), ("gone", 2017))),
    ]

    def run_refresh(*new_uploads):
        uploads.extend(new_uploads)
        mtimes_before = get_file_mtimes(tmp_path)
        receipts = lake.refresh(make_uploads_df(spark, *uploads))
        new_paths = {
            path.relative_to(tmp_path)
            for path in get_file_mtimes(tmp_path).keys() - mtimes_before.keys()
        }
        return receipts, {
            part
            for path in new_paths
            if "_replaced" not in path.parts
            for part in path.parts
        }

    def read_gold_titles():
        return sorted(
            row.title for row in spark.read.parquet(lake.gold.table.path).collect()
        )

    run_refresh()
    assert (
        not {"records", "silver", "gold"} & run_refresh(("logo.png", 2, b"\x89PNG"))[1]
    )

    receipts, new_path_parts = run_refresh(
        ("b/Fake.csv", 3, make_class_csv(("new", 2018), ("undated", "no")))
    )
    assert (
        receipts["records"].records == 2
        and "year=2018" in new_path_parts
        and "year=2015" not in new_path_parts
    )
    assert read_gold_titles() == ["both", "new", "old", "undated"]

    run_refresh(("a/Fake.csv", 4, None))
    assert read_gold_titles() == ["new", "undated"]
    assert not {"records", "silver", "gold"} & run_refresh()[1]
