"""Tests that streaming results match batch results regardless of arrival order, batch boundaries and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from presslake.jobs.bronze import BronzeFiles
from presslake.jobs.lake import DataLake
from presslake.jobs.landing import LandingCursor
from presslake.jobs.silver import SilverLayer
from presslake.plans import dashboard_sql, lake_sql
from presslake.schemas import CLASS_TABLES, CURATED_COLUMNS, TABLE_SCHEMAS
from presslake.sources.store import StoredTable
from presslake.sources.tables import (
    create_local_dataframe,
    read_articles,
    read_table,
    stream_table,
)
from presslake.streaming.landing import watch_landing_folder, watch_landing_zone
from presslake.streaming.monthly_counts import (
    keep_monthly_counts,
    get_monthly_counts_table,
)
from presslake.streaming.silver import keep_silver_current
from tests.helpers import assert_same_rows, collect_rows, fetch_sql_rows
from tests.odd_tables import HEADER, TABLES, make_timestamp, write_table


def write_article_batch(feed_dir, part):
    for name in CLASS_TABLES.values():
        shuffled = random.Random(0).sample(TABLES[name], len(TABLES[name]))
        write_table(
            f"{feed_dir}/{name}.parquet/part-{part}.parquet", name, shuffled[part::2]
        )


def crash_after_next_write(monkeypatch, start_query):
    """Run a stream that fails after writing a micro-batch but before committing its progress."""
    original_append = StoredTable.append

    def append_then_fail(table, df):
        original_append(table, df)
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(StoredTable, "append", append_then_fail)
        with pytest.raises(StreamingQueryException):
            start_query().awaitTermination()


def test_silver_deduplicates_across_batches_and_crash_recovery(
    spark, odd_dir, tmp_path, monkeypatch
):
    feed_dir = tmp_path / "feed"
    root = str(tmp_path / "lake")
    subjects = read_table(spark, odd_dir, "subject_map")

    def start_query():
        return keep_silver_current(
            read_articles(spark, str(feed_dir), stream_table), subjects, root
        )

    write_article_batch(feed_dir, 0)
    start_query().awaitTermination()
    write_article_batch(feed_dir, 1)
    crash_after_next_write(monkeypatch, start_query)
    start_query().awaitTermination()
    silver = SilverLayer(spark, root)
    state = silver.table.state()
    start_query().awaitTermination()
    assert silver.table.state() == state
    assert_same_rows(
        silver.articles().select(*CURATED_COLUMNS),
        fetch_sql_rows(odd_dir, lake_sql.SILVER_STREAM),
    )


def test_monthly_counts_include_late_rows_without_double_counting(
    spark, odd_dir, tmp_path, monkeypatch
):
    feed_dir = tmp_path / "feed"
    root = str(tmp_path / "lake")
    subjects = read_table(spark, odd_dir, "subject_map")

    def start_query():
        return keep_monthly_counts(
            read_articles(spark, str(feed_dir), stream_table), subjects, root
        )

    write_article_batch(feed_dir, 0)
    start_query().awaitTermination()
    write_article_batch(feed_dir, 1)
    crash_after_next_write(monkeypatch, start_query)
    start_query().awaitTermination()
    assert_same_rows(
        get_monthly_counts_table(spark, root).read(),
        fetch_sql_rows(odd_dir, dashboard_sql.MONTHLY_STREAM),
    )


def test_refresh_preserves_streamed_articles(spark, odd_dir, tmp_path):
    feed_dir = tmp_path / "feed"
    root = str(tmp_path / "lake")
    subjects = read_table(spark, odd_dir, "subject_map")
    lake = DataLake(spark, root, subjects)

    def stream_articles(part, *titles):
        for name, rows in zip(
            CLASS_TABLES.values(), ([(1, title, "b", "c", "d") for title in titles], [])
        ):
            write_table(f"{feed_dir}/{name}.parquet/part-{part}.parquet", name, rows)
        keep_silver_current(
            read_articles(spark, str(feed_dir), stream_table), subjects, root
        ).awaitTermination()

    def refresh_and_get_titles(hour, *titles):
        content = HEADER + "".join(f"{title},b,c,d\n" for title in titles).encode()
        lake.refresh(
            create_local_dataframe(
                spark,
                [("Fake.csv", make_timestamp(hour), 1, "tag", content)],
                TABLE_SCHEMAS["landing_files"],
            )
        )
        return sorted(row.title for row in lake.gold.articles().collect())

    stream_articles(0, "streamed", "streamed first")
    assert refresh_and_get_titles(1, "streamed first", "landed first", "landed") == [
        "landed",
        "landed first",
        "streamed",
        "streamed first",
    ]
    stream_articles(1, "landed first")
    assert refresh_and_get_titles(2, "new") == [
        "landed first",
        "new",
        "streamed",
        "streamed first",
    ]


def test_many_micro_batches_use_no_state_store_and_few_directories(
    spark, odd_dir, tmp_path
):
    for batch_id in range(50):
        write_table(
            f"{tmp_path}/feed/{batch_id}.parquet",
            "fake_articles",
            [(1, str(batch_id // 2), "", "US", "2017-03-05")],
        )
    stream_df = (
        spark.readStream.schema(TABLE_SCHEMAS["fake_articles"])
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/feed")
    )
    query = keep_monthly_counts(
        stream_df.selectExpr("*", "0 AS label"),
        read_table(spark, odd_dir, "subject_map"),
        str(tmp_path),
    )
    query.awaitTermination()
    assert (query.lastProgress.batchId, query.lastProgress.stateOperators) == (49, [])
    assert collect_rows(
        spark.read.parquet(get_monthly_counts_table(spark, str(tmp_path)).path)
    ) == [("2017-03", "US", 25, 25, 0)]
    assert sum(path.is_dir() for path in (tmp_path / "dashboard").rglob("*")) == 3


@pytest.mark.parametrize("newest_first", [False, True])
def test_landing_watcher_result_is_independent_of_arrival_order(
    spark, odd_dir, tmp_path, monkeypatch, newest_first
):
    feed_dir = tmp_path / "feed"
    root = str(tmp_path / "lake")
    processed_df = read_table(spark, odd_dir, "processed_files")

    def start_query():
        return watch_landing_zone(
            stream_table(spark, str(feed_dir), "landing_files"), root, processed_df
        )

    initially_unreadable = [
        ("mended", make_timestamp(0), 1, "tag", None),
        ("mended", make_timestamp(9), 1, "tag", b"x"),
    ]
    uploads = sorted(
        TABLES["landing_files"] + initially_unreadable,
        key=lambda upload: upload[1],
        reverse=newest_first,
    )
    write_table(
        f"{feed_dir}/landing_files.parquet/part-0.parquet",
        "landing_files",
        uploads[:-4],
    )
    start_query().awaitTermination()
    write_table(
        f"{feed_dir}/landing_files.parquet/part-1.parquet",
        "landing_files",
        uploads[-6:],
    )
    crash_after_next_write(monkeypatch, start_query)
    start_query().awaitTermination()

    cursor_df = spark.read.parquet(LandingCursor(spark, root).table.path).filter(
        "run_key IS NOT NULL"
    )
    expected = fetch_sql_rows(odd_dir, lake_sql.LANDING_WATCH_STREAM)
    assert_same_rows(
        cursor_df.filter("file_name != 'mended'").drop("etag", "is_correction"),
        expected,
    )
    assert collect_rows(
        cursor_df.filter("file_name = 'mended'").select(
            "last_modified", "is_correction"
        )
    ) == [(make_timestamp(0), newest_first)]
    contents = {upload[:2]: upload[4] for upload in uploads}
    expected_files = [
        (name, contents[name, last_modified]) for name, last_modified, *_ in expected
    ]
    assert_same_rows(
        BronzeFiles(spark, root).files().select("file_name", "content"), expected_files
    )


def test_folder_watcher_ingests_all_files_in_one_shot_and_continuous_modes(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    root = str(tmp_path / "lake")
    files = {"_desk/Fake.csv": b"hello", ".note": b"a", "empty": b""}
    (landing_dir / "_desk").mkdir(parents=True)
    for name, content in files.items():
        (landing_dir / name).write_bytes(content)
        query = watch_landing_folder(
            spark, str(landing_dir), root, continuous=not content
        )
        try:
            while not query.awaitTermination(0.2) and (
                content or query.lastProgress is None
            ):
                pass
            assert query.isActive == (not content)
        finally:
            query.stop()
        assert (name,) in collect_rows(LandingCursor(spark, root).handled_names())
    assert_same_rows(
        BronzeFiles(spark, root).files().select("file_name", "content"),
        list(files.items()),
    )
