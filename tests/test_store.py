"""Test that stored tables are plain directories with all-or-nothing writes."""

from contextlib import suppress
from dataclasses import replace
from itertools import count

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, raise_error, when

from presslake.errors import MissingInputError
from presslake.sources import folders
from presslake.sources.documents import StoredDocument, read_document
from presslake.sources.store import StoredTable


def collect_sorted_ids(df):
    return sorted(row.id for row in df.collect())


def make_failing_df(spark):
    return spark.range(4).select(
        when(col("id") == 3, raise_error("stopped")).otherwise(col("id")).alias("id")
    )


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, f"{tmp_path}/a table")


def test_readers_see_only_new_rows_after_replace(spark, table, tmp_path):
    table.replace(spark.range(2))
    receipt = table.replace(spark.range(5, 8), "inputs", highest=F.max("id"))
    assert (
        collect_sorted_ids(table.read())
        == collect_sorted_ids(spark.read.parquet(table.path))
        == [5, 6, 7]
    )
    assert (receipt.records, receipt.columns, receipt.metrics) == (
        3,
        ["id"],
        {"highest": 7},
    )
    assert receipt.bytes_written > 0
    assert table.receipt() == receipt
    assert table.is_built_from("inputs") and not table.is_built_from("other inputs")
    assert [
        collect_sorted_ids(spark.read.parquet(str(backup)))
        for backup in tmp_path.glob("_replaced/*/a table")
    ] == [[0, 1]]


def test_append_changes_state_and_table_can_be_overwritten_from_itself(spark, table):
    table.append(spark.range(2))
    state = table.state()
    table.append(spark.range(2, 3))
    assert table.state() != state
    table.replace(table.read().coalesce(1))
    assert (len(table.files()), collect_sorted_ids(table.read())) == (1, [0, 1, 2])


@pytest.mark.parametrize("moves_before_crash", range(1, 8))
def test_partition_overwrite_recovers_after_crash(
    spark, table, monkeypatch, moves_before_crash
):
    table, original_move, move_counter = (
        replace(table, partition_by=("rest",)),
        folders.move,
        count(),
    )
    table.replace(spark.range(6).withColumn("rest", nullif(col("id") % 3, lit(2))))
    untouched_files = {file for file in table.files() if "rest=0" in file}

    def move_or_raise(*args):
        if next(move_counter) == moves_before_crash:
            raise InterruptedError
        original_move(*args)

    with monkeypatch.context() as patched, suppress(InterruptedError):
        patched.setattr(folders, "move", move_or_raise)
        table.replace(
            spark.range(9, 10).withColumn("rest", lit(1)),
            "new",
            [table.partition(1), table.partition(None)],
        )
    assert table.is_built_from("new") and collect_sorted_ids(table.read()) == [0, 3, 9]
    assert untouched_files < set(table.files())


def test_live_table_deletes_only_data_written_by_current_application(
    spark, table, tmp_path, monkeypatch
):
    table = replace(table, live=True)
    with monkeypatch.context() as patched:
        patched.setattr(type(spark.sparkContext), "applicationId", "an earlier run")
        table.replace(spark.range(1))
    for size in (2, 3):
        table.replace(spark.range(size))
    assert [
        collect_sorted_ids(spark.read.parquet(str(backup)))
        for backup in tmp_path.glob("_replaced/*/*")
    ] == [[0]]


def test_append_does_not_commit_orphaned_files_from_crashed_append(spark, table):
    table.replace(spark.range(1))
    spark.range(7, 8).write.parquet(f"{table.path}/_temporary/0/task_1_0001_m_000000")
    table.append(spark.range(1, 2))
    assert collect_sorted_ids(table.read()) == [0, 1]


def test_failed_append_commits_nothing_and_can_be_retried(spark, table):
    table.replace(spark.range(1))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.append(make_failing_df(spark))
    table.append(spark.range(1, 2))
    assert collect_sorted_ids(table.read()) == [0, 1]


def test_failed_replace_preserves_rows_but_blocks_downstream_stages(spark, table):
    table.replace(spark.range(1), "inputs")
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(make_failing_df(spark))
    assert collect_sorted_ids(table.read()) == [0]
    assert not table.is_built_from("inputs")
    with pytest.raises(MissingInputError, match="did not finish"):
        table.state()


def test_reading_unwritten_table_raises_missing_input_error(table):
    assert not table.exists()
    with pytest.raises(MissingInputError, match="no finished table"):
        table.read()


def test_document_resolves_to_latest_committed_version(spark, tmp_path):
    document = StoredDocument(spark, str(tmp_path / "note"))
    assert document.current_folder() is None
    document.replace({"n": 1})
    document.replace({"n": 2})
    (tmp_path / "note" / "version=2").mkdir()
    assert read_document(spark, document.current_folder()) == {"n": 2}
