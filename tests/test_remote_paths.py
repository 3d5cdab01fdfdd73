"""Test the jobs on paths that only Hadoop file systems can open, simulating remote storage."""

import uuid

import pytest

from presslake import cli
from presslake.jobs.gold import Gold, query_lake
from presslake.jobs.silver import SilverLayer
from presslake.plans import dashboard_sql, lake_sql
from presslake.schemas import CURATED_COLUMNS
from presslake.streaming.monthly_counts import get_monthly_counts_table
from tests.helpers import assert_matches_sql


@pytest.fixture
def store(spark, small_dir, tmp_path):
    """Return a ViewFs URI with the input tables mounted at `tables` and a directory for the lake at `work`."""
    mount_table = f"store{uuid.uuid4().hex}"
    hadoop_conf = spark._jsc.hadoopConfiguration()
    for link, target_dir in {"tables": small_dir, "work": tmp_path}.items():
        hadoop_conf.set(
            f"fs.viewfs.mounttable.{mount_table}.link./{link}", f"file://{target_dir}"
        )
    return f"viewfs://{mount_table}"


def run(command, store, *options):
    cli.main([command, f"{store}/work/lake", "--tables", f"{store}/tables", *options])
    return f"{store}/work/lake"


def test_refresh_populates_gold_and_feeds_dashboard(spark, store, small_dir, tmp_path):
    root = run("refresh", store)
    gold_df = query_lake(
        spark, root, f"SELECT {', '.join(CURATED_COLUMNS)} FROM gold.news_dataset"
    )
    assert_matches_sql(gold_df, small_dir, lake_sql.LAKE_REFRESH)
    cli.main(["dashboard", root])
    assert list(tmp_path.glob("lake/dashboard/**/*.parquet"))


def test_second_load_overwrites_first(spark, store, small_dir):
    run("load", store)
    assert_matches_sql(
        Gold(spark, run("load", store)).articles(), small_dir, lake_sql.SILVER_BUILD
    )


def test_streams_restart_from_their_checkpoints(spark, store, small_dir):
    run("curate", store)
    root = run("curate", store)
    assert_matches_sql(
        SilverLayer(spark, root).articles(), small_dir, lake_sql.SILVER_BUILD
    )
    assert_matches_sql(
        get_monthly_counts_table(spark, root).read(),
        small_dir,
        dashboard_sql.MONTHLY_STREAM,
    )
