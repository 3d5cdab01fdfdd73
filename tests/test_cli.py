"""Test that the CLI runs jobs and reports errors in a single line."""

import pytest

from presslake import cli
from presslake.jobs.gold import Gold
from presslake.jobs.lake import DataLake
from presslake.jobs.silver import SilverLayer
from presslake.plans import dashboard_sql, exploration_sql, lake_sql
from presslake.session import object_store_settings
from presslake.sources.csv_export import read_export
from presslake.sources.store import StoredTable
from presslake.streaming.monthly_counts import get_monthly_counts_table
from tests.helpers import assert_matches_sql


def test_load_builds_silver_and_gold_for_sql(spark, small_dir, tmp_path, capsys):
    cli.main(["load", str(tmp_path), "--tables", small_dir])
    assert_matches_sql(
        Gold(spark, str(tmp_path)).articles(), small_dir, lake_sql.SILVER_BUILD
    )
    spark.sql("DROP TABLE gold.news_dataset")
    cli.main(
        [
            "sql",
            str(tmp_path),
            "SELECT count(DISTINCT label) || ' labels' FROM gold.news_dataset",
        ]
    )
    assert "2 labels" in capsys.readouterr().out


def test_refresh_runs_only_selected_stage_and_enforces_order(
    spark, small_dir, tmp_path
):
    command = ["refresh", str(tmp_path), "--tables", small_dir, "--stage"]
    cli.main([*command, "bronze"])
    lake = DataLake(spark, str(tmp_path))
    assert lake.bronze.manifest.exists() and not lake.records.table.exists()
    with pytest.raises(SystemExit, match="records stage has not finished"):
        cli.main([*command, "silver"])


def test_curate_populates_silver_and_streaming_monthly_counts(
    spark, small_dir, tmp_path
):
    cli.main(["curate", str(tmp_path), "--tables", small_dir])
    assert_matches_sql(
        SilverLayer(spark, str(tmp_path)).articles(), small_dir, lake_sql.SILVER_BUILD
    )
    assert_matches_sql(
        get_monthly_counts_table(spark, str(tmp_path)).read(),
        small_dir,
        dashboard_sql.MONTHLY_STREAM,
    )


def test_explore_writes_reports_and_csv_export(spark, small_dir, tmp_path):
    cli.main(["explore", str(tmp_path), "--tables", small_dir, "--export"])
    for name in (
        "box_plots",
        "corpus_summary",
        "column_profile",
        "column_top_values",
        "top_words",
    ):
        report_df = StoredTable(spark, f"{tmp_path}/exploration/{name}").read()
        assert_matches_sql(report_df, small_dir, getattr(exploration_sql, name.upper()))
    export_df = read_export(spark, f"{tmp_path}/exploration/articles_csv")
    assert_matches_sql(export_df, small_dir, lake_sql.PROCESSED_CSV_EXPORT)


def test_ssl_is_disabled_only_for_explicit_http_endpoints():
    ssl_enabled_key = "spark.hadoop.fs.s3a.connection.ssl.enabled"
    assert object_store_settings("store.example:9000")[ssl_enabled_key] == "true"
    assert (
        object_store_settings("http://store.example:9000")[ssl_enabled_key] == "false"
    )
