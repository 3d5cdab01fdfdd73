"""Tests that panels built from the gold and summary tables match SQL over the raw rows."""

import pytest

from presslake.jobs.dashboard import ARTICLE_PANELS, COUNT_PANELS, DashboardJob
from presslake.jobs.gold import Gold
from presslake.operators import article_panels
from presslake.operators.filters import ArticleFilter
from presslake.plans import dashboard, dashboard_sql
from presslake.plans.lake import build_silver
from presslake.sources.tables import create_local_dataframe
from tests.helpers import assert_matches_sql, get_physical_plan

UNFILTERED_ROLLUP = f"SELECT * EXCLUDE (preset) FROM ({dashboard_sql.FILTERED_ROLLUP}) WHERE preset = 'all'"


@pytest.fixture(scope="module")
def root(spark, medium_dir, tmp_path_factory):
    lake_dir = str(tmp_path_factory.mktemp("dashboard"))
    gold = Gold(spark, lake_dir)
    gold.publish(build_silver(spark, medium_dir, lake_dir))
    receipts = DashboardJob(spark, lake_dir).refresh(gold, dashboard.REPORT_DATE)
    assert {receipt.built_from for receipt in receipts.values()} == {gold.table.state()}
    return lake_dir


@pytest.mark.parametrize("name", [*COUNT_PANELS, *ARTICLE_PANELS])
def test_refreshed_panel_matches_reference_sql(spark, medium_dir, root, name):
    sql = (
        UNFILTERED_ROLLUP
        if name == "monthly_rollup"
        else getattr(dashboard_sql, name.upper())
    )
    assert_matches_sql(DashboardJob(spark, root).panel(name), medium_dir, sql)


def test_refresh_writes_all_panels_for_empty_lake(spark, empty_dir):
    record_counts = dict(
        dashboard.refresh_all(spark, empty_dir).select("panel", "records").collect()
    )
    assert set(record_counts) == {*COUNT_PANELS, *ARTICLE_PANELS}
    assert (record_counts["overview_kpis"], record_counts["monthly_series"]) == (1, 0)


def test_year_filter_prunes_gold_partitions(spark, root):
    filtered_df = (
        Gold(spark, root)
        .articles()
        .filter(ArticleFilter(from_year="2016", to_year="2017", label=1).condition())
    )
    assert {tuple(row) for row in filtered_df.select("year", "label").collect()} == {
        ("2016", 1),
        ("2017", 1),
    }
    assert "PartitionFilters: [isnotnull(year" in get_physical_plan(filtered_df)


@pytest.mark.parametrize(
    ("lengths", "short", "long"),
    [
        (range(1, 62), [1, 2, 3], [61, 60, 59]),
        (range(1, 63), [1, 2, 3, 4], [62, 61, 60, 59]),
        ([0, 1, *[5] * 58, 9, None], [1], [9]),
        ([7] * 30, [], []),
    ],
)
def test_outliers_exclude_articles_at_percentile_boundary(spark, lengths, short, long):
    rows = [
        (0, article_id, length, None, None, None)
        for article_id, length in enumerate(lengths)
    ]
    schema = "label int, article_id bigint, text_length int, subject string, title string, year_month string"
    articles_df = create_local_dataframe(spark, rows, schema)
    assert [
        row.text_length for row in article_panels.short_outliers(articles_df).collect()
    ] == short
    assert [
        row.text_length for row in article_panels.long_outliers(articles_df).collect()
    ] == long
