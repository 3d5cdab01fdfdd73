"""Dashboard panel queries that run directly on the raw class tables.

Each query deduplicates and cleans the rows on the fly. If a gold table is available,
`presslake.jobs.dashboard` produces the same results at much lower cost.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession

from presslake.jobs.dashboard import DashboardJob
from presslake.jobs.gold import Gold
from presslake.operators import article_panels, count_panels
from presslake.operators.cells import articles_to_cells
from presslake.operators.curation import curate, curate_facts, filter_raw_rows
from presslake.operators.filters import ArticleFilter, match_filters, matches_any_filter
from presslake.plans.lake import build_silver
from presslake.schemas import ARTICLE_KEY, CURATED_COLUMNS
from presslake.session import checkpointed, new_work_folder
from presslake.sources.tables import (
    create_local_dataframe,
    read_articles,
    read_table,
    stream_table,
)
from presslake.streaming.monthly_counts import (
    keep_monthly_counts,
    get_monthly_counts_table,
)

REPORT_DATE = datetime.date(2018, 3, 1)
DRILL_DOWNS = {
    "subject": ArticleFilter(subject="World"),
    "year": ArticleFilter(year="2017"),
    "label": ArticleFilter(label=0),
    "year_range": ArticleFilter(from_year="2015", to_year="2016"),
}
ROLLUP_PRESETS = {
    "all": ArticleFilter(),
    "politics_2017": ArticleFilter(subject="Politics", year="2017"),
    "fake": ArticleFilter(label=0),
}


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corpus KPIs: size, class percentages, subject and year counts, and mean lengths."""
    return count_panels.overview_kpis(_load_subject_cells(spark, data_dir))


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balance status and distinct subject count for each class."""
    return count_panels.label_balance(_load_subject_cells(spark, data_dir))


def period_snapshot(
    spark: SparkSession, data_dir: str, report_date: datetime.date = REPORT_DATE
) -> DataFrame:
    """Return a monitoring snapshot of the whole corpus, tagged with `report_date`."""
    return count_panels.period_snapshot(
        _load_subject_cells(spark, data_dir), report_date
    )


def summary_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header captions and the value of the fake-rate gauge."""
    return count_panels.summary_card(_load_subject_cells(spark, data_dir))


def subject_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's share of the corpus and its fake/real breakdown."""
    return count_panels.subject_breakdown(_load_subject_cells(spark, data_dir))


def top_fake_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 subjects by fake rate among those that meet the minimum article count."""
    return count_panels.top_fake_subjects(_load_subject_cells(spark, data_dir))


def subject_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return text and title length statistics per subject."""
    return count_panels.subject_lengths(_load_subject_cells(spark, data_dir))


def trending_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 subjects by article count in the latest year."""
    return count_panels.trending_subjects(_load_subject_cells(spark, data_dir))


def subject_year_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles by subject, year and class."""
    return count_panels.subject_year_matrix(_load_subject_cells(spark, data_dir))


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing titles, texts, subjects and dates."""
    return article_panels.completeness(_load_facts(spark, data_dir))


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles by year and class, with year-over-year growth."""
    return count_panels.yearly_trend(_load_cells(spark, data_dir))


def yearly_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count and text length range per year."""
    return count_panels.yearly_lengths(_load_cells(spark, data_dir))


def month_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article count and mean text length per calendar month."""
    return count_panels.month_seasonality(_load_cells(spark, data_dir))


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly time series of article count and fake rate."""
    return count_panels.monthly_series(_load_cells(spark, data_dir))


def latest_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles by class for the 12 most recent months with data."""
    return count_panels.latest_months(_load_cells(spark, data_dir))


def period_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify months as high, medium or low risk by fake rate."""
    return count_panels.period_risk(_load_cells(spark, data_dir))


def length_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles by class in six text length buckets."""
    return count_panels.length_buckets(_load_cells(spark, data_dir))


def fake_share_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fake rate for short, medium and long texts."""
    return count_panels.fake_share_by_length(_load_cells(spark, data_dir))


def length_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return text length statistics per class, including the exact median."""
    return article_panels.length_by_label(curate_facts(read_articles(spark, data_dir)))


def title_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return title length statistics and bucket counts per class."""
    return article_panels.title_bands(curate_facts(read_articles(spark, data_dir)))


def long_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 longest articles above the 95th percentile of text length."""
    return article_panels.long_outliers(
        _materialise_facts(spark, data_dir, "article_id", "text_length", "year_month")
    )


def short_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 shortest non-empty articles below the 5th percentile of text length."""
    return article_panels.short_outliers(
        _materialise_facts(spark, data_dir, "article_id", "text_length", "year_month")
    )


def longest_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 longest articles per class."""
    return article_panels.longest_per_label(_load_facts(spark, data_dir, titles=True))


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequently duplicated titles."""
    return article_panels.duplicate_titles(_materialise_facts(spark, data_dir))


def filter_articles(
    spark: SparkSession, data_dir: str, filters: dict[str, ArticleFilter] = DRILL_DOWNS
) -> DataFrame:
    """Return the curated articles matching each named filter. Other rows are dropped before the shuffle."""
    subject_map = read_table(spark, data_dir, "subject_map")
    articles = curate(
        filter_raw_rows(
            read_articles(spark, data_dir), subject_map, matches_any_filter(filters)
        ),
        subject_map,
    )
    non_key_columns = (name for name in CURATED_COLUMNS if name not in ARTICLE_KEY)
    return match_filters(
        articles.select(*ARTICLE_KEY, *non_key_columns), filters, "filter_name"
    )


def filtered_rollup(
    spark: SparkSession,
    data_dir: str,
    presets: dict[str, ArticleFilter] = ROLLUP_PRESETS,
) -> DataFrame:
    """Return monthly counts per subject for each named filter in `presets`."""
    return count_panels.monthly_rollup(
        match_filters(_load_subject_cells(spark, data_dir), presets, "preset"), "preset"
    )


def rollup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the summary table used by the count panels."""
    return DashboardJob(spark, new_work_folder(spark, "dashboard")).refresh_summary(
        _load_facts(spark, data_dir)
    )


def monthly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available rows from both class tables and return the final counts per month and subject."""
    root = new_work_folder(spark, "dashboard")
    article_stream = read_articles(spark, data_dir, stream_table)
    keep_monthly_counts(
        article_stream, read_table(spark, data_dir, "subject_map"), root
    ).awaitTermination()
    return get_monthly_counts_table(spark, root).read()


def refresh_all(
    spark: SparkSession, data_dir: str, report_date: datetime.date = REPORT_DATE
) -> DataFrame:
    """Publish the gold table, write every panel from it and return each panel's row count and columns."""
    root = new_work_folder(spark, "dashboard")
    gold = Gold(spark, root)
    gold.publish(build_silver(spark, data_dir, root))
    write_results = DashboardJob(spark, root).refresh(gold, report_date)
    panels = [
        (name, result.records, ", ".join(result.columns))
        for name, result in sorted(write_results.items())
    ]
    return create_local_dataframe(
        spark, panels, "panel string, records bigint, column_list string"
    )


def _load_facts(
    spark: SparkSession, data_dir: str, *, titles: bool = False
) -> DataFrame:
    return curate_facts(
        read_articles(spark, data_dir),
        read_table(spark, data_dir, "subject_map"),
        titles=titles,
    )


def _materialise_facts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Checkpoint the facts so that a panel that reads them twice scans the article text only once."""
    return checkpointed(
        _load_facts(spark, data_dir, titles=True).select(
            "label", "title", "subject", *columns
        )
    )


def _load_subject_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return articles_to_cells(_load_facts(spark, data_dir))


def _load_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return articles_to_cells(curate_facts(read_articles(spark, data_dir)))
