"""Dashboard panels that need only counts and length sums. Each takes the cells defined in `cells.py`.

Length statistics ignore null texts and titles; percentages and means use half-up rounding. Subjects are
grouped by exact match, with null as a separate group. Time-based panels exclude undated articles.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count_distinct,
    current_date,
    desc,
    element_at,
    lag,
    lit,
    when,
)

from presslake.functions.numbers import (
    WIDE_INTEGER,
    percentage,
    rounded_ratio,
    sample_stddev,
    total,
)
from presslake.functions.verdicts import is_fake, is_real, label_name
from presslake.operators.ordering import top_rows

# The display label and coarser category of each length bucket, in bucket order.
BUCKET_LABELS = ["0-500", "500-1000", "1000-2000", "2000-3000", "3000-5000", "5000+"]
BUCKET_CATEGORIES = ["Short", "Short", "Medium", "Medium", "Long", "Long"]

# Percentage thresholds between which a class is balanced and a month is medium risk.
LOW_SHARE_PERCENT = 40
HIGH_SHARE_PERCENT = 60
# Minimum sample size for ranking a group by fake rate.
MIN_ARTICLES_FOR_RATE = 10


def overview_kpis(cells: DataFrame) -> DataFrame:
    """Compute overview KPIs: article counts, class percentages, distinct subjects and years, and mean lengths."""
    return cells.agg(
        _article_count().alias("total_articles"),
        _fake_count().alias("fake_news_count"),
        _real_count().alias("real_news_count"),
        _fake_rate().alias("fake_percentage"),
        percentage(_real_count(), _article_count()).alias("real_percentage"),
        count_distinct("subject").alias("unique_subjects"),
        count_distinct("year").alias("year_span"),
        _mean_text_length(2).alias("avg_text_length"),
        _mean_title_length(2).alias("avg_title_length"),
    )


def label_balance(cells: DataFrame) -> DataFrame:
    """Compute the article count, percentage, balance status and subject diversity per class."""
    article_count = col("total_articles")
    class_pct = col("percentage")
    status = (
        when(class_pct > HIGH_SHARE_PERCENT, "Over-represented")
        .when(class_pct < LOW_SHARE_PERCENT, "Under-represented")
        .otherwise("Balanced")
    )
    return (
        cells.groupBy("label")
        .agg(
            _article_count().alias("total_articles"),
            count_distinct("subject").alias("unique_subjects"),
        )
        .withColumn(
            "percentage",
            percentage(article_count, F.sum(article_count).over(Window.partitionBy())),
        )
        .select(
            "label",
            label_name("Fake News", "Real News").alias("news_type"),
            article_count,
            class_pct,
            status.alias("status"),
            "unique_subjects",
            rounded_ratio(article_count, col("unique_subjects"), 2).alias(
                "articles_per_subject"
            ),
        )
        .orderBy("label")
    )


def period_snapshot(
    cells: DataFrame, report_date: datetime.date | None = None
) -> DataFrame:
    """Build a monitoring snapshot of the whole corpus, dated `report_date` (today by default)."""
    snapshot_date = (
        current_date()
        if report_date is None
        else lit(report_date.isoformat()).cast("date")
    )
    return cells.agg(
        snapshot_date.alias("report_date"),
        concat(lit("Week of "), snapshot_date.cast("string")).alias("period_name"),
        _article_count().alias("total_articles"),
        _fake_rate().alias("fake_rate"),
        count_distinct("subject").alias("active_subjects"),
        count_distinct("year_month").alias("active_periods"),
        _mean_text_length(0).alias("avg_article_length"),
        F.max("text_max").alias("longest_article"),
        F.min("text_min").alias("shortest_article"),
    )


def summary_card(cells: DataFrame) -> DataFrame:
    """Return the dashboard header's four formatted metrics and the fake-rate gauge value."""
    rate = _fake_rate(1)
    return cells.agg(
        _format_with_suffix(_article_count(), " Total Articles").alias("metric1"),
        concat(
            _format_with_suffix(_fake_count(), " Fake ("),
            _format_with_suffix(rate.cast("decimal(4, 1)"), "%)"),
        ).alias("metric2"),
        _format_with_suffix(count_distinct("subject"), " Subjects").alias("metric3"),
        _format_with_suffix(count_distinct("year"), " Years").alias("metric4"),
        rate.alias("fake_news_percentage"),
    )


def subject_breakdown(cells: DataFrame) -> DataFrame:
    """Compute each subject's percentage of the corpus and its class distribution."""
    subjects = cells.groupBy("subject").agg(*_class_counts())
    fake_count = col("fake_count")
    real_count = col("real_count")
    article_count = fake_count + real_count
    # Dirty values make subject cardinality unbounded, so use a scalar subquery instead of an unpartitioned window.
    corpus_total = subjects.agg(F.sum(article_count)).scalar()
    return (
        subjects.withColumn("corpus", corpus_total)
        .select(
            "subject",
            article_count.alias("article_count"),
            percentage(article_count, col("corpus")).alias("percentage"),
            fake_count,
            real_count,
            percentage(fake_count, article_count).alias("fake_percentage"),
            percentage(real_count, article_count).alias("real_percentage"),
        )
        .orderBy(desc("article_count"), asc_nulls_last("subject"))
    )


def top_fake_subjects(cells: DataFrame, count: int = 10) -> DataFrame:
    """Return the subjects with the highest fake rate, among those with at least ten articles."""
    subject_rates = (
        cells.groupBy("subject")
        .agg(
            _fake_count().alias("fake_count"),
            _article_count().alias("total_count"),
            _fake_rate().alias("fake_rate"),
        )
        .filter(col("total_count") >= MIN_ARTICLES_FOR_RATE)
    )
    return top_rows(
        subject_rates, [desc("fake_rate"), asc_nulls_last("subject")], count
    )


def subject_lengths(cells: DataFrame) -> DataFrame:
    """Compute text and title length statistics per subject."""
    sum_squares = F.sum(col("text_sum_squares").cast(WIDE_INTEGER))
    return (
        cells.groupBy("subject")
        .agg(
            _article_count().alias("total_articles"),
            _mean_text_length(0).alias("avg_text_length"),
            _mean_title_length(0).alias("avg_title_length"),
            F.min("text_min").alias("min_text_length"),
            F.max("text_max").alias("max_text_length"),
            F.round(
                sample_stddev(F.sum("texts"), F.sum("text_sum"), sum_squares)
            ).alias("stddev_text_length"),
        )
        .orderBy(desc("total_articles"), asc_nulls_last("subject"))
    )


def trending_subjects(cells: DataFrame, count: int = 10) -> DataFrame:
    """Return the subjects with the most articles in the latest year present in the data."""
    subjects = _aggregate_dated_cells(
        cells,
        ["year", "subject"],
        _article_count().alias("article_count"),
        _fake_count().alias("fake_count"),
    )
    # Sort by year descending to find the latest year in the same pass; any earlier years are filtered out below.
    top_subjects = top_rows(
        subjects,
        [desc("year"), desc("article_count"), asc_nulls_last("subject")],
        count,
    )
    latest_year = F.max("year").over(Window.partitionBy())
    return (
        top_subjects.withColumn("is_latest", col("year") == latest_year)
        .filter("is_latest")
        .drop("is_latest")
    )


def subject_year_matrix(cells: DataFrame) -> DataFrame:
    """Count articles per subject and year, by class, for the heat map."""
    matrix = _aggregate_dated_cells(
        cells,
        ["subject", "year"],
        _article_count().alias("article_count"),
        *_class_counts()
    )
    return matrix.orderBy("subject", "year")


def yearly_trend(cells: DataFrame) -> DataFrame:
    """Count articles per year by class, with growth relative to the previous year present in the data."""
    previous_count = col("prev_year_count")
    growth = col("total_articles") - previous_count
    aggregates = (
        _article_count().alias("total_articles"),
        *_class_counts(),
        _fake_rate().alias("fake_percentage"),
    )
    return (
        _aggregate_dated_cells(cells, ["year"], *aggregates)
        .withColumn(
            "prev_year_count", lag("total_articles").over(Window.orderBy("year"))
        )
        .withColumns(
            {"growth": growth, "growth_percentage": percentage(growth, previous_count)}
        )
        .orderBy("year")
    )


def yearly_lengths(cells: DataFrame) -> DataFrame:
    """Compute the record count and the minimum, maximum and mean text length per year."""
    aggregates = (
        _article_count().alias("record_count"),
        F.min("text_min").alias("min_length"),
        F.max("text_max").alias("max_length"),
        _mean_text_length(0).alias("avg_length"),
    )
    return _aggregate_dated_cells(cells, ["year"], *aggregates).orderBy(desc("year"))


def month_seasonality(cells: DataFrame) -> DataFrame:
    """Compute article counts and mean text length per calendar month across all years."""
    aggregates = (
        _article_count().alias("total_articles"),
        *_class_counts(),
        _mean_text_length(0).alias("avg_text_length"),
    )
    return _aggregate_dated_cells(cells, ["month"], *aggregates).orderBy("month")


def monthly_series(cells: DataFrame) -> DataFrame:
    """Compute article counts and the fake rate for every month that has articles."""
    aggregates = (
        _article_count().alias("total_articles"),
        *_class_counts(),
        _fake_rate().alias("fake_rate"),
    )
    return _aggregate_dated_cells(cells, ["year_month"], *aggregates).orderBy(
        "year_month"
    )


def latest_months(cells: DataFrame, count: int = 12) -> DataFrame:
    """Count articles by class for the most recent months that have articles."""
    months = _aggregate_dated_cells(
        cells, ["year_month"], _article_count().alias("articles"), *_class_counts()
    )
    return months.orderBy(desc("year_month")).limit(count)


def period_risk(cells: DataFrame) -> DataFrame:
    """Compute the fake rate and risk level for every month with at least ten articles."""
    rate = col("fake_rate")
    risk_level = (
        when(rate > HIGH_SHARE_PERCENT, "High Risk")
        .when(rate > LOW_SHARE_PERCENT, "Medium Risk")
        .otherwise("Low Risk")
    )
    aggregates = (
        _article_count().alias("total"),
        _fake_count().alias("fake_count"),
        _fake_rate().alias("fake_rate"),
    )
    return (
        _aggregate_dated_cells(cells, ["year_month"], *aggregates)
        .filter(col("total") >= MIN_ARTICLES_FOR_RATE)
        .withColumn("risk_level", risk_level)
        .orderBy(rate.desc(), "year_month")
    )


def monthly_rollup(cells: DataFrame, *extra_keys: str) -> DataFrame:
    """Count articles by class per subject and month, grouping undated articles under a null month."""
    return cells.groupBy(*extra_keys, "subject", "year_month").agg(
        _article_count().alias("articles"), *_class_counts()
    )


def length_buckets(cells: DataFrame) -> DataFrame:
    """Build a six-bucket histogram of text length, by class."""
    return (
        cells.groupBy(col("length_bucket").alias("bucket_order"))
        .agg(_article_count().alias("articles"), *_class_counts())
        .select(
            element_at(lit(BUCKET_LABELS), col("bucket_order")).alias("length_bucket"),
            "*",
        )
        .orderBy("bucket_order")
    )


def fake_share_by_length(cells: DataFrame) -> DataFrame:
    """Compute the percentage of fake articles among short, medium and long texts."""
    return (
        cells.groupBy(
            element_at(lit(BUCKET_CATEGORIES), col("length_bucket")).alias(
                "length_category"
            )
        )
        .agg(
            _article_count().alias("total"),
            *_class_counts(),
            _fake_rate().alias("fake_percentage")
        )
        .orderBy(desc("fake_percentage"), "length_category")
    )


def _aggregate_dated_cells(
    cells: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    # Drop undated groups by filtering on an aggregate. With a row-level filter, predicate
    # pushdown would cause the raw dates to be parsed again.
    groups = cells.groupBy(*keys).agg(*aggregates, F.count("year").alias("dated"))
    return groups.filter("dated > 0").drop("dated")


def _article_count() -> Column:
    return total("articles")


def _fake_count() -> Column:
    return total("articles", is_fake())


def _real_count() -> Column:
    return total("articles", is_real())


def _class_counts() -> tuple[Column, Column]:
    return _fake_count().alias("fake_count"), _real_count().alias("real_count")


def _fake_rate(digits: int = 2) -> Column:
    return percentage(_fake_count(), _article_count(), digits)


def _mean_text_length(digits: int) -> Column:
    return rounded_ratio(F.sum("text_sum"), F.sum("texts"), digits)


def _mean_title_length(digits: int) -> Column:
    return rounded_ratio(F.sum("title_sum"), F.sum("titles"), digits)


def _format_with_suffix(number: Column, suffix: str) -> Column:
    return concat(number.cast("string"), lit(suffix))
