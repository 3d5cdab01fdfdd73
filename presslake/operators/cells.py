"""Cube cells with additive measures (article counts and length sums) that feed most dashboard panels.

A cell can represent one article or millions, so the same panel code runs on either the curated
articles, where Spark prunes unused measures, or the small pre-aggregated summary table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from presslake.functions.dates import month_of, year_of

CELL_KEYS = ("year_month", "subject", "label", "length_bucket")
SUMMED_MEASURES = (
    "articles",
    "texts",
    "titles",
    "text_sum",
    "text_sum_squares",
    "title_sum",
)

# Exclusive upper bounds of the text length buckets. The last bucket is unbounded.
LENGTH_BUCKET_BOUNDS = (500, 1000, 2000, 3000, 5000)


def length_bucket(text_length: Column) -> Column:
    """Return the length bucket, 1 to 6. A null length matches no bound and falls in the last bucket."""
    bucket_cases = (
        when(text_length < bound, bucket)
        for bucket, bound in enumerate(LENGTH_BUCKET_BOUNDS, 1)
    )
    return coalesce(*bucket_cases, lit(len(LENGTH_BUCKET_BOUNDS) + 1))


def articles_to_cells(articles: DataFrame) -> DataFrame:
    """Convert each curated article to one cell."""
    text_length = col("text_length")
    title_length = col("title_length")
    text_sum = coalesce(text_length, lit(0)).cast("bigint")
    return articles.select(
        "year",
        "month",
        "year_month",
        "subject",
        "label",
        length_bucket(text_length).alias("length_bucket"),
        lit(1).cast("bigint").alias("articles"),
        text_length.isNotNull().cast("bigint").alias("texts"),
        title_length.isNotNull().cast("bigint").alias("titles"),
        text_sum.alias("text_sum"),
        (text_sum * text_sum).alias("text_sum_squares"),
        coalesce(title_length, lit(0)).cast("bigint").alias("title_sum"),
        text_length.alias("text_min"),
        text_length.alias("text_max"),
    )


def build_summary(articles: DataFrame) -> DataFrame:
    """Build the summary table with one cell per month, subject, label and length bucket."""
    return (
        articles_to_cells(articles)
        .groupBy(*CELL_KEYS)
        .agg(
            *(F.sum(name).alias(name) for name in SUMMED_MEASURES),
            F.min("text_min").alias("text_min"),
            F.max("text_max").alias("text_max"),
        )
    )


def summary_to_cells(summary: DataFrame) -> DataFrame:
    """Add the `year` and `month` columns that the panels require to a summary table."""
    return summary.withColumns(
        {"year": year_of(col("year_month")), "month": month_of(col("year_month"))}
    )
