"""Dashboard panels that require article-level curated data. None of them reads the `text` column."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    asc,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    lit,
    percentile,
    size,
    substring,
    when,
)

from presslake.functions.numbers import (
    WIDE_INTEGER,
    percentage,
    rounded_ratio,
    sample_stddev,
)
from presslake.functions.verdicts import label_name
from presslake.operators.ordering import top_rows, top_rows_per_group

LONG_OUTLIER_QUANTILE = Fraction(95, 100)
SHORT_OUTLIER_QUANTILE = Fraction(5, 100)
# Inclusive lower and upper bounds for a medium-length title.
MEDIUM_TITLE_LENGTH_RANGE = (50, 100)
PREVIEW_LENGTH = 100


def completeness(articles: DataFrame) -> DataFrame:
    """Count missing titles, texts, subjects and dates, treating empty strings as missing."""
    missing_title, missing_text = (
        coalesce(name, lit(0)) == 0 for name in ("title_length", "text_length")
    )
    missing_subject = coalesce("subject", lit("")) == ""
    return articles.agg(
        F.count("*").alias("total_records"),
        count_if(missing_title).alias("missing_title"),
        count_if(missing_text).alias("missing_text"),
        count_if(missing_subject).alias("missing_subject"),
        count_if(col("year").isNull()).alias("missing_year"),
        count_if(col("month").isNull()).alias("missing_month"),
        count_if(col("text_length") == 0).alias("zero_length_text"),
        percentage(
            count_if(~(missing_title | missing_text | missing_subject)), F.count("*")
        ).alias("data_completeness_pct"),
    )


def length_by_label(articles: DataFrame) -> DataFrame:
    """Compute text length statistics per class, including the exact median."""
    # Compute the median from counts per distinct length, as cardinality stays low regardless of corpus size.
    length_counts = articles.groupBy("label", "text_length").agg(
        F.count("*").alias("n"),
        F.count("title_length").alias("titles"),
        F.sum("title_length").alias("title_sum"),
    )
    length, n = col("text_length"), col("n")
    text_count = F.sum(when(length.isNotNull(), n))
    text_sum = F.sum(n * length)
    stddev = sample_stddev(
        text_count, text_sum, F.sum((n * length).cast(WIDE_INTEGER) * length)
    )
    return (
        length_counts.groupBy(label_name("Fake News", "Real News").alias("news_type"))
        .agg(
            F.sum(n).alias("articles"),
            rounded_ratio(text_sum, text_count, 0).alias("avg_length"),
            rounded_ratio(F.sum("title_sum"), F.sum("titles"), 0).alias(
                "avg_title_length"
            ),
            F.min(length).alias("min_length"),
            F.max(length).alias("max_length"),
            F.round(stddev).alias("stddev_length"),
            percentile(length, 0.5, n).alias("median_length"),
        )
        .orderBy("news_type")
    )


def title_bands(articles: DataFrame) -> DataFrame:
    """Compute title length statistics per class, with counts of short, medium and long titles."""
    length, (medium_min, medium_max) = col("title_length"), MEDIUM_TITLE_LENGTH_RANGE
    sum_squares = F.sum((length.cast("bigint") * length).cast(WIDE_INTEGER))
    return (
        articles.groupBy(label_name("Fake News", "Real News").alias("news_type"))
        .agg(
            rounded_ratio(F.sum(length), F.count(length), 2).alias("avg_title_length"),
            F.min(length).alias("min_title_length"),
            F.max(length).alias("max_title_length"),
            F.round(
                sample_stddev(F.count(length), F.sum(length), sum_squares), 2
            ).alias("stddev_title_length"),
            count_if(length < medium_min).alias("short_titles"),
            count_if(length.between(medium_min, medium_max)).alias("medium_titles"),
            count_if(length > medium_max).alias("long_titles"),
        )
        .orderBy("news_type")
    )


def long_outliers(articles: DataFrame, count: int = 50) -> DataFrame:
    """Return the longest articles strictly above the 95th percentile of text length."""
    length = col("text_length")
    lower_bound, _ = _quantile_length_bounds(articles, LONG_OUTLIER_QUANTILE)
    return _top_articles(articles.filter(length > lower_bound), length.desc(), count)


def short_outliers(articles: DataFrame, count: int = 50) -> DataFrame:
    """Return the shortest non-empty articles strictly below the 5th percentile of text length."""
    length = col("text_length")
    _, upper_bound = _quantile_length_bounds(articles, SHORT_OUTLIER_QUANTILE)
    return _top_articles(
        articles.filter((length > 0) & (length < upper_bound)), length.asc(), count
    )


def longest_per_label(articles: DataFrame, count: int = 10) -> DataFrame:
    """Return the `count` longest articles in each class."""
    order = [desc_nulls_last("text_length"), asc("article_id")]
    return (
        top_rows_per_group(articles, "label", order, count)
        .select(
            label_name("Fake", "Real").alias("news_type"),
            "place",
            "article_id",
            "subject",
            substring("title", 1, PREVIEW_LENGTH).alias("title_preview"),
            "text_length",
            "year",
        )
        .orderBy("news_type", "place")
    )


def duplicate_titles(articles: DataFrame, count: int = 20) -> DataFrame:
    """Return the most frequently duplicated titles with their labels and subjects."""
    title_counts = articles.groupBy("title").agg(
        F.count("*").alias("occurrence"),
        array_distinct(array(F.min("label"), F.max("label"))).alias("labels"),
    )
    top_titles = top_rows(
        title_counts.filter("occurrence > 1"),
        [desc("occurrence"), asc_nulls_last("title")],
        count,
    )
    # Aggregate subjects for the top titles only, deduplicating first to keep the shuffle small.
    title_subjects = articles.select(col("title").alias("used_title"), "subject")
    subjects = title_subjects.join(
        broadcast(top_titles), col("used_title").eqNullSafe(col("title"))
    ).drop("used_title")
    return (
        subjects.distinct()
        .groupBy("place", "title", "occurrence", "labels")
        .agg(
            expr("listagg(subject, ', ') WITHIN GROUP (ORDER BY subject)").alias(
                "subject_list"
            )
        )
        .select(
            "place",
            "title",
            "occurrence",
            size("labels").cast("bigint").alias("different_labels"),
            array_join(col("labels").cast("array<string>"), ", ").alias("label_list"),
            "subject_list",
        )
        .orderBy("place")
    )


def _quantile_length_bounds(
    articles: DataFrame, quantile: Fraction
) -> tuple[Column, Column]:
    """Return the lower and upper text lengths that an exact quantile is interpolated between.

    No article lies strictly between them, so comparing with these integers selects the same
    articles as the interpolated value would, without its rounding error.
    """
    length = col("text_length")
    ranked = (
        articles.filter(length.isNotNull())
        .groupBy(length)
        .count()
        .withColumn("up_to", F.sum("count").over(Window.orderBy(length)))
        .withColumn(
            "position",
            (F.sum("count").over(Window.partitionBy()) - 1) * quantile.numerator,
        )
    )
    cumulative_count = col("up_to")
    position = col("position")
    return (
        ranked.filter(cumulative_count * quantile.denominator > position)
        .agg(F.min(length))
        .scalar(),
        ranked.filter((cumulative_count - 1) * quantile.denominator >= position)
        .agg(F.min(length))
        .scalar(),
    )


def _top_articles(articles: DataFrame, sort_key: Column, count: int) -> DataFrame:
    return top_rows(
        articles, [sort_key, asc("label"), asc("article_id")], count
    ).select(
        "place",
        label_name("Fake", "Real").alias("news_type"),
        "article_id",
        "subject",
        "title",
        "text_length",
        "year_month",
    )
