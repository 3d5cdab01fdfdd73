"""Exploratory analysis of labelled raw rows: nulls, duplicates, and counts by subject and date.

The data is deliberately not cleaned or deduplicated, so the results reflect what the feeds deliver.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    isnull,
    length,
    lit,
    struct,
    try_divide,
    when,
)

from presslake.functions import dates
from presslake.functions.numbers import percentage, total
from presslake.functions.text import digest, fingerprint, length_or_zero, word_count
from presslake.functions.verdicts import is_fake, is_real
from presslake.operators.ordering import top_rows, with_running_sums
from presslake.schemas import RAW_FIELDS
from presslake.sources.tables import create_local_dataframe


def with_derived_columns(raw: DataFrame) -> DataFrame:
    """Return each row with its parsed date, date parts and length measures."""
    parsed_date = col("date")
    return raw.withColumn("date", dates.parse_date("date")).select(
        "label",
        "article_id",
        *RAW_FIELDS,
        length_or_zero("text").alias("text_length"),
        length_or_zero("title").alias("title_length"),
        dates.year_of(parsed_date).alias("year"),
        dates.month_name_of(parsed_date).alias("month"),
        dates.year_month_of(parsed_date).alias("year_month"),
        word_count("text").alias("word_count"),
    )


def missing_values(raw: DataFrame) -> DataFrame:
    """Return the null count and percentage of each raw column that has nulls, highest first."""
    null_counts = raw.agg(
        count("*").alias("rows"),
        *(count_if(isnull(name)).alias(name) for name in RAW_FIELDS),
    )
    missing = col("missing_count")
    null_columns = null_counts.unpivot(
        "rows", list(RAW_FIELDS), "column_name", "missing_count"
    ).filter(missing > 0)
    return top_rows(
        null_columns, [missing.desc(), asc("column_name")], len(RAW_FIELDS)
    ).select(
        "column_name",
        missing,
        percentage(missing, col("rows")).alias("missing_percentage"),
        "place",
    )


def duplicate_counts(raw: DataFrame) -> DataFrame:
    """Count duplicate rows, texts and titles, excluding first occurrences. Only digests are shuffled."""
    # count_distinct skips nulls, so map them to an empty digest to count them as one value.
    hashed_df = raw.withColumns(
        {name: coalesce(digest(name), lit(b"")) for name in ("text", "title")}
    )
    dedup_keys = {
        "row": fingerprint("label", *RAW_FIELDS),
        "text": col("text"),
        "title": col("title"),
    }
    counts_df = hashed_df.agg(
        count("*").alias("total_rows"),
        *(
            (count("*") - count_distinct(key)).alias(basis)
            for basis, key in dedup_keys.items()
        ),
    )
    return counts_df.unpivot(
        "total_rows", list(dedup_keys), "basis", "duplicates"
    ).select(
        "basis",
        "total_rows",
        "duplicates",
        percentage(col("duplicates"), col("total_rows")).alias("duplicate_pct"),
    )


def value_crosstabs(raw: DataFrame) -> DataFrame:
    """Cross-tabulate subject, year and calendar month against class, ranking categories by row count."""
    day = col("day")
    categories_df = (
        raw.withColumn("day", dates.parse_date("date"))
        .select(
            "label",
            "subject",
            dates.year_of(day).alias("year"),
            dates.month_name_of(day).alias("month"),
        )
        .unpivot("label", ["subject", "year", "month"], "dimension", "category")
        .filter(col("category").isNotNull())
    )
    # Add a null-label placeholder per month so that months without rows still appear.
    all_months_df = create_local_dataframe(
        raw.sparkSession,
        [(None, "month", name) for name in dates.MONTH_NAMES],
        "label int, dimension string, category string",
    )
    counts_df = (
        categories_df.unionByName(all_months_df)
        .groupBy("dimension", "category")
        .agg(*_class_counts(), count("label").alias("total"))
    )
    ranked_df = with_running_sums(
        counts_df,
        ["dimension"],
        [desc("total"), asc("category")],
        {"categories": lit(1), "rows": col("total")},
    )
    return ranked_df.select(
        *counts_df.columns,
        try_divide("total", "total_rows").alias("share"),
        col("running_categories").cast("int").alias("place"),
    )


def monthly_running_totals(raw: DataFrame) -> DataFrame:
    """Return monthly counts and running totals by class, excluding rows without a valid date."""
    # Pre-aggregate by the raw date string so that each distinct value is parsed only once.
    counts_by_raw_date = raw.groupBy("date").agg(*_class_counts())
    running_window = Window.orderBy("year_month")
    return (
        counts_by_raw_date.groupBy(
            dates.year_month_of(dates.parse_date("date")).alias("year_month")
        )
        .agg(
            F.sum("fake_count").alias("fake_count"),
            F.sum("real_count").alias("real_count"),
        )
        .withColumns(
            {
                f"{label}_running": F.sum(
                    when(col("year_month").isNotNull(), col(f"{label}_count"))
                ).over(running_window)
                for label in ("fake", "real")
            }
        )
        .filter(col("year_month").isNotNull())
    )


def corpus_summary(raw: DataFrame) -> DataFrame:
    """Return a one-row summary of record counts, nulls, duplicates, mean lengths, subjects and years."""
    row_count = col("count")
    distinct_df = raw.groupBy(
        fingerprint("title", "text"),
        "label",
        "subject",
        dates.parse_date("date").alias("day"),
        length("text").alias("text_length"),
        length("title").alias("title_length"),
    ).count()
    null_count = sum(
        isnull(name).cast("int")
        for name in ("title_length", "text_length", "subject", "day")
    )
    class_filters = {"fake": is_fake(), "real": is_real()}
    length_keys = [
        (field, label) for field in ("text", "title") for label in class_filters
    ]
    # Grouping sets count each row once by subject and once by year in a single pass.
    grouped_df = (
        distinct_df.withColumn("year", dates.year_of(col("day")))
        .groupingSets([["subject"], ["year"]], "subject", "year")
        .agg(
            (grouping("year") == 0).alias("is_year"),
            F.sum(row_count).alias("total_records"),
            *(
                total(row_count, predicate).alias(f"{label}_count")
                for label, predicate in class_filters.items()
            ),
            F.sum(row_count * null_count).alias("missing_values"),
            F.sum(row_count - 1).alias("duplicate_records"),
            *(
                total(row_count * col(f"{field}_length"), class_filters[label]).alias(
                    f"{field}_{label}"
                )
                for field, label in length_keys
            ),
        )
    )

    def grand_total(name: str) -> Column:
        return total(name, col("is_year"))

    def most_frequent(name: str) -> Column:
        return F.min(when(col(name).isNotNull(), struct(-col("total_records"), name)))[
            name
        ]

    count_columns = (
        "total_records",
        "fake_count",
        "real_count",
        "missing_values",
        "duplicate_records",
    )
    return grouped_df.agg(
        *(grand_total(name).alias(name) for name in count_columns),
        *(
            try_divide(
                grand_total(f"{field}_{label}"), grand_total(f"{label}_count")
            ).alias(f"avg_{field}_{label}")
            for field, label in length_keys
        ),
        count("subject").alias("unique_subjects"),
        most_frequent("subject").alias("most_common_subject"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        most_frequent("year").alias("most_active_year"),
    )


def _class_counts() -> tuple[Column, Column]:
    return count_if(is_fake()).alias("fake_count"), count_if(is_real()).alias(
        "real_count"
    )
