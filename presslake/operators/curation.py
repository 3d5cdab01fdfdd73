"""Curate labelled raw articles by deduplicating rows, parsing dates and normalising subjects."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, struct

from presslake.functions import dates
from presslake.functions.text import fingerprint
from presslake.operators.sizing import broadcast_if_small
from presslake.schemas import RAW_FIELDS, TABLE_SCHEMAS
from presslake.sources.tables import create_local_dataframe, require_columns

# Raw rows are duplicates if they match on all of these columns.
DEDUP_COLUMNS = ("label", *RAW_FIELDS)

# Default mapping from raw feed subjects to canonical names, for lakes without their own subject map.
STANDARD_SUBJECTS = {
    "Government News": "Politics",
    "politics": "Politics",
    "politicsNews": "Politics",
    "left-news": "Politics",
    "worldnews": "World",
    "Middle-east": "World",
    "US_News": "US",
    "News": "General",
}


def standard_subject_map(spark: SparkSession) -> DataFrame:
    """Return `STANDARD_SUBJECTS` as a DataFrame with `raw_subject` and `subject` columns."""
    return create_local_dataframe(
        spark, STANDARD_SUBJECTS.items(), TABLE_SCHEMAS["subject_map"]
    )


def deduplicate(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on `keys`, keeping the minimum `article_id` if that column exists.

    Partial aggregation reduces heavily duplicated articles before the shuffle. `measures` are numeric
    columns that are identical across duplicates; Spark prunes any that are unused downstream.
    """
    article_id = (
        col("article_id") if "article_id" in df.columns else lit(None).cast("bigint")
    )
    aggregates = (F.min(name).alias(name) for name in measures)
    return df.groupBy(*keys).agg(F.min(article_id).alias("article_id"), *aggregates)


def with_fingerprint(raw: DataFrame) -> DataFrame:
    """Add a `fingerprint` column that identifies duplicates of a raw row even after cleaning."""
    return raw.withColumn("fingerprint", fingerprint(*DEDUP_COLUMNS))


def with_lengths(df: DataFrame) -> DataFrame:
    """Add `text_length` and `title_length` in code points, preserving nulls."""
    return df.withColumns(
        {"text_length": length("text"), "title_length": length("title")}
    )


def with_date_columns(df: DataFrame) -> DataFrame:
    """Parse the `date` string to a timestamp at midnight UTC and add `month`, `year` and `year_month`."""
    parsed_date = col("date")
    return df.withColumn("date", dates.parse_date("date")).withColumns(
        {
            "date": dates.midnight_utc(parsed_date),
            "month": dates.month_of(parsed_date),
            "year": dates.year_of(parsed_date),
            "year_month": dates.year_month_of(parsed_date),
        }
    )


def with_mapped_subjects(df: DataFrame, subject_map: DataFrame | None) -> DataFrame:
    """Replace subjects that have an exact match in `subject_map`, leaving the rest unchanged."""
    if subject_map is None:
        return df
    lookup = subject_map.select(
        col("raw_subject").alias("subject"), col("subject").alias("mapped")
    )
    joined = df.join(broadcast_if_small(lookup), "subject", "left")
    return joined.withColumn("subject", coalesce("mapped", "subject")).select(
        *df.columns
    )


def get_batch_count_and_month_filter(batch: DataFrame) -> tuple[int, Column]:
    """Return the batch's row count and a predicate on `year` and `year_month` that matches its months."""
    counts = batch.groupBy("year", "year_month").count().collect()
    years, months = ({row[name] for row in counts} for name in ("year", "year_month"))
    month_filter = col("year").isin(*years - {None}) & col("year_month").isin(
        *months - {None}
    )
    return sum(row["count"] for row in counts), (
        month_filter | col("year").isNull() if None in years else month_filter
    )


def filter_raw_rows(
    raw: DataFrame, subject_map: DataFrame | None, condition: Column
) -> DataFrame:
    """Return raw rows that meet `condition` once cleaned. Duplicates evaluate alike, so this can run before `curate`."""
    cleaned = with_mapped_subjects(
        with_date_columns(raw.withColumn("written", struct("subject", "date"))),
        subject_map,
    )
    original_columns = {name: col("written")[name] for name in ("subject", "date")}
    return cleaned.filter(condition).withColumns(original_columns).drop("written")


def curate(raw: DataFrame, subject_map: DataFrame | None = None) -> DataFrame:
    """Return one cleaned article per distinct raw row, including its text and fingerprint.

    Rows that only become identical after cleaning are not deduplicated.
    """
    require_columns(raw, DEDUP_COLUMNS, "The raw articles table")
    articles = with_lengths(with_fingerprint(deduplicate(raw, DEDUP_COLUMNS)))
    return with_mapped_subjects(with_date_columns(articles), subject_map)


def curate_facts(
    raw: DataFrame, subject_map: DataFrame | None = None, *, titles: bool = False
) -> DataFrame:
    """Return the same articles as `curate` without `text`, including `title` only if `titles` is set.

    Lengths and fingerprints are computed during the scan, so only about a hundred bytes are
    shuffled per article.
    """
    dedup_keys = [
        "fingerprint",
        "label",
        "subject",
        "date",
        *(["title"] if titles else []),
    ]
    articles = deduplicate(
        with_lengths(with_fingerprint(raw)), dedup_keys, ["text_length", "title_length"]
    )
    return with_mapped_subjects(with_date_columns(articles), subject_map)
