"""Machine learning samples, each with a label, an ID and a `content` text column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, unix_seconds, xxhash64

from presslake.functions.dates import parse_date
from presslake.functions.text import fingerprint, concat_with_spaces
from presslake.operators.curation import (
    DEDUP_COLUMNS,
    deduplicate,
    with_fingerprint,
    with_mapped_subjects,
)
from presslake.schemas import ARTICLE_KEY


def build_learning_samples(
    articles: DataFrame, *, with_subject: bool = True, distinct_content: bool = False
) -> DataFrame:
    """Build one sample per distinct curated article, dropping duplicates exposed by cleaning.

    The subject can leak the label, and identical content can end up in different splits.
    Use `with_subject=False` and `distinct_content=True`, respectively, to prevent this leakage.
    """
    content = (
        concat_with_spaces("title", "text", "subject")
        if with_subject
        else concat_with_spaces("title", "text")
    )
    # Use epoch seconds so that the fingerprint does not depend on the session time zone.
    df = articles.withColumn("date", unix_seconds("date"))
    if distinct_content:
        dedup_keys = ("label", "content")
        deduped_df = deduplicate(df.withColumn("content", content), dedup_keys)
    else:
        dedup_keys = DEDUP_COLUMNS
        deduped_df = deduplicate(df, dedup_keys).withColumn("content", content)
    # Articles from landed files have no ID; a negative hash cannot collide with a source-provided ID.
    surrogate_id = xxhash64(fingerprint(*dedup_keys)).bitwiseOR(lit(-(2**63)))
    return deduped_df.select(
        "label", coalesce("article_id", surrogate_id).alias("article_id"), "content"
    )


def build_sample_keys(
    raw: DataFrame, subject_map: DataFrame, **derived_cols: Column
) -> DataFrame:
    """Build the learning sample keys directly from raw rows, without shuffling any text.

    `derived_cols` adds columns that are computed from `content` before it is dropped.
    """
    cleaned_df = with_mapped_subjects(raw, subject_map).withColumn(
        "date", parse_date("date")
    )
    enriched_df = with_fingerprint(cleaned_df).withColumn(
        "content", concat_with_spaces("title", "text", "subject")
    )
    deduped_df = deduplicate(
        enriched_df.withColumns(derived_cols), ["label", "fingerprint", *derived_cols]
    )
    return deduped_df.select(*ARTICLE_KEY, *derived_cols)


def build_raw_documents(raw: DataFrame) -> DataFrame:
    """Build a sample from the title and text of every raw row, without deduplicating."""
    return raw.select(
        *ARTICLE_KEY, concat_with_spaces("title", "text").alias("content")
    )
