"""Incrementally update the dashboard's monthly counts per subject as raw articles arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, count_if, left, lit
from pyspark.sql.streaming import StreamingQuery

from presslake.functions.verdicts import is_fake, is_real
from presslake.operators.curation import get_batch_count_and_month_filter, curate_facts
from presslake.operators.sizing import cached, anti_join_history
from presslake.sources.store import StoredTable
from presslake.streaming.runner import empty_batch, start_stream

# Keeps a small batch from writing one tiny file per shuffle partition.
FACTS_PER_TASK = 1_000_000


def get_monthly_counts_table(spark: SparkSession, root: str) -> StoredTable:
    """Return the table maintained by `keep_monthly_counts`."""
    return StoredTable(spark, f"{root}/dashboard/live_monthly_counts", live=True)


def keep_monthly_counts(
    raw: DataFrame, subject_map: DataFrame, root: str, *, continuous: bool = False
) -> StreamingQuery:
    """Count the distinct articles in the labelled stream `raw` per month and subject.

    No watermark is used, because a late row must update its month no matter how old it is. The
    fingerprints of counted articles are stored in a table, so executors hold no state.
    """
    counts_table = get_monthly_counts_table(raw.sparkSession, root)
    if not counts_table.exists():
        counts_table.replace(
            _aggregate_monthly_counts(curate_facts(empty_batch(raw), subject_map))
        )
    checkpoint_path = f"{root}/progress/monthly_counts"
    return start_stream(
        raw,
        lambda batch_df: _update_monthly_counts(batch_df, subject_map, root),
        checkpoint_path,
        continuous=continuous,
    )


def _update_monthly_counts(
    batch_df: DataFrame, subject_map: DataFrame, root: str
) -> None:
    """Record new articles, then recompute the affected months, so that replaying a batch is idempotent."""
    history_table = StoredTable(
        batch_df.sparkSession,
        f"{root}/dashboard/counted_articles",
        partition_by=("year",),
    )
    facts_df = curate_facts(batch_df, subject_map).select(
        "fingerprint", "label", "subject", "year_month", "year"
    )
    with cached(facts_df):
        num_rows, month_filter = get_batch_count_and_month_filter(facts_df)
        new_df = (
            anti_join_history(
                facts_df,
                history_table.read().filter(month_filter),
                ["fingerprint"],
                num_rows,
            )
            if history_table.exists()
            else facts_df
        )
        history_table.append(
            new_df.coalesce(1 + num_rows // FACTS_PER_TASK).sortWithinPartitions(
                "year", "year_month"
            )
        )

    counts_table = get_monthly_counts_table(batch_df.sparkSession, root)
    existing_df = counts_table.read().withColumn("year", left("year_month", lit(4)))
    unchanged_df = existing_df.filter(~coalesce(month_filter, lit(False))).drop("year")
    counts_table.replace(
        unchanged_df.unionByName(
            _aggregate_monthly_counts(history_table.read().filter(month_filter))
        )
    )


def _aggregate_monthly_counts(facts_df: DataFrame) -> DataFrame:
    return facts_df.groupBy("year_month", "subject").agg(
        count("*").alias("articles"),
        count_if(is_fake()).alias("fake_count"),
        count_if(is_real()).alias("real_count"),
    )
