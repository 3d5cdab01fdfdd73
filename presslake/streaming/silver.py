"""Incrementally update the silver layer as raw articles arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from presslake.jobs.silver import SilverLayer
from presslake.streaming.runner import empty_batch, start_stream


def keep_silver_current(
    raw: DataFrame, subject_map: DataFrame, root: str, *, continuous: bool = False
) -> StreamingQuery:
    """Merge each micro-batch of the labelled stream `raw` into the silver table.

    The table is the only state, so duplicates are removed however far apart they arrive, including
    duplicates of articles written by a batch job. Rows are never dropped for arriving late.
    """
    silver = SilverLayer(raw.sparkSession, root)
    if not silver.table.exists():
        silver.build(empty_batch(raw), subject_map)
    return start_stream(
        raw,
        lambda batch_df: SilverLayer(batch_df.sparkSession, root).merge(
            batch_df, subject_map
        ),
        f"{root}/progress/silver",
        continuous=continuous,
    )
