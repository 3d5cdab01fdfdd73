"""Top-N ranking and running sums that avoid shuffling a whole group into one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, spark_partition_id

from presslake.session import checkpointed


def top_rows(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the first `limit` rows by `order_by`, ranked from 1 in a leading `place` column."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(rank.alias("place"), "*")


def top_rows_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return each group's first `limit` rows by `order_by`, ranked from 1 in a `place` column.

    Spark pushes the limit down to each input partition, so each shuffles at most `limit` rows per group.
    """
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= limit)


def with_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add `running_<name>` and `total_<name>` for each of `values`, per group and ordered by `order_by`.

    A plain window would sort each group in one task. Instead, the rows are range-partitioned into
    roughly equal sizes; each partition is summed separately and offset by the preceding partitions' totals.
    The checkpoint ensures that both sides of the join use the same sampled partition bounds.
    `group_cols` must not contain nulls, and `order_by` must not produce ties.
    """
    partitioned_df = checkpointed(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "range", spark_partition_id()
        )
    )
    partition_keys = ["range", *group_cols]

    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select(
            *partition_keys,
            *(
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                    f"running_{name}"
                )
                for name in values
            ),
            *(F.sum(name).over(group_window).alias(f"total_{name}") for name in values),
        )
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        f"running_{name}": col(f"running_{name}") + F.sum(value).over(running_window)
        for name, value in values.items()
    }
    return (
        partitioned_df.join(offsets_df, partition_keys)
        .withColumns(running_sums)
        .drop("range")
    )
