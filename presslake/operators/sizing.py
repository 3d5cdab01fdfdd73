"""Size-based query optimizations. Each falls back to a distributed plan above its threshold."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from presslake.session import checkpointed
from presslake.sources import folders

MAX_BROADCAST_BYTES = 8 * 1024**2
MAX_BROADCAST_KEYS = 500_000
SPREAD_BELOW_BYTES_PER_CORE = 128 * 1024**2
LEAST_BYTES_PER_TASK = 128 * 1024
MOST_FOOTERS_READ = 16
# On-disk size; text takes several times more memory in a task that aggregates and sorts it.
MOST_BYTES_PER_SHUFFLE_TASK = 32 * 1024**2
# The optimizer's default size estimate for a source without statistics.
UNKNOWN_BYTES = 2**63 - 1
FIRST_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes for a scan. Does not trigger a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def scanned_bytes(rows: DataFrame) -> int:
    """Return the total size of the source tables of `rows`, ignoring column pruning. Does not trigger a job."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small lookup table; leave a large one to a shuffle join."""
    return (
        broadcast(lookup_df)
        if estimated_bytes(lookup_df) <= MAX_BROADCAST_BYTES
        else lookup_df
    )


def materialise_and_broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Checkpoint and count the join keys, and add a broadcast hint if they are within the limit.

    This avoids shuffling the wide side of the join, which Spark would start before knowing the key count.
    Larger key sets get a sort-merge join hint, because the optimizer may have underestimated their size.
    """
    keys_df = checkpointed(keys_df)
    return (
        broadcast(keys_df)
        if keys_df.count() <= MAX_BROADCAST_KEYS
        else keys_df.hint("merge")
    )


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a Parquet scan that has too few row groups to use all cores for heavy text processing.

    Large inputs are returned unchanged, as their scans have enough parallelism without a shuffle.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    size_bytes = scanned_bytes(rows)
    if size_bytes > cores * SPREAD_BELOW_BYTES_PER_CORE:
        return rows
    files = rows.inputFiles()
    target_partitions = min(cores, 1 + size_bytes // LEAST_BYTES_PER_TASK)
    input_splits = (
        len(files)
        if len(files) > MOST_FOOTERS_READ
        else sum(folders.count_row_groups(spark, file) for file in files)
    )
    return (
        rows.repartition(target_partitions)
        if target_partitions >= 2 * max(input_splits, 1)
        else rows
    )


def prune_history(
    history_df: DataFrame, batch_df: DataFrame, key: Sequence[str], batch_size: int
) -> DataFrame:
    """Filter a large `history_df` to the rows needed for a join with `batch_df` on `key`.

    Uses a broadcast semi-join, so the history is scanned but never shuffled. If the batch has
    too many rows to broadcast, the history is returned unchanged.
    """
    if batch_size > MAX_BROADCAST_KEYS:
        return history_df
    return history_df.join(broadcast(batch_df.select(*key)), list(key), "left_semi")


def anti_join_history(
    batch_df: DataFrame, history_df: DataFrame, key: Sequence[str], batch_size: int
) -> DataFrame:
    """Return the rows of `batch_df` whose `key` is not in `history_df`. Assumes unique keys in the history."""
    existing_keys = prune_history(history_df.select(*key), batch_df, key, batch_size)
    return batch_df.join(
        broadcast(existing_keys) if batch_size <= MAX_BROADCAST_KEYS else existing_keys,
        list(key),
        "left_anti",
    )


@contextmanager
def shuffles_sized_for(rows: DataFrame) -> Iterator[None]:
    """Temporarily raise the initial shuffle partition count if the input files of `rows` require it.

    AQE coalesces any small partitions. Unlike `repartition`, this lets partial aggregation
    drop duplicates before the shuffle.
    """
    conf = rows.sparkSession.conf
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    tables = (leaves.apply(index) for index in range(leaves.size()))
    size_bytes = sum(
        int(table.stats().sizeInBytes())
        for table in tables
        if table.nodeName() == "LogicalRelation"
    )
    original_value = conf.get(FIRST_PARTITIONS_SETTING, None)
    target_partitions = 1 + size_bytes // MOST_BYTES_PER_SHUFFLE_TASK
    if size_bytes >= UNKNOWN_BYTES or target_partitions <= int(
        original_value or conf.get("spark.sql.shuffle.partitions")
    ):
        yield
        return
    conf.set(FIRST_PARTITIONS_SETTING, target_partitions)
    try:
        yield
    finally:
        if original_value is None:
            conf.unset(FIRST_PARTITIONS_SETTING)
        else:
            conf.set(FIRST_PARTITIONS_SETTING, original_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
