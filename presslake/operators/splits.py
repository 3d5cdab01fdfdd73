"""Deterministic assignment of samples to splits and folds, independent of row order."""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    pmod,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from presslake.functions.verdicts import is_fake, is_real
from presslake.schemas import ARTICLE_KEY, SPLITS, TEST, TRAIN, VALIDATION
from presslake.sources.tables import create_local_dataframe

# Each class is counted in 2^12 hash range buckets; only buckets containing a split boundary are sorted.
RANGE_BITS = 12
# Maps each of the five content hash buckets to a split.
SPLIT_BY_BUCKET = [TRAIN, TRAIN, TRAIN, VALIDATION, TEST]


@dataclass(frozen=True)
class StratifiedAssignment:
    """An expression for each row's `part` index, and the part sizes for each label."""

    part: Column
    sizes: Mapping[int, Sequence[int]]


def split_sizes(samples: int) -> tuple[int, int, int]:
    """Return train, validation and test sizes: 20% for test and 25% of the rest for validation, rounded up."""
    test_size = -(-samples // 5)
    validation_size = -(-(samples - test_size) // 4)
    return samples - test_size - validation_size, validation_size, test_size


def assign_stratified(
    samples: DataFrame, get_part_sizes: Callable[[int], Sequence[int]], salt: str
) -> StratifiedAssignment:
    """Split each class, ordered by a salted hash, into parts of exactly `get_part_sizes(n)` rows.

    Ranking a class with one window would sort it in a single task. Instead, two passes over the keys
    find the first row of each part, and every row is compared against those boundaries. The samples
    are never shuffled, but they are scanned twice, so they should be persisted.
    """
    row_hash = xxhash64(lit(salt), *ARTICLE_KEY)
    hashed_df = samples.select(
        *ARTICLE_KEY,
        row_hash.alias("draw"),
        shiftright(row_hash, 64 - RANGE_BITS).alias("range"),
    )
    buckets_by_label = defaultdict(list)
    for label, bucket, row_count in sorted(
        hashed_df.groupBy("label", "range").count().collect()
    ):
        buckets_by_label[label].append((bucket, row_count))

    sizes, boundaries = {}, []
    for label, bucket_counts in buckets_by_label.items():
        *bucket_offsets, class_size = accumulate(
            (row_count for _, row_count in bucket_counts), initial=0
        )
        sizes[label] = get_part_sizes(class_size)
        for rank in accumulate(sizes[label]):
            if rank < class_size:
                index = bisect_right(bucket_offsets, rank) - 1
                boundaries.append(
                    (label, bucket_counts[index][0], rank - bucket_offsets[index] + 1)
                )

    part = lit(0)
    for label, boundary_hash, boundary_id in _collect_boundary_rows(
        hashed_df, boundaries
    ):
        reached_boundary = (row_hash > boundary_hash) | (
            (row_hash == boundary_hash) & (col("article_id") >= boundary_id)
        )
        part += ((col("label") == label) & reached_boundary).cast("int")
    return StratifiedAssignment(part, sizes)


def _collect_boundary_rows(
    hashed_df: DataFrame, boundaries: Sequence[tuple[int, int, int]]
) -> list:
    """Collect the label, hash and ID of the row at each boundary, given as (label, bucket, rank in bucket)."""
    boundaries_df = broadcast(
        create_local_dataframe(
            hashed_df.sparkSession, boundaries, "label int, range bigint, place int"
        )
    )
    rank = row_number().over(
        Window.partitionBy("label", "range").orderBy("draw", "article_id")
    )
    ranked_df = hashed_df.join(
        boundaries_df, ["label", "range"], "left_semi"
    ).withColumn("place", rank)
    return (
        ranked_df.join(boundaries_df, boundaries_df.columns)
        .select("label", "draw", "article_id")
        .collect()
    )


def with_stratified_split(samples: DataFrame, seed: int) -> DataFrame:
    """Add a `split` column with an exact 60/20/20 split of each class."""
    return samples.withColumn(
        "split",
        lit(list(SPLITS))[
            assign_stratified(samples, split_sizes, f"split {seed}").part
        ],
    )


def hash_split(content: Column, seed: int) -> Column:
    """Assign an approximate 60/20/20 split by content hash, so assignments stay stable as the dataset grows."""
    bucket = pmod(xxhash64(lit(seed), content), len(SPLIT_BY_BUCKET))
    return lit(SPLIT_BY_BUCKET)[bucket]


def split_label_counts(samples: DataFrame) -> DataFrame:
    """Compute the class counts of each stratified split from the two class sizes."""
    total_fake, total_real = samples.agg(
        count_if(is_fake()), count_if(is_real())
    ).first()
    counts = [
        (
            split,
            fake + real,
            fake,
            real,
            (
                (fake + real) / (total_fake + total_real)
                if total_fake + total_real
                else None
            ),
        )
        for split, fake, real in zip(
            SPLITS, split_sizes(total_fake), split_sizes(total_real), strict=True
        )
    ]
    schema = "split string, records bigint, fake_count bigint, real_count bigint, share double"
    return create_local_dataframe(samples.sparkSession, counts, schema)


def assign_folds(samples: DataFrame, num_folds: int, seed: int) -> StratifiedAssignment:
    """Split each class into folds whose sizes differ by at most one."""
    return assign_stratified(
        samples,
        lambda size: [len(range(fold, size, num_folds)) for fold in range(num_folds)],
        f"folds {seed}",
    )


def assign_stratified_sample(
    samples: DataFrame, max_samples: int, total_samples: int, seed: int
) -> StratifiedAssignment:
    """Assign up to `max_samples` of `total_samples` to part 0, proportionally by class with at least one per class."""

    def get_part_sizes(class_size: int) -> tuple[int, int]:
        sample_size = max(1, class_size * max_samples // total_samples)
        return sample_size, class_size - sample_size

    return assign_stratified(samples, get_part_sizes, f"sample {seed}")


def class_weight(class_sizes: Mapping[int, int]) -> Column:
    """Return balanced row weights, so every class has the same total weight and the mean weight is 1."""
    total_samples = sum(class_sizes.values())
    weights = (
        when(col("label") == label, total_samples / (len(class_sizes) * size))
        for label, size in class_sizes.items()
    )
    return coalesce(*weights, lit(None).cast("double"))


def with_folds_and_weights(samples: DataFrame, num_folds: int, seed: int) -> DataFrame:
    """Add each sample's stratified `fold` and balanced `class_weight`."""
    assignment = assign_folds(samples, num_folds, seed)
    weight = class_weight(
        {label: sum(fold_sizes) for label, fold_sizes in assignment.sizes.items()}
    )
    return samples.withColumns({"fold": assignment.part, "class_weight": weight})
