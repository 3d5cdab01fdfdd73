"""Profiles of the raw columns: null and distinct counts, lengths and the most frequent values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    col,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile,
    percentile_approx,
    struct,
    substring,
    try_divide,
    when,
    xxhash64,
)

from presslake.functions.numbers import total
from presslake.functions.text import digest
from presslake.functions.verdicts import label_name
from presslake.operators.lengths import SKETCH_ACCURACY
from presslake.operators.ordering import top_rows_per_group
from presslake.operators.sizing import MAX_BROADCAST_KEYS
from presslake.schemas import RAW_FIELDS
from presslake.session import checkpointed
from presslake.sources.tables import create_local_dataframe

PROFILED_COLUMNS = (*RAW_FIELDS, "label")
# 2^14 HyperLogLog registers estimate a distinct count with a standard error below 1%.
DISTINCT_SKETCH_BITS = 14
# Size of the value prefix stored with each digest, used to reduce ties before comparing full values.
SORT_KEY_BYTES = 16


class ColumnProfiler:
    """Exact column profiler for labelled raw rows. Values are counted once, by digest, for all statistics."""

    def __init__(self, raw: DataFrame):
        self.values = _select_profiled_columns(raw).unpivot(
            [], list(PROFILED_COLUMNS), "column_name", "value"
        )
        self.counts = checkpointed(
            self.values.groupBy(
                "column_name",
                digest("value").alias("digest"),
                F.length("value").alias("length"),
                substring(col("value").cast("binary"), 1, SORT_KEY_BYTES).alias(
                    "sort_key"
                ),
            ).agg(F.count("*").alias("occurrences"))
        )

    def top_values(self, limit: int = 10) -> DataFrame:
        """Return each column's most frequent values, untruncated, breaking ties in ascending code point order."""
        counts_df = (
            self._contenders(limit)
            .groupBy("column_name", "value")
            .agg(F.count("*").alias("occurrences"))
        )
        top_df = top_rows_per_group(
            counts_df, "column_name", [desc("occurrences"), asc("value")], limit
        )
        return top_df.select("column_name", "place", "value", "occurrences")

    def profile(self, top_values: DataFrame) -> DataFrame:
        """Return one row of statistics per column, including its most frequent value from `top_values`."""
        length = col("length")
        row_count = col("rows")
        occurrences = col("occurrences")
        length_counts = self.counts.groupBy("column_name", length).agg(
            F.sum(occurrences).alias("rows"),
            F.count("digest").alias("distinct"),
            count_if(length.isNotNull() & (occurrences == 1)).alias("single"),
        )
        all_columns_df = create_local_dataframe(
            self.counts.sparkSession,
            [(name,) for name in PROFILED_COLUMNS],
            "column_name string",
        )
        stats_df = (
            length_counts.unionByName(all_columns_df, allowMissingColumns=True)
            .groupBy("column_name")
            .agg(
                total(row_count).alias("row_count"),
                total(row_count, length.isNull()).alias("missing_count"),
                total("distinct").alias("distinct_count"),
                total("single").alias("single_count"),
                F.min(length).alias("min_length"),
                try_divide(
                    F.sum(row_count * length), total(row_count, length.isNotNull())
                ).alias("mean_length"),
                percentile(length, 0.5, row_count).alias("median_length"),
                F.max(length).alias("max_length"),
            )
        )
        most_frequent_df = top_values.filter("place = 1").select(
            "column_name",
            col("value").alias("top_value"),
            occurrences.alias("top_count"),
        )
        return stats_df.join(most_frequent_df, "column_name", "left").fillna(
            {"top_count": 0}
        )

    def _contenders(self, limit: int) -> DataFrame:
        """Filter to values that could rank in the top `limit`, to avoid shuffling the rest.

        A column with too many ties at the cutoff to broadcast keeps all its non-null values.
        """
        column_name = col("column_name")
        rank_key = struct((-col("occurrences")).alias("rank"), "sort_key")
        non_null_df = self.counts.filter(col("digest").isNotNull())
        top_df = top_rows_per_group(
            non_null_df, "column_name", [desc("occurrences"), asc("sort_key")], limit
        )
        cutoffs_df = top_df.groupBy(column_name).agg(
            F.max(rank_key).alias("last_place")
        )
        candidates_df = checkpointed(
            non_null_df.join(broadcast(cutoffs_df), "column_name")
            .filter(rank_key <= col("last_place"))
            .select(column_name, "digest", lit(True).alias("listed"))
        )
        candidate_counts = candidates_df.groupBy(column_name).count().collect()
        prunable_columns = [
            name
            for name, count in candidate_counts
            if count <= MAX_BROADCAST_KEYS // len(candidate_counts)
        ]
        lookup_df = candidates_df.filter(column_name.isin(*prunable_columns))
        return (
            self.values.filter(col("value").isNotNull())
            .withColumn("digest", digest("value"))
            .join(broadcast(lookup_df), ["column_name", "digest"], "left")
            .filter(col("listed") | ~column_name.isin(*prunable_columns))
        )


def estimated_profile(raw: DataFrame) -> DataFrame:
    """Profile the columns in one scan without shuffling values. Distinct counts and medians are approximate."""
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            count_if(isnull(f"{name}_length")).alias("missing_count"),
            hll_sketch_estimate(
                hll_sketch_agg(f"{name}_hash", DISTINCT_SKETCH_BITS)
            ).alias("distinct_estimate"),
            F.min(f"{name}_length").alias("min_length"),
            percentile_approx(f"{name}_length", 0.5, SKETCH_ACCURACY).alias(
                "median_length_estimate"
            ),
            F.max(f"{name}_length").alias("max_length"),
        )
        for name in PROFILED_COLUMNS
    )
    # Hash the values first, because the HyperLogLog sketch skips empty strings.
    measures = _select_profiled_columns(raw).select(
        *(F.length(name).alias(f"{name}_length") for name in PROFILED_COLUMNS),
        *(
            when(isnotnull(name), xxhash64(name)).alias(f"{name}_hash")
            for name in PROFILED_COLUMNS
        ),
    )
    return measures.agg(array(*column_stats).alias("figures")).select(inline("figures"))


def _select_profiled_columns(raw: DataFrame) -> DataFrame:
    return raw.select(*RAW_FIELDS, label_name("fake", "real").alias("label"))
