"""Distributions of text length, title length and word count of labelled raw rows.

Only `compute_length_measures` reads the text; the other functions take, and can share, its narrow output.
Exact quantiles are computed from value counts. A measure's cardinality is bounded by the length
of the longest text, so per-task memory does not grow with the number of rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    percentile,
    percentile_approx,
    when,
)

from presslake.functions.numbers import WIDE_INTEGER, sample_stddev, total
from presslake.functions.text import length_or_zero, word_count
from presslake.functions.verdicts import is_fake, is_real, label_name

MEASURES = ("text_length", "title_length", "word_count")
QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
# Values more than this many interquartile ranges below Q1 or above Q3 are outliers.
WHISKER_IQR_MULTIPLIER = 1.5
PERCENTILE_RANKS = (5, 25, 50, 75, 95)
# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def compute_length_measures(raw: DataFrame) -> DataFrame:
    """Return each row's label, text length, title length and word count. A null text or title counts as 0."""
    return raw.select(
        "label",
        length_or_zero("text").alias("text_length"),
        length_or_zero("title").alias("title_length"),
        word_count("text").alias("word_count"),
    )


def length_statistics(measures: DataFrame) -> DataFrame:
    """Compute the count, mean, stddev, min, max and exact quartiles of each measure, overall and by class."""
    value, frequency = col("value"), col("count")
    n = F.sum(frequency)
    value_sum = F.sum(frequency * value)
    return (
        _value_counts(measures)
        .withColumn("scope", explode(array(lit("all"), label_name("fake", "real"))))
        .groupBy("measure", "scope")
        .agg(
            n.alias("n"),
            (value_sum / n).alias("mean_value"),
            sample_stddev(
                n, value_sum, F.sum((frequency * value).cast(WIDE_INTEGER) * value)
            ).alias("std_value"),
            F.min(value).alias("min_value"),
            *_named_quartiles(_quartiles()),
            F.max(value).alias("max_value"),
        )
    )


def box_plots(measures: DataFrame) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count of each measure, by class."""
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    low_fence = q1 - WHISKER_IQR_MULTIPLIER * (q3 - q1)
    high_fence = q3 + WHISKER_IQR_MULTIPLIER * (q3 - q1)
    return (
        _value_counts(measures)
        .withColumn(
            "quartiles", _quartiles().over(Window.partitionBy("measure", "label"))
        )
        .select("*", *_named_quartiles(col("quartiles")))
        .groupBy("measure", "label", *QUARTILES)
        .agg(
            least(F.min(when(value >= low_fence, value)), q1).alias("whisker_low"),
            greatest(F.max(when(value <= high_fence, value)), q3).alias("whisker_high"),
            total("count", ~value.between(low_fence, high_fence)).alias("outliers"),
        )
    )


def length_histogram(measures: DataFrame, bins: int = 50) -> DataFrame:
    """Build a text length histogram by class, with equal-width bins spanning the range of both classes."""
    length = col("length")
    low = col("low")
    high = col("high")
    global_window = Window.partitionBy()
    length_counts = (
        measures.groupBy(col("text_length").cast("bigint").alias("length"))
        .agg(
            count_if(is_fake()).alias("fake_count"),
            count_if(is_real()).alias("real_count"),
        )
        .unionByName(
            measures.sparkSession.range(0, bins, 1, 1).toDF("empty_bin"),
            allowMissingColumns=True,
        )
        .withColumns(
            {
                "low": F.min(length).over(global_window),
                "high": F.max(length).over(global_window),
            }
        )
    )
    # If all texts have the same length, pad the range by 0.5 on each side.
    padding = when(low == high, 0.5).otherwise(0.0)
    exact_bin = least(
        call_function("div", (length - low) * bins, high - low), lit(bins - 1)
    )
    bin_index = coalesce(
        "empty_bin", when(low == high, bins // 2).otherwise(exact_bin)
    ).cast("int")

    def bin_edge(index: Column) -> Column:
        return low - padding + index * (high - low + 2 * padding) / bins

    return (
        length_counts.groupBy(bin_index.alias("bin"), low, high)
        .agg(
            total("fake_count").alias("fake_count"),
            total("real_count").alias("real_count"),
        )
        .select(
            "bin",
            bin_edge(col("bin")).alias("bin_start"),
            bin_edge(col("bin") + 1).alias("bin_end"),
            "fake_count",
            "real_count",
        )
        .orderBy("bin")
    )


def estimated_quantiles(measures: DataFrame) -> DataFrame:
    """Approximate five percentiles of each measure by class, using mergeable sketches of bounded size."""
    estimates = percentile_approx(
        "value", [rank / 100 for rank in PERCENTILE_RANKS], SKETCH_ACCURACY
    )
    estimates_by_rank = map_from_arrays(lit(list(PERCENTILE_RANKS)), "estimates")
    return (
        _unpivot_measures(measures)
        .groupBy("measure", "label")
        .agg(count("*").alias("n"), estimates.alias("estimates"))
        .select(
            "measure",
            "label",
            "n",
            explode(estimates_by_rank).alias("percentile_rank", "estimate"),
        )
        .select("measure", "label", "percentile_rank", "n", "estimate")
    )


def _unpivot_measures(measures: DataFrame) -> DataFrame:
    return measures.unpivot("label", list(MEASURES), "measure", "value")


def _value_counts(measures: DataFrame) -> DataFrame:
    return _unpivot_measures(measures).groupBy("measure", "label", "value").count()


def _quartiles() -> Column:
    return percentile("value", list(QUARTILES.values()), col("count"))


def _named_quartiles(quartiles: Column) -> list[Column]:
    return [quartiles[index].alias(name) for index, name in enumerate(QUARTILES)]
