"""Standardise feature columns using fitted statistics that can be saved and applied to new data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, inline, lit, sqrt, struct

from presslake.functions.numbers import population_variance


def fit_scaler(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Return one row per feature with its mean and population standard deviation."""
    statistics = (
        struct(
            lit(name).alias("feature"),
            avg(name).alias("mean"),
            sqrt(population_variance(name)).alias("deviation"),
        )
        for name in feature_cols
    )
    return df.agg(array(*statistics).alias("statistics")).select(inline("statistics"))


def standardise_features(df: DataFrame, scaler_df: DataFrame) -> DataFrame:
    """Replace each feature listed in `scaler_df` with its z-score. Constant features become 0."""
    return df.withColumns(
        {
            feature: (col(feature) - mean) / stddev if stddev else lit(0.0)
            for feature, mean, stddev in scaler_df.select(
                "feature", "mean", "deviation"
            ).collect()
        }
    )
