"""Test the salted left join against a regular left join."""

from collections import Counter

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from presslake.llm import lookups
from presslake.llm.lookups import salted_left_join


def tables(spark, key_type):
    """Build skewed join inputs: key 0 has 1/3 of the rows, key 1 has 1/6 and no lookup match, and some keys are null."""
    join_key = expr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN 1 WHEN id % 50 > 2 THEN id END"
    )
    skewed_df = spark.range(6000).select(
        join_key.cast("string").cast(key_type).alias("key"), "id"
    )
    lookup_df = spark.range(0, 6000, 2).selectExpr(
        f"CAST(CAST(id AS string) AS {key_type}) AS key", "-id AS value"
    )
    return skewed_df, lookup_df


@pytest.mark.parametrize(
    ("key_type", "max_hot_keys"), [("long", 10), ("binary", 10), ("string", 1)]
)
def test_salted_join_matches_regular_left_join(
    spark, monkeypatch, key_type, max_hot_keys
):
    monkeypatch.setattr(lookups, "MAX_HOT_KEYS", max_hot_keys)
    skewed_df, lookup_df = tables(spark, key_type)
    assert Counter(
        salted_left_join(skewed_df, lookup_df, "key", 40).collect()
    ) == Counter(skewed_df.join(lookup_df, "key", "left").collect())


def test_hot_key_is_spread_across_partitions_without_aqe(spark, session_settings):
    session_settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    joined_df = salted_left_join(*tables(spark, "long"), "key", 40).withColumn(
        "task", spark_partition_id()
    )
    rows_per_partition = Counter(
        row.task for row in joined_df.collect() if row.key == 0
    )
    assert rows_per_partition.total() == 2000 and max(rows_per_partition.values()) < 700


def test_handles_empty_join_inputs(spark):
    skewed_df, lookup_df = tables(spark, "long")
    assert (
        salted_left_join(skewed_df.filter("id < 0"), lookup_df, "key", 40).collect()
        == []
    )
    assert (
        salted_left_join(skewed_df, lookup_df.filter("value > 0"), "key", 40)
        .filter("value IS NULL")
        .count()
        == 6000
    )
