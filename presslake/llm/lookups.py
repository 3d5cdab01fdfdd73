"""A lookup join that salts hot keys to avoid data skew."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from presslake.sources.tables import create_local_dataframe

ROWS_PER_SALT = 250_000
MAX_HOT_KEYS = 20_000


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, key: str, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Left join `rows` to a `lookup` that is unique on `key`. Both inputs should be materialised.

    A key with more than `rows_per_salt` rows is salted, and its lookup row is replicated for each
    salt. The salt is a hash of the row's content, so it is stable across task retries. Only the
    `MAX_HOT_KEYS` most frequent keys are collected and broadcast. Any other key has too small a share
    of the rows to cause skew, and is joined without salting. Null keys never match.
    """
    counts = (
        rows.filter(rows[key].isNotNull())
        .groupBy(key)
        .agg(ceil(count("*") / rows_per_salt).alias("_salts"))
    )
    top_counts = (
        counts.filter(col("_salts") > 1)
        .orderBy(desc("_salts"), key)
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    if not top_counts:
        return rows.join(lookup, key, "left")

    hot_keys = broadcast(
        create_local_dataframe(
            rows.sparkSession,
            top_counts,
            f"`{key}` {dict(rows.dtypes)[key]}, _salts long",
        )
    )
    salted_rows = rows.join(hot_keys, key).withColumn(
        "_salt", pmod(xxhash64(*rows.columns), col("_salts"))
    )
    salted_lookup = lookup.join(hot_keys, key).withColumn(
        "_salt", explode(sequence(lit(0), col("_salts") - 1))
    )
    hot_joined = (
        salted_rows.drop("_salts")
        .join(salted_lookup.drop("_salts"), [key, "_salt"], "left")
        .drop("_salt")
    )
    return (
        rows.join(hot_keys, key, "left_anti")
        .join(lookup, key, "left")
        .unionByName(hot_joined)
    )
