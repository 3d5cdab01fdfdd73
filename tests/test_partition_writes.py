"""Tests for writing table partitions directly to their directories."""

from pyspark.sql.functions import col, count_if

from presslake.sources.store import StoredTable
from tests.helpers import assert_same_rows


def test_replace_by_partition_writes_all_rows_and_metadata(spark, tmp_path):
    df = spark.range(0, 9, 1, 2).selectExpr(
        "id", "if(id < 6, 'train', 'test') AS split", "array(id / 2) AS features"
    )
    partitions = {
        split: df.filter(col("split") == split)
        for split in ("train", "validation", "test")
    }
    table = StoredTable(spark, str(tmp_path / "features"), partition_by=("split",))
    receipt = table.replace_by_partition(
        partitions, "inputs", tests=count_if(col("split") == "test")
    )
    assert (receipt.records, receipt.metrics, receipt.columns) == (
        9,
        {"tests": 3},
        df.columns,
    )
    assert table.is_built_from("inputs")
    assert_same_rows(table.read(), df)
