"""Test that the shuffle partition count for full article rows scales with input size."""

import pytest

from presslake.jobs.silver import SilverLayer
from presslake.operators import sizing


@pytest.mark.parametrize("articles", [400, 1600])
def test_silver_build_limits_rows_per_task(
    spark, session_settings, monkeypatch, tmp_path, articles
):
    monkeypatch.setattr(sizing, "MOST_BYTES_PER_SHUFFLE_TASK", 10_000)
    session_settings(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        }
    )
    fields = (
        "0 AS label",
        "'News' AS title",
        "sha2(string(id), 256) AS text",
        "'US' AS subject",
        "'2017-03-05' AS date",
    )
    spark.range(0, articles, 1, 1).selectExpr(*fields).write.parquet(
        str(tmp_path / "raw")
    )
    silver = SilverLayer(spark, str(tmp_path))
    assert (
        silver.build(spark.read.parquet(str(tmp_path / "raw")), None).records
        == articles
    )
    rows_per_file_df = (
        silver.table.read()
        .selectExpr("input_file_name() AS file")
        .groupBy("file")
        .count()
    )
    assert max(row["count"] for row in rows_per_file_df.collect()) < 250
    assert spark.conf.get(sizing.FIRST_PARTITIONS_SETTING, None) is None
