"""The quality classifier: a byte-level network fitted on a bounded sample and applied to every document."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)

from presslake.llm.arrays import flatten_bytes
from presslake.llm.byte_network import ByteNetwork, train_network
from presslake.llm.staging import materialise

MAX_TRAIN_ROWS = 20_000
MAX_TRAIN_BYTES = 24 * 1024**2
TRAINING_STEPS = 1500


def fit_quality_network(
    documents: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_rows: int = MAX_TRAIN_ROWS,
    max_bytes: int = MAX_TRAIN_BYTES,
    steps: int = TRAINING_STEPS,
    seed: int = 42,
) -> ByteNetwork:
    """Train a binary text classifier on the documents labelled 0 or 1 in `labels`.

    Labelled documents are sampled in the order of a seeded hash of their ids, up to `max_rows` and
    `max_bytes`, without truncating texts. The sample does not depend on partitioning, and no other
    text is shuffled. Other labels and null ids are ignored, duplicate rows count once and null text
    is treated as empty. With no training data, the network scores every text 0.88.
    """
    texts = documents.select(
        documents[id_column].alias("id"), coalesce(text_column, lit("")).alias("text")
    )
    valid_labels = labels.select(
        labels[id_column].alias("id"), labels[label_column].alias("label")
    )
    valid_labels = (
        valid_labels.filter(col("label").isin(0, 1))
        .distinct()
        .join(texts, "id", "left_semi")
    )
    sampled_labels = (
        valid_labels.withColumn("draw", xxhash64(lit(seed), "id"))
        .orderBy("draw", "label")
        .limit(max_rows)
    )
    candidates = (
        texts.filter(octet_length("text") <= max_bytes)
        .join(broadcast(sampled_labels), "id")
        .distinct()
    )
    candidates = materialise(
        candidates.withColumns(
            {"variant": xxhash64("text"), "bytes": octet_length("text")}
        ),
        "sample",
    )

    sort_keys = ["draw", "variant", "label"]
    sizes = candidates.select(*sort_keys, "bytes").orderBy(*sort_keys).limit(max_rows)
    within_budget = sizes.withColumn(
        "total", F.sum("bytes").over(Window.orderBy(*sort_keys))
    ).filter(col("total") <= max_bytes)
    sample = candidates.join(broadcast(within_budget), sort_keys, "left_semi").toArrow()
    sample = sample.sort_by([(name, "ascending") for name in sort_keys])
    return train_network(
        *flatten_bytes(sample["text"]), sample["label"].to_numpy(), steps, seed
    )


def with_quality_score(
    documents: DataFrame, network: ByteNetwork, *, text_column: str = "text"
) -> DataFrame:
    """Add `score`, the probability of label 1, using the full text's bytes as the only input.

    Null text is scored as empty. Rows are scored independently within their partitions, so duplicates
    are preserved and no shuffle is needed. An existing `score` column is replaced.
    """

    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        return pa.array(network.probabilities(*flatten_bytes(texts)))

    return documents.withColumn("score", quality_score(text_column))
