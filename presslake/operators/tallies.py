"""Exact accuracy and AUC of hundreds of scorers on the same samples.

One row per sample and scorer would be hundreds of times the input size. Instead, each batch of scores
is shuffled as one row per probability bucket, which packs each distinct score with its class counts.
Scores are ranked within each bucket, and the bucket totals are then combined into the final metrics.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from presslake.functions.numbers import total
from presslake.functions.verdicts import predicted_label
from presslake.schemas import FAKE, REAL

SCORE_COUNTS_SCHEMA = "scorer int, start double, tally binary"

# Buckets are half a unit of log-odds wide. One starts at probability 0.5, so each has a single predicted label.
_SCORE_RANGE_STARTS = np.append(0, 1 / (1 + np.exp(-np.arange(-40, 41) / 2)))
_SCORE_COUNT_DTYPE = np.dtype(
    [("score", np.float64), ("fake", np.uint32), ("real", np.uint32)]
)


def count_scores(
    scorer_id: int, labels: np.ndarray, probabilities: np.ndarray
) -> pa.RecordBatch:
    """Count a batch of one scorer's probabilities by class, returning `SCORE_COUNTS_SCHEMA` rows."""
    scores, score_indices = np.unique(probabilities, return_inverse=True)
    class_counts = (
        np.bincount(score_indices[labels == label], minlength=len(scores))
        for label in (FAKE, REAL)
    )
    score_counts = np.asarray(
        np.rec.fromarrays([scores, *class_counts], dtype=_SCORE_COUNT_DTYPE)
    )
    offsets = np.append(np.searchsorted(scores, _SCORE_RANGE_STARTS), len(scores))
    non_empty_buckets = np.flatnonzero(np.diff(offsets))
    return pa.record_batch(
        {
            "scorer": np.full(len(non_empty_buckets), scorer_id, np.int32),
            "start": _SCORE_RANGE_STARTS[non_empty_buckets],
            "tally": pa.array(
                [
                    score_counts[offsets[i] : offsets[i + 1]].tobytes()
                    for i in non_empty_buckets
                ],
                pa.binary(),
            ),
        }
    )


def compute_metrics_from_counts(tallies: DataFrame) -> DataFrame:
    """Compute each scorer's sample count, accuracy and AUC. AUC counts ties as half and is null without both classes."""
    schema = "scorer int, start double, fake bigint, real bigint, wins double"
    buckets_df = tallies.groupBy("scorer", "start").applyInArrow(
        _count_concordant_pairs, schema
    )
    preceding_window = (
        Window.partitionBy("scorer")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    real, fake = col("real"), col("fake")
    sample_count = F.sum(real + fake)
    concordant_pairs = F.sum("wins") + total(real.cast("double") * col("lower_fakes"))
    correct_count = when(predicted_label(col("start")) == REAL, real).otherwise(fake)
    return (
        buckets_df.withColumn("lower_fakes", F.sum(fake).over(preceding_window))
        .groupBy("scorer")
        .agg(
            sample_count.alias("samples"),
            (F.sum(correct_count) / sample_count).alias("accuracy"),
            try_divide(
                concordant_pairs, F.sum(real).cast("double") * F.sum(fake)
            ).alias("auc"),
        )
    )


def _count_concordant_pairs(tallies: pa.Table) -> pa.Table:
    """Count a bucket's samples by class and its (real, fake) pairs where real scores higher. Ties count as half."""
    score_counts = np.frombuffer(
        b"".join(tallies["tally"].to_pylist()), _SCORE_COUNT_DTYPE
    )
    score_indices = np.unique(score_counts["score"], return_inverse=True)[1]
    fake, real = (
        np.bincount(score_indices, score_counts[name]) for name in ("fake", "real")
    )
    bucket_totals = {
        "fake": [int(fake.sum())],
        "real": [int(real.sum())],
        "wins": [real @ (fake.cumsum() - fake / 2)],
    }
    return pa.table(
        {
            "scorer": tallies["scorer"][:1],
            "start": tallies["start"][:1],
            **bucket_totals,
        }
    )
