"""Tests for computing accuracy and AUC from aggregated score counts."""

import numpy as np
import pyarrow as pa
import pytest

from presslake.operators.tallies import count_scores, compute_metrics_from_counts
from tests.helpers import exact_auc


def test_score_counts_are_compact_and_give_exact_metrics(spark):
    rng = np.random.default_rng(1)
    labels = rng.integers(2, size=2000)
    scores = (rng.normal(0.35, 0.3, 2000) + 0.3 * labels).clip(0, 1).round(2)
    batches = [count_scores(1, labels[part::2], scores[part::2]) for part in range(2)]
    score_counts = pa.Table.from_batches(
        [*batches, count_scores(2, np.ones(2, int), np.array([0.5, 0.49]))]
    )
    metrics = {
        row.scorer: row[1:]
        for row in compute_metrics_from_counts(
            spark.createDataFrame(score_counts)
        ).collect()
    }
    assert len(score_counts) < 100
    assert metrics[1] == pytest.approx(
        (2000, ((scores >= 0.5) == labels).mean(), exact_auc(labels, scores)), rel=1e-12
    )
    assert metrics[2] == (2, 0.5, None)
