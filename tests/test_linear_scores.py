"""Tests for batch scoring with linear models."""

import numpy as np
import pytest

from presslake.models.scorers import CalibratedSvm, LinearModel, LogisticLink
from presslake.models.training_set import with_feature_vector
from tests.test_models import make_features_df, collect_scores


def test_svm_scoring_uses_single_arrow_stage_and_is_batch_size_invariant(
    spark, session_settings
):
    rng = np.random.default_rng(5)
    values = rng.normal(size=(23, 710))
    weights = rng.normal(size=(3, 710)) / 30
    svm = CalibratedSvm(
        [
            (LinearModel(row.tolist(), 0.5), LogisticLink({"margin": 2.0}, -0.25))
            for row in weights
        ]
    )
    features_df = make_features_df(spark, values, np.zeros(23, int)).coalesce(1)
    scores = collect_scores(svm, features_df)
    assert scores == pytest.approx(
        (1 / (1 + np.exp(-2 * values @ weights.T - 0.75))).mean(axis=1), abs=1e-12
    )
    session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    assert (collect_scores(svm, features_df) == scores).all()
    plan = (
        svm.score(with_feature_vector(features_df), "score")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("ArrowEvalPython") == 1 and "zip_with" not in plan
