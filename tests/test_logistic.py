"""Tests for logistic regression on large datasets."""

import numpy as np
import pytest

from presslake.models import linear
from presslake.models.training_set import TrainingSet
from presslake.settings import LearningSettings
from tests.test_models import make_features_df, fit_logistic_newton, collect_scores


def test_converges_in_ten_iterations_on_large_dataset_with_correlated_features(spark):
    rng = np.random.default_rng(2)
    values = rng.normal(size=(20_000, 1)) + rng.normal(size=(20_000, 6)) * np.logspace(
        -2, 0, 6
    )
    labels = (
        30 * (values[:, 0] - values[:, 1]) + values[:, 5] + rng.logistic(size=20_000)
        > 1
    ).astype(int)
    scaled = (values - values.mean(axis=0)) / values.std(axis=0)
    *weights, intercept = fit_logistic_newton(scaled, labels, c=0.5)
    features_df = make_features_df(
        spark, np.column_stack([1000 * values + 5000, np.full(20_000, 7.0)]), labels
    )
    scores = collect_scores(
        linear.fit_logistic(
            TrainingSet.of(features_df), LearningSettings(max_iterations=10)
        ),
        features_df,
    )
    assert scores == pytest.approx(
        1 / (1 + np.exp(-scaled @ weights - intercept)), abs=1e-7
    )
