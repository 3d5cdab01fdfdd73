"""Tests for fitting hyperparameter grid points in shared passes over the data."""

import numpy as np
import pytest

from presslake.models import tuning
from presslake.models.training_set import TrainingSet
from presslake.settings import LearningSettings
from tests.test_models import make_features_df


def test_grid_points_fitted_in_shared_passes_all_converge(spark, monkeypatch):
    monkeypatch.delattr(tuning, "LogisticRegression")
    rng = np.random.default_rng(1)
    values = rng.normal(size=(10_000, 6)) @ rng.normal(size=(6, 6)) + 3
    scaled = (values - values.mean(axis=0)) / values.std(axis=0)
    labels = (scaled[:, 0] + rng.logistic(size=10_000) > 0.5).astype(int)
    grid = [
        tuning.GridPoint(components, c, penalty)
        for components in (2, None)
        for c in (0.01, 10.0)
        for penalty in ("l1", "l2")
    ]
    projection = tuning._PcaProjection(
        TrainingSet.of(make_features_df(spark, values, labels))
    )
    principal_axes = np.linalg.eigh(scaled.T @ scaled)[1][:, ::-1]
    for point, model in zip(
        grid, projection.fit(grid, LearningSettings()), strict=True
    ):
        residuals = (
            1 / (1 + np.exp(-values @ model.coefficients - model.intercept)) - labels
        )
        weights, dropped_weights = np.split(
            model.coefficients * values.std(axis=0) @ principal_axes,
            [point.components or 6],
        )
        neg_gradient = -point.c * (residuals @ scaled @ principal_axes)[: len(weights)]
        l1_subgradient = np.where(
            np.abs(weights) > 1e-9, np.sign(weights), neg_gradient.clip(-1, 1)
        )
        assert neg_gradient == pytest.approx(
            weights if point.penalty == "l2" else l1_subgradient, abs=0.01 * point.c
        )
        assert [residuals.mean(), *dropped_weights] == pytest.approx(
            [0] * (1 + len(dropped_weights)), abs=1e-6
        )
