"""Tests for the number of data scans and Gram matrix computations in linear SVM training."""

from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import lit, udf

from presslake.models.design import Chunk, Scaling
from presslake.models.margin import (
    _compute_objective_deltas,
    fit_linear_svm,
    fit_linear_svms,
)
from presslake.models.training_set import TrainingSet
from tests.test_models import make_features_df, generate_dataset


def test_svm_scans_rows_once_for_moments_and_once_for_all_iterations(spark):
    train = TrainingSet.of(make_features_df(spark, *generate_dataset(60, seed=1)))
    rows_read = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_read(_):
        rows_read.add(1)
        return True

    fit_linear_svm(
        replace(train, rows=train.rows.filter(count_read("label"))),
        1.0,
        max_iterations=3,
    )
    assert rows_read.value == 2 * train.size


def test_jointly_fitted_svms_match_separate_fits_without_extra_scans(spark):
    train = TrainingSet.of(make_features_df(spark, *generate_dataset(90, seed=1)))
    rows_read = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_read(_):
        rows_read.add(1)
        return True

    fold_train = train.folds(3, seed=1)[0][0]
    subsets = [fold_train, fold_train.folds(3, seed=1)[1][0]]
    models = fit_linear_svms(
        replace(train, rows=train.rows.filter(count_read("label"))),
        subsets,
        1.0,
        max_iterations=50,
    )
    assert rows_read.value == 2 * train.size
    for subset, model in zip(subsets, models, strict=True):
        expected = fit_linear_svm(
            replace(subset, is_member=lit(True)), 1.0, max_iterations=50
        )
        assert [*model.coefficients, model.intercept] == pytest.approx(
            [*expected.coefficients, expected.intercept]
        )


def test_rows_entering_and_leaving_margin_share_one_gram_computation(monkeypatch):
    rng = np.random.default_rng(2)
    scaling = Scaling(np.zeros(3), np.ones(3))
    original_gram = Scaling.gram
    gram_calls = []
    chunk = Chunk(
        rng.normal(size=(200, 3)), rng.integers(2, size=200), np.ones((1, 200), bool)
    )
    costs = np.array([[1.0, 3.0]])
    points = rng.normal(size=(2, 1, 4))
    active_costs = (
        costs[0, chunk.labels] * (chunk.margins(point)[0] < 1) for point in points
    )
    before, after = (
        scaling.gram(chunk.values, 2 * chunk.labels - 1, row_costs)
        for row_costs in active_costs
    )
    monkeypatch.setattr(
        Scaling, "gram", lambda *args: gram_calls.append(args) or original_gram(*args)
    )
    design = SimpleNamespace(
        scalings=[scaling], summed=lambda compute_matrices, _: compute_matrices(chunk)
    )
    (delta,) = _compute_objective_deltas(design, costs, [0], *points)
    assert delta == pytest.approx(after - before)
    assert len(gram_calls) == 1
