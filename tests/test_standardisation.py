"""Tests for computing feature means and scales over overlapping subsets of a training set."""

import pytest
from pyspark.ml.stat import SummaryBuilder

from presslake.models.training_set import TrainingSet
from tests.test_models import make_features_df, generate_dataset


def test_moments_of_overlapping_subsets_are_computed_in_one_aggregation(
    spark, monkeypatch
):
    features, labels = generate_dataset(40, seed=1)
    train = TrainingSet.of(make_features_df(spark, features, labels))
    original_summary = SummaryBuilder.summary
    summary_calls = []
    subsets = [
        train,
        *(fold_train for seed in (1, 2) for fold_train, _ in train.folds(3, seed)),
    ]

    def spy_summary(*args):
        summary_calls.append(args)
        return original_summary(*args)

    monkeypatch.setattr(SummaryBuilder, "summary", spy_summary)
    for subset, (mean, scale) in zip(
        subsets, train.standardisations(subsets), strict=True
    ):
        subset_features = features[
            [row.article_id for row in subset.rows.select("article_id").collect()]
        ]
        assert mean == pytest.approx(subset_features.mean(axis=0), rel=1e-10, abs=0)
        assert scale == pytest.approx(
            [*(1 / subset_features[:, :-1].std(axis=0)), 0], rel=1e-10, abs=0
        )
    assert len(summary_calls) == 1
