"""Test gradient boosting on packed bins against Spark ML."""

import numpy as np
import pytest

from presslake.models import boosting, training_set, trees
from presslake.models.binned import NUM_BINS, Tree, TreeEnsemble
from presslake.models.registry import ModelRegistry
from presslake.models.training_set import TrainingSet, with_feature_vector
from presslake.settings import LearningSettings
from tests.helpers import exact_auc
from tests.test_models import make_features_df, generate_dataset, collect_scores


def test_packed_boosting_matches_spark_ml(spark, monkeypatch):
    monkeypatch.setattr(training_set, "LEAST_ROWS_PER_TASK", 300)
    rng = np.random.default_rng(1)
    settings = LearningSettings(boosted_trees=12, deep_leaf_rows=100)
    # With fewer distinct values than bins, both learners have the same candidate splits.
    values = rng.integers(20, size=(600, 4)).astype(float)
    features_df = make_features_df(
        spark,
        values,
        (values[:, 0] - values[:, 1] + rng.normal(0, 5, 600) > 0).astype(int),
    )
    train = TrainingSet.of(features_df)
    features_df = features_df.coalesce(1)
    expected = collect_scores(trees.fit_deep_boosting(train, settings), features_df)
    monkeypatch.setattr(trees, "PACKED_FROM_ROWS", 0)
    packed_scorer = trees.fit_deep_boosting(train, settings)
    assert isinstance(packed_scorer.model, TreeEnsemble)
    assert collect_scores(packed_scorer, features_df) == pytest.approx(
        expected, abs=1e-6
    )


def test_reloaded_packed_model_reproduces_scores_and_validation_metrics(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(trees, "PACKED_FROM_ROWS", 0)
    train, (values, labels) = TrainingSet.of(
        make_features_df(spark, *generate_dataset(600, seed=1))
    ), generate_dataset(500, seed=2)
    scorer = trees.fit_boosted_trees(train, LearningSettings(boosted_trees=3))
    validation_df = make_features_df(spark, values, labels).coalesce(2)
    ModelRegistry(spark, str(tmp_path)).save("model", scorer, "transformers")
    reloaded = ModelRegistry(spark, str(tmp_path)).load("model")
    scores = collect_scores(scorer, validation_df)
    assert (collect_scores(reloaded, validation_df) == scores).all()
    curve = sorted(
        trees.validation_curve(
            reloaded.model, with_feature_vector(validation_df)
        ).collect()
    )
    assert [point.trees for point in curve] == [1, 2, 3]
    assert curve[-1][1:] == pytest.approx(
        (500, ((scores >= 0.5) == labels).mean(), exact_auc(labels, scores))
    )


@pytest.mark.parametrize(("size", "leaves"), [(0, 2), (50, 70), (9000, 3)])
def test_single_and_paired_feature_histograms_match_reference(size, leaves):
    rng = np.random.default_rng(3)
    features = np.array([0, 2, 3, 5, 6])
    bins = rng.integers(NUM_BINS, size=(7, 400), dtype=np.uint8)
    row_indices = rng.integers(400, size=size)
    leaf_indices = rng.integers(leaves, size=size)
    targets = rng.normal(size=size)
    expected = np.zeros((leaves, 2, len(features), NUM_BINS))
    for i, feature in enumerate(features):
        np.add.at(expected, (leaf_indices, 0, i, bins[feature, row_indices]), 1)
        np.add.at(expected, (leaf_indices, 1, i, bins[feature, row_indices]), targets)
    assert np.allclose(
        boosting._counted(bins, features, leaves, row_indices, leaf_indices, targets),
        expected,
        rtol=1e-6,
        atol=0,
    )


@pytest.mark.parametrize("depth", [0, 3, 9])
def test_per_node_traversal_matches_default_traversal(depth):
    rng = np.random.default_rng(depth)
    tree = Tree.leaf(0.5)
    for width in 2 ** np.arange(depth):
        splits = rng.integers(6, size=width), rng.integers(NUM_BINS - 1, size=width)
        tree = tree.split(
            np.arange(width - 1, 2 * width - 1), *splits, rng.random(2 * width)
        )
    bins = rng.integers(NUM_BINS, size=(6, 500), dtype=np.uint8)
    assert (tree.values_by_node(bins) == tree.values_of(bins)).all()


def test_joint_training_on_subsets_matches_separate_training(spark, monkeypatch):
    monkeypatch.setattr(training_set, "LEAST_ROWS_PER_TASK", 300)
    monkeypatch.setattr(trees, "PACKED_FROM_ROWS", 0)
    monkeypatch.setattr(boosting, "TREES_PER_CACHE", 2)
    rng = np.random.default_rng(1)
    settings = LearningSettings(boosted_trees=3)
    # Every subset contains every distinct value, so all subsets have the same bins.
    values = rng.integers(8, size=(600, 5)).astype(float)
    labels = (values[:, 0] - values[:, 1] + rng.normal(0, 2, 600) > 0).astype(int)
    train = TrainingSet.of(make_features_df(spark, values, labels))
    subsets = [train.folds(3, settings.seed)[0][0], train]
    for subset, joint_scorer in zip(
        subsets, trees.fit_boosted_parts(train, subsets, settings), strict=True
    ):
        for tree, expected_tree in zip(
            joint_scorer.model.trees,
            trees.fit_boosted_trees(subset, settings).model.trees,
            strict=True,
        ):
            assert tree.values_of(values.T) == pytest.approx(
                expected_tree.values_of(values.T), abs=1e-9
            )
