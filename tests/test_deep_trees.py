"""Tests for data transfer between tasks and data reuse at the wide levels of deep trees."""

import pickle

import numpy as np
import pytest
from pyspark import RDD

from presslake.models import boosting, forest, training_set, trees
from presslake.models.training_set import TrainingSet
from presslake.settings import LearningSettings
from presslake.sources.tables import create_local_dataframe
from tests.test_models import make_features_df, generate_dataset


@pytest.mark.parametrize("histograms_per_sum", [32, 2])
def test_grouping_models_collects_fewer_histograms_without_changing_trees(
    spark, monkeypatch, histograms_per_sum
):
    monkeypatch.setattr(training_set, "MOST_ROWS_PER_TASK", 200)
    (values, labels), settings = generate_dataset(1000, seed=1), LearningSettings(
        boosted_trees=2, deep_leaf_rows=1
    )
    train = TrainingSet.of(make_features_df(spark, values, labels))
    original_collect = RDD.collect
    result_sizes = []
    training_sets = [
        *(fold_train for fold_train, _ in train.folds(3, settings.seed)),
        train,
    ]

    def collect_spy(rdd):
        collected = original_collect(rdd)
        result_sizes.append(len(pickle.dumps(collected)))
        return collected

    def fit_and_measure():
        result_sizes.clear()
        scorers = trees.fit_deep_parts(train, training_sets, settings)
        return [
            tree.values_of(values.T)
            for scorer in scorers
            for tree in scorer.model.trees
        ], max(result_sizes)

    monkeypatch.setattr(RDD, "collect", collect_spy)
    with monkeypatch.context() as single_group_patch:
        single_group_patch.setattr(boosting, "LEAVES_PER_TEAM", 1000)
        expected, single_group_bytes = fit_and_measure()
    monkeypatch.setattr(boosting, "MOST_HISTOGRAMS_PER_SUM", histograms_per_sum)
    actual, multi_group_bytes = fit_and_measure()
    assert np.array_equal(actual, expected)
    assert multi_group_bytes < single_group_bytes / 2


def test_block_stores_bootstrap_counts_for_each_tree(spark):
    settings = LearningSettings(forest_trees=3)
    blocks_df = create_local_dataframe(
        spark, [(5, bytes(40))], "number int, labels binary"
    )
    counts = np.frombuffer(
        forest._with_bootstrap_counts(blocks_df, settings).first().draws, np.uint8
    ).reshape(3, 40)
    assert (
        counts
        == [
            np.random.default_rng([settings.seed, tree_index, 5]).poisson(size=40)
            for tree_index in range(3)
        ]
    ).all()


@pytest.mark.parametrize(("features", "size"), [(1, 1), (2, 2), (710, 27)])
def test_feature_subsets_are_prefixes_of_random_permutations(features, size):
    permutations = (
        np.random.default_rng(4)
        .random((forest.NUM_FEATURE_SUBSETS, features))
        .argsort()
    )
    assert np.array_equal(
        forest._sample_feature_subsets(np.random.default_rng(4), features),
        permutations[:, :size],
    )
