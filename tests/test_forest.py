"""Tests for random forest training on packed feature bins."""

import numpy as np
import pytest

from presslake.models import training_set, trees
from presslake.models.training_set import TrainingSet
from presslake.settings import LearningSettings
from tests.helpers import exact_auc
from tests.test_models import make_features_df, generate_dataset, collect_scores


def test_large_forest_leaf_values_match_bootstrap_class_proportions(spark, monkeypatch):
    monkeypatch.setattr(training_set, "LEAST_ROWS_PER_TASK", 10_000)
    (values, labels), settings = generate_dataset(20_000, seed=1), LearningSettings(
        forest_trees=15, forest_depth=11
    )
    train = TrainingSet.of(make_features_df(spark, values, labels))
    scorer = trees.fit_random_forest(train, settings)
    partition_ids, row_ids = map(
        np.asarray,
        train.rows.selectExpr("spark_partition_id()", "article_id").toArrow().columns,
    )
    assert [tree.depth for tree in scorer.model.trees] == [11] * 15
    for tree_index, tree in enumerate(scorer.model.trees):
        partition_sizes = enumerate(np.bincount(partition_ids))
        bootstrap_counts = np.hstack(
            [
                np.random.default_rng(
                    [settings.seed, tree_index, partition_id]
                ).poisson(size=n)
                for partition_id, n in partition_sizes
            ]
        )
        leaves = tree.leaves_of(values.T, row_ids)
        total_counts, positive_counts = (
            np.bincount(leaves, weights, len(tree.value))
            for weights in (bootstrap_counts, bootstrap_counts * labels[row_ids])
        )
        assert tree.value * total_counts == pytest.approx(positive_counts)

    values, labels = generate_dataset(500, seed=2)
    scores = collect_scores(scorer, make_features_df(spark, values, labels).coalesce(1))
    assert exact_auc(labels, scores) > 0.85
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.06)
