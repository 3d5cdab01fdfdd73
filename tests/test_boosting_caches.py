"""Test executor-side caching and checkpointing between boosting passes."""

import numpy as np
from pyspark import RDD

from presslake.models import boosting, training_set, trees
from presslake.models.training_set import TrainingSet
from presslake.settings import LearningSettings
from tests.test_models import make_features_df, generate_dataset


def get_cached_rdd_ids(spark):
    return set(spark.sparkContext._jsc.getPersistentRDDs())


def test_no_long_lived_cache_pins_blocks_to_an_executor(spark, monkeypatch):
    train = TrainingSet.of(make_features_df(spark, *generate_dataset(300, seed=1)))
    original_collect = RDD.collect
    cache_snapshots = []
    cached_before = get_cached_rdd_ids(spark)
    monkeypatch.setattr(boosting, "TREES_PER_CACHE", 1)
    monkeypatch.setattr(
        RDD,
        "collect",
        lambda rdd: cache_snapshots.append(get_cached_rdd_ids(spark) - cached_before)
        or original_collect(rdd),
    )
    trees.fit_boosted_parts(train, [train], LearningSettings(boosted_trees=2))
    assert (
        cache_snapshots[0]
        and cache_snapshots[-1]
        and not cache_snapshots[0] & cache_snapshots[-1]
    )
    assert get_cached_rdd_ids(spark) <= cached_before


def test_checkpointing_margins_does_not_change_trees(spark, monkeypatch):
    monkeypatch.setattr(training_set, "MOST_ROWS_PER_TASK", 150)
    (values, labels), settings = generate_dataset(300, seed=1), LearningSettings(
        boosted_trees=7
    )
    train = TrainingSet.of(make_features_df(spark, values, labels))

    def fit_and_predict():
        return [
            tree.values_of(values.T)
            for tree in trees.fit_boosted_parts(train, [train], settings)[0].model.trees
        ]

    expected = fit_and_predict()
    monkeypatch.setattr(boosting, "TREES_PER_CACHE", 1)
    monkeypatch.setattr(boosting, "CACHES_PER_CHECKPOINT", 2)
    assert np.array_equal(fit_and_predict(), expected)


def test_blocks_are_coalesced_once_per_cache(spark, monkeypatch):
    monkeypatch.setattr(training_set, "MOST_ROWS_PER_TASK", 150)
    monkeypatch.setattr(boosting, "LEAVES_PER_TEAM", 1)
    train = TrainingSet.of(make_features_df(spark, *generate_dataset(300, seed=1)))
    original_coalesce = RDD.coalesce
    coalesce_calls = []
    cached_before = get_cached_rdd_ids(spark)
    monkeypatch.setattr(
        RDD,
        "coalesce",
        lambda *args: coalesce_calls.append(args) or original_coalesce(*args),
    )
    trees.fit_deep_parts(train, [train, train], LearningSettings(boosted_trees=2))
    assert len(coalesce_calls) == 1
    assert get_cached_rdd_ids(spark) <= cached_before
