"""Test the task closures and results serialised in each boosting pass."""

import numpy as np
from pyspark import RDD, cloudpickle

from presslake.models import trees
from presslake.models.training_set import TrainingSet
from presslake.settings import LearningSettings
from tests.test_models import make_features_df, generate_dataset


def test_task_closures_and_results_exclude_histogram_code(spark, monkeypatch):
    train = TrainingSet.of(make_features_df(spark, *generate_dataset(300, seed=1)))
    original_collect = RDD.collect
    closures = []
    histograms = []

    def spy_collect(rdd):
        closures.append(cloudpickle.dumps(rdd.func))
        task_results = original_collect(rdd)
        histograms.extend(
            histogram
            for task_result in task_results
            for histogram in task_result.values()
        )
        return task_results

    monkeypatch.setattr(RDD, "collect", spy_collect)
    trees.fit_boosted_parts(train, [train], LearningSettings(boosted_trees=2))
    assert len(closures) == 6
    assert not any(
        b"_counted" in closure or b"leaves_of" in closure for closure in closures
    )
    assert set(map(type, histograms)) == {np.ndarray}
