"""Gradient-boosted tree and random forest classifiers."""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from presslake.models.binned import TreeEnsemble, to_feature_matrix
from presslake.models.boosting import fit_boosted_ensembles
from presslake.models.forest import train_random_forest
from presslake.models.scorers import Classifier
from presslake.models.training_set import VECTOR, TrainingSet
from presslake.operators.tallies import (
    SCORE_COUNTS_SCHEMA,
    count_scores,
    compute_metrics_from_counts,
)
from presslake.session import new_scratch_folder
from presslake.settings import LearningSettings

# Row and feature subsampling rate, and minimum leaf size, for the production model's trees.
SAMPLED_SHARE = 0.8
LEAST_ROWS_PER_LEAF = 20
DEEP_BOOSTING_DEPTH = 6
# Minimum row count for training on packed bins. Below it, per-job overhead dominates and Spark ML's is lower.
PACKED_FROM_ROWS = 20_000


def fit_boosted_trees(train: TrainingSet, settings: LearningSettings) -> Classifier:
    """Fit gradient-boosted trees with log loss, subsampling 80% of the rows and features."""
    return _fit_gbt_classifier(
        train, settings, settings.boosted_depth, SAMPLED_SHARE, LEAST_ROWS_PER_LEAF
    )


def fit_deep_boosting(train: TrainingSet, settings: LearningSettings) -> Classifier:
    """Fit gradient-boosted trees of depth 6 without row or feature subsampling."""
    return _fit_gbt_classifier(
        train, settings, DEEP_BOOSTING_DEPTH, 1.0, settings.deep_leaf_rows
    )


def fit_boosted_parts(
    train: TrainingSet, parts: Sequence[TrainingSet], settings: LearningSettings
) -> list[Classifier]:
    """Fit the `fit_boosted_trees` model on each subset of a large training set, sharing passes over the data."""
    models = fit_boosted_ensembles(
        train,
        parts,
        settings,
        settings.boosted_depth,
        SAMPLED_SHARE,
        LEAST_ROWS_PER_LEAF,
    )
    return list(map(Classifier, models))


def fit_deep_parts(
    train: TrainingSet, parts: Sequence[TrainingSet], settings: LearningSettings
) -> list[Classifier]:
    """Fit the `fit_deep_boosting` model on each subset of a large training set, sharing passes over the data."""
    return list(
        map(
            Classifier,
            fit_boosted_ensembles(
                train,
                parts,
                settings,
                DEEP_BOOSTING_DEPTH,
                1.0,
                settings.deep_leaf_rows,
            ),
        )
    )


def fit_random_forest(train: TrainingSet, settings: LearningSettings) -> Classifier:
    """Fit a random forest that averages its trees' predicted probabilities."""
    if train.size >= PACKED_FROM_ROWS:
        return Classifier(train_random_forest(train, settings))
    estimator = RandomForestClassifier(
        featuresCol=VECTOR,
        numTrees=settings.forest_trees,
        maxDepth=settings.forest_depth,
        seed=settings.seed,
        # Cache each row's node IDs to avoid sending the partially built trees with every task.
        cacheNodeIds=True,
    )
    return Classifier(train.fit(estimator))


def validation_curve(
    model: GBTClassificationModel | TreeEnsemble, validation: DataFrame
) -> DataFrame:
    """Compute accuracy and AUC on labelled `validation` vectors after each boosting stage, in a single pass."""
    if isinstance(model, TreeEnsemble):
        trees = model.shared_trees
        inputs = validation.select("label", vector_to_array(VECTOR).alias("inputs"))

        def iter_tree_outputs(features: np.ndarray) -> Iterator[np.ndarray]:
            return (tree.values_of(features) for tree in trees.value)

    else:
        leaf_values, leaf_offsets = _extract_weighted_leaf_values(
            model, validation.sparkSession
        )
        predictions = model.transform(validation, {model.leafCol: "leaves"})
        inputs = predictions.select("label", vector_to_array("leaves").alias("inputs"))

        def iter_tree_outputs(leaf_indices: np.ndarray) -> Iterator[np.ndarray]:
            return iter(leaf_values[leaf_offsets[:, None] + leaf_indices.astype(int)])

    def count_scores_by_stage(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for num_trees, margins in enumerate(
                accumulate(iter_tree_outputs(to_feature_matrix(batch["inputs"]))), 1
            ):
                yield count_scores(
                    num_trees, batch["label"].to_numpy(), 1 / (1 + np.exp(-2 * margins))
                )

    score_counts = inputs.mapInArrow(count_scores_by_stage, SCORE_COUNTS_SCHEMA)
    return compute_metrics_from_counts(score_counts).withColumnsRenamed(
        {"scorer": "trees", "samples": "validation_samples"}
    )


def _fit_gbt_classifier(
    train: TrainingSet,
    settings: LearningSettings,
    max_depth: int,
    subsampling_rate: float,
    least_rows: int,
) -> Classifier:
    if train.size >= PACKED_FROM_ROWS:
        return Classifier(
            fit_boosted_ensembles(
                train, [train], settings, max_depth, subsampling_rate, least_rows
            )[0]
        )
    estimator = GBTClassifier(
        featuresCol=VECTOR,
        maxIter=settings.boosted_trees,
        stepSize=settings.learning_rate,
        maxDepth=max_depth,
        minInstancesPerNode=least_rows,
        subsamplingRate=subsampling_rate,
        featureSubsetStrategy=str(subsampling_rate),
        seed=settings.seed,
    )
    return Classifier(train.fit(estimator))


def _extract_weighted_leaf_values(
    model: GBTClassificationModel, spark: SparkSession
) -> tuple[np.ndarray, np.ndarray]:
    """Return each leaf's margin contribution, from left to right, and the offset of each tree's first leaf.

    Nodes are only accessible from Python through the saved model, which Spark keeps readable across versions.
    """
    model_path = f"{new_scratch_folder(spark, 'trees')}/model"
    model.save(model_path)
    nodes = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    tree_ids, _, leaf_values = np.array(
        sorted(
            nodes.filter("leftChild < 0").select("treeID", "id", "prediction").collect()
        )
    ).T
    return leaf_values * np.take(
        model.treeWeights, tree_ids.astype(int)
    ), np.searchsorted(tree_ids, range(model.getNumTrees))
