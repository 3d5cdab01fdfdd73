"""Labelled feature vectors partitioned for iterative training, with stratified k-fold splitting."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from math import ceil
from threading import Semaphore
from typing import Self

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

from presslake.errors import InvalidInputError
from presslake.operators.splits import (
    class_weight,
    assign_folds,
    assign_stratified_sample,
)
from presslake.schemas import ARTICLE_KEY, LABELS
from presslake.session import checkpointed
from presslake.settings import DEFAULT_SETTINGS, LearningSettings

# The Spark ML feature vector column read by every learner and scorer.
VECTOR = "vector"

# Training runs thousands of short jobs, where per-task overhead costs about as much as processing this many rows.
LEAST_ROWS_PER_TASK = 2_500
# About 140 MB of dense features.
MOST_ROWS_PER_TASK = 25_000
MOST_CACHED_ROWS_PER_CORE = 4 * MOST_ROWS_PER_TASK


def with_feature_vector(rows: DataFrame) -> DataFrame:
    """Replace the `features` array column with the Spark ML vector column that models read."""
    return rows.withColumn(VECTOR, array_to_vector("features")).drop("features")


@dataclass(frozen=True)
class TrainingSet:
    """Training rows (label, article_id, vector) and the row count of each label present.

    Every running learner caches a copy of its rows, so a set and its folds share the `slots` semaphore.
    It allows many concurrent fits on small data, but only two once each fit saturates the cluster.
    A fold is a subset of its parent set, and `is_member` is the predicate that selects its rows.
    """

    rows: DataFrame
    class_sizes: Mapping[int, int]
    slots: Semaphore
    is_member: Column = field(default_factory=lambda: lit(True), compare=False)

    @classmethod
    def of(
        cls, features: DataFrame, settings: LearningSettings = DEFAULT_SETTINGS
    ) -> Self:
        """Build a checkpointed training set of at most `max_train_rows` rows, partitioned and sorted by key.

        Sampling depends on row order, so this keeps it deterministic across reruns and recomputed partitions.
        """
        class_sizes = dict(features.groupBy("label").count().collect())
        if set(class_sizes) != set(LABELS):
            raise InvalidInputError(
                f"Training needs rows of both classes, but the counts are {class_sizes}."
            )
        if sum(class_sizes.values()) > settings.max_train_rows:
            sample = assign_stratified_sample(
                features,
                settings.max_train_rows,
                sum(class_sizes.values()),
                settings.seed,
            )
            features = features.filter(sample.part == 0)
            class_sizes = {label: n for label, (n, _) in sample.sizes.items()}
        num_rows = sum(class_sizes.values())
        num_cores = features.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            min(num_cores, ceil(num_rows / LEAST_ROWS_PER_TASK)),
            ceil(num_rows / MOST_ROWS_PER_TASK),
        )
        partitioned_df = features.select(*ARTICLE_KEY, "features").repartition(
            num_partitions, *ARTICLE_KEY
        )
        train_df = checkpointed(
            with_feature_vector(partitioned_df.sortWithinPartitions(*ARTICLE_KEY))
        )
        return cls(
            train_df,
            class_sizes,
            Semaphore(max(2, num_cores * MOST_CACHED_ROWS_PER_CORE // num_rows)),
        )

    @property
    def size(self) -> int:
        """The number of rows."""
        return sum(self.class_sizes.values())

    def standardisation(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature's mean and unit-variance scale factor; the factor is 0 for constant features."""
        return self.standardisations([self])[0]

    def standardisations(
        self, parts: Sequence[Self]
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Compute the `standardisation` of each subset in `parts` in one pass.

        Rows are grouped by subset membership, so each row is aggregated only once.
        """
        summary = (
            Summarizer.metrics("count", "mean", "variance")
            .summary(col(VECTOR))
            .alias("moments")
        )
        groups = (
            self.rows.groupBy(membership_flags(parts))
            .agg(summary)
            .select("members", "moments.*")
            .collect()
        )
        moments = (
            (members, size, mean.toArray(), var.toArray())
            for members, size, mean, var in sorted(groups)
        )
        (members, sizes, means, variances), scalings = (
            map(np.array, zip(*moments, strict=True)),
            [],
        )
        for mask in members.T > 0:
            # Shift by one group's mean so that a constant feature's standard deviation is exactly 0.
            shift, counts = means[mask][0], sizes[mask]
            mean = shift + counts @ (means[mask] - shift) / counts.sum()
            sum_squares = (counts - 1) @ variances[mask] + counts @ (
                means[mask] - mean
            ) ** 2
            std = np.sqrt(sum_squares / counts.sum())
            scalings.append(
                (mean, np.divide(1, std, out=np.zeros_like(std), where=std > 0))
            )
        return scalings

    def fit(self, estimator: Estimator) -> Model:
        """Fit a Spark ML estimator, which may use the class-balancing `weight` column."""
        with self.slots:
            model = estimator.fit(
                self.rows.withColumn("weight", class_weight(self.class_sizes))
            )
        # Drop the training summary, which references the SparkSession. It would be serialised into every
        # scoring task, and that fails once the session has observed a write.
        if getattr(model, "hasSummary", False):
            model._java_obj.setSummary(self.rows.sparkSession._jvm.scala.Option.empty())
        return model

    def folds(self, count: int, seed: int) -> list[tuple[Self, Self]]:
        """Return a (training, held-out) pair for each non-empty stratified fold."""
        if min(self.class_sizes.get(label, 0) for label in LABELS) < 2:
            raise InvalidInputError(
                f"Too few rows of a class to hold some out: {dict(self.class_sizes)}."
            )
        assignment = assign_folds(self.rows, count, seed)

        def select_folds(fold_ids: set[int]) -> Self:
            sizes = {
                label: sum(fold_sizes[fold] for fold in fold_ids)
                for label, fold_sizes in assignment.sizes.items()
            }
            nonzero_sizes = {label: size for label, size in sizes.items() if size}
            is_selected = assignment.part.isin(*fold_ids)
            subset_df = self.rows.filter(is_selected)
            return replace(
                self,
                rows=subset_df,
                class_sizes=nonzero_sizes,
                is_member=self.is_member & is_selected,
            )

        splits = (
            (select_folds(set(range(count)) - {fold}), select_folds({fold}))
            for fold in range(count)
        )
        return [(train, held_out) for train, held_out in splits if held_out.size]


def membership_flags(parts: Sequence[TrainingSet]) -> Column:
    """Build the `members` array column, with one flag per subset in `parts`: 1 if it contains the row, else 0."""
    return array(*(part.is_member.cast("tinyint") for part in parts)).alias("members")
