"""Logistic meta-learner for stacking, trained on the base models' held-out probabilities."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from presslake.models import linear, trees
from presslake.models.scorers import LogisticLink, Scorer, score_all
from presslake.models.training_set import TrainingSet
from presslake.schemas import LABELS
from presslake.session import checkpointed, run_concurrently
from presslake.settings import LearningSettings
from presslake.sources.tables import create_local_dataframe

META_C = 1.0

Learner = Callable[[TrainingSet, LearningSettings], Scorer]

# Maps a learner to its variant that fits several subsets of a large training set in shared passes.
_MULTI_FIT_LEARNERS = {
    linear.fit_logistic: linear.fit_logistic_parts,
    linear.fit_calibrated_svm: linear.fit_svm_parts,
    trees.fit_boosted_trees: trees.fit_boosted_parts,
    trees.fit_deep_boosting: trees.fit_deep_parts,
}


def should_share_passes(learner: Learner, train: TrainingSet) -> bool:
    """Return whether `learner` should fit its models for `train` and its folds in shared passes."""
    return learner in _MULTI_FIT_LEARNERS and train.size >= trees.PACKED_FROM_ROWS


def fit_meta_learner(
    train: TrainingSet,
    learners: Mapping[str, Learner],
    settings: LearningSettings,
    keepers: Mapping[str, Callable[[Scorer], object]] | None = None,
) -> LogisticLink:
    """Fit the meta-learner on out-of-fold probabilities, so no row is scored by a model trained on it.

    `keepers` maps learner names to callbacks. Those learners are also fitted on the full training set
    alongside their folds, and the resulting model is passed to the callback.
    """
    spark, keepers = train.rows.sparkSession, keepers or {}
    train_folds, held_out_folds = zip(
        *train.folds(settings.folds, settings.seed), strict=True
    )

    def fit_folds(name: str, learner: Learner) -> list[Scorer]:
        parts = [*train_folds, train] if name in keepers else train_folds
        if should_share_passes(learner, train):
            models = _MULTI_FIT_LEARNERS[learner](train, parts, settings)
        else:
            models = run_concurrently(
                spark, (partial(learner, part, settings) for part in parts)
            )
        if name in keepers:
            keepers[name](models.pop())
        return models

    models_by_learner = run_concurrently(
        spark, (partial(fit_folds, *item) for item in learners.items())
    )
    scored_dfs = (
        score_all(fold.rows, dict(zip(learners, models, strict=True))).select(
            "label", *learners
        )
        for fold, *models in zip(held_out_folds, *models_by_learner, strict=True)
    )
    return _fit_meta_learner(
        checkpointed(reduce(DataFrame.union, scored_dfs)), list(learners), train.size
    )


def fit_meta_weights_from_log(
    scores_df: DataFrame, model_names: Sequence[str]
) -> DataFrame:
    """Fit the meta-learner on the logged held-out scores of `model_names` and return its weights and intercept.

    Only samples scored by every model with a consistent label are used. Returns an empty DataFrame
    unless those samples include both classes.
    """
    model_col = col("model")
    probabilities = (
        F.max(when(model_col == name, col("probability_real"))).alias(name)
        for name in model_names
    )
    consistent_label = when(F.min("label") == F.max("label"), F.min("label")).alias(
        "label"
    )
    samples_df = checkpointed(
        scores_df.filter(model_col.isin(*model_names))
        .groupBy("sample_id")
        .agg(consistent_label, *probabilities)
        .dropna()
    )
    class_sizes = dict(samples_df.groupBy("label").count().collect())
    num_samples, terms = sum(class_sizes.values()), {}
    if len(class_sizes) == len(LABELS):
        meta_learner = _fit_meta_learner(samples_df, model_names, num_samples)
        terms = {**meta_learner.weights, "intercept": meta_learner.intercept}
    weight_rows = [(term, weight, num_samples) for term, weight in terms.items()]
    return create_local_dataframe(
        scores_df.sparkSession,
        weight_rows,
        "term string, weight double, samples bigint",
    )


def _fit_meta_learner(
    probabilities_df: DataFrame, model_names: Sequence[str], num_samples: int
) -> LogisticLink:
    return linear.fit_logistic_link(
        probabilities_df, model_names, 1 / (META_C * num_samples)
    )
