"""Test the models on small synthetic datasets using Newton's method and holdout metrics."""

from dataclasses import replace
from threading import Semaphore
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import col

from presslake.errors import InvalidInputError
from presslake.models import linear, trees
from presslake.models.margin import fit_linear_svm
from presslake.models.registry import ModelRegistry
from presslake.models.stacking import fit_meta_learner
from presslake.models.training_set import TrainingSet, with_feature_vector
from presslake.models.tuning import GRID, GridPoint, search_logistic_grid
from presslake.plans import evaluation
from presslake.schemas import BASE_MODELS
from presslake.settings import LearningSettings
from presslake.sources.tables import create_local_dataframe
from tests.helpers import exact_auc, fetch_sql_rows

SETTINGS = LearningSettings(boosted_trees=12, forest_trees=15)


def generate_dataset(size, seed):
    """Generate features with widely varying scales (one constant) and labels that depend on two of them."""
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(size, 5))
    labels = (
        2 * features[:, 0] - 2 * features[:, 1] + rng.logistic(size=size) > 1
    ).astype(int)
    return features * [1000, 1e-7, 1, 1, 0] + [5000, 0, 0, 0, 7], labels


def make_features_df(spark, features, labels):
    rows = zip(labels.tolist(), range(len(labels)), features.tolist(), strict=True)
    return create_local_dataframe(
        spark, rows, "label int, article_id bigint, features array<double>"
    )


def collect_scores(scorer, df):
    return np.array(
        [
            row.score
            for row in scorer.score(with_feature_vector(df), "score")
            .orderBy("article_id")
            .collect()
        ]
    )


def fit_logistic_newton(features, labels, c):
    """Minimise c * log loss + half the squared weights, returning the weights followed by the intercept."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ weights))
        gradient = c * design.T @ (p - labels) + penalty @ weights
        weights -= np.linalg.solve(
            c * (design.T * p * (1 - p)) @ design + penalty, gradient
        )
    return weights


@pytest.fixture(scope="module")
def train(spark):
    return TrainingSet.of(make_features_df(spark, *generate_dataset(600, seed=1)))


def test_logistic_regression_converges_to_optimum_on_standardised_features(
    spark, train
):
    features, labels = generate_dataset(600, seed=1)
    scaled = (features[:, :4] - features[:, :4].mean(axis=0)) / features[:, :4].std(
        axis=0
    )
    *weights, intercept = fit_logistic_newton(scaled, labels, c=0.5)
    scores = collect_scores(
        linear.fit_logistic(train, SETTINGS), make_features_df(spark, features, labels)
    )
    assert scores == pytest.approx(
        1 / (1 + np.exp(-scaled @ weights - intercept)), abs=1e-4
    )


@pytest.mark.parametrize(
    "learn",
    [
        linear.fit_calibrated_svm,
        trees.fit_boosted_trees,
        trees.fit_deep_boosting,
        trees.fit_random_forest,
    ],
)
def test_model_generalises_and_scores_identically_after_reload(
    spark, train, tmp_path, learn
):
    features, labels = generate_dataset(500, seed=2)
    holdout_df = make_features_df(spark, features, labels)
    scorer = learn(train, SETTINGS)
    scores = collect_scores(scorer, holdout_df)
    assert exact_auc(labels, scores) > 0.85
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.06)
    ModelRegistry(spark, str(tmp_path)).save("model", scorer, "transformers")
    assert (
        collect_scores(ModelRegistry(spark, str(tmp_path)).load("model"), holdout_df)
        == scores
    ).all()


@pytest.mark.parametrize("size", [50, 300])
def test_svm_objective_matches_dual_lower_bound(spark, size):
    rng = np.random.default_rng(4)
    features = rng.normal(size=(size, 60)) @ rng.normal(size=(60, 60))
    labels = (features[:, 0] + 5 * rng.normal(size=size) > 2).astype(int)
    model = fit_linear_svm(
        TrainingSet.of(make_features_df(spark, features, labels)),
        linear.SVM_C,
        SETTINGS.max_iterations,
    )

    mean = features.mean(axis=0)
    std = features.std(axis=0)
    weights = np.append(
        model.coefficients * std, model.intercept + model.coefficients @ mean
    )
    signed_design = (
        np.column_stack([(features - mean) / std, np.ones(size)])
        * (2 * labels - 1)[:, None]
    )
    costs = size / (2 * np.bincount(labels)[labels])
    hinge_losses = np.maximum(0, 1 - signed_design @ weights)
    # The dual objective at any feasible multipliers is a lower bound on the primal objective, regardless of solver.
    multipliers = 2 * costs * hinge_losses
    dual_bound = (
        multipliers.sum()
        - np.sum((multipliers @ signed_design) ** 2) / 2
        - np.sum(multipliers**2 / costs) / 4
    )
    assert weights @ weights / 2 + costs @ hinge_losses**2 == pytest.approx(
        dual_bound, rel=1e-8
    )


def test_models_use_expected_default_hyperparameters(spark):
    train_stub = SimpleNamespace(size=100, fit=lambda estimator: estimator)
    learners = (
        linear.fit_logistic,
        trees.fit_boosted_trees,
        trees.fit_deep_boosting,
        trees.fit_random_forest,
    )
    logistic, boosted, deep, forest = (
        learn(train_stub, LearningSettings(deep_leaf_rows=1)).model
        for learn in learners
    )
    param_names = (
        "maxIter",
        "stepSize",
        "maxDepth",
        "subsamplingRate",
        "minInstancesPerNode",
    )
    assert [boosted.getOrDefault(name) for name in param_names] == [
        300,
        0.05,
        3,
        0.8,
        20,
    ]
    assert [deep.getOrDefault(name) for name in param_names] == [300, 0.05, 6, 1.0, 1]
    assert (forest.getNumTrees(), forest.getMaxDepth()) == (200, 15)
    assert (logistic.getMaxIter(), logistic.getTol()) == (5000, 1e-6)


def test_downsampled_training_set_preserves_class_proportions(spark):
    df = make_features_df(spark, np.ones((400, 1)), np.repeat([0, 1], [300, 100]))
    first, second = (
        TrainingSet.of(df.repartition(n), LearningSettings(max_train_rows=40))
        for n in (1, 5)
    )
    assert (
        first.class_sizes
        == dict(first.rows.groupBy("label").count().collect())
        == {0: 30, 1: 10}
    )
    assert first.rows.collect() == second.rows.collect()


def test_grid_search_limits_concurrent_fits(train, monkeypatch):
    original_fit = LogisticRegression.fit
    running = set()
    concurrency_levels = []

    def spy_fit(estimator, df):
        running.add(estimator.uid)
        concurrency_levels.append(len(running))
        try:
            return original_fit(estimator, df)
        finally:
            running.remove(estimator.uid)

    monkeypatch.setattr(LogisticRegression, "fit", spy_fit)
    search_logistic_grid(replace(train, slots=Semaphore(2)), SETTINGS, GRID[:3])
    assert len(concurrency_levels) == 10 and max(concurrency_levels) <= 2


def test_calibration_stays_finite_for_separable_classes(spark):
    labels = np.array([0] * 9 + [1] * 3)
    df = make_features_df(
        spark, np.column_stack([labels * 10.0 + np.arange(12) / 10]), labels
    )
    scores = collect_scores(linear.fit_calibrated_svm(TrainingSet.of(df), SETTINGS), df)
    assert exact_auc(labels, scores) == 1 and 0.1 < scores.min() < scores.max() < 0.9


def test_validation_curve_matches_models_with_fewer_trees(spark, train):
    features, labels = generate_dataset(300, seed=3)
    holdout_df = make_features_df(spark, features, labels)
    models = {
        count: trees.fit_boosted_trees(train, LearningSettings(boosted_trees=count))
        for count in (1, 7, 12)
    }
    curve = dict(
        trees.validation_curve(models[12].model, with_feature_vector(holdout_df))
        .select("trees", "auc")
        .collect()
    )
    expected = {
        count: exact_auc(labels, collect_scores(model, holdout_df))
        for count, model in models.items()
    }
    assert sorted(curve) == list(range(1, 13))
    assert {count: curve[count] for count in models} == pytest.approx(expected)


def test_meta_learner_gives_zero_weight_to_overfit_base_model(train):
    class OverfitModel:
        def __init__(self, fold_train, _):
            self.real_ids = [
                row.article_id
                for row in fold_train.rows.filter("label = 1")
                .select("article_id")
                .collect()
            ]

        def score(self, df, output_col):
            return df.withColumn(
                output_col, col("article_id").isin(self.real_ids).cast("double")
            )

    meta = fit_meta_learner(
        train, {"honest": linear.fit_logistic, "memoriser": OverfitModel}, SETTINGS
    )
    assert meta.weights["honest"] > 3 and meta.weights["memoriser"] == 0


def test_meta_weights_from_logged_scores_match_newton_optimum(spark, data_dir):
    complete_cases_sql = f"""
        SELECT * EXCLUDE (sample_id) FROM (
            PIVOT (FROM eval_scores WHERE split = 'validation' AND probability_real BETWEEN 0 AND 1)
            ON model IN {BASE_MODELS} USING max(probability_real) GROUP BY sample_id, label)
        WHERE COLUMNS(*) IS NOT NULL"""
    holdout = np.array(fetch_sql_rows(data_dir, complete_cases_sql))
    fitted = evaluation.stack_meta_weights(spark, data_dir).collect()
    expected = {}
    if len(holdout):
        optimum = fit_logistic_newton(holdout[:, 1:], holdout[:, 0], c=1.0)
        expected = dict(zip([*BASE_MODELS, "intercept"], optimum, strict=True))
    assert {row.term: row.weight for row in fitted} == pytest.approx(expected, rel=1e-4)
    assert all(row.samples == len(holdout) for row in fitted)


def test_grid_search_selects_best_hyperparameters(spark, train, tmp_path):
    over_regularised = GridPoint(2, 0.0001, "l1")
    expected_best = GridPoint(100, 1.0, "l2")
    result = search_logistic_grid(
        train, SETTINGS, (over_regularised, expected_best, GridPoint(None, 1.0, "l2"))
    )
    assert len(set(GRID)) == 24
    assert result.best == expected_best
    assert result.mean_auc[over_regularised] == 0.5
    assert result.mean_auc[expected_best] == pytest.approx(
        result.mean_auc[GridPoint(None, 1.0, "l2")]
    )
    ModelRegistry(spark, str(tmp_path)).save("tuned", result.model, "transformers")
    features, labels = generate_dataset(500, seed=2)
    scores = collect_scores(
        ModelRegistry(spark, str(tmp_path)).load("tuned"),
        make_features_df(spark, features, labels),
    )
    assert exact_auc(labels, scores) == pytest.approx(
        result.mean_auc[expected_best], abs=0.04
    )


def test_training_set_rejects_single_class_input(spark):
    with pytest.raises(InvalidInputError, match="both classes"):
        TrainingSet.of(make_features_df(spark, np.ones((4, 2)), np.ones(4, int)))
