"""Tests for each training query on edge-case rows plus synthetic articles with class-specific vocabulary."""

import random
from dataclasses import replace

import numpy as np
import pytest

from presslake.plans import lake_sql, learning, samples, samples_sql
from presslake.schemas import CLASS_FILES, CLASS_TABLES, MODELS, SPLITS
from presslake.settings import LearningSettings
from presslake.sources.tables import read_articles
from tests import odd_tables
from tests.helpers import assert_same_rows, exact_auc, fetch_sql_rows

SETTINGS = LearningSettings(
    max_terms=100, components=8, max_iterations=8, boosted_trees=3, forest_trees=8
)
SHARED_WORDS = "the a city people year plan vote week".split()
CLASS_WORDS = {
    0: "SHOCK! secret moon exposed".split(),
    1: "officials said budget approved.".split(),
}


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    rng = random.Random(6)
    tables = dict(odd_tables.TABLES)
    for label, name in CLASS_TABLES.items():
        texts = (
            " ".join(rng.choices(SHARED_WORDS + CLASS_WORDS[label], k=30))
            for _ in range(200)
        )
        synthetic_rows = [
            (article_id, "News", text, "World", "2017-03-05")
            for article_id, text in enumerate(texts, 1000)
        ]
        tables[name] = tables[name] + synthetic_rows
        content = (
            odd_tables.HEADER
            + "".join(
                f"{','.join(article[1:])}\n" for article in synthetic_rows
            ).encode()
        )
        tables["landing_files"] = [
            *tables["landing_files"],
            (
                f"bulk/{CLASS_FILES[label]}",
                odd_tables.make_timestamp(1),
                1,
                "",
                content,
            ),
        ]
    return odd_tables.write_all_tables(tmp_path_factory.mktemp("corpus"), tables)


def assert_high_holdout_auc(scored):
    holdout = scored[scored["split"] != "train"]
    assert scored["probability_real"].between(0, 1).all()
    assert (scored["predicted_label"] == (scored["probability_real"] >= 0.5)).all()
    assert exact_auc(holdout["label"], holdout["probability_real"]) >= 0.9


def test_feature_matrix_has_710_finite_features_per_sample(spark, corpus):
    matrix = learning.feature_matrix(spark, corpus)
    assert_same_rows(matrix.drop("features"), samples.stratified_split(spark, corpus))
    features = {(row.label, row.article_id): row.features for row in matrix.collect()}
    values = np.array(list(features.values()))
    assert values.shape[1] == 710 and np.isfinite(values).all()
    assert np.linalg.norm(values[:, 384:684], axis=1).max() <= 1 + 1e-12
    assert features[0, 7] == features[1, 7]


@pytest.mark.parametrize(
    "query",
    [
        learning.train_logistic_regression,
        learning.train_calibrated_svm,
        learning.train_boosted_trees,
    ],
)
def test_production_model_scores_every_sample(spark, corpus, query):
    scored = query(spark, corpus, SETTINGS)
    assert scored.columns == [
        "label",
        "article_id",
        "split",
        "probability_real",
        "predicted_label",
    ]
    keys = [row[:2] for row in fetch_sql_rows(corpus, samples_sql.LEARNING_SAMPLES)]
    assert_same_rows(scored.select("label", "article_id"), keys)
    assert_high_holdout_auc(scored.toPandas())


@pytest.mark.parametrize(
    "query",
    [
        learning.train_deep_boosting,
        learning.train_random_forest,
        learning.train_forest_stack,
    ],
)
def test_research_model_scores_every_raw_row(spark, corpus, query):
    scored = query(spark, corpus, SETTINGS)
    assert_same_rows(
        scored.select("label", "article_id"),
        read_articles(spark, corpus).select("label", "article_id"),
    )
    assert_high_holdout_auc(scored.toPandas())


def test_ensemble_log_odds_are_linear_in_base_model_probabilities(spark, corpus):
    scored = learning.train_stacking_ensemble(spark, corpus, SETTINGS).toPandas()
    assert_high_holdout_auc(scored)
    design = (
        scored[["p_logistic", "p_svm", "p_boosted"]].assign(constant=1.0).to_numpy()
    )
    log_odds = np.log(
        scored["probability_real"] / (1 - scored["probability_real"])
    ).to_numpy()
    assert design @ np.linalg.lstsq(design, log_odds)[0] == pytest.approx(
        log_odds, abs=1e-9
    )


def test_every_sample_is_scored_when_training_rows_are_capped(spark, corpus):
    scored = learning.train_logistic_regression(
        spark, corpus, replace(SETTINGS, max_train_rows=60)
    )
    assert_same_rows(
        scored.select("label", "article_id", "split"),
        samples.stratified_split(spark, corpus),
    )
    assert_high_holdout_auc(scored.toPandas())


def test_validation_curve_has_one_point_per_tree(spark, corpus):
    assert sorted(
        point.trees
        for point in learning.boosting_validation_curve(
            spark, corpus, SETTINGS
        ).collect()
    ) == [1, 2, 3]


def test_leak_check_detects_target_leakage_from_subject(spark, tmp_path):
    tables = {
        name: [
            (i, "News", f"story {i % 7}", subject, f"{1900 + i}-03-05")
            for i in range(60)
        ]
        for name, subject in zip(
            CLASS_TABLES.values(), ("rumours", "reports"), strict=True
        )
    }
    data_dir = odd_tables.write_all_tables(tmp_path, tables)
    result_df = learning.subject_leak_check(spark, data_dir, SETTINGS)
    assert_same_rows(
        result_df.select("label", "article_id", "split"),
        samples.stratified_split(spark, data_dir),
    )
    scored = result_df.toPandas()
    assert exact_auc(scored["label"], scored["p_with_subject"]) == 1
    assert exact_auc(scored["label"], scored["p_without_subject"]) == 0.5


@pytest.mark.parametrize("folder", ["corpus", "odd_dir", "empty_dir"])
def test_end_to_end_run_reports_every_stage(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    stages = {
        row.stage: row
        for row in learning.landing_to_best_model(spark, data_dir, SETTINGS).collect()
    }
    statements = {
        "bronze": lake_sql.BRONZE_INGEST,
        "raw": lake_sql.BRONZE_READ_ARTICLES,
    }
    statements |= dict.fromkeys(["silver", "gold"], lake_sql.LAKE_REFRESH)
    statements["samples"] = f"SELECT DISTINCT * FROM ({lake_sql.LAKE_REFRESH})"
    assert list(stages) == [*statements, *SPLITS, *MODELS]
    assert all(
        stages[name].records == len(fetch_sql_rows(data_dir, statement))
        for name, statement in statements.items()
    )
    assert sum(stages[split].records for split in SPLITS) == stages["samples"].records
    for _, prediction_count, auc in map(stages.get, MODELS):
        assert (
            (prediction_count == 4 and auc >= 0.9)
            if folder == "corpus"
            else (prediction_count, auc) == (0, None)
        )


def test_grid_search_evaluates_24_combinations_and_selects_one_best(spark, corpus):
    grid = learning.tune_logistic_grid(spark, corpus, SETTINGS).collect()
    (best,) = (row for row in grid if row.is_best)
    assert len({row[:3] for row in grid}) == 24
    assert {row.components for row in grid} == {"100", "200", "all"}
    assert best.mean_auc == max(row.mean_auc for row in grid) >= 0.9
