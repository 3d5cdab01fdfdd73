"""Tests for stacking with base models fitted on the folds and the full training set in shared passes."""

from dataclasses import replace

import pytest

from presslake.models import boosting, linear, trees
from presslake.models.stacking import fit_meta_learner
from presslake.models.training_set import TrainingSet
from presslake.plans import learning
from presslake.schemas import CLASS_TABLES
from tests import odd_tables
from tests.test_models import (
    SETTINGS,
    make_features_df,
    generate_dataset,
    collect_scores,
)
from tests.test_training_queries import assert_high_holdout_auc


def test_shared_passes_match_separate_fits_for_meta_learner_and_base_model(
    spark, monkeypatch
):
    df = make_features_df(spark, *generate_dataset(300, seed=1))
    learners = {"base": linear.fit_logistic}
    shared_bases = []
    train = TrainingSet.of(df)
    separate_meta = fit_meta_learner(train, learners, SETTINGS)
    separate_base = linear.fit_logistic(train, SETTINGS)
    monkeypatch.setattr(trees, "PACKED_FROM_ROWS", 0)
    shared_meta = fit_meta_learner(
        train, learners, SETTINGS, {"base": shared_bases.append}
    )
    assert shared_meta.weights == pytest.approx(separate_meta.weights, rel=1e-4)
    assert collect_scores(*shared_bases, df) == pytest.approx(
        collect_scores(separate_base, df), abs=1e-4
    )


def test_large_ensemble_bins_rows_once_for_all_boosted_models(
    spark, monkeypatch, tmp_path
):
    # These articles are synthetic test data.
    tables = {
        name: [
            (article_id, "News", f"{word} story {article_id}", "World", "2017-03-05")
            for article_id in range(120)
        ]
        for name, word in zip(
            CLASS_TABLES.values(), ("rumours", "reports"), strict=True
        )
    }
    original_binned_blocks = boosting.binned_blocks
    models_per_call = []

    def spy_binned_blocks(train, bounds, subsets):
        models_per_call.append(len(subsets))
        return original_binned_blocks(train, bounds, subsets)

    monkeypatch.setattr(trees, "PACKED_FROM_ROWS", 0)
    monkeypatch.setattr(boosting, "binned_blocks", spy_binned_blocks)
    settings = replace(
        SETTINGS, max_terms=20, components=4, max_iterations=4, boosted_trees=2
    )
    scored_df = learning.train_stacking_ensemble(
        spark, odd_tables.write_all_tables(tmp_path, tables), settings
    )
    assert_high_holdout_auc(scored_df.toPandas())
    assert models_per_call == [settings.folds + 1]
