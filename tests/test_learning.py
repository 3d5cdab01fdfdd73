"""End-to-end tests for the learning job and scoring with its saved models. Low tree counts keep them fast."""

from dataclasses import replace

import pytest

from presslake import cli
from presslake.errors import InvalidInputError, MissingInputError
from presslake.features.embeddings import TokenEmbedder
from presslake.jobs.learning import Learning
from presslake.plans import learning as queries
from presslake.plans import samples_sql
from presslake.plans.lake import build_silver
from presslake.schemas import ENSEMBLE, MODELS, SPLITS
from presslake.settings import LearningSettings
from presslake.sources.tables import read_table
from tests import odd_tables
from tests.helpers import assert_same_rows, collect_rows, fetch_sql_rows

SETTINGS = LearningSettings(
    max_terms=400, components=20, max_iterations=12, boosted_trees=10, forest_trees=10
)


def make_learning_job(spark, root, data_dir, settings=SETTINGS):
    return Learning(
        spark,
        str(root),
        TokenEmbedder(read_table(spark, data_dir, "token_vectors")),
        settings,
    )


@pytest.fixture(scope="module")
def metrics(spark, medium_dir):
    return {
        (row.model, row.split): row
        for row in queries.train_and_publish(spark, medium_dir, SETTINGS).collect()
    }


@pytest.fixture(scope="module")
def learning(spark, medium_dir, metrics):
    return make_learning_job(
        spark, queries.ensure_published_root(spark, medium_dir, SETTINGS), medium_dir
    )


def test_all_models_meet_auc_threshold_on_every_split(metrics, medium_dir):
    split_sizes = {
        split: count
        for split, count, *_ in fetch_sql_rows(
            medium_dir, samples_sql.SPLIT_LABEL_COUNTS
        )
    }
    assert set(metrics) == {(model, split) for model in MODELS for split in SPLITS}
    for (model, split), row in metrics.items():
        assert (row.samples, row.is_best) == (split_sizes[split], model == ENSEMBLE)
        assert row.auc >= 0.85


def test_run_persists_counts_and_reports(learning, metrics):
    samples_receipt = learning.samples.table.receipt()
    features_receipt = learning.features.receipt()
    assert (
        samples_receipt.metrics["silver_records"]
        > samples_receipt.records
        == features_receipt.records
    )
    assert [
        features_receipt.metrics[f"{block}_width"]
        for block in ("embedding", "reduced", "style")
    ] == [384, 20, 26]
    assert (
        features_receipt.metrics["test_fake"] + features_receipt.metrics["test_real"]
        == metrics[ENSEMBLE, "test"].samples
    )
    assert learning.report("class_report").count() == 4 * len(metrics)
    assert learning.report("test_confusion_matrix").count() == 4 * len(MODELS)
    assert learning.report("test_roc_curve").where(
        "tpr = 1 AND fpr = 1"
    ).count() == len(MODELS)
    curve = sorted(learning.report("boosting_curve").collect())
    final_metrics = metrics["boosted_trees", "validation"]
    assert [point.trees for point in curve] == list(range(1, 11))
    assert curve[-1][1:] == pytest.approx(
        (final_metrics.samples, final_metrics.accuracy, final_metrics.auc)
    )
    assert {row.path for row in learning.report("models").collect()} == set(
        map(learning.registry.path, MODELS)
    )


def test_rerun_reuses_completed_stages(learning):
    def snapshot_state():
        tables = (
            learning.samples.table,
            learning.samples.splits,
            learning.features,
            learning.scores,
        )
        return [table.state() for table in tables], [
            learning.registry.path(model) for model in MODELS
        ]

    state_before = snapshot_state()
    learning.run()
    assert snapshot_state() == state_before


def test_stage_rejects_upstream_output_built_with_different_settings(
    spark, medium_dir, learning
):
    with pytest.raises(MissingInputError, match="features stage"):
        make_learning_job(
            spark, learning.root, medium_dir, replace(SETTINGS, components=7)
        ).run(only="train")
    with pytest.raises(MissingInputError, match="train stage"):
        make_learning_job(
            spark, learning.root, medium_dir, replace(SETTINGS, boosted_trees=7)
        ).run(only="evaluate")


def test_learning_requires_silver_with_both_classes(spark, tmp_path):
    data_dir = odd_tables.write_all_tables(
        tmp_path / "tables", {**odd_tables.TABLES, "true_articles": []}
    )
    with pytest.raises(MissingInputError, match="silver"):
        make_learning_job(spark, tmp_path, data_dir).run()
    build_silver(spark, data_dir, str(tmp_path))
    with pytest.raises(InvalidInputError, match="both classes"):
        make_learning_job(spark, tmp_path, data_dir).run()


def test_all_models_score_real_probes_above_fake_probes(spark, medium_dir, learning):
    predictions = queries.score_probe_cases(spark, medium_dir, SETTINGS).toPandas()
    assert (
        len(predictions)
        == len(MODELS) * read_table(spark, medium_dir, "probe_cases").count()
    )
    assert (
        (predictions["probability_real"] >= 0.5)
        == (predictions["prediction"] == "REAL")
    ).all()
    mean_scores = predictions.groupby(["model", "expected_type"])[
        "probability_real"
    ].mean()
    assert all(
        mean_scores[model, "real"] > mean_scores[model, "fake"] for model in MODELS
    )


def test_streaming_scores_match_batch_scores(spark, medium_dir, learning):
    batch_rows = collect_rows(queries.score_requests(spark, medium_dir, SETTINGS))
    assert_same_rows(
        queries.score_requests_stream(spark, medium_dir, SETTINGS), batch_rows
    )
    requests = fetch_sql_rows(
        medium_dir, "SELECT DISTINCT request_id, submitted_at FROM check_requests"
    )
    assert_same_rows([row[:2] for row in batch_rows], requests)


def test_cli_check_scores_text(spark, learning, capsys):
    cli.main(["check", learning.root, "Officials said the budget was approved."])
    assert "probability_real" in capsys.readouterr().out


def test_settings_load_from_environment():
    env = {
        "PRESSLAKE_MAX_TERMS": "100",
        "PRESSLAKE_LEARNING_RATE": "0.1",
        "PRESSLAKE_WITH_SUBJECT": "false",
    }
    expected = LearningSettings(max_terms=100, learning_rate=0.1, with_subject=False)
    assert LearningSettings.from_environment(env) == expected
    with pytest.raises(InvalidInputError, match="with_subject"):
        LearningSettings.from_environment({"PRESSLAKE_WITH_SUBJECT": "maybe"})
