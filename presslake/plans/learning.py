"""Queries that train models on the class tables and use them to score new texts.

Production models train on the deduplicated curated articles, including the subject. Research
models train on the title and text of every raw row. Each training query runs end to end under a
new root, where it saves its transformers, models and reports. Scoring queries load the models this
application last published for the same tables and settings, training them first if none exist.
"""

import hashlib
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from presslake.features.embeddings import TokenEmbedder
from presslake.functions.verdicts import predicted_label
from presslake.jobs.everything import run_everything
from presslake.jobs.lake import DataLake
from presslake.jobs.leakage import check_subject_leak
from presslake.jobs.learning import Learning
from presslake.jobs.scoring import Probes, TextScorer, request_verdicts
from presslake.operators.samples import build_raw_documents
from presslake.plans.lake import build_silver
from presslake.schemas import (
    BOOSTED,
    CLASS_TABLES,
    DEEP_BOOSTING,
    ENSEMBLE,
    FOREST,
    FOREST_STACK,
    LOGISTIC,
    SVM,
)
from presslake.session import new_work_folder, run_concurrently, shared_folder
from presslake.settings import DEFAULT_SETTINGS as DEFAULTS
from presslake.settings import LearningSettings
from presslake.sources.documents import StoredDocument, read_document
from presslake.sources.tables import (
    create_local_dataframe,
    read_articles,
    read_table,
    stream_table,
    fingerprint_table,
)
from presslake.streaming.scoring import score_arriving_requests, verdicts_table

BASE_PROBABILITY_COLUMNS = {LOGISTIC: "p_logistic", SVM: "p_svm", BOOSTED: "p_boosted"}
TRAINING_TABLES = (*CLASS_TABLES.values(), "subject_map", "token_vectors")


def feature_matrix(
    spark: SparkSession, data_dir: str, settings: LearningSettings = DEFAULTS
) -> DataFrame:
    """Return each sample's split and 710 features, using transformers fitted on the train split."""
    return _build_curated_features(spark, data_dir, settings).features.read()


def train_logistic_regression(
    spark: SparkSession, data_dir: str, settings: LearningSettings = DEFAULTS
) -> DataFrame:
    """Train the regularised logistic regression and return its score for every sample."""
    return _train_and_score(
        _build_curated_features(spark, data_dir, settings), LOGISTIC
    )


def train_calibrated_svm(
    spark: SparkSession, data_dir: str, settings: LearningSettings = DEFAULTS
) -> DataFrame:
    """Train the calibrated support vector machine and return its score for every sample."""
    return _train_and_score(_build_curated_features(spark, data_dir, settings), SVM)


def train_boosted_trees(
    spark: SparkSession, data_dir: str, settings: LearningSettings = DEFAULTS
) -> DataFrame:
    """Train the gradient-boosted trees and return their score for every sample."""
    return _train_and_score(_build_curated_features(spark, data_dir, settings), BOOSTED)


def boosting_validation_curve(
    spark: SparkSession, data_dir: str, settings: LearningSettings = DEFAULTS
) -> DataFrame:
    """Train the gradient-boosted trees and return the validation accuracy and AUC after each tree."""
    learning = _build_curated_features(spark, data_dir, settings)
    learning.train([BOOSTED])
    learning.evaluate([BOOSTED])
    return learning.report("boosting_curve")


def subject_leak_check(
    spark: SparkSession,
    data_dir: str,
    settings: LearningSettings = DEFAULTS,
    model: str = LOGISTIC,
) -> DataFrame:
    """Check for label leakage by scoring each sample with `model` trained with and without the subject."""
    return check_subject_leak(
        _build_learning_from_silver(spark, data_dir, settings), model
    )[0]


def landing_to_best_model(
    spark: SparkSession, data_dir: str, settings: LearningSettings = DEFAULTS
) -> DataFrame:
    """Ingest the landed files, train models and score the probe cases; return a summary of each stage's output."""
    root = new_work_folder(spark, "lake")
    lake = DataLake(spark, root, read_table(spark, data_dir, "subject_map"))
    uploads, probe_cases = (
        read_table(spark, data_dir, name) for name in ("landing_files", "probe_cases")
    )
    return run_everything(
        lake,
        Learning(spark, root, _load_embedder(spark, data_dir), settings),
        uploads,
        probe_cases,
    )


def train_stacking_ensemble(
    spark: SparkSession, data_dir: str, settings: LearningSettings = DEFAULTS
) -> DataFrame:
    """Train and publish the ensemble, and return the ensemble and base model scores for every sample."""
    return _get_predictions(
        _run_publishing_job(spark, data_dir, settings), ENSEMBLE
    ).withColumnsRenamed(BASE_PROBABILITY_COLUMNS)


def train_and_publish(
    spark: SparkSession, data_dir: str, settings: LearningSettings = DEFAULTS
) -> DataFrame:
    """Run the full training job and return per-split metrics for the four models."""
    metrics = _run_publishing_job(spark, data_dir, settings).report("models")
    return metrics.select("model", "split", "samples", "accuracy", "auc", "is_best")


def train_deep_boosting(
    spark: SparkSession, data_dir: str, settings: LearningSettings = DEFAULTS
) -> DataFrame:
    """Train unpruned boosted trees of depth 6 and return their score for every raw row."""
    return _train_and_score(
        _build_raw_features(spark, data_dir, settings), DEEP_BOOSTING
    )


def train_random_forest(
    spark: SparkSession, data_dir: str, settings: LearningSettings = DEFAULTS
) -> DataFrame:
    """Train the random forest and return its score for every raw row."""
    return _train_and_score(_build_raw_features(spark, data_dir, settings), FOREST)


def train_forest_stack(
    spark: SparkSession, data_dir: str, settings: LearningSettings = DEFAULTS
) -> DataFrame:
    """Stack deep boosting, random forest and logistic regression, and return the score for every raw row."""
    return _train_and_score(
        _build_raw_features(spark, data_dir, settings), FOREST_STACK
    )


def tune_logistic_grid(
    spark: SparkSession, data_dir: str, settings: LearningSettings = DEFAULTS
) -> DataFrame:
    """Grid search 24 logistic regression configurations and return their cross-validated AUC, flagging the best."""
    result = _build_raw_features(spark, data_dir, settings).tune_logistic()
    rows = [
        (
            str(params.components or "all"),
            params.c,
            params.penalty,
            auc,
            params == result.best,
        )
        for params, auc in result.mean_auc.items()
    ]
    return create_local_dataframe(
        spark,
        rows,
        "components string, c double, penalty string, mean_auc double, is_best boolean",
    )


def score_probe_cases(
    spark: SparkSession, data_dir: str, settings: LearningSettings = DEFAULTS
) -> DataFrame:
    """Return the predictions of the four saved models for each probe case."""
    return _run_probes(spark, data_dir, settings).report("verdicts")


def compare_saved_models(
    spark: SparkSession, data_dir: str, settings: LearningSettings = DEFAULTS
) -> DataFrame:
    """Compare the four saved models' probabilities for each probe case and flag whether the models agree."""
    return _run_probes(spark, data_dir, settings).report("probabilities").drop("text")


def score_requests(
    spark: SparkSession, data_dir: str, settings: LearningSettings = DEFAULTS
) -> DataFrame:
    """Score each check request with the published model and return its probability and confidence band."""
    requests = read_table(spark, data_dir, "check_requests").distinct()
    return request_verdicts(
        requests, TextScorer(spark, ensure_published_root(spark, data_dir, settings))
    )


def score_requests_stream(
    spark: SparkSession, data_dir: str, settings: LearningSettings = DEFAULTS
) -> DataFrame:
    """Stream all available check requests through the published model and return the predictions."""
    requests = stream_table(spark, data_dir, "check_requests")
    scorer = TextScorer(spark, ensure_published_root(spark, data_dir, settings))
    root = new_work_folder(spark, "requests")
    score_arriving_requests(requests, scorer, root).awaitTermination()
    return verdicts_table(spark, root).read()


def ensure_published_root(
    spark: SparkSession, data_dir: str, settings: LearningSettings = DEFAULTS
) -> str:
    """Return the root of this application's latest published models for these inputs, training them if needed."""
    latest_run_folder = _latest_run_document(spark, data_dir, settings).current_folder()
    return (
        read_document(spark, latest_run_folder)["root"]
        if latest_run_folder
        else _run_publishing_job(spark, data_dir, settings).root
    )


def _run_probes(
    spark: SparkSession, data_dir: str, settings: LearningSettings
) -> Probes:
    probes = Probes(spark, ensure_published_root(spark, data_dir, settings))
    probes.run(read_table(spark, data_dir, "probe_cases"))
    return probes


def _load_embedder(spark: SparkSession, data_dir: str) -> TokenEmbedder:
    return TokenEmbedder(read_table(spark, data_dir, "token_vectors"))


def _build_learning_from_silver(
    spark: SparkSession, data_dir: str, settings: LearningSettings
) -> Learning:
    root = new_work_folder(spark, "learning")
    embedder, _ = run_concurrently(
        spark,
        [
            lambda: _load_embedder(spark, data_dir),
            lambda: build_silver(spark, data_dir, root),
        ],
    )
    return Learning(spark, root, embedder, settings)


def _build_curated_features(
    spark: SparkSession, data_dir: str, settings: LearningSettings
) -> Learning:
    learning = _build_learning_from_silver(spark, data_dir, settings)
    learning.samples.build(learning.silver)
    learning.samples.split()
    learning.build_features()
    return learning


def _build_raw_features(
    spark: SparkSession, data_dir: str, settings: LearningSettings
) -> Learning:
    unpruned_settings = replace(settings, deep_leaf_rows=1)
    learning = Learning(
        spark,
        new_work_folder(spark, "research"),
        _load_embedder(spark, data_dir),
        unpruned_settings,
    )
    learning.samples.table.replace(build_raw_documents(read_articles(spark, data_dir)))
    learning.samples.split()
    learning.build_features()
    return learning


def _train_and_score(learning: Learning, model: str) -> DataFrame:
    learning.train([model])
    learning.evaluate([model])
    return _get_predictions(learning, model)


def _get_predictions(learning: Learning, model: str) -> DataFrame:
    scores = learning.scores.read().withColumnRenamed(model, "probability_real")
    return scores.withColumn(
        "predicted_label", predicted_label(col("probability_real"))
    )


def _run_publishing_job(
    spark: SparkSession, data_dir: str, settings: LearningSettings
) -> Learning:
    latest_run = _latest_run_document(spark, data_dir, settings)
    learning = _build_learning_from_silver(spark, data_dir, settings)
    learning.run()
    latest_run.replace({"root": learning.root})
    return learning


def _latest_run_document(
    spark: SparkSession, data_dir: str, settings: LearningSettings
) -> StoredDocument:
    """Return the document pointing to this application's latest published run for these tables and settings."""
    cache_key = repr(
        [
            settings,
            *(fingerprint_table(spark, data_dir, name) for name in TRAINING_TABLES),
        ]
    )
    name = f"{spark.sparkContext.applicationId}-{hashlib.sha256(cache_key.encode()).hexdigest()}"
    return StoredDocument(spark, f"{shared_folder(spark)}/presslake/published/{name}")
