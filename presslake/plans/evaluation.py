"""Queries that evaluate and compare models from their logged scores, without rerunning inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from presslake.functions.verdicts import is_probability
from presslake.models.stacking import fit_meta_weights_from_log
from presslake.operators import comparison, evaluation
from presslake.schemas import BASE_MODELS, VALIDATION
from presslake.sources.tables import read_table


def metric_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy, exact AUC and score diagnostics per model and split."""
    return evaluation.metric_table(_load_sample_scores(spark, data_dir))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall, F1 and support by class, with averages, for each model and split."""
    return evaluation.class_report(_load_sample_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples by true and predicted class for each model and split."""
    return evaluation.confusion_matrix(_load_sample_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ROC curve points per model and split."""
    return evaluation.roc_curve(_load_sample_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's validation F1 at 99 thresholds and flag the best threshold."""
    return evaluation.threshold_sweep(
        _load_sample_scores(spark, data_dir).filter(col("split") == VALIDATION)
    )


def estimated_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate AUC per model and split to within 0.002, without sorting the scores."""
    return evaluation.estimated_auc(_load_sample_scores(spark, data_dir))


def stack_meta_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the stacking weights on the base models' validation scores."""
    validation_scores = _load_sample_scores(spark, data_dir).filter(
        col("split") == VALIDATION
    )
    return fit_meta_weights_from_log(validation_scores, BASE_MODELS)


def case_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction, both class probabilities and the confidence band for each logged case score."""
    return comparison.banded_verdicts(_load_case_scores(spark, data_dir))


def verdicts_by_expected_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count FAKE and REAL predictions by model and expected case type."""
    return comparison.verdicts_by_expected_type(_load_case_scores(spark, data_dir))


def inference_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's prediction counts and its mean score per expected case type."""
    return comparison.inference_summary(_load_case_scores(spark, data_dir))


def agreement_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise prediction agreement rate between models on shared cases."""
    return comparison.agreement_matrix(
        _load_case_scores_with_duplicates(spark, data_dir)
    )


def full_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate at which all four models make the same prediction."""
    return comparison.full_agreement(_load_case_scores_with_duplicates(spark, data_dir))


def probability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the four models' probabilities into one row per case."""
    return comparison.probability_table(
        _load_case_scores_with_duplicates(spark, data_dir)
    )


def _load_sample_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.filter_valid_scores(read_table(spark, data_dir, "eval_scores"))


def _load_case_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.filter_valid_scores(read_table(spark, data_dir, "case_scores"))


def _load_case_scores_with_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid scores for queries that group by case, where the grouping deduplicates without an extra shuffle."""
    return read_table(spark, data_dir, "case_scores").filter(
        is_probability(col("probability_real"))
    )
