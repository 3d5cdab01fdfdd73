"""Classifier evaluation metrics, computed from scores with `label` and `probability_real` columns.

Metrics are grouped by the `by` columns, normally model and split. Groups can be heavily skewed,
so the curves use range-partitioned running sums and everything else is a plain aggregate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    rint,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from presslake.functions.numbers import array_literal, ratio_or_zero, total
from presslake.functions.verdicts import (
    is_fake,
    is_probability,
    is_real,
    predicted_label,
)
from presslake.operators.ordering import with_running_sums
from presslake.schemas import FAKE, LABELS, REAL

MODEL_AND_SPLIT = ("model", "split")
THRESHOLD_STEPS = 100

# Each class is approximated by this many evenly spaced quantiles. The error in its CDF is at most
# 1 / (2 * 1000) + 1 / 10000, so the AUC error across both classes is at most 0.0012.
AUC_QUANTILES = 1000
AUC_SKETCH_ACCURACY = 10_000


def filter_valid_scores(score_log: DataFrame) -> DataFrame:
    """Return the distinct rows with a valid probability and, if there is a `label` column, a known class."""
    valid_scores = score_log.filter(is_probability(col("probability_real")))
    return (
        valid_scores.filter(col("label").isin(*LABELS))
        if "label" in score_log.columns
        else valid_scores
    ).distinct()


def metric_table(scores: DataFrame, by: Sequence[str] = MODEL_AND_SPLIT) -> DataFrame:
    """Compute accuracy, exact AUC (ties count as half) and the prediction distribution."""
    real = col("real")
    fake = col("fake")
    score = col("probability_real")
    predicted_real = predicted_label(score) == REAL
    sample_count = F.sum(real + fake)
    fakes_below = col("total_fake") - col("running_fake") + fake / 2
    return (
        _cumulative_counts_by_score(scores, by, {"fake": fake})
        .groupBy(*by)
        .agg(
            sample_count.alias("samples"),
            (F.sum(when(predicted_real, real).otherwise(fake)) / sample_count).alias(
                "accuracy"
            ),
            try_divide(
                F.sum(real * fakes_below), F.sum(real).cast("double") * F.sum(fake)
            ).alias("auc"),
            (F.sum(score * (real + fake)) / sample_count).alias("mean_probability"),
            total(real + fake, ~predicted_real).alias("predicted_fake"),
            total(real + fake, predicted_real).alias("predicted_real"),
        )
    )


def confusion_matrix(
    scores: DataFrame, by: Sequence[str] = MODEL_AND_SPLIT
) -> DataFrame:
    """Count all four combinations of true and predicted class, including those with no samples."""
    cells = (
        struct(
            lit(label).alias("label"),
            lit(predicted).alias("predicted_label"),
            _confusion_cell(label, predicted).alias("samples"),
        )
        for label in LABELS
        for predicted in LABELS
    )
    return _confusion_counts(scores, by).select(*by, inline(array(*cells)))


def class_report(scores: DataFrame, by: Sequence[str] = MODEL_AND_SPLIT) -> DataFrame:
    """Compute precision, recall, F1 and support per class, plus macro and weighted averages."""

    def compute_class_metrics(label: int) -> Column:
        tp = _confusion_cell(label, label)
        fp = _confusion_cell(1 - label, label)
        fn = _confusion_cell(label, 1 - label)
        metrics = _precision_recall_f1(tp, fp, fn)
        return struct(
            *(score.alias(name) for name, score in metrics.items()),
            (tp + fn).alias("support"),
        )

    fake, real = col("fake"), col("real")

    def average_metrics(fake_weight: Column, real_weight: Column) -> Column:
        means = (
            (
                (fake[name] * fake_weight + real[name] * real_weight)
                / (fake_weight + real_weight)
            ).alias(name)
            for name in ("precision_score", "recall_score", "f1_score")
        )
        return struct(*means, (fake["support"] + real["support"]).alias("support"))

    report_rows = {
        str(FAKE): fake,
        str(REAL): real,
        "macro avg": average_metrics(lit(1), lit(1)),
        "weighted avg": average_metrics(fake["support"], real["support"]),
    }
    report_map = map_from_arrays(lit(list(report_rows)), array(*report_rows.values()))
    return (
        _confusion_counts(scores, by)
        .select(
            *by,
            compute_class_metrics(FAKE).alias("fake"),
            compute_class_metrics(REAL).alias("real"),
        )
        .select(*by, explode(report_map).alias("class_name", "line"))
        .select(*by, "class_name", "line.*")
    )


def roc_curve(scores: DataFrame, by: Sequence[str] = MODEL_AND_SPLIT) -> DataFrame:
    """Compute the ROC curve: the origin, then one point per distinct score, highest first. Ties share a point."""
    ranked = _cumulative_counts_by_score(
        scores, by, {"points": lit(1), "real": col("real"), "fake": col("fake")}
    )
    # The first point of each curve is emitted twice, and the duplicate becomes the origin.
    is_origin = explode(
        when(col("running_points") == 1, lit([True, False])).otherwise(lit([False]))
    )

    def get_running_count(name: str) -> Column:
        return when(col("is_origin"), 0).otherwise(col(f"running_{name}"))

    return ranked.withColumn("is_origin", is_origin).select(
        *by,
        get_running_count("points").alias("point"),
        when(~col("is_origin"), col("probability_real")).alias("threshold"),
        get_running_count("real").alias("true_positives"),
        get_running_count("fake").alias("false_positives"),
        try_divide(get_running_count("real"), col("total_real")).alias("tpr"),
        try_divide(get_running_count("fake"), col("total_fake")).alias("fpr"),
    )


def threshold_sweep(scores: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Compute precision, recall and F1 of `probability_real > t` for t from 1% to 99%, flagging the best F1."""
    score = col("probability_real")
    threshold = col("threshold_pct")
    nearest_step = rint(score * THRESHOLD_STEPS)
    max_exceeded_threshold = (
        when(score > nearest_step / THRESHOLD_STEPS, nearest_step)
        .otherwise(nearest_step - 1)
        .cast("int")
    )
    predicted_real = col("highest_passed") >= threshold
    f1_window = Window.partitionBy(*by).orderBy(desc("f1_score"), threshold)
    return (
        scores.groupBy(*by, "label", max_exceeded_threshold.alias("highest_passed"))
        .count()
        .withColumn(
            "threshold_pct", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1)))
        )
        .groupBy(*by, threshold)
        .agg(
            total("count", is_real() & predicted_real).alias("tp"),
            total("count", is_fake() & predicted_real).alias("fp"),
            total("count", is_real() & ~predicted_real).alias("fn"),
        )
        .withColumns(_precision_recall_f1(col("tp"), col("fp"), col("fn")))
        .withColumn("is_best", row_number().over(f1_window) == 1)
    )


def estimated_auc(scores: DataFrame, by: Sequence[str] = MODEL_AND_SPLIT) -> DataFrame:
    """Estimate AUC to within 0.002 using quantile sketches, even for tied or tightly clustered scores."""
    midpoints = array_literal(
        [(step + 0.5) / AUC_QUANTILES for step in range(AUC_QUANTILES)]
    )
    class_quantiles = scores.groupBy(*by, "label").agg(
        count("*").alias("rows"),
        percentile_approx("probability_real", midpoints, AUC_SKETCH_ACCURACY).alias(
            "quantiles"
        ),
    )
    fake_count = count_if(is_fake())
    score_window = Window.partitionBy(*by).orderBy("score")
    fakes_below = (
        fake_count.over(score_window)
        - fake_count.over(score_window.rangeBetween(0, 0)) / 2
    )
    return (
        class_quantiles.withColumn("score", explode("quantiles"))
        .withColumn("outranked", fakes_below)
        .groupBy(*by)
        .agg(
            F.max(when(is_real(), col("rows")).otherwise(0)).alias("real_rows"),
            F.max(when(is_fake(), col("rows")).otherwise(0)).alias("fake_rows"),
            try_divide(
                total("outranked", is_real()), count_if(is_real()) * fake_count
            ).alias("auc_estimate"),
        )
    )


def _cumulative_counts_by_score(
    scores: DataFrame, by: Sequence[str], measures: dict[str, Column]
) -> DataFrame:
    """Count real and fake rows per distinct score and add running sums in descending score order."""
    score_counts = scores.groupBy(*by, "probability_real").agg(
        count_if(is_real()).alias("real"), count_if(is_fake()).alias("fake")
    )
    return with_running_sums(score_counts, by, [desc("probability_real")], measures)


def _confusion_counts(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    prediction = predicted_label(col("probability_real"))
    return scores.groupBy(*by).agg(
        *(
            count_if((col("label") == label) & (prediction == predicted)).alias(
                f"is_{label}_said_{predicted}"
            )
            for label in LABELS
            for predicted in LABELS
        )
    )


def _confusion_cell(label: int, predicted: int) -> Column:
    return col(f"is_{label}_said_{predicted}")


def _precision_recall_f1(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision_score": ratio_or_zero(tp, tp + fp),
        "recall_score": ratio_or_zero(tp, tp + fn),
        "f1_score": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }
