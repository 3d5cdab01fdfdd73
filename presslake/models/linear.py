"""Logistic regression and calibrated linear support vector machines (SVMs).

Regularisation is specified as C, the weight of the total loss relative to half the squared L2 norm
of the weights. Spark minimises the mean loss instead, so its `regParam` is 1 / (C * rows).
"""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, create_map, explode, lit, when

from presslake.functions.verdicts import is_real
from presslake.models.logistic import fit_logistic_regressions
from presslake.models.margin import fit_linear_svms
from presslake.models.scorers import (
    CalibratedSvm,
    Classifier,
    LinearModel,
    LogisticLink,
)
from presslake.models.training_set import VECTOR, TrainingSet
from presslake.schemas import FAKE, REAL
from presslake.session import checkpointed, run_concurrently
from presslake.settings import LearningSettings

LOGISTIC_C = 0.5
SVM_C = 1.0
LINK_TOLERANCE = 1e-10
LINK_MAX_ITERATIONS = 2000
# At or above this row count, a few Newton passes cost less than Spark ML's many lightweight iterations.
NEWTON_MIN_ROWS = 20_000


def fit_logistic(
    train: TrainingSet, settings: LearningSettings
) -> Classifier | LinearModel:
    """Fit an L2-regularised logistic regression on features standardised over the training set."""
    if train.size >= NEWTON_MIN_ROWS:
        return fit_logistic_parts(train, [train], settings)[0]
    # Spark scales by the sample standard deviation; (n - 1) / n corrects to the population standard deviation.
    reg_param = (train.size - 1) / train.size / (LOGISTIC_C * train.size)
    estimator = LogisticRegression(
        featuresCol=VECTOR,
        regParam=reg_param,
        standardization=True,
        maxIter=settings.max_iterations,
    )
    return Classifier(train.fit(estimator))


def fit_logistic_parts(
    train: TrainingSet, parts: Sequence[TrainingSet], settings: LearningSettings
) -> list[LinearModel]:
    """Fit the `fit_logistic` model on each subset of a large training set, sharing passes over the data."""
    return fit_logistic_regressions(train, parts, LOGISTIC_C, settings.max_iterations)


def fit_calibrated_svm(train: TrainingSet, settings: LearningSettings) -> CalibratedSvm:
    """Fit one class-balanced SVM per fold and calibrate each on its held-out fold."""
    return fit_svm_parts(train, [train], settings)[0]


def fit_svm_parts(
    train: TrainingSet, parts: Sequence[TrainingSet], settings: LearningSettings
) -> list[CalibratedSvm]:
    """Fit the `fit_calibrated_svm` model on each subset in `parts`, with all SVMs sharing passes over `train`."""
    spark = train.rows.sparkSession
    folds_by_part = run_concurrently(
        spark, (partial(part.folds, settings.folds, settings.seed) for part in parts)
    )
    train_folds, held_out_folds = zip(
        *(fold for folds in folds_by_part for fold in folds), strict=True
    )
    svms = fit_linear_svms(train, train_folds, SVM_C, settings.max_iterations)

    held_out_margins = (
        when(fold.is_member, svm.margin())
        for fold, svm in zip(held_out_folds, svms, strict=True)
    )
    margins_df = checkpointed(
        train.rows.select("label", array(*held_out_margins).alias("margins"))
    )
    calibration_dfs = (
        margins_df.withColumn("margin", col("margins")[i]) for i in range(len(svms))
    )
    links = run_concurrently(
        spark,
        (
            partial(_calibrate, *pair)
            for pair in zip(calibration_dfs, held_out_folds, strict=True)
        ),
    )
    members = zip(svms, links, strict=True)
    return [CalibratedSvm([next(members) for _ in folds]) for folds in folds_by_part]


def fit_logistic_link(
    df: DataFrame, inputs: Sequence[str], reg_param: float = 0.0
) -> LogisticLink:
    """Fit a logistic regression of `label` on a few unscaled columns, using the `weight` column if present."""
    estimator = LogisticRegression(
        regParam=reg_param,
        standardization=False,
        tol=LINK_TOLERANCE,
        maxIter=LINK_MAX_ITERATIONS,
    )
    if "weight" in df.columns:
        estimator.setWeightCol("weight")
    model = estimator.fit(df.withColumn("features", array_to_vector(array(*inputs))))
    return LogisticLink(
        dict(zip(inputs, model.coefficients.toArray().tolist(), strict=True)),
        model.intercept,
    )


def _calibrate(margins: DataFrame, held_out: TrainingSet) -> LogisticLink:
    # Platt scaling's smoothed targets keep the coefficients finite when the fold is perfectly separable.
    # Each row is emitted once per label, weighted by that label's target probability.
    num_fake, num_real = (held_out.class_sizes.get(label, 0) for label in (FAKE, REAL))
    target = when(is_real(), (num_real + 1) / (num_real + 2)).otherwise(
        1 / (num_fake + 2)
    )
    weighted_labels = explode(
        create_map(lit(REAL), target, lit(FAKE), 1 - target)
    ).alias("label", "weight")
    return fit_logistic_link(
        margins.filter(col("margin").isNotNull()).select("margin", weighted_labels),
        ["margin"],
    )
