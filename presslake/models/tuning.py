"""Logistic regression grid search over PCA dimension, regularisation strength and penalty.

Spark's `CrossValidator` would refit the scaler and PCA for every grid point. Here they are fitted
once per fold and reused across the grid, and all fitted models are scored in a single pass. On large
datasets the models are also trained jointly, sharing passes over the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, lit, posexplode

from presslake.features.matrices import compute_significant_eigenpairs, to_list_array
from presslake.functions.numbers import sigmoid
from presslake.models.descent import fit_models_jointly
from presslake.models.scorers import LinearModel
from presslake.models.training_set import VECTOR, TrainingSet
from presslake.operators.evaluation import metric_table
from presslake.session import checkpointed, run_concurrently
from presslake.settings import LearningSettings

# The L1 ratio (Spark's `elasticNetParam`) for each penalty.
L1_SHARE = {"l1": 1.0, "l2": 0.0}
# Smaller datasets are often separable, where Spark's quasi-Newton solver needs far fewer iterations than joint descent.
SHARED_PASSES_FROM_ROWS = 10_000


@dataclass(frozen=True)
class GridPoint:
    """A hyperparameter combination: number of principal components (None for all), C and penalty."""

    components: int | None
    c: float
    penalty: str


GRID = tuple(
    GridPoint(*point)
    for point in product((100, 200, None), (0.01, 0.1, 1.0, 10.0), L1_SHARE)
)


@dataclass(frozen=True)
class GridResult:
    """The mean validation AUC per grid point, the best point and its model refitted on all rows."""

    mean_auc: dict[GridPoint, float]
    best: GridPoint
    model: LinearModel


def search_logistic_grid(
    train: TrainingSet, settings: LearningSettings, grid: tuple[GridPoint, ...] = GRID
) -> GridResult:
    """Cross-validate every point of `grid` on the same stratified folds of `train`."""
    spark = train.rows.sparkSession

    def score_fold(
        fold_index: int, fold_train: TrainingSet, held_out: TrainingSet
    ) -> DataFrame:
        models = _PcaProjection(fold_train).fit(grid, settings)
        log_odds = _affine_transform(
            np.array([model.coefficients for model in models]).T,
            [model.intercept for model in models],
        )
        scored = held_out.rows.select(
            "label", posexplode(log_odds).alias("point", "log_odds")
        )
        return scored.withColumns(
            {"fold": lit(fold_index), "probability_real": sigmoid(col("log_odds"))}
        )

    folds = train.folds(settings.folds, settings.seed)
    full_projection, *fold_scores = run_concurrently(
        spark,
        [
            partial(_PcaProjection, train),
            *(partial(score_fold, i, *fold) for i, fold in enumerate(folds)),
        ],
    )
    metrics = metric_table(reduce(DataFrame.union, fold_scores), ["point", "fold"])
    fold_aucs = metrics.groupBy("point").agg(collect_list("auc")).collect()
    mean_auc = {
        grid[point_index]: fmean(aucs) for point_index, aucs in sorted(fold_aucs)
    }
    best = max(grid, key=mean_auc.get)
    return GridResult(mean_auc, best, *full_projection.fit([best], settings))


class _PcaProjection:
    """The principal components of the standardised features of `train`, and its rows projected onto them.

    The components are the eigenvectors of the correlation matrix. Spark's `PCA` gives the same result,
    but can hang when several folds call its pure-Java LAPACK concurrently.
    """

    def __init__(self, train: TrainingSet):
        mean, scale = train.standardisation()
        non_constant = scale > 0
        # Scale first so that a feature with very small values is not treated as constant.
        scaled = ElementwiseProduct(
            scalingVec=scale, inputCol=VECTOR, outputCol="scaled"
        ).transform(train.rows)
        correlation = Correlation.corr(scaled, "scaled").first()[0].toArray()
        variances, eigenvectors = compute_significant_eigenpairs(
            correlation[np.ix_(non_constant, non_constant)]
        )
        self.variances = variances if len(variances) else np.ones(1)

        self.rotation = np.zeros((len(non_constant), max(1, eigenvectors.shape[1])))
        self.rotation[non_constant, : eigenvectors.shape[1]] = (
            eigenvectors * scale[non_constant, None]
        )
        self.shift = -mean @ self.rotation
        self.size = train.size
        self.slots = train.slots
        self.rows = checkpointed(
            train.rows.select(
                "label",
                _affine_transform(self.rotation, self.shift).alias("components"),
            )
        )

    def fit(
        self, points: Sequence[GridPoint], settings: LearningSettings
    ) -> list[LinearModel]:
        """Fit a logistic regression per grid point and return the models in the original feature space."""
        if self.size < SHARED_PASSES_FROM_ROWS:
            return run_concurrently(
                self.rows.sparkSession,
                (partial(self._fit_alone, point, settings) for point in points),
            )
        num_components = np.array(
            [len(self.shift[: point.components]) for point in points]
        )
        reg_params = np.array([1 / (point.c * self.size) for point in points])
        l1 = reg_params * [L1_SHARE[point.penalty] for point in points]
        with self.slots:
            fitted = fit_models_jointly(
                self.rows,
                self.variances,
                num_components,
                l1,
                reg_params - l1,
                settings.max_iterations,
            )
        return [self._on_features(model[:-1], float(model[-1])) for model in fitted.T]

    def _fit_alone(self, point: GridPoint, settings: LearningSettings) -> LinearModel:
        num_components = len(self.shift[: point.components])
        estimator = LogisticRegression(
            regParam=1 / (point.c * self.size),
            elasticNetParam=L1_SHARE[point.penalty],
            standardization=False,
            maxIter=settings.max_iterations,
        )
        features = array_to_vector(F.slice("components", 1, num_components)).alias(
            "features"
        )
        with self.slots:
            model = estimator.fit(self.rows.select("label", features))
        return self._on_features(model.coefficients.toArray(), model.intercept)

    def _on_features(self, weights: np.ndarray, intercept: float) -> LinearModel:
        num_components = len(weights)
        return LinearModel(
            (self.rotation[:, :num_components] @ weights).tolist(),
            intercept + float(self.shift[:num_components] @ weights),
        )


def _affine_transform(matrix: np.ndarray, offset: Sequence[float]) -> Column:
    """Return `vector @ matrix + offset` for each row as an array column."""

    @arrow_udf("array<double>")
    def transform_batch(vectors: pa.Array) -> pa.Array:
        return to_list_array(
            vectors.flatten().to_numpy().reshape(len(vectors), len(matrix)) @ matrix
            + offset
        )

    return transform_batch(vector_to_array(VECTOR))
