"""Fitted models that score feature vectors, adding a column with the probability that an article is real."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from presslake.functions.numbers import sigmoid
from presslake.models.binned import TreeEnsemble
from presslake.models.training_set import VECTOR
from presslake.schemas import REAL


@dataclass(frozen=True)
class LogisticLink:
    """A logistic regression on a few named inputs, small enough to evaluate as a column expression."""

    weights: Mapping[str, float]
    intercept: float

    def probability(self, **inputs: Column) -> Column:
        """Return the probability from the columns named in `weights`, with optional overrides in `inputs`."""
        terms = (
            inputs.get(name, col(name)) * weight
            for name, weight in self.weights.items()
        )
        return sigmoid(sum(terms, lit(self.intercept)))


@dataclass(frozen=True)
class Classifier:
    """A wrapper for a model that outputs probabilities directly."""

    model: ProbabilisticClassificationModel | TreeEnsemble

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability as `output_col`."""
        if isinstance(self.model, TreeEnsemble):
            return df.withColumn(output_col, self.model.probability())
        return self.model.transform(df).select(
            *df.columns, vector_to_array("probability")[REAL].alias(output_col)
        )


@dataclass(frozen=True)
class LinearModel:
    """A linear model on the full feature vector, with any scaling and rotation folded into its weights."""

    coefficients: Sequence[float]
    intercept: float

    def margin(self) -> Column:
        """Return the signed margin; positive values predict a real article."""
        coefficients = np.array(self.coefficients)

        # Use a UDF because Spark interprets array lambdas element by element. Avoid a matrix product,
        # whose rounding could depend on a row's position in the batch.
        @arrow_udf("double")
        def weighted_sum(vectors: pa.Array) -> pa.Array:
            return pa.array(
                (
                    vectors.flatten().to_numpy().reshape(-1, len(coefficients))
                    * coefficients
                ).sum(axis=1)
            )

        return weighted_sum(vector_to_array(VECTOR)) + self.intercept

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability as `output_col`, treating the margin as log-odds."""
        return df.withColumn(output_col, sigmoid(self.margin()))


@dataclass(frozen=True)
class CalibratedSvm:
    """An ensemble of SVMs, each paired with a logistic link that maps its `margin` to a probability."""

    members: Sequence[tuple[LinearModel, LogisticLink]]

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the mean probability of the ensemble members as `output_col`."""
        probabilities = (
            link.probability(margin=svm.margin()) for svm, link in self.members
        )
        return df.withColumn(
            output_col, sum(probabilities, lit(0.0)) / len(self.members)
        )


@dataclass(frozen=True)
class Stack:
    """A stacked ensemble of named base models, whose probabilities are the only inputs to a logistic meta-learner."""

    bases: Mapping[str, Classifier | CalibratedSvm]
    meta: LogisticLink

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the ensemble probability as `output_col`, plus a column named after each base model if missing."""
        return score_all(df, self.bases).withColumn(output_col, self.meta.probability())


Scorer = Classifier | LinearModel | CalibratedSvm | Stack


def score_all(df: DataFrame, scorers: Mapping[str, Scorer]) -> DataFrame:
    """Add a probability column per named scorer, reusing existing columns so a stack's base models run only once."""
    for name, scorer in scorers.items():
        if name not in df.columns:
            df = scorer.score(df, name)
    return df
