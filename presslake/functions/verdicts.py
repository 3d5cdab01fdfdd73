"""Column expressions that map labels and probabilities to predictions and display names."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from presslake.schemas import FAKE, REAL

DECISION_THRESHOLD = 0.5

# Minimum probability of the real class for each confidence band.
CONFIDENCE_BANDS = (
    ("real", 0.8),
    ("likely_real", 0.6),
    ("neutral", 0.5),
    ("suspect", 0.4),
    ("likely_fake", 0.2),
    ("fake", 0.0),
)


def is_fake() -> Column:
    """Return whether the row's `label` is the fake class."""
    return col("label") == FAKE


def is_real() -> Column:
    """Return whether the row's `label` is the real class."""
    return col("label") == REAL


def label_name(fake_name: str, real_name: str) -> Column:
    """Map the row's `label` to the given display name, or to 'Unknown' if it is neither class."""
    return when(is_fake(), fake_name).when(is_real(), real_name).otherwise("Unknown")


def is_probability(score: Column) -> Column:
    """Return whether a score is in [0, 1]. Null and NaN do not pass."""
    return score.between(0.0, 1.0)


def predicted_label(
    probability_real: Column, threshold: float = DECISION_THRESHOLD
) -> Column:
    """Return 1 (real) at or above the threshold and 0 (fake) below it."""
    return (probability_real >= threshold).cast("int")


def prediction_name(probability_real: Column) -> Column:
    """Return the predicted class name, 'REAL' or 'FAKE'."""
    prediction = predicted_label(probability_real)
    return when(prediction == REAL, "REAL").when(prediction == FAKE, "FAKE")


def confidence_band(probability_real: Column) -> Column:
    """Bucket a probability into one of the six confidence bands. Lower bounds are inclusive."""
    return coalesce(
        *(
            when(probability_real >= lower_bound, band)
            for band, lower_bound in CONFIDENCE_BANDS
        )
    )
