"""P-values computed with the Apache Commons Math special functions bundled with Spark."""

from pyspark.sql import Column
from pyspark.sql.functions import java_method, lit, when

SIGNIFICANCE_LEVEL = 0.05
MIN_P_VALUE = 1e-300


def two_sided_t_p_value(statistic: Column, dof: Column) -> Column:
    """Return the two-sided p-value of a t statistic, or null if the statistic is null."""
    p_value = _special(
        "Beta",
        "regularizedBeta",
        dof / (dof + statistic * statistic),
        dof / 2,
        lit(0.5),
    )
    return when(statistic.isNotNull(), p_value)


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail p-value of a chi-square statistic, or 1 for zero degrees of freedom."""
    return when(
        dof > 0, _special("Gamma", "regularizedGammaQ", dof / 2, statistic / 2)
    ).otherwise(1.0)


def _special(class_name: str, method: str, *args: Column) -> Column:
    java_class = lit(f"org.apache.commons.math3.special.{class_name}")
    value = java_method(java_class, lit(method), *args).cast("double")
    return when(value < MIN_P_VALUE, 0.0).otherwise(value)
