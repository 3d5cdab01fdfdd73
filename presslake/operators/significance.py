"""Correlations and significance tests of lengths and subjects against the class label.

Functions that take `measures` expect the output of `lengths.compute_length_measures`.
"""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    desc_nulls_last,
    greatest,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from presslake.functions.distributions import (
    SIGNIFICANCE_LEVEL,
    chi_square_p_value,
    two_sided_t_p_value,
)
from presslake.functions.numbers import population_variance, total
from presslake.functions.verdicts import is_fake, is_real
from presslake.operators.lengths import MEASURES
from presslake.operators.ordering import top_rows

VARIABLES = ("label", *MEASURES)
TESTED_MEASURES = ("text_length", "title_length")


def correlations(measures: DataFrame) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of `VARIABLES`; null if either is constant."""
    covariances_df = measures.agg(
        *(population_variance(a).alias(f"{a}_with_{a}") for a in VARIABLES),
        *(
            covar_pop(a, b).alias(f"{a}_with_{b}")
            for a, b in combinations(sorted(VARIABLES), 2)
        ),
    )

    def covariance(*pair: str) -> Column:
        return col("_with_".join(sorted(pair)))

    matrix_entries = (
        struct(
            lit(a).alias("variable_a"),
            lit(b).alias("variable_b"),
            try_divide(
                covariance(a, b), sqrt(covariance(a, a) * covariance(b, b))
            ).alias("correlation"),
        )
        for a, b in product(VARIABLES, repeat=2)
    )
    return covariances_df.select(inline(array(*matrix_entries)))


def label_correlations(measures: DataFrame) -> DataFrame:
    """Rank the measures by their correlation with the real class, highest first."""
    label_pairs_df = correlations(measures).filter(
        "variable_a = 'label' AND variable_b <> 'label'"
    )
    measures = label_pairs_df.select(col("variable_b").alias("measure"), "correlation")
    return top_rows(
        measures, [desc_nulls_last("correlation"), asc("measure")], len(MEASURES)
    )


def t_tests(measures: DataFrame) -> DataFrame:
    """Run Student's pooled t-test of fake versus real articles on text length and title length."""
    results_df = measures.agg(
        array(*map(_t_test, TESTED_MEASURES)).alias("tests")
    ).select(inline("tests"))
    return _with_significance(
        results_df, two_sided_t_p_value(col("t_statistic"), col("dof"))
    )


def chi_square(raw: DataFrame) -> DataFrame:
    """Run Pearson's chi-square test of independence on subject and class, with Yates's correction for 2 x 2 tables."""
    fake, real = col("fake"), col("real")
    contingency_df = (
        raw.filter(col("subject").isNotNull())
        .groupBy("subject")
        .agg(count_if(is_fake()).alias("fake"), count_if(is_real()).alias("real"))
    )
    dof = when((F.sum(fake) > 0) & (F.sum(real) > 0), count("*") - 1).otherwise(0)
    marginals_df = contingency_df.agg(
        struct(F.sum(fake).alias("fake"), F.sum(real).alias("real"), dof.alias("dof"))
    )
    overall = col("overall")

    def cell_contribution(label: str) -> Column:
        expected = (fake + real) * (
            overall[label] / (overall["fake"] + overall["real"])
        )
        correction = when(overall["dof"] == 1, 0.5).otherwise(0.0)
        return try_divide(
            greatest(F.abs(col(label) - expected) - correction, lit(0.0)) ** 2, expected
        )

    results_df = contingency_df.withColumn("overall", marginals_df.scalar()).agg(
        total(fake + real).alias("n"),
        total(
            cell_contribution("fake") + cell_contribution("real"), overall["dof"] > 0
        ).alias("chi_square"),
        coalesce(F.max(overall["dof"]), lit(0)).alias("dof"),
    )
    return _with_significance(
        results_df, chi_square_p_value(col("chi_square"), col("dof"))
    )


def _t_test(measure: str) -> Column:
    fake = when(is_fake(), col(measure))
    real = when(is_real(), col(measure))
    dof = count("*") - 2
    sum_of_squares = count(fake) * population_variance(fake) + count(
        real
    ) * population_variance(real)
    pooled_variance = try_divide(sum_of_squares, dof)
    squared_std_error = try_divide(pooled_variance, count(fake)) + try_divide(
        pooled_variance, count(real)
    )
    return struct(
        lit(measure).alias("measure"),
        avg(fake).alias("mean_fake"),
        avg(real).alias("mean_real"),
        try_divide(avg(fake) - avg(real), sqrt(squared_std_error)).alias("t_statistic"),
        dof.alias("dof"),
    )


def _with_significance(results_df: DataFrame, p_value: Column) -> DataFrame:
    return results_df.withColumn("p_value", p_value).withColumn(
        "significant", col("p_value") < SIGNIFICANCE_LEVEL
    )
