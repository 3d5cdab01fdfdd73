"""Queries that explore and profile the raw class tables without deduplicating them."""

from pyspark.sql import DataFrame, SparkSession

from presslake.jobs.exploration import profile_columns
from presslake.operators import exploration, lengths, profiling, significance, words
from presslake.operators.sizing import spread
from presslake.session import new_work_folder
from presslake.sources.tables import read_articles, read_table


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw columns that contain nulls, ranked by descending null count."""
    return exploration.missing_values(read_articles(spark, data_dir))


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates by full row, text and title, excluding first occurrences."""
    return exploration.duplicate_counts(read_articles(spark, data_dir))


def value_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each of subject, year and calendar month against class."""
    return exploration.value_crosstabs(read_articles(spark, data_dir))


def monthly_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by month and class, with running totals."""
    return exploration.monthly_running_totals(read_articles(spark, data_dir))


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of summary statistics for the raw corpus."""
    return exploration.corpus_summary(read_articles(spark, data_dir))


def length_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return descriptive statistics for text length, title length and word count, overall and by class."""
    return lengths.length_statistics(_load_measures(spark, data_dir))


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 50-bin text length histogram with the same bin edges for both classes."""
    return lengths.length_histogram(_load_measures(spark, data_dir))


def box_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for the three length measures by class."""
    return lengths.box_plots(_load_measures(spark, data_dir))


def estimated_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the three length measures by class."""
    return lengths.estimated_quantiles(_load_measures(spark, data_dir))


def correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of the label and the three length measures."""
    return significance.correlations(_load_measures(spark, data_dir))


def label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the length measures by their correlation with the label."""
    return significance.label_correlations(_load_measures(spark, data_dir))


def t_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run t-tests comparing mean text length and mean title length between the classes."""
    return significance.t_tests(_load_measures(spark, data_dir))


def chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between subject and class."""
    return significance.chi_square(read_articles(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most frequent words per class, with word-cloud weights."""
    return words.top_words(
        spread(read_articles(spark, data_dir)),
        read_table(spark, data_dir, "stop_words"),
    )


def estimated_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 20 most frequent words per class in bounded memory."""
    stop_words = read_table(spark, data_dir, "stop_words")
    return words.estimated_top_words(spread(read_articles(spark, data_dir)), stop_words)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact profile of each raw column and write its 10 most frequent values alongside it."""
    return profile_columns(
        read_articles(spark, data_dir), new_work_folder(spark, "profile")
    )


def column_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent values of each raw column."""
    return profiling.ColumnProfiler(read_articles(spark, data_dir)).top_values()


def estimated_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all raw columns in a single pass, with approximate distinct counts and medians."""
    return profiling.estimated_profile(read_articles(spark, data_dir))


def _load_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return lengths.compute_length_measures(read_articles(spark, data_dir))
