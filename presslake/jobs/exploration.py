"""Write all exploratory analysis reports for the raw articles in a single run."""

from functools import partial

from pyspark.sql import DataFrame

from presslake.jobs.stages import write_tables
from presslake.operators import exploration, lengths, significance, words
from presslake.operators.profiling import ColumnProfiler
from presslake.session import checkpointed
from presslake.sources.store import WriteReceipt, StoredTable

ROW_REPORTS = {
    "corpus_summary": exploration.corpus_summary,
    "missing_values": exploration.missing_values,
    "duplicate_counts": exploration.duplicate_counts,
    "value_crosstabs": exploration.value_crosstabs,
    "monthly_running_totals": exploration.monthly_running_totals,
    "chi_square": significance.chi_square,
}
LENGTH_REPORTS = {
    "length_statistics": lengths.length_statistics,
    "length_histogram": lengths.length_histogram,
    "box_plots": lengths.box_plots,
    "correlations": significance.correlations,
    "t_tests": significance.t_tests,
}


def profile_columns(raw: DataFrame, folder: str) -> DataFrame:
    """Return the exact column profile and write each column's ten most frequent values under `folder`."""
    profiler = ColumnProfiler(raw)
    top_values_table = StoredTable(raw.sparkSession, f"{folder}/column_top_values")
    return profiler.profile(top_values_table.stored(profiler.top_values()))


def write_exploration_reports(
    raw: DataFrame, stop_words_df: DataFrame, root: str
) -> dict[str, WriteReceipt]:
    """Replace the tables `root/exploration/<report>` and return their receipts by name."""
    folder = f"{root}/exploration"
    lengths_df = checkpointed(lengths.compute_length_measures(raw))
    reports = {
        name: partial(build_report, raw) for name, build_report in ROW_REPORTS.items()
    }
    reports |= {
        name: partial(build_report, lengths_df)
        for name, build_report in LENGTH_REPORTS.items()
    }
    reports["top_words"] = partial(words.top_words, raw, stop_words_df)
    reports["column_profile"] = partial(profile_columns, raw, folder)
    return write_tables(raw.sparkSession, folder, reports)
