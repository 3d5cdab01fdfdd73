"""Refresh all dashboard panels from a single snapshot of the gold table."""

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from presslake.jobs.gold import Gold
from presslake.jobs.stages import write_tables
from presslake.operators import article_panels, count_panels
from presslake.operators.cells import build_summary, summary_to_cells
from presslake.sources.store import WriteReceipt, StoredTable, fingerprint_files

COUNT_PANELS = {
    "overview_kpis": count_panels.overview_kpis,
    "label_balance": count_panels.label_balance,
    "period_snapshot": count_panels.period_snapshot,
    "summary_card": count_panels.summary_card,
    "subject_breakdown": count_panels.subject_breakdown,
    "top_fake_subjects": count_panels.top_fake_subjects,
    "subject_lengths": count_panels.subject_lengths,
    "trending_subjects": count_panels.trending_subjects,
    "subject_year_matrix": count_panels.subject_year_matrix,
    "yearly_trend": count_panels.yearly_trend,
    "yearly_lengths": count_panels.yearly_lengths,
    "month_seasonality": count_panels.month_seasonality,
    "monthly_series": count_panels.monthly_series,
    "latest_months": count_panels.latest_months,
    "period_risk": count_panels.period_risk,
    "monthly_rollup": count_panels.monthly_rollup,
    "length_buckets": count_panels.length_buckets,
    "fake_share_by_length": count_panels.fake_share_by_length,
}
ARTICLE_PANELS = {
    "completeness": article_panels.completeness,
    "length_by_label": article_panels.length_by_label,
    "title_bands": article_panels.title_bands,
    "long_outliers": article_panels.long_outliers,
    "short_outliers": article_panels.short_outliers,
    "longest_per_label": article_panels.longest_per_label,
    "duplicate_titles": article_panels.duplicate_titles,
}


class DashboardJob:
    """Maintains the summary table and one table per panel under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.summary = StoredTable(spark, f"{root}/dashboard/summary")
        self.panels_folder = f"{root}/dashboard/panels"

    def refresh_summary(
        self, articles_df: DataFrame, built_from: str | None = None
    ) -> DataFrame:
        """Rebuild the summary table from the curated articles and return it."""
        return self.summary.stored(build_summary(articles_df), built_from)

    def refresh(
        self, gold: Gold, report_date: datetime.date | None = None
    ) -> dict[str, WriteReceipt]:
        """Write all panels and return their write receipts, which identify the source gold snapshot.

        Most panels are computed from the summary table; the rest scan a few narrow gold columns.
        """
        articles_df = gold.articles()
        gold_fingerprint = fingerprint_files(articles_df.inputFiles())
        cells_df = summary_to_cells(self.refresh_summary(articles_df, gold_fingerprint))
        panels = {
            name: partial(build_panel, articles_df)
            for name, build_panel in ARTICLE_PANELS.items()
        }
        panels |= {
            name: partial(build_panel, cells_df)
            for name, build_panel in COUNT_PANELS.items()
        }
        panels["period_snapshot"] = partial(
            count_panels.period_snapshot, cells_df, report_date
        )
        return write_tables(self.spark, self.panels_folder, panels, gold_fingerprint)

    def panel(self, name: str) -> DataFrame:
        """Read the stored table for the named panel."""
        return StoredTable(self.spark, f"{self.panels_folder}/{name}").read()
