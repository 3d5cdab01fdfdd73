"""The silver layer: one curated row per distinct raw article."""

import logging
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit

from presslake.functions import dates
from presslake.functions.verdicts import is_fake, is_real
from presslake.operators.curation import get_batch_count_and_month_filter, curate
from presslake.operators.sizing import (
    materialise_and_broadcast_if_small,
    cached,
    prune_history,
    shuffles_sized_for,
)
from presslake.schemas import CURATED_COLUMNS
from presslake.sources.store import (
    NULL_PARTITION,
    WriteReceipt,
    StoredTable,
    fingerprint_files,
)

log = logging.getLogger(__name__)

# Values of the `origin` partition column, which identifies an article's source.
ORIGIN_TABLES = "tables"
ORIGIN_LANDING = "landing"
ORIGIN_MERGED = "merged"

# Keeps a small merge from writing one tiny file per shuffle partition.
ARTICLES_PER_MERGE_TASK = 20_000


@dataclass(frozen=True)
class MergeReport:
    """Counts of the distinct incoming articles that a merge inserted or found already in silver."""

    inserted: int
    already_known: int


class SilverLayer:
    """Curated articles, partitioned by origin and year. Each article is stored once, under one origin.

    Each row keeps its raw record's fingerprint, because cleaning removes differences that deduplication needs.
    `claims` lists the articles that a merge found under another origin, which that origin must retain.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = StoredTable(
            spark, f"{root}/silver/articles", partition_by=("origin", "year")
        )
        self.claims = StoredTable(spark, f"{root}/silver/claims")

    def build(
        self,
        raw_df: DataFrame,
        subject_map: DataFrame,
        origin: str = ORIGIN_TABLES,
        built_from: dict | None = None,
        changed_df: DataFrame | None = None,
    ) -> WriteReceipt:
        """Overwrite the articles of `origin` from the labelled rows in `raw_df`, leaving other origins intact.

        If `changed_df` gives the raw rows changed since the last build, only their year partitions are rewritten.
        """
        # Invalidate the other origins' recorded inputs: they may contain articles deduplicated against this origin.
        inputs = {origin: built_from}
        partition_filter = lit(True)
        partitions = [self.table.partition(origin)] if self.table.exists() else None
        if changed_df is not None:
            year_col = coalesce(
                dates.year_of(dates.parse_date("date")), lit(NULL_PARTITION)
            )
            years = sorted(
                row[0] for row in changed_df.select(year_col).distinct().collect()
            )
            raw_df = raw_df.filter(year_col.isin(years))
            partitions = [self.table.partition(origin, y) for y in years]
            partition_filter = coalesce("year", lit(NULL_PARTITION)).isin(years)

        silver_df = _build_silver_rows(raw_df, subject_map, origin)
        if partitions is not None:
            silver_df = self._fitted_in(
                silver_df, self.table.read().filter(partition_filter), origin
            )
        count_conditions = {
            "fake": is_fake(),
            "real": is_real(),
            "undated": col("date").isNull(),
        }
        metrics = {
            name: count_if(condition) for name, condition in count_conditions.items()
        }
        sorted_df = silver_df.sortWithinPartitions("origin", "year", "year_month")
        with shuffles_sized_for(raw_df):
            return self.table.replace(sorted_df, inputs, partitions, **metrics)

    def merge(
        self, raw_df: DataFrame, subject_map: DataFrame, origin: str = ORIGIN_MERGED
    ) -> MergeReport:
        """Insert the articles from `raw_df` that are not yet in silver. The merge is idempotent.

        Rebuilding another origin never removes any of the merged articles.
        """
        incoming_df = _build_silver_rows(raw_df, subject_map, origin)
        if self.table.exists() and self.table.read().inputFiles():
            report = self._add_unseen(incoming_df, origin)
        else:
            inputs = self.table.receipt().built_from if self.table.exists() else None
            report = MergeReport(self.table.replace(incoming_df, inputs).records, 0)
        log.info("Merged into %s: %s", self.table.path, report)
        return report

    def articles(self) -> DataFrame:
        """Return the curated articles. Raises unless the latest build succeeded."""
        self.table.files()
        return self.table.read().select("article_id", *CURATED_COLUMNS)

    def inputs_of(self, origin: str) -> dict | None:
        """Return the recorded build inputs for `origin`, or None if it was not the last origin built."""
        return (
            (self.table.receipt().built_from or {}).get(origin)
            if self.table.exists()
            else None
        )

    def is_built_from(self, origin: str, inputs: dict) -> bool:
        """Return whether the latest build completed and built `origin` from `inputs`."""
        return self.table.is_built_from({origin: inputs})

    def year_states(self) -> dict[str, str]:
        """Return a fingerprint of the current files in each year's partitions."""
        files_by_year = defaultdict(list)
        for file in self.table.files():
            files_by_year[file.split("/")[-2].removeprefix("year=")].append(file)
        return {year: fingerprint_files(files) for year, files in files_by_year.items()}

    def _fitted_in(
        self, df: DataFrame, existing_df: DataFrame, origin: str
    ) -> DataFrame:
        """Deduplicate `df` against other origins and carry over the claimed articles stored under `origin`."""
        claimed_df = existing_df.limit(0)
        if self.claims.exists():
            claimed_df = existing_df.filter(col("origin") == origin).join(
                self.claims.read(), "fingerprint", "left_semi"
            )
        retained_df = materialise_and_broadcast_if_small(
            existing_df.filter(col("origin") != origin)
            .unionByName(claimed_df)
            .select("fingerprint")
        )
        return (
            df.join(retained_df, "fingerprint", "left_anti")
            .unionByName(claimed_df)
            .select(*df.columns)
        )

    def _add_unseen(self, incoming_df: DataFrame, origin: str) -> MergeReport:
        with cached(incoming_df):
            # Duplicates have the same date, so only the months in the incoming batch need scanning.
            incoming_count, month_filter = get_batch_count_and_month_filter(incoming_df)
            existing_df = (
                self.table.read().filter(month_filter).select("fingerprint", "origin")
            )
            matched_df = prune_history(
                existing_df, incoming_df, ["fingerprint"], incoming_count
            )
            matched_df = materialise_and_broadcast_if_small(
                matched_df.join(incoming_df, "fingerprint", "left_semi")
            )
            other_origin_df = matched_df.filter(col("origin") != origin).select(
                "fingerprint"
            )
            if not other_origin_df.isEmpty():
                self.claims.append(other_origin_df)
            if inserted_count := incoming_count - matched_df.count():
                new_df = incoming_df.join(
                    matched_df, "fingerprint", "left_anti"
                ).select(*incoming_df.columns)
                self.table.append(
                    new_df.coalesce(1 + inserted_count // ARTICLES_PER_MERGE_TASK)
                )
        return MergeReport(inserted_count, incoming_count - inserted_count)


def _build_silver_rows(
    raw_df: DataFrame, subject_map: DataFrame, origin: str
) -> DataFrame:
    articles_df = curate(raw_df, subject_map)
    return articles_df.select(
        "article_id", *CURATED_COLUMNS, "fingerprint", lit(origin).alias("origin")
    )
