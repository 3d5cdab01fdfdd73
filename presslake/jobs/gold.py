"""Gold layer: a snapshot of silver, published as a catalog table for dashboards to query."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, lit

from presslake.errors import InvalidInputError
from presslake.functions.numbers import total
from presslake.jobs.silver import SilverLayer
from presslake.sources.catalog import register_table
from presslake.sources.store import NULL_PARTITION, WriteReceipt, StoredTable

log = logging.getLogger(__name__)


class Gold:
    """The published articles, partitioned by year and registered as `schema.name`."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str = "gold",
        name: str = "news_dataset",
    ):
        self.schema, self.name = schema, name
        self.table = StoredTable(spark, f"{root}/gold/{name}", partition_by=("year",))
        self.reconciliation = StoredTable(spark, f"{root}/gold/{name}_reconciliation")

    def publish(self, silver: SilverLayer) -> WriteReceipt:
        """Sync gold with silver, register it and write reconciliation totals for the registered table.

        Only the year partitions that changed in silver are overwritten; the receipt counts only those.
        """
        source_states = silver.year_states()
        if not self.table.is_built_from(source_states):
            self._write_changed_years(silver.articles(), source_states)
        published_df = self._served()
        if not self.reconciliation.is_built_from(source_states):
            self.reconciliation.replace(
                compute_reconciliation_totals(published_df),
                source_states,
                articles=total("records"),
            )
        return self.table.receipt()

    def register(self) -> str:
        """Register the published table in this session's catalog without modifying stored data."""
        self.table.receipt()
        return register_table(self.table, self.schema, self.name)

    def articles(self) -> DataFrame:
        """Read the published articles."""
        return self.table.read()

    def _write_changed_years(
        self, articles_df: DataFrame, source_states: dict[str, str]
    ) -> None:
        if not self.table.exists():
            self.table.replace(articles_df, source_states)
            return
        published_states = self.table.receipt().built_from
        changed_years = sorted(
            year
            for year in source_states | published_states
            if source_states.get(year) != published_states.get(year)
        )
        changed_df = articles_df.filter(
            coalesce("year", lit(NULL_PARTITION)).isin(changed_years)
        )
        self.table.replace(
            changed_df,
            source_states,
            [self.table.partition(year) for year in changed_years],
        )

    def _served(self) -> DataFrame:
        try:
            return self.table.spark.table(self.register())
        except (PySparkException, Py4JJavaError, InvalidInputError) as error:
            log.warning(
                "Could not register %s.%s; the data is at %s: %s",
                self.schema,
                self.name,
                self.table.path,
                error,
            )
            return self.articles()


def query_lake(spark: SparkSession, root: str, statement: str) -> DataFrame:
    """Register the table currently published under `root` as `gold.news_dataset` and run a SQL statement."""
    Gold(spark, root).register()
    return spark.sql(statement)


def compute_reconciliation_totals(articles_df: DataFrame) -> DataFrame:
    """Count records and characters by label and year, for reconciliation between layers."""
    return articles_df.groupBy("label", "year").agg(
        count("*").alias("records"),
        total("text_length").alias("text_chars"),
        total("title_length").alias("title_chars"),
    )
