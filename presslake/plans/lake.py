"""Queries that move articles through the lake, from the landing zone to the gold table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from presslake.jobs.bronze import BronzeFiles, BronzeRecords
from presslake.jobs.gold import Gold, query_lake
from presslake.jobs.lake import DataLake
from presslake.jobs.landing import LandingCursor
from presslake.jobs.silver import ORIGIN_MERGED, SilverLayer
from presslake.operators.exploration import with_derived_columns
from presslake.operators.uploads import get_latest_files
from presslake.schemas import CLASS_TABLES, CURATED_COLUMNS
from presslake.session import new_work_folder
from presslake.sources.csv_export import export_csv, read_export
from presslake.sources.landing import read_upload_parts
from presslake.sources.tables import (
    validate_table_columns,
    read_articles,
    read_table,
    stream_table,
)
from presslake.streaming.landing import watch_landing_zone
from presslake.streaming.silver import keep_silver_current

ARTICLES_PER_LABEL = (
    "SELECT label, count(*) AS count FROM gold.news_dataset GROUP BY label"
)


def build_silver(spark: SparkSession, data_dir: str, root: str) -> SilverLayer:
    """Validate the columns of the class tables and subject map, then build the silver layer under `root`."""
    validate_table_columns(spark, data_dir, *CLASS_TABLES.values(), "subject_map")
    silver = SilverLayer(spark, root)
    silver.build(
        read_articles(spark, data_dir), read_table(spark, data_dir, "subject_map")
    )
    return silver


def landing_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll the landing zone once and return one ingest request per unprocessed file name."""
    cursor = LandingCursor(spark, new_work_folder(spark, "landing"))
    cursor.begin(read_table(spark, data_dir, "processed_files"))
    return cursor.poll(read_table(spark, data_dir, "landing_files"))


def landing_watch_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available uploads and return an ingest request for the first upload of each new file name."""
    root = new_work_folder(spark, "landing")
    processed_files = read_table(spark, data_dir, "processed_files")
    watch_landing_zone(
        stream_table(spark, data_dir, "landing_files"), root, processed_files
    ).awaitTermination()
    return LandingCursor(spark, root).requests().drop("etag", "is_correction")


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy every readable landing file to bronze and return the manifest."""
    bronze = BronzeFiles(spark, new_work_folder(spark, "bronze"))
    bronze.ingest(read_table(spark, data_dir, "landing_files"))
    return bronze.manifest.read()


def bronze_read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled, well-formed records from the landed class files."""
    return _ingest_landed_records(
        spark, data_dir, new_work_folder(spark, "bronze")
    ).articles()


def bronze_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the landed class files that were rejected or contain malformed records, with the reasons."""
    return _ingest_landed_records(
        spark, data_dir, new_work_folder(spark, "bronze")
    ).problems()


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the two class tables into silver and return the written table."""
    return build_silver(spark, data_dir, new_work_folder(spark, "silver")).articles()


def silver_merge_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed records into silver and return the table, with new rows flagged as `inserted`."""
    root = new_work_folder(spark, "silver")
    silver = build_silver(spark, data_dir, root)
    landed_articles = _ingest_landed_records(spark, data_dir, root).articles()
    silver.merge(landed_articles, read_table(spark, data_dir, "subject_map"))
    return silver.table.read().select(
        *CURATED_COLUMNS, (col("origin") == ORIGIN_MERGED).alias("inserted")
    )


def silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available rows from both class tables into silver and return the table."""
    root = new_work_folder(spark, "silver")
    article_stream = read_articles(spark, data_dir, stream_table)
    keep_silver_current(
        article_stream, read_table(spark, data_dir, "subject_map"), root
    ).awaitTermination()
    return SilverLayer(spark, root).articles().select(*CURATED_COLUMNS)


def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver as `gold.news_dataset` and return its totals per label and year."""
    root = new_work_folder(spark, "gold")
    gold = Gold(spark, root)
    gold.publish(build_silver(spark, data_dir, root))
    return gold.reconciliation.read()


def gold_sql_query(
    spark: SparkSession, data_dir: str, statement: str = ARTICLES_PER_LABEL
) -> DataFrame:
    """Publish gold, unregister it to simulate a new session, and run `statement` using only the lake root."""
    root = new_work_folder(spark, "gold")
    gold = Gold(spark, root)
    gold.publish(build_silver(spark, data_dir, root))
    spark.sql(f"DROP TABLE {gold.register()}")
    return query_lake(spark, root, statement)


def lake_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all lake layers from the landed files and return the gold table."""
    lake = DataLake(
        spark,
        new_work_folder(spark, "lake"),
        read_table(spark, data_dir, "subject_map"),
    )
    lake.refresh(read_table(spark, data_dir, "landing_files"))
    return lake.gold.articles().select(*CURATED_COLUMNS)


def processed_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw articles and their derived columns to CSV, then read the export back."""
    path = new_work_folder(spark, "export")
    export_csv(with_derived_columns(read_articles(spark, data_dir)), path)
    return read_export(spark, path)


def _ingest_landed_records(
    spark: SparkSession, data_dir: str, root: str
) -> BronzeRecords:
    records = BronzeRecords(spark, root)
    files = get_latest_files(read_table(spark, data_dir, "landing_files"))
    records.extract(read_upload_parts(files).withColumn("delivery", lit(1)))
    return records
