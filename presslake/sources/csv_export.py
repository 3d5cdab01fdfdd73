"""Write and read CSV exports with round-trip-safe options."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif

from presslake.sources.store import WriteReceipt, StoredTable

# Escape quotes by doubling rather than with backslashes, preserve surrounding whitespace, and set
# an explicit line separator so that carriage returns inside a value are not normalised.
LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "quoteAll": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str) -> WriteReceipt:
    """Overwrite the export at `path`. CSV cannot distinguish empty strings from nulls, so both read back as null."""
    string_columns = {
        name: nullif(name, lit("")) for name, dtype in df.dtypes if dtype == "string"
    }
    return _get_export_table(df.sparkSession, path).replace(
        df.withColumns(string_columns)
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest export at `path` using the schema it was written with."""
    return _get_export_table(spark, path).read()


def _get_export_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, file_format="csv", options=LOSSLESS_CSV_OPTIONS)
