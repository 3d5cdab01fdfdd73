"""Register stored tables in the Spark catalog so that SQL clients can query them."""

from presslake.errors import InvalidInputError
from presslake.sources import folders
from presslake.sources.store import StoredTable


def register_table(table: StoredTable, schema: str, name: str) -> str:
    """Register `table` as `schema.name`, replacing an existing registration.

    Only an external table is replaced, because dropping a managed one would delete its data.
    Returns the quoted, schema-qualified name.
    """
    spark = table.spark
    full_name = f"{_quote_identifier(schema)}.{_quote_identifier(name)}"
    schema_location = folders.qualify_path(spark, table.path).rpartition("/")[0]
    if not spark.catalog.databaseExists(_quote_identifier(schema)):
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema)} LOCATION {_quote_literal(schema_location)}"
        )
    if spark.catalog.tableExists(full_name):
        if spark.catalog.getTable(full_name).tableType != "EXTERNAL":
            raise InvalidInputError(
                f"{schema}.{name} exists and is not an external table."
            )
        spark.sql(f"DROP TABLE {full_name}")

    partition_columns = ", ".join(map(_quote_identifier, table.partition_by))
    spark.sql(
        f"CREATE TABLE {full_name} ({table.read().schema.toDDL()}) USING {table.file_format} "
        + (f"PARTITIONED BY ({partition_columns}) " if partition_columns else "")
        + f"LOCATION {_quote_literal(folders.qualify_path(spark, table.path))}"
    )
    if partition_columns:
        spark.catalog.recoverPartitions(full_name)
    return full_name


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
