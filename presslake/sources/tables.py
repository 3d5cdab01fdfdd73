"""Readers for the input tables, stored as `<name>.parquet` files or folders in a single data directory."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from presslake.errors import InvalidInputError, MissingInputError
from presslake.schemas import CLASS_TABLES, TABLE_SCHEMAS
from presslake.session import run_concurrently
from presslake.sources import folders

MAX_BYTES_PER_BATCH = 64 * 1024**3

TableReader = Callable[[SparkSession, str, str], DataFrame]


def get_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of the table `name`. Raise if it is missing."""
    path = f"{str(data_dir).rstrip('/')}/{name}.parquet"
    if not folders.exists(spark, path):
        raise MissingInputError(
            f"The input table {name} is missing: there is nothing at {path}."
        )
    return path


def fingerprint_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Fingerprint the table `name` by path, size and modification time to detect changes."""
    path = folders.qualify_path(spark, get_table_path(spark, data_dir, name))
    return f"{path}, {folders.size_in_bytes(spark, path)} bytes, changed at {folders.get_modification_time(spark, path)}"


def require_columns(df: DataFrame, columns: Iterable[str], input_name: str) -> None:
    """Raise if `df` is missing any of `columns`, using `input_name` in the error message."""
    missing_cols = [name for name in columns if name not in df.columns]
    if missing_cols:
        raise InvalidInputError(
            f"{input_name} lacks the column(s) {', '.join(missing_cols)}."
        )


def validate_table_columns(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Raise if a table is missing declared columns, which a read would silently fill with nulls."""

    def validate_table(name: str) -> None:
        df = spark.read.parquet(get_table_path(spark, data_dir, name))
        require_columns(
            df, StructType.fromDDL(TABLE_SCHEMAS[name]).names, f"The input table {name}"
        )

    run_concurrently(spark, (partial(validate_table, name) for name in names))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(spark, data_dir, name)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table's existing and new files in size-limited micro-batches."""
    escaped_path = folders.escape_glob(get_table_path(spark, data_dir, name))
    # A streaming source must be a folder or a glob, and this glob also matches a single file.
    pattern = f"{escaped_path.removesuffix('parquet')}{{parquet}}"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
    return reader.option("maxFileAge", "36500d").parquet(pattern)


def union_classes(dfs_by_label: Mapping[int, DataFrame]) -> DataFrame:
    """Union the per-class DataFrames, adding each one's key as the `label` column."""
    labelled_dfs = (
        df.withColumn("label", lit(label)) for label, df in dfs_by_label.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def read_articles(
    spark: SparkSession, data_dir: str, reader: TableReader = read_table
) -> DataFrame:
    """Read and label the raw rows of both class tables. Pass `stream_table` as `reader` to get a stream."""
    return union_classes(
        {label: reader(spark, data_dir, name) for label, name in CLASS_TABLES.items()}
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings or results whose size is known to the optimizer."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
