"""File utilities built on the Hadoop FileSystem API, so they work with any path Spark can read."""

import json
import re

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute path with its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files at or under `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return the modification time of `path` in epoch milliseconds."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def count_row_groups(spark: SparkSession, file_uri: str) -> int:
    """Return a Parquet file's row group count, which limits read parallelism, or 1 for other formats."""
    if not file_uri.endswith(".parquet"):
        return 1
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(
        _get_jvm_class(spark, "java.net.URI")(file_uri)
    )
    footer = _get_jvm_class(
        spark, "org.apache.parquet.hadoop.ParquetFileReader"
    ).readFooter(_get_hadoop_conf(spark), hadoop_path)
    return footer.getBlocks().size()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` matches literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """List the entry names in a small folder, or return an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        [child.getPath().getName() for child in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def read_json(spark: SparkSession, path: str) -> dict:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def create_json_atomically(spark: SparkSession, path: str, content: dict) -> None:
    """Create a small JSON file atomically by writing a staging file and renaming it."""
    fs, staging_path = _get_filesystem_and_path(spark, f"{path}.pending")
    stream = fs.create(staging_path, False)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()
    move(spark, f"{path}.pending", path)


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not create {path}.")


def create_temp_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted on application exit. Raise if `path` already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not create {path}.")
    fs.deleteOnExit(hadoop_path)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or folder to `target`, which must not already exist."""
    (fs, source_path), (_, target_path) = _get_filesystem_and_path(
        spark, path
    ), _get_filesystem_and_path(spark, target)
    if fs.exists(target_path) or not (
        fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)
    ):
        raise OSError(f"Could not move {path} to {target}.")


def delete_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only for folders created by the running application."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(_get_hadoop_conf(spark)), hadoop_path


def _get_hadoop_conf(spark: SparkSession):
    return spark._jsc.hadoopConfiguration()


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)
