"""File utilities for any file system that Spark supports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyforge.runtime import create_local_df


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_status(spark: SparkSession, pattern: str) -> list:
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return list(fs.globStatus(hadoop_path) or ())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory. Raise if `target` already exists, to avoid overwriting data."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not (fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)):
        raise OSError(f"could not move {source} to {target}")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    return bool(_glob_status(spark, path))


def is_write_complete(spark: SparkSession, table_path: str) -> bool:
    """Return whether `table_path` contains a `_SUCCESS` marker."""
    return exists(spark, f"{table_path}/_SUCCESS")


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    return sorted(
        status.getPath().toString() for status in _glob_status(spark, pattern)
    )


def list_complete_tables(spark: SparkSession, pattern: str) -> list[str]:
    """List the directories that match `pattern` and contain a `_SUCCESS` marker."""
    return [
        marker.removesuffix("/_SUCCESS")
        for marker in glob(spark, f"{pattern}/_SUCCESS")
    ]


def read_parquet_dirs(
    spark: SparkSession, paths: list[str], schema: StructType | str
) -> DataFrame:
    """Read the given Parquet directories, or return an empty DataFrame if there are none."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_local_df(spark, [], schema)
    )


def read_complete_tables(spark: SparkSession, pattern: str, schema: str) -> DataFrame:
    """Read the Parquet directories that match `pattern`, skipping partial writes from interrupted jobs."""
    return read_parquet_dirs(spark, list_complete_tables(spark, pattern), schema)
