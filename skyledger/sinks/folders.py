"""File and directory helpers for any Hadoop-compatible file system."""

from contextlib import closing
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.rows import empty_dataframe


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted."""
    fs, glob_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(glob_path) or []
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent directories."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_bytes(spark: SparkSession, path: str, offset: int, length: int) -> bytes:
    """Read up to `length` bytes from a file, starting at `offset`. Intended for small reads."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        stream.seek(offset)
        return bytes(stream.readNBytes(length))


def rename_if_absent(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target` unless `target` exists. Never overwrites or deletes anything."""
    fs, target_path = _get_fs_and_path(spark, target)
    if not fs.exists(target_path):
        fs.mkdirs(target_path.getParent())
        if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
            raise OSError(f"could not rename {source} to {target}")


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    if not glob_paths(spark, path):
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(path)
