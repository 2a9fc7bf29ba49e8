"""Intermediate results that survive the loss of an executor."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_DEFAULT_ROOT_SETTING = "spark.skyledger.scratch.dir"
# Paths allocated in the innermost `scratch_scope` block. Each streaming thread has its own list.
_scratch_paths: ContextVar[list[str]] = ContextVar("made")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Name a new folder under `spark.checkpoint.dir`, which every executor can reach."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(
        _DEFAULT_ROOT_SETTING, sc.getCheckpointDir()
    )
    if not root:
        if not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
        root = sc.getCheckpointDir()
    path = f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    _scratch_paths.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, even after an error, delete only the intermediate tables created in this block.

    DataFrames built in the block may read those tables, so write their results before it exits.
    """
    paths: list[str] = []
    token = _scratch_paths.set(paths)
    try:
        yield
    finally:
        _scratch_paths.reset(token)
        for path in paths:
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(
                spark._jsparkSession.sessionState().newHadoopConf()
            ).delete(hadoop_path, True)


@contextmanager
def default_scratch_root(spark: SparkSession, folder: str) -> Iterator[None]:
    """Use `folder` for the length of a block, unless `spark.checkpoint.dir` is set."""
    spark.conf.set(_DEFAULT_ROOT_SETTING, folder)
    try:
        yield
    finally:
        spark.conf.unset(_DEFAULT_ROOT_SETTING)


def materialize(rows: DataFrame, label: str, **options: str) -> DataFrame:
    """Write `rows` to shared scratch storage and read them back, passing `options` to the Parquet writer.

    This truncates the lineage and gives the optimizer accurate size statistics for planning later joins.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the context exits. Lost partitions are recomputed from the lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
