"""Helpers for reading a text corpus's input tables and materializing intermediate results."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skyledger.scratch import materialize, scratch_scope, new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A Parquet file of this size often has a single row group, which only one task can read.
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `NAME.parquet`, repartitioning across all cores if it consists of only a few small files."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    num_cores = spark.sparkContext.defaultParallelism
    num_files = len(df.inputFiles())
    size_bytes = df._jdf.queryExecution().analyzed().stats().sizeInBytes()
    return (
        df.repartition(num_cores)
        if 2 * num_files <= num_cores and size_bytes <= num_files * _ROW_GROUP_BYTES
        else df
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_table(rows: DataFrame, label: str, **options: str) -> DataFrame:
    """Materialize `rows` in the shared scratch directory and let Spark clean up the upstream shuffle files.

    The shuffle files are never read again, and some are as large as the corpus.
    """
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows, label, **options)


def materialize_stage(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of `compute`, then delete the intermediate tables it created."""
    path = new_scratch_path(spark, label)
    with scratch_scope(spark):
        df = compute()
        with _shuffle_cleanup_enabled(spark):
            df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
