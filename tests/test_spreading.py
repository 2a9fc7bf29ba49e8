"""Tests for how readings are partitioned across tasks as the input size grows."""

from pyspark.sql.functions import spark_partition_id

from skyledger.operators import rows
from skyledger.operators.readings import read_float_readings
from skyledger.schemas import FEED
from skyledger.sources.tables import Tables
from tests.builders import make_download, make_reading, write_tables


def test_partition_count_scales_with_input_size(spark, tmp_path, monkeypatch):
    base_partitions = rows.TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    files = [
        make_download(n, f"10m-{n}-20250115.json", [make_reading("2025-01-15 07:00")])
        for n in range(100 * base_partitions)
    ]
    feed_df = Tables(spark, write_tables(tmp_path, feed_files=files)).read("feed_files")
    monkeypatch.setattr(
        rows,
        "TASK_BYTES",
        (tmp_path / "feed_files.parquet").stat().st_size // (4 * base_partitions),
    )
    partition_sizes = (
        read_float_readings(feed_df, FEED, "10m")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert sum(size for _, size in partition_sizes) == len(files)
    assert max(size for _, size in partition_sizes) < 60


def test_unknown_input_size_falls_back_to_core_based_partition_count(spark):
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)], 1), "file_id BIGINT"
    )
    base_partitions = rows.TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    assert (
        rows.repartition_scan(unknown_size_df, "file_id").rdd.getNumPartitions()
        <= base_partitions
    )
