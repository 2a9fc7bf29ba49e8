"""Tests for how DayTable writes partition rows across tasks."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, timestamp_seconds

from skyledger.operators.rows import last_per_key
from skyledger.sinks import day_table
from skyledger.sinks.day_table import DayTable
from tests.builders import list_data_files


def test_merge_assigns_one_task_per_equal_sized_hour_in_single_shuffle(
    spark, tmp_path, capsys
):
    num_hours = 2 * spark.sparkContext.defaultParallelism
    partition_sizes = []
    readings = DayTable(
        spark,
        str(tmp_path / "readings"),
        "id BIGINT, ts TIMESTAMP",
        "ts",
        ("id", "ts"),
        hourly="true",
    )

    def deduplicate(partitioned_df, key_cols):
        partition_sizes.extend(
            size
            for _, size in partitioned_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        deduped_df = last_per_key(partitioned_df, key_cols, ["is_stored"])
        deduped_df.explain()
        return deduped_df

    incoming_df = spark.range(50 * num_hours).withColumn(
        "ts", timestamp_seconds(col("id") % num_hours * 3600)
    )
    readings.merge(incoming_df, ["id"], deduplicate)
    assert partition_sizes == [50] * num_hours
    assert capsys.readouterr().out.count("Exchange") == 1
    assert readings.read().count() == 50 * num_hours


def test_initialize_splits_large_hour_into_size_bounded_tasks(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(day_table, "MOST_TASK_ROWS", 1000)
    points_df = spark.range(12_000).selectExpr(
        "'T' measurement", "id field", "timestamp_seconds(0) ts", "1.5 value"
    )
    warehouse.points.initialize(points_df)
    files = list_data_files(warehouse.path("points"))
    rows_per_task = Counter()
    for file in files:
        rows_per_task[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    assert rows_per_task.total() == 12_000 and max(rows_per_task.values()) < 1200
    assert all("replaced_value" in pq.read_schema(file).names for file in files)


@pytest.mark.parametrize(
    ("year", "period_type"), [("2024", "int"), ("1000", "int"), ("0999", "string")]
)
def test_period_sorts_as_int_unless_partition_value_needs_zero_padding(
    spark, tmp_path, year, period_type
):
    readings = DayTable(
        spark, str(tmp_path / "readings"), "id BIGINT, ts TIMESTAMP", "ts", ("id", "ts")
    )
    dtypes = {}

    def deduplicate(partitioned_df, key_cols):
        dtypes.update(partitioned_df.dtypes)
        return last_per_key(partitioned_df, key_cols, ["is_stored"])

    df = spark.range(3).withColumn(
        "ts", lit(f"{year}-03-15T10:00:00Z").cast("timestamp")
    )
    readings.overwrite(df.filter("id < 2"), count_first=True)
    readings.merge(df.filter("id > 0"), ["id"], deduplicate)
    assert dtypes["period"] == period_type
    assert [path.name for path in (tmp_path / "readings").glob("period=*")] == [
        f"period={year}03"
    ]
    assert sorted(readings.read().select("id", "period").collect()) == [
        (i, f"{year}03") for i in range(3)
    ]
