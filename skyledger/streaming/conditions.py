"""Streaming tables built from the feed, covering all stations, including those missing from the catalog."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions import clock
from skyledger.operators.readings import read_float_readings
from skyledger.operators.rows import last_per_key
from skyledger.schemas import FEED, FILE_ORDER
from skyledger.scratch import cached
from skyledger.sinks import editions
from skyledger.sinks.day_table import DayTable
from skyledger.sinks.folders import read_parquet_or_empty
from skyledger.sinks.warehouse import Warehouse
from skyledger.streaming.runner import start_stream

LATEST_READINGS_SCHEMA = (
    "wsi STRING, element STRING, ts TIMESTAMP, value DOUBLE, fetched_at TIMESTAMP"
)
FEED_READINGS_SCHEMA = (
    "wsi STRING, element STRING, ts TIMESTAMP, value DOUBLE, file_id BIGINT, pos BIGINT"
)
HOURLY_STATISTICS_SCHEMA = (
    "wsi STRING, element STRING, hour_start TIMESTAMP, n_readings BIGINT, "
    "min_value DOUBLE, max_value DOUBLE, mean_value DOUBLE"
)

_SENSOR_KEY = ("wsi", "element")


def read_latest_readings(warehouse: Warehouse) -> DataFrame:
    """Read the current version of the latest readings table."""
    version_path = editions.get_current_version_path(
        warehouse.spark, warehouse.path("latest_readings")
    )
    return read_parquet_or_empty(warehouse.spark, version_path, LATEST_READINGS_SCHEMA)


def start_latest_readings(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains the latest value per station and element, ignoring future-dated readings.

    State is bounded at one row per sensor, so no watermark is needed and late data is never dropped.
    """
    readings_df = (
        read_float_readings(feed, FEED, "10m")
        .filter(col("ts") <= col("fetched_at"))
        .select(*_SENSOR_KEY, "ts", "value", "fetched_at", *FILE_ORDER)
    )
    latest_df = last_per_key(readings_df, _SENSOR_KEY, ["ts", *FILE_ORDER]).drop(
        *FILE_ORDER
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with editions.stage_next_version(
            warehouse.spark, warehouse.path("latest_readings")
        ) as staging_path:
            batch_df.write.parquet(staging_path, mode="overwrite")

    return start_stream(
        warehouse, "latest-readings", latest_df, process_batch, every, "complete"
    )


def get_hourly_statistics_table(warehouse: Warehouse) -> DayTable:
    """Return the hourly statistics table maintained by the stream."""
    path = warehouse.path("hourly_statistics")
    return DayTable(
        warehouse.spark,
        path,
        HOURLY_STATISTICS_SCHEMA,
        "hour_start",
        (*_SENSOR_KEY, "hour_start"),
        hourly="true",
    )


def start_hourly_statistics(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains hourly count, min, max and mean per sensor, using each reading's latest version.

    A correction can arrive at any time and retract a min or max, which bounded streaming state cannot
    handle. Instead, readings are upserted into a table and the affected hours are recomputed.
    """
    path = warehouse.path("feed_readings")
    readings_table = DayTable(
        warehouse.spark,
        path,
        FEED_READINGS_SCHEMA,
        "ts",
        (*_SENSOR_KEY, "ts"),
        hourly="true",
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        updates_df = read_float_readings(batch_df, FEED, "10m").select(
            *_SENSOR_KEY, "ts", "value", *FILE_ORDER
        )
        with cached(updates_df):
            affected_hours = readings_table.merge(
                updates_df, FILE_ORDER, partial(last_per_key, order=FILE_ORDER)
            )
        get_hourly_statistics_table(warehouse).replace(
            readings_table.read_partitions(affected_hours)
            .groupBy(*_SENSOR_KEY, clock.hour_start("ts").alias("hour_start"))
            .agg(
                count("*").alias("n_readings"),
                F.min("value").alias("min_value"),
                F.max("value").alias("max_value"),
                avg("value").alias("mean_value"),
            )
        )

    return start_stream(warehouse, "hourly-statistics", feed, process_batch, every)
