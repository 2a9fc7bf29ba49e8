"""Streaming dew points, computed from temperature and humidity readings that arrive and are corrected independently."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ln, when
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators import readings
from skyledger.operators.rows import last_per_key
from skyledger.schemas import FEED, FILE_ORDER, HUMIDITY, TEMPERATURE
from skyledger.scratch import cached
from skyledger.sinks.day_table import DayTable
from skyledger.sinks.warehouse import Warehouse
from skyledger.streaming.ingest import TableReader
from skyledger.streaming.runner import start_stream

DEW_POINTS_SCHEMA = (
    "field STRING, ts TIMESTAMP, temperature DOUBLE, humidity DOUBLE, dew_point DOUBLE"
)
_INPUTS_SCHEMA = "field STRING, ts TIMESTAMP, element STRING, value DOUBLE, file_id BIGINT, pos BIGINT"

# Magnus formula coefficients over water, and the temperature range in °C for which they are valid.
MAGNUS_FACTOR, MAGNUS_DEGREES = 17.62, 243.12
COLDEST, WARMEST = -45.0, 60.0


def get_dew_points_table(warehouse: Warehouse) -> DayTable:
    """Return the dew points table."""
    return DayTable(
        warehouse.spark,
        warehouse.path("dew_points"),
        DEW_POINTS_SCHEMA,
        "ts",
        ("field", "ts"),
        hourly="true",
    )


def _compute_dew_points(readings_df: DataFrame) -> DataFrame:
    temperature = col("temperature")
    humidity = col("humidity")
    gamma = ln(humidity / 100) + MAGNUS_FACTOR * temperature / (
        MAGNUS_DEGREES + temperature
    )
    return (
        readings_df.groupBy("field", "ts")
        .agg(
            F.max(when(col("element") == TEMPERATURE, col("value"))).alias(
                "temperature"
            ),
            F.max(when(col("element") == HUMIDITY, col("value"))).alias("humidity"),
        )
        .filter(
            temperature.between(COLDEST, WARMEST) & (humidity > 0) & (humidity <= 100)
        )
        .withColumn("dew_point", MAGNUS_DEGREES * gamma / (MAGNUS_FACTOR - gamma))
    )


def start_dew_points(
    warehouse: Warehouse,
    feed: DataFrame,
    every: str | None = None,
    read_stations: TableReader | None = None,
) -> StreamingQuery:
    """Start a stream that maintains a dew point for each field and timestamp with in-range temperature and humidity.

    Both inputs are upserted into a table, and the hours affected by each micro-batch are recomputed.
    Either input can therefore arrive arbitrarily late, and a correction can retract a row. Stations come
    from the warehouse catalog unless `read_stations` is given.
    """
    key_cols = ("field", "ts", "element")
    inputs_table = DayTable(
        warehouse.spark,
        warehouse.path("dew_point_inputs"),
        _INPUTS_SCHEMA,
        "ts",
        key_cols,
        hourly="true",
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        stations_df = (
            read_stations() if read_stations else warehouse.catalog.read().stations
        )
        readings_df = readings.read_readings(
            readings.select_files(batch_df, FEED, "10m")
        ).filter(readings.is_float() & col("element").isin(TEMPERATURE, HUMIDITY))
        matched_df = readings.enrich_with_station(readings_df, stations_df).dropna(
            subset="field"
        )
        with cached(matched_df.select(*key_cols, "value", *FILE_ORDER)) as updates_df:
            affected_hours = inputs_table.merge(
                updates_df, FILE_ORDER, partial(last_per_key, order=FILE_ORDER)
            )
        get_dew_points_table(warehouse).recompute(
            affected_hours,
            _compute_dew_points(inputs_table.read_partitions(affected_hours)),
        )

    return start_stream(warehouse, "dew-points", feed, process_batch, every)
