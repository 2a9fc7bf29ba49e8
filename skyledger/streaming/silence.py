"""Alerts for stations that have stopped reporting.

The `station_status` table records each station's latest reading time as of each of its deliveries and
the start of each day; a row with a null station marks a run. Because every day starts with a full state
snapshot, a batch only needs to look back one day, regardless of history length. A late-arriving file
can also retract alerts on later days. Those days are recomputed only for the stations in that file, and
rewritten only if their rows change.
"""

from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lead,
    lit,
    sequence,
    timestamp_micros,
)
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions import clock
from skyledger.operators.readings import read_float_readings
from skyledger.operators.rows import semi_join, union_all
from skyledger.schemas import FEED
from skyledger.scratch import cached
from skyledger.sinks.day_table import DayTable
from skyledger.sinks.warehouse import Warehouse
from skyledger.streaming.runner import start_stream

STATUS_SCHEMA = "wsi STRING, as_of TIMESTAMP, last_ts TIMESTAMP"
ALERTS_SCHEMA = "run_at TIMESTAMP, wsi STRING, last_ts TIMESTAMP, silent_minutes BIGINT"
SILENCE_THRESHOLD = 90 * clock.MINUTE


def silence_alerts(warehouse: Warehouse) -> DayTable:
    """Return the alerts table, which has one row per run and silent station."""
    return DayTable(
        warehouse.spark,
        warehouse.path("silence_alerts"),
        ALERTS_SCHEMA,
        "run_at",
        ("run_at", "wsi"),
    )


def _get_last_reading_times(files_df: DataFrame) -> DataFrame:
    as_of = col("fetched_at").alias("as_of")
    readings_df = read_float_readings(files_df, FEED, "10m").filter(
        col("ts") <= col("fetched_at")
    )
    events_df = union_all(
        readings_df.select("wsi", as_of, "ts"), files_df.select(as_of)
    )
    return events_df.groupBy("wsi", "as_of").agg(F.max("ts").alias("last_ts"))


def _build_day_start_rows(status_df: DataFrame, days: list[date]) -> DataFrame:
    """Build a row for each station in `status_df` at the start of each day in `days`."""
    day_starts = lit([clock.as_utc(day) for day in days]).cast("array<timestamp>")
    return (
        status_df.select("wsi")
        .dropna()
        .distinct()
        .withColumn("as_of", explode(day_starts))
    )


def _compute_running_status(target_df: DataFrame, lookback_df: DataFrame) -> DataFrame:
    """Return `target_df` with `last_ts` set to each station's running maximum over `target_df` and `lookback_df`."""
    running_window = Window.partitionBy("wsi").orderBy("as_of")
    return (
        union_all(target_df.withColumn("is_own", lit(True)), lookback_df)
        .withColumn("last_ts", F.max("last_ts").over(running_window))
        .filter(col("is_own") & (col("wsi").isNull() | col("last_ts").isNotNull()))
        .distinct()
    )


def _build_alerts(status_df: DataFrame, threshold_micros: int) -> DataFrame:
    """Range-join each station's silent intervals to the runs within them, using the hour as the join key."""

    def get_hour_index(ts: Column | str) -> Column:
        return clock.slot_index(ts, clock.HOUR)

    runs_df = status_df.filter(col("wsi").isNull()).select(
        get_hour_index("as_of").alias("hour"), col("as_of").alias("run_at")
    )
    day_index = clock.slot_index("as_of", clock.DAY)
    next_as_of = lead("as_of").over(
        Window.partitionBy("wsi", day_index).orderBy("as_of")
    )
    silent_from = greatest("as_of", clock.add_duration("last_ts", threshold_micros + 1))
    silent_to = clock.add_duration(
        coalesce(next_as_of, timestamp_micros((day_index + 1) * clock.DAY)), -1
    )
    return (
        status_df.filter(col("wsi").isNotNull())
        .withColumns({"silent_from": silent_from, "silent_to": silent_to})
        .filter(col("silent_from") <= col("silent_to"))
        .withColumn(
            "hour",
            explode(
                sequence(get_hour_index("silent_from"), get_hour_index("silent_to"))
            ),
        )
        .join(runs_df, "hour")
        .filter(col("run_at").between(col("silent_from"), col("silent_to")))
        .withColumn(
            "silent_minutes", floor(clock.elapsed("last_ts", "run_at") / clock.MINUTE)
        )
    )


def start_silence_alerts(
    warehouse: Warehouse,
    feed: DataFrame,
    every: str | None = None,
    tolerated: int = SILENCE_THRESHOLD,
) -> StreamingQuery:
    """Start a stream that records, for each run, the stations whose latest reading is older than `tolerated`."""
    status_table = DayTable(
        warehouse.spark,
        warehouse.path("station_status"),
        STATUS_SCHEMA,
        "as_of",
        ("wsi", "as_of"),
    )
    alerts_table = silence_alerts(warehouse)

    def update_status_and_alerts(updates_df: DataFrame, batch_days: list[date]) -> None:
        all_days = sorted({*status_table.stored_days(), *batch_days})
        later_days = [
            day for day in all_days if day > batch_days[0] and day not in batch_days
        ]

        def read_affected_rows(table: DayTable) -> DataFrame:
            return table.read_days(batch_days).unionByName(
                semi_join(table.read_days(later_days), updates_df, ["wsi"])
            )

        lookback_df = status_table.read_days(
            [prev_day for prev_day, day in pairwise(all_days) if day in batch_days]
        )
        existing_df = read_affected_rows(status_table)
        combined_df = union_all(existing_df, updates_df)
        target_df = union_all(
            combined_df,
            _build_day_start_rows(union_all(combined_df, lookback_df), batch_days),
            _build_day_start_rows(updates_df, later_days),
        )
        status_table.revise(
            existing_df, _compute_running_status(target_df, lookback_df)
        )
        later_runs_df = status_table.read_days(later_days).filter(col("wsi").isNull())
        alerts_table.revise(
            read_affected_rows(alerts_table),
            _build_alerts(
                union_all(read_affected_rows(status_table), later_runs_df), tolerated
            ),
        )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(_get_last_reading_times(batch_df)) as updates_df:
            if batch_days := status_table.days_of(updates_df):
                update_status_and_alerts(updates_df, batch_days)

    return start_stream(warehouse, "silence-alerts", feed, process_batch, every)
