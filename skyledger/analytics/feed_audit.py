"""Audit reports on the hourly feed: run history, missed readings, latency and revisions between fetches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lag,
    lit,
    max_by,
    median,
    sequence,
    struct,
    timestamp_micros,
    when,
)

from skyledger.functions import clock
from skyledger.operators.readings import is_admitted_hourly, read_float_readings
from skyledger.schemas import FEED

_READING_KEY = ("wsi", "element", "ts")


def schedule(feed: DataFrame) -> DataFrame:
    """Return run counts and processing windows for every hour from the first fetch to the last."""
    fetches = feed.select(
        clock.slot_index("fetched_at", clock.HOUR).alias("hour"),
        "fetched_at",
        "file_id",
    )
    runs = fetches.groupBy("hour").agg(
        count_distinct("fetched_at").alias("n_runs"),
        count_distinct("file_id").alias("n_files"),
    )
    hours = fetches.agg(explode(sequence(F.min("hour"), F.max("hour"))).alias("hour"))
    window_start, window_end = clock.previous_hour_bounds("run_hour")
    previous_month = clock.previous_month("run_hour")
    month_start, month_end = clock.month_bounds(previous_month)
    return (
        hours.join(runs, "hour", "left")
        .fillna(0, ["n_runs", "n_files"])
        .withColumn("run_hour", timestamp_micros(col("hour") * clock.HOUR))
        .select(
            "run_hour",
            "n_runs",
            "n_files",
            window_start.alias("window_start"),
            window_end.alias("window_end"),
            clock.feed_date("run_hour").alias("feed_date"),
            clock.period_of(previous_month).alias("previous_period"),
            month_start.alias("month_start"),
            month_end.alias("month_end"),
            clock.refresh_due("run_hour").alias("refresh_due"),
        )
    )


def _target_hours(feed: DataFrame) -> DataFrame:
    """Return the distinct hours covered by a run. Each run targets the hour before its fetch."""
    hour = clock.slot_index("fetched_at", clock.HOUR) - 1
    return feed.select(hour.alias("hour"), lit(True).alias("had_run")).distinct()


def never_admitted(feed: DataFrame) -> DataFrame:
    """Return feed readings between the first and last target hour that no run ingested, with the reason."""
    target_hours = _target_hours(feed)
    hour_range = target_hours.agg(
        struct(F.min("hour").alias("first"), F.max("hour").alias("last"))
    ).scalar()
    reason = (
        when(
            clock.offset_in_slot("ts", clock.HOUR) > clock.ADMISSION_WINDOW,
            "outside_window",
        )
        .when(col("had_run"), "not_delivered")
        .otherwise("no_run")
    )
    return (
        read_float_readings(feed, FEED, "10m")
        .groupBy(*_READING_KEY)
        .agg(
            F.min("fetched_at").alias("first_seen"),
            bool_or(is_admitted_hourly()).alias("admitted"),
        )
        .withColumn("hour", clock.slot_index("ts", clock.HOUR))
        .filter(
            ~col("admitted")
            & col("hour").between(hour_range["first"], hour_range["last"])
        )
        .join(target_hours, "hour", "left")
        .select(*_READING_KEY, "first_seen", reason.alias("reason"))
    )


def latency(feed: DataFrame) -> DataFrame:
    """Summarize each station's latency from event time to first fetch, and count its late-arriving readings.

    A reading is late if it arrived after the run for its hour. If that run was missed, the delay is not
    attributed to the station: the reading counts under `n_missed_run` and is excluded from latency statistics.
    Readings timestamped before the first target hour or after their fetch are ignored, as no run was due to load them.
    """
    target_hours = _target_hours(feed)
    is_overdue = clock.slot_index("first_seen", clock.HOUR) > col("hour") + 1
    is_missed_run = is_overdue & col("had_run").isNull()
    latency_minutes = when(
        ~is_missed_run, floor(clock.elapsed("ts", "first_seen") / clock.MINUTE)
    )
    return (
        read_float_readings(feed, FEED, "10m")
        .filter(col("ts") <= col("fetched_at"))
        .groupBy(*_READING_KEY)
        .agg(F.min("fetched_at").alias("first_seen"))
        .withColumn("hour", clock.slot_index("ts", clock.HOUR))
        .filter(col("hour") >= target_hours.agg(F.min("hour")).scalar())
        .join(target_hours, "hour", "left")
        .groupBy("wsi")
        .agg(
            count("*").alias("n_readings"),
            count_if(is_overdue & ~is_missed_run).alias("n_late"),
            count_if(is_missed_run).alias("n_missed_run"),
            median(latency_minutes).alias("median_minutes"),
            F.max(latency_minutes).alias("max_minutes"),
        )
    )


def revisions(feed: DataFrame) -> DataFrame:
    """Return one row for each change in a reading's value between consecutive files that contain it."""
    version_window = Window.partitionBy("ts", "wsi", "element").orderBy("file_id")
    return (
        read_float_readings(feed, FEED, "10m")
        .groupBy(*_READING_KEY, "file_id", "fetched_at")
        .agg(max_by("value", "pos").alias("new_value"))
        .withColumns(
            {
                "previous_file_id": lag("file_id").over(version_window),
                "old_value": lag("new_value").over(version_window),
            }
        )
        .filter(col("old_value") != col("new_value"))
        .select(
            *_READING_KEY,
            "file_id",
            "fetched_at",
            "previous_file_id",
            "old_value",
            "new_value"
        )
    )
