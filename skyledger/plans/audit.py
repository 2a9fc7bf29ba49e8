"""Reconcile derived tables with the point store, and request recomputation of stale days.

The change feed records what jobs change in the store. It does not detect directories that were lost or restored
from a backup, or show which data is stale when a consumer lags. The audit recomputes each table from the store
and compares the results. Both sides are aggregated into a fixed number of checksums per day to avoid a join.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    explode,
    lit,
    nanvl,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from skyledger.analytics.store import daily_summary, hourly_summary
from skyledger.functions import clock
from skyledger.operators.rows import empty_dataframe, union_stored_and_new, union_all
from skyledger.plans import lines, rollups
from skyledger.schemas import SERIES_KEY
from skyledger.sinks.line_protocol import dated_lines
from skyledger.sinks.warehouse import Warehouse
from skyledger.streaming import derived, rain

STALE_DAYS_SCHEMA = "table_name STRING, day DATE, n_kept BIGINT, n_fresh BIGINT"
CHECKSUMS_PER_DAY = 4096
# Absolute and relative tolerances for floating-point differences caused by summation order.
ABSOLUTE_NOISE, RELATIVE_NOISE = 1e-6, 1e-12

_STATISTICS = (*SERIES_KEY, "n_points", "min_value", "max_value")


def _entries(
    stored: DataFrame,
    expected: DataFrame,
    day: Column,
    hash_columns: Sequence[str],
    amount: Column,
) -> DataFrame:
    """Union stored and expected rows, projected to `day`, a `checksum` of `hash_columns` and an `amount` to sum."""
    columns = (
        day.alias("day"),
        xxhash64(*hash_columns).alias("checksum"),
        amount.alias("amount"),
    )
    return union_stored_and_new(stored.select(*columns), expected.select(*columns))


def _hourly_rollup_entries(warehouse: Warehouse, points: DataFrame) -> DataFrame:
    hash_columns = *_STATISTICS, "hour_start", "earliest_value", "latest_value"
    stored = rollups.hourly_rollup(warehouse).read()
    return _entries(
        stored,
        hourly_summary(points),
        clock.utc_day("hour_start"),
        hash_columns,
        col("sum_value"),
    )


def _daily_rollup_entries(warehouse: Warehouse, points: DataFrame) -> DataFrame:
    stored = rollups.daily_rollup(warehouse).read()
    hash_columns = (*_STATISTICS, "first_ts", "last_ts")
    return _entries(
        stored, daily_summary(points), col("utc_day"), hash_columns, col("sum_value")
    )


def _rain_event_entries(warehouse: Warehouse, points: DataFrame) -> DataFrame:
    """Build an entry for every day an event spans, since a point on any of them can cause a mismatch."""
    days = explode(sequence(clock.utc_day("event_start"), clock.utc_day("event_end")))
    hash_columns = "field", "event_start", "event_end", "n_points", "peak_mm"
    return _entries(
        rain.rain_events(warehouse).read(),
        rain.events_of(points),
        days,
        hash_columns,
        col("total_mm"),
    )


def _daily_line_entries(warehouse: Warehouse, points: DataFrame) -> DataFrame:
    return _entries(
        lines.daily_lines(warehouse).read(),
        dated_lines(points),
        col("day"),
        ["line"],
        lit(0.0),
    )


_ENTRY_BUILDERS: dict[str, Callable[[Warehouse, DataFrame], DataFrame]] = {
    "hourly_rollup": _hourly_rollup_entries,
    "daily_rollup": _daily_rollup_entries,
    "rain_events": _rain_event_entries,
    "daily_lines": _daily_line_entries,
}


def _differing_days(entries: DataFrame) -> DataFrame:
    sign = when(col("is_stored"), -1).otherwise(1)
    # Sums that overflow the same way on both sides produce NaN, which is treated as no difference.
    amount_diff = F.abs(nanvl(F.sum(sign * col("amount")), lit(0.0)))
    tolerance = ABSOLUTE_NOISE + RELATIVE_NOISE * F.sum(F.abs("amount"))
    # Sums of 32-bit halves fit in 64 bits. Summing full checksums would need decimals, which are far slower.
    high_bits = shiftright("checksum", 32)
    low_bits = col("checksum").bitwiseAND(2**32 - 1)
    differs = (
        (F.sum(sign * high_bits) != 0)
        | (F.sum(sign * low_bits) != 0)
        | (amount_diff > tolerance)
    )
    counts = count_if("is_stored").alias("n_kept"), count_if(~col("is_stored")).alias(
        "n_fresh"
    )
    return (
        entries.groupBy("day", pmod("checksum", lit(CHECKSUMS_PER_DAY)))
        .agg(*counts, differs.alias("differs"))
        .groupBy("day")
        .agg(
            F.sum("n_kept").alias("n_kept"),
            F.sum("n_fresh").alias("n_fresh"),
            bool_or("differs").alias("differs"),
        )
        .filter("differs")
        .drop("differs")
    )


def find_stale_days(warehouse: Warehouse) -> DataFrame:
    """Return the days on which each derived table differs from the store, with actual and expected row counts.

    The store is scanned once per table. The result is empty if there are no derived tables or all are up to date.
    """
    points = warehouse.points.read()
    mismatches = (
        _differing_days(_ENTRY_BUILDERS[name](warehouse, points)).withColumn(
            "table_name", lit(name)
        )
        for name in derived.kept_tables(warehouse)
    )
    return union_all(empty_dataframe(warehouse.spark, STALE_DAYS_SCHEMA), *mismatches)


def request_repair(warehouse: Warehouse, stale_days: DataFrame) -> list[date]:
    """Publish the days from `find_stale_days` to the change feed, and return them.

    Each table's own consumer then recomputes those days, so every table keeps a single writer.
    """
    days = sorted(day for (day,) in stale_days.select("day").distinct().collect())
    warehouse.changes.touch("repair", days)
    return days
