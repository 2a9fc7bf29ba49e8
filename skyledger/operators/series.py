"""Order-dependent operators on time series.

One station can hold a third of all points, so windows over points are partitioned by time block to
avoid skew. Operators with a bounded range replicate points near a block boundary into the adjacent
block; those with an unbounded range merge results across block boundaries in a small second step.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bool_or,
    call_function,
    coalesce,
    col,
    explode,
    inline_outer,
    lag,
    lead,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from skyledger.functions import clock
from skyledger.operators.rows import with_column_evaluated_once
from skyledger.schemas import DAILY_RAIN, SERIES_KEY

BLOCK_WIDTH = clock.DAY


def with_overlapping_blocks(
    points: DataFrame, behind: int = 0, ahead: int = 0, width: int = BLOCK_WIDTH
) -> DataFrame:
    """Add `block`, replicating points so each block covers its lookback and lookahead. `own` marks the originals."""
    first_block = clock.slot_index(clock.add_duration("ts", -ahead), width)
    last_block = clock.slot_index(clock.add_duration("ts", behind), width)
    blocks = points.withColumn("block", explode(sequence(first_block, last_block)))
    return blocks.withColumn("own", col("block") == clock.slot_index("ts", width))


def with_surrounding_values(
    points: DataFrame, series_keys: Sequence[str], count: int, reach: int
) -> DataFrame:
    """Add `around`: the sorted values of up to `count` points on each side, within `reach` microseconds."""
    block_window = Window.partitionBy(*series_keys, "block").orderBy("micros")

    def value_at(offset: int) -> Column:
        in_range = (
            F.abs(lead("micros", offset).over(block_window) - col("micros")) <= reach
        )
        return when(in_range, lead("value", offset).over(block_window)).otherwise(
            math.inf
        )

    values = array(*(value_at(offset) for offset in range(-count, count + 1) if offset))
    return (
        with_overlapping_blocks(points, behind=reach, ahead=reach)
        .withColumn("micros", unix_micros("ts"))
        .withColumn("values", values)
        .filter("own")
        # Infinity is the sentinel for a missing value; unlike null, it can be removed in generated code.
        .transform(
            with_column_evaluated_once,
            "around",
            sort_array(array_remove("values", math.inf)),
        )
        .select(*points.columns, "around")
    )


def find_gaps(points: DataFrame) -> DataFrame:
    """Find consecutive points more than one step apart: a day for daily rainfall, otherwise ten minutes."""
    step = when(col("measurement") == DAILY_RAIN, clock.DAY).otherwise(
        clock.READING_STEP
    )
    blocks = points.select(
        *SERIES_KEY, "ts", clock.slot_index("ts", BLOCK_WIDTH).alias("block")
    )
    within_blocks = blocks.select(
        *SERIES_KEY,
        lag("ts")
        .over(Window.partitionBy("field", "measurement", "block").orderBy("ts"))
        .alias("gap_start"),
        col("ts").alias("gap_end"),
    )
    across_blocks = (
        blocks.groupBy(*SERIES_KEY, "block")
        .agg(F.min("ts").alias("gap_end"), F.max("ts").alias("last_ts"))
        .withColumn(
            "gap_start",
            lag("last_ts").over(Window.partitionBy(*SERIES_KEY).orderBy("block")),
        )
        .select(*within_blocks.columns)
    )
    duration = clock.elapsed("gap_start", "gap_end")
    return (
        within_blocks.union(across_blocks)
        .filter(duration > step)
        .withColumn("n_missing", call_function("div", duration - 1, step))
    )


def fill_grid(
    points: DataFrame, max_gap: int, step: int = clock.READING_STEP
) -> DataFrame:
    """Resample each series at multiples of `step`, linearly interpolating gaps up to `max_gap`."""
    block_window = Window.partitionBy("field", "measurement", "block").orderBy("ts")
    ts_micros = unix_micros("ts")
    span = col("span")
    grid_micros = col("instant")
    # Each point emits the grid times in [ts, next ts). Before a long gap it emits only ts, if that is on the grid.
    start = ts_micros + pmod(-ts_micros, lit(step))
    end = when(span <= max_gap, ts_micros + span - 1).otherwise(ts_micros)
    interpolated_value = col("value") + (col("next_value") - col("value")) * (
        (grid_micros - ts_micros) / span
    )
    return (
        with_overlapping_blocks(points, ahead=max_gap)
        .withColumns(
            {
                "span": clock.elapsed("ts", lead("ts").over(block_window)),
                "next_value": lead("value").over(block_window),
            }
        )
        .filter(col("own") & (start <= end))
        .withColumn("instant", explode(sequence(start, end, lit(step))))
        .select(
            *SERIES_KEY,
            timestamp_micros(grid_micros).alias("ts"),
            when(grid_micros == ts_micros, col("value"))
            .otherwise(interpolated_value)
            .alias("value"),
            (grid_micros != ts_micros).alias("interpolated"),
        )
    )


def constant_runs(points: DataFrame, max_gap: int, min_duration: int) -> DataFrame:
    """Find runs of a constant value that last at least `min_duration`, with no gap longer than `max_gap`."""
    block_keys = ["field", "measurement", "block"]
    block_window = Window.partitionBy(*block_keys).orderBy("ts")
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("run_start")
    meets_min_duration = clock.elapsed("run_start", "run_end") >= min_duration

    repeats_previous = (lag("value").over(block_window) == col("value")) & (
        clock.elapsed(lag("ts").over(block_window), "ts") <= max_gap
    )
    partial_runs = (
        points.withColumn("block", clock.slot_index("ts", BLOCK_WIDTH))
        .withColumns(
            {
                "start": when(repeats_previous, None).otherwise(col("ts")),
                "opens_block": lag("ts").over(block_window).isNull(),
                "next_value": lead("value").over(block_window),
            }
        )
        .withColumn("closes_block", col("next_value").isNull())
        # Most points differ from both neighbours and can be filtered out early.
        .filter(
            col("start").isNull()
            | (col("next_value") == col("value"))
            | col("opens_block")
            | col("closes_block")
        )
        .withColumn("run_start", F.max("start").over(block_window))
        .groupBy(*block_keys, "run_start")
        .agg(
            F.max("ts").alias("run_end"),
            F.min("value").alias("value"),
            F.count("*").alias("n_points"),
            bool_or("opens_block").alias("opens_block"),
            bool_or("closes_block").alias("closes_block"),
        )
        .filter(meets_min_duration | col("opens_block") | col("closes_block"))
    )

    continues_previous_run = (
        col("opens_block")
        & (lag("value").over(series_window) == col("value"))
        & (clock.elapsed(lag("run_end").over(series_window), "run_start") <= max_gap)
    )
    return (
        partial_runs.withColumn(
            "start", when(continues_previous_run, None).otherwise(col("run_start"))
        )
        .withColumn("run_start", F.max("start").over(series_window))
        .groupBy(*SERIES_KEY, "run_start")
        .agg(
            F.max("run_end").alias("run_end"),
            F.min("value").alias("value"),
            F.sum("n_points").alias("n_points"),
        )
        .filter(meets_min_duration)
    )


def sliding_totals(points: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Return one row per point and `span`, with the rolling `total` and `n_points` over `(ts - span, ts]`.

    Each total is the difference of two running sums, because a sliding frame would re-aggregate for every row.
    """
    block_window = Window.partitionBy("field", "measurement", "block").orderBy("micros")

    def accumulate(aggregate: Column, frame_end: int) -> Column:
        return coalesce(
            aggregate.over(
                block_window.rangeBetween(Window.unboundedPreceding, frame_end)
            ),
            lit(0),
        )

    def aggregate_span(span: int) -> Column:
        return struct(
            lit(span).cast("long").alias("span"),
            (accumulate(F.sum("value"), 0) - accumulate(F.sum("value"), -span)).alias(
                "total"
            ),
            (accumulate(F.count("*"), 0) - accumulate(F.count("*"), -span)).alias(
                "n_points"
            ),
        )

    return (
        with_overlapping_blocks(
            points, behind=max(spans), width=max(BLOCK_WIDTH, 2 * max(spans))
        )
        .withColumn("micros", unix_micros("ts"))
        .withColumn("totals", array(*map(aggregate_span, spans)))
        .filter("own")
        .select(*points.columns, inline_outer("totals"))
    )
