"""Summaries and reshaped views of the whole point store."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    percentile_approx,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from skyledger.functions import clock
from skyledger.functions.numbers import bit_mask
from skyledger.operators.catalog import stations_by_field
from skyledger.operators.rows import join_lookup
from skyledger.operators.series import constant_runs, fill_grid
from skyledger.schemas import DAILY_RAIN, FAILED_SENSOR_VALUE, SERIES_KEY, TEMPERATURE

MAIN_ELEMENTS = {
    "T": "temperature",
    "H": "humidity",
    "P": "pressure",
    "F": "wind_speed",
    "D": "wind_direction",
    "R10": "rain",
}
SMOOTH_ELEMENTS = ("T", "H", "P")
VARIABLE_ELEMENTS = ("T", "P", "F", "D")
QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
SLOTS_PER_DAY = clock.DAY // clock.READING_STEP


def hourly_summary(points: DataFrame) -> DataFrame:
    """Compute the count, min, max, sum, mean and first and last value per series and hour."""
    return points.groupBy(*SERIES_KEY, clock.hour_start("ts").alias("hour_start")).agg(
        count("*").alias("n_points"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("value").alias("sum_value"),
        (F.sum("value") / count("*")).alias("mean_value"),
        min_by("value", "ts").alias("earliest_value"),
        max_by("value", "ts").alias("latest_value"),
    )


def daily_summary(stored_points: DataFrame) -> DataFrame:
    """Compute count, min, max, sum, mean and time range per series and day, and flag inserts or updates by a load."""
    is_changed = col("origin").isNotNull() & ~col("value").eqNullSafe(
        col("replaced_value")
    )
    return stored_points.groupBy(*SERIES_KEY, col("day").alias("utc_day")).agg(
        count("*").alias("n_points"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("value").alias("sum_value"),
        (F.sum("value") / count("*")).alias("mean_value"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        bool_or(is_changed).alias("changed"),
    )


def completeness(points: DataFrame) -> DataFrame:
    """Compute the fraction of ten-minute slots with data for each series on each day since it began.

    Days with no data across the whole network are excluded; days on which only this series has none count as zero.
    """
    dated_points = points.filter(col("measurement") != DAILY_RAIN).withColumn(
        "day", clock.utc_day("ts")
    )
    active_days = (
        dated_points.select("day")
        .distinct()
        .agg(sort_array(collect_list("day")))
        .scalar()
    )
    slot = pmod(clock.slot_index("ts", clock.READING_STEP), lit(SLOTS_PER_DAY)).cast(
        "int"
    )
    # Count distinct slots with a bitmap to avoid a second aggregation.
    slot_bit = bit_mask(col("slot"))
    n_slots = sum(
        bit_count(
            bit_or(
                when(
                    col("slot").between(start_slot, start_slot + 63), slot_bit
                ).otherwise(0)
            )
        )
        for start_slot in range(0, SLOTS_PER_DAY, 64)
    )
    days = col("active_days")
    day_index = array_position(days, col("day"))
    next_day_index = coalesce(
        array_position(days, col("next_day")), array_size(days) + 1
    )
    has_data = col("utc_day") == col("day")
    return (
        dated_points.withColumn("slot", slot)
        .groupBy(*SERIES_KEY, "day")
        .agg(count("*").alias("n_points"), n_slots.cast("long").alias("n_slots"))
        .withColumn(
            "next_day", lead("day").over(Window.partitionBy(*SERIES_KEY).orderBy("day"))
        )
        .withColumn("active_days", active_days)
        .withColumn(
            "utc_day", explode(F.slice(days, day_index, next_day_index - day_index))
        )
        .select(
            *SERIES_KEY,
            "utc_day",
            *(
                when(has_data, col(name)).otherwise(0).alias(name)
                for name in ("n_points", "n_slots")
            ),
        )
        .withColumn("completeness", col("n_slots") / SLOTS_PER_DAY)
    )


def resample_readings(points: DataFrame, max_gap: int = clock.HOUR) -> DataFrame:
    """Resample temperature, humidity and pressure to ten-minute intervals, filling short gaps."""
    is_valid = col("measurement").isin(*SMOOTH_ELEMENTS) & (
        col("value") != FAILED_SENSOR_VALUE
    )
    return fill_grid(points.filter(is_valid), max_gap)


def stuck_readings(
    points: DataFrame,
    max_gap: int = 30 * clock.MINUTE,
    min_duration: int = 2 * clock.HOUR,
) -> DataFrame:
    """Detect stuck sensors by finding long constant-value runs in elements that are expected to vary."""
    return constant_runs(
        points.filter(col("measurement").isin(*VARIABLE_ELEMENTS)),
        max_gap,
        min_duration,
    )


def wide_readings(points: DataFrame, stations: DataFrame) -> DataFrame:
    """Pivot the main elements into columns, with one row per field and timestamp and station details if known."""
    measurement = col("measurement")
    values = [
        F.max(when(measurement == code, col("value"))).alias(name)
        for code, name in MAIN_ELEMENTS.items()
    ]
    pivoted = (
        points.filter(measurement.isin(*MAIN_ELEMENTS))
        .groupBy("field", "ts")
        .agg(*values)
    )
    return join_lookup(
        pivoted, stations_by_field(stations).drop("wsi"), ["field"], "left"
    )


def extremes(points: DataFrame, stations: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` warmest, coldest and wettest fields for each day."""

    def build_score(category: str, value_column: str, sign: int) -> Column:
        return struct(
            lit(category).alias("category"),
            col(value_column).alias("value"),
            (sign * col(value_column)).alias("score"),
        )

    measurement = col("measurement")
    scores = when(
        measurement == TEMPERATURE,
        array(
            build_score("warmest", "highest", -1), build_score("coldest", "lowest", 1)
        ),
    ).otherwise(array(build_score("wettest", "highest", -1)))
    # Spark pushes down the rank limit, so each task keeps only `top_n` rows per window partition before the shuffle.
    rank = row_number().over(
        Window.partitionBy("utc_day", "category").orderBy("score", "field")
    )
    return (
        points.filter(
            measurement.isin(TEMPERATURE, DAILY_RAIN)
            & (col("value") != FAILED_SENSOR_VALUE)
        )
        .groupBy(clock.utc_day("ts").alias("utc_day"), *SERIES_KEY)
        .agg(F.max("value").alias("highest"), F.min("value").alias("lowest"))
        .select("utc_day", "field", inline(scores))
        .withColumn("place", rank)
        .filter(col("place") <= top_n)
        .join(stations_by_field(stations), "field", "left")
        .select("utc_day", "category", "place", "field", "value", "full_name")
    )


def value_quantiles(points: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute approximate quantiles per element and month, with a rank error of at most count / `accuracy`."""
    estimates = percentile_approx("value", list(QUANTILES.values()), accuracy)
    return points.groupBy(
        "measurement", clock.period_of(clock.utc_day("ts")).alias("period")
    ).agg(
        count("*").alias("n_points"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def series_cardinality(points: DataFrame, precision: int = 14) -> DataFrame:
    """Count points and estimate distinct fields and series per day, per month and overall.

    Daily HyperLogLog sketches are merged for the coarser grains; the standard error is under 1 percent.
    """
    daily_sketches = (
        points.groupBy(clock.utc_day("ts").alias("day"), *SERIES_KEY)
        .count()
        .groupBy("day")
        .agg(
            F.sum("count").alias("n_points"),
            hll_sketch_agg(xxhash64("field"), precision).alias("fields"),
            hll_sketch_agg(xxhash64(*SERIES_KEY), precision).alias("series"),
        )
    )
    spans_by_grain = create_map(
        *(lit("day"), clock.day_stamp(col("day"))),
        *(lit("month"), clock.period_of(col("day"))),
        *(lit("all"), lit("all")),
    )
    return (
        daily_sketches.select("*", explode(spans_by_grain).alias("grain", "span"))
        .groupBy("grain", "span")
        .agg(
            F.sum("n_points").alias("n_points"),
            hll_sketch_estimate(hll_union_agg("fields")).alias("n_fields"),
            hll_sketch_estimate(hll_union_agg("series")).alias("n_series"),
        )
    )
