"""Temporal and spatial outlier detection and lapse-rate regression for air temperature."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    floor,
    get,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    rint,
    when,
)

from skyledger.functions import clock
from skyledger.functions.numbers import round_six_decimals, sorted_median
from skyledger.operators import spatial
from skyledger.operators.neighbourhood import middle_levels
from skyledger.operators.series import with_surrounding_values
from skyledger.schemas import FAILED_SENSOR_VALUE, TEMPERATURE
from skyledger.scratch import materialize

STANDARD_LAPSE_PER_M = 0.0065
MIN_NEIGHBOURS = 3


def temperatures(points: DataFrame) -> DataFrame:
    """Select `field`, `ts` and `value` of temperature readings, excluding failed-sensor values."""
    is_valid = (col("measurement") == TEMPERATURE) & (
        col("value") != FAILED_SENSOR_VALUE
    )
    return points.filter(is_valid).select("field", "ts", "value")


def hourly_temperatures(points: DataFrame, stations: DataFrame) -> DataFrame:
    """Return on-the-hour temperatures with their station location and elevation-adjusted `sea_level` value."""
    located = spatial.with_location(
        temperatures(points).filter(clock.on_the_hour("ts")), stations
    )
    return located.withColumn(
        "sea_level", col("value") + STANDARD_LAPSE_PER_M * col("elevation")
    )


def _is_outlier(expected_col: str, tolerance: float) -> Column:
    difference = round_six_decimals(F.abs(col("value") - col(expected_col)))
    return (difference > tolerance) & (col("n_neighbours") >= MIN_NEIGHBOURS)


def spikes(
    points: DataFrame,
    tolerance: float = 5.0,
    count: int = 3,
    max_gap: int = 30 * clock.MINUTE,
) -> DataFrame:
    """Find temperatures more than `tolerance` from the median of the same sensor's surrounding readings."""
    readings = points.filter(col("measurement") == TEMPERATURE).select(
        "field", "ts", "value"
    )
    return (
        with_surrounding_values(readings, ["field"], count, max_gap)
        .withColumn("local_median", sorted_median(col("around")))
        .withColumn("n_neighbours", array_size("around").cast("long"))
        .filter(_is_outlier("local_median", tolerance))
        .drop("around")
    )


def _candidate_outlier_bands(
    readings: DataFrame, adjacent: DataFrame, tolerance: int
) -> DataFrame:
    """Find the one-degree temperature bands that could contain an outlier, per grid cell and hour.

    An outlier needs at least half of its neighbours to be outside the tolerance in the same direction.
    All other readings in its cell are neighbours, so a band is pruned if those within tolerance
    outnumber the out-of-tolerance readings in each direction across the cell and its adjacent cells.
    """
    band_counts = readings.groupBy("ts", "cell", "band").count()
    neighbour_counts = band_counts.toDF("ts", "other_cell", "other_band", "n")
    offset = col("other_band") - col("band")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    n_far = greatest(
        count_where(offset >= tolerance), count_where(offset <= -tolerance)
    )
    n_near = (
        count_where((col("other_cell") == col("cell")) & (F.abs(offset) < tolerance))
        - 1
    )
    return (
        band_counts.join(adjacent, "cell")
        .join(neighbour_counts, ["ts", "other_cell"])
        .groupBy("ts", "cell", "band")
        .agg(n_far.alias("far_off"), n_near.alias("near"))
        .filter(
            (col("far_off") >= col("near")) & (2 * col("far_off") >= MIN_NEIGHBOURS)
        )
    )


def neighbour_outliers(
    points: DataFrame, stations: DataFrame, radius_km: float = 30.0, tolerance: int = 5
) -> DataFrame:
    """Find hourly temperatures more than `tolerance` from the elevation-adjusted median of their neighbours.

    Per-cell counts prune most readings with no false negatives; only the rest need a neighbour lookup.
    """
    readings = hourly_temperatures(points, stations).withColumns(
        {"cell": spatial.cell_of(col("position"), radius_km), "band": rint("sea_level")}
    )
    readings = materialize(readings, "hourly-temperatures")
    adjacent = spatial.adjacent_cells(readings, radius_km).select("cell", "other_cell")
    candidates = readings.join(
        _candidate_outlier_bands(readings, adjacent, tolerance),
        ["ts", "cell", "band"],
        "left_semi",
    )
    sites = candidates.select("ts", "cell", "x", "y").distinct()
    levels = readings.select("ts", "cell", "position", col("sea_level").alias("level"))
    middle_values = middle_levels(sites, levels, adjacent, radius_km).filter(
        col("n_neighbours") >= MIN_NEIGHBOURS
    )

    def get_level_excluding_self(index: Column) -> Column:
        level = get("middle", index)
        return when(level < col("sea_level"), level).otherwise(get("middle", index + 1))

    upper_index = (1 - col("n_neighbours") % 2).cast("int")
    median_level = (
        get_level_excluding_self(lit(0)) + get_level_excluding_self(upper_index)
    ) / 2
    return (
        readings.join(middle_values, ["ts", "x", "y"])
        .withColumn("expected", median_level - STANDARD_LAPSE_PER_M * col("elevation"))
        .filter(_is_outlier("expected", tolerance))
        .select("field", "ts", "value", "expected", "n_neighbours")
    )


def lapse_rates(
    points: DataFrame,
    stations: DataFrame,
    min_fields: int = 3,
    min_relief_m: float = 50.0,
) -> DataFrame:
    """Fit a linear regression of temperature on elevation for each hour and one-degree grid cell."""
    return (
        hourly_temperatures(points, stations)
        .groupBy("ts", floor("x").alias("cell_x"), floor("y").alias("cell_y"))
        .agg(
            F.count("*").alias("n_fields"),
            (regr_slope("value", "elevation") * 1000).alias("lapse_per_km"),
            regr_intercept("value", "elevation").alias("sea_level_value"),
            (F.max("elevation") - F.min("elevation")).alias("relief"),
        )
        .filter((col("n_fields") >= min_fields) & (col("relief") >= min_relief_m))
        .drop("relief")
    )
