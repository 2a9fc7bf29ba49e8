"""Rainfall analytics: monthly summaries, sliding-window peaks, grid interpolation and spatial clustering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    dayofmonth,
    floor,
    greatest,
    inline,
    length,
    lit,
    map_from_entries,
    max_by,
    min_by,
    pmod,
    sequence,
    split,
    stddev_pop,
    struct,
    transform,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from skyledger.functions import clock, geo
from skyledger.functions.numbers import bit_mask, round_six_decimals
from skyledger.operators import spatial
from skyledger.operators.components import connected_components
from skyledger.operators.rows import (
    last_per_key,
    join_lookup,
    with_column_evaluated_once,
)
from skyledger.operators.series import sliding_totals
from skyledger.schemas import DAILY_RAIN, TEN_MINUTE_RAIN
from skyledger.scratch import materialize

WET_DAY_MM = 1.0
MIN_WEIGHT_DISTANCE_KM = 0.1
DAYS_PER_SPAN = 64
GAUGES_PER_BLOCK = 64


def _filter_valid_readings(points: DataFrame, element: str) -> DataFrame:
    return points.filter((col("measurement") == element) & (col("value") >= 0))


def daily_rain(points: DataFrame) -> DataFrame:
    """Return the latest non-negative daily rainfall reading per field and day as `rain_mm`."""
    return (
        _filter_valid_readings(points, DAILY_RAIN)
        .groupBy("field", clock.utc_day("ts").alias("utc_day"))
        .agg(max_by("value", "ts").alias("rain_mm"))
    )


def monthly_summary(points: DataFrame) -> DataFrame:
    """Compute total rainfall, wet-day count, wettest day and longest dry spell per field and month."""
    rain = col("rain_mm")
    # Encode the month's dry days as a bitmask, so a dry spell is a run of consecutive set bits.
    day_bit = bit_mask(dayofmonth("utc_day"))
    dry_spells = split(
        F.bin(bit_or(when(rain < WET_DAY_MM, day_bit).otherwise(0))), "0"
    )
    return (
        daily_rain(points)
        .groupBy("field", clock.period_of(col("utc_day")).alias("period"))
        .agg(
            count("*").alias("n_days"),
            F.sum(rain).alias("total_mm"),
            count_if(rain >= WET_DAY_MM).alias("n_wet_days"),
            F.max(rain).alias("max_mm"),
            min_by("utc_day", struct(-rain, "utc_day")).alias("wettest_day"),
            length(array_max(dry_spells)).cast("long").alias("longest_dry_spell"),
        )
    )


def peaks(points: DataFrame, window_hours: Sequence[int] = (1, 3, 6, 24)) -> DataFrame:
    """Return the peak rolling sum of ten-minute rainfall per field and window size, and when it first occurred."""
    totals = sliding_totals(
        _filter_valid_readings(points, TEN_MINUTE_RAIN),
        [hours * clock.HOUR for hours in window_hours],
    )
    # A rolling sum only increases at a positive reading, so a peak first occurs at one or at the start of a series.
    is_peak_candidate = (col("value") > 0) | (col("n_points") == 1)
    first_occurrences = (
        totals.filter(is_peak_candidate)
        .withColumn("span_hours", (col("span") / clock.HOUR).cast("int"))
        .groupBy(
            "field", "span_hours", round_six_decimals(col("total")).alias("peak_mm")
        )
        .agg(F.min("ts").alias("peak_end"), min_by("n_points", "ts").alias("n_points"))
    )
    return last_per_key(first_occurrences, ["field", "span_hours"], ["peak_mm"])


def interpolate_grid(
    points: DataFrame,
    stations: DataFrame,
    radius_km: float = 20.0,
    nodes_per_degree: int = 10,
) -> DataFrame:
    """Interpolate daily rainfall from nearby fields onto a grid using inverse distance weighting (power 2)."""
    sites = (
        spatial.with_location(daily_rain(points), stations)
        .groupBy("utc_day", "x", "y")
        .agg(F.sum("rain_mm").alias("site_mm"), count("*").alias("site_fields"))
    )
    nodes = spatial.grid_nodes_near(
        stations.select("x", "y").distinct(), radius_km, nodes_per_degree
    )
    weight = col("weight")
    return (
        sites.join(
            nodes.withColumn(
                "weight", greatest("distance_km", lit(MIN_WEIGHT_DISTANCE_KM)) ** -2
            ),
            ["x", "y"],
        )
        .groupBy("utc_day", "grid_x", "grid_y")
        .agg(
            (F.sum(col("site_mm") * weight) / F.sum(col("site_fields") * weight)).alias(
                "rain_mm"
            ),
            F.sum("site_fields").alias("n_fields"),
        )
    )


def _connected_cell_pairs(wet_fields: DataFrame, radius_km: float) -> DataFrame:
    """Return pairs of grid cells linked by two fields that are wet on the same day and within `radius_km`."""
    position = col("position")
    adjacent_pairs = spatial.adjacent_cells(wet_fields, radius_km).filter(
        col("cell") < col("other_cell")
    )
    sites = wet_fields.select("utc_day", "cell", "position").distinct()
    other_sites = sites.toDF("their_day", "their_cell", "their_position")
    join_condition = (
        (col("utc_day") == col("their_day"))
        & (col("other_cell") == col("their_cell"))
        & (
            geo.chord_km(position, col("their_position"))
            <= geo.arc_to_chord_km(radius_km)
        )
    )
    # A semi-join short-circuits on the first field within range in the other cell.
    return (
        sites.join(adjacent_pairs, "cell")
        .filter(spatial.may_reach(position, position, radius_km))
        .join(other_sites, join_condition, "left_semi")
        .select(
            struct("utc_day", "cell"),
            struct("utc_day", col("other_cell").alias("cell")),
        )
    )


def wet_areas(
    points: DataFrame,
    stations: DataFrame,
    min_rain_mm: float = 10.0,
    radius_km: float = 20.0,
) -> DataFrame:
    """Cluster each day's wet fields into connected areas, linking fields within `radius_km` of each other.

    All fields in a grid cell are within range of each other, so connected components run on cells rather than fields.
    """
    located = spatial.with_location(
        daily_rain(points).filter(col("rain_mm") >= min_rain_mm), stations
    )
    cell = spatial.cell_of(col("position"), radius_km).alias("cell")
    wet_fields = materialize(
        located.select("utc_day", "field", "rain_mm", "position", cell), "wet-fields"
    )
    members = (
        wet_fields.withColumn("node", struct("utc_day", "cell"))
        .join(
            connected_components(_connected_cell_pairs(wet_fields, radius_km)),
            "node",
            "left",
        )
        .select(
            "utc_day",
            "field",
            "rain_mm",
            coalesce("component.cell", "cell").alias("component"),
        )
    )
    members = materialize(members, "rain-areas")
    areas = members.groupBy("utc_day", "component").agg(
        F.min("field").alias("area"),
        count("*").alias("n_fields"),
        F.max("rain_mm").alias("area_max_mm"),
    )
    return join_lookup(members, areas, ["utc_day", "component"]).drop("component")


def gauge_correlations(
    points: DataFrame,
    stations: DataFrame,
    radius_m: int = 50_000,
    fewest_days: int = 30,
) -> DataFrame:
    """Compute the Pearson correlation of daily rainfall for each pair of nearby gauges over their common days.

    The correlation is null if either gauge's rainfall is constant. Rainfall is shuffled in arrays of
    `DAYS_PER_SPAN` days, only once per block of neighbouring gauges. The arrays are many times larger in
    memory than on disk, so they are never broadcast.
    """
    day = unix_date("utc_day")
    entries = collect_list(struct(pmod(day, lit(DAYS_PER_SPAN)), "rain_mm"))
    spans = (
        daily_rain(points)
        .groupBy("field", floor(day / DAYS_PER_SPAN).alias("span"))
        .agg(entries.alias("days"))
    )
    spans = with_column_evaluated_once(spans, "by_day", map_from_entries("days"))
    rain_array = transform(
        sequence(lit(0), lit(DAYS_PER_SPAN - 1)), lambda offset: col("by_day")[offset]
    )
    spans = materialize(
        spans.select("field", "span", rain_array.alias("rain")), "rain-spans"
    )
    gauges = materialize(
        spatial.with_location(spans.select("field").distinct(), stations), "gauges"
    )
    pairs = spatial.pairs_within(gauges, radius_m)
    blocks = (
        spatial.assign_spatial_blocks(gauges, 2 * radius_m, GAUGES_PER_BLOCK)
        .toDF("field_b", "block")
        .hint("shuffle_hash")
    )
    distances = map_from_entries(collect_list(struct("field_b", "distance_m"))).alias(
        "distances"
    )
    neighbours_by_block = (
        pairs.join(blocks, "field_b")
        .repartition("field_a")
        .groupBy("field_a", "block")
        .agg(distances)
    )
    neighbour_spans = spans.toDF("field_b", "span", "b").join(blocks, "field_b")
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    return (
        neighbours_by_block.join(
            spans.toDF("field_a", "span", "a").hint("shuffle_hash"), "field_a"
        )
        .join(neighbour_spans.hint("shuffle_hash"), ["block", "span"])
        .withColumn("distance_m", try_element_at("distances", "field_b"))
        .filter(col("distance_m").isNotNull())
        .select(*pairs.columns, inline(arrays_zip("a", "b")))
        .dropna()
        .groupBy(*pairs.columns)
        .agg(
            count("*").alias("n_days"),
            F.sum("a").alias("total_a_mm"),
            F.sum("b").alias("total_b_mm"),
            when(both_vary, correlation).alias("correlation"),
        )
        .filter(col("n_days") >= fewest_days)
    )
