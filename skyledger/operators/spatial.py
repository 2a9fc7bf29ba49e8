"""Spatial joins and nearest-neighbour search that avoid a cross join of stations."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    ceil,
    coalesce,
    col,
    collect_set,
    cos,
    degrees,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    log2,
    pmod,
    radians,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from skyledger.functions import geo
from skyledger.functions.geo import AXES
from skyledger.operators.catalog import stations_by_field
from skyledger.operators.rows import join_lookup
from skyledger.scratch import materialize

_METRE_KM = 0.001


def with_location(points: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the `x`, `y`, `elevation` and `position` of each field's station; drop fields without one."""
    locations = stations_by_field(stations).select("field", "x", "y", "elevation")
    return join_lookup(
        points, locations.withColumn("position", geo.position("x", "y")), ["field"]
    )


def _with_cubes(
    rows: DataFrame,
    low: Column,
    high: Column,
    buffer_km: Column | float,
    side: Column | float,
) -> DataFrame:
    """Explode to one row per `cube` that overlaps the box from `low` to `high`, expanded by `buffer_km`."""
    for axis in AXES:
        indices = sequence(
            floor((low[axis] - buffer_km) / side),
            floor((high[axis] + buffer_km) / side),
        )
        rows = rows.withColumn(axis, explode(indices))
    return rows.withColumn("cube", geo.cube_id(*map(col, AXES))).drop(*AXES)


def cell_side(radius_km: float) -> float:
    """Return the side length of a cube in which any two positions are within `radius_km`."""
    return (geo.arc_to_chord_km(radius_km) - _METRE_KM) / math.sqrt(3)


def cell_of(position: Column, radius_km: float) -> Column:
    """Return a position's grid cell, sized so that any two positions in it are within `radius_km`."""
    return geo.cube_of(position, cell_side(radius_km))


def bounding_box(position: Column) -> list[Column]:
    """Return aggregates for the `low` and `high` corners of a group's bounding box."""
    corners = (("low", F.min), ("high", F.max))
    return [
        struct(*(agg_func(position[axis]).alias(axis) for axis in AXES)).alias(name)
        for name, agg_func in corners
    ]


def may_reach(low: Column, high: Column, radius_km: float) -> Column:
    """Whether a bounding box is within `radius_km` of the box from `other_low` to `other_high`."""
    other_low = col("other_low")
    other_high = col("other_high")
    gaps = (
        greatest(other_low[axis] - high[axis], low[axis] - other_high[axis], lit(0.0))
        for axis in AXES
    )
    return geo.vector_length(*gaps) <= geo.arc_to_chord_km(radius_km) + _METRE_KM


def adjacent_cells(rows: DataFrame, radius_km: float) -> DataFrame:
    """Pair each occupied `cell` with every `other_cell` that may contain neighbours, including itself.

    A cell has at most a few dozen matches, regardless of its row count. `other_low` and `other_high` are
    the bounding box of the positions in the other cell.
    """
    boxes = rows.groupBy("cell").agg(*bounding_box(col("position")))
    other_boxes = boxes.toDF("other_cell", "other_low", "other_high")
    low, high = col("low"), col("high")
    return (
        _with_cubes(
            boxes,
            low,
            high,
            geo.arc_to_chord_km(radius_km) + _METRE_KM,
            cell_side(radius_km),
        )
        .join(other_boxes, col("cube") == col("other_cell"))
        .filter(may_reach(low, high, radius_km))
        .select("cell", *other_boxes.columns)
    )


def _with_search_radius(candidates: DataFrame, k: int) -> DataFrame:
    """Compute each site's search radius (`reach`), guaranteed to cover `k` other stations, and a matching cube `side`.

    Any `k` stations give an upper bound; those adjacent to the site in Z-order give a tight one.
    """
    position = col("position")
    z_window = Window.partitionBy("range").orderBy("z", "neighbour_id")
    offsets = [offset for offset in range(-k, k + 1) if offset]
    chords = [
        geo.chord_km(position, lead(position, offset).over(z_window))
        for offset in offsets
    ]
    upper_bound = sort_array("chords")[k - 1]
    # Distances are rounded to metres, so a slightly farther station can still win the tie-break.
    radius_km = F.min(upper_bound) + 2 * _METRE_KM
    side = greatest(F.pow(lit(2.0), ceil(log2("reach"))), lit(geo.SMALLEST_CUBE_KM))
    return (
        candidates.withColumn("z", geo.z_order(position))
        .repartitionByRange("z", "neighbour_id")
        .withColumn("range", spark_partition_id())
        .withColumn(
            "chords",
            array(*(coalesce(chord, lit(2 * geo.EARTH_RADIUS_KM)) for chord in chords)),
        )
        .groupBy("x", "y")
        .agg(radius_km.alias("reach"))
        .withColumns({"site": geo.position("x", "y"), "side": side})
    )


def nearest_neighbours(
    stations: DataFrame, k: int, key: str = "station_id"
) -> DataFrame:
    """Find each station's exact `k` nearest neighbours, ordered by distance in whole metres, then by `key`.

    Co-located stations share one search, and only the first `k + 1` at each site are neighbour candidates.
    Each site searches at most 27 cubes, sized to the local station density.
    """
    locations = stations.select(key, "x", "y")
    candidates = (
        locations.withColumn(
            "rank", row_number().over(Window.partitionBy("x", "y").orderBy(key))
        )
        .filter(col("rank") <= k + 1)
        .select(
            col(key).alias("neighbour_id"),
            "x",
            "y",
            geo.position("x", "y").alias("position"),
        )
    )
    sites = materialize(_with_search_radius(candidates, k), "sites")
    site = col("site")
    position = col("position")
    side = col("side")
    spatial_index = candidates.withColumn(
        "side", explode(sites.agg(collect_set("side")).scalar())
    ).select(
        "neighbour_id", "position", "side", geo.cube_of(position, side).alias("cube")
    )
    distance_order = ["distance_m", "neighbour_id"]
    nearest = (
        _with_cubes(sites, site, site, col("reach"), side)
        .join(spatial_index, ["cube", "side"])
        .filter(geo.chord_km(site, position) <= col("reach"))
        .withColumn(
            "distance_m", floor(geo.great_circle_km(site, position) * 1000 + 0.5)
        )
        .withColumn(
            "rank",
            row_number().over(Window.partitionBy("x", "y").orderBy(*distance_order)),
        )
        .filter(col("rank") <= k + 1)
    )
    return (
        join_lookup(locations, nearest, ["x", "y"])
        .filter(col("neighbour_id") != col(key))
        .withColumn(
            "place", row_number().over(Window.partitionBy(key).orderBy(*distance_order))
        )
        .filter(col("place") <= k)
        .select(key, "place", "neighbour_id", "distance_m")
    )


def pairs_within(fields: DataFrame, max_distance_m: int) -> DataFrame:
    """Return each pair of fields within `max_distance_m` once, as `field_a` < `field_b` with their `distance_m`.

    Cubes of half the search radius limit the candidates to a few times the result size. Each field explodes to over
    a hundred cubes, which Spark's size estimate misses, so neither side should be broadcast.
    """
    radius_km = max_distance_m * _METRE_KM + _METRE_KM
    position = col("position")
    other_position = col("there")
    other_fields = fields.select(
        col("field").alias("field_b"),
        position.alias("there"),
        geo.cube_of(position, radius_km / 2).alias("cube"),
    )
    return (
        _with_cubes(
            fields.select(col("field").alias("field_a"), position),
            position,
            position,
            radius_km,
            radius_km / 2,
        )
        .join(other_fields.hint("shuffle_hash"), "cube")
        .withColumn(
            "distance_m",
            floor(geo.great_circle_km(position, other_position) * 1000 + 0.5),
        )
        .filter(
            (col("field_a") < col("field_b")) & (col("distance_m") <= max_distance_m)
        )
        .select("field_a", "field_b", "distance_m")
    )


def assign_spatial_blocks(fields: DataFrame, side_m: int, max_size: int) -> DataFrame:
    """Assign each `field` to a `block` of at most `max_size` fields, all in one cube about `side_m` metres wide."""
    index_in_cube = row_number().over(Window.partitionBy("cube").orderBy("field")) - 1
    field_cubes = fields.select(
        "field", geo.cube_of(col("position"), (side_m + 1) * _METRE_KM).alias("cube")
    )
    return field_cubes.select(
        "field",
        struct("cube", floor(index_in_cube / max_size).alias("part")).alias("block"),
    )


def grid_nodes_near(
    sites: DataFrame, radius_km: float, nodes_per_degree: int
) -> DataFrame:
    """Return one row per site and map grid node within `radius_km`, adding `grid_x`, `grid_y` and `distance_km`."""
    position = geo.position("x", "y")
    longitude, latitude = geo.longitude_latitude(col("position"))
    angular_radius = radius_km / geo.EARTH_RADIUS_KM
    lat_limit = 90 * nodes_per_degree
    lon_limit = 180 * nodes_per_degree
    grid_rows = sequence(
        greatest(
            floor((latitude - math.degrees(angular_radius)) * nodes_per_degree),
            lit(-lat_limit),
        ),
        least(
            ceil((latitude + math.degrees(angular_radius)) * nodes_per_degree),
            lit(lat_limit),
        ),
    )
    # A search circle that contains a pole covers every longitude.
    lon_delta = when(
        F.abs(latitude) + math.degrees(angular_radius) >= 89.99, 180.0
    ).otherwise(degrees(asin(math.sin(angular_radius) / cos(radians(latitude)))))
    west = floor((longitude - lon_delta) * nodes_per_degree)
    east = least(
        ceil((longitude + lon_delta) * nodes_per_degree), west + 2 * lon_limit - 1
    )
    node = geo.position(
        col("grid_x") / nodes_per_degree, col("grid_y") / nodes_per_degree
    )
    return (
        sites.withColumn("position", position)
        .withColumn("column", explode(sequence(west, east)))
        .withColumn("row", explode(grid_rows))
        .withColumn(
            "grid_x",
            (pmod(col("column") + lon_limit, lit(2 * lon_limit)) - lon_limit).cast(
                "int"
            ),
        )
        .withColumn("grid_y", col("row").cast("int"))
        .withColumn("distance_km", geo.great_circle_km(col("position"), node))
        .filter(col("distance_km") <= radius_km)
        .select(*sites.columns, "grid_x", "grid_y", "distance_km")
    )
