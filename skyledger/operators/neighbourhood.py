"""Exact medians over all readings within a radius, without joining every site to every neighbour.

Nearby sites are processed as one group. A reading is out of range of the group's whole bounding box,
in range of all of it, or uncertain. Of those in range, an equal number of low and high readings cannot
be the median however the uncertain ones resolve, so they are trimmed and only counted. A group is then
halved along each axis, its children inheriting the remaining readings, until per-site processing is
cheap. A compact cluster, however dense, has no uncertain readings and finishes after one iteration.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from skyledger.functions import geo
from skyledger.functions.geo import AXES
from skyledger.operators import spatial
from skyledger.operators.rows import join_lookup, union_all
from skyledger.scratch import materialize

# A group is processed per site once it has at most this many sites or remaining readings.
SMALL_GROUP_SIZE = 16

_GROUP_KEY = ["ts", "cube", "site"]


def _regroup(sites: DataFrame, side_km: float) -> DataFrame:
    """Assign each site to a `cube` of side `side_km` within its `parent`, or to its own `site` group."""
    site_counts = sites.groupBy("ts", "parent").agg(count("*").alias("n_sites"))
    is_leaf = (least("n_sites", "n_left") <= SMALL_GROUP_SIZE) | lit(
        side_km < geo.SMALLEST_CUBE_KM
    )
    return join_lookup(sites, site_counts, ["ts", "parent"]).select(
        "ts",
        "x",
        "y",
        "parent",
        when(is_leaf, 0)
        .otherwise(geo.cube_of(geo.position("x", "y"), side_km))
        .alias("cube"),
        when(is_leaf, struct("x", "y")).alias("site"),
    )


def _distribute_readings(
    evidence: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Join each parent's readings to child groups that may be in range. Only uncertain readings keep a `position`."""
    bounding_boxes = sites.groupBy("parent", *_GROUP_KEY).agg(
        *spatial.bounding_box(geo.position("x", "y"))
    )
    position = col("position")
    low = col("low")
    high = col("high")
    offsets = [
        (low[axis] - position[axis], position[axis] - high[axis]) for axis in AXES
    ]
    min_distance = geo.vector_length(
        *(greatest(below, above, lit(0.0)) for below, above in offsets)
    )
    max_distance = geo.vector_length(*(least(below, above) for below, above in offsets))
    return (
        join_lookup(evidence, bounding_boxes, ["ts", "parent"])
        .filter(position.isNull() | (min_distance <= geo.arc_to_chord_km(radius_km)))
        .select(
            *_GROUP_KEY,
            "level",
            "set_aside",
            when(max_distance > geo.arc_to_chord_km(radius_km), position).alias(
                "position"
            )
        )
    )


def _trimmed(evidence: DataFrame) -> DataFrame:
    """Trim the in-range readings that cannot be among a group's middle three, counting them in `set_aside`."""
    level_window = Window.partitionBy(*_GROUP_KEY).orderBy("level")
    full_window = level_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_in_range = col("position").isNull()
    rank = col("place")
    n_in_range = col("n_sure")
    n_to_trim = col("spare")
    return (
        evidence.withColumns(
            {
                "place": count_if(is_in_range).over(
                    level_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "n_sure": count_if(is_in_range).over(full_window),
                "n_doubtful": count("position").over(full_window),
            }
        )
        .withColumn(
            "spare", greatest(floor((n_in_range - col("n_doubtful")) / 2) - 2, lit(0))
        )
        .filter(~is_in_range | rank.between(n_to_trim + 1, n_in_range - n_to_trim))
        .select(
            *_GROUP_KEY,
            "level",
            (col("set_aside") + 2 * n_to_trim).alias("set_aside"),
            "position"
        )
    )


def middle_levels(
    sites: DataFrame, readings: DataFrame, adjacent_cells: DataFrame, radius_km: float
) -> DataFrame:
    """Return, per site and time, the three `middle` levels of in-range readings and `n_neighbours` (count minus 1).

    These give the leave-one-out median for any reading, so all fields at a site share them. `sites` has
    `ts`, `cell`, `x` and `y`; `readings` has `ts`, `cell`, `position` and `level`; `adjacent_cells` has cell pairs.
    """
    sites = sites.withColumnRenamed("cell", "parent").withColumn(
        "n_left", lit(None).cast("long")
    )
    evidence = (
        readings.withColumnRenamed("cell", "other_cell")
        .join(adjacent_cells.withColumnRenamed("cell", "parent"), "other_cell")
        .withColumn("set_aside", lit(0))
    )
    leaf_dfs = []
    side_km = spatial.cell_side(radius_km)
    while True:
        sites = materialize(_regroup(sites, side_km), "site-groups")
        evidence = materialize(
            _trimmed(_distribute_readings(evidence, sites, radius_km)), "evidence"
        )
        leaf_dfs.append(evidence.dropna(subset="site"))
        sites, evidence = (
            df.filter(col("site").isNull())
            .drop("parent", "site")
            .withColumnRenamed("cube", "parent")
            for df in (sites, evidence)
        )
        if sites.isEmpty():
            break
        sites = join_lookup(
            sites,
            evidence.groupBy("ts", "parent").agg(count("*").alias("n_left")),
            ["ts", "parent"],
        )
        side_km /= 2

    sorted_levels = sort_array(collect_list("level"))
    return (
        union_all(*leaf_dfs)
        .groupBy("ts", "site.x", "site.y")
        .agg(
            F.slice(
                sorted_levels, greatest(floor(count("*") / 2), lit(1)).cast("int"), 3
            ).alias("middle"),
            (count("*") + F.max("set_aside") - 1).alias("n_neighbours"),
        )
    )
