"""Impute a station's temperature from neighbouring stations."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    floor,
    lit,
    pmod,
    struct,
    timestamp_micros,
    when,
    zeroifnull,
)

from skyledger.analytics.temperature import STANDARD_LAPSE_PER_M, temperatures
from skyledger.functions import clock, geo
from skyledger.functions.numbers import small_group_median
from skyledger.operators.rows import (
    semi_join,
    first_per_key,
    join_lookup,
    repartition_scan,
)
from skyledger.operators.spatial import with_location, nearest_neighbours
from skyledger.scratch import materialize

STANDARD_SEA_LEVEL = 15.0
HOURS_PER_OFFSET = 3
NEIGHBOURS = 8
# Side lengths of the grid cubes searched for a fallback field. The last covers the whole Earth.
_SEARCH_SIDES_KM = [16.0, 64.0, 256.0, 1024.0, 4096.0, float("inf")]


def with_neighbours(hourly: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Join each field's `level` to the `neighbour_level` of its `k` nearest fields in the same `hour`."""
    sites = hourly.select("field", "x", "y").distinct()
    neighbours = materialize(nearest_neighbours(sites, k, key="field"), "neighbours")
    neighbour_levels = hourly.select(
        col("field").alias("neighbour_id"),
        "hour",
        col("level").alias("neighbour_level"),
    )
    return (
        repartition_scan(hourly, "field")
        .join(neighbours, "field")
        .join(neighbour_levels, ["neighbour_id", "hour"])
    )


def _hourly_levels(
    points: DataFrame, stations: DataFrame, cutoff: datetime
) -> DataFrame:
    """Compute the mean sea-level temperature per field and nearest hour, with the on-the-hour reading as `actual`."""
    hour = clock.slot_index(
        clock.add_duration("ts", clock.HOUR // 2), clock.HOUR
    ).alias("hour")
    hourly = (
        temperatures(points)
        .groupBy("field", hour, (col("ts") < lit(cutoff)).alias("learning"))
        .agg(
            avg("value").alias("mean"),
            F.max(when(clock.on_the_hour("ts"), col("value"))).alias("actual"),
        )
    )
    level = col("mean") + STANDARD_LAPSE_PER_M * col("elevation")
    return materialize(
        with_location(hourly, stations).withColumn("level", level).drop("position"),
        "hourly-levels",
    )


def _neighbour_estimates(hourly: DataFrame) -> DataFrame:
    """Estimate each level as the median of the reporting neighbours' levels, adjusted by their historical offsets."""
    is_training = col("learning")
    pairs = with_neighbours(hourly).withColumn(
        "time_of_day", floor(pmod("hour", lit(24)) / HOURS_PER_OFFSET)
    )
    join_keys = ["field", "neighbour_id", "time_of_day"]
    offset = small_group_median(col("level") - col("neighbour_level"))
    return (
        pairs.filter(~is_training)
        .join(
            pairs.filter(is_training).groupBy(*join_keys).agg(offset.alias("offset")),
            join_keys,
            "left",
        )
        .groupBy("field", "hour")
        .agg(
            small_group_median(col("neighbour_level") + zeroifnull("offset")).alias(
                "proposed_level"
            )
        )
    )


def _fallback_levels(unmatched: DataFrame, hourly: DataFrame) -> DataFrame:
    """For each `unmatched` row, return the level of a nearby field reporting in that hour, with no distance limit.

    Each cube at each size keeps two candidates, so that one remains after excluding a self-match.
    """

    def with_cubes(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("position", geo.position("x", "y"))
            .withColumn("side", explode(lit(_SEARCH_SIDES_KM)))
            .withColumn("cube", geo.cube_of(col("position"), col("side")))
        )

    cube_keys = ["hour", "side", "cube"]
    candidate = struct("field", "position", "level")
    candidate_pair = array(F.min(candidate), F.max(candidate)).alias("two")
    cube_candidates = (
        with_cubes(semi_join(hourly, unmatched, ["hour"]))
        .groupBy(*cube_keys)
        .agg(candidate_pair)
    )
    candidates = (
        join_lookup(with_cubes(unmatched), cube_candidates, cube_keys)
        .withColumn("other", explode("two"))
        .filter(col("other.field") != col("field"))
        .withColumn("distance", geo.chord_km(col("position"), col("other.position")))
        .select("field", "hour", "distance", col("other.level").alias("stand_in_level"))
    )
    return first_per_key(candidates, ["field", "hour"], ["distance", "stand_in_level"])


def impute(points: DataFrame, stations: DataFrame, cutoff: datetime) -> DataFrame:
    """Estimate each hourly temperature from `cutoff` on, as if its field had been offline since then.

    Each neighbour's level is adjusted by the field's median offset from it at that time of day, learned
    from all points before `cutoff`. Taking the median across neighbours is robust to a single faulty one.
    If no neighbour reports, fall back to a more distant field. If no other field reports at all, fall
    back to the field's own mean level, then to the network-wide mean.
    """
    hourly = _hourly_levels(points, stations, cutoff)
    history = hourly.filter("learning")
    targets = hourly.filter(~col("learning") & col("actual").isNotNull())
    targets = materialize(
        targets.join(_neighbour_estimates(hourly), ["field", "hour"], "left"),
        "proposals",
    )
    network_level = history.agg(avg("level")).scalar()
    level = coalesce(
        "proposed_level",
        "stand_in_level",
        "own_level",
        network_level,
        lit(STANDARD_SEA_LEVEL),
    )
    return (
        targets.join(
            _fallback_levels(targets.filter(col("proposed_level").isNull()), hourly),
            ["field", "hour"],
            "left",
        )
        .join(
            history.groupBy("field").agg(avg("level").alias("own_level")),
            "field",
            "left",
        )
        .select(
            "field",
            timestamp_micros(col("hour") * clock.HOUR).alias("ts"),
            "actual",
            (level - STANDARD_LAPSE_PER_M * col("elevation")).alias("estimate"),
        )
    )
