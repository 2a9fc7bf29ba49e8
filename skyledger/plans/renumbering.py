"""Migrate the store and catalog to the stations' current gh_ids, so each station keeps a continuous history."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, create_map, lit

from skyledger.functions.text import catalog_key
from skyledger.operators.rows import semi_join, first_per_key, join_lookup, anti_join
from skyledger.operators.snapshots import StationLists, extract_attributes
from skyledger.parallel import run_concurrently
from skyledger.schemas import FILE_ORDER, POINT_KEY, POINTS
from skyledger.scratch import materialize
from skyledger.sinks.folders import create_marker, exists, read_parquet_or_empty
from skyledger.sinks.warehouse import Warehouse

MOVED_POINTS_SCHEMA = f"{POINTS}, old_field STRING, snapshot STRING, period STRING"

logger = logging.getLogger(__name__)


def moved_points(warehouse: Warehouse) -> DataFrame:
    """Return the points remapped from `old_field` to `field`, with the `snapshot` that triggered the change."""
    return read_parquet_or_empty(
        warehouse.spark, warehouse.path("moved_points"), MOVED_POINTS_SCHEMA
    )


def displaced_points(warehouse: Warehouse) -> DataFrame:
    """Return the points quarantined because of a key collision in their target `field`."""
    return read_parquet_or_empty(
        warehouse.spark, warehouse.path("quarantined_points"), MOVED_POINTS_SCHEMA
    )


def points_with_old_field(warehouse: Warehouse) -> DataFrame:
    """Return all stored points with `old_field`, which equals `field` unless the point was remapped.

    Only fields that received points are joined on the full point key. The join is hinted as sort-merge: points
    take only a byte or two each on disk, so Spark would consider millions of them small enough to broadcast.
    """
    points = warehouse.points.read()
    moved = moved_points(warehouse).select(*POINT_KEY, "old_field")
    affected = semi_join(points, moved, ["field"]).join(
        moved.hint("merge"), list(POINT_KEY), "left"
    )
    all_points = affected.unionByName(
        anti_join(points, moved, ["field"]), allowMissingColumns=True
    )
    return all_points.withColumn("old_field", coalesce("old_field", "field"))


def _renumbered_stations(stations: DataFrame, snapshots: StationLists) -> DataFrame:
    """Return the stations whose gh_id changes. `owns` is true if a station has the lowest ID for its old field."""
    latest = snapshots.station_rows.filter(
        col("period") == snapshots.periods[-1]
    ).select(
        catalog_key("wsi").alias("key"),
        extract_attributes(col("cells"))["gh_id"].alias("new_field"),
        *FILE_ORDER,
    )
    owners = stations.groupBy("gh_id").agg(F.min("station_id").alias("owner"))
    return (
        join_lookup(
            stations.withColumn("key", catalog_key("wsi")),
            first_per_key(latest, ["key"], FILE_ORDER),
            ["key"],
        )
        .filter(col("new_field") != col("gh_id"))
        .transform(join_lookup, owners, ["gh_id"])
        .withColumn("owns", col("owner") == col("station_id"))
        .select("station_id", col("gh_id").alias("field"), "new_field", "owns")
    )


def _move_month(
    warehouse: Warehouse, snapshot: str, moves: DataFrame, month: DataFrame, period: str
) -> None:
    """Publish a month with its points remapped. Key collisions can only occur in source and target fields."""
    target_fields = moves.select(col("new_field").alias("field"), "new_field")
    field_mapping = moves.unionByName(
        anti_join(target_fields, moves, ["field"]).distinct()
    )
    remapped = month.join(field_mapping, "field").withColumnsRenamed(
        {"field": "old_field", "new_field": "field"}
    )
    remapped = materialize(remapped, "landed")
    has_moved = col("old_field") != col("field")
    deduped = materialize(
        first_per_key(remapped, POINT_KEY, [has_moved.alias("has_moved"), "old_field"]),
        "winners",
    )
    displaced = remapped.join(
        deduped.hint("merge"), [*POINT_KEY, "old_field"], "left_anti"
    )
    for table, points in (
        ("moved_points", deduped.filter(has_moved)),
        ("quarantined_points", displaced),
    ):
        warehouse.save(
            f"{table}/snapshot={snapshot}/period={period}",
            points.select(*POINT_KEY, "value", "old_field"),
        )
    unaffected = month.join(field_mapping, "field", "left_anti")
    warehouse.points.publish_month(
        period, unaffected.unionByName(deduped.drop("old_field"))
    )


def renumber_fields(warehouse: Warehouse, metadata: DataFrame) -> list[str]:
    """Remap stations and their points to the gh_ids of the latest complete snapshot, and return the affected months.

    All mappings apply simultaneously, so each point moves one step in a chain or swap. On a key collision, an unmoved
    point takes precedence, then the one from the lowest source field. Concurrent writes are not allowed.

    The mappings and each month's version are persisted as a plan before any data changes. A rerun resumes that
    plan and skips months that have a newer version, so no point is remapped twice.
    """
    spark = warehouse.spark
    store = warehouse.points
    snapshots = StationLists.read(metadata)
    if not snapshots.periods:
        return []
    snapshot = snapshots.periods[-1]
    catalog = warehouse.catalog.read()
    plan_dir = f"renumberings/{snapshot}"
    if exists(spark, warehouse.path(f"{plan_dir}/_DONE")):
        return []
    if not exists(spark, warehouse.path(f"{plan_dir}/_PLANNED")):
        stations = warehouse.save(
            f"{plan_dir}/stations", _renumbered_stations(catalog.stations, snapshots)
        )
        version_map = create_map(
            *(
                lit(item)
                for pair in store.table.month_editions().items()
                for item in pair
            )
        )
        months = (
            store.read()
            .join(stations.filter("owns"), "field", "left_semi")
            .select("period")
            .distinct()
        )
        warehouse.save(
            f"{plan_dir}/months",
            months.withColumn(
                "edition", version_map.cast("map<string, int>")[col("period")]
            ),
        )
        create_marker(spark, warehouse.path(f"{plan_dir}/_PLANNED"))

    stations = spark.read.parquet(warehouse.path(f"{plan_dir}/stations"))
    base_versions = dict(
        spark.read.parquet(warehouse.path(f"{plan_dir}/months")).collect()
    )
    current_versions = store.table.month_editions()
    remap = partial(
        _move_month,
        warehouse,
        snapshot,
        stations.filter("owns").select("field", "new_field"),
    )
    points = store.read()
    pending = [
        period
        for period in base_versions
        if current_versions.get(period) == base_versions[period]
    ]
    run_concurrently(
        spark,
        *(
            partial(remap, points.filter(col("period") == period), period)
            for period in pending
        ),
    )

    gh_id = coalesce("new_field", "gh_id")
    updated_stations = catalog.stations.join(stations, "station_id", "left").withColumn(
        "gh_id", gh_id
    )
    warehouse.catalog.replace(
        catalog._replace(stations=updated_stations.select(*catalog.stations.columns))
    )
    create_marker(spark, warehouse.path(f"{plan_dir}/_DONE"))
    logger.info(
        "Fields follow the snapshot of %s; months rewritten: %d",
        snapshot,
        len(base_versions),
    )
    return sorted(base_versions)
