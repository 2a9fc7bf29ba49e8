"""Batch loads, deletes and exports for the point store."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from skyledger.functions import clock
from skyledger.parallel import run_concurrently
from skyledger.plans import (
    audit,
    catalog,
    documents,
    holding,
    hourly,
    installation,
    monthly,
    renumbering,
    rollups,
)
from skyledger.schemas import FEED, POINT_KEY, SERIES_KEY, TEN_MINUTE_RAIN
from skyledger.sinks.line_protocol import export_lines, reads_back
from skyledger.sinks.warehouse import Warehouse
from skyledger.sources.line_protocol import read_lines
from skyledger.sources.tables import Inputs, Tables, resolve_tables
from skyledger.streaming import derived, rain

MONTHLY_RUN_DATE = date(2025, 1, 15)

logger = logging.getLogger(__name__)


def create_seeded_warehouse(tables: Tables) -> Warehouse:
    """Create a scratch warehouse whose store is seeded with `stored_points`."""
    warehouse = Warehouse.scratch(tables.spark)
    warehouse.points.initialize(tables.read("stored_points"))
    return warehouse


def _read_points_with_time_ns(warehouse: Warehouse, *extra_cols: str) -> DataFrame:
    return warehouse.points.read().select(
        *POINT_KEY, "value", clock.epoch_ns("ts").alias("time_ns"), *extra_cols
    )


def _with_outcome(points: DataFrame) -> DataFrame:
    outcome = (
        when(col("origin").isNull() | (col("value") == col("replaced_value")), "kept")
        .when(col("replaced_value").isNull(), "inserted")
        .otherwise("updated")
    )
    return points.select(*POINT_KEY, "value", outcome.alias("outcome"))


def _create_warehouse_from_inputs(tables: Tables) -> Warehouse:
    warehouse = Warehouse.scratch(tables.spark)
    installation.migrate_installation(
        warehouse, tables.read("stored_points"), tables.catalog()
    )
    return warehouse


def monthly_backfill(
    spark: SparkSession, data_dir: Inputs, kind: str = "10m", element: str | None = None
) -> DataFrame:
    """Backfill an empty store with the quality-checked readings from all monthly files of one kind."""
    tables = resolve_tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    monthly.backfill(
        warehouse,
        tables.read("archive_files"),
        tables.read("weather_stations"),
        kind,
        element,
    )
    return _read_points_with_time_ns(warehouse, "period")


def snapshot_backfill(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Backfill past months without a catalog, resolving stations from each month's own snapshot."""
    tables = resolve_tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    monthly.backfill_from_snapshots(
        warehouse, tables.read("archive_files"), tables.read("metadata_files")
    )
    return _read_points_with_time_ns(warehouse)


def daily_rainfall_load(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Upsert quality-checked daily rainfall and report which rainfall points were inserted, updated or kept."""
    tables = resolve_tables(spark, data_dir)
    warehouse = create_seeded_warehouse(tables)
    monthly.load_daily_rainfall(
        warehouse, tables.read("archive_files"), tables.read("weather_stations")
    )
    return _with_outcome(warehouse.points.read_daily_rainfall())


def month_load_from_document(
    spark: SparkSession, data_dir: Inputs, period: str = "202412"
) -> DataFrame:
    """Save one month's station document, use it to upsert that month, and return all stored points."""
    tables = resolve_tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    document, _ = run_concurrently(
        spark,
        lambda: documents.save_station_document(
            warehouse, tables.read("metadata_files"), period
        ),
        lambda: warehouse.points.initialize(tables.read("stored_points")),
    )
    if document:
        monthly.load_month_from_document(
            warehouse, tables.read("archive_files"), period, document
        )
    return _with_outcome(warehouse.points.read())


def monthly_restatement(
    spark: SparkSession, data_dir: Inputs, as_of: date = MONTHLY_RUN_DATE
) -> DataFrame:
    """Replace the previous month's provisional points with quality-checked ones and return all stored points."""
    tables = resolve_tables(spark, data_dir)
    warehouse = create_seeded_warehouse(tables)
    monthly.restate_month(
        warehouse,
        tables.read("archive_files"),
        tables.read("folder_listings"),
        tables.read("weather_stations"),
        as_of,
    )
    return warehouse.points.read().select(*POINT_KEY, "value")


def hourly_ingest_run(
    spark: SparkSession, data_dir: Inputs, as_of: datetime | None = None
) -> DataFrame:
    """Run one hourly load, defaulting to the latest fetch, and return the points written."""
    tables = resolve_tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    feed = tables.read("feed_files")
    if as_of := as_of or hourly.latest_fetch(feed):
        hourly.run_hourly_load(
            warehouse,
            feed,
            tables.read("folder_listings"),
            tables.read("weather_stations"),
            as_of,
        )
    return _read_points_with_time_ns(warehouse)


def cold_start_load(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Bootstrap a new installation from the downloads alone and return all stored points."""
    tables = resolve_tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    installation.cold_start(
        warehouse,
        tables.read("metadata_files"),
        tables.read("archive_files"),
        tables.read("feed_files"),
    )
    return warehouse.points.read().select(
        *POINT_KEY, "value", (col("origin") == FEED).alias("provisional")
    )


def warehouse_status_report(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Run the hourly schedule, including its catalog refresh, and report the resulting store and catalog status."""
    tables = resolve_tables(spark, data_dir)
    warehouse = _create_warehouse_from_inputs(tables)
    hourly.run_schedule(
        warehouse,
        *map(tables.read, ("feed_files", "metadata_files", "folder_listings")),
    )
    return installation.status(warehouse)


def field_renumbering(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Migrate the store and catalog to the stations' current gh_ids, and return each point with its old field."""
    tables = resolve_tables(spark, data_dir)
    warehouse = _create_warehouse_from_inputs(tables)
    renumbering.renumber_fields(warehouse, tables.read("metadata_files"))
    return renumbering.points_with_old_field(warehouse).select(
        *POINT_KEY, "value", "old_field"
    )


def delete_month(
    spark: SparkSession, data_dir: Inputs, year: int = 2024, month: int = 12
) -> DataFrame:
    """Delete one calendar month from the store and return the remaining points."""
    store = create_seeded_warehouse(resolve_tables(spark, data_dir)).points
    store.delete_month(year, month)
    return store.read().select(*POINT_KEY, "value")


def export_line_protocol(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Export the store as line protocol for a time-series database and return the lines."""
    return export_lines(
        resolve_tables(spark, data_dir).read("stored_points"),
        Warehouse.scratch(spark).path("lines"),
    )


def line_protocol_round_trip(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Export the store as line protocol and parse the points back from the export alone.

    Points whose names would not round-trip are saved to `ambiguous_points` instead of being exported.
    """
    points = resolve_tables(spark, data_dir).read("stored_points")
    warehouse = Warehouse.scratch(spark)
    if count := warehouse.save(
        "ambiguous_points", points.filter(~reads_back())
    ).count():
        logger.warning(
            "Points with ambiguous names, kept in %s: %d",
            warehouse.path("ambiguous_points"),
            count,
        )
    export_lines(points.filter(reads_back()), warehouse.path("lines"))
    return read_lines(spark, warehouse.path("lines"), control_escapes=True)


def hourly_rollup(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Write every series downsampled to hourly resolution, for dashboards and long-term retention."""
    warehouse = Warehouse.scratch(spark)
    rollups.write_hourly_rollup(
        warehouse, resolve_tables(spark, data_dir).read("stored_points")
    )
    return rollups.hourly_rollup(warehouse).read().drop("period", "day")


def daily_rollup_maintenance(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Build the daily rollup, load the quality-checked readings, and incrementally refresh the affected days."""
    tables = resolve_tables(spark, data_dir)
    warehouse = create_seeded_warehouse(tables)
    rollups.write_daily_rollup(warehouse)
    report = monthly.backfill(
        warehouse, tables.read("archive_files"), tables.read("weather_stations")
    )
    rollups.update_daily_rollup(warehouse, report.days)
    return (
        rollups.daily_rollup(warehouse)
        .read()
        .drop("sum_value", "first_ts", "last_ts", "period", "day")
    )


def _create_warehouse_with_stale_tables(
    tables: Tables, restated: str, deleted: tuple[int, int]
) -> Warehouse:
    """Create a warehouse, then restate one month and delete another without refreshing the derived tables."""
    warehouse = create_seeded_warehouse(tables)
    derived.derive_tables(warehouse, "daily_rollup", "rain_events")
    monthly.replace_month(
        warehouse,
        tables.read("archive_files"),
        tables.read("weather_stations"),
        restated,
    )
    warehouse.points.delete_month(*deleted)
    return warehouse


def derived_table_audit(
    spark: SparkSession,
    data_dir: Inputs,
    restated: str = "202412",
    deleted: tuple[int, int] = (2024, 11),
) -> DataFrame:
    """Restate one month, delete another, and list the days that are now stale in the derived tables."""
    return audit.find_stale_days(
        _create_warehouse_with_stale_tables(
            resolve_tables(spark, data_dir), restated, deleted
        )
    )


def withdrawal_propagation(
    spark: SparkSession,
    data_dir: Inputs,
    restated: str = "202412",
    deleted: tuple[int, int] = (2024, 11),
) -> DataFrame:
    """Restate one month, delete another, propagate the changes to the daily rollup and rain events, and return both."""
    warehouse = _create_warehouse_with_stale_tables(
        resolve_tables(spark, data_dir), restated, deleted
    )
    derived.follow_changes(warehouse)

    daily_rollup = rollups.daily_rollup(warehouse).read()
    events = rain.rain_events(warehouse).read()
    rollup_cols = [
        *SERIES_KEY,
        "first_ts",
        "last_ts",
        "n_points",
        "sum_value",
        "max_value",
    ]
    event_cols = [
        lit(TEN_MINUTE_RAIN),
        "field",
        "event_start",
        "event_end",
        "n_points",
        "total_mm",
        "peak_mm",
    ]
    return daily_rollup.select(lit("day").alias("row_kind"), *rollup_cols).union(
        events.select(lit("rain_event"), *event_cols)
    )


def held_files_release(
    spark: SparkSession, data_dir: Inputs, as_of: date = MONTHLY_RUN_DATE
) -> DataFrame:
    """Hold the monthly files of unknown stations, refresh the catalog, and return the points from released files."""
    tables = resolve_tables(spark, data_dir)
    warehouse = _create_warehouse_from_inputs(tables)
    holding.hold_unknown_files(
        warehouse, tables.read("archive_files"), warehouse.catalog.read().stations
    )
    catalog.refresh_catalog(warehouse, tables.read("metadata_files"), as_of)
    holding.release_held_files(warehouse)
    points = warehouse.points.read().join(
        warehouse.catalog.read().stations.select("station_id", "wsi"), "station_id"
    )
    return points.select(
        *POINT_KEY,
        "value",
        "file_id",
        "wsi",
        col("replaced_value").isNotNull().alias("replaced"),
    )
