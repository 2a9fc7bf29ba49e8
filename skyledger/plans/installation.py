"""Initialize a warehouse, from scratch or from an existing store and catalog, and report its status."""

from pyspark.sql import DataFrame

from skyledger.analytics.catalog_audit import field_status
from skyledger.operators.catalog import Catalog, check_integrity
from skyledger.parallel import run_concurrently
from skyledger.plans.catalog import build_catalog
from skyledger.plans.hourly import load_feed
from skyledger.plans.monthly import load_archive
from skyledger.sinks.warehouse import Warehouse


def cold_start(
    warehouse: Warehouse, metadata: DataFrame, archive: DataFrame, feed: DataFrame
) -> None:
    """Build the catalog, backfill all quality-checked months, then catch up with the feed.

    Each stage is idempotent, so the whole job can be rerun after an interruption.
    """
    stations = build_catalog(warehouse, metadata).stations
    load_archive(warehouse, archive, stations)
    load_feed(warehouse, feed, stations)


def migrate_installation(
    warehouse: Warehouse, points: DataFrame, catalog: Catalog
) -> None:
    """Initialize the warehouse with the points and catalog of an existing installation."""
    catalog = catalog.without_repeated_links()
    check_integrity(catalog, references=False)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.catalog.replace(catalog),
        lambda: warehouse.points.initialize(points),
    )


def status(warehouse: Warehouse) -> DataFrame:
    """Return the status of each field, reading only the warehouse's point store and catalog."""
    return field_status(warehouse.catalog.read().stations, warehouse.points.read())
