"""Queries on published files, downloads and ingestion outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.analytics import archive_audit, feed_audit
from skyledger.operators import listings, readings
from skyledger.operators.rows import union_all
from skyledger.schemas import ARCHIVE, FEED, FILE_ORDER
from skyledger.sinks.warehouse import Warehouse
from skyledger.sources.tables import DOWNLOAD_TABLES, Inputs, resolve_tables


def file_manifest(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Parse all folder index pages into a manifest of published files and their listing times."""
    return listings.manifest(resolve_tables(spark, data_dir).read("folder_listings"))


def folder_readiness(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Report, for each listing of a monthly folder, whether the previous month's files had been published."""
    return listings.readiness(resolve_tables(spark, data_dir).read("folder_listings"))


def pending_downloads(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Write the list of published files pending download, without fetching them."""
    tables = resolve_tables(spark, data_dir)
    downloads = union_all(*map(tables.read, DOWNLOAD_TABLES))
    pending = listings.pending_files(tables.read("folder_listings"), downloads)
    return Warehouse.scratch(spark).save("pending_downloads", pending)


def read_observations(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Parse the monthly files into a single typed table of unfiltered readings."""
    files = readings.select_files(
        resolve_tables(spark, data_dir).read("archive_files"), ARCHIVE
    )
    period = col("stamp").alias("period")
    return readings.read_readings(files).select(
        *FILE_ORDER,
        "kind",
        "wsi",
        period,
        "element",
        "ts",
        "value",
        "value_is_float",
        "quality"
    )


def rejected_inputs(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Quarantine all unparseable data files and rows, with the rejection reason."""
    tables = resolve_tables(spark, data_dir)
    files = union_all(
        readings.select_files(tables.read("archive_files"), ARCHIVE),
        readings.select_files(tables.read("feed_files"), FEED),
    )
    return Warehouse.scratch(spark).quarantine(
        "audit", readings.select_rejects(readings.parse_rows(files))
    )


def load_funnel(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Count the loaded rows, and the dropped rows by reason, for each monthly ten-minute file."""
    tables = resolve_tables(spark, data_dir)
    return archive_audit.ingestion_funnel(
        tables.read("archive_files"), tables.read("weather_stations")
    )


def quality_code_profile(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Profile value types and quality codes to show how much data the ingestion filters drop."""
    return archive_audit.quality_profile(
        resolve_tables(spark, data_dir).read("archive_files")
    )


def point_key_conflicts(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Find point keys where one quality-checked reading silently overwrites another with a different value."""
    tables = resolve_tables(spark, data_dir)
    return archive_audit.key_conflicts(
        tables.read("archive_files"), tables.read("weather_stations")
    )


def provisional_vs_checked(
    spark: SparkSession, data_dir: Inputs, period: str = "202412"
) -> DataFrame:
    """Report how restating a month would affect each series."""
    tables = resolve_tables(spark, data_dir)
    return archive_audit.restatement_effect(
        tables.read("stored_points"),
        tables.read("archive_files"),
        tables.read("weather_stations"),
        period,
    )


def rainfall_cross_check(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Reconcile each published daily rainfall total with the sum of the station's ten-minute rainfall."""
    return archive_audit.rainfall_agreement(
        resolve_tables(spark, data_dir).read("archive_files")
    )


def run_calendar(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Return the hourly run schedule, showing missed and duplicate runs."""
    return feed_audit.schedule(resolve_tables(spark, data_dir).read("feed_files"))


def missed_readings(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Find readings that the feed published but no hourly run ingested, with the reason."""
    return feed_audit.never_admitted(resolve_tables(spark, data_dir).read("feed_files"))


def feed_latency(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Measure publication latency per station and count the readings that arrive too late for their run."""
    return feed_audit.latency(resolve_tables(spark, data_dir).read("feed_files"))


def feed_revisions(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Build a change log of the values that the source revised between hourly fetches."""
    return feed_audit.revisions(resolve_tables(spark, data_dir).read("feed_files"))
