"""Hold monthly files for stations missing from the catalog, and load them once a refresh adds those stations.

A station often sends data for weeks before it appears in a snapshot. The monthly loads skip its files, and
the source retains each month for only a year, so those weeks would otherwise be lost.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skyledger.functions.names import has_kind_prefix
from skyledger.functions.text import station_key
from skyledger.operators import readings
from skyledger.parallel import run_concurrently
from skyledger.plans.loading import LoadReport, load_files, load_name
from skyledger.plans.monthly import RESTATED_KINDS
from skyledger.schemas import ARCHIVE
from skyledger.scratch import cached, materialize
from skyledger.sinks import editions
from skyledger.sinks.downloads import DownloadTable
from skyledger.sinks.warehouse import Warehouse
from skyledger.sources.envelopes import parse_envelopes

HELD_FILES = "held_files"
HELD_STATIONS = "held_stations"

logger = logging.getLogger(__name__)


def _held_table(warehouse: Warehouse) -> DownloadTable:
    version_path = editions.get_current_version_path(
        warehouse.spark, warehouse.path(HELD_FILES)
    )
    return DownloadTable(warehouse.spark, version_path, bucketed=True)


def held_files(warehouse: Warehouse) -> DataFrame:
    """Return the downloads held until their station is added to the catalog."""
    return _held_table(warehouse).read()


def held_stations(files: DataFrame) -> DataFrame:
    """Summarise held files per `wsi`: file count, first and last month, and earliest fetch time."""
    return (
        readings.parse_file_names(files, ARCHIVE)
        .groupBy(station_key("wsi").alias("wsi"))
        .agg(
            F.count("*").alias("n_files"),
            F.min("stamp").alias("first_period"),
            F.max("stamp").alias("last_period"),
            F.min("fetched_at").alias("waiting_since"),
        )
    )


def hold_unknown_files(
    warehouse: Warehouse, archive: DataFrame, stations: DataFrame
) -> None:
    """Hold the ten-minute and daily files with no match in `stations`, quarantining any that are corrupt.

    Stations are looked up from file names, so only unmatched files are parsed. Files already held are skipped.
    """
    table = _held_table(warehouse)
    monthly_files = archive.filter(has_kind_prefix(*RESTATED_KINDS))
    enriched = readings.enrich_with_station(
        readings.parse_file_names(monthly_files.drop("body"), ARCHIVE), stations
    )
    unmatched_ids = enriched.filter(
        col("kind").isNotNull() & col("field").isNull()
    ).select("file_id")
    new_ids = materialize(
        unmatched_ids.join(table.read(), "file_id", "left_anti"), "unknown-files"
    )
    files = table.arrange(
        monthly_files.join(new_ids, "file_id", "left_semi")
    ).dropDuplicates(["file_id"])
    with cached(
        parse_envelopes(files.withColumn("text", col("body"))).drop("header", "rows")
    ) as parsed:
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.quarantine(
                load_name("hold", monthly_files),
                readings.damaged_files(parsed, ARCHIVE),
            ),
            lambda: table.append(
                parsed.filter(col("damage").isNull()).withColumnRenamed("text", "body")
            ),
        )


def release_held_files(warehouse: Warehouse) -> LoadReport | None:
    """Upsert quality-checked readings from held files whose station is now in the catalog; return None if none match.

    Unmatched files remain held and are reported in the `held_stations` table. Released files are removed atomically,
    and only after their points are written, so an interrupted run loses no files.
    """
    spark = warehouse.spark
    stations = warehouse.catalog.read().stations.drop("usable_from")
    report = None
    files = readings.enrich_with_station(
        readings.parse_file_names(held_files(warehouse), ARCHIVE), stations
    )
    matched = files.filter(col("field").isNotNull())
    unmatched = files.filter(col("field").isNull())
    if not matched.isEmpty():
        with editions.stage_next_version(
            spark, warehouse.path(HELD_FILES)
        ) as staging_path:
            report, _ = run_concurrently(
                spark,
                lambda: load_files(
                    warehouse,
                    load_name("release", matched),
                    matched,
                    readings.is_restated(),
                ),
                lambda: DownloadTable(spark, staging_path, bucketed=True).overwrite(
                    unmatched
                ),
            )
    if count := warehouse.save(HELD_STATIONS, held_stations(unmatched)).count():
        logger.info(
            "Stations whose files stay held, listed in %s: %d",
            warehouse.path(HELD_STATIONS),
            count,
        )
    return report
