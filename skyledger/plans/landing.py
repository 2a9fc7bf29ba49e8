"""Compact a landing folder's small files into a download table for batch and streaming loads."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lag, lit, octet_length, sha2, when

from skyledger.errors import IncompletePackingError
from skyledger.functions import clock
from skyledger.operators.readings import damaged_files
from skyledger.operators.rows import conform_to_schema, repartition_scan
from skyledger.scratch import cached, materialize
from skyledger.sinks import editions
from skyledger.sinks.downloads import DownloadTable
from skyledger.sinks.folders import read_parquet_or_empty
from skyledger.sinks.warehouse import Warehouse
from skyledger.sources.envelopes import parse_envelopes
from skyledger.sources.landing import LandingFolder, assign_file_ids

FETCH_MANIFEST_SCHEMA = "folder STRING, fetched_at TIMESTAMP, modified_ns BIGINT, n_files BIGINT, n_bytes BIGINT"
# Object stores have no folder modification time, so there a fetch is complete once another starts this much later.
MAX_FETCH_DURATION = 50 * clock.MINUTE

logger = logging.getLogger(__name__)


def packed_folder(warehouse: Warehouse) -> str:
    """Return the directory of the packed tables, which has the same layout as an input directory."""
    return warehouse.path("downloads")


def _packed_download_table(warehouse: Warehouse, table: str) -> DownloadTable:
    """Return a packed table. Monthly files are bucketed for the whole-file join to stations; others are streamed."""
    return DownloadTable(
        warehouse.spark,
        f"{packed_folder(warehouse)}/{table}.parquet",
        table == "archive_files",
    )


def read_packed_table(warehouse: Warehouse, table: str) -> DataFrame:
    """Read all packed files of the given download table."""
    return _packed_download_table(warehouse, table).read()


def finished_fetches(warehouse: Warehouse, table: str) -> DataFrame:
    """Read the manifest of fully packed fetches, with each folder's modification time as of packing."""
    version_path = editions.get_current_version_path(
        warehouse.spark, warehouse.path(f"manifests/{table}")
    )
    return read_parquet_or_empty(warehouse.spark, version_path, FETCH_MANIFEST_SCHEMA)


def _record_finished(
    warehouse: Warehouse, table: str, fetches: DataFrame, files: DataFrame
) -> None:
    latest_fetch = fetches.agg(F.max("fetched_at")).scalar()
    is_finished = col("modified_ns").isNotNull() | (
        clock.elapsed("fetched_at", latest_fetch) >= MAX_FETCH_DURATION
    )
    folder_stats = files.groupBy("folder").agg(
        F.count("*").alias("n_files"), F.sum("n_bytes").alias("n_bytes")
    )
    finished = (
        fetches.filter(is_finished)
        .join(folder_stats, "folder", "left")
        .fillna(0, ["n_files", "n_bytes"])
    )
    unchanged = finished_fetches(warehouse, table).join(fetches, "folder", "left_anti")
    with editions.stage_next_version(
        warehouse.spark, warehouse.path(f"manifests/{table}")
    ) as staging_path:
        unchanged.union(conform_to_schema(finished, FETCH_MANIFEST_SCHEMA)).hint(
            "rebalance"
        ).write.parquet(staging_path, mode="overwrite")


def pack_landing(
    warehouse: Warehouse,
    folder: str,
    table: str = "feed_files",
    *,
    recheck: bool = False,
) -> int:
    """Append new landing files to the packed table, quarantine empty and corrupt ones, and return the number added.

    Runs are incremental: a fetch in the manifest is skipped unless its folder has changed or `recheck` is set.
    The manifest is updated last, so rerunning after an interruption neither loses nor duplicates data.
    Raises `IncompletePackingError` if a fetched file, such as a hidden file, is still missing from the table.
    """
    landing = LandingFolder(warehouse.spark, folder)
    packed_table = _packed_download_table(warehouse, table)
    all_fetches = landing.fetches()
    join_keys = ["fetched_at", "file_name"]
    processed_fetches = (
        finished_fetches(warehouse, table)
        .select(*all_fetches.columns)
        .filter(lit(not recheck))
    )
    pending_fetches = materialize(all_fetches.subtract(processed_fetches), "fetches")
    if not (
        days := [
            day
            for (day,) in pending_fetches.select(clock.utc_day("fetched_at"))
            .distinct()
            .collect()
        ]
    ):
        return 0

    files = materialize(landing.files(pending_fetches), "listed")
    existing = packed_table.read_days(days)
    new_files = materialize(
        assign_file_ids(
            files.filter("is_download").join(existing, join_keys, "left_anti"), existing
        ),
        "numbered",
    )
    count, n_bytes, min_id = new_files.agg(
        F.count("*"), F.sum("n_bytes"), F.min("file_id")
    ).first()
    if count:
        with cached(
            landing.with_bodies(packed_table.arrange(new_files, n_bytes))
        ) as downloads:
            rejected = damaged_files(
                parse_envelopes(downloads), table.removesuffix("_files")
            )
            warehouse.quarantine(f"pack-{table}-{min_id}", rejected)
            packed_table.append(downloads)

    incomplete_folders = materialize(
        files.join(packed_table.read_days(days), join_keys, "left_anti")
        .select("folder")
        .distinct(),
        "short",
    )
    _record_finished(
        warehouse,
        table,
        pending_fetches.join(incomplete_folders, "folder", "left_anti"),
        files,
    )
    if examples := incomplete_folders.take(10):
        raise IncompletePackingError(
            f"not every file was packed of {', '.join(row.folder for row in examples)}"
        )
    logger.info("Files packed into %s: %d", table, count)
    return count


def inventory(files: DataFrame) -> DataFrame:
    """Return each packed file's size, checksum, state and row count, and whether it matches its previous fetch."""
    hashed = files.withColumns(
        {"n_bytes": octet_length("body").cast("long"), "sha256": sha2("body", 256)}
    )
    state = (
        when(col("n_bytes") == 0, "empty")
        .when(col("damage").isNull(), "readable")
        .otherwise("damaged")
    )
    previous_sha256 = lag("sha256").over(
        Window.partitionBy("file_name").orderBy("fetched_at")
    )
    return (
        parse_envelopes(repartition_scan(hashed, "file_id"))
        .withColumns({"state": state, "n_rows": array_size("rows").cast("long")})
        .select("fetched_at", "file_name", "n_bytes", "sha256", "state", "n_rows")
        .withColumn("unchanged", col("sha256").eqNullSafe(previous_sha256))
    )
