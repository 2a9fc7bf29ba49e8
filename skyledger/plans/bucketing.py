"""Maintain a bucketed copy of the monthly files table, for installations with too many stations to broadcast.

Without a broadcast join, every load of the unbucketed table would shuffle all file bodies to join them to stations.
With the bucketed copy, each body is shuffled once when it is added, and later loads parse it without a shuffle.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from skyledger.scratch import materialize
from skyledger.sinks.downloads import DownloadTable
from skyledger.sinks.folders import exists
from skyledger.sinks.warehouse import Warehouse

_DOWNLOAD_KEY = ["file_id", "fetched_at", "file_name"]

logger = logging.getLogger(__name__)


def _bucketed_archive_table(warehouse: Warehouse) -> DownloadTable:
    return DownloadTable(
        warehouse.spark, warehouse.path("bucketed/archive_files.parquet"), bucketed=True
    )


def has_bucketed_archive(warehouse: Warehouse) -> bool:
    """Return whether the warehouse has a bucketed copy of the archive, even an incomplete one."""
    return exists(warehouse.spark, _bucketed_archive_table(warehouse).path)


def bucket_archive(warehouse: Warehouse, archive: DataFrame) -> DataFrame:
    """Sync the bucketed copy with `archive`, whose IDs must be unique, and return the copy.

    Downloads are immutable, so the tables are compared by ID, fetch time and name, and only the bodies of new files
    are shuffled. If a file was removed or renamed in `archive`, the copy is rebuilt. An interrupted run leaves
    only complete files, and the next run appends the rest.
    """
    target = _bucketed_archive_table(warehouse)
    source_keys = archive.select(*_DOWNLOAD_KEY, lit(True).alias("is_wanted"))
    target_keys = target.read().select(*_DOWNLOAD_KEY, lit(True).alias("is_copied"))
    diff = source_keys.join(target_keys, _DOWNLOAD_KEY, "full").filter(
        "is_wanted IS NULL OR is_copied IS NULL"
    )
    diff = materialize(diff, "differing-files")
    n_new, n_stale, min_id = diff.agg(
        count("is_wanted"), count("is_copied"), F.min("file_id")
    ).first()
    if n_stale or not target.stored_buckets():
        target.overwrite(target.arrange(archive))
        logger.info("The monthly files were laid out in buckets afresh")
    elif n_new:
        # The file_id predicate is pushed down to the scan, which skips older row groups.
        target.append(
            target.arrange(
                archive.filter(col("file_id") >= min_id).join(
                    diff, "file_id", "left_semi"
                )
            )
        )
        logger.info("Monthly files added to the buckets: %d", n_new)
    return target.read()
