"""Repartition a backlog of a few large Parquet files into files that a stream can read in bounded micro-batches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, zeroifnull

from skyledger.operators.rows import semi_join, anti_join
from skyledger.scratch import materialize
from skyledger.sinks.downloads import TARGET_FILE_BYTES, DownloadTable
from skyledger.sinks.warehouse import Warehouse


def split_folder(warehouse: Warehouse) -> str:
    """Return the directory of the split tables, which has the same layout as an input directory."""
    return warehouse.path("backlog")


def split_backlog(
    warehouse: Warehouse,
    files: DataFrame,
    table: str,
    target_bytes: int = TARGET_FILE_BYTES,
) -> int:
    """Append the downloads missing from the warehouse's copy of `table` and return the number added.

    Each new Parquet file holds about `target_bytes` of text from one range of fetches. A larger fetch, such as
    an initial full download, is split by ID. Downloads are identified by ID and deduplicated, so rerunning
    after an interruption neither loses nor duplicates data.
    """
    target = DownloadTable(
        warehouse.spark, f"{split_folder(warehouse)}/{table}.parquet"
    )
    new_ids = materialize(
        anti_join(files.select("file_id").distinct(), target.read(), ["file_id"]),
        "new-ids",
    )
    if count := new_ids.count():
        new_files = semi_join(files, new_ids, ["file_id"])
        keys = ["fetched_at", "file_id"]
        (n_bytes,) = new_files.agg(zeroifnull(F.sum(octet_length("body")))).first()
        target.append(
            new_files.repartitionByRange(
                max(math.ceil(n_bytes / target_bytes), 1), *keys
            ).dropDuplicates(keys)
        )
    return count
