"""A warehouse table of downloaded files, partitioned by fetch date and optionally bucketed."""

import math
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from skyledger.functions import clock
from skyledger.operators.rows import (
    conform_to_schema,
    with_bucket_metadata,
    empty_dataframe,
)
from skyledger.schemas import FILES
from skyledger.sinks.folders import create_marker, exists, glob_paths, qualify_path

# Target amount of text per Parquet file. Streams read whole files, so this is also the minimum micro-batch size.
TARGET_FILE_BYTES = 64 << 20

_BUCKET_MARKER_PREFIX = "_BUCKETS-"


@dataclass(frozen=True)
class DownloadTable:
    """A table partitioned as `path/fetch_day=yyyy-MM-dd`. Concurrent writers are not supported.

    If `bucketed` is set, a new table is bucketed by `file_id`, with one bucket per session shuffle partition.
    Joins then shuffle only the lookup side and never the file bodies. Unlike bucketing by station,
    this avoids skew even if one station sends a third of all files.
    """

    spark: SparkSession
    path: str
    bucketed: bool = False

    def read(self) -> DataFrame:
        """Read all downloads. The result is empty before the first write."""
        if not (num_buckets := self.stored_buckets()):
            return self._read_folders([self.path])
        with self._registered(
            num_buckets, FILES, "OPTIONS (recursiveFileLookup true)"
        ) as table_name:
            return with_bucket_metadata(
                self.spark.table(table_name), "file_id", num_buckets
            )

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the downloads fetched on `days` without listing other partitions."""
        return self._read_folders([f"{self.path}/fetch_day={day}" for day in days])

    def stored_buckets(self) -> int | None:
        """Return the stored table's bucket count, or None if it is not bucketed."""
        markers = glob_paths(self.spark, f"{self.path}/{_BUCKET_MARKER_PREFIX}*")
        return int(markers[0].rpartition(_BUCKET_MARKER_PREFIX)[2]) if markers else None

    def arrange(self, files_df: DataFrame, total_bytes: int = 0) -> DataFrame:
        """Repartition files, whose sizes sum to `total_bytes`, for writing. Call this before reading their bodies."""
        if num_buckets := self._buckets():
            return files_df.repartition(num_buckets, "file_id")
        num_tasks = max(
            math.ceil(total_bytes / TARGET_FILE_BYTES),
            self.spark.sparkContext.defaultParallelism,
        )
        return files_df.repartitionByRange(num_tasks, "fetched_at", xxhash64("file_id"))

    def append(self, files_df: DataFrame) -> None:
        """Append downloads repartitioned by `arrange`. Their IDs must not already exist in the table."""
        df = conform_to_schema(files_df, FILES).withColumn(
            "fetch_day", clock.utc_day("fetched_at")
        )
        if num_buckets := self._buckets():
            create_marker(
                self.spark, f"{self.path}/{_BUCKET_MARKER_PREFIX}{num_buckets}"
            )
            with self._registered(
                num_buckets, f"{FILES}, fetch_day DATE", "PARTITIONED BY (fetch_day)"
            ) as table_name:
                df.write.insertInto(table_name)
        else:
            df.write.parquet(self.path, mode="append", partitionBy="fetch_day")

    def overwrite(self, files_df: DataFrame) -> None:
        """Overwrite the table. `files_df` must not read from this table."""
        writer = empty_dataframe(self.spark, f"{FILES}, fetch_day DATE").write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(self.path, mode="overwrite", partitionBy="fetch_day")
        self.append(files_df)

    def _buckets(self) -> int | None:
        default_buckets = (
            int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            if self.bucketed
            else None
        )
        return self.stored_buckets() or default_buckets

    def _read_folders(self, paths: list[str]) -> DataFrame:
        if not (existing_paths := [path for path in paths if exists(self.spark, path)]):
            return empty_dataframe(self.spark, FILES)
        return self.spark.read.schema(FILES).parquet(
            *existing_paths, recursiveFileLookup=True
        )

    @contextmanager
    def _registered(
        self, num_buckets: int, schema: str, table_clauses: str
    ) -> Iterator[str]:
        """Temporarily register the path as an external table, as Spark reads bucket metadata only from its catalog."""
        table_name = f"skyledger_downloads_{uuid.uuid4().hex}"
        location = (
            qualify_path(self.spark, self.path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self.spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {table_clauses} "
            f"CLUSTERED BY (file_id) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
