"""Read downloaded files from a landing directory, using the same schema as the download tables.

The feed reuses one file name all day, so each fetch lands in its own directory, named after its UTC start
time: `landing/20250115T073003Z/10m-…-20250115.json`. File names that would be treated as hidden, or that
are invalid on a file system, are percent-encoded and prefixed with `%%`.

Spark's built-in readers collect every path on the driver and skip empty files. Here, executor tasks list
directories and read files through Arrow's file systems, so the file listing stays a DataFrame throughout.
"""

import os
import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime
from itertools import accumulate, groupby, islice

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    convert_timezone,
    date_format,
    lit,
    regexp_extract,
    replace,
    substr,
    try_to_timestamp,
    try_url_decode,
    unix_seconds,
    url_encode,
    when,
)

from skyledger.functions.names import base_name
from skyledger.operators.rows import (
    TASKS_PER_CORE,
    conform_to_schema,
    join_lookup,
    empty_dataframe,
    number_rows,
)
from skyledger.schemas import FILES
from skyledger.sinks.folders import qualify_path

IDS_PER_SECOND = 2**30
# Number of concurrent file reads per task, and the approximate size of each output batch.
READS_AT_ONCE, BATCH_BYTES = 8, 16 << 20

_ENTRIES_PER_BATCH = 10_000
_FETCH_NAME_PATTERN = r"\d{8}T\d{6}(?:\.\d{6})?Z"
_ENCODED_PREFIX = "%%"
_HIDDEN_NAME_PATTERN = r"^[._]|\._COPYING_\z"
_UNSAFE_NAME_PATTERN = (
    rf"{_HIDDEN_NAME_PATTERN}|^(?:{_ENCODED_PREFIX}|\z)|[/:\\\x00-\x1f]"
)


def build_landing_path() -> Column:
    """Build a download's path, relative to the landing directory, from `fetched_at` and `file_name`."""
    fetched_at_utc = convert_timezone(
        None, lit("UTC"), col("fetched_at").cast("timestamp_ntz")
    )
    fetch_dir = replace(
        date_format(fetched_at_utc, "yyyyMMdd'T'HHmmss.SSSSSS'Z'"), lit(".000000")
    )
    name = col("file_name")
    encoded_name = concat(
        lit(_ENCODED_PREFIX), replace(url_encode(name), lit("_"), lit("%5F"))
    )
    return concat_ws(
        "/",
        fetch_dir,
        when(name.rlike(_UNSAFE_NAME_PATTERN), encoded_name).otherwise(name),
    )


def _parse_fetch_time(path_col: str) -> Column:
    timestamp_str = regexp_extract(path_col, rf"/({_FETCH_NAME_PATTERN})\z", 1)
    return try_to_timestamp(timestamp_str, lit("yyyyMMdd'T'HHmmss[.SSSSSS]X")).alias(
        "fetched_at"
    )


@dataclass(frozen=True)
class LandingFolder:
    """A directory with one subdirectory per fetch, on a local or mounted file system, HDFS, S3, GCS or Azure."""

    spark: SparkSession
    folder: str

    def fetches(self) -> DataFrame:
        """List each fetch's `folder`, `fetched_at` and, if the file system tracks it, the directory's `modified_ns`.

        Does not list the contents of the fetch directories.
        """
        root_df = self.spark.range(1, numPartitions=1).select(
            lit(self._located()[1]).alias("folder")
        )
        folders_df = self._entries(root_df).filter("is_folder")
        fetches_df = folders_df.select(
            col("path").alias("folder"), _parse_fetch_time("path"), "modified_ns"
        )
        return fetches_df.dropna(subset="fetched_at")

    def files(self, fetches_df: DataFrame) -> DataFrame:
        """List `folder`, `fetched_at`, `path`, `file_name` and `n_bytes` for every entry in the given fetches.

        `is_download` is false for subdirectories and hidden files, such as files that are still being written.
        """
        name = base_name("path")
        decoded_name = when(
            name.startswith(_ENCODED_PREFIX),
            try_url_decode(substr(name, lit(len(_ENCODED_PREFIX) + 1))),
        )
        return self._entries(self._dealt(fetches_df.select("folder"), "folder")).select(
            "folder",
            _parse_fetch_time("folder"),
            "path",
            coalesce(decoded_name, name).alias("file_name"),
            "n_bytes",
            (~col("is_folder") & ~name.rlike(_HIDDEN_NAME_PATTERN)).alias(
                "is_download"
            ),
        )

    def with_bodies(self, files_df: DataFrame) -> DataFrame:
        """Load a `files` listing with assigned IDs as downloads. Each task reads the files in its own partition."""
        file_system, _ = self._located()

        def read_file(path: str) -> bytes:
            with file_system.open_input_stream(path, compression=None) as file:
                return file.read()

        def add_bodies(batches):
            with ThreadPoolExecutor(READS_AT_ONCE) as pool:
                for batch in batches:
                    chunk_ids = [
                        total // BATCH_BYTES
                        for total in accumulate(batch["n_bytes"].to_pylist())
                    ]
                    for _, row_indices in groupby(
                        range(len(batch)), chunk_ids.__getitem__
                    ):
                        chunk = batch.take(list(row_indices))
                        bodies = pa.array(
                            list(pool.map(read_file, chunk["path"].to_pylist())),
                            pa.binary(),
                        )
                        yield chunk.drop_columns(["path", "n_bytes"]).append_column(
                            "body", bodies
                        )

        metadata_df = files_df.select(
            "file_id", "fetched_at", "file_name", "path", "n_bytes"
        )
        return conform_to_schema(
            metadata_df.mapInArrow(
                add_bodies, FILES.replace("body STRING", "body BINARY")
            ),
            FILES,
        )

    def _located(self) -> tuple[FileSystem, str]:
        uri = qualify_path(self.spark, self.folder)
        if uri.startswith("file:"):
            return LocalFileSystem(), uri.removeprefix("file:")
        return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))

    def _dealt(self, df: DataFrame, partition_key: str) -> DataFrame:
        return df.repartition(
            TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism, partition_key
        )

    def _entries(self, folders_df: DataFrame) -> DataFrame:
        """List the entries of the given directories, with their sizes and modification times.

        Remote listings include this metadata, but local and mounted directories need a stat call per file. Their paths
        are redistributed across tasks as they are listed, so no task buffers or stats a whole directory, however large.
        """
        file_system, _ = self._located()

        def to_record_batches(
            folders: pa.Array, file_infos: list[FileInfo]
        ) -> list[pa.RecordBatch]:
            columns = {
                "folder": folders,
                "path": pa.array((entry.path for entry in file_infos), pa.string()),
                "is_folder": pa.array(
                    (not entry.is_file for entry in file_infos), pa.bool_()
                ),
                "n_bytes": pa.array((entry.size for entry in file_infos), pa.int64()),
                "modified_ns": pa.array(
                    (entry.mtime_ns for entry in file_infos), pa.int64()
                ),
            }
            exists_mask = pa.array(
                (entry.type != FileType.NotFound for entry in file_infos), pa.bool_()
            )
            return pa.table(columns).filter(exists_mask).to_batches(_ENTRIES_PER_BATCH)

        def list_entries(batches):
            for folder in (
                folder for batch in batches for folder in batch["folder"].to_pylist()
            ):
                file_infos = file_system.get_file_info(
                    FileSelector(folder, allow_not_found=True)
                )
                yield from to_record_batches(
                    pa.repeat(folder, len(file_infos)), file_infos
                )

        def stat_paths(batches):
            for batch in batches:
                yield from to_record_batches(
                    batch["folder"],
                    file_system.get_file_info(batch["path"].to_pylist()),
                )

        schema = "folder STRING, path STRING, is_folder BOOLEAN, n_bytes BIGINT, modified_ns BIGINT"
        if isinstance(file_system, LocalFileSystem):
            return self._dealt(_list_local_paths(folders_df), "path").mapInArrow(
                stat_paths, schema
            )
        return folders_df.mapInArrow(list_entries, schema)


def _list_local_paths(folders_df: DataFrame) -> DataFrame:
    """List the `path` of every entry in each local or mounted `folder`, in batches of bounded size."""

    def list_paths(batches):
        for folder in (
            folder for batch in batches for folder in batch["folder"].to_pylist()
        ):
            with suppress(FileNotFoundError), os.scandir(folder) as entries:
                while paths := [
                    entry.path for entry in islice(entries, _ENTRIES_PER_BATCH)
                ]:
                    yield pa.record_batch(
                        {"folder": pa.repeat(folder, len(paths)), "path": paths}
                    )

    return folders_df.mapInArrow(list_paths, "folder STRING, path STRING")


def assign_file_ids(
    files_df: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Add a unique `file_id` in fetch order: the fetch's epoch second and a counter that resumes from `existing_df`."""
    epoch_second = unix_seconds("fetched_at").alias("second")
    numbered_df = number_rows(
        files_df.select("*", epoch_second), "number", ["fetched_at", "file_name"]
    )
    offsets_df = numbered_df.groupBy("second").agg(F.min("number").alias("first"))
    max_ids_df = (
        (existing_df or empty_dataframe(files_df.sparkSession, FILES))
        .groupBy(epoch_second)
        .agg(F.max("file_id").alias("taken"))
    )
    first_id = coalesce(col("taken") + 1, col("second") * IDS_PER_SECOND)
    return join_lookup(
        numbered_df, offsets_df.join(max_ids_df, "second", "left"), ["second"]
    ).select(
        (first_id + col("number") - col("first")).alias("file_id"), *files_df.columns
    )


def read_landing(
    spark: SparkSession, folder: str, fetched_at: datetime | None = None
) -> DataFrame:
    """Read each landed file as a download row. If `fetched_at` is given, read only that fetch."""
    landing = LandingFolder(spark, folder)
    fetches_df = landing.fetches().filter(
        col("fetched_at") == fetched_at if fetched_at else lit(True)
    )
    files_df = assign_file_ids(landing.files(fetches_df).filter("is_download"))
    return landing.with_bodies(
        files_df.repartition(
            TASKS_PER_CORE * spark.sparkContext.defaultParallelism, "file_id"
        )
    )
