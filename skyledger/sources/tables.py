"""Readers for the input tables: downloads, directory listings, and an existing point store and catalog."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.operators.catalog import Catalog
from skyledger.sinks.downloads import DownloadTable

BATCH_SETTING = "spark.skyledger.stream.batchBytes"
# Downloads compress about 20x, so this is a few minutes of work per core.
BATCH_BYTES_PER_CORE = 32 << 20

DOWNLOAD_TABLES = ("archive_files", "feed_files", "metadata_files")
TABLE_SCHEMAS = {
    **dict.fromkeys(DOWNLOAD_TABLES, schemas.FILES),
    "folder_listings": schemas.LISTINGS,
    "stored_points": schemas.POINTS,
    "weather_stations": schemas.STATIONS,
    "measurements": schemas.MEASUREMENTS,
    "station_measurements": schemas.LINKS,
}


@dataclass(frozen=True)
class Tables:
    """A directory that stores each input table as a Parquet file or directory named `NAME.parquet`."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, preserving its bucketing if it has any."""
        path = f"{self.folder}/{name}.parquet"
        if (
            name in DOWNLOAD_TABLES
            and (download_table := DownloadTable(self.spark, path)).stored_buckets()
        ):
            return download_table.read()
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            path, recursiveFileLookup=name in DOWNLOAD_TABLES
        )

    def stream(self, name: str, batch_bytes: int | None = None) -> DataFrame:
        """Stream a table's existing and new Parquet files in micro-batches of bounded size.

        Each micro-batch reads whole files up to `batch_bytes`, and always at least one. The limit defaults to the
        session's `spark.skyledger.stream.batchBytes`, or 32 MB per core if unset. Any backlog is therefore processed
        in batches that fit the cluster, and an interruption loses at most one batch of work.
        """
        default_batch_bytes = (
            BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name]).options(
            maxBytesPerTrigger=batch_bytes
            or self.spark.conf.get(BATCH_SETTING, str(default_batch_bytes)),
            recursiveFileLookup=name in DOWNLOAD_TABLES,
        )
        # The file source rejects a path to a single file, but accepts a glob that matches one.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")

    def catalog(self) -> Catalog:
        """Read the three catalog tables."""
        return Catalog(
            self.read("weather_stations"),
            self.read("measurements"),
            self.read("station_measurements"),
        )


# A query's inputs: the path to the input table directory, or a `Tables` instance.
Inputs = str | Tables


def resolve_tables(spark: SparkSession, inputs: Inputs) -> Tables:
    """Return `inputs` as a `Tables` instance, wrapping it if it is a path."""
    return inputs if isinstance(inputs, Tables) else Tables(spark, inputs)
