"""The warehouse directory that holds all job output for a deployment."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from skyledger.scratch import new_scratch_path
from skyledger.sinks.catalog_store import CatalogStore
from skyledger.sinks.changes import ChangeFeed
from skyledger.sinks.folders import read_parquet_or_empty
from skyledger.sinks.journal import PointJournal
from skyledger.sinks.point_store import PointStore

QUARANTINE_SCHEMA = "origin STRING, file_id BIGINT, pos BIGINT, file_name STRING, reason STRING, load STRING"


@dataclass(frozen=True)
class Warehouse:
    """A root directory with `points/`, `changes/`, `catalog/`, `quarantine/`, `checkpoints/` and derived tables."""

    spark: SparkSession
    root: str
    journal: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def journaled(self, name: str) -> "Warehouse":
        """Return a view of this warehouse that reads and writes points through the journal `name`."""
        return replace(self, journal=name)

    def path(self, name: str) -> str:
        """Return the path of a table or directory in this warehouse."""
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def points(self) -> PointStore | PointJournal:
        """The point store, wrapped in a journal if one is configured."""
        store = PointStore(self.spark, self.path("points"), self.changes)
        return (
            PointJournal(store, self.path(f"journals/{self.journal}"))
            if self.journal
            else store
        )

    @property
    def changes(self) -> ChangeFeed:
        """The change feed of the point store."""
        return ChangeFeed(self.spark, self.path("changes"))

    @property
    def catalog(self) -> CatalogStore:
        """The station catalog."""
        return CatalogStore(self.spark, self.path("catalog"))

    def save(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads it back."""
        df.write.option("partitionOverwriteMode", "static").parquet(
            self.path(name), mode="overwrite", partitionBy=list(partition_by)
        )
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def quarantine(self, load_id: str, rejected_df: DataFrame) -> DataFrame:
        """Quarantine a load's rejected records, overwriting those from any earlier run of the same load."""
        return self.save(f"quarantine/load={load_id}", rejected_df)

    def quarantined(self) -> DataFrame:
        """Read all quarantined files and rows, with the rejection reason and the load that rejected them."""
        return read_parquet_or_empty(
            self.spark, self.path("quarantine"), QUARANTINE_SCHEMA
        )
