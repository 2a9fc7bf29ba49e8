"""Store the catalog as three Parquet tables."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.operators.catalog import Catalog
from skyledger.operators.rows import conform_to_schema
from skyledger.parallel import run_concurrently
from skyledger.sinks import editions
from skyledger.sinks.folders import read_parquet_or_empty

_TABLE_SCHEMAS = {
    "stations": f"{schemas.STATIONS}, added_in STRING, usable_from TIMESTAMP",
    "measurements": f"{schemas.MEASUREMENTS}, added_in STRING",
    "links": f"{schemas.LINKS}, added_in STRING",
}


@dataclass(frozen=True)
class CatalogStore:
    """Versioned `stations`, `measurements` and `links` tables under `path`. Supports one writer at a time."""

    spark: SparkSession
    path: str

    def read(self) -> Catalog:
        """Read the current catalog version, or an empty catalog before the first write."""
        folder = editions.get_current_version_path(self.spark, self.path)
        tables = {
            name: read_parquet_or_empty(self.spark, f"{folder}/{name}", schema)
            for name, schema in _TABLE_SCHEMAS.items()
        }
        return Catalog(**tables)

    def replace(self, catalog: Catalog) -> None:
        """Replace the stored catalog atomically, so readers never see a partial update."""
        with editions.stage_next_version(self.spark, self.path) as folder:
            run_concurrently(
                self.spark,
                *(
                    partial(_write, folder, *table)
                    for table in catalog._asdict().items()
                ),
            )

    def append(self, additions: Catalog) -> None:
        """Append to all three tables in a single new version, so readers never see a station without its links."""
        if not all(table.isEmpty() for table in additions):
            self.replace(self.read().union(additions))


def _write(folder: str, name: str, table: DataFrame) -> None:
    conform_to_schema(table, _TABLE_SCHEMAS[name]).write.parquet(
        f"{folder}/{name}", mode="overwrite"
    )
