"""Input tables for a running deployment."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.operators.rows import conform_to_schema
from skyledger.plans.bucketing import bucket_archive, has_bucketed_archive
from skyledger.plans.landing import pack_landing, read_packed_table
from skyledger.sinks.folders import exists
from skyledger.sinks.warehouse import Warehouse
from skyledger.sources.tables import DOWNLOAD_TABLES, TABLE_SCHEMAS, Tables

_CATALOG_TABLES = {
    "weather_stations": "stations",
    "measurements": "measurements",
    "station_measurements": "links",
}


@dataclass(frozen=True)
class WarehouseTables(Tables):
    """Input tables that use the warehouse's point store and catalog when they exist.

    If `landing` is set, downloads come from its subdirectories (`feed_files` etc.), and newly fetched files are
    packed into the warehouse first. Otherwise, monthly files come from the warehouse's bucketed copy, if there is
    one, which is refreshed first.
    """

    warehouse: Warehouse
    landing: str | None = None

    def keeps(self, dir_name: str) -> bool:
        """Return whether the warehouse contains the given directory, such as `points` or `catalog`."""
        return exists(self.spark, self.warehouse.path(dir_name))

    def read(self, name: str) -> DataFrame:
        """Read a table from the warehouse or landing directory, falling back to the input table."""
        if name == "stored_points" and self.keeps("points"):
            return conform_to_schema(self.warehouse.points.read(), TABLE_SCHEMAS[name])
        if name in _CATALOG_TABLES and self.keeps("catalog"):
            return conform_to_schema(
                getattr(self.warehouse.catalog.read(), _CATALOG_TABLES[name]),
                TABLE_SCHEMAS[name],
            )
        if name in DOWNLOAD_TABLES and self.landing:
            pack_landing(self.warehouse, f"{self.landing}/{name}", name)
            return read_packed_table(self.warehouse, name)
        if name == "archive_files" and has_bucketed_archive(self.warehouse):
            return bucket_archive(self.warehouse, super().read(name))
        return super().read(name)
