"""Publish the catalog to a relational database over JDBC, and read it back."""

import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from skyledger.operators.catalog import STATION_COLUMNS, Catalog, check_integrity
from skyledger.operators.documents import LIST_COLUMNS
from skyledger.operators.rows import semi_join
from skyledger.operators.views import SUMMARY_VIEWS, station_summaries
from skyledger.parallel import run_concurrently
from skyledger.schemas import LINK_KEY
from skyledger.scratch import is_local_mode, materialize

URL_SETTING = "spark.skyledger.database.url"

# Column types by JDBC scheme. Collation is case- and accent-insensitive; Derby sets it per database.
_MYSQL_TYPES = {
    "text": "VARCHAR(255) COLLATE utf8mb4_unicode_ci",
    "long_text": "LONGTEXT COLLATE utf8mb4_unicode_ci",
    "serial": "BIGINT AUTO_INCREMENT",
}
_DERBY_TYPES = {
    "text": "VARCHAR(2000)",
    "long_text": "CLOB",
    "serial": "BIGINT GENERATED ALWAYS AS IDENTITY",
}
_TYPES = {"mariadb": _MYSQL_TYPES, "mysql": _MYSQL_TYPES, "derby": _DERBY_TYPES}
_OFFSET_CLAUSES = {
    **dict.fromkeys(_TYPES, "LIMIT 1 OFFSET {}"),
    "derby": "OFFSET {} ROWS FETCH FIRST 1 ROWS ONLY",
}


class _TableSpec(NamedTuple):
    columns: dict[str, str]
    key: str
    references: tuple[str, ...] = ()


# In foreign key dependency order: referenced tables come first.
_TABLES = {
    "weather_stations": _TableSpec(
        {
            "station_id": "BIGINT",
            "wsi": "text",
            "gh_id": "text",
            "full_name": "text",
            "x": "DOUBLE",
            "y": "DOUBLE",
            "elevation": "DOUBLE",
        },
        "station_id",
    ),
    "measurements": _TableSpec(
        {
            "measurement_id": "BIGINT",
            "resolution": "text",
            "abbreviation": "text",
            "name": "text",
            "unit": "text",
        },
        "resolution, measurement_id",
    ),
    "station_measurements": _TableSpec(
        {"station_id": "BIGINT", "resolution": "text", "measurement_id": "BIGINT"},
        "station_id, resolution, measurement_id",
        ("weather_stations", "measurements"),
    ),
    # Spark concatenates the labels because not every database supports ordered, unbounded string aggregation.
    # A new row is added whenever a station gains links; the views select the row matching its current link count.
    "station_summaries": _TableSpec(
        {
            "station_id": "BIGINT",
            "resolution": "text",
            "n_links": "BIGINT",
            "measurement_list": "long_text",
        },
        "station_id, resolution, n_links",
        ("weather_stations",),
    ),
}


def build_ddl_statements(scheme: str) -> dict[str, list[str]]:
    """Build the DDL for each table and view, in creation order, for the given JDBC scheme."""
    types = _TYPES[scheme]
    statements = {}
    for name, table in _TABLES.items():
        # Derby stores identifiers in upper case, so use upper case for every database.
        columns = ", ".join(
            f"{column.upper()} {types.get(column_type, column_type)} NOT NULL"
            for column, column_type in table.columns.items()
        )
        constraints = [f"PRIMARY KEY ({table.key})"]
        constraints += [
            f"FOREIGN KEY ({_TABLES[parent].key}) REFERENCES {parent} ({_TABLES[parent].key})"
            for parent in table.references
        ]
        statements[name] = [
            f"CREATE TABLE {name} ({columns}, {', '.join(constraints)})"
        ]
        statements[f"{name}_staged"] = [
            f"CREATE TABLE {name}_staged ({columns}, row_no {types['serial']} PRIMARY KEY)"
        ]
    statements["weather_stations"].append(
        "CREATE INDEX stations_by_wsi ON weather_stations (wsi)"
    )
    station_columns = ", ".join(f"station.{column}" for column in STATION_COLUMNS)
    for resolution, view in SUMMARY_VIEWS.items():
        statements[view] = [
            f"CREATE VIEW {view} AS "
            f"SELECT {station_columns}, summary.measurement_list AS {LIST_COLUMNS[resolution]} "
            "FROM weather_stations station "
            "JOIN station_summaries summary ON summary.station_id = station.station_id "
            f"WHERE summary.resolution = '{resolution}' AND summary.n_links = ("
            "SELECT COUNT(*) FROM station_measurements link "
            "WHERE link.station_id = summary.station_id AND link.resolution = summary.resolution)"
        ]
    return statements


def build_partition_predicates(
    fetch_scalar: Callable[[str], int | None],
    scheme: str,
    table: str,
    column: str,
    max_partitions: int,
) -> list[str]:
    """Build up to `max_partitions` range predicates on an id column, each matching a similar number of rows.

    `fetch_scalar` returns the first value of a query's result, if any. Each boundary is found with an OFFSET
    from the previous one, so the database scans its index once without transferring table rows. Equal-width ranges
    between the minimum and maximum id would put nearly all rows in one partition if a few ids are very large.
    """
    row_count = fetch_scalar(f"SELECT COUNT(*) FROM {table}")
    offset_clause = _OFFSET_CLAUSES[scheme].format(
        max(math.ceil(row_count / max_partitions) - 1, 0)
    )
    predicates, lower_bound_predicate = [], "1 = 1"
    while len(predicates) < max_partitions - 1:
        if (
            upper_bound := fetch_scalar(
                f"SELECT {column} FROM {table} WHERE {lower_bound_predicate} ORDER BY {column} {offset_clause}"
            )
        ) is None:
            break
        predicates.append(f"{lower_bound_predicate} AND {column} <= {upper_bound}")
        lower_bound_predicate = f"{column} > {upper_bound}"
    return [*predicates, lower_bound_predicate]


def _fetch_scalar(statement: Any, sql: str) -> int | None:
    with closing(statement.executeQuery(sql)) as result:
        return result.getLong(1) if result.next() else None


def _build_summaries(catalog: Catalog) -> DataFrame:
    link_counts = catalog.links.groupBy("station_id", "resolution").agg(
        count("*").alias("n_links")
    )
    return station_summaries(catalog).join(link_counts, ["station_id", "resolution"])


def _build_insert_statements() -> Iterator[str]:
    """Yield INSERTs from staging to live tables, deduplicating by key in case a retried task staged rows twice."""
    for name, table in _TABLES.items():
        columns = ", ".join(table.columns)
        dedup_query = (
            f"SELECT MIN(row_no) AS row_no FROM {name}_staged GROUP BY {table.key}"
        )
        yield (
            f"INSERT INTO {name} ({columns}) SELECT {columns} FROM ({dedup_query}) first_copy "
            f"JOIN {name}_staged staged ON staged.row_no = first_copy.row_no"
        )


@dataclass(frozen=True)
class CatalogDatabase:
    """A MariaDB, MySQL or Derby database that holds the catalog with its key constraints and views."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def from_settings(
        cls, spark: SparkSession, *, or_in_memory: bool = False
    ) -> "CatalogDatabase":
        """The database named by `spark.skyledger.database.url`.

        With `or_in_memory`, a local session that names none gets a new in-memory Derby database. That
        opens no port and only this process sees it, so it is of no use on a cluster.
        """
        if url := spark.conf.get(URL_SETTING, None):
            return cls(spark, url)
        if not (or_in_memory and is_local_mode(spark)):
            raise ValueError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        options = "create=true;territory=en_US;collation=TERRITORY_BASED:PRIMARY"
        return cls(spark, f"jdbc:derby:memory:catalog_{uuid.uuid4().hex};{options}")

    def publish(self, catalog: Catalog) -> None:
        """Replace the published catalog, dropping orphaned links whose station or measurement is missing.

        Executors load staging tables in parallel, then a single transaction replaces the live rows, so
        readers see either the old catalog or the new one.
        """
        catalog = catalog.without_repeated_links()
        check_integrity(catalog, references=False)
        catalog = catalog._replace(links=catalog.link_details().select(*LINK_KEY))
        self._load(
            [*catalog, _build_summaries(catalog)],
            first=[f"DELETE FROM {name}" for name in reversed(_TABLES)],
        )

    def append(self, catalog: Catalog, additions: Catalog) -> None:
        """Insert `additions` into the published `catalog` in one transaction. No rows are updated or deleted."""
        combined_catalog = catalog.union(additions)
        affected_links = semi_join(
            combined_catalog.links, additions.links, ["station_id", "resolution"]
        )
        self._load(
            [
                *additions,
                _build_summaries(combined_catalog._replace(links=affected_links)),
            ]
        )

    def _load(self, table_dfs: Sequence[DataFrame], first: Sequence[str] = ()) -> None:
        """Stage each table's rows, then run the statements in `first` and insert the rows in one transaction."""
        with self._transaction() as statement:
            self._create_missing(statement)
            for name in _TABLES:
                statement.execute(f"DELETE FROM {name}_staged")
        for (name, table), df in zip(_TABLES.items(), table_dfs, strict=True):
            staging_df = df.select(*table.columns).toDF(*map(str.upper, table.columns))
            writer = staging_df.write.option("numPartitions", self.max_connections)
            writer.jdbc(self.url, f"{name}_staged", "append", dict(self.properties))
        with self._transaction() as statement:
            for sql in (*first, *_build_insert_statements()):
                statement.execute(sql)

    def read_table(self, name: str, partition_column: str = "station_id") -> DataFrame:
        """Read a published table or view in parallel, using id ranges with similar row counts."""
        indexed_table = name if name in _TABLES else "weather_stations"
        with self._transaction() as statement:
            fetch_scalar = partial(_fetch_scalar, statement)
            predicates = build_partition_predicates(
                fetch_scalar,
                self._scheme,
                indexed_table,
                partition_column,
                self.max_connections,
            )
        df = self.spark.read.jdbc(
            self.url, name, predicates=predicates, properties=dict(self.properties)
        )
        return df.toDF(*(column.lower() for column in df.columns))

    def read(self) -> Catalog:
        """Read the published catalog in the format that the load jobs expect."""
        return Catalog(
            self.read_table("weather_stations"),
            self.read_table("measurements", "measurement_id"),
            self.read_table("station_measurements"),
        )

    def read_once(self) -> Catalog:
        """Read the catalog and materialize it in shared scratch storage to avoid querying the database again."""
        return Catalog(
            *run_concurrently(
                self.spark,
                *(partial(materialize, df, "published") for df in self.read()),
            )
        )

    @property
    def _scheme(self) -> str:
        return self.url.split(":")[1]

    def _create_missing(self, statement: Any) -> None:
        connection = statement.getConnection()
        tables = connection.getMetaData().getTables(
            connection.getCatalog(), None, "%", None
        )
        existing_tables = set()
        while tables.next():
            existing_tables.add(tables.getString("TABLE_NAME").lower())
        for name, statements in build_ddl_statements(self._scheme).items():
            if name not in existing_tables:
                for sql in statements:
                    statement.execute(sql)

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        """Yield a JDBC statement in a transaction that commits on success and rolls back on error."""
        properties = self.spark._jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = self.spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        finally:
            connection.rollback()
            connection.close()
