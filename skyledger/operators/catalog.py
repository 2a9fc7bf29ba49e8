"""The normalised station catalog: stations, a dictionary of measurements, and links between them.

Lookups ignore case, accents and trailing spaces, and use the lowest id when several rows match.
"""

from collections.abc import Sequence
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, isnull, lit, when, zeroifnull

from skyledger import schemas
from skyledger.errors import CatalogIntegrityError
from skyledger.functions.text import catalog_key
from skyledger.operators.documents import dictionary_position
from skyledger.operators.rows import (
    first_per_key,
    join_lookup,
    empty_dataframe,
    anti_join,
    number_rows,
    union_all,
)
from skyledger.parallel import run_concurrently
from skyledger.schemas import (
    ATTRIBUTES,
    DESCRIPTOR_COLUMNS,
    MEASUREMENT_KEY,
    MEASUREMENT_TEXT_COLUMNS,
    FILE_ORDER,
    LINK_KEY,
)
from skyledger.scratch import materialize

STATION_COLUMNS = ("station_id", "wsi", *ATTRIBUTES)
ENTRY_COLUMNS = (*MEASUREMENT_KEY, *MEASUREMENT_TEXT_COLUMNS)
SNAPSHOT_ORDER = ("period", *FILE_ORDER)


class Catalog(NamedTuple):
    """The three catalog tables. Rows inserted by a refresh record its month in `added_in`."""

    stations: DataFrame
    measurements: DataFrame
    links: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession) -> "Catalog":
        """Create an empty catalog."""
        return cls(
            *(
                empty_dataframe(spark, schema)
                for schema in (schemas.STATIONS, schemas.MEASUREMENTS, schemas.LINKS)
            )
        )

    def union(self, other: "Catalog") -> "Catalog":
        """Union the two catalogs table by table."""
        return Catalog(*map(union_all, self, other))

    def without_repeated_links(self) -> "Catalog":
        """Deduplicate the links. A link consists only of its key, so it does not matter which duplicate is kept."""
        return self._replace(links=self.links.dropDuplicates(list(LINK_KEY)))

    def link_details(self, how: str = "inner") -> DataFrame:
        """Join each link to its station and dictionary entry. With `how="left"`, orphaned links are kept."""
        return self.links.join(
            self.measurements.select(*ENTRY_COLUMNS), list(MEASUREMENT_KEY), how
        ).join(self.stations.select(*STATION_COLUMNS), "station_id", how)


def _any_null(columns: Sequence[str]) -> Column:
    return reduce(or_, map(isnull, columns))


def has_null_attribute() -> Column:
    """Check whether a station has a null attribute, which the catalog does not accept."""
    return _any_null(list(ATTRIBUTES))


def stations_by_field(stations: DataFrame) -> DataFrame:
    """Map each `field` of the store to the lowest-id station whose gh_id matches it exactly."""
    renamed = stations.select(*STATION_COLUMNS).withColumnRenamed("gh_id", "field")
    return first_per_key(renamed, ["field"], ["station_id"])


def _with_entry_ids(capabilities: DataFrame, measurements: DataFrame) -> DataFrame:
    key = catalog_key("abbreviation").alias("entry_key")
    lookup = measurements.groupBy("resolution", key).agg(
        F.min("measurement_id").alias("measurement_id")
    )
    return join_lookup(
        capabilities.select("*", key), lookup, ["resolution", "entry_key"]
    )


def assemble_catalog(
    stations: DataFrame,
    capabilities: DataFrame,
    dictionaries: DataFrame,
    station_order: Sequence[str] = SNAPSHOT_ORDER,
) -> Catalog:
    """Assign ids from 1 to stations and dictionary entries, and link them by what each station measures.

    Entries omit the height, so they may look like duplicates; a link references the first with its abbreviation.
    """
    entries = dictionaries.withColumn(
        "measurement_id", dictionary_position("resolution")
    )
    numbered, entries = run_concurrently(
        stations.sparkSession,
        partial(
            number_rows,
            stations.select("wsi", *ATTRIBUTES, *station_order),
            "station_id",
            station_order,
        ),
        partial(materialize, entries, "entries"),
    )
    distinct_capabilities = capabilities.select(
        "wsi", "resolution", "abbreviation"
    ).distinct()
    links = (
        _with_entry_ids(distinct_capabilities, entries)
        .join(numbered, "wsi")
        .select(*LINK_KEY)
        .distinct()
    )
    return Catalog(
        numbered.select(*STATION_COLUMNS),
        entries.select(*ENTRY_COLUMNS),
        materialize(links, "links"),
    )


def new_measurements(capabilities: DataFrame, measurements: DataFrame) -> DataFrame:
    """Return an entry for each abbreviation missing from a resolution, built from its first descriptor."""
    key = catalog_key("abbreviation").alias("entry_key")
    order = ["period", *DESCRIPTOR_COLUMNS]
    incoming = capabilities.select("resolution", *order).distinct().select("*", key)
    join_keys = ["resolution", "entry_key"]
    missing = anti_join(
        first_per_key(incoming, join_keys, order),
        measurements.select("resolution", key),
        join_keys,
    )
    max_ids = measurements.groupBy("resolution").agg(
        F.max("measurement_id").alias("highest")
    )
    return (
        missing.join(max_ids, "resolution", "left")
        .withColumn(
            "measurement_id",
            dictionary_position("resolution", order=order) + zeroifnull("highest"),
        )
        .select(*ENTRY_COLUMNS, col("period").alias("added_in"))
    )


def new_stations(candidates: DataFrame, stations: DataFrame) -> DataFrame:
    """Return a station for each WSI missing from the catalog, built from its first candidate row."""
    key = catalog_key("wsi").alias("station_key")
    incoming = candidates.select(key, "wsi", *ATTRIBUTES, *SNAPSHOT_ORDER)
    missing = anti_join(
        first_per_key(incoming, ["station_key"], SNAPSHOT_ORDER),
        stations.select(key),
        ["station_key"],
    )
    (max_id,) = stations.agg(F.max("station_id")).first()
    return (
        number_rows(missing, "number", SNAPSHOT_ORDER)
        .withColumn("station_id", col("number") + (max_id or 0))
        .select(*STATION_COLUMNS, col("period").alias("added_in"))
    )


def new_links(capabilities: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the links missing from the catalog, ignoring months before each station's `added_in`."""
    key = catalog_key("wsi").alias("station_key")
    stations = first_per_key(
        catalog.stations.select(key, "station_id", "added_in"),
        ["station_key"],
        ["station_id"],
    )
    incoming = _with_entry_ids(capabilities, catalog.measurements).select(
        "period", *MEASUREMENT_KEY, key
    )
    return (
        join_lookup(incoming, stations, ["station_key"])
        .filter(col("added_in").isNull() | (col("added_in") <= col("period")))
        .groupBy(*LINK_KEY)
        .agg(F.min("period").alias("added_in"))
        .join(catalog.links, list(LINK_KEY), "left_anti")
    )


def catalog_additions(
    catalog: Catalog, candidates: DataFrame, capabilities: DataFrame
) -> Catalog:
    """Return the rows that one insert-only refresh per input month would add to the catalog.

    Inserted rows are never updated, so the earliest month containing a row determines its values. This
    allows any number of months to be processed in a single pass instead of a loop.
    """
    stations, measurements = run_concurrently(
        candidates.sparkSession,
        lambda: new_stations(candidates, catalog.stations),
        lambda: materialize(
            new_measurements(capabilities, catalog.measurements), "entries"
        ),
    )
    updated_catalog = Catalog(
        union_all(catalog.stations.select(*STATION_COLUMNS), stations),
        union_all(catalog.measurements, measurements),
        catalog.links,
    )
    return Catalog(
        stations,
        measurements,
        materialize(new_links(capabilities, updated_catalog), "links"),
    )


def _key_occurrences(
    table: str, df: DataFrame, key: Sequence[str], columns: Sequence[str] = ()
) -> DataFrame:
    """Return the keys of `table` in `df`, marked as primary keys if `columns` is given and foreign keys otherwise."""
    return df.select(
        lit(table).alias("table"),
        *key,
        lit(bool(columns)).alias("defines"),
        _any_null(columns or key).alias("has_null"),
    )


def check_integrity(catalog: Catalog, references: bool = True) -> None:
    """Raise if a table has a null or a duplicate key, or, with `references`, if a link is orphaned."""
    occurrences = [
        _key_occurrences("stations", catalog.stations, ["station_id"], STATION_COLUMNS),
        _key_occurrences(
            "measurements", catalog.measurements, MEASUREMENT_KEY, ENTRY_COLUMNS
        ),
        _key_occurrences("links", catalog.links, LINK_KEY, LINK_KEY),
    ]
    if references:
        occurrences.append(_key_occurrences("stations", catalog.links, ["station_id"]))
        occurrences.append(
            _key_occurrences("measurements", catalog.links, MEASUREMENT_KEY)
        )
    problem = (
        when(bool_or("has_null"), "with a null")
        .when(count_if("defines") > 1, "with a repeated key")
        .when(count_if("defines") == 0, "linked but missing")
    )
    problems = (
        union_all(*occurrences)
        .groupBy("table", *LINK_KEY)
        .agg(problem.alias("problem"))
        .dropna(subset="problem")
    )
    if counts := sorted(problems.groupBy("table", "problem").count().collect()):
        raise CatalogIntegrityError(
            "; ".join(f"{table} {problem}: {count}" for table, problem, count in counts)
        )
