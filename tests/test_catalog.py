"""Tests for building, refreshing, exporting and publishing the catalog."""

import json
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.errors import CatalogIntegrityError
from skyledger.operators.catalog import (
    ENTRY_COLUMNS,
    STATION_COLUMNS,
    Catalog,
    check_integrity,
)
from skyledger.operators.documents import last_contiguous_runs
from skyledger.operators.snapshots import Snapshots
from skyledger.schemas import LINK_KEY
from skyledger.sinks.database import (
    CatalogDatabase,
    build_partition_predicates,
    build_ddl_statements,
)
from tests.builders import (
    STATION_HEADER,
    make_capability,
    make_snapshot_station,
    page,
    collect_sorted,
    make_snapshot,
    make_station,
    table,
)

JANUARY = make_snapshot(
    "202401",
    [
        [*make_snapshot_station("A", "Alpha"), {"rivers": ['"Mill"', 2]}],
        make_snapshot_station(" A", "Duplicate"),
        make_snapshot_station("B", "Říčka"),
        make_snapshot_station("C", "Idle"),
    ],
    [
        make_capability("A", "T", "Teplota", "°C"),
        make_capability("A", "T", "Teplota", "°C", height=2),
        make_capability("A", "T05", "Teplota 5cm", "°C", height=0.05),
        make_capability("A", "C", "Čas", "s", height=None),
        make_capability("B", "T", "Teplota", "°C", height=2.5),
        make_capability("B", "SRA", "Srážka", "mm", tag="DLY"),
        make_capability("A", "P", "Tlak", "hPa", tag="1H"),
    ],
    header=f"{STATION_HEADER},BASIN",
)
FEBRUARY = make_snapshot(
    "202402",
    [
        make_snapshot_station("A", "Alpha II", 305.0),
        make_snapshot_station("D", "Delta"),
        make_snapshot_station("E", elevation=None),
        [7],
    ],
    [
        make_capability("A", "H", "Vlhkost", "%"),
        make_capability("D", "T", "Teplota", "°C"),
        make_capability("E", "T", "Teplota", "°C"),
        make_capability("Z", "F"),
    ],
)
MARCH_STATIONS_ONLY = make_snapshot(
    "202403", [make_snapshot_station("A", "Never")], []
)[:1]
HISTORY = JANUARY + FEBRUARY + MARCH_STATIONS_ONLY


@pytest.fixture
def metadata(spark):
    return table(spark, "metadata_files", HISTORY)


def collect_catalog(catalog):
    return [
        collect_sorted(df, *columns)
        for df, columns in zip(catalog, (STATION_COLUMNS, ENTRY_COLUMNS, LINK_KEY))
    ]


def make_small_catalog(
    spark,
    stations=(make_station(5, "a "), make_station(2**33, "B")),
    links=((5, "10M", 4),),
):
    return Catalog(
        table(spark, "weather_stations", stations),
        table(spark, "measurements", [("10M", 4, "ť", "Teplota", "°C")]),
        table(spark, "station_measurements", links),
    )


def read_json_lines(directory):
    part_files = sorted(Path(directory).rglob("part-*"))
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_bytes().splitlines()
    ]


@pytest.mark.parametrize("scheme", ["mariadb", "derby"])
@pytest.mark.parametrize(
    ("ids", "sizes"),
    [
        ([*range(-3, 2388, 3), 2**33, 2**33 + 5, 2**62], [100] * 8),
        ([*range(40), *[40] * 30, *range(41, 51)], [10, 10, 10, 10, 30, 10, 0]),
        ([7, 2**40], [1, 1, 0]),
        ([], [0]),
    ],
)
def test_partition_predicates_balance_rows_despite_skewed_ids(scheme, ids, sizes):
    connection = duckdb.connect()
    connection.register("stations", pa.table({"id": pa.array(ids, pa.int64())}))

    def query_scalar(sql):
        return next((value for (value,) in connection.sql(sql).fetchall()), None)

    predicates = build_partition_predicates(query_scalar, scheme, "stations", "id", 8)
    assert [
        query_scalar(f"SELECT COUNT(*) FROM stations WHERE {predicate}")
        for predicate in predicates
    ] == sizes


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"stations": [make_station(5, "A", x=None)]}, "stations with a null: 1"),
        (
            {"stations": [make_station(5, "A"), make_station(5, "B")]},
            "stations with a repeated key: 1",
        ),
        ({"links": [(5, "10M", 4)] * 2}, "links with a repeated key: 1"),
        ({"links": [(6, "10M", 4)]}, "stations linked but missing: 1"),
        ({"links": [(5, "DLY", 4)]}, "measurements linked but missing: 1"),
    ],
)
def test_check_integrity_raises_on_constraint_violations(spark, change, message):
    with pytest.raises(CatalogIntegrityError, match=f"^{message}$"):
        check_integrity(make_small_catalog(spark, **change))


def test_keeps_only_last_contiguous_runs_before_first_unknown_station(spark):
    rows = [make_capability(*pair) for pair in ("AT", "BT", "AH", "ZF", "BP")]
    snapshots = Snapshots.read(
        table(
            spark,
            "metadata_files",
            make_snapshot(
                "202401", [make_snapshot_station("A"), make_snapshot_station("B")], rows
            ),
        )
    )
    assert collect_sorted(last_contiguous_runs(snapshots), "wsi", "abbreviation") == [
        ("A", "H"),
        ("B", "T"),
    ]


def test_publish_overwrites_database_contents_and_preserves_constraints(spark):
    database = CatalogDatabase.from_settings(spark, or_in_memory=True)
    database.publish(
        make_small_catalog(spark, [make_station(9, "Old")], [(9, "10M", 4)])
    )
    database.publish(
        make_small_catalog(spark, links=[(5, "10M", 4), (5, "10M", 4), (6, "10M", 4)])
    )
    assert collect_catalog(database.read()) == collect_catalog(
        make_small_catalog(spark)
    )
    view_df = database.read_table("show_weather_stations_10m")
    assert collect_sorted(view_df, "wsi", "measurements_10m") == [
        ("a ", "Teplota [°C]")
    ]

    lookup_query = "(SELECT station_id FROM weather_stations WHERE wsi = 'Á') matching"
    assert collect_sorted(spark.read.jdbc(database.url, lookup_query)) == [(5,)]
    with pytest.raises(Exception, match="foreign key"):
        table(spark, "station_measurements", [(6, "10M", 4)]).write.jdbc(
            database.url, "station_measurements", "append"
        )


def test_database_url_is_required_unless_in_memory_fallback_is_enabled(spark):
    with pytest.raises(ValueError, match="spark.skyledger.database.url"):
        CatalogDatabase.from_settings(spark)
    assert (
        "WSI VARCHAR(255) COLLATE utf8mb4_unicode_ci NOT NULL"
        in build_ddl_statements("mysql")["weather_stations"][0]
    )
