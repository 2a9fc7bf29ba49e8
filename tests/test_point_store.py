"""Tests for writing, restating, deleting and exporting points."""

import json
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, inline, lit, raise_error, when

from skyledger.errors import InterruptedWriteError
from skyledger.operators.catalog import Catalog
from skyledger.operators.points import pack_fields, pivot_fields
from skyledger.plans import installation, renumbering
from skyledger.queries.loads import line_protocol_round_trip
from skyledger.sinks.day_table import DayTable
from skyledger.sources.line_protocol import read_lines
from tests.builders import (
    parse_utc,
    make_download,
    make_snapshot_station,
    page,
    make_reading,
    collect_sorted,
    make_snapshot,
    make_station,
    table,
    write_tables,
)

AS_OF = date(2025, 1, 15)
NOVEMBER = ("T", "GA", parse_utc("2024-11-30 23:59:59.999999"), 1.0)
DECEMBER = [
    ("T", "GA", parse_utc("2024-12-01 00:00"), 2.0),
    ("H", "GB", parse_utc("2024-12-31 23:59:59.5"), 3.0),
]
JANUARY = ("T", "GA", parse_utc("2025-01-01 00:00"), 4.0)
STORED = sorted([NOVEMBER, *DECEMBER, JANUARY])

TEN_MINUTE_FILE = make_download(
    2,
    "10m-a-202412.json",
    [
        make_reading("2024-12-01 00:00", 2.5),
        make_reading("2025-01-01 00:10", 4.5),
        make_reading("2024-12-02", 9.0, "SRA"),
    ],
)
DAILY_FILE = make_download(
    1,
    "dly-A-202412.json",
    [make_reading("2024-12-02", 7.0, "SRA"), make_reading("2024-12-02", 8.0, "THI")],
)
TEN_MINUTE_PAGE = page("data/10min/12/", "2025-01-15", "10m-a-202412.json")
DAILY_PAGE = page("data/daily/12/", "2025-01-15", "dly-A-202412.json")
RAINFALL = ("SRA", "GA", parse_utc("2024-12-02"), 7.0)
RESTATED = sorted(
    [
        NOVEMBER,
        JANUARY,
        RAINFALL,
        ("T", "GA", parse_utc("2024-12-01 00:00"), 2.5),
        ("T", "GA", parse_utc("2025-01-01 00:10"), 4.5),
    ]
)


@pytest.fixture
def filled(spark, warehouse):
    warehouse.points.initialize(table(spark, "stored_points", STORED))
    return warehouse


def collect_stored_points(warehouse):
    return collect_sorted(
        warehouse.points.read(), "measurement", "field", "ts", "value"
    )


def stations(spark):
    return table(
        spark, "weather_stations", [make_station(7, "a "), make_station(3, "A")]
    )


def list_parquet_files(warehouse, subdir):
    return sorted(Path(warehouse.path(subdir)).rglob("*.parquet"))


def test_upsert_replaces_matching_keys_and_rewrites_only_affected_partitions(
    spark, filled
):
    december_files = list_parquet_files(filled, "points/period=202412")
    updates = [(*JANUARY[:3], 5.0), ("T", "GB", JANUARY[2], 6.0)]
    assert filled.points.upsert(table(spark, "stored_points", updates)).days == [
        date(2025, 1, 1)
    ]
    assert collect_stored_points(filled) == sorted([NOVEMBER, *DECEMBER, *updates])
    assert list_parquet_files(filled, "points/period=202412") == december_files


def test_upsert_limits_input_scans_and_splits_large_hour(spark, warehouse):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    # Half of the rows share a single hot key.
    points_df = spark.range(600_000, numPartitions=1).selectExpr(
        "'T' measurement",
        "string(id % 2 * id) field",
        "timestamp_seconds(0) ts",
        "double(id) value",
        "id pos",
    )
    warehouse.points.upsert(points_df.mapInArrow(count_scans, points_df.schema))
    assert (
        scan_count.value == 3
    ), "one count, and one write of the ordinary keys and of the hot one each"
    assert collect_sorted(warehouse.points.read().filter("field = '0'"), "value") == [
        (599_998.0,)
    ]
    assert (
        warehouse.points.read().count() == 300_001
        and len(list_parquet_files(warehouse, "points")) > 1
    )
    warehouse.points.upsert(
        points_df.limit(5).mapInArrow(count_scans, points_df.schema)
    )
    assert scan_count.value == 5


def test_replace_month_drops_hours_and_rainfall_missing_from_new_data(spark, filled):
    filled.points.upsert(
        table(spark, "stored_points", [("SRA", "GA", parse_utc("2024-12-01"), 1.0)])
    )
    replacement = ("T", "GA", parse_utc("2024-12-01 07:00"), 5.0)
    filled.points.replace_month("202412", table(spark, "stored_points", [replacement]))
    assert collect_stored_points(filled) == [NOVEMBER, replacement, JANUARY]


def test_failed_upsert_leaves_store_unchanged(spark, filled):
    failing_expr = when(
        col("value") > 3, raise_error(lit("made-up failure"))
    ).otherwise(0.0)
    with pytest.raises(Exception, match="made-up failure"):
        filled.points.upsert(filled.points.read().withColumn("value", failing_expr))
    assert collect_stored_points(filled) == STORED


def test_interrupted_partition_commit_fails_reads_and_is_recovered_once(spark, filled):
    root = Path(filled.path("points"))
    partition = "period=202412/edition=0/day=2024-12-01"
    staging_dir = root / ".spark-staging-made-up"
    shutil.copytree(
        root / partition.replace("12-01", "12-31"),
        staging_dir / partition.replace("12-01", "12-31"),
    )
    (root / partition).rename(staging_dir / partition)
    (staging_dir / "_SUCCESS").touch()
    with pytest.raises(InterruptedWriteError):
        collect_stored_points(filled)

    new_point = ("P", "GA", parse_utc("2024-12-01 05:00"), 9.0)
    filled.points.upsert(table(spark, "stored_points", [new_point]))
    assert collect_stored_points(filled) == sorted([*STORED, new_point])
    filled.points.delete_month(2024, 12)
    filled.points.upsert(table(spark, "stored_points", [JANUARY]))
    assert collect_stored_points(filled) == [NOVEMBER, JANUARY]


def test_delete_month_is_idempotent_and_ignores_empty_months(filled):
    for year, month in [(2024, 12), (2024, 12), (2023, 12)]:
        filled.points.delete_month(year, month)
        assert collect_stored_points(filled) == [NOVEMBER, JANUARY]
    with pytest.raises(ValueError, match="month"):
        filled.points.delete_month(2024, 13)


def test_renumbering_remaps_points_exactly_once_after_partial_failure(
    spark, warehouse, monkeypatch
):
    # GA and GB swap, and GC merges into GD. GD's existing point takes precedence on a key conflict.
    points = [
        ("T", f"G{wsi}", parse_utc(day), float(value))
        for value, wsi in enumerate("ABCD")
        for day in ("2024-11-01", "2024-12-01")
    ]
    catalog = Catalog.empty(spark)._replace(
        stations=table(
            spark, "weather_stations", list(map(make_station, range(4), "ABCD"))
        )
    )
    installation.migrate_installation(
        warehouse, table(spark, "stored_points", points[:-1]), catalog
    )
    renumbered_stations = [
        [wsi, f"G{new_suffix}", *make_snapshot_station(wsi)[2:]]
        for wsi, new_suffix in zip("ABC", "BAD")
    ]
    metadata_df = table(
        spark, "metadata_files", make_snapshot("202412", renumbered_stations, [])
    )

    original_publish_month = DayTable.publish_month

    def publish_november_only(self, period, df):
        assert period == "202411", "made-up failure"
        original_publish_month(self, period, df)

    with monkeypatch.context() as patch, pytest.raises(
        AssertionError, match="made-up failure"
    ):
        patch.setattr(DayTable, "publish_month", publish_november_only)
        renumbering.renumber_fields(warehouse, metadata_df)
    for _ in range(2):
        renumbering.renumber_fields(warehouse, metadata_df)
        assert collect_sorted(warehouse.points.read(), "field", "value") == [
            *[("GA", 1.0)] * 2,
            *[("GB", 0.0)] * 2,
            ("GD", 2.0),
            ("GD", 3.0),
        ]
    assert collect_sorted(warehouse.catalog.read().stations, "wsi", "gh_id") == list(
        zip("ABCD", ["GB", "GA", "GD", "GD"])
    )
    assert collect_sorted(
        renumbering.displaced_points(warehouse), "old_field", "field", "ts"
    ) == [("GC", "GD", parse_utc("2024-11-01"))]


def test_uncommitted_journal_entry_is_ignored(spark, filled):
    journaled_warehouse = filled.journaled("test")
    journaled_warehouse.points.replace_month(
        "202412", table(spark, "stored_points", [RAINFALL])
    )
    (success_marker,) = Path(filled.path("journals")).rglob("_SUCCESS")
    success_marker.unlink()
    assert collect_stored_points(journaled_warehouse) == STORED


REJECTED_LINES = {
    "T,site=roof GA=1.5 1": "has_tags",
    "T GA=1.5": "bad_line",
    r"T\ GA=1.5 1": "bad_line",
    r"T G\=1.5 1": "bad_field",
    "T GA=1.5 soon": "bad_time",
    "T GA=5i 1": "not_a_float",
    r"T G\north=1.5 1": "ambiguous_name",
}


@pytest.mark.parametrize(("line", "reason"), REJECTED_LINES.items())
def test_read_lines_raises_on_unsupported_line(spark, tmp_path, line, reason):
    (tmp_path / "export.txt").write_text(line)
    with pytest.raises(Exception, match=f"cannot be stored: {reason}"):
        read_lines(spark, str(tmp_path)).collect()


def test_round_trip_reports_ambiguous_names(spark, tmp_path, caplog):
    series_keys = [
        ("T", "G\\north"),
        ("T\\", "GA"),
        ("#T", "GA"),
        ("T", "G\\, \\south"),
    ]
    points = [(*key, parse_utc("2024-01-15"), 1.5) for key in series_keys]
    assert (
        collect_sorted(
            line_protocol_round_trip(
                spark, write_tables(tmp_path, stored_points=points)
            )
        )
        == points[-1:]
    )
    assert "ambiguous_points: 3" in caplog.text


def test_pivots_and_packs_fields_into_wide_format(spark):
    noon = parse_utc("2024-12-01 12:00")
    points_df = table(
        spark, "stored_points", [("T", f"G{i}", noon, float(i)) for i in range(40)]
    )
    assert collect_sorted(pivot_fields(points_df, ["G2", "missing"])) == [
        ("T", noon, 2.0, None)
    ]
    shards_df = pack_fields(points_df, shards=4)
    assert shards_df.count() == 4
    assert collect_sorted(shards_df.select(inline("station_values"))) == collect_sorted(
        points_df, "field", "value"
    )
