"""End-to-end tests of the installation lifecycle through the CLI."""

import pytest

from skyledger.cli import EXIT_NOT_READY, main
from skyledger.errors import CatalogIntegrityError
from skyledger.sinks.database import URL_SETTING, CatalogDatabase
from skyledger.streaming.conditions import read_latest_readings
from tests.builders import (
    parse_utc,
    make_capability,
    make_download,
    make_snapshot_station,
    page,
    make_reading,
    collect_sorted,
    override_conf,
    make_snapshot,
    make_station,
    write_tables,
)


@pytest.fixture
def run(spark, warehouse, tmp_path):
    downloads = {
        "metadata_files": make_snapshot(
            "202412", [make_snapshot_station("A")], [make_capability("A", "T")]
        ),
        "archive_files": [
            make_download(
                1, "10m-A-202412.json", [make_reading("2024-12-31 23:00", 1.0)]
            )
        ],
        "feed_files": [
            make_download(
                1,
                "10m-A-20241231.json",
                [make_reading("2024-12-31 23:00", 2.0)],
                "2025-01-01 00:30",
            ),
            make_download(
                2,
                "10m-A-20250101.json",
                [make_reading("2025-01-01 00:00", 3.0)],
                "2025-01-01 01:30",
            ),
        ],
    }
    for table_name, files in downloads.items():
        for _, fetched_at, file_name, body in files:
            fetch_dir = (
                tmp_path / "landing" / table_name / f"{fetched_at:%Y%m%dT%H%M%SZ}"
            )
            fetch_dir.mkdir(parents=True, exist_ok=True)
            (fetch_dir / file_name).write_text(body)
    pages = [
        page("data/10min/12/", "2025-01-15", "10m-A-202412.json"),
        page("data/daily/12/", "2025-01-15", "dly-A-202412.json"),
        page("now/", "2025-01-01 01:30", "10m-A-20250101.json"),
    ]
    input_dir = write_tables(tmp_path, folder_listings=pages)
    common_args = [
        "--warehouse",
        warehouse.root,
        "--inputs",
        input_dir,
        "--landing",
        str(tmp_path / "landing"),
    ]
    return lambda *args: main([*args, *common_args], spark)


def test_from_cold_start_to_restatement_and_export(spark, warehouse, run):
    def collect_values():
        return [
            value for _, value in collect_sorted(warehouse.points.read(), "ts", "value")
        ]

    assert run("cold-start") == 0
    assert collect_values() == [2.0, 3.0]
    assert (
        run("restate", "--as-of", "2025-01-15", "--journal", "january")
        == EXIT_NOT_READY
    )
    assert collect_values() == [2.0, 3.0]
    assert run("fold-journal", "january") == 0
    assert collect_values() == [1.0, 3.0]
    assert run("list-pending") == 0
    assert collect_sorted(
        spark.read.parquet(warehouse.path("pending_downloads")), "file_name"
    ) == [("dly-A-202412.json",)]
    assert run("export-lines") == run("delete-month", "2024", "12") == 0
    assert collect_values() == [3.0]
    assert run("import-lines", warehouse.path("lines")) == 0
    assert collect_values() == [1.0, 3.0]


def test_loads_fail_without_catalog(run):
    with pytest.raises(CatalogIntegrityError, match="no stations"):
        run("restate", "--as-of", "2025-01-15")


def test_streaming_and_query_commands(spark, warehouse, run):
    assert run("refresh-catalog", "--as-of", "2025-01-15") == EXIT_NOT_READY
    assert (
        run("build-catalog")
        == run("ingest")
        == run("roll-up")
        == run("query", "folder_readiness")
        == 0
    )
    assert collect_sorted(
        spark.read.parquet(warehouse.path("hourly_rollup")), "mean_value"
    ) == [(2.0,), (3.0,)]
    assert spark.read.parquet(warehouse.path("results/folder_readiness")).count() == 2


def test_backfill_uses_published_catalog_imported_from_documents(spark, warehouse, run):
    merged_dir = warehouse.path("documents/merged")
    assert (
        run("export-documents")
        == run("import-catalog", f"{merged_dir}/stations", f"{merged_dir}/dictionaries")
        == 0
    )
    spark.conf.set(
        URL_SETTING, CatalogDatabase.from_settings(spark, or_in_memory=True).url
    )
    try:
        assert (
            run("publish-catalog")
            == run("backfill", "--published-stations", "--element", "T")
            == 0
        )
    finally:
        spark.conf.unset(URL_SETTING)
    assert collect_sorted(warehouse.points.read(), "field", "value") == [("GA", 1.0)]


def test_alternative_load_commands(warehouse, run):
    assert (
        run("backfill-from-snapshots")
        == run("replay-catalog")
        == run("ingest-archive")
        == run("ingest-hour")
        == 0
    )
    assert collect_sorted(warehouse.points.read(), "value", "station_id") == [
        (1.0, 1),
        (3.0, 1),
    ]
    assert run("keep-live", "latest-readings") == 0
    assert collect_sorted(read_latest_readings(warehouse), "value") == [(3.0,)]


@pytest.mark.parametrize("command", ["ingest", "ingest-hour"])
@pytest.mark.parametrize(
    ("published_at", "fields"), [("02:00", ["GA", "GB"]), ("02:45", ["GA"])]
)
def test_stale_listing_blocks_hourly_refresh_but_not_load(
    spark, warehouse, tmp_path, command, published_at, fields
):
    file_names = [f"10m-{wsi}-20250115.json" for wsi in "AB"]
    input_dir = write_tables(
        tmp_path,
        weather_stations=[make_station(1, "A")],
        metadata_files=make_snapshot(
            "202412", [make_snapshot_station("B")], [make_capability("B", "T")]
        ),
        feed_files=[
            make_download(
                i, name, [make_reading("2025-01-15 01:00")], "2025-01-15 02:30"
            )
            for i, name in enumerate(file_names)
        ],
        folder_listings=[
            page("now/", "2025-01-15 02:30", *file_names),
            page("metadata/12/", "2025-01-14", "meta1-202312.json"),
            page("metadata/12/", f"2025-01-15 {published_at}", "meta1-202412.json"),
        ],
    )
    for step in ("take-over", command):
        assert (
            main([step, "--warehouse", warehouse.root, "--inputs", input_dir], spark)
            == 0
        )
    assert collect_sorted(warehouse.points.read(), "field") == [
        (field,) for field in fields
    ]


def test_hourly_load_refreshes_published_catalog_when_due(spark, warehouse, tmp_path):
    file_name = "10m-B-20250115.json"
    input_dir = write_tables(
        tmp_path,
        weather_stations=[make_station(1, "A")],
        metadata_files=make_snapshot(
            "202412", [make_snapshot_station("B")], [make_capability("B", "T")]
        ),
        feed_files=[
            make_download(
                1, file_name, [make_reading("2025-01-15 01:00")], "2025-01-15 02:30"
            )
        ],
        folder_listings=[
            page("now/", "2025-01-15 02:30", file_name),
            page("metadata/12/", "2025-01-15 02:00", "meta1-202412.json"),
        ],
    )
    with override_conf(
        spark, URL_SETTING, CatalogDatabase.from_settings(spark, or_in_memory=True).url
    ):
        for step in (
            ["take-over"],
            ["publish-catalog"],
            ["ingest-hour", "--published-stations"],
        ):
            assert (
                main(
                    [*step, "--warehouse", warehouse.root, "--inputs", input_dir], spark
                )
                == 0
            )
    assert collect_sorted(warehouse.points.read(), "field", "station_id") == [("GB", 2)]
    assert collect_sorted(warehouse.catalog.read().stations, "wsi") == [("A",)]
