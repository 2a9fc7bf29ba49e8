"""Tests for the warehouse's bucketed copy of the unbucketed table of monthly archive files."""

from skyledger.cli import main
from skyledger.operators import readings
from skyledger.plans.bucketing import bucket_archive, has_bucketed_archive
from skyledger.schemas import ARCHIVE
from skyledger.sinks.downloads import DownloadTable
from skyledger.sources.installed import WarehouseTables
from tests.builders import (
    parse_utc,
    make_download,
    list_data_files,
    make_reading,
    collect_sorted,
    override_conf,
    get_shuffled_columns,
    make_station,
    inject_failure,
    table,
    write_tables,
)

FILES = [
    make_download(
        file_id,
        f"10m-{wsi}-202412.json",
        [make_reading(f"2024-12-30 0{file_id}:00", float(file_id))],
    )
    for file_id, wsi in enumerate("AAABZ")
]
FAILED_DOWNLOAD = (9, parse_utc("2025-01-16"), "10m-B-202412.json", None)


def test_bucketed_archive_appends_only_new_files_and_rebuilds_on_deletion(
    spark, warehouse
):
    def bucket_and_collect(files):
        return collect_sorted(
            bucket_archive(warehouse, table(spark, "archive_files", files))
        )

    assert bucket_and_collect([]) == [] and has_bucketed_archive(warehouse)
    assert bucket_and_collect(FILES[1:]) == FILES[1:]
    files_before = list_data_files(warehouse.root)
    assert (
        bucket_and_collect([*FILES, FAILED_DOWNLOAD])
        == bucket_and_collect([*FILES, FAILED_DOWNLOAD])
        == [*FILES, FAILED_DOWNLOAD]
    )
    assert len(list_data_files(warehouse.root) ^ files_before) == 2

    with inject_failure(DownloadTable, "append"):
        bucket_and_collect(FILES)
    assert has_bucketed_archive(warehouse) and bucket_and_collect(FILES) == FILES


def test_backfill_loads_new_files_via_bucketed_archive_without_shuffling_body(
    spark, warehouse, tmp_path
):
    def run_command(command, files):
        input_dir = write_tables(
            tmp_path,
            archive_files=files,
            weather_stations=[make_station(1, "A"), make_station(2, "B")],
        )
        return main(
            [command, "--warehouse", warehouse.root, "--inputs", input_dir], spark
        )

    with override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert (
            run_command("take-over", [])
            == run_command("bucket-archive", FILES[:2])
            == run_command("backfill", FILES)
            == 0
        )
        tables = WarehouseTables(spark, str(tmp_path), warehouse)
        files_df = readings.select_files(tables.read("archive_files"), ARCHIVE, "10m")
        shuffled_columns = get_shuffled_columns(
            readings.enrich_with_station(files_df, tables.read("weather_stations"))
        )
    assert "file_id" in shuffled_columns and "body" not in shuffled_columns
    assert collect_sorted(warehouse.points.read(), "field", "value") == [
        ("GA", 0.0),
        ("GA", 1.0),
        ("GA", 2.0),
        ("GB", 3.0),
    ]
