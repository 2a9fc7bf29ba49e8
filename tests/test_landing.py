"""Tests for downloads stored as raw files in a landing folder. The corrupt files are synthetic."""

import os

import pyarrow.fs
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from skyledger.errors import IncompletePackingError
from skyledger.plans import landing
from skyledger.plans.landing import (
    finished_fetches,
    inventory,
    pack_landing,
    read_packed_table,
)
from skyledger.sources.landing import (
    LandingFolder,
    build_landing_path,
    assign_file_ids,
    read_landing,
)
from tests.builders import (
    parse_utc,
    make_envelope,
    list_data_files,
    make_reading,
    collect_sorted,
    inject_failure,
    table,
)

FILE_NAME = "10m-Říčka 1%20+[a]-20250115.json"
BODY = make_envelope(
    [make_reading(f"2025-01-15 0{hour}:00", hour + 1.0) for hour in range(3)]
)


@pytest.fixture
def land(spark, tmp_path):
    def write_files(*files):
        downloads_df = table(
            spark,
            "feed_files",
            [
                (0, parse_utc(fetched_at), name, body)
                for fetched_at, name, body in files
            ],
        )
        for path, body in downloads_df.select(build_landing_path(), "body").collect():
            (tmp_path / "landing" / path).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "landing" / path).write_text(body, encoding="utf-8")
        return str(tmp_path / "landing")

    return write_files


def test_reads_landing_folder_as_downloads_table(spark, land):
    files = [
        ("2025-01-15 01:30", FILE_NAME, BODY),
        ("2025-01-15 01:30:00.5", FILE_NAME, "<html>"),
        ("2025-01-15 02:30", FILE_NAME, ""),
    ]
    files += [
        ("2025-01-15 03:30", name, "x")
        for name in ("", "%%41", ".hidden", "_SUCCESS", "a/b: c\n")
    ]
    landing_dir = land(*files)
    assert [row[1:] for row in collect_sorted(read_landing(spark, landing_dir))] == [
        (parse_utc(fetched_at), *rest) for fetched_at, *rest in files
    ]
    single_fetch_df = read_landing(spark, landing_dir, parse_utc("2025-01-15 01:30"))
    assert collect_sorted(single_fetch_df, "body") == [(BODY,)]
    assert not any("/landing/" in path for path in single_fetch_df.inputFiles())


def test_file_ids_are_unique_within_large_fetch(spark):
    files_df = spark.range(100_000).select(
        lit(parse_utc("2025-01-15")).alias("fetched_at"), F.hex("id").alias("file_name")
    )
    assert assign_file_ids(files_df).select("file_id").distinct().count() == 100_000


def test_large_fetch_listing_is_distributed_and_matches_object_store_listing(
    spark, tmp_path, monkeypatch
):
    (fetch_dir := tmp_path / "landing/20250115T013000Z").mkdir(parents=True)
    (fetch_dir / "nested").mkdir()
    (fetch_dir.parent / "20250115T023000Z").mkdir()
    file_sizes = {f"{i}.json": i % 3 for i in range(12_000)}
    for name, size in file_sizes.items():
        (fetch_dir / name).write_text("x" * size)
    expected = sorted(
        [
            *((name, size, True) for name, size in file_sizes.items()),
            ("nested", None, False),
        ]
    )
    folder = LandingFolder(spark, str(fetch_dir.parent))
    columns = ("file_name", "n_bytes", "is_download")
    files_df = folder.files(folder.fetches())
    assert collect_sorted(files_df, *columns) == expected
    assert max(
        count
        for _, count in collect_sorted(files_df.groupBy(spark_partition_id()).count())
    ) < 0.6 * len(file_sizes)

    fake_object_store = pyarrow.fs.SubTreeFileSystem(
        str(tmp_path), pyarrow.fs.LocalFileSystem()
    )
    monkeypatch.setattr(
        LandingFolder, "_located", lambda _: (fake_object_store, "landing")
    )
    assert collect_sorted(folder.files(folder.fetches()), *columns) == expected


def test_missing_landing_folder_packs_no_files(warehouse, tmp_path):
    assert pack_landing(warehouse, str(tmp_path / "absent")) == 0


def test_incremental_packing_appends_only_new_files(warehouse, land, tmp_path):
    pack_landing(
        warehouse, land(("2025-01-15 01:30", "b", BODY), ("2025-01-15 01:30", "c", ""))
    )
    initial_files = list_data_files(warehouse.path("downloads"))
    landing_dir = land(("2025-01-15 01:30", "a", "{"), ("2025-01-15 02:30", "b", BODY))
    for _ in range(2):
        pack_landing(warehouse, landing_dir)
    packed_df = read_packed_table(warehouse, "feed_files")
    assert [name for _, name in collect_sorted(packed_df, "file_id", "file_name")] == [
        "b",
        "c",
        "a",
        "b",
    ]
    assert packed_df.select(
        "file_id"
    ).distinct().count() == 4 and initial_files < list_data_files(
        warehouse.path("downloads")
    )
    assert collect_sorted(
        inventory(packed_df), "file_name", "state", "n_rows", "unchanged"
    ) == [
        ("a", "damaged", None, False),
        ("b", "readable", 3, False),
        ("b", "readable", 3, True),
        ("c", "empty", None, False),
    ]
    assert collect_sorted(warehouse.quarantined(), "file_name", "reason") == [
        ("a", "bad_json"),
        ("c", "no_body"),
    ]

    (tmp_path / "landing/20250115T023000Z/_unlisted").touch()
    with pytest.raises(IncompletePackingError, match="20250115T023000Z"):
        pack_landing(warehouse, landing_dir)


def test_finished_fetch_is_skipped_unless_recheck_is_set(warehouse, land, tmp_path):
    with inject_failure(landing, "_record_finished"):
        pack_landing(warehouse, land(("2025-01-15 01:30", "a", BODY)))
    assert pack_landing(warehouse, land()) == 0

    # Restore the directory's mtime so the late file can only be detected by listing the fetch again.
    original_stat = (first_fetch_dir := tmp_path / "landing/20250115T013000Z").stat()
    landing_dir = land(
        ("2025-01-15 01:30", "slipped in", "x"), ("2025-01-15 02:30", "a", BODY)
    )
    os.utime(first_fetch_dir, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert pack_landing(warehouse, landing_dir) == 1
    assert (
        collect_sorted(finished_fetches(warehouse, "feed_files"), "n_files", "n_bytes")
        == [(1, len(BODY))] * 2
    )
    assert pack_landing(warehouse, landing_dir, recheck=True) == 1
    assert collect_sorted(read_packed_table(warehouse, "feed_files"), "file_name") == [
        ("a",),
        ("a",),
        ("slipped in",),
    ]


def test_fetch_without_mtime_stays_open_until_later_fetch_starts(
    warehouse, land, monkeypatch
):
    original_fetches = LandingFolder.fetches
    null_mtime = lit(None).cast("long")
    monkeypatch.setattr(
        LandingFolder,
        "fetches",
        lambda self: original_fetches(self).withColumn("modified_ns", null_mtime),
    )
    assert (
        pack_landing(
            warehouse,
            land(("2025-01-15 01:30", "a", BODY), ("2025-01-15 01:40", "a", BODY)),
        )
        == 2
    )
    assert (
        pack_landing(
            warehouse,
            land(("2025-01-15 01:30", "b", BODY), ("2025-01-15 02:25", "a", BODY)),
        )
        == 2
    )
    assert collect_sorted(
        finished_fetches(warehouse, "feed_files"), "fetched_at", "n_files"
    ) == [(parse_utc("2025-01-15 01:30"), 2)]
