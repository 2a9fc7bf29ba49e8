"""Tests that a download backlog is processed in bounded batches without affecting the resulting store and ledger."""

import os
import random
import time
from pathlib import Path

import pytest

from skyledger.cli import main
from skyledger.plans.backlog import split_backlog, split_folder
from skyledger.sources.tables import Tables
from tests.builders import (
    append_rows,
    parse_utc,
    make_download,
    list_data_files,
    make_reading,
    collect_sorted,
    make_station,
    table,
    write_tables,
)

FILE_NAME = "10m-A-20250115.json"


def backlog(spark, input_dir: Path, *parts: list[tuple]) -> Tables:
    """Write one feed table file per part, with increasing modification times so a stream reads them in order."""
    for index, part in enumerate(parts):
        files_before = list_data_files(input_dir / "feed_files.parquet")
        append_rows(input_dir, "feed_files", part)
        os.utime(
            *(list_data_files(input_dir / "feed_files.parquet") - files_before),
            (1e9 + index,) * 2,
        )
    return Tables(spark, str(input_dir))


def count_batches(query) -> int:
    query.awaitTermination()
    return query.lastProgress["batchId"] + 1


def test_split_backlog_is_idempotent_and_splits_oversized_fetch(spark, warehouse):
    downloads = [
        make_download(
            file_id, FILE_NAME, [make_reading("2025-01-15 00:00")], "2025-01-15 01:30"
        )
        for file_id in range(40)
    ]
    failed_download = (40, parse_utc("2025-01-16 01:30"), FILE_NAME, None)
    body_size = len(downloads[0][3])
    input_batches = [
        [],
        downloads + downloads[:3],
        [*downloads, failed_download],
        [failed_download],
    ]
    counts = [
        split_backlog(
            warehouse, table(spark, "feed_files", rows), "feed_files", 11 * body_size
        )
        for rows in input_batches
    ]
    assert counts == [0, 40, 1, 0]
    assert collect_sorted(
        Tables(spark, split_folder(warehouse)).read("feed_files")
    ) == [*downloads, failed_download]
    assert len(list_data_files(f"{split_folder(warehouse)}/feed_files.parquet")) == 5


def test_single_file_backlog_is_ingested_in_multiple_batches_with_same_result(
    spark, warehouse, tmp_path
):
    def make_feed_row(file_id, fetch_time, hour, value):
        return make_download(
            file_id,
            FILE_NAME,
            [make_reading(f"2025-01-15 0{hour}:00", value)],
            f"2025-01-15 {fetch_time}",
        )

    feed = [
        make_feed_row(1, "04:30", 3, 1.0),
        make_feed_row(2, "05:30", 4, 2.0),
        make_feed_row(3, "05:40", 4, 3.0),
        make_feed_row(4, "06:30", 5, 4.0),
    ]
    input_dir = write_tables(
        tmp_path, feed_files=feed, weather_stations=[make_station(1, "A")]
    )
    for command in (
        ["take-over"],
        ["ingest", "--split-files", "--batch-bytes", str(2 * len(feed[0][3]))],
    ):
        assert (
            main(
                [*command, "--warehouse", warehouse.root, "--inputs", input_dir], spark
            )
            == 0
        )
    assert (
        len(
            list(
                Path(warehouse.path("checkpoints/hourly-ingest/commits")).glob("[0-9]*")
            )
        )
        == 2
    )
    assert collect_sorted(warehouse.points.read(), "value", "file_id") == [
        (1.0, 1),
        (3.0, 3),
        (4.0, 4),
    ]
