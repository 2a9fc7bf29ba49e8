"""Tests that streaming output is independent of batch boundaries, arrival order and restarts."""

import random
from pathlib import Path

import pytest

from skyledger.sources.tables import Tables
from skyledger.streaming import dew_point, silence
from tests.awkward import EdgeCaseTables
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

ROWS = EdgeCaseTables(seed=2).rows()
POINT_COLUMNS = ("measurement", "field", "ts", "value")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return Tables(spark, write_tables(tmp_path_factory.mktemp("tables"), **ROWS))


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Run a stream once per batch, simulating a crash just before the previous run's checkpoint commit."""

    def run_batches(start_stream, table_name, *batches):
        for batch in batches:
            commits = sorted(
                Path(warehouse.path("checkpoints")).glob("*/commits/[0-9]")
            )
            for last_commit in commits[-1:]:
                last_commit.unlink()
                last_commit.with_name(f".{last_commit.name}.crc").unlink(
                    missing_ok=True
                )
            append_rows(tmp_path, table_name, batch)
            start_stream(
                warehouse, Tables(spark, str(tmp_path)).stream(table_name)
            ).awaitTermination()

    return run_batches


def split_out_of_order(table_name):
    shuffled_rows = random.Random(0).sample(ROWS[table_name], len(ROWS[table_name]))
    return table_name, shuffled_rows[::2], shuffled_rows[1::2]


def test_silence_alert_spans_days_and_is_retracted_by_late_file(warehouse, deliver):
    def make_feed_file(file_id, wsi, ts):
        return make_download(
            file_id, f"10m-{wsi}-20250101.json", [make_reading(ts)], ts
        )

    first_batch = [
        make_feed_file(1, "a", "2025-01-01 23:00"),
        (2, parse_utc("2025-01-02 00:30"), "failed", None),
    ]
    deliver(
        silence.start_silence_alerts,
        "feed_files",
        first_batch,
        [make_feed_file(4, "B", "2025-01-05 00:00")],
    )
    assert collect_sorted(
        silence.silence_alerts(warehouse).read(), "wsi", "silent_minutes"
    ) == [("A", 73 * 60)]
    deliver(
        silence.start_silence_alerts,
        "feed_files",
        [make_feed_file(3, "A", "2025-01-04 22:30")],
    )
    assert silence.silence_alerts(warehouse).read().isEmpty()


def test_late_file_rewrites_only_affected_day_partitions(warehouse, deliver):
    def make_feed_file(wsi, ts):
        return make_download(
            int(parse_utc(ts).timestamp()) + ord(wsi),
            f"10m-{wsi}-20250101.json",
            [make_reading(ts)],
            ts,
        )

    daily_files = [make_feed_file("A", f"2025-01-0{day} 12:00") for day in range(1, 6)]
    deliver(
        silence.start_silence_alerts,
        "feed_files",
        [*daily_files, make_feed_file("B", "2025-01-03 12:00")],
    )
    files_before = list_data_files(warehouse.root)
    deliver(
        silence.start_silence_alerts,
        "feed_files",
        [make_feed_file("B", "2025-01-01 12:00")],
    )
    changed_partitions = {
        (path.parents[3].name, path.parent.name[-2:])
        for path in list_data_files(warehouse.root) ^ files_before
    }
    assert changed_partitions == {
        ("silence_alerts", "02"),
        *(("station_status", day) for day in ("01", "02", "03")),
    }
    assert collect_sorted(
        silence.silence_alerts(warehouse).read(), "wsi", "silent_minutes"
    ) == [("B", 1440)] * 2 + [("B", 2880)]


def test_dew_point_is_emitted_when_humidity_arrives_and_retracted_by_correction(
    spark, warehouse, deliver
):
    def start_stream(target_warehouse, feed_df):
        return dew_point.start_dew_points(
            target_warehouse,
            feed_df,
            None,
            lambda: table(spark, "weather_stations", [make_station(1, "A")]),
        )

    def make_batch(file_id, element, value):
        return [
            make_download(
                file_id,
                "10m-a-20250115.json",
                [make_reading("2025-01-15 07:00", value, element)],
            )
        ]

    deliver(
        start_stream,
        "feed_files",
        make_batch(5, "T", 20.0),
        make_batch(6, "H", 50.0),
        make_batch(4, "H", 99.0),
    )
    assert collect_sorted(
        dew_point.get_dew_points_table(warehouse).read(), "field", "dew_point"
    ) == [("GA", pytest.approx(9.255, abs=1e-3))]
    deliver(start_stream, "feed_files", make_batch(7, "H", -999.0))
    assert dew_point.get_dew_points_table(warehouse).read().isEmpty()
