"""Tests for field renumbering when the stored points are much larger in memory than on disk."""

from skyledger.queries.loads import field_renumbering
from skyledger.sinks.warehouse import Warehouse
from tests.builders import (
    parse_utc,
    get_plan_node_columns,
    make_snapshot_station,
    collect_sorted,
    make_snapshot,
    make_station,
    write_tables,
)


def test_renumbering_does_not_broadcast_points(spark, tmp_path, monkeypatch):
    broadcast_columns = set()
    original_save = Warehouse.save

    def spy_save(self, name, df, *partition_by):
        if name.startswith("quarantined_points"):
            broadcast_columns.update(get_plan_node_columns(df, "BroadcastExchange"))
        return original_save(self, name, df, *partition_by)

    monkeypatch.setattr(Warehouse, "save", spy_save)
    first_ts = parse_utc("2024-12-01")
    second_ts = parse_utc("2024-12-02")
    tables_dir = write_tables(
        tmp_path,
        weather_stations=list(map(make_station, range(3), "ABC")),
        stored_points=[
            ("T", "GA", first_ts, 1.0),
            ("T", "GA", second_ts, 2.0),
            ("T", "GB", first_ts, 3.0),
            ("T", "GC", first_ts, 4.0),
        ],
        metadata_files=make_snapshot(
            "202412", [["A", "GB", *make_snapshot_station("A")[2:]]], []
        ),
    )
    points_df = field_renumbering(spark, tables_dir)
    assert "ts" not in broadcast_columns | get_plan_node_columns(
        points_df, "BroadcastExchange"
    )
    assert collect_sorted(points_df) == [
        ("T", "GB", first_ts, 3.0, "GB"),
        ("T", "GB", second_ts, 2.0, "GA"),
        ("T", "GC", first_ts, 4.0, "GC"),
    ]
