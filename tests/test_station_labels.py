"""Tests for the as-of join of points to station metadata when points are skewed toward one field."""

from datetime import timedelta

from skyledger.queries.metadata import points_with_station_as_of
from tests.builders import (
    parse_utc,
    get_plan_node_columns,
    make_snapshot_station,
    collect_sorted,
    override_conf,
    make_snapshot,
    write_tables,
)


def test_station_as_of_join_does_not_sort_points(spark, tmp_path):
    points = [
        ("T", "GA", parse_utc("2024-12-01") + timedelta(seconds=offset), 1.0)
        for offset in range(-10, 500)
    ]
    tables_dir = write_tables(
        tmp_path,
        stored_points=[*points, ("T", "GA", parse_utc("2024-10-31"), 2.0)],
        metadata_files=make_snapshot("202411", [make_snapshot_station("A", "Old")], [])
        + make_snapshot("202412", [make_snapshot_station("A", "New")], []),
    )
    with override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        enriched_df = points_with_station_as_of(spark, tables_dir)
        assert "ts" not in get_plan_node_columns(enriched_df, "Sort")
        assert collect_sorted(enriched_df.groupBy("full_name").count()) == [
            (None, 1),
            ("New", 500),
            ("Old", 10),
        ]
