"""Tests for the query plan cost of reading the point store through a journal."""

from tests.builders import parse_utc, collect_sorted, table


def test_read_merges_journal_entry_with_single_sort(spark, warehouse, capsys):
    ts = parse_utc("2024-12-01")
    warehouse.points.initialize(
        table(spark, "stored_points", [("T", "GA", ts, 1.0), ("T", "GB", ts, 2.0)])
    )
    journal = warehouse.journaled("loads").points
    journal.upsert(table(spark, "stored_points", [("T", "GA", ts, 3.0)]))
    points_df = journal.read()
    points_df.explain()
    assert capsys.readouterr().out.count("Sort [") == 1
    assert collect_sorted(points_df, "field", "value") == [("GA", 3.0), ("GB", 2.0)]
