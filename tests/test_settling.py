"""Tests for upsert conflict resolution between stored and incoming points, and its query plan."""

import random
from collections import Counter

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import lit, timestamp_seconds, unix_seconds

from skyledger.operators.points import to_stored_schema, resolve_upserts
from skyledger.operators.rows import union_stored_and_new
from tests.builders import collect_sorted

POINTS_SCHEMA = "field STRING, value DOUBLE, origin STRING, kind STRING, file_id BIGINT, replaced_value DOUBLE"
STORED = [
    ("alone", 1.0, None, None, None, None),
    ("alone", 2.0, None, None, None, None),
    ("corrected", 1.0, None, None, None, None),
    ("outdated", 1.0, "archive", "10m", 9, 0.5),
    ("replayed", 1.0, "archive", "10m", 9, 0.5),
]
INCOMING = [
    ("corrected", 4.0, "archive", "10m", 1, None),
    ("corrected", 3.0, "archive", "10m", 2, None),
    ("new", 5.0, "archive", "dly", 1, None),
    ("new", 6.0, "archive", "10m", 2, None),
    ("outdated", 7.0, "archive", "10m", 8, None),
    ("replayed", 1.0, "archive", "10m", 9, None),
]


def test_upsert_conflicts_are_resolved_with_a_single_sort(spark, capsys):
    stored_df, incoming_df = (
        to_stored_schema(spark.createDataFrame(rows, POINTS_SCHEMA))
        for rows in (STORED, INCOMING)
    )
    outcomes = Observation()
    resolved_df = resolve_upserts(
        union_stored_and_new(stored_df, incoming_df), outcomes=outcomes
    )
    resolved_df.explain()
    plan = capsys.readouterr().out
    assert collect_sorted(
        resolved_df, "field", "value", "file_id", "replaced_value"
    ) == [
        ("alone", 2.0, None, None),
        ("corrected", 3.0, 2, 1.0),
        ("new", 5.0, 1, None),
        ("outdated", 1.0, 9, 0.5),
        ("replayed", 1.0, 9, 0.5),
    ]
    assert outcomes.get == {"inserted": 1, "replaced": 1, "unchanged": 1, "outdated": 1}
    assert plan.count("Sort [") == 1 and "Aggregate" not in plan


@pytest.mark.parametrize("by_series", [False, True])
def test_points_conflict_only_when_timestamps_match(spark, by_series):
    choice = random.Random(1).choice
    keys = [(field, second) for field in "abcdefgh" for second in (None, *range(9))]
    rows = [
        (*choice(keys), choice([True, False]), choice([1, 2, 3]), choice([1.0, 2.0]))
        for _ in range(200)
    ]
    expected_rows, expected_counts = set(), Counter()
    for key in {row[:2] for row in rows}:
        stored, incoming = (
            max((row[3:] for row in rows if row[:3] == (*key, is_stored)), default=None)
            for is_stored in (True, False)
        )
        is_outdated = stored and incoming and stored[0] > incoming[0]
        keep_stored = not incoming or is_outdated or stored == incoming
        expected_rows.add(
            (*key, *stored, None)
            if keep_stored
            else (*key, *incoming, stored and stored[1])
        )
        if incoming and stored:
            expected_counts[
                (
                    "outdated"
                    if is_outdated
                    else "unchanged" if stored[1] == incoming[1] else "replaced"
                )
            ] += 1
        expected_counts["inserted"] += not stored

    points_df = spark.createDataFrame(
        rows,
        "field STRING, second INT, is_stored BOOLEAN, file_id BIGINT, value DOUBLE",
    )
    points_df = points_df.withColumns(
        {"ts": timestamp_seconds("second"), "origin": lit("archive")}
    )
    input_dfs = (
        to_stored_schema(points_df.filter(condition))
        for condition in ("is_stored", "NOT is_stored")
    )
    outcomes = Observation()
    resolved_df = resolve_upserts(
        union_stored_and_new(*input_dfs), outcomes=outcomes, by_series=by_series
    )
    actual_rows = resolved_df.select(
        "field", unix_seconds("ts"), "file_id", "value", "replaced_value"
    ).collect()
    assert Counter(map(tuple, actual_rows)) == Counter(expected_rows)
    assert outcomes.get == expected_counts
