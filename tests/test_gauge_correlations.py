"""Tests for rain gauge correlation on a network that spans multiple blocks."""

import random
from datetime import timedelta

from skyledger.queries.reports import rainfall_correlation
from tests.builders import parse_utc, get_plan_node_columns, make_station, write_tables
from tests.comparison import assert_matches_reference_sql


def test_finds_all_pairs_across_blocks_without_broadcasting_rainfall(spark, tmp_path):
    rng = random.Random(5)
    stations = [make_station(i, str(i)) for i in range(70)]
    stations += [
        make_station(i, str(i), rng.uniform(13, 16), rng.uniform(49, 51))
        for i in range(70, 130)
    ]
    points = [
        (
            "SRA",
            station[2],
            parse_utc("2024-10-01") + timedelta(days=day),
            round(rng.uniform(0, 9), 1),
        )
        for station in stations
        for day in rng.sample(range(70), 48)
    ]
    input_dir = write_tables(tmp_path, weather_stations=stations, stored_points=points)
    correlations_df = rainfall_correlation(spark, input_dir)
    assert not get_plan_node_columns(correlations_df, "BroadcastExchange")
    assert (
        assert_matches_reference_sql(
            correlations_df.toArrow(), "rainfall_correlation", input_dir
        )
        > 2000
    )
