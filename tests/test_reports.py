"""Tests for reports on small inputs, checked against hand-computed or brute-force results."""

import numpy as np
import pytest

from skyledger.analytics.feed_audit import latency
from skyledger.analytics.rainfall import gauge_correlations
from skyledger.analytics.temperature import neighbour_outliers
from skyledger.analytics.wind import wind_rose
from skyledger.operators import neighbourhood
from tests.builders import (
    parse_utc,
    make_download,
    make_reading,
    collect_sorted,
    make_station,
    table,
)


def test_missed_run_does_not_count_toward_station_latency(spark):
    def make_feed_file(download_hour, wsi, *reading_hours):
        rows = [
            make_reading(f"2025-01-15 0{reading_hour}:40")
            for reading_hour in reading_hours
        ]
        return make_download(
            10 * download_hour + len(wsi),
            f"10m-{wsi}-20250115.json",
            rows,
            f"2025-01-15 0{download_hour}:30",
        )

    # There is no run at 03:30.
    feed_files = [
        make_feed_file(1, "PUNCTUAL", 0),
        make_feed_file(2, "PUNCTUAL", 0, 1),
        make_feed_file(4, "PUNCTUAL", 0, 1, 2, 3),
        make_feed_file(2, "SLOW", 0),
    ]
    latency_df = latency(table(spark, "feed_files", feed_files))
    assert collect_sorted(
        latency_df, "wsi", "n_readings", "n_late", "n_missed_run", "max_minutes"
    ) == [
        ("PUNCTUAL", 4, 0, 1, 50),
        ("SLOW", 1, 1, 0, 110),
    ]


def assert_matches_brute_force(spark, x, y):
    values = np.random.default_rng(len(x)).normal(0, 3, len(x)).round(1)
    stations_df = table(
        spark,
        "weather_stations",
        [make_station(n, str(n), x[n], y[n]) for n in range(len(x))],
    )
    points_df = table(
        spark,
        "stored_points",
        [
            ("T", f"G{n}", parse_utc("2025-01-01"), value)
            for n, value in enumerate(values)
        ],
    )
    lon = np.radians(x)
    lat = np.radians(y)
    expected = []
    for n, value in enumerate(values):
        haversine = (
            np.sin((lat - lat[n]) / 2) ** 2
            + np.cos(lat) * np.cos(lat[n]) * np.sin((lon - lon[n]) / 2) ** 2
        )
        neighbour_values = values[
            (2 * 6371 * np.arcsin(np.sqrt(haversine)) <= 30) & (np.arange(len(x)) != n)
        ]
        if (
            len(neighbour_values) >= 3
            and round(abs(value - np.median(neighbour_values)), 6) > 5
        ):
            expected.append(
                (
                    f"G{n}",
                    len(neighbour_values),
                    pytest.approx(np.median(neighbour_values), abs=1e-9),
                )
            )
    assert collect_sorted(
        neighbour_outliers(points_df, stations_df), "field", "n_neighbours", "expected"
    ) == sorted(expected)


def test_join_size_scales_linearly_with_station_count_in_dense_cluster(
    spark, monkeypatch
):
    join_row_counts = []
    original_trimmed = neighbourhood._trimmed
    monkeypatch.setattr(
        neighbourhood,
        "_trimmed",
        lambda df: join_row_counts[-1].append(df.count()) or original_trimmed(df),
    )
    for num_stations in (2000, 4000):
        join_row_counts.append([])
        assert_matches_brute_force(
            spark,
            *(
                np.random.default_rng(num_stations).random((2, num_stations)) * 0.02
                + [[14.5], [50.0]]
            ),
        )
    assert sum(join_row_counts[1]) < 2.3 * sum(join_row_counts[0])


def test_dense_clusters_at_radius_boundary_match_brute_force(spark):
    x, y = np.random.default_rng(1).random((2, 2400)) * 0.05 + [[179.98], [50.0]]
    assert_matches_brute_force(spark, x, y + np.arange(2400) % 2 * 0.27)


def test_wind_sector_lower_bound_is_inclusive(spark):
    speed_direction_pairs = [
        (0.4, 90.0),
        (0.5, 360.0),
        (1.5, 348.75),
        (1.0, np.nextafter(11.25, 0)),
        (3.0, 11.25),
        (2.0, 360.5),
        (-999.0, 5.0),
    ]
    points = [
        (measurement, "GA", parse_utc(f"2024-12-01 0{hour}:00"), pair[index])
        for hour, pair in enumerate(speed_direction_pairs)
        for index, measurement in enumerate("FD")
    ]
    assert collect_sorted(
        wind_rose(table(spark, "stored_points", points)).drop("field", "period")
    ) == [
        (-1, 1, 0.2, 0.4, 0.4),
        (0, 3, 0.6, 1.0, 1.5),
        (1, 1, 0.2, 3.0, 3.0),
    ]


def test_gauge_correlations_use_common_days_across_antimeridian(spark):
    rainfall = {
        "A": [0.0, 1.0, 2.0, 9.0],
        "B": [4.0, 2.0, 0.0, -999.0],
        "C": [1.0] * 4,
        "D": [0.0, 1.0, 2.0, 3.0],
    }
    stations = [
        make_station(n, wsi, lon, 0.0)
        for n, (wsi, lon) in enumerate(zip(rainfall, (179.9, -179.9, -179.5, 10.0)))
    ]
    points = [
        ("SRA", f"G{wsi}", parse_utc(f"2024-0{2 * n + 1}-01"), mm)
        for wsi in rainfall
        for n, mm in enumerate(rainfall[wsi])
    ]
    correlations_df = gauge_correlations(
        table(spark, "stored_points", points),
        table(spark, "weather_stations", stations),
        fewest_days=3,
    )
    assert collect_sorted(correlations_df) == [
        ("GA", "GB", 22239, 3, 3.0, 6.0, pytest.approx(-1)),
        ("GB", "GC", 44478, 3, 6.0, 3.0, None),
    ]
