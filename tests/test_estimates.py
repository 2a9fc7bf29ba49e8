"""Tests for sketch error bounds and model accuracy on held-out readings."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from skyledger.models import forecast, neighbours, quality, regimes, shifts
from skyledger.operators.snapshots import StationLists
from skyledger.queries import learning, reports
from skyledger.queries.definitions import build_reference_sql
from skyledger.sources.tables import Tables
from tests.builders import (
    parse_utc,
    make_download,
    make_snapshot_station,
    make_reading,
    collect_sorted,
    make_snapshot,
    make_station,
    table,
    write_tables,
)

CUTOFF = learning.NEW_YEAR


@pytest.fixture(scope="module")
def points(sample_tables):
    return pd.read_parquet(f"{sample_tables}/stored_points.parquet")


@pytest.fixture(scope="module")
def temperatures(points):
    return points[(points.measurement == "T") & (points.value != -999.0)]


def to_pandas(df):
    return df.toArrow().to_pandas()


def keys(pdf):
    return sorted(zip(pdf.field, pdf.ts))


def filter_hourly_since_cutoff(pdf):
    return pdf[(pdf.ts >= CUTOFF) & (pdf.ts == pdf.ts.dt.floor("h"))]


def test_approx_quantiles_are_observed_values_within_rank_error(
    spark, sample_tables, points
):
    groups = points.groupby(["measurement", points.ts.dt.strftime("%Y%m")]).value
    estimates = collect_sorted(reports.approx_value_quantiles(spark, sample_tables))
    assert [row[:3] for row in estimates] == [
        (*key, size) for key, size in groups.size().items()
    ]
    for measurement, period, count, *quantiles in estimates:
        values = groups.get_group((measurement, period))
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip([0.01, 0.25, 0.5, 0.75, 0.99], quantiles):
            assert (values == estimate).any()
            assert (values < estimate).sum() <= (probability + 0.002) * count + 1
            assert (values <= estimate).sum() >= (probability - 0.002) * count - 1


def test_approx_cardinalities_are_within_five_percent(spark, sample_tables, points):
    days = points.ts.dt.strftime("%Y%m%d")
    periods = {"day": days, "month": days.str[:6], "all": days.str[:0] + "all"}
    groups = {
        (grain, period): group
        for grain, labels in periods.items()
        for period, group in points.groupby(labels)
    }
    estimates = collect_sorted(reports.approx_series_cardinality(spark, sample_tables))
    assert [row[:2] for row in estimates] == sorted(groups)
    for grain, period, n_points, n_fields, n_series in estimates:
        group = groups[grain, period]
        assert n_points == len(group)
        assert n_fields == pytest.approx(group.field.nunique(), rel=0.05, abs=2)
        assert n_series == pytest.approx(
            len(group.drop_duplicates(["measurement", "field"])), rel=0.05, abs=2
        )


def test_quality_model_assigns_higher_risk_to_failed_readings(spark, sample_tables):
    scored = to_pandas(learning.quality_failure_model(spark, sample_tables))
    failed = scored.risk[scored.failed].to_numpy()[:, None]
    passed = scored.risk[~scored.failed].to_numpy()
    assert (
        scored.risk.between(0, 1).all() and scored.ts.min() >= learning.LAST_DAY_OF_YEAR
    )
    assert (
        len(failed) >= 100
        and (failed > passed).mean() + (failed == passed).mean() / 2 >= 0.75
    )


def test_saved_model_scores_readings_without_quality_code(spark, tmp_path):
    timestamps = [
        parse_utc("2024-12-01") + timedelta(minutes=10 * step) for step in range(600)
    ]
    rows = [
        make_reading(str(ts), *((30.0, "T", 3.0) if step % 20 == 9 else (step / 100,)))
        for step, ts in enumerate(timestamps)
    ]
    labelled_df = quality.labelled_readings(
        table(spark, "archive_files", [make_download(1, "10m-A-202412.json", rows)])
    )
    quality.train(quality.with_features(labelled_df)).save(str(tmp_path / "model"))

    unlabelled_df = table(
        spark,
        "stored_points",
        [("T", "B", *point) for point in zip(timestamps, [1.0, 1.1, 25.0, 1.2, 1.3])],
    )
    scored_df = quality.score(
        quality.with_features(unlabelled_df.withColumnRenamed("field", "wsi")),
        str(tmp_path / "model"),
    )
    assert [risk for _, risk in collect_sorted(scored_df, "ts", "risk")] == [
        0.0,
        0.0,
        1.0,
        0.0,
        0.0,
    ]


def test_forecast_beats_persistence_baseline(spark, sample_tables, temperatures):
    result = to_pandas(learning.temperature_forecast(spark, sample_tables))
    next_hour_readings = temperatures.assign(ts=temperatures.ts - timedelta(hours=1))
    assert keys(result) == keys(
        filter_hourly_since_cutoff(temperatures).merge(
            next_hour_readings, on=["field", "ts"]
        )
    )
    assert (result.forecast - result.actual).abs().median() <= 0.9 * (
        result.value - result.actual
    ).abs().median()


def test_forecast_does_not_leak_future_data(spark, sample_tables):
    points_df = Tables(spark, sample_tables).read("stored_points")
    until_noon = col("ts") <= parse_utc("2025-01-01 12:00")
    with_future, without_future = (
        collect_sorted(
            forecast.forecast_next_hour(input_df, CUTOFF).where(until_noon),
            "field",
            "ts",
            "forecast",
        )
        for input_df in (points_df, points_df.where(until_noon))
    )
    assert [row[2] for row in with_future] == pytest.approx(
        [row[2] for row in without_future], abs=1e-9
    )


def test_imputation_is_accurate_without_target_leakage(
    spark, sample_tables, temperatures
):
    tables = Tables(spark, sample_tables)
    stations_df = tables.read("weather_stations")
    result = to_pandas(learning.neighbour_imputation(spark, sample_tables)).sort_values(
        ["field", "ts"]
    )
    assert keys(result) == keys(
        filter_hourly_since_cutoff(
            temperatures[temperatures.field.isin(to_pandas(stations_df).gh_id)]
        )
    )
    assert (result.estimate - result.actual).abs().median() <= 1.0

    target_field = result.field.iloc[0]
    is_target = (col("field") == target_field) & (col("ts") >= CUTOFF)
    perturbed_df = tables.read("stored_points").withColumn(
        "value", when(is_target, 77.0).otherwise(col("value"))
    )
    recomputed = collect_sorted(
        neighbours.impute(perturbed_df, stations_df, CUTOFF).where(is_target),
        "ts",
        "estimate",
    )
    assert [estimate for _, estimate in recomputed] == pytest.approx(
        list(result.estimate[result.field == target_field])
    )


def test_stations_are_assigned_to_nearest_centroid(spark, sample_tables, temperatures):
    medians = (
        temperatures.groupby(["field", temperatures.ts.dt.hour])
        .value.median()
        .unstack()
        .dropna()
    )
    profiles = medians.sub(medians.mean(axis=1), axis=0)
    result = (
        to_pandas(learning.station_regime_clusters(spark, sample_tables))
        .set_index("field")
        .sort_index()
    )
    centroids = profiles.groupby(result.cluster_no).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(result.index) == list(profiles.index) and list(
        result.cluster_no.unique()
    ) == [1, 2, 3]
    assert np.allclose(result.amplitude, np.ptp(profiles, axis=1))
    assert np.allclose(
        result.distance, distances[np.arange(len(result)), result.cluster_no - 1]
    )
    assert (result.distance <= distances.min(axis=1) + 0.05).all()


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    slopes = {"A": 2.0, "B": 0.0, "C": 2.0, "D": 0.0}
    hours = [parse_utc(f"2024-12-01 {hour:02}:00") for hour in range(24)]
    rows = [
        ("T", field, ts, slope * ts.hour)
        for field, slope in slopes.items()
        for ts in hours
    ]
    profiles_df = regimes.daily_profiles(table(spark, "stored_points", rows[:-1]))
    assert collect_sorted(
        regimes.cluster_profiles(profiles_df), "field", "cluster_no", "distance"
    ) == [
        ("A", 1, 0.0),
        ("B", 2, 0.0),
        ("C", 1, 0.0),
    ]


def test_injected_shifts_are_detected_classified_and_corrected(spark):
    # Synthetic faults: a permanent shift, a temporary shift, and a one-day anomaly that is not a shift.
    faults = {
        "G0": (range(245, 28 * 24), 6.0),
        "G1": (range(210, 432), -5.0),
        "G2": (range(288, 312), 9.0),
    }
    measured, expected = [], []
    for station_id in range(12):
        fault_hours, offset = faults.get(f"G{station_id}", ((), 0.0))
        for hour in range(28 * 24):
            key = (
                "T",
                f"G{station_id}",
                parse_utc("2024-12-01") + timedelta(hours=hour),
            )
            value = 5 * math.sin(hour / 50) + (2 + station_id / 10) * math.sin(
                hour * math.pi / 12
            )
            measured.append((*key, value + offset * (hour in fault_hours)))
            expected.append(measured[-1] if len(fault_hours) == 24 else (*key, value))
    points_df = table(spark, "stored_points", measured)
    stations_df = table(
        spark,
        "weather_stations",
        [make_station(i, str(i), x=i / 10) for i in range(12)],
    )
    snapshots = make_snapshot(
        "202411", [make_snapshot_station("0"), make_snapshot_station("1")], []
    )
    snapshots += make_snapshot(
        "202412",
        [make_snapshot_station("0", elevation=9.0), make_snapshot_station("1")],
        [],
    )

    shifts_df = shifts.find_shifts(
        points_df,
        stations_df,
        StationLists.read(table(spark, "metadata_files", snapshots)),
    )
    assert collect_sorted(shifts_df, "field", "shift_start", "shift_end", "cause") == [
        ("G0", parse_utc("2024-12-11 05:00"), None, "site_change"),
        ("G1", parse_utc("2024-12-09 18:00"), parse_utc("2024-12-19 00:00"), "sensor"),
        ("G1", parse_utc("2024-12-19 00:00"), None, "sensor"),
    ]
    corrected = collect_sorted(shifts.apply_corrections(points_df, shifts_df))
    assert [row[3] for row in corrected] == pytest.approx(
        [row[3] for row in sorted(expected)], abs=0.2
    )


def test_registered_queries_correct_shifts_for_any_element_and_sampling_interval(
    spark, tmp_path
):
    # Synthetic faults, each in a separate station network: (element, sample minutes, fault minutes).
    day = 24 * 60
    faults = [
        ("T", range(10, 20 * day, 60), range(10 * day + 10, 20 * day)),
        ("T", range(0, 20 * day, 180), range(5 * day + 180, 15 * day)),
        ("P", range(0, 20 * day, 60), range(10 * day, 20 * day)),
        ("H", range(0, 20 * day, 60), range(12 * day + 600, 20 * day)),
        ("T", range(0, 20 * day, 60), range(0, 3 * day)),
        ("T", range(0, 20 * day, 20), range(9 * day + 40, 19 * day + 500)),
    ]
    start = parse_utc("2024-12-01")
    stations = []
    measured = []
    ground_truth = []
    for network, (element, sample_minutes, fault_minutes) in enumerate(faults):
        for station_idx in range(9):
            stations.append(
                make_station(
                    len(stations),
                    f"{network}-{station_idx}",
                    x=10 * network + station_idx / 20,
                )
            )
            for minute in sample_minutes:
                key = (
                    element,
                    f"G{network}-{station_idx}",
                    start + timedelta(minutes=minute),
                )
                ground_truth.append(
                    (
                        *key,
                        5 * math.sin(minute / 3000)
                        + (2 + station_idx / 50) * math.sin(minute * math.pi / 720),
                    )
                )
                measured.append(
                    (
                        *key,
                        ground_truth[-1][3]
                        + 8 * (station_idx == 0 and minute in fault_minutes),
                    )
                )
    input_dir = write_tables(
        tmp_path, stored_points=measured, weather_stations=stations
    )

    expected = [
        (
            f"G{network}-0",
            start + timedelta(minutes=minute),
            element,
            pytest.approx(correction, abs=0.2),
        )
        for network, (element, _, fault_minutes) in enumerate(faults)
        for minute, correction in ((fault_minutes.start, -8), (fault_minutes.stop, 0))
        if minute < 20 * day
    ]
    shifts_df = learning.sensor_shift_correction(spark, input_dir)
    assert (
        collect_sorted(shifts_df, "field", "shift_start", "measurement", "correction")
        == expected
    )
    corrected = [
        row[3]
        for row in collect_sorted(
            learning.shift_corrected_temperatures(spark, input_dir)
        )
    ]
    assert corrected == pytest.approx(
        [row[3] for row in sorted(ground_truth) if row[0] == "T"], abs=0.2
    )


def test_imputation_trains_on_off_hour_readings_and_skips_offline_neighbours(spark):
    stations_df = table(
        spark,
        "weather_stations",
        [make_station(i, str(i), x=i**2 / 10) for i in range(10)],
    )
    history = [
        ("T", f"G{i}", parse_utc("2024-12-31 00:10"), 3.0 if i == 0 else 1.0)
        for i in range(10)
    ]
    holdout = [
        ("00:00", "G0", 50.0),
        ("00:10", "G1", 10.0),
        ("06:00", "G0", 50.0),
        ("06:00", "G9", 20.0),
    ]
    points_df = table(
        spark,
        "stored_points",
        history
        + [
            ("T", field, parse_utc(f"2025-01-01 {time}"), value)
            for time, field, value in holdout
        ],
    )
    estimates = collect_sorted(
        neighbours.impute(points_df, stations_df, CUTOFF).where("field = 'G0'"),
        "ts",
        "estimate",
    )
    assert [estimate for _, estimate in estimates] == pytest.approx([12.0, 20.0])
