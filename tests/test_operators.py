"""Tests for the scalable operators, against brute-force results and on skewed input."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    greatest,
    lit,
    timestamp_seconds,
    when,
    xxhash64,
)

from skyledger.operators.components import connected_components
from skyledger.operators.readings import enrich_with_station
from skyledger.operators.rows import semi_join, number_rows, dedupe_hot_keys
from skyledger.operators.spatial import with_location, nearest_neighbours
from skyledger.queries import get_all_queries
from skyledger.scratch import materialize, new_scratch_path
from tests.builders import parse_utc, collect_sorted, make_station, table, write_tables
from tests.comparison import assert_matches_reference_sql


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def make_skewed_stations(count):
    """Build spatially skewed stations: a third co-located, a third within a few kilometres, the rest dispersed."""
    rng = random.Random(3)
    stations = []
    for i in range(count):
        spread = [0.0, rng.choice([0.00001, 0.03]), rng.choice([0.5, 80.0])][i % 3]
        lon = (179.99 + rng.uniform(-spread, spread) + 180) % 360 - 180
        stations.append(
            make_station(
                i, str(i), lon, 10 + rng.uniform(-spread, spread), rng.uniform(0, 300)
            )
        )
    return stations


@pytest.mark.usefixtures("as_on_a_cluster")
def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(5000).withColumn("key", xxhash64("id"))
    numbered_rows = collect_sorted(number_rows(df, "number", ["key"]), "key", "number")
    assert [row_number for _, row_number in numbered_rows] == list(range(1, 5001))


def test_only_hot_keys_are_deduplicated(spark):
    df = spark.range(90_000).withColumn(
        "key", greatest(floor(col("id") / 2), lit(15_000))
    )
    deduped_df = dedupe_hot_keys(df, ["key"], ["id"])
    assert collect_sorted(deduped_df.filter(col("key") == 15_000), "id") == [(30_001,)]
    assert collect_sorted(deduped_df.groupBy("key").max("id")) == collect_sorted(
        df.groupBy("key").max("id")
    )
    assert deduped_df.count() > 59_000


def test_connected_components_of_chain_star_and_pair(spark):
    chain_edges = spark.range(2000).select("id", col("id") + 1)
    star_edges = spark.range(3000, 6000).select(lit(3000).cast("long"), "id")
    pair_edges = spark.range(7000, 7001).select("id", col("id") + 1)
    components = connected_components(
        chain_edges.union(star_edges).union(pair_edges)
    ).groupBy("component")
    sizes_df = components.agg(
        F.min("node").alias("first"),
        F.max("node").alias("last"),
        F.count("*").alias("size"),
    )
    assert collect_sorted(sizes_df, "first", "last", "size") == [
        (0, 2000, 2001),
        (3000, 5999, 3000),
        (7000, 7001, 2),
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("count", [1, 4, 1500])
def test_nearest_neighbours_match_brute_force(spark, count):
    stations = make_skewed_stations(count)
    lon, lat = np.radians([station[4:6] for station in stations]).T
    haversine = np.sin((lat[:, None] - lat) / 2) ** 2
    haversine += (
        np.outer(np.cos(lat), np.cos(lat)) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    distances_m = np.rint(2 * 6_371_000 * np.arcsin(np.sqrt(haversine)))
    expected = [
        (station_id, rank, neighbour_id, distances_m[station_id, neighbour_id])
        for station_id, sorted_ids in enumerate(np.argsort(distances_m, kind="stable"))
        for rank, neighbour_id in enumerate(
            sorted_ids[sorted_ids != station_id][:5], start=1
        )
    ]
    assert (
        collect_sorted(
            nearest_neighbours(table(spark, "weather_stations", stations), 5)
        )
        == expected
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("name", ["neighbour_check", "rain_areas", "rainfall_grid"])
def test_spatial_queries_match_reference_sql_on_dense_network(spark, tmp_path, name):
    rng = random.Random(4)
    stations = make_skewed_stations(300)
    points = [
        (
            measurement,
            station[2],
            parse_utc("2024-12-01") + timedelta(days=day),
            round(rng.gauss(10, stddev), 1),
        )
        for station in stations
        for measurement in ("T", "SRA")
        for day, stddev in enumerate([0.5, 3.0, 9.0])
    ]
    input_dir = write_tables(tmp_path, weather_stations=stations, stored_points=points)
    assert (
        assert_matches_reference_sql(
            get_all_queries()[name](spark, input_dir).toArrow(), name, input_dir
        )
        > 100
    )


def test_intermediate_tables_are_written_to_shared_checkpoint_dir(spark):
    scratch_root = (
        new_scratch_path(spark, "any").rpartition("/")[0].removeprefix("file:")
    )
    assert scratch_root in spark.sparkContext.getCheckpointDir()
    assert all(
        scratch_root in path
        for path in materialize(spark.range(3), "test").inputFiles()
    )


@pytest.mark.parametrize(
    ("name", "pushed_down"),
    [
        ("temperature_spikes", "EqualTo(measurement,T)"),
        ("peak_rainfall", "EqualTo(measurement,R10)"),
    ],
)
def test_filters_are_pushed_down_and_windows_are_partitioned_by_block(
    spark, sample_tables, capsys, name, pushed_down
):
    get_all_queries()[name](spark, sample_tables).explain("formatted")
    plan = capsys.readouterr().out
    assert pushed_down in plan
    assert all(
        "block#" in window.partition(")")[0]
        for window in plan.split("windowspecdefinition(")[1:]
    )


@pytest.fixture
def with_small_skew_limits(spark, as_on_a_cluster):
    settings = [
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ]
    for name in settings:
        spark.conf.set(f"spark.sql.adaptive.{name}", "10k")
    yield
    for name in settings:
        spark.conf.unset(f"spark.sql.adaptive.{name}")


@pytest.mark.usefixtures("with_small_skew_limits")
@pytest.mark.parametrize(
    "join",
    [
        lambda df, stations_df: enrich_with_station(df.drop("field"), stations_df),
        lambda df, stations_df: semi_join(df, stations_df, ["wsi"]),
        with_location,
    ],
)
def test_skew_join_splits_hot_station_when_catalog_is_too_large_to_broadcast(
    spark, capsys, join
):
    wsi = when(col("id") % 10 > 0, 0).otherwise(col("id") % 300).cast("string")
    skewed_df = spark.range(0, 100_000, 1, 8).withColumns(
        {
            "wsi": wsi,
            "field": concat(lit("G"), wsi),
            "fetched_at": timestamp_seconds("id"),
        }
    )
    joined_df = join(
        skewed_df, table(spark, "weather_stations", make_skewed_stations(300))
    )
    assert joined_df.toArrow().num_rows == 100_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out
