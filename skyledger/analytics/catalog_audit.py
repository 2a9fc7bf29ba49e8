"""Audit the catalog for ambiguous keys, stale entries and mismatches with the data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    map_contains_key,
    when,
)

from skyledger.functions.text import catalog_key, station_key
from skyledger.operators.catalog import Catalog
from skyledger.operators.readings import parse_file_names
from skyledger.operators.rows import first_per_key, join_lookup, anti_join, union_all
from skyledger.operators.snapshots import StationLists, extract_attributes
from skyledger.schemas import (
    ARCHIVE,
    ATTRIBUTES,
    DAILY_RAIN,
    FEED,
    FILE_ORDER,
    SERIES_KEY,
)


def ambiguous_keys(stations: DataFrame, measurements: DataFrame) -> DataFrame:
    """Return rows with duplicate lookup keys, along with the id each key resolves to."""
    columns = ("key_kind", "row_id", "spelling")
    keyed_rows = union_all(
        stations.select(lit("wsi"), "station_id", "wsi").toDF(*columns),
        stations.select(lit("gh_id"), "station_id", "gh_id").toDF(*columns),
        measurements.select(
            concat(lit("abbreviation_"), "resolution"), "measurement_id", "abbreviation"
        ).toDF(*columns),
    ).withColumn("key", catalog_key("spelling"))
    duplicate_keys = (
        keyed_rows.groupBy("key_kind", "key")
        .agg(F.min("row_id").alias("winner_id"), count("*").alias("n_rows"))
        .filter(col("n_rows") > 1)
    )
    return join_lookup(keyed_rows, duplicate_keys, ["key_kind", "key"]).drop("key")


def station_drift(stations: DataFrame, snapshots: StationLists) -> DataFrame:
    """Find catalog stations that are missing or have different attributes in the latest complete snapshot."""
    latest = snapshots.station_rows.filter(
        col("period").isin(list(snapshots.periods[-1:]))
    )
    listed = first_per_key(
        latest.select(catalog_key("wsi").alias("key"), "cells", *FILE_ORDER),
        ["key"],
        FILE_ORDER,
    )
    cells = col("cells")
    changed_attributes = [
        when(
            map_contains_key(cells, ATTRIBUTES[name]) & ~value.eqNullSafe(col(name)),
            name,
        )
        for name, value in extract_attributes(cells).items()
    ]
    is_unlisted = col("file_id").isNull()
    keyed_stations = stations.filter(lit(bool(snapshots.periods))).withColumn(
        "key", catalog_key("wsi")
    )
    return (
        join_lookup(keyed_stations, listed, ["key"], "left")
        .select(
            "station_id",
            "wsi",
            when(is_unlisted, "unlisted").otherwise("changed").alias("state"),
            when(~is_unlisted, concat_ws(",", *changed_attributes)).alias(
                "changed_attributes"
            ),
        )
        .filter(~col("changed_attributes").eqNullSafe(""))
    )


def reconcile_series(catalog: Catalog, points: DataFrame) -> DataFrame:
    """Classify each series as declared in the catalog, observed in the point store, or both."""
    resolution = col("resolution")
    declared = (
        catalog.link_details()
        .filter(
            (resolution == "10M")
            | ((resolution == "DLY") & (col("abbreviation") == DAILY_RAIN))
        )
        .groupBy(col("abbreviation").alias("measurement"), col("gh_id").alias("field"))
        .agg(count_distinct("station_id").alias("n_stations"))
    )
    observed = points.groupBy(*SERIES_KEY).agg(
        count("*").alias("n_points"), F.max("ts").alias("last_ts")
    )
    state = (
        when(col("n_points").isNull(), "declared_only")
        .when(col("n_stations").isNull(), "observed_only")
        .otherwise("both")
    )
    return (
        declared.join(observed, list(SERIES_KEY), "full")
        .select(*SERIES_KEY, state.alias("state"), "n_stations", "n_points", "last_ts")
        .fillna(0, ["n_stations", "n_points"])
    )


def uncatalogued_stations(
    archive: DataFrame, feed: DataFrame, stations: DataFrame, snapshots: StationLists
) -> DataFrame:
    """Return uncatalogued stations, whose files are skipped on load, with the last snapshot month listing each."""
    wsi = station_key("wsi").alias("wsi")
    files = union_all(
        parse_file_names(archive, ARCHIVE), parse_file_names(feed, FEED)
    ).filter(col("kind").isNotNull())
    last_listed = snapshots.station_rows.groupBy(wsi).agg(
        F.max("period").alias("last_listed_in")
    )
    return (
        anti_join(
            files.select(wsi, "origin", "file_id", "fetched_at"),
            stations.select(wsi),
            ["wsi"],
        )
        .distinct()
        .groupBy("wsi")
        .agg(
            count_if(col("origin") == ARCHIVE).alias("n_archive_files"),
            count_if(col("origin") == FEED).alias("n_feed_files"),
            F.min("fetched_at").alias("first_fetched"),
        )
        .join(last_listed, "wsi", "left")
    )


def field_status(stations: DataFrame, points: DataFrame) -> DataFrame:
    """Return station, series and point counts and the latest timestamp for each stored field or catalog gh_id."""
    point_stats = (
        points.groupBy("field", "measurement")
        .agg(count("*").alias("n_points"), F.max("ts").alias("last_ts"))
        .groupBy("field")
        .agg(
            count("*").alias("n_series"),
            F.sum("n_points").alias("n_points"),
            F.max("last_ts").alias("last_ts"),
        )
    )
    station_counts = stations.groupBy(col("gh_id").alias("field")).agg(
        count("*").alias("n_stations")
    )
    return station_counts.join(point_stats, "field", "full").fillna(
        0, ["n_stations", "n_series", "n_points"]
    )
