"""Station documents and measurement dictionaries, for each month and merged over all months."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    lit,
    map_from_entries,
    max_by,
    row_number,
    sort_array,
    struct,
    when,
)

from skyledger.operators.rows import first_per_key, join_lookup, anti_join, number_rows
from skyledger.operators.snapshots import Snapshots, StationLists, extract_attributes
from skyledger.schemas import DESCRIPTOR_COLUMNS, FILE_ORDER, RESOLUTIONS

LIST_COLUMNS = {
    resolution: f"measurements_{resolution.lower()}" for resolution in RESOLUTIONS
}
WHOLE_HISTORY = "all"


def attach_measurements(
    stations: DataFrame,
    capabilities: DataFrame,
    join_keys: Sequence[str],
    order: Sequence[str] = (),
    item_columns: Sequence[str] = DESCRIPTOR_COLUMNS,
) -> DataFrame:
    """Add one measurement list per resolution to each station, sorted by `order` and then by `item_columns`.

    A list is null if the station has no measurements at that resolution. Pass deduplicated capabilities,
    so that list size is bounded by the station's sensor count.
    """

    def collect_items(resolution: str) -> Column:
        entry = when(
            col("resolution") == resolution,
            struct(*order, struct(*item_columns).alias("item")),
        )
        return when(count(entry) > 0, sort_array(collect_list(entry))["item"])

    measurement_lists = capabilities.groupBy(*join_keys).agg(
        *(
            collect_items(resolution).alias(column)
            for resolution, column in LIST_COLUMNS.items()
        )
    )
    return stations.join(measurement_lists, list(join_keys), "left")


def dedupe_capability_rows(capabilities: DataFrame) -> DataFrame:
    """Deduplicate each month's capability rows on all seven source columns, keeping the first in file order."""
    dedupe_keys = [
        "wsi",
        "period",
        "resolution",
        "tag",
        *DESCRIPTOR_COLUMNS,
        "schedule",
    ]
    return first_per_key(
        capabilities.select(*dedupe_keys, *FILE_ORDER), dedupe_keys, FILE_ORDER
    )


def monthly_documents(snapshots: Snapshots) -> DataFrame:
    """Build one document per complete month and station, with its measurement lists in file order."""
    capabilities = dedupe_capability_rows(snapshots.capabilities)
    return attach_measurements(
        snapshots.stations, capabilities, ["wsi", "period"], FILE_ORDER
    )


def merge_stations(snapshots: StationLists) -> DataFrame:
    """Return one row per WSI, with the position of its first occurrence and the latest value of every column.

    A later null overwrites a value; a column missing from a later month keeps its earlier value.
    """
    source_position = struct("period", *FILE_ORDER, "file_name")
    map_entry = when(col("column").isNotNull(), struct("column", "token"))
    return (
        snapshots.stations.select(
            "wsi",
            "period",
            source_position.alias("place"),
            explode_outer("cells").alias("column", "token"),
        )
        .groupBy("wsi", "column")
        .agg(max_by("token", "period").alias("token"), F.min("place").alias("place"))
        .groupBy("wsi")
        .agg(
            map_from_entries(sort_array(collect_list(map_entry))).alias("cells"),
            F.min("place").alias("place"),
        )
        .select("wsi", "place.*", "cells")
        .withColumns(extract_attributes(col("cells")))
    )


def merged_documents(snapshots: Snapshots) -> DataFrame:
    """Build one document per station, with its latest attributes and its measurements from all months."""
    distinct_capabilities = snapshots.listed_capabilities.select(
        "wsi", "resolution", *DESCRIPTOR_COLUMNS
    ).distinct()
    return attach_measurements(
        merge_stations(snapshots), distinct_capabilities, ["wsi"]
    )


def monthly_dictionaries(snapshots: Snapshots) -> DataFrame:
    """Return the distinct descriptors of the listed stations, per month and resolution."""
    return snapshots.listed_capabilities.select(
        "period", "resolution", *DESCRIPTOR_COLUMNS
    ).distinct()


def merged_dictionaries(snapshots: Snapshots) -> DataFrame:
    """Return the distinct descriptors of the listed stations over all months, per resolution."""
    return snapshots.listed_capabilities.select(
        "resolution", *DESCRIPTOR_COLUMNS
    ).distinct()


def dictionary_position(
    *partition_columns: str, order: Sequence[str] = DESCRIPTOR_COLUMNS
) -> Column:
    """Number the distinct descriptors of each dictionary from 1.

    A dictionary lists the service's measurement types and does not grow with the station count, so a window is safe.
    """
    return (
        row_number()
        .over(Window.partitionBy(*partition_columns).orderBy(*order))
        .cast("long")
    )


def numbered_dictionaries(snapshots: Snapshots) -> DataFrame:
    """Return the monthly dictionaries and the merged one (period `all`), each numbered in descriptor order."""
    periods = explode(array("period", lit(WHOLE_HISTORY))).alias("period")
    return (
        snapshots.listed_capabilities.select(periods, "resolution", *DESCRIPTOR_COLUMNS)
        .distinct()
        .select(
            "period",
            "resolution",
            dictionary_position("period", "resolution").alias("place"),
            *DESCRIPTOR_COLUMNS,
        )
    )


def last_contiguous_runs(snapshots: Snapshots) -> DataFrame:
    """Return the capabilities that a sequential scan of the files would keep, to explain older catalogs.

    Such a scan does not clean the WSIs of capability rows, stops reading a resolution at its first
    unlisted station, and resets a station's list whenever the station reappears.
    """
    scan_keys = ["period", "resolution"]
    source_position = struct(*FILE_ORDER)
    raw_capabilities = snapshots.capabilities.withColumn("wsi", col("spelled_wsi"))
    stop_positions = (
        anti_join(raw_capabilities, snapshots.station_rows, ["period", "wsi"])
        .groupBy(*scan_keys)
        .agg(F.min(source_position).alias("stop"))
    )
    scanned = (
        join_lookup(
            dedupe_capability_rows(raw_capabilities), stop_positions, scan_keys, "left"
        )
        .filter(col("stop").isNull() | (source_position < col("stop")))
        .select(*scan_keys, "wsi", *DESCRIPTOR_COLUMNS, *FILE_ORDER)
    )
    station_window = Window.partitionBy(*scan_keys, "wsi")
    # Gaps and islands: the number of preceding rows from other stations is constant within a run.
    run_id = col("line") - row_number().over(station_window.orderBy("line"))
    return (
        number_rows(scanned, "line", [*scan_keys, *FILE_ORDER])
        .withColumn("run", run_id)
        .withColumn("last_run", F.max("run").over(station_window))
        .filter(col("run") == col("last_run"))
        .withColumn(
            "place", row_number().over(station_window.orderBy("line")).cast("long")
        )
        .select(*scan_keys, "wsi", "place", *DESCRIPTOR_COLUMNS)
    )
