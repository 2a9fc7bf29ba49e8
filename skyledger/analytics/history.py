"""Change history of stations and their sensors across monthly snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
    year,
)

from skyledger.functions import clock
from skyledger.operators.components import connected_components
from skyledger.operators.rows import first_per_key, join_lookup
from skyledger.operators.snapshots import Snapshots, StationLists, extract_attributes
from skyledger.schemas import ATTRIBUTES, DESCRIPTOR_COLUMNS, FILE_ORDER, POINT_KEY
from skyledger.scratch import materialize


def station_versions(snapshots: StationLists) -> DataFrame:
    """Build SCD Type 2 station history: one row per run of consecutive complete snapshots with unchanged attributes."""
    window = Window.partitionBy("wsi").orderBy("number")
    attributes = struct(*ATTRIBUTES)
    period_number = col("number")
    is_unchanged = (lag(period_number).over(window) == period_number - 1) & (
        lag(attributes).over(window) == attributes
    )
    return (
        snapshots.stations.withColumn("number", snapshots.period_number(col("period")))
        .withColumn("opens", when(is_unchanged, 0).otherwise(1))
        .withColumn("version_no", F.sum("opens").over(window))
        .groupBy("wsi", "version_no", *ATTRIBUTES)
        .agg(F.min(period_number).alias("first"), F.max(period_number).alias("last"))
        .select(
            "wsi",
            "version_no",
            snapshots.period_at(col("first")).alias("first_period"),
            snapshots.period_at(col("last")).alias("last_period"),
            *ATTRIBUTES,
            (col("last") == len(snapshots.periods)).alias("is_current"),
        )
    )


def sensor_changes(snapshots: Snapshots) -> DataFrame:
    """Return each station's sensor abbreviations added, removed or altered since the previous complete snapshot."""
    sensor_key = ["wsi", "resolution", "abbreviation"]
    listed_in = col("listed_in")
    period_number = col("number")
    in_previous = col("before")
    in_current = col("now")
    change_type = (
        when(~bool_or(in_previous), "added")
        .when(~bool_or(in_current), "removed")
        .otherwise("altered")
    )
    return (
        snapshots.listed_capabilities.withColumn(
            "listed_in", snapshots.period_number(col("period"))
        )
        # Emit each descriptor twice: for its own snapshot's comparison and for the next one's.
        .withColumn("number", explode(array(listed_in, listed_in + 1)))
        .filter(period_number.between(2, len(snapshots.periods)))
        .groupBy("number", "wsi", "resolution", *DESCRIPTOR_COLUMNS)
        .agg(
            bool_or(listed_in < period_number).alias("before"),
            bool_or(listed_in == period_number).alias("now"),
        )
        .groupBy("number", *sensor_key)
        .agg(
            bool_or(in_previous != in_current).alias("differs"),
            change_type.alias("change_type"),
        )
        .filter("differs")
        .select(
            snapshots.period_at(period_number).alias("period"),
            *sensor_key,
            snapshots.period_at(period_number - 1).alias("previous_period"),
            "change_type",
        )
    )


def orphan_summary(snapshots: Snapshots) -> DataFrame:
    """Summarize the capabilities of unlisted stations, with the most recent prior month listing each station."""
    descriptor = struct(*DESCRIPTOR_COLUMNS)
    listed_periods = snapshots.stations.groupBy("wsi").agg(
        collect_list("period").alias("listed_in")
    )
    last_listed = array_max(F.filter("listed_in", lambda month: month < col("period")))
    return (
        snapshots.orphan_capabilities.groupBy("period", "resolution", "wsi")
        .agg(
            count("*").alias("n_rows"),
            count_distinct(descriptor).alias("n_descriptors"),
        )
        .join(listed_periods, "wsi", "left")
        .select(
            "period",
            "resolution",
            "wsi",
            "n_rows",
            "n_descriptors",
            last_listed.alias("last_listed_in"),
        )
    )


def lineages(snapshots: StationLists) -> DataFrame:
    """Group WSIs into connected components, linking those that have ever had the same gh_id.

    Each WSI is linked only to the smallest WSI with that gh_id, so a widely shared gh_id adds few edges.
    """
    gh_id = extract_attributes(col("cells"))["gh_id"].alias("gh_id")
    id_pairs = snapshots.station_rows.select("wsi", gh_id).distinct()
    min_wsi_by_gh_id = id_pairs.groupBy("gh_id").agg(F.min("wsi").alias("first_holder"))
    edges = materialize(
        join_lookup(id_pairs, min_wsi_by_gh_id, ["gh_id"], "left"), "holdings"
    )
    components = connected_components(
        edges.select("wsi", "first_holder")
    ).withColumnRenamed("node", "wsi")
    members = (
        edges.groupBy("wsi")
        .agg(count_if(col("first_holder") == col("wsi")).alias("n_first_held"))
        .join(components, "wsi", "left")
        .withColumn("component", coalesce("component", "wsi"))
    )
    component_stats = members.groupBy("component").agg(
        F.min("wsi").alias("lineage"),
        count("*").alias("n_stations"),
        F.sum("n_first_held").alias("n_gh_ids"),
    )
    return join_lookup(members, component_stats, ["component"]).select(
        "wsi", "lineage", "n_stations", "n_gh_ids"
    )


def with_station_as_of(points: DataFrame, snapshots: StationLists) -> DataFrame:
    """Enrich each point with the station most recently mapped to its field, as of the point's month.

    Mappings are forward-filled across later snapshots, which turns the as-of join into an equi-join with
    at most one match per point. With a shuffle hash join, each task keeps only its mappings in memory and
    streams the points, no matter how many a field has.
    """
    station_columns = ["wsi", "full_name", "x", "y", "elevation"]
    listed = snapshots.stations.filter(col("gh_id").isNotNull())
    field_mappings = first_per_key(
        listed.select(
            col("gh_id").alias("field"), "period", *station_columns, *FILE_ORDER
        ),
        ["field", "period"],
        FILE_ORDER,
    )
    next_listed = lead("first", 1, len(snapshots.periods) + 1).over(
        Window.partitionBy("field").orderBy("first")
    )
    forward_filled = (
        field_mappings.withColumn("first", snapshots.period_number(col("period")))
        .withColumn("last", next_listed - 1)
        .withColumn("number", explode(sequence("first", "last")))
        .select(
            "field", "number", col("period").alias("snapshot_period"), *station_columns
        )
    )
    month = col("month")
    periods_desc = reversed(list(enumerate(snapshots.periods, start=1)))
    as_of_number = coalesce(
        *(when(month >= int(period), number) for number, period in periods_desc), lit(0)
    )
    day = clock.utc_day("ts")
    return (
        points.withColumn("month", year(day) * 100 + F.month(day))
        .withColumn("number", as_of_number.cast("long"))
        .transform(
            join_lookup,
            forward_filled.hint("shuffle_hash"),
            ["field", "number"],
            "left",
        )
        .select(*POINT_KEY, "value", "snapshot_period", *station_columns)
    )
