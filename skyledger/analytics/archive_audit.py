"""Audit reports on the records that monthly loads keep, drop and overwrite."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    max_by,
    struct,
    when,
)

from skyledger.functions import clock
from skyledger.functions.names import has_date_suffix
from skyledger.functions.numbers import round_six_decimals
from skyledger.functions.text import station_key
from skyledger.operators import readings
from skyledger.operators.points import latest_points, to_points
from skyledger.operators.rows import last_per_key
from skyledger.schemas import (
    ARCHIVE,
    DAILY_RAIN,
    FILE_ORDER,
    POINT_KEY,
    SERIES_KEY,
    TEN_MINUTE_RAIN,
)


def _select_enriched_files(
    archive: DataFrame, stations: DataFrame, *kinds: str
) -> DataFrame:
    return readings.enrich_with_station(
        readings.select_files(archive, ARCHIVE, *kinds), stations
    )


def ingestion_funnel(archive: DataFrame, stations: DataFrame) -> DataFrame:
    """Count loaded rows and dropped rows by reason for each readable ten-minute file."""
    drop_conditions = {
        "n_malformed": col("reason").isNotNull(),
        "n_unknown_station": col("field").isNull(),
        "n_not_float": ~readings.is_float(),
        "n_bad_quality": ~readings.is_good(),
    }
    outcome = when(col("pos").isNull(), "empty_file")
    for name, condition in drop_conditions.items():
        outcome = outcome.when(condition, name)
    rows = (
        readings.parse_rows(
            _select_enriched_files(archive, stations, "10m").filter(
                col("kind").isNotNull()
            )
        )
        .filter(col("pos").isNotNull() | col("reason").isNull())
        .withColumn("outcome", outcome.otherwise("eligible"))
    )
    # Group eligible rows by point key to find which file takes precedence, and all rows by file and
    # outcome. Grouping sets compute both in a single pass, so the files are parsed only once.
    by_file = ["file_id", "outcome"]
    by_point = ["ts", "field", "element"]
    is_point_group = grouping("file_id") == 1
    outcome_counts = (
        rows.withColumn("contender", when(col("outcome") == "eligible", col("file_id")))
        .groupingSets([by_file, by_point], *by_file, *by_point)
        .agg(
            when(is_point_group, F.max("contender"))
            .otherwise(col("file_id"))
            .alias("file"),
            when(is_point_group, "loaded").otherwise(col("outcome")).alias("tally"),
            when(is_point_group, 1).otherwise(count("*")).alias("n"),
        )
    )

    def sum_counts(*outcomes: str) -> Column:
        return F.sum(when(col("tally").isin(*outcomes), col("n")).otherwise(0))

    file_counts = outcome_counts.groupBy(col("file").alias("file_id")).agg(
        sum_counts(*drop_conditions, "eligible").alias("n_rows"),
        *(sum_counts(name).alias(name) for name in drop_conditions),
        (sum_counts("eligible") - sum_counts("loaded")).alias("n_superseded"),
        sum_counts("loaded").alias("n_loaded"),
    )
    return archive.select("file_id", "file_name").join(file_counts, "file_id")


def quality_profile(archive: DataFrame) -> DataFrame:
    """Count readings and stations by file kind, month, element, value type and quality class."""
    raw_type = col("value_type")
    value_type = (
        when(readings.is_float(), "float")
        .when(raw_type == "number", "integer")
        .when(raw_type.isin("string", "null"), raw_type)
        .otherwise("other")
    )
    quality_class = (
        when(readings.is_good(), "good")
        .when(col("quality").isNull(), "unknown")
        .otherwise("flagged")
    )
    files = readings.select_files(archive, ARCHIVE).withColumn(
        "wsi", station_key("wsi")
    )
    return (
        readings.read_readings(files)
        .groupBy(
            "kind",
            col("stamp").alias("period"),
            "element",
            value_type.alias("value_type"),
            quality_class.alias("quality_class"),
        )
        .agg(count("*").alias("n_readings"), count_distinct("wsi").alias("n_stations"))
    )


def key_conflicts(archive: DataFrame, stations: DataFrame) -> DataFrame:
    """Find point keys whose quality-checked readings have conflicting values, and classify the cause."""

    def has_multiple_values(column: Column | str) -> Column:
        return F.min(column) != F.max(column)

    is_daily = col("kind") == "dly"
    cause = (
        when(has_multiple_values("station_id"), "stations")
        .when(has_multiple_values(is_daily), "kinds")
        .when(has_multiple_values("file_id"), "files")
        .otherwise("rows")
    )
    candidates = readings.read_readings(
        _select_enriched_files(archive, stations, "10m", "dly")
    )
    aggregations = {
        "n_readings": count("*"),
        "min_value": F.min("value"),
        "max_value": F.max("value"),
        "kept_value": max_by("value", struct(is_daily, *FILE_ORDER)),
        "cause": cause,
    }
    return (
        to_points(candidates.filter(readings.is_restated()))
        .groupBy("ts", "field", "measurement")
        .agg(*(column.alias(name) for name, column in aggregations.items()))
        .filter(col("min_value") != col("max_value"))
        .select(*POINT_KEY, *aggregations)
    )


def restatement_effect(
    points: DataFrame, archive: DataFrame, stations: DataFrame, period: str
) -> DataFrame:
    """Count the points per ten-minute series that restating `period` would confirm, revise, withdraw or add."""
    start, end = clock.period_range(period)
    in_scope = (
        (col("ts") >= start) & (col("ts") < end) & (col("measurement") != DAILY_RAIN)
    )
    files = _select_enriched_files(
        archive.filter(has_date_suffix(period)), stations, "10m"
    )
    checked = latest_points(
        to_points(readings.read_readings(files).filter(readings.is_checked())).filter(
            in_scope
        )
    )
    old_value = col("provisional")
    new_value = col("value")
    return (
        points.filter(in_scope)
        .select(*POINT_KEY, col("value").alias("provisional"))
        .join(checked, ["ts", "field", "measurement"], "full")
        .groupBy(*SERIES_KEY)
        .agg(
            count_if(old_value == new_value).alias("n_confirmed"),
            count_if(old_value != new_value).alias("n_revised"),
            count_if(new_value.isNull()).alias("n_withdrawn"),
            count_if(old_value.isNull()).alias("n_added"),
            F.max(when(old_value != new_value, F.abs(new_value - old_value))).alias(
                "max_change"
            ),
        )
    )


def rainfall_agreement(archive: DataFrame, tolerance_mm: float = 0.2) -> DataFrame:
    """Reconcile each published daily rainfall total with the sum of the station's ten-minute readings."""
    kind, element = col("kind"), col("element")
    is_daily = element == DAILY_RAIN
    rain_readings = (
        readings.read_float_readings(archive, ARCHIVE, "10m", "dly")
        .filter(
            readings.is_good()
            & when(kind == "dly", is_daily).otherwise(element == TEN_MINUTE_RAIN)
        )
        .select("wsi", "element", "ts", "value", *FILE_ORDER)
    )
    return (
        last_per_key(rain_readings, ["ts", "wsi", "element"], FILE_ORDER)
        .groupBy("wsi", clock.utc_day("ts").alias("utc_day"))
        .agg(
            max_by("value", when(is_daily, col("ts"))).alias("daily_mm"),
            F.sum(when(~is_daily, col("value"))).alias("summed_mm"),
            count_if(~is_daily).alias("n_readings"),
        )
        .dropna(subset=["daily_mm", "summed_mm"])
        .withColumn(
            "agrees",
            round_six_decimals(F.abs(col("daily_mm") - col("summed_mm")))
            <= tolerance_mm,
        )
    )
