"""Parse downloaded data files into typed readings, and define the filters applied at load time.

Station lookups run per file, before its rows are exploded; file-level columns carry over to every row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, lit, when

from skyledger.functions import clock
from skyledger.functions.cells import (
    cell_at,
    cell_is_float,
    cell_number,
    cell_text,
    cell_type,
)
from skyledger.functions.names import (
    DAY_STAMP,
    MONTH_STAMP,
    data_file_parts,
    has_kind_prefix,
)
from skyledger.functions.text import station_key
from skyledger.operators.rows import (
    bucket_count,
    first_per_key,
    join_lookup,
    repartition_scan,
    with_column_evaluated_once,
)
from skyledger.schemas import ARCHIVE, DAILY_RAIN, FEED
from skyledger.sources.envelopes import explode_envelope_rows

# 1-based cell indices; negative ones count from the end. Row widths vary and headers are ignored.
ELEMENT_CELL = 2
TIME_CELL = -4
VALUE_CELL = -3
QUALITY_CELL = -1
MIN_CELLS = 6

WHOLE_FILE_POS = -1

_STAMPS = {ARCHIVE: MONTH_STAMP, FEED: DAY_STAMP}


def parse_file_names(files: DataFrame, origin: str) -> DataFrame:
    """Add `origin`, plus the `kind`, `wsi` and `stamp` parsed from the file name (null if the name is invalid)."""
    return files.withColumns(
        {"origin": lit(origin), **data_file_parts("file_name", _STAMPS[origin])}
    )


def select_files(files: DataFrame, origin: str, *kinds: str) -> DataFrame:
    """Filter files by the `kinds` prefixes, if any, and parse their names. Invalid names are kept for reporting."""
    selected = files.filter(has_kind_prefix(*kinds)) if kinds else files
    return parse_file_names(
        (
            selected
            if bucket_count(files, "file_id")
            else repartition_scan(selected, "file_id")
        ),
        origin,
    )


def _join_file_lookup(
    files: DataFrame, lookup: DataFrame, keys: list[str]
) -> DataFrame:
    """Left-join files to a lookup table with one row per key.

    For bucketed files, only the file ids and join keys are joined to the lookup. The matches are repartitioned
    to align with the buckets, so file bodies are never shuffled, regardless of the lookup's size.
    """
    if not ("body" in files.columns and (buckets := bucket_count(files, "file_id"))):
        return join_lookup(files, lookup, keys, "left")
    matches = join_lookup(files.select("file_id", *keys), lookup, keys).drop(*keys)
    return files.join(
        matches.repartition(buckets, "file_id").hint("shuffle_hash"), "file_id", "left"
    )


def enrich_with_station(files: DataFrame, stations: DataFrame) -> DataFrame:
    """Add each file's `station_id` and `field` from the catalog; null for an unknown station.

    If several stations share a WSI, the lowest id is used. A station with a `usable_from` time
    does not match files fetched before that time.
    """
    usable_from = col("usable_from") if "usable_from" in stations.columns else lit(None)
    lookup = first_per_key(
        stations.select(
            station_key("wsi").alias("station_key"),
            "station_id",
            col("gh_id").alias("field"),
            usable_from.cast("timestamp").alias("usable_from"),
        ),
        ["station_key"],
        ["station_id"],
    )
    is_usable = coalesce(col("usable_from") <= col("fetched_at"), lit(True))
    return (
        _join_file_lookup(
            files.withColumn("station_key", station_key("wsi")), lookup, ["station_key"]
        )
        .withColumns(
            {name: when(is_usable, col(name)) for name in ("station_id", "field")}
        )
        .drop("station_key", "usable_from")
    )


def enrich_from_snapshot(files: DataFrame, listed_stations: DataFrame) -> DataFrame:
    """Add each file's `field` from the snapshot for the same month; null if there is no match."""
    lookup = listed_stations.select(
        col("period").alias("stamp"), "wsi", col("gh_id").alias("field")
    )
    return _join_file_lookup(files, lookup, ["stamp", "wsi"])


def _quality_code(token: Column) -> Column:
    """Parse a quality cell as a number, mapping false to 0 and true to 1. The common `0.0` skips parsing."""
    return (
        when(token.isin("0.0", "false"), 0.0)
        .when(token == "true", 1.0)
        .otherwise(cell_number(token))
    )


def parse_rows(files: DataFrame) -> DataFrame:
    """Explode files with parsed names into typed rows, setting a reject `reason` on invalid ones.

    A rejected or empty file produces a single row with a null `pos`.
    """
    cells = col("cells")
    value = col("value_cell")
    quality = col("quality_cell")
    element = cell_text(cell_at(cells, ELEMENT_CELL))
    has_min_cells = array_size(cells) >= MIN_CELLS
    rows = explode_envelope_rows(
        files.withColumn("body", when(col("kind").isNotNull(), col("body")))
    ).withColumns(
        {
            "time_text": when(has_min_cells, cell_text(cell_at(cells, TIME_CELL))),
            "value_cell": cell_at(cells, VALUE_CELL),
            "quality_cell": cell_at(cells, QUALITY_CELL),
        }
    )
    reason = (
        when(col("kind").isNull(), "bad_name")
        .when(col("pos").isNull(), col("damage"))
        .when(cells.isNull() | ~has_min_cells, "bad_shape")
        .when(coalesce(element, lit("")) == "", "bad_element")
        .when(col("ts").isNull(), "bad_time")
    )
    return with_column_evaluated_once(
        rows, "ts", clock.parse_utc(col("time_text"))
    ).select(
        *(name for name in files.columns if name != "body"),
        "pos",
        element.alias("element"),
        "ts",
        cell_number(value).alias("value"),
        cell_is_float(value).alias("value_is_float"),
        cell_type(value).alias("value_type"),
        _quality_code(quality).alias("quality"),
        reason.alias("reason"),
    )


def is_reading() -> Column:
    """Whether a parsed row is a reading, rather than a reject or an empty-file placeholder."""
    return (col("element") != "") & col("ts").isNotNull()


def read_readings(files: DataFrame) -> DataFrame:
    """Return the readings in files with parsed names, before any load filter is applied."""
    return parse_rows(files).filter(is_reading()).drop("reason")


def select_rejects(rows: DataFrame) -> DataFrame:
    """Return the distinct parsed rows that have a reject `reason`. File-level rejects have `pos` -1."""
    return (
        rows.filter(col("reason").isNotNull())
        .select(
            "origin",
            "file_id",
            coalesce("pos", lit(WHOLE_FILE_POS)).alias("pos"),
            "file_name",
            "reason",
        )
        .distinct()
    )


def damaged_files(envelopes: DataFrame, origin: str) -> DataFrame:
    """Return a file-level reject for each parsed envelope with a non-null `damage`."""
    reject_columns = {
        "origin": lit(origin),
        "pos": lit(None).cast("long"),
        "reason": col("damage"),
    }
    return select_rejects(envelopes.withColumns(reject_columns))


def is_float(accept_integers: bool = False) -> Column:
    """Whether the value is a float literal such as `5.0`. With `accept_integers`, `5` also qualifies."""
    return col("value").isNotNull() if accept_integers else col("value_is_float")


def is_good() -> Column:
    """Whether the reading passed the service's quality check."""
    return col("quality").eqNullSafe(0.0)


def is_checked(element: str | None = None, accept_integers: bool = False) -> Column:
    """Return the monthly load filter: floats that passed the quality check, optionally limited to `element`."""
    checked = is_float(accept_integers) & is_good()
    return checked & (col("element") == element) if element else checked


def is_restated() -> Column:
    """Return the filter for a restated month: quality-checked ten-minute and daily rainfall readings."""
    kind = col("kind")
    return is_checked() & (
        (kind == "10m") | ((kind == "dly") & (col("element") == DAILY_RAIN))
    )


def is_admitted_hourly() -> Column:
    """Return the hourly load filter: floats of any quality from the hour before the file was fetched."""
    start, end = clock.previous_hour_bounds("fetched_at")
    in_window = col("ts").between(start, end)
    return is_float() & in_window & (col("stamp") == clock.feed_date("fetched_at"))


def read_float_readings(files: DataFrame, origin: str, *kinds: str) -> DataFrame:
    """Return the float readings of all stations, including unknown ones, with `wsi` normalized as a join key."""
    selected = select_files(files, origin, *kinds).withColumn("wsi", station_key("wsi"))
    return read_readings(selected).filter(is_float())
