"""Read points from line-protocol text, to import data from a time-series database."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    call_function,
    coalesce,
    col,
    concat_ws,
    explode_outer,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    replace,
    right,
    split,
    timestamp_micros,
    trim,
    when,
)

from skyledger.operators.rows import number_rows, with_column_evaluated_once
from skyledger.schemas import FIELD_ESCAPES, MEASUREMENT_ESCAPES, POINT_KEY

_BYTES_PER_FILE = 2**40
_CONTROL_ESCAPE_PATTERN = r"\\[tnr]"


def _split_unescaped(text: Column, separator: str) -> Column:
    """Split on unescaped separators. Most lines have no backslash and take a fast path that avoids the regex."""
    return when(text.contains("\\"), split(text, rf"(?<!\\){separator}")).otherwise(
        split(text, separator)
    )


def _unescape(text: Column, escapes: dict[str, str]) -> Column:
    unescaped = text
    for character, escape_sequence in escapes.items():
        unescaped = replace(unescaped, lit(escape_sequence), lit(character))
    return when(text.contains("\\"), unescaped).otherwise(text)


def with_file_order(parsed_df: DataFrame, path: str) -> DataFrame:
    """Add a `file_id` to lines parsed from `path`, so that sorting by `file_id` and `pos` gives the input order."""
    paths_df = (
        parsed_df.sparkSession.read.format("binaryFile")
        .load(path)
        .select("_metadata.file_path")
    )
    file_id = col("file_no") * _BYTES_PER_FILE + col("file_block_start")
    return parsed_df.join(
        number_rows(paths_df, "file_no", ["file_path"]), "file_path"
    ).withColumn("file_id", file_id)


def parse_lines(
    spark: SparkSession, path: str, control_escapes: bool = False
) -> DataFrame:
    """Parse `measurement field=1.5,other=2.5 time_ns` lines into one row per field, skipping blanks and comments.

    `pos` increases monotonically within each file block. Rows that cannot be stored get a rejection
    `reason`: `bad_line`, `has_tags`, `bad_time`, `bad_field` or `not_a_float`.

    The protocol cannot escape a backslash, so `\\n` in a name may be a line feed or two literal characters.
    Such names are flagged as `ambiguous_name`, unless `control_escapes` is set to decode them as control characters.
    """
    line = col("line")
    parts = col("parts")
    field = col("field")
    measurement, field_set, time_ns = (get(parts, index) for index in range(3))
    field_key = get(field, 0)
    raw_value = get(field, 1)
    overflow_micros = when(
        time_ns.rlike(r"^-?\d+\z"), left(time_ns, length(time_ns) - 3).try_cast("long")
    )
    micros = coalesce(
        call_function("div", time_ns.try_cast("long"), lit(1000)), overflow_micros
    )
    value = when(
        right(raw_value, lit(1)).between(".", "9"), raw_value.try_cast("double")
    )
    is_ambiguous = line.contains("\\") & (
        measurement.rlike(_CONTROL_ESCAPE_PATTERN)
        | field_key.rlike(_CONTROL_ESCAPE_PATTERN)
    )
    reason = (
        when((array_size(parts) != 3) | (measurement == ""), "bad_line")
        .when(measurement.contains(",") & measurement.rlike(r"(?<!\\),"), "has_tags")
        .when(col("ts").isNull(), "bad_time")
        .when(array_size(field) != 2, "bad_field")
        .when(col("value").isNull() | (F.abs("value") == float("inf")), "not_a_float")
        .when(is_ambiguous & lit(not control_escapes), "ambiguous_name")
    )
    return (
        spark.read.text(path)
        .select(
            col("value").alias("line"),
            "_metadata.file_path",
            "_metadata.file_block_start",
        )
        .filter((trim(line) != "") & ~line.startswith("#"))
        .withColumn("parts", _split_unescaped(line, " "))
        .withColumn("assignment", explode_outer(_split_unescaped(field_set, ",")))
        .transform(
            with_column_evaluated_once,
            "field",
            _split_unescaped(col("assignment"), "="),
        )
        .withColumns(
            {
                "pos": monotonically_increasing_id(),
                "ts": timestamp_micros(micros),
                "value": value,
            }
        )
        .withColumn("reason", reason)
        .withColumns(
            {
                "measurement": _unescape(measurement, MEASUREMENT_ESCAPES),
                "field": _unescape(field_key, FIELD_ESCAPES),
            }
        )
        .select(
            *POINT_KEY,
            "value",
            "file_path",
            "file_block_start",
            "pos",
            "line",
            "reason",
        )
    )


def read_lines(
    spark: SparkSession, path: str, control_escapes: bool = False
) -> DataFrame:
    """Return the points from `parse_lines`, failing the job on any invalid row to prevent silent data loss."""
    parse_error = raise_error(
        concat_ws(": ", lit("a line cannot be stored"), "reason", "line")
    )
    is_valid = when(col("reason").isNull(), True).otherwise(parse_error.isNull())
    return (
        parse_lines(spark, path, control_escapes)
        .filter(is_valid)
        .select(*POINT_KEY, "value")
    )
