"""Parsing for the JSON envelope shared by all published files.

`{"data": {"data": {"header": "a,b,...", "values": [row, ...]}}}`, where each row is an array of mixed-type cells.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    lit,
    posexplode_outer,
    split,
    transform,
    when,
)

from skyledger.functions.cells import (
    cell_number,
    cell_text,
    cell_type,
    mark_strings,
    cells_to_map,
)
from skyledger.operators.rows import repartition_scan

# Explicit envelope schema. Bodies go through `mark_strings` before parsing, so each key starts with a space.
ROW_TYPE = "ARRAY<STRING>"
ENVELOPE_TYPE = "STRUCT<` data`: STRUCT<` data`: STRUCT<` header`: STRING, ` values`: ARRAY<{row}>>>, end_mark: BOOLEAN>"

_END_MARKER = '{"end_mark":true}'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def _parse_with_end_marker(body: Column, document_type: str) -> Column:
    """Parse `body` in an array followed by an end marker, since Spark otherwise ignores trailing content.

    A body that closes the array early loses the end marker. It cannot forge one, as all its keys get a space prefix.
    """
    wrapped_json = concat(
        lit('{"documents":['), mark_strings(body), lit(f",{_END_MARKER}]}}")
    )
    return from_json(
        wrapped_json,
        f"documents ARRAY<{document_type}>, error STRING",
        _STRICT_JSON_OPTIONS,
    )


def _get_second_document(parsed: Column) -> Column:
    return when(
        parsed["error"].isNull() & (array_size(parsed["documents"]) == 2),
        parsed["documents"][1],
    )


def _extract_payload(parsed: Column) -> Column:
    return when(
        _get_second_document(parsed)["end_mark"],
        parsed["documents"][0][" data"][" data"],
    )


def parse_envelopes(files_df: DataFrame) -> DataFrame:
    """Parse `body`, replacing it with the `header`, `rows` and `damage` (parse error) columns.

    Nearly all files are parsed only once. A file that fails is parsed again row by row, in case some rows
    are not arrays, and then as generic JSON to classify the error.
    """
    body, rows = col("body"), col("rows")
    payload = _extract_payload(col("whole"))
    fallback = _extract_payload(col("by_row"))
    array_rows = transform(
        fallback[" values"],
        lambda row: when(row.startswith("["), from_json(row, ROW_TYPE)),
    )
    parse_error = (
        when(rows.isNotNull(), None)
        .when(body.isNull() | ~body.rlike(r"\S"), "no_body")
        .when(_get_second_document(col("anything")) == _END_MARKER, "no_envelope")
        .otherwise("bad_json")
    )
    return (
        files_df.withColumn(
            "whole", _parse_with_end_marker(body, ENVELOPE_TYPE.format(row=ROW_TYPE))
        )
        .withColumn(
            "by_row",
            when(
                payload[" values"].isNull(),
                _parse_with_end_marker(body, ENVELOPE_TYPE.format(row="STRING")),
            ),
        )
        .withColumn("rows", coalesce(payload[" values"], array_rows))
        .withColumn(
            "anything", when(rows.isNull(), _parse_with_end_marker(body, "STRING"))
        )
        .select(
            *(name for name in files_df.columns if name != "body"),
            split(
                cell_text(coalesce(payload[" header"], fallback[" header"])), ","
            ).alias("header"),
            parse_error.alias("damage"),
            "rows",
        )
    )


def explode_envelope_rows(files_df: DataFrame) -> DataFrame:
    """Explode each file into one row per data row, replacing `body` with `header`, `pos` and `cells`.

    `cells` holds raw tokens and is null if the row is not an array. A file with no rows yields one row
    with a null `pos`; if the file cannot be parsed, `damage` is `no_body`, `bad_json` or `no_envelope`.
    No rows are recovered from a truncated file, even intact ones.
    """
    rows_df = (
        parse_envelopes(files_df)
        .select("*", posexplode_outer("rows").alias("pos", "cells"))
        .drop("rows")
    )
    return rows_df.withColumn("pos", col("pos").cast("long"))


def explode_envelope_cells(files_df: DataFrame) -> DataFrame:
    """Explode each parseable file into one row per cell, taking column names from the file's own header."""
    token = col("token")
    exploded_cells = explode(cells_to_map(col("header"), col("cells"))).alias(
        "column_name", "token"
    )
    return (
        explode_envelope_rows(repartition_scan(files_df, "file_id"))
        .select("file_id", "pos", exploded_cells)
        .select(
            "file_id",
            "pos",
            "column_name",
            cell_type(token).alias("cell_type"),
            when(token.isin("true", "false"), token)
            .otherwise(cell_text(token))
            .alias("text_value"),
            cell_number(token).alias("number_value"),
        )
    )
