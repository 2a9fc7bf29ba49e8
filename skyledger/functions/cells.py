"""Parse mixed-type JSON cells as string tokens.

A token encodes a cell as text while preserving its JSON type: a string is its decoded text prefixed
with a space, `null` is null, and anything else is its JSON literal. This keeps `5.0`, `5` and `"5.0"`
distinct, which the loads depend on. Tokens are faster to parse than VARIANT cells.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    btrim,
    coalesce,
    concat,
    lit,
    map_from_arrays,
    map_from_entries,
    regexp_replace,
    replace,
    struct,
    substr,
    to_json,
    transform,
    try_element_at,
    when,
)

STRING_MARKER = " "

_MARKED_STRING = r'" ([^"\\]*+(?:\\.[^"\\]*+)*+)"'


def mark_strings(json: Column) -> Column:
    """Prefix every JSON string and key with `STRING_MARKER`, so cells parsed as STRING are tokens.

    Once escaped backslashes and quotes are rewritten as Unicode escapes, every quote opens or closes a
    string, and a marker after a closing quote is just whitespace. Invalid JSON stays invalid.
    """
    normalized = json
    for character in ("\\", '"'):
        # `replace` is slow to find a two-character substring in long text, so check first and use a regex.
        escape = f"\\{character}"
        unicode_escaped = regexp_replace(
            normalized, re.escape(escape), rf"\\u{ord(character):04x}"
        )
        normalized = when(json.contains(escape), unicode_escaped).otherwise(normalized)
    return replace(
        when(json.contains("\\"), normalized).otherwise(json),
        lit('"'),
        lit(f'"{STRING_MARKER}'),
    )


def string_token(text: Column | str) -> Column:
    """Encode a string as a token."""
    return concat(lit(STRING_MARKER), text)


def cell_at(cells: Column, index: int | Column) -> Column:
    """Return the token at a 1-based index (from the end if negative), or null if out of bounds."""
    return try_element_at(cells, lit(index))


def _is_number(token: Column) -> Column:
    # Only numbers start with a minus sign or a digit, and the colon follows 9 in ASCII.
    return token.between("-", ":")


def cell_type(token: Column) -> Column:
    """Return a token's type: `number`, `string`, `null`, `boolean` or `nested`."""
    return (
        when(token.isNull(), "null")
        .when(_is_number(token), "number")
        .when(token.startswith(STRING_MARKER), "string")
        .when(token.isin("true", "false"), "boolean")
        .otherwise("nested")
    )


def cell_is_float(token: Column) -> Column:
    """Check whether a cell is a number with a decimal point or an exponent. Never returns null."""
    return (
        token.isNotNull()
        & _is_number(token)
        & (token.contains(".") | token.contains("E") | token.contains("e"))
    )


def cell_text(token: Column) -> Column:
    """Return the text of a string cell, or null for other types."""
    return when(token.startswith(STRING_MARKER), substr(token, lit(2)))


def cell_number(token: Column) -> Column:
    """Return a numeric cell as a double, or null for other types, including numeric strings."""
    return when(_is_number(token), token.try_cast("double"))


def cell_comparison_key(token: Column) -> Column:
    """Build a string key for cell equality, comparing numbers by value."""
    return coalesce((cell_number(token) + 0.0).cast("string"), token)


def json_value(value: Column) -> Column:
    """Serialize a string, number or null to JSON, leaving Unicode unescaped."""
    return btrim(to_json(array(value)), lit("[]"))


def cell_json(token: Column) -> Column:
    """Convert a token back to JSON."""
    is_text_or_null = token.isNull() | token.startswith(STRING_MARKER)
    unmarked = regexp_replace(token, _MARKED_STRING, '"$1"')
    return when(is_text_or_null, json_value(cell_text(token))).otherwise(unmarked)


def cells_to_map(names: Column, cells: Column) -> Column:
    """Map header names to a row's tokens.

    The longer array is truncated to match the shorter. For duplicate names, the last cell is kept.
    """
    n_cells = array_size(cells)
    names = F.slice(names, 1, n_cells)

    def build_entry_if_last(name: Column, index: Column) -> Column:
        has_later_duplicate = array_contains(F.slice(names, index + 2, n_cells), name)
        return when(~has_later_duplicate, struct(name, cell_at(cells, index + 1)))

    all_distinct = array_size(array_distinct(names)) == array_size(names)
    return when(
        all_distinct, map_from_arrays(names, F.slice(cells, 1, array_size(names)))
    ).otherwise(map_from_entries(array_compact(transform(names, build_entry_if_last))))
