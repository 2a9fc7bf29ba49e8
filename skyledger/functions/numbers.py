"""Numeric helpers for operations that have no fast Spark built-in."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    call_function,
    collect_list,
    floor,
    from_json,
    get,
    lit,
    shiftright,
    sort_array,
    when,
)


def array_literal(values: list, data_type: str) -> Column:
    """Build an array literal from a flat or nested list of numbers, avoiding `lit`'s JVM call per element."""
    return from_json(lit(json.dumps(values)), data_type)


def round_six_decimals(value: Column) -> Column:
    """Round to six decimals to remove floating-point noise, avoiding `round`'s slow BigDecimal conversion."""
    return when(F.abs(value) < 1e9, floor(value * 1e6 + 0.5) / 1e6).otherwise(value)


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted array, averaging the middle two values for an even count; null if empty."""
    count = array_size(values)
    return (
        get(values, shiftright(count - 1, 1)) / 2
        + get(values, shiftright(count, 1)) / 2
    )


def small_group_median(value: Column) -> Column:
    """Compute the median of a group known to be small, avoiding the overhead of the built-in `median`."""
    return sorted_median(sort_array(collect_list(value)))


def bit_mask(index: Column) -> Column:
    """Return a 64-bit mask with only the bit at `index` modulo 64 set."""
    return call_function("shiftleft", lit(1).cast("long"), index.cast("int"))
