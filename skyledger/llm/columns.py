"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    struct,
    transform,
    zip_with,
)

_PREFIX_SUM_CHUNK_SIZE = 128


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(col_name).cast("string"), lit("")).alias(col_name)


def select_id_and_text(documents_df: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with an operator's internal columns."""
    return documents_df.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty()
    )


def columns_except(df: DataFrame, *excluded: str) -> list[Column]:
    """Return all columns except `excluded`, quoting names so that those containing dots resolve correctly."""
    return [
        col("`{}`".format(name.replace("`", "``")))
        for name in df.columns
        if name.lower() not in excluded
    ]


def struct_except(df: DataFrame, *excluded: str) -> Column:
    """Pack all columns except `excluded` into a struct, so they pass through without name collisions."""
    return struct(*columns_except(df, *excluded))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    An expression referenced directly inside a lambda would be re-evaluated for every array element.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def total(numbers: Column) -> Column:
    """Return the sum of an integer array."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def exclusive_prefix_sums(numbers: Column) -> Column:
    """Return the sum of the preceding elements for each element of an array.

    Appending to an array copies it, so long arrays are processed in chunks.
    """

    def scan(chunk: Column, initial: Column) -> Column:
        sums = aggregate(
            chunk,
            array(initial),
            lambda acc, x: concat(acc, array(element_at(acc, -1) + x)),
        )
        return F.slice(sums, 1, size(chunk))

    def split_into_chunks(values: Column) -> Column:
        return transform(
            sequence(lit(1), size(values) + 1, lit(_PREFIX_SUM_CHUNK_SIZE)),
            lambda start: F.slice(values, start, _PREFIX_SUM_CHUNK_SIZE),
        )

    def scan_chunks(chunks: Column) -> Column:
        return flatten(
            zip_with(chunks, scan(transform(chunks, total), lit(0).cast("long")), scan)
        )

    return let(let(numbers, split_into_chunks), scan_chunks)
