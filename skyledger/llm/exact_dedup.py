"""Exact deduplication by most-significant-digit radix partitioning. Texts are compared bytewise, never by hash."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    substr,
    substring,
    when,
)

from skyledger.llm.columns import struct_except, text_or_empty
from skyledger.llm.tables import materialize_table
from skyledger.operators.rows import union_all

FIRST_DIGIT_BYTES = 256
# Texts with a common prefix are likely to keep matching, so the digit width grows by this factor each round.
DIGIT_GROWTH = 16
WIDEST_DIGIT_BYTES = 4 << 20


def _split_buckets(df: DataFrame, digit_bytes: int) -> DataFrame:
    """Split each `bucket` by the next `digit_bytes` bytes. `rest` becomes null once a text is unique or exhausted."""
    df = df.select(
        "row",
        "bucket",
        substring("rest", 1, digit_bytes).alias("digit"),
        substr("rest", lit(digit_bytes + 1)).alias("rest"),
    )
    # Materialize so that the generated bucket IDs stay stable if a downstream task is retried.
    child_buckets = materialize_table(
        df.groupBy("bucket", "digit")
        .agg(count("*").alias("group_size"), F.max("row.doc_id").alias("keep_id"))
        .filter(col("group_size") > 1)
        .withColumn("child", monotonically_increasing_id()),
        "buckets",
    )
    is_unresolved = col("child").isNotNull() & (length("digit") == digit_bytes)
    return df.join(child_buckets.hint("merge"), ["bucket", "digit"], "left").select(
        "row",
        col("child").alias("bucket"),
        coalesce("keep_id", "row.doc_id").alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        is_unresolved.alias("goes_on"),
        when(is_unresolved, col("rest")).alias("rest"),
    )


def find_exact_duplicates(
    documents: DataFrame, first_digit_bytes: int = FIRST_DIGIT_BYTES
) -> DataFrame:
    """Group rows with identical `text` and flag the row with the largest `doc_id` in each group as `kept`.

    Returns every row with all columns except `text`, plus `keep_id`, `group_size` and `kept`, which replace
    any existing columns with those names. Null text is treated as empty. Rows that share both the largest
    ID and the text are all `kept`; a null ID is kept only if its group has no non-null ID. Texts are
    compared in full, and empty input produces empty output.

    Each round pre-aggregates bucket counts before the shuffle and moves only the unread bytes of rows that
    may still be duplicates. No bucket is collected in one place, and Spark splits skewed buckets in the join.
    """
    unresolved = documents.select(
        struct_except(documents, "text", "keep_id", "group_size", "kept").alias("row"),
        lit(0).cast("long").alias("bucket"),
        text_or_empty().cast("binary").alias("rest"),
    )
    resolved, digit_bytes = [], first_digit_bytes
    while not resolved or not unresolved.isEmpty():
        bucketed = materialize_table(_split_buckets(unresolved, digit_bytes), "radix")
        resolved.append(bucketed.filter(~col("goes_on")))
        unresolved = bucketed.filter("goes_on")
        digit_bytes = min(digit_bytes * DIGIT_GROWTH, WIDEST_DIGIT_BYTES)
    is_kept = col("row.doc_id").eqNullSafe(col("keep_id"))
    return union_all(*resolved).select(
        "row.*", "keep_id", "group_size", is_kept.alias("kept")
    )
