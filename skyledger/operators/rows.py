"""General-purpose DataFrame operators for large and skewed inputs."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from skyledger.functions.numbers import array_literal
from skyledger.scratch import materialize

# Number of rows per key that a single task can comfortably process.
HOT_KEY_THRESHOLD = 10_000
KEY_BUCKETS = 1024
# Use several tasks per core to reduce stragglers caused by large files.
TASKS_PER_CORE = 2
# Stored downloads of this size expand to about a million readings.
TASK_BYTES = 4 << 20
# The size Spark reports for a source of unknown size.
_UNKNOWN_BYTES = 2**63 - 1


def conform_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Select, order and cast columns to match `schema`, filling missing columns with null."""
    existing_columns = set(rows.columns)
    return rows.selectExpr(
        *(
            f"CAST({field.name if field.name in existing_columns else 'NULL'} AS {field.dataType.simpleString()}) {field.name}"
            for field in StructType.fromDDL(schema)
        )
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return conform_to_schema(spark.range(0), schema).limit(0)


def union_all(*parts: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )


def _estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the total size of a DataFrame's sources, ignoring those of unknown size."""
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def repartition_scan(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan if it would leave cores idle or exceed `TASK_BYTES` per task.

    This data compresses so well that one input split can hold minutes of work and gigabytes of rows.
    A scan that already saturates the cluster with small tasks is not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    min_partitions = (
        0 if rows.isStreaming else math.ceil(_estimate_source_bytes(rows) / TASK_BYTES)
    )
    if not rows.isStreaming and rows.rdd.getNumPartitions() >= max(
        cores, min_partitions
    ):
        return rows
    return rows.repartition(max(TASKS_PER_CORE * cores, min_partitions), *keys)


def with_bucket_metadata(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """Record the number of storage hash buckets in the column metadata of a unique `key`."""
    return rows.withMetadata(key, {"buckets": buckets})


def bucket_count(rows: DataFrame, key: str) -> int | None:
    """Return the bucket count recorded by `with_bucket_metadata`, or None."""
    return rows.schema[key].metadata.get("buckets")


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table that was just grouped by the join keys.

    If the table is too large to broadcast, Spark splits skewed partitions, but only when both sides
    come directly from a shuffle. Recomputing the table's keys stops Spark from eliminating its shuffle.
    """
    return rows.join(
        table.withColumns({key: greatest(key, key) for key in keys}), list(keys), how
    )


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in `other`. Tolerates skew on either side."""
    return join_lookup(rows, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in `other`. Tolerates skew on either side."""
    return join_lookup(rows, other.select(*keys).distinct(), keys, "left_anti")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, according to `order`.

    Uses an aggregate instead of a window so that hot keys are partially aggregated before the shuffle.
    """
    payload = struct(*(name for name in rows.columns if name not in keys))
    return (
        rows.groupBy(*keys)
        .agg(min_by(payload, struct(*order)).alias("row"))
        .select(*keys, "row.*")
    )


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row for each key, according to `order`; see `first_per_key`."""
    payload = struct(*(name for name in rows.columns if name not in keys))
    return (
        rows.groupBy(*keys)
        .agg(max_by(payload, struct(*order)).alias("row"))
        .select(*keys, "row.*")
    )


def key_bucket(keys: Sequence[str]) -> Column:
    """Return the key's hash `bucket`, which `dedupe_hot_keys` uses to detect skew."""
    return pmod(xxhash64(*keys), lit(KEY_BUCKETS)).alias("bucket")


def dedupe_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket_sizes: Mapping[int, int] | None = None,
) -> DataFrame:
    """Deduplicate keys in skewed hash buckets, keeping the last row. Other rows pass through unshuffled.

    This makes the result safe to shuffle by key without the cost of aggregating mostly unique keys.
    Hot keys are detected as buckets with a row count well above average. Counting triggers a Spark
    job unless `bucket_sizes` is provided.
    """
    sizes = bucket_sizes or dict(rows.groupBy(key_bucket(keys)).count().collect())
    skew_threshold = 1.1 * sum(sizes.values()) / KEY_BUCKETS + HOT_KEY_THRESHOLD
    is_hot = key_bucket(keys).isin(
        [bucket for bucket, size in sizes.items() if size > skew_threshold]
    )
    return rows.filter(~is_hot).unionByName(
        last_per_key(rows.filter(is_hot), keys, order)
    )


def union_stored_and_new(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Union stored and new rows, adding an `is_stored` flag."""
    return stored.withColumn("is_stored", lit(True)).unionByName(
        new.withColumn("is_stored", lit(False))
    )


def exact_median(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute the exact `median` per key, averaging the two middle values for an even count.

    The built-in aggregate holds each group in memory. This uses cumulative counts of sorted distinct values.
    """
    key_window = Window.partitionBy(*keys)
    midpoint_offset = col("past_half")
    lower, upper = (
        F.min(when(condition, col(value)))
        for condition in (midpoint_offset >= 0, midpoint_offset > 0)
    )
    return (
        rows.groupBy(*keys, value)
        .count()
        .withColumn(
            "past_half",
            2 * F.sum("count").over(key_window.orderBy(value))
            - F.sum("count").over(key_window),
        )
        .groupBy(*keys)
        .agg((lower / 2 + upper / 2).alias("median"))
    )


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however many downstream filters reference it.

    The optimizer inlines a projected expression into every filter on it, but does not inline generator output.
    """
    return rows.withColumn(name, explode(array(value)))


def number_rows(rows: DataFrame, name: str, order: Sequence[str]) -> DataFrame:
    """Assign consecutive row numbers from 1 without moving all rows to a single partition.

    Rows are range-partitioned, numbered within each partition and materialized, so the numbers are stable
    across task retries. Only one summary row per partition is collected, to compute its offset.
    """
    numbered = rows.orderBy(*order).withColumns(
        {"_range": spark_partition_id(), name: monotonically_increasing_id()}
    )
    numbered = materialize(numbered, "numbering")
    partition_stats = numbered.groupBy("_range").agg(count("*"), F.max(name)).collect()
    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    total = 0
    for partition_id, row_count, max_id in sorted(partition_stats):
        total += row_count
        offsets[partition_id] = total - max_id
    offset = array_literal(offsets, "ARRAY<BIGINT>")[col("_range")]
    return numbered.withColumn(name, col(name) + offset).drop("_range")
