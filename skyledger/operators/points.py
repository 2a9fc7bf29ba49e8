"""Time-series points and their deduplication and upsert rules."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    lag,
    lead,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from skyledger import schemas
from skyledger.operators.rows import conform_to_schema, last_per_key
from skyledger.schemas import POINT_KEY

# A stored point records the lineage of the reading that wrote it and the value that this reading replaced.
STORED_POINTS_SCHEMA = (
    f"{schemas.POINTS}, origin STRING, kind STRING, file_id BIGINT, pos BIGINT, "
    "station_id BIGINT, replaced_value DOUBLE"
)
LINEAGE = ("origin", "kind", "file_id", "pos", "station_id")
# Upsert outcomes: an incoming point is new, changes the stored value, matches it, or is older than the stored point.
OUTCOMES = ("inserted", "replaced", "unchanged", "outdated")


def to_points(readings: DataFrame) -> DataFrame:
    """Convert readings that have a `field` to points with lineage columns. Keys are not deduplicated."""
    lineage_columns = [name for name in LINEAGE if name in readings.columns]
    return readings.filter(col("field").isNotNull()).select(
        col("element").alias("measurement"), "field", "ts", "value", *lineage_columns
    )


def to_stored_schema(points: DataFrame) -> DataFrame:
    """Conform points to the store's schema, filling missing lineage columns with null."""
    return conform_to_schema(points, STORED_POINTS_SCHEMA)


def _precedence() -> list[Column]:
    return [(col("kind") == "dly").alias("daily"), col("file_id"), col("pos")]


def latest_points(points: DataFrame) -> DataFrame:
    """Deduplicate points by key, preferring daily readings and then the last in file order."""
    # Sorting compares the first key fastest, so lead with the timestamp, which distinguishes most points.
    return last_per_key(points, POINT_KEY[::-1], _precedence())


def arrival_order() -> list[Column]:
    """Return the sort order for incoming points with the same key; `resolve_upserts` keeps the last."""
    return [*_precedence(), col("value")]


def resolve_upserts(
    points: DataFrame,
    key: Sequence[str] = POINT_KEY,
    *,
    overrule: bool = False,
    outcomes: Observation | None = None,
    by_series: bool = False,
) -> DataFrame:
    """Resolve stored and incoming points, distinguished by `is_stored`, to one point per key.

    The latest incoming point replaces the stored one, unless the stored one came from a later reading of the
    same origin. This makes the upsert idempotent and independent of batch boundaries and arrival order. With
    `overrule`, the incoming point always wins. `outcomes` observes the key count for each of the `OUTCOMES`.
    `by_series` puts keys that differ only in `ts` in one window, which is faster if they are already co-located.
    """
    rank_columns = ("daily", "file_id", "pos")
    payload_columns = ("value", "origin", "kind", "station_id")
    version_columns = (*rank_columns, *payload_columns, "replaced_value")
    is_stored = col("is_stored")
    old = col("old")
    # Sort stored points ascending, then incoming descending, so the latest of each are adjacent and lag/lead suffice.
    partition_columns = [name for name in key if not (by_series and name == "ts")]
    window = Window.partitionBy(*partition_columns).orderBy(
        "ts", is_stored.desc(), "stored", *map(desc, version_columns)
    )
    lag_lead_columns = {
        f"previous_{name}": lag(name).over(window)
        for name in ("ts", "is_stored", "stored")
    }
    lag_lead_columns |= {
        f"next_{name}": lead(name).over(window) for name in ("ts", "is_stored")
    }

    def has_same_key(direction: str) -> Column:
        return col(f"{direction}_is_stored").isNotNull() & col(
            f"{direction}_ts"
        ).eqNullSafe(col("ts"))

    is_latest = ~has_same_key("previous") | col("previous_is_stored")
    old_rank = struct(*(old[name].alias(name) for name in rank_columns))
    is_outdated = (old["origin"] == col("origin")) & (old_rank > struct(*rank_columns))
    outcome = (
        when(is_stored, None)
        .when(old.isNull(), OUTCOMES.index("inserted"))
        .when(lit(not overrule) & is_outdated, OUTCOMES.index("outdated"))
        .when(old["value"] == col("value"), OUTCOMES.index("unchanged"))
        .otherwise(OUTCOMES.index("replaced"))
    )
    is_replay = reduce(
        and_,
        (old[name].eqNullSafe(col(name)) for name in (*rank_columns, *payload_columns)),
    )
    keep_old = old.isNotNull() & (
        is_stored | (col("outcome") == OUTCOMES.index("outdated")) | is_replay
    )
    new = {name: col(name) for name in ("value", *LINEAGE)} | {
        "replaced_value": old["value"]
    }
    resolved = (
        points.select("*", _precedence()[0])
        .withColumn("stored", when(is_stored, struct(*version_columns)))
        .withColumns(lag_lead_columns)
        .filter(when(is_stored, ~has_same_key("next")).otherwise(is_latest))
        .withColumn(
            "old",
            when(is_stored, col("stored")).when(
                has_same_key("previous"), col("previous_stored")
            ),
        )
        .withColumn("outcome", outcome)
        .withColumn("old_stays", keep_old)
        .withColumns(
            {
                name: when(col("old_stays"), old[name]).otherwise(new[name])
                for name in new
            }
        )
        .select(*key, *new, "outcome")
    )
    outcome_counts = (
        count_if(col("outcome") == code).alias(name)
        for code, name in enumerate(OUTCOMES)
    )
    return (resolved.observe(outcomes, *outcome_counts) if outcomes else resolved).drop(
        "outcome"
    )


def pivot_fields(points: DataFrame, fields: list[str]) -> DataFrame:
    """Pivot to one row per element and timestamp, with a column for each of the given station fields."""
    selected = points.filter(col("field").isin(fields))
    return (
        selected.groupBy("measurement", "ts").pivot("field", fields).agg(F.max("value"))
    )


def pack_fields(points: DataFrame, shards: int = 1) -> DataFrame:
    """Return one record per element and timestamp, holding every station's value as a sorted list of pairs.

    Record size grows with the number of stations. With `shards` above 1, a record is split into up to that
    many records, and each field always hashes to the same shard.
    """
    shard = pmod(xxhash64("field"), lit(shards))
    pairs = sort_array(collect_list(struct("field", "value")))
    return (
        points.withColumn("shard", shard)
        # Map-side aggregation does not shrink collected lists, so shuffle first and aggregate afterwards.
        .repartition("ts", "measurement", "shard")
        .groupBy("ts", "measurement", "shard")
        .agg(count("*").alias("n_fields"), pairs.alias("station_values"))
        .select("measurement", "ts", "n_fields", "station_values")
    )
