"""An append-only journal over the point store that supports concurrent writers and readers."""

import re
import time
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from skyledger.functions import clock
from skyledger.operators.points import (
    STORED_POINTS_SCHEMA,
    arrival_order,
    to_stored_schema,
    resolve_upserts,
)
from skyledger.operators.rows import union_stored_and_new, dedupe_hot_keys
from skyledger.parallel import run_concurrently
from skyledger.schemas import POINT_KEY
from skyledger.sinks.day_table import period_of_day
from skyledger.sinks.folders import glob_paths, read_parquet_or_empty
from skyledger.sinks.point_store import PointStore, WriteResult

_COMMITTED_ENTRY_PATTERN = re.compile(r".*/(\d+-(?:upsert|month-\d{6}))/_SUCCESS")


@dataclass(frozen=True)
class PointJournal:
    """A merge-on-read journal that records `PointStore` writes without rewriting any files.

    Rewriting an hourly partition would lose a concurrent writer's points and delete files that are being read.
    Instead, each write goes to a new directory that becomes visible once Spark commits it, so month
    restatements are atomic. Upserts are applied before month replacements regardless of commit order, so
    the result does not depend on how the hourly stream and a restatement interleave.
    """

    store: PointStore
    path: str

    def upsert(self, points_df: DataFrame) -> WriteResult:
        """Append an upsert entry. Which stored points it replaces is not known until compaction (`fold`)."""
        return self._record("upsert", points_df)

    def replace_month(self, period: str, points_df: DataFrame) -> WriteResult:
        """Append an entry that replaces all points of a month."""
        return self._record(f"month-{period}", points_df)

    def read(self) -> DataFrame:
        """Read a snapshot of the store with all committed writes, unaffected by later writes or the next compaction."""
        return self._applied(self._open_entries())[0]

    def fold(self) -> list[str]:
        """Compact committed entries into the store as new month versions, and return the affected months.

        Reads and journal writes may run concurrently. Compacted entries are recorded under `folded` and
        ignored from then on. Even one new hour rewrites its whole month, so compact infrequently.
        """
        table = self.store.table
        entries = self._open_entries()
        if not entries:
            return []
        points_df, periods = self._applied(entries)
        points_by_period = {
            period: points_df.filter(col("period") == period) for period in periods
        }
        run_concurrently(
            table.spark,
            *(
                partial(self.store.publish_month, *item)
                for item in points_by_period.items()
            ),
        )
        entries_df = table.spark.range(1, numPartitions=1).select(
            explode(lit(entries)).alias("entry")
        )
        entries_df.write.parquet(f"{self.path}/folded", mode="append")
        return periods

    def _record(self, action: str, points_df: DataFrame) -> WriteResult:
        to_stored_schema(points_df).write.parquet(
            f"{self.path}/{time.time_ns()}-{action}"
        )
        stats = self.store.table.census(points_df)
        return WriteResult(stats.days, stats.sizes.total())

    def _open_entries(self) -> list[str]:
        spark = self.store.table.spark
        committed = filter(
            None,
            map(
                _COMMITTED_ENTRY_PATTERN.fullmatch,
                glob_paths(spark, f"{self.path}/*/_SUCCESS"),
            ),
        )
        compacted = {
            row.entry
            for row in read_parquet_or_empty(
                spark, f"{self.path}/folded", "entry STRING"
            ).collect()
        }
        return [match[1] for match in committed if match[1] not in compacted]

    def _applied(self, entries: list[str]) -> tuple[DataFrame, list[str]]:
        """Return the points with `entries` applied (upserts, then month replacements) and the affected months."""
        table = self.store.table
        batches = [(None, [entry for entry in entries if entry.endswith("upsert")])]
        batches += [
            (entry[-6:], [entry]) for entry in entries if not entry.endswith("upsert")
        ]
        reader = table.spark.read.schema(STORED_POINTS_SCHEMA)
        writes = [
            (period, reader.parquet(*(f"{self.path}/{name}" for name in names)))
            for period, names in batches
            if names
        ]
        days = {day for _, points_df in writes for day in table.days_of(points_df)}
        replaced_periods = [period for period, _ in writes if period]

        stored_df = table.read().filter(~col("period").isin(replaced_periods))
        day = clock.utc_day("ts")
        is_changed = col("day").isin(*map(clock.day_literal, days))
        merged_df = to_stored_schema(stored_df.filter(is_changed))
        for period, points_df in writes:
            retained_df = merged_df.filter(~clock.period_of(day).eqNullSafe(period))
            combined_df = union_stored_and_new(
                retained_df, dedupe_hot_keys(points_df, POINT_KEY, arrival_order())
            )
            # Nearly all keys are unique, so partial deduplication before the shuffle would only add a second sort.
            merged_df = resolve_upserts(combined_df.repartition(*POINT_KEY))
        merged_df = merged_df.withColumns({"period": clock.period_of(day), "day": day})
        return stored_df.filter(~is_changed).unionByName(merged_df), sorted(
            {*replaced_periods, *map(period_of_day, days)}
        )
