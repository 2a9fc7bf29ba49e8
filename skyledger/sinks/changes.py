"""The store's change feed: a Parquet table of the days that each change writes or clears."""

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    explode,
    lit,
    str_to_map,
    when,
)

from skyledger.operators.rows import conform_to_schema
from skyledger.sinks.folders import create_marker, exists, read_parquet_or_empty

CHANGES_SCHEMA = "change_id STRING, action STRING, phase STRING, recorded_at TIMESTAMP, day DATE, effect STRING"

# A writer may publish several months concurrently, and Spark appends to the same path share a staging directory.
_append_lock = Lock()


@dataclass(frozen=True)
class ChangeFeed:
    """Append-only log with one row per change, phase and day. `effect` is `written` or `cleared`.

    A change is logged as `announced` before it modifies the store, so it is recorded even if the writer crashes.
    It is logged again once `applied`, for consumers that processed the announcement before the write finished.
    """

    spark: SparkSession
    path: str

    def open(self) -> None:
        """Enable change recording. A store with no downstream consumers does not record changes."""
        create_marker(self.spark, f"{self.path}/_OPEN")

    def read(self) -> DataFrame:
        """Read all changes recorded so far."""
        return read_parquet_or_empty(self.spark, self.path, CHANGES_SCHEMA)

    def history(self) -> DataFrame:
        """Return one row per change, with its date range and counts of days written and cleared.

        A null `applied_at` means the change is still in progress, or its writer crashed and the job must be rerun.
        """
        is_announced = col("phase") == "announced"
        effect = col("effect")
        return (
            self.read()
            .groupBy("change_id", "action")
            .agg(
                F.min(when(is_announced, col("recorded_at"))).alias("announced_at"),
                F.min(when(~is_announced, col("recorded_at"))).alias("applied_at"),
                F.min("day").alias("first_day"),
                F.max("day").alias("last_day"),
                count_if(is_announced & (effect == "written")).alias("days_written"),
                count_if(is_announced & (effect == "cleared")).alias("days_cleared"),
            )
        )

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of all existing and future changes."""
        return self.spark.readStream.schema(CHANGES_SCHEMA).parquet(self.path)

    @contextmanager
    def recording(
        self,
        action: str,
        written_days: Collection[date],
        cleared_days: Collection[date] = (),
    ) -> Iterator[None]:
        """Record the change made within the block. A day that is both cleared and written counts as written."""
        change_id = uuid.uuid4().hex
        effects_by_day = dict.fromkeys(cleared_days, "cleared") | dict.fromkeys(
            written_days, "written"
        )
        self._append(
            effects_by_day, change_id=change_id, action=action, phase="announced"
        )
        yield
        self._append(
            effects_by_day, change_id=change_id, action=action, phase="applied"
        )

    def touch(self, action: str, days: Collection[date]) -> None:
        """Record a no-op change so that consumers reprocess `days` from the store."""
        with self.recording(action, days):
            pass

    @property
    def is_open(self) -> bool:
        """Whether change recording is enabled."""
        return exists(self.spark, self.path)

    def _append(self, effects_by_day: dict[date, str], **literal_columns: str) -> None:
        if effects_by_day and self.is_open:
            effects_map = str_to_map(
                lit(
                    ",".join(
                        f"{day}:{effect}"
                        for day, effect in sorted(effects_by_day.items())
                    )
                )
            )
            changes_df = self.spark.range(1, numPartitions=1).select(
                *(lit(value).alias(name) for name, value in literal_columns.items()),
                current_timestamp().alias("recorded_at"),
                explode(effects_map).alias("day", "effect"),
            )
            with _append_lock:
                conform_to_schema(changes_df, CHANGES_SCHEMA).write.parquet(
                    self.path, mode="append"
                )
