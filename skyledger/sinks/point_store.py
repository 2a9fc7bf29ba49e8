"""The time-series store, which holds one value per measurement, field and timestamp."""

from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession

from skyledger.functions import clock
from skyledger.operators.points import (
    OUTCOMES,
    STORED_POINTS_SCHEMA,
    arrival_order,
    to_stored_schema,
    resolve_upserts,
)
from skyledger.schemas import DAILY_RAIN, POINT_KEY
from skyledger.sinks.changes import ChangeFeed
from skyledger.sinks.day_table import WHOLE_DAY, DayTable


@dataclass(frozen=True)
class WriteResult:
    """Write metrics: the affected `days`, the input point count (`offered`) and the key count for each of `OUTCOMES`.

    The counts are observed during the write and need no extra pass over the data.
    """

    days: list[date]
    offered: int
    outcomes: dict[str, int] = field(default_factory=dict)


class PointStore:
    """A point table that supports upserts and month replacement. All writes are idempotent.

    Points are partitioned by hour and daily rainfall by day, so an hourly load rewrites only one hour.
    A write evaluates its input twice, so cache the input if it is expensive to compute.

    Every write is recorded in the `changes` feed. A write that clears a month records all of its days, even
    empty ones, so that a rerun records the same change although the points are already deleted.
    """

    def __init__(self, spark: SparkSession, path: str, changes: ChangeFeed):
        self.table = DayTable(
            spark,
            path,
            STORED_POINTS_SCHEMA,
            "ts",
            POINT_KEY,
            hourly=f"measurement != '{DAILY_RAIN}'",
        )
        self.changes = changes

    def read(self) -> DataFrame:
        """Read all points, including the lineage, `period` and `day` columns."""
        return self.table.read()

    def read_daily_rainfall(self) -> DataFrame:
        """Read daily rainfall with the same columns as `read`, pruning all other partitions."""
        return self.table.read(hour=WHOLE_DAY)

    def initialize(self, points_df: DataFrame) -> None:
        """Initialize the store from existing points, whose keys must be unique."""
        new_days, old_days = (
            (self.table.days_of(points_df), self.table.stored_days())
            if self.changes.is_open
            else ([], [])
        )
        df = to_stored_schema(points_df)
        with self.changes.recording("initialize", new_days, old_days):
            self.table.overwrite(
                df.drop(*set(df.columns).difference(points_df.columns)),
                count_first=True,
            )

    def upsert(self, points_df: DataFrame, *, overrule: bool = False) -> WriteResult:
        """Upsert points. If `overrule` is set, also overwrite stored points that came from a later file."""
        return self._merge("upsert", points_df, None, overrule)

    def replace_month(self, period: str, points_df: DataFrame) -> WriteResult:
        """Replace a month with `points_df`. Points in the month count as inserts; those outside it are upserted.

        The month is not deleted first: it stays intact until its replacement is written.
        """
        return self._merge("replace_month", points_df, period, overrule=False)

    def publish_month(self, period: str, points_df: DataFrame) -> None:
        """Publish stored points as a new version of a month without affecting readers. All must be in `period`."""
        with self.changes.recording("publish_month", clock.days_of_period(period)):
            self.table.publish_month(period, points_df)

    def delete_month(self, year: int, month: int) -> None:
        """Delete every point in a UTC calendar month, across all measurements and fields."""
        period = clock.period_name(year, month)
        with self.changes.recording("delete_month", [], clock.days_of_period(period)):
            self.table.clear_month(period)

    def _merge(
        self,
        action: str,
        points_df: DataFrame,
        overwrite_period: str | None,
        overrule: bool,
    ) -> WriteResult:
        points_df = to_stored_schema(points_df)
        observation = Observation()
        stats = self.table.census(points_df)
        with self.changes.recording(
            action,
            stats.days,
            clock.days_of_period(overwrite_period) if overwrite_period else (),
        ):
            deduplicate = partial(
                resolve_upserts, overrule=overrule, outcomes=observation, by_series=True
            )
            written = self.table.merge(
                points_df, arrival_order(), deduplicate, overwrite_period, stats
            )
            stale = (
                set(self.table.stored_partitions(overwrite_period)).difference(written)
                if overwrite_period
                else set()
            )
            self.table.clear(stale)
        days = sorted({partition.day for partition in (*written, *stale)})
        return WriteResult(
            days,
            stats.sizes.total(),
            observation.get if written else dict.fromkeys(OUTCOMES, 0),
        )
