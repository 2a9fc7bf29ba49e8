"""A Parquet table partitioned by UTC month, day and optionally hour, with incremental partition updates."""

import math
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    pmod,
    when,
    xxhash64,
)

from skyledger.errors import InterruptedWriteError
from skyledger.functions import clock
from skyledger.functions.numbers import array_literal
from skyledger.operators.rows import (
    TASKS_PER_CORE,
    conform_to_schema,
    key_bucket,
    empty_dataframe,
    union_stored_and_new,
    dedupe_hot_keys,
)
from skyledger.parallel import run_concurrently
from skyledger.scratch import cached, materialize
from skyledger.sinks import editions
from skyledger.sinks.folders import exists, glob_paths, rename_if_absent

# Sentinel `hour` value for rows that are partitioned by day only.
WHOLE_DAY = -1
# Bounds on the target rows per task in a merge. Partitions smaller than the lower bound are not split.
FEWEST_TASK_ROWS = 100_000
MOST_TASK_ROWS = 2_000_000

_EPOCH = date(1970, 1, 1)
_PARTITION_NUMBER = "unix_date(day) * 25 + hour + 1"


class Partition(NamedTuple):
    """An hourly partition, or the partition that holds a day's non-hourly rows."""

    day: date
    hour: int = WHOLE_DAY

    @property
    def number(self) -> int:
        """The day and hour encoded as a single integer."""
        return (self.day - _EPOCH).days * 25 + self.hour + 1

    @classmethod
    def numbered(cls, number: int) -> Self:
        """Decode a partition from its `number`."""
        return cls(_EPOCH + timedelta(days=number // 25), number % 25 - 1)


class PartitionStats(NamedTuple):
    """Row counts per table partition and per key hash bucket."""

    sizes: Counter[Partition]
    bucket_sizes: dict[int, int]

    @property
    def days(self) -> list[date]:
        """The distinct days that contain rows, sorted."""
        return sorted({partition.day for partition in self.sizes})


def period_of_day(day: date) -> str:
    """Return the `yyyyMM` period that contains `day`."""
    return clock.period_name(day.year, day.month)


def _lookup_by_partition(values: list[int]) -> Column:
    """Index into `values` by each row's partition number, modulo the length of the list."""
    return array_literal(values, "ARRAY<BIGINT>")[
        pmod(expr(_PARTITION_NUMBER), lit(len(values)))
    ]


@dataclass(frozen=True)
class DayTable:
    """A table partitioned on `time_column` as `path/period=yyyyMM/edition=E/day=yyyy-MM-dd`.

    If the SQL predicate `hourly` is set, matching rows are further partitioned by hour and the rest share
    one partition per day. An update reads and rewrites only the affected partitions. Old files are kept
    until all new ones are written, so a failed update loses no data. Concurrent writers are not supported.
    Each month is versioned separately (see `editions`), so it can be fully rewritten while being read.
    """

    spark: SparkSession
    path: str
    schema: str
    time_column: str
    sort_by: Sequence[str]
    hourly: str | None = None

    def read(self, hour: int | None = None) -> DataFrame:
        """Read all rows, or one `hour` of each day, including `period` and `day` for partition pruning."""
        if any(not exists(self.spark, target) for _, target in self._staged_folders()):
            raise InterruptedWriteError(
                f"a write to {self.path} has not finished; wait for it or run it again"
            )
        rows = self._read_folders(list(self._month_folders().values()))
        return (rows if hour is None else rows.filter(col("hour") == hour)).drop(
            "edition", "hour"
        )

    def stored_partitions(self, period: str = "*") -> list[Partition]:
        """List the existing partitions in sorted order, optionally limited to the month `period`."""
        return sorted(self._partition_folders(period))

    def stored_days(self) -> list[date]:
        """List the days that have a partition directory, sorted."""
        return sorted({partition.day for partition in self.stored_partitions()})

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Return the distinct partitions that `rows` belong to, sorted."""
        return sorted(self._sizes(rows))

    def days_of(self, rows: DataFrame) -> list[date]:
        """Return the distinct days in `rows`, sorted."""
        return sorted({partition.day for partition in self._sizes(rows)})

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read `partitions`. Only the writer should call this, as it first recovers any interrupted write."""
        periods = ",".join({period_of_day(partition.day) for partition in partitions})
        paths = self._partition_folders(f"{{{periods}}}") if periods else {}
        return conform_to_schema(
            self._read_folders(
                [paths[partition] for partition in paths.keys() & partitions]
            ),
            self.schema,
        )

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read all partitions of `days`. See `read_partitions`."""
        return self.read_partitions(self._partitions_on(days))

    def overwrite(self, rows: DataFrame, *, count_first: bool = False) -> None:
        """Overwrite the entire table, filling columns missing from `rows` with nulls.

        `count_first` adds a scan of the time column to bound the number of rows each task sorts. Otherwise
        tasks are sized by compressed bytes, which can leave a single task with many millions of readings.
        """
        row_counts = self._sizes(rows) if count_first else None
        shuffled_df = (
            self._dealt_out(rows, row_counts) if row_counts else self._rebalanced(rows)
        )
        self._write(
            shuffled_df.withColumn("edition", lit(0)), self.path, self._levels, "static"
        )

    def publish_month(self, period: str, rows: DataFrame) -> None:
        """Publish a new version of a month without affecting current readers. All `rows` must be in `period`."""
        self._restore_interrupted_write()
        with editions.stage_next_version(
            self.spark, f"{self.path}/period={period}"
        ) as version_path:
            self._write(
                self._rebalanced(rows), version_path, self._levels[2:], "static"
            )

    def month_editions(self) -> dict[str, int]:
        """Return the current version of each month that has been published at least once."""
        versions = editions.get_current_versions(self.spark, f"{self.path}/period=*")
        return {
            month_path.rpartition("=")[2]: version
            for month_path, version in versions.items()
        }

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in `rows`, which may be derived from those same partitions."""
        self._replace(self._rebalanced(rows))

    def census(self, rows: DataFrame) -> PartitionStats:
        """Compute the row counts per partition and key bucket that `merge` needs, in a single pass."""
        keys_df = self._with_partition(rows).select(
            expr(_PARTITION_NUMBER).alias("part"), key_bucket(self.sort_by)
        )
        counts = (
            keys_df.groupingSets([["part"], ["bucket"]], "part", "bucket")
            .count()
            .collect()
        )
        row_counts = Counter(
            {
                Partition.numbered(part): count
                for part, bucket, count in counts
                if bucket is None
            }
        )
        return PartitionStats(
            row_counts,
            {bucket: count for _, bucket, count in counts if bucket is not None},
        )

    def merge(
        self,
        updates_df: DataFrame,
        order: Sequence[Column | str],
        deduplicate: Callable[[DataFrame, list[str]], DataFrame],
        overwrite_period: str | None = None,
        stats: PartitionStats | None = None,
    ) -> list[Partition]:
        """Merge `updates_df` into the table and return the affected partitions. `stats` is computed if omitted.

        `deduplicate` reduces the new and stored rows, distinguished by `is_stored`, to one per `sort_by` key.
        Of the new rows for a hot key, it receives only the last by `order`. Stored rows in the month
        `overwrite_period` are ignored. Deduplication and the write share a single shuffle and sort.
        """
        row_counts, bucket_sizes = stats or self.census(updates_df)
        if not row_counts:
            return []
        stored_df = self.read_partitions(
            [part for part in row_counts if period_of_day(part.day) != overwrite_period]
        )
        combined_df = union_stored_and_new(
            stored_df, dedupe_hot_keys(updates_df, self.sort_by, order, bucket_sizes)
        )
        sharded_df = self._dealt_out(combined_df, row_counts + self._sizes(stored_df))
        self._replace(
            deduplicate(sharded_df, ["period", "day", "hour", "shard", *self.sort_by])
        )
        return sorted(row_counts)

    def recompute(self, partitions: Collection[Partition], rows: DataFrame) -> None:
        """Overwrite the partitions present in `rows`, and clear any of `partitions` that receive no rows."""
        with cached(rows):
            stale_partitions = set(partitions).difference(self.partitions_of(rows))
            self.replace(rows)
        self.clear(stale_partitions)

    def recompute_days(self, days: Collection[date], rows: DataFrame) -> None:
        """Apply `recompute` to all partitions of `days`."""
        self.recompute(self._partitions_on(days), rows)

    def revise(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the stored rows in `old_df` with `new_df`, rewriting only the partitions where they differ."""
        old_df = conform_to_schema(old_df, self.schema)
        new_df = conform_to_schema(new_df, self.schema)
        net_change = F.sum(when(col("is_stored"), -1).otherwise(1)).alias("balance")
        changes_df = materialize(
            union_stored_and_new(old_df, new_df)
            .groupBy(*new_df.columns)
            .agg(net_change)
            .filter("balance != 0"),
            "changes",
        )
        if partitions := self.partitions_of(changes_df):
            removed_df, added_df = (
                changes_df.filter(cond).drop("balance")
                for cond in ("balance < 0", "balance > 0")
            )
            self.recompute(
                partitions,
                self.read_partitions(partitions).subtract(removed_df).union(added_df),
            )

    def clear(self, partitions: Collection[Partition]) -> None:
        """Truncate `partitions`, clearing a whole day or month in one write when none of its partitions remain."""
        paths = self._partition_folders() if partitions else {}
        remaining_days = {partition.day for partition in paths.keys() - partitions}
        remaining_months = set(map(period_of_day, remaining_days))
        targets = set()
        for partition in paths.keys() & partitions:
            subpartition_cols = self._levels[
                3 if period_of_day(partition.day) in remaining_months else 2 :
            ]
            subpartition_cols = (
                [] if partition.day in remaining_days else subpartition_cols
            )
            targets.add(
                (
                    paths[partition].rsplit("/", len(subpartition_cols))[0],
                    *subpartition_cols,
                )
            )
        run_concurrently(
            self.spark, *(partial(self._clear, *target) for target in targets)
        )

    def clear_month(self, period: str) -> None:
        """Truncate all versions of a month."""
        self._restore_interrupted_write()
        self._clear(f"{self.path}/period={period}", *self._levels[1:])

    @property
    def _full_schema(self) -> str:
        return self._schema_with("STRING")

    def _schema_with(self, period_type: str) -> str:
        return f"{self.schema}, period {period_type}, edition INT, day DATE, hour INT"

    @property
    def _levels(self) -> list[str]:
        return ["period", "edition", "day", *(["hour"] if self.hourly else [])]

    def _partitions_on(self, days: Collection[date]) -> set[Partition]:
        return {
            Partition(day, hour)
            for day in days
            for hour in range(WHOLE_DAY, 24 if self.hourly else 0)
        }

    def _month_folders(self, period_glob: str = "*") -> dict[str, str]:
        """Map each stored month that matches `period_glob` to the path of its current version."""
        versions, paths = self.month_editions(), {}
        for path in glob_paths(
            self.spark, f"{self.path}/period={period_glob}/edition=*"
        ):
            month_path = path.rpartition("/")[0]
            period = month_path.rpartition("=")[2]
            if path == editions.get_version_path(month_path, versions.get(period, 0)):
                paths[period] = editions.get_version_path(
                    f"{self.path}/period={period}", versions.get(period, 0)
                )
        return paths

    def _partition_folders(self, period_glob: str = "*") -> dict[Partition, str]:
        self._restore_interrupted_write()
        paths, depth = {}, len(self._levels) - 2
        for month_path in self._month_folders(period_glob).values():
            for path in glob_paths(self.spark, month_path + "/*=*" * depth):
                day, *hour = (
                    segment.partition("=")[2] for segment in path.split("/")[-depth:]
                )
                paths[Partition(date.fromisoformat(day), *map(int, hour))] = path
        return paths

    def _read_folders(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, self._full_schema)
        return (
            self.spark.read.schema(self._full_schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def _staged_folders(self) -> list[tuple[str, str]]:
        """Return (staged path, target path) pairs for the partitions of a write that Spark has started to commit.

        Spark stages all partitions, then deletes each old directory and renames the new one into place. Between
        the delete and the rename, a partition exists only in the staging directory.
        """
        staging_dirs = [
            marker.removesuffix("/_SUCCESS") for marker in self._staging_markers()
        ]
        return [
            (staged_path, self.path + staged_path.removeprefix(staging_dir))
            for staging_dir in staging_dirs
            for staged_path in glob_paths(
                self.spark, staging_dir + "/*=*" * len(self._levels)
            )
        ]

    def _staging_markers(self) -> list[str]:
        return glob_paths(self.spark, f"{self.path}/.spark-staging-*/_SUCCESS")

    def _restore_interrupted_write(self) -> None:
        for staged_path, target_path in self._staged_folders():
            rename_if_absent(self.spark, staged_path, target_path)
        for marker in self._staging_markers():
            rename_if_absent(
                self.spark, marker, marker.removesuffix("_SUCCESS") + "_RESTORED"
            )

    def _is_dated(self, rows: DataFrame) -> bool:
        return dict(rows.dtypes)[self.time_column] == "date"

    def _with_partition(self, rows: DataFrame) -> DataFrame:
        day = (
            col(self.time_column)
            if self._is_dated(rows)
            else clock.utc_day(self.time_column)
        )
        hour = (
            when(expr(self.hourly), clock.hour_of_day(self.time_column))
            if self.hourly
            else lit(None)
        )
        return rows.withColumns({"day": day, "hour": coalesce(hour, lit(WHOLE_DAY))})

    def _sizes(self, rows: DataFrame) -> Counter[Partition]:
        counts = (
            self._with_partition(rows)
            .groupBy(expr(_PARTITION_NUMBER))
            .count()
            .collect()
        )
        return Counter({Partition.numbered(number): count for number, count in counts})

    def _dealt_out(self, rows: DataFrame, row_counts: Counter[Partition]) -> DataFrame:
        """Repartition rows by table partition, splitting large partitions into shards.

        A series on the ten-minute grid stays in one file; a much higher-frequency series is spread across shards.
        Shards are assigned to tasks round-robin, largest first, as hashing would put several large ones in one task.
        """
        target_tasks = TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism
        rows_per_task = min(
            max(row_counts.total() / target_tasks, FEWEST_TASK_ROWS), MOST_TASK_ROWS
        )
        # The few partitions that collide on an index in these lists are sharded and assigned together.
        sizes = [0] * (4 * len(row_counts))
        for partition, count in row_counts.items():
            sizes[partition.number % len(sizes)] += count
        shard_counts = [math.ceil(size / rows_per_task) for size in sizes]
        offsets = [0] * len(sizes)
        total_shards = 0
        for index in sorted(
            range(len(sizes)), key=lambda i: -sizes[i] / max(shard_counts[i], 1)
        ):
            offsets[index], total_shards = (
                total_shards,
                total_shards + shard_counts[index],
            )
        series_cols = [name for name in self.sort_by if name != self.time_column]
        num_shards = greatest(_lookup_by_partition(shard_counts), lit(1))
        salt = pmod(
            xxhash64(
                *series_cols, clock.offset_in_slot(self.time_column, clock.READING_STEP)
            ),
            num_shards,
        )
        shard = (_lookup_by_partition(offsets) + salt).cast("int")
        num_tasks = min(
            total_shards,
            max(target_tasks, math.ceil(2 * row_counts.total() / MOST_TASK_ROWS)),
        )
        sharded_df = (
            self._with_partition(rows)
            .withColumn("shard", shard)
            .repartitionById(num_tasks, col("shard"))
        )
        # Numbers sort and copy faster than strings, and give the same directory name unless the year needs padding.
        to_period = (
            clock.period_digits if min(row_counts).day.year >= 1000 else clock.period_of
        )
        return sharded_df.withColumn("period", to_period(col("day")))

    def _rebalanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance so that a day of daily values goes to one task and a high-volume day is split across many."""
        time_bucket = (
            col("day")
            if self._is_dated(rows)
            else clock.slot_index(self.time_column, clock.HOUR)
        )
        rebalanced_df = (
            self._with_partition(rows)
            .withColumn("moment", time_bucket)
            .hint("rebalance", "moment")
        )
        return rebalanced_df.withColumn("period", clock.period_of(col("day")))

    def _replace(self, rows: DataFrame) -> None:
        self._restore_interrupted_write()
        odd_version_periods = [
            period for period, version in self.month_editions().items() if version % 2
        ]
        edition = col("period").cast("string").isin(odd_version_periods)
        self._write(
            rows.withColumn("edition", edition), self.path, self._levels, "dynamic"
        )

    def _write(
        self,
        rows: DataFrame,
        folder: str,
        partition_cols: Sequence[str],
        overwrite_mode: str,
    ) -> None:
        schema = self._schema_with(dict(rows.dtypes)["period"])
        df = conform_to_schema(rows, f"{schema}, shard INT").drop(
            *{"period", "edition", "day", "hour"}.difference(partition_cols)
        )
        # Add missing columns after sorting, since a null takes as much space in the sort as a number.
        missing_cols = {
            name: lit(None).cast(dtype)
            for name, dtype in df.dtypes
            if name not in rows.columns
        }
        # Each task has one shard of a partition, so sorting by shard keeps file order and lets a merge reuse its sort.
        shard_cols = [] if "shard" in missing_cols else ["shard"]
        (
            df.drop(*missing_cols)
            .sortWithinPartitions(*partition_cols, *shard_cols, *self.sort_by)
            .select(
                *(
                    missing_cols[name].alias(name) if name in missing_cols else name
                    for name in df.columns
                )
            )
            .drop("shard")
            .write.option("partitionOverwriteMode", overwrite_mode)
            .parquet(folder, mode="overwrite", partitionBy=list(partition_cols))
        )

    def _clear(self, folder: str, *subpartition_cols: str) -> None:
        self._write(
            empty_dataframe(self.spark, self._full_schema),
            folder,
            subpartition_cols,
            "static",
        )
