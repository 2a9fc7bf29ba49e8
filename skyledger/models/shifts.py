"""Detect persistent level shifts in a series relative to its neighbours, and compute their corrections.

All points are aggregated to hourly medians. An hour's `offset` is its deviation from the neighbouring
stations. Change points in the daily offset split a series into segments, and the segment that agrees
best with the neighbours is used as the baseline.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    max_by,
    median,
    min_by,
    percentile,
    regr_slope,
    signum,
    sort_array,
    sqrt,
    struct,
    timestamp_micros,
    when,
    zeroifnull,
)

from skyledger.functions import clock
from skyledger.functions.numbers import small_group_median, sorted_median
from skyledger.models.neighbours import with_neighbours
from skyledger.operators.rows import (
    exact_median,
    first_per_key,
    last_per_key,
    union_all,
)
from skyledger.operators.snapshots import StationLists
from skyledger.operators.spatial import with_location
from skyledger.parallel import run_concurrently
from skyledger.schemas import (
    FAILED_SENSOR_VALUE,
    FILE_ORDER,
    HUMIDITY,
    PRESSURE,
    SERIES_KEY,
    TEMPERATURE,
)
from skyledger.scratch import materialize

# Minimum step that counts as a shift, for each element that allows an additive correction: °C, % and hPa.
MIN_SHIFTS = {TEMPERATURE: 3.0, HUMIDITY: 6.0, PRESSURE: 3.0}
DAYS_COMPARED = 7
# Local weather can make a station deviate for hours, so a step with fewer hours on either side must be larger.
MIN_EVIDENCE_HOURS = 48

_SEGMENT = [*SERIES_KEY, "segment"]


def _hourly_levels(points: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each series' hourly `median` and `level`, the median minus the element's fitted elevation trend.

    An hour without points is filled from the next hour, or else the previous one, so that stations which
    log at different hours can be compared. `is_own` is false for filled hours.
    """
    medians = exact_median(
        points.withColumn("hour", clock.slot_index("ts", clock.HOUR)),
        [*SERIES_KEY, "hour"],
        "value",
    )
    exploded = medians.withColumn("away", explode(lit([-1, 0, 1]))).withColumn(
        "hour", col("hour") + col("away")
    )
    fill_candidates = [
        F.max(when(col("away") == lag, col("median"))) for lag in (0, 1, -1)
    ]
    filled = exploded.groupBy(*SERIES_KEY, "hour").agg(
        coalesce(*fill_candidates).alias("median"),
        fill_candidates[0].isNotNull().alias("is_own"),
    )
    hourly_medians = materialize(
        with_location(filled, stations).drop("position"), "hourly-medians"
    )
    trends = (
        hourly_medians.groupBy("measurement")
        .agg(zeroifnull(regr_slope("median", "elevation")))
        .collect()
    )
    slope = _by_measurement(dict(trends))
    return hourly_medians.withColumn("level", col("median") - slope * col("elevation"))


def _by_measurement(values: Mapping[str, float]) -> Column:
    cases = (when(col("measurement") == name, value) for name, value in values.items())
    return coalesce(*cases, lit(None).cast("double"))


def _hourly_offsets(levels: DataFrame, measurement: str) -> DataFrame:
    """Compute hourly offsets, removing each neighbour's median `bias` so that its outage causes no false step."""
    difference = col("level") - col("neighbour_level")
    differences = collect_list(difference).over(Window.partitionBy("field", "hour"))
    offsets = (
        with_neighbours(levels.filter(col("measurement") == measurement))
        .filter("is_own")
        .repartition("field")
        .withColumn("plain", sorted_median(sort_array(differences)))
        .withColumn(
            "bias",
            median(difference - col("plain")).over(
                Window.partitionBy("field", "neighbour_id")
            ),
        )
        .groupBy(*SERIES_KEY, "hour", "median")
        .agg(small_group_median(difference - col("bias")).alias("offset"))
        .withColumn("day", clock.utc_day(timestamp_micros(col("hour") * clock.HOUR)))
    )
    return materialize(offsets, "hourly-offsets")


def _split_at_shifts(hourly_offsets: DataFrame, min_shift: Column) -> DataFrame:
    """Split each series into segments at its shifts, with each segment's median offset as `level`.

    A shift is a local maximum of the step in mean offset between the days before and after. It must also separate
    the two days on either side, so that a single outlier day is ignored. Days are weighted by their hour count.
    """
    day_window = Window.partitionBy(*SERIES_KEY).orderBy("day")
    offset, step = col("offset"), col("step")
    before = day_window.rowsBetween(-DAYS_COMPARED, -1)
    after = day_window.rowsBetween(0, DAYS_COMPARED - 1)
    evidence = least(
        F.sum("n_hours").over(before),
        F.sum("n_hours").over(after),
        lit(MIN_EVIDENCE_HOURS),
    )

    def mean(window: WindowSpec) -> Column:
        return F.sum(offset * col("n_hours")).over(window) / F.sum("n_hours").over(
            window
        )

    two_before, one_before, one_after = (
        lead(offset, n).over(day_window) for n in (-2, -1, 1)
    )
    rise = least(offset, one_after) - greatest(two_before, one_before)
    fall = least(two_before, one_before) - greatest(offset, one_after)
    is_step = (
        two_before.isNotNull()
        & one_after.isNotNull()
        & (greatest(rise, fall) >= min_shift / 2)
    )
    is_local_max = max_by("day", step).over(day_window.rowsBetween(-2, 2)) == col("day")
    is_boundary_day = bool_or("shifts").over(day_window.rowsBetween(0, 1))
    return (
        hourly_offsets.groupBy(*SERIES_KEY, "day")
        .agg(small_group_median(offset).alias("offset"), count("*").alias("n_hours"))
        .withColumn(
            "step",
            when(
                is_step,
                F.abs(mean(after) - mean(before)) * sqrt(evidence / MIN_EVIDENCE_HOURS),
            ),
        )
        .withColumn("shifts", (step >= min_shift) & is_local_max)
        .withColumn("segment", count_if("shifts").over(day_window))
        # Days adjacent to a step may mix both levels, so give them minimal weight.
        .withColumn("weight", when(is_boundary_day, 1).otherwise(col("n_hours")))
        .groupBy(*_SEGMENT)
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("n_days"),
            percentile("offset", 0.5, col("weight")).alias("level"),
        )
    )


def _level_changes(segments: DataFrame, min_shift: Column) -> DataFrame:
    """Return each level change with its candidate onset `days` and the `correction` that applies after it.

    Daily aggregates cannot reveal a step on a series' first or last day. A series that begins or ends off its
    baseline therefore also gets a change from or back to the baseline, which its points must confirm.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    ordered_window = series_window.orderBy("segment")
    baseline = col("baseline")
    level = col("level")
    segments = segments.withColumn(
        "baseline", min_by(level, struct(F.abs(level), "segment")).over(series_window)
    )
    segments = segments.withColumns(
        {
            "level_before": coalesce(F.lag(level).over(ordered_window), baseline),
            "days": array_compact(
                array(F.lag("last_day").over(ordered_window), "first_day")
            ),
            "is_last": lead("segment").over(ordered_window).isNull(),
        }
    )
    is_off_baseline = F.abs(baseline - level) >= min_shift / 2
    recoveries = segments.filter(col("is_last") & is_off_baseline).withColumns(
        {
            "segment": col("segment") + 1,
            "level_before": level,
            "level": baseline,
            "days": array(date_sub("last_day", 1), "last_day"),
            "n_days": lit(0),
        }
    )
    changes = segments.filter((col("segment") > 0) | is_off_baseline).unionByName(
        recoveries
    )
    return changes.withColumn(
        "correction", when(is_off_baseline, baseline - level).otherwise(0.0)
    )


def _with_onset(
    changes: DataFrame, hourly_offsets: DataFrame, points: DataFrame
) -> DataFrame:
    """Add `shift_start`: the timestamp that best separates points near the old level from those near the new one."""
    offset = col("offset") + col("value") - col("median")
    vote = signum(F.abs(offset - col("level_before")) - F.abs(offset - col("level")))
    candidates = (
        changes.withColumn("day", explode("days"))
        .join(hourly_offsets, [*SERIES_KEY, "day"])
        .join(
            points.withColumn("hour", clock.slot_index("ts", clock.HOUR)),
            [*SERIES_KEY, "hour"],
        )
        .withColumn(
            "votes", F.sum(vote).over(Window.partitionBy(*_SEGMENT).orderBy(desc("ts")))
        )
        .filter((col("n_days") > 0) | (col("votes") > 0))
    )
    return last_per_key(candidates, _SEGMENT, ["votes", "ts"]).withColumnRenamed(
        "ts", "shift_start"
    )


def _site_changes(snapshots: StationLists) -> DataFrame:
    """Return the snapshot months just before and after a field was relocated or reassigned to another station."""
    site = struct("wsi", "x", "y", "elevation").alias("site")
    field_sites = snapshots.stations.select(
        col("gh_id").alias("field"), "period", site, *FILE_ORDER
    )
    period_window = Window.partitionBy("field").orderBy("period")
    return (
        first_per_key(
            field_sites.dropna(subset="field"), ["field", "period"], FILE_ORDER
        )
        .withColumns(
            {
                "old_site": F.lag("site").over(period_window),
                "old_period": F.lag("period").over(period_window),
            }
        )
        .filter(col("site") != col("old_site"))
        .select("field", explode(array("old_period", "period")).alias("period"))
        .distinct()
    )


def find_shifts(
    points: DataFrame,
    stations: DataFrame,
    snapshots: StationLists,
    min_shifts: Mapping[str, float] = MIN_SHIFTS,
) -> DataFrame:
    """Return one row per level shift, with its start, the next shift's start, its size and the `correction` to add.

    A sensor that is biased from the start has a shift at its first point, and a repair is a shift whose
    correction is 0. `cause` is `site_change` if the snapshots show a relocation or reassignment at the time,
    and `sensor` otherwise.
    """
    is_usable = col("measurement").isin(*min_shifts) & (
        col("value") != FAILED_SENSOR_VALUE
    )
    points = points.filter(is_usable).select(*SERIES_KEY, "ts", "value")
    min_shift = _by_measurement(min_shifts)
    levels = _hourly_levels(points, stations)
    offset_dfs = run_concurrently(
        points.sparkSession,
        *(partial(_hourly_offsets, levels, name) for name in min_shifts)
    )
    hourly_offsets = union_all(*offset_dfs)
    changes = materialize(
        _level_changes(_split_at_shifts(hourly_offsets, min_shift), min_shift),
        "level-changes",
    )
    return (
        _with_onset(changes, hourly_offsets, points)
        .withColumns(
            {
                "shift_end": lead("shift_start").over(
                    Window.partitionBy(*SERIES_KEY).orderBy("segment")
                ),
                "shift": col("level") - col("level_before"),
                "period": clock.period_of(clock.utc_day("shift_start")),
            }
        )
        .join(
            _site_changes(snapshots).withColumn("cause", lit("site_change")),
            ["field", "period"],
            "left",
        )
        .fillna("sensor", ["cause"])
        .select(
            *SERIES_KEY,
            "shift_start",
            "shift_end",
            "n_days",
            "shift",
            "correction",
            "cause"
        )
    )


def apply_corrections(points: DataFrame, shifts: DataFrame) -> DataFrame:
    """Add the corrections from `find_shifts` to the point values."""
    shifts = materialize(shifts.select(struct("*").alias("shift")), "shifts")
    join_condition = (
        (col("field") == col("shift.field"))
        & (col("measurement") == col("shift.measurement"))
        & (col("value") != FAILED_SENSOR_VALUE)
        & (col("ts") >= col("shift.shift_start"))
        & (col("shift.shift_end").isNull() | (col("ts") < col("shift.shift_end")))
    )
    corrected = col("value") + zeroifnull("shift.correction")
    return (
        points.join(shifts, join_condition, "left")
        .withColumn("value", corrected)
        .select(*points.columns)
    )
