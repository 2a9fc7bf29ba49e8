"""UTC date and time arithmetic, and scheduling rules for the hourly and monthly loads."""

from calendar import monthrange
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    lpad,
    octet_length,
    pmod,
    replace,
    timestamp_micros,
    trunc,
    try_multiply,
    unix_micros,
    unix_seconds,
    when,
)

# Durations are integer microseconds, matching Spark's timestamp precision.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
READING_STEP = 10 * MINUTE

# An hourly run loads HH:00 to HH:50. The run in hour 2 on the 15th of each month also refreshes the catalog.
ADMISSION_WINDOW = 50 * MINUTE
REFRESH_DAY = 15
REFRESH_HOUR = 2

_ISO_INSTANT = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def parse_utc(text: Column) -> Column:
    """Parse a timestamp like `2024-01-15T10:00:00Z`, returning null for other formats and invalid dates."""
    return when(text.rlike(_ISO_INSTANT), text.try_cast("timestamp"))


def epoch_ns(ts: Column | str) -> Column:
    """Convert to epoch nanoseconds, returning null on 64-bit overflow (outside the years 1677 to 2262)."""
    return try_multiply(unix_micros(ts), lit(1000))


def elapsed(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def add_duration(ts: Column | str, duration: int) -> Column:
    """Add `duration` microseconds to `ts`."""
    return timestamp_micros(unix_micros(ts) + duration)


def slot_index(ts: Column | str, slot_duration: int) -> Column:
    """Return the index since the epoch of the time slot containing `ts`. Slots must span whole seconds."""
    return floor(unix_seconds(ts) / (slot_duration // SECOND))


def offset_in_slot(ts: Column | str, slot_duration: int) -> Column:
    """Return the offset of `ts` from the start of its time slot, in microseconds."""
    return pmod(unix_micros(ts), lit(slot_duration))


def hour_start(ts: Column | str) -> Column:
    """Truncate `ts` to the UTC hour."""
    return timestamp_micros(slot_index(ts, HOUR) * HOUR)


def hour_of_day(ts: Column | str) -> Column:
    """Return the UTC hour, 0 to 23."""
    return pmod(slot_index(ts, HOUR), lit(24)).cast("int")


def on_the_hour(ts: Column | str) -> Column:
    """Check whether `ts` is exactly HH:00:00."""
    return offset_in_slot(ts, HOUR) == 0


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of `ts`."""
    return date_from_unix_date(slot_index(ts, DAY).cast("int"))


def day_literal(day: date) -> Column:
    """Build a date literal. `lit` fails for years before 1000, which a station with an unset clock can report."""
    return lit(day.isoformat()).cast("date")


def period_digits(day: Column) -> Column:
    """Return a date's month as a `yyyyMM` integer."""
    return F.year(day) * 100 + F.month(day)


def period_of(day: Column) -> Column:
    """Format a date's month as `yyyyMM`."""
    digits = period_digits(day).cast("string")
    # Padding is slow, and only years without four digits need it.
    return when(octet_length(digits) == 6, digits).otherwise(lpad(digits, 6, "0"))


def day_stamp(day: Column) -> Column:
    """Format a date as `yyyyMMdd`."""
    return replace(day.cast("string"), lit("-"))


def previous_hour_bounds(as_of: Column | str) -> tuple[Column, Column]:
    """Return the inclusive start and end timestamps of the readings loaded by a run at `as_of`."""
    start = add_duration(hour_start(as_of), -HOUR)
    return start, add_duration(start, ADMISSION_WINDOW)


def feed_date(as_of: Column | str) -> Column:
    """Return the `yyyyMMdd` suffix of the files a run reads. Runs in hour 0 read the previous day's files."""
    return day_stamp(utc_day(add_duration(as_of, -HOUR)))


def previous_month(as_of: Column | str) -> Column:
    """Return the first day of the previous calendar month, relative to `as_of`."""
    return add_months(trunc(utc_day(as_of), "month"), -1)


def month_bounds(first_day: Column) -> tuple[Column, Column]:
    """Return the first and last second of a month as ISO 8601 strings."""
    return (
        concat(first_day.cast("string"), lit("T00:00:00Z")),
        concat(F.last_day(first_day).cast("string"), lit("T23:59:59Z")),
    )


def refresh_due(as_of: Column | str) -> Column:
    """Check whether a run at `as_of` should refresh the catalog before loading."""
    return (dayofmonth(utc_day(as_of)) == REFRESH_DAY) & (
        hour_of_day(as_of) == REFRESH_HOUR
    )


def as_utc(value: date) -> datetime:
    """Convert a date or datetime to a UTC datetime. Dates and naive datetimes are assumed to be UTC."""
    if not isinstance(value, datetime):
        return datetime(value.year, value.month, value.day, tzinfo=UTC)
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime. A collected timestamp would use the driver's time zone."""
    return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros)


def period_name(year: int, month: int) -> str:
    """Format a year and month as `yyyyMM`. Raises ValueError if either is invalid."""
    return date(year, month, 1).isoformat()[:7].replace("-", "")


def period_range(period: str) -> tuple[datetime, datetime]:
    """Return the inclusive start and exclusive end of a `yyyyMM` month."""
    start = datetime(int(period[:4]), int(period[4:]), 1, tzinfo=UTC)
    return start, (start + timedelta(days=31)).replace(day=1)


def days_of_period(period: str) -> list[date]:
    """List the dates in a `yyyyMM` month."""
    year, month = int(period[:4]), int(period[4:])
    return [date(year, month, day + 1) for day in range(monthrange(year, month)[1])]


def previous_period(as_of: date) -> str:
    """Return the previous month as `yyyyMM`, the period processed by a monthly job running at `as_of`."""
    last_day = as_utc(as_of).replace(day=1) - timedelta(days=1)
    return period_name(last_day.year, last_day.month)
