"""Date and time arithmetic on `timestamp_ntz` values. Results are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierline.functions.columns import ColumnOrName, to_column

# Durations in seconds.
SECOND = 1
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
MICROS_PER_SECOND = 1_000_000


def timestamp_ntz_lit(value: datetime | None) -> Column:
    """Create a `timestamp_ntz` literal. Plain `lit` would apply the system time zone."""
    return F.lit(value and value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_of(ts: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return to_column(ts).cast("date")


def start_of_day(day: ColumnOrName) -> Column:
    """Return midnight at the start of a date."""
    return to_column(day).cast("timestamp_ntz")


def start_of_month(ts: ColumnOrName) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(date_of(ts), "month")


def plus_days(ts: ColumnOrName, days: int | Column) -> Column:
    """Add 24-hour days to a timestamp."""
    return to_column(ts) + F.make_dt_interval(F.lit(days))


def plus_months(ts: ColumnOrName, months: int) -> Column:
    """Add calendar months, keeping the time of day and clamping to the end of the month."""
    return to_column(ts) + F.make_ym_interval(F.lit(0), F.lit(months))


def calendar_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the calendar days from `start` to `end`: 23:59 to 00:01 is one day."""
    return F.datediff(date_of(end), date_of(start))


def _interval_since_origin(ts: ColumnOrName) -> Column:
    return to_column(ts) - timestamp_ntz_lit(datetime.min)


def time_bucket(ts: ColumnOrName, seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing `ts`. Indexes increase with time."""
    return F.floor(_interval_since_origin(ts).cast("long") / seconds)


def to_micros(ts: ColumnOrName) -> Column:
    """Convert to microseconds since 0001-01-01, for exact differences between timestamps."""
    return (_interval_since_origin(ts).cast("decimal(18,6)") * MICROS_PER_SECOND).cast(
        "long"
    )
