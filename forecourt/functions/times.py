"""Date arithmetic on timezone-naive UTC timestamps, independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, extract, lit, make_dt_interval, trunc


def utc_now() -> Column:
    """Return the current UTC time as a literal, so every step of a job uses the same value."""
    return timestamp_literal(datetime.now(UTC).replace(tzinfo=None))


def timestamp_literal(value: date) -> Column:
    return lit(value.isoformat()).cast("timestamp_ntz")


def week_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return trunc(col(timestamp_col).cast("date"), "week")


def month_start(timestamp_col: str) -> Column:
    return trunc(col(timestamp_col).cast("date"), "month")


def hours_interval(hours: int) -> Column:
    """Return an interval that can be compared with the difference between two timestamps."""
    return make_dt_interval(hours=lit(hours))


def full_days_between(start: Column, end: Column) -> Column:
    """Count the complete 24-hour periods from ``start`` to ``end``."""
    return extract(lit("DAY"), end - start)
