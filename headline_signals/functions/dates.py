"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_from_unix_date,
    floor,
    hour,
    lit,
    minute,
    second,
    timestamp_add,
    unix_date,
    when,
)

SECONDS_PER_DAY = 86_400
EXCHANGE_TIMEZONE = "America/New_York"
MARKET_CLOSE_HOUR = 16

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def to_utc_date(epoch: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null if out of range."""
    return date_from_unix_date(floor(epoch / SECONDS_PER_DAY).try_cast("int"))


def to_midnight_epoch(date: Column) -> Column:
    """Convert a date to epoch seconds at midnight UTC."""
    return unix_date(date).cast("long") * SECONDS_PER_DAY


def to_epoch_seconds(ts: Column) -> Column:
    """Convert a timezone-naive UTC timestamp to whole epoch seconds."""
    return (
        to_midnight_epoch(ts.cast("date"))
        + hour(ts) * 3600
        + minute(ts) * 60
        + second(ts)
    )


def lookback_bounds(fetched_at: Column, days: int) -> tuple[Column, Column]:
    """Return the ``[start, end)`` range, in epoch seconds, covering the fetch date and the ``days`` days before it."""
    fetch_midnight = to_midnight_epoch(fetched_at.cast("date"))
    return fetch_midnight - days * SECONDS_PER_DAY, fetch_midnight + SECONDS_PER_DAY


def is_in_lookback(epoch: Column, fetched_at: Column, days: int) -> Column:
    """Check whether the UTC date of ``epoch`` is 0 to ``days`` days before the fetch date."""
    start, end = lookback_bounds(fetched_at, days)
    return (epoch >= start) & (epoch < end)


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null for other formats and invalid dates."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def next_market_close_date(epoch: Column) -> Column:
    """Return the first calendar date whose market close time is strictly after ``epoch``."""
    utc_ts = timestamp_add("SECOND", epoch, lit("1970-01-01").cast("timestamp_ntz"))
    exchange_ts = convert_timezone(lit("UTC"), lit(EXCHANGE_TIMEZONE), utc_ts)
    return timestamp_add("HOUR", lit(24 - MARKET_CLOSE_HOUR), exchange_ts).cast("date")
