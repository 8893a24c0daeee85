"""Column expressions for timestamps, all independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    from_utc_timestamp,
    lit,
    pmod,
    regexp_extract,
    substring,
    timestamp_micros,
    trim,
    trunc,
    unix_date,
    unix_micros,
    when,
)

from tallygate.functions import ColumnOrName, to_column

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# A cast alone would also accept year-only and time-only strings.
_ISO_TIMESTAMP_PATTERN = (
    r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
    r"(?:Z|[+-](?:0[0-9]|1[0-5]):[0-5][0-9])? *\z"
)

# A date with an optional time and an optional zone, as exported by databases and spreadsheets.
_EXPORTED_TIMESTAMP_PATTERN = (
    r"\A *((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]((?:[01]?[0-9]|2[0-3]):[0-5][0-9])(:[0-5][0-9](?:\.[0-9]{1,6})?)?)? ?"
    r"(Z|UTC|GMT|[+-](?:0[0-9]|1[0-5])(?::?[0-5][0-9])?|[A-Z][a-z]+/[A-Za-z_/-]+)? *\z"
)


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC on the given date."""
    return datetime.combine(day, time(), UTC)


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def _floor_div_duration(microseconds: Column, duration: timedelta) -> Column:
    divisor = lit(to_microseconds(duration))
    return call_function("div", microseconds - pmod(microseconds, divisor), divisor)


def period_number(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the index, counted from the epoch, of the fixed-length period containing a timestamp."""
    return _floor_div_duration(unix_micros(timestamp), duration)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end - start` in whole seconds, rounded toward negative infinity."""
    return _floor_div_duration(unix_micros(end) - unix_micros(start), SECOND)


def add_duration(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Add elapsed time to a timestamp. Unlike adding an interval, this is unaffected by DST."""
    return timestamp_micros(unix_micros(timestamp) + to_microseconds(duration))


def calendar_day(timestamp: ColumnOrName, time_zone: str | None = None) -> Column:
    """Return the date of a timestamp in the given time zone (UTC by default)."""
    local_ts = (
        timestamp if time_zone is None else from_utc_timestamp(timestamp, time_zone)
    )
    return date_from_unix_date(period_number(local_ts, DAY).cast("int"))


def calendar_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(calendar_day(timestamp), "month")


def hour_of_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp (0 to 23)."""
    return pmod(period_number(timestamp, HOUR), lit(24))


def day_start(day: ColumnOrName) -> Column:
    """Convert a date column to a timestamp at midnight UTC."""
    return timestamp_micros(unix_date(day) * to_microseconds(DAY))


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""
    trimmed = trim(text)
    has_offset = trimmed.endswith("Z") | substring(trimmed, -6, 1).isin("+", "-")
    with_offset = when(has_offset, trimmed).otherwise(concat(trimmed, lit("Z")))
    return when(
        to_column(text).rlike(_ISO_TIMESTAMP_PATTERN), with_offset.try_cast("timestamp")
    )


def parse_exported_instant(text: ColumnOrName) -> Column:
    """Parse a timestamp like `parse_instant`, but allow the seconds or entire time to be omitted.

    The zone may also follow a space, and be `UTC`, `+01`, `+0530` or a name like `Europe/Paris`.
    """

    def extract(group: int, default: str) -> Column:
        value = regexp_extract(text, _EXPORTED_TIMESTAMP_PATTERN, group)
        return when(value != "", value).otherwise(default)

    parts = [
        extract(1, "no date"),
        lit("T"),
        extract(2, "00:00"),
        extract(3, ":00"),
        extract(4, "Z"),
    ]
    return concat(*parts).try_cast("timestamp")
