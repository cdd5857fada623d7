"""UTC date and time helpers. They use epoch arithmetic, so results do not depend on the session time zone."""

import re
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, expr, lit, timestamp_micros, when

MS_PER_SECOND = 1_000
MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000

# Valid range for device timestamps: 2000-01-01 (inclusive) to 2100-01-01 (exclusive).
PLAUSIBLE_MS = range(946_684_800_000, 4_102_444_800_000)

# yyyy-MM-dd, excluding year 0000, which databases use as a sentinel for a missing date.
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def as_date(value: date | str) -> date:
    """Validate and parse a date parameter. Strings must be valid dates formatted exactly as yyyy-MM-dd."""
    if not re.fullmatch(DATE_PATTERN, str(value)):
        raise ValueError(f"expected a date as yyyy-MM-dd, got {value!r}")
    return date.fromisoformat(str(value))


def midnight(day: date | str) -> datetime:
    """Return the start of ``day`` in UTC."""
    return datetime.combine(as_date(day), time(), UTC)


def midnight_millis(day: date | str) -> int:
    """Return the start of ``day`` in UTC as epoch milliseconds."""
    return int(midnight(day).timestamp()) * MS_PER_SECOND


def timestamp_literal(micros: int | None) -> Column:
    """Convert epoch microseconds to a timestamp literal.

    Timestamps pass through Python as integers because local times are ambiguous when DST ends.
    """
    return timestamp_micros(lit(micros).cast("bigint"))


def is_plausible(millis: str) -> Column:
    """Check whether epoch milliseconds fall in the years 2000 to 2099. Return false for null."""
    return expr(
        f"{millis} IS NOT NULL AND {millis} >= {PLAUSIBLE_MS.start} AND {millis} < {PLAUSIBLE_MS.stop}"
    )


def date_of(millis: str) -> Column:
    """Convert epoch milliseconds to a date."""
    return expr(
        f"date_from_unix_date(try_cast(({millis} - pmod({millis}, {MS_PER_DAY})) div {MS_PER_DAY} AS int))"
    )


def hour_of(millis: str) -> Column:
    """Extract the hour from epoch milliseconds as a two-digit string."""
    return _format_time_part(millis, MS_PER_HOUR, MS_PER_DAY)


def minute_of(millis: str) -> Column:
    """Extract the minute from epoch milliseconds as a two-digit string."""
    return _format_time_part(millis, MS_PER_MINUTE, MS_PER_HOUR)


def second_of(millis: str) -> Column:
    """Extract the second from epoch milliseconds as a two-digit string."""
    return _format_time_part(millis, MS_PER_SECOND, MS_PER_MINUTE)


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_of(f"unix_millis({timestamp})")


def format_utc_time(timestamp: str) -> Column:
    """Format a timestamp's time of day as HH:mm:ss."""
    millis = f"unix_millis({timestamp})"
    return concat(
        hour_of(millis), lit(":"), minute_of(millis), lit(":"), second_of(millis)
    )


def format_utc_timestamp(timestamp: str) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss, the format used in messages."""
    return concat(
        utc_date(timestamp).cast("string"), lit(" "), format_utc_time(timestamp)
    )


def interval_start(timestamp: str, seconds: int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned interval."""
    return expr(
        f"timestamp_seconds(unix_seconds({timestamp}) - pmod(unix_seconds({timestamp}), {seconds}))"
    )


def parse_date_strict(text: str) -> Column:
    """Parse a date string; return null unless it is valid and formatted exactly as yyyy-MM-dd."""
    return expr(rf"try_cast(regexp_substr({text}, r'\A{DATE_PATTERN}\z') AS date)")


def day_label(date_col: str, day: date) -> Column:
    """Return 'today' for ``day``, 'yesterday' for the previous day and null for any other date."""
    return when(col(date_col) == day, "today").when(
        col(date_col) == day - timedelta(1), "yesterday"
    )


def _format_time_part(millis: str, unit_ms: int, period_ms: int) -> Column:
    return expr(
        f"lpad(cast(pmod({millis}, {period_ms}) div {unit_ms} AS string), 2, '0')"
    )
