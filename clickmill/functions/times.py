"""Time arithmetic in UTC. All calculations are epoch-based and independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

_LOCAL_TIME = r"(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
_ZONE = r"(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def format_duration(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for windows, watermarks and triggers."""
    return f"{duration // SECOND} seconds"


def start_of_utc_day(timestamp: datetime) -> datetime:
    """Truncate ``timestamp`` to the start of its UTC day."""
    return timestamp.astimezone(timezone.utc).replace(
        hour=0, minute=0, second=0, microsecond=0
    )


def period_number(column: str, interval: timedelta) -> Column:
    """Return the number of whole periods of length ``interval`` between the epoch and the timestamp."""
    return F.floor(F.unix_seconds(column) / (interval // SECOND))


def period_start(column: str, interval: timedelta) -> Column:
    """Truncate the timestamp to the start of its epoch-aligned period."""
    return F.timestamp_seconds(period_number(column, interval) * (interval // SECOND))


def utc_date(column: str) -> Column:
    return F.date_from_unix_date(period_number(column, DAY).cast("int"))


def utc_month(column: str) -> Column:
    """Format the timestamp's UTC month as ``YYYY_MM``."""
    return F.date_format(utc_date(column), "yyyy_MM")


def utc_hour(column: str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(period_number(column, HOUR), F.lit(24))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds, including the fractional part."""
    return micros_between(start, end) / 1e6


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds, rounded down."""
    return F.unix_seconds(F.timestamp_micros(micros_between(start, end)))


def format_iso(column: str) -> Column:
    """Format the timestamp as ``YYYY-MM-DDTHH:MM:SS.ffffff+00:00``."""
    micros_of_day = f"pmod(unix_micros({column}), {to_micros(DAY)})"
    time_of_day = F.expr(f"""concat(
        lpad({micros_of_day} div {to_micros(HOUR)}, 2, '0'), ':',
        lpad({micros_of_day} div {to_micros(MINUTE)} % 60, 2, '0'), ':',
        lpad({micros_of_day} div {to_micros(SECOND)} % 60, 2, '0'), '.',
        lpad({micros_of_day} % {to_micros(SECOND)}, 6, '0'))""")
    return F.concat(
        utc_date(column).cast("string"), F.lit("T"), time_of_day, F.lit("+00:00")
    )


def parse_iso(column: str) -> Column:
    """Parse a full ISO 8601 timestamp, or return null if invalid. Values without an offset are treated as UTC.

    The regex check is needed because Spark's cast also accepts partial values such as ``2024``.
    """
    sign = f"substr({column}, -6, 1)"
    hours, minutes = (
        f"try_cast({sign} || substr({column}, {position}, 2) AS int)"
        for position in (-5, -2)
    )
    return F.expr(rf"""CASE
        WHEN NOT {column} RLIKE r'\A{_LOCAL_TIME}{_ZONE}\z' THEN NULL
        WHEN {sign} IN ('+', '-') THEN
            try_cast(left({column}, length({column}) - 6) || 'Z' AS timestamp)
            - make_interval(0, 0, 0, 0, {hours}, {minutes})
        ELSE try_cast(trim(TRAILING 'Z' FROM {column}) || 'Z' AS timestamp)
    END""")
