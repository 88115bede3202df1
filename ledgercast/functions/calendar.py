"""Date and timestamp helpers. Months are keyed by month end; timestamps are NTZ and ignore the session time zone."""

from datetime import UTC, datetime, timedelta

from ledgercast.functions.sql import literal, sql_literals

# User-facing month abbreviations, starting with January.
MONTH_NAMES = (
    "jan",
    "fev",
    "mar",
    "abr",
    "mai",
    "jun",
    "jul",
    "ago",
    "set",
    "out",
    "nov",
    "dez",
)


def month_end_offset(date: str, months: int | str) -> str:
    """Return the last day of the month ``months`` months after ``date``."""
    return f"last_day(add_months({date}, {months}))"


def calendar_months_between(start: str, end: str) -> str:
    """Count the calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return f"((year({end}) - year({start})) * 12 + month({end}) - month({start}))"


def month_label(date: str) -> str:
    """Format a date as a month label such as ``dez/1998``."""
    return f"concat(elt(month({date}), {sql_literals(MONTH_NAMES)}), '/', string(year({date})))"


def tumbling_window(timestamp: str, duration: timedelta) -> str:
    """Return the timestamp's epoch-aligned window (``start``, ``end``). Rows with a null timestamp are dropped."""
    return (
        f"window({timestamp}, '{duration // timedelta(microseconds=1)} microseconds')"
    )


def seconds_between(start: str, end: str) -> str:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return f"double(CAST({end} - {start} AS decimal(20, 6)))"


def epoch_seconds(timestamp: str) -> str:
    """Convert a UTC timestamp to seconds since the Unix epoch."""
    return seconds_between(literal(datetime(1970, 1, 1)), timestamp)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)
