"""Date and time arithmetic on ``TIMESTAMP_NTZ`` values.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These functions avoid that conversion.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokehouse.functions.parsing import TIME_PATTERN

MICROS_PER_DAY = 86_400_000_000


def parse_moment(moment: str | datetime) -> datetime:
    """Parse a job parameter as a naive datetime, allowing a ``T`` separator and trailing ``Z``."""
    if isinstance(moment, str):
        if not re.fullmatch(TIME_PATTERN, moment.strip()):
            raise ValueError(f"Cannot read {moment!r} as yyyy-MM-dd HH:mm:ss.")
        moment = datetime.fromisoformat(moment.strip())
    return moment.replace(tzinfo=None)


def epoch_millis(moment: datetime) -> int:
    """Convert a naive datetime to milliseconds since the Unix epoch."""
    return (moment - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def timestamp_ntz_literal(moment: datetime | None) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal; ``lit`` would apply the system time zone."""
    if moment is None:
        return F.expr("CAST(NULL AS TIMESTAMP_NTZ)")
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'")


def add_duration(time: str, duration: timedelta) -> Column:
    """Add ``duration``, which may be negative, to ``time``."""
    return F.expr(
        f"{time} + INTERVAL {duration // timedelta(microseconds=1)} MICROSECOND"
    )


def hour_start(time: str) -> Column:
    """Truncate ``time`` to the hour."""
    return F.expr(
        f"CAST(date({time}) AS TIMESTAMP_NTZ) + hour({time}) * INTERVAL 1 HOUR"
    )


def micros_of_day(time: str) -> Column:
    """Return the number of microseconds since midnight."""
    return F.expr(
        f"CAST(({time} - CAST(date({time}) AS TIMESTAMP_NTZ)) * 1000000 AS BIGINT)"
    )


def millis_between(start: str, end: str) -> Column:
    """Return ``end`` minus ``start`` in milliseconds, truncated toward zero."""
    return F.expr(f"CAST(CAST({end} - {start} AS DECIMAL(20, 6)) * 1000 AS BIGINT)")


def minute_diff(start: str, end: str) -> Column:
    """Return the signed number of minute boundaries crossed: 10:00:59 to 10:01:00 is 1."""
    return F.expr(
        f"datediff(date({end}), date({start})) * 1440"
        f" + (hour({end}) - hour({start})) * 60 + minute({end}) - minute({start})"
    )


def month_key(time: str) -> Column:
    """Format a date or timestamp as ``yyyyMM``."""
    return F.expr(f"substring(replace(string(date({time})), '-'), 1, 6)")


def date_key(time: str) -> Column:
    """Format a date or timestamp as ``yyyyMMdd``."""
    return F.expr(f"replace(string(date({time})), '-')")


def second_key(time: str) -> Column:
    """Format a timestamp as ``yyyyMMddHHmmss``."""
    return F.expr(
        f"replace(replace(replace(substring(string({time}), 1, 19), '-'), ' '), ':')"
    )


def date_of_key(key: str) -> Column:
    """Convert a ``yyyyMMdd`` key to a date."""
    year, month, day = (
        f"int(substring({key}, {span}))" for span in ("1, 4", "5, 2", "7, 2")
    )
    return F.expr(f"make_date({year}, {month}, {day})")


def duration_minutes(seconds: str) -> Column:
    """Convert seconds to whole minutes, truncating toward zero: 659 seconds is 10."""
    return F.expr(f"CAST({seconds} DIV 60 AS INT)")


def duration_clock(seconds: str) -> Column:
    """Format seconds as ``HH:mm:ss`` modulo 24 hours; negative values also wrap around."""
    seconds_of_day = f"pmod({seconds}, 86400)"
    parts = (
        f"{seconds_of_day} DIV 3600",
        f"{seconds_of_day} DIV 60 % 60",
        f"{seconds_of_day} % 60",
    )
    return F.expr(" || ':' || ".join(f"lpad(string({part}), 2, '0')" for part in parts))


def age_at_event(time: str, birth_year: str) -> Column:
    """Return the event year minus the birth year, without range validation."""
    return F.expr(f"year({time}) - CAST({birth_year} AS BIGINT)")
