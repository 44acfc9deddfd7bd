"""Strict parsers from source strings to typed values. Invalid or overflowing input becomes null.

A plain cast is too lenient: it accepts bare dates, time zone offsets, exponents and ``NaN``.
Each parser therefore validates the format before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted input formats. Leading and trailing spaces are ignored.
TIME_PATTERN = r"\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,7})?Z?"
INTEGER_PATTERN = r"[+-]?\d++"
NUMBER_PATTERN = r"[+-]?\d++(?:\.\d++)?"

# Rejects year 0 and the last half millisecond of 9999, which would round up to year 10000.
_YEAR_IN_RANGE = r"(?!0000|9999-12-31.23:59:59\.999[5-9])"


def _parse_if_matches(text: str, pattern: str, value_expr: str) -> Column:
    return F.expr(
        rf"CASE WHEN {text} RLIKE r'^ *+{pattern} *+\z' THEN {value_expr} END"
    )


def _millis_round_up_condition(text: str) -> str:
    return f"substring(trim({text}), 24, 1) IN ('5', '6', '7', '8', '9')"


def read_time(text: str) -> Column:
    """Parse a ``TIMESTAMP_NTZ``, rounding half up to milliseconds. A trailing ``Z`` is ignored."""
    truncated = f"try_cast(substring(trim({text}), 1, 23) AS TIMESTAMP_NTZ)"
    rounded = f"IF({_millis_round_up_condition(text)}, {truncated} + INTERVAL 1 MILLISECOND, {truncated})"
    return _parse_if_matches(text, _YEAR_IN_RANGE + TIME_PATTERN, rounded)


def read_date(text: str) -> Column:
    """Return the date part of :func:`read_time`, at half the cost of parsing the timestamp."""
    rolls_over = (
        f"contains({text}, '23:59:59.999') AND {_millis_round_up_condition(text)}"
    )
    date_expr = f"date_add(try_cast({text} AS DATE), int({rolls_over}))"
    return _parse_if_matches(text, _YEAR_IN_RANGE + TIME_PATTERN, date_expr)


def read_int(text: str) -> Column:
    """Parse a 32-bit integer."""
    return _parse_if_matches(text, INTEGER_PATTERN, f"try_cast({text} AS INT)")


def read_long(text: str) -> Column:
    """Parse a 64-bit integer."""
    return _parse_if_matches(text, INTEGER_PATTERN, f"try_cast({text} AS BIGINT)")


def read_float_id(text: str) -> Column:
    """Parse a 64-bit id exported as a float, such as ``72.0``.

    Truncates toward zero without floating-point precision loss.
    """
    return _parse_if_matches(
        text, NUMBER_PATTERN, f"try_cast(substring_index({text}, '.', 1) AS BIGINT)"
    )


def read_double(text: str) -> Column:
    """Parse a finite double."""
    value_expr = f"try_cast({text} AS DOUBLE)"
    is_finite = f"octet_length({text}) < 300 OR abs({value_expr}) < double('Infinity')"
    return _parse_if_matches(
        text, NUMBER_PATTERN, f"IF({is_finite}, {value_expr}, NULL)"
    )


def read_coordinate(text: str) -> Column:
    """Parse degrees to six decimal places, with ties rounded away from zero."""
    return _parse_if_matches(text, NUMBER_PATTERN, f"try_cast({text} AS DECIMAL(9, 6))")


def read_text(text: str, width: int = 255) -> Column:
    """Truncate text to a column width of ``width`` characters; empty strings become null."""
    return F.expr(f"IF({text} = '', NULL, substring({text}, 1, {width}))")


def read_label(text: str, width: int = 50) -> Column:
    """Like :func:`read_text`, but also trim trailing spaces, which would split a report group."""
    return F.expr(f"nullif(rtrim(substring({text}, 1, {width})), '')")
