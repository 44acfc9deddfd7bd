"""Temporal joins between events and readings with the same keys and date.

Joining every event to every reading of its day and ranking the pairs is O(events * readings).
Instead, each reading's match intervals are derived from the adjacent readings. The intervals cover
the day without overlap, so a single join matches each event to one reading without ranking.
Events are never grouped or windowed, and skewed join keys can be split across tasks.

Null keys never match, and matches never cross midnight.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.names import quoted, quote_identifiers
from spokehouse.functions.times import MICROS_PER_DAY, micros_of_day
from spokehouse.operators.cleaning import all_not_null
from spokehouse.operators.joins import lookup_join

_LAST_MICROSECOND_OF_DAY = MICROS_PER_DAY - 1
_BUCKET_MICROS = MICROS_PER_DAY // 24

# SQL templates for the intervals derived from a reading at ``_at``, as (first microsecond, last
# microsecond, matched reading). ``_before`` and ``_after`` are the adjacent reading times, or null
# if there is none; greatest and least ignore nulls.
_MATCH_INTERVALS = {
    "earliest": (
        ("greatest(0, _before + {reach} + 1)", "_at - {reach} - 1", "_first"),
        (
            "greatest(0, _at - {reach}, _before + {reach} + 1)",
            "least({last}, _at + {reach})",
            "_own",
        ),
        ("_at + {reach} + 1", "IF(_after IS NULL, {last}, -1)", "_first"),
    ),
    "nearest": (
        (
            "greatest(0, (_before + _at) DIV 2 + 1)",
            "least({last}, (_at + _after) DIV 2)",
            "_own",
        ),
    ),
}


def _with_day_and_offset(
    df: DataFrame, time_column: str, offset_column: str
) -> DataFrame:
    day = F.expr(f"date({quoted(time_column)})")
    offset = micros_of_day(quoted(time_column))
    return df.withColumns({"_day": day, offset_column: offset})


def _to_micros(duration: timedelta) -> int:
    if duration < timedelta(0):
        raise ValueError("The tolerance cannot be negative.")
    return duration // timedelta(microseconds=1)


def temporal_match(
    events: DataFrame,
    readings: DataFrame,
    keys: Sequence[str],
    event_time: str,
    reading_time: str,
    tolerance: timedelta,
    *,
    pick: str = "earliest",
    slot: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Return each event once, with its matched reading's non-key columns and a ``match_kind``.

    ``earliest`` picks the first reading within ``tolerance``, falling back to the first of the day.
    ``nearest`` picks the closest reading of the day, preferring the earlier one on a tie. Among
    readings with the same timestamp, the lowest-sorting row is used, comparing columns from left
    to right. ``match_kind`` is ``window`` within the tolerance, ``day`` outside it and ``none`` if
    there is no reading.

    The join uses time buckets of length ``slot``, so an event is compared only with intervals that
    overlap its bucket. Use a shorter ``slot`` for keys with many readings per second.
    """
    if pick not in _MATCH_INTERVALS:
        raise ValueError(f"pick must be one of {list(_MATCH_INTERVALS)}, not {pick!r}.")
    tolerance_sql = f"{_to_micros(tolerance)}L"
    slot_micros = max(_to_micros(slot), 1)
    value_columns = [name for name in readings.columns if name not in keys]
    partition_keys = [*keys, "_day"]
    valid_readings = _with_day_and_offset(
        readings.filter(all_not_null([*keys, reading_time])), reading_time, "_at"
    )
    reading_sql = (
        f"struct(_at, struct({quote_identifiers(value_columns)}) AS values) AS _own"
    )
    intervals_sql = ", ".join(
        f"struct({start} AS _from, {end} AS _to, {reading} AS _match)"
        for start, end, reading in _MATCH_INTERVALS[pick]
    ).format(reach=tolerance_sql, last=f"{_LAST_MICROSECOND_OF_DAY}L")
    intervals = (
        _with_adjacent_readings(
            valid_readings.selectExpr(*map(quoted, partition_keys), "_at", reading_sql),
            partition_keys,
        )
        .selectExpr(*map(quoted, partition_keys), f"inline(array({intervals_sql}))")
        .filter("_from <= _to")
        .withColumn(
            "_slot",
            F.expr(
                f"explode(sequence(_from DIV {slot_micros}, _to DIV {slot_micros}))"
            ),
        )
    )

    bucketed_events = _with_day_and_offset(events, event_time, "_offset").selectExpr(
        "*", f"_offset DIV {slot_micros} AS _slot"
    )
    matched = lookup_join(
        bucketed_events,
        intervals,
        [*partition_keys, "_slot"],
        condition="_offset >= _from AND _offset <= _to",
    )
    return matched.selectExpr(
        *map(quoted, events.columns),
        f"""CASE WHEN _match IS NULL THEN 'none'
                 WHEN abs(_match._at - _offset) <= {tolerance_sql} THEN 'window'
                 ELSE 'day'
            END AS match_kind""",
        *(f"_match.values.{quoted(name)}" for name in value_columns),
    )


def _with_adjacent_readings(
    readings: DataFrame, partition_keys: Sequence[str]
) -> DataFrame:
    """Deduplicate readings by key and timestamp, and add ``_before``, ``_after`` and ``_first``.

    These hold the previous and next reading times and the day's first reading. Readings are sorted
    within hourly buckets. A second window, over one row per hour, handles the bucket boundaries.
    """
    bucketed_readings = readings.selectExpr("*", f"_at DIV {_BUCKET_MICROS} AS _slice")
    partition_columns = list(map(quoted, partition_keys))
    day_window = Window.partitionBy(*partition_columns).orderBy("_slice")
    bucket_boundaries = (
        bucketed_readings.groupBy(*partition_columns, "_slice")
        .agg(F.min("_own").alias("_opening"), F.max("_at").alias("_closing"))
        .select(
            *partition_columns,
            "_slice",
            F.lag("_closing").over(day_window).alias("_earlier"),
            F.lead("_opening._at").over(day_window).alias("_later"),
            F.first("_opening").over(day_window).alias("_first"),
        )
    )
    bucket_window = Window.partitionBy(*partition_columns, "_slice").orderBy("_own")
    return (
        bucketed_readings.withColumn("_before", F.lag("_at").over(bucket_window))
        .filter("NOT _before <=> _at")
        .withColumn("_after", F.lead("_at").over(bucket_window))
        .join(bucket_boundaries, [*partition_keys, "_slice"], "left")
        .withColumns(
            {
                "_before": F.coalesce("_before", "_earlier"),
                "_after": F.coalesce("_after", "_later"),
            }
        )
    )


def interval_join(
    events: DataFrame,
    readings: DataFrame,
    keys: Sequence[str],
    event_time: str,
    reading_time: str,
    tolerance: timedelta,
    how: str = "left",
) -> DataFrame:
    """Join events to all readings within ``tolerance``; an ``anti`` join returns unmatched events.

    The join uses time buckets of length ``tolerance``, so most of the compared pairs match.
    """
    tolerance_micros = _to_micros(tolerance)
    slot_micros = max(tolerance_micros, 1)
    lower_bound = f"greatest(0, _at - {tolerance_micros}L)"
    upper_bound = f"least({_LAST_MICROSECOND_OF_DAY}, _at + {tolerance_micros}L)"
    bucketed_readings = _with_day_and_offset(readings, reading_time, "_at").selectExpr(
        "*",
        f"explode(sequence({lower_bound} DIV {slot_micros}, {upper_bound} DIV {slot_micros})) AS _slot",
    )
    bucketed_events = _with_day_and_offset(events, event_time, "_offset").selectExpr(
        "*", f"_offset DIV {slot_micros} AS _slot"
    )
    within_tolerance = f"abs(_at - _offset) <= {tolerance_micros}L"
    joined = lookup_join(
        bucketed_events,
        bucketed_readings,
        [*keys, "_day", "_slot"],
        how,
        condition=within_tolerance,
    )
    return joined.drop("_day", "_slot", "_offset", "_at")
