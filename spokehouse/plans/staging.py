"""Staging: cast raw strings to typed trips and readings, deduplicated by typed key.

Only the key is cast before deduplication. The other columns are cast afterwards, so Spark parses
only the retained rows and the columns a query uses. Callers can also pass the raw non-key
``required_columns`` to prune the columns to their right from the scan and the shuffle.
Loads need nearly all columns, so they set ``sieve`` instead, which shuffles only duplicate keys.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.geo import wkt_point
from spokehouse.functions.parsing import (
    read_coordinate,
    read_double,
    read_float_id,
    read_int,
    read_label,
    read_long,
    read_text,
    read_time,
)
from spokehouse.operators.cleaning import (
    Cast,
    all_not_null,
    with_columns_evaluated_once,
    deduplicate_by_key,
)
from spokehouse.operators.history import current_versions
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.profiling import count_cast_failures
from spokehouse.plans.feeds import TRIP_COLUMNS, WEATHER
from spokehouse.sources.days import DateSet

TRIP_KEY = ("start_time", "bike_id")
START_POINT = ("start_station_latitude", "start_station_longitude")
END_POINT = ("end_station_latitude", "end_station_longitude")
ROUTE = ("start_station_id", "end_station_id")

TRIP_CASTS = (
    Cast("bike_id", "bikeid", read_long),
    Cast("start_time", "starttime", read_time),
    Cast("stop_time", "stoptime", read_time),
    Cast("trip_duration_seconds", "tripduration", read_int),
    Cast("start_station_id", "start_station_id", read_float_id),
    Cast("start_station_name", "start_station_name", read_text),
    Cast("start_station_latitude", "start_station_latitude", read_coordinate),
    Cast("start_station_longitude", "start_station_longitude", read_coordinate),
    Cast("end_station_id", "end_station_id", read_float_id),
    Cast("end_station_name", "end_station_name", read_text),
    Cast("end_station_latitude", "end_station_latitude", read_coordinate),
    Cast("end_station_longitude", "end_station_longitude", read_coordinate),
    Cast("user_type", "usertype", read_label),
    Cast("birth_year", "birth_year", read_int),
    Cast("gender_code", "gender", read_int),
)

WEATHER_CASTS = (
    Cast("time_readable", "time_readable", read_time),
    Cast("city_name", "city_name", read_text),
    Cast("country", "country", partial(read_text, width=50)),
    Cast("city_id", "city_id", read_long),
    Cast("city_findname", "city_findname", read_text),
    Cast("city_latitude", "city_latitude", read_coordinate),
    Cast("city_longitude", "city_longitude", read_coordinate),
    Cast("city_location", "city_location", read_text),
    Cast("weather_description", "weather_description", read_text),
    Cast("weather_main", "weather_main", partial(read_text, width=100)),
    Cast("temperature", "temperature", read_double),
    Cast("humidity", "humidity", read_int),
    Cast("pressure", "pressure", read_double),
    Cast("wind_speed", "wind_speed", read_double),
    Cast("wind_deg", "wind_deg", read_double),
    Cast("metadata_filename", "metadata_filename", partial(read_text, width=500)),
    Cast("metadata_file_row_number", "metadata_file_row_number", read_int),
    Cast("metadata_file_last_modified", "metadata_file_last_modified", read_time),
)

_TIME_AND_LOCATION_COLUMNS = ("time_readable", "city_latitude", "city_longitude")
_TYPED_KEY = dict(zip(TRIP_KEY, TRIP_KEY))
_FALLIBLE_PARSERS = (
    read_time,
    read_int,
    read_long,
    read_float_id,
    read_double,
    read_coordinate,
)


class CastError(ValueError):
    """Raised in strict staging when a value cannot be cast to its column's type."""


def _build_typed_columns(
    casts: tuple[Cast, ...], parsed_names: Mapping[str, str]
) -> list[Column]:
    """Build the typed columns. ``parsed_names`` maps output names to columns already parsed."""
    return [
        (
            F.expr(f"{parsed_names[cast.name]} AS {cast.name}")
            if cast.name in parsed_names
            else cast.column
        )
        for cast in casts
    ]


def with_trip_key(raw: DataFrame) -> DataFrame:
    """Add typed ``bike_id`` and ``start_time`` columns to raw trips."""
    return with_columns_evaluated_once(
        raw, *(cast.column for cast in TRIP_CASTS if cast.name in TRIP_KEY)
    )


def filter_valid_key_trips(raw: DataFrame) -> DataFrame:
    """Return the rows of :func:`with_trip_key` whose key parsed successfully."""
    return with_trip_key(raw).filter(all_not_null(TRIP_KEY))


def unkeyed_trips(raw: DataFrame) -> DataFrame:
    """Return the raw trips that staging rejects for a missing or invalid bike ID or start time."""
    return with_trip_key(raw).filter(~all_not_null(TRIP_KEY)).drop(*TRIP_KEY)


def cast_raw_trips(raw: DataFrame) -> DataFrame:
    """Cast all raw trips to typed columns, keeping ``meta_filename``."""
    keyed_df = raw if "start_time" in raw.columns else with_trip_key(raw)
    return keyed_df.select(
        *_build_typed_columns(TRIP_CASTS, _TYPED_KEY), "meta_filename"
    )


def staged_trips(
    history: DataFrame,
    required_columns: Collection[str] | None = None,
    days: DateSet | None = None,
    *,
    sieve: bool = False,
) -> DataFrame:
    """Return the current typed trips, optionally filtered to ``days``.

    When several raw keys parse to the same typed key, the most recently stored row is kept.
    """
    current = filter_valid_key_trips(current_versions(history))
    if days:
        current = current.filter(days.hold("date(start_time)"))
    required_columns = TRIP_COLUMNS if required_columns is None else required_columns
    deduplicated = deduplicate_by_key(
        current, TRIP_KEY, ["scd_start_timestamp"], required_columns, sieve=sieve
    )
    location_columns = (
        wkt_point(f"{prefix}_station_longitude", f"{prefix}_station_latitude")
        .substr(1, 255)
        .alias(f"{prefix}_location")
        for prefix in ("start", "end")
    )
    return deduplicated.select(
        *_build_typed_columns(TRIP_CASTS, _TYPED_KEY),
        *location_columns,
        "scd_start_timestamp",
    )


def typed_weather(raw: DataFrame) -> DataFrame:
    """Cast all raw readings to typed columns and rebuild the location from the typed coordinates."""
    # Readings are filtered and joined on time and location, so parse those columns up front.
    parsed_names = {name: f"_{name}" for name in _TIME_AND_LOCATION_COLUMNS}
    parsed_columns = (
        cast.column.alias(parsed_names[cast.name])
        for cast in WEATHER_CASTS
        if cast.name in parsed_names
    )
    typed_df = with_columns_evaluated_once(raw, *parsed_columns).select(
        *_build_typed_columns(WEATHER_CASTS, parsed_names)
    )
    location = wkt_point("city_longitude", "city_latitude", allow_missing=True)
    return typed_df.withColumn("city_location", location)


def untimed_weather(raw: DataFrame) -> DataFrame:
    """Return the raw readings that staging rejects for a missing or invalid timestamp."""
    return raw.filter(read_time("time_readable").isNull())


def deduplicate_readings(
    raw: DataFrame,
    required_columns: Collection[str] | None = None,
    *,
    per_city: bool = False,
    sieve: bool = False,
) -> DataFrame:
    """Deduplicate raw readings by parsed timestamp, and also by city if ``per_city``."""
    keys = {"reading_time": read_time("time_readable")}
    if per_city:
        keys["reading_city"] = read_long("city_id")
    keyed_df = with_columns_evaluated_once(
        raw, *(column.alias(name) for name, column in keys.items())
    )
    valid_df = keyed_df.filter("reading_time IS NOT NULL")
    return WEATHER.winners(valid_df, tuple(keys), required_columns, sieve=sieve).drop(
        *keys
    )


def stage_weather_history(
    history: DataFrame,
    required_columns: Collection[str] | None = None,
    *,
    per_city: bool = False,
    sieve: bool = False,
) -> DataFrame:
    """Return the current typed readings, deduplicated by timestamp, and also by city if ``per_city``."""
    required_columns = (
        WEATHER.columns
        if required_columns is None
        else [*_TIME_AND_LOCATION_COLUMNS, *required_columns]
    )
    current = current_versions(history)
    return typed_weather(
        deduplicate_readings(current, required_columns, per_city=per_city, sieve=sieve)
    )


def stage_bronze_weather(bronze: DataFrame, *, sieve: bool = False) -> DataFrame:
    """Return one typed reading per timestamp directly from bronze, bypassing the history table."""
    return typed_weather(deduplicate_readings(WEATHER.keyed(bronze), sieve=sieve))


def flag_time_key_collisions(history: DataFrame) -> DataFrame:
    """Flag per-city readings as ``lost_by_time_key`` where deduplicating by time keeps another city."""
    retained_cities = stage_weather_history(history, ["city_id"]).selectExpr(
        "time_readable", "city_id AS kept_city"
    )
    return (
        lookup_join(
            stage_weather_history(history, per_city=True),
            retained_cities,
            ["time_readable"],
        )
        .withColumn("lost_by_time_key", F.expr("NOT city_id <=> kept_city"))
        .drop("kept_city")
    )


def count_staging_failures(
    trip_history: DataFrame, weather_history: DataFrame
) -> DataFrame:
    """Count missing, invalid and valid current values for each source column whose cast can fail."""

    def count_table_failures(
        table_name: str, history: DataFrame, casts: tuple[Cast, ...]
    ) -> DataFrame:
        fallible_casts = [cast for cast in casts if cast.read in _FALLIBLE_PARSERS]
        failures = count_cast_failures(current_versions(history), fallible_casts)
        return failures.select(F.lit(table_name).alias("table_name"), "*")

    trip_failures = count_table_failures("trips_snapshot", trip_history, TRIP_CASTS)
    return trip_failures.unionByName(
        count_table_failures("weather_snapshot", weather_history, WEATHER_CASTS)
    )


def validate_casts(trip_history: DataFrame, weather_history: DataFrame) -> None:
    """Raise :class:`CastError` if a failed cast would stage a value as null (strict mode)."""
    failures = count_staging_failures(trip_history, weather_history).filter(
        "unreadable_values > 0"
    )
    if failure_rows := failures.collect():
        raise CastError(
            "; ".join(
                f"{row.table_name}.{row.column_name} has {row.unreadable_values} unreadable values,"
                f" such as {row.example!r}"
                for row in failure_rows
            )
        )
