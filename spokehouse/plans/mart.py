"""Build the gold weather dimension and trip fact table from staged trips and readings."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions import times
from spokehouse.functions.geo import geo_bucket, great_circle_distance
from spokehouse.functions.labels import Bands, sentence_case
from spokehouse.operators.compact import transform_with_packed_strings
from spokehouse.operators.matching import temporal_match
from spokehouse.operators.watermarks import DEFAULT_WATERMARK, filter_after_watermark
from spokehouse.plans.calendar import Calendar
from spokehouse.plans.staging import END_POINT, START_POINT

MATCH_TOLERANCE = timedelta(minutes=31)
ZERO_CELSIUS_IN_KELVIN = 273.15

# Report labels for start hour, gender code, duration (whole minutes), age (years) and distance (m).
PERIODS_OF_DAY = Bands(
    ((6, 11, "Morning"), (12, 17, "Afternoon"), (18, 20, "Evening")), "Night"
)
GENDERS = Bands(((1, 1, "Male"), (2, 2, "Female")), "Unknown")
DURATION_BANDS = Bands(
    (
        (0, 10, "0-10 min"),
        (11, 20, "11-20 min"),
        (21, 30, "21-30 min"),
        (31, 40, "31-40 min"),
        (41, 50, "41-50 min"),
    ),
    otherwise="50+",
)
AGE_BANDS = Bands(
    (
        (0, 17, "0-17"),
        (18, 24, "18-24"),
        (25, 34, "25-34"),
        (35, 44, "35-44"),
        (45, 54, "45-54"),
        (55, 64, "55-64"),
        (65, math.inf, "65+"),
    ),
    otherwise="Unknown",
)
DISTANCE_BANDS = Bands(
    (
        (0, 1000, "0-1 Km"),
        (1001, 2000, "1-2 Km"),
        (2001, 3000, "2-3 Km"),
        (3001, 4000, "3-4 Km"),
        (4001, 5000, "4-5 Km"),
    ),
    otherwise="5+",
)
# The reported bands have one-meter gaps, so 1000.5 m falls into '5+'. These bands close the gaps.
CONTIGUOUS_DISTANCE_BANDS = Bands(
    (
        *((0, high, label) for _, high, label in DISTANCE_BANDS.ranges),
        (0, math.inf, "5+"),
    ),
    otherwise="Unknown",
)

TRIP_LOCATION_KEY = ("start_lat_bucket", "start_lon_bucket")
CITY_LOCATION_KEY = ("city_lat_bucket", "city_lon_bucket")
FACT_GRAIN = (
    "dim_date_id_trip",
    "scd_dim_weather_id",
    "trip_duration_min_range",
    "period_of_day",
    "trip_distance_range",
    "user_type",
    "age_range",
    "gender",
)

# Weather dimension upsert: the merge key, the columns compared for changes and the columns updated.
DIMENSION_KEY = ("time_readable", "city_id")
MERGE_COMPARE_COLUMNS = (
    "weather_main",
    "weather_detail",
    "temperature_celsius",
    "humidity",
    "wind_speed",
)
MERGE_UPDATE_COLUMNS = (
    *MERGE_COMPARE_COLUMNS,
    "temperature_kelvin",
    "pressure",
    "wind_deg",
)


def derived_trips(trips: DataFrame) -> DataFrame:
    """Enrich typed trips with dates, match bounds, durations, period, distance, location and rider."""
    return trips.withColumns(
        {
            "start_date": F.expr("date(start_time)"),
            "start_time_year_month": times.month_key("start_time"),
            "start_time_min": times.add_duration("start_time", -MATCH_TOLERANCE),
            "start_time_max": times.add_duration("start_time", MATCH_TOLERANCE),
            "trip_duration_min": times.duration_minutes("trip_duration_seconds"),
            "trip_duration": times.duration_clock("trip_duration_seconds"),
            "period_of_day": PERIODS_OF_DAY.label("hour(start_time)"),
            "trip_distance_meters": great_circle_distance(*START_POINT, *END_POINT),
            **{
                bucket: geo_bucket(coordinate)
                for bucket, coordinate in zip(TRIP_LOCATION_KEY, START_POINT)
            },
            "age": times.age_at_event("start_time", "birth_year"),
            "gender": GENDERS.label("gender_code"),
        }
    )


def with_trip_bands(enriched_trips: DataFrame) -> DataFrame:
    """Derived trips plus their duration, age and distance band."""
    return enriched_trips.withColumns(
        {
            "trip_duration_min_range": DURATION_BANDS.label("trip_duration_min"),
            "age_range": AGE_BANDS.label("age"),
            "trip_distance_range": DISTANCE_BANDS.label("trip_distance_meters"),
        }
    )


def with_trip_date_key(enriched_trips: DataFrame, calendar: Calendar) -> DataFrame:
    """Add the date dimension key to enriched trips."""
    return enriched_trips.withColumn("dim_date_id_trip", calendar.key("start_date"))


def enrich_readings(readings: DataFrame, *extra_columns: Column) -> DataFrame:
    """Project typed readings to the weather dimension schema, followed by any ``extra_columns``."""
    reading_id = F.concat_ws(
        "", "city_id", F.lit("_"), times.second_key("time_readable")
    )
    return readings.select(
        reading_id.alias("scd_dim_weather_id"),
        F.expr("date(time_readable) AS date_readable"),
        "time_readable",
        "country",
        "city_name",
        "weather_main",
        sentence_case("weather_description").alias("weather_detail"),
        F.expr(f"temperature - {ZERO_CELSIUS_IN_KELVIN}D AS temperature_celsius"),
        "humidity",
        "wind_speed",
        "city_latitude",
        geo_bucket("city_latitude").alias("city_lat_bucket"),
        "city_longitude",
        geo_bucket("city_longitude").alias("city_lon_bucket"),
        "city_location",
        F.expr("temperature AS temperature_kelvin"),
        "pressure",
        "wind_deg",
        "city_id",
        "city_findname",
        F.expr("time_readable AS scd_valid_from"),
        times.timestamp_ntz_literal(None).alias("scd_valid_to"),
        F.expr("'Y' AS scd_current_flag"),
        *extra_columns,
    )


def enrich_readings_with_lineage(readings: DataFrame) -> DataFrame:
    """Enrich readings and add their WKT location and export timestamp, for maps and audits."""
    updated_at = F.col("metadata_file_last_modified").alias("updated_at")
    return enrich_readings(
        readings, F.col("city_location").alias("city_location_wkt"), updated_at
    )


def weather_dimension(readings: DataFrame) -> DataFrame:
    """Build dimension rows from staged readings. Gold excludes data before the default watermark."""
    return enrich_readings(
        filter_after_watermark(readings, "time_readable", DEFAULT_WATERMARK)
    )


def select_readings_by_location(
    dimension: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Select each reading's time and ``columns``, with its location aliased to the trip join key."""
    location_exprs = [
        f"{city_col} AS {trip_col}"
        for city_col, trip_col in zip(CITY_LOCATION_KEY, TRIP_LOCATION_KEY)
    ]
    return dimension.selectExpr(*location_exprs, "time_readable", *columns)


def match_trips_to_readings(
    enriched_trips: DataFrame,
    dimension: DataFrame,
    columns: Sequence[str] = (),
    *,
    pick: str = "earliest",
    tolerance: timedelta = MATCH_TOLERANCE,
) -> DataFrame:
    """Add ``match_kind`` and the matched reading's ID, time and ``columns`` to enriched trips."""
    readings = select_readings_by_location(dimension, ["scd_dim_weather_id", *columns])
    return temporal_match(
        enriched_trips,
        readings,
        TRIP_LOCATION_KEY,
        "start_time",
        "time_readable",
        tolerance,
        pick=pick,
    )


def with_dimension_keys(
    enriched_trips: DataFrame, dimension: DataFrame, calendar: Calendar
) -> DataFrame:
    """Add the date key, the matched reading and its time difference in minutes to enriched trips."""
    time_diff = times.minute_diff("start_time", "time_readable")
    matched = match_trips_to_readings(
        with_trip_date_key(enriched_trips, calendar), dimension
    )
    return matched.withColumn("trip_weather_time_diff", time_diff)


def build_fact_details(trips: DataFrame, calendar: Calendar) -> DataFrame:
    """Return typed trips after the default watermark, with all grain columns but the weather key."""
    eligible_trips = filter_after_watermark(trips, "start_time", DEFAULT_WATERMARK)
    return with_trip_date_key(with_trip_bands(derived_trips(eligible_trips)), calendar)


def build_trip_fact(
    trips: DataFrame, dimension: DataFrame, calendar: Calendar
) -> DataFrame:
    """Aggregate typed trips into fact rows: count and distance by date, reading and six attributes."""

    def aggregate_trips(details: DataFrame) -> DataFrame:
        grouped = match_trips_to_readings(details, dimension).groupBy(
            "_texts", "scd_dim_weather_id"
        )
        return grouped.agg(
            F.expr("count(*) AS trip_count"),
            F.expr("max(start_time) AS max_start_time"),
            F.expr("sum(trip_distance_meters) / 1000 AS trip_distance_sum_km"),
        )

    label_columns = [name for name in FACT_GRAIN if name != "scd_dim_weather_id"]
    required_columns = [
        *label_columns,
        *TRIP_LOCATION_KEY,
        "start_time",
        "trip_distance_meters",
    ]
    fact = transform_with_packed_strings(
        build_fact_details(trips, calendar).select(*required_columns), aggregate_trips
    )
    return fact.select(
        *FACT_GRAIN, "trip_count", "max_start_time", "trip_distance_sum_km"
    )


def compare_distance_bands(enriched_trips: DataFrame) -> DataFrame:
    """Trips and kilometres per reported distance band and gap-free ``contiguous_range``."""
    contiguous_band = CONTIGUOUS_DISTANCE_BANDS.label("trip_distance_meters")
    return (
        with_trip_bands(enriched_trips)
        .groupBy("trip_distance_range", contiguous_band.alias("contiguous_range"))
        .agg(
            F.expr("count(*) AS trips"),
            F.expr("sum(trip_distance_meters) / 1000 AS distance_km"),
        )
    )
