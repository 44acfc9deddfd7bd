"""Daily trip demand forecasting per location, based on weekday and weather."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.operators.cleaning import all_not_null
from spokehouse.plans.mart import TRIP_LOCATION_KEY, select_readings_by_location
from spokehouse.session import checkpoint

IS_RAIN_SQL = "lower(weather_main) IN ('rain', 'drizzle', 'thunderstorm')"
IS_SNOW_SQL = "lower(weather_main) = 'snow'"

# Weather features are daily means. Night readings are down-weighted because ridership is low then.
_READING_WEIGHT = "IF(hour(time_readable) BETWEEN 6 AND 20, 1D, 0.1D)"
_WEATHER_FEATURES = {
    "rain": f"int({IS_RAIN_SQL})",
    "snow": f"int({IS_SNOW_SQL})",
    "warmth": "IF(abs(temperature_celsius) < 60, temperature_celsius / 10, NULL)",
    "wind": "IF(wind_speed BETWEEN 0 AND 60, wind_speed / 10, NULL)",
}
_WEEKDAY_FEATURES = {
    f"weekday_{day}": f"int(weekday(demand_date) = {day})" for day in range(1, 7)
}
_FEATURES = [*_WEATHER_FEATURES, *_WEEKDAY_FEATURES]
# Out-of-distribution weather must not scale the baseline by more than a factor of about 20.
_MAX_LOG_FACTOR = 3.0


def _build_daily_features(
    trips_df: DataFrame, weather_df: DataFrame, cutoff: date
) -> DataFrame:
    """Build one feature row per location and day with weather readings.

    Only locations with both trips and readings before ``cutoff`` are included. Features are
    centred on the location's training mean, so missing values are imputed as 0.
    """
    join_keys = [*TRIP_LOCATION_KEY, "demand_date"]
    columns = [
        "date_readable AS demand_date",
        "weather_main",
        "temperature_celsius",
        "wind_speed",
    ]
    weighted_means = (
        f"sum({expr} * {_READING_WEIGHT}) / sum(IF({expr} IS NULL, NULL, {_READING_WEIGHT}))"
        f" AS {name}"
        for name, expr in _WEATHER_FEATURES.items()
    )
    daily_weather_df = (
        select_readings_by_location(weather_df, columns)
        .groupBy(*join_keys)
        .agg(*map(F.expr, weighted_means), F.lit(True).alias("observed"))
    )
    daily_trips_df = trips_df.groupBy(
        *TRIP_LOCATION_KEY, F.col("start_date").alias("demand_date")
    ).count()
    daily_df = (
        daily_weather_df.join(daily_trips_df, join_keys, "full")
        .filter(all_not_null(TRIP_LOCATION_KEY))
        .withColumns({name: F.expr(expr) for name, expr in _WEEKDAY_FEATURES.items()})
        .withColumn("actual_trips", F.expr("coalesce(`count`, 0)"))
        .withColumn("training", F.col("demand_date") < cutoff)
    )

    # Each location has one row per day here, so window partitions stay small.
    location_window = Window.partitionBy(*TRIP_LOCATION_KEY)

    def train_mean(name: str):
        return F.expr(f"avg(IF(observed AND training, {name}, NULL))").over(
            location_window
        )

    return daily_df.withColumns(
        {
            "baseline_trips": train_mean("actual_trips"),
            "ridden_before": F.expr("bool_or(training AND actual_trips > 0)").over(
                location_window
            ),
            **{
                name: F.coalesce(F.col(name) - train_mean(name), F.lit(0.0))
                for name in _FEATURES
            },
        }
    ).filter("observed AND ridden_before AND baseline_trips IS NOT NULL")


def forecast_demand(
    trips_df: DataFrame, weather_df: DataFrame, cutoff: date
) -> DataFrame:
    """Return actual, baseline and predicted trips per location and day from ``cutoff`` onwards.

    Only days with weather readings are included. The baseline is the location's mean before the
    cutoff. A single Poisson regression learns each day's multiplier on that baseline. It is pooled
    across locations, so low-volume locations benefit from the data of high-volume ones.
    """
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    features_df = checkpoint(_build_daily_features(trips_df, weather_df, cutoff))
    train_df = features_df.filter("training AND baseline_trips > 0")
    log_factor = F.lit(0.0)
    if not train_df.isEmpty():
        model = GeneralizedLinearRegression(
            family="poisson",
            labelCol="actual_trips",
            offsetCol="offset",
            regParam=1e-4,
            tol=1e-4,
        ).fit(
            assembler.transform(train_df.withColumn("offset", F.log("baseline_trips")))
        )
        terms = (
            F.col(name) * float(coef)
            for name, coef in zip(_FEATURES, model.coefficients)
        )
        limit = F.lit(_MAX_LOG_FACTOR)
        log_factor = F.greatest(
            -limit, F.least(limit, sum(terms, F.lit(model.intercept)))
        )
    return features_df.filter("NOT training").select(
        F.col(TRIP_LOCATION_KEY[0]).alias("lat_bucket"),
        F.col(TRIP_LOCATION_KEY[1]).alias("lon_bucket"),
        "demand_date",
        "actual_trips",
        "baseline_trips",
        (F.col("baseline_trips") * F.exp(log_factor)).alias("predicted_trips"),
    )
