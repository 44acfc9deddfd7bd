"""Rider models: casual customer classification and trip duration regression by user type."""

from __future__ import annotations

from datetime import datetime
from itertools import islice

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.times import timestamp_ntz_literal
from spokehouse.operators.cleaning import with_columns_evaluated_once
from spokehouse.operators.statistics import fit_linear_regression
from spokehouse.plans.mart import match_trips_to_readings
from spokehouse.session import checkpoint

MAX_PLAUSIBLE_SECONDS = 10_800
MAX_PLAUSIBLE_KM = 50

# All features are categorical, encoded as small integers from 0; null is its own category. Birth
# year is not binned, because a sign-up form's default year is more predictive than age.
_FEATURE_EXPRESSIONS = {
    "stated_gender": "IF(gender_code IN (1, 2), gender_code - 1, NULL)",
    "stated_year": "IF(age BETWEEN 0 AND 99, pmod(birth_year, 100), NULL)",
    "decade": "IF(age BETWEEN 0 AND 99, age DIV 10, NULL)",
    "weekend": "weekday(start_time) >= 5",
    "hours": "hour(start_time) DIV 3",
    "round_trip": "start_station_id = end_station_id",
    "length": "floor(2 * ln(trip_duration_seconds))",
    "speed": "width_bucket(try_divide(trip_distance_meters, trip_duration_seconds), 0, 5, 10)",
}


def _fit_probability_expr(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return it as a column expression for cheap scoring."""
    total, positives = train_df.selectExpr(
        "sum(`count`)", "sum(`count` * label)"
    ).first()
    if not total or positives in (0, total):
        return F.lit(positives / total if total else 0.5)

    one_hot_cols = [f"{name}_indicators" for name in _FEATURE_EXPRESSIONS]
    stages = [
        OneHotEncoder(
            inputCols=list(_FEATURE_EXPRESSIONS),
            outputCols=one_hot_cols,
            dropLast=False,
        ),
        VectorAssembler(inputCols=one_hot_cols, outputCol="features"),
        LogisticRegression(
            weightCol="count",
            regParam=max(2 / total, 1e-4),
            standardization=False,
            maxIter=25,
        ),
    ]
    encoder, _, model = Pipeline(stages=stages).fit(train_df).stages

    weights = iter(model.coefficients.toArray().tolist())
    log_odds_terms = [f"{model.intercept!r}D"]
    for name, size in zip(_FEATURE_EXPRESSIONS, encoder.categorySizes):
        feature_weights_sql = ", ".join(
            f"{weight!r}D" for weight in islice(weights, size)
        )
        log_odds_terms.append(f"coalesce(get(array({feature_weights_sql}), {name}), 0)")
    return F.expr(f"1 / (1 + exp(-({' + '.join(log_odds_terms)})))")


def score_customers(trips_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict ``customer_probability`` for derived trips that are unlabelled or from ``cutoff`` on.

    The model is trained on labelled trips before the cutoff. Trips with identical features are
    aggregated into one weighted row, so the cost of a solver pass does not grow with the table.
    """
    # Category indices start at 1 because OneHotEncoder rejects a column that contains only 0.
    features_df = trips_df.withColumns(
        {
            name: F.expr(f"coalesce(int({expr}) + 2, 1)")
            for name, expr in _FEATURE_EXPRESSIONS.items()
        }
    )
    is_labelled = F.expr("user_type <=> 'Customer' OR user_type <=> 'Subscriber'")
    is_training = is_labelled & (F.col("start_time") < timestamp_ntz_literal(cutoff))
    label = F.expr("double(user_type = 'Customer') AS label")
    train_df = checkpoint(
        features_df.filter(is_training).groupBy(*_FEATURE_EXPRESSIONS, label).count()
    )
    probability = _fit_probability_expr(train_df).alias("customer_probability")
    return features_df.filter(~is_training).select(
        "bike_id", "start_time", "user_type", probability
    )


def fit_duration_regression(
    trips_df: DataFrame, weather_df: DataFrame, min_trips: int = 30
) -> DataFrame:
    """Regress duration on distance and temperature (OLS) per user type, using plausible trips."""
    metrics_df = with_columns_evaluated_once(
        trips_df,
        F.expr("trip_duration_seconds AS seconds"),
        F.expr("trip_distance_meters / 1000 AS km"),
    )
    plausible_df = metrics_df.filter(
        f"seconds BETWEEN 1 AND {MAX_PLAUSIBLE_SECONDS} AND km > 0 AND km <= {MAX_PLAUSIBLE_KM}"
    )
    train_df = match_trips_to_readings(
        plausible_df, weather_df, ["temperature_celsius"]
    )
    fits_df = fit_linear_regression(
        train_df, ["user_type"], "seconds", "km", "temperature_celsius"
    )
    column_renames = {
        "rows": "trips",
        "slope1": "seconds_per_km",
        "slope2": "seconds_per_degree",
        "rmse": "rmse_seconds",
    }
    return fits_df.filter(F.col("rows") >= min_trips).withColumnsRenamed(column_renames)
