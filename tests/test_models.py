"""Tests for models on holdout data, injected anomalies and insufficient data."""

import numpy as np
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from spokehouse.models.deliveries import score_delivery_anomalies
from spokehouse.models.demand import forecast_demand
from spokehouse.models.riders import score_customers
from spokehouse.models.station_clusters import SHARE_COLUMNS, cluster_by_arrivals
from spokehouse.plans.feeds import TRIPS
from spokehouse.queries import models
from spokehouse.queries.export import Export
from spokehouse.queries.statements import statement
from tests.awkward_export import write_export
from tests.support import assert_matches_sql, open_export, collect_sorted_tuples

CUTOFF = models.TRAINING_CUTOFF
HOLDOUT_FILTER = f"start_time >= TIMESTAMP_NTZ '{CUTOFF}'"


@pytest.fixture(scope="module")
def export(spark, exports) -> Export:
    return Export(spark, exports["sf0.01"])


def test_forecast_beats_baseline_without_data_leakage(export):
    trips_df = export.derived_trips()
    weather_df = export.dim_weather()
    forecast_df = forecast_demand(trips_df, weather_df, CUTOFF.date())
    prediction_columns = ("predicted_trips", "baseline_trips")
    mae_exprs = (
        F.expr(f"avg(abs({column} - actual_trips))") for column in prediction_columns
    )
    model_mae, baseline_mae = forecast_df.agg(*mae_exprs).first()
    assert model_mae < 0.9 * baseline_mae

    train_only_forecast_df = forecast_demand(
        trips_df.where(f"NOT {HOLDOUT_FILTER}"), weather_df, CUTOFF.date()
    )
    predictions = [
        [row[-1] for row in collect_sorted_tuples(df)]
        for df in (forecast_df, train_only_forecast_df)
    ]
    assert predictions[0] == pytest.approx(predictions[1])


def test_customer_scores_beat_base_rate_without_label_leakage(export):
    trips_df = export.derived_trips().where("user_type IN ('Customer', 'Subscriber')")
    is_customer = "int(user_type = 'Customer')"
    base_rate = (
        trips_df.where(f"NOT {HOLDOUT_FILTER}")
        .selectExpr(f"avg({is_customer})")
        .first()[0]
    )
    masked_df = trips_df.withColumn(
        "user_type", F.expr(f"IF({HOLDOUT_FILTER}, NULL, user_type)")
    )
    scores_df = score_customers(masked_df, CUTOFF).drop("user_type")
    scores_df = scores_df.join(trips_df, ["bike_id", "start_time"])
    predictions = ("customer_probability", base_rate)
    brier_exprs = (
        f"avg(pow({prediction} - {is_customer}, 2))" for prediction in predictions
    )
    model_brier_score, baseline_brier_score = scores_df.selectExpr(*brier_exprs).first()
    assert model_brier_score < 0.9 * baseline_brier_score


def test_station_clusters_are_compact_and_converged(export):
    stations_pdf = cluster_by_arrivals(export.derived_trips()).toPandas()
    profiles = stations_pdf[SHARE_COLUMNS].to_numpy()
    labels = stations_pdf["cluster_no"].to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[range(len(labels)), labels].mean()
        <= 0.6 * profiles.var(axis=0).sum()
    )


def test_one_cluster_per_profile_when_fewer_than_k_distinct_profiles(frame):
    arrivals = [(1, "Morning"), (2, "Morning"), (3, "Night"), (None, "Evening")] * 20
    arrivals += [(4, "Night")] * 19
    clusters_df = cluster_by_arrivals(
        frame("end_station_id bigint, period_of_day string", arrivals)
    )
    assert collect_sorted_tuples(clusters_df, "station_id", "cluster_no") == [
        (1, 1),
        (2, 1),
        (3, 0),
    ]


def test_anomalous_deliveries_are_flagged_with_expected_reason(export):
    # Inject synthetic anomalies: one file with missing rows, one a month late, one with bad values.
    incomplete_file, late_file, malformed_file = (
        f"2019{day}_a0000_trips.csv" for day in ("0114", "0218", "0318")
    )
    backdated_start_expr = "replace(starttime, '-02-', '-01-')"
    corrupted_df = (
        export.table("bronze_trips")
        .where(f"meta_filename != '{incomplete_file}' OR pmod(hash(starttime), 5) = 0")
        .withColumns(
            {
                "starttime": F.expr(
                    f"IF(meta_filename = '{late_file}', {backdated_start_expr}, starttime)"
                ),
                "tripduration": F.expr(
                    f"IF(meta_filename = '{malformed_file}', '??', tripduration)"
                ),
            }
        )
    )
    flagged_df = score_delivery_anomalies(corrupted_df, export.dim_weather()).where(
        "abnormal"
    )
    reasons = dict(collect_sorted_tuples(flagged_df, "meta_filename", "reasons"))
    assert (
        reasons.items()
        >= {
            incomplete_file: "volume",
            late_file: "lateness",
            malformed_file: "bad_values",
        }.items()
    )
    assert len(reasons) <= 5


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_every_file_is_scored(spark, exports, data):
    scores_df = models.detect_abnormal_deliveries(spark, exports[data]).dropna()
    sql = "SELECT meta_filename, count(*) AS row_count FROM bronze_trips GROUP BY 1"
    assert_matches_sql(
        scores_df.select("meta_filename", "row_count"), open_export(exports[data]), sql
    )


def test_partner_deliveries_are_scored_against_per_feed_baselines(spark, tmp_path):
    def make_delivery(
        feed: str, week: int, row_count: int, late_count: int
    ) -> list[dict]:
        delivery_date = date(2019, 1, 7) + timedelta(weeks=week)
        base_record = dict.fromkeys(TRIPS.columns) | {
            "meta_filename": f"{delivery_date:%Y%m%d}_{feed}.csv"
        }
        start_dates = (
            delivery_date - timedelta(days=10 if bike_id < late_count else 3)
            for bike_id in range(row_count)
        )
        return [
            base_record
            | {"starttime": f"{start_date} 08:00:00", "bikeid": str(bike_id)}
            for bike_id, start_date in enumerate(start_dates)
        ]

    # Each feed has one delivery whose lateness or volume would be normal for the other feed.
    baselines = {"prompt": (400, 4), "slow": (60, 30)}
    anomalies = {("prompt", 3): (400, 200), ("slow", 5): (400, 200)}
    trips = [
        trip
        for feed, baseline in baselines.items()
        for week in range(10)
        for trip in make_delivery(feed, week, *anomalies.get((feed, week), baseline))
    ]
    export_dir = str(write_export(tmp_path, {"partner_trips": trips}))
    scores_df = models.screen_partner_deliveries(spark, export_dir)
    assert scores_df.count() == 20
    assert collect_sorted_tuples(
        scores_df.where("abnormal"), "meta_filename", "reasons"
    ) == [
        ("20190128_prompt.csv", "lateness"),
        ("20190211_slow.csv", "volume"),
    ]
