"""Row lineage and reconciliation between layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.parsing import read_time
from spokehouse.operators.cleaning import all_not_null
from spokehouse.operators.compact import transform_with_packed_strings
from spokehouse.operators.history import ExtractWindow, describe_changes, detect_changes
from spokehouse.operators.joins import estimate_partitions
from spokehouse.plans.feeds import TRIPS, Feed
from spokehouse.plans.mart import FACT_GRAIN
from spokehouse.plans.staging import TRIP_KEY, with_trip_key
from spokehouse.session import create_local_dataframe

_WINDOW_POSITIONS = ("before", "inside", "after", "unreadable")
_CHANGE_TYPES = ("new", "changed", "unchanged", "missing")


def summarize_file_contributions(bronze: DataFrame) -> DataFrame:
    """Summarize each trip file's rows, keys, time range and keys superseded by a later file."""
    key_counts = bronze.groupBy("bikeid", "starttime", "meta_filename").count()
    key_counts = key_counts.withColumns(
        {"keyed": all_not_null(TRIPS.keys), "start_time": read_time("starttime")}
    )
    file_stats = key_counts.groupBy("meta_filename").agg(
        F.expr("sum(`count`) AS row_count"),
        F.expr("sum(IF(keyed, 0, `count`)) AS null_key_rows"),
        F.expr("count_if(keyed) AS distinct_keys"),
        F.expr("min(start_time) AS first_start"),
        F.expr("max(start_time) AS last_start"),
    )
    current_key_counts = (
        bronze.filter(all_not_null(TRIPS.keys))
        .groupBy("bikeid", "starttime")
        .agg(F.max("meta_filename").alias("meta_filename"))
        .groupBy("meta_filename")
        .agg(F.count("*").alias("standing_keys"))
    )
    return file_stats.join(current_key_counts, "meta_filename", "left").selectExpr(
        "meta_filename",
        "row_count",
        "null_key_rows",
        "distinct_keys",
        "distinct_keys - coalesce(standing_keys, 0) AS superseded_keys",
        "first_start",
        "last_start",
    )


def preview_snapshot(feed: Feed, bronze: DataFrame, history: DataFrame) -> DataFrame:
    """Preview each key's change type and changed columns for a snapshot with no extract window."""
    keyed_history = history.filter(all_not_null(feed.keys))
    changes = describe_changes(feed.latest(bronze), keyed_history, feed.grouping_keys)
    return changes.select(*feed.keys, "change_type", "changed_columns", "current_rows")


def compute_window_metrics(
    feed: Feed, bronze: DataFrame, history: DataFrame, window: ExtractWindow
) -> DataFrame:
    """Count history rows, and keys per change type, by position relative to the extract window.

    The window must be defined on a key column.
    """
    keyed_history = history.filter(all_not_null(feed.keys))
    placeholder_rows = [(position, None) for position in _WINDOW_POSITIONS]
    source = feed.latest(bronze, sieve=True)
    num_partitions = estimate_partitions(bronze, history)
    return (
        window.with_side(
            detect_changes(
                source, keyed_history, feed.grouping_keys, partitions=num_partitions
            )
        )
        .selectExpr("window_side", "change_type AS kind")
        .unionByName(
            window.with_side(history).selectExpr("window_side", "'history' AS kind")
        )
        .unionByName(
            create_local_dataframe(
                bronze.sparkSession, placeholder_rows, "window_side string, kind string"
            )
        )
        .groupBy("window_side")
        .agg(
            F.expr("count_if(kind = 'history') AS history_rows"),
            *(
                F.expr(f"count_if(kind = '{change_type}') AS {change_type}_keys")
                for change_type in _CHANGE_TYPES
            ),
        )
    )


def layer_reconciliation(bronze: DataFrame, history: DataFrame) -> DataFrame:
    """Count bronze and history rows per start date, and the trips found in only one layer.

    Both tables are unioned and aggregated once by typed key to avoid a join.
    """
    history_layer = "IF(scd_is_current, 'current', 'closed') AS layer"
    counts_by_trip = (
        with_trip_key(bronze)
        .selectExpr(*TRIP_KEY, "'bronze' AS layer")
        .unionByName(with_trip_key(history).selectExpr(*TRIP_KEY, history_layer))
        .groupBy(*TRIP_KEY)
        .agg(
            F.expr("count_if(layer = 'bronze') AS bronze_rows"),
            F.expr("count_if(layer != 'bronze') AS history_rows"),
            F.expr("count_if(layer = 'current') AS current_rows"),
        )
    )
    in_bronze = all_not_null(TRIP_KEY) & (F.col("bronze_rows") > 0)
    in_staging = all_not_null(TRIP_KEY) & (F.col("current_rows") > 0)
    return counts_by_trip.groupBy(F.expr("date(start_time) AS start_date")).agg(
        *(
            F.sum(name).alias(name)
            for name in ("bronze_rows", "history_rows", "current_rows")
        ),
        F.count_if(in_bronze).alias("bronze_trip_count"),
        F.count_if(in_staging).alias("staged_trips"),
        F.count_if(in_bronze & ~in_staging).alias("only_in_bronze"),
        F.count_if(in_staging & ~in_bronze).alias("only_in_staging"),
    )


def detect_fact_drift(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return date keys where two trip fact tables differ, with trip and mismatched group counts."""
    measures_sql = "struct(trip_count AS trips, max_start_time AS latest, trip_distance_sum_km AS km)"
    match_condition = """old.trips = new.trips AND old.latest = new.latest
               AND (old.km <=> new.km OR abs(old.km - new.km) <= 1e-9 * new.km)"""
    stored_measures = stored.selectExpr(*FACT_GRAIN, f"{measures_sql} AS old")
    expected_measures = expected.selectExpr(*FACT_GRAIN, f"{measures_sql} AS new")

    def align_by_grain(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(*df.drop("old", "new").columns)
        return grouped.agg(F.max("old").alias("old"), F.max("new").alias("new"))

    combined = stored_measures.unionByName(expected_measures, allowMissingColumns=True)
    return (
        transform_with_packed_strings(
            combined, align_by_grain, using=["dim_date_id_trip"]
        )
        .groupBy("dim_date_id_trip")
        .agg(
            F.expr("coalesce(sum(old.trips), 0) AS stored_trips"),
            F.expr("coalesce(sum(new.trips), 0) AS expected_trips"),
            F.expr(f"count_if(({match_condition}) IS NOT true) AS differing_groups"),
        )
        .filter("differing_groups > 0")
    )
