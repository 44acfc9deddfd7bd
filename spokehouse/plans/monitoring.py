"""Outcomes and run times of load steps, read from the execution log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.times import millis_between
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.statistics import exact_median

# Tie-break order for entries with the same timestamp: later statuses take precedence.
_STEP_STATUSES_SQL = "'STARTED', 'FINISHED', 'FAILED'"


def summarize_step_outcomes(log: DataFrame) -> DataFrame:
    """Return the latest status, attempt count, duration and last error for each run and step."""
    entries = log.filter(
        f"execution_id IS NOT NULL AND step_status IN ({_STEP_STATUSES_SQL})"
    ).distinct()
    status_rank_sql = f"array_position(array({_STEP_STATUSES_SQL}), step_status)"
    failure_sql = (
        "IF(step_status = 'FAILED', struct(log_timestamp, additional_context), NULL)"
    )
    steps = entries.groupBy("execution_id", "step_name").agg(
        F.expr(f"max(struct(log_timestamp, {status_rank_sql}, step_status)) AS latest"),
        F.expr("count_if(step_status = 'STARTED') AS attempts"),
        F.expr("min(IF(step_status = 'STARTED', log_timestamp, NULL)) AS started_at"),
        F.expr(f"max({failure_sql}).additional_context AS last_error"),
    )
    ended_at = F.expr("IF(latest.step_status = 'STARTED', NULL, latest.log_timestamp)")
    return steps.withColumn("ended_at", ended_at).select(
        "execution_id",
        "step_name",
        F.col("latest.step_status").alias("status"),
        "attempts",
        "started_at",
        "ended_at",
        millis_between("started_at", "ended_at").alias("duration_ms"),
        "last_error",
    )


def summarize_daily_health(outcomes: DataFrame) -> DataFrame:
    """Summarize outcomes, retries, and median and maximum finished-run duration per day and step."""
    keys = ["run_date", "step_name"]
    # Both branches below start from this aggregate, so the log is read and shuffled once.
    run_counts = outcomes.groupBy(
        F.expr("date(started_at) AS run_date"),
        "step_name",
        "status",
        F.expr("attempts > 1 AS retried"),
        F.expr("IF(status = 'FINISHED', duration_ms, NULL) AS finished_ms"),
    ).agg(F.count("*").alias("runs"))
    count_conditions = {
        "finished_runs": "status = 'FINISHED'",
        "failed_runs": "status = 'FAILED'",
        "open_runs": "status = 'STARTED'",
        "retried_runs": "retried",
    }
    daily_stats = run_counts.groupBy(*keys).agg(
        *(
            F.expr(f"sum(IF({condition}, runs, 0)) AS {name}")
            for name, condition in count_conditions.items()
        ),
        F.max("finished_ms").alias("max_ms"),
    )
    medians = exact_median(run_counts, keys, "finished_ms", weight="runs")
    return lookup_join(daily_stats, medians, keys, null_safe=True).select(
        *keys, *count_conditions, F.col("median").alias("median_ms"), "max_ms"
    )
