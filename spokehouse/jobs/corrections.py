"""Correction jobs for stored trips: repair an inconsistent history and roll back bad files.

Both jobs are idempotent, and neither changes an extract window or a watermark.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.jobs.gold import rebuild_fact_days
from spokehouse.jobs.ingest import log_as_loaded
from spokehouse.jobs.repair import get_last_repaired_version
from spokehouse.jobs.runs import Run
from spokehouse.jobs.warehouse import Warehouse
from spokehouse.operators import history_repair
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.merging import upsert_by_key
from spokehouse.plans.feeds import TRIPS, Feed
from spokehouse.session import CheckpointManager, checkpoint, run_concurrently
from spokehouse.sources.days import DateSet
from spokehouse.sources.tables import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class HistoryRepairResult:
    """The number of rows removed, and the key and start timestamp of each repaired version."""

    removed: int
    repaired: DataFrame


def mend_history(
    warehouse: Warehouse, run: Run, feed: Feed = TRIPS
) -> HistoryRepairResult:
    """Repair an SCD2 history to one current version per key, with no duplicates, gaps or overlaps.

    Rows with null keys and redundant versions are quarantined. Keys that need repair are detected
    from the key and version columns alone. Full rows are shuffled only for those keys, and only
    their date partitions are rewritten.
    """
    table = warehouse.history(feed)
    keys = feed.grouping_keys
    history_df = table.read()
    with CheckpointManager() as checkpoints:
        repair_keys_df = history_repair.find_keys_to_repair(history_df, keys)
        affected_df = checkpoints.keep(
            lookup_join(
                history_df,
                checkpoints.keep(repair_keys_df),
                keys,
                "semi",
                null_safe=True,
            )
        )
        deduped_df = checkpoints.keep(
            history_repair.deduplicate_versions(affected_df, keys)
        )
        rebuilt_df = checkpoint(
            history_repair.rebuild_validity_intervals(deduped_df, keys)
        )

        warehouse.set_aside(
            f"{feed.name.lower()}_mended", affected_df.exceptAll(deduped_df), run.id
        )
        table.rewrite(
            table.days_of(affected_df),
            lambda df: upsert_by_key(
                df.dropna(subset=keys), rebuilt_df.drop("repaired"), keys
            ),
        )
        removed_count = affected_df.count() - deduped_df.count()
    repaired_df = rebuilt_df.filter("repaired").select(*keys, "scd_start_timestamp")
    logger.info(
        "%s: %d rows removed and %d repaired.",
        feed.name,
        removed_count,
        repaired_df.count(),
    )
    return HistoryRepairResult(removed_count, repaired_df)


def retract_files(warehouse: Warehouse, run: Run, prefixes: Sequence[str]) -> DataFrame:
    """Delete trips from every layer if their source file name starts with one of ``prefixes``.

    Deleted rows are quarantined. If a key loses its current version, the previous one is restored.
    The files stay logged as loaded, so that later runs do not re-ingest them.

    Returns, per date key, the counts this run removed and restored, and the fact table totals
    before and after. If a run fails between table writes, the next run completes it.
    """
    if not prefixes or not all(prefixes):
        raise ValueError("Name the files to retract; an empty name would match all.")
    file_name = F.col("meta_filename")
    is_retracted = (
        reduce(or_, map(file_name.startswith, prefixes)) & file_name.isNotNull()
    )
    bronze = warehouse.bronze(TRIPS)
    history = warehouse.history(TRIPS)
    fact_before_df = warehouse.fact_trips.read()
    start_version = get_last_repaired_version(warehouse, "retraction_from", history)

    bronze_removed_df, (history_removed_df, restored_df) = run_concurrently(
        warehouse.spark,
        lambda: _retract_from_bronze(warehouse, run, bronze, is_retracted),
        lambda: _retract_from_history(warehouse, run, history, is_retracted),
    )
    rebuild_fact_days(
        warehouse, history.changed_days(since=start_version), retraction_from=None
    )
    warehouse.release_gold()

    dfs_by_metric = {
        "bronze_removed": bronze_removed_df,
        "history_removed": history_removed_df,
        "restored_keys": restored_df,
    }
    return _build_retraction_report(warehouse, dfs_by_metric, fact_before_df)


def _retract_from_bronze(
    warehouse: Warehouse, run: Run, bronze: Table, is_retracted: Column
) -> DataFrame:
    removed_df = checkpoint(bronze.read().filter(is_retracted))
    warehouse.set_aside("trips_retracted", removed_df, run.id)
    log_as_loaded(warehouse, removed_df.selectExpr("meta_filename AS file_name"), run)
    bronze.rewrite(bronze.days_of(removed_df), lambda df: df.filter(~is_retracted))
    return removed_df


def _retract_from_history(
    warehouse: Warehouse, run: Run, history: Table, is_retracted: Column
) -> tuple[DataFrame, DataFrame]:
    removed_df = checkpoint(history.read().filter(is_retracted))
    affected_dates = history.days_of(removed_df)
    keys = TRIPS.grouping_keys
    remaining_df = history.read(DateSet.of(affected_dates)).filter(~is_retracted)
    restored_df = checkpoint(
        history_repair.find_versions_to_restore(remaining_df, removed_df, keys)
    )
    warehouse.set_aside("trips_snapshot_retracted", removed_df, run.id)
    history.rewrite(
        affected_dates,
        lambda df: history_repair.reopen_versions(
            df.filter(~is_retracted), restored_df, keys
        ),
    )
    return removed_df, restored_df


def _build_retraction_report(
    warehouse: Warehouse, dfs_by_metric: dict[str, DataFrame], fact_before_df: DataFrame
) -> DataFrame:
    key_column = "dim_date_id_trip"
    date_key = warehouse.calendar().key("day").alias(key_column)
    metric_dfs = [
        df.withColumn("day", TRIPS.day).select(date_key, F.lit(1).alias(name))
        for name, df in dfs_by_metric.items()
    ]
    metric_dfs += [
        fact_before_df.selectExpr(key_column, "trip_count AS trips_before"),
        warehouse.fact_trips.read().selectExpr(
            key_column, "trip_count AS trips_after", "trip_distance_sum_km AS km_after"
        ),
    ]
    unioned_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), metric_dfs
    )
    count_columns = [*dfs_by_metric, "trips_before", "trips_after"]
    totals = (F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns)
    return unioned_df.groupBy(key_column).agg(
        *totals, F.sum("km_after").alias("km_after")
    )
