"""Maintain one watermark per bike in the watermark table."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.jobs.runs import Run
from spokehouse.jobs.warehouse import Warehouse
from spokehouse.operators import watermarks
from spokehouse.operators.merging import upsert_by_key
from spokehouse.plans.feeds import TRIPS
from spokehouse.plans.staging import filter_valid_key_trips, with_trip_key
from spokehouse.session import checkpoint

logger = logging.getLogger(__name__)


def bike_watermark_key() -> Column:
    """Build the watermark entity name from a trip's typed ``bike_id``."""
    return F.expr("'BIKE_' || string(bike_id)")


def filter_trips_after_watermarks(
    bronze_df: DataFrame, watermarks_df: DataFrame
) -> DataFrame:
    """Return raw trips starting after their bike's watermark, with the typed key and ``mark``."""
    return watermarks.apply_watermarks(
        filter_valid_key_trips(bronze_df),
        watermarks_df,
        bike_watermark_key(),
        "start_time",
    )


def sync_watermarks_from_history(warehouse: Warehouse, run: Run) -> None:
    """Set each bike's watermark to its latest start time in the history, across all versions."""
    trips_df = filter_valid_key_trips(warehouse.history(TRIPS).read())
    watermarks_df = warehouse.watermarks.read()
    warehouse.watermarks.overwrite(
        watermarks.upsert_watermarks(
            watermarks_df, trips_df, bike_watermark_key(), "start_time", run.time
        )
    )


def add_missing_watermarks(warehouse: Warehouse, run: Run) -> DataFrame:
    """Initialize a watermark for each bike in bronze that lacks one.

    Returns all watermarks, with the new ones flagged as ``created``.
    """
    trips_df = filter_valid_key_trips(warehouse.bronze(TRIPS).read())
    existing_df = warehouse.watermarks.read()
    watermarks_df = checkpoint(
        watermarks.init_watermarks(
            existing_df, trips_df, bike_watermark_key(), "start_time", run.time
        )
    )
    warehouse.watermarks.overwrite(watermarks_df.drop("created"))
    return watermarks_df


def advance_watermarks(warehouse: Warehouse, run: Run) -> DataFrame:
    """Advance the watermark of each bike in bronze by its unit; return each with its ``status``.

    Watermarks that cannot be advanced are logged as errors and quarantined.
    """
    bikes_df = (
        with_trip_key(warehouse.bronze(TRIPS).read())
        .select("bike_id")
        .distinct()
        .dropna()
    )
    entities_df = bikes_df.select(bike_watermark_key().alias("entity_name"))
    watermarks_df = warehouse.watermarks.read()
    result_df = checkpoint(
        watermarks.increment_watermarks(watermarks_df, entities_df, run.time)
    )

    failed_df = result_df.filter("status != 'advanced'")
    warehouse.set_aside("watermarks", failed_df, run.id)
    for status, count in failed_df.groupBy("status").count().collect():
        logger.error("%d watermarks were not advanced: %s.", count, status)
    advanced_df = result_df.filter("status = 'advanced'").drop("status")
    warehouse.watermarks.overwrite(
        upsert_by_key(watermarks_df, advanced_df, ["entity_name"])
    )
    return result_df
