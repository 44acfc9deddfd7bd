"""Expose warehouse tables as temporary views for ad hoc Spark SQL queries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokehouse.functions.names import quoted
from spokehouse.jobs.warehouse import Warehouse
from spokehouse.plans import mart, staging
from spokehouse.plans.feeds import TRIPS, WEATHER
from spokehouse.sources.folders import Folder


def register_views(warehouse: Warehouse) -> list[str]:
    """Register point-in-time views of every layer built so far and return the view names."""
    views: dict[str, DataFrame] = {
        "meta_control_snapshot": warehouse.snapshot_control.read(),
        "meta_control_watermark": warehouse.marks(),
        "meta_execution_log": warehouse.log.read(),
        "bronze_trips": warehouse.bronze(TRIPS).read(),
        "bronze_weather": warehouse.bronze(WEATHER).read(),
    }
    if warehouse.history(TRIPS).exists():
        views["trips_snapshot"] = warehouse.history(TRIPS).read()
        views["stg_trips"] = mart.derived_trips(
            staging.staged_trips(views["trips_snapshot"])
        )
        views["int_trips_banded"] = mart.with_trip_bands(views["stg_trips"])
    if warehouse.history(WEATHER).exists():
        views["weather_snapshot"] = warehouse.history(WEATHER).read()
        views["stg_weather"] = staging.stage_weather_history(views["weather_snapshot"])
        views["int_weather"] = mart.enrich_readings_with_lineage(views["stg_weather"])
    if warehouse.latest_release():
        gold = warehouse.gold()
        views["fact_trips"] = gold.fact_trips
        views["dim_date"] = gold.dim_date
        views["dim_weather"] = gold.dim_weather
        if "int_trips_banded" in views:
            trips = views["int_trips_banded"]
            calendar = warehouse.calendar()
            views["int_trips_weather"] = mart.with_dimension_keys(
                trips, gold.dim_weather, calendar
            )
    for layer, prefix in (
        ("bronze", "bronze_"),
        ("silver", ""),
        ("quarantine", "quarantine_"),
    ):
        for name in Folder(warehouse.spark, f"{warehouse.root}/{layer}").names():
            table = warehouse.table(f"{layer}/{name}")
            if prefix + name not in views and table.exists():
                views[prefix + name] = table.read()
    for name, df in views.items():
        df.createOrReplaceTempView(quoted(name))
    return list(views)
