"""Initialize a warehouse's snapshot control table and calendar."""

from __future__ import annotations

from datetime import date, datetime

from spokehouse.jobs.gold import rebuild_fact_days
from spokehouse.jobs.runs import DEPLOYMENT, Run
from spokehouse.jobs.warehouse import CONTROL_SCHEMA, Warehouse
from spokehouse.plans.calendar import Calendar
from spokehouse.plans.feeds import TRIPS, WEATHER
from spokehouse.session import create_local_dataframe

# Start of the first snapshot window, and the number of days processed per run for each feed.
FIRST_WINDOW_START = datetime(2019, 1, 1)
WINDOW_DAYS = {TRIPS: 30, WEATHER: 730}


def seed_snapshot_control(
    warehouse: Warehouse, start: datetime = FIRST_WINDOW_START
) -> None:
    """Replace all control rows with one active row per feed."""
    seed_rows = [
        ("bronze", "silver", feed.name, ",".join(feed.keys), feed.time_column)
        + (start, days, True, None)
        for feed, days in WINDOW_DAYS.items()
    ]
    warehouse.snapshot_control.overwrite(
        create_local_dataframe(warehouse.spark, seed_rows, CONTROL_SCHEMA).coalesce(1)
    )


def publish_calendar(warehouse: Warehouse, calendar: Calendar = Calendar()) -> None:
    """Write the calendar to bronze and publish it to gold."""
    staging_table = warehouse.table("bronze/dim_date")
    staging_table.overwrite(calendar.rows(warehouse.spark), calendar=str(calendar))
    staging_table.publish(warehouse.dim_date)


def resize_calendar(warehouse: Warehouse, calendar: Calendar) -> set[date | None]:
    """Publish a calendar and re-key the loaded trips on the dates it adds or removes.

    Returns the date keys that gained or lost a trip. The new calendar and the re-keyed fact table
    become visible to reports atomically. If the job fails between the two writes, the next fact
    load completes the re-keying.
    """
    publish_calendar(warehouse, calendar)
    if not (warehouse.fact_trips.exists() and warehouse.history(TRIPS).exists()):
        return set()
    rebuilt_dates = rebuild_fact_days(warehouse, [])
    warehouse.release_gold()
    return rebuilt_dates


def deploy(warehouse: Warehouse, run: Run, calendar: Calendar = Calendar()) -> None:
    """Seed the control table and publish the calendar. Redeploying resets both."""
    with warehouse.log.step(run, DEPLOYMENT):
        seed_snapshot_control(warehouse)
        resize_calendar(warehouse, calendar)
