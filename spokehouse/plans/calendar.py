"""The calendar dimension."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.times import date_key
from spokehouse.sources.days import DateSet


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range from ``first`` to ``last``. Dates outside it get a null date key."""

    first: date = date(2018, 1, 1)
    last: date = date(2020, 1, 31)

    def __post_init__(self):
        if self.first > self.last:
            raise ValueError(
                f"The calendar cannot start on {self.first} and end on {self.last}."
            )

    def __str__(self) -> str:
        return f"{self.first}/{self.last}"

    @classmethod
    def parse(cls, text: str) -> Calendar:
        """Parse a ``first/last`` pair of ISO dates, as produced by ``str``."""
        return cls(*map(date.fromisoformat, text.split("/")))

    def days_beyond(self, other: Calendar) -> DateSet:
        """Return the dates in this calendar that are not in ``other``."""
        days_before = DateSet.between(
            self.first, min(self.last, other.first - timedelta(days=1))
        )
        return days_before | DateSet.between(
            max(self.first, other.last + timedelta(days=1)), self.last
        )

    def rows(self, spark: SparkSession) -> DataFrame:
        """Build the calendar dimension with one row per day."""
        offsets = spark.range((self.last - self.first).days + 1, numPartitions=1)
        return offsets.selectExpr(f"DATE '{self.first}' + int(id) AS date").select(
            date_key("date").alias("dim_date_id"),
            "date",
            F.month("date").alias("month"),
            F.year("date").alias("year"),
            F.date_format("date", "MMMM").alias("month_name"),
            F.quarter("date").alias("quarter"),
        )

    def key(self, date_column: str) -> Column:
        """Return the date key for a column. The calendar has no gaps, so no join is needed."""
        return F.when(
            DateSet.between(self.first, self.last).hold(date_column),
            date_key(date_column),
        )

    def key_days(self, days: Iterable[date | None]) -> set[date | None]:
        """Map ``days`` to the fact table's key dates, using ``None`` outside the calendar."""
        return {day if day and self.first <= day <= self.last else None for day in days}

    def event_days(self, key_days: Iterable[date | None]) -> DateSet:
        """Return all event dates that :meth:`key_days` maps to the given key dates."""
        key_days = set(key_days)
        days = DateSet.of(key_days - {None})
        if None in key_days:
            days |= DateSet.between(None, self.first - timedelta(days=1))
            days |= DateSet.between(self.last + timedelta(days=1), None)
        return days
