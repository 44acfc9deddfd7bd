"""Sets of dates and date ranges for filtering rows."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DateSet:
    """A set of individual dates and inclusive date ranges. A ``None`` entry matches null dates."""

    listed: frozenset[date | None] = frozenset()
    spans: tuple[tuple[date, date], ...] = ()

    @classmethod
    def of(cls, dates: Iterable[date | None]) -> DateSet:
        """Create a set containing exactly the given dates."""
        return cls(listed=frozenset(dates))

    @classmethod
    def between(cls, start: date | None, end: date | None) -> DateSet:
        """Create an inclusive range from ``start`` to ``end``; ``None`` leaves that side unbounded."""
        return cls(spans=((start or date.min, end or date.max),))

    def __or__(self, other: DateSet) -> DateSet:
        return DateSet(self.listed | other.listed, self.spans + other.spans)

    def or_undated(self) -> DateSet:
        """Return a copy of this set that also matches null dates."""
        return self | DateSet.of([None])

    def hold(self, column: str) -> Column:
        """Return a predicate testing whether the date in ``column`` is in this set; never null."""
        conditions = [
            f"{column} >= DATE '{start}' AND {column} <= DATE '{end}'"
            for start, end in self.spans
        ]
        if non_null_dates := sorted(self.listed - {None}):
            conditions.append(
                f"{column} IN ("
                + ", ".join(f"DATE '{day}'" for day in non_null_dates)
                + ")"
            )
        predicate = " OR ".join(conditions) or "false"
        if None in self.listed:
            return F.expr(f"{column} IS NULL OR {predicate}")
        return F.expr(f"{column} IS NOT NULL AND ({predicate})")
