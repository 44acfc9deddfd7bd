"""Measure queries over a star schema."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.names import quoted, text_literal
from spokehouse.operators.joins import lookup_join
from spokehouse.sources.days import DateSet

# Maps each attribute name to its selected values. ``None`` selects nulls (the blank member).
Filters = Mapping[str, Collection]


@dataclass(frozen=True)
class Dimension:
    """A dimension whose ``attributes`` are joined to the fact table on ``key``.

    ``rows`` returns one row per key, covering either all keys or at least those referenced by the
    facts of the given days.
    """

    key: str
    attributes: Sequence[str]
    rows: Callable[[DateSet | None], DataFrame]


@dataclass(frozen=True)
class StarModel:
    """A fact table with its dimensions and named measures.

    ``fact`` receives the columns and days a query needs, so it can prune the rest. ``days`` returns
    the days selected by the filters, or ``None`` for all days. ``sums`` lists the additive columns.
    ``measures`` are SQL expressions over their totals, evaluated after aggregation so that
    non-additive measures are correct at every grain.
    """

    fact: Callable[[Collection[str], DateSet | None], DataFrame]
    days: Callable[[Filters], DateSet | None]
    dimensions: Sequence[Dimension]
    sums: Sequence[str]
    measures: Mapping[str, str]

    def join(self, attributes: Sequence[str]) -> DataFrame:
        """Left join the given dimension attributes to every fact row; unmatched rows get nulls."""
        keys = [dimension.key for dimension in self.dimensions]
        return self._attach(self.fact([*keys, *self.sums], None), attributes, None)

    def query(
        self,
        measures: Sequence[str],
        by: Sequence[str] = (),
        filters: Filters | None = None,
    ) -> DataFrame:
        """Compute ``measures`` for each ``by`` group, over the rows that match ``filters``."""
        sum_columns = self._sums_in(measures)
        totals = _sum_by_group(
            self._selected(by, sum_columns, filters or {}), by, sum_columns
        )
        return totals.selectExpr(*map(quoted, by), *self._formulas(measures))

    def query_sets(
        self,
        measures: Sequence[str],
        grouping_sets: Mapping[str, Sequence[str]],
        filters: Filters | None = None,
    ) -> DataFrame:
        """Compute named grouping sets in one pass, labelled by the ``grouping`` column.

        Attributes outside a row's grouping set are null. An empty grouping set returns one row
        even if there are no facts.
        """
        by = list(
            dict.fromkeys(name for names in grouping_sets.values() for name in names)
        )
        sum_columns = self._sums_in(measures)
        base_totals = _sum_by_group(
            self._selected(by, sum_columns, filters or {}), by, sum_columns
        )
        labels = ", ".join(map(text_literal, grouping_sets))
        exploded = base_totals.selectExpr(
            "*", f"explode(array({labels})) AS `grouping`"
        )
        for label in (label for label, names in grouping_sets.items() if not names):
            placeholder_row = base_totals.sparkSession.sql(
                f"SELECT {text_literal(label)} AS `grouping`"
            )
            exploded = exploded.unionByName(placeholder_row, allowMissingColumns=True)

        def mask_attribute(name: str) -> Column:
            matching_labels = ", ".join(
                text_literal(label)
                for label in grouping_sets
                if name in grouping_sets[label]
            )
            return F.expr(
                f"IF(`grouping` IN ({matching_labels}), {quoted(name)}, NULL)"
            )

        masked = exploded.withColumns({name: mask_attribute(name) for name in by})
        totals = _sum_by_group(masked, ["grouping", *by], sum_columns)
        return totals.selectExpr(
            *map(quoted, ["grouping", *by]), *self._formulas(measures)
        )

    def _selected(
        self, by: Sequence[str], sum_columns: Sequence[str], filters: Filters
    ) -> DataFrame:
        """Return the filtered facts with their attributes, joining only the required dimensions."""
        required_attributes = [*by, *filters]
        key_by_attribute = {
            name: dimension.key
            for dimension in self.dimensions
            for name in dimension.attributes
        }
        grain = list(
            dict.fromkeys(
                key_by_attribute.get(name, name) for name in required_attributes
            )
        )
        days = self.days(filters)
        facts = self.fact([*grain, *sum_columns], days)
        if key_by_attribute.keys() & required_attributes:
            # Pre-aggregate so the joins process one row per key, however many facts share it.
            facts = self._attach(
                _sum_by_group(facts, grain, sum_columns), required_attributes, days
            )
        return apply_filters(facts, filters)

    def _attach(
        self, df: DataFrame, attributes: Sequence[str], days: DateSet | None
    ) -> DataFrame:
        for dimension in self.dimensions:
            selected_attributes = [
                name
                for name in dict.fromkeys(attributes)
                if name in dimension.attributes
            ]
            if selected_attributes:
                dimension_df = dimension.rows(days).select(
                    dimension.key, *selected_attributes
                )
                df = lookup_join(df, dimension_df, [dimension.key])
        return df

    def _sums_in(self, measures: Sequence[str]) -> list[str]:
        if not measures or not self.measures.keys() >= set(measures):
            raise ValueError(
                f"Choose measures from {list(self.measures)}, not {list(measures)}."
            )
        return [
            name
            for name in self.sums
            if any(name in self.measures[m] for m in measures)
        ]

    def _formulas(self, measures: Sequence[str]) -> list[str]:
        return [f"{self.measures[name]} AS {quoted(name)}" for name in measures]


def apply_filters(df: DataFrame, filters: Filters) -> DataFrame:
    """Return the rows that match every filter."""
    for name, values in filters.items():
        column = F.col(quoted(name))
        is_selected = column.isin([value for value in values if value is not None])
        df = df.filter(is_selected | column.isNull() if None in values else is_selected)
    return df


def _sum_by_group(
    df: DataFrame, by: Sequence[str], sum_columns: Sequence[str]
) -> DataFrame:
    return df.groupBy(*map(quoted, by)).agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )


def sort_result(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort pre-aggregated chart data and add the row number as ``sort_order``."""
    numbered = df.withColumn(
        "sort_order", F.row_number().over(Window.orderBy(*order_by))
    )
    return numbered.orderBy("sort_order")


def with_percent_of_total(df: DataFrame, measure: str) -> DataFrame:
    """Add a ``percent_of_total`` column for ``measure`` to pre-aggregated chart data."""
    total = F.sum(measure).over(Window.partitionBy())
    return df.withColumn(
        "percent_of_total", F.try_divide(F.col(measure) * 100.0, total)
    )
