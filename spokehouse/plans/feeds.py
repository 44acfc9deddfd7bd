"""Definitions of the two raw feeds: their columns, keys and deduplication order."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.names import quoted
from spokehouse.functions.parsing import read_date, read_int, read_time
from spokehouse.operators.cleaning import (
    Cast,
    all_not_null,
    empty_as_null,
    deduplicate_by_key,
)

# The columns of a trip file.
TRIP_COLUMNS = (
    "tripduration",
    "starttime",
    "stoptime",
    "start_station_id",
    "start_station_name",
    "start_station_latitude",
    "start_station_longitude",
    "end_station_id",
    "end_station_name",
    "end_station_latitude",
    "end_station_longitude",
    "bikeid",
    "usertype",
    "birth_year",
    "gender",
)

# The columns of a weather export.
WEATHER_COLUMNS = (
    "time_readable",
    "city_name",
    "country",
    "city_id",
    "city_findname",
    "city_latitude",
    "city_longitude",
    "city_location",
    "weather_description",
    "weather_main",
    "temperature",
    "humidity",
    "pressure",
    "wind_speed",
    "wind_deg",
    "metadata_filename",
    "metadata_file_row_number",
    "metadata_file_last_modified",
)

# The latest export takes precedence, then the highest row number within that export.
EXPORT_ORDER = (
    Cast("export_time", "metadata_file_last_modified", read_time),
    Cast("export_row", "metadata_file_row_number", read_int),
)


@dataclass(frozen=True)
class Feed:
    """A source table of string columns, whose ``keys`` are compared as exact strings.

    ``time_column`` is part of the key, so all rows for a key share one date. Deduplication keeps
    the row ranked highest by ``precedence``, which lists stored columns or casts of them.
    """

    name: str
    columns: tuple[str, ...]
    keys: tuple[str, ...]
    time_column: str
    precedence: tuple[str | Cast, ...]
    empty_is_null: bool = False

    @property
    def day(self) -> Column:
        """The row's partition date, or null if its timestamp cannot be parsed."""
        return read_date(quoted(self.time_column))

    @property
    def grouping_keys(self) -> tuple[str, ...]:
        """The keys with the time column last, as Spark sorts on a prefix that timestamps share."""
        return tuple(sorted(self.keys, key=lambda name: name == self.time_column))

    def _has_key(self) -> Column:
        if self.empty_is_null:
            conditions = (
                f"{key} IS NOT NULL AND {key} != ''" for key in map(quoted, self.keys)
            )
            return F.expr(" AND ".join(conditions))
        return all_not_null(self.keys)

    def keyless(self, df: DataFrame) -> DataFrame:
        """Return rows with an incomplete key."""
        return df.filter(~self._has_key())

    def keyed(self, df: DataFrame) -> DataFrame:
        """Return rows with a complete key, with empty strings set to null if ``empty_is_null``."""
        keyed_df = df.filter(self._has_key())
        return empty_as_null(keyed_df) if self.empty_is_null else keyed_df

    def latest(self, df: DataFrame, *, sieve: bool = False) -> DataFrame:
        """Return the latest row for each key, excluding rows with an incomplete key."""
        return self.winners(self.keyed(df), self.grouping_keys, sieve=sieve)

    def winners(
        self,
        df: DataFrame,
        keys: tuple[str, ...],
        required_columns: Collection[str] | None = None,
        *,
        sieve: bool = False,
    ) -> DataFrame:
        """Deduplicate on ``keys``, keeping the row ranked highest by this feed's precedence."""
        cast_columns = {
            col.name: col.column for col in self.precedence if isinstance(col, Cast)
        }
        order_columns = [
            col.name if isinstance(col, Cast) else col for col in self.precedence
        ]
        cast_df = df.select("*", *cast_columns.values())
        return deduplicate_by_key(
            cast_df, keys, order_columns, required_columns, sieve=sieve
        ).drop(*cast_columns)


TRIPS = Feed(
    name="TRIPS",
    columns=(*TRIP_COLUMNS, "meta_filename"),
    keys=("starttime", "bikeid"),
    time_column="starttime",
    precedence=("meta_filename",),
)
WEATHER = Feed(
    name="WEATHER",
    columns=WEATHER_COLUMNS,
    keys=("time_readable",),
    time_column="time_readable",
    precedence=EXPORT_ORDER,
    empty_is_null=True,
)
FEEDS = {feed.name: feed for feed in (TRIPS, WEATHER)}
