"""Incremental load watermarks, stored as one row per entity and processed in bulk.

An entity is a table, or a key within a table, such as a bike. The watermark table grows with the
data, so it is joined like any other table and broadcast only if Spark finds it small enough.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.times import timestamp_ntz_literal
from spokehouse.operators.cleaning import deduplicate_by_key
from spokehouse.operators.joins import lookup_join
from spokehouse.session import create_local_dataframe

WATERMARK_SCHEMA = (
    "entity_name string, last_extracted_date date, last_extracted_timestamp timestamp_ntz,"
    " increment_unit string, last_updated_at timestamp_ntz"
)
# Fallback for entities without a usable watermark.
DEFAULT_WATERMARK = datetime(1900, 1, 1)

_ENTITY_KEY = ["entity_name"]
_INCREMENT_UNIT_SQL = "upper(trim(increment_unit))"


def high_watermark(df: DataFrame, time_column: Column | str) -> datetime | None:
    """Return the maximum of ``time_column``, or ``None`` if it has no non-null values."""
    return df.agg(F.max(time_column)).first()[0]


def filter_after_watermark(
    df: DataFrame, time_column: str, watermark: datetime | None
) -> DataFrame:
    """Return the rows strictly later than ``watermark``."""
    return df.filter(
        F.col(time_column) > timestamp_ntz_literal(watermark or DEFAULT_WATERMARK)
    )


def resolve_watermarks(watermarks: DataFrame) -> DataFrame:
    """Return each ``entity_name`` with its effective watermark as ``mark``.

    This is the last extracted date at midnight for unit ``DAY``, and the last extracted timestamp
    otherwise.
    """
    midnight = "CAST(last_extracted_date AS TIMESTAMP_NTZ)"
    watermark_sql = f"IF({_INCREMENT_UNIT_SQL} = 'DAY', {midnight}, last_extracted_timestamp) AS mark"
    return watermarks.selectExpr("entity_name", watermark_sql)


def apply_watermarks(
    df: DataFrame, watermarks: DataFrame, entity: Column, time_column: str
) -> DataFrame:
    """Return the rows strictly later than their entity's watermark, which is added as ``mark``."""
    return (
        lookup_join(
            df.withColumn("entity_name", entity),
            resolve_watermarks(watermarks),
            _ENTITY_KEY,
        )
        .withColumn(
            "mark", F.coalesce("mark", timestamp_ntz_literal(DEFAULT_WATERMARK))
        )
        .filter(F.col(time_column) > F.col("mark"))
        .drop("entity_name")
    )


def set_watermark(
    watermarks: DataFrame,
    entity: str,
    watermark: date | datetime,
    run_time: datetime,
    unit: str = "SECOND",
) -> DataFrame:
    """Upsert one entity's watermark and return all watermarks."""
    day, timestamp = (
        (None, watermark) if isinstance(watermark, datetime) else (watermark, None)
    )
    row = (entity, day, timestamp, unit.strip().upper(), run_time)
    other_watermarks = watermarks.filter(F.col("entity_name") != entity)
    return other_watermarks.unionByName(
        create_local_dataframe(watermarks.sparkSession, [row], WATERMARK_SCHEMA)
    )


def upsert_watermarks(
    watermarks: DataFrame,
    df: DataFrame,
    entity: Column,
    time_column: str,
    run_time: datetime,
) -> DataFrame:
    """Set each entity's watermark to its latest timestamp in ``df`` and return all watermarks.

    This can move a watermark backwards. Entities without a non-null timestamp keep their watermark.
    """
    latest = (
        df.filter(F.col(time_column).isNotNull())
        .groupBy(entity.alias("entity_name"))
        .agg(
            F.max(time_column).alias("last_extracted_timestamp"),
            F.lit(True).alias("fresh"),
        )
    )
    combined = watermarks.unionByName(
        _with_watermark_metadata(latest, "SECOND", run_time), allowMissingColumns=True
    )
    return deduplicate_by_key(combined, _ENTITY_KEY, ["fresh"]).drop("fresh")


def init_watermarks(
    watermarks: DataFrame,
    df: DataFrame,
    entity: Column,
    time_column: str,
    run_time: datetime,
) -> DataFrame:
    """Initialize watermarks for new entities and return all watermarks.

    Each new watermark is set to the day before the entity's first row and flagged as ``created``.
    """
    initial_dates = df.groupBy(entity.alias("entity_name")).agg(
        F.date_sub(F.min(time_column).cast("date"), 1).alias("last_extracted_date")
    )
    new_watermarks = _with_watermark_metadata(
        initial_dates.join(watermarks, _ENTITY_KEY, "anti"), "DAY", run_time
    )
    return watermarks.withColumn("created", F.lit(False)).unionByName(
        new_watermarks.withColumn("created", F.lit(True)), allowMissingColumns=True
    )


def increment_watermarks(
    watermarks: DataFrame, entities: DataFrame, run_time: datetime
) -> DataFrame:
    """Advance the watermark of each distinct ``entity_name`` by one unit and add a ``status``.

    The status is ``advanced`` on success, ``not_found`` if the row or its unit is missing, or
    ``mismatch`` if the unit is unknown or its column is null. Only ``advanced`` watermarks change.
    """
    can_advance_date = (
        f"{_INCREMENT_UNIT_SQL} = 'DAY' AND last_extracted_date IS NOT NULL"
    )
    can_advance_timestamp = f"{_INCREMENT_UNIT_SQL} IN ('HOUR', 'SECOND') AND last_extracted_timestamp IS NOT NULL"
    status = f"""CASE WHEN increment_unit IS NULL THEN 'not_found'
                      WHEN {can_advance_date} OR {can_advance_timestamp} THEN 'advanced'
                      ELSE 'mismatch' END"""
    increment_seconds = f"CASE {_INCREMENT_UNIT_SQL} WHEN 'HOUR' THEN 3600 WHEN 'SECOND' THEN 1 ELSE 0 END"
    is_advanced = F.col("status") == "advanced"
    return (
        entities.select("entity_name")
        .distinct()
        .join(watermarks, _ENTITY_KEY, "left")
        .withColumn("status", F.expr(status))
        .withColumns(
            {
                "last_extracted_date": F.expr(
                    f"last_extracted_date + IF({can_advance_date}, 1, 0)"
                ),
                "last_extracted_timestamp": F.expr(
                    f"last_extracted_timestamp + {increment_seconds} * INTERVAL 1 SECOND"
                ),
                "last_updated_at": F.when(
                    is_advanced, timestamp_ntz_literal(run_time)
                ).otherwise(F.col("last_updated_at")),
            }
        )
    )


def _with_watermark_metadata(
    watermarks: DataFrame, unit: str, run_time: datetime
) -> DataFrame:
    return watermarks.withColumns(
        {
            "increment_unit": F.lit(unit),
            "last_updated_at": timestamp_ntz_literal(run_time),
        }
    )
