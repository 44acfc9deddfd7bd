"""Exchange tables with other tools through the Spark catalog or plain Parquet."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators.cleaning import normalize_columns
from spokehouse.sources.folders import escape_glob


def read_table(spark: SparkSession, name_or_path: str) -> DataFrame | None:
    """Read a catalog table, or a Parquet path if the argument has a slash; return ``None`` if missing."""
    try:
        if "/" in name_or_path:
            return normalize_columns(spark.read.parquet(escape_glob(name_or_path)))
        return normalize_columns(spark.table(name_or_path))
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
            return None
        raise


def save_table(df: DataFrame, name: str, path: str) -> None:
    """Write ``df`` as Parquet and register it in the catalog. Fails if ``path`` already exists."""
    df.write.parquet(path)
    df.sparkSession.catalog.createTable(name, path, "parquet", df.schema)
