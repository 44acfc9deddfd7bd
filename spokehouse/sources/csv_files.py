"""Read CSV as string columns using a fixed dialect: header, commas, double quotes, backslash escapes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.names import quoted
from spokehouse.operators.cleaning import normalize_columns
from spokehouse.sources.folders import COLON_SAFE_FS_OPTIONS, escape_glob

CSV_DIALECT = {"header": True, "sep": ",", "quote": '"', "escape": "\\"}
CORRUPT_RECORD_COLUMN = "malformed_text"


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    columns: Sequence[str] | None = None,
    *,
    glob: str = "*",
    multiline: bool = False,
    file_column: str | None = None,
) -> DataFrame:
    """Read the given CSV files, or all files under a directory whose names match ``glob``.

    Column names come from the header, and a header mismatch between files fails the read. If
    ``columns`` is given, it names the fields by position, and the raw text of malformed records is
    stored in ``malformed_text``. ``multiline`` allows line breaks in quoted fields but limits
    parallelism to one task per file. ``file_column`` names an extra column for the source file name.
    """
    reader = spark.read.options(
        **CSV_DIALECT,
        **COLON_SAFE_FS_OPTIONS,
        enforceSchema=columns is not None,
        multiLine=multiline,
        recursiveFileLookup=True,
        pathGlobFilter=glob,
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
    )
    if columns is not None:
        reader = reader.schema(text_schema([*columns, CORRUPT_RECORD_COLUMN]))
    paths = path if isinstance(path, list) else [str(path)]
    df = reader.csv(list(map(escape_glob, paths)))
    if file_column:
        df = df.withColumn(file_column, F.expr(decode_uri("_metadata.file_name")))
    return normalize_columns(df)


def text_schema(columns: Iterable[str]) -> str:
    """Return a DDL schema that declares every column as a string."""
    return ", ".join(f"{quoted(name)} string" for name in columns)


def decode_uri(uri_expr: str) -> str:
    """Return a SQL expression that decodes a percent-encoded path from Spark's ``_metadata`` column."""
    return f"url_decode(replace({uri_expr}, '+', '%2B'))"
