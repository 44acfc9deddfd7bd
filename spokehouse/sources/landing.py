"""Read landing folders whose CSV files have inconsistent schemas.

Spark's CSV reader applies one schema to all files. Here the executors first fetch the header of
each file. The files are then read as plain text, so large ones still split across tasks, and each
record's fields are mapped to columns using the header of its own file.
"""

from __future__ import annotations

import io
import re
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.csv_text import parse_csv_line
from spokehouse.functions.names import quoted, text_literal
from spokehouse.operators.cleaning import with_columns_evaluated_once
from spokehouse.operators.joins import lookup_join
from spokehouse.session import create_local_dataframe, materialized, ship_package
from spokehouse.sources.csv_files import CORRUPT_RECORD_COLUMN, decode_uri, read_csv
from spokehouse.sources.folders import (
    COLON_SAFE_FS_OPTIONS,
    Folder,
    resolve_arrow_location,
    escape_glob,
)

# An optional Parquet table in the root. It maps each subfolder to the original path of its files,
# to support names that are not valid on the file system.
MANIFEST = "_manifest"
MANIFEST_SCHEMA = "subfolder string, file_path string"

# Column names, or a mapping from output column name to source header name.
Columns = Sequence[str] | Mapping[str, str]

_SCHEME_AND_HOST = r"^[^/]*(//[^/]*)?"
_READ_OPTIONS = {"recursiveFileLookup": True, **COLON_SAFE_FS_OPTIONS}
_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_STRIP_TRAILING_CR_SQL = (
    "IF(endswith(value, char(13)), left(value, length(value) - 1), value)"
)

# Paths that Spark skips when listing files, and the subset of them that are only metadata files.
_HIDDEN_PATH_PATTERN = re.compile(
    r"(^|/)(\.|_[^/=]*(/|$)|_metadata|_common_metadata)|\._COPYING_$"
)
_METADATA_FILE_PATTERN = re.compile(rf"^{MANIFEST}/|(^|/)(_SUCCESS|\.[^/]*\.crc)$")


class LandingZone:
    """A folder tree of CSV files. A file is accepted if its header has all ``required`` columns.

    Names that start with ``_`` or ``.`` usually mark incomplete uploads. Such files are not read,
    but they are listed as ``hidden`` and are not accepted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        required: Sequence[str],
        *,
        lower_case: bool = False,
    ):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.path
        self.required = list(required)
        self._lower_case = lower_case

    def files(self) -> DataFrame:
        """List each file's relative path, name, size and modification time without reading it."""
        reader = self.spark.read.format("binaryFile").options(**_READ_OPTIONS)
        return self.described(
            _select_file_metadata(reader.load(escape_glob(self.root)))
        )

    def arrivals(self, files_per_batch: int) -> DataFrame:
        """Return a stream of new files. Pass each micro-batch through :meth:`described`."""
        reader = (
            self.spark.readStream.format("binaryFile")
            .schema(_LISTING_SCHEMA)
            .options(**_READ_OPTIONS)
        )
        # By default Spark ignores files last modified more than a week before the newest one.
        reader = reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")
        return _select_file_metadata(reader.load(escape_glob(self.root)))

    def described(self, listing: DataFrame) -> DataFrame:
        """Add relative paths and file names to a listing, and append the folder's hidden files."""
        root_length = len(re.sub(_SCHEME_AND_HOST, "", self.root).rstrip("/"))
        path_sql = decode_uri(f"regexp_replace(file_uri, r'{_SCHEME_AND_HOST}', '')")
        files = listing.selectExpr(
            "*", f"substring({path_sql}, {root_length + 2}) AS file_path"
        )
        if self._folder.names(MANIFEST):
            files = self._renamed(files)
        if hidden_paths := self._hidden_paths():
            hidden_files = create_local_dataframe(
                self.spark, zip(hidden_paths), "file_path string"
            )
            files = files.unionByName(hidden_files, allowMissingColumns=True)
        return files.selectExpr(
            "*",
            "substring_index(file_path, '/', -1) AS file_name",
            "file_uri IS NULL AS hidden",
        )

    def headers(self, files: DataFrame, opened: str = "true") -> DataFrame:
        """Add ``header`` (an array of column names) and ``accepted`` from each file's first line.

        Files for which the SQL predicate ``opened`` is false are neither read nor accepted.
        """
        ship_package(self.spark)
        uri = F.expr(f"IF({opened}, file_uri, NULL)")
        first_line = F.arrow_udf(_read_first_lines, "binary")(uri).cast("string")
        header_sql = "lower(header_line)" if self._lower_case else "header_line"
        names = F.transform(
            parse_csv_line(header_sql), lambda name: F.translate(name, " ", "_")
        )
        missing_columns_sql = (
            f"array_except({_string_array_sql(self.required)}, header)"
        )
        return (
            files.withColumn("value", first_line)
            .selectExpr("* EXCEPT (value)", f"{_STRIP_TRAILING_CR_SQL} AS header_line")
            .withColumn("header", F.coalesce(names, F.array()))
            .withColumn("accepted", F.expr(f"size({missing_columns_sql}) = 0"))
        )

    def lines(self, file_uris: Iterable[str] | None = None) -> DataFrame:
        """Read the given files, or all files by default, as ``(file_uri, line)`` rows."""
        paths = [self.root] if file_uris is None else map(unquote, file_uris)
        text = self.spark.read.options(**_READ_OPTIONS, lineSep="\n").text(
            list(map(escape_glob, paths))
        )
        return text.selectExpr(
            "_metadata.file_path AS file_uri", f"{_STRIP_TRAILING_CR_SQL} AS line"
        )

    def parse(
        self,
        lines: DataFrame,
        headers: DataFrame,
        columns: Columns,
        keys: Sequence[str] = (),
    ) -> DataFrame:
        """Parse lines into ``columns``, file path and name, ``reject_reason`` and raw ``line``.

        ``line`` is null unless ``reject_reason`` is set. Empty and missing fields become null, and
        records with a null in any of ``keys`` are rejected. Every line of a rejected file is
        returned, so none is silently dropped. Materialize the result and pass it through
        :func:`drop_header_rows`.
        """
        content_lines = _join_file_layouts(lines, headers, columns).filter(
            "line != '' OR line = header_line"
        )
        return _map_fields_to_columns(
            with_columns_evaluated_once(
                content_lines, parse_csv_line("line").alias("fields")
            ),
            columns,
            keys,
        )

    @contextmanager
    def records(
        self,
        headers: DataFrame,
        columns: Columns,
        keys: Sequence[str] = (),
        *,
        multiline: bool = False,
    ) -> Iterator[DataFrame]:
        """Yield the parsed records of a bounded file batch, materialized until the context exits.

        With ``multiline``, quoted fields may contain line breaks. Only files with an unclosed quote
        at the end of a line are then re-read, using one task per file.
        """
        uris = [
            uri for (uri,) in headers.filter("NOT hidden").select("file_uri").collect()
        ]
        with materialized(
            self.parse(self.lines(uris), headers, columns, keys)
        ) as parsed:
            records = drop_header_rows(parsed)
            if multiline:
                malformed = parsed.filter("reject_reason = 'malformed_record'")
                unclosed_quote_rows = malformed.filter(parse_csv_line("line").isNull())
                multiline_files = headers.join(unclosed_quote_rows, "file_path", "semi")
                records = self._reread(records, multiline_files, columns, keys)
            yield add_hidden_file_rejects(records, headers)

    def validate(self, columns: Sequence[str]) -> DataFrame:
        """Report each file's schema drift from ``columns`` and its line counts, in one scan."""
        width_counts = (
            self.lines()
            .groupBy("file_uri", _count_csv_fields("line").alias("width"))
            .count()
        )
        width_histograms = width_counts.groupBy("file_uri").agg(
            F.collect_list(F.struct("width", "count")).alias("tally")
        )
        files = self.headers(self.files()).withColumn(
            "first_width", _count_csv_fields("header_line")
        )

        def build_line_count_sql(predicate: str) -> str:
            count_sql = f"IF({predicate}, t.count - int(t.width <=> first_width), 0)"
            return (
                f"coalesce(aggregate(tally, 0L, (total, t) -> total + {count_sql}), 0)"
            )

        expected_sql = _string_array_sql(columns)
        return files.join(width_histograms, "file_uri", "left").selectExpr(
            "file_path",
            "accepted",
            f"array_join(array_except({expected_sql}, header), ',') AS missing_columns",
            f"array_join(filter(header, name -> NOT array_contains({expected_sql}, name)), ',')"
            " AS unknown_columns",
            build_line_count_sql("t.width = 0") + " AS empty_lines",
            build_line_count_sql("t.width IS NULL OR t.width NOT IN (0, size(header))")
            + " AS malformed_records",
            build_line_count_sql("t.width > 0 AND t.width = size(header)")
            + " AS good_records",
        )

    def _renamed(self, files: DataFrame) -> DataFrame:
        reader = self.spark.read.schema(MANIFEST_SCHEMA)
        manifest = reader.parquet(f"{escape_glob(self.root)}/{MANIFEST}/part-*")
        with_subfolder = files.withColumn(
            "subfolder", F.substring_index("file_path", "/", 1)
        )
        joined = with_subfolder.join(
            manifest.toDF("subfolder", "true_path"), "subfolder", "left"
        )
        renamed = joined.withColumn("file_path", F.coalesce("true_path", "file_path"))
        return renamed.select(*files.columns)

    def _hidden_paths(self) -> list[str]:
        filesystem, root = resolve_arrow_location(self.root)
        entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        paths = (entry.path[len(root) + 1 :] for entry in entries if entry.is_file)
        return [
            path
            for path in paths
            if _HIDDEN_PATH_PATTERN.search(path)
            and not _METADATA_FILE_PATTERN.search(path)
        ]

    def _reread(
        self,
        records: DataFrame,
        headers: DataFrame,
        columns: Columns,
        keys: Sequence[str],
    ) -> DataFrame:
        uris_by_width = (
            headers.groupBy(F.size("header")).agg(F.collect_list("file_uri")).collect()
        )
        if uris_by_width:
            records = lookup_join(
                records, headers.select("file_path"), ["file_path"], "anti"
            )
        for width, uris in uris_by_width:
            names = [f"field_{index}" for index in range(width)]
            rows = read_csv(
                self.spark, list(map(unquote, uris)), names, multiline=True
            ).selectExpr(
                "_metadata.file_path AS file_uri",
                f"{CORRUPT_RECORD_COLUMN} AS line",
                f"IF({CORRUPT_RECORD_COLUMN} IS NULL, array({', '.join(names)}), NULL) AS fields",
            )
            records = records.union(
                _map_fields_to_columns(
                    _join_file_layouts(rows, headers, columns), columns, keys
                )
            )
        return records


def drop_header_rows(parsed: DataFrame) -> DataFrame:
    """Drop each accepted file's header row. Later lines identical to it are kept as records."""
    is_header = F.col("reject_reason").eqNullSafe("header")
    header_counts = (
        parsed.filter(is_header).selectExpr("struct(*) AS row").groupBy("row").count()
    )
    repeated_headers = header_counts.selectExpr(
        "inline(array_repeat(row, int(count) - 1))"
    )
    return parsed.filter(~is_header).union(
        repeated_headers.withColumn("reject_reason", F.lit(None))
    )


def add_hidden_file_rejects(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Add a rejected record for each hidden file."""
    hidden_rejects = headers.filter("hidden").selectExpr(
        "file_path", "file_name", "'hidden_file' AS reject_reason"
    )
    return records.unionByName(hidden_rejects, allowMissingColumns=True)


def get_header_names(headers: DataFrame) -> list[str]:
    """Return the distinct column names of accepted files, in order of first appearance by path."""
    names = headers.filter("accepted").select("file_path", F.posexplode("header"))
    first_occurrences = (
        names.groupBy("col").agg(F.min(F.struct("file_path", "pos"))).collect()
    )
    return [name for name, _ in sorted(first_occurrences, key=lambda row: row[1])]


def _select_file_metadata(listing: DataFrame) -> DataFrame:
    return listing.selectExpr(
        "_metadata.file_path AS file_uri",
        "length AS file_bytes",
        "modificationTime AS modified_at",
    )


def _read_first_lines(uris: pa.Array) -> pa.Array:
    def read_first_line(uri: str) -> bytes:
        filesystem, path = resolve_arrow_location(unquote(uri))
        with io.BufferedReader(filesystem.open_input_stream(path)) as stream:
            return stream.readline().removeprefix(BOM_UTF8).removesuffix(b"\n")

    return pa.array(
        [uri and read_first_line(uri) for uri in uris.to_pylist()], pa.binary()
    )


def _string_array_sql(values: Iterable[str]) -> str:
    return f"array({', '.join(map(text_literal, values))})"


def _count_csv_fields(line_column: str) -> Column:
    return F.when(F.col(line_column) == "", 0).otherwise(
        F.array_size(parse_csv_line(line_column))
    )


def _join_file_layouts(
    rows: DataFrame, headers: DataFrame, columns: Columns
) -> DataFrame:
    names_sql = _string_array_sql(
        columns.values() if isinstance(columns, Mapping) else columns
    )
    layouts = headers.selectExpr(
        *("file_uri", "file_path", "file_name", "header_line", "accepted"),
        "size(header) AS width",
        f"transform({names_sql}, name -> int(array_position(header, name)) - 1) AS places",
    )
    return lookup_join(rows, layouts, ["file_uri"], "inner")


def _map_fields_to_columns(
    rows: DataFrame, columns: Columns, keys: Sequence[str]
) -> DataFrame:
    column_exprs = {
        name: f"nullif(get(fields, get(places, {index})), '')"
        for index, name in enumerate(columns)
    }
    has_null_key = (
        " OR ".join(f"{column_exprs[key]} IS NULL" for key in keys) or "false"
    )
    reject_reason_sql = f"""CASE WHEN NOT accepted THEN 'rejected_file'
                      WHEN line = header_line THEN 'header'
                      WHEN fields IS NULL OR size(fields) != width THEN 'malformed_record'
                      WHEN {has_null_key} THEN 'null_key' END"""
    return rows.selectExpr("*", f"{reject_reason_sql} AS reject_reason").selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in column_exprs.items()),
        "file_path",
        "file_name",
        "IF(reject_reason IS NULL, NULL, line) AS line",
        "reject_reason",
    )
