"""Deduplicate runs of consecutive lines, using only Spark's built-in functions.

A *window* is the shortest sequence of lines, starting or ending at a given line, that qualifies as
a run. Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum line hash of each window
as a fingerprint. Identical windows select the same line, so every repeated run shares a fingerprint
with its first occurrence, and only positions with a shared fingerprint need further comparison.

Each such position is extended left and right to cover the windows that selected it. Positions with
the same extension are grouped rather than compared pairwise, so a line that appears in a third of
all documents costs no more than any other. Overlapping extensions are merged into complete runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.documents import document_key
from spokehouse.operators.cleaning import with_columns_evaluated_once
from spokehouse.operators.joins import lookup_join
from spokehouse.session import checkpoint, materialized

_WHITE_SPACE = " \t\r\x0b\x0c"


def remove_repeated_runs(
    docs: DataFrame,
    min_lines: int = 3,
    min_chars: int = 200,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    count_column: str | None = "lines_removed",
) -> DataFrame:
    """Return every row of ``docs`` with the lines found by :func:`find_repeated_lines` removed.

    The remaining lines keep their order and content. Null and empty texts are unchanged, and a
    fully duplicated text keeps only its blank lines. Other columns pass through, except that
    ``count_column``, if given, is set to the number of lines removed.
    """
    repeated = find_repeated_lines(
        docs, min_lines, min_chars, id_column=id_column, text_column=text_column
    )
    text, suffix = docs[text_column], uuid.uuid4().hex
    join_condition = document_key(docs[id_column], text) == repeated["document"]
    # A shuffle hash join avoids broadcasting the corpus-sized line numbers or sorting the texts.
    joined = docs.join(repeated.hint("shuffle_hash"), join_condition, "left")

    # Unique names avoid column collisions. Packing the caller's columns into a struct would too,
    # but Spark builds an invalid plan when it prunes fields of a struct passed through a generator.
    removed_col, lines_col, output_col = (
        f"{name}_{suffix}" for name in ("removed", "lines", "remaining")
    )
    df = joined.select(docs["*"], repeated["line_numbers"].alias(removed_col))
    df = with_columns_evaluated_once(
        df, F.when(F.isnotnull(removed_col), F.split(text, "\n")).alias(lines_col)
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), removed_col
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda i: F.get(lines_col, i)), "\n"
    )
    new_text = F.when(F.isnull(removed_col), text).otherwise(deduped_text)
    df = with_columns_evaluated_once(df, new_text.alias(output_col)).withColumn(
        text_column, F.col(output_col)
    )
    if count_column:
        df = df.withColumn(
            count_column, F.coalesce(F.array_size(removed_col), F.lit(0))
        )
    return df.drop(removed_col, lines_col, output_col)


def find_repeated_lines(
    docs: DataFrame,
    min_lines: int = 3,
    min_chars: int = 200,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the ``line_numbers`` of repeated runs per affected ``document`` (id and text hash).

    A run has at least ``min_lines`` lines or ``min_chars`` characters. It is repeated if it also
    occurs in a document with a smaller id, or starts earlier in the same document. Lines are
    zero-indexed and trimmed of surrounding whitespace before comparison. Blank lines are skipped.

    Texts are never truncated. Rows with the same id and text count as one document. Null ids sort
    first, and ties are broken by text hash. Empty input returns no rows.
    """
    if min_lines < 1:
        raise ValueError("A run has at least one line.")
    text = docs[text_column]
    df = docs.select(
        document_key(docs[id_column], text).alias("document"), text.alias("text")
    )
    with materialized(
        _select_fingerprints(_hash_lines(df), min_lines, min_chars)
    ) as fingerprints:
        duplicate_fingerprints = (
            fingerprints.groupBy("fingerprint").count().filter("count > 1")
        )
        matches = lookup_join(
            fingerprints, duplicate_fingerprints, ["fingerprint"], "left_semi"
        )
        with materialized(
            matches.select("document", "fingerprint", F.inline("reach"))
        ) as windows:
            return checkpoint(_collect_duplicate_lines(windows))


def _hash_lines(df: DataFrame) -> DataFrame:
    """Return ``marks`` (two hashes and length) and ``numbers`` of non-blank lines per document."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        signature = F.struct(
            F.xxhash64(line).alias("hash"),
            F.crc32(line).alias("crc"),
            F.length(line).alias("chars"),
        )
        return F.struct(signature.alias("mark"), line_number.alias("number"))

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_WHITE_SPACE))
    )
    non_blank = F.filter(
        F.transform(trimmed, build_line_struct), lambda line: line["mark"]["chars"] > 0
    )
    df = with_columns_evaluated_once(df, non_blank.alias("lines")).drop("text")
    signatures = F.col("lines.mark").alias("marks")
    line_numbers = F.col("lines.number").alias("numbers")
    return with_columns_evaluated_once(df, signatures, line_numbers).drop("lines")


def _select_fingerprints(lines: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return each selected line's ``fingerprint`` and the windows that selected it (``reach``)."""

    def min_window_length(start: Column) -> Column:
        """Return the minimum window length from ``start``, or null if the document ends first."""
        char_count, candidates = F.lit(0), []
        for length in range(1, min_lines + 1):
            char_count = char_count + F.get("marks", start + (length - 1))["chars"]
            candidates.append(
                F.when(char_count >= (min_chars if length < min_lines else 0), length)
            )
        return F.coalesce(*candidates)

    def build_window(start: Column, length: Column) -> Column:
        signatures = F.slice("marks", start + 1, length)
        # Break ties with the rightmost minimum so that the next window can reuse it.
        position_from_right = F.array_position(
            F.reverse(signatures), F.array_min(signatures)
        )
        return F.struct(
            (start + length - position_from_right).alias("selected"),
            F.xxhash64(signatures).alias("extension"),
            F.slice("numbers", start + 1, length).alias("line_numbers"),
        )

    def build_windows_at(min_length: Column, start: Column) -> Column:
        """Build the shortest window, plus longer ones that need their first line to form a run."""
        max_length = F.coalesce(F.get("shortest", start + 1), F.size("marks") - start)
        lengths = F.when(min_length.isNull(), F.array()).otherwise(
            F.sequence(min_length, F.greatest(min_length, max_length))
        )
        return F.transform(lengths, lambda length: build_window(start, length))

    def build_fingerprint(signature: Column, index: Column) -> Column:
        covering = F.slice(
            "windows", F.greatest(index - (min_lines - 2), F.lit(1)), min_lines
        )
        selected_by = F.filter(
            F.flatten(covering), lambda window: window["selected"] == index
        )
        return F.struct(
            signature["hash"].alias("fingerprint"), selected_by.alias("reach")
        )

    min_lengths = F.transform("marks", lambda _, start: min_window_length(start))
    lines = with_columns_evaluated_once(lines, min_lengths.alias("shortest"))
    windows = with_columns_evaluated_once(
        lines, F.transform("shortest", build_windows_at).alias("windows")
    )
    positions = windows.select(
        "document", F.inline_outer(F.transform("marks", build_fingerprint))
    )
    return positions.filter(F.size("reach") > 0)


def _collect_duplicate_lines(windows: DataFrame) -> DataFrame:
    keys = ["fingerprint", "extension"]
    position = F.struct("document", "selected")
    first_seen = windows.groupBy(*keys).agg(F.min(position).alias("first"))
    duplicates = lookup_join(windows, first_seen, keys, "inner").filter(
        position != F.col("first")
    )
    line_numbers = duplicates.select(
        "document", F.explode("line_numbers").alias("number")
    )
    return line_numbers.groupBy("document").agg(
        F.sort_array(F.collect_set("number")).alias("line_numbers")
    )
