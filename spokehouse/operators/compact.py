"""Packing multiple string columns into one to reduce shuffle size.

Spark stores an offset, a length and padding for each string, which in a raw row take as much space
as the strings themselves. Packing them roughly halves the data shuffled, sorted and spilled.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.names import quoted

# The null marker sorts before the terminator, which sorts before any character, escaped or not.
_NULL = r"'\u0000'"
_END = r"'\u0001'"
_ESCAPE = r"'\u0002'"
_ESCAPES = {_ESCAPE: r"'\u0002c'", _END: r"'\u0002b'", _NULL: r"'\u0002a'"}


def pack_strings(exprs: Iterable[str]) -> str:
    """Return SQL that packs ``exprs`` into one string, keeping their left-to-right sort order."""

    def encode(expr: str) -> str:
        for char, escape_sequence in _ESCAPES.items():
            expr = f"replace({expr}, {char}, {escape_sequence})"
        return f"coalesce({expr}, {_NULL})"

    return f"concat_ws({_END}, {', '.join(map(encode, exprs))}, '')"


def split_packed_string(packed_sql: str, num_parts: int) -> Column:
    """Split a :func:`pack_strings` value into an array of parts for :func:`unpack_string`."""
    # split is faster, but it would replace invalid UTF-8 bytes.
    nth_part_sql = (
        f"substring_index(substring_index({packed_sql}, {_END}, _place), {_END}, -1)"
    )
    bytewise_sql = f"transform(sequence(1, {num_parts}), _place -> {nth_part_sql})"
    return F.expr(
        f"IF(is_valid_utf8({packed_sql}), split({packed_sql}, {_END}), {bytewise_sql})"
    )


def unpack_string(parts_col: str, index: int) -> str:
    """Return SQL that decodes the value at ``index`` in a :func:`split_packed_string` column.

    Few strings contain escape sequences, so checking first is cheaper than always unescaping.
    """
    part = unescaped = f"{parts_col}[{index}]"
    for char, escape_sequence in reversed(_ESCAPES.items()):
        unescaped = f"replace({unescaped}, {escape_sequence}, {char})"
    return f"IF(contains({part}, {_ESCAPE}), {unescaped}, IF({part} = {_NULL}, NULL, {part}))"


def transform_with_packed_strings(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    using: Collection[str] = (),
) -> DataFrame:
    """Pack string columns not in ``using`` into ``_texts``, apply ``transform``, then unpack them.

    The transform must preserve ``_texts`` and may group by it. Columns that it adds come last.
    """
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in using
    ]
    if not string_cols:
        return transform(df)
    other_cols = [quoted(name) for name in df.columns if name not in string_cols]
    result_df = transform(
        df.selectExpr(
            *other_cols, f"{pack_strings(map(quoted, string_cols))} AS _texts"
        )
    )
    select_exprs = {
        name: quoted(name) for name in result_df.columns if name != "_texts"
    }
    for index, name in enumerate(string_cols):
        select_exprs[name] = f"{unpack_string('_texts', index)} AS {quoted(name)}"
    input_col_exprs = [
        select_exprs.pop(name) for name in df.columns if name in select_exprs
    ]
    result_df = result_df.withColumn(
        "_texts", split_packed_string("_texts", len(string_cols))
    )
    return result_df.selectExpr(*input_col_exprs, *select_exprs.values())
