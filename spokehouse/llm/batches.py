"""Helpers for running NumPy and Arrow code in Spark tasks with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokehouse.session import ship_package, get_shuffle_partitions

Batches = Iterator[pa.RecordBatch]
Rows = Iterable[Sequence]

_BATCH_ROWS = 10_000
_BATCH_BYTES = 4 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_values(
    column: Column, function: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``function`` to ``column`` as a vectorized Arrow UDF that returns ``return_type``."""
    _prepare_session(SparkSession.active())
    return F.arrow_udf(function, return_type)(column)


def map_batches(
    df: DataFrame, function: Callable[[Batches], Rows], schema: str
) -> DataFrame:
    """Map each partition's Arrow batches to tuples of ``schema``, streaming input and output."""
    _prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: _to_batches(function(batches), arrow_schema), spark_schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch], Rows],
    schema: str,
    order: Sequence[str] = (),
    *,
    numbered: bool = False,
) -> DataFrame:
    """Group rows by the non-null ``keys`` and map each group to tuples of ``schema``.

    Unlike ``applyInArrow`` this sends many small groups in one batch. A group is held in memory,
    so the caller must bound its size. If ``numbered`` is set, the last key is a group number and
    groups are partitioned round-robin instead of by hash.
    """

    def apply_to_groups(batches: Batches) -> Rows:
        for group in _iter_groups(batches, keys):
            yield from function(group)

    partitioned_df = (
        repartition_round_robin(df, keys[-1]) if numbered else df.repartition(*keys)
    )
    return map_batches(
        partitioned_df.sortWithinPartitions(*keys, *order), apply_to_groups, schema
    )


def repartition_round_robin(df: DataFrame, group_column: str) -> DataFrame:
    """Partition round-robin by group number, avoiding the skew of hashing a few large groups."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return df.repartitionById(
        num_partitions, (df[group_column] % num_partitions).cast("int")
    )


def runs(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches wherever the non-null ``keys`` change, yielding ``(key, slice)`` pairs."""
    for batch in filter(len, batches):
        key_changed = np.zeros(len(batch) - 1, bool)
        for key in keys:
            key_changed |= np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1]))
        run_starts = [0, *(np.flatnonzero(key_changed) + 1).tolist()]
        key_values = zip(*(batch[key].take(run_starts).to_pylist() for key in keys))
        for key_value, (start, end) in zip(
            key_values, pairwise([*run_starts, len(batch)])
        ):
            yield key_value, batch.slice(start, end - start)


def iter_tuples(batches: Batches, chunk_size: int = 256) -> Iterator[tuple]:
    """Yield the rows of ``batches`` as tuples of Python values."""
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            yield from zip(*(column.to_pylist() for column in chunk.columns))


def spans(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges whose ``sizes`` sum to about ``target_size``, never splitting an item."""
    if len(sizes):
        chunk_ids = (np.cumsum(sizes) - sizes) // target_size
        yield from pairwise(
            [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)]
        )


def iter_utf8_chunks(texts: pa.Array, target_bytes: int) -> Iterator[list[bytes]]:
    """Yield ``texts`` as UTF-8 in chunks of about ``target_bytes``. Nulls become empty bytes."""
    encoded = pc.fill_null(texts.cast(pa.large_binary()), b"")
    for start, end in spans(np.asarray(pc.binary_length(encoded)), target_bytes):
        yield encoded[start:end].to_pylist()


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return offsets + np.arange(len(offsets))


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package to executors and cap the Arrow batch size unless already configured.

    Several copies of a batch are held off-heap, and by default a batch may reach 64 MB.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def _iter_groups(batches: Batches, keys: Sequence[str]) -> Batches:
    current_key, buffer = None, []
    for key, batch_slice in runs(batches, keys):
        if buffer and key != current_key:
            yield buffer[0] if len(buffer) == 1 else pa.concat_batches(buffer)
            buffer = []
        current_key = key
        buffer.append(batch_slice)
    if buffer:
        yield pa.concat_batches(buffer)


def _to_batches(rows: Rows, schema: pa.Schema) -> Batches:
    variable_width_indices = [
        index
        for index, field in enumerate(schema)
        if not pa.types.is_primitive(field.type)
    ]
    buffer, estimated_size = [], 0
    for row in rows:
        buffer.append(row)
        for index in variable_width_indices:
            estimated_size += 0 if row[index] is None else len(row[index])
        if len(buffer) >= _BATCH_ROWS or estimated_size >= _BATCH_BYTES:
            yield pa.record_batch(list(map(list, zip(*buffer))), schema=schema)
            buffer, estimated_size = [], 0
    if buffer:
        yield pa.record_batch(list(map(list, zip(*buffer))), schema=schema)
