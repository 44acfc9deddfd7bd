"""Write a tokenized corpus to compressed binary files, and read it back.

Sorted by name, the files in a folder hold the documents in ascending id order. File layout:

    data: concatenated token ids, encoded as blocks (see :mod:`spokehouse.llm.token_blocks`)
    block index: the byte offset of each block, plus the end offset of the last block
    document index: document id, null flag and token count
    footer: block, document and token counts, and the magic bytes

The two indexes allow random access to any document without decoding the preceding ones.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.llm import files
from spokehouse.llm.batches import Batches, Rows, map_batches, spans, iter_tuples
from spokehouse.llm.documents import select_id_and_text
from spokehouse.llm.token_blocks import BLOCK_SIZE, decode_blocks, encode_blocks
from spokehouse.llm.tokens import encode
from spokehouse.session import get_shuffle_partitions

_SUFFIX = ".pfor"
_MAGIC = b"PFORTOK1"
_FOOTER = struct.Struct("<qqq8s")
_POSITION_DTYPE = np.dtype("<i8")
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<i8")])
_TOKEN_BATCH_SIZE = 1 << 17


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: str,
    end_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> int:
    """Tokenize ``docs`` without truncation, write them to ``folder`` and return the token count.

    ``folder`` must be new or empty. Documents are range-partitioned by id, and each task streams
    its partition to one file. ``end_id`` is appended to every document, so a null or empty text
    produces only that token. Duplicate rows are kept; null ids sort first and ties are broken by
    a hash of the text. Other columns are ignored, and empty input produces an empty folder.
    """
    output_folder = files.create_output_folder(docs.sparkSession, folder)
    texts = select_id_and_text(docs, id_column, text_column)
    sort_keys = "doc_id", F.xxhash64("text")
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    write = partial(
        _write_partition, folder=output_folder, vocabulary=vocabulary, end_id=end_id
    )
    return (
        map_batches(sorted_texts, write, "n_tokens long")
        .agg(F.sum("n_tokens"))
        .first()[0]
        or 0
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus. ``ids`` holds little-endian unsigned
    32-bit integers. Only the running total over footers (one row per file) runs in a single task.
    """
    paths = files.list_files(spark, folder, f"*{_SUFFIX}").select("file")
    token_counts = map_batches(paths, _read_sizes, "file string, n_tokens long")
    token_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    file_offsets = token_counts.select("file", token_offset).repartition(
        get_shuffle_partitions(spark)
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(file_offsets, _read_documents, schema)


class TokenFile:
    """Random-access reader for the documents in an open token file."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        n_blocks, n_documents, _ = _read_footer(file)
        block_index_bytes = (n_blocks + 1) * _POSITION_DTYPE.itemsize
        index_bytes = block_index_bytes + n_documents * _DOCUMENT_DTYPE.itemsize
        index = file.read_at(index_bytes, file.size() - _FOOTER.size - index_bytes)
        self._block_starts = np.frombuffer(index[:block_index_bytes], _POSITION_DTYPE)
        self.documents = np.frombuffer(index[block_index_bytes:], _DOCUMENT_DTYPE)
        self.starts = np.concatenate([[0], np.cumsum(self.documents["n_tokens"])])

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the blocks that contain them."""
        first_block = start // BLOCK_SIZE
        bounds = self._block_starts[first_block : -(-end // BLOCK_SIZE) + 1]
        data = self._file.read_at(bounds[-1] - bounds[0], bounds[0])
        values = decode_blocks(data, bounds[:-1] - bounds[0])
        return values[start - first_block * BLOCK_SIZE : end - first_block * BLOCK_SIZE]

    def __iter__(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Yield each document's id, token offset within the file and token ids."""
        for first, last in spans(self.documents["n_tokens"], _TOKEN_BATCH_SIZE):
            batch_start = start = int(self.starts[first])
            values = self.tokens(batch_start, int(self.starts[last]))
            for doc_id, id_is_null, count in self.documents[first:last].tolist():
                yield None if id_is_null else doc_id, start, values[
                    start - batch_start :
                ][:count]
                start += count


class _TokenFileWriter:
    """Streaming writer that encodes token ids in batches and retains only the indexes in memory."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self._documents: list[tuple] = []
        self._block_sizes = [np.zeros(1, _POSITION_DTYPE)]
        self._waiting: list[np.ndarray] = []
        self._waiting_count = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._documents.append((doc_id or 0, doc_id is None, len(ids)))
        self._waiting.append(ids)
        self._waiting_count += len(ids)
        if self._waiting_count >= _TOKEN_BATCH_SIZE:
            self._write_blocks(self._waiting_count - self._waiting_count % BLOCK_SIZE)

    def finish(self) -> int:
        self._write_blocks(self._waiting_count)
        block_starts = np.cumsum(
            np.concatenate(self._block_sizes), dtype=_POSITION_DTYPE
        )
        documents = np.array(self._documents, _DOCUMENT_DTYPE)
        n_tokens = int(documents["n_tokens"].sum())
        self._stream.write(block_starts.tobytes() + documents.tobytes())
        self._stream.write(
            _FOOTER.pack(len(block_starts) - 1, len(documents), n_tokens, _MAGIC)
        )
        return n_tokens

    def _write_blocks(self, n_tokens: int) -> None:
        values = np.concatenate(self._waiting)
        data, sizes = encode_blocks(values[:n_tokens])
        self._stream.write(data)
        self._block_sizes.append(sizes)
        self._waiting, self._waiting_count = [values[n_tokens:]], len(values) - n_tokens


def _write_partition(
    batches: Batches, folder: str, vocabulary: str, end_id: int
) -> Rows:
    batches = filter(len, batches)
    if (first_batch := next(batches, None)) is None:
        return
    file_name = f"tokens-{TaskContext.get().partitionId():08}{_SUFFIX}"
    with files.create_file(folder, file_name) as stream:
        writer = _TokenFileWriter(stream)
        for batch in chain([first_batch], batches):
            encoded = encode(batch["text"], vocabulary, end_id)
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
                writer.add(doc_id, ids)
        n_tokens = writer.finish()
    yield (n_tokens,)


def _read_footer(file: pa.NativeFile) -> tuple[int, int, int]:
    footer = file.read_at(_FOOTER.size, max(file.size() - _FOOTER.size, 0))
    if len(footer) < _FOOTER.size or not footer.endswith(_MAGIC):
        raise ValueError("This is not a complete token file.")
    return _FOOTER.unpack(footer)[:3]


def _read_sizes(batches: Batches) -> Rows:
    for (path,) in iter_tuples(batches):
        with files.open_file(path) as file:
            yield path, _read_footer(file)[2]


def _read_documents(batches: Batches) -> Rows:
    for path, token_offset in iter_tuples(batches):
        with files.open_file(path) as file:
            for doc_id, start, ids in TokenFile(file):
                yield doc_id, token_offset + start, len(ids), ids.tobytes()
