"""Column selection and key helpers shared by the document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_KEY = "struct<id: bigint, content_hash: bigint>"


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's columns."""
    return docs.select(
        docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text")
    )


def document_key(doc_id: Column, content: Column) -> Column:
    """Build a non-null composite key that sorts documents by id.

    It identifies a row even if ids are null or duplicated with different content. Its type exactly
    matches that of a key read back from storage, so joins on it can reuse existing partitioning.
    """
    return F.struct(doc_id, F.xxhash64(content)).cast(DOCUMENT_KEY)
