"""Fixtures for the corpus operators. All text in these tests is synthetic."""

from __future__ import annotations

import pytest

from spokehouse.llm.tokens import vocabulary_path

# Column names the operators use internally, plus one that requires quoting.
CLASHING_COLUMNS = (
    "document content row rank node size score lines words key copies rows count ids piece start"
    " length pool host wrapper sha1 original vector dimension grade line_numbers a.b"
).split()


@pytest.fixture(scope="session")
def cluttered(frame):
    """Return a factory that builds a DataFrame with all :data:`CLASHING_COLUMNS` appended."""
    extra_columns = [f"'{name}' AS `{name}`" for name in CLASHING_COLUMNS]
    return lambda schema, rows: frame(schema, rows).selectExpr("*", *extra_columns)


@pytest.fixture(scope="session")
def documents(cluttered):
    """Return a factory that builds a DataFrame from (doc_id, text) pairs, plus clashing columns."""
    return lambda rows: cluttered("doc_id long, text string", rows)


@pytest.fixture(scope="session", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def vocabulary(request) -> str:
    return vocabulary_path(request.param)
