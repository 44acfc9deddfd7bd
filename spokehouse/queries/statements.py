"""Load the DuckDB statements in ``sql``, which are reference implementations of the queries.

A statement may include another as ``${name}`` or ``${name(first, second)}``; the arguments replace
``$1`` and ``$2`` in the included SQL. Fragments that are not queries themselves are in ``sql/parts``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)(?:\(([^()]*)\))?\}")


def _file(name: str):
    return files(__package__).joinpath("sql", f"{name}.sql")


def has_statement(name: str) -> bool:
    """Return whether a SQL file exists for the named query."""
    return _file(name).is_file()


def statement(name: str, *arguments: str) -> str:
    """Render the named SQL template as a self-contained SELECT over the exported tables."""
    template = (
        _file(name if has_statement(name) else f"parts/{name}")
        .read_text("utf-8")
        .strip()
    )
    return expand_includes(
        re.sub(r"\$(\d)", lambda found: arguments[int(found[1]) - 1].strip(), template)
    )


def expand_includes(sql: str) -> str:
    """Recursively replace the include placeholders in ``sql`` with subqueries."""
    return _INCLUDE_PATTERN.sub(_resolve_include, sql)


def _resolve_include(found: re.Match) -> str:
    name, arguments = found.groups(default="")
    return f"({statement(name, *arguments.split(','))})"
