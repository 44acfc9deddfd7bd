"""Name normalization for file headers and control tables, and SQL quoting helpers."""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import chain, count

# Reserved for internal columns added during ingestion, storage, history tracking and staging.
_RESERVED_NAME_PATTERN = re.compile(
    "|_.*|scd_.*|file_path|file_name|line|reject_reason|reject_id|refused_by|table_day|table_write"
    "|change_type|window_side|current_rows|repaired|start_time|bike_id|reading_time|reading_city"
    "|export_time|export_row",
    re.IGNORECASE | re.DOTALL,
)


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> str:
    """Quote ``names`` as a comma-separated list of SQL identifiers."""
    return ", ".join(map(quoted, names))


def text_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def normalize_name(name: str) -> str:
    """Replace spaces with underscores, preserving case."""
    return name.replace(" ", "_")


def parse_names(names: str | Iterable[str]) -> list[str]:
    """Return normalized names from an iterable or comma-separated string, skipping blanks."""
    parts = names.split(",") if isinstance(names, str) else names
    return [normalize_name(part.strip()) for part in parts if part.strip()]


def sanitize_column_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Return a unique, non-reserved name for each of ``names``, so that no column is dropped.

    Empty and reserved names get the prefix ``source_``. A name that collides case-insensitively
    with an earlier name or one in ``taken`` gets a numeric suffix.
    """
    used_names = {name.lower() for name in taken}
    sanitized = []
    for name in names:
        base = f"source_{name}" if _RESERVED_NAME_PATTERN.fullmatch(name) else name
        candidates = chain([base], (f"{base}_{suffix}" for suffix in count(2)))
        sanitized.append(next(c for c in candidates if c.lower() not in used_names))
        used_names.add(sanitized[-1].lower())
    return sanitized
