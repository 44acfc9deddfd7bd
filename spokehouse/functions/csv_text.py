"""CSV line parsing with comma delimiters, double quotes, and backslash escapes inside quotes.

``from_csv`` requires the field count in advance and does not report unclosed quotes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quote only opens at the start of a field. Inside quotes a backslash escapes one character.
_QUOTED_TEXT = r'(?:[^"\\]++|\\.)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'
_PLAIN_QUOTED = r'"[^"\\]*+"'


def parse_csv_line(line: str) -> Column:
    """Parse a CSV line into an array of values, or null if it has an unclosed quote.

    Simple lines and fields use a fast path. Text after a field's closing quote is kept as is.
    """
    quoted_text, trailing_text = (
        rf"""regexp_extract(field, r'(?s)^"({_QUOTED_TEXT})"(.*)', {group})"""
        for group in (1, 2)
    )
    value_expr = rf"""
        CASE WHEN NOT startswith(field, '"') THEN field
             WHEN field RLIKE r'^{_PLAIN_QUOTED}\z' THEN substring(field, 2, length(field) - 2)
             ELSE regexp_replace({quoted_text}, r'(?s)\\(.)', '$1') || {trailing_text}
        END"""
    return F.expr(rf"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
             WHEN {line} RLIKE r'^{_PLAIN_QUOTED}(?:,{_PLAIN_QUOTED})*+\z'
             THEN split(substring({line}, 2, length({line}) - 2), '","')
             WHEN {line} RLIKE r'(?s)^{_FIELD}(?:,{_FIELD})*+\z'
             THEN transform(regexp_extract_all({line} || ',', r'(?s)({_FIELD}),'), field -> {value_expr})
        END""")
