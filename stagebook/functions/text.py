"""String formatting for audit keys and printed report lines."""

from __future__ import annotations

from collections.abc import Sequence
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_key(columns: Sequence[str]) -> Column:
    """Concatenate the key columns with ``|``. Dates use ISO format and amounts keep their decimal places."""
    return F.concat_ws("|", *(F.col(column).cast("string") for column in columns))


def render_template(template: str) -> Column:
    """Render one line of text per row from a template such as ``"{city} on {dat:dd-MM-yyyy}"``.

    Each placeholder names a column, with an optional date pattern. Nulls render as empty strings, and
    line breaks are replaced with spaces so that a row never spans multiple lines.
    """
    parts = []
    for literal, column, date_pattern, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if date_pattern:
            parts.append(F.date_format(column, date_pattern))
        elif column:
            parts.append(F.col(column).cast("string"))
    return F.regexp_replace(F.concat_ws("", *parts), "[\r\n]", " ")
