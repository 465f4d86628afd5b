"""Column expressions on text: previews, snippets, blankness and lengths.

Spark's ``length`` and ``substring`` count Unicode code points, as Python does,
so previews cut at the same characters the service shows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from callscope.functions.regex import PY_SPACE

ELLIPSIS = "…"
SNIPPET_CHARS = 200


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def preview(c: Column | str, n: int) -> Column:
    """First ``n`` characters; NULL stays NULL."""
    return F.substring(col_of(c), 1, n)


def snippet(c: Column | str, n: int = SNIPPET_CHARS) -> Column:
    """First ``n`` characters, plus an ellipsis when the text was cut."""
    c = col_of(c)
    return F.concat(F.substring(c, 1, n), F.when(F.length(c) > n, F.lit(ELLIPSIS)).otherwise(F.lit("")))


def is_blank(c: Column | str) -> Column:
    """True for the empty string or text of white space only (Python's str.isspace set)."""
    return col_of(c).rlike(f"^[{PY_SPACE}]*$")


def char_length(c: Column | str) -> Column:
    """Characters (code points) of a text, 0 when NULL."""
    return F.coalesce(F.length(col_of(c)).cast("bigint"), F.lit(0).cast("bigint"))


def is_empty_or_null(c: Column | str) -> Column:
    c = col_of(c)
    return c.isNull() | (c == F.lit(""))
