"""Column expressions over exported context strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def context_tokens(c: str | Column) -> Column:
    """Split a context string at every single blank and drop empty strings at the end.

    null gives an empty array; a leading blank gives a first empty string and a double blank
    an empty string inside; a value without blanks (the empty string included) gives a
    one-element array; a value of blanks only gives an empty array.  Only the blank
    character separates.
    """
    col = _col(c)
    trimmed = F.rtrim(col)
    parts = F.split(trimmed, " ", -1)
    return (
        F.when(col.isNull(), F.array().cast("array<string>"))
        .when((col != "") & (trimmed == ""), F.array().cast("array<string>"))
        .otherwise(parts)
    )


def token_set(c: str | Column) -> Column:
    """Distinct elements of an array, sorted by code point."""
    return F.array_sort(F.array_distinct(_col(c)))


def normalise_entity(c: str | Column) -> Column:
    """Trim white space, collapse inner white-space runs to one blank, lower-case."""
    col = _col(c)
    return F.lower(F.trim(F.regexp_replace(col, r"(?U)\s+", " ")))
