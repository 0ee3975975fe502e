"""Whitespace tokenisation with the crawler-era (Java ``split``) rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s: space, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"
WHITESPACE_RUN = WHITESPACE_CLASS + "+"


def java_split_whitespace(col: Column) -> Column:
    """Split at whitespace runs like Java's ``split("\\s+")``.

    Spark's ``split`` keeps trailing empty tokens; Java drops them and keeps a
    leading one. The trailing run is stripped first, and a string made only of
    whitespace gives an empty array.
    """
    stripped = F.regexp_replace(col, WHITESPACE_RUN + "$", "")
    return F.when(col.isNull(), F.lit(None)).when(
        (F.length(stripped) == 0) & (F.length(col) > 0), F.array().cast("array<string>")
    ).otherwise(F.split(stripped, WHITESPACE_RUN))


def non_blank_runs(col: Column) -> Column:
    """Number of maximal runs of non-whitespace characters."""
    return F.size(F.filter(F.split(F.trim(F.regexp_replace(col, WHITESPACE_RUN, " ")), " "), lambda t: F.length(t) > 0))
