"""Choosing the vectors of a table that can be compared with one another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector is not null and holds no null, NaN or infinite entry."""
    return vectors.where(F.forall(column, lambda x: F.abs(x.cast("double")) < float("inf")))


def comparable_vectors(vectors: DataFrame, column: str) -> tuple[DataFrame, int, int]:
    """The rows whose vectors can be compared, their number and their length.

    Null vectors and those that hold a null, NaN or infinite entry are left
    out, as are vectors of another length than most have (of equally frequent
    lengths the greater one counts). A table without vectors gives 0 and 0.
    """
    finite = finite_vectors(vectors, column)
    lengths = finite.groupBy(F.size(column).alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    length, n = (most["length"], most["count"]) if most else (0, 0)
    return finite.where(F.size(column) == length), n, length
