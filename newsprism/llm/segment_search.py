"""Exact search for the vectors with the highest inner products.

Vectors are cut into segments. The mean and the deviation of each segment give
a lower bound on the distance of two vectors, and so an upper bound on their
inner product. Bounds from few long segments come first, then from ever
shorter ones; only pairs that may still be among a query's best are multiplied
out.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsprism.llm.storage import stored
from newsprism.llm.vectors import comparable_vectors

#: Entries of a segment, from coarse to fine.
WIDTHS = (16, 4, 2)
#: About so many queries, and so many candidates, meet in one group.
BLOCK_ROWS = 16_384
#: So many of each are compared at a time, which bounds a task's memory.
QUERIES_AT_ONCE, CANDIDATES_AT_ONCE, PAIRS_AT_ONCE = 1024, 2048, 65_536
#: Stands for a missing id, which comes last in a tie.
NO_ID = 2**63 - 1


def segment_statistics(rows: np.ndarray, width: int) -> np.ndarray:
    """Means and deviations of all segments, scaled by the root of ``width``.

    The distance of two such rows is never above the distance of the vectors,
    and their lengths are those of the vectors.
    """
    segments = -(-rows.shape[1] // width)
    padded = np.pad(rows.astype(float), ((0, 0), (0, segments * width - rows.shape[1]))).reshape(len(rows), segments, width)
    means = padded.mean(axis=2)
    deviations = np.sqrt(((padded - means[:, :, None]) ** 2).sum(axis=2))
    return np.hstack([means * math.sqrt(width), deviations])


def _inner_products(a: np.ndarray, b: np.ndarray, pairs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    parts = [np.einsum("ij,ij->i", a[pairs[0][k: k + PAIRS_AT_ONCE]], b[pairs[1][k: k + PAIRS_AT_ONCE]])
             for k in range(0, len(pairs[0]), PAIRS_AT_ONCE)]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


class _Best:
    """The ``k`` best candidates so far of each query."""

    def __init__(self, queries: int, k: int):
        self.k, self.least = k, np.full(queries, -np.inf)
        self.query, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        query, score, ids = np.r_[self.query, query], np.r_[self.score, score], np.r_[self.id, ids]
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = place < self.k
        self.query, self.score, self.id = query[kept], score[kept], ids[kept]
        full = place == self.k - 1
        self.least[query[full]] = score[full]


def _compare(queries: np.ndarray, candidates: np.ndarray, least: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs whose inner product may reach ``least``, by bounds from coarse to fine; ``other`` marks the allowed pairs."""
    open_pairs = other
    for width in WIDTHS:
        columns = np.flatnonzero(open_pairs.any(axis=0))
        a, b = segment_statistics(queries, width), segment_statistics(candidates[columns], width)
        lengths = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None, :]
        nearest = lengths - 2 * (a @ b.T)  # no pair has a smaller squared distance
        most = (lengths - nearest) / 2 + 1e-9 * lengths  # the margin is above any rounding
        kept = np.zeros_like(open_pairs)
        kept[:, columns] = open_pairs[:, columns] & (most >= least[:, None])
        open_pairs = kept
    return np.nonzero(open_pairs)


def _search(k: int, length: int):
    def matrix(table: pa.Table) -> np.ndarray:
        return table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, length)

    def run(asked: pa.Table, held: pa.Table) -> pa.Table:
        queries, candidates = matrix(asked), matrix(held)
        query_rows, rows, ids = asked["row"].to_numpy(), held["row"].to_numpy(), held["id"].to_numpy()
        found = []
        for a in range(0, len(queries), QUERIES_AT_ONCE):
            some, own = queries[a: a + QUERIES_AT_ONCE], query_rows[a: a + QUERIES_AT_ONCE]
            best = _Best(len(some), k)
            for b in range(0, len(candidates), CANDIDATES_AT_ONCE):
                part = slice(b, b + CANDIDATES_AT_ONCE)
                pairs = _compare(some, candidates[part], best.least, own[:, None] != rows[None, part])
                best.add(pairs[0], _inner_products(some, candidates[part], pairs), ids[part][pairs[1]])
            found.append(pa.table({"query_row": own[best.query], "id": best.id, "score": best.score}))
        return pa.concat_tables(found) if found else pa.table({c: pa.array([], pa.int64()) for c in ("query_row", "id", "score")})

    return run


def highest_products(vectors: DataFrame, is_query: Column, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each row that ``is_query`` marks, the ``k`` other rows with the highest inner products.

    ``vectors`` has ``id`` (long) and ``vector`` (an array of longs, small
    enough for exact inner products); other columns are ignored. Returns
    ``query_id``, ``rank`` from 1, ``id`` and ``score``, ties by smaller id.
    A query is not compared with its own row. Rows that repeat an id or a
    vector are queries and candidates of their own. Vectors that cannot be
    compared take no part (:func:`comparable_vectors`); a missing id comes
    last in a tie. With fewer than ``k`` other rows all are returned, and an
    empty table gives none.

    Queries and candidates are dealt into blocks of bounded size, whatever
    their values; each pair of blocks is one group.
    """
    usable, n, length = comparable_vectors(vectors.select("id", "vector", F.coalesce(is_query, F.lit(False)).alias("asks")), "vector")
    rows = stored(usable.withColumn("row", F.monotonically_increasing_id()), "search_vectors")
    asked = rows.where("asks")
    query_blocks, blocks = max(1, math.ceil(asked.count() / block_rows)), max(1, math.ceil(n / block_rows))

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        block = F.pmod(F.xxhash64("row"), F.lit(own_blocks)).cast("int")
        return df.select(block.alias(own), F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other),
                         "row", F.coalesce("id", F.lit(NO_ID)).alias("id"), "vector").groupBy("query_block", "block")

    left = dealt(asked, "query_block", query_blocks, "block", blocks)
    right = dealt(rows, "block", blocks, "query_block", query_blocks)
    found = left.cogroup(right).applyInArrow(_search(k, length), "query_row long, id long, score long")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = asked.select(F.col("row").alias("query_row"), F.col("id").alias("query_id"))
    return ranked.join(names, "query_row").select("query_id", "rank", F.nullif("id", F.lit(NO_ID)).alias("id"), "score")
