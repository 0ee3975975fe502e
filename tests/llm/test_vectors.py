"""Whitening and exact search against plain numpy, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsprism.llm import jobs, segment_search, whitening

ROWS = "id long, vector array<double>, row string, whitened int"  # the last two are there to clash


def table(spark, vectors):
    return spark.createDataFrame([(k, v, "x", k) for k, v in enumerate(vectors)], ROWS).repartition(3)


@pytest.fixture(scope="module")
def vectors():
    """Rows of unequal spread far from zero, some repeated, with unusable ones between them."""
    draw = np.random.default_rng(5)
    good = (draw.normal(size=(300, 6)) * [9, 5, 5, 3, 1, 0.1] + 1e6).tolist()
    return [None, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [1.0, float("inf"), 1.0, 1.0, 1.0, 1.0], [], [1.0, 2.0], *good, *[good[0]] * 100]


def test_whitened_vectors_equal_a_plain_computation(spark, vectors):
    rows, model = whitening.fit_whitening(table(spark, vectors), "vector", components=4)
    found = rows.withColumn("whitened", model.apply()("vector"))
    data = np.array(vectors[6:])
    away = data - data.mean(axis=0)
    values, directions = np.linalg.eigh(away.T @ away / len(data))
    wanted = (away @ directions / np.sqrt(values))[:, ::-1][:, :4]
    got = {r.id: r.whitened for r in found.collect()}
    assert sorted(got) == list(range(6, len(vectors)))
    assert np.abs(np.abs([got[k] for k in sorted(got)]) - np.abs(wanted)).max() < 1e-6
    assert whitening.identity_error(found, "whitened", model) < 1e-9
    assert model.explained == pytest.approx(values[::-1][:4] / values.sum())


def test_close_eigenvalues_are_told_apart():
    draw = np.random.default_rng(1)
    turn = np.linalg.qr(draw.normal(size=(40, 40)))[0].astype(np.longdouble)
    turn = turn @ (1.5 * np.eye(40, dtype=np.longdouble) - turn.T @ turn / 2)  # orthogonal to extended precision
    values = np.r_[7, 3 + 1e-9 * np.arange(9, -1, -1), np.linspace(2, 1, 27), 1e-3, 1e-3].astype(np.longdouble)
    found, directions = whitening.eigenvectors((turn * values) @ turn.T)
    assert np.abs(found - values.astype(float)).max() < 1e-15 * 8
    assert np.abs(directions.T @ directions - np.eye(40)).max() < 1e-15
    assert np.abs(np.abs((turn.T @ directions)[:38, :38]) - np.eye(38)).max() < 1e-8
    single = np.linalg.eigh(((turn * values) @ turn.T).astype(np.float32))[1][:, ::-1]
    assert np.abs(np.abs((turn.T @ single)[1:11, 1:11]) - np.eye(10)).max() > 0.1  # the start alone mixes them


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[3.0, 3.0]] * 5])
def test_vectors_without_variance_have_no_whitened_value(spark, vectors):
    rows, model = whitening.fit_whitening(table(spark, vectors), "vector", components=32)
    found = rows.withColumn("whitened", model.apply()("vector"))
    assert [np.isnan(r.whitened).tolist() for r in found.collect()] == [[True, True]] * sum(v is not None for v in vectors)
    assert whitening.identity_error(found, "whitened", model) == 0


@pytest.fixture(scope="module")
def numbers():
    """Whole numbers with a vector that a third of the rows share, small ones with many ties, and unusable rows."""
    draw = np.random.default_rng(3)
    return [*draw.integers(-99, 99, (150, 21)).tolist(), *draw.integers(-1, 2, (60, 21)).tolist(), *[[5] * 21] * 90, None, [1, None], [1]]


@pytest.mark.parametrize("block_rows", [segment_search.BLOCK_ROWS, 40])
def test_search_equals_comparing_all(spark, numbers, monkeypatch, block_rows):
    monkeypatch.setattr(segment_search, "CANDIDATES_AT_ONCE", 17)
    monkeypatch.setattr(segment_search, "QUERIES_AT_ONCE", 5)
    ids = [None, *range(1, 100), *range(99, len(numbers) - 1)]  # one is missing, one is repeated
    rows = spark.createDataFrame([*zip(ids, numbers, ids)], "id long, vector array<long>, score long").repartition(3)
    found = segment_search.highest_products(rows, F.col("id") % 7 == 1, k=4, block_rows=block_rows)
    data, wanted = np.array(numbers[:-3]), []
    order_ids = np.array([2**62 if i is None else i for i in ids[:-3]])
    for q in np.flatnonzero(order_ids % 7 == 1):
        if ids[q] is not None:
            scores = data @ data[q]
            best = [j for j in np.lexsort((order_ids, -scores)) if j != q][:4]
            wanted += [(ids[q], rank + 1, ids[j] or -1, scores[j]) for rank, j in enumerate(best)]
    got = [(r.query_id, r["rank"], -1 if r.id is None else r.id, r.score) for r in found.collect()]
    assert sorted(got) == sorted(wanted)


def test_bounds_never_exceed_the_distance():
    draw = np.random.default_rng(4)
    a, b = draw.normal(size=(50, 21)), draw.normal(size=(60, 21))
    distance = np.linalg.norm(a[:, None] - b[None], axis=2)
    bounds = [np.linalg.norm(segment_search.segment_statistics(a, w)[:, None] - segment_search.segment_statistics(b, w)[None], axis=2)
              for w in segment_search.WIDTHS]
    assert all((bound <= distance + 1e-9).all() for bound in bounds)
    assert bounds[0].mean() < bounds[1].mean() < bounds[2].mean()


def test_search_with_few_rows(spark):
    empty = spark.createDataFrame([], "id long, vector array<long>")
    assert segment_search.highest_products(empty, F.lit(True), k=5).count() == 0
    two = spark.createDataFrame([(1, [1, 2]), (2, [3, 4])], "id long, vector array<long>")
    assert sorted(map(tuple, segment_search.highest_products(two, F.lit(True), k=5).collect())) == [(1, 1, 2, 11), (2, 1, 1, 11)]


def test_jobs_leave_out_unusable_embeddings(spark, tmp_path):
    draw = np.random.default_rng(6)
    good = draw.normal(size=(60, 4)).astype(np.float32).tolist()
    bad = [None, [float("nan"), 0.0, 0.0, 0.0], [float("-inf"), 0.0, 0.0, 0.0], [None, 0.0, 0.0, 0.0]]
    spark.createDataFrame([*enumerate(good + bad)], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    white = jobs.whiten_embeddings(spark, str(tmp_path)).toPandas()
    assert len(white) == 60 * 4 and set(white["vec_id"]) == set(range(60)) and set(white["n"]) == {60}
    fixed = np.floor(np.array(good, float) * 64).astype(int)
    assert white.groupby("vec_id")["deviation"].first().tolist() == ((60 * fixed - fixed.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert white["identity_error"].max() < 1e-9
    found = jobs.search_embeddings(spark, str(tmp_path)).toPandas()
    assert len(found) == 10 and found["vec_id"].max() < 60
