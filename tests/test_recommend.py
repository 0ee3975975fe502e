"""Co-readership and topic assignment against plain Python, on rows made up for the tests and on stored tables."""

import collections
import math

import numpy as np
import pytest

from newsprism.operators import clustering, recommend
from newsprism.plans import articles, inputs, topics


def brute_force(reads, limit=10):
    readers = collections.defaultdict(set)
    for user, article in reads:
        readers[article].add(user)
    rows = set()
    for a in readers:
        scored = []
        for b in readers:
            shared = len(readers[a] & readers[b])
            if a != b and shared:
                scored.append((-round(shared / math.sqrt(len(readers[a]) * len(readers[b])), 9), -shared, b))
        rows |= {(a, rank + 1, b, -shared, -affinity) for rank, (affinity, shared, b) in enumerate(sorted(scored)[:limit])}
    return rows


@pytest.mark.parametrize("reads_at_once", [recommend.READS_AT_ONCE, 7])
def test_shared_readers_equal_brute_force(spark, reads_at_once):
    draw = np.random.default_rng(2)
    reads = {(int(u), f"a{min(int(draw.exponential(12)), 60):02d}") for u in draw.integers(0, 40, 700)}
    reads |= {(99, f"a{k:02d}") for k in range(61)} | {(u, "a00") for u in range(45)}  # a busy reader, a popular article
    df = spark.createDataFrame(sorted(reads), "user_id long, article_id string").repartition(4)
    assert set(map(tuple, recommend.also_read(df, reads_at_once=reads_at_once).collect())) == brute_force(reads)


def test_example_of_affinity(spark):
    reads = [(u, "a") for u in range(4)] + [(u, "b") for u in range(1, 10)] + [(50, "alone")]
    found = recommend.also_read(spark.createDataFrame(reads, "user_id long, article_id string")).collect()
    assert sorted(map(tuple, found)) == [("a", 1, "b", 3, 0.5), ("b", 1, "a", 3, 0.5)]


def test_articles_get_the_nearest_topic(spark):
    old = [(2, [1.0, 0.0]), (2, [3.0, 0.0]), (2, [1.0, 0.0]), (1, [0.0, 2.0]), (1, [0.0, 1.0]), (1, [0.0, 1.0]), (0, [-1.0, 0.0]), (0, [-1.0, 0.0])]
    centres = clustering.topic_centres(spark.createDataFrame(old, "cluster_id int, embedding array<double>"))
    new = spark.createDataFrame([("x", [5.0, 0.1]), ("tie", [1.0, 1.0]), ("far", [-1.0, 0.0])], "id string, embedding array<double>")
    found = {r.id: (r.cluster_id, r.distance) for r in clustering.assign_to_centres(new, centres).collect()}
    assert found == {"x": (2, pytest.approx(1 - 5 / math.hypot(5, 0.1), abs=1e-9)), "tie": (1, round(1 - math.sqrt(0.5), 9)), "far": (None, 1.0)}
    none = clustering.assign_to_centres(new, centres.limit(0)).collect()
    assert {(r.cluster_id, r.distance) for r in none} == {(None, None)}


def test_assigned_topics_equal_brute_force_on_stored_tables(spark, sf001, tmp_path):
    found = {r.id: (r.cluster_id, r.distance) for r in topics.assign_new_articles(spark, sf001, out=str(tmp_path)).collect()}
    embedded = {r.id: np.array(r.embedding) for r in articles.embedded_articles(spark, sf001).select("id", "embedding").collect()}
    embedded = {i: v for i, v in embedded.items() if v.any()}
    known = {r.article_id: r.cluster_id for r in inputs.topics(spark, sf001).collect()}
    members = collections.defaultdict(list)
    for i, v in embedded.items():
        if i in known:
            members[known[i]].append(v)
    centres = {c: np.mean(vs, axis=0) for c, vs in members.items() if len(vs) >= 3}
    assert set(found) == set(embedded) - set(known) and found
    for i, (cluster, distance) in found.items():
        v = embedded[i]
        least, nearest = min((round(1 - float(v @ c) / np.linalg.norm(v) / np.linalg.norm(c), 9), k) for k, c in centres.items())
        assert distance == pytest.approx(least, abs=2e-9) and cluster == (nearest if least <= 0.5 else None)
    stored = spark.read.parquet(f"{tmp_path}/clustered_articles")
    assert {r.id for r in stored.collect()} == {i for i, (cluster, _) in found.items() if cluster is not None}
