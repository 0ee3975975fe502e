"""Pruned similarity joins must return exactly what comparing every pair returns."""

import itertools
import re
import tempfile

import numpy as np
import pytest
from newsprism.plans import articles, inputs

WS = re.compile(r"[ \t\n\x0b\f\r]+")


def java_tokens(title):
    parts = WS.split(title.lower())
    while parts and parts[-1] == "":
        parts.pop()
    if title and not parts:
        return set()
    return set(parts) if title != "" else {""}


def test_similar_title_pairs_equal_brute_force(spark, sf001):
    rows = inputs.first_articles(spark, sf001).select("id", "title").collect()
    expected = {}
    for a, b in itertools.combinations(sorted(rows, key=lambda r: r.id), 2):
        ta, tb = java_tokens(a.title), java_tokens(b.title)
        if not ta or not tb:
            continue
        sim = len(ta & tb) / len(ta | tb)
        if sim >= 0.7:
            expected[(a.id, b.id)] = sim
    got = {(r.id_a, r.id_b): r.similarity for r in articles.similar_title_pairs(spark, sf001).collect()}
    assert set(got) == set(expected)
    assert all(got[k] == pytest.approx(v) for k, v in expected.items())


def levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _random_vectors(rng, n, dim=8):
    m = rng.normal(size=(n, dim))
    return m / np.linalg.norm(m, axis=1, keepdims=True)
