"""The manifest against a tree built in one piece, on records made up for the test."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from newsprism.llm import merkle

SCHEMA = "key long, kind string, text string, tree string, place long"  # the last two are there to clash


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(record):
    values = [None if v is None else str(v) for v in record[:3]]
    return digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def tree(nodes):
    layers = [nodes]
    while len(layers[-1]) > 1:
        layers.append([digest("".join(layers[-1][k: k + 8])) for k in range(0, len(layers[-1]), 8)])
    return layers


def path(layers, k):
    steps = []
    for layer in layers[:-1]:
        run = k - k % 8
        steps.append(("".join(layer[run:k]), "".join(layer[k + 1: run + 8])))
        k //= 8
    return steps


@pytest.fixture(scope="module")
def records():
    """Null, empty, long and repeated records in groups of 1 to 700, one of them without a name."""
    sizes = {None: 9, "": 1, "a": 700, "é": 65, "z": 8, "B": 64}
    rows = [(k, kind, f"Text {k} é", "x", 0) for kind, n in sizes.items() for k in range(n)]
    return [*rows, (None, "a", None, "x", 0), (5, "a", "", "x", 0), (5, "a", "A" * 100_000, "x", 0), *[(7, "z", "same", "x", 0)] * 3]


@pytest.mark.parametrize("levels", [merkle.SUBTREE_LEVELS, 1])
def test_proofs_equal_those_of_a_tree_in_one_piece(spark, records, monkeypatch, levels):
    monkeypatch.setattr(merkle, "SUBTREE_LEVELS", levels)
    monkeypatch.setattr(merkle, "SUBTREE", 8**levels)
    rows = spark.createDataFrame(records, SCHEMA).repartition(4)
    presented = merkle.record_digest("key", "kind", F.when(F.col("key") % 3 == 0, F.lower("text")).otherwise(F.col("text")))
    found = merkle.check_records(rows, "key", "kind", merkle.record_digest("key", "kind", "text"), presented)

    kinds = sorted({r[1] for r in records}, key=lambda k: (k is not None, (k or "").encode()))
    members = {kind: sorted((r for r in records if r[1] == kind), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for kind in kinds}
    trees = {kind: tree([*map(leaf, rows)]) for kind, rows in members.items()}
    whole = tree([trees[kind][-1][0] for kind in kinds])
    root, wanted = whole[-1][0], []
    for number, kind in enumerate(kinds):
        for k, record in enumerate(members[kind]):
            steps = path(trees[kind], k) + path(whole, number)
            altered = record[0] is not None and record[0] % 3 == 0 and record[2] is not None
            node = leaf((*record[:2], record[2].lower())) if altered else leaf(record)
            for left, right in steps:
                node = digest(left + node + right)
            wanted.append((record[0], leaf(record), trees[kind][-1][0], root, digest("".join(a + b for a, b in steps)), node, node == root))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, wanted))


def test_single_record_and_empty_table(spark):
    one = spark.createDataFrame([(1, None, "t", "x", 0)], SCHEMA)
    own = merkle.record_digest("key", "kind", "text")
    [row] = merkle.check_records(one, "key", "kind", own, own).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == leaf((1, None, "t")) and row.verified and row.proof_sha256 == digest("")
    assert merkle.check_records(one.limit(0), "key", "kind", own, own).count() == 0
