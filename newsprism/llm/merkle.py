"""A manifest of a dataset as a tree of digests, with a proof for every record.

Records are the leaves. Each group of records has a tree of its own, in which
every eight neighbours become the digest of theirs until one is left; the tops
of these trees form the last tree in the same way. Whoever knows the root can
check one record with the digests beside its path.

The leaves of a tree are cut into subtrees of 4,096. Spark first reduces these
on their own. The far fewer tops are treated likewise, and what lies beside
each top's path is then cogrouped with the leaves below it, where one function
finishes the reduction, the proofs and the checks. No task holds more than one
subtree, however large a group is.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsprism.llm.storage import stored

FAN = 8
SUBTREE_LEVELS = 4
SUBTREE = FAN**SUBTREE_LEVELS

PATH = "array<struct<left: string, right: string>>"
CHECKED = "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def record_digest(*fields: Column | str) -> Column:
    """Digest of a record: each field as its length in bytes, a colon and its value, and ``-`` for null."""
    def framed(field: Column | str) -> Column:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(framed, fields)).cast("binary"), 256)


def _levels(size: int) -> int:
    """Levels to reduce within a subtree, for a tree of ``size`` nodes."""
    levels = 0
    while levels < SUBTREE_LEVELS and FAN**levels < size:
        levels += 1
    return levels


def _reduced(nodes: list[str], levels: int) -> list[list[str]]:
    layers = [nodes]
    for _ in range(levels):
        below = layers[-1]
        layers.append([_digest("".join(below[k: k + FAN])) for k in range(0, len(below), FAN)])
    return layers


def _beside(layers: list[list[str]]) -> list[list[tuple[str, str]]]:
    """For each node below the top, by layer: what stands left and right of it in its run."""
    return [[("".join(layer[k - k % FAN: k]), "".join(layer[k + 1: k - k % FAN + FAN])) for k in range(len(layer))] for layer in layers[:-1]]


def _top(nodes: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("place")
    size, place = int(nodes["size"].iloc[0]), int(nodes["place"].iloc[0]) // SUBTREE
    return pd.DataFrame({"tree": nodes["tree"].iloc[:1], "place": place, "size": -(-size // SUBTREE),
                         "node": _reduced(nodes["node"].tolist(), _levels(size))[-1]})


def _extended(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """The whole path of each node: within its subtree, then above it."""
    nodes = nodes.sort_values("place").reset_index(drop=True)
    beside = _beside(_reduced(nodes["node"].tolist(), _levels(int(nodes["size"].iloc[0]))))
    above = [(step["left"], step["right"]) for step in outer["path"].iloc[0]]
    paths = [[{"left": a, "right": b} for a, b in [*(layer[k // FAN**level] for level, layer in enumerate(beside)), *above]] for k in range(len(nodes))]
    return pd.DataFrame({"tree": nodes["tree"], "place": nodes["place"], "path": paths, "top": outer["top"].iloc[0]})


def _checked(leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Proofs of a subtree's leaves, and the root that follows from each presented leaf."""
    leaves = leaves.sort_values("place").reset_index(drop=True)
    beside = _beside(_reduced(leaves["node"].tolist(), _levels(int(leaves["size"].iloc[0]))))
    above = [(step["left"], step["right"]) for step in outer["path"].iloc[0]]
    proofs, folded = [], []
    for k, node in enumerate(leaves["presented"]):
        path = [*(layer[k // FAN**level] for level, layer in enumerate(beside)), *above]
        proofs.append(_digest("".join(left + right for left, right in path)))
        for left, right in path:
            node = _digest(left + node + right)
        folded.append(node)
    root = outer["root"].iloc[0]
    return pd.DataFrame({"id": leaves["id"], "leaf": leaves["node"], "subroot": outer["top"].iloc[0], "root": root,
                         "proof_sha256": proofs, "folded_root": folded, "verified": [node == root for node in folded]})


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree`` by ``order``, from 0, and the ``size`` of that tree.

    Rows are sorted across all tasks, and each task's share of a tree is
    counted, so that no tree has to fit into one task.
    """
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = stored(ordered.withColumn("at", F.monotonically_increasing_id()), "ordered_nodes")
    ordered = ordered.withColumn("task", F.shiftright("at", 33))
    shares = ordered.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    shares = shares.select("tree", "task", F.sum("n").over(tree).alias("size"),
                           (F.sum("n").over(tree.orderBy("task")) - F.col("n") - F.col("first")).alias("shift"))
    return ordered.join(shares, ["tree", "task"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def _exchange(nodes: DataFrame, outer: DataFrame, finish, schema: str) -> DataFrame:
    """Bring each subtree's nodes together with what lies above it."""
    below = nodes.groupBy("tree", F.expr(f"place DIV {SUBTREE}"))
    return below.cogroup(outer.groupBy("tree", "place")).applyInPandas(finish, schema)


def _outer_paths(nodes: DataFrame) -> DataFrame:
    """For each subtree of ``nodes``: the path from its top to the top of its tree, and that top."""
    tops = stored(nodes.select("tree", "place", "size", "node").groupBy("tree", F.expr(f"place DIV {SUBTREE}"))
                  .applyInPandas(_top, "tree string, place long, size long, node string"), "subtree_tops")
    if tops.where("size > 1").isEmpty():
        return tops.select("tree", "place", F.array().cast(PATH).alias("path"), F.col("node").alias("top"))
    return _exchange(tops, _outer_paths(tops), _extended, f"tree string, place long, path {PATH}, top string")


def check_records(records: DataFrame, record_id: str, group: str, original: Column, presented: Column) -> DataFrame:
    """Build the manifest of ``records`` and check a presented version of each against it.

    ``original`` and ``presented`` are digests of a record (:func:`record_digest`).
    Each value of ``group`` has its own tree, in the order of ``record_id``
    (long); groups are ordered by their bytes, and null is a group that comes
    first. Returns one row per record: ``id``, ``leaf``, ``subroot`` (top of the group's tree), ``root``,
    ``proof_sha256`` (digest of all digests beside the record's path, from the
    leaf up), ``folded_root`` (the root that follows from the presented
    version and that proof) and ``verified`` (whether it is the root).

    Rows without an id come first in their group; rows that repeat an id are
    leaves of their own, ordered by digest. An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))  # null sorts before any value
    leaves = records.select(tree.alias("tree"), F.col(record_id).alias("id"), original.alias("node"), presented.alias("presented"),
                            F.monotonically_increasing_id().alias("row"))
    # the digests are stored so that sorting does not read the records twice; row lets equal records be dealt to several tasks
    leaves = stored(_placed(stored(leaves, "leaves"), ["id", "node", "row"]), "placed_leaves")
    outer = stored(_outer_paths(leaves), "outer_paths")

    subroots = outer.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("top").alias("node"))
    subroots = stored(_placed(subroots, ["of"]), "subroots")
    last = _exchange(subroots, _outer_paths(subroots), _extended, f"tree string, place long, path {PATH}, top string")
    last = last.join(subroots.select("place", "of"), "place").select(F.col("of").alias("tree"), F.col("path").alias("last"), F.col("top").alias("root"))
    whole = outer.join(last, "tree").select("tree", "place", F.concat("path", "last").alias("path"), "top", "root")
    return _exchange(leaves, whole, _checked, CHECKED)
