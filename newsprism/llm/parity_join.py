"""Near-duplicate documents by a join of parity sketches.

A document is its set of word shingles. Each shingle flips one bit of the
document's sketch, so two sketches differ in at most as many bits as the sets
differ in shingles. For sets of a given size band, similarity bounds that
number; a sketch of more blocks than the bound has a block without a difference.
Documents that share a block are compared on their sets.

Equal sets are compared once. The others are dealt out to parts of a bounded
size, so that documents with a common block tend to meet in one part; each task
compares one pair of parts, and only pairs of parts that share a block are
compared. However many documents share a passage, no task takes them all.

Null and empty texts have no shingle and no link. Rows that repeat an id are
linked by their own texts; rows without an id are never linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.llm.components import connected_components
from newsprism.llm.storage import stored
from newsprism.llm.words import find_words, mix, pair, shingles, text_blocks, word_hashes

#: Sizes at which bands begin; each is up to 1.4 times the one before.
BANDS = [1]
while BANDS[-1] < 1 << 40:
    BANDS.append(max(BANDS[-1] + 1, BANDS[-1] * 7 // 5))
#: Bytes of text in a part, and what each document counts for besides its text.
PART_BYTES, DOCUMENT_BYTES = 8 << 20, 4 << 10
#: Sketch blocks that are packed at once, and shingles of the sets whose blocks make up a shard.
KEYS_AT_ONCE, SHARD_SHINGLES = 1 << 19, 1 << 21
#: Pairs of equal shingles that are counted at once.
PAIRS_AT_ONCE = 1 << 22


def block_keys(document: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents' sketch blocks, as (document, key): equal keys are equal blocks of one size band.

    ``document`` and ``hashes`` list the shingles, sorted.
    """
    bands = np.array(BANDS)
    band = np.searchsorted(bands, sizes, "right") - 1
    owners, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for step in (0, 1):
        # a document also joins the next band if a partner may be that large
        joins = (sizes > 0) & (sizes * 100 >= bands[band + 1] * percent if step else True)
        most = (bands[band + step + 1] - 1) * 2 * (100 - percent) // (100 + percent)
        blocks, turn = most + 1, 0
        own, values = document[joins[document]], hashes[joins[document]]
        while len(own):
            place = ((values >> np.uint64(32)) * blocks[own].astype(np.uint64)) >> np.uint64(32)
            new = np.ones(len(own), bool)
            new[1:] = (own[1:] != own[:-1]) | (place[1:] != place[:-1])
            first = np.flatnonzero(new)
            # a block has 2**20 bits; it is known by the exclusive or of its set bits' codes
            parity = np.bitwise_xor.reduceat(mix((values & np.uint64(0xFFFFF)) + np.uint64(1)), first)
            name = ((band[own[first]] + step) * 64 + turn).astype(np.uint64)
            owners.append(own[first])
            keys.append(pair(pair(name, place[first]), parity))
            # two sets may agree in empty blocks only, which are not listed: such sets are hashed anew.
            # With many blocks, that all others differ has no measurable probability.
            filled = np.bincount(own[first], minlength=len(sizes))
            again = (filled < blocks) & (blocks <= 40) & (filled > 0)
            turn += 1
            keep = again[own] & (turn < 64)
            own, values = own[keep], mix(values[keep] + np.uint64(turn))
            order = np.lexsort((values, own))
            own, values = own[order], values[order]
    return np.concatenate(owners), np.concatenate(keys)


def _shingled(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of documents: their rows, their shingles as (document, hash), their numbers of shingles, and the codes of their sets."""
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            words = find_words(block)
            document, hashes = shingles(word_hashes(words), words.per_document, width)
            sizes = np.bincount(document, minlength=len(block.offsets) - 1)
            sums, ends = np.r_[np.uint64(0), np.cumsum(mix(hashes), dtype=np.uint64)], np.cumsum(sizes)
            yield batch.slice(block.first, len(sizes)), document, hashes, sizes, mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64))


def _codes(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _, sizes, codes in _shingled(batches, width):
            weights = pc.add(pc.fill_null(pc.binary_length(rows.column("text")), 0).cast(pa.int64()), DOCUMENT_BYTES)
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(sizes), pa.array(codes.view(np.int64)), weights], ["id", "size", "code", "weight"])
    return run


def _blocks(width: int, percent: int, shards: int):
    """The sketch blocks of the different sets, packed by shard: a set has hundreds, which as rows would outweigh its text.

    Within a shard, 32 bits tell keys apart, and 32 bits the sets. Should two be alike in these, sets are compared that need not be.
    """
    def pieces(keys: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
        shard = ((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
        keys, codes = keys.astype(np.uint32), (codes >> np.uint64(32)).astype(np.uint32)
        order = np.argsort(shard, kind="stable")
        keys, codes, shard = keys[order], codes[order], shard[order].astype(np.int64)
        first = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])
        packed = [np.stack([keys[a:b], codes[a:b]]).tobytes() for a, b in zip(first, [*first[1:], len(keys)], strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(shard[first]), pa.array(packed, pa.binary())], ["shard", "piece"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for _, document, hashes, sizes, codes in _shingled(batches, width):
            owner, keys = block_keys(document, hashes, sizes, percent)
            once = np.zeros(len(sizes), bool)
            once[np.unique(codes, return_index=True)[1]] = True
            held.append((keys[once[owner]], codes[owner[once[owner]]]))
            n += len(held[-1][0])
            if n >= KEYS_AT_ONCE:
                yield pieces(*map(np.concatenate, zip(*held, strict=True)))
                held, n = [], 0
        if n:
            yield pieces(*map(np.concatenate, zip(*held, strict=True)))
    return run


def _common_blocks(group: pa.Table) -> pa.Table:
    """The blocks of a shard that several sets have, with the first bits of these sets' codes."""
    keys, codes = np.concatenate([np.frombuffer(piece.as_buffer(), np.uint32).reshape(2, -1) for piece in group.column("piece")], 1)
    order = np.lexsort((codes, keys))
    keys, codes = keys[order], codes[order]
    new = np.r_[True, (keys[1:] != keys[:-1]) | (codes[1:] != codes[:-1])]
    keys, codes = keys[new], codes[new]
    same = keys[1:] == keys[:-1]
    common = np.r_[False, same] | np.r_[same, False]
    keys = keys[common].astype(np.int64) + (group.column("shard")[0].as_py() << 32)
    return pa.table([keys, codes[common].astype(np.int64)], ["key", "begin"])


def _coded_texts(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _, _, codes in _shingled(batches, width):
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), rows.column("text")], ["code", "text"])
    return run


def shared_shingles(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """Number of common shingles of each document on the left with each on the right.

    Both sides list their shingles as (document, hash).
    """
    common = np.intersect1d(left[1], right[1])
    sides = []
    for document, hashes in (left, right):
        column = np.searchsorted(common, hashes)
        held = np.flatnonzero(np.r_[common, np.uint64(0)][column] == hashes) if len(common) else np.zeros(0, np.int64)
        held = held[column[held] < len(common)]
        order = held[np.argsort(column[held], kind="stable")]
        sides.append((document[order], column[order], np.bincount(column[held], minlength=len(common))))
    (a, a_column, a_times), (b, b_column, b_times) = sides
    result = np.zeros(shape, np.float32)
    # a product of matrices takes about a 32nd of the time for each pair
    dense = a_times * b_times * 32 > shape[0] * shape[1]
    frequent = np.flatnonzero(dense)
    for k in range(0, len(frequent), 1024):
        some = frequent[k: k + 1024]
        matrices = []
        for document, column, n in ((a, a_column, shape[0]), (b, b_column, shape[1])):
            place = np.full(len(common), -1)
            place[some] = np.arange(len(some))
            own = np.flatnonzero(place[column] >= 0)
            matrix = np.zeros((n, len(some)), np.float32)
            matrix[document[own], place[column[own]]] = 1
            matrices.append(matrix)
        result += matrices[0] @ matrices[1].T
    rare = np.flatnonzero(~dense[a_column])
    pairs = np.cumsum(b_times[a_column[rare]])
    first = np.cumsum(b_times) - b_times
    for k in range(0, int(pairs[-1]) if len(pairs) else 0, PAIRS_AT_ONCE):
        some = rare[np.searchsorted(pairs, k, "right" if k else "left"): np.searchsorted(pairs, k + PAIRS_AT_ONCE, "right")]
        times = b_times[a_column[some]]
        step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        cell = np.repeat(a[some] * shape[1], times) + b[np.repeat(first[a_column[some]], times) + step]
        result += np.bincount(cell, minlength=result.size).reshape(shape)
    return result


def _compare(width: int, percent: int):
    """Links between two parts, or within one.

    Each linked set is returned with the lowest code of its group, and with the number of documents of the other sets it is linked to.
    """
    def run(group: pa.Table) -> pa.Table:
        part, low, high = (np.asarray(group.column(c)) for c in ("part", "low", "high"))
        sides = []
        for k in (low[0], high[0]):
            rows = group.filter(pa.array(part == k)).combine_chunks()
            document, hashes, sizes, begin = [], [], [], 0
            for _, own, values, counts, _ in _shingled(iter(rows.to_batches()), width):
                document.append(own + begin)
                hashes.append(values)
                sizes.append(counts)
                begin += len(counts)
            if not begin:
                return _LINKS.empty_table()
            sides.append((np.asarray(rows.column("code")), np.asarray(rows.column("times")), np.concatenate(sizes), (np.concatenate(document), np.concatenate(hashes))))
        (a, a_times, a_sizes, left), (b, b_times, b_sizes, right) = sides
        shared = shared_shingles(left, right, (len(a), len(b)))
        linked = shared.astype(np.int64) * (100 + percent) >= percent * (a_sizes[:, None] + b_sizes)
        # a set is linked to itself within a part, which keeps both of its places in one group
        lowest = b.copy()
        while True:
            of_a = np.where(linked, lowest, _NONE).min(1)
            of_b = np.minimum(lowest, np.where(linked, of_a[:, None], _NONE).min(0))
            if (of_b == lowest).all():
                break
            lowest = of_b
        some, others = linked.any(1), linked.any(0)
        if low[0] == high[0]:
            of_each = linked @ b_times - a_times, np.zeros(len(b), np.int64)
        else:
            of_each = linked @ b_times, a_times @ linked
        return pa.table([np.r_[a[some], b[others]], np.r_[of_a[some], lowest[others]], np.r_[of_each[0][some], of_each[1][others]]], schema=_LINKS)
    return run


_NONE = np.iinfo(np.int64).max
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64())])


def _parts(shared: DataFrame) -> DataFrame:
    """``code`` and ``part`` of every set that shares a block; sets go where their most shared block does."""
    weights = shared.groupBy("key").agg(F.sum("weight").alias("total"))
    homes = stored(shared.join(weights, "key").groupBy("code").agg(F.max(F.struct("total", "key")).alias("home"), F.max("weight").alias("weight")), "homes")
    buckets = (homes.agg(F.sum("weight")).first()[0] or 0) // PART_BYTES + 1
    pieces = F.ceil(F.col("home.total") / PART_BYTES)
    return stored(homes.select("code", F.when(pieces > 1, F.xxhash64("home.key", F.pmod(F.xxhash64("code"), pieces)))
                               .otherwise(F.pmod(F.xxhash64("home.key"), F.lit(buckets))).alias("part")), "parts")


def _meetings(shared: DataFrame, parts: DataFrame) -> DataFrame:
    """``code``, ``part`` and the pair of parts, ``low`` and ``high``, of each comparison that a set takes part in."""
    placed = shared.select("key", "code").join(parts, "code")
    several = placed.groupBy("key").agg(F.sort_array(F.collect_set("part")).alias("parts")).where(F.size("parts") > 1)
    others = placed.join(several, "key").groupBy("code", "part").agg(F.array_distinct(F.flatten(F.collect_set("parts"))).alias("parts"))
    pairs = others.select("code", "part", F.explode("parts").alias("other")).where(F.col("part") != F.col("other"))
    pairs = pairs.unionByName(parts.withColumn("other", F.col("part")))
    return pairs.select("code", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per row: ``id``, ``size`` (distinct shingles), ``component`` and ``n_links``.

    ``component`` is the smallest id that the document is linked to, directly or
    not; ``n_links`` counts the documents that are similar to it themselves.

    ``documents`` has ``id`` and ``text``; shingles have ``width`` words, and
    links a Jaccard similarity of ``percent`` hundredths or more (72 at least).
    """
    documents = documents.select("id", "text")
    coded = stored(documents.mapInArrow(_codes(width), "id bigint, size bigint, code bigint, weight bigint"), "shingle_sets")
    known = documents.where(F.col("id").isNotNull())
    shards = (coded.agg(F.sum("size")).first()[0] or 0) // SHARD_SHINGLES + 1
    blocks = known.mapInArrow(_blocks(width, percent, shards), "shard bigint, piece binary")
    shared = blocks.groupBy("shard").applyInArrow(_common_blocks, "key bigint, begin bigint")
    sets = coded.where(F.col("id").isNotNull()).groupBy("code").agg(F.max("weight").alias("weight"))
    shared = stored(shared.join(sets.withColumn("begin", F.shiftrightunsigned("code", 32)), "begin").select("key", "code", "weight"), "shared_blocks")
    parts = _parts(shared)
    texts = known.mapInArrow(_coded_texts(width), "code bigint, text string").join(parts.select("code"), "code", "left_semi")
    texts = texts.groupBy("code").agg(F.first("text").alias("text"), F.count("*").alias("times"))
    met = _meetings(shared, parts).join(texts, "code")
    links = stored(met.groupBy("low", "high").applyInArrow(_compare(width, percent), "a bigint, b bigint, n bigint"), "links")
    groups = connected_components(links).select("id", F.col("component").alias("_group"))
    others = links.groupBy(F.col("a").alias("_code")).agg(F.sum("n").alias("others"))
    groups = others.join(groups, F.col("_code") == F.col("id"), "left").select("_code", "_group", "others")
    has_links = F.col("id").isNotNull() & (F.col("size") > 0)
    copies = coded.where(has_links).groupBy(F.col("code").alias("_copied")).agg((F.count("*") - 1).alias("copies")).where("copies > 0")
    linked = (coded.join(groups, F.col("code") == F.col("_code"), "left").join(stored(copies, "copies"), F.col("code") == F.col("_copied"), "left")
              .select("id", "size", F.coalesce("_group", "code").alias("group"),
                      F.when(has_links, F.coalesce("others", F.lit(0)) + F.coalesce("copies", F.lit(0))).otherwise(0).alias("n_links")))
    linked = stored(linked, "groups")
    lowest = linked.where("n_links > 0").groupBy("group").agg(F.min("id").alias("lowest"))
    lowest = stored(lowest.select(F.col("group").alias("_group"), "lowest"), "lowest_ids")
    component = F.coalesce(F.when(F.col("n_links") > 0, F.col("lowest")), "id")
    return linked.join(lowest, F.col("group") == F.col("_group"), "left").select("id", "size", component.alias("component"), "n_links")
