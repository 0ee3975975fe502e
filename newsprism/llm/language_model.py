"""Scoring texts by a word trigram model of all training texts.

A text is a sequence of lower-cased words and an end; what precedes its first
word is an end too. A word's probability mixes its share after the two words
before it, after one, and overall. Every word that training has not seen has the
same probability: what known words give up, divided by an estimate of how many
unseen words there are.

Texts are dealt into blocks, and n-grams into shards by their context. Each block
asks the shards for its different n-grams, once each, so a phrase that fills a
corpus weighs no more than one entry a block. A shard sums up what all
blocks' training texts hold, builds its part of the trie and answers.

Null and empty texts consist of an end. Every row gets its own result, also
where ids are missing or repeated. Documents are read more than once, and have to come from
a stored table in the same order each time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.llm.ngram_trie import Trie, restore
from newsprism.llm.packing import pack, pack_table, unpack, unpack_table
from newsprism.llm.storage import stored
from newsprism.llm.words import find_words, pair, text_blocks, word_hashes

#: The hash that stands for the end of a text.
END = np.uint64(0x656E64)
BLOCK_BYTES = 4 << 20
SHARD_BYTES = 24 << 20
LEAST_SHARDS = 32
#: Pairs are told apart by 40 bits within a shard; words by all 64, as their counts are exact.
PAIR_SHIFT = np.uint64(24)
#: How many sightings of a word the overall shares weigh, against those of its actual successors.
PRIOR = 1000.0


class Grams(NamedTuple):
    """Different n-grams of some texts, and which of them each token ends."""

    nodes: np.ndarray       # hashes of the words, then of the pairs
    n_words: int
    words: np.ndarray       # of each triple: fingerprint of the last word
    contexts: np.ndarray    # of each triple: its first two words, as a node
    word: np.ndarray        # of each token: the node of the word itself,
    before: np.ndarray      # of the word before it,
    pair: np.ndarray        # and of both
    triple: np.ndarray      # of each token but the first of its text, in order
    later: np.ndarray       # which tokens those are
    first: np.ndarray       # the first token of each text


def find_grams(texts: pa.Array) -> Grams:
    hashes, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for block in text_blocks(texts):
        found = find_words(block)
        hashes.append(word_hashes(found))
        sizes.append(found.per_document)
    hashes, tokens = np.concatenate(hashes), np.concatenate(sizes) + 1
    first = np.cumsum(tokens) - tokens
    sequence = np.full(int(tokens.sum()), END)
    is_word = np.ones(len(sequence), bool)
    is_word[first + tokens - 1] = False
    sequence[is_word] = hashes
    known, word = np.unique(sequence, return_inverse=True)
    before = np.r_[0, word[:-1]]
    before[first] = np.searchsorted(known, END)
    pairs, both = np.unique(before * len(known) + word, return_inverse=True)
    later = np.ones(len(sequence), bool)
    later[first] = False
    later = np.flatnonzero(later)
    triples, triple = np.unique(both[later - 1] * len(known) + word[later], return_inverse=True)
    nodes = np.r_[known, pair(known[pairs // len(known)], known[pairs % len(known)])]
    return Grams(nodes, len(known), (known[triples % len(known)] >> np.uint64(32)).astype(np.uint32), triples // len(known) + len(known),
                 word, before, both + len(known), triple, later, first)


def _by_shard(grams: Grams, shards: int):
    """For each shard that is needed: its number, nodes and triples."""
    shard = (grams.nodes % np.uint64(shards)).astype(np.int64)
    nodes, triples = np.argsort(shard, kind="stable"), np.argsort(shard[grams.contexts], kind="stable")
    node_ends, triple_ends = (np.cumsum(np.bincount(x, minlength=shards)) for x in (shard, shard[grams.contexts]))
    for s in np.unique(shard):
        yield int(s), nodes[node_ends[s - 1] if s else 0: node_ends[s]], triples[triple_ends[s - 1] if s else 0: triple_ends[s]]


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batch.column("text"), BLOCK_BYTES):
        yield batch.slice(block.first, len(block.offsets) - 1)


def _pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in _blocks(batch):
            yield pa.RecordBatch.from_arrays([block.column("row")[:1], pa.array([pack_table(block.select(["id", "text"]))])], ["block", "texts"])


def _ask(shards: int):
    """Per block and shard: the n-grams to look up, and how often training texts of the block have them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (b for batch in batches for b in _blocks(batch)):
            grams = find_grams(block.column("text"))
            tokens = np.diff(np.r_[grams.first, len(grams.word)])
            learned = np.repeat(np.asarray(block.column("training").cast(pa.int64())), tokens)
            counts = np.bincount(np.r_[grams.word, grams.pair], np.r_[learned, learned], len(grams.nodes)).astype(np.int64)
            times = np.bincount(grams.triple, learned[grams.later], len(grams.words)).astype(np.int32)
            nodes = np.r_[grams.nodes[:grams.n_words], grams.nodes[grams.n_words:] >> PAIR_SHIFT]
            successors = np.bincount(grams.contexts, minlength=len(grams.nodes)).astype(np.int32)
            asked = [(s, int(np.searchsorted(n, grams.n_words)), pack(nodes[n], counts[n], successors[n], grams.words[t], times[t]))
                     for s, n, t in _by_shard(grams, shards)]
            shard, n_words, packed = zip(*asked, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(shard, pa.int64()), pa.array([block.column("row")[0].as_py()] * len(asked), pa.int64()),
                                              pa.array(n_words, pa.int64()), pa.array(packed)], ["shard", "block", "n_words", "asked"])
    return run


def _build(nodes, counts, is_word, successors, words, times) -> tuple[Trie, np.ndarray]:
    """The trie of what training texts have, and the counts of the different words among it."""
    seen, learned = np.flatnonzero(counts), times > 0
    contexts, place = np.unique(nodes[seen], return_inverse=True)
    total = np.bincount(place, counts[seen], len(contexts)).astype(np.int64)
    seen_words = total[np.unique(place[is_word[seen]])]
    where = np.zeros(len(nodes), np.uint64)
    where[seen] = place
    grams = (np.repeat(where, successors)[learned] << np.uint64(32)) | words[learned]
    del seen, place, where
    grams, same = np.unique(grams, return_inverse=True)
    times = np.bincount(same, times[learned], len(grams))
    return Trie(contexts, total, (grams >> np.uint64(32)).astype(np.int64), grams.astype(np.uint32), times), seen_words


def _answer(asked: pa.Table) -> pa.Table:
    """What the shard knows of every block's n-grams; the first row also holds the totals of its words."""
    parts = [unpack(x.as_buffer(), np.uint64, np.int64, np.int32, np.uint32, np.int32) for x in asked.column("asked")]
    node_ends, triple_ends = np.cumsum([len(p[0]) for p in parts]), np.cumsum([len(p[3]) for p in parts])
    is_word = np.concatenate([np.arange(len(p[0])) < n for p, n in zip(parts, asked.column("n_words").to_pylist(), strict=True)])
    nodes, counts, successors, words, times = map(np.concatenate, zip(*parts, strict=True))
    del parts
    trie, seen_words = _build(nodes, counts, is_word, successors, words, times)
    del counts, times, is_word
    place, count, left_over = trie.find(nodes)
    shares = trie.successors(np.repeat(place, successors), words)
    answers = zip(np.split(count, node_ends[:-1]), np.split(left_over, node_ends[:-1]), np.split(shares, triple_ends[:-1]), strict=True)
    sums = seen_words.sum(), len(seen_words), (seen_words == 1).sum(), (seen_words == 2).sum()
    return pa.table([asked.column("shard"), asked.column("block"), pa.array([pack(*x) for x in answers]),
                     *(pa.array([int(x), *[0] * (len(asked) - 1)], pa.int64()) for x in sums)], ["shard", "block", "answers", *Totals._fields])


class Totals(NamedTuple):
    """Training tokens, different ones among them, and those seen once and twice."""

    tokens: int
    distinct: int
    once: int
    twice: int


def word_shares(count: np.ndarray, totals: Totals) -> np.ndarray:
    """Overall probability of words by their counts. Those of all known and the estimated unseen words add up to 1."""
    if not totals.tokens:
        return np.ones(len(count))
    given_up = (totals.once + 1) / (totals.once + 2 * totals.twice + 2)
    unseen = max(1.0, totals.once * (totals.once - 1) / (2 * (totals.twice + 1)))
    return np.where(count > 0, count - given_up, given_up * totals.distinct / unseen) / totals.tokens


def _score(shards: int, totals: Totals):
    def run(packed: pa.Table, answers: pa.Table) -> pa.Table:
        texts = unpack_table(packed.column("texts")[0].as_buffer())
        grams = find_grams(texts.column("text"))
        counts, left_over, shares = np.zeros(len(grams.nodes), np.int64), np.zeros(len(grams.nodes), np.uint16), np.zeros(len(grams.words), np.uint16)
        row = {s: k for k, s in enumerate(answers.column("shard").to_pylist())}
        for s, nodes, triples in _by_shard(grams, shards):
            counts[nodes], left_over[nodes], shares[triples] = unpack(answers.column("answers")[row[s]].as_buffer(), np.int64, np.uint16, np.uint16)
        count = counts[grams.word]
        base = np.log10((count + 0.1) / (totals.tokens + 0.1 * (totals.distinct + 1)))
        share = (counts[grams.pair] + PRIOR * word_shares(count, totals)) / (counts[grams.before] + PRIOR)
        context = grams.pair[grams.later - 1]
        share[grams.later] = restore(shares)[grams.triple] + restore(left_over)[context] * share[grams.later]
        tokens = np.diff(np.r_[grams.first, len(count)])
        known, base, score = (np.add.reduceat(x, grams.first) for x in ((count > 0).astype(np.int64), base, np.log10(share)))
        return pa.table([texts.column("id"), pa.array(tokens), pa.array(known), pa.array(base), pa.array(score)],
                        ["id", "n_tokens", "n_known", "base_score", "score"])
    return run


def score_texts(documents: DataFrame) -> DataFrame:
    """Score all texts with a model of those marked for training.

    ``documents`` has ``id``, ``text`` and ``training``. Returns ``id``,
    ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (words by their
    smoothed share alone) and ``score``, both logarithms to base 10.
    """
    size = documents.agg(F.coalesce(F.sum(F.octet_length("text") + 1), F.lit(0))).first()[0]
    shards = size // SHARD_BYTES + LEAST_SHARDS
    texts = documents.select(F.monotonically_increasing_id().alias("row"), "id", "text", F.coalesce("training", F.lit(False)).alias("training"))
    asked = texts.mapInArrow(_ask(shards), "shard bigint, block bigint, n_words bigint, asked binary")
    answered = stored(asked.groupBy("shard").applyInArrow(
        _answer, "shard bigint, block bigint, answers binary, tokens bigint, distinct bigint, once bigint, twice bigint"), "ngram_answers")
    totals = Totals(*answered.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in Totals._fields]).first())
    packed = texts.mapInArrow(_pack_texts, "block bigint, texts binary")
    scored = packed.groupBy("block").cogroup(answered.select("block", "shard", "answers").groupBy("block")).applyInArrow(
        _score(shards, totals), "id bigint, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(totals.tokens).cast("long"))
