"""Toxic spans and document toxicity by a linear-chain conditional random field over tokens.

Only documents carry labels, so tokens are labelled first: in a toxic training
document, the tokens whose word or word beginning occurs far more often in toxic
than in clean documents are the toxic ones. The chain learns from these tokens
and their neighbours; its forward-backward marginals give the spans, and a
document's score is a logistic function of its marginals.

Null and empty texts have no token and get the score of a text without
evidence. Repeated rows are scored alike; columns other than the text are never
read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsprism.llm import chain
from newsprism.llm.samples import labelled_texts
from newsprism.llm.words import PUNCTUATION, Block, Words, find_words, mix, stretch_hashes, text_blocks, word_hashes

TABLE_BITS = 22
PREFIXES = (4, 5, 6)
TOKENS_AT_ONCE = 1 << 19
RESULT = "struct<score: double, n_toxic: bigint, spans: array<struct<start: int, end: int, probability: double>>>"


class ToxicityModel(NamedTuple):
    weights: np.ndarray
    transitions: np.ndarray
    document: np.ndarray


def token_features(words: Words) -> np.ndarray:
    """Per token: a constant, the lower-cased word, and its first 4, 5 and 6 bytes where it is longer."""
    columns = [np.zeros(len(words.starts), np.int64), _slot(word_hashes(words), 0)]
    for n in PREFIXES:
        longer = words.ends - words.starts > n
        start = words.starts
        columns.append(np.where(longer, _slot(stretch_hashes(words, start, np.minimum(start + n, words.ends)), n), 0))
    return np.stack(columns, 1)


def _slot(hashes: np.ndarray, kind: int) -> np.ndarray:
    return (mix(hashes + np.uint64(kind)) >> np.uint64(64 - TABLE_BITS)).astype(np.int64) | 1


def fit_toxicity(documents: DataFrame, labels: DataFrame, training: Column, per_class: int = 2500) -> ToxicityModel:
    """Fit on at most ``per_class`` toxic and as many clean labelled documents that meet ``training``.

    ``labels`` has ``doc_id`` and ``toxic``. Rows with a null label or text are left out.
    """
    sample = labelled_texts(documents, labels.select("doc_id", F.col("toxic").alias("label")), training, per_class)
    toxic = np.asarray(sample.column("label")).astype(bool)
    features, counts = [], []
    for block in text_blocks(sample.column("text").combine_chunks()):
        words = find_words(block, PUNCTUATION)
        features.append(token_features(words).astype(np.int32))
        counts.append(words.per_document)
    if not features or not toxic.any() or toxic.all():
        return ToxicityModel(np.zeros(1 << TABLE_BITS, np.float32), np.zeros((2, 2)), np.array([_logit(toxic), 0, 0, 0]))
    place = np.zeros(1 << TABLE_BITS, np.int32)
    for block in features:
        place[block] = 1
    known = np.flatnonzero(place)
    place[known] = np.arange(len(known))
    for block in features:
        block[:] = place[block]
    features, counts = np.concatenate(features), np.concatenate(counts)
    owner = np.repeat(np.arange(len(counts)), counts)
    marked = _toxic_tokens(features, owner, toxic, len(known)) & toxic[owner]
    chosen, pieces = _pieces(counts, marked)
    fitted = chain.fit(features[chosen], pieces, marked[chosen], len(known), rounds=100)
    weights = np.zeros(1 << TABLE_BITS, np.float32)
    weights[known] = fitted.weights
    p = chain.marginals(fitted.transitions, chain.total_weights(fitted.weights, features), counts)
    return ToxicityModel(weights, fitted.transitions, chain.fit_logistic(_summary(p, counts), toxic))


def _logit(labels: np.ndarray) -> float:
    rate = (labels.sum() + 0.5) / (len(labels) + 1)
    return float(np.log(rate / (1 - rate)))


def _toxic_tokens(features: np.ndarray, owner: np.ndarray, toxic: np.ndarray, size: int) -> np.ndarray:
    """Tokens with a feature that several toxic documents share and clean ones hardly have."""
    bad, good = np.zeros(size, np.int64), np.zeros(size, np.int64)
    for some in np.array_split(np.arange(len(toxic)), len(owner) // TOKENS_AT_ONCE + 1):
        own = slice(*np.searchsorted(owner, [some[0], some[-1] + 1]))
        pairs = np.unique(owner[own, None] * size + features[own])
        document, feature = pairs // size, pairs % size
        bad += np.bincount(feature[toxic[document]], minlength=size)
        good += np.bincount(feature[~toxic[document]], minlength=size)
    rate = (bad + 0.1) / (toxic.sum() + 1), (good + 0.1) / ((~toxic).sum() + 1)
    return ((bad >= 3) & (rate[0] > 10 * rate[1]))[features].any(1)


def _pieces(counts: np.ndarray, marked: np.ndarray, longest: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """Training sequences: every piece of a document with a toxic token, and every third other piece.

    Returns the tokens chosen and the lengths of their pieces.
    """
    whole, rest = counts // longest, counts % longest
    pieces = np.full((whole + 1).sum(), longest)
    pieces[np.cumsum(whole + 1) - 1] = rest
    pieces = pieces[pieces > 0]
    number = np.repeat(np.arange(len(pieces)), pieces)
    chosen = (np.bincount(number[marked], minlength=len(pieces)) > 0) | (np.arange(len(pieces)) % 3 == 0)
    return chosen[number], pieces[chosen]


def _summary(p: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per document: expected toxic tokens (logarithm), highest marginal, length (logarithm)."""
    total, most = np.zeros(len(counts)), np.zeros(len(counts))
    filled = np.flatnonzero(counts)
    if len(filled):
        begin = (np.cumsum(counts) - counts)[filled]
        total[filled], most[filled] = np.add.reduceat(p, begin), np.maximum.reduceat(p, begin)
    return np.stack([np.log1p(total), most, np.log1p(counts) / 10], 1)


def toxicity(model: ToxicityModel) -> Callable[[Column], Column]:
    """A column function: text to its score, number of toxic tokens and toxic spans.

    Spans hold character offsets (end excluded) of runs of tokens that are
    toxic with a probability of a half or more, and the highest such probability.
    """
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # results leave by a few blocks, so that no batch is held with all its tokens
        for texts in batches:
            held, tokens = [], 0
            for block in text_blocks(texts):
                held.append(_tokens(model, block))
                tokens += len(held[-1].evidence)
                if tokens >= TOKENS_AT_ONCE:
                    yield _results(model, held)
                    held, tokens = [], 0
            if held:
                yield _results(model, held)

    return F.arrow_udf(score, RESULT)


class _Tokens(NamedTuple):
    per_document: np.ndarray
    evidence: np.ndarray
    starts: np.ndarray  #: in characters of the document
    ends: np.ndarray


def _tokens(model: ToxicityModel, block: Block) -> _Tokens:
    words = find_words(block, PUNCTUATION)
    place = np.cumsum((block.data & 0xC0) != 0x80, dtype=np.int32)  # characters up to and including each byte
    begin = np.repeat(np.r_[np.int32(0), place][block.offsets[:-1]], words.per_document)
    return _Tokens(words.per_document, model.weights[token_features(words)].sum(1), place[words.starts] - 1 - begin, place[words.ends - 1] - begin)


def _results(model: ToxicityModel, held: list[_Tokens]) -> pa.Array:
    counts, evidence, starts, ends = map(np.concatenate, zip(*held, strict=True))
    p = chain.marginals(model.transitions, evidence, counts)
    scores = chain.logistic(model.document, _summary(p, counts))
    owner = np.repeat(np.arange(len(counts)), counts)
    hits = np.flatnonzero(p >= 0.5)
    new = np.ones(len(hits), bool)
    new[1:] = (np.diff(hits) > 1) | (np.diff(owner[hits]) > 0)
    runs = np.flatnonzero(new)
    last = np.r_[runs[1:], len(hits)][: len(runs)] - 1
    spans = pa.StructArray.from_arrays([
        pa.array(starts[hits[runs]]), pa.array(ends[hits[last]]),
        pa.array(np.maximum.reduceat(p[hits], runs) if len(runs) else np.zeros(0))], ["start", "end", "probability"])
    where = np.r_[0, np.cumsum(np.bincount(owner[hits[runs]], minlength=len(counts)))].astype(np.int32)
    return pa.StructArray.from_arrays([
        pa.array(scores), pa.array(np.bincount(owner[hits], minlength=len(counts))), pa.ListArray.from_arrays(pa.array(where), spans)],
        ["score", "n_toxic", "spans"])
