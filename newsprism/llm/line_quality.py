"""Document quality by a linear-chain conditional random field over lines.

Every line is described by its shares of symbols, capitals, digits, bars and
repeated passages, its length and its words, and so are the lines before and
after it. The chain labels each line good or bad; the probabilities, weighted
by line length, make the document's quality.

Training documents lend their label to their lines. Null and empty texts have
one empty line. Only the text is read.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsprism.llm import chain
from newsprism.llm.samples import labelled_texts
from newsprism.llm.words import Block, find_words, lines_of, pair, seen_before, stretch_hashes, text_blocks, word_hashes

SHARES = np.array([0.001, 0.01, 0.03, 0.06, 0.1, 0.15, 0.2, 0.3, 0.4, 0.55, 0.7, 0.9])
BINS, NONE = 16, 15
N_FEATURES = 9
LINES_AT_ONCE = 1 << 18
RESULT = "struct<score: double, n_lines: bigint, n_bad_lines: bigint>"

_KINDS = np.zeros((256, 5), np.float32)  # symbol, capital, digit, bar, beyond ASCII
for _byte in range(256):
    _KINDS[_byte] = (_byte < 128 and not chr(_byte).isalnum() and _byte > 32, 65 <= _byte <= 90, 48 <= _byte <= 57, _byte == 124, _byte > 127)


class QualityModel(NamedTuple):
    weights: np.ndarray
    transitions: np.ndarray
    document: np.ndarray


def line_features(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Binned features of every line and of its neighbours, lines per document, and line lengths."""
    starts, ends, per_document = lines_of(block)
    lengths = ends - starts
    sums = np.zeros((len(block.data) + 1, 5))
    np.cumsum(_KINDS[block.data], 0, out=sums[1:])
    shares = (sums[ends] - sums[starts]) / np.maximum(lengths, 1)[:, None]

    words = find_words(block)
    first = np.searchsorted(words.starts, starts)
    n_words = np.diff(np.r_[first, len(words.starts)])
    document = np.repeat(np.arange(len(per_document)), per_document)
    lines = stretch_hashes(words, starts, ends)
    seen_line = seen_before(pair(lines, document.astype(np.uint64))) & (n_words > 0)
    hashes = word_hashes(words)
    owner = np.repeat(np.arange(len(per_document)), words.per_document).astype(np.uint64)
    again = np.zeros(len(hashes) + 1)
    if len(hashes) > 1:
        np.cumsum(np.r_[seen_before(pair(pair(hashes[:-1], hashes[1:]), owner[:-1])), False], out=again[1:])
    repeated = (again[np.r_[first[1:], len(hashes)]] - again[first]) / np.maximum(n_words, 1)
    binned = np.concatenate([
        np.digitize(shares, SHARES), np.digitize(repeated, SHARES)[:, None], seen_line[:, None].astype(int),
        np.minimum(np.log2(1 + n_words), 12).astype(int)[:, None],
        np.minimum(lengths / np.maximum(n_words, 1), 14).astype(int)[:, None]], 1)
    before, after = np.full_like(binned, NONE), np.full_like(binned, NONE)
    same = document[1:] == document[:-1]
    before[1:][same], after[:-1][same] = binned[:-1][same], binned[1:][same]
    features = np.concatenate([before, binned, after], 1)
    return features + BINS * np.arange(features.shape[1]), per_document, lengths


def _summary(good: np.ndarray, per_document: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per document: length-weighted mean of the lines' probabilities, and its logarithm."""
    begin = np.cumsum(per_document) - per_document
    mean = np.add.reduceat(good * (lengths + 1), begin) / np.add.reduceat(lengths + 1, begin)
    return np.stack([mean, np.log(mean + 1e-3)], 1)


def fit_quality(documents: DataFrame, labels: DataFrame, training: Column, per_class: int = 3000) -> QualityModel:
    """Fit on at most ``per_class`` good and as many bad labelled documents that meet ``training``.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good.
    """
    sample = labelled_texts(documents, labels.select("doc_id", F.col("quality").alias("label")), training, per_class)
    good = np.asarray(sample.column("label")).astype(bool)
    parts = [line_features(block) for block in text_blocks(sample.column("text").combine_chunks())]
    size = BINS * 3 * N_FEATURES
    if not parts or good.all() or not good.any():
        rate = (good.sum() + 0.5) / (len(good) + 1)
        return QualityModel(np.zeros(size, np.float32), np.zeros((2, 2)), np.array([np.log(rate / (1 - rate)), 0, 0]))
    features, counts, lengths = (np.concatenate(x) for x in zip(*parts, strict=True))
    fitted = chain.fit(features, counts, np.repeat(good, counts), size, rounds=120)
    p = chain.marginals(fitted.transitions, fitted.weights[features].sum(1), counts)
    return QualityModel(fitted.weights, fitted.transitions, chain.fit_logistic(_summary(p, counts, lengths), good))


def quality(model: QualityModel) -> Callable[[Column], Column]:
    """A column function: text to its quality score, number of lines and of lines that are rather bad."""
    def results(held: list) -> pa.Array:
        evidence, counts, lengths = (np.concatenate(x) for x in zip(*held, strict=True))
        p = chain.marginals(model.transitions, evidence, counts)
        bad = np.add.reduceat((p < 0.5).astype(np.int64), np.cumsum(counts) - counts)
        scores = chain.logistic(model.document, _summary(p, counts, lengths))
        return pa.StructArray.from_arrays([pa.array(scores), pa.array(counts.astype(np.int64)), pa.array(bad)], ["score", "n_lines", "n_bad_lines"])

    def score(texts: pa.Array) -> pa.Array:
        done, held, lines = [], [], 0
        for block in text_blocks(texts):
            features, counts, lengths = line_features(block)
            held.append((model.weights[features].sum(1), counts, lengths))
            lines += len(lengths)
            if lines >= LINES_AT_ONCE:
                done.append(results(held))
                held, lines = [], 0
        if held:
            done.append(results(held))
        kind = pa.struct([("score", pa.float64()), ("n_lines", pa.int64()), ("n_bad_lines", pa.int64())])
        return pa.concat_arrays(done) if done else pa.array([], kind)

    return F.arrow_udf(score, RESULT)
