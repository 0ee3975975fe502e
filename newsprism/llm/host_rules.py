"""Quality rules by host: documents are judged with the others of their host.

Each document is measured once. A host's share of failing documents is shrunk
towards that of all hosts by a beta prior fitted to the hosts themselves, so a
few bad pages do not condemn a small host. Documents of a condemned host go,
whatever their own measures.

Null texts have no words. A null host is a host of its own. Repeated rows count
as often as they occur and are judged alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsprism.llm.words import WHITE, Block, find_words, lines_of, pair, seen_before, stretch_hashes, text_blocks, windows, word_hashes

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULT = "struct<" + ", ".join(f"{name}: bigint" for name in COUNTS) + ">"
SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])


def measure(block: Block, width: int = 8) -> np.ndarray:
    """A row of ``COUNTS`` for every document of the block."""
    words = find_words(block, fold_case=False)
    sizes = words.per_document
    per_byte = np.stack([((block.data & 0xC0) != 0x80) & ~WHITE[block.data], SYMBOLS[block.data]], 1)
    sums = np.zeros((len(block.data) + 1, 2), np.int64)
    np.cumsum(per_byte, 0, out=sums[1:])
    characters, symbols = np.diff(sums[block.offsets], axis=0).T

    starts, ends, n_lines = lines_of(block)
    line_owner = np.repeat(np.arange(len(sizes)), n_lines)
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    again = seen_before(pair(stretch_hashes(words, starts, ends), line_owner.astype(np.uint64))) & filled

    owner = np.repeat(np.arange(len(sizes)), sizes)
    runs, first = windows(word_hashes(words), sizes, width)
    _, place, times = np.unique(pair(runs, owner[first].astype(np.uint64)), return_inverse=True, return_counts=True)
    covered = np.zeros(len(owner) + 1, np.int64)
    repeated = first[times[place] > 1]
    np.add.at(covered, repeated, 1)
    np.add.at(covered, repeated + width, -1)
    inside = np.cumsum(covered[:-1]) > 0
    return np.stack([sizes, characters, symbols, np.bincount(line_owner[again], minlength=len(sizes)),
                     np.bincount(owner[inside], minlength=len(sizes))], 1)


def text_counts(text: Column | str) -> Column:
    """Words, their characters, symbols, repeated lines, and words in repeated windows of eight words."""
    return F.arrow_udf(_text_counts, RESULT)(text)


def _text_counts(texts: pa.Array) -> pa.Array:
    rows = np.concatenate([np.zeros((0, len(COUNTS)), np.int64), *map(measure, text_blocks(texts))])
    return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in rows.T], list(COUNTS))


def base_failed() -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def rule_failed() -> Column:
    """The base rules, more than a symbol to ten characters, or more than one repeated line to thirty words."""
    return base_failed() | (10 * F.col("n_symbols") > F.col("word_chars")) | (30 * F.col("n_dup_lines") > F.col("n_words"))


def host_verdicts(measured: DataFrame, host: str, most: float = 0.6) -> DataFrame:
    """Per host: documents, failures, shrunk failure rate, and whether it exceeds ``most``.

    The prior has the mean and the spread of the hosts' rates, less the spread
    that chance alone would give; it weighs two documents at least.
    """
    hosts = measured.groupBy(F.col(host).alias("host")).agg(F.count("*").alias("n_documents"), F.sum(rule_failed().cast("long")).alias("n_failed"))
    mean = F.sum("n_failed") / F.sum("n_documents")
    spread = F.avg(F.pow(F.col("n_failed") / F.col("n_documents"), 2)) - F.pow(F.avg(F.col("n_failed") / F.col("n_documents")), 2)
    prior = hosts.agg(mean.alias("mean"), spread.alias("spread"), F.avg(1 / F.col("n_documents")).alias("chance")).first()
    rate = prior["mean"] if prior["mean"] is not None else 0.5
    binomial = rate * (1 - rate)
    real = max((prior["spread"] or 0) - binomial * (prior["chance"] or 0), 0)
    weight = min(max(binomial / real - 1, 2.0), 1e6) if real > 0 else 1e6 if binomial else 2.0
    shrunk = (F.col("n_failed") + weight * rate) / (F.col("n_documents") + weight)
    return hosts.withColumn("failure_rate", shrunk).withColumn("rejected", F.col("failure_rate") > most)


def judge_documents(measured: DataFrame, host: str) -> DataFrame:
    """``measured`` with ``base_failed``, its host's ``failure_rate`` and ``kept``.

    ``measured`` has the columns of ``COUNTS``; store it first, as it is read
    three times.
    """
    verdicts = host_verdicts(measured, host).select("host", "failure_rate", "rejected")
    return (measured.join(verdicts, measured[host].eqNullSafe(verdicts["host"]), "left")
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & ~F.col("rejected")).drop("host", "rejected"))
