"""Word and text hashing over Arrow string columns, vectorised with numpy inside tasks.

Texts are handled as UTF-8 bytes. A block is the concatenated bytes of a few
documents with their offsets, so that one numpy pass serves many short texts,
and a very long text forms a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_TURN = np.uint64(0xC2B2AE3D27D4EB4F)
_ODD = np.uint64(0xD6E8FEB86659FD93)
_ODD_INVERSE = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32

#: Bytes between words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
#: Every ASCII byte that is neither a letter nor a digit.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class _Powers:
    """Powers of the hash base and of its inverse, as far as a text needed them; pickled without them."""

    def __init__(self):
        self.tables = np.ones((2, 1), np.uint64)

    def __reduce__(self):
        return _Powers, ()

    def up_to(self, n: int) -> np.ndarray:
        if self.tables.shape[1] < n:
            size = max(n, BLOCK_BYTES + 2)
            self.tables = np.array([np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, x)]) for x in (_ODD, _ODD_INVERSE)])
        return self.tables


_powers = _Powers()


class Block(NamedTuple):
    """Bytes of the documents ``first`` to ``first + len(offsets) - 2`` of a batch."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    per_document: np.ndarray
    sums: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _STEP
    values = (values ^ (values >> np.uint64(29))) * _TURN
    return values ^ (values >> np.uint64(32))


def pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Order-dependent hash of two hashes."""
    return mix(left * _ODD + right)


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of whole texts of at most ``limit`` bytes, or of one longer text; a null text is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Block(first, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first])
        first = last


def find_words(block: Block, separators: np.ndarray = WHITE, fold_case: bool = True) -> Words:
    """Words of each document in order, with running sums that hash any stretch of bytes.

    With ``fold_case`` A-Z count as a-z.
    """
    inside = ~separators[block.data]
    edge = np.zeros(len(inside) + 1, bool)
    edge[block.offsets] = True
    before = np.r_[False, inside]
    after = np.r_[inside, False]
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    power = _powers.up_to(len(inside) + 1)[0]
    sums = np.zeros(len(inside) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[_LOWER[block.data] if fold_case else block.data] * power[: len(inside)], out=sums[1:])
    return Words(starts, ends, np.diff(np.searchsorted(starts, block.offsets)), sums)


def stretch_hashes(words: Words, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the bytes from ``starts`` to ``ends``."""
    inverse = _powers.up_to(len(words.sums))[1]
    return mix((words.sums[ends] - words.sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_hashes(words: Words) -> np.ndarray:
    return stretch_hashes(words, words.starts, words.ends)


def windows(hashes: np.ndarray, per_document: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a document, and the index of each run's first word."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    joined = hashes[: len(hashes) - width + 1]
    for k in range(1, width):
        joined = pair(joined, hashes[k: len(hashes) - width + 1 + k])
    left = np.repeat(np.cumsum(per_document), per_document) - np.arange(len(hashes))
    first = np.flatnonzero(left >= width)
    return joined[first], first


def shingles(hashes: np.ndarray, per_document: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles as (document, hash) arrays, sorted by document and hash.

    A document of fewer than ``width`` words has its whole sequence as its only
    shingle; one without words has none.
    """
    found, first = windows(hashes, per_document, width)
    document = np.repeat(np.arange(len(per_document)), per_document)
    begin = np.cumsum(per_document) - per_document
    parts, owners = [found], [document[first]]
    for n in range(1, width):
        short = np.flatnonzero(per_document == n)
        whole = hashes[begin[short]]
        for k in range(1, n):
            whole = pair(whole, hashes[begin[short] + k])
        parts.append(mix(whole + np.uint64(n)))
        owners.append(short)
    found, document = np.concatenate(parts), np.concatenate(owners)
    order = np.argsort(found)
    order = order[np.argsort(document[order].astype(np.uint16 if len(per_document) < 1 << 16 else np.int64), kind="stable")]
    found, document = found[order], document[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (document[1:] != document[:-1])
    return document[new], found[new]


def lines_of(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the lines, line feeds left out, and their number by document (one at least)."""
    breaks = np.flatnonzero(block.data == 10) + 1
    # a break at the end of a document leaves an empty last line, which starts where the next document does
    starts = np.sort(np.r_[block.offsets[:-1], breaks])
    per_document = np.bincount(np.searchsorted(block.offsets[1:], breaks - 1, "right"), minlength=len(block.offsets) - 1) + 1
    ends = np.r_[starts[1:], len(block.data)]
    ended = (ends > starts) & (np.r_[block.data, np.uint8(0)][ends - 1] == 10)
    return starts, ends - ended, per_document


def seen_before(keys: np.ndarray) -> np.ndarray:
    """Whether an equal key stands earlier in the array."""
    _, first = np.unique(keys, return_index=True)
    seen = np.ones(len(keys), bool)
    seen[first] = False
    return seen
