"""Byte-pair encoding of whole texts with forced boundaries, and decoding.

A pair of bytes that occurs inside no token of the vocabulary can never be
merged, so a token always ends between the two. Words are cut at such pairs;
the fragments are encoded on their own and their tokens are put together. Most
words recur, and each worker keeps the tokens of those it has met.

The tokenizer is a byte-level one in the JSON format of the ``tokenizers``
library, with its standard word pattern, no prefix space and no normaliser.
Null and empty texts have no token. A special token's own text becomes that
token.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newsprism.functions.batches import SLICE_ROWS

#: The word pattern of byte-level tokenizers.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space as the word pattern means it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Stretches that the word pattern splits no differently on their own: text without space, and white space.
STRETCHES = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
KEPT_STRETCHES = 200_000


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Definition of a tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Encoder:
    """Encodes texts in a worker; pickled as the tokenizer's definition only."""

    def __init__(self, definition: str):
        self.definition = definition
        self.model = None

    def __reduce__(self):
        return Encoder, (self.definition,)

    def prepare(self) -> None:
        tokenizer = Tokenizer.from_str(self.definition)
        self.model = tokenizer.model
        self.letters = {b: c for c, b in byte_characters().items()}
        self.inside = {pair for token in json.loads(self.definition)["model"]["vocab"] for pair in zip(token, token[1:], strict=False)}
        special = {t.content: k for k, t in tokenizer.get_added_tokens_decoder().items()}
        self.special = {text: np.int32(k).tobytes() for text, k in special.items()}
        self.splitter = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.words = regex.compile(WORDS)
        self.known: dict[str, bytes] = {}

    def fragments(self, word: str) -> list[str]:
        """The word in byte characters, cut wherever no token can reach across."""
        text = word.encode().decode("latin-1").translate(self.letters)
        if self.inside.issuperset(zip(text, text[1:], strict=False)):
            return [text]
        cuts = [k for k, pair in enumerate(zip(text, text[1:], strict=False), 1) if pair not in self.inside]
        return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)], strict=True)]

    def encode_stretch(self, stretch: str) -> bytes:
        words = [stretch] if stretch[1:].isalpha() and (stretch[0] == " " or stretch[0].isalpha()) else self.words.findall(stretch)
        found = array("i", [t.id for word in words for f in self.fragments(word) for t in self.model.tokenize(f)]).tobytes()
        if len(self.known) >= KEPT_STRETCHES:
            self.known.clear()
        if len(stretch) <= 32:
            self.known[stretch] = found
        return found

    def encode(self, text: str) -> bytes:
        """Token ids as 32-bit integers."""
        if self.model is None:
            self.prepare()
        out, at, known = [], 0, self.known
        for special in [*self.splitter.finditer(text), None]:
            stretches = STRETCHES.findall(text[at: special.start()] if special else text[at:])
            out += [known.get(s) or self.encode_stretch(s) for s in stretches]
            if special:
                out.append(self.special[special[0]])
                at = special.end()
        return b"".join(out)


class Speller:
    """The text of token ids, special tokens included; bytes that are no valid UTF-8 become replacement characters."""

    def __init__(self, definition: str):
        content = json.loads(definition)
        characters = byte_characters()
        tokens = {k: bytes(map(characters.__getitem__, t)) for t, k in content["model"]["vocab"].items() if all(c in characters for c in t)}
        tokens |= {t["id"]: t["content"].encode() for t in content["added_tokens"]}
        parts = [tokens.get(k, b"") for k in range(max(tokens) + 1)]
        self.data, self.sizes = np.frombuffer(b"".join(parts), np.uint8), np.array([len(p) for p in parts])
        self.begins = np.cumsum(self.sizes) - self.sizes

    def decode(self, ids: np.ndarray) -> str:
        sizes = self.sizes[ids]
        place = np.arange(sizes.sum()) + np.repeat(self.begins[ids] - (np.cumsum(sizes) - sizes), sizes)
        return self.data[place].tobytes().decode("utf-8", "replace")


def _id_lists(found: list[bytes]) -> pa.Array:
    where = np.r_[0, np.cumsum([len(x) // 4 for x in found], dtype=np.int64)].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(where), pa.array(np.frombuffer(b"".join(found), np.int32)))


def encode(definition: str) -> Callable[[Column], Column]:
    """A column function: text to its token ids."""
    encoder = Encoder(definition)

    def ids(texts: pa.Array) -> pa.Array:
        return _id_lists([encoder.encode(t.as_py() or "") for t in texts])

    return F.arrow_udf(ids, "array<int>")


def decode(definition: str) -> Callable[[Column], Column]:
    """A column function: token ids to their text; null ids give an empty text."""
    speller = Speller(definition)

    def text(ids: pa.Array) -> pa.Array:
        lists = pc.fill_null(ids, pa.scalar([], ids.type))
        return pa.array([speller.decode(some.values.to_numpy(zero_copy_only=False)) for some in lists], pa.string())

    return F.arrow_udf(text, "string")


def encode_and_decode(definition: str) -> Callable[[Column], Column]:
    """A column function: text to its token ids and the text that these decode to, in one visit to a worker."""
    encoder, speller = Encoder(definition), Speller(definition)

    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # results leave by slices, so that ids and decoded texts of a whole batch are never held together
        for texts in batches:
            for k in range(0, len(texts), SLICE_ROWS):
                found = [encoder.encode(t.as_py() or "") for t in texts.slice(k, SLICE_ROWS)]
                decoded = pa.array((speller.decode(np.frombuffer(ids, np.int32)) for ids in found), pa.string(), size=len(found))
                yield pa.StructArray.from_arrays([_id_lists(found), decoded], ["ids", "decoded"])

    return F.arrow_udf(both, "struct<ids: array<int>, decoded: string>")
