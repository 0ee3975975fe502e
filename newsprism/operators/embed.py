"""Text embeddings: a pluggable encoder applied in Arrow batches.

An encoder is any picklable object with ``name``, ``dim`` and
``encode(list[str]) -> np.ndarray``. The default :class:`HashingEncoder` is a
deterministic feature-hashing encoder (Weinberger et al., 2009): lexical,
not semantic, and reproducible anywhere. A sentence-transformer or ONNX model
plugs in through the same interface; it is loaded once per Python worker.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsprism.functions.analyzer import fold_python
from newsprism.functions.batches import in_slices

_TOKEN = re.compile(r"\w+", re.UNICODE)


class HashingEncoder:
    """Signed feature hashing of folded word unigrams and bigrams into ``dim`` buckets, L2-normalised."""

    def __init__(self, dim: int = 32, name: str = "hashing-32"):
        self.dim = dim
        self.name = name

    def _features(self, text: str) -> list[str]:
        words = _TOKEN.findall(fold_python(text.lower()))
        return words + [f"{a} {b}" for a, b in zip(words, words[1:])]

    def encode(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float64)
        for row, text in enumerate(texts):
            if not text or not text.strip():
                continue
            for feat in self._features(text):
                digest = hashlib.md5(feat.encode("utf-8")).digest()
                bucket = int.from_bytes(digest[:4], "little") % self.dim
                out[row, bucket] += 1.0 if digest[4] & 1 else -1.0
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        return np.divide(out, norms, out=np.zeros_like(out), where=norms > 0)


def embedding_udf(encoder, batch_size: int = 32):
    """Arrow UDF: texts to unit vectors, ``batch_size`` at a time; blank text gives a zero vector."""
    def embed(texts: pa.Array) -> pa.Array:
        vectors = np.asarray(encoder.encode([t or "" for t in texts.to_pylist()]), np.float64)
        ends = np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(vectors.ravel()))

    return F.arrow_udf(in_slices(embed, pa.list_(pa.float64()), batch_size), "array<double>")


def embed_texts(df: DataFrame, col: str | Column, encoder=None, as_of: dt.datetime | None = None) -> DataFrame:
    """Add ``embedding``, ``embedding_model`` and ``embedding_time`` (ISO text, UTC) for ``col``."""
    encoder = encoder or HashingEncoder()
    col = F.col(col) if isinstance(col, str) else col
    stamp = (F.lit(as_of.strftime("%Y-%m-%dT%H:%M:%S.%f")) if as_of
             else F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
    return (df.withColumn("embedding", embedding_udf(encoder)(col))
            .withColumn("embedding_model", F.lit(encoder.name))
            .withColumn("embedding_time", stamp))


def text_similarity(pairs: DataFrame, encoder=None, a: str = "text_a", b: str = "text_b") -> DataFrame:
    """Dot product of the normalised embeddings of two texts per row."""
    encoder = encoder or HashingEncoder()
    udf = embedding_udf(encoder)
    with_vecs = pairs.withColumn("_ea", udf(F.col(a))).withColumn("_eb", udf(F.col(b)))
    sim = F.aggregate(F.zip_with("_ea", "_eb", lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)
    return with_vecs.withColumn("similarity", sim).drop("_ea", "_eb")
