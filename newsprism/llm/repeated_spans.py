"""Removing byte strings that already occurred earlier in the corpus, by sampled suffix sorting.

A stretch is removed when a string of ``LENGTH`` bytes that covers it also
begins earlier: in a document of a smaller id, or earlier in the same document.

Only some suffixes are sorted: in every string of ``LENGTH`` bytes, the one
whose first ``CORE`` bytes have the lowest hash, so equal strings sample their
suffixes alike. The strings that share a sampled suffix form a run. Spark's
shuffle sorts the samples and spills to disk, so no shard has to fit into
memory. Whole runs that occurred before are settled from their hashes. For
the others, the sampled suffixes are sorted by their bytes, and the common
prefix of neighbours is carried to the suffixes before them: two strings that
begin ``d`` bytes ahead of their samples are equal if these ``d`` bytes are,
and the samples share ``LENGTH - d`` bytes.

A passage may recur in a large part of all documents. Runs that recur within a
block of texts are settled there, before the shuffle. Where a sample still has
more different runs than a task should sort, their strings are compared one by
one, by an aggregation that Spark combines before it shuffles.

Null texts are empty. Rows that repeat an id count as one document if their
texts are equal, and as several in the order of the text's hash if not. A null
id comes first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsprism.llm.storage import stored
from newsprism.llm.words import BLOCK_BYTES, Block, mix, pair, text_blocks

LENGTH, CORE = 100, 36
RUNS_IN_SHARD = 5_000
_BYTES = np.random.default_rng(100).integers(1, 1 << 63, 256, dtype=np.uint64)
_SAMPLE = "id bigint, version bigint, core bigint, run bigint, start bigint, length int, lead int, settled boolean"
_SPAN = "id bigint, version bigint, start bigint, length int"


def _window_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``CORE`` and of the 64 bytes from every place."""
    hashes, n = _BYTES[data], 1
    while n < 32:
        hashes = pair(hashes[:-n], hashes[n:])
        n *= 2
    return pair(hashes[:32 - CORE], hashes[CORE - 32:]), pair(hashes[:-32], hashes[32:])


def sample_suffixes(block: Block) -> tuple[np.ndarray, ...]:
    """Runs of strings that share a sampled suffix.

    Returns the document in the block, the hash of the sample's first bytes,
    the hash of all bytes of the run, its start, its number of strings, and the
    distance from its start to the sample.
    """
    if len(block.data) < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.uint64, np.int64, np.int64, np.int64))
    cores, longer = _window_hashes(block.data)
    lowest, n, width = (cores & np.uint64(0xFFFFFFFF << 32)) | np.arange(len(cores), dtype=np.uint64), 1, LENGTH - CORE + 1
    while 2 * n <= width:
        lowest = np.minimum(lowest[:-n], lowest[n:])
        n *= 2
    if width > n:
        lowest = np.minimum(lowest[: n - width], lowest[width - n:])
    sample = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.arange(len(sample))
    document = np.searchsorted(block.offsets[1:], starts, "right")
    whole = starts + LENGTH <= block.offsets[1:][document]
    change = np.ones(len(sample) + 1, bool)
    change[1:-1] = (sample[1:] != sample[:-1]) | (document[1:] != document[:-1]) | ~whole[1:] | ~whole[:-1]
    first, last = np.flatnonzero(change[:-1] & whole), np.flatnonzero(change[1:] & whole)
    run = pair(pair(longer[first], longer[first + LENGTH - 64]), longer[last + LENGTH - 64])
    lead = sample[first] - first
    run = mix(run + (last - first).astype(np.uint64) * np.uint64(128) + lead.astype(np.uint64))
    owner = document[first]
    return owner, cores[sample[first]], run, first - block.offsets[owner], last - first + 1, lead


def _settled(ids: pa.Array, versions: pa.Array, core: np.ndarray, run: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which runs also stand earlier in the block."""
    _, key, times = np.unique(pair(core, run), return_inverse=True, return_counts=True)
    settled = np.zeros(len(key), bool)
    several = np.flatnonzero(times[key] > 1)
    if len(several):
        known = np.asarray(ids.is_valid())[several]
        place = np.stack([known, np.asarray(ids.fill_null(0))[several], np.asarray(versions)[several], start[several]])
        order = np.lexsort((*place[::-1], key[several]))
        place, group = place[:, order], key[several][order]
        first = np.maximum.accumulate(np.where(np.r_[True, group[1:] != group[:-1]], np.arange(len(group)), 0))
        settled[several[order]] = (place != place[:, first]).any(0)
    return settled


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text"), BLOCK_BYTES // 2):
            owner, core, run, start, length, lead = sample_suffixes(block)
            ids, versions = (batch.column(c).take(pa.array(owner + block.first)) for c in ("id", "version"))
            yield pa.RecordBatch.from_arrays(
                [ids, versions, pa.array(core.view(np.int64)), pa.array(run.view(np.int64)), pa.array(start),
                 pa.array(length.astype(np.int32)), pa.array(lead.astype(np.int32)), pa.array(_settled(ids, versions, core, run, start))],
                ["id", "version", "core", "run", "start", "length", "lead", "settled"])


def _open_runs(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """The bytes of each run that is still open: those of all its strings."""
    found = []
    for text, some in zip(texts.to_pylist(), runs.to_pylist(), strict=True):
        data = (text or "").encode()
        found.append([data[r["start"]: r["start"] + r["length"] + LENGTH - 1] for r in some])
    return pa.array(found, pa.list_(pa.binary()))


def _induce(table: np.ndarray, left: int, leads: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Which strings of the runs occurred in an earlier run, by distance from their start to the sample.

    ``table`` has a row for each run, in the order of their documents, aligned
    at the sample in column ``left``.
    """
    n = len(table)
    suffixes = np.ascontiguousarray(table[:, left:])
    order = np.argsort(suffixes.view(f"S{LENGTH}").ravel(), kind="stable")
    ordered = table[order]
    differ = ordered[1:, left:] != ordered[:-1, left:]
    common = np.where(differ.any(1), differ.argmax(1), LENGTH)
    before = np.zeros(n, np.int64)  # class of the bytes between a string's start and the sample
    found = np.zeros((n, left + 1), bool)
    for d in range(left + 1):
        if d:
            _, before = np.unique(before * 256 + ordered[:, left - d], return_inverse=True)
        suffix = np.r_[0, np.cumsum(common < LENGTH - d)]
        has = np.flatnonzero((leads[order] >= d) & (d > leads[order] - lengths[order]))
        has = has[np.argsort(order[has])]
        _, first = np.unique(suffix[has] * n + before[has], return_index=True)
        again = np.ones(len(has), bool)
        again[first] = False
        found[order[has[again]], d] = True
    return found


def _repeated(group: pa.Table) -> pa.Table:
    """Stretches of strings that occurred earlier, of the open runs of a shard."""
    group = group.sort_by([("id", "ascending"), ("version", "ascending"), ("start", "ascending")])
    leads, lengths, starts = (np.asarray(group.column(c)).astype(np.int64) for c in ("lead", "length", "start"))
    left = int(leads.max())
    table = np.zeros((len(leads), left + LENGTH), np.uint8)
    for k, context in enumerate(group.column("context").to_pylist()):
        part = context[: leads[k] + LENGTH]
        table[k, left - leads[k]: left - leads[k] + len(part)] = np.frombuffer(part, np.uint8)
    by_start = np.zeros((len(leads), left + 3), np.int8)
    by_start[:, 1:-1] = _induce(table, left, leads, lengths)[:, ::-1]
    owner, first = np.nonzero(np.diff(by_start, axis=1) == 1)
    _, last = np.nonzero(np.diff(by_start, axis=1) == -1)
    rows = group.select(["id", "version"]).take(pa.array(owner))
    rows = rows.append_column("start", pa.array(starts[owner] + leads[owner] - left + first))
    return rows.append_column("length", pa.array((last - first).astype(np.int32)))


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of every string of the open runs."""
    for batch in batches:
        contexts = batch.column("context").to_pylist()
        lengths = np.array([len(c) - LENGTH + 1 for c in contexts], np.int64)
        _, longer = _window_hashes(np.frombuffer(b"".join(contexts), np.uint8))
        owner = np.repeat(np.arange(len(lengths)), lengths)
        step = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        at = step + (np.cumsum(lengths + LENGTH - 1) - lengths - LENGTH + 1)[owner]
        rows = batch.select(["id", "version"]).take(pa.array(owner))
        yield pa.RecordBatch.from_arrays(
            [*rows.columns, pa.array(np.asarray(batch.column("start"))[owner] + step), pa.array(pair(longer[at], longer[at + LENGTH - 64]).view(np.int64))],
            ["id", "version", "start", "string"])


def _repeated_one_by_one(runs: DataFrame) -> DataFrame:
    """Strings of the open runs that occurred earlier, found without bringing the runs of a sample together."""
    strings, place = runs.mapInArrow(_strings, "id bigint, version bigint, start bigint, string bigint"), F.struct("id", "version", "start")
    several = strings.groupBy("string").agg(F.min(place).alias("first"), F.max(place).alias("last")).where(~F.col("first").eqNullSafe(F.col("last")))
    later = strings.join(stored(several.select("string", "first"), "repeated_strings"), "string").where(~place.eqNullSafe(F.col("first")))
    return later.select("id", "version", "start", F.lit(1).alias("length"))


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept, removed, runs = [], [], []
    for text, some in zip(texts, spans, strict=True):
        data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
        if some.as_py() is None or not len(some.values):
            kept.append(data.tobytes())
            removed.append(0)
            runs.append(0)
            continue
        start, length = (np.asarray(some.values.field(c)).astype(np.int64) for c in ("start", "length"))
        change = np.zeros(len(data) + 1, np.int64)
        np.add.at(change, start, 1)
        np.add.at(change, start + length + LENGTH - 1, -1)
        out = np.cumsum(change[:-1]) > 0
        kept.append(data[~out].tobytes())
        removed.append(int(out.sum()))
        runs.append(int(out[0]) + int((out[1:] & ~out[:-1]).sum()))
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                                      ["kept", "n_removed", "n_spans"])


def repeated_strings(documents: DataFrame) -> DataFrame:
    """Starts of strings that occurred earlier: ``id``, ``version``, ``spans`` of (``start``, number of strings).

    ``documents`` has ``id``, ``version`` (the text's hash) and ``text``.
    """
    samples = documents.mapInArrow(_samples, _SAMPLE)
    # settled runs need no comparison: they are dealt out evenly
    samples = samples.withColumn("part", F.when(F.col("settled"), F.xxhash64("id", "version", "start")))
    samples = samples.repartition("core", "part")  # serves both windows below, which would else shuffle one after the other
    same, order = Window.partitionBy("core", "part"), (F.col("id"), F.col("version"), F.col("start"))
    place = F.struct(*order)
    ranked = (samples.withColumn("again", F.lag(place).over(Window.partitionBy("core", "part", "run").orderBy(*order)))
              .withColumn("runs", F.sum(F.col("again").isNull().cast("long")).over(same)))
    status = F.col("settled") | (F.col("again").isNotNull() & ~F.col("again").eqNullSafe(place))
    known = stored(ranked.select("id", "version", "core", "start", "length", "lead", "runs", status.alias("settled"))
                   .where(F.col("settled") | (F.col("runs") > 1)), "sampled_suffixes")

    still_open = known.where(~F.col("settled"))
    shards = still_open.count() // RUNS_IN_SHARD + 1
    # a document's own runs: no more than its text has
    pending = still_open.groupBy(F.col("id").alias("_id"), F.col("version").alias("_version")).agg(
        F.collect_set(F.struct("core", "start", "length", "lead", "runs")).alias("open"))
    found = documents.join(pending, F.col("id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version")))
    contexts = stored(found.withColumn("context", F.arrow_udf(_open_runs, "array<binary>")("text", "open"))
                      .select("id", "version", F.explode(F.arrays_zip("open", "context")).alias("x"))
                      .select("id", "version", "x.open.*", "x.context").distinct(), "open_runs")
    again = (contexts.where(F.col("runs") <= RUNS_IN_SHARD).groupBy(F.pmod("core", F.lit(shards)).alias("shard"))
             .applyInArrow(_repeated, _SPAN))
    frequent = _repeated_one_by_one(contexts.where(F.col("runs") > RUNS_IN_SHARD))
    spans = known.where("settled").select("id", "version", "start", "length").unionByName(again).unionByName(frequent)
    return spans.groupBy("id", "version").agg(F.collect_set(F.struct("start", "length")).alias("spans"))


def remove_repeats(documents: DataFrame, row: str | None = None) -> DataFrame:
    """``documents`` (with ``doc_id`` and ``text``) and a column ``found``: ``kept`` bytes, ``n_removed``, ``n_spans``.

    ``row`` may name a column with another number in every row: then rows that
    repeat an id and its text count as several documents, in its order.
    """
    version = documents[row] if row else F.xxhash64(documents["text"])
    keyed = documents.select(F.col("doc_id").alias("id"), version.alias("version"), F.col("text"))
    spans = stored(repeated_strings(keyed), "repeated_strings").withColumnRenamed("id", "_id").withColumnRenamed("version", "_version")
    joined = documents.join(spans, documents["doc_id"].eqNullSafe(spans["_id"]) & (version == spans["_version"]), "left")
    cut = F.arrow_udf(_cut, "struct<kept: binary, n_removed: bigint, n_spans: bigint>")
    return joined.select(*[documents[c] for c in documents.columns], cut(documents["text"], spans["spans"]).alias("found"))
