"""One message per key over the life of a stream, kept in checkpointed state.

The earliest message of a key, by delivery order, is held back for a while
after the key was first seen, so that an earlier one that arrives late can
still take its place. Then it is emitted, and only the key stays in the state:
whatever comes later is ignored, however late it is, also after a restart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from newsprism.operators.articles import DELIVERY_ORDER

# Messages that are copied out of a batch at a time.
ROWS_AT_ONCE = 1_000
_ORDER = "at long, partition int, offset long"
_HELD = f"{_ORDER}, payload string, due long, emitted boolean"


def _first_of_each_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave one message per key in every Arrow batch, so that a key with very many messages does not fill one task."""
    for batch in batches:
        order = pc.sort_indices(batch, [(name, "ascending") for name in ("key", "at", "partition", "offset")])
        keys = batch.column("key").take(order).dictionary_encode().indices.to_numpy()
        first = order.filter(pa.array(np.r_[True, keys[1:] != keys[:-1]][: len(keys)]))
        for k in range(0, len(first), ROWS_AT_ONCE):
            yield batch.take(first.slice(k, ROWS_AT_ONCE))


def _emit(key: tuple, best: tuple, state: GroupState) -> pd.DataFrame:
    state.update((None, None, None, None, None, True))
    return pd.DataFrame([(*key, *best)], columns=["key", "at", "partition", "offset", "payload"])


def _hold(at_once: bool):
    """Keep the first message of a key until its time is up, or only until its micro-batch is read."""
    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        at, partition, offset, payload, due, emitted = state.getOption or (None, None, None, None, None, False)
        best = None if at is None else (at, partition, offset, payload)
        if state.hasTimedOut:
            yield _emit(key, best, state)
            return
        for rows in batches:
            if emitted:
                continue
            for row in rows.itertuples(index=False):
                found = (row.at, row.partition, row.offset, row.payload)
                best = found if best is None or found[:3] < best[:3] else best
                due = int(row.arrived.timestamp() * 1000) if due is None else due
        if at_once and not emitted:
            yield _emit(key, best, state)
        elif not emitted:
            state.update((*best, due, False))
            state.setTimeoutTimestamp(max(due - 1, state.getCurrentWatermarkMs() + 1))
    return run


def first_messages(stream: DataFrame, key: str, hold: str) -> DataFrame:
    """The rows of ``stream`` with the lowest (timestamp, partition, offset) of each ``key``, with the same columns.

    A row is emitted once ``hold`` has passed since its key first arrived. With
    ``"0 seconds"`` it is emitted as soon as its micro-batch is done, which
    suits draining a table that is complete. Rows with a null key are one
    group. The state holds one row for every key ever seen; for many keys, use
    Spark's RocksDB state store.
    """
    payload = [f for f in stream.schema.fields if f.name not in DELIVERY_ORDER]
    schema = "struct<" + ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in payload) + ">"
    packed = stream.select(F.coalesce(F.concat(F.lit("="), key), F.lit("")).alias("key"), F.unix_micros("timestamp").alias("at"), "partition", "offset",
                           F.to_json(F.struct(*[f.name for f in payload])).alias("payload"))
    packed = packed.mapInArrow(_first_of_each_key, packed.schema)
    # time of arrival, not of the message, moves the clock, so no message is ever too late to count
    clocked = packed.withColumn("arrived", F.current_timestamp()).withWatermark("arrived", hold)
    first = clocked.groupBy("key").applyInPandasWithState(
        _hold(hold == "0 seconds"), f"key string, {_ORDER}, payload string", _HELD, "append", GroupStateTimeout.EventTimeTimeout)
    opened = first.select(F.timestamp_micros("at").alias("timestamp"), "partition", "offset", F.from_json("payload", schema).alias("row"))
    return opened.select(*[F.col(c) if c in DELIVERY_ORDER else F.col("row")[c].alias(c) for c in stream.columns])
