"""Arrays and tables as compressed bytes, for rows that carry many numbers between tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack_table(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack_table(packed: pa.Buffer) -> pa.RecordBatch:
    return pa.ipc.open_stream(packed).read_next_batch()


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays of any lengths. Bytes of one significance lie together, so that unused ones take no room."""
    planes = [np.ascontiguousarray(a.view(np.uint8).reshape(len(a), a.itemsize).T).ravel() for a in arrays]
    lists = [pa.LargeListArray.from_arrays(pa.array([0, len(p)], pa.int64()), pa.array(p)) for p in planes]
    return pack_table(pa.RecordBatch.from_arrays(lists, [str(k) for k in range(len(lists))]))


def unpack(packed: pa.Buffer, *kinds: type) -> list[np.ndarray]:
    """The arrays given to ``pack``, by their number types."""
    planes = [np.asarray(column.values) for column in unpack_table(packed).columns]
    return [np.ascontiguousarray(p.reshape(np.dtype(k).itemsize, -1).T).view(k).ravel() for p, k in zip(planes, kinds, strict=True)]
