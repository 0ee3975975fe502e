"""Column functions over Arrow batches that hold few rows as Python objects at a time."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa

# Texts take several times their size as Python objects, so a batch is turned into such by slices.
SLICE_ROWS = 256


def in_slices(function: Callable[..., pa.Array], kind: pa.DataType, rows: int = SLICE_ROWS) -> Callable[[pa.Array], pa.Array]:
    """``function``, which gives a ``kind`` for each row by itself, applied to ``rows`` rows of a batch at a time."""
    def run(batch: pa.Array) -> pa.Array:
        parts = [function(batch.slice(k, rows)) for k in range(0, len(batch), rows)]
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return run
