"""Cutting Arrow batches so that a task's memory stays bounded."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def cut(batch: pa.RecordBatch, sizes: pa.Array, most: int) -> Iterator[pa.RecordBatch]:
    """Pieces of a batch whose ``sizes`` add up to about ``most``, or single rows. Null counts as 0."""
    piece = np.cumsum(np.asarray(pc.fill_null(sizes, 0).cast(pa.int64()))) // most
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)
