"""Working on Arrow batches of texts in portions of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def portions(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, in runs with about ``most_bytes`` of text each; a longer text is its own run."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64))
        starts = np.flatnonzero(np.diff(size // most_bytes, prepend=-1))
        for a, b in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(a, b - a)
