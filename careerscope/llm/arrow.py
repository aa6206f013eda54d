"""Helpers for functions that Spark runs on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices(batches: Iterable[pa.RecordBatch], text: str, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``max_bytes`` of ``text`` each, one row at least.

    This bounds the memory of a task by the longest text, not by the rows of a batch.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(at, to - at)
            at = to


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The texts of a column, '' for NULL."""
    return [t or "" for t in batch.column(column).to_pylist()]


def strings(values: pa.Array) -> list[str]:
    """The values of a text array; several times faster than ``to_pylist`` for many short ones."""
    return values.to_numpy(zero_copy_only=False).tolist()


def utf8(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The texts of a column as UTF-8, b'' for NULL."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each run, one run after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
