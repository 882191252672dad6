"""Vectorised helpers for text held in Arrow columns."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def take_runs(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The runs ``values[starts[i] : starts[i] + counts[i]]``, end to end."""
    counts = np.asarray(counts, np.int64)
    ends = np.cumsum(counts)
    if not len(ends) or not ends[-1]:
        return values[:0]
    shift = np.repeat(np.asarray(starts, np.int64) - (ends - counts), counts)
    shift += np.arange(ends[-1])
    return values[shift]


def run_positions(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of the given lengths: each element's run, and its place in the run."""
    counts = np.asarray(counts, np.int64)
    run = np.repeat(np.arange(len(counts)), counts)
    return run, np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text or binary column as one byte buffer and n + 1 offsets; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def portions(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of about ``max_bytes`` of text.

    A single longer text makes a table of its own; texts are never cut.
    """
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64)
        first = 0
        for row, length in enumerate(lengths):
            if size and size + length > max_bytes:
                if row > first:
                    held.append(batch.slice(first, row - first))
                yield pa.Table.from_batches(held)
                held, size, first = [], 0, row
            size += int(length) + 16
        held.append(batch.slice(first))
    if held:
        yield pa.Table.from_batches(held)
