"""Near-duplicates by SimHash fingerprints that differ in a few bits.

A fingerprint's 64 bits are cut into 32 segments of two bits and mapped to the
segments' bit counts.  The Manhattan distance of two such count vectors never
exceeds the number of differing bits, so close fingerprints lie close on the
grid of count vectors.  Half of the vector is then within half the distance;
both sides of the join enter the grid cells within half of that again, where
close ones must meet.  Those that share a cell are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spendflow.llm.arrays import utf8
from spendflow.llm.components import components
from spendflow.llm.tables import saved, shuffle_partitions

HASH_SEED = 42
#: The low bit of each two-bit segment.
LOW_BITS = np.uint64(0x5555_5555_5555_5555)
BLOCK = 1 << 15


def fingerprint(text: bytes, words: int) -> int:
    """64-bit SimHash of the word shingles of ``text``; zero if it has no word."""
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    n = max(1, len(parts) - words + 1)
    starts, ends = starts[:n].tolist(), ends[len(parts) - n :].tolist()
    ones = np.zeros(64, np.int64)
    digest = partial(xxh64_intdigest, seed=HASH_SEED)
    for first in range(0, n, BLOCK):
        last = min(n, first + BLOCK)
        shingles = map(joined.__getitem__, map(slice, starts[first:last], ends[first:last]))
        hashes = np.fromiter(map(digest, shingles), np.uint64, last - first)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and ``fingerprint`` (the 64 bits as a signed long) of every whole text.

    A-Z are lower-cased and words are runs of other than ASCII white space.  A
    text with fewer words than a shingle counts as one shingle; a null, empty
    or blank text has fingerprint zero.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters, offsets = utf8(batch.column(1))
            letters = memoryview(letters)
            prints = [fingerprint(bytes(letters[a:b]), words) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))], ["key", "fingerprint"]
            )

    source = docs.select(F.col(id_column).cast("long").alias("key"), F.col(text_column).alias("text"))
    return source.mapInArrow(run, "key long, fingerprint long").withColumnRenamed("key", id_column)


def grid_cells(prints: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """The cells that each fingerprint enters, as (row, cell number).

    For each half of the count vector these are all vectors within Manhattan
    distance ``reach`` of it.
    """
    counts = (prints & LOW_BITS) + ((prints >> np.uint64(1)) & LOW_BITS)
    rows, cells = [], []
    for half in (0, 1):
        row = np.arange(len(prints))
        cell = (counts >> np.uint64(32 * half)).astype(np.int64) & 0xFFFF_FFFF
        found = [cell * 2 + half]
        at = [row]
        for _ in range(reach):
            moved_rows, moved = [], []
            for segment in range(0, 32, 2):
                count = (cell >> segment) & 3
                for step, fits in ((1, count < 2), (-1, count > 0)):
                    moved_rows.append(row[fits])
                    moved.append(cell[fits] + (step << segment))
            row, cell = np.concatenate(moved_rows), np.concatenate(moved)
            at.append(row)
            found.append(cell * 2 + half)
        rows += at
        cells += found
    rows, cells = np.concatenate(rows), np.concatenate(cells)
    if reach > 1:  # the same cell can be reached by several ways
        rows, cells = np.unique(np.stack((rows, cells)), axis=1)
    return rows, cells


class Forest:
    """Keeps which items of a sorted block already hang together."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.label[a], self.label[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            parent = np.arange(len(self.label))
            np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            self.label = parent[self.label]


def links_in_cells(cell: np.ndarray, prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked rows of rows sorted by cell.

    Every two rows of a cell are compared, by their distance in the block; a
    link between rows that hang together already is left out, so a dense group
    gives about as many links as it has rows.
    """
    forest, found = Forest(len(cell)), []
    size = np.diff(np.append(np.flatnonzero(np.append(True, cell[1:] != cell[:-1])), len(cell)))
    left = np.repeat(np.cumsum(size), size) - np.arange(len(cell))  # rows of the cell from this one on
    at = np.arange(len(cell))
    step = 1
    while True:
        at = at[left[at] > step]
        if not len(at):
            break
        close = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= bits]
        close = close[forest.label[close] != forest.label[close + step]]
        if len(close):
            found.append((close, close + step))
            forest.join(close, close + step)
        step += 1
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(side) for side in zip(*found))


def close_links(nodes: DataFrame, bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints differing in ``bits`` bits at most.

    ``nodes`` has ``node`` (long) and ``fingerprint`` (long), each fingerprint
    once.  A link between two that other links connect may be left out.
    """
    reach = (bits // 2 + 1) // 2  # of two halves one is within bits // 2, and both sides go half the way

    def enter(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            node = batch.column("node").to_numpy(zero_copy_only=False)
            rows, cells = grid_cells(prints, reach)
            for first in range(0, len(rows), BLOCK):
                part = rows[first : first + BLOCK]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cells[first : first + BLOCK]), pa.array(node[part]),
                     pa.array(prints[part].view(np.int64))], ["cell", "node", "fingerprint"]
                )

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        for batch in (*batches, None):
            if batch is None:
                rows, last = held, len(held[0])
            else:
                columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
                rows = [np.concatenate(pair) for pair in zip(held, columns)]
                last = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0
            held = [column[last:] for column in rows]  # the last cell may go on in the next batch
            cell, node, prints = (column[:last] for column in rows)
            if last:
                a, b = links_in_cells(cell, prints.view(np.uint64), bits)
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["a", "b"])

    cells = nodes.select("node", "fingerprint").mapInArrow(enter, "cell long, node long, fingerprint long")
    dealt = cells.repartition(shuffle_partitions(nodes), "cell").sortWithinPartitions("cell")
    return dealt.mapInArrow(meet, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 4, bits: int = 4, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``id_column``, ``fingerprint`` (long) and ``component_id`` of every document.

    Documents are linked if the SimHash fingerprints of their ``words``-word
    shingles differ in at most ``bits`` bits; ``component_id`` is the smallest
    id that such links reach, the document's own included.  Equal fingerprints
    stand for one node, however many documents have them.  Repeated ids give
    repeated rows; rows with a null id have a null component.
    """
    prints = saved(fingerprints(docs, words, id_column, text_column), "fingerprints")
    nodes = saved(prints.groupBy("fingerprint").agg(F.min(id_column).alias("node")).where("node is not null"), "nodes")
    linked = components(close_links(nodes, bits))
    named = nodes.join(linked, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    component = F.when(F.col(id_column).isNotNull(), F.col("component_id")).alias("component_id")
    return prints.join(named, "fingerprint", "left").select(id_column, "fingerprint", component)
