"""Removal of long byte strings that an earlier document holds already.

Every window of ``WINDOW`` bytes belongs to the bucket of its smallest
eight-byte string by a hash order, so equal windows of all documents meet in
one task; neighbouring windows with the same smallest string travel as one
piece.  There the sorted order of all suffixes of the pieces is built column by
column: each round puts one more symbol of every piece in front of its suffix
and inserts it into the collection's Burrows-Wheeler transform.  The transform
lies in files that each round reads and writes from front to back.  Windows are
equal where neighbouring suffixes share their first ``WINDOW`` bytes, which is
looked up once all suffixes are in order.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendflow.llm.arrays import portions, run_positions, take_runs, utf8
from spendflow.llm.tables import saved, shuffle_partitions

WINDOW = 50
ANCHOR = 8
PORTION_BYTES = 5 << 20
COLLECTION_BYTES = 1 << 19
#: Marks the start of a piece in the transform; UTF-8 text never holds this byte.
START = 255
PLACE = np.uint64((1 << 24) - 1)
ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(32))) * ODD
    return values ^ (values >> np.uint64(29))


def eight_bytes(letters: np.ndarray) -> np.ndarray:
    """A view of the eight bytes from each position on, as one number."""
    return np.ndarray((max(0, len(letters) - 7),), "<u8", letters, strides=(1,))


def pieces(letters: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and anchor position of the pieces of all texts, and a bucket hash of each.

    A piece is what a run of windows with the same anchor covers.
    """
    none = np.zeros(0, np.int64)
    if len(letters) < WINDOW:
        return none, none, none, none.astype(np.uint64)
    order = mix(eight_bytes(letters) * ODD)
    order &= ~PLACE
    order |= np.arange(len(order), dtype=np.uint64)
    width, wanted = 1, WINDOW - ANCHOR + 1
    while 2 * width <= wanted:
        order = np.minimum(order[:-width], order[width:])
        width *= 2
    order = np.minimum(order[: len(letters) - WINDOW + 1], order[wanted - width :])
    whole = np.zeros(len(letters) + 1, np.int8)
    lengths = np.diff(offsets)
    whole[offsets[:-1][lengths >= WINDOW]] = 1
    whole[offsets[1:][lengths >= WINDOW] - WINDOW + 1] = -1
    at = np.flatnonzero(np.cumsum(whole[:-1], dtype=np.int8))
    if not len(at):
        return none, none, none, none.astype(np.uint64)
    anchor = order[at]
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    starts = at[first]
    lengths = np.diff(np.append(first, len(at))) + WINDOW - 1
    return starts, lengths, (anchor[first] & PLACE).astype(np.int64) - starts, anchor[first] >> np.uint64(24)


def in_two_documents(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether another document has the same key."""
    result = np.zeros(len(keys), bool)
    if len(keys):
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
        own = docs[order]
        mixed = np.minimum.reduceat(own, first) < np.maximum.reduceat(own, first)
        result[order] = np.repeat(mixed, np.diff(np.append(first, len(keys))))
    return result


def may_repeat(letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray, anchors: np.ndarray,
               docs: np.ndarray) -> np.ndarray:
    """Pieces that may share a window with another document; never false for one that does.

    A shared window reaches at least half of its free bytes to one side of the
    anchor, so the anchor and that many bytes beside it are shared as well.
    """
    view, side = eight_bytes(letters), (WINDOW - ANCHOR) // 2
    result = np.zeros(len(starts), bool)
    for fits, shift in ((anchors + ANCHOR + side <= lengths, 0), (anchors >= side, -side)):
        rows = np.flatnonzero(fits)
        at = starts[rows] + anchors[rows] + shift
        key = np.full(len(rows), ODD)
        for step in (0, 8, 16, side):
            key = mix(key ^ view[at + step]) * ODD
        result[rows] |= in_two_documents(key, docs[rows])
    return result


class ColumnFiles:
    """The sorted suffixes so far, in files: the symbol before each, and its identity."""

    KINDS = (np.uint8, np.uint32)

    def __init__(self, folder: str):
        self.rows = 0
        self.files = [tempfile.TemporaryFile(dir=folder, buffering=0) for _ in self.KINDS]

    def read(self) -> list[np.ndarray]:
        columns = []
        for file, kind in zip(self.files, self.KINDS):
            file.seek(0)
            columns.append(np.fromfile(file, kind, self.rows))
        return columns

    def write(self, *columns: np.ndarray) -> None:
        """Replace the rows; there are never fewer than before, so the new ones cover the old."""
        self.rows = len(columns[0])
        for file, column in zip(self.files, columns):
            file.seek(0)
            left = memoryview(column).cast("B")
            while left:
                left = left[file.write(left) :]


def sort_suffixes(letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray, files: ColumnFiles) -> None:
    """Build the sorted order of all suffixes of the pieces, one symbol of each piece a round.

    A suffix is known by 128 times its piece's number plus its length.
    """
    n = len(starts)
    ends = starts + lengths
    files.write(letters[ends - 1], np.arange(n, dtype=np.uint32) * np.uint32(128))
    for length in range(1, int(lengths.max(initial=0)) + 1):
        symbols, suffixes = files.read()
        # The k-th row with symbol c in front becomes the k-th suffix that begins with c.
        order = np.argsort(symbols, kind="stable")[: len(symbols) - np.count_nonzero(symbols == START)]
        fresh = ((suffixes & np.uint32(127)) == length - 1)[order]
        new = np.flatnonzero(fresh)
        piece = suffixes[order[new]] >> np.uint32(7)
        place = ends[piece] - length - 1
        before = np.where(lengths[piece] > length, letters[np.maximum(place, 0)], np.uint8(START))

        old = np.append(np.ones(n, bool), ~fresh)
        columns = []
        for column, values in ((symbols, before), (suffixes, (piece << np.uint32(7)) + np.uint32(length))):
            merged = np.empty(len(old), column.dtype)
            merged[old] = column
            merged[new + n] = values
            columns.append(merged)
        files.write(*columns)


def first_holders(letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For every window of every piece, in order, the smallest document that holds the window."""
    with tempfile.TemporaryDirectory(prefix="suffixes-") as folder:
        files = ColumnFiles(folder)
        sort_suffixes(letters, starts, lengths, files)
        _, suffixes = files.read()
    # Shorter suffixes never stand between two that share a window.
    suffixes = suffixes[(suffixes & np.uint32(127)) >= WINDOW]
    piece = (suffixes >> np.uint32(7)).astype(np.int64)
    at = lengths[piece] - (suffixes & np.uint32(127))
    view, begin = eight_bytes(letters), starts[piece] + at
    differs = np.zeros(max(0, len(begin) - 1), bool)
    for step in (*range(0, WINDOW - 8, 8), WINDOW - 8):
        value = view[begin + step]
        differs |= value[1:] != value[:-1]
    first = np.flatnonzero(np.append(True, differs))
    smallest = np.minimum.reduceat(docs[piece], first)
    windows = lengths - WINDOW + 1
    result = np.empty(int(windows.sum()), np.int64)
    result[(np.cumsum(windows) - windows)[piece] + at] = np.repeat(smallest, np.diff(np.append(first, len(piece))))
    return result


def repeated_ranges(letters: np.ndarray, lengths: np.ndarray, anchors: np.ndarray, docs: np.ndarray,
                    places: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document, start and end of the byte ranges whose windows an earlier document holds.

    The pieces lie end to end in ``letters``; ``places`` are their starts in their documents.
    """
    starts = np.cumsum(lengths) - lengths
    rows = np.flatnonzero(may_repeat(letters, starts, lengths, anchors, docs))
    if not len(rows):
        return
    starts, lengths, anchors, docs, places = (c[rows] for c in (starts, lengths, anchors, docs, places))
    # Equal pieces are sorted once, under the smallest of their documents.
    anchor = eight_bytes(letters)[starts + anchors]
    view, key, twin = eight_bytes(letters), mix(lengths.astype(np.uint64)), anchor
    for step in range(0, int(lengths.max()), 8):
        value = view[starts + np.minimum(step, lengths - 8)]
        key, twin = mix(key ^ value) * ODD, mix(twin + value * ODD)
    order = np.lexsort((docs, twin, key, anchor))
    changes = (np.diff(c[order]) != 0 for c in (anchor, key, twin))
    first = np.flatnonzero(np.append(True, np.logical_or.reduce(list(changes))))
    kind = np.empty(len(order), np.int64)
    kind[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(order))))
    one = order[first]

    # Collections of bounded size; pieces with the same anchor stay together.
    total = np.cumsum(lengths[one])
    cut, begin = [0], 0
    new_anchor = np.flatnonzero(np.diff(anchor[one]) != 0) + 1
    while True:
        later = new_anchor[np.searchsorted(total[new_anchor - 1], begin + COLLECTION_BYTES) :]
        if not len(later):
            break
        cut.append(int(later[0]))
        begin = int(total[later[0] - 1])
        new_anchor = later[1:]
    cut.append(len(one))
    members = np.argsort(kind, kind="stable")
    for a, b in zip(cut[:-1], cut[1:]):
        part = one[a:b]
        holders = first_holders(letters, starts[part], lengths[part], docs[part])
        windows = lengths[part] - WINDOW + 1
        own = members[np.searchsorted(kind[members], a) : np.searchsorted(kind[members], b)]
        for rows in np.array_split(own, len(own) // 100_000 + 1):
            which = kind[rows] - a
            row, at = run_positions(windows[which])
            held = take_runs(holders, (np.cumsum(windows) - windows)[which], windows[which]) < docs[rows][row]
            row, at = row[held], at[held]
            if len(row):
                joined = (row[1:] == row[:-1]) & (at[1:] == at[:-1] + 1)
                first = np.append(True, ~joined)
                last = np.append(~joined, True)
                doc = rows[row[first]]
                yield docs[doc], places[doc] + at[first], places[doc] + at[last] + WINDOW


def parts_of(letters: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Texts and offsets as given, or a very long single text in parts that share all but one byte of a window.

    The last value is the part's start in its text.
    """
    if len(offsets) != 2:
        yield letters, offsets, 0
        return
    for begin in range(0, len(letters), PORTION_BYTES):
        part = letters[begin : begin + PORTION_BYTES + WINDOW - 1]
        yield part, np.array([0, len(part)]), begin


def find_repeats(docs: DataFrame) -> DataFrame:
    """Byte ranges (``doc_id``, ``start``, ``end``) covered by windows that a smaller ``doc_id`` holds too."""
    buckets = shuffle_partitions(docs)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for portion in portions(batches, "text", PORTION_BYTES):
            ids = portion["doc_id"].to_numpy()
            for letters, offsets, shift in parts_of(*utf8(portion["text"])):
                starts, lengths, anchors, keys = pieces(letters, offsets)
                doc = np.searchsorted(offsets, starts, side="right") - 1
                columns = (lengths.astype(np.uint8), anchors.astype(np.uint8), ids[doc], starts - offsets[doc] + shift)
                bucket = (keys % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                for rows in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                    if len(rows):
                        yield pa.RecordBatch.from_arrays([
                            pa.array(bucket[rows[:1]]),
                            pa.array([pack(take_runs(letters, starts[rows], lengths[rows]))], pa.binary()),
                            *(pa.array([pack(column[rows])], pa.binary()) for column in columns),
                        ], names)

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        held: list[list[bytes]] = [[] for _ in names[1:]]
        for batch in batches:
            for parts, column in zip(held, batch.columns[1:]):
                parts += [value.as_py() for value in column]
        kinds = (np.uint8, np.uint8, np.uint8, np.int64, np.int64)
        letters, lengths, anchors, ids, places = (
            np.frombuffer(b"".join(map(unpack, parts)), kind) for parts, kind in zip(held, kinds)
        )
        del held
        for found in repeated_ranges(letters, lengths.astype(np.int64), anchors.astype(np.int64), ids, places):
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in found], ["doc_id", "start", "end"])

    names = ["bucket", "letters", "lengths", "anchors", "ids", "places"]
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    dealt = source.mapInArrow(
        deal, "bucket int, letters binary, lengths binary, anchors binary, ids binary, places binary")
    return dealt.repartitionById(buckets, F.col("bucket")).mapInArrow(meet, "doc_id long, start long, end long")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every byte covered by a 50-byte string that also stands in a document with a smaller ``doc_id``.

    Strings are judged on the texts as given, as UTF-8 bytes, and never reach
    over the end of a text.  Returns ``doc_id``, ``kept`` (the remaining bytes),
    ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs) for every row.  A
    null text counts as empty.  Rows with a null ``doc_id`` stay whole and don't
    count as earlier documents; equal rows are one document.
    """
    repeats = saved(find_repeats(docs), "repeats")
    ranges = repeats.groupBy("doc_id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters, offsets = utf8(batch.column("text"))
            kept, counts = [], []
            for row in range(batch.num_rows):
                text = letters[offsets[row] : offsets[row + 1]]
                starts, ends = (batch.column(c)[row].values for c in ("starts", "ends"))
                if starts is None or not len(text):
                    kept.append(text.tobytes())
                    counts.append((len(text), 0, 0))
                    continue
                depth = np.bincount(np.asarray(starts), minlength=len(text) + 1)
                depth -= np.bincount(np.asarray(ends), minlength=len(text) + 1)
                gone = np.cumsum(depth[:-1]) > 0
                kept.append(text[~gone].tobytes())
                counts.append((len(text), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())))
            numbers = np.array(counts, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.binary()), *(pa.array(numbers[:, k]) for k in range(3))],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(ranges, "doc_id", "left")
    return source.mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
