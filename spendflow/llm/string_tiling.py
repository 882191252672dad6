"""Benchmark passages in documents, found by greedy string tiling.

Documents and benchmark items are cut into words and joined on the hashes of
short word runs that both hold.  For each pair that shares one, the longest
common runs of words are marked in turn, never overlapping, until none of the
shortest length is left.  The marked share of the item tells whether the
document holds it, also if its parts stand in another order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendflow.llm.arrays import portions, run_positions, utf8
from spendflow.llm.tables import saved

FILTER_BITS = 24
PORTION_BYTES = 4 << 20
ODD = np.uint64(0x9E3779B97F4A7C15)
#: Bytes that belong to words: digits, letters, and all of other scripts.
WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: First and last characters of scripts written without spaces: Thai and Lao, Burmese, Khmer, Chinese and Japanese.
UNSPACED = (("\u0e00", "\u0eff"), ("\u1000", "\u109f"), ("\u1780", "\u17ff"), ("\u3000", "\u9fff"),
            ("\uf900", "\ufaff"), ("\U00020000", "\U0003ffff"))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(32))) * ODD
    return values ^ (values >> np.uint64(29))


def powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(max(0, n - 1), base)), dtype=np.uint64)[:n]


def unspaced(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where characters of scripts without spaces start and end in UTF-8 bytes."""
    starts = np.flatnonzero(letters >= 0xE0)
    width = np.where(letters[starts] >= 0xF0, 4, 3)
    code = np.zeros(len(starts), np.uint32)
    for k in range(4):  # the bytes as one number, which orders as the characters do
        code = code << np.uint32(8) | np.where(k < width, letters[np.minimum(starts + k, len(letters) - 1)], 0).astype(np.uint32)
    own = np.zeros(len(starts), bool)
    for pair in UNSPACED:
        low, high = (int.from_bytes(letter.encode().ljust(4, b"\0")) for letter in pair)
        own |= (code >= low) & (code <= high)
    return starts[own], (starts + width)[own]


def words_of(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of all lower-cased texts, and the number of words of each text.

    In scripts written without spaces each character is a word.
    """
    letters, offsets = utf8(pc.utf8_lower(texts))
    inside = np.append(WORD_BYTE[letters], False)
    before = np.append(False, inside[:-1])
    first = np.zeros(len(inside), bool)
    first[offsets] = True  # words end with their text
    for edges in unspaced(letters):
        first[edges] = True
    starts = np.flatnonzero(inside & (first | ~before))
    ends = np.flatnonzero(before & (first | ~inside))
    # Each word's polynomial hash as a difference of running sums, divided by the power at its start.
    base = np.uint64(0xD1342543DE82EF95)
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    up = powers(base, len(letters) + 1)
    sums = np.append(np.uint64(0), np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * up[:-1], dtype=np.uint64))
    hashes = (sums[ends] - sums[starts]) * powers(inverse, len(letters) + 1)[starts]
    text = np.searchsorted(offsets, starts, side="right") - 1
    return mix(hashes), np.bincount(text, minlength=len(offsets) - 1)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on."""
    n = max(0, len(words) - length + 1)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * np.uint64(0xD1342543DE82EF95) + words[k : k + n]
    return mix(total)


def tiles(a: np.ndarray, b: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (start in ``a``, start in ``b``, length) of two word sequences, longest first.

    Of equally long matches the one first in ``b``, then first in ``a``, is
    marked first.
    """
    free = [np.ones(len(a), bool), np.ones(len(b), bool)]
    power = powers(np.uint64(0xD1342543DE82EF95), max(len(a), len(b)) + 1)
    sums = [np.append(np.uint64(0), np.cumsum(mix(s) * power[: len(s)], dtype=np.uint64)) for s in (a, b)]

    def windows(side: int, length: int) -> tuple[np.ndarray, np.ndarray]:
        taken = np.append(0, np.cumsum(~free[side]))
        at = np.flatnonzero(taken[length:] == taken[:-length])
        last = len(power) - 1
        return at, (sums[side][at + length] - sums[side][at]) * power[last - at]

    def matches(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Starts in ``b`` of shared runs, and for each the range of its starts in ``a`` (the last array)."""
        (at_a, in_a), (at_b, in_b) = windows(0, length), windows(1, length)
        own = np.isin(in_a, in_b)
        at_a, in_a = at_a[own], in_a[own]
        order = np.argsort(in_a, kind="stable")
        at_a, in_a = at_a[order], in_a[order]
        first, end = np.searchsorted(in_a, in_b), np.searchsorted(in_a, in_b, side="right")
        for k in np.flatnonzero(first < end):  # one true match is enough
            if same(at_a[first[k]], at_b[k], length):
                return at_b[k:], first[k:], end[k:], at_a
        return None

    def same(x: int, y: int, length: int) -> bool:
        return bool((a[x : x + length] == b[y : y + length]).all())

    result: list[tuple[int, int, int]] = []
    high = min(len(a), len(b))
    while high >= shortest:
        low, longest, best = shortest, 0, None
        while low <= high:  # a match of some length holds matches of every shorter one
            middle = (low + high) // 2
            found = matches(middle)
            if found:
                low, longest, best = middle + 1, middle, found
            else:
                high = middle - 1
        if not best:
            break
        # No tile is shorter than these runs, so a run is free if both its ends are.
        *runs, at_a = best
        tried: dict[int, int] = {}  # how far the starts of a run in ``a`` are used up
        for y, first, end in zip(*(side.tolist() for side in runs)):
            if first == end or not (free[1][y] and free[1][y + longest - 1]):
                continue
            k = tried.get(first, first)
            while k < end and not (free[0][at_a[k]] and free[0][at_a[k] + longest - 1]):
                k += 1
            tried[first] = k
            if k < end and same(x := int(at_a[k]), y, longest):
                free[0][x : x + longest] = free[1][y : y + longest] = False
                result.append((x, y, longest))
        high = longest - 1
    return result


def word_lists(table: DataFrame, key: str, shortest: int, held: object = None) -> DataFrame:
    """``key``, ``words`` (hashes) and ``seeds`` (hashes of runs of ``shortest`` words, or of a shorter whole text).

    With ``held``, a broadcast filter, only seeds that pass it, and only texts with such a seed.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in portions(batches, "text", PORTION_BYTES):
            words, counts = words_of(portion["text"])
            text, at = run_positions(counts)
            seeds = run_hashes(words, shortest)
            whole = at[: len(seeds)] + shortest <= counts[text[: len(seeds)]]
            seeds, seed_text = seeds[whole], text[: len(seeds)][whole]
            ends = np.append(0, np.cumsum(counts))
            short = np.flatnonzero((counts > 0) & (counts < shortest))
            place = np.searchsorted(seed_text, short)
            seeds = np.insert(seeds, place, [run_hashes(words[ends[k] : ends[k + 1]], counts[k])[0] for k in short])
            seed_text = np.insert(seed_text, place, short)
            if held is not None:
                known = may_hold(held.value, seeds)
                seeds, seed_text = seeds[known], seed_text[known]
            own = np.bincount(seed_text, minlength=len(counts))
            seed_ends = np.append(0, np.cumsum(own))
            for row in np.flatnonzero(own) if held is not None else range(len(counts)):
                yield pa.RecordBatch.from_arrays([
                    portion["key"].slice(row, 1).combine_chunks(),
                    pa.array([words[ends[row] : ends[row + 1]].view(np.int64)], pa.list_(pa.int64())),
                    pa.array([np.unique(seeds[seed_ends[row] : seed_ends[row + 1]]).view(np.int64)],
                             pa.list_(pa.int64())),
                ], ["key", "words", "seeds"])

    source = table.select(F.col(key).cast("long").alias("key"), "text")
    return source.mapInArrow(run, "key long, words array<long>, seeds array<long>").withColumnRenamed("key", key)


def filter_slots(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    shift = np.uint64(64 - FILTER_BITS)
    return (seeds >> shift).astype(np.int64), (mix(seeds) >> shift).astype(np.int64)


def may_hold(bits: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Whether the filter may hold each seed; never false for one it holds."""
    first, second = filter_slots(seeds)
    hit = bits[first]
    hit[hit] = bits[second[hit]]
    return hit


def seed_filter(items: DataFrame) -> np.ndarray:
    """A Bloom filter of all items' seeds, of the same size for any number of items."""

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(1 << FILTER_BITS, bool)
        for batch in batches:
            seeds = batch.column("seeds").flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            for slots in filter_slots(seeds):
                bits[slots] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(bits).tobytes()])], ["bits"])

    merged = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for part in items.select("seeds").coalesce(4).mapInArrow(mark, "bits binary").toLocalIterator():
        merged |= np.frombuffer(part.bits, np.uint8)
    return np.unpackbits(merged).view(bool)


def find_items(docs: DataFrame, benchmark: DataFrame, shortest: int = 5, coverage: float = 0.8) -> DataFrame:
    """Documents that hold benchmark items: ``doc_id``, ``item_id``, ``coverage`` and ``tiles``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  ``coverage`` is the share of the item's words within common runs
    of at least ``shortest`` words; pairs below the limit are left out.
    ``tiles`` lists the runs as (start in the document, start in the item,
    length), in words.  Case, white space and ASCII punctuation don't count.
    Null and empty texts hold nothing.  A few words in a row stand in many texts
    by chance, so an item of fewer than ``shortest`` words is found only in
    documents that hold nothing else.  Rows that repeat an item count once;
    rows that repeat a ``doc_id`` are judged one by one.
    """
    items = saved(word_lists(benchmark.where("item_id is not null").distinct(), "item_id", shortest), "items")
    held = docs.sparkSession.sparkContext.broadcast(seed_filter(items))
    found = saved(word_lists(docs, "doc_id", shortest, held).where("doc_id is not null"), "seeds")
    seeds = found.select("doc_id", F.explode("seeds").alias("seed"))
    pairs = seeds.join(items.select("item_id", F.explode("seeds").alias("seed")), "seed").select("doc_id", "item_id").distinct()

    def tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in range(batch.num_rows):
                a, b = (np.asarray(batch.column(c)[row].values).view(np.uint64) for c in ("words", "item_words"))
                marked = tiles(a, b, min(shortest, len(b)))
                rows.append((sum(length for _, _, length in marked) / len(b), marked))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("item_id"), pa.array([share for share, _ in rows], pa.float64()),
                pa.array([[list(t) for t in marked] for _, marked in rows], pa.list_(pa.list_(pa.int32()))),
            ], ["doc_id", "item_id", "coverage", "tiles"])

    both = (
        found.select("doc_id", "words").join(pairs, "doc_id")
        .join(items.select("item_id", F.col("words").alias("item_words")), "item_id")
        .select("doc_id", "item_id", "words", "item_words")
    )
    checked = both.mapInArrow(tile, "doc_id long, item_id long, coverage double, tiles array<array<int>>")
    return checked.where(F.col("coverage") >= coverage)
