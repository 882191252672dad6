"""Byte-level BPE by replaying the merge list over a whole portion of the corpus.

Each task gathers the distinct words of a portion of texts, lays their bytes
out as one linked sequence and keeps an inverted index from a merge's rank to
the positions where its token pair stands.  The merges are then applied once,
in rank order, to all their positions together; only the two neighbours of a
merged pair get new index entries.  Texts are finally written as runs of their
words' ids, so a word is encoded once however often it occurs.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendflow.llm.arrays import Numbers, portions, take_runs

#: Splits a text into words before any merge.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE_RUN = re.compile(r"\s ")
NO_RANK = np.int32(2**31 - 1)
PORTION_BYTES = 16 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` vocabulary file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeTable:
    """Which pairs of token ids merge, and into which id (ids are ranks)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.size = max(ranks.values()) + 1
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        merges = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    merges[left * self.size + right] = rank
        self.pairs = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[pair] for pair in self.pairs.tolist()] + [NO_RANK], np.int32)
        self.pairs = np.append(self.pairs, np.int64(2**62))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merge; NO_RANK where the pair doesn't merge or ``right`` is -1."""
        key = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.pairs, key)
        return np.where((self.pairs[at] == key) & (right >= 0), self.merged[at], NO_RANK)

    def encode_word(self, word: bytes) -> list[int]:
        """One word by the definition: merge the leftmost pair of lowest rank until none is left."""
        parts = [bytes([b]) for b in word]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, NO_RANK), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NO_RANK:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]


def replay_merges(words: list[bytes], table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words end to end, and the number of ids of each word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    n = int(lengths.sum())
    if not n:
        return np.zeros(0, np.int32), lengths
    tokens = np.append(table.byte_ids[np.frombuffer(b"".join(words), np.uint8)], np.int32(-1))
    after = np.arange(1, n + 2, dtype=np.int32)
    before = np.arange(-1, n, dtype=np.int32)
    ends = np.cumsum(lengths)
    lasts, firsts = ends[lengths > 0] - 1, (ends - lengths)[lengths > 0]
    after[lasts] = n  # the position behind every word; no pair starts or ends there
    before[firsts] = n
    ranks = np.append(table.rank(tokens[:n], tokens[after[:n]]), NO_RANK)

    # The inverted index: for each rank the arrays of positions where its pair stands.
    index: list[list[np.ndarray] | None] = [None] * table.size
    file_positions(index, np.arange(n, dtype=np.int32), ranks[:n])
    odd: list[np.ndarray] = []  # positions where a merge makes a pair of lower rank
    for rank in range(table.size):
        if index[rank] is None:
            continue
        at = index[rank][0] if len(index[rank]) == 1 else np.concatenate(index[rank])
        index[rank] = None
        at = at[ranks[at] == rank]
        if not len(at):
            continue
        if (ranks[after[at]] == rank).any():
            at = every_other(np.sort(at), after)
        second = after[at]
        third = after[second]
        tokens[at] = rank
        ranks[second] = NO_RANK
        tokens[second] = -1
        after[at] = third
        before[third] = at
        left = before[at]
        left = left[(left < n) & (tokens[left] != rank)]
        touched = np.concatenate((at, left))
        fresh = table.rank(tokens[touched], tokens[after[touched]])
        ranks[touched] = fresh
        if (fresh <= rank).any():
            odd.append(touched[fresh <= rank])
        live = fresh < NO_RANK
        if live.any():
            file_positions(index, touched[live], fresh[live])

    alive = tokens[:n] >= 0
    starts = np.repeat(np.arange(len(words)), lengths)[alive]
    counts = np.bincount(starts, minlength=len(words))
    ids = tokens[:n][alive]
    if odd:
        again = np.unique(np.searchsorted(ends, np.concatenate(odd), side="right"))
        cuts = np.split(ids, np.cumsum(counts)[:-1])
        for word in again.tolist():
            cuts[word] = np.array(table.encode_word(words[word]), np.int32)
            counts[word] = len(cuts[word])
        ids = np.concatenate(cuts)
    return ids, counts


def file_positions(index: list, positions: np.ndarray, ranks: np.ndarray) -> None:
    """Enter positions under their ranks."""
    order = np.argsort(ranks, kind="stable")
    ranks, positions = ranks[order], positions[order]
    cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
    start = 0
    for end in [*cuts.tolist(), len(ranks)]:
        rank = int(ranks[start])
        if rank < len(index):
            if index[rank] is None:
                index[rank] = [positions[start:end]]
            else:
                index[rank].append(positions[start:end])
        start = end


def every_other(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of overlapping pairs, as in ``aaaa``, the first, third and so on."""
    starts = np.append(True, after[at[:-1]] != at[1:])
    run_start = np.maximum.accumulate(np.where(starts, np.arange(len(at)), 0))
    return at[(np.arange(len(at)) - run_start) % 2 == 0]


class PieceNumbers(dict):
    """Numbers what stands between spaces, together with the space before it."""

    def __init__(self, pieces: Numbers):
        self.pieces = pieces

    def __missing__(self, rest: str) -> int:
        self[rest] = number = self.pieces[" " + rest]
        return number


def encode_texts(texts: list[str | None], table: MergeTable, split) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts end to end, and the number of ids of each text.

    No word of the split pattern reaches across a space that follows other
    than white space, so texts are first cut there and each distinct piece is
    split into words once.
    """
    pieces = Numbers()
    spaced = PieceNumbers(pieces)
    used = []
    for text in texts:
        text = text or ""
        if SPACE_RUN.search(text):
            used.append([pieces[text]])
        else:
            first, *rest = text.split(" ")
            used.append([pieces[first], *map(spaced.__getitem__, rest)])
    words = Numbers()
    piece_words = [list(map(words.__getitem__, split(piece))) for piece in pieces]
    ids, counts = replay_merges([word.encode() for word in words], table)
    for groups in (piece_words, used):  # words make up pieces, pieces make up texts
        sizes = np.fromiter(map(len, groups), np.int64, len(groups))
        parts = np.fromiter(chain.from_iterable(groups), np.int64, int(sizes.sum()))
        starts, each = (np.cumsum(counts) - counts)[parts], counts[parts]
        ids = take_runs(ids, starts, each)
        ends = np.append(0, np.cumsum(each))[np.append(0, np.cumsum(sizes))]
        counts = np.diff(ends)
    return ids, counts


def encode(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``id_column`` and ``ids`` (array<int>) of every whole text.

    ``vocabulary`` is the path of a ``.tiktoken`` file, read by the caller's
    process and shipped to the tasks.  The result equals encoding each text
    on its own without special tokens.  A null or empty text has no ids; other
    columns are not read.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, split = MergeTable(ranks.value), regex.compile(pattern).findall
        for portion in portions(batches, "text", PORTION_BYTES):
            ids, sizes = encode_texts(portion["text"].to_pylist(), table, split)
            offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))
            yield from pa.table({"key": portion["key"], "ids": lists}).to_batches()

    source = docs.select(F.col(id_column).alias("key"), F.col(text_column).alias("text"))
    kind = source.schema["key"].dataType
    schema = T.StructType([T.StructField("key", kind), T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return source.mapInArrow(run, schema).withColumnRenamed("key", id_column)


def decode(encoded: DataFrame, vocabulary: str, id_column: str = "doc_id") -> DataFrame:
    """``encoded`` (``id_column``, ``ids``) with the bytes that the ids stand for, as ``content``.

    Null or empty id lists give empty bytes.
    """
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = [b""] * (max(ranks.value.values()) + 1)
        for token, rank in ranks.value.items():
            tokens[rank] = token
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        starts, letters = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(tokens), np.uint8)
        for whole in batches:
            for first in range(0, whole.num_rows, 512):
                batch = whole.slice(first, 512)
                lists = batch.column("ids").fill_null([])
                ids = lists.flatten().to_numpy(zero_copy_only=False)
                content = take_runs(letters, starts[ids], lengths[ids])
                ends = np.append(0, np.cumsum(lengths[ids]))
                counts = np.asarray(lists.value_lengths(), np.int64)
                offsets = ends[np.append(0, np.cumsum(counts))]
                column = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), batch.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(content)]
                )
                yield pa.RecordBatch.from_arrays([*batch.columns, column.cast(pa.binary())],
                                                 [*batch.schema.names, "content"])

    source = encoded.select(id_column, "ids")
    return source.mapInArrow(run, T.StructType([*source.schema.fields, T.StructField("content", T.BinaryType())]))


def default_vocabulary(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
