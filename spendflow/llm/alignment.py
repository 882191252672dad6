"""How the tokens of two tokenizers line up over the same text.

Byte offsets at which tokens of both end cut a text into groups.  A text is read
in byte ranges, each of which gives a fragment: the tokens up to its first common
end, still open to the left, the closed groups, and the tokens behind its last
common end, open to the right.  Neighbouring fragments join into one, in whatever
order, so many tasks align a very long document and its fragments are joined
level by level.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendflow.llm.arrays import Numbers, portions, take_runs
from spendflow.llm.byte_bpe import SPLIT_PATTERN
from spendflow.llm.tables import saved, shuffle_partitions

PORTION_BYTES = 2 << 20
#: Portions whose documents are looked up together.
BLOCK_PORTIONS = 32
#: Distinct pieces of text whose alignment a task remembers from one portion to the next.
KEPT_PIECES = 100_000
RANGE_BYTES = 1 << 16
#: Neighbouring fragments that one task joins.
FAN_IN = 16
#: A linked pair of ids is held as a << B_BITS | b, and a document's number stands before its pairs.
B_BITS, PAIR_BITS = 20, 38
#: Both tokenizers start a new token at a space between two characters that aren't white space.
PIECE_END = re.compile(r"(?<=\S) (?=\S)")
ODD_SPACE = re.compile(r"\s | \s|\A | \Z")
LONG_SPACE = re.compile(r"\s{2000}")
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
NO_IDS = np.zeros(0, np.int64)


class Tokens(NamedTuple):
    """Token ids of both tokenizers, and the byte offset at which each token ends."""

    a: np.ndarray = NO_IDS
    a_ends: np.ndarray = NO_IDS
    b: np.ndarray = NO_IDS
    b_ends: np.ndarray = NO_IDS

    def followed_by(self, other: Tokens) -> Tokens:
        return Tokens(*map(np.concatenate, zip(self, other)))

    def between(self, low: int, high: int) -> Tokens:
        """The tokens that end behind ``low`` and not behind ``high``."""
        a, b = (self.a_ends > low) & (self.a_ends <= high), (self.b_ends > low) & (self.b_ends <= high)
        return Tokens(self.a[a], self.a_ends[a], self.b[b], self.b_ends[b])

    def moved(self, offset: int) -> Tokens:
        return Tokens(self.a, self.a_ends + offset, self.b, self.b_ends + offset)

    def common_ends(self) -> np.ndarray:
        return np.intersect1d(self.a_ends, self.b_ends, assume_unique=True)

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of tokens that share bytes, each with the end of what they share."""
        ends = np.union1d(self.a_ends, self.b_ends)
        a, b = self.a[np.searchsorted(self.a_ends, ends)], self.b[np.searchsorted(self.b_ends, ends)]
        return ends, a << B_BITS | b

    def group_texts(self, ends: np.ndarray) -> list[str]:
        """``a1,a2|b1`` for each group, given where the groups end."""
        a, b = list(map(str, self.a.tolist())), list(map(str, self.b.tolist()))
        a_cuts = np.searchsorted(self.a_ends, ends, side="right").tolist()
        b_cuts = np.searchsorted(self.b_ends, ends, side="right").tolist()
        return [f"{','.join(a[i:j])}|{','.join(b[k:m])}"
                for i, j, k, m in zip([0, *a_cuts], a_cuts, [0, *b_cuts], b_cuts)]


class Groups(NamedTuple):
    """Closed groups: their text, how many a tokens, b tokens and groups, and the linked pairs with how often each is."""

    text: str = ""
    sizes: np.ndarray = np.zeros(3, np.int64)
    pairs: np.ndarray = NO_IDS
    times: np.ndarray = NO_IDS

    def followed_by(self, other: Groups) -> Groups:
        pairs, at = np.unique(np.concatenate([self.pairs, other.pairs]), return_inverse=True)
        times = np.bincount(at, np.concatenate([self.times, other.times]), len(pairs)).astype(np.int64)
        return Groups(";".join(filter(None, (self.text, other.text))), self.sizes + other.sizes, pairs, times)


def close(tokens: Tokens, ends: np.ndarray | None = None) -> Groups:
    """The groups of ``tokens`` that end at ``ends``; without ends all tokens are one group, or none if there are none."""
    if not len(tokens.a):
        return Groups()
    ends = tokens.a_ends[-1:] if ends is None else ends
    pairs, times = np.unique(tokens.links()[1], return_counts=True)
    sizes = np.array([len(tokens.a), len(tokens.b), len(ends)])
    return Groups(";".join(tokens.group_texts(ends)), sizes, pairs, times)


class Fragment(NamedTuple):
    """What a byte range says about the groups; ``closed`` is None, and all is ``head``, if no two tokens end together in it."""

    head: Tokens
    closed: Groups | None
    tail: Tokens


def fragment(tokens: Tokens) -> Fragment:
    """The fragment of neighbouring tokens."""
    ends = tokens.common_ends()
    if not len(ends):
        return Fragment(tokens, None, Tokens())
    return Fragment(tokens.between(-1, ends[0]), close(tokens.between(ends[0], ends[-1]), ends[1:]),
                    tokens.between(ends[-1], np.iinfo(np.int64).max))


def join(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges.  Associative."""
    if left.closed is None:
        return Fragment(left.head.followed_by(right.head), right.closed, right.tail)
    if right.closed is None:
        return Fragment(left.head, left.closed, left.tail.followed_by(right.head))
    middle = close(left.tail.followed_by(right.head))
    return Fragment(left.head, left.closed.followed_by(middle).followed_by(right.closed), right.tail)


def finish(whole: Fragment) -> Groups:
    """The groups of a whole document: both of its ends close a group."""
    return close(whole.head).followed_by(whole.closed or Groups()).followed_by(close(whole.tail))


def split(text: str) -> list[str]:
    """``text`` cut at the single spaces between words, which are dropped."""
    return PIECE_END.split(text) if ODD_SPACE.search(text) else text.split(" ")


def byte_letters() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write for bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


class Aligner:
    """Both tokenizers, and the alignment of the pieces of text seen so far."""

    def __init__(self, byte_level: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        model, letters = json.loads(byte_level)["model"], byte_letters()
        merged = [model["vocab"]["".join(merge.split(" ") if isinstance(merge, str) else merge)] for merge in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the byte-level vocabulary isn't in the order of its merges")
        ranks = {bytes(map(letters.get, token)): i for token, i in model["vocab"].items() if set(token) <= set(letters)}
        self.a = Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b = SentencePieceProcessor(model_proto=pieces)
        names = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.b_bytes = [bytes.fromhex(byte[1]) if (byte := BYTE_PIECE.fullmatch(name)) else name.replace("▁", " ").encode()
                        for name in names]
        if len(self.b_bytes) > 1 << B_BITS or len(self.a_bytes) > 1 << PAIR_BITS - B_BITS:
            raise ValueError("a vocabulary is too large")
        self.forget()

    def forget(self) -> None:
        self.numbers = Numbers()
        self.texts: list[str | None] = []
        self.sizes, self.pairs, self.counts = np.zeros((0, 3), np.int64), NO_IDS, NO_IDS

    def tokens(self, pieces: list[str]) -> tuple[Tokens, np.ndarray, np.ndarray]:
        """Tokens of all pieces end to end, where each piece ends, and whether its tokens give its bytes.

        Each piece has a space in front.  One that is empty or doesn't come back has no tokens.
        """
        # Pieces without white space at their ends are encoded together: both tokenizers cut between them.
        texts = []
        for plain, run in groupby(pieces, lambda piece: piece != "" and piece.strip() == piece):
            texts += [" ".join(run)] if plain else run
        tokens, same = self.encode(texts)
        right = [True] * len(pieces)
        if not same or "" in pieces:
            right = [piece != "" and self.encode([piece])[1] for piece in pieces]
            tokens = self.encode([piece for piece, fits in zip(pieces, right) if fits])[0]
        lengths = [len(piece.encode()) + 1 if fits else 0 for piece, fits in zip(pieces, right)]
        return tokens, np.cumsum(lengths), np.array(right, bool)

    def byte_level_ids(self, text: str) -> list[int]:
        """The library overflows on long runs of white space, so texts with such a run are split into words here."""
        if LONG_SPACE.search(text):
            words = regex.finditer(SPLIT_PATTERN, text)
            return list(chain.from_iterable(self.a._encode_single_piece(word[0]) for word in words))
        return self.a.encode_ordinary(text)

    def encode(self, texts: list[str]) -> tuple[Tokens, bool]:
        """Tokens of all texts end to end, each with a space in front, and whether they give back the texts' bytes."""
        wanted = "".join(f" {text}" for text in texts).encode()
        columns, same = [], True
        for ids, names in ((map(self.byte_level_ids, (f" {text}" for text in texts)), self.a_bytes),
                           (self.b.encode(texts, num_threads=1), self.b_bytes)):
            ids = list(chain.from_iterable(ids))
            said = list(map(names.__getitem__, ids))
            same &= b"".join(said) == wanted
            columns += [np.array(ids, np.int64), np.cumsum(list(map(len, said)), dtype=np.int64)]
        return Tokens(*columns), same

    def number(self, pieces: list[str]) -> np.ndarray:
        return np.fromiter(map(self.numbers.__getitem__, pieces), np.int64, len(pieces))

    def align_new(self) -> None:
        """Align the pieces numbered since the last call."""
        fresh = list(self.numbers)[len(self.texts):]
        sizes, pairs, counts = [self.sizes], [self.pairs], [self.counts]
        for first in range(0, len(fresh), 4096):
            tokens, ends, right = self.tokens(fresh[first : first + 4096])
            common, (link_ends, links) = tokens.common_ends(), tokens.links()
            texts = tokens.group_texts(common)
            each = np.stack([np.diff(np.searchsorted(places, ends, side="right"), prepend=0)
                             for places in (tokens.a_ends, tokens.b_ends, common, link_ends)], 1)
            cuts = np.cumsum(each[:, 2]).tolist()
            self.texts += [";".join(texts[i:j]) if fits else None for i, j, fits in zip([0, *cuts], cuts, right.tolist())]
            sizes.append(each[:, :3])
            pairs.append(links)
            counts.append(each[:, 3])
        self.sizes, self.pairs, self.counts = map(np.concatenate, (sizes, pairs, counts))

    def groups(self, documents: list[np.ndarray]) -> list[Groups | None]:
        """The groups of documents given as numbered pieces; None where the tokens don't give a document's bytes."""
        used = np.concatenate([NO_IDS, *documents])
        lengths = np.fromiter(map(len, documents), np.int64, len(documents))
        counts = self.counts[used]
        links = take_runs(self.pairs, (np.cumsum(self.counts) - self.counts)[used], counts)
        links = links | np.repeat(np.repeat(np.arange(len(documents)), lengths), counts) << PAIR_BITS
        links, times = np.unique(links, return_counts=True)
        cuts = np.searchsorted(links, np.arange(len(documents) + 1) << PAIR_BITS)
        links &= (1 << PAIR_BITS) - 1
        totals = np.append(np.zeros((1, 3), np.int64), np.cumsum(self.sizes[used], 0), 0)
        ends = np.append(0, np.cumsum(lengths))
        found: list[Groups | None] = []
        for i, own in enumerate(documents):
            texts = list(map(self.texts.__getitem__, own.tolist()))
            found.append(None if None in texts else Groups(
                ";".join(texts), totals[ends[i + 1]] - totals[ends[i]], links[cuts[i] : cuts[i + 1]], times[cuts[i] : cuts[i + 1]]))
        return found

    def read_range(self, pieces: list[str], start: int, low: int, high: int) -> Fragment | None:
        """The fragment of the bytes from ``low`` to ``high`` of a document; ``pieces`` begin at ``start`` and cover them.

        None if the tokens don't give the bytes.
        """
        ends = start + np.cumsum([len(piece.encode()) + 1 for piece in pieces])
        starts = np.append(start, ends[:-1])
        inside = (starts >= low) & (ends <= high)
        parts = {}
        for i in np.flatnonzero(~inside).tolist():  # the pieces that a border cuts: two at most
            tokens, _, right = self.tokens(pieces[i : i + 1])
            parts[starts[i]] = fragment(tokens.moved(starts[i]).between(low, high)) if right[0] else None
        if inside.any():
            own = self.number([piece for piece, whole in zip(pieces, inside) if whole])
            self.align_new()
            closed = self.groups([own])[0]
            parts[starts[inside][0]] = closed and Fragment(Tokens(), closed, Tokens())
        return None if None in parts.values() else reduce(join, [parts[place] for place in sorted(parts)])


def columns(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "array<long>": pa.list_(pa.int64()),
             "array<string>": pa.list_(pa.string())}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, ddl.split(","))])


DOCUMENT = ("block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, "
            "times array<long>")
RANGE = "row long, doc_id long, place long, start long, low long, high long, pieces array<string>"
ENDS = [f"{side}_{name}" for side in ("head", "tail") for name in Tokens._fields]
FRAGMENT = ("row long, doc_id long, place long, right boolean, any_end boolean, text string, sizes array<long>, "
            "pairs array<long>, times array<long>, " + ", ".join(f"{name} array<long>" for name in ENDS))


def document_row(block: int, doc_id: int | None, groups: Groups | None) -> dict:
    text, sizes, pairs, times = groups or Groups()
    return {"block": block, "doc_id": doc_id, "n_a": sizes[0], "n_b": sizes[1], "n_groups": sizes[2],
            "n_links": times.sum(), "groups": text, "pairs": pairs, "times": times}


def fragment_row(row: dict, place: int, found: Fragment | None) -> dict:
    head, closed, tail = found or Fragment(Tokens(), None, Tokens())
    return {"row": row["row"], "doc_id": row["doc_id"], "place": place, "right": found is not None,
            "any_end": closed is not None, **(closed or Groups())._asdict(), **dict(zip(ENDS, [*head, *tail]))}


def read_fragment(row: dict) -> Fragment | None:
    if not row["right"]:
        return None
    ends = [np.array(row[name], np.int64) for name in ENDS]
    closed = Groups(row["text"], *(np.array(row[name], np.int64) for name in ("sizes", "pairs", "times")))
    return Fragment(Tokens(*ends[:4]), closed if row["any_end"] else None, Tokens(*ends[4:]))


def join_neighbours(table: pa.Table) -> pa.Table:
    """One fragment from up to FAN_IN neighbouring ones of a document."""
    rows = sorted(table.to_pylist(), key=lambda row: row["place"])
    found = [read_fragment(row) for row in rows]
    joined = None if None in found else reduce(join, found)
    return pa.Table.from_pylist([fragment_row(rows[0], rows[0]["place"] // FAN_IN, joined)], columns(FRAGMENT))


def align(docs: DataFrame, byte_level: str, pieces: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """How a byte-level BPE (a) and a SentencePiece model (b) cut each whole text, with a space in front.

    ``byte_level`` is the path of a ``tokenizers`` file whose ids follow the order of
    their merges; ``pieces`` that of a model file that puts a space in front itself
    and has no piece with a space behind another character.  Strings of special tokens are plain text.  Returns
    ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of tokens
    that share bytes), ``groups`` (ids as ``a1,a2|b1;a3|b2,b3``), ``pairs`` and
    ``times`` (each linked pair of ids, as a * 2**20 + b, and how often it is), and
    ``block``, a number that documents read together share.  A null or empty text,
    and one whose tokens don't give back its bytes, has no tokens.  Each row gives a
    row, whatever its ``doc_id``.  Texts over ``range_bytes`` are aligned by ranges.
    """
    spark, parts = docs.sparkSession, shuffle_partitions(docs)
    with open(byte_level, encoding="utf-8") as first, open(pieces, "rb") as second:
        models = spark.sparkContext.broadcast((first.read(), second.read()))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.octet_length("text") > range_bytes

    def whole_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, task = Aligner(*models.value), TaskContext.get().partitionId()
        for i, portion in enumerate(portions(batches, "text", PORTION_BYTES)):
            if len(aligner.texts) > KEPT_PIECES:
                aligner.forget()
            used = [aligner.number(split(text)) for text in portion["text"].to_pylist()]
            aligner.align_new()
            block = (task << 24) + i // BLOCK_PORTIONS
            rows = [document_row(block, *row) for row in zip(portion["doc_id"].to_pylist(), aligner.groups(used))]
            yield from pa.Table.from_pylist(rows, columns(DOCUMENT)).to_batches(256)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            words = split(row["text"])
            ends = np.cumsum([len(word.encode()) + 1 for word in words])
            starts = np.append(0, ends[:-1])
            width = max(range_bytes, int((ends - starts).max()))  # so that a piece lies in two ranges at most
            for place, low in enumerate(range(0, int(ends[-1]), width)):
                first, last = np.searchsorted(ends, low, side="right"), np.searchsorted(starts, low + width)
                yield pa.RecordBatch.from_pylist([{
                    "row": row["row"], "doc_id": row["doc_id"], "place": place, "start": starts[first],
                    "low": low, "high": low + width, "pieces": words[first:last]}], columns(RANGE))

    def read_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*models.value)
        for row in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            if len(aligner.texts) > KEPT_PIECES:
                aligner.forget()
            found = aligner.read_range(row["pieces"], row["start"], row["low"], row["high"])
            yield pa.RecordBatch.from_pylist([fragment_row(row, row["place"], found)], columns(FRAGMENT))

    def whole_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            found = read_fragment(row)
            yield pa.RecordBatch.from_pylist(
                [document_row(-1 - row["row"] % parts, row["doc_id"], found and finish(found))], columns(DOCUMENT))

    ranges = saved(docs.where(is_long).withColumn("row", F.monotonically_increasing_id()).mapInArrow(cut, RANGE), "ranges")
    fragments = ranges.repartition(parts, "row", "place").mapInArrow(read_ranges, FRAGMENT)
    last = ranges.agg(F.max("place")).first()[0] or 0
    while last:
        fragments = fragments.groupBy("row", F.expr(f"place div {FAN_IN}")).applyInArrow(join_neighbours, FRAGMENT)
        last //= FAN_IN
    return docs.where(~is_long).mapInArrow(whole_texts, DOCUMENT).unionByName(fragments.mapInArrow(whole_documents, DOCUMENT))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """How common each document's links are in the whole collection.

    ``aligned`` has the columns ``block``, ``pairs`` and ``times`` of ``align``; they make
    way for ``n_best`` and ``count_sum``, others stay.  The count of an id pair is the
    number of documents that hold it linked.  ``count_sum`` adds it up over a document's
    links; ``n_best`` are the links with the highest count of all pairs with their a
    token.  Each block asks once for every pair it holds, so no row is sent for a link.
    """
    aligned = saved(aligned, "aligned")
    held = saved(aligned.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(
        F.count("*").alias("documents")), "held-pairs")
    counts = held.groupBy("pair").agg(F.sum("documents").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.shiftright("pair", B_BITS)))
    known = held.select("block", "pair").join(counts.withColumn("best", F.col("count") == highest), "pair")
    others = [name for name in aligned.columns if name not in ("block", "pairs", "times")]

    def look_up(documents: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("pair")
        lists = documents["pairs"].combine_chunks()
        times = documents["times"].combine_chunks().flatten().to_numpy()
        at = np.searchsorted(known["pair"].to_numpy(), lists.flatten().to_numpy())
        ends = np.append(0, np.cumsum(np.asarray(lists.value_lengths(), np.int64)))
        result = documents.select(others)
        for name, value in (("n_best", known["best"].to_numpy().astype(np.int64)), ("count_sum", known["count"].to_numpy())):
            sums = np.append(0, np.cumsum(value[at] * times))[ends]
            result = result.append_column(name, pa.array(np.diff(sums)))
        return result

    schema = aligned.select(*others, F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum")).schema
    return aligned.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(look_up, schema)
