"""Token ids in framed binary record files with an offset index.

A record is an 8-byte length, the masked CRC-32C of those bytes, the content,
and its masked CRC-32C, all little-endian.  The content is the document's id
(8 bytes) and its token ids, two bytes each if the vocabulary allows it, else
four.  Beside each file lies an index of 8-byte record offsets, so a reader can
fetch records in any order.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendflow.llm.alignment import byte_letters
from spendflow.llm.arrays import Numbers, portions, take_runs
from spendflow.llm.tables import saved, shuffle_partitions
from spendflow.operators.ordering import with_running_sums
from spendflow.session import run_folder

PORTION_BYTES = 1 << 20
#: Distinct words whose ids a task remembers from one portion to the next.
KEPT_WORDS = 400_000
#: Visible ASCII characters and Latin letters whose lower case is one letter.
PLAIN_PIECE = "^[!-~À-ÖØ-öø-įı-ſ]+$"
#: A normalizer and a pre-tokenizer that cut such text, once in lower case, into what PLAIN_WORD finds.
PLAIN_STEPS = [
    {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"},
    ]},
    {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
         "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ]},
]
#: Finds words, and the line breaks between pieces of text; other than ASCII there are only parts of letters.
PLAIN_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\x80-\uffff]+|[0-9]|[!-/:-`{-~]+|\n")
#: Stands for a null document id in a record, so such records come first.
NULL_ID = -(2**63)
#: The reversed CRC-32C polynomial.
POLYNOMIAL = 0x82F63B78


def byte_table() -> np.ndarray:
    value = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        value = (value >> np.uint32(1)) ^ (value & np.uint32(1)) * np.uint32(POLYNOMIAL)
    return value


class Crc32c:
    """CRC-32C of many byte strings at once.

    The checksum of two joined halves is that of the left one, carried over as
    many zero bytes as the right one has, combined with that of the right one;
    so checksums of neighbouring pieces are joined level by level.
    """

    def __init__(self):
        one = byte_table()
        # columns[j][b]: the checksum state with byte j equal to b, after 2**k zero bytes.
        places = [np.arange(256, dtype=np.uint32) << np.uint32(8 * j) for j in range(4)]
        columns = [one[p & np.uint32(255)] ^ (p >> np.uint32(8)) for p in places]
        # shifts[k]: the same for the lower and the upper half of the state.
        self.shifts = [self.halves(columns)]
        self.two = self.carry(np.tile(one, 256), 0) ^ np.repeat(one, 256)  # the state after two bytes

    @staticmethod
    def halves(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.tile(columns[j], 256) ^ np.repeat(columns[j + 1], 256) for j in (0, 2))

    def carry(self, state: np.ndarray, level: int) -> np.ndarray:
        while len(self.shifts) <= level:
            last, places = len(self.shifts) - 1, np.arange(256) << 8
            low, high = self.shifts[-1]
            self.shifts.append(self.halves([self.carry(c, last) for c in (low[:256], low[places], high[:256], high[places])]))
        low, high = self.shifts[level]
        return low.take(state & np.uint32(0xFFFF)) ^ high.take(state >> np.uint32(16))

    def of(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Masked checksums of the strings between the offsets; each has 4 bytes at least."""
        lengths = np.diff(offsets)
        result = np.zeros(len(lengths), np.uint32)
        levels = np.ceil(np.log2(np.maximum(lengths, 1))).astype(int)
        for level in np.unique(levels):
            rows = np.flatnonzero(levels == level)
            for first in range(0, len(rows), max(1, (1 << 20) >> level)):
                part = rows[first : first + max(1, (1 << 20) >> level)]
                width = 1 << level
                block = np.zeros((len(part), width), np.uint8)  # zeros in front change nothing
                for row, start, length in zip(block, offsets[part].tolist(), lengths[part].tolist()):
                    row[width - length :] = data[start : start + length]
                block[np.arange(len(part))[:, None], (width - lengths[part])[:, None] + np.arange(4)] ^= np.uint8(255)
                state = self.two.take(block.view("<u2"))
                for k in range(1, level):
                    state = self.carry(state[:, 0::2], k) ^ state[:, 1::2]
                result[part] = state[:, 0]
        crc = ~result
        return ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + np.uint32(0xA282EAD8)


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder named by URI, as Hadoop or as Arrow writes it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/*", "file:///", path) if path.startswith("file:") else path)


def frame(keys: np.ndarray, ids: np.ndarray, counts: np.ndarray, check: Crc32c) -> tuple[np.ndarray, np.ndarray]:
    """All records end to end, and the offset of each."""
    ids = np.ascontiguousarray(ids)
    sizes = counts * ids.itemsize + 8
    starts = np.cumsum(sizes + 16) - (sizes + 16)
    content_ends = np.append(0, np.cumsum(sizes))
    content = np.empty(content_ends[-1], np.uint8)
    is_key = np.zeros(len(content), bool)
    is_key[(content_ends[:-1, None] + np.arange(8)).reshape(-1)] = True
    content[is_key] = keys.astype("<i8").view(np.uint8)
    content[~is_key] = ids.view(np.uint8)
    out = np.empty(int((sizes + 16).sum()), np.uint8)
    lengths = sizes.astype("<u8").view(np.uint8)
    framing = np.zeros(len(out), bool)
    for offset, width, values in (
        (starts, 8, lengths),
        (starts + 8, 4, check.of(lengths, np.arange(len(sizes) + 1) * 8).astype("<u4").view(np.uint8)),
        (starts + 12 + sizes, 4, check.of(content, content_ends).astype("<u4").view(np.uint8)),
    ):
        places = (offset[:, None] + np.arange(width)).reshape(-1)
        out[places] = values
        framing[places] = True
    out[~framing] = content
    return out, starts


def unframe(data: np.ndarray, starts: np.ndarray, width: int, check: Crc32c) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, token ids end to end and their counts of the records at ``starts``; checks every checksum."""
    head = data[(starts[:, None] + np.arange(12)).reshape(-1)].reshape(-1, 12)
    lengths = np.ascontiguousarray(head[:, :8]).reshape(-1)
    sizes = lengths.view("<u8").astype(np.int64)
    content = take_runs(data, starts + 12, sizes)
    ends = np.append(0, np.cumsum(sizes))
    tail = data[(starts[:, None] + 12 + sizes[:, None] + np.arange(4)).reshape(-1)]
    if (np.ascontiguousarray(head[:, 8:]).reshape(-1).view("<u4") != check.of(lengths, np.arange(len(sizes) + 1) * 8)).any() or (
        tail.view("<u4") != check.of(content, ends)
    ).any():
        raise ValueError("a record's checksum doesn't match its bytes")
    is_key = np.zeros(len(content), bool)
    is_key[(ends[:-1, None] + np.arange(8)).reshape(-1)] = True
    return content[is_key].view("<i8"), content[~is_key].view(f"<u{width}"), (sizes - 8) // width


class WordEncoder:
    """Encodes texts by their words, each distinct word once.

    The tokenizer's normalizer and pre-tokenizer cut each distinct piece of text
    into words, and its model encodes them.  The tokenizer must treat what
    stands between white space on its own.
    """

    def __init__(self, settings: str, end_id: int):
        from tokenizers import Tokenizer

        self.tokenizer, self.end = Tokenizer.from_str(settings), np.array([end_id], np.int32)
        self.tokenizer.encode_special_tokens = True
        steps = json.loads(settings)
        self.has_own_tokens = any(not token["special"] for token in steps["added_tokens"])  # found before any cut
        self.cuts_plainly = not self.has_own_tokens and [steps["normalizer"], steps["pre_tokenizer"]] == PLAIN_STEPS
        self.letters = np.zeros(256, "<u2")
        for letter, byte in byte_letters().items():
            self.letters[byte] = ord(letter)
        self.letters[ord("\n")] = ord("\n")
        self.forget()

    def forget(self) -> None:
        self.numbers = Numbers()
        self.ids, self.counts = self.end, np.ones(1, np.int64)  # number 0 ends a text
        self.numbers["\n"]  # no word holds a line break

    def number(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))

    def plain_words(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the words of plain pieces, end to end, and each piece's count of words."""
        whole = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(pieces)], pa.int32()), pieces), "\n")
        text = self.letters[np.frombuffer(whole[0].as_py().lower().encode(), np.uint8)].tobytes().decode("utf-16-le")
        words = self.number(PLAIN_WORD.findall(text))
        breaks = np.flatnonzero(words == 0)
        return words[words > 0], np.diff(breaks, prepend=-1, append=len(words)) - 1

    def other_words(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for any pieces, cut by the library."""
        from tokenizers import PreTokenizedString

        if self.has_own_tokens:
            return self.number(pieces.to_pylist()), np.ones(len(pieces), np.int64)
        words, counts = [], []
        for first in range(0, len(pieces), 4096):  # the library's results take far more room than the words
            part = pieces[first : first + 4096].to_pylist()
            text = PreTokenizedString("\n".join(part))
            if self.tokenizer.normalizer:
                text.normalize(self.tokenizer.normalizer.normalize)
            if self.tokenizer.pre_tokenizer:
                self.tokenizer.pre_tokenizer.pre_tokenize(text)
            found = text.get_splits(offset_referential="original", offset_type="char")
            words.append(self.number([word for word, _, _ in found]))
            ends = np.cumsum([len(piece) + 1 for piece in part])
            starts = np.array([start for _, (start, _), _ in found], np.int64)
            counts.append(np.bincount(np.searchsorted(ends, starts, side="right"), minlength=len(part)))
        return np.concatenate(words), np.concatenate(counts)

    def encode_new(self) -> None:
        """Encode the words numbered since the last call."""
        fresh = islice(self.numbers, len(self.counts), None)
        tokenize, ids, ends = self.tokenizer.model.tokenize, array("i"), array("q", [0])
        for word in fresh:
            if self.has_own_tokens:
                ids.extend(self.tokenizer.encode(word, add_special_tokens=False).ids)
            else:
                ids.extend([token.id for token in tokenize(word)])
            ends.append(len(ids))
        self.counts = np.append(self.counts, np.diff(ends))
        self.ids = np.append(self.ids, np.array(ids, np.int32))

    def encode(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by the end id, and their counts."""
        if len(self.numbers) > KEPT_WORDS:
            self.forget()
        split = pc.ascii_split_whitespace(pc.fill_null(texts, "")).combine_chunks()
        coded = split.flatten().dictionary_encode()
        pieces = coded.dictionary
        plain = pc.match_substring_regex(pieces, PLAIN_PIECE) if self.cuts_plainly else pa.array(np.zeros(len(pieces), bool))
        # The pieces' words: those of plain pieces, of others, and the end of a text as the last piece.
        words, counts, place = [], [], []
        for cut, chosen in ((self.plain_words, plain), (self.other_words, pc.invert(plain))):
            if chosen.true_count:
                for column, values in zip((words, counts), cut(pieces.filter(chosen))):
                    column.append(values)
                place.append(np.flatnonzero(chosen))
        self.encode_new()
        words, counts = np.concatenate([*words, [0]]), np.concatenate([*counts, [1]])
        order = np.empty(len(counts), np.int64)
        order[np.concatenate([*place, [len(pieces)]])] = np.arange(len(counts))

        sizes = self.counts[words]
        ids = take_runs(self.ids, (np.cumsum(self.counts) - self.counts)[words], sizes)
        ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts))]
        lengths = np.asarray(pc.list_value_length(split), np.int64)
        used = order[np.insert(coded.indices.to_numpy(), np.cumsum(lengths), len(pieces))]
        each = np.diff(ends)[used]
        return take_runs(ids, ends[used], each), np.diff(np.append(0, np.cumsum(each))[np.cumsum(lengths + 1)], prepend=0)


def write_records(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode all texts and write them as record files in ascending ``doc_id`` order.

    Returns one row per file: ``file`` (its place in the order), ``path``,
    ``width`` (bytes an id), ``n_docs``, ``n_tokens``, and ``first_token``, the
    number of ids in the files before.  Only files in that list are valid: a
    task that runs again writes a new file.  ``folder`` must be one that all
    executors and Arrow reach; by default it lies in the checkpoint folder.  A
    null or empty text is a record with the end id alone.  Every row is a record:
    repeated ids lie side by side, null ones come first.
    """
    spark = docs.sparkSession
    folder = folder or run_folder(spark, "records")
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    open_folder(folder)[0].create_dir(open_folder(folder)[1], recursive=True)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, check, place = WordEncoder(shared.value, end_id), Crc32c(), TaskContext.get().partitionId()
        kind = np.uint16 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else np.uint32
        files, root = open_folder(folder)
        path = f"{root}/{place:06d}-{uuid.uuid4().hex}.records"
        n_docs = n_tokens = size = 0
        offsets = []
        with files.open_output_stream(path) as out:
            for portion in portions(batches, "text", PORTION_BYTES):
                ids, counts = encoder.encode(portion["text"])
                keys = pc.fill_null(portion["doc_id"], NULL_ID).to_numpy()
                records, starts = frame(keys, ids.astype(kind), counts, check)
                out.write(records.data)
                offsets.append(starts + size)
                size += len(records)
                n_docs += len(counts)
                n_tokens += int(counts.sum())
        with files.open_output_stream(f"{path}.index") as out:
            out.write(np.concatenate(offsets or [np.zeros(0)]).astype("<u8").tobytes())
        if n_docs:
            yield pa.RecordBatch.from_pylist([{
                "file": place, "path": path, "width": kind().itemsize, "n_docs": n_docs, "n_tokens": n_tokens,
            }])

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(
        shuffle_partitions(docs), "doc_id").sortWithinPartitions("doc_id")
    written = ordered.mapInArrow(run, "file long, path string, width long, n_docs long, n_tokens long")
    files = with_running_sums(saved(written, "record-files"), [F.col("file")], {"upto": F.col("n_tokens")})
    return files.select(*written.columns, (F.col("upto") - F.col("n_tokens")).alias("first_token"), F.lit(folder).alias("folder"))


def read_records(files: DataFrame) -> DataFrame:
    """The documents of record files: ``doc_id``, ``start`` (ids before it in all files) and ``ids``.

    ``files`` is what ``write_records`` returns.  Every checksum is checked.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        check = Crc32c()
        for batch in batches:
            for row in batch.to_pylist():
                system, _ = open_folder(row["folder"])
                with system.open_input_stream(f"{row['path']}.index") as source:
                    starts = np.frombuffer(source.read(), "<u8").astype(np.int64)
                before = row["first_token"]
                with system.open_input_file(row["path"]) as source:
                    ends = np.append(starts[1:], source.size())
                    first = 0
                    while first < len(starts):
                        last = max(first + 1, int(np.searchsorted(ends, starts[first] + PORTION_BYTES)))
                        data = np.frombuffer(source.read(int(ends[last - 1] - starts[first])), np.uint8)
                        keys, ids, counts = unframe(data, starts[first:last] - starts[first], row["width"], check)
                        ends_of = np.append(0, np.cumsum(counts))
                        yield pa.RecordBatch.from_arrays([
                            pa.array(keys, mask=keys == NULL_ID), pa.array(before + ends_of[:-1]),
                            pa.ListArray.from_arrays(pa.array(ends_of.astype(np.int32)), pa.array(ids.astype(np.int32))),
                        ], ["doc_id", "start", "ids"])
                        before += int(ends_of[-1])
                        first = last

    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()),
                           T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return files.repartition(shuffle_partitions(files), "file").mapInArrow(run, schema)


def checksums(records: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, the CRC-32 of the ids as 32-bit little-endian numbers."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ids = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4")
            counts = np.asarray(lists.value_lengths(), np.int64)
            ends = np.append(0, np.cumsum(counts))
            crcs = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(counts), pa.array(crcs, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return records.select("doc_id", "start", "ids").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")
