"""URL rules and block lists kept as sorted digests in a memory-mapped file.

The file holds the 64-bit xxHash of every entry in ascending order, and the
entries themselves.  Tasks map it into memory, so the workers of a machine
share one copy; they look up many digests at once by binary search and compare
the stored entry itself, so equal digests of different strings do no harm.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

#: Host and path of a URL.
URL = re.compile(r"[\s\S]*?://([^/?#]*)([^?#]*)")
UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
BATCH = 4096


def split_url(url: str | None) -> tuple[str, str]:
    """Lower-cased host, and path up to ``?`` or ``#``; both empty without a ``://``."""
    found = URL.match(url or "")
    return (found[1].translate(UPPER), found[2]) if found else ("", "")


class DigestArray:
    """A read-only set of strings in a file, each with a small number."""

    def __init__(self, path: str):
        self.count = int(np.fromfile(path, np.uint64, 1)[0])
        columns = np.memmap(path, np.uint64, "r", 8, (3, self.count)) if self.count else np.zeros((3, 0), np.uint64)
        self.digests, self.ends, self.values = columns
        self.strings = np.memmap(path, np.uint8, "r", 8 + 24 * self.count) if self.count else np.zeros(0, np.uint8)

    @staticmethod
    def write(entries: Mapping[str, int], path: str) -> None:
        """Write ``entries`` (string to number) to a new file."""
        keyed = sorted((xxh64_intdigest(text.encode()), text.encode(), value) for text, value in entries.items())
        with open(path, "xb") as out:
            np.array([len(keyed)], np.uint64).tofile(out)
            np.array([digest for digest, _, _ in keyed], np.uint64).tofile(out)
            np.cumsum([len(text) for _, text, _ in keyed], dtype=np.uint64).tofile(out)
            np.array([value for _, _, value in keyed], np.uint64).tofile(out)
            out.write(b"".join(text for _, text, _ in keyed) or b"\0")

    def find(self, strings: list[bytes]) -> np.ndarray:
        """The number of each string, or -1 if the set doesn't hold it."""
        digests = np.fromiter(map(xxh64_intdigest, strings), np.uint64, len(strings))
        at = np.searchsorted(self.digests, digests)
        result = np.full(len(strings), -1, np.int64)
        for i in np.flatnonzero(at < self.count).tolist():
            place = int(at[i])
            while place < self.count and self.digests[place] == digests[i]:
                start = int(self.ends[place - 1]) if place else 0
                if self.strings[start : int(self.ends[place])].tobytes() == strings[i]:
                    result[i] = self.values[place]
                    break
                place += 1
        return result


def judge_urls(pages: DataFrame, rules: Mapping[str, str], blocked: Iterable[str], id_column: str = "page_id",
               url_column: str = "url") -> DataFrame:
    """``id_column``, ``host``, ``path``, ``rule`` and ``verdict`` of every row.

    ``rules`` maps entries such as ``example.org/en/`` to ``allow`` or
    ``block``.  An entry fits its host and all subdomains where the path starts
    with the entry's path; the longest that fits decides.  Where none fits, a
    URL is blocked if ``blocked`` lists its host or a domain above it.  A URL
    without ``://``, null included, has an empty host and path, fits nothing and
    is allowed.  Both lists are shipped to every executor as one file, about 24
    bytes an entry more than their text.
    """
    entries = {rule: 2 + (verdict == "block") for rule, verdict in rules.items()}
    entries |= {site.translate(UPPER): 1 for site in blocked}  # no "/" in them, so they can't be taken for rules
    lengths = sorted({len(rule) - rule.index("/") for rule in rules}, reverse=True)
    name = f"urls-{uuid.uuid4().hex}"
    local = os.path.join(tempfile.mkdtemp(prefix="spendflow-urls-"), name)
    DigestArray.write(entries, local)
    pages.sparkSession.sparkContext.addFile(local)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = DigestArray(SparkFiles.get(name))
        for whole in batches:
            for first in range(0, whole.num_rows, BATCH):
                batch = whole.slice(first, BATCH)
                parts = [split_url(url) for url in batch.column("url").to_pylist()]
                probes, row = [], []
                for i, (host, path) in enumerate(parts):
                    domain = host
                    while domain:
                        keys = [domain + path[:n] for n in lengths if len(path) >= n] + [domain]
                        probes += keys
                        row += [i] * len(keys)
                        domain = domain.partition(".")[2]
                found = held.find([probe.encode("utf-8", "replace") for probe in probes])
                rule: list[str | None] = [None] * len(parts)
                verdict = ["allow"] * len(parts)
                for k in np.flatnonzero(found == 1).tolist():
                    verdict[row[k]] = "block"
                for k in np.flatnonzero(found > 1).tolist():
                    i = row[k]
                    if rule[i] is None or len(probes[k]) > len(rule[i]):
                        rule[i], verdict[i] = probes[k], ("allow", "block")[found[k] - 2]
                hosts, paths = zip(*parts) if parts else ((), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), *(pa.array(c, pa.string()) for c in (hosts, paths, rule, verdict))],
                    ["key", "host", "path", "rule", "verdict"],
                )

    source = pages.select(F.col(id_column).alias("key"), F.col(url_column).alias("url"))
    text = [T.StructField(c, T.StringType()) for c in ("host", "path", "rule", "verdict")]
    return source.mapInArrow(run, T.StructType([source.schema["key"], *text])).withColumnRenamed("key", id_column)
