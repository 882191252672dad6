"""The trie of conversation beginnings, held as balanced parentheses.

Conversations that start with the same turns share work: what was computed for
the shared turns can be kept.  The distinct conversations are sorted and dealt
into ranges.  Each range writes its part of the trie as parentheses, one pair a
node, in which a subtree lies between a node's parenthesis and the one that
closes it; differences of cumulative arrays then give its counts and savings.
A range cuts subtrees only along its first and last conversation.  The nodes on
these two paths are merged over all ranges.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendflow.llm.arrays import run_positions, utf8
from spendflow.llm.tables import saved, shuffle_partitions

TURNS = "array<struct<key: binary, size: int>>"
NO_ID = np.iinfo(np.int64).max


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` of every conversation: a digest of role and text, and the text's code points, by ``turn``.

    A null ``turn`` comes first, a null role or text is empty, and turns of equal
    number follow their digests; repeated rows are repeated turns.  Rows with a
    null ``conv_id`` are left out.  Texts stay in their task; only digests move.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.struct("turn", key.alias("key"), F.length(text).alias("size")).alias("row"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows")).select(
        "conv_id", F.expr("transform(rows, row -> struct(row.key, row.size))").cast(TURNS).alias("turns"))


class Parentheses:
    """A tree's nodes as parentheses, from their depths in the order in which a walk meets them.

    ``minima`` holds the number of open parentheses after each one, then the
    least of every block of these, of every block of blocks, and so on.
    """

    BLOCK = 32

    def __init__(self, depths: np.ndarray):
        self.nodes = np.arange(len(depths))
        self.opens = 2 * self.nodes - depths
        self.closing = np.ones(2 * len(depths) + 1, bool)
        self.closing[self.opens] = False
        self.minima = [np.cumsum(np.where(self.closing[:-1], -1, 1))]
        while len(self.minima[-1]) > self.BLOCK or len(self.minima) == 1:
            self.minima[-1] = np.append(self.minima[-1], np.full(-len(self.minima[-1]) % self.BLOCK, NO_ID))
            self.minima.append(self.minima[-1].reshape(-1, self.BLOCK).min(1))
        self.minima[-1] = np.append(self.minima[-1], np.full(-len(self.minima[-1]) % self.BLOCK, NO_ID))
        self.ends = self.nodes + (np.concatenate(
            [self.find_close(self.opens[i : i + 4096]) for i in range(0, len(depths), 4096)]) - self.opens + 1) // 2

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """Where the parentheses that open at ``opens`` close: the first place with one fewer open."""
        fewer = self.minima[0][opens] - 1
        closes = np.empty(len(opens), np.int64)
        left, place = np.arange(len(opens)), opens + 1
        for level in range(len(self.minima)):
            found, at = self.first_in_block(level, place, fewer[left])
            here, down = left[found], at[found]
            for lower in range(level - 1, -1, -1):
                down = self.first_in_block(lower, down * self.BLOCK, fewer[here])[1]
            closes[here] = down
            left, place = left[~found], place[~found] // self.BLOCK + 1
        return closes

    def first_in_block(self, level: int, place: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether, and where, the rest of each place's block has a value of at most ``most``."""
        lanes = (place // self.BLOCK * self.BLOCK)[:, None] + np.arange(self.BLOCK)
        values = self.minima[level][np.minimum(lanes, len(self.minima[level]) - 1)]
        fits = (values <= most[:, None]) & (lanes >= place[:, None])
        return fits.any(1), lanes[:, 0] + fits.argmax(1)

    def leaves(self) -> np.ndarray:
        """Which nodes close at once."""
        return self.closing[self.opens + 1]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum of ``values`` over each node's subtree."""
        total = np.append(0, np.cumsum(values))
        return total[self.ends] - total[self.nodes]

    def least(self, values: np.ndarray) -> np.ndarray:
        """The least of ``values`` in each node's subtree."""
        return np.minimum.reduceat(np.append(values, NO_ID), np.stack([self.nodes, self.ends], 1).reshape(-1))[::2]


def parents(depths: np.ndarray) -> np.ndarray:
    """Each node's parent, the last node before it that is one level up; the root's is -1."""
    nodes = np.arange(len(depths))
    places = depths * len(depths) + nodes
    order = np.argsort(places)
    found = order[np.searchsorted(places[order], places - len(depths)) - 1]
    return np.where(depths > 0, found, -1)


NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "end_id long")
PART = f"{NODE}, size long, path string, parent_path string, range long, place long"


def range_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one range of sorted conversations; those on its first and last path have a ``path`` and are partial."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    lists = table["keys"].chunk(0)
    counts = np.asarray(lists.value_lengths(), np.int64)
    keys = utf8(lists.flatten())[0].view(np.int64).reshape(-1, 2)
    starts = np.cumsum(counts) - counts
    run, place = run_positions(counts)
    before = np.append(0, starts[:-1])[run] + place
    same = (run > 0) & (place < np.append(0, counts[:-1])[run])
    same[same] = (keys[same] == keys[before[same]]).all(1)
    shared = counts.copy()  # with the conversation before
    np.minimum.at(shared, run[~same], place[~same])
    fresh = place >= shared[run]
    depths = np.append(0, place[fresh] + 1)
    sizes = np.append(0, table["sizes"].chunk(0).flatten().to_numpy()[fresh])
    tree, parent = Parentheses(depths), parents(depths)
    n = len(depths)

    # A conversation's last turn is always new: only a turnless one ends elsewhere, at the root.
    last = np.where(counts > 0, np.cumsum(fresh)[np.maximum(starts + counts - 1, 0)] if len(fresh) else 0, 0)
    members, ends = np.zeros(n, np.int64), np.full(n, NO_ID)
    members[last], ends[last] = table["n"].to_numpy(), table["first"].to_numpy()
    n_convs, first = tree.sums(members), tree.least(ends)

    deepest = np.zeros(depths.max() + 1, np.int64)
    np.maximum.at(deepest, depths, np.arange(n))
    paths: list[str | None] = [None] * n
    for nodes, begin, length in ((np.arange(n), 0, counts[0]), (deepest, starts[-1], counts[-1])):
        digest = md5()
        paths[0] = digest.hexdigest()
        for depth in range(1, length + 1):
            digest.update(keys[begin + depth - 1].tobytes())
            paths[nodes[depth]] = digest.hexdigest()
    inner = np.array([path is None for path in paths])
    above = np.maximum(parent, 0)
    yield from pa.table({
        "conv_id": first, "depth": depths,
        "parent_conv_id": pa.array(first[above], mask=~inner[above] | ~inner),
        "n_convs": n_convs, "n_children": np.bincount(parent[inner], minlength=n),
        "n_leaves": tree.sums(tree.leaves() & inner), "saved_tokens": tree.sums((n_convs - 1) * sizes * inner),
        "end_id": pa.array(ends, mask=ends == NO_ID), "size": sizes, "path": pa.array(paths, pa.string()),
        "parent_path": pa.array([paths[i] for i in above], pa.string(), mask=parent < 0),
        "range": np.full(n, TaskContext.get().partitionId()), "place": np.arange(n),
    }).to_batches()


def joined_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole counts of the merged nodes on the ranges' first and last paths, in the order of a walk."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    column = {name: table[name].to_numpy() for name in (
        "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "size")}
    tree, parent = Parentheses(column["depth"]), parents(column["depth"])
    children = column["n_children"] + np.bincount(parent[1:], minlength=len(parent))
    yield from pa.table({
        "conv_id": column["conv_id"], "depth": column["depth"],
        "parent_conv_id": pa.array(column["conv_id"][np.maximum(parent, 0)], mask=parent < 0),
        "n_convs": column["n_convs"], "n_children": children, "n_leaves": column["n_leaves"] + tree.sums(children == 0),
        "saved_tokens": column["saved_tokens"] + tree.sums((column["n_convs"] - 1) * column["size"]),
        "end_id": table["end_id"], "path": table["path"],
    }).to_batches()


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    ``conversations`` has the columns of ``ordered_turns``; null ``turns`` count as
    none.  Returns ``conv_id`` (the smallest that begins so), ``depth`` (turns),
    ``parent_conv_id`` (of the beginning one turn shorter), ``n_convs`` that begin
    so, ``n_children`` and ``n_leaves`` (the longer beginnings one turn on, and those
    that nothing follows, itself included), ``saved_tokens`` (code points that need
    no second pass if shared turns are kept, over the whole subtree) and ``end_id``
    (the smallest ``conv_id`` of the conversations that end here, or null).
    Without conversations there are no rows.

    A task holds the turn digests of one range, so a beginning that a third of
    all conversations share is spread over many.  One task joins the ranges'
    outer paths: two conversations for each range.
    """
    turns = F.coalesce("turns", F.array().cast(TURNS))
    distinct = saved(conversations.groupBy(turns.alias("turns")).agg(
        F.count("*").alias("n"), F.min("conv_id").alias("first")), "distinct-conversations")
    ranges = distinct.repartitionByRange(shuffle_partitions(distinct), "turns").sortWithinPartitions("turns").select(
        F.col("turns.key").alias("keys"), F.col("turns.size").alias("sizes"), "n", "first")
    nodes = saved(ranges.mapInArrow(range_nodes, PART), "trie-ranges")
    merged = nodes.where("path is not null").groupBy("path").agg(
        F.min(F.struct("range", "place")).alias("met"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.first("size").alias("size"), F.min("end_id").alias("end_id"))
    outer = saved(merged.repartition(1).sortWithinPartitions("met").drop("met").mapInArrow(
        joined_paths, f"{NODE}, path string"), "trie-paths")
    columns = [field.split()[0] for field in NODE.split(", ")]
    known = outer.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("outer_parent"))
    inner = nodes.where("path is null").join(known, "parent_path", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "outer_parent"))
    return inner.select(columns).unionByName(outer.select(columns))
