"""Alignment, prefix trie and weighted samples against plain restatements, on small made-up rows."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendflow.llm import alignment, prefix_trie, token_records, weighted_samples

VOCABULARIES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = ["", None, " ", "  a", "a  b ", "\n", "a\n\nb c", "中文没有空格的长句子，第二句。" * 20, "a▁b", "<|endoftext|> x <s> y",
         "x\x00y é é 👩‍👧", "tab\t x", "word " * 300, "don't 's we'll DON'T", "ab" * 400 + " cd", "１２ ③ ²", "\x85 a \x1c b", "x" + " " * 9000 + "y",
         "word " * 300]


def aligned_by_walk(texts):
    """Both tokenizers' ids of whole texts, walked through side by side."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(VOCABULARIES[0]), SentencePieceProcessor(model_file=VOCABULARIES[1])
    a.encode_special_tokens = True
    letters, names = alignment.byte_letters(), {i: token for token, i in a.get_vocab().items()}

    def piece(i):
        name = b.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if b.is_byte(i) else name.replace("▁", " ").encode()

    links, groups = {}, {}
    for key, text in enumerate(texts):
        ids = (a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        said = [[bytes(letters[c] for c in names[i]) for i in ids[0]], [piece(i) for i in ids[1]]]
        links[key], groups[key] = [], []
        if not text or not b"".join(said[0]) == b"".join(said[1]) == f" {text}".encode():
            continue
        ends = [np.cumsum([len(token) for token in side]).tolist() for side in said]
        i = j = 0
        group = ([], [])
        while i < len(ends[0]):
            links[key].append((ids[0][i], ids[1][j]))
            at, to = ends[0][i], ends[1][j]
            if at <= to:
                group[0].append(ids[0][i])
                i += 1
            if to <= at:
                group[1].append(ids[1][j])
                j += 1
            if at == to:
                groups[key].append("|".join(",".join(map(str, side)) for side in group))
                group = ([], [])
    return links, groups


@pytest.mark.parametrize("range_bytes", [1 << 16, 40, 7])
def test_alignment_is_the_same_in_ranges_of_any_size(spark, range_bytes):
    links, groups = aligned_by_walk(TEXTS)
    counts = Counter(pair for own in links.values() for pair in set(own))
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, block long")
    got = {row.doc_id: row for row in alignment.with_link_counts(alignment.align(docs, *VOCABULARIES, range_bytes)).collect()}
    assert set(got) == set(links)
    for i, own in links.items():
        assert got[i].groups == ";".join(groups[i])
        assert (got[i].n_links, got[i].n_groups) == (len(own), len(groups[i]))
        assert got[i].count_sum == sum(counts[pair] for pair in own)
        assert got[i].n_best == sum(counts[pair] == highest[pair[0]] for pair in own)


def test_joining_fragments_is_associative():
    draw = random.Random(3)
    ends = [np.array(sorted(draw.sample(range(1, 300), 90)) + [300]) for _ in range(2)]
    tokens = alignment.Tokens(np.arange(91), ends[0], np.arange(91), ends[1])
    whole = alignment.finish(alignment.fragment(tokens)).text
    parts = [alignment.fragment(tokens.between(low, low + 13)) for low in range(0, 312, 13)]
    while len(parts) > 1:
        at = draw.randrange(len(parts) - 1)
        parts[at : at + 2] = [alignment.join(*parts[at : at + 2])]
    assert alignment.finish(parts[0]).text == whole


def test_prefix_nodes_match_brute_force(spark):
    draw = random.Random(8)
    rows = [(c, t, draw.choice(["user", None]), draw.choice(["a", "bb", "", None, "é"]), "x")
            for c in range(300) for t in range(draw.choice([1, 2, 2, 5, 70 if c % 50 == 0 else 3]))]
    rows += [(c, t, "user", "same", "x") for c in range(300, 420) for t in (1, 0)]  # a conversation that many repeat
    rows += [(500, None, "user", "first", "x"), (500, 0, "user", "then", "x"), (None, 0, "user", "no id", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string")
    told = defaultdict(list)
    for c, t, role, text, _ in rows:
        if c is not None:
            told[c].append((t is not None, t or 0, role or "", text or ""))
    told = {c: tuple(turn[2:] for turn in sorted(own)) for c, own in told.items()} | {600: ()}
    members, children = defaultdict(list), defaultdict(set)
    for c, own in told.items():
        for depth in range(len(own) + 1):
            members[own[:depth]].append(c)
            if depth:
                children[own[: depth - 1]].add(own[:depth])

    def below(node):
        found = [below(child) for child in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return sum(leaves for leaves, _ in found) or 1, own + sum(saved for _, saved in found)

    expected = {(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), *below(node),
                 min((c for c in m if told[c] == node), default=None)) for node, m in members.items()}
    turnless = spark.createDataFrame([(600, None)], f"conv_id long, turns {prefix_trie.TURNS}")
    got = prefix_trie.prefix_nodes(prefix_trie.ordered_turns(table).unionByName(turnless)).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected
    assert prefix_trie.prefix_nodes(prefix_trie.ordered_turns(table.where("conv_id < 0"))).count() == 0


def test_parentheses_close_where_a_stack_says():
    draw = random.Random(4)
    depths = [0]
    for _ in range(5000):
        depths.append(draw.randint(max(1, depths[-1] - draw.choice([0, 1, 40])), depths[-1] + 1))
    tree = prefix_trie.Parentheses(np.array(depths))
    for i in range(0, len(depths), 7):
        end = next((j for j in range(i + 1, len(depths)) if depths[j] <= depths[i]), len(depths))
        assert tree.ends[i] == end


def test_fingerprints_estimate_weighted_similarity(spark):
    draw = random.Random(6)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(draw.choices(words, k=150)) for _ in range(12)]
    texts += [texts[0], " ".join(reversed(texts[1].split())), "the " * 500 + texts[2], None, "", "  \n", "中文没有空格", "中文没有空白", "longer " * 100_000]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, word string").repartition(3)
    rows = weighted_samples.fingerprints(docs, samples=400)
    pairs = rows.alias("a").join(rows.alias("b"), F.col("a.doc_id") < F.col("b.doc_id")).select(
        F.col("a.doc_id"), F.col("b.doc_id"), weighted_samples.likeness(F.col("a.fingerprint"), F.col("b.fingerprint"))).collect()
    bags = [Counter(list(t) if t and t[0] == "中" else (t or "").split() or [""]) for t in texts]
    errors = []
    for i, j, near in pairs:
        exact = sum((bags[i] & bags[j]).values()) / sum((bags[i] | bags[j]).values())
        assert near == exact if exact in (0, 1) else abs(near - exact) < 0.12
        errors.append(near - exact)
    assert abs(np.mean(errors)) < 0.01
    digests = {row.doc_id: row.text_sha256 for row in rows.collect()}
    assert digests[3] == hashlib.sha256(texts[3].encode()).hexdigest() and digests[15] == digests[16]
    assert weighted_samples.fingerprints(docs.where("doc_id < 0")).count() == 0


def test_repeated_and_null_ids_keep_their_records(spark, monkeypatch):
    monkeypatch.setattr(token_records, "PORTION_BYTES", 2000)
    rows = [(2, "two words"), (None, "no id"), (2, "again"), (1, "word " * 2000), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    got = token_records.read_records(token_records.write_records(docs, path, 2)).collect()
    assert Counter(row.doc_id for row in got) == Counter([2, 2, 1, None, None])
    assert [len(row.ids) for row in got if row.doc_id == 1] == [2001]
    starts = sorted((row.start, len(row.ids)) for row in got)
    assert all(a + n == b for (a, n), (b, _) in zip(starts, starts[1:])) and starts[0][0] == 0
