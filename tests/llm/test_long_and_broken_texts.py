"""Very long, repetitive and broken texts, which must take no more than seconds, and short ones.  All are made up."""

import random

import numpy as np
import pytest

from spendflow.llm import html_text, line_frequency, string_tiling


def plain_tiles(a, b, shortest):
    """Greedy string tiling by comparing every pair of places."""
    free, result = [[True] * len(a), [True] * len(b)], []
    while True:
        found = []
        for y in range(len(b)):
            for x in range(len(a)):
                n = 0
                while x + n < len(a) and y + n < len(b) and a[x + n] == b[y + n] and free[0][x + n] and free[1][y + n]:
                    n += 1
                found.append((-n, y, x))
        longest = -min(found, default=(0,))[0]
        if longest < shortest:
            return result
        for n, y, x in sorted(found):
            if -n == longest and all(free[0][x : x + longest]) and all(free[1][y : y + longest]):
                free[0][x : x + longest] = free[1][y : y + longest] = [False] * longest
                result.append((x, y, longest))


def test_tiles_match_brute_force():
    draw = random.Random(3)
    for _ in range(300):
        kinds = draw.choice((1, 2, 4))
        a, b = ([draw.randrange(kinds) for _ in range(draw.randrange(1, 25))] for _ in range(2))
        shortest = draw.choice((1, 2, 5))
        assert string_tiling.tiles(np.array(a, np.uint64), np.array(b, np.uint64), shortest) == plain_tiles(a, b, shortest)


def test_tiles_of_a_million_equal_words():
    words = np.ones(1_000_000, np.uint64)
    assert string_tiling.tiles(words, words[:40], 5) == [(0, 0, 40)]
    assert string_tiling.tiles(words, words, 5) == [(0, 0, 1_000_000)]


def test_short_items_and_scripts_without_spaces(spark):
    items = [(1, "Yes, sir"), (2, "山川草木皆有其名字也是如此"), (3, "ภาษาไทยไม่มีช่องว่าง"), (4, "!?")]
    rows = [(1, "yes sir!"), (2, "And then they said yes sir to all of it"), (3, "前文在此" + items[1][1] + "后文"),
            (4, "其名字也是如此山川草木皆有"), (5, "山川"), (6, "คำนำ" + items[2][1]), (7, "!?"), (7, "yes sir")]
    found = string_tiling.find_items(spark.createDataFrame(rows, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 1), (3, 2), (4, 2), (6, 3), (7, 1)]


def test_measures_of_a_million_repeated_words(spark):
    rows = [(1, "s", "ab cd " * 500_000), (2, "s", "a b c d e a b c x a b c"), (3, "s", "x\n" * 200_000 + "own line")]
    rows += [(i, "s", "x") for i in range(4, 20)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.doc_id: r for r in line_frequency.quality(docs).collect()}
    assert (got[1].n_words, got[1].n_repeat_words) == (1_000_000, 1_000_000) and got[2].n_repeat_words == 9
    assert (got[3].text, got[3].lost_words, got[3].n_dup_lines) == ("own line", 200_000, 199_999)


@pytest.mark.parametrize("page, texts", [
    ("<p>in<a " + "<a " * 350_000, ["in"]),
    ('<p>in<a x="' + '<a x="' * 170_000, ["in"]),
    ("<div>" * 200_000 + "in" + "</span>" * 100_000, ["in"]),
    ("<p>in&#" + "0" * 9000 + "65;&#" + "9" * 9000 + ";", ["inA�"]),
    ("<p title=it's>in<p>it's", ["in", "it's"]),
    ("in<!--" * 100_000, ["in"]),
])
def test_blocks_of_broken_pages(page, texts):
    assert [text for _, text, _ in html_text.blocks(page)] == texts


def test_long_pages_are_read_beside_short_ones():
    model = html_text.BlockLabeller()
    draw = np.random.default_rng(1)
    model.weights["out"] = draw.normal(size=model.weights["out"].shape).astype(np.float32)
    pages = [draw.normal(size=(n, html_text.INPUT_SIZE)).astype(np.float32) for n in (3, 9_000, 0, 7, 5)]
    together = model.label(pages)
    for page, own in zip(pages, together):
        assert len(own) == len(page) and (own != model.label([page])[0]).sum() <= len(page) / 1000
