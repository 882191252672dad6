"""Each operator against a plain restatement of its result, on small made-up rows with odd ones among them."""

import json
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

import corpus_pipeline
from spendflow.llm import (
    byte_bpe, html_text, line_frequency, sentence_spans, simhash, string_tiling, suffix_array, token_records, toxicity,
    url_filter,
)

DRAW = random.Random(5)
WORDS = [a + b for a in ("the", "on", "er", "le", "ción", "sch", "A", "x.") for b in ("", "at", "ing", "é", "ion.", "s,")]


def text(n):
    return "".join(DRAW.choice(WORDS) + DRAW.choice(("  " if i % 17 == 0 else " ", " ", " ", "\n")) for i in range(n))


SHARED = text(80)
TEXTS = [None, "", " \n\t ", "one", "One one", SHARED, SHARED, "before. " + SHARED, SHARED + " after", "a" * 400, "ab " * 200,
         text(5000), *(text(DRAW.randrange(200)) for _ in range(25)), SHARED[:300] + text(40), "<|endoftext|> 中文 👩‍👧 \x1c z"]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with a clashing extra column, spread over partitions."""
    rows = [(i, t, "en", f"s{i % 2}", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, key long").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("doc_id < 0")


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_repeated_strings_match_brute_force(docs):
    first = {}
    for i, t in enumerate(TEXTS):
        data = (t or "").encode()
        for at in range(len(data) - 49):
            first.setdefault(data[at : at + 50], i)
    got = by_id(suffix_array.remove_repeats(docs))
    assert set(got) == set(range(len(TEXTS)))
    for i, t in enumerate(TEXTS):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 49):
            if first[data[at : at + 50]] < i:
                gone[at : at + 50] = True
        assert bytes(got[i].kept) == bytes(np.frombuffer(data, np.uint8)[~gone])
        assert (got[i].n_bytes, got[i].n_removed) == (len(data), gone.sum())


def test_simhash_groups_match_brute_force(docs):
    def fingerprint(t):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower())
        if not words:
            return 0
        grams = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
        ones = Counter(b for g in grams for b in range(64) if xxh64_intdigest(g, 42) >> b & 1)
        return sum(1 << b for b in range(64) if 2 * ones[b] > len(grams))

    prints = [fingerprint(t) for t in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    got = by_id(simhash.near_duplicates(docs, words=4, bits=4))
    assert [got[i].fingerprint % 2**64 for i in range(len(TEXTS))] == prints
    assert [got[i].component_id for i in range(len(TEXTS))] == group


def test_one_row_of_each_id_is_left_without_near_duplicates(spark):
    one, other = text(90), text(90)
    rows = [(1, one), (1, one), (2, one), (3, other), (3, other), (None, text(90)), (None, text(90))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((row.doc_id or 0, row.text) for row in got) == sorted([(1, one), (3, other), (0, rows[5][1]), (0, rows[6][1])])


def test_close_fingerprints_always_share_a_cell():
    draw = np.random.default_rng(1)
    a = draw.integers(0, 2**63, 300).astype(np.uint64)
    b = a.copy()
    for row in range(300):
        for bit in draw.choice(64, 4, replace=False):
            b[row] ^= np.uint64(1) << np.uint64(bit)
    cells = [set(zip(*(c.tolist() for c in simhash.grid_cells(side, 1)))) for side in (a, b)]
    assert {row for row, _ in cells[0] & cells[1]} == set(range(300))


def test_text_measures_match_brute_force(docs):
    got = by_id(line_frequency.quality(docs))
    for i, t in enumerate(TEXTS):
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        lines = [line for line in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = list(zip(words, words[1:], words[2:]))
        times = Counter(windows)
        repeated = {k for at, w in enumerate(windows) if times[w] > 1 for k in (at, at + 1, at + 2)}
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_lines_that_a_source_repeats_deplete_a_document(spark):
    line = "share this page with friends"
    rows = [(i, "s", "\n".join([line] * (i == 0) + [text(30).replace("\n", " "), line])) for i in range(20)]
    rows.append((20, "s", "\n".join([line] * 12)))
    rows += [(i, "other", line) for i in range(21, 25)]
    got = by_id(line_frequency.judge_lines(spark.createDataFrame(rows, "doc_id long, source string, text string")))
    assert set(got) == set(range(21)) and got[20].lost_words == 60 and got[0].lost_words == 10


def test_a_line_is_frequent_in_a_source_of_any_size(spark):
    rows = [(i, "large", "share this page" if i < 11 else f"own {chr(97 + i % 26) * (i // 26 + 1)}") for i in range(1200)]
    got = by_id(line_frequency.judge_lines(spark.createDataFrame(rows, "doc_id long, source string, text string")))
    assert set(got) == set(range(11))


def test_frequent_lines_are_cut_from_texts(spark):
    line = "Share this 1 page"
    own = [" ".join(chr(97 + i) + str(k) for k in range(60)) for i in range(12)]
    rows = [(i, "s", f"{line}\n{own[i]}\n\n  {line.upper()}\t\nend {own[i][:1]}") for i in range(12)]
    rows += [(12, "s", own[0] + "\n" + "\n".join([line] * 20)), (13, "other", line), (14, "s", None), (15, "s", line)]
    got = by_id(line_frequency.quality(spark.createDataFrame(rows, "doc_id long, source string, text string")))
    assert [got[i].text for i in range(16)] == [*(f"{own[i]}\n\nend {own[i][:1]}" for i in range(12)), own[0], line, None, ""]
    assert all(row.n_words - row.lost_words == len((row.text or "").split()) for row in got.values())
    assert [i for i in got if got[i].kept] == [i for i in got if i < 12]


def test_byte_bpe_equals_the_library_and_decodes_back(docs):
    import tiktoken

    path = byte_bpe.default_vocabulary()
    library = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    got = by_id(byte_bpe.decode(byte_bpe.encode(docs, path), path))
    for i, t in enumerate(TEXTS):
        assert got[i].ids == library.encode_ordinary(t or "") and bytes(got[i].content) == (t or "").encode()


def test_token_records_round_trip(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    files = token_records.write_records(docs, path, 2)
    got = by_id(token_records.read_records(files))
    sums = by_id(token_records.checksums(token_records.read_records(files)))
    start = 0
    for i, t in enumerate(TEXTS):
        ids = library.encode(t or "", add_special_tokens=False).ids + [2]
        assert (got[i].start, got[i].ids) == (start, ids)
        assert sums[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_words_are_encoded_once_and_as_the_library_does():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        settings = file.read()
    encoder = token_records.WordEncoder(settings, 2)
    encoder.encode(pa.chunked_array([["Tree tree, (TREE) tree. tree's", "Bäume, BÄUME"], ["tree\tbäume"]]))
    assert len(encoder.counts) == 1 + len(["tree", ",", "(", ")", ".", "'s", "bäume"])

    # Odd characters and names of special tokens, made up for the test.
    texts = [None, "", " \r\n", "<|endoftext|>A<|startoftext|>", "IT'S 's'S don'T 12a3", "İI ŉ ſß ẞ × ÷ ΑΣ", "e\u0301 \u0301x A\u030a",
             "x\x1cy\x00z\x85q\xa0\u3000", "한국어 中文 😀", *(f"a{chr(c)}B{chr(c)}'s" for c in range(1, 0x400))]
    plain = json.loads(settings)
    own = plain | {"added_tokens": [*plain["added_tokens"], {
        "id": 49408, "content": "B", "single_word": False, "lstrip": False, "rstrip": False, "normalized": False, "special": False}]}
    for version in (plain, own, plain | {"normalizer": {"type": "Lowercase"}}):
        library = Tokenizer.from_str(json.dumps(version))
        library.encode_special_tokens = True
        ids, counts = token_records.WordEncoder(json.dumps(version), 2).encode(pa.chunked_array([texts]))
        for text, found in zip(texts, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
            assert found.tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 2], text


def test_checksum_is_crc32c():
    masked = int(token_records.Crc32c().of(np.frombuffer(b"123456789", np.uint8), np.array([0, 9]))[0])
    value = (masked - 0xA282EAD8) % 2**32
    assert (value >> 17 | value << 15) % 2**32 == 0xE3069283


def test_string_tiling_finds_reordered_passages(spark):
    item = " ".join(f"w{i}" for i in range(40))
    words = item.split()
    rows = [(0, "x y " + item.upper() + "!"), (1, " ".join(words[20:] + ["or"] + words[:20])), (2, " ".join(words[:20])),
            (3, " ".join(reversed(words))), (4, None), (5, ""), (6, text(3000))]
    found = string_tiling.find_items(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(7, item), (8, "too short"), (9, None), (7, item)], "item_id long, text string"))
    got = by_id(found)
    assert set(got) == {0, 1} and got[0].coverage == got[1].coverage == 1 and len(got[1].tiles) == 2


def test_sentences_of_repeated_passages_go(spark):
    passage = "This is the first sentence here. Then comes a second one with words. And the third one ends it. "
    rows = [(1, passage), (2, "Own start of two. " + passage + "Own end."), (3, "Er. Of. The. "), (4, "Er. Of. The. "),
            (5, None), (6, "")]
    got = by_id(sentence_spans.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [got[i].text for i in range(1, 7)] == [
        passage, "Own start of two. Own end.", "Er. Of. The. ", "Er. Of. The. ", "", ""]


def test_repeated_passages_of_short_sentences_go_whole(spark):
    short = "".join(f"Word {i} here. " for i in range(8))
    tail = "This long sentence has quite a few more words than any other. " * 2 + "So it is said. Yes. No. Maybe. Well. "
    rows = [(1, short + "End of one."), (2, "Start of two. " + short + "End of two."),
            (3, tail + "End of three."), (4, "Start of four. " + tail + "End of four."), (5, "\n\n" + short.replace("Word", "Part"))]
    got = by_id(sentence_spans.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [got[i].text for i in range(1, 6)] == [
        rows[0][1], "Start of two. End of two.", rows[2][1], "Start of four. End of four.", rows[4][1]]


def test_passages_are_found_whatever_white_space_they_hold(spark):
    passage = ["This is the first sentence here.", "Then comes a second one with words.", "And the third one ends it."]
    rows = [(1, " ".join(passage)), (2, "Own start.\n" + " ".join(passage) + "\nOwn end."),
            (3, "Third start. " + "\n\n".join(passage).replace("second one", "second\tone") + "  Third end.")]
    got = by_id(sentence_spans.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [got[i].text for i in (1, 2, 3)] == [rows[0][1], "Own start.\nOwn end.", "Third start. Third end."]


def test_url_rules_and_block_list(spark):
    urls = ["http://a.Example.ORG/es/1?x", "http://org/en/1", "http://example.org/en/12#t", "ftp://x.com/de/", "http://x.com/fr",
            "https://www.spam.net/a", "http://notspam.net/a", None, "no url", "http://spam.net"]
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules, ["spam.net"]).collect()}
    assert got[0] == ("a.example.org", "/es/1", "example.org/es/", "block") and got[1][2:] == ("org/", "allow")
    assert [got[i][3] for i in range(2, 10)] == ["block", "block", "allow", "block", "allow", "allow", "allow", "block"]
    assert got[7][:2] == got[8][:2] == ("", "")


def test_toxicity_on_held_out_texts(spark):
    """Made-up insults among made-up words."""
    rows = [(i, text(60) + ("you zorgish blemfop " if i % 3 == 0 else "") + text(60)) for i in range(300)]
    docs = spark.createDataFrame([*rows, (998, None), (999, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, toxic int")
    got = by_id(toxicity.score(docs, toxicity.train(docs, labels)))
    held_out = [(got[i].toxicity >= 0.5) == (i % 3 == 0) for i in range(200, 300)]
    assert np.mean(held_out) > 0.95 and 0 <= got[998].toxicity == got[999].toxicity <= 1


def test_page_text(spark):
    page = ("<html><title>T</title><nav><ul><li><a href=/>Home page</a></ul></nav><article><h1>Head &amp; line</h1>"
            "<p>First  <b>bold</b>\n words of the story that goes on.<p>Second part of it all.</article>"
            "<div class=comments><p>Nice story, thanks for that</p></div><footer>&copy; us all</footer>")
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", ""), (4, "w", "<p")],
                                  "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract(pages, html_text.train(pages, examples=600)).collect()}
    assert got[1] == "Head & line\nFirst bold words of the story that goes on.\nSecond part of it all."
    assert got[2] == got[3] == ""


def test_empty_tables(nothing):
    path = byte_bpe.default_vocabulary()
    assert suffix_array.remove_repeats(nothing).count() == simhash.near_duplicates(nothing).count() == 0
    assert byte_bpe.encode(nothing, path).count() == line_frequency.quality(nothing).count() == 0
    assert sentence_spans.remove_repeated_spans(nothing).count() == 0
    items = nothing.select(nothing.doc_id.alias("item_id"), "text")
    assert string_tiling.find_items(nothing, items).count() == 0
    records = token_records.write_records(nothing, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2)
    assert token_records.read_records(records).count() == 0


def test_sorted_suffixes_take_five_bytes_each_and_find_first_holders(monkeypatch):
    """Made-up pieces of few letters, so that many windows repeat."""
    written = []
    write = suffix_array.ColumnFiles.write
    monkeypatch.setattr(suffix_array.ColumnFiles, "write", lambda self, *columns: (
        written.append(sum(column.nbytes for column in columns) / len(columns[0])), write(self, *columns)))
    passages = ["ab" * 40, "abcd" * 20, "b" * 60, "xy" + "ab" * 30 + "z", "ab" * 40]
    docs = np.array([7, 3, 5, 4, 2])
    lengths = np.array([len(text) for text in passages])
    letters = np.frombuffer("".join(passages).encode(), np.uint8)
    got = suffix_array.first_holders(letters, np.cumsum(lengths) - lengths, lengths, docs)
    windows = [(text[at : at + 50], doc) for text, doc in zip(passages, docs) for at in range(len(text) - 49)]
    assert got.tolist() == [min(doc for other, doc in windows if other == window) for window, _ in windows]
    assert max(written) <= 5
