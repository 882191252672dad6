"""Main text of web pages, chosen block by block by a recurrent network.

A page is cut into leaf blocks, the stretches of text between block-level
tags.  Each block becomes a vector of its tag path (the names, classes and ids
of the elements around it) and of its hashed words.  A bidirectional LSTM reads
all blocks of the page in order and tells which belong to the article, so each
decision can depend on the whole page.  The network is small, runs on numpy and
is trained on pages laid out by ``example_page`` with known labels.
"""

from __future__ import annotations

import html
import random
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Attributes up to the end of their tag.  Quotes count only after an equals sign.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+"""
#: Markup.  What is left open ends with the page, so nothing is read twice.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|template|noscript|svg|title|textarea|select|iframe|object)\b{ATTRIBUTES}(?:>|\Z).*?(?:</\1\s*+>|\Z)"
    rf"|<([/!?]?)([a-zA-Z][\w:-]*+)({ATTRIBUTES})(?:>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)",
    re.S | re.I,
)
#: Numbered character references; eight digits are more than any character has.
NUMBERED = re.compile(r"&#0*([0-9]{1,8})[0-9]*+")
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
WORD = re.compile(r"[a-z]+")
#: Elements within a line of text; all others begin a new block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr img".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open one of the same group.
SIBLINGS = {"li": {"li"}, "p": {"p"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
PATH_SIZE, WORD_SIZE, HIDDEN = 192, 32, 24
INPUT_SIZE = PATH_SIZE + WORD_SIZE + 3
PAGES_AT_ONCE = 128
#: Blocks that the network reads together, filled-up places included; a longer page is read alone.
BLOCKS_AT_ONCE = 1 << 16


class Path(NamedTuple):
    """Names, classes and ids of the elements around a block: their slots as bits, and the innermost name."""

    slots: int = 0
    leaf: str = ""


@lru_cache(maxsize=1 << 14)
def name_slots(name: str) -> int:
    """Two slots for each name in a path."""
    code = zlib.crc32(name.encode())
    return 1 << code % PATH_SIZE | 1 << (code >> 12) % PATH_SIZE


def blocks(page: str | None) -> Iterator[tuple[Path, str, float]]:
    """Path, text and share of linked text of every leaf block with text.

    Character references are decoded and white space becomes one space.
    Comments, scripts, styles and other unseen parts are left out, and so is a
    tag that the page's end cuts off.  Time grows with the page's length, however
    deep or broken its markup is.
    """
    page = page or ""
    open_tags: list[tuple[str, Path]] = [("", Path())]
    times_open: Counter[str] = Counter()
    held: list[str] = []
    linked = place = 0

    def close() -> str:
        name = open_tags.pop()[0]
        times_open[name] -= 1
        return name

    def finish() -> Iterator[tuple[Path, str, float]]:
        text = "".join(held)
        if "&#" in text:
            text = NUMBERED.sub(r"&#\1", text)  # Python refuses very long numbers
        text = " ".join(html.unescape(text).split())
        if text:
            yield open_tags[-1][1], text, min(1.0, linked / len(text))

    for token in TOKEN.finditer(page):
        text = page[place : token.start()]
        held.append(text)
        linked += len(text) if any(tag == "a" for tag, _ in open_tags[-4:]) else 0
        place = token.end()
        name = (token[3] or "").lower()
        if not name or token[2] in ("!", "?"):
            continue
        if name not in INLINE:
            yield from finish()
            held, linked = [], 0
        if token[2] == "/":
            while times_open[name] and close() != name:
                pass
            continue
        if name in VOID or token[4].endswith("/"):
            continue
        if name not in INLINE:
            while open_tags[-1][0] in INLINE:  # left open by mistake
                close()
        if open_tags[-1][0] in SIBLINGS.get(name, ()):
            close()
        slots, leaf = open_tags[-1][1].slots | name_slots(name), name
        for found in NAMES.findall(token[4]):
            for word in WORD.findall("".join(found).lower()):
                leaf = "." + word
                slots |= name_slots(leaf)
        open_tags.append((name, Path(slots, leaf)))
        times_open[name] += 1
    held.append(page[place:])
    yield from finish()


@lru_cache(maxsize=1 << 14)
def path_vector(path: Path) -> np.ndarray:
    """The path's slots, and one for its innermost name."""
    vector = np.array([path.slots >> slot & 1 for slot in range(PATH_SIZE)], np.float32)
    if path.leaf:
        vector[zlib.crc32(b"leaf " + path.leaf.encode()) % PATH_SIZE] += 0.5
    return vector


def vector(path: Path, text: str, linked: float) -> np.ndarray:
    """Network input of a block."""
    words = text.encode().split()
    slots = np.bincount([zlib.crc32(word) % WORD_SIZE for word in words], minlength=WORD_SIZE) / len(words)
    return np.concatenate((path_vector(path), slots, (linked, np.log1p(len(words)) / 5, text[-1] in ".!?")), dtype=np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with one output per block."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.weights = {"out": np.zeros(2 * HIDDEN + 1, np.float32)}
        for way in ("forward", "backward"):
            matrix = draw.normal(0, 0.15, (INPUT_SIZE + HIDDEN + 1, 4 * HIDDEN)).astype(np.float32)
            matrix[-1] = np.repeat((0, 1, 0, 0), HIDDEN)  # remember at first
            self.weights[way] = matrix

    def pass_over(self, way: str, inputs: np.ndarray, steps: list | None = None) -> np.ndarray:
        """Hidden states (time, page, unit) of one direction; ``steps`` collects what the gradient needs."""
        matrix = self.weights[way]
        time, pages, _ = inputs.shape
        ready = inputs.reshape(-1, INPUT_SIZE) @ matrix[:INPUT_SIZE] + matrix[-1]
        ready = ready.reshape(time, pages, -1)
        hidden = cell = np.zeros((pages, HIDDEN), np.float32)
        states = np.empty((time, pages, HIDDEN), np.float32)
        for t in range(time):
            gates = ready[t] + hidden @ matrix[INPUT_SIZE:-1]
            opened = sigmoid(gates[:, : 3 * HIDDEN])
            let_in, keep, let_out = np.split(opened, 3, axis=1)
            fresh = np.tanh(gates[:, 3 * HIDDEN :])
            before, last = cell, hidden
            cell = keep * cell + let_in * fresh
            bent = np.tanh(cell)
            hidden = states[t] = let_out * bent
            if steps is not None:
                steps.append((last, before, let_in, keep, let_out, fresh, bent))
        return states

    def read(self, pages: list[np.ndarray], steps: dict | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log odds (time, page), their inputs and the hidden states of padded pages.

        Backward, each page starts at its own last block.
        """
        lengths = np.array([len(page) for page in pages])
        inputs = np.zeros((2, max(1, int(lengths.max(initial=0))), len(pages), INPUT_SIZE), np.float32)
        for k, page in enumerate(pages):
            inputs[0, : len(page), k] = page
            inputs[1, : len(page), k] = page[::-1]
        forward, backward = (
            self.pass_over(way, inputs[k], None if steps is None else steps.setdefault(way, []))
            for k, way in enumerate(("forward", "backward"))
        )
        turned = np.zeros_like(backward)
        for k, n in enumerate(lengths):
            turned[:n, k] = backward[:n, k][::-1]
        states = np.concatenate((forward, turned), axis=2)
        return states @ self.weights["out"][:-1] + self.weights["out"][-1], inputs, states

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, which of its blocks belong to the article."""
        result: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted(range(len(pages)), key=lambda k: len(pages[k]))
        while order:
            longest = len(pages[order[-1]])
            at_once = max(1, min(PAGES_AT_ONCE, BLOCKS_AT_ONCE // max(1, longest)))
            part, order = order[-at_once:], order[:-at_once]
            odds, _, _ = self.read([pages[k] for k in part])
            for column, k in enumerate(part):
                result[k] = odds[: len(pages[k]), column] > 0
        return result

    def slopes(self, pages: list[np.ndarray], labels: list[np.ndarray]) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss per block and its gradient."""
        steps: dict[str, list] = {}
        odds, inputs, states = self.read(pages, steps)
        wanted, real = np.zeros_like(odds), np.zeros_like(odds)
        for k, own in enumerate(labels):
            wanted[: len(own), k], real[: len(own), k] = own, 1
        guess = sigmoid(odds)
        loss = -(real * np.log(np.where(wanted > 0, guess, 1 - guess) + 1e-9)).sum() / real.sum()
        error = (guess - wanted) * real / real.sum()
        slopes = {"out": np.append((states * error[..., None]).sum((0, 1)), error.sum()).astype(np.float32)}
        pushed = error[..., None] * self.weights["out"][:-1]
        turned = np.zeros_like(pushed[..., HIDDEN:])
        for k, own in enumerate(labels):
            turned[: len(own), k] = pushed[: len(own), k, HIDDEN:][::-1]
        for k, (way, push) in enumerate((("forward", pushed[..., :HIDDEN]), ("backward", turned))):
            matrix, time = self.weights[way], len(push)
            pulls = np.empty((time, len(pages), 4 * HIDDEN), np.float32)
            to_hidden = to_cell = np.zeros((len(pages), HIDDEN), np.float32)
            for t in range(time - 1, -1, -1):
                _, before, let_in, keep, let_out, fresh, bent = steps[way][t]
                hidden = push[t] + to_hidden
                cell = to_cell + hidden * let_out * (1 - bent**2)
                gates = pulls[t] = np.concatenate((
                    cell * fresh * let_in * (1 - let_in), cell * before * keep * (1 - keep),
                    hidden * bent * let_out * (1 - let_out), cell * let_in * (1 - fresh**2)), axis=1)
                to_hidden, to_cell = gates @ matrix[INPUT_SIZE:-1].T, cell * keep
            flat, lasts = pulls.reshape(-1, 4 * HIDDEN), np.concatenate([step[0] for step in steps[way]])
            slopes[way] = np.concatenate((
                inputs[k].reshape(-1, INPUT_SIZE).T @ flat, lasts.T @ flat, flat.sum(0, keepdims=True)))
        return float(loss), slopes

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], rounds: int = 20, seed: int = 7) -> float:
        """Train by Adam on shuffled batches until the mean loss is small; returns that loss."""
        draw, step, losses = np.random.default_rng(seed), 0, [0.0]
        moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in self.weights.items()}
        for _ in range(rounds):
            losses = []
            for part in np.array_split(draw.permutation(len(pages)), max(1, len(pages) // 32)):
                loss, slopes = self.slopes([pages[k] for k in part], [labels[k] for k in part])
                losses.append(loss)
                step += 1
                for name, slope in slopes.items():
                    slope = np.clip(slope, -1, 1)
                    first, second = moments[name]
                    first += 0.1 * (slope - first)
                    second += 0.001 * (slope**2 - second)
                    self.weights[name] -= 0.01 * (first / (1 - 0.9**step)) / (
                        np.sqrt(second / (1 - 0.999**step)) + 1e-8)
            if np.mean(losses) < 0.001:
                break
        return float(np.mean(losses))


#: Classes and ids that sites give to the parts of a page.
LAYOUT = {
    "article": ("article", "main", "div.content", "div.post", "div.entry", "section.article", "div.story", "div.text"),
    "menu": ("nav", "div.menu", "div.nav", "ul.menu", "div.navigation", "div.breadcrumb", "nav.main"),
    "header": ("header", "div.header", "div.banner", "div.masthead", "div.top"),
    "footer": ("footer", "div.footer", "div.bottom", "div.copyright"),
    "side": ("aside", "div.sidebar", "div.related", "aside.widget", "div.recommended", "div.share", "div.social"),
    "notice": ("div.notice", "div.cookie", "div.consent", "div.alert", "div.newsletter", "div.popup", "div.subscribe"),
    "advert": ("div.ad", "div.ads", "div.advert", "div.sponsor", "aside.ad", "div.promo", "div.banner", "p.ad"),
    "form": ("form", "form.search", "div.login", "form.contact"),
    "comments": ("div.comments", "section.comments", "div.comment", "ol.comments", "div.replies", "div.discussion"),
}


def example_page(draw: random.Random, texts: list[str]) -> tuple[str, str]:
    """A page in a random layout and the text of its article, made of the given texts.

    Any part may be missing, and every kind of text may stand in any part, so
    place and markup tell the parts apart, not their wording.
    """
    def text(words: int) -> str:
        own = draw.choice(texts).split()
        first = draw.randrange(max(1, len(own) - words))
        return html.escape(" ".join(own[first : first + draw.randint(1, words)]) or "text")

    def wrap(kind: str, inner: str) -> str:
        name, _, label = draw.choice(LAYOUT[kind]).partition(".")
        return f'<{name}{f""" {draw.choice(("class", "id"))}="{label}" """ if label else ""}>{inner}</{name}>'

    def other(kind: str) -> str:
        if kind in ("menu", "footer", "side", "header") and draw.random() < 0.7:
            items = "".join(f'<li><a href="/x">{text(3)}</a></li>' for _ in range(draw.randint(1, 8)))
            return wrap(kind, f"<ul>{items}</ul>")
        if kind == "form":
            return wrap(kind, f"<label>{text(3)}</label><input name=q><button>{text(2)}</button>")
        inner = text(30)
        if draw.random() < 0.6:
            inner = "".join(f"<p>{text(40)}</p>" for _ in range(draw.randint(1, 4)))
        return wrap(kind, f"<h3>{text(3)}</h3>{inner}" if draw.random() < 0.3 else inner)

    article: list[str] = []

    def own(form: str, words: int) -> str:
        article.append(text(words))
        return form.format(article[-1])

    inner = own("<h1>{}</h1>", 10) if draw.random() < 0.8 else ""
    for _ in range(draw.choice((1, 1, 2, 3, 5, 8, 14, 25))):
        inner += own(draw.choice(("<p>{}</p>",) * 6 + ("<p><b>{}<br>", "<h2>{}</h2>", "<p><a href='/y'>{}</a></p>",
                                  "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>", "<div>{}</div>",
                                  "<table><tr><td>{}</td></tr></table>", "<pre>{}</pre>")), draw.choice((3, 20, 80)))
        if draw.random() < 0.08:
            inner += other(draw.choice(("advert", "side", "notice", "form")))
    if draw.random() < 0.1:
        inner += other("comments")
    before = [other(k) for k in ("header", "menu", "notice", "advert", "form", "side") if draw.random() < 0.4]
    after = [other(k) for k in ("comments", "side", "advert", "notice", "form", "menu") if draw.random() < 0.3]
    draw.shuffle(before)
    draw.shuffle(after)
    last = [other("footer")] if draw.random() < 0.8 else []
    body = "".join((*before, wrap("article", inner), *after, *last))
    return f"<html><body>{body}</body></html>", "\n".join(" ".join(html.unescape(part).split()) for part in article)


def train(pages: DataFrame, examples: int = 1000, sample: int = 200, seed: int = 7) -> BlockLabeller:
    """Train a labeller on ``examples`` laid-out pages.

    Their words come from the first 20,000 characters of ``sample`` of the
    given pages, which bounds what the fit holds.  The choice depends on the ids
    alone, so no other page's text is moved.
    """
    chosen = pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(sample).distinct()
    start = F.min(F.substring("html", 1, 20_000)).alias("html")
    rows = pages.join(F.broadcast(chosen), "page_id").groupBy("page_id").agg(start).orderBy("page_id").collect()
    texts = [text for row in rows for _, text, _ in blocks(row.html)] or ["text"]
    draw, vectors, labels = random.Random(seed), [], []
    for _ in range(examples):
        page, article = example_page(draw, texts)
        left, own, found = article.split("\n"), [], []
        for path, text, linked in blocks(page):
            found.append(vector(path, text, linked))
            own.append(bool(left) and text == left[0])
            if own[-1]:
                left.pop(0)
        vectors.append(np.array(found))
        labels.append(np.array(own))
    model = BlockLabeller(seed)
    model.fit(vectors, labels, seed=seed)
    return model


def extract(pages: DataFrame, model: BlockLabeller) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the article of every whole page.

    Blocks stand in page order, one a line.  A null or empty page, and one
    without an article, has an empty text.  Rows that repeat an id are read one
    by one.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, PAGES_AT_ONCE):
                batch = whole.slice(first, PAGES_AT_ONCE)
                parts = [list(blocks(page)) for page in batch.column("html").to_pylist()]
                vectors = [np.array([vector(*block) for block in page], np.float32).reshape(-1, INPUT_SIZE) for page in parts]
                texts = ["\n".join(text for (_, text, _), own in zip(page, chosen) if own)
                         for page, chosen in zip(parts, shared.value.label(vectors))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    source = pages.select("page_id", "url", "html")
    schema = T.StructType([source.schema["page_id"], source.schema["url"], T.StructField("text", T.StringType())])
    return source.mapInArrow(run, schema)
