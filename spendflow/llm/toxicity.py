"""Toxicity scores from a linear model on character n-grams.

The model follows the naive-Bayes-weighted linear classifier: each hashed
n-gram's share of a text is scaled by the log ratio of how often toxic and
clean texts contain it, and logistic regression is fitted on the scaled
shares.  Fitting takes a bounded sample of labelled texts; scoring is one
table look-up per n-gram and covers every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_BITS = 18
GRAM_LENGTHS = (3, 4, 5)
BLOCK = 1 << 18


def gram_slots(text: str | None) -> Iterator[np.ndarray]:
    """Table slots of all character n-grams of the lower-cased text, block by block.

    The text counts as if a space stood at both ends.
    """
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "replace"), np.uint32)
    longest = max(GRAM_LENGTHS)
    for first in range(0, len(codes), BLOCK):
        block = codes[first : first + BLOCK + longest - 1].astype(np.uint64)
        last_block = first + BLOCK >= len(codes)
        gram = block
        for length in range(2, longest + 1):
            gram = gram[:-1] * np.uint64(0x100000001B3) + block[length - 1 :]
            if length in GRAM_LENGTHS:
                own = gram if last_block else gram[:BLOCK]
                mixed = (own ^ (own >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15 + 2 * length)
                yield (mixed >> np.uint64(64 - TABLE_BITS)).astype(np.int32)


@dataclass
class Model:
    """Weight of each table slot and the intercept of the log odds."""

    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic."""
        total, n = 0.0, 0
        for slots in gram_slots(text):
            total += float(self.weights[slots].sum(dtype=np.float64))
            n += len(slots)
        odds = self.intercept + (total / n if n else 0.0)
        return float(1 / (1 + np.exp(-np.clip(odds, -500, 500))))


def fit(texts: list[str | None], toxic: np.ndarray, steps: int = 150, smoothing: float = 1.0,
        penalty: float = 1e-3) -> Model:
    """Fit the model on texts and their labels (0 or 1).

    With labels of one kind only, all texts get that label's smoothed share.
    """
    toxic = np.asarray(toxic, np.float64)
    size = 1 << TABLE_BITS
    share = (toxic.sum() + smoothing) / (len(toxic) + 2 * smoothing)
    if len(np.unique(toxic)) < 2:
        return Model(np.zeros(size, np.float32), float(np.log(share / (1 - share))))
    rows = []
    holds = np.full((2, size), smoothing)
    for text, label in zip(texts, toxic):
        slots, counts = np.unique(np.concatenate(list(gram_slots(text)) or [np.zeros(0, np.int32)]), return_counts=True)
        rows.append((slots, (counts / max(1, counts.sum())).astype(np.float32)))
        holds[int(label), slots] += 1
    clean, bad = holds[0] / (np.sum(toxic == 0) + 2 * smoothing), holds[1] / (toxic.sum() + 2 * smoothing)
    ratio = np.log(bad / clean)
    # Slots whose ratio says next to nothing would only add noise and memory.
    ratio[np.abs(ratio) < 0.5] = 0
    kept = [(slots[ratio[slots] != 0], values[ratio[slots] != 0]) for slots, values in rows]
    column = np.concatenate([slots for slots, _ in kept])
    row = np.repeat(np.arange(len(kept)), [len(slots) for slots, _ in kept])
    value = np.concatenate([values for _, values in kept]) * ratio[column]
    value = value.astype(np.float32)
    scale = 1 / max(1e-9, float(np.sqrt(np.bincount(row, value**2, len(kept)).mean())))
    value *= scale
    weights, intercept = np.zeros(size), float(np.log(share / (1 - share)))
    balance = np.where(toxic == 1, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
    moment, spread, step = np.zeros(size + 1), np.zeros(size + 1), 0.05
    for k in range(1, steps + 1):
        odds = np.bincount(row, value * weights[column], len(kept)) + intercept
        error = balance * (1 / (1 + np.exp(-np.clip(odds, -50, 50))) - toxic) / len(kept)
        slope = np.append(np.bincount(column, value * error[row], size) + penalty * weights / len(kept), error.sum())
        moment = 0.9 * moment + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope**2
        move = step * (moment / (1 - 0.9**k)) / (np.sqrt(spread / (1 - 0.999**k)) + 1e-8)
        weights -= move[:-1]
        intercept -= float(move[-1])
    return Model((weights * ratio * scale).astype(np.float32), intercept)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> tuple[list[str | None], np.ndarray]:
    """Texts and labels of at most ``rows`` labelled documents, a third of them toxic if there are as many.

    The choice depends on the ids alone, so it is the same on every run.
    """
    wanted = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null").distinct()
    order = F.xxhash64("doc_id")
    chosen = (
        wanted.where("toxic = 1").orderBy(order, "doc_id").limit(rows // 3)
        .union(wanted.where("toxic = 0").orderBy(order, "doc_id").limit(rows - rows // 3))
    )
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").toPandas()
    return found["text"].tolist(), found["toxic"].to_numpy(np.float64)


def train(docs: DataFrame, labels: DataFrame, rows: int = 4500) -> Model:
    """Fit the model on a sample of labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic`` (0 or 1; others are ignored).  ``rows`` bounds what the fit
    holds in memory.
    """
    return fit(*labelled_sample(docs, labels, rows))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``toxicity``, the probability from 0 to 1 that the whole text is toxic.

    All rows and columns are kept, except for a column of that name.  Null
    and empty texts get the score of a text without letters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(text) for text in texts], dtype="float64")

    return docs.withColumn("toxicity", toxicity(F.col("text")))
