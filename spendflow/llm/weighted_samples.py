"""Document fingerprints by consistent weighted sampling of words.

For each of a fixed number of samples, every distinct word of a text draws
gamma-distributed numbers that depend on the word alone, and so a value that is
exponentially distributed with the word's count as its rate.  The word with the
smallest value is the sample.  Two texts draw the same sample with a chance equal
to their generalised Jaccard similarity: the sum of their words' smaller counts
over the sum of the larger ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 32
#: Hexadecimal digits of a sample in a fingerprint.
DIGITS = 4
SPACE = r"[\x20\x09-\x0D]+"
#: Characters of scripts that put no spaces between words: Thai, Lao, Chinese and Japanese.
UNSPACED = r"([฀-໿⺀-鿿豈-﫿\x{20000}-\x{3FFFF}])"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def word_counts(text: Column) -> Column:
    """The distinct words of ``text`` as an array of (``word`` hash, ``count``).

    In scripts without spaces a character is a word.  An empty text has one
    empty word.
    """
    text = F.when(text.rlike(UNSPACED), F.regexp_replace(text, UNSPACED, " $1 ")).otherwise(text)
    words = bound(F.array_remove(F.split(text, SPACE), ""),
                  lambda found: F.when(F.size(found) > 0, found).otherwise(F.array(F.lit(""))))

    def runs(hashes: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(hashes) - 1)
        firsts = F.filter(places, lambda i: (i == 0) | (F.get(hashes, i) != F.get(hashes, i - 1)))
        return bound(firsts, lambda starts: F.transform(starts, lambda start, i: F.struct(
            F.get(hashes, start).alias("word"),
            (F.coalesce(F.get(starts, i + 1), F.size(hashes)) - start).alias("count"))))

    return bound(F.sort_array(F.transform(words, lambda word: F.xxhash64(word))), runs)


def uniform(bits: Column, shift: int) -> Column:
    """20 of the bits as a number between 0 and 1, both excluded."""
    return (F.shiftright(bits, shift).bitwiseAND(F.lit(0xFFFFF)) + F.lit(0.5)) * F.lit(2.0**-20)


def draw(k: int) -> Column:
    """Sample ``k`` over the rows (``word``, ``log_count``) of a group: the smallest value, with the word's mark in the low bits."""
    first = F.xxhash64("word", F.lit(k))
    second = F.xxhash64(first)
    r = -F.ln(uniform(first, 0) * uniform(first, 20))  # gamma with shape 2, as is c
    c = -F.ln(uniform(second, 0) * uniform(second, 20))
    beta = uniform(first, 40)
    step = F.floor(F.col("log_count") / r + beta)
    value = c * F.exp(r * (beta - step - F.lit(1)))
    mark = F.shiftright(second, 40).bitwiseXOR(step).bitwiseAND(F.lit(0xFFFFF))
    return F.min(F.floor(value * F.lit(2.0**37)) * F.lit(1 << 20) + mark)


def fingerprints(docs: DataFrame, keys: Sequence[str] = ("doc_id",), text_column: str = "text",
                 samples: int = SAMPLES) -> DataFrame:
    """``keys``, ``text_sha256`` and ``fingerprint`` of every whole text.

    Rows that agree in ``keys`` and text give one row; keys may be null.  Equal
    texts have equal fingerprints, null and empty ones alike.  All work on a text
    stays in its task until only its samples are left; if ``docs`` is already
    partitioned by some of the keys, nothing moves at all.
    """
    texts = docs.select(*keys, F.coalesce(text_column, F.lit("")).alias("whole_text"))
    texts = texts.withColumn("text_sha256", F.sha2("whole_text", 256))
    rows = texts.select(*keys, "text_sha256", F.inline(word_counts(F.col("whole_text"))))
    drawn = rows.withColumn("log_count", F.ln("count")).groupBy(*keys, "text_sha256").agg(
        *[draw(k).alias(f"sample_{k}") for k in range(samples)])
    digits = [F.lpad(F.lower(F.hex(F.col(f"sample_{k}").bitwiseAND(F.lit(0xFFFF)))), DIGITS, "0") for k in range(samples)]
    return drawn.select(*keys, "text_sha256", F.concat(*digits).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal samples in two fingerprints of the same length, from 0 to 1."""
    starts = F.sequence(F.lit(1), F.length(a), F.lit(DIGITS))
    width = F.lit(DIGITS)
    same = F.filter(starts, lambda at: F.substr(a, at, width) == F.substr(b, at, width))
    return F.size(same) / F.size(starts)
