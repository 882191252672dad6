"""Document quality from simple text measures, and removal of lines that a source repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendflow.llm.tables import saved

WHITE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def without(text: Column, letters: str) -> Column:
    return F.translate(text, letters, "")


def text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with measures of each whole text, null counting as empty.

    ``n_words`` words (runs of other than ASCII white space), ``word_chars``
    their characters, ``n_symbols`` characters such as ``#`` or ``|``,
    ``n_dup_lines`` lines equal to an earlier one (lines without a word don't
    count), ``n_repeat_words`` words within three-word windows that the text
    holds more than once.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(F.translate(text, WHITE, " " * len(WHITE)), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(without(line, WHITE)) > 0)
    measured = docs.withColumns({
        "word_chars": F.length(without(text, WHITE)).cast("long"),
        "n_symbols": (F.length(text) - F.length(without(text, SYMBOLS))).cast("long"),
        "_words": words,
        "_lines": lines,
    })
    measured = measured.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.expr("""
            slice(transform(_words, (w, i) -> xxhash64(w, get(_words, i + 1), get(_words, i + 2))),
                  1, greatest(size(_words) - 2, 0))"""),
    })
    # Equal windows are neighbours once sorted; each covers its three words, or those up to the next one.
    # Most texts repeat none and need no sort.
    placed = measured.withColumn("_sorted", F.expr("""
        if(size(array_distinct(_windows)) = size(_windows), array(),
           sort_array(transform(_windows, (w, i) -> struct(w, i))))"""))
    placed = placed.withColumn("_places", F.expr("""
        sort_array(array_compact(transform(_sorted, (s, k) ->
            if(s.w = get(_sorted, k - 1).w or s.w = get(_sorted, k + 1).w, s.i, null))))"""))
    repeated = F.expr("""
        aggregate(transform(_places, (p, k) -> least(3, get(_places, k + 1) - p)), 0L, (total, n) -> total + n)""")
    return placed.withColumn("n_repeat_words", repeated).drop("_words", "_lines", "_windows", "_sorted", "_places")


def source_lines(docs: DataFrame) -> DataFrame:
    """Every line with a word: ``doc_id``, ``at``, ``words`` and ``line``, a hash of source and line.

    Lines are compared in lower case, without outer white space and digits;
    ``words`` counts those of the line as it stands.
    """
    spaced = F.translate("line", WHITE, " " * len(WHITE))
    line = F.trim(F.lower(without(F.col("spaced"), "0123456789")))
    words = F.size(F.array_remove(F.split("spaced", " "), ""))
    return (
        docs.select("doc_id", "source", F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .select("doc_id", "source", "at", spaced.alias("spaced"))
        .select("doc_id", "source", "at", "spaced", line.alias("line"))
        .where("line != ''")
        .select("doc_id", "at", words.alias("words"), F.xxhash64("source", "line").alias("line"))
    )


def judge_lines(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """``doc_id``, ``gone`` and ``lost_words`` of documents that hold lines their source repeats too often.

    A line goes if it stands in more than ``min_documents`` documents of the
    source, however large the source is.  ``gone`` lists the positions of such
    lines and ``lost_words`` counts their words; documents without any are not
    listed.  A null source is a source of its own; rows that repeat an id are one
    document.
    """
    lines = saved(source_lines(docs.withColumn("source", F.coalesce("source", F.lit("")))), "lines")
    frequent = (
        lines.groupBy("line", F.pmod(F.xxhash64("doc_id"), F.lit(16)).alias("part"))
        .agg(F.count_distinct("doc_id").alias("n"))
        .groupBy("line").agg(F.sum("n").alias("n"))
        .where(F.col("n") > min_documents)
        .select("line")
    )
    return (
        lines.join(frequent, "line")
        .groupBy("doc_id", "at").agg(F.max("words").alias("words"))
        .groupBy("doc_id").agg(F.collect_list("at").alias("gone"), F.sum("words").alias("lost_words"))
    )


def quality(docs: DataFrame, min_words: int = 50, max_repeat: float = 0.5, max_lost: float = 0.5) -> DataFrame:
    """Every document without the lines its source repeats too often, with measures and verdict.

    ``base_failed``: the whole text has fewer than ``min_words`` words, or more
    than ``max_repeat`` of them in repeated three-word windows.  ``kept``: not
    failed, and ``text``, what is left, lacks no more than ``max_lost`` of the
    words.  Returns ``doc_id``, ``text``, the measures of ``text_measures`` (of
    the whole text), ``lost_words``, ``base_failed`` and ``kept``.
    """
    measures = text_measures(docs.select("doc_id", "text"))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat * F.col("n_words"))
    lost = F.coalesce("lost_words", F.lit(0)).cast("long")
    stay = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "gone")
    left = F.transform(stay, lambda at: F.get("_lines", at))
    return (
        measures.join(judge_lines(docs), "doc_id", "left")
        .withColumn("_lines", F.when(F.col("gone").isNotNull(), F.split("text", "\n")))
        .withColumns({"text": F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")),
                      "lost_words": lost, "base_failed": failed})
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost_words") <= max_lost * F.col("n_words")))
        .drop("gone", "_lines")
    )
