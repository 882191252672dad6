"""Removal of repeated passages, found as runs of consecutive sentences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendflow.llm.tables import saved

#: A sentence or clause with the white space around it.  It ends at white space behind a full stop, question or
#: exclamation mark, comma, colon or semicolon, at a line break, or with the text.
SENTENCE = r"(?s)\s*(?=\S).*?(?:[.!?,;:][^\p{L}\p{N}\s]{0,3}\s+|\n\s*|\z)|\s+|\A\z"


def remove_repeated_spans(docs: DataFrame, sentences: int = 2, min_words: int = 15) -> DataFrame:
    """Drop the sentences covered by a run of sentences seen earlier in the collection.

    In all whole texts, the shortest run of consecutive sentences from each
    sentence on, and the shortest one up to each sentence, is hashed that has
    ``sentences`` sentences and ``min_words`` words at least; fewer words are too
    common to tell a copy.  So the runs within a repeated passage cover all of
    it, however short its sentences are.  Clauses count as sentences, so a passage
    that was cut in mid-sentence is found too.  A text of fewer sentences is one run.
    White space counts as one space.  The first run of each hash, by smallest
    ``doc_id`` and position, stays; sentences covered by any other one go.

    Returns ``doc_id``, ``text`` (what is left), ``n_sentences`` and
    ``n_removed`` for every row.  A null text counts as empty.  Rows with a null
    ``doc_id`` are returned untouched and don't count as an earlier copy; rows
    that repeat an id are one document.
    """
    parts = docs.select("doc_id", F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(SENTENCE), F.lit(0)).alias("parts"))
    longest = max(sentences, min_words)  # every sentence has a word
    base = 2 * longest + 1  # a run is held as one number, start * base + length
    enough = f"run.n >= least({sentences}, size(words)) and run.words >= {min_words}"

    def length(most: int) -> str:
        return f"""aggregate(slice(words, i + 1, {most}), struct(0 as n, 0 as words),
            (run, more) -> if({enough}, run, struct(run.n + 1 as n, run.words + more as words)),
            run -> if({enough}, run.n, null))"""

    said = F.transform("parts", lambda part: F.trim(F.regexp_replace(part, r"\s+", " ")))
    words = F.transform("said", lambda part: F.size(F.split(part, " ")))
    # Few sentences nearly always hold enough words.
    onward = F.expr(f"transform(words, (w, i) -> coalesce({length(min(longest, 5))}, {length(longest)}))")
    # The shortest run up to a sentence starts where the last run begins that ends before it or there.
    runs = F.expr(f"""
        flatten(transform(onward, (n, i) -> if(n is null, array(), transform(
            sequence(n, greatest(n, coalesce(get(onward, i + 1) + 1, size(words) - i + 1) - 1)),
            length -> bigint(i) * {base} + length))))""")
    hashed = F.expr(f"""
        transform(runs, run -> struct(run, xxhash64(array_join(
            slice(said, int(run div {base}) + 1, int(run % {base})), ' ')) as span))""")
    spans = saved(
        parts.where("doc_id is not null")
        .select("doc_id", said.alias("said"))
        .select("doc_id", "said", words.alias("words"))
        .select("doc_id", "said", "words", onward.alias("onward"))
        .select("doc_id", "said", runs.alias("runs"))
        .select("doc_id", F.inline(hashed).alias("run", "span")),
        "spans",
    )
    place = F.struct("doc_id", "run")
    repeated = spans.groupBy("span").agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1")
    covered = (
        spans.join(repeated.select("span", "first"), "span")
        .where(place > F.col("first"))
        .groupBy("doc_id")
        .agg(F.collect_set("run").alias("runs"))
    )
    gone = F.expr(f"""
        array_distinct(flatten(transform(runs, run -> sequence(
            int(run div {base}), int(run div {base} + run % {base}) - 1))))""")
    left = F.expr("transform(array_except(sequence(0, size(parts) - 1), gone), i -> parts[i])")
    return (
        parts.join(covered, "doc_id", "left")
        .withColumn("gone", F.coalesce(gone, F.array().cast("array<int>")))
        .select("doc_id", F.array_join(left, "").alias("text"), F.size("parts").cast("long").alias("n_sentences"),
                F.size("gone").cast("long").alias("n_removed"))
    )
