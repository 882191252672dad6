"""From raw documents to token ids for language-model training, in five stages.

Each stage is a function of ``(spark, docs, base_dir)`` and works on what the
stage before it kept.  ``docs`` has the columns of the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.llm import byte_bpe, simhash, string_tiling, suffix_array, toxicity
from spendflow.llm.tables import saved
from spendflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = toxicity.train(docs, read_table(spark, base_dir, "labels"))
    return toxicity.score(docs, model).where("toxicity < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and one row of each id."""
    groups = simhash.near_duplicates(docs, words=4, bits=4)
    first = docs.join(groups.where("component_id < doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    return first.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))


def cut_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut long strings that an earlier document holds; drop documents of which nothing is left.

    A character of which a byte was cut goes as a whole.
    """
    rest = suffix_array.remove_repeats(docs).where("n_removed > 0").select(
        "doc_id", F.try_validate_utf8(F.col("kept").cast("string")).alias("whole"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("kept"))
    left = F.coalesce("whole", F.translate("kept", "�", ""))
    changed = docs.join(rest.select("doc_id", left.alias("left")), "doc_id", "left")
    text = F.coalesce("left", "text")
    return (
        changed.where(F.col("left").isNull() | (F.trim("left") != ""))
        .withColumns({"text": text, "n_chars": F.length(text).cast("long")})
        .select(docs.columns)
    )


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = string_tiling.find_items(docs, read_table(spark, base_dir, "benchmark"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """``doc_id`` and token ids of every document."""
    return byte_bpe.encode(docs, byte_bpe.default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeats),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each one's result written before the next reads it."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
