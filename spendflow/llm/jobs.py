"""Text-collection jobs over a folder of tables, each ``(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.llm import (
    alignment,
    byte_bpe,
    html_text,
    line_frequency,
    sentence_spans,
    simhash,
    string_tiling,
    suffix_array,
    token_records,
    toxicity,
    url_filter,
)
from spendflow.sources.tables import read_table

#: Which parts of the web to take or leave, by host and path.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
#: Sites of adverts, betting, pills, spam and adult content.
UNWANTED_SITES = (
    "ads-track.example.com",
    "adult-x.example.com",
    "casino-win.example.net",
    "cheap-pills.example.net",
    "free-bets.example.net",
    "spam-farm.example.org",
)
#: The id that ends a document in record files.
END_ID = 2


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the sentences of passages that stood in the collection before."""
    return sentence_spans.remove_repeated_spans(read_table(spark, base_dir, "documents"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of every page."""
    pages = read_table(spark, base_dir, "pages")
    return html_text.extract(pages, html_text.train(pages)).withColumn("n_chars", F.length("text").cast("long"))


def repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document stands in earlier ones, and the digest of the rest."""
    return suffix_array.remove_repeats(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item found."""
    return string_tiling.find_items(
        read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark")
    ).select("doc_id", "item_id", "coverage")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from training."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, base_dir, "labels").where(~held_out)
    scored = toxicity.score(docs.select("doc_id", "text"), toxicity.train(docs, labels))
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether to take each page, by its URL."""
    return url_filter.judge_urls(read_table(spark, base_dir, "pages"), URL_RULES, UNWANTED_SITES)


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, base_dir, "documents"), words=4, bits=4)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text measures of every document and whether it is worth keeping."""
    return line_frequency.quality(read_table(spark, base_dir, "documents"))


def byte_bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text decoded from them."""
    vocabulary = byte_bpe.default_vocabulary()
    encoded = byte_bpe.encode(read_table(spark, base_dir, "documents"), vocabulary)
    return byte_bpe.decode(encoded, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("content", 256).alias("decoded_sha256"),
    )


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents' token ids as record files, and list what the files hold."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = token_records.write_records(read_table(spark, base_dir, "documents"), vocabulary, END_ID)
    return token_records.checksums(token_records.read_records(files))


def token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How two tokenizers' ids line up in every document, and how common its links are among all documents."""
    vocabularies = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = alignment.align(read_table(spark, base_dir, "documents"), *vocabularies)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return alignment.with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
