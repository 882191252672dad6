"""The corpus pipeline over small made-up tables, whole and empty."""

import random

import tiktoken

import corpus_pipeline
from spendflow.llm import byte_bpe

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def write(spark, folder, docs, labels, items):
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_its_share(spark, scratch):
    draw = random.Random(2)

    def text(n):
        return " ".join("".join(draw.choice("abcdefghij") for _ in range(5)) for _ in range(n))

    insult = " you zorgish blemfop "
    texts = {i: text(60) + (insult if i % 4 == 0 else " ") + text(60) for i in range(200)}
    passage, item = text(60), text(30)
    texts |= {201: texts[1], 202: text(70) + " " + passage, 203: text(70) + " " + passage, 204: text(50) + " " + item,
              205: None, 206: ""}
    docs = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    write(spark, scratch, docs, [(i, int(i % 4 == 0)) for i in range(200)], [(1, item)])
    got = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, scratch).collect()}
    assert not {i for i in range(200) if i % 4 == 0} & set(got) and not {201, 204, 206} & set(got)
    assert {i for i in range(200) if i % 4} | {202, 203} <= set(got)
    path = byte_bpe.default_vocabulary()
    library = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    assert library.decode(got[1]) == texts[1] and library.decode(got[202]) == texts[202]
    assert library.decode(got[203]) == texts[203].removesuffix(" " + passage)


def test_empty_tables(spark, scratch):
    write(spark, scratch, [], [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
