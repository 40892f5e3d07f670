"""The corpus pipeline on a small corpus with a planted case for each stage."""

import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from stockflow.llm.bpe import BytePairCoder, read_ranks
from stockflow.llm.queries import ranks_path


def test_each_stage_removes_its_planted_documents(spark, small, tmp_path):
    tables = {name: spark.read.parquet(os.path.join(small, f"{name}.parquet")) for name in ("documents", "labels", "benchmark")}
    docs = tables["documents"].withColumn("hits", F.lit("own"))
    good = docs.join(tables["labels"].filter("quality = 1 and toxic = 0"), "doc_id").filter("lang = 'en'")
    first = good.orderBy(F.length("text").desc(), "doc_id").first()
    item = tables["benchmark"].orderBy(F.length("text").desc()).first()["text"]
    # Made-up documents: no letters, no text, a near copy, and a text with a benchmark passage.
    planted = {
        900_001: "12 34 ... ½", 900_002: None, 900_003: f"{first['text']} again",
        900_004: " ".join(first["text"].split()[::-1]) + f" {item}",
    }
    rows = spark.createDataFrame([(i, text, None, "made up", 0, "own") for i, text in planted.items()], docs.schema)
    folder = str(tmp_path)
    for name, table in (tables | {"documents": docs.union(rows)}).items():
        table.write.parquet(f"{folder}/{name}.parquet")

    kept = {row.doc_id: row for row in corpus_pipeline.run(spark, folder).collect()}
    assert not kept.keys() & {900_001, 900_002, 900_003, 900_004}
    texts = {row.doc_id: row for row in docs.collect()}
    assert len(kept) >= 0.4 * len(texts)
    coder = BytePairCoder(read_ranks(ranks_path()))
    for doc_id, row in kept.items():
        assert coder.decode(bytes(row.ids)).decode() == texts[doc_id].text and row.n_tokens == len(np.frombuffer(row.ids, "<u4"))
        assert row.lang in ("de", "en", "es", "fr")

    some = docs.limit(20)
    assert corpus_pipeline.without_test_passages(spark, some, folder).columns == some.columns
    assert {row.hits for row in corpus_pipeline.without_test_passages(spark, some, folder).collect()} <= {"own"}
