"""Prepare a text corpus for training: known languages, good texts, no copies, no test passages, as tokens.

Each stage takes (spark, documents, folder of tables) and returns the documents it keeps;
the last returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.bpe import token_ids
from stockflow.llm.contamination import benchmark_hits
from stockflow.llm.language import UNKNOWN, language_of, learn_languages
from stockflow.llm.near_copies import without_near_copies
from stockflow.llm.quality import KEEP_FROM, graded, learn_quality
from stockflow.llm.queries import ranks_path, table
from stockflow.llm.tables import stored


# Least sureness of a language, from 0 to 1; only a few words of no clear language stay below.
SURE_FROM = 0.5


def with_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language is clear and put it into ``lang``; texts that are null or have no letter go."""
    found = docs.withColumn("_language", language_of(F.col("text"), learn_languages(docs), spark))
    clear = found.filter((F.col("_language.lang_pred") != UNKNOWN) & (F.col("_language.score") >= SURE_FROM))
    return clear.withColumn("lang", F.col("_language.lang_pred")).select(docs.columns)


def of_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that are probably neither toxic nor poor."""
    model = learn_quality(docs, table(spark, folder, "labels"))
    return docs.filter(graded(F.col("text"), model, spark)["p_good"] >= KEEP_FROM)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return without_near_copies(docs)


def without_test_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that share no window of words with the benchmark."""
    # The search puts its result into ``hits``, so a column of that name steps aside.
    aside = docs.withColumnRenamed("hits", "_hits")
    clean = benchmark_hits(aside, table(spark, folder, "benchmark")).filter("hits.n_hit = 0")
    return clean.select(aside.columns).withColumnRenamed("_hits", "hits")


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The ids of every document's tokens, little-endian unsigned 32-bit integers, and their number."""
    rows = docs.select("doc_id", "lang", "source", token_ids(F.col("text"), ranks_path()).alias("ids"))
    return rows.withColumn("n_tokens", (F.length("ids") / 4).cast("bigint"))


STAGES = [
    ("language", with_language),
    ("quality", of_good_quality),
    ("near copies", one_of_each_group),
    ("benchmark passages", without_test_passages),
    ("tokens", tokenized),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to the documents of a folder, each to what the one before wrote."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
