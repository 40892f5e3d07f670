"""The corpus jobs over a folder of tables; each takes (spark, folder) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stockflow.llm import centroids, contamination, fingerprints, language, language_model, licenses, near_copies, pages, quality, urls
from stockflow.llm.bpe import encoding_digest
from stockflow.llm.word_bpe import word_encoding_digest

RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ranks_path() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited copy, to see how likeness follows edits."""
    return fingerprints.fingerprint_stability(table(spark, folder, "documents"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url."""
    return urls.url_verdicts(table(spark, folder, "pages"))


def document_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose word shingles are alike to 80 % or more."""
    return near_copies.near_copy_groups(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language."""
    return language.predicted_languages(table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Label the licence statements in every document."""
    return licenses.license_labels(table(spark, folder, "documents"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model of the corpus."""
    return language_model.text_scores(table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to token ids and back."""
    return encoding_digest(table(spark, folder, "documents"), ranks_path())


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the article of every page."""
    return pages.page_texts(table(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Grade every document by a model of the rated ones."""
    return quality.quality_grades(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark passages in every document."""
    return contamination.contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to the ids of word pieces and back."""
    return word_encoding_digest(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster all embeddings."""
    return centroids.centroid_clusters(table(spark, folder, "embeddings"))
