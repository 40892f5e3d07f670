"""Fingerprints of documents by consistent weighted sampling.

Every sample draws, for each term, gamma and uniform values that depend on the term
alone, and picks the term with the least value for its weight. Two texts pick the same with
the probability of their generalised Jaccard similarity: the sum of the smaller weights
of all terms over the sum of the larger.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.text import mixed, shingles, word_hashes

SAMPLES = 64
TERMS_AT_ONCE = 4096
BUCKETS = 512
_SLICE = 12


class Sampler:
    """Draws of each term, put together from small tables that parts of its hash select."""

    def __init__(self, samples: int = SAMPLES, seed: int = 11):
        draw = np.random.default_rng(seed)
        shape = (1 << _SLICE, samples)
        # The sum of two exponential draws has a gamma distribution of shape 2.
        self.rate = [draw.exponential(size=shape).astype(np.float32) for _ in range(2)]
        self.size = [draw.exponential(size=shape).astype(np.float32) for _ in range(2)]
        self.offset = draw.random(shape, np.float32)
        self.samples = samples

    def _draws(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each term and sample the value to minimise and the step of the weight that it stands for."""
        part = [((terms >> np.uint64(_SLICE * k)) & np.uint64((1 << _SLICE) - 1)).astype(np.intp) for k in range(5)]
        rate = self.rate[0][part[0]] + self.rate[1][part[1]]
        offset = self.offset[part[4]]
        step = np.floor(np.log(weights).astype(np.float32)[:, None] / rate + offset)
        value = np.log(self.size[0][part[2]] + self.size[1][part[3]]) - rate * (step - offset + 1)
        return value, step

    def signature(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """A 16-bit mark for each sample; texts without terms share one signature."""
        best = np.full(self.samples, np.inf, np.float32)
        marks = np.zeros(self.samples, np.uint64)
        k = np.arange(self.samples)
        for at in range(0, len(terms), TERMS_AT_ONCE):
            own = terms[at : at + TERMS_AT_ONCE]
            value, step = self._draws(own, weights[at : at + TERMS_AT_ONCE])
            row = value.argmin(0)
            new = value[row, k] < best
            best[new] = value[row, k][new]
            marks[new] = mixed(own[row] + step[row, k].astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))[new]
        return (marks >> np.uint64(48)).astype(">u2")


def terms_of(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of five words (A-Z in lower case) and how often each occurs."""
    return np.unique(shingles(word_hashes(text.encode("utf-8", "surrogatepass").lower())), return_counts=True)


def edited(text: str, other: str) -> str:
    """The text with its last quarter replaced by the start of the other."""
    part = len(text) // 4
    return text[: len(text) - part] + other[:part]


def with_next(docs: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Place documents by ascending id so that each meets the next one in a scan of its partition.

    The ids are cut into ranges; each range also gets the first document of the next
    one, marked ``tail``, and the last range that of the first. Rows without an id come last;
    rows of one id are ordered by their text. Only the bounds of the ranges
    and the first id of each reach the driver.
    """
    docs = docs.select("doc_id", "text")
    ids = docs.select(F.col("doc_id").cast("double").alias("at"), "doc_id")
    inner = ids.approxQuantile("at", [k / buckets for k in range(1, buckets)], 0.2 / buckets)
    splits = [-float("inf"), *(sorted(set(inner)) or [0.0]), float("inf")]
    cut = Bucketizer(splits=splits, inputCol="at", outputCol="range", handleInvalid="keep")

    def ranged(rows: DataFrame) -> DataFrame:
        return cut.transform(rows.withColumn("at", F.col("doc_id").cast("double"))).drop("at").withColumn("range", F.col("range").cast("int"))

    heads = ranged(docs.select("doc_id")).groupBy("range").agg(F.min("doc_id").alias("doc_id")).orderBy("range").collect()
    ranges = [head[0] for head in heads]
    before = list(zip([head[1] for head in heads], [*ranges[-1:], *ranges[:-1]], strict=True))
    first = docs.sparkSession.createDataFrame(before, f"head {docs.schema['doc_id'].dataType.simpleString()}, range int")
    tails = docs.join(F.broadcast(first), docs.doc_id.eqNullSafe(first["head"])).select("doc_id", "text", "range", F.lit(1).alias("tail"))
    rows = ranged(docs).withColumn("tail", F.lit(0)).unionByName(tails)
    return rows.repartition("range").sortWithinPartitions("range", "tail", F.col("doc_id").asc_nulls_last(), "text")


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sampler = Sampler()
    last = None
    for batch in batches:
        rows = []
        for doc, text, at, tail in zip(*(batch.column(k) for k in range(4)), strict=True):
            text, at, tail = text.as_py() or "", at.as_py(), tail.as_py()
            mark = sampler.signature(*terms_of(text))
            if last and last[2] == at and not last[4]:
                old, old_text, _, old_mark, _ = last
                new_text = edited(old_text, text)
                new_mark = sampler.signature(*terms_of(new_text))
                rows.append({
                    "doc_id": old, "n_chars": len(old_text),
                    "edited_sha256": hashlib.sha256(new_text.encode("utf-8", "surrogatepass")).hexdigest(),
                    "fingerprint": old_mark.tobytes().hex(), "edited_fingerprint": new_mark.tobytes().hex(),
                    "near_edited": float((old_mark == new_mark).mean()), "near_next": float((old_mark == mark).mean()),
                })
            last = (doc, text, at, mark, tail)
        names = ("n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")
        kinds = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
        yield pa.RecordBatch.from_arrays(
            [pa.array([r["doc_id"].as_py() for r in rows], batch.column(0).type), *(pa.array([r[n] for r in rows], t) for n, t in zip(names, kinds, strict=True))],
            ["doc_id", *names],
        )


def fingerprint_stability(docs: DataFrame) -> DataFrame:
    """Per document its fingerprint, that of an edited copy, and the likeness to the copy and to the next document.

    The copy's last quarter is replaced by the start of the next document's text. Null
    texts count as empty; equal texts have equal fingerprints, and so have all texts without words.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return with_next(docs).mapInArrow(
        _marked,
        f"doc_id {kind}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
