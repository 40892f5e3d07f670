"""Grade texts with ordinal regression on hashed words.

One weight vector over hashed words and shape features gives a text's level;
ordered thresholds cut the levels into grades, so that the weights are shared by
all grades. The model gives the expected grade and the probability of reaching
any grade or more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.text import alnum_text, mixed, word_hashes

TOXIC, POOR, GOOD = 0, 1, 2
BITS = 18
SAMPLE_ROWS = 12_000
LEAST_ROWS = 4
LEAST_SCORE = 4.0
EPOCHS = 30
STEP = 0.15
PULL = 1e-3
KEEP_FROM = 0.5


def _share(part: float, whole: float, bins: int = 12) -> int:
    return int(bins * part / whole) if whole else bins


def features(data: bytes) -> np.ndarray:
    """Distinct hashed features: the words of the text, and binned facts on its shape."""
    words = word_hashes(alnum_text(data))
    distinct = np.unique(words)
    raw = np.frombuffer(data, np.uint8)
    lines = data.split(b"\n")
    tokens = len(data.split())
    kinds = np.bincount(raw, minlength=256)
    signs = int(kinds[33:48].sum() + kinds[58:65].sum() + kinds[91:97].sum() + kinds[123:127].sum())
    shape = [
        _share(signs, len(data), 40),
        _share(kinds[65:91].sum(), len(data)),
        _share(kinds[48:58].sum(), len(data), 40),
        _share(len(distinct), len(words)),
        _share(len(set(lines)), len(lines)),
        min(30, len(data) // max(1, tokens)),
        tokens.bit_length(),
        _share(int(kinds[124]), tokens),
    ]
    own = mixed(np.array([(i + 1) << 32 | value for i, value in enumerate(shape)], np.uint64))
    return np.unique((np.concatenate([distinct, own]) >> np.uint64(64 - BITS)).astype(np.int32))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class OrdinalModel:
    """Cumulative-link regression; P(grade >= k) = sigmoid(level - cuts[k - 1])."""

    def __init__(self, weights: np.ndarray, cuts: np.ndarray):
        self.weights, self.cuts = weights, cuts

    @classmethod
    def fit(cls, rows: list[np.ndarray], grades: np.ndarray, top: int = GOOD, seed: int = 7) -> OrdinalModel:
        """Fit by AdaGrad with a pull of small weights to 0; only telling features count."""
        size = 1 << BITS
        telling = cls._telling(rows, grades, top, size)
        rows = [row[telling[row]] for row in rows]
        weights, squares = np.zeros(size), np.full(size, 1e-6)
        share = [np.clip((grades < k).mean() if len(grades) else 0.5, 0.01, 0.99) for k in range(1, top + 1)]
        cuts = np.maximum.accumulate(np.log(np.array(share) / (1 - np.array(share))) + 1e-3 * np.arange(top))
        order = np.random.default_rng(seed)
        balance = np.bincount(grades, minlength=top + 1)
        balance = np.sqrt(balance.max(initial=1) / np.maximum(balance, 1))
        for epoch in range(EPOCHS):
            for batch in np.array_split(order.permutation(len(rows)), max(1, len(rows) // 128)) if len(rows) else []:
                part, y = [rows[i] for i in batch], grades[batch]
                index, owner = np.concatenate(part), np.repeat(np.arange(len(part)), [len(p) for p in part])
                level = np.bincount(owner, weights[index], len(part))
                above = _sigmoid(np.append(np.inf, -cuts)[None] + level[:, None])
                above = np.c_[above, np.zeros(len(part))]
                above[:, 0] = 1
                k = np.arange(len(part))
                chance = np.maximum(above[k, y] - above[k, y + 1], 1e-9)
                slope = above * (1 - above)
                pull = balance[y] * (slope[k, y] - slope[k, y + 1]) / chance
                step = np.bincount(index, pull[owner], size)
                squares += step**2
                rate = STEP / np.sqrt(squares)
                weights += np.where(step != 0, rate * step, 0)
                weights = np.sign(weights) * np.maximum(np.abs(weights) - PULL, 0)
                for j in range(top):
                    here = (y == j) * slope[:, j + 1] / chance - (y == j + 1) * slope[:, j + 1] / chance
                    cuts[j] += STEP / (1 + epoch) * float((balance[y] * here).mean())
                cuts = np.maximum.accumulate(cuts)
        return cls(weights.astype(np.float32), cuts)

    @staticmethod
    def _telling(rows: list[np.ndarray], grades: np.ndarray, top: int, size: int) -> np.ndarray:
        """Features of LEAST_ROWS rows or more whose grades differ from the rest by LEAST_SCORE standard errors."""
        index = np.concatenate([np.zeros(0, np.int64), *rows]).astype(np.int64)
        grade = np.repeat(grades, [len(row) for row in rows])
        seen = np.bincount(index, minlength=size)
        out = np.zeros(size, bool)
        for k in range(1, top + 1):
            share = np.clip((grades >= k).mean() if len(grades) else 0.5, 1e-3, 1 - 1e-3)
            over = np.bincount(index, grade >= k, size) - seen * share
            out |= np.abs(over) >= LEAST_SCORE * np.sqrt(np.maximum(seen, LEAST_ROWS) * share * (1 - share))
        return out & (seen >= LEAST_ROWS)

    def chances(self, row: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k from 1."""
        return _sigmoid(float(self.weights[row].sum()) - self.cuts)


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> OrdinalModel:
    """Fit on at most ``sample_rows`` rated documents, those whose ids have the smallest hashes.

    ``labels`` rates documents by ``quality`` and ``toxic`` (0 or 1). A toxic text has
    grade 0, another poor one 1 and the rest 2; rows without a rating teach nothing.
    """
    grade = F.when(F.col("toxic") == 1, TOXIC).when(F.col("quality") == 0, POOR).when(F.col("quality") == 1, GOOD)
    rated = labels.select("doc_id", grade.alias("grade")).filter("grade is not null and doc_id is not null")
    chosen = rated.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(sample_rows)

    @F.arrow_udf("binary")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array((features(text.as_py() or b"").tobytes() for text in texts), pa.binary())

    rows = (
        docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "grade", hashed("text").alias("row")).collect()
    )
    rows.sort()
    return OrdinalModel.fit([np.frombuffer(r.row, np.int32) for r in rows], np.array([r.grade for r in rows], np.int64))


def graded(text: Column, model: OrdinalModel, session) -> Column:
    """A struct of ``expected_grade`` (0 to 2), ``p_clean`` (not toxic) and ``p_good``; a null text counts as empty."""
    shared = session.sparkContext.broadcast(model)

    @F.arrow_udf("struct<expected_grade double, p_clean double, p_good double>")
    def grade(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            tail = np.array([shared.value.chances(features(text.as_py() or b"")) for text in texts]).reshape(-1, GOOD)
            yield pa.StructArray.from_arrays(
                [pa.array(tail.sum(1)), pa.array(tail[:, 0]), pa.array(tail[:, 1])], ["expected_grade", "p_clean", "p_good"]
            )

    return grade(text.cast("binary"))


def quality_grades(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document its expected grade, the probabilities of each grade or more, and whether it is selected."""
    model = learn_quality(docs, labels)
    rows = docs.select("doc_id", graded(F.col("text"), model, docs.sparkSession).alias("g")).select("doc_id", "g.*")
    return rows.withColumn("selected", F.col("p_good") >= KEEP_FROM)
