"""Language identification by cross-parsing with suffix automata.

For every language a suffix automaton holds a sample of labelled text. A text is
parsed into the longest phrases that the sample contains; the language that needs
the fewest phrases fits best. Texts are cut into segments that advance through
all automata in step, one character at a time, as rows of numpy arrays.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

SAMPLE_DOCS = 200
SAMPLE_CHARS = 20_000
SEGMENT = 256
GROUP_CHARS = 1_000_000
UNKNOWN = "und"
ID_BUCKETS = 64
_NOT_LETTERS = regex.compile(r"\P{L}+")


def letters(text: str | None) -> str:
    """Lower-case words without digits and signs, one space around each."""
    return _NOT_LETTERS.sub(" ", f" {(text or '').lower()} ")


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """The transitions of each state of the automaton that accepts every substring of ``text``."""
    moves: list[dict[str, int]] = [{}]
    link, length, last = [-1], [0], 0
    for char in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        state, last = last, new
        while state >= 0 and char not in moves[state]:
            moves[state][char] = new
            state = link[state]
        if state < 0:
            continue
        target = moves[state][char]
        if length[target] == length[state] + 1:
            link[new] = target
            continue
        copy = len(moves)
        moves.append(dict(moves[target]))
        length.append(length[state] + 1)
        link.append(link[target])
        link[target] = link[new] = copy
        while state >= 0 and moves[state].get(char) == target:
            moves[state][char] = copy
            state = link[state]
    return moves


class LanguageModel:
    """Suffix automata of several languages over one alphabet, in a single table of transitions."""

    def __init__(self, samples: dict[str, str]):
        self.names = sorted(samples)
        alphabet = sorted(set().union(*samples.values()))
        self.letter = np.zeros(0x110000, np.uint8 if len(alphabet) < 255 else np.uint16)
        self.letter[[ord(c) for c in alphabet]] = np.arange(1, len(alphabet) + 1)
        self.width = len(alphabet) + 1
        code = {c: i for i, c in enumerate(alphabet, 1)}
        tables, self.roots, states = [np.zeros((1, self.width), np.int32)], [], 1
        for name in self.names:
            moves = suffix_automaton(samples[name])
            table = np.zeros((len(moves), self.width), np.int32)
            for state, targets in enumerate(moves):
                table[state, [code[c] for c in targets]] = [states + target for target in targets.values()]
            self.roots.append(states)
            tables.append(table)
            states += len(moves)
        self.next = np.concatenate(tables).ravel()
        self.bits = [math.log2(len(samples[name]) + 1) for name in self.names]

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases that each text needs in each language; a row per text."""
        codes = [self.letter[np.frombuffer(text.encode("utf-32-le"), np.uint32)] for text in texts]
        cuts = [-(-len(c) // SEGMENT) for c in codes]
        lengths = np.concatenate([np.minimum(SEGMENT, len(c) - SEGMENT * np.arange(n)) for c, n in zip(codes, cuts, strict=True)])
        owner = np.repeat(np.arange(len(texts)), cuts)
        order = np.argsort(-lengths, kind="stable")
        matrix = np.zeros((len(lengths), SEGMENT), self.letter.dtype)
        matrix[np.arange(SEGMENT) < lengths[:, None]] = np.concatenate(codes)
        columns = np.ascontiguousarray(matrix[order].T)
        alive = np.searchsorted(-lengths[order], -np.arange(SEGMENT), "left")
        out = np.zeros((len(texts), len(self.names)))
        for k, root in enumerate(self.roots):
            state = np.full(len(lengths), root, np.int64)
            count = np.ones(len(lengths), np.int32)
            first = self.next[root * self.width : (root + 1) * self.width].copy()
            first[first == 0] = root
            for step in range(int(lengths.max(initial=0))):
                n = alive[step]
                letter = columns[step, :n]
                moved = self.next[state[:n] * self.width + letter]
                ended = moved == 0
                count[:n] += ended
                state[:n] = np.where(ended, first[letter], moved)
            out[:, k] = np.bincount(owner[order], count, len(texts))
        return out

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of each text and how sure that is, from 0 to 1."""
        plain = [letters(text) for text in texts]
        cost = self.phrases(plain) * self.bits if self.names else np.zeros((len(texts), 0))
        names, scores = [], []
        for text, row in zip(plain, cost, strict=True):
            if not text.strip() or not self.names:
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            best = int(row.argmin())
            names.append(self.names[best])
            scores.append(float(1 / np.exp2(np.maximum(row[best] - row, -60)).sum()))
        return names, scores


def learn_languages(
    labelled: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS
) -> LanguageModel:
    """Fit on a bounded sample of the rows that have a ``lang``.

    For each language, the ``sample_docs`` documents whose ids have the smallest
    hashes give up to ``sample_chars`` characters, an equal part from each, at a place that
    varies by document. Few documents give at most twice the part that ``sample_docs`` would.
    Rows without text or language teach nothing; no rows give a model without languages.
    """
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = usable.select("lang", "doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(ID_BUCKETS)).alias("bucket")).distinct()
    # First in each bucket of ids, so that no task ranks all documents of a common language.
    for keys in (["lang", "bucket"], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = chosen.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= sample_docs)
    chosen = chosen.select("doc_id", "lang")
    share = 2 * sample_chars // sample_docs
    place = 1 + F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - 4 * share + 1, F.lit(1)))
    parts = (
        usable.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])
        .select("lang", "doc_id", F.substr("text", place.cast("int"), F.lit(4 * share)).alias("text")).collect()
    )
    samples: dict[str, list[str]] = {}
    for lang, _, text in sorted(parts):
        samples.setdefault(lang, []).append(letters(text))
    return LanguageModel({
        lang: "".join(text[: min(share, sample_chars // len(texts))] for text in texts) for lang, texts in samples.items()
    })


def language_of(text: Column, model: LanguageModel, session) -> Column:
    """A struct of ``lang_pred`` and ``score`` for each text; ``und`` and 0 where it is null or has no letter."""
    shared = session.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred string, score double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            names: list[str] = []
            scores: list[float] = []
            group: list[str | None] = []
            size = 0
            for text in texts:
                group.append(text.as_py())
                size += len(group[-1] or "")
                if size > GROUP_CHARS:
                    new = shared.value.predict(group)
                    names, scores, group, size = names + new[0], scores + new[1], [], 0
            if group:
                new = shared.value.predict(group)
                names, scores = names + new[0], scores + new[1]
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"]
            )

    # Spark runs such a function once, even if both a filter and the result need its value.
    return predict.asNondeterministic()(text)


def fold(key: str, folds: int) -> Column:
    """A fixed fold of each row by the checksum of its id."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def predicted_languages(docs: DataFrame) -> DataFrame:
    """Per document its language, learnt from the documents outside the held-out quarter."""
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = learn_languages(docs.filter(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), language_of(F.col("text"), model, docs.sparkSession).alias("p")
    ).select("doc_id", "held_out", "p.*")
