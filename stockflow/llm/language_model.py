"""Score texts with n-gram estimates mixed by deleted interpolation.

The estimates for a word after the two, one or no words before it are mixed. The last of
these also covers words never seen: a word is spelled byte by byte. The estimates for a byte after the two, one or
no bytes before it are mixed with weights that depend on how often the context
occurred. The spelling, the word's own frequency and an equal chance for every word of
the vocabulary and one unknown word are mixed in turn. Expectation-maximisation learns
all weights on counts from training documents held back from the estimates.

Runs of words are counted by hash. Each chunk of texts sends its distinct runs, sorted and
packed, to the groups that add them up, and gets the totals back in the same order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.language import fold
from stockflow.llm.tables import stored
from stockflow.llm.text import mixed, word_hashes

END = b""
ORDER = 3
CHUNK_BYTES = 8 << 20
HASH_BITS = 56
# Hashes of runs of several words leave out their last byte, which makes them smaller to pack.
RUN_MASK = np.uint64(~0xFF & (1 << 64) - 1)
WORDS_AT_ONCE = 400_000
ROUNDS = 25
NEVER = -30.0
_GAP = 0x20


def tokens(text: bytes | None) -> list[bytes]:
    """Words between white space with A-Z in lower case, then the end token."""
    return [*(text or b"").lower().split(), END]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of words in documents for estimates (part 0) and for weights (part 1)."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())

    def out() -> pa.RecordBatch:
        words = list(counts[0].keys() | counts[1].keys())
        columns = [pa.array(words, pa.binary()), *(pa.array([own[w] for w in words], pa.int64()) for own in counts)]
        for own in counts:
            own.clear()
        return pa.RecordBatch.from_arrays(columns, ["word", "fit", "held"])

    for batch in batches:
        for text, part in zip(batch.column("text"), batch.column("part").to_pylist(), strict=True):
            counts[part].update(tokens(text.as_py()))
            if len(counts[0]) + len(counts[1]) > WORDS_AT_ONCE:
                yield out()
    yield out()


def _spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the words and the gap after each its trigram number; and where words start."""
    flat = np.frombuffer(b" ".join(words) + b" ", np.uint8).astype(np.int64)
    start = np.concatenate([[0], np.cumsum([len(w) + 1 for w in words])[:-1]])
    one, two = np.roll(flat, 1), np.roll(flat, 2)
    one[0] = two[:2] = _GAP
    two[start] = _GAP
    return two << 16 | one << 8 | flat, start


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigrams of distinct words, as spelling matters for rare ones; words only seen in held-back texts stand for new ones."""
    for batch in batches:
        words = batch.column("word").to_pylist()
        if not words:
            continue
        grams, _ = _spelled(words)
        times = [len(w) + 1 for w in words]
        distinct, at = np.unique(grams, return_inverse=True)
        known = batch.column("fit").to_numpy() > 0
        sums = [np.bincount(at, np.repeat(own, times)).astype(np.int64) for own in (known, ~known)]
        yield pa.RecordBatch.from_arrays([pa.array(distinct), *map(pa.array, sums)], ["gram", "fit", "held"])


def _bucket(counts: np.ndarray) -> np.ndarray:
    """Contexts of like frequency share their weights."""
    return np.minimum(np.ceil(np.log2(counts + 1)), 31).astype(np.int64)


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return np.divide(part, whole, out=np.zeros(np.broadcast(part, whole).shape), where=whole > 0)


class SpellingModel:
    """The probability of a word's bytes, each after the two before it."""

    def __init__(self, grams: np.ndarray, fit: np.ndarray, held: np.ndarray):
        used = np.unique(np.concatenate([grams >> 16, grams >> 8 & 255, grams & 255, [_GAP]]))
        self.letter = np.zeros(256, np.int64)
        self.letter[used] = np.arange(1, len(used) + 1)
        n = len(used) + 1
        where = tuple(self.letter[grams >> shift & 255] for shift in (16, 8, 0))
        table, seen = np.zeros((n, n, n), np.float32), np.zeros((n, n, n), np.float32)
        table[where], seen[where] = fit, held
        weights = self._weights(table, seen)
        total = table + seen
        parts, bucket = self._estimates(total, *np.indices((n, n)))
        mix = weights[bucket]
        self.logs = np.log10(sum(mix[:, :, k, None] * parts[k] for k in range(4))).astype(np.float32)

    @staticmethod
    def _estimates(table: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        pairs, single = table.sum(0, dtype=np.float64), table.sum((0, 1), dtype=np.float64)
        context = table.sum(2, dtype=np.float64)
        three = _share(table, context[:, :, None])
        two = np.broadcast_to(_share(pairs, pairs.sum(1, keepdims=True)), table.shape)
        one = np.broadcast_to(_share(single, single.sum()), table.shape)
        return [three, two, one, np.full((1, 1, 1), 1 / 256)], _bucket(context[a, b])

    def _weights(self, table: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """For each bucket of contexts the shares of the four estimates, by expectation-maximisation."""
        parts, bucket = self._estimates(table, *np.indices(table.shape[:2]))
        at = np.nonzero(seen)
        rows = np.stack([np.broadcast_to(part, table.shape)[at] for part in parts], 1)
        own, times = bucket[at[0], at[1]], seen[at]
        weights = np.full((32, 4), 0.25)
        for _ in range(ROUNDS):
            credit = weights[own] * rows
            credit *= (times / credit.sum(1))[:, None]
            sums = np.stack([np.bincount(own, credit[:, k], 32) for k in range(4)], 1) + 1e-3
            weights = sums / sums.sum(1, keepdims=True)
        return weights

    def log10(self, words: list[bytes]) -> np.ndarray:
        """The log10 probability of each word as a spelling."""
        if not words:
            return np.zeros(0)
        grams, start = _spelled(words)
        logs = self.logs[tuple(self.letter[grams >> shift & 255] for shift in (16, 8, 0))]
        return np.add.reduceat(logs.astype(np.float64), start)


def _word_weights(counts: DataFrame, model, fit_tokens: int, words: int) -> np.ndarray:
    """The shares of a word's own frequency, its spelling and an equal chance for all words and the unknown one."""

    def levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("fit").to_numpy() / max(1, fit_tokens)
            spelled = np.maximum(model.value.log10(batch.column("word").to_pylist()), NEVER)
            columns = [np.round(20 * np.maximum(np.log10(np.maximum(own, 1e-300)), NEVER)), np.round(20 * spelled)]
            yield pa.RecordBatch.from_arrays([*(pa.array(c.astype(np.int64)) for c in columns), batch.column("held")], ["own", "spelled", "held"])

    found = counts.filter("held > 0").mapInArrow(levels, "own bigint, spelled bigint, held bigint")
    rows = np.array([tuple(r) for r in found.groupBy("own", "spelled").agg(F.sum("held")).collect()], float).reshape(-1, 3)
    parts = np.column_stack([10 ** (rows[:, 0] / 20), 10 ** (rows[:, 1] / 20), np.full(len(rows), 1 / (words + 1))])
    weights = np.full(3, 1 / 3)
    for _ in range(ROUNDS if len(rows) else 0):
        credit = weights * parts
        sums = (credit * (rows[:, 2] / credit.sum(1))[:, None]).sum(0) + 1e-3
        weights = sums / sums.sum()
    return weights


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers byte place by byte place, as the high places are mostly zero."""
    places = np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T)
    return pa.compress(places, codec="zstd", asbytes=True)


def _unpacked(data: bytes, n: int) -> np.ndarray:
    places = np.frombuffer(pa.decompress(data, 8 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(places.reshape(8, n).T).view(np.uint64).ravel()


def _word_rows(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts with a 0 for each end token, and the number of tokens in each text."""
    own = [word_hashes((text.as_py() or b"").lower()) for text in texts.column("text")]
    end = np.zeros(1, np.uint64)
    return np.concatenate([part for words in own for part in (words, end)]), np.array([len(words) + 1 for words in own])


def _runs(words: np.ndarray) -> np.ndarray:
    """A row for each length up to ORDER: the hash of the run that ends at each token; one end token stands before a text."""
    before = [words]
    for k in range(1, ORDER):
        older = np.roll(words, k)
        older[:k] = 0
        before.append(np.where(before[-1] == 0, np.uint64(0), older) if k > 1 else older)
    rows = []
    for length in range(1, ORDER + 1):
        run = np.full(len(words), length, np.uint64)
        for k in reversed(range(length)):
            run = mixed(run * np.uint64(0x9E3779B97F4A7C15) + before[k])
        run >>= np.uint64(64 - HASH_BITS)
        rows.append(run & RUN_MASK if length > 1 else run)
    return np.stack(rows)


def _run_totals(chunked: DataFrame, groups: int) -> DataFrame:
    """For each chunk the counts of its distinct runs over all training texts, in the order of their hashes.

    Texts for weights have chunks of their own, below 0. These also get ``fit``, the counts without such texts.
    """
    edges = np.array([(k << HASH_BITS) // groups for k in range(1, groups)], np.uint64)

    def ask(texts: pa.Table) -> pa.Table:
        words, lengths = _word_rows(texts)
        trained = np.repeat(texts.column("part").to_numpy() != 0, lengths)
        runs, at = np.unique(_runs(words), return_inverse=True)
        times = np.bincount(at.ravel(), np.tile(trained, ORDER), len(runs))
        cuts = [0, *np.searchsorted(runs, edges), len(runs)]
        parts = [(k, slice(a, b)) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b]
        return pa.table({
            "chunk": pa.array([texts.column("chunk")[0].as_py()] * len(parts), pa.int64()),
            "group": pa.array([k for k, _ in parts], pa.int64()),
            "n": pa.array([part.stop - part.start for _, part in parts], pa.int64()),
            "runs": pa.array([_packed(np.diff(runs[part], prepend=np.uint64(0))) for _, part in parts], pa.binary()),
            "times": pa.array([_packed(times[part]) for _, part in parts], pa.binary()),
        })

    def add(asked: pa.Table) -> pa.Table:
        chunks, sizes = asked.column("chunk").to_pylist(), asked.column("n").to_pylist()
        runs = np.concatenate([np.cumsum(_unpacked(r.as_py(), n), dtype=np.uint64) for r, n in zip(asked.column("runs"), sizes, strict=True)])
        times = np.concatenate([_unpacked(t.as_py(), n) for t, n in zip(asked.column("times"), sizes, strict=True)])
        _, at = np.unique(runs, return_inverse=True)
        held = np.repeat(np.array(chunks) < 0, sizes)
        stops = np.cumsum(sizes)
        columns = {"chunk": asked.column("chunk"), "group": asked.column("group"), "n": asked.column("n")}
        for name, own in (("total", times), ("fit", times * ~held)):
            totals = np.bincount(at, own)
            asks = [name == "total" or chunk < 0 for chunk in chunks]
            packed = [_packed(totals[at[b - n : b]]) if ask else None for n, b, ask in zip(sizes, stops, asks, strict=True)]
            columns[name] = pa.array(packed, pa.binary())
        return pa.table(columns)

    asked = chunked.select("text", "part", "chunk").groupBy("chunk").applyInArrow(ask, "chunk bigint, group bigint, n bigint, runs binary, times binary")
    return asked.groupBy("group").applyInArrow(add, "chunk bigint, group bigint, n bigint, total binary, fit binary")


def _counts(words: np.ndarray, totals: pa.Table, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """How often the runs that end at each token occur in training texts, a row for each length; and the numbers of the runs."""
    _, at = np.unique(_runs(words), return_inverse=True)
    at = at.reshape(ORDER, -1)
    totals = totals.sort_by("group")
    sizes = totals.column("n").to_pylist()
    found = np.concatenate([_unpacked(t.as_py(), n) for t, n in zip(totals.column(kind), sizes, strict=True)])
    return found[at].astype(float), at


def _own(at: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How often each run occurs in its own text."""
    text = np.repeat(np.arange(len(lengths)), lengths)
    _, place, times = np.unique(at + text * (at.max() + 1), return_inverse=True, return_counts=True)
    return times[place].reshape(at.shape)


def _shares(counts: np.ndarray, lengths: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length above 1 the share of a run among those with the same words before, and the bucket of these words."""
    stop = np.cumsum(lengths)
    contexts = np.roll(counts[:-1], 1, axis=1)
    contexts[:, stop - lengths] = counts[0, stop - 1]
    return [(_share(own, context), _bucket(context)) for own, context in zip(counts[1:], contexts, strict=True)]


def text_scores(docs: DataFrame) -> DataFrame:
    """Per document the log10 probability of its text under the model and under smoothed word frequencies.

    A tenth of the documents (by a checksum of the id) is held out of all training. Null texts count as
    empty: just the end token. Counts of words and of runs of up to ORDER words cover all training documents.
    ``fresh_score`` leaves out what a document itself adds to the counts, so that texts of the training documents
    compare with new ones.
    Texts are scored in chunks of about CHUNK_BYTES, each with the counts of its own runs only; just the table of
    byte trigrams, which can't have more than 2^24 entries, goes to every executor.
    """
    spark = docs.sparkSession
    part = F.coalesce(fold("doc_id", 10), F.lit(2))
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"), part.alias("part"))
    train = rows.filter("part != 0").select("text", F.expr("int(part = 1)").alias("part"))
    counts = train.mapInArrow(_count_words, "word binary, fit bigint, held bigint").groupBy("word")
    counts = stored(counts.agg(F.sum("fit").alias("fit"), F.sum("held").alias("held")))
    n, v, fit_tokens = counts.agg(F.coalesce(F.sum(F.expr("fit + held")), F.lit(0)), F.count("*"), F.coalesce(F.sum("fit"), F.lit(0))).first()

    grams = counts.mapInArrow(_count_trigrams, "gram bigint, fit bigint, held bigint").groupBy("gram")
    table = grams.agg(F.sum("fit").alias("fit"), F.sum("held").alias("held")).toArrow()
    model = spark.sparkContext.broadcast(SpellingModel(*(table.column(k).to_numpy() for k in ("gram", "fit", "held"))))
    weights = _word_weights(counts, model, fit_tokens, v)

    groups = 1 + (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // CHUNK_BYTES
    place = F.xxhash64("doc_id", "text")
    chunk = F.when(F.col("part") == 1, -1 - F.pmod(place, F.lit(1 + groups // 10))).otherwise(F.pmod(place, F.lit(groups)))
    chunked = rows.withColumn("chunk", chunk)
    totals = stored(_run_totals(chunked, groups))

    def spelling(texts: pa.Table, words: np.ndarray) -> np.ndarray:
        """The probability of each token by its bytes."""
        _, start, at = np.unique(words, return_index=True, return_inverse=True)
        spelled = [token for text in texts.column("text") for token in tokens(text.as_py())]
        return (10 ** np.maximum(model.value.log10([spelled[k] for k in start]), NEVER))[at]

    def alone(spelled: np.ndarray, count: np.ndarray, seen: int | np.ndarray) -> np.ndarray:
        """The probability of each token whatever stands before it."""
        return weights[0] * count / np.maximum(1, seen) + weights[1] * spelled + weights[2] / (v + 1)

    def learn(texts: pa.Table, totals: pa.Table) -> pa.Table:
        """How much of the tokens after contexts of each bucket the longer run explains, by expectation-maximisation."""
        words, lengths = _word_rows(texts)
        counts, _ = _counts(words, totals, "fit")
        below, out = alone(spelling(texts, words), counts[0], fit_tokens), []
        for order, (share, bucket) in enumerate(_shares(counts, lengths)):
            times = np.bincount(bucket, minlength=32)
            weight = np.full(32, 0.5)
            for _ in range(ROUNDS):
                longer = weight[bucket] * share
                credit = np.bincount(bucket, longer / (longer + (1 - weight[bucket]) * below), 32)
                weight = credit / (times + 1e-3)
            below = weight[bucket] * share + (1 - weight[bucket]) * below
            out += [(order, k, float(credit[k]), int(times[k])) for k in np.flatnonzero(times)]
        return pa.table(dict(zip(("order", "bucket", "credit", "times"), map(pa.array, zip(*out, strict=True)), strict=True)))

    def by_chunk(part: DataFrame):
        return part.groupBy("chunk")

    learnt = by_chunk(chunked.filter("part = 1")).cogroup(by_chunk(totals.filter("chunk < 0"))).applyInArrow(
        learn, "order bigint, bucket bigint, credit double, times bigint"
    )
    longer = np.zeros((ORDER - 1, 32))
    for order, bucket, share in learnt.groupBy("order", "bucket").agg(F.sum("credit") / (F.sum("times") + 1)).collect():
        longer[order, bucket] = share if bucket else 0

    def score(texts: pa.Table, totals: pa.Table) -> pa.Table:
        words, lengths = _word_rows(texts)
        counts, at = _counts(words, totals, "total")
        count, spelled = counts[0], spelling(texts, words)
        trained = np.repeat(texts.column("part").to_numpy() != 0, lengths)
        start = np.cumsum(lengths) - lengths

        def logs(counts: np.ndarray, seen: int | np.ndarray) -> pa.Array:
            chance = alone(spelled, counts[0], seen)
            for weight, (share, bucket) in zip(longer, _shares(counts, lengths), strict=True):
                chance = weight[bucket] * share + (1 - weight[bucket]) * chance
            return pa.array(np.add.reduceat(np.log10(chance), start))

        return pa.table({
            "doc_id": texts.column("doc_id"),
            "held_out": pa.array(texts.column("part").to_numpy() == 0),
            "n_tokens": pa.array(lengths, pa.int64()),
            "n_known": pa.array(np.add.reduceat((count > 0).astype(np.int64), start)),
            "train_tokens": pa.array([n] * len(lengths), pa.int64()),
            "base_score": pa.array(np.add.reduceat(np.log10((count + 0.1) / (n + 0.1 * (v + 1))), start)),
            "score": logs(counts, n),
            "fresh_score": logs(counts - _own(at, lengths) * trained, n - np.repeat(lengths, lengths) * trained),
        })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return by_chunk(chunked).cogroup(by_chunk(totals)).applyInArrow(
        score,
        f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double, fresh_score double",
    )
