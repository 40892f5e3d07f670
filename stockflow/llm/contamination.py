"""Find benchmark passages in documents with Wu-Manber search over words.

A shift table over two-word blocks says how far a position can move without
missing a test string; at shift 0 the block's hash selects the strings that end
in it, and a direct comparison confirms the occurrence. The words of many
documents form lanes that move together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.tables import stored
from stockflow.llm.text import alnum_text, mixed, word_hashes

WINDOW_WORDS = 10
LANE_WORDS = 2048
BATCH_WORDS = 4_000_000
TABLE_BITS = 20
PART_CHARS = 8_000_000
PIECE_WORDS = 10_000


class PhraseSearch:
    """Occurrences of word sequences of one length; ``phrases`` holds a row of word hashes each."""

    def __init__(self, phrases: np.ndarray, owners: list[set[int]]):
        self.length = phrases.shape[1]
        self.block = min(2, self.length)
        ends = self._block(phrases, np.full(len(phrases), self.length - 1))
        order = np.argsort(ends, kind="stable")
        self.ends, self.phrases = ends[order], phrases[order]
        self.owners = [owners[i] for i in order]
        most = self.length - self.block + 1
        self.shift = np.full(1 << TABLE_BITS, most, np.int64)
        for end in range(self.block - 1, self.length):
            key = self._slot(self._block(phrases, np.full(len(phrases), end)))
            np.minimum.at(self.shift, key, self.length - 1 - end)

    def _block(self, words: np.ndarray, end: np.ndarray) -> np.ndarray:
        rows = np.arange(len(end))
        return words[rows, end] if self.block == 1 else mixed(words[rows, end - 1]) + words[rows, end]

    def _slot(self, block: np.ndarray) -> np.ndarray:
        return (mixed(block) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The last positions of occurrences in ``words`` and the numbers of the phrases found."""
        n, length = len(words), self.length
        at = np.arange(length - 1, n, LANE_WORDS)
        stop = np.minimum(at + LANE_WORDS, n)
        ends, found = [], []
        while len(at):
            block = words[at] if self.block == 1 else mixed(words[at - 1]) + words[at]
            step = self.shift[self._slot(block)]
            hit = np.flatnonzero(step == 0)
            if len(hit):
                where = at[hit]
                low, high = (np.searchsorted(self.ends, block[hit], side) for side in ("left", "right"))
                while len(where := where[low < high]):
                    keep = low < high
                    low, high = low[keep], high[keep]
                    same = (words[where[:, None] + np.arange(1 - length, 1)] == self.phrases[low]).all(1)
                    ends.append(where[same])
                    found.append(low[same])
                    low = low + 1
            at = at + np.maximum(step, 1)
            at, stop = at[at < stop], stop[at < stop]
        empty = np.zeros(0, np.int64)
        return np.concatenate([empty, *ends]), np.concatenate([empty, *found])


class Benchmark:
    """The windows of benchmark items, searchable."""

    def __init__(self, items: list[tuple[str, str | None]], window: int = WINDOW_WORDS):
        self.names = sorted({name for name, _ in items})
        number = {name: i for i, name in enumerate(self.names)}
        by_length: dict[int, dict[bytes, set[int]]] = {}
        for name, text in items:
            words = word_hashes(alnum_text((text or "").encode()))
            length = min(window, len(words))
            for start in range(len(words) - length + 1 if length else 0):
                owners = by_length.setdefault(length, {}).setdefault(words[start : start + length].tobytes(), set())
                owners.add(number[name])
        self.searches = [
            PhraseSearch(np.frombuffer(b"".join(phrases), np.uint64).reshape(-1, length), list(phrases.values()))
            for length, phrases in sorted(by_length.items())
        ]

    def scan(self, texts: list[bytes]) -> tuple[list[int], list[np.ndarray], list[set[int]]]:
        """Per text its number of words, the places of words inside an occurrence, and the items found."""
        words = [word_hashes(alnum_text(text)) for text in texts]
        stops = np.cumsum([len(w) + 1 for w in words])
        flat = np.concatenate([part for w in words for part in (w, np.zeros(1, np.uint64))])
        edges = np.zeros(len(flat) + 1, np.int32)
        items: list[set[int]] = [set() for _ in texts]
        for search in self.searches:
            ends, found = search.find(flat)
            np.add.at(edges, ends - search.length + 1, 1)
            np.add.at(edges, ends + 1, -1)
            for text, phrase in zip(np.searchsorted(stops, ends, "right").tolist(), found.tolist(), strict=True):
                items[text] |= search.owners[phrase]
        inside = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
        starts = stops - [len(w) + 1 for w in words]
        low, high = np.searchsorted(inside, starts), np.searchsorted(inside, stops)
        places = [inside[a:b] - start for a, b, start in zip(low, high, starts, strict=True)]
        return [len(w) for w in words], places, items


def _groups(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts of a batch in groups of bounded size; null counts as empty."""
    group: list[bytes] = []
    size = 0
    for text in texts:
        group.append(text.as_py() or b"")
        size += len(group[-1])
        if size >= BATCH_WORDS:
            yield group
            group, size = [], 0
    if group:
        yield group


def _search(text: Column, items: DataFrame, window: int, places: bool = False) -> Column:
    """What each text shares with the items, which go to every executor; with ``places`` also which words."""
    shared = items.sparkSession.sparkContext.broadcast([(name, item) for name, item in items.collect()])
    kind = "n_words bigint, n_hit bigint, items array<string>" + ", places array<int>" * places

    @F.arrow_udf(f"struct<{kind}>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tests = Benchmark(shared.value, window)
        for texts in batches:
            n_words: list[int] = []
            hits: list[np.ndarray] = []
            found: list[list[str]] = []
            for group in _groups(texts):
                words, inside, items = tests.scan(group)
                n_words += words
                hits += inside
                found += [[tests.names[i] for i in sorted(own)] for own in items]
            columns = {
                "n_words": pa.array(n_words, pa.int64()),
                "n_hit": pa.array([len(own) for own in hits], pa.int64()),
                "items": pa.array(found, pa.list_(pa.string())),
            }
            if places:
                columns["places"] = pa.array(hits, pa.list_(pa.int32()))
            yield pa.StructArray.from_arrays(list(columns.values()), list(columns))

    return scan(text.cast("binary"))


def _pieces(items: DataFrame, window: int) -> DataFrame:
    """Cut long items into pieces that overlap by all but one word of a window, so that every window stays whole."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(batch.column("item_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                words = alnum_text((text or "").encode()).split()
                starts = range(0, max(1, len(words) - window + 1), PIECE_WORDS)
                pieces = [b" ".join(words[k : k + PIECE_WORDS + window - 1]).decode() for k in starts]
                yield pa.RecordBatch.from_pydict({"item_id": [name] * len(pieces), "text": pieces})

    return items.mapInArrow(cut, "item_id string, text string")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Add to each document a struct ``hits`` with what it shares with the benchmark.

    Its fields: ``n_words``, ``n_hit`` (words inside an occurrence of a window of
    ``window`` item words), ``items`` (sorted ids of the items found). An item
    of fewer words is one window; null or empty texts and items have none. A
    null item id counts as the empty id. An existing column ``hits`` is replaced.

    The items are sent to every executor. A benchmark of more than about PART_CHARS characters
    is searched in parts, each in a pass over the documents, and what the parts find is merged by text.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    parts = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_CHARS
    if parts == 1:
        return docs.withColumn("hits", _search(F.col("text"), items, window))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    pieces = stored(_pieces(items, window).withColumn("part", part))
    key = F.sha2(F.col("text").cast("binary"), 256)
    found = None
    for k in range(1, parts):
        own = pieces.filter(F.col("part") == k).select("item_id", "text")
        hits = docs.select(key.alias("_text_key"), _search(F.col("text"), own, window, places=True).alias("hits"))
        rows = stored(hits.filter("hits.n_hit > 0").select("_text_key", "hits.places", "hits.items").distinct())
        found = rows if found is None else found.union(rows)
    merged = found.groupBy("_text_key").agg(F.struct(
        F.flatten(F.collect_list("places")).alias("places"), F.flatten(F.collect_list("items")).alias("items")
    ).alias("_found"))
    own = pieces.filter("part = 0").select("item_id", "text")
    first = docs.withColumn("hits", _search(F.col("text"), own, window, places=True)).withColumn("_text_key", key)

    def both(name: str, kind: str) -> Column:
        return F.array_distinct(F.concat(f"hits.{name}", F.coalesce(f"_found.{name}", F.array().cast(kind))))

    whole = F.struct(
        F.col("hits.n_words").alias("n_words"), F.size(both("places", "array<int>")).cast("bigint").alias("n_hit"), F.array_sort(both("items", "array<string>")).alias("items")
    )
    return first.join(merged, "_text_key", "left").withColumn("hits", whole).drop("_text_key", "_found")


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document, how many of its words stand in benchmark passages, and a digest of the items."""
    hits = benchmark_hits(docs.select("doc_id", "text"), benchmark).select("doc_id", "hits.*")
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


