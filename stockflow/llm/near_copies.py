"""Link documents whose sets of word shingles have a Jaccard similarity of 0.8 or more.

An index holds, for each rare shingle, the sets that have it early in a common
order. Only the lists of shingles that several sets share matter. Sets that share
lists are first compared with one leader; most near copies join its group there, and
pairs within a group are never formed. Sets that follow one leader in great number
get an index of their own, which tells them apart by what they don't share.
The remaining lists are joined in blocks sorted by size and position, whole
blocks being skipped where no member can reach the similarity.

Equal sets count once throughout. Shingles and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.components import components
from stockflow.llm.tables import sized, stored
from stockflow.llm.text import mixed, shingles, word_hashes

# Shingles below this share of the hash range are counted; the index needs a fifth of each set.
LOW = 1 << 61
BLOCK_ROWS = 64
# Leaders that a set is compared with, one after the other, before its remaining pairs.
TURNS = 3
LIKE = "intersection * 100 >= (n_a + n_b - intersection) * 80"


def _tokens(text: bytes | None) -> np.ndarray:
    return np.unique(shingles(word_hashes((text or b"").lower())) >> np.uint64(1)).astype(np.int64)


def _needed(n: int) -> int:
    """Of n shingles in a common order, how many of the first must hold one of any similar set."""
    return n - -(-4 * n // 5) + 1


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document its set's size and hash, and the tokens to index; equal sets give them once a task."""
    seen: set[int] = set()
    for batch in batches:
        sizes, keys, lows, index = [], [], [], []
        for text in batch.column("text"):
            tokens = _tokens(text.as_py())
            n = len(tokens)
            key = int(mixed(tokens.astype(np.uint64) + np.uint64(n)).sum(dtype=np.uint64) >> np.uint64(1)) if n else None
            low = int(np.searchsorted(tokens, LOW))
            sizes.append(n)
            keys.append(key)
            lows.append(low)
            index.append([] if not n or key in seen else tokens[: max(low, _needed(n))])
            seen.add(key)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(lows, pa.int64()), pa.array(index, pa.list_(pa.int64()))],
            ["doc_id", "n", "key", "low", "tokens"],
        )


def _token_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array((_tokens(text.as_py()).tobytes() for text in texts), pa.binary())


def _shared_tokens(sets: DataFrame) -> DataFrame:
    """(token, key) of the tokens that several sets have, with the length of their list."""
    token = Window.partitionBy("token")
    postings = sets.select("key", F.explode("tokens").alias("token"))
    ends = {"first": F.min("key").over(token), "last": F.max("key").over(token), "many": F.count("*").over(token)}
    return postings.withColumns(ends).filter("first < last").select("token", "key", "many").distinct()


def _index(shared: DataFrame, ids: DataFrame) -> DataFrame:
    """The inverted lists: (token, id, n, place), rare tokens first in the common order."""
    own = Window.partitionBy("id")
    rows = shared.join(ids, "key").withColumn("common", F.sum(F.expr(f"int(token < {LOW})")).over(own))
    order = own.orderBy(F.expr(f"token >= {LOW}"), F.expr(f"if(token < {LOW}, many, 0)"), "token")
    # Tokens that no other set has come first; those from LOW on were cut to the places needed.
    place = F.row_number().over(order) + F.col("low") - F.col("common")
    rows = rows.withColumn("place", place).filter(f"token >= {LOW} or place <= n - ceil(n * 4 / 5D) + 1")
    return rows.select("token", "id", "n", "place")


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the size of the intersection and both sizes to pairs (a, b)."""

    @F.arrow_udf("bigint")
    def both(left: pa.Array, right: pa.Array) -> pa.Array:
        counts = (
            len(np.intersect1d(np.frombuffer(a.as_py(), np.int64), np.frombuffer(b.as_py(), np.int64), assume_unique=True))
            for a, b in zip(left, right, strict=True)
        )
        return pa.array(counts, pa.int64())

    left = sets.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("grams").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("grams").alias("of_b"))
    rows = pairs.join(right, "b").join(left, "a")
    return rows.withColumn("intersection", both("of_a", "of_b")).drop("of_a", "of_b")


def _grouped(index: DataFrame, groups: DataFrame) -> DataFrame:
    """The lists that reach over several groups, with the group ``own`` of each set and the smallest, ``main``."""
    token = Window.partitionBy("token")
    rows = index.join(groups, "id", "left").withColumn("own", F.coalesce("component", "id"))
    return rows.withColumns({"main": F.min("own").over(token), "last": F.max("own").over(token)}).filter("main < last")


def _leaders(index: DataFrame, groups: DataFrame, turn: int) -> DataFrame:
    """For each set outside the main groups of its lists, the member of one that leads most of the lists."""
    token = Window.partitionBy("token")
    order = F.xxhash64("id", F.lit(turn)) if turn else F.col("id")
    head = F.min(F.struct("own", order.alias("order"), "id")).over(token)
    led = _grouped(index, groups).withColumn("head", head).filter("own != main").groupBy("id", F.col("head.id").alias("leader"))
    best = F.max_by("leader", F.struct("count", -F.xxhash64("leader")))
    return led.count().groupBy("id").agg(best.alias("leader")).select(F.col("id").alias("a"), F.col("leader").alias("b"))


def _crowd_index(crowds: DataFrame, sets: DataFrame) -> DataFrame:
    """Lists of all tokens for the sets that follow one leader, kept apart for each such crowd.

    Near copies share almost every token, so here a token's place counts the tokens that set one
    copy apart from the others. Two sets are alike only if few such tokens come before the first
    common one in both, which leaves few lists of any length.
    """

    @F.arrow_udf("array<bigint>")
    def unpacked(column: pa.Array) -> pa.Array:
        return pa.array((np.frombuffer(grams.as_py(), np.int64) for grams in column), pa.list_(pa.int64()))

    rows = sets.join(crowds, "id").select("id", "n", "crowd", F.explode(unpacked("grams")).alias("gram"))
    token = Window.partitionBy("crowd", "gram")
    rows = rows.withColumn("many", F.count("*").over(token))
    rows = rows.withColumn("place", F.row_number().over(Window.partitionBy("id").orderBy("many", "gram")))
    near = rows.filter("many > 1 and (place - 1) * 4 <= n").withColumn("low", F.min("place").over(token))
    near = near.filter("(place + low - 2) * 4 <= n")
    return near.select(F.xxhash64("crowd", "gram").alias("token"), "id", "n", F.col("place").cast("bigint").alias("place"))


def _other_pairs(index: DataFrame, groups: DataFrame, crowds: DataFrame) -> DataFrame:
    """Pairs of sets in different groups and crowds that share an indexed token and may be similar."""
    rows = stored(_grouped(index, groups).join(crowds, "id", "left").select("token", "id", "n", "place", "own", "main", "crowd"))
    order = Window.partitionBy("token", "crowd").orderBy("n", "place", "id")
    member = F.struct("id", "n", "place", "own", "main")
    blocks = (
        rows.withColumn("block", F.floor((F.row_number().over(order) - 1) / BLOCK_ROWS)).groupBy("token", "crowd", "block")
        .agg(F.min("n").alias("low_n"), F.max("n").alias("high_n"), F.min("place").alias("low_place"), F.collect_list(member).alias("members"))
    )
    # A set outside the list's main group meets every block; block bounds, then its members' own, rule most out.
    probe = rows.filter("own != main").select("token", F.struct("id", "n", "place", "own", "crowd").alias("x"))
    near = """(crowd is null or x.crowd is null or crowd != x.crowd) and x.n * 4 <= high_n * 5 and low_n * 4 <= x.n * 5
        and (x.place + low_place - 2) * 9 <= x.n + high_n"""
    pairs = probe.join(blocks, "token").filter(near).select("x", F.explode("members").alias("y"))
    return pairs.filter(
        """x.own != y.own and (y.own = y.main or x.id < y.id) and x.n * 4 <= y.n * 5 and y.n * 4 <= x.n * 5
        and 9 * (1 + least(x.n - x.place, y.n - y.place)) >= 4 * (x.n + y.n) and (x.place + y.place - 2) * 9 <= x.n + y.n"""
    ).select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b"))


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``n_shingles`` and ``component_id``.

    A set holds the distinct shingles of five words between white space, A-Z in lower
    case; a shorter text is one shingle. The component is the smallest doc_id that
    links lead to, the row's own included. A null, empty or blank text has no
    shingles and no links. Ids should be unique; rows of one id share its links, and a
    row without an id has none.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sets = stored(texts.mapInArrow(_indexed, f"doc_id {id_type}, n bigint, key bigint, low bigint, tokens array<bigint>"))
    ids = sets.filter("key is not null").groupBy("key").agg(F.min("doc_id").alias("id"), F.first("n").alias("n"), F.first("low").alias("low"))
    ids = stored(ids)
    index = stored(_index(_shared_tokens(sets), ids))

    shared = index.withColumn("many", F.count("*").over(Window.partitionBy("token"))).filter("many > 1")
    wanted = sized(stored(shared.select(F.col("id").alias("doc_id")).distinct()))
    full = texts.join(wanted, "doc_id", "left_semi").select(F.col("doc_id").alias("id"), F.arrow_udf(_token_bytes, "binary")("text").alias("grams"))
    full = stored(full.withColumn("n", (F.length("grams") / 8).cast("bigint")).dropDuplicates(["id"]))

    links = groups = None
    tried = []
    for turn in range(TURNS):
        groups = components(links) if links else ids.select("id", F.col("id").alias("component")).limit(0)
        tried.append(stored(_compared(_leaders(index, groups, turn), full)))
        new = tried[-1].filter(LIKE).select("a", "b")
        links = links.union(new) if links else new
    groups = components(links)
    led = tried[0].select(F.col("a").alias("id"), F.col("b").alias("crowd"))
    crowded = led.groupBy("crowd").count().filter(f"count > {BLOCK_ROWS}").select("crowd")
    crowds = stored(led.join(crowded, "crowd"))
    nobody = crowds.limit(0)
    pairs = _other_pairs(index, groups, crowds).union(_other_pairs(_crowd_index(crowds, full), groups, nobody)).distinct()
    more = stored(_compared(pairs, full).filter(LIKE).select("a", "b"))
    if not more.isEmpty():
        groups = components(links.union(more))

    of_set = ids.join(groups, "id", "left").select("key", F.coalesce("component", "id").alias("component_id"))
    rows = sets.select("doc_id", F.col("n").alias("n_shingles"), "key").join(of_set, "key", "left")
    return rows.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """The documents but for those that have a near copy, or a chain of them, with a smaller id."""
    groups = near_copy_groups(docs)
    gone = stored(groups.filter("component_id < doc_id").select("doc_id").distinct())
    return docs.join(sized(gone), "doc_id", "left_anti").select(docs.columns)
