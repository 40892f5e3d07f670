"""Byte-level BPE encoding and decoding with numpy matrices.

The pieces of a text that the cache does not know yet are sorted into matrices
by length, one piece per row. Each round finds every row's pairs in a hashed
table, merges the leftmost pair of the lowest rank and closes the gap, so a
matrix loses one column a round. Rows without a pair left are done.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int32(2**31 - 1)
LONG_PIECE = 256
CACHED_PIECES = 150_000
GROUP_PIECES = 100_000
MATRIX_CELLS = 1 << 20
# White space on both sides of a space, or a zero byte: such a text is split as a whole.
JOINED = re.compile(r"\s (?:\s|\Z)|\0")


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file (base64 and rank on each line), by rank."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * (1 + max(int(rank) for _, rank in pairs))
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class PairTable:
    """Rank of a pair of token ids, in an open-addressing hash table."""

    def __init__(self, tokens: list[bytes], ranks: dict[bytes, int]):
        found = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                a, b = ranks.get(token[:cut]), ranks.get(token[cut:])
                if a is not None and b is not None:
                    found[a << 32 | b] = rank
        self.bits = max(4, (4 * len(found) + 1).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NONE, np.int32)
        keys, ranks_ = np.fromiter(found, np.int64, len(found)), np.fromiter(found.values(), np.int32, len(found))
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] == -1
            self.keys[slot[free]], self.ranks[slot[free]] = keys[free], ranks_[free]
            left = self.keys[slot] != keys
            self.ranks[slot[~left]] = ranks_[~left]
            keys, ranks_, slot = keys[left], ranks_[left], (slot[left] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; NONE where it doesn't merge."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slot = self._slot(keys)
        out = np.full(len(keys), NONE, np.int32)
        todo = np.arange(len(keys))
        while len(todo):
            seen = self.keys[slot]
            hit = seen == keys[todo]
            out[todo[hit]] = self.ranks[slot[hit]]
            more = ~hit & (seen != -1)
            todo, slot = todo[more], (slot[more] + 1) & ((1 << self.bits) - 1)
        return out.reshape(left.shape)


class BytePairCoder:
    """Encode and decode texts by a list of tokens in rank order."""

    def __init__(self, tokens: list[bytes], split: str = SPLIT):
        self.tokens = tokens
        self.ids = {token: rank for rank, token in enumerate(tokens) if token}
        self.pairs = PairTable(tokens, self.ids)
        self.first = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(split)
        self.cache: dict[str, bytes] = {}

    def _units(self, text: str) -> list[str]:
        """Parts that split alike alone and in the text: cut before single spaces, which only a following word can take."""
        if JOINED.search(text):
            return self.split.findall(text)
        return text.replace(" ", "\0 ").split("\0")

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        group: list[list[str]] = []
        size = 0
        for text in texts:
            group.append(self._units(text))
            size += len(group[-1])
            if size >= GROUP_PIECES:
                yield from self._encode(group)
                group, size = [], 0
        yield from self._encode(group)

    def forget(self) -> None:
        """Free the cache; Python workers live on between tasks."""
        self.cache = {}

    def _encode(self, group: list[list[str]]) -> list[bytes]:
        units = set().union(*group)
        new = units.difference(self.cache)
        if len(self.cache) + len(new) > CACHED_PIECES:
            self.cache.clear()
            new = units
        plain = {unit for unit in new if unit.lstrip(" ").isalpha() and unit[1:].isalpha()}
        pieces = {unit: self.split.findall(unit) for unit in new - plain}
        known = self._merged(plain.union(*pieces.values()))
        self.cache.update((unit, known[unit]) for unit in plain)
        self.cache.update((unit, b"".join(map(known.__getitem__, parts))) for unit, parts in pieces.items())
        return [b"".join(map(self.cache.__getitem__, text)) for text in group]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _merged(self, pieces: set[str]) -> dict[str, bytes]:
        known: dict[str, bytes] = {}
        by_length: dict[int, tuple[list[str], list[bytes]]] = {}
        for piece in pieces:
            data = piece.encode()
            if (whole := self.ids.get(data)) is not None:
                known[piece] = whole.to_bytes(4, "little")
            elif len(data) > LONG_PIECE:
                known[piece] = self._merge_long(data)
            else:
                names, rows = by_length.setdefault(len(data), ([], []))
                names.append(piece)
                rows.append(data)
        for length, (names, rows) in by_length.items():
            step = max(1, MATRIX_CELLS // length)
            for at in range(0, len(rows), step):
                part = b"".join(rows[at : at + step])
                matrix = self.first[np.frombuffer(part, np.uint8).reshape(-1, length)]
                known.update(zip(names[at : at + step], self._merge(matrix), strict=True))
        return known

    def _merge(self, matrix: np.ndarray) -> list[bytes]:
        done: list[bytes] = [b""] * len(matrix)
        rows = np.arange(len(matrix))
        ranks = self.pairs.rank(matrix[:, :-1], matrix[:, 1:])
        while len(rows):
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NONE)
            over = best == NONE
            ids, size = matrix[over].astype("<u4").tobytes(), 4 * matrix.shape[1]
            for k, row in enumerate(rows[over].tolist()):
                done[row] = ids[k * size : (k + 1) * size]
            rows, matrix, ranks, at, best = rows[~over], matrix[~over], ranks[~over], at[~over], best[~over]
            if not len(rows):
                break
            k = np.arange(len(rows))
            matrix[k, at] = best
            keep = np.ones(matrix.shape, bool)
            keep[k, at + 1] = False
            matrix = matrix[keep].reshape(len(rows), -1)
            keep = np.ones(ranks.shape, bool)
            keep[k, at] = False
            ranks = ranks[keep].reshape(len(rows), -1)
            left, right = np.flatnonzero(at > 0), np.flatnonzero(at < matrix.shape[1] - 1)
            for row, col in ((left, at[left] - 1), (right, at[right])):
                ranks[row, col] = self.pairs.rank(matrix[row, col], matrix[row, col + 1])
        return done

    def _merge_long(self, data: bytes) -> bytes:
        """The same merges for a piece too long for a matrix, with a queue over linked neighbours."""
        ids: list[int] = self.first[np.frombuffer(data, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))

        def rank(i: int) -> int | None:
            return self.ids.get(self.tokens[ids[i]] + self.tokens[ids[after[i]]]) if after[i] < len(ids) else None

        queue = [(r, i) for i in range(len(ids)) if (r := rank(i)) is not None]
        heapq.heapify(queue)
        while queue:
            r, i = heapq.heappop(queue)
            if ids[i] < 0 or rank(i) != r:
                continue
            gone = after[i]
            ids[i], ids[gone], after[i] = r, -1, after[gone]
            if after[i] < len(ids):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and (new := rank(k)) is not None:
                    heapq.heappush(queue, (new, k))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()


_coders: dict[str, BytePairCoder] = {}


def _coder(path: str) -> BytePairCoder:
    """One coder for each rank file and Python worker."""
    if path not in _coders:
        _coders[path] = BytePairCoder(read_ranks(path))
    return _coders[path]


def token_ids(text: Column, ranks_path: str) -> Column:
    """The token ids of a text as little-endian unsigned 32-bit integers; a null text has none.

    ``ranks_path`` names a rank file that every executor can read.
    """

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(ranks_path)
        for texts in batches:
            yield pa.array(coder.encode(t.as_py() or "" for t in texts), pa.binary())
        coder.forget()

    return encode(text)


def decoded(ids: Column, ranks_path: str) -> Column:
    """The bytes that a column of token ids stands for; null gives no bytes."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(ranks_path)
        for column in batches:
            yield pa.array((coder.decode(i.as_py() or b"") for i in column), pa.binary())

    return decode(ids)


def encoding_digest(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document the number of tokens and digests of the ids and of the bytes decoded from them.

    Null and empty texts have no tokens. Repeated rows each give a row.
    """

    @F.arrow_udf("struct<n_tokens bigint, ids_sha256 string, decoded_sha256 string>")
    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(ranks_path)
        for texts in batches:
            n, ids_hex, back_hex = [], [], []
            for ids in coder.encode(t.as_py() or "" for t in texts):
                n.append(len(ids) // 4)
                ids_hex.append(hashlib.sha256(ids).hexdigest())
                back_hex.append(hashlib.sha256(coder.decode(ids)).hexdigest())
            yield pa.StructArray.from_arrays(
                [pa.array(n, pa.int64()), pa.array(ids_hex, pa.string()), pa.array(back_hex, pa.string())],
                ["n_tokens", "ids_sha256", "decoded_sha256"],
            )
        coder.forget()

    return docs.select("doc_id", digest("text").alias("d")).select("doc_id", "d.*")
