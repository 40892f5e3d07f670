"""BPE over words with word ends, merging all words of a batch together.

The words that the cache does not know yet are laid out one after the other. An index maps
each pair of neighbours that can merge to all positions where it stands. The pairs are taken
by ascending rank: every occurrence is merged, from the left, and the pairs that appear on
either side are added to the lists of their own ranks.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CACHED_PARTS = 200_000
GROUP_PARTS = 300_000
LONG_PART = 200
# Letters that every normalizer of this family only turns into lower case, and that stand together.
PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
# Marks that stand together too, and begin no word of their own with letters.
MARKS = '.,;:!?)"'


def _byte_names() -> dict[int, str]:
    """The character that stands for each byte in such vocabularies: itself if it can be seen, else one from U+0100 on."""
    seen = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    return {b: chr(b) for b in seen} | {b: chr(0x100 + i) for i, b in enumerate(b for b in range(256) if b not in seen)}


def _apart(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of the places of a pair of equal tokens, from the left those that don't overlap."""
    taken, out = -1, []
    for place, following in zip(at.tolist(), after[at].tolist(), strict=True):
        if place != taken:
            out.append(place)
            taken = following
    return np.array(out, at.dtype)


class WordPairCoder:
    """Encode and decode texts by a tokenizer file with merges and word ends.

    The file's own normalizer and splitter give the words; only the merging is done here.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as lines:
            data = json.load(lines)
        vocabulary, merges, added = data["model"]["vocab"], data["model"]["merges"], data["added_tokens"]
        if any(t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"] for t in added) or data["decoder"]:
            raise ValueError(f"{path} asks for special tokens or a decoder that are not supported")
        self.special = {t["content"]: t["id"].to_bytes(4, "little") for t in added}
        names = {i: t for t, i in vocabulary.items()} | {t["id"]: t["content"] for t in added}
        self.tokens = [names.get(i, "") for i in range(max(names) + 1)]

        parts = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        self.pairs = [(vocabulary[a], vocabulary[b]) for a, b in parts]
        self.merged = [vocabulary[a + b] for a, b in parts]
        made = {token: rank for rank, token in enumerate(self.merged)}
        if len(made) < len(parts) or any(made.get(token, -1) > rank for rank, pair in enumerate(self.pairs) for token in pair):
            raise ValueError(f"{path} has merges that use what later merges make")
        keys = np.array([a << 32 | b for a, b in self.pairs], np.int64)
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]

        self.bytes = {c: b for b, c in _byte_names().items()}
        inner, end = range(256), data["model"]["end_of_word_suffix"] or ""
        self.inner = np.array([vocabulary[_byte_names()[b]] for b in inner], np.int32)
        self.last = np.array([vocabulary[_byte_names()[b] + end] for b in inner], np.int32)
        tool = Tokenizer.from_file(path)
        self.normalizer, self.splitter = tool.normalizer, tool.pre_tokenizer
        # Without special tokens, a pattern that never matches.
        self.marks = re.compile("(" + ("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)") + ")")
        self.cache: dict[str, bytes] = {}

    def _words(self, part: str) -> list[bytes]:
        text = self.normalizer.normalize_str(part) if self.normalizer else part
        return [bytes(map(self.bytes.__getitem__, word)) for word, _ in self.splitter.pre_tokenize_str(text)]

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        group: list[list[str]] = []
        size = 0
        for text in texts:
            # No word reaches over a space or a line end, whatever stands around it.
            group.append(text.replace("\n", " ").split(" "))
            size += len(group[-1])
            if size >= GROUP_PARTS:
                yield from self._encode(group)
                group, size = [], 0
        yield from self._encode(group)

    def forget(self) -> None:
        """Free the cache; Python workers live on between tasks."""
        self.cache = {}

    def _encode(self, group: list[list[str]]) -> list[bytes]:
        parts = set().union(*group)
        new = parts.difference(self.cache)
        if len(self.cache) + len(new) > CACHED_PARTS:
            self.cache, new = {}, parts
        plain, mixed = {}, {}
        for part in new:
            letters = part.rstrip(MARKS)
            if PLAIN(letters):
                plain[part] = letters.lower().encode(), part[len(letters) :].encode()
            else:
                pieces = self.marks.split(part)
                mixed[part] = [w for piece in pieces for w in ([piece] if piece in self.special else self._words(piece))]
        words = set().union(*plain.values(), *mixed.values()).difference(self.special, [b""])
        known = self._merge(list(words)) | self.special | {b"": b""}
        self.cache.update((part, known[word] + known[marks]) for part, (word, marks) in plain.items())
        self.cache.update((part, b"".join(map(known.__getitem__, words))) for part, words in mixed.items())
        out = [b"".join(map(self.cache.__getitem__, text)) for text in group]
        for part in new:
            if len(part) > LONG_PART:
                del self.cache[part]
        return out

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids, or -1."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.by_key[at], -1)

    def _merge(self, words: list[bytes]) -> dict[bytes, bytes]:
        """The ids of each word."""
        if not words:
            return {}
        # The words in a row, each followed by a gap of -1; what a merge swallows becomes -2.
        data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
        gaps = np.cumsum([len(word) + 1 for word in words]) - 1
        ids = self.inner[data]
        ids[gaps - 1] = self.last[data[gaps - 1]]
        ids[gaps] = -1
        after, before = np.arange(1, len(ids) + 1, dtype=np.int32), np.arange(-1, len(ids) - 1, dtype=np.int32)
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(left: np.ndarray) -> None:
            """Put the pairs that begin at these positions on the lists of their ranks."""
            left = left[(ids[left] >= 0)]
            ranks = self._ranks(ids[left], ids[after[left]])
            left, ranks = left[ranks >= 0], ranks[ranks >= 0]
            order = np.argsort(ranks, kind="stable")
            left, ranks = left[order], ranks[order]
            cuts = [0, *(np.flatnonzero(np.diff(ranks)) + 1).tolist(), len(ranks)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if a < b:
                    rank = int(ranks[a])
                    if rank not in places:
                        places[rank] = []
                        heapq.heappush(active, rank)
                    places[rank].append(left[a:b])

        add(np.arange(len(ids) - 1, dtype=np.int32))
        while active:
            rank = heapq.heappop(active)
            left, right = self.pairs[rank]
            at = np.sort(np.concatenate(places.pop(rank)))
            first = np.ones(len(at), bool)
            first[1:] = at[1:] != at[:-1]
            at = at[(ids[at] == left) & (ids[after[at]] == right) & first]
            if left == right:
                at = _apart(at, after)
            if not len(at):
                continue
            gone = after[at]
            follower = after[gone]
            ids[at], ids[gone] = self.merged[rank], -2
            after[at], before[follower] = follower, at
            add(np.concatenate([at, before[at[before[at] >= 0]]]))
        kept = ids >= 0
        flat = ids[kept].astype("<u4").tobytes()
        ends = (4 * np.cumsum(kept)[gaps]).tolist()
        return {word: flat[a:b] for word, a, b in zip(words, [0, *ends], ends, strict=False)}

    def decode(self, ids: bytes) -> str:
        """The tokens that ids stand for, with a space between them, as the file names no decoder."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_coders: dict[str, WordPairCoder] = {}


def _coder(path: str) -> WordPairCoder:
    """One coder for each tokenizer file and Python worker."""
    if path not in _coders:
        _coders[path] = WordPairCoder(path)
    return _coders[path]


def word_token_ids(text: Column, tokenizer_path: str) -> Column:
    """The token ids of a text; none for a null text. Every executor must be able to read the file."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(tokenizer_path)
        for texts in batches:
            rows = [np.frombuffer(ids, "<i4") for ids in coder.encode(t.as_py() or "" for t in texts)]
            yield pa.array(rows, pa.list_(pa.int32()))
        coder.forget()

    return encode(text)


def word_encoding_digest(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the text decoded from them.

    Null and empty texts have no tokens. Repeated rows each give a row, an empty table none.
    """

    @F.arrow_udf("struct<n_tokens bigint, ids_sha256 string, decoded_sha256 string>")
    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(tokenizer_path)
        numbers = [str(i) for i in range(len(coder.tokens))]
        for texts in batches:
            n, ids_hex, back_hex = [], [], []
            for ids in coder.encode(t.as_py() or "" for t in texts):
                n.append(len(ids) // 4)
                named = " ".join(map(numbers.__getitem__, np.frombuffer(ids, "<u4").tolist()))
                ids_hex.append(hashlib.sha256(named.encode()).hexdigest())
                back_hex.append(hashlib.sha256(coder.decode(ids).encode()).hexdigest())
            yield pa.StructArray.from_arrays(
                [pa.array(n, pa.int64()), pa.array(ids_hex, pa.string()), pa.array(back_hex, pa.string())],
                ["n_tokens", "ids_sha256", "decoded_sha256"],
            )
        coder.forget()

    return docs.select("doc_id", digest("text").alias("d")).select("doc_id", "d.*")
