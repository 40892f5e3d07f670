"""Judge urls by glob rules that one bit-parallel automaton matches together.

All patterns are packed into multiword Shift-And masks. Each character of a url
advances every pattern with a few word operations, and numpy does so for many
urls at once. In a pattern ``*`` stands for any run without a slash, ``**`` for
any run and ``?`` for one character other than a slash.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_CHARS = 1_000_000


@dataclass(frozen=True)
class Rule:
    """``scope`` is a host and the start of a path, such as ``example.org/fr/``; subdomains count too."""

    verdict: str
    scope: str

    @property
    def glob(self) -> str:
        return f"*.{self.scope}**"


SCOPES = (
    Rule("block", "net/"),
    Rule("allow", "example.net/en/"),
    Rule("block", "example.com/de/"),
    Rule("allow", "org/fr/"),
)

# Words that mark hosts of adverts, trackers and spam when they form a part of the host name.
UNWANTED = (
    "ads", "ad", "adserver", "banner", "banners", "track", "tracker", "tracking", "click", "popunder",
    "casino", "poker", "pills", "viagra", "xxx", "porn", "escort", "payday", "lottery", "warez",
)
UNWANTED_HOSTS = tuple(f"*{left}{word}{right}**" for word in UNWANTED for left in ".-" for right in ".-")


class GlobSet:
    """Many globs in the words of one Shift-And automaton."""

    def __init__(self, globs: list[str]):
        tokens = [re.findall(r"\*\*|.", glob, re.S) for glob in globs]
        chars = sorted({t for own in tokens for t in own if t not in ("*", "**", "?")} | {"/"})
        self.letter = np.zeros(0x110000, np.int32)
        self.letter[[ord(c) for c in chars]] = np.arange(1, len(chars) + 1)
        slash = chars.index("/") + 1
        size = sum(1 + sum(t not in ("*", "**") for t in own) for own in tokens)
        shape = (len(chars) + 1, size)
        accept, loop = np.zeros(shape, bool), np.zeros(shape, bool)
        first, last, bit = np.zeros(size, bool), [], 0
        for own in tokens:
            first[bit] = True
            for token in own:
                if token in ("*", "**"):
                    loop[:, bit] = True
                    loop[slash, bit] = token == "**"
                else:
                    if token == "?":
                        accept[:, bit] = True
                        accept[slash, bit] = False
                    else:
                        accept[chars.index(token) + 1, bit] = True
                    bit += 1
            last.append(bit)
            bit += 1
        self.accept, self.loop, self.start = self._packed(accept), self._packed(loop), self._packed(first[None])[0]
        self.last = np.array(last, np.int64)

    @staticmethod
    def _packed(bits: np.ndarray) -> np.ndarray:
        wide = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), bool)
        wide[:, : bits.shape[1]] = bits
        return np.packbits(wide, axis=1, bitorder="little").view("<u8")

    def match(self, urls: list[str]) -> np.ndarray:
        """Which globs match each whole url; a row per url."""
        lengths = np.array([len(u) for u in urls], np.int64)
        codes = self.letter[np.frombuffer("".join(urls).encode("utf-32-le"), np.uint32)]
        order = np.argsort(-lengths, kind="stable")
        start = (np.cumsum(lengths) - lengths)[order]
        alive = np.searchsorted(-lengths[order], -np.arange(int(lengths.max(initial=0))), "left")
        state = np.repeat(self.start[None], len(urls), 0)
        for step, n in enumerate(alive.tolist()):
            letter = codes[start[:n] + step]
            moved = state[:n] & self.accept[letter]
            shifted = moved << np.uint64(1)
            shifted[:, 1:] |= moved[:, :-1] >> np.uint64(63)
            state[:n] = shifted | (state[:n] & self.loop[letter])
        out = np.zeros((len(urls), len(self.last)), bool)
        out[order] = (state[:, self.last // 64] >> (self.last % 64).astype(np.uint64)) & np.uint64(1)
        return out


def _groups(urls: pa.Array) -> Iterator[list[str]]:
    group: list[str] = []
    size = 0
    for url in urls:
        group.append(url.as_py() or "")
        size += len(group[-1])
        if size > GROUP_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def judged_urls(
    pages: DataFrame, rules: tuple[Rule, ...] = SCOPES, unwanted: tuple[str, ...] = UNWANTED_HOSTS
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``pattern`` to rows that have a ``url``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z
    lower-cased, and the path on to ``?``, ``#`` or the end; a null url or one without
    ``://`` has an empty host and path. The longest scope that fits decides. Where
    none does, a glob of ``unwanted`` that matches host and path blocks the url, and
    all others are allowed. Columns of these names are replaced.
    """
    rules = tuple(sorted(rules, key=lambda rule: (-len(rule.scope), rule.scope, rule.verdict)))

    @F.arrow_udf("struct<rule string, verdict string, pattern string>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        globs = [rule.glob for rule in rules] + list(unwanted)
        automaton = GlobSet(globs)
        for urls in batches:
            chosen: list[int] = []
            for group in _groups(urls):
                found = automaton.match(group)
                chosen += np.where(found.any(1), found.argmax(1), -1).tolist()
            scopes = [rules[i] if 0 <= i < len(rules) else None for i in chosen]
            yield pa.StructArray.from_arrays(
                [
                    pa.array([rule and rule.scope for rule in scopes], pa.string()),
                    pa.array([rule.verdict if rule else "allow" if i < 0 else "block" for rule, i in zip(scopes, chosen, strict=True)], pa.string()),
                    pa.array([globs[i] if i >= 0 else None for i in chosen], pa.string()),
                ],
                ["rule", "verdict", "pattern"],
            )

    url = F.coalesce(F.col("url"), F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    split = pages.withColumns({"host": host, "path": F.regexp_extract(url, parts, 2)})
    judged = split.withColumn("rule", judge(F.concat(F.lit("."), "host", "path")))
    return judged.withColumns({"verdict": F.col("rule.verdict"), "pattern": F.col("rule.pattern"), "rule": F.col("rule.rule")})


def url_verdicts(pages: DataFrame) -> DataFrame:
    """Per page the verdict on its url."""
    return judged_urls(pages.select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict", "pattern")
