"""Words, word hashes and shingles of texts held as UTF-8 bytes.

Everything works on bytes because ``bytes.lower`` and ``bytes.split`` treat only
A-Z and ASCII white space, whatever the language of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5

# Bytes of letters and digits keep their (lower-case) value, all other ASCII becomes a space.
_ALNUM = bytes(c if chr(c).isalnum() or c >= 0x80 else 0x20 for c in range(256)).lower()
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
_SPACE = re.compile(rb"[ \t\n\r\v\f]")
_PIECE = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def alnum_text(data: bytes) -> bytes:
    """The text in lower case with everything but letters and digits turned into spaces."""
    return data.translate(_ALNUM)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        factor = _BASE if kind == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(max(n, _PIECE), factor, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps)
    return _powers[kind]


def _pieces(data: bytes) -> Iterator[bytes]:
    """Cut a long text at white space, so that memory stays bounded."""
    at = 0
    while len(data) - at > _PIECE:
        cut = _SPACE.search(data, at + _PIECE)
        if not cut:
            break
        yield data[at : cut.start()]
        at = cut.start()
    yield data[at:] if at else data


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash, never 0, of every word between white space, in order."""
    out = []
    for piece in _pieces(data):
        a = np.frombuffer(piece, np.uint8)
        inside = np.zeros(len(a) + 2, np.int8)
        inside[1:-1] = ~_IS_SPACE[a]
        edge = np.diff(inside)
        start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        if len(start):
            total = np.zeros(len(a) + 1, np.uint64)
            np.cumsum((a.astype(np.uint64) + np.uint64(1)) * _power("up", len(a))[: len(a)], out=total[1:])
            out.append(mixed((total[end] - total[start]) * _power("down", len(a))[start]) | np.uint64(1))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash for each run of ``size`` words; a shorter text is one shingle, no words give none."""
    size = min(size, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = mixed(out * np.uint64(_BASE) + words[k : k + n])
    return out
