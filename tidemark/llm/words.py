"""Word and word-run fingerprints shared by the text operators (run inside Arrow tasks).

A text is lower-cased (A-Z only) and cut at ASCII white space.  Each word gets a
64-bit xxHash, and a run of ``n`` words one order-sensitive 64-bit key made from
its words' hashes, so comparing keys stands for comparing word runs.
"""

from __future__ import annotations

import numpy as np
import xxhash

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_S1, _S2 = np.uint64(31), np.uint64(29)


def split_words(text: str | None) -> list[bytes]:
    """Words of a text: A-Z lower-cased, separated by space, tab, LF, VT, FF or CR."""
    return text.encode("utf-8", "replace").lower().split() if text else []


_NO_MARKS = bytes(32 if b < 128 and not chr(b).isalnum() else b for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Words without ASCII punctuation, which separates words here; A-Z lower-cased."""
    return text.encode("utf-8", "replace").translate(_NO_MARKS).lower().split() if text else []


class WordHashes(dict):
    """Cache of word hashes for one task; ``limit`` bounds its memory."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < self.limit:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit key."""
    x = (x ^ (x >> _S1)) * _GOLDEN
    return x ^ (x >> _S2)


def run_keys(hashes: np.ndarray, n: int) -> np.ndarray:
    """Key of every run of ``n`` consecutive words, by start position; empty if the text is shorter."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    keys = mix(hashes[:count])
    for k in range(1, n):
        keys = mix(keys + hashes[k:count + k])
    return keys


def shingle_set(hashes: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct ``n``-word shingles; a shorter text counts as one shingle, an empty one has none."""
    return np.unique(run_keys(hashes, min(n, len(hashes)))) if len(hashes) else np.empty(0, np.uint64)
