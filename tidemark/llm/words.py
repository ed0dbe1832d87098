"""Words and hashes shared by the text operators.

A word is a run of anything but ASCII white space, with A to Z lower-cased;
other letters keep their case.  Hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: Entries a worker keeps per cache (some 15 MB); later words are computed again each time.
CACHE_LIMIT = 100_000


def words(text: str | None) -> list[bytes]:
    """Lower-cased words of ``text`` as UTF-8; none for a null."""
    return text.encode("utf-8", "replace").lower().split() if text else []


class Cache(dict):
    """A bounded memo of ``make``: ``cache[key]`` computes what it lacks."""

    def __init__(self, make, limit: int = CACHE_LIMIT):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        value = self.make(key)
        if len(self) < self.limit:
            self[key] = value
        return value


_ids = Cache(xxhash.xxh3_64_intdigest)


def word_ids(tokens: list[bytes]) -> np.ndarray:
    """The 64-bit hash of each word."""
    return np.fromiter(map(_ids.__getitem__, tokens), np.uint64, len(tokens))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(ids: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of each run of ``width`` words; a shorter text is
    one shingle as a whole, an empty one has none."""
    if not len(ids):
        return ids
    width = min(width, len(ids))
    n = len(ids) - width + 1
    h = np.full(n, width, np.uint64)
    for k in range(width):
        h = mix(h * np.uint64(0x9E3779B97F4A7C15) + ids[k : k + n])
    return np.unique(h)
