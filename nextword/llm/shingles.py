"""Word shingles and MinHash signatures of texts, computed with numpy inside tasks.

Words are the runs of characters other than ASCII white space, with ``A-Z``
lower-cased; ``bytes.lower`` and ``bytes.split`` do exactly that on UTF-8.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hash per word, remembered for up to ``limit`` distinct words."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return values ^ (values >> np.uint64(27))


def shingle_set(text: str | None, hashes: WordHashes, words: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words.

    A text with fewer words is one shingle of them all; a null text or one
    without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    run = min(words, len(found))
    out = np.full(len(h) - run + 1, np.uint64(run))
    for k in range(run):
        out = mix(out * _STEP + h[k : len(h) - run + 1 + k])
    return np.unique(out)


def permutations(coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers and offsets of the signature's hash functions, always the same ones."""
    rng = np.random.default_rng(20_111)
    odd = rng.integers(0, 2**63, coordinates, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return odd[:, None], rng.integers(0, 2**64, coordinates, dtype=np.uint64)[:, None]


def signature(shingles: np.ndarray, multipliers: np.ndarray, offsets: np.ndarray, block: int = 1024) -> np.ndarray:
    """Smallest value per hash function over a non-empty shingle set, ``block`` shingles at a time.

    Values have 64 bits, so that texts agree by a common shingle and hardly ever by chance.
    """
    low = np.full(len(multipliers), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), block):
        np.minimum(low, (shingles[at : at + block] * multipliers + offsets).min(axis=1), out=low)
    return low
