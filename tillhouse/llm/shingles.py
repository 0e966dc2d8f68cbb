"""Represent text as a set of hashed word n-grams (shingles)."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all shingles of ``width`` words.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. Text with fewer than ``width``
    words produces one shingle, and text with no words produces none.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    width = max(1, min(width, len(word_hashes)))
    num_shingles = len(word_hashes) - width + 1
    hashes = word_hashes[:num_shingles]
    for offset in range(1, width):
        hashes = (hashes ^ (hashes >> np.uint64(32))) * _HASH_MULTIPLIER + word_hashes[
            offset : offset + num_shingles
        ]
    hashes = np.sort(hashes.view(np.int64))
    return np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))


def compute_set_digest(shingles: np.ndarray) -> bytes:
    """Return a 128-bit digest that identifies a shingle set."""
    return xxh3_128_digest(shingles.tobytes())
