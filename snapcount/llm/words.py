"""Splitting UTF-8 text into words and hashing them, for code that runs inside tasks.

Texts are handled as bytes: lower-casing touches A-Z only and white space is
ASCII white space, so the result does not depend on a Unicode version.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_STEP = np.uint64(0x9E3779B97F4A7C15)

_KEEP = bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
#: Maps A-Z to a-z and everything ASCII that is neither letter nor digit to a blank.
LETTERS = bytes(b if b in _KEEP else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


def spaced_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of anything but ASCII white space; none for a null."""
    return text.lower().split() if text else []


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters; none for a null."""
    return text.translate(LETTERS).split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def hash_runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """One 64-bit hash per run of ``n`` consecutive words; none if there are fewer."""
    last = len(hashes) - n + 1
    if last <= 0:
        return np.empty(0, np.uint64)
    out = np.full(last, n, np.uint64)
    for i in range(n):
        out = (out ^ (out >> np.uint64(29))) * _STEP + hashes[i:i + last]
    return out ^ (out >> np.uint64(32))


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct runs of ``n`` words; a shorter text is one run, an empty one has none."""
    return np.unique(hash_runs(hashes, min(n, len(hashes)))) if len(hashes) else np.empty(0, np.uint64)
