"""Characters of texts as arrays, and keys of their q-grams."""

from __future__ import annotations

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)


def codes(text: str) -> np.ndarray:
    """The code point of each character."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def gram_keys(chars: np.ndarray, q: int) -> np.ndarray:
    """A 64-bit key for each run of ``q`` characters."""
    n = len(chars) - q + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    keys = np.zeros(n, np.uint64)
    for i in range(q):
        keys *= _STEP
        keys += chars[i:i + n]
    return keys ^ (keys >> np.uint64(31))
