"""One-bit codes of vectors that bound their inner products.

A vector is rotated at random, always in the same way, and coded by the signs of
its components.  The code stands for a unit vector.  Stored with the code are the
vector's alignment, its inner product with that unit vector, and the length of
what the unit vector leaves over.  The inner product of two vectors is then the
product of their shares along the code, which needs bit counts only, and that of
what is left over, which the Cauchy-Schwarz inequality bounds.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

#: Bits that each component of a rotated anchor is rounded to, and the share of the lengths that covers rounding errors.
LEVELS, SLACK = 6, 1e-5


def width_of(dimensions: int) -> int:
    """Dimensions filled up to whole 64-bit words."""
    return max(1, -(-dimensions // 64)) * 64


@lru_cache(4)
def rotation(width: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    return np.linalg.qr(np.random.default_rng(width).standard_normal((width, width)))[0]


def rotated(vectors: np.ndarray) -> np.ndarray:
    width = width_of(vectors.shape[1])
    return vectors.astype(np.float64) @ rotation(width)[:vectors.shape[1]]


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of truth values as 64-bit words."""
    return np.packbits(bits, axis=-1).view(np.uint64)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, alignments and lengths left over of the rows of ``vectors``."""
    turned = rotated(vectors)
    align = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])
    return packed(turned > 0), align, np.sqrt(np.maximum(0.0, (turned ** 2).sum(axis=1) - align ** 2))


@dataclass
class Coded:
    """A block of coded vectors."""

    codes: np.ndarray
    align: np.ndarray
    rest: np.ndarray

    def __post_init__(self):
        self.ones = np.bitwise_count(self.codes).sum(axis=1, dtype=np.int32)
        self.norm = np.hypot(self.align, self.rest)

    def part(self, at: slice) -> Coded:
        return Coded(self.codes[at], self.align[at], self.rest[at])

    def products(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products with a rotated anchor, and how far off they can be at most."""
        low, step = anchor.min(), max(float(np.ptp(anchor)), 1e-30) / ((1 << LEVELS) - 1)
        levels = np.rint((anchor - low) / step).astype(np.int64)
        near = low + step * levels
        sums = np.zeros(len(self.codes), np.int32)
        for bit in range(LEVELS):
            plane = packed((levels >> bit) & 1 == 1)
            for word in range(self.codes.shape[1]):
                sums += np.bitwise_count(self.codes[:, word] & plane[word]).astype(np.int32) << bit
        along = (2 * (low * self.ones + step * sums) - near.sum()) / np.sqrt(len(anchor))
        off = np.sqrt(np.maximum(0.0, near @ near - along ** 2)) * self.rest
        length = np.sqrt(anchor @ anchor)
        return along * self.align, off + (np.linalg.norm(anchor - near) + SLACK * length) * self.norm
