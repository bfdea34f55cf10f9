"""Vectorised hashing of byte strings, used inside tasks by the text operators.

A text becomes one array of prefix sums of a random value per byte times a
power of an odd base, modulo 2**64. The hash of any slice is then one
subtraction and one multiplication, so all words, word shingles or fixed-length
substrings of a text are hashed without a Python loop. Equal slices have equal
hashes wherever they stand; unequal slices collide with a chance near 2**-64
per comparison.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240107).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _table(kind: str, size: int) -> np.ndarray:
    """Powers of the base (or of its inverse), grown on demand and kept per process."""
    have = _powers[kind]
    if len(have) < size:
        step = np.full(max(size, 2 * len(have)), _BASE if kind == "up" else _INVERSE, np.uint64)
        step[0] = 1
        have = _powers[kind] = np.multiply.accumulate(step)
    return have[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that their order and low bits are usable."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    return x * np.uint64(0xD6E8FEB86659FD93)


class Slices:
    """Hashes of slices of one byte string."""

    def __init__(self, data: bytes):
        codes = np.frombuffer(data, np.uint8)
        self.size = len(codes)
        self._sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[codes] * _table("up", self.size), out=self._sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        raw = (self._sums[end] - self._sums[start]) * _table("down", self.size + 1)[start]
        return mix(raw)

    def grams(self, width: int) -> np.ndarray:
        """The hash of every substring of ``width`` bytes, by start."""
        n = self.size - width + 1
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[width:] - self._sums[:n]) * _table("down", n))


def words(text: str | None) -> bytes:
    """The text's words with A-Z in lower case, each followed by one space.

    Words are runs of anything but the space and the control characters 9 to 13.
    """
    if not text:
        return b""
    found = text.encode("utf-8", "surrogatepass").lower().split()
    return b" ".join(found) + b" " if found else b""


def word_hashes(text: str | None) -> np.ndarray:
    """One hash for each word of the text, in order."""
    return shingle_hashes(text, 1)


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """One hash for each run of ``width`` words, in order; a shorter text is one run."""
    joined = words(text)
    if not joined:
        return np.zeros(0, np.uint64)
    ends = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32) + 1
    starts = np.concatenate([[0], ends[:-1]])
    width = min(width, len(ends))
    return Slices(joined).hashes(starts[: len(ends) - width + 1], ends[width - 1:])


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """The chosen positions of ``winnow_runs`` alone."""
    return winnow_runs(hashes, window)[0]


def winnow_runs(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the smallest hash of every ``window`` consecutive ones, rightmost on ties.

    What is chosen in a window depends only on the hashes in it, so two texts
    that share ``window`` consecutive hashes share a chosen one. Fewer hashes
    than a window count as one window. The second array holds, for each
    position, the first of the consecutive windows that chose it.
    """
    n = len(hashes)
    if n == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    window = min(window, n)
    bits = np.uint64(max(1, int(n).bit_length()))
    low = (np.uint64(1) << bits) - np.uint64(1)
    least = (hashes & ~low) | (low - np.arange(n, dtype=np.uint64))
    span = 1
    while 2 * span <= window:  # minima over windows that double in size
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < window:
        least = np.minimum(least[: n - window + 1], least[window - span:])
    first = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    return (low - (least[first] & low)).astype(np.int64), first
