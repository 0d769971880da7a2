"""NumPy views of many texts at once: words, lines and their 64-bit hashes.

The functions take UTF-8 bytes of whole texts and work on flat arrays over all
of them, so an Arrow batch costs a few passes over its bytes instead of a
Python step per word. ``blocks`` cuts a batch so that memory stays near a fixed
multiple of ``BLOCK_BYTES`` (or of one text, if that is longer).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

_remembered: dict[str, Any] = {}


def remembered(key: str, make: Callable[[], Any]) -> Any:
    """What a Python worker keeps from task to task, made once: one object at a time."""
    if key not in _remembered:
        forget()
        _remembered[key] = make()
    return _remembered[key]


def forget() -> None:
    """Free what an earlier operator's tasks left in this worker."""
    _remembered.clear()


def _table(*codes: int) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(codes)] = True
    return table


# Word separators: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = _table(32, 9, 10, 11, 12, 13)
LINE_FEED = _table(10)
# Everything but ASCII letters and bytes of non-ASCII characters.
NOT_LETTER = ~_table(*range(65, 91), *range(97, 123), *range(128, 256))
# Bytes that begin a character (all but UTF-8 continuation bytes).
CHARACTER = ~_table(*range(0x80, 0xC0))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def encoded(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null counts as an empty text."""
    # Arrow keeps the memory of earlier batches, which adds up over an executor's workers
    pa.default_memory_pool().release_unused()
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    return [value or b"" for value in texts.cast(pa.large_binary()).to_pylist()]


def blocks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about BLOCK_BYTES; a longer text has its own range."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > BLOCK_BYTES:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


class TextBlock:
    """Several texts in one byte array, a line feed around each."""

    def __init__(self, texts: list[bytes], lower: bool = False):
        data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
        self.data = LOWER[data] if lower else data
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(lengths + 1)
        self.starts = self.ends - lengths
        self._hashes: np.ndarray | None = None

    def pieces(self, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the runs between separators, and each text's first run (one more at the end)."""
        outside = separators[self.data]
        edges = np.flatnonzero(outside[1:] != outside[:-1]) + 1
        starts, ends = edges[0::2], edges[1::2]
        first = np.append(np.searchsorted(starts, self.starts), len(starts))
        return starts, ends, first

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range, the same wherever the bytes stand."""
        if self._hashes is None:
            power = _power(len(self.data))[0]
            self._hashes = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_CODES[self.data] * power[: len(self.data)], out=self._hashes[1:])
        inverse = _power(len(self.data))[1]
        return mixed((self._hashes[ends] - self._hashes[starts]) * inverse[starts])

    def count(self, wanted: np.ndarray) -> np.ndarray:
        """How many of each text's bytes are wanted (a flag for each byte)."""
        total = np.zeros(len(wanted) + 1, np.int64)
        np.cumsum(wanted, out=total[1:])
        return total[self.ends] - total[self.starts]


def _power(size: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``size`` of each."""
    if len(_powers[0]) < size:
        size = max(size, BLOCK_BYTES + (BLOCK_BYTES >> 2))
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def windows(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``size`` word hashes within one text, and the first word of each run."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = (total + words[i : n + i]) * np.uint64(_BASE)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    inside = np.flatnonzero(text[:n] == text[size - 1 :])
    return mixed(total[inside]), inside


def per_text(first: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of values over each text's pieces."""
    total = np.zeros(len(values) + 1, np.result_type(values.dtype, np.int64))
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def owner(first: np.ndarray) -> np.ndarray:
    """The text of each piece."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def repeated(keys: np.ndarray) -> np.ndarray:
    """Flags of the keys that occur more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.searchsorted(twice, keys)
    return twice[np.minimum(at, len(twice) - 1)] == keys
