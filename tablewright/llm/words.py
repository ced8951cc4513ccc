"""Words of a text column as arrays.

A word is a run of bytes other than space and the ASCII controls 9 to 13, so splitting UTF-8
never cuts a character.  Arrow hands a text column over as one byte buffer; everything here
works on that buffer with array operations, without a Python object for each word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The same class for Spark's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"

_STEP = np.uint64(0x9E3779B97F4A7C15)
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

LONG_SPAN = 4096  # bytes; longer spans are hashed one by one

# Text handed on at a time: the temporary arrays take about 20 times as much.
BLOCK_BYTES = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole result."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are a space or one of the controls 9 to 13; unsigned numbers wrap around."""
    return (data == 32) | ((data - np.uint8(9)) < 5)


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of a text column of up to ``size`` bytes each, one row at least."""
    sizes = np.asarray(pc.binary_length(column).fill_null(0), dtype=np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(column):
        base = ends[start] - sizes[start]
        stop = max(start + 1, int(np.searchsorted(ends, base + size, "right")))
        yield column.slice(start, stop - start)
        start = stop


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``data``, taking eight bytes of all spans at a time."""
    eights = np.ndarray(len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    left = ends - starts
    out = left.astype(np.uint64) * _STEP
    long = left > LONG_SPAN
    for i in np.flatnonzero(long):
        out[i] = int.from_bytes(hashlib.blake2b(data[starts[i] : ends[i]], digest_size=8).digest())
    spans = np.flatnonzero(~long & (left > 0))
    at, left = starts[spans], left[spans]
    while len(spans):
        values = (out[spans] ^ (eights[at] & _FIRST_BYTES[np.minimum(left, 8)])) * _STEP
        out[spans] = values ^ (values >> np.uint64(32))
        more = left > 8
        spans, at, left = spans[more], at[more] + 8, left[more] - 8
    return mix(out)


class Words:
    """Positions of the words of a text column; null counts as an empty text.

    ``gaps`` tells which bytes stand between words, ``lower`` maps A to Z to lower case.

    ``data``: the bytes of all rows; ``starts`` and ``ends``: where each word lies in them;
    ``first``: for row ``i``, its words are ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, column: pa.Array, lower: bool = False, gaps: Callable[[np.ndarray], np.ndarray] = is_space):
        column = column.fill_null("").cast(pa.large_string())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        raw = column.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, np.uint8)
        self.offsets = offsets - offsets[0]
        self.data = data + np.uint8(32) * ((data - np.uint8(65)) < 26).view(np.uint8) if lower else data
        space = gaps(data)
        begins = ~space
        begins[1:] &= space[:-1]
        rows = self.offsets[:-1][self.offsets[:-1] < len(data)]
        begins[rows] = ~space[rows]
        stops = ~space
        stops[:-1] &= space[1:] | begins[1:]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every process."""
        return span_hashes(self.data, self.starts, self.ends)

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words inside a row, and the first word of each run."""
        n = len(hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        total = np.zeros(n, np.uint64)
        for k in range(size):
            total = total * _STEP + hashes[k : k + n]
        left = np.repeat(self.first[1:], np.diff(self.first))[:n]
        inside = np.flatnonzero(np.arange(n) + size <= left)
        return mix(total[inside]), inside

    def per_row(self, values: np.ndarray) -> np.ndarray:
        """Sum of ``values``, one for each word, over every row."""
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[self.first[1:]] - sums[self.first[:-1]]
