"""Sets of word shingles, and keys that two sets share if they are similar.

A set is a parity sketch: each shingle flips one bit, so two sketches differ in no more bits
than the sets differ in shingles.  The sketch is very wide and is kept in blocks, each as the
XOR of a 64-bit code for every set bit.  If two sets may differ in ``d`` shingles and there are
more than ``d`` blocks, some block is equal in both: that block is the key by which they meet.

How much two sets may differ depends on their sizes, so sizes fall into bands and every pair
that can be similar lies in one band or in neighbouring ones.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from tablewright.llm.words import Words, mix

SKETCH_BITS = (512, 1536)  # of a first sketch and of one that checks what the first lets through


@dataclass(frozen=True)
class Similarity:
    """Sets are similar if ``100 * intersection >= percent * union``."""

    percent: int = 80

    def __post_init__(self):
        if not 75 <= self.percent <= 100:
            raise ValueError("sketches tell sets apart from a similarity of 75 percent on")

    def most_difference(self, a: int, b: int) -> int:
        """Greatest symmetric difference of similar sets with ``a`` and ``b`` shingles."""
        return (100 - self.percent) * (a + b) // (100 + self.percent)

    @cache
    def bands(self, largest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First size of each band up to ``largest``, its number of blocks and of spare ones.

        The pairs of a band have their smaller set in it; the larger one may lie in the next.
        A band whose similar sets are all equal needs no blocks.  Spare blocks are those above
        the least number, so that equal blocks that are empty in both sets can be passed over;
        there are somewhat more than are empty on average.
        """
        firsts, needed, spares = [1], [], []
        while firsts[-1] <= largest:
            top = firsts[-1] * 100 // self.percent
            difference = self.most_difference(top, top * 100 // self.percent)
            spare = 0
            for _ in range(50 if difference else 0):
                count = difference + 1 + spare
                spare = 1 + int(1.3 * count * math.exp(-firsts[-1] / count))
            needed.append(difference + 1 + spare if difference else 0)
            spares.append(spare)
            firsts.append(top + 1)
        return np.array(firsts), np.array(needed), np.array(spares)


@dataclass(frozen=True)
class ShingleSets:
    """Distinct shingles of a column of texts: those of row ``i`` are ``first[i]`` to ``first[i + 1]``."""

    codes: np.ndarray
    first: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.first)

    @staticmethod
    def of(texts: pa.Array, words_each: int) -> ShingleSets:
        """Texts with fewer words have one shingle, all their words; those without words none."""
        words = Words(texts, lower=True)
        hashes = words.hashes()
        codes, at = words.windows(hashes, words_each)
        rows = words.rows[at]
        counts = np.diff(words.first)
        for row in np.flatnonzero((counts > 0) & (counts < words_each)):
            only = mix(np.array([counts[row]]))
            for value in hashes[words.first[row] : words.first[row + 1]]:
                only = mix(only ^ value)
            codes, rows = np.append(codes, only), np.append(rows, row)
        order = np.argsort(codes ^ mix(rows + 1), kind="stable")
        again = np.zeros(len(codes), bool)
        again[1:] = (codes[order][1:] == codes[order][:-1]) & (rows[order][1:] == rows[order][:-1])
        keep = np.ones(len(codes), bool)
        keep[order[again]] = False
        codes, rows = codes[keep], rows[keep]
        if (np.diff(rows) < 0).any():
            by_row = np.argsort(rows, kind="stable")
            codes, rows = codes[by_row], rows[by_row]
        return ShingleSets(codes, np.searchsorted(rows, np.arange(len(texts) + 1)))

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Two 64-bit numbers for each set, the same for equal sets."""
        sums = []
        for salt in (1, 2):
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.codes + np.uint64(salt)), dtype=np.uint64)])
            sums.append((total[self.first[1:]] - total[self.first[:-1]]).view(np.int64))
        return sums[0], sums[1]

    def keys(self, similarity: Similarity) -> tuple[np.ndarray, np.ndarray]:
        """The keys of every set and where those of each row start.

        A set takes part in the pairs of its band and of the one below.  Empty blocks give no
        key.  If more than the spare ones are empty the set is also dealt out anew: two such sets
        then meet in a later deal, any other pair has met before.
        """
        firsts, needed, spares = similarity.bands(int(self.sizes.max(initial=1)))
        found_keys, found_rows = [], []
        own = np.searchsorted(firsts, self.sizes, "right") - 1
        for below in (0, 1):
            band = own - below
            blocks = np.where((band >= 0) & (self.sizes > 0), needed[np.maximum(band, 0)], 0)
            rows, deal = np.flatnonzero(blocks), 0
            while len(rows):
                sizes, parts = self.sizes[rows], blocks[rows]
                base = np.cumsum(parts) - parts
                codes = self.codes if len(rows) == len(self.sizes) else self.codes[np.isin(np.repeat(np.arange(len(self.sizes)), self.sizes), rows)]
                dealt = mix(codes + np.uint64(977 * deal + 3))
                place = np.repeat(base, sizes) + ((dealt >> np.uint64(32)) * np.repeat(parts, sizes).astype(np.uint64) >> np.uint64(32)).astype(np.int64)
                sketch = np.zeros(int(parts.sum()), np.uint64)
                np.bitwise_xor.at(sketch, place, dealt)
                held = np.zeros(len(sketch), bool)
                held[place] = True
                number = np.arange(len(sketch)) - np.repeat(base, parts)
                salt = mix(np.repeat(band[rows], parts) * 64 + deal) + number.astype(np.uint64)
                found_keys.append(mix(sketch ^ mix(salt))[held])
                found_rows.append(np.repeat(rows, parts)[held])
                empty = parts - np.add.reduceat(held.astype(np.int64), base)
                rows, deal = rows[empty > spares[band[rows]]], deal + 1
        if not found_keys:
            return np.zeros(0, np.int64), np.zeros(len(self.first), np.int64)
        keys, rows = np.concatenate(found_keys), np.concatenate(found_rows)
        order = np.argsort(rows, kind="stable")
        return keys[order].view(np.int64), np.searchsorted(rows[order], np.arange(len(self.first)))

    def sketches(self) -> list[bytes]:
        """Two parity sketches of each set, one after the other: each shingle flips a bit in both."""
        rows, width = np.repeat(np.arange(len(self.sizes)), self.sizes), sum(SKETCH_BITS)
        bits = np.zeros(len(self.sizes) * width, np.uint8)
        for salt, start, count in zip((5, 6), (0, SKETCH_BITS[0]), SKETCH_BITS):
            place = (mix(self.codes + np.uint64(salt)) >> np.uint64(32)).astype(np.int64) % count
            np.bitwise_xor.at(bits, start + place + rows * width, np.uint8(1))
        packed = np.packbits(bits).tobytes()
        return [packed[at : at + width // 8] for at in range(0, len(packed), width // 8)]
