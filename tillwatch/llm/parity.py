"""Parity sketches of sets, and the size bands within which they are comparable.

Each member of a set flips one bit of its sketch. Members that two sets share cancel out, so the
Hamming distance of their sketches is at most the size of their symmetric difference. The bits are
grouped into blocks, and a block's key is the XOR of the whole hashes that fell into it. Sets that
differ in d members therefore differ in at most d keys.
"""

from dataclasses import dataclass

import numpy as np

from tillwatch.errors import InputError
from tillwatch.llm.ragged import Ragged, bounds_from_sizes, concat_ranges
from tillwatch.llm.words import hash_integers

BLOCK_BITS = 16
BLOCKS_PER_DIFFERENCE = 1.5


@dataclass(frozen=True)
class Similarity:
    """Two texts link if the Jaccard similarity of their word shingles is at least `min_percent`."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise InputError(
                "shingle_words must be positive, and min_percent from 1 to 100"
            )

    def allows(self, difference, total_size):
        """Whether sets with that symmetric difference and sum of sizes link; arrays or columns."""
        return difference * (100 + self.min_percent) <= total_size * (
            100 - self.min_percent
        )

    def bands(self, sizes: np.ndarray) -> Ragged:
        """The bands in which each set may find a partner; an empty set has none.

        Band b holds the pairs whose larger set has more than 2^(b-1) and up to 2^b members.
        """
        first, last = (
            np.frexp(size - 1)[1] for size in (sizes, self._largest_partner(sizes))
        )
        counts = np.where(sizes > 0, last - first + 1, 0)
        return Ragged(concat_ranges(first, counts), bounds_from_sizes(counts))

    def max_difference(self, size, band):
        """The greatest symmetric difference between a set of that size and a partner in a band."""
        total = size + np.minimum(self._largest_partner(size), 1 << band)
        return total * (100 - self.min_percent) // (100 + self.min_percent)

    def block_keys(self, sets: Ragged, band: int) -> np.ndarray:
        """A row of keys for each ascending set. Other blocks and bands have other keys."""
        blocks = self._blocks(band)
        borders = bounds_from_sizes(_histogram(sets, blocks).ravel())
        running = np.bitwise_xor.accumulate(np.append(0, sets.values))[borders]
        digests = (running[1:] ^ running[:-1]).reshape(len(sets), blocks)
        return hash_integers(digests, 64 * np.arange(blocks) + band)

    def sketches(self, sets: Ragged, band: int) -> np.ndarray:
        """A row of 64-bit words for each set."""
        parities = _histogram(sets, self._blocks(band) * BLOCK_BITS) & 1
        return np.packbits(parities, axis=1).view(np.int64)

    def _largest_partner(self, size):
        return size * 100 // self.min_percent

    def _blocks(self, band: int) -> int:
        """More blocks than can differ, so that a set need not rely on those that many share."""
        wanted = BLOCKS_PER_DIFFERENCE * (self.max_difference(1 << band, band) + 1)
        per_word = 64 // BLOCK_BITS
        return (int(wanted) // per_word + 2) * per_word


def hamming_distances(sketches: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """The number of bits in which each row differs from one sketch."""
    return np.bitwise_count((sketches ^ sketch).view(np.uint64)).sum(
        axis=1, dtype=np.int64
    )


def _histogram(sets: Ragged, cells: int) -> np.ndarray:
    """How many members of each set fall into each of so many equal ranges of hashes."""
    cell = ((sets.values >> 32) + 2**31) * cells >> 32
    counts = np.bincount(sets.rows * cells + cell, minlength=len(sets) * cells)
    return counts.reshape(len(sets), cells)
