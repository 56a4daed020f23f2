"""Word tokenization and shingling for batches of texts, using 64-bit hashes of the UTF-8 bytes."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillwatch.llm.ragged import Ragged, bounds_from_sizes, concat_ranges


def _build_byte_table(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching `pattern` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NON_BLANK = _build_byte_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _build_byte_table(rb"[0-9A-Za-z\x80-\xFF]")

# The multipliers and the increment of the SplitMix64 generator.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15).astype(np.int64)

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], np.uint64
).view(np.int64)


def hash_integers(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Hash integers to 64 bits with SplitMix64. Each salt gives a different one-to-one mapping."""
    mixed = (values + (np.atleast_1d(salt) + 1) * _GOLDEN_GAMMA).view(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _MIX_FIRST
    mixed ^= mixed >> 27
    mixed *= _MIX_SECOND
    mixed ^= mixed >> 31
    return mixed.view(np.int64)


@dataclass(frozen=True)
class WordSpans:
    """Byte offsets and lengths of the words in a batch of texts. Created by `split_words`."""

    lowered: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self, max_bytes: int | None = None) -> Ragged:
        """Hash each text's words in order, ASCII-lowercased and truncated to `max_bytes` if set."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        hashes = self._hash_eight(self.starts, lengths)
        long_indices = np.flatnonzero(lengths > 8)
        if len(long_indices):
            n_extra_chunks = (lengths[long_indices] - 1) // 8
            word_indices = np.repeat(long_indices, n_extra_chunks)
            offsets = 8 * concat_ranges(1, n_extra_chunks)
            chunk_hashes = self._hash_eight(
                self.starts[word_indices] + offsets, lengths[word_indices] - offsets
            )
            hashes[long_indices] = hash_integers(
                hashes[long_indices]
                + np.add.reduceat(chunk_hashes, bounds_from_sizes(n_extra_chunks)[:-1])
            )
        return Ragged(hashes, self.bounds)

    def _hash_eight(self, starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Hash chunks of up to eight bytes, salted with their distance from the end of the word."""
        windows = np.ndarray(len(self.lowered) - 7, "<i8", self.lowered, strides=(1,))
        return hash_integers(
            windows[starts] & _LOW_BYTE_MASKS.take(remaining, mode="clip"), remaining
        )


def split_words(texts: pa.Array, alphabet: bytes) -> WordSpans:
    """Split each text into words, defined as maximal runs of bytes in `alphabet`."""
    text_bytes = Ragged.from_bytes(texts)
    data = text_bytes.values.tobytes()
    in_word = np.frombuffer(data.translate(alphabet), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_bytes.bounds] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    lengths = np.flatnonzero(in_word > continues_word[1:]) + 1 - starts
    return WordSpans(
        data.lower() + bytes(8),
        starts,
        lengths,
        np.searchsorted(starts, text_bytes.bounds),
    )


def shingles(words: Ragged, width: int) -> Ragged:
    """Hash each window of `width` consecutive words, in order.

    A text with fewer words yields one shingle, and an empty text yields none.
    """
    sizes = words.sizes
    starts = words.bounds[:-1] + width * np.arange(len(words))
    length = len(words.values) + width * len(words)
    padded = np.zeros(length + width, np.int64)
    padded[concat_ranges(starts, sizes)] = words.values
    window_hashes = np.zeros(length, np.int64)
    for offset in range(width):
        window_hashes *= _GOLDEN_GAMMA
        window_hashes += padded[offset : offset + length]
    counts = np.maximum(sizes - width + 1, sizes > 0)
    return Ragged(
        hash_integers(window_hashes[concat_ranges(starts, counts)]),
        bounds_from_sizes(counts),
    )


def build_shingle_sets(texts: pa.Array, alphabet: bytes, width: int) -> Ragged:
    """Return the distinct shingle hashes of each text, in ascending order."""
    return shingles(split_words(texts, alphabet).hashes(), width).distinct()
