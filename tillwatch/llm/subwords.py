"""Encode text as token IDs using a byte-level BPE vocabulary in the `tokenizers` format."""

import json
import os
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillwatch.errors import InputError
from tillwatch.llm.batches import Columns, map_tasks
from tillwatch.llm.ragged import Ragged, bounds_from_sizes

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
REMEMBERED_BYTES = 16 * 2**20

_BATCH_BYTES = 3 * 2**20
_WORDS_PER_CALL = 256
_WHITESPACE_BYTES = b" \t\n\r"
# The same four bytes as represented in the byte-level alphabet.
_ENCODED_WHITESPACE = tuple("ĠĉĊč")
# In UTF-8, every whitespace character starts with one of these bytes.
_POSSIBLE_WHITESPACE_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
# Words made of Latin, Greek and Cyrillic letters, which the pre-tokenizer never splits.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏα-ωЀ-џ]+$"
# The byte-level alphabet maps printable bytes to themselves and the rest to code points from 256.
_PRINTABLE = np.array(
    [chr(byte).isprintable() and chr(byte) != " " for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _PRINTABLE, np.arange(256), 255 + np.cumsum(~_PRINTABLE)
).astype("<u2")
# A literal space is not in the byte-level alphabet, so BPE never merges across it.
_WORD_SEPARATOR = " "


@dataclass(frozen=True)
class Vocabulary:
    """A serialized BPE model with each token's byte length and leading-whitespace flag.

    The last token ID is reserved and never appears in encoded text.
    """

    definition: str
    lengths: np.ndarray
    opens_word: np.ndarray

    def __len__(self) -> int:
        return len(self.lengths)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a tokenizer file, by default from `TOKENIZER_DIR`. Only the driver needs the file."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise InputError("name a tokenizer file, or set TOKENIZER_DIR")
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    config = json.loads(file.read_text(encoding="utf-8"))
    if not _is_plain_byte_level(config):
        raise InputError(f"{file}: not a plain byte-level BPE tokenizer")
    ids = config["model"]["vocab"]
    tokens = [*sorted(ids, key=ids.get), ""]
    return Vocabulary(
        json.dumps(
            {"model": config["model"] | {"vocab": ids | {_WORD_SEPARATOR: len(ids)}}}
        ),
        np.array([len(token) for token in tokens]),
        np.array([token.startswith(_ENCODED_WHITESPACE) for token in tokens]),
    )


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer applies only byte-level pre-tokenization and BPE merges."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(map(config["model"].get, options))
        and all(token["special"] for token in config["added_tokens"])
    )


class SubwordEncoder:
    """A caching encoder that matches the tokenizer's output but encodes each distinct word once.

    A byte-level tokenizer never merges across the last whitespace before a word, nor merges a
    letter with a preceding newline or following punctuation, so texts can safely be split there.
    Special token strings are encoded as ordinary text, so a document cannot inject a separator.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._splitter = ByteLevel(add_prefix_space=False)
        self._merger = Tokenizer.from_str(vocabulary.definition)
        self._lengths = vocabulary.lengths
        self._forget()

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token IDs of each text as unsigned 32-bit integers."""
        if self._words.nbytes > REMEMBERED_BYTES:
            self._forget()
        content = Ragged.from_bytes(texts)
        mask = _whitespace_boundary_mask(content.values) | _letter_boundary_mask(
            content.values
        )
        mask[content.bounds[1:] - 1] = False
        mask[content.bounds] = True
        words = Ragged(content.values, np.flatnonzero(mask))
        num_cached = len(self._words)
        dict_array = pc.dictionary_encode(
            pa.concat_arrays([self._words, words.to_bytes()])
        )
        self._words = dict_array.dictionary
        if len(self._words) > num_cached:
            self._learn(self._words[num_cached:].cast(pa.large_string()))
        ids = self._ids.take(dict_array.indices.to_numpy()[num_cached:])
        return Ragged(
            ids.values, ids.bounds[np.searchsorted(words.bounds, content.bounds)]
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = Ragged(np.empty(0, "<u4"), np.zeros(1, np.int64))

    def _learn(self, words: pa.Array) -> None:
        """Encode new words in chunks and cache the IDs, using byte lengths to find word ends."""
        content = Ragged.from_bytes(words)
        offsets = self._split(words, content.bounds)
        bpe_input = (
            np.insert(_BYTE_TO_UNICODE[content.values], offsets, ord(_WORD_SEPARATOR))
            .tobytes()
            .decode("utf-16le")
        )
        starts = (offsets + np.arange(len(offsets)))[::_WORDS_PER_CALL]
        chunk_ranges = pairwise([*starts.tolist(), len(bpe_input)])
        ids = np.concatenate(
            [self._merge(bpe_input[start:stop]) for start, stop in chunk_ranges]
        )
        ids = ids[self._lengths[ids] > 0]
        ends = np.searchsorted(
            bounds_from_sizes(self._lengths[ids]), content.bounds[1:]
        )
        self._ids = Ragged(
            np.concatenate([self._ids.values, ids]),
            np.concatenate([self._ids.bounds, len(self._ids.values) + ends]),
        )

    def _split(self, words: pa.Array, bounds: np.ndarray) -> np.ndarray:
        """Return the byte offsets of word boundaries and of pre-tokenizer splits within words."""
        mixed_idx = pc.indices_nonzero(
            pc.invert(pc.match_substring_regex(words, _PLAIN_WORD_PATTERN))
        )
        split_offsets = []
        for word, offset in zip(
            words.take(mixed_idx).to_pylist(), bounds[mixed_idx.to_numpy()].tolist()
        ):
            for pre_token, _ in self._splitter.pre_tokenize_str(word)[:-1]:
                offset += len(pre_token)
                split_offsets.append(offset)
        return np.sort(np.concatenate([bounds, np.array(split_offsets, np.int64)]))

    def _merge(self, run: str) -> np.ndarray:
        [encoding] = self._merger.encode_batch_fast([run], add_special_tokens=False)
        return np.array(encoding.ids, "<u4")


def _whitespace_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Flag whitespace bytes followed by a byte that cannot start a whitespace character.

    The mask has one entry per byte, plus one for the end offset.
    """
    mask = np.zeros(len(data) + 1, bool)
    mask[:-2] = (
        _bytes_isin(data, _WHITESPACE_BYTES)[:-1]
        & ~_bytes_isin(data, _POSSIBLE_WHITESPACE_BYTES)[1:]
    )
    return mask


def _letter_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Flag punctuation that follows a letter, and ASCII letters that follow a newline.

    The mask has one entry per byte, plus one for the end offset.
    """
    mask = np.zeros(len(data) + 1, bool)
    is_letter = _bytes_isin(data, string.ascii_letters.encode())
    is_letter_end = is_letter.copy()
    # U+00C0 to U+00FF are all letters, except for U+00D7 and U+00F7.
    is_letter_end[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    mask[1:-1] = is_letter_end[:-1] & _bytes_isin(data, string.punctuation.encode())[1:]
    mask[1:-1] |= (data[:-1] == ord("\n")) & is_letter[1:]
    return mask


def _bytes_isin(data: np.ndarray, members: bytes) -> np.ndarray:
    lookup_table = bytes(byte in members for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def map_subwords(
    texts: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    batch_fn: Callable[[pa.RecordBatch, Ragged], Columns],
    schema: str,
) -> DataFrame:
    """Apply `batch_fn` to each batch and its token IDs, with `end_id` appended to each sequence."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = None
        for batch in batches:
            encoder = encoder or SubwordEncoder(vocabulary)
            ids = encoder.encode(batch["text"])
            terminated_ids = np.insert(ids.values, ids.bounds[1:], end_id)
            yield batch_fn(
                batch, Ragged(terminated_ids, bounds_from_sizes(ids.sizes + 1))
            )

    return map_tasks(texts, encode, schema, batch_bytes=_BATCH_BYTES)
