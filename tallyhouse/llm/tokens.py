"""Convert text to token ids with a pretrained tokenizer."""

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import to_binary_array, flatten_bytes, sizes_to_offsets
from tallyhouse.llm.frames import annotate

TOKEN_ID_DTYPE = np.dtype("<u4")
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 4096

# Covers every type of word boundary that ``_find_word_offsets`` splits on.
_PROBE_TEXT = (
    "It's a test,  of 12.5 words...\n\nCafé au lait. \tU.S., end.) new york\n x,y "
)


def tokenize(docs: DataFrame, tokenizer_file: str, eos_id: int) -> DataFrame:
    """Add an ``ids`` column with the token ids of each full ``text``, followed by ``eos_id``.

    The ids are packed into one binary value as little-endian unsigned 32-bit integers.
    ``tokenizer_file`` is a definition for the ``tokenizers`` library and only needs to exist on
    the driver. Null text is treated as empty and yields only ``eos_id``. An existing ``ids`` column
    is replaced.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def encode_batch(texts: pa.Array) -> tuple:
        ids, offsets = _get_encoder(definition.value).encode(texts)
        ids_with_eos = np.insert(ids, offsets[1:], eos_id).view(np.uint8)
        return (
            to_binary_array(
                ids_with_eos,
                (offsets + np.arange(len(offsets))) * TOKEN_ID_DTYPE.itemsize,
            ),
        )

    return annotate(docs, encode_batch, "ids binary", "text")


class _CachingEncoder:
    """Tokenizes each distinct word once, which is many times faster than tokenizing full texts.

    This is only correct if no token crosses a word boundary. If a probe shows that the tokenizer
    behaves otherwise, the encoder falls back to tokenizing full texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        self._by_word = True
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._by_word = self.encode(pa.array([_PROBE_TEXT]))[0].tolist() == expected_ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        data, text_offsets = flatten_bytes(texts)
        word_offsets = (
            _find_word_offsets(data, text_offsets)
            if self._by_word
            else np.unique(text_offsets)
        )
        words = to_binary_array(data, word_offsets).dictionary_encode()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, unique_words))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            for index, ids in zip(
                indices, self._learn([unique_words[index] for index in indices])
            ):
                encoded[index] = ids
        ids, offsets = flatten_bytes(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            offsets[np.searchsorted(word_offsets, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _learn(self, words: list[bytes]) -> list[bytes]:
        encoding = self._tokenizer.encode(
            list(map(bytes.decode, words)),
            is_pretokenized=True,
            add_special_tokens=False,
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.intp), minlength=len(words)
        )
        ids = np.array(encoding.ids, TOKEN_ID_DTYPE).view(np.uint8)
        encoded = (
            to_binary_array(
                ids, sizes_to_offsets(token_counts * TOKEN_ID_DTYPE.itemsize)
            )
            .to_numpy(False)
            .tolist()
        )
        if len(self._known) < _MAX_CACHED_WORDS:
            entries = zip(words, encoded)
            self._known.update(
                entry for entry in entries if len(entry[0]) <= _MAX_CACHED_WORD_LENGTH
            )
        return encoded


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    """Return a per-worker encoder, so that later tasks reuse its word cache."""
    return _CachingEncoder(definition)


def _find_word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets that split UTF-8 texts between a word and a space, newline, period or comma."""
    prev_byte, next_byte = data[:-1], data[1:]
    is_visible = (prev_byte > 0x20) & (prev_byte < 0x7F)
    is_visible[1:] |= (prev_byte[:-1] >= 0xC3) & (prev_byte[:-1] <= 0xDF)
    is_letter = (prev_byte | 0x20 >= ord("a")) & (prev_byte | 0x20 <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible & (
        (next_byte == ord(" ")) | (next_byte == ord("\n"))
    )
    is_boundary[1:-1] |= is_letter & ((next_byte == ord(".")) | (next_byte == ord(",")))
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
