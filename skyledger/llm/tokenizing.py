"""Batch tokenization with a word-level cache, so each distinct word is encoded only once."""

import os
from collections.abc import Callable
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from skyledger.llm.batches import (
    binary_array,
    lengths_to_offsets,
    list_array,
    utf8_bytes,
)

MEMORY_BYTES = 48 << 20
_WORDS_PER_CALL = 256

# UTF-8 leading bytes of all whitespace characters.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# Covers every kind of split that `_word_starts` makes, in contexts where it could change the tokenization.
_PROBE_TEXT = "It's a test,  of 12 345 cuts.\n\n New line... (e.g., café, Ünï)\t x ,y 'tis   done. "


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class CachedWordEncoder:
    """Splits texts at boundaries that no token can span and caches the token ids of the resulting words.

    `word_starts` marks the bytes at which a word begins; `encode_words` returns a list of ids per word.
    When the cache exceeds `memory_bytes`, the least frequently used half of the words is evicted.
    """

    def __init__(
        self,
        word_starts: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[pa.Array], pa.ListArray],
        memory_bytes: int = MEMORY_BYTES,
    ):
        self._word_starts = word_starts
        self._encode_words = encode_words
        self._memory_bytes = memory_bytes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = utf8_bytes(texts)
        is_boundary = np.append(self._word_starts(data), True)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ].astype(np.int64)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > self._memory_bytes:
            retained = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
            self._words, self._ids, self._uses = (
                self._words.take(retained),
                self._ids.take(retained),
                self._uses[retained] // 2,
            )
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        self._uses[hits] += 1
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = words.take(misses)
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(new_words.cast(pa.string()))]
            )
            self._words = pa.concat_arrays([self._words, new_words])
            self._uses = np.append(self._uses, np.zeros(len(misses), np.int32))
        return self._ids.take(cache_indices)


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Mark each space before a byte that cannot start whitespace, and each period or comma after an ASCII letter."""
    starts = np.zeros(len(data), bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    starts[spaces] = ~_MAY_BE_SPACE[data[spaces + 1]]
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    starts[before_punctuation + 1] = _IS_LETTER[data[before_punctuation]]
    return starts


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    ids, lengths = [], []
    for start in range(0, len(words), _WORDS_PER_CALL):
        chunk = (
            words.slice(start, _WORDS_PER_CALL).to_numpy(zero_copy_only=False).tolist()
        )
        encoding = tokenizer.encode(
            chunk, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.fromiter(encoding.ids, np.int32, len(encoding)))
        lengths.append(
            np.bincount(
                np.fromiter(encoding.word_ids, np.intp, len(encoding)),
                minlength=len(chunk),
            )
        )
    return list_array(np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths)))


@lru_cache(maxsize=1)
def load_encoder(path: str) -> CachedWordEncoder:
    """Load an encoder from a `tokenizers` file. Word splitting is disabled if it changes the ids of a probe text."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode_words = partial(_encode_words, tokenizer)
    encoder = CachedWordEncoder(_word_starts, encode_words)
    if (
        encoder.encode(pa.array([_PROBE_TEXT]))[0].tolist()
        == tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    ):
        return encoder
    return CachedWordEncoder(lambda data: np.zeros(len(data), bool), encode_words)


def tokenize_texts(
    texts: pa.Array, path: str, eos_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize texts, appending `eos_id` to each. Return the concatenated little-endian uint32 ids and text offsets."""
    ids, offsets = load_encoder(path).encode(texts)
    return np.insert(ids, offsets[1:], eos_id).astype("<u4"), offsets + np.arange(
        len(offsets)
    )
