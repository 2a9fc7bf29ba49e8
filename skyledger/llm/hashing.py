"""64-bit hashes of words and word sequences, and lookup tables keyed by them."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string's bytes."""
    as_bytes = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, as_bytes), np.uint64, len(strings))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts on ASCII whitespace.

    Returns the vocabulary and, for each token in order, its vocabulary index and the index of its source text.
    """
    token_lists = pc.ascii_split_whitespace(texts)
    words = token_lists.flatten().dictionary_encode()
    codes = words.indices.to_numpy()
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32),
        token_lists.value_lengths().fill_null(0).to_numpy(),
    )
    non_empty = codes != words.dictionary.index("").as_py()
    return words.dictionary, codes[non_empty], text_indices[non_empty]


class SortedKeys:
    """Sorted hashes for binary search. A bitmap of their leading bits quickly rejects most missing keys."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        prefix_bits = min(len(keys).bit_length() + 7, 24)
        self._shift = np.uint64(64 - prefix_bits)
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[keys >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up `hashes` and return the indices of the matches in `hashes` and in `keys`."""
        candidates = np.flatnonzero(
            self._occupied[(hashes >> self._shift).view(np.int64)]
        )
        positions = np.minimum(
            np.searchsorted(self.keys, hashes[candidates]), len(self.keys) - 1
        )
        is_match = self.keys[positions] == hashes[candidates]
        return candidates[is_match], positions[is_match]
