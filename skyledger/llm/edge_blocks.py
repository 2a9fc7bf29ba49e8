"""Weighted edges of a word-level de Bruijn graph: the in-memory representation and the shuffle block format.

Every word of a text starts one edge (an n-gram). An edge that runs past the end of its segment is padded with
empty words, which mark the segment boundary. An edge prefix consists of the language and the first few words.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.batches import (
    binary_array,
    lengths_to_offsets,
    list_array,
    run_starts,
    utf8_bytes,
)
from skyledger.llm.hashing import GOLDEN_GAMMA, SortedKeys, hash_strings, mix64

# Word delimiters and segment delimiters. A phrase never crosses a segment boundary.
SPACES, PIECE_ENDS = b" \t", b".,;:!?\n\v\f\r"
BLOCK_SCHEMA = "bucket LONG, lang STRING, edges BINARY, weights BINARY"
EDGES_AT_ONCE = 1 << 19
HELD_BYTES = 16 << 20

_IS_LETTER = ~np.isin(np.arange(256), list(SPACES + PIECE_ENDS))
_IS_PIECE_DELIMITER = np.isin(np.arange(256), list(PIECE_ENDS))
_PADDING = 0


def _dictionary_encode(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the vocabulary, with the empty word at index 0, and each word's index in it."""
    encoded = pa.concat_arrays([pa.array([b""], words.type), words]).dictionary_encode()
    return encoded.dictionary.cast(pa.binary()), encoded.indices.to_numpy()[1:]


@dataclass(frozen=True)
class Edges:
    """Dictionary-encoded edges. Each column of `codes` is one edge: a `langs` index followed by `words` indices."""

    langs: pa.Array
    words: pa.Array
    codes: np.ndarray
    weights: np.ndarray

    @classmethod
    def of_texts(cls, rows: pa.RecordBatch, order: int) -> Iterator[Self]:
        """Yield merged edges of `order` words from the ASCII-lowercased `text` column, in bounded chunks."""
        data, offsets = utf8_bytes(
            pc.binary_join_element_wise(pc.ascii_lower(rows["text"]), "", "\n")
        )
        is_letter = _IS_LETTER[data]
        starts, ends = (
            np.flatnonzero(np.diff(is_letter, prepend=False)).reshape(-1, 2).T
        )
        words, word_codes = _dictionary_encode(
            binary_array(data[is_letter], lengths_to_offsets(ends - starts))
        )
        segments = np.searchsorted(np.flatnonzero(_IS_PIECE_DELIMITER[data]), starts)
        langs = rows["lang"].dictionary_encode()
        lang_codes = np.repeat(
            langs.indices.to_numpy(), np.diff(np.searchsorted(starts, offsets))
        )
        word_codes, segments = np.pad(word_codes, (0, order)), np.pad(
            segments, (0, order), constant_values=-1
        )
        for start in range(0, len(starts), EDGES_AT_ONCE):
            end = min(start + EDGES_AT_ONCE, len(starts))
            shifts = [slice(start + shift, end + shift) for shift in range(order)]
            ngrams = [
                np.where(
                    segments[shift] == segments[start:end], word_codes[shift], _PADDING
                )
                for shift in shifts
            ]
            codes = np.stack([lang_codes[start:end], *ngrams])
            yield cls(
                langs.dictionary, words, codes, np.ones(end - start, np.int64)
            ).merged()

    @classmethod
    def of_blocks(cls, batches: Iterable[pa.RecordBatch]) -> Self:
        """Deserialize and merge blocks. Memory use scales with the distinct edges, regardless of duplicates."""
        buffer, size, limit = [], 0, HELD_BYTES
        for batch in batches:
            if size > limit:
                compacted = cls._unpacked(buffer)
                buffer = [compacted.blocks(np.zeros(len(compacted.weights), np.int64))]
                size = buffer[0].nbytes
                limit = max(HELD_BYTES, 2 * buffer[0].nbytes)
            buffer.append(batch)
            size += batch.nbytes
        return cls._unpacked(buffer)

    @classmethod
    def _unpacked(cls, batches: list[pa.RecordBatch]) -> Self:
        langs, edges, weights = (
            pa.concat_arrays([batch[name] for batch in batches])
            for name in ("lang", "edges", "weights")
        )
        langs, (weights, offsets) = langs.dictionary_encode(), utf8_bytes(weights)
        lang_codes = np.repeat(langs.indices.to_numpy(), np.diff(offsets) // 8)
        words, word_codes = _dictionary_encode(pc.split_pattern(edges, " ").flatten())
        codes = np.vstack([lang_codes, word_codes.reshape(len(lang_codes), -1).T])
        return cls(langs.dictionary, words, codes, weights.view(np.int64)).merged()

    def merged(self) -> Self:
        """Deduplicate edges and sum their weights. Edges with a common prefix are contiguous in the result."""
        key = self.codes[0].astype(np.int64)
        key_range = len(self.langs)
        for word_codes in self.codes[1:]:
            if key_range * len(self.words) >> 63:
                unique_keys, key = np.unique(key, return_inverse=True)
                key_range = len(unique_keys)
            key = key * len(self.words) + word_codes
            key_range = key_range * len(self.words)
        order = np.argsort(key)
        starts = run_starts(key[order])
        weights = np.add.reduceat(self.weights[order], starts)
        return replace(
            self, codes=self.codes.take(order[starts], axis=1), weights=weights
        )

    def prefix_hashes(self) -> np.ndarray:
        """Hash edge prefixes, one row per length from 1. Hashes are only for bucketing and never replace words."""
        word_hashes = hash_strings(self.words)
        hashes = [hash_strings(self.langs)[self.codes[0]]]
        for word_codes in self.codes[1:]:
            hashes.append(mix64(hashes[-1] * GOLDEN_GAMMA + word_hashes[word_codes]))
        return np.stack(hashes[1:])

    def routes(self, hot_keys: SortedKeys) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each edge's shortest prefix not in `hot_keys`, and its count of shorter, hot prefixes."""
        hashes = self.prefix_hashes()
        hot_lengths = np.zeros(len(self.weights), np.int8)
        routing_keys = hashes[0]
        active = np.arange(len(self.weights))
        for next_hashes in hashes[1:]:
            active = active[hot_keys.find(routing_keys[active])[0]]
            routing_keys[active] = next_hashes[active]
            hot_lengths[active] += 1
        return routing_keys, hot_lengths

    def blocks(self, buckets: np.ndarray) -> pa.RecordBatch:
        """Serialize to one row per bucket and language, holding the concatenated edge words and the weights."""
        order = np.argsort(buckets, kind="stable")
        buckets = buckets[order]
        codes = self.codes.take(order, axis=1)
        starts = run_starts(buckets, codes[0])
        offsets = np.append(starts, len(order))
        words = list_array(
            self.words.take(codes[1:].T.ravel()), offsets * (len(codes) - 1)
        )
        columns = {
            "bucket": buckets[starts].astype(np.int64),
            "lang": self.langs.take(codes[0, starts]),
            "edges": pc.binary_join(words, pa.scalar(b" ")),
            "weights": binary_array(self.weights[order], offsets),
        }
        return pa.record_batch(columns)

    def cut_back(self, min_count: int, min_lengths: np.ndarray) -> Self:
        """Truncate each merged edge to its longest prefix with a total weight of at least `min_count`.

        Edges keep at least `min_lengths` words and are padded like a segment end, so retained prefixes keep their totals.
        """
        codes = self.codes.copy()
        for length in range(1, len(codes)):
            starts = run_starts(*self.codes[: length + 1])
            counts = np.repeat(
                np.add.reduceat(self.weights, starts),
                np.diff(starts, append=len(self.weights)),
            )
            codes[length, (counts < min_count) & (length > min_lengths)] = _PADDING
        return replace(self, codes=codes).merged()

    def rows(self) -> pa.RecordBatch:
        """Return the `lang`, `words` and `weight` of each edge, with padding removed."""
        is_word = self.codes[1:].T != _PADDING
        words = list_array(
            self.words.take(self.codes[1:].T[is_word]).view(pa.string()),
            lengths_to_offsets(is_word.sum(axis=1)),
        )
        return pa.record_batch(
            {
                "lang": self.langs.take(self.codes[0]),
                "words": words,
                "weight": self.weights,
            }
        )
