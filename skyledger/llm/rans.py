"""A static rANS (range asymmetric numeral systems) coder (Duda 2013), with interleaving as in Giesen (2014).

Token ids are split into blocks that share only a frequency table. Within a block, ids are assigned round-robin
to `LANES` 64-bit states, which emit 32-bit words to one stream. Each block can be decoded independently from
its checkpoint (its states and word offset). Coding is vectorized across all lanes of all blocks.
"""

import zlib
from typing import NamedTuple, Self

import numpy as np

LANES = 32
BLOCK_TOKENS = 1024 * LANES
_WORD_BITS = np.uint64(32)
_MIN_STATE = np.uint64(1) << _WORD_BITS


class CorruptBlockError(ValueError):
    """Raised when a decoded block does not match its checksum."""


class EncodedTokens(NamedTuple):
    """Encoded token ids: the frequency table, per-block checkpoints and checksums, and the word stream."""

    symbols: np.ndarray
    frequencies: np.ndarray
    states: np.ndarray
    word_starts: np.ndarray
    checksums: np.ndarray
    words: np.ndarray

    def to_bytes(self) -> dict[str, bytes]:
        """Serialize each field as little-endian unsigned integers: 64-bit for `states`, 32-bit otherwise."""
        return {
            name: array.astype(_storage_dtype(name)).tobytes()
            for name, array in self._asdict().items()
        }

    @classmethod
    def from_bytes(cls, buffers: dict[str, bytes]) -> Self:
        """Deserialize the output of `to_bytes`."""
        return cls(
            *(
                np.frombuffer(buffers[name], _storage_dtype(name))
                for name in cls._fields
            )
        )


def _storage_dtype(field_name: str) -> str:
    return "<u8" if field_name == "states" else "<u4"


def _normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale `counts` to frequencies of at least 1 that sum to a power of two."""
    scale = 1 << max(16, len(counts).bit_length() + 4)
    frequencies = 1 + counts * (scale - len(counts)) // counts.sum()
    frequencies[counts.argmax()] += scale - frequencies.sum()
    return frequencies


def _symbol_intervals(
    frequencies: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.uint64]:
    """Return each symbol's interval width and start, and the number of scale bits.

    An extra symbol pads the last block. It spans the full range, so coding it leaves the state unchanged.
    """
    scale = int(frequencies.sum())
    widths = np.append(frequencies, scale).astype(np.uint64)
    starts = np.append(np.cumsum(frequencies) - frequencies, 0).astype(np.uint64)
    return widths, starts, np.uint64(scale.bit_length() - 1)


def _block_checksums(ids: np.ndarray) -> np.ndarray:
    return np.array(
        [
            zlib.crc32(ids[offset : offset + BLOCK_TOKENS])
            for offset in range(0, len(ids), BLOCK_TOKENS)
        ]
    )


def _block_shape(n_tokens: int) -> tuple[int, int, int]:
    return -(-n_tokens // BLOCK_TOKENS), -(-min(n_tokens, BLOCK_TOKENS) // LANES), LANES


def encode(ids: np.ndarray) -> EncodedTokens:
    """Encode a non-empty array of little-endian 32-bit ids, using a frequency table built from the whole array."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    frequencies = _normalize_frequencies(counts[symbols])
    widths, starts, scale_bits = _symbol_intervals(frequencies)

    buffer = np.full(_block_shape(len(ids)), len(symbols), np.uint32)
    buffer.reshape(-1)[: len(ids)] = (np.cumsum(counts > 0) - 1).astype(np.uint32)[ids]
    emit_mask = np.empty(buffer.shape, bool)
    states = np.full((len(buffer), LANES), _MIN_STATE)
    for step in reversed(range(buffer.shape[1])):
        symbol = buffer[:, step].astype(np.intp)
        width = widths[symbol]
        emit_mask[:, step] = needs_renorm = (
            states >> (np.uint64(64) - scale_bits) >= width
        )
        buffer[:, step] = (
            states  # These symbols are consumed, so reuse their slots for candidate output words.
        )
        quotient, remainder = np.divmod(states >> (needs_renorm * _WORD_BITS), width)
        states = (quotient << scale_bits) + remainder + starts[symbol]
    n_words = emit_mask.sum(axis=(1, 2))
    return EncodedTokens(
        symbols,
        frequencies,
        states.ravel(),
        np.cumsum(n_words) - n_words,
        _block_checksums(ids),
        buffer[emit_mask],
    )


def decode(
    encoded: EncodedTokens, n_tokens: int, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode the slice `[start:stop]` of `n_tokens` encoded ids. Only overlapping blocks are decoded and verified."""
    stop = n_tokens if stop is None else stop
    blocks = slice(start // BLOCK_TOKENS, -(-stop // BLOCK_TOKENS))
    token_offset = blocks.start * BLOCK_TOKENS
    count = min(n_tokens, blocks.stop * BLOCK_TOKENS) - token_offset
    last_block_size = (count - 1) % BLOCK_TOKENS + 1

    widths, starts, scale_bits = _symbol_intervals(encoded.frequencies)
    slot_to_symbol = np.repeat(
        np.arange(len(encoded.symbols), dtype=np.int32), encoded.frequencies
    )
    symbol_to_id = np.append(encoded.symbols, 0).astype("<u4")
    words = np.append(encoded.words, np.uint32(0))
    states = encoded.states.reshape(-1, LANES)[blocks]
    last_offsets = encoded.word_starts[blocks, None].astype(np.intp) - 1
    buffer = np.empty(_block_shape(count), "<u4")
    for step in range(buffer.shape[1]):
        slot = states & np.uint64(len(slot_to_symbol) - 1)
        symbol = slot_to_symbol[slot.view(np.int64)].astype(np.intp)
        symbol[-1, max(0, last_block_size - step * LANES) :] = len(encoded.symbols)
        buffer[:, step] = symbol_to_id[symbol]
        states = widths[symbol] * (states >> scale_bits) + slot - starts[symbol]
        needs_renorm = states < _MIN_STATE
        read_offsets = last_offsets + needs_renorm.cumsum(axis=1)
        states = np.where(
            needs_renorm,
            states << _WORD_BITS | words.take(read_offsets, mode="clip"),
            states,
        )
        last_offsets = read_offsets[:, -1:]

    ids = buffer.reshape(-1)[:count]
    if len(
        corrupt_blocks := np.flatnonzero(
            _block_checksums(ids) != encoded.checksums[blocks]
        )
    ):
        raise CorruptBlockError(
            f"block {blocks.start + corrupt_blocks[0]} does not match its checksum"
        )
    return ids[start - token_offset : stop - token_offset]
