"""Balanced-parentheses encoding of a forest (two bits per node), with a range min-max tree to find subtree ends.

A depth-first traversal emits `(` on entering a node and `)` on leaving it. The excess at a position is the
number of unclosed parentheses at that point. All queries are vectorized over arrays of positions.
"""

from typing import Self

import numpy as np

BLOCK_BITS = 64

# Per-byte lookup tables: the cumulative excess after each bit, and the first bit at which it has dropped by 0 to 9.
_BYTE_EXCESS = np.cumsum(2 * (np.arange(256)[:, None] >> np.arange(8) & 1) - 1, axis=1)
_IS_EXCESS_DROP = _BYTE_EXCESS[:, None, :] == -np.arange(10)[:, None]
_FIRST_EXCESS_DROP = np.where(
    _IS_EXCESS_DROP.any(axis=2), _IS_EXCESS_DROP.argmax(axis=2), -1
)


class RankedBits:
    """A bit vector stored in blocks, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.pad(bits, (0, BLOCK_BITS - len(bits) % BLOCK_BITS))
        self.blocks = np.packbits(padded, bitorder="little").view("<u8")
        counts = np.bitwise_count(self.blocks).astype(np.int64)
        self._before = np.cumsum(counts) - counts

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block, offset = np.divmod(positions, BLOCK_BITS)
        low_mask = (np.uint64(1) << offset.astype(np.uint64)) - np.uint64(1)
        return self._before[block] + np.bitwise_count(self.blocks[block] & low_mask)


class Parentheses:
    """A balanced-parentheses sequence where a set bit is `(`. `opens` ranks nodes and `leaves` ranks `()` pairs."""

    def __init__(self, bits: np.ndarray):
        self.opens = RankedBits(bits)
        self.leaves = RankedBits(bits & ~np.roll(bits, -1))
        self._first_block = 1 << len(self.opens.blocks).bit_length()
        deltas = np.pad(
            2 * bits.astype(np.int32) - 1,
            (0, self._first_block * BLOCK_BITS - len(bits)),
        )
        excess = np.cumsum(deltas, dtype=np.int32).reshape(-1, BLOCK_BITS)
        # Binary heap layout: node i has children 2i and 2i + 1, and the second half holds one leaf per block.
        self._least = np.tile(excess.min(axis=1), 2)
        self._most = np.tile(excess.max(axis=1), 2)
        level = self._first_block // 2
        while level:
            self._least[level : 2 * level] = (
                self._least[2 * level : 4 * level].reshape(-1, 2).min(axis=1)
            )
            self._most[level : 2 * level] = (
                self._most[2 * level : 4 * level].reshape(-1, 2).max(axis=1)
            )
            level //= 2

    @classmethod
    def of_depths(cls, depths: np.ndarray) -> tuple[Self, np.ndarray]:
        """Build a forest from preorder node depths and return it with each node's opening position."""
        positions = 2 * np.arange(len(depths)) - depths
        bits = np.zeros(2 * len(depths), bool)
        bits[positions] = True
        return cls(bits), positions

    def excess(self, positions: np.ndarray) -> np.ndarray:
        """Count the unclosed parentheses before each position. At a node's opening position, this is its depth."""
        return 2 * self.opens.rank(positions) - positions

    def find_close(self, positions: np.ndarray) -> np.ndarray:
        """Return the position of the matching `)` for each `(` at `positions`."""
        targets = self.excess(positions)
        matches = self._scan(positions + 1, targets)
        unmatched = np.flatnonzero(matches < 0)
        blocks = self._next_block(
            (positions[unmatched] + 1) // BLOCK_BITS, targets[unmatched]
        )
        matches[unmatched] = self._scan(blocks * BLOCK_BITS, targets[unmatched])
        return matches

    def _scan(self, starts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the first position from each start, within its block, where the excess drops to the target, or -1."""
        block, offset = np.divmod(starts, BLOCK_BITS)
        # Shift in set bits (opening parentheses), which never lower the excess.
        remaining_bits = ~(~self.opens.blocks[block] >> offset.astype(np.uint64))
        required_drop = self.excess(starts) - targets
        matches = np.full(len(starts), -1)
        for index, byte in enumerate(
            remaining_bits.astype("<u8").view(np.uint8).reshape(-1, 8).T
        ):
            bit = _FIRST_EXCESS_DROP[byte, required_drop.clip(0, 9)]
            matches = np.where(
                (matches < 0) & (bit >= 0), starts + 8 * index + bit, matches
            )
            required_drop = required_drop + _BYTE_EXCESS[byte, -1]
        return matches

    def _next_block(self, blocks: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Find the next block containing the target excess: ascend until a right sibling contains it, then descend."""

        def contains_excess(nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
            return (self._least[nodes] <= values) & (values <= self._most[nodes])

        nodes = blocks + self._first_block
        active = np.arange(len(blocks))
        while len(active):
            current = nodes[active]
            in_right_sibling = (current % 2 == 0) & contains_excess(
                current | 1, targets[active]
            )
            nodes[active] = np.where(in_right_sibling, current + 1, current // 2)
            active = active[~in_right_sibling]
        while len(active := np.flatnonzero(nodes < self._first_block)):
            left = 2 * nodes[active]
            nodes[active] = left + ~contains_excess(left, targets[active])
        return nodes - self._first_block
