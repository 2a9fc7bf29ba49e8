"""Segment batches of words into vocabulary pieces with a NumPy-vectorized Viterbi algorithm.

Words are sorted by length and all advance one character per step, so those of equal length finish
together. At each step, the hashes of the substrings ending there are looked up in the sorted piece keys,
and each word's best match is stored as its backpointer. Very long words are processed individually:
their substring lookups are vectorized, and only the maximization runs step by step.

With a unigram model, the best path has the highest sum of scores. A BPE model's scores are merge
ranks, so maximizing their sum would not reproduce its output. The BPE segmentation is the only path on
which no adjacent pieces would be merged across their boundary, so such transitions are forbidden instead.
"""

from collections.abc import Mapping

import numpy as np

from skyledger.llm.batches import lengths_to_offsets
from skyledger.llm.hashing import GOLDEN_GAMMA, SortedKeys, mix64

UNKNOWN = -1
_UNKNOWN_PENALTY = 10.0
_MERGE_CACHE_BITS = 21
LONGEST_IN_BATCH = 512
PROBES_AT_ONCE = 1 << 16


class MergeRule:
    """Checks whether BPE would tokenize the concatenation of two pieces into those same two pieces.

    Row `id` of each table records that piece's merge sequence: at each step, the score of
    the next merge and the current leftmost and rightmost pieces.
    """

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray):
        self._count = len(scores)
        shape = (self._count, max(map(len, ids)))
        self._next_score = np.full(shape, -np.inf, np.float32)
        self._left_end = np.zeros(shape, np.int32)
        self._right_end = np.zeros(shape, np.int32)
        self.reachable = np.zeros(self._count, bool)
        piece_scores = {
            piece: float(scores[piece_id]) for piece, piece_id in ids.items()
        }
        merges = {self._count**2: -np.inf}
        for piece, piece_id in ids.items():
            self._follow_merges(piece, ids, piece_scores)
            for split in range(1, len(piece)):
                if piece[:split] in ids and piece[split:] in ids:
                    merges[ids[piece[:split]] * self._count + ids[piece[split:]]] = (
                        piece_scores[piece]
                    )
        self._join_keys = np.array(sorted(merges))
        self._join_scores = np.array(
            [merges[key] for key in self._join_keys.tolist()], np.float32
        )
        self._verdicts = np.full(1 << _MERGE_CACHE_BITS, -1)

    def _follow_merges(
        self, piece: str, ids: Mapping[str, int], piece_scores: Mapping[str, float]
    ) -> None:
        piece_id, parts = ids[piece], list(piece)
        for step in range(len(piece)):
            self._left_end[piece_id, step], self._right_end[piece_id, step] = (
                ids[parts[0]],
                ids[parts[-1]],
            )
            scores = [
                piece_scores.get(left + right, -np.inf)
                for left, right in zip(parts, parts[1:], strict=False)
            ]
            if (best := max(scores, default=-np.inf)) == -np.inf:
                break
            pos = scores.index(best)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            self._next_score[piece_id, step] = best
        self.reachable[piece_id] = len(parts) == 1

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of piece ids stays unmerged. Recent results are kept in a fixed-size cache."""
        pairs = left.astype(np.int64) * self._count + right
        slots = (
            pairs.view(np.uint64) * GOLDEN_GAMMA >> np.uint64(64 - _MERGE_CACHE_BITS)
        ).view(np.int64)
        entries = self._verdicts[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            new_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            entries[misses] = (
                2 * new_pairs + self._race(*np.divmod(new_pairs, self._count))
            )[inverse]
            self._verdicts[slots[misses]] = entries[misses]
        return (entries & 1).astype(bool)

    def _race(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges (best first, leftmost on ties); return True where none crosses the boundary."""
        unmerged = np.ones(len(left), bool)
        active = np.arange(len(left))
        left_step = np.zeros_like(left)
        right_step = np.zeros_like(right)
        while len(active):
            left_idx = (left[active], left_step)
            right_idx = (right[active], right_step)
            boundary_key = (
                self._right_end[left_idx].astype(np.int64) * self._count
                + self._left_end[right_idx]
            )
            pos = np.searchsorted(self._join_keys, boundary_key)
            boundary_score = np.where(
                self._join_keys[pos] == boundary_key, self._join_scores[pos], -np.inf
            )
            left_score = self._next_score[left_idx]
            right_score = self._next_score[right_idx]
            crosses = (boundary_score > left_score) & (boundary_score >= right_score)
            unmerged[active[crosses]] = False
            has_next = ~crosses & (np.maximum(left_score, right_score) > -np.inf)
            left_first = left_score >= right_score
            left_step = (left_step + left_first)[has_next]
            right_step = (right_step + ~left_first)[has_next]
            active = active[has_next]
        return unmerged


class Segmenter:
    """Finds the best segmentation of each word, given the vocabulary `ids` and `scores` indexed by piece id."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray, by_merges: bool):
        if missing := {character for piece in ids for character in piece} - ids.keys():
            raise ValueError(
                f"characters that are in pieces but are no pieces themselves: {sorted(missing)}"
            )
        self._rule = MergeRule(ids, scores) if by_merges else None
        self._scores = scores.astype(np.float64)
        self._unknown_score = self._scores.min() - _UNKNOWN_PENALTY
        # Index every suffix of every piece, so a lookup miss ends the search for longer substrings.
        suffixes = dict.fromkeys(
            (piece[start:] for piece in ids for start in range(len(piece))), UNKNOWN
        )
        suffixes |= {
            piece: index
            for piece, index in ids.items()
            if not self._rule or self._rule.reachable[index]
        }
        lengths = np.array([len(suffix) for suffix in suffixes])
        char_hashes = mix64(code_points("".join(suffixes)) + np.uint64(1))
        ends = lengths_to_offsets(lengths)[1:]
        keys = np.zeros(len(suffixes), np.uint64)
        for offset in range(1, lengths.max() + 1):
            in_bounds = lengths >= offset
            keys[in_bounds] = (
                keys[in_bounds] * GOLDEN_GAMMA + char_hashes[ends[in_bounds] - offset]
            )
        order = np.argsort(keys)
        self._keys = SortedKeys(keys[order])
        self._pieces = np.array(list(suffixes.values()), np.int32)[order]
        self._lengths = np.ones(len(scores) + 1, np.int64)
        self._lengths[list(ids.values())] = [len(piece) for piece in ids]

    def segment(
        self, characters: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Segment words given as concatenated code points and per-word lengths.

        Returns the piece ids in order (`UNKNOWN` for out-of-vocabulary characters) and their end positions.
        """
        order = np.argsort(-lengths, kind="stable")
        starts = lengths_to_offsets(lengths)[order]
        lengths = lengths[order]
        hashes = mix64(characters + np.uint64(1))
        n_long = np.count_nonzero(lengths > LONGEST_IN_BATCH)
        last_piece = self._forward(hashes, starts[n_long:], lengths[n_long:])
        on_path = np.zeros(len(characters), bool)
        for word in map(slice, starts[:n_long], (starts + lengths)[:n_long]):
            last_piece[word] = self._forward_alone(hashes[word])
            on_path[word] = _backtrack(self._lengths[last_piece[word]].tolist())
        starts, pos = starts[n_long:], (starts + lengths - 1)[n_long:]
        while len(pos):
            starts, pos = starts[pos >= starts], pos[pos >= starts]
            on_path[pos] = True
            pos = pos - self._lengths[last_piece[pos]]
        ends = np.flatnonzero(on_path)
        return last_piece[ends], ends

    def _forward(
        self, char_hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run the forward pass and return the last piece of the best path ending at each character."""
        best = np.full(len(char_hashes), -np.inf)
        last_piece = np.full(len(char_hashes), UNKNOWN, np.int32)
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        for step, n_active in enumerate(active_counts.tolist()):
            pos = active_pos = starts[:n_active] + step
            hashes = np.zeros(n_active, np.uint64)
            for width in range(1, step + 2):
                hashes = hashes * GOLDEN_GAMMA + char_hashes[pos - width + 1]
                hits, key_idx = self._keys.find(hashes)
                if not len(hits):
                    break
                pos = pos[hits]
                hashes = hashes[hits]
                pieces = self._pieces[key_idx]
                ends = pos[pieces != UNKNOWN]
                pieces = pieces[pieces != UNKNOWN]
                totals = self._scores[pieces]
                if width <= step:
                    totals += best[ends - width]
                    if self._rule:
                        prev_piece = last_piece[ends - width]
                        allowed = self._rule.stay_apart(
                            np.maximum(prev_piece, 0), pieces
                        ) | (prev_piece == UNKNOWN)
                        totals[~allowed] = -np.inf
                is_best = (totals >= best[ends]) & (totals > -np.inf)
                best[ends[is_best]], last_piece[ends[is_best]] = (
                    totals[is_best],
                    pieces[is_best],
                )
            unmatched = active_pos[last_piece[active_pos] == UNKNOWN]
            best[unmatched] = self._unknown_score + (best[unmatched - 1] if step else 0)
        return last_piece

    def _forward_alone(self, char_hashes: np.ndarray) -> list[int]:
        """Run the same forward pass as `_forward` for a single word."""
        best = [0.0]
        last_piece = [UNKNOWN]
        max_length = self._lengths.max()
        scores = self._scores.tolist()
        for start in range(0, len(char_hashes), PROBES_AT_ONCE):
            overlap = min(start, 2 * max_length)
            lattice = self._pieces_ending(
                char_hashes[start - overlap : start + PROBES_AT_ONCE]
            )
            # The longest piece ending at a position determines all shorter pieces ending there.
            longest_piece = lattice[
                np.arange(len(lattice)),
                -1 - (lattice[:, ::-1] != UNKNOWN).argmax(axis=1),
            ]
            _, unique_rows, group_ids = np.unique(
                longest_piece, return_index=True, return_inverse=True
            )
            forbidden = (
                self._barred_steps(lattice, unique_rows[group_ids])
                if self._rule
                else set()
            )
            candidates = [
                [
                    (-width, piece, scores[piece])
                    for width, piece in enumerate(pieces, 1)
                    if piece != UNKNOWN
                ]
                for pieces in lattice[unique_rows].tolist()
            ]
            for group_id in group_ids[overlap:].tolist():
                best_score, best_piece = -np.inf, UNKNOWN
                for offset, piece, score in candidates[group_id]:
                    if (
                        best[offset] + score >= best_score
                        and (last_piece[offset], piece) not in forbidden
                    ):
                        best_score = best[offset] + score
                        best_piece = piece
                best.append(
                    best[-1] + self._unknown_score
                    if best_piece == UNKNOWN
                    else best_score
                )
                last_piece.append(best_piece)
            del best[:-max_length]
        return last_piece[1:]

    def _pieces_ending(self, char_hashes: np.ndarray) -> np.ndarray:
        """Return the piece id, or `UNKNOWN`, for each end position (row) and width starting at 1 (column)."""
        lattice = np.full((len(char_hashes), self._lengths.max()), UNKNOWN)
        pos = np.arange(len(char_hashes))
        hashes = np.zeros(len(char_hashes), np.uint64)
        for offset in range(lattice.shape[1]):
            pos, hashes = pos[pos >= offset], hashes[pos >= offset]
            hashes = hashes * GOLDEN_GAMMA + char_hashes[pos - offset]
            hits, key_idx = self._keys.find(hashes)
            pos, hashes = pos[hits], hashes[hits]
            lattice[pos, offset] = self._pieces[key_idx]
        return lattice

    def _barred_steps(
        self, lattice: np.ndarray, canonical_rows: np.ndarray
    ) -> set[tuple[int, int]]:
        """Return the adjacent piece pairs that BPE would merge. `canonical_rows` maps identical rows to one index."""
        pos, offset = np.nonzero(np.tril(lattice != UNKNOWN, -1))
        n_pieces = len(self._scores)
        rows, pieces = np.divmod(
            np.unique(
                canonical_rows[pos - offset - 1] * n_pieces + lattice[pos, offset]
            ),
            n_pieces,
        )
        step, width = np.nonzero(lattice[rows] != UNKNOWN)
        left = lattice[rows[step], width]
        right = pieces[step]
        merged = ~self._rule.stay_apart(left, right)
        return set(zip(left[merged].tolist(), right[merged].tolist(), strict=True))


def _backtrack(widths: list[int]) -> list[bool]:
    """Follow the backpointers from the last character and mark the positions where pieces end."""
    on_path = [False] * len(widths)
    pos = len(widths) - 1
    while pos >= 0:
        on_path[pos] = True
        pos -= widths[pos]
    return on_path


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of `text`."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
