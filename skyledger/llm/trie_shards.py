"""Build the trie for one shard of sorted turn sequences and compute subtree statistics with balanced parentheses."""

from hashlib import sha256

import numpy as np
import pyarrow as pa

from skyledger.llm.batches import (
    lengths_to_offsets,
    list_array,
    positions_within_runs,
    utf8_bytes,
)
from skyledger.llm.parentheses import Parentheses

DIGEST_BYTES = 16
SHARD_NODES_SCHEMA = (
    "shard LONG, place LONG, spine_key BINARY, spine_parent LONG, is_top BOOLEAN, is_leaf BOOLEAN, "
    "conv_id LONG, depth LONG, parent_conv_id LONG, n_convs LONG, n_children LONG, n_leaves LONG, "
    "saved_tokens LONG, n_tokens LONG, ends ARRAY<LONG>"
)


def _common_prefix_lengths(digests: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix of each path and the previous one."""
    lengths = np.diff(offsets)
    positions = positions_within_runs(lengths)
    prev_lengths = np.repeat(np.append(0, lengths[:-1]), lengths)
    differs = (positions >= prev_lengths) | (
        digests != digests[np.arange(len(digests)) - prev_lengths]
    ).any(axis=1)
    return np.minimum.reduceat(
        np.where(differs, positions, np.repeat(lengths, lengths)), offsets[:-1]
    )


def _parent_indices(depths: np.ndarray) -> np.ndarray:
    """Return each node's parent index, or -1 for a root, given the node depths in preorder."""
    keys = depths * len(depths) + np.arange(len(depths))
    by_level = np.argsort(keys)
    return np.where(
        depths > 0,
        by_level[np.searchsorted(keys[by_level], keys - len(depths)) - 1],
        -1,
    )


def _prefix_keys(digests: np.ndarray) -> list[bytes]:
    """Return a hash key for each prefix of a path. Keys are consistent across shards."""
    hasher, keys = sha256(), []
    for digest in digests:
        hasher.update(digest.tobytes())
        keys.append(hasher.digest())
    return keys


def build_shard_nodes(segments: pa.RecordBatch, shard: int) -> pa.RecordBatch:
    """Return one row per trie node for `segments`, which must be sorted by `path` and `conv_id`.

    A path is a digest identifying its tree, followed by one digest per turn. Only nodes on the first and last
    paths (the shard's spines) can span shards. These get a `spine_key`, and their children store the parent's
    `place` as `spine_parent`. The statistics of all other nodes are final.
    """
    data, offsets = utf8_bytes(segments["path"])
    digests = data.view(np.uint64).reshape(-1, DIGEST_BYTES // 8)
    offsets = offsets // DIGEST_BYTES
    lengths = np.diff(offsets)
    prefix_lengths = _common_prefix_lengths(digests, offsets)
    positions = positions_within_runs(lengths)
    is_new = positions >= np.repeat(prefix_lengths, lengths)
    depths = positions[is_new]
    n_tokens = segments["sizes"].flatten().to_numpy()[is_new]
    nodes = np.arange(len(depths))
    last_nodes = np.cumsum(lengths - prefix_lengths) - 1

    forest, opens = Parentheses.of_depths(depths)
    closes = forest.find_close(opens)
    # In preorder, each subtree covers a contiguous range of nodes and a contiguous range of segments.
    subtree_ends = forest.opens.rank(closes)
    segment_offsets = lengths_to_offsets(np.bincount(last_nodes))
    seg_starts = segment_offsets[nodes]
    seg_ends = segment_offsets[subtree_ends]

    def sum_over_subtree(name: str) -> np.ndarray:
        prefix_sums = lengths_to_offsets(segments[name].to_numpy())
        return prefix_sums[seg_ends] - prefix_sums[seg_starts]

    n_convs = seg_ends - seg_starts
    parents = _parent_indices(depths)
    conv_ids = segments["conv_id"].to_numpy()
    saved_cumsum = lengths_to_offsets((n_convs - 1) * n_tokens)
    min_conv_ids = np.minimum.reduceat(
        np.append(conv_ids, 0), np.column_stack([seg_starts, seg_ends]).ravel()
    )[::2]
    n_children = np.bincount(parents + 1, minlength=len(nodes) + 1)[1:]
    np.add.at(n_children, last_nodes, segments["children_below"].to_numpy())
    is_terminal = ~segments["goes_on"].to_numpy(zero_copy_only=False)

    spine_keys = np.full(len(nodes), None)
    on_spine = (seg_starts == 0) | (seg_ends == len(segments))
    spine_keys[seg_starts == 0] = _prefix_keys(digests[: offsets[1]])
    spine_keys[seg_ends == len(segments)] = _prefix_keys(digests[offsets[-2] :])
    columns = {
        "shard": np.full(len(nodes), shard),
        "place": nodes,
        "spine_key": pa.array(spine_keys, pa.binary()),
        "spine_parent": pa.array(parents, mask=(parents < 0) | ~on_spine[parents]),
        "is_top": depths == 0,
        "is_leaf": closes == opens + 1,
        "conv_id": min_conv_ids,
        "depth": segments["start"].to_numpy()[seg_starts] + depths,
        "parent_conv_id": pa.array(min_conv_ids[parents], mask=parents < 0),
        "n_convs": n_convs,
        "n_children": n_children,
        "n_leaves": forest.leaves.rank(closes)
        - forest.leaves.rank(opens)
        + sum_over_subtree("leaves_below"),
        "saved_tokens": saved_cumsum[subtree_ends]
        - saved_cumsum[nodes]
        + sum_over_subtree("saved_below"),
        "n_tokens": n_tokens,
        "ends": list_array(
            conv_ids[is_terminal], lengths_to_offsets(is_terminal)[segment_offsets]
        ),
    }
    return pa.record_batch(columns)
