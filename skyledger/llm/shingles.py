"""The document-by-shingle incidence matrix of a corpus, pruned for a similarity join.

Each matrix row is a `node`: a distinct shingle set keyed by its fingerprint, so duplicate documents
share a row. Shingles that occur in only one node cannot contribute to an overlap and are dropped.
Shingles that occur in exactly the same nodes are merged into one `column` with a `weight`. Shingles,
sets and columns are identified by 64-bit hashes.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, inline, struct, xxhash64

from skyledger.llm.batches import (
    Batches,
    lengths_to_offsets,
    list_array,
    map_batches,
    positions_within_runs,
    run_starts,
    slice_text_batches,
)
from skyledger.llm.columns import select_id_and_text
from skyledger.llm.hashing import (
    GOLDEN_GAMMA,
    SortedKeys,
    hash_strings,
    mix64,
    split_words,
)

POSTINGS_PER_BUCKET = 2_000_000
MOST_TASKS = 1 << 17
# Maximum size of each hot key list (most frequent shingles, most duplicated sets) broadcast to reduce bucket skew.
HOT_LIST_SIZE = 1 << 18
# A shingle is a hot key candidate if it occurs in at least this many distinct sets within one batch slice.
_MIN_COMMON_COUNT = 8
_HOT_SET_COPIES = 16


def shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, plus the size and fingerprint of each set."""
    vocab, word_indices, text_indices = split_words(pc.ascii_lower(texts))
    word_counts = np.bincount(text_indices, minlength=len(texts))
    # Zero-pad each text so that one with fewer than `shingle_size` words still produces a single shingle.
    padded = np.zeros(len(word_indices) + shingle_size * (len(texts) + 1), np.uint64)
    padded[np.arange(len(word_indices)) + shingle_size * text_indices] = hash_strings(
        vocab
    )[word_indices]
    windows = np.zeros(len(padded) - shingle_size, np.uint64)
    for offset in range(shingle_size):
        windows *= GOLDEN_GAMMA
        windows += padded[offset : offset - shingle_size]
    counts = np.minimum(word_counts, np.maximum(word_counts - shingle_size + 1, 1))
    hashes = mix64(
        windows[
            np.repeat(lengths_to_offsets(word_counts + shingle_size)[:-1], counts)
            + positions_within_runs(counts)
        ]
    )
    for start, end in pairwise(lengths_to_offsets(counts).tolist()):
        hashes[start:end].sort()
    unique_indices = run_starts(
        hashes, np.repeat(np.arange(len(texts), dtype=np.int32), counts)
    )
    hashes = hashes[unique_indices]
    set_offsets = np.searchsorted(unique_indices, lengths_to_offsets(counts))
    prefix_sums = np.append(np.uint64(0), np.cumsum(hashes))
    return hashes, np.diff(set_offsets), mix64(np.diff(prefix_sums[set_offsets]))


def with_text_key(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, and add a `text_key` hash to distinguish texts that share a `doc_id`."""
    return select_id_and_text(documents).withColumn(
        "text_key", xxhash64("doc_id", "text")
    )


def _select_unique_nodes(nodes: np.ndarray, is_eligible: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(nodes), bool)
    mask[
        np.flatnonzero(is_eligible)[np.unique(nodes[is_eligible], return_index=True)[1]]
    ] = True
    return mask


def compute_shingle_stats(texts_df: DataFrame, shingle_size: int) -> DataFrame:
    """Compute each row's `node` and set `size`. Each slice's first row lists its frequent shingles in `common`."""

    def compute_batch_stats(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            hashes, sizes, nodes = shingle_sets(batch["text"], shingle_size)
            shingles, node_counts = np.unique_counts(
                hashes[np.repeat(_select_unique_nodes(nodes, sizes > 0), sizes)]
            )
            is_common = node_counts >= _MIN_COMMON_COUNT
            common = pa.StructArray.from_arrays(
                [shingles[is_common].view(np.int64), node_counts[is_common]],
                ["shingle", "holders"],
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_key": batch["text_key"],
                    "node": nodes.view(np.int64),
                    "size": sizes,
                    "common": list_array(common, [0] + [len(common)] * len(batch)),
                }
            )

    schema = "doc_id LONG, text_key LONG, node LONG, size LONG, common ARRAY<STRUCT<shingle: LONG, holders: LONG>>"
    return map_batches(texts_df, compute_batch_stats, schema)


def distinct_sets(stats_df: DataFrame) -> DataFrame:
    """Return one row per non-empty `node`, with its `size`, number of `copies` and `first` source row."""
    sort_key = struct(col("doc_id").isNull().alias("nameless"), "doc_id", "text_key")
    return (
        stats_df.filter(col("size") > 0)
        .groupBy("node")
        .agg(
            F.max("size").alias("size"),
            count("*").alias("copies"),
            F.min(sort_key).alias("first"),
        )
    )


def _collect_hot_keys(
    df: DataFrame, key_column: str, value_column: str, count_column: str
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the top keys by `count_column` and their values, sorted by key in ascending unsigned order."""
    top_rows = (
        df.orderBy(desc(count_column), key_column)
        .limit(HOT_LIST_SIZE)
        .select(key_column, value_column)
        .toArrow()
    )
    keys = top_rows[0].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], top_rows[1].to_numpy()[order]


def _flatten_to_uint64(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().view(np.uint64)


def build_matrix_entries(
    texts_df: DataFrame, stats_df: DataFrame, sets_df: DataFrame, shingle_size: int
) -> DataFrame:
    """Build the matrix entries: `node`, `column`, `holders` (the column's node count) and `weight`.

    The weights of duplicate entries are additive. Postings are bucketed by shingle. Hot shingles are
    already known to be shared, so their postings are bucketed by node instead and each keeps its own
    column. For a heavily duplicated set, only the first row emits postings.
    """
    num_buckets = max(
        1, math.ceil((sets_df.agg(F.sum("size")).first()[0] or 0) / POSTINGS_PER_BUCKET)
    )
    num_buckets = max(
        num_buckets, int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    common_df = (
        stats_df.select(inline("common"))
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"))
    )
    hot_keys_broadcast = texts_df.sparkSession.sparkContext.broadcast(
        (
            _collect_hot_keys(common_df, "shingle", "holders", "holders"),
            _collect_hot_keys(
                sets_df.filter(col("copies") >= _HOT_SET_COPIES),
                "node",
                "first.text_key",
                "copies",
            ),
        )
    )

    def emit_postings(batches: Batches) -> Batches:
        (shingle_keys, _), (node_keys, first_text_keys) = hot_keys_broadcast.value
        hot_shingles = SortedKeys(shingle_keys)
        hot_nodes = SortedKeys(node_keys)
        for batch in slice_text_batches(batches):
            hashes, sizes, nodes = shingle_sets(batch["text"], shingle_size)
            should_emit = sizes > 0
            hot_rows, key_indices = hot_nodes.find(nodes)
            should_emit[hot_rows] = (
                batch["text_key"].to_numpy()[hot_rows] == first_text_keys[key_indices]
            )
            should_emit = _select_unique_nodes(nodes, should_emit)
            hashes = hashes[np.repeat(should_emit, sizes)]
            posting_nodes = np.repeat(nodes[should_emit], sizes[should_emit])
            bucket_ids = hashes % np.uint64(num_buckets)
            hot_indices, _ = hot_shingles.find(hashes)
            bucket_ids[hot_indices] = posting_nodes[hot_indices] % np.uint64(
                num_buckets
            )
            order = np.argsort(
                bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
            )
            bucket_starts = run_starts(bucket_ids[order])
            offsets = np.append(bucket_starts, len(order))
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[order[bucket_starts]].view(np.int64),
                    "hashes": list_array(hashes[order].view(np.int64), offsets),
                    "nodes": list_array(posting_nodes[order].view(np.int64), offsets),
                }
            )

    def to_entries(bucket: pa.Table) -> pa.Table:
        return _merge_columns(
            _flatten_to_uint64(bucket["hashes"]),
            _flatten_to_uint64(bucket["nodes"]),
            *hot_keys_broadcast.value[0],
        )

    postings_df = map_batches(
        texts_df, emit_postings, "bucket LONG, hashes ARRAY<LONG>, nodes ARRAY<LONG>"
    )
    partitioned_df = postings_df.repartition(min(num_buckets, MOST_TASKS), "bucket")
    return partitioned_df.groupBy("bucket").applyInArrow(
        to_entries, "node LONG, column LONG, holders LONG, weight LONG"
    )


def _merge_columns(
    hashes: np.ndarray,
    nodes: np.ndarray,
    hot_shingles: np.ndarray,
    hot_node_counts: np.ndarray,
) -> pa.Table:
    """Build the matrix entries for one bucket's postings, merging shingles that occur in the same nodes."""
    sorted_hashes = np.sort(hashes)
    repeated_hashes = np.unique_counts(
        np.concatenate(
            [sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]], hot_shingles]
        )
    ).values
    shared_indices, _ = SortedKeys(repeated_hashes).find(hashes)
    shared_indices = shared_indices[
        np.lexsort((nodes[shared_indices], hashes[shared_indices]))
    ]
    shared_indices = shared_indices[
        run_starts(hashes[shared_indices], nodes[shared_indices])
    ]
    hashes = hashes[shared_indices]
    nodes = nodes[shared_indices]

    starts = run_starts(hashes)
    posting_counts = np.diff(starts, append=len(hashes))
    columns = np.add.reduceat(nodes, starts)
    node_counts = posting_counts.copy()
    hot_indices, key_indices = SortedKeys(hot_shingles).find(hashes[starts])
    columns[hot_indices], node_counts[hot_indices] = (
        ~hot_shingles[key_indices],
        hot_node_counts[key_indices],
    )
    columns = np.repeat(columns, posting_counts)
    node_counts = np.repeat(node_counts, posting_counts)

    entries = np.flatnonzero(node_counts > 1)
    entries = entries[np.lexsort((columns[entries], nodes[entries]))]
    starts = run_starts(nodes[entries], columns[entries])
    weights = np.diff(starts, append=len(entries))
    entries = entries[starts]
    arrays = [
        nodes[entries].view(np.int64),
        columns[entries].view(np.int64),
        node_counts[entries],
        weights,
    ]
    return pa.table(arrays, names=["node", "column", "holders", "weight"])
