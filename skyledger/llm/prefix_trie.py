"""A trie of conversation prefixes, for measuring the savings from prefix caching or tree packing.

Turns are hashed before any shuffle. Conversations are then range-partitioned in trie traversal order, which
avoids skew: a prefix shared by a third of the conversations is spread over a third of the shards. Each shard
is aggregated independently, and the few nodes on its spines (boundary paths) are merged with adjacent shards.

No row holds more than `band_turns` turns. Deeper bands are aggregated first, as separate trees, and their
totals are propagated upward through one representative conversation.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_prepend,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count_if,
    desc,
    explode,
    floor,
    format_string,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    zeroifnull,
)

from skyledger.llm.batches import Batches, map_batches
from skyledger.llm.columns import text_or_empty
from skyledger.llm.tables import materialize_table
from skyledger.llm.trie_shards import (
    DIGEST_BYTES,
    SHARD_NODES_SCHEMA,
    build_shard_nodes,
)
from skyledger.operators.rows import join_lookup

BAND_TURNS = 256
SHARD_SEGMENTS = 4096
NODE_KEY = ("conv_id", "depth")
NODE_COLUMNS = (
    *NODE_KEY,
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "n_tokens",
)

_TURNS_PER_RANGE = 4096
_SUBTREE_COLUMNS = ("children_below", "leaves_below", "saved_below")


@dataclass(frozen=True)
class PrefixTrie:
    """A prefix trie in which each node is keyed by the minimum `conv_id` passing through it and its `depth`.

    `nodes` also has `parent_conv_id` (null for the root); `n_convs`, `n_children` and `n_leaves`; `n_tokens` for the
    node's last turn; and `saved_tokens`, the subtree's savings from processing each turn once rather than once per
    conversation. `endings` lists the `conv_ids` that end at a node, ascending, in one or more size-bounded `part`s.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_ending_digests(self) -> DataFrame:
        """Return the nodes with `ends_sha256`, the hash of the ascending, comma-separated ids that end at each node.

        SHA-256 digests are not mergeable, so a node's parts are hashed sequentially in a single task.
        """

        def hash_split_endings(batches: Batches) -> Batches:
            parts = (part for batch in batches for part in batch.to_struct_array())
            groups = groupby(
                parts, lambda part: {name: part[name].as_py() for name in NODE_KEY}
            )
            digests = (
                {**node_key, "ends_sha256": _digest_parts(group)}
                for node_key, group in groups
            )
            while rows := list(islice(digests, SHARD_SEGMENTS)):
                yield pa.RecordBatch.from_pylist(rows)

        serialized = self.endings.withColumn(
            "conv_ids", array_join(col("conv_ids").cast("array<string>"), ",")
        )
        unsplit = serialized.filter(~col("is_split")).select(
            *NODE_KEY, sha2("conv_ids", 256).alias("ends_sha256")
        )
        sorted_parts = (
            serialized.filter("is_split")
            .repartition(*NODE_KEY)
            .sortWithinPartitions(*NODE_KEY, "part")
        )
        digests = unsplit.union(
            map_batches(
                sorted_parts,
                hash_split_endings,
                "conv_id LONG, depth LONG, ends_sha256 STRING",
            )
        )
        return self.nodes.join(digests, list(NODE_KEY), "left").fillna(
            sha256().hexdigest(), "ends_sha256"
        )


def _digest_parts(parts: Iterator[pa.StructScalar]) -> str:
    digest = sha256(next(parts)["conv_ids"].as_buffer())
    for part in parts:
        digest.update(b",")
        digest.update(part["conv_ids"].as_buffer())
    return digest.hexdigest()


def number_turns(turns: DataFrame, *tiebreakers: str) -> DataFrame:
    """Add `place`, each turn's zero-based index in its conversation, by `turn` (nulls first) and then `tiebreakers`.

    Long conversations are partitioned into `turn` ranges, each numbered in a separate task.
    """
    turns = turns.withColumn(
        "stretch", struct(floor(col("turn") / _TURNS_PER_RANGE).alias("number"))
    )
    running_total = F.sum("count").over(
        Window.partitionBy("conv_id").orderBy("stretch")
    )
    counts = turns.groupBy("conv_id", "stretch").count()
    offsets = counts.select(
        "conv_id", "stretch", (running_total - col("count")).alias("before")
    ).filter("before > 0")
    row_number = F.row_number().over(
        Window.partitionBy("conv_id", "stretch").orderBy("turn", *tiebreakers)
    )
    return (
        turns.withColumn("place", row_number - 1)
        .join(offsets, ["conv_id", "stretch"], "left")
        .withColumn("place", col("place") + zeroifnull("before"))
        .drop("stretch", "before")
    )


def _digest(*parts: Column) -> Column:
    return unhex(
        substring(
            sha2(concat(*(part.cast("binary") for part in parts)), 256),
            1,
            2 * DIGEST_BYTES,
        )
    )


def _split_into_segments(
    conversations: DataFrame, tokens: Column, all_ids: DataFrame, band_turns: int
) -> DataFrame:
    """Split conversations into one segment per band, with its `start`, concatenated turn `digests` and `sizes`.

    A full segment is always followed by another, possibly empty, so a band's root includes all its conversations.
    """
    conv_id = col("conv_id").cast("long").alias("conv_id")
    role = text_or_empty("role")
    roots = all_ids.select(conv_id, lit(0).alias("start")).dropna()
    turns = conversations.filter(col("conv_id").isNotNull()).select(
        conv_id,
        col("turn").cast("long").alias("turn"),
        _digest(format_string("%d:", octet_length(role)), role, text_or_empty()).alias(
            "digest"
        ),
        zeroifnull(tokens).cast("long").alias("size"),
    )
    position, start = col("place"), col("start")
    band_starts = array_distinct(
        array(*(pos - pos % band_turns for pos in (position, position + 1)))
    )
    turn_in_band = when(
        position >= start, struct("place", F.hex("digest").alias("digest"), "size")
    )
    return (
        number_turns(turns, "digest")
        .withColumn("start", explode(band_starts))
        .unionByName(roots, allowMissingColumns=True)
        .groupBy("conv_id", "start")
        .agg(sort_array(collect_list(turn_in_band)).alias("turns"))
        .select("conv_id", "start", unhex(concat_ws("", "turns.digest")), "turns.size")
        .toDF("conv_id", "start", "digests", "sizes")
    )


def _with_paths(
    segments: DataFrame, deep_segments: DataFrame, band_turns: int
) -> DataFrame:
    """Add each segment's `path`, prefixed with a digest of earlier turns, and the continuation flag `goes_on`."""
    long_convs = segments.join(
        deep_segments.select("conv_id").distinct(), "conv_id", "left_semi"
    )
    segment_hash = sha2(
        concat(format_string("%d:", "start").cast("binary"), "digests"), 256
    ).alias("placed")
    preceding = (
        Window.partitionBy("conv_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hash_words = [
        conv(substring("placed", pos, 15), 16, 10).cast("long")
        for pos in (1, 16, 31, 46)
    ]
    prefix_hash = _digest(
        concat_ws(",", *(bit_xor(word).over(preceding) for word in hash_words))
    ).alias("anchor")
    prefix_hashes = long_convs.select("conv_id", "start", segment_hash).select(
        "conv_id", "start", prefix_hash
    )
    return segments.join(prefix_hashes, ["conv_id", "start"], "left").select(
        "conv_id",
        "start",
        concat(coalesce("anchor", _digest(lit(""))), "digests").alias("path"),
        array_prepend("sizes", lit(0).cast("long")).alias("sizes"),
        (size("sizes") == band_turns).alias("goes_on"),
    )


def _merge_spines(spines: DataFrame) -> DataFrame:
    """Merge per-shard statistics into one row per spine node, correcting for double counting.

    Nodes shared with the next shard form a chain from a root. Both shards counted each one as a child and as the
    first occurrence of its turn. If the deepest is a local leaf, it is either not a global leaf or is counted twice.
    """
    last_shards = spines.groupBy("spine_key").agg(F.max("shard").alias("last_shard"))
    is_shared = col("shard") < col("last_shard")

    def sum_over_shared_chain(value: Column) -> Column:
        bottom_up = Window.partitionBy("shard", is_shared).orderBy(desc("depth"))
        return when(is_shared, F.sum(value.cast("long")).over(bottom_up)).otherwise(0)

    corrections = {
        "n_children": col("n_children")
        - (sum_over_shared_chain(lit(1)) > 1).cast("long"),
        "n_leaves": col("n_leaves") - sum_over_shared_chain(col("is_leaf")),
        "saved_tokens": col("saved_tokens") + sum_over_shared_chain(col("n_tokens")),
    }
    return (
        join_lookup(spines, last_shards, ["spine_key"])
        .withColumns(corrections)
        .groupBy("spine_key", "is_top", "depth", "n_tokens")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.min("shard").alias("shard"),
            min_by("spine_parent", "shard").alias("spine_parent"),
            (count_if(size("ends") > 0) > 1).alias("is_split"),
            *(F.sum(name).alias(name) for name in ("n_convs", *corrections)),
        )
    )


def _build_forest(segments: DataFrame, shard_segments: int) -> PrefixTrie:
    """Build a forest of tries from the segments. `is_top` marks the root of each tree."""

    def process_shards(batches: Batches) -> Batches:
        shards = (
            batch.slice(i, shard_segments)
            for batch in batches
            for i in range(0, len(batch), shard_segments)
        )
        for shard in shards:
            yield build_shard_nodes(shard, shard["serial"][0].as_py())

    sorted_segments = segments.orderBy("path", "conv_id").withColumn(
        "serial", monotonically_increasing_id()
    )
    # Materialize the shards so they stay stable if a downstream task is retried.
    shard_nodes = materialize_table(
        map_batches(sorted_segments, process_shards, SHARD_NODES_SCHEMA), "shards"
    )
    on_spine = col("spine_key").isNotNull()
    merged = materialize_table(_merge_spines(shard_nodes.filter(on_spine)), "spines")
    spines = (
        shard_nodes.filter(on_spine)
        .select("shard", "place", "spine_key", "ends")
        .join(merged.drop("shard"), "spine_key")
    )
    interior = shard_nodes.filter(~on_spine).withColumn("is_split", lit(False))

    parents = spines.select(
        "shard",
        col("place").alias("spine_parent"),
        col("conv_id").alias("merged_parent"),
    )
    nodes = interior.unionByName(merged, allowMissingColumns=True).join(
        parents, ["shard", "spine_parent"], "left"
    )
    nodes = nodes.withColumn(
        "parent_conv_id", coalesce("merged_parent", "parent_conv_id")
    )
    ending_columns = [
        *NODE_KEY,
        col("shard").alias("part"),
        "is_split",
        col("ends").alias("conv_ids"),
    ]
    endings = (
        interior.select(ending_columns)
        .union(spines.select(ending_columns))
        .filter(size("conv_ids") > 0)
    )
    return PrefixTrie(nodes.select(*NODE_COLUMNS, "is_top"), endings)


def _aggregate_subtrees(
    deep_segments: DataFrame, band_turns: int, shard_segments: int
) -> DataFrame:
    """Return totals for each continued segment's last node, over the subtrees where its `conv_id` is the minimum."""
    roots = _build_forest(
        deep_segments.withColumns(dict.fromkeys(_SUBTREE_COLUMNS, lit(0))),
        shard_segments,
    ).nodes.filter("is_top")
    bottom_up = Window.partitionBy("conv_id").orderBy(desc("depth"))
    return (
        deep_segments.select("conv_id", col("start").alias("depth"))
        .join(roots, list(NODE_KEY), "left")
        .select(
            "conv_id",
            col("depth") - band_turns,
            "n_children",
            F.sum(col("n_leaves") - 1).over(bottom_up),
            F.sum("saved_tokens").over(bottom_up),
        )
        .toDF("conv_id", "start", *_SUBTREE_COLUMNS)
    )


def build_prefix_trie(
    conversations: DataFrame,
    tokens: Column | None = None,
    *,
    all_ids: DataFrame | None = None,
    band_turns: int = BAND_TURNS,
    shard_segments: int = SHARD_SEGMENTS,
) -> PrefixTrie:
    """Build a trie from the (`role`, `text`) sequence of each `conv_id`, ordered by `turn` with nulls first.

    `tokens` is the size of each turn, defaulting to its text's UTF-8 byte length; equal turns must have equal sizes.
    Every `conv_id` in `all_ids` counts as a conversation; those without turns end at the root.
    A null role or text is treated as empty, and rows with a null `conv_id` are dropped. Duplicate rows count as
    repeated turns. Ties are broken by 128-bit turn digest, so identical conversations sort identically. Other columns
    are ignored, texts and conversations have no length limit, and empty input gives no nodes, not even a root.
    """
    tokens = octet_length("text") if tokens is None else tokens
    segments = materialize_table(
        _split_into_segments(
            conversations, tokens, all_ids or conversations.limit(0), band_turns
        ),
        "segments",
    )
    deep_segments = segments.filter(col("start") > 0)
    if deep_segments.isEmpty():
        segments = _with_paths(
            segments, deep_segments.limit(0), band_turns
        ).withColumns(dict.fromkeys(_SUBTREE_COLUMNS, lit(0)))
    else:
        segments = materialize_table(
            _with_paths(segments, deep_segments, band_turns), "paths"
        )
        subtree_totals = _aggregate_subtrees(
            segments.filter(col("start") > 0), band_turns, shard_segments
        )
        segments = segments.join(
            materialize_table(subtree_totals, "carried"), ["conv_id", "start"], "left"
        ).fillna(0, _SUBTREE_COLUMNS)
    forest = _build_forest(segments, shard_segments)
    # Drop the roots of deeper bands, which are only placeholders for nodes in the parent band.
    return PrefixTrie(
        forest.nodes.filter(~col("is_top") | (col("depth") == 0)).drop("is_top"),
        forest.endings,
    )
