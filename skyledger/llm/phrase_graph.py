"""Exact counts of all frequent phrases (n-grams), computed from a weighted de Bruijn graph.

Only the highest-order n-grams are counted directly. Each is an edge from its prefix node to its suffix node,
weighted by its count. A shorter phrase's count is its node's outgoing weight plus the number of text segments
that end with it, so the corpus is shuffled once rather than once per n-gram length.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    lit,
    octet_length,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from skyledger.llm.batches import Batches, map_batches, slice_text_batches
from skyledger.llm.columns import text_or_empty
from skyledger.llm.edge_blocks import BLOCK_SCHEMA, Edges
from skyledger.llm.hashing import SortedKeys
from skyledger.llm.tables import materialize_table
from skyledger.operators.rows import union_all

UNKNOWN_LANG = "und"
# Bytes of text whose edges are aggregated at a time, both before and after the shuffle.
BUCKET_BYTES = 2 << 20
BUCKETS_PER_TASK, MOST_TASKS = 8, 1 << 17
# Hot prefixes that would skew a bucket are detected by sampling. This affects only routing, never the counts.
ROUTING_SAMPLE = 1 / 128
MOST_HOT_PREFIXES = 1 << 18
# Maximum edges per row. Longer unary paths are split across rows.
PATH_EDGES = 256

_BYTES_PER_WORD = 6
_HOT_BUCKET_FRACTION = 1 / 8


def _words(start: Column | int, length: int) -> Column:
    return F.slice("words", start, length).alias("words")


@dataclass(frozen=True)
class PhraseGraph:
    """A compacted de Bruijn graph with `order` words per edge. Both tables have `lang`, `words` and `weight`.

    `paths` holds edge chains that are always traversed in full, such as boilerplate, with weight >= `min_count`.
    `ends` holds the weight that terminates at a shorter phrase, because the segment ends or its continuation is rare.
    """

    paths: DataFrame
    ends: DataFrame
    order: int
    min_count: int

    def counts(self) -> DataFrame:
        """Return `lang`, `words` and `count` per frequent phrase. The empty phrase holds its language's word count."""
        steps = self.paths.withColumn(
            "step", explode(sequence(lit(1), size("words") - self.order + 1))
        )
        edges = steps.select("lang", _words(col("step"), self.order), "weight")
        # An interior node has the same weight as its path. Only the start nodes of paths need aggregating.
        interior = steps.filter(col("step") > 1).select(
            "lang", _words(col("step"), self.order - 1), "weight"
        )
        levels = [edges, interior.unionByName(self._flow(self.paths, self.order - 1))]
        for length in reversed(range(self.order - 1)):
            levels.append(self._flow(levels[-1], length))
        is_frequent = (col("weight") >= self.min_count) | (size("words") == 0)
        return (
            materialize_table(union_all(*levels), "phrases")
            .filter(is_frequent)
            .withColumnRenamed("weight", "count")
        )

    def _flow(self, longer_phrases: DataFrame, length: int) -> DataFrame:
        outgoing = longer_phrases.select("lang", _words(1, length), "weight")
        terminal = self.ends.filter(size("words") == length)
        return (
            outgoing.unionByName(terminal)
            .groupBy("lang", "words")
            .agg(F.sum("weight").alias("weight"))
        )


def _find_hot_prefixes(
    texts: DataFrame, order: int, edges_per_bucket: float, sample_fraction: float
) -> np.ndarray:
    """Return the sorted hashes of the most frequent prefixes that have too many edges for one bucket."""

    def count_prefixes(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, BUCKET_BYTES):
            for edges in Edges.of_texts(batch, order):
                prefixes, counts = np.unique(
                    edges.prefix_hashes()[:-1], return_counts=True
                )
                yield pa.record_batch(
                    {"prefix": prefixes.view(np.int64), "edges": counts}
                )

    partial_counts = map_batches(
        texts.sample(sample_fraction, seed=0), count_prefixes, "prefix LONG, edges LONG"
    )
    totals = partial_counts.groupBy("prefix").agg(F.sum("edges").alias("edges"))
    hot_prefixes = totals.filter(
        col("edges") > max(edges_per_bucket * _HOT_BUCKET_FRACTION * sample_fraction, 1)
    )
    top_prefixes = (
        hot_prefixes.orderBy(desc("edges"), "prefix").limit(MOST_HOT_PREFIXES).toArrow()
    )
    return np.sort(top_prefixes["prefix"].to_numpy().view(np.uint64))


def _weighted_edges(
    texts: DataFrame, order: int, min_count: int, sample_fraction: float
) -> DataFrame:
    """Aggregate edge weights map-side and then per bucket, truncating rare edges to their frequent prefix.

    Edges are bucketed by their first word. To limit skew, a hot word's edges use their first two words, and so on.
    """
    sc = texts.sparkSession.sparkContext
    (total_bytes,) = texts.agg(zeroifnull(F.sum(octet_length("text")))).first()
    n_buckets = max(
        math.ceil(total_bytes / BUCKET_BYTES), BUCKETS_PER_TASK * sc.defaultParallelism
    )
    hot_bc = sc.broadcast(
        _find_hot_prefixes(
            texts, order, total_bytes / n_buckets / _BYTES_PER_WORD, sample_fraction
        )
    )

    def partition_edges(batches: Batches) -> Batches:
        hot_prefixes = SortedKeys(hot_bc.value)
        for batch in slice_text_batches(batches, BUCKET_BYTES):
            for edges in Edges.of_texts(batch, order):
                routing_keys, _ = edges.routes(hot_prefixes)
                yield edges.blocks(
                    (routing_keys % n_buckets).astype(np.min_scalar_type(n_buckets))
                )

    def merge_bucket(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = Edges.of_blocks(blocks)
        # A bucket sees only a partial count for a hot prefix, so it must not prune that prefix as rare.
        _, hot_prefix_lengths = edges.routes(SortedKeys(hot_bc.value))
        yield edges.cut_back(min_count, hot_prefix_lengths).rows()
        pa.default_memory_pool().release_unused()

    n_partitions = min(math.ceil(n_buckets / BUCKETS_PER_TASK), MOST_TASKS)
    bucketed = map_batches(texts, partition_edges, BLOCK_SCHEMA).repartition(
        n_partitions, "bucket"
    )
    return bucketed.groupBy("bucket").applyInArrow(
        merge_bucket, "lang STRING, words ARRAY<STRING>, weight LONG"
    )


def _unary_links(edges: DataFrame, ends: DataFrame, order: int) -> DataFrame:
    """Link a node's outgoing edge (`words`) to its incoming edge (`head`) where each carries the node's full weight."""
    edge = struct("weight", "words")
    incidences = union_all(
        edges.select("lang", _words(1, order - 1), "weight", edge.alias("leaving")),
        edges.select("lang", _words(2, order - 1), edge.alias("entering")),
        ends.filter(size("words") == order - 1),
    )
    return (
        incidences.groupBy("lang", "words")
        .agg(
            F.sum("weight").alias("flow"),
            F.max("entering").alias("entering"),
            F.max("leaving").alias("leaving"),
        )
        .filter(
            (col("entering.weight") == col("flow"))
            & (col("leaving.weight") == col("flow"))
        )
        .select("lang", "leaving.words", col("entering.words").alias("head"))
    )


def _resolve_path_heads(links: DataFrame) -> DataFrame:
    """Find each linked edge's path `head` and `distance` from it by pointer jumping, doubling the hops per pass.

    Paths cannot be cycles, since their flow must enter somewhere.
    """
    links = materialize_table(
        links.withColumn("distance", lit(1).cast("long")), "links"
    )
    max_distance = 1
    while not links.filter(col("distance") == max_distance).isEmpty():
        next_links = links.toDF("lang", "head", "next_head", "further")
        updated_links = links.join(next_links, ["lang", "head"], "left").select(
            "lang",
            "words",
            coalesce("next_head", "head").alias("head"),
            (col("distance") + zeroifnull("further")).alias("distance"),
        )
        links = materialize_table(updated_links, "links")
        max_distance = 2 * max_distance
    return links


def _compact_paths(edges: DataFrame, ends: DataFrame, order: int) -> DataFrame:
    with_heads = edges.join(
        _resolve_path_heads(_unary_links(edges, ends, order)), ["lang", "words"], "left"
    )
    distance = zeroifnull("distance")
    sorted_edges = sort_array(collect_list(struct(distance, "words")))["words"].alias(
        "edges"
    )
    path_words = concat(
        F.slice(col("edges")[0], 1, order - 1),
        transform("edges", lambda edge: edge[order - 1]),
    )
    paths = with_heads.groupBy(
        "lang", coalesce("head", "words"), floor(distance / PATH_EDGES), "weight"
    ).agg(sorted_edges)
    return paths.select("lang", path_words.alias("words"), "weight")


def build_phrase_graph(
    documents: DataFrame,
    order: int,
    min_count: int,
    *,
    routing_sample: float = ROUTING_SAMPLE
) -> PhraseGraph:
    """Build the graph of phrases of up to `order` words that occur at least `min_count` times in `text` per `lang`.

    Text is ASCII-lowercased, split into segments on `.,;:!?` and line breaks, and tokenized on spaces and tabs.
    Null text is treated as empty and a null language as `und`. Duplicate rows are all counted, other columns are
    ignored, text is never truncated, and empty input gives an empty graph. Words are compared bytewise.
    """
    if order < 2:
        raise ValueError("an edge needs at least two words")
    lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANG)).alias("lang")
    texts = documents.select(lang, text_or_empty())
    weighted = materialize_table(
        _weighted_edges(texts, order, min_count, routing_sample), "edges"
    )
    edges = weighted.filter(size("words") == order)
    ends = weighted.filter(size("words") < order)
    return PhraseGraph(
        materialize_table(_compact_paths(edges, ends, order), "paths"),
        ends,
        order,
        min_count,
    )
