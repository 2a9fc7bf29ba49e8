"""An exact Jaccard self-join of documents, computed as a blocked product of their sparse shingle matrix with itself.

1. Overlap filter: drop rows with too few shared shingles for their size to reach the threshold. This removes most rows.
2. Prefix filter: matching rows must share a column in both rows' `prefix`, the rarest columns, without which the
   threshold is unreachable. A row drops a column if its size rules out every match there, as with templated pages.
3. Blocking: each row gets a leader (`lead`), the most typical row it shares a prefix column with. Rows with the same
   leader form a `family`, split into blocks of bounded size, so nearly all of the product lies on the diagonal.
4. Verification: a tile is a pair of blocks, restricted to rows whose prefix overlaps the other block. One task sums
   a tile's overlaps, drops pairs below the threshold for their sizes, and returns a spanning forest.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from skyledger.llm import shingles, sparse
from skyledger.llm.columns import (
    struct_except,
    text_or_empty,
    total,
    exclusive_prefix_sums,
)
from skyledger.llm.tables import materialize_table
from skyledger.operators.components import connected_components
from skyledger.operators.rows import join_lookup

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BLOCK_ROWS = 256
BLOCK_ENTRIES = 250_000


def _filter_by_min_overlap(
    entries: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return the sets with enough `shared` shingles to reach the similarity threshold.

    Entries for phrases shared by chance grow faster than the corpus. A simple sum filters out their rows,
    so they are never sorted or collected into lists.
    """
    shared_counts = entries.groupBy("node").agg(F.sum("weight").alias("shared"))
    return (
        sets.drop("first")
        .join(shared_counts, "node")
        .filter(100 * col("shared") >= percent * col("size"))
    )


def _matrix_rows(entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Build the sparse rows of the filtered `sets`, with columns in ascending frequency order, and their `prefix`.

    For each prefix column, `reach` is the maximum size of a row that could match if this is their first shared column.
    """

    def meets_threshold(overlap: Column) -> Column:
        return 100 * overlap >= percent * col("size")

    def max_match_size(offset: Column) -> Column:
        return call_function(
            "div", (100 + percent) * (col("shared") - offset), lit(percent)
        ) - col("size")

    cells = sort_array(collect_list(struct("holders", "column", "weight")))
    prefix_offsets = F.filter(
        exclusive_prefix_sums(col("cells.weight")),
        lambda offset: meets_threshold(col("shared") - offset),
    )
    return (
        entries.join(sets, "node", "left_semi")
        .repartition("node")
        .groupBy("node", "column", "holders")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("node")
        .agg(cells.alias("cells"))
        .join(sets.hint("shuffle_hash"), "node")
        .select(
            "node",
            "size",
            "copies",
            col("cells.column").alias("columns"),
            col("cells.weight").alias("weights"),
            F.slice("cells.column", 1, size(prefix_offsets)).alias("prefix"),
            transform(prefix_offsets, max_match_size).alias("reach"),
            (
                total(transform("cells", lambda cell: cell.holders * cell.weight))
                / col("size")
            ).alias("typicality"),
        )
    )


def _assign_leaders(matrix: DataFrame) -> DataFrame:
    """Return each row that shares a prefix column, with its `lead`, the shared columns (`meets`) and its `width`."""
    exploded_prefix = inline(arrays_zip("prefix", "reach")).alias("column", "reach")
    postings = matrix.select(
        "node", "size", "typicality", size("columns").alias("width"), exploded_prefix
    )
    bounds = postings.groupBy("column").agg(
        F.min("size").alias("smallest"), F.max("reach").alias("furthest")
    )
    postings = join_lookup(postings, bounds, ["column"]).filter(
        "smallest <= reach AND size <= furthest"
    )
    leader = F.max(struct("typicality", "node"))
    shared_columns = (
        postings.groupBy("column")
        .agg(leader.alias("best"), count("*").alias("rows"))
        .filter("rows > 1")
    )
    return (
        join_lookup(postings, shared_columns, ["column"])
        .groupBy("node", "width")
        .agg(F.max("best")["node"].alias("lead"), collect_list("column").alias("meets"))
        .withColumn("settled", lit(False))
    )


def _assign_blocks(members: DataFrame, block_rows: int) -> DataFrame:
    """Add each row's `family` struct, which includes the block count (`parts`), and its block index (`part`)."""
    num_blocks = ceil(greatest(count("*") / block_rows, F.sum("width") / BLOCK_ENTRIES))
    families = members.groupBy("lead", "settled").agg(num_blocks.alias("parts"))
    family = struct("lead", "settled", "parts").alias("family")
    block_index = pmod("node", "parts").alias("part")
    return join_lookup(members, families, ["lead", "settled"]).select(
        "node", "width", "meets", family, block_index
    )


def _compute_tile_edges(tile: pa.Table, percent: int) -> pa.Table:
    """Multiply a tile's two blocks and return each matched row with its local component `root` and link count."""
    is_diagonal = tile["diagonal"][0].as_py()
    sides = [
        tile if is_diagonal else tile.filter(pc.equal(tile["on_left"], flag))
        for flag in (True, False)
    ]
    blocks = [
        sparse.Block(
            side.num_rows,
            np.repeat(
                np.arange(side.num_rows),
                pc.list_value_length(side["columns"]).to_numpy(),
            ),
            *(
                pc.list_flatten(side[name]).to_numpy()
                for name in ("columns", "weights")
            ),
        )
        for side in sides
    ]
    nodes, sizes, copies = (
        [side[name].to_numpy() for side in sides] for name in ("node", "size", "copies")
    )
    linked = (100 + percent) * sparse.weighted_overlaps(*blocks) >= percent * (
        sizes[0][:, None] + sizes[1]
    )
    linked |= nodes[0][:, None] == nodes[1]
    labels = sparse.label_components(linked)
    links = (
        linked @ copies[1] - copies[0]
        if is_diagonal
        else np.concatenate([linked @ copies[1], copies[0] @ linked])
    )
    linked_indices = np.flatnonzero(links)
    return pa.table(
        {
            "node": np.concatenate(nodes)[linked_indices],
            "root": nodes[0][np.concatenate(labels)[linked_indices]],
            "links": links[linked_indices],
            "on_left": linked_indices < len(nodes[0]),
        }
    )


def _multiply(seats: DataFrame, matrix: DataFrame, percent: int) -> DataFrame:
    """Compute the links within each tile. `seats` assigns each `node` to a `tile` and a side (`on_left`)."""
    tile_rows = seats.join(matrix.drop("prefix", "reach", "typicality"), "node")
    schema = "node LONG, root LONG, links LONG, on_left BOOLEAN"
    return tile_rows.groupBy("tile").applyInArrow(
        lambda tile: _compute_tile_edges(tile, percent), schema
    )


def _resolve_large_families(
    blocked: DataFrame, matrix: DataFrame, percent: int
) -> DataFrame:
    """Compare the rows of each multi-block family with its leader, and mark the matches as `settled`.

    A family's settled rows are already connected, so no tiles are needed between them. This keeps the cost
    of a very large near-duplicate cluster linear in its size.
    """
    members = blocked.filter("family.parts > 1").select(
        struct("family.lead", "part").alias("tile"), "node"
    )
    leaders = members.select(
        "tile", col("tile.lead").alias("node"), lit(True).alias("on_left")
    ).distinct()
    assignments = leaders.unionByName(
        members.withColumn("on_left", lit(False))
    ).withColumn("diagonal", lit(False))
    linked = _multiply(assignments, matrix, percent).filter(~col("on_left"))
    return blocked.join(linked, "node", "left").select(
        "node",
        "width",
        "meets",
        "family.lead",
        col("root").isNotNull().alias("settled"),
    )


def _assign_tiles(blocked: DataFrame) -> DataFrame:
    """Assign each row to the tiles (block pairs) in which it must be compared."""
    postings = blocked.select(
        "node", "family", "part", explode("meets").alias("column")
    )
    families = postings.select("column", col("family").alias("other")).distinct()
    block = struct("family", "part")
    other = struct(col("other").alias("family"), col("other_part").alias("part"))
    return (
        join_lookup(postings, families, ["column"])
        .filter((col("family") != col("other")) | ~col("family.settled"))
        .drop("column")
        .distinct()
        .withColumn("other_part", explode(sequence(lit(0), col("other.parts") - 1)))
        .select(
            "node",
            struct(
                least(block, other).alias("left"), greatest(block, other).alias("right")
            ).alias("tile"),
            (block <= other).alias("on_left"),
            (block == other).alias("diagonal"),
        )
    )


def _build_similarity_edges(
    matrix: DataFrame, percent: int, block_rows: int, count_links: bool
) -> DataFrame:
    """Return `node`-to-`root` edges that preserve the similarity graph's components, with `links` counts by node."""
    blocked = materialize_table(
        _assign_blocks(_assign_leaders(matrix), block_rows), "blocks"
    )
    if not count_links and not blocked.filter("family.parts > 1").isEmpty():
        members = materialize_table(
            _resolve_large_families(blocked, matrix, percent), "members"
        )
        blocked = materialize_table(_assign_blocks(members, block_rows), "blocks")
    leader_edges = blocked.filter("family.settled").select(
        "node", col("family.lead").alias("root")
    )
    return _multiply(_assign_tiles(blocked), matrix, percent).unionByName(
        leader_edges, allowMissingColumns=True
    )


def _cluster_documents(
    documents: DataFrame, words: int, percent: int, block_rows: int, count_links: bool
) -> DataFrame:
    """Return each row's shingle stats, its cluster's `first` row and its `links` count (both null without shingles)."""
    if not 0 < percent <= 100 or words < 1:
        raise ValueError("percent must be from 1 to 100, and words at least 1")
    texts = shingles.with_text_key(documents)
    shingle_stats = materialize_table(
        shingles.compute_shingle_stats(texts, words), "census"
    )
    sets = materialize_table(shingles.distinct_sets(shingle_stats), "sets")
    entries = materialize_table(
        shingles.build_matrix_entries(texts, shingle_stats, sets, words), "entries"
    )
    candidates = materialize_table(
        _filter_by_min_overlap(entries, sets, percent), "sharing"
    )
    matrix = materialize_table(_matrix_rows(entries, candidates, percent), "matrix")
    edges = materialize_table(
        _build_similarity_edges(matrix, percent, block_rows, count_links), "links"
    )

    components = sets.join(
        connected_components(edges.select("node", "root")), "node", "left"
    )
    components = components.withColumn("component", coalesce("component", "node"))
    representatives = components.groupBy("component").agg(F.min("first").alias("first"))
    clusters = join_lookup(
        components.select("node", "component", "copies"), representatives, ["component"]
    )
    if count_links:
        clusters = clusters.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
    return join_lookup(shingle_stats.drop("common"), clusters, ["node"], "left")


def similar_documents(
    documents: DataFrame,
    words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    count_links: bool = False,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster documents by linking pairs whose word shingle sets have a Jaccard similarity of at least `percent`.

    Text is ASCII-lowercased and tokenized on ASCII whitespace. A text with fewer than `words` words is a single
    shingle; null or blank text has no shingles and matches nothing. Returns `doc_id`, `n_shingles` and
    `component_id` (the smallest ID in the connected component) for every row. Rows with duplicate or null IDs are
    separate documents. Texts are never truncated, other columns are ignored, and empty input produces empty output.

    `count_links` adds `n_links`, the number of other rows that each row matches. This requires computing every
    tile, so the cost is quadratic in the size of the largest cluster of distinct near-duplicates.
    """
    columns = [
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("first.doc_id", "doc_id").alias("component_id"),
    ]
    if count_links:
        columns.append(
            (zeroifnull(col("copies") - 1) + zeroifnull("links")).alias("n_links")
        )
    return _cluster_documents(
        documents, words, percent, block_rows, count_links
    ).select(*columns)


def remove_near_duplicates(
    documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Keep the row with the smallest ID in each `similar_documents` cluster, preserving all columns.

    Rows without words belong to no cluster and are kept. Rows with the same ID and text are deduplicated.
    """
    clusters = _cluster_documents(
        documents, words, percent, BLOCK_ROWS, count_links=False
    )
    should_keep = col("first").isNull() | (col("text_key") == col("first.text_key"))
    retained_keys = materialize_table(
        clusters.filter(should_keep)
        .groupBy(struct("doc_id", "text_key").alias("key"))
        .count(),
        "staying",
    )
    doc_id = col("doc_id").cast("long")
    join_key = struct(
        doc_id.alias("doc_id"), xxhash64(doc_id, text_or_empty()).alias("text_key")
    )
    keyed_rows = documents.select(
        join_key.alias("key"), struct_except(documents).alias("row")
    )
    deduplicated = keyed_rows.join(
        retained_keys.filter("count = 1"), "key", "left_semi"
    )
    if not (duplicate_keys := retained_keys.filter("count > 1")).isEmpty():
        deduplicated = deduplicated.union(
            keyed_rows.join(duplicate_keys, "key", "left_semi").dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")
