"""Approximate nearest neighbours by inner product: one HNSW graph per shard, with the shards' results merged.

The index is a table with one row per shard, which can be saved and reused. Vectors are clustered by direction
(`cell`), and a large cell is hash-partitioned into several shards (`part`). Queries are routed only to their nearest
cells and grouped into blocks. Each shard-block pair is searched separately, so task and broadcast sizes stay bounded.

Two parameters are calibrated against brute-force search to maintain recall. A sample of queries determines how many
cells to probe: one or two for clustered vectors, and nearly all for unstructured ones. Each task also increases the
beam width of its graph search until a sample of its queries reaches the target recall.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType, StructType

from skyledger.llm.batches import (
    Batches,
    lengths_to_offsets,
    list_array,
    map_batches,
    positions_within_runs,
    ship_package,
)
from skyledger.llm.hnsw import HnswGraph
from skyledger.llm.tables import materialize_table
from skyledger.llm.vector_cells import Cells
from skyledger.operators.rows import join_lookup

SHARD_VECTORS = 16_384
BLOCK_QUERIES = 4_096
SEARCH_BEAM = 160
RECALL, TRIAL_QUERIES = 0.96, 48
ROUTE_RECALL, ROUTE_TRIAL_QUERIES = 0.98, 128
# Limits on the sample used to fit cells: total vector components, and vectors per cell.
SAMPLE_VALUES = 1 << 22
_FEWEST_PER_CELL, _MOST_PER_CELL = 16, 512
# Target a cell size slightly below the shard size, so that few cells have to be split.
_CELL_FILL_FACTOR = 0.8
_QUERY_BATCH_SIZE = 256
_CELL_KEY = ["dimensions", "cell"]
_SHARD_KEY = [*_CELL_KEY, "part"]
_INDEX_SCHEMA = """dimensions INT, cell INT, part LONG, centre BINARY,
    vectors BINARY, neighbours BINARY, vec_ids ARRAY<LONG>, id_counts ARRAY<LONG>"""
_HITS_SCHEMA = "query_id LONG, vec_id LONG, score DOUBLE"


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a nonzero vector whose components are all finite."""
    vector = col("embedding")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    return (
        embeddings.filter(
            col("vec_id").isNotNull()
            & is_finite
            & exists(vector, lambda value: value != 0)
        )
        .select(col("vec_id").cast("long").alias("vec_id"), vector)
        .withColumn("dimensions", size(vector))
    )


def _dealt(count: str) -> Column:
    return pmod(xxhash64("vec_id"), count)


def _rank() -> Column:
    return (
        row_number()
        .over(Window.partitionBy("query_id").orderBy(desc("score"), "vec_id"))
        .alias("rank")
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return pc.list_flatten(embeddings).to_numpy().astype("<f8").reshape(-1, dimensions)


def _iter_rows(batches: Batches) -> Iterator[dict[str, pa.Scalar]]:
    return (dict(row) for batch in batches for row in batch.to_struct_array())


def _scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale vectors so that float32 inner products cannot overflow, preserving their ranking."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def _sample_vectors(rows: DataFrame, dimensions: int, count: int) -> np.ndarray:
    """Sample up to `count` vectors of one dimensionality by hash, prefiltering to limit each task's output."""
    rows = rows.filter(col("dimensions") == dimensions)
    row_hash = xxhash64("vec_id", "embedding")
    candidates = rows.filter(pmod(row_hash, lit(rows.count() + 1)) < 2 * count)
    return _to_matrix(
        candidates.orderBy(row_hash).limit(count).toArrow()["embedding"], dimensions
    )


def _fit_cells(rows: DataFrame, shard_vectors: int, sample_values: int) -> Cells | None:
    """Fit cells for the most common dimensionality, or return None if those vectors fit in one shard."""
    dimensions, total = rows.groupBy("dimensions").count().orderBy(
        desc("count"), "dimensions"
    ).first() or (1, 0)
    max_sample_size = sample_values // dimensions
    n_cells = min(
        math.ceil(total / (_CELL_FILL_FACTOR * shard_vectors)),
        max_sample_size // _FEWEST_PER_CELL,
    )
    if total <= shard_vectors or n_cells < 2:
        return None
    sample = _sample_vectors(
        rows, dimensions, min(n_cells * _MOST_PER_CELL, max_sample_size)
    )
    return Cells.fit(sample, n_cells) if len(sample) else None


def _assign_cells(
    rows: DataFrame, cells: Cells | None, count: int, label: str
) -> DataFrame:
    """Emit each row once for each of its `count` nearest cells. Dimensionalities without cells use `cell` 0.

    Assignments are materialized so that a retried task cannot round a near-tie differently.
    """
    default_rows = rows.withColumn("cell", lit(0))
    if cells is None:
        return default_rows
    # Safe to broadcast: the centroids are at most 1/16 the size of the bounded sample.
    cells_bc = rows.sparkSession.sparkContext.broadcast(cells)

    def assign(batches: Batches) -> Batches:
        for batch in batches:
            cell_ids = cells_bc.value.nearest(
                _to_matrix(batch["embedding"], cells_bc.value.dimensions), count
            )
            yield batch.append_column(
                "cell", list_array(cell_ids.ravel(), np.arange(len(batch) + 1) * count)
            )

    dims_match = col("dimensions") == cells.dimensions
    assigned = map_batches(
        rows.filter(dims_match),
        assign,
        StructType(list(rows.schema)).add("cell", ArrayType(IntegerType())),
    )
    return (
        materialize_table(assigned, label)
        .withColumn("cell", explode("cell"))
        .union(default_rows.filter(~dims_match))
    )


def _build_shard(rows: pa.Table, cells: Cells | None) -> pa.Table:
    """Build one shard's index row. Duplicate vectors share a node, whose ids are contiguous and sorted in `vec_ids`."""
    dimensions, cell = (rows[name][0].as_py() for name in _CELL_KEY)
    centroid = (
        cells.centres[cell].astype("<f4").tobytes()
        if cells and cells.dimensions == dimensions
        else None
    )
    vectors = _to_matrix(rows["embedding"], dimensions)
    distinct, nodes = np.unique(vectors, axis=0, return_inverse=True)
    permutation = np.random.default_rng(0).permutation(len(distinct))
    distinct = distinct[permutation]
    nodes = np.argsort(permutation)[nodes.ravel()]
    nodes, ids = np.unique(
        np.column_stack([nodes, rows["vec_id"].to_numpy()]), axis=0
    ).T
    return pa.table(
        {
            **{name: rows[name][:1] for name in _SHARD_KEY},
            "centre": pa.array([centroid], pa.binary()),
            "vectors": [distinct.tobytes()],
            "neighbours": [
                HnswGraph.build(_scale_to_float32(distinct))
                .neighbours.astype("<i4")
                .tobytes()
            ],
            "vec_ids": list_array(np.ascontiguousarray(ids), [0, len(ids)]),
            "id_counts": list_array(np.bincount(nodes), [0, len(distinct)]),
        }
    )


def build_index(
    embeddings: DataFrame,
    shard_vectors: int = SHARD_VECTORS,
    sample_values: int = SAMPLE_VALUES,
) -> DataFrame:
    """Build an index over `vec_id` and `embedding`, with up to roughly `shard_vectors` vectors per shard.

    A row is skipped if its id or vector is null, or if the vector is empty, zero, or has a null or
    non-finite component. Each dimensionality gets separate graphs. Other columns are ignored.

    Cells are fitted on a sample of at most `sample_values` components in total. This caps the cell count,
    by default at 4,096 for 64 dimensions; larger tables get more parts per cell. Cells are hash-partitioned
    by id, so duplicates of a vector are spread across all parts of their cell.
    """
    rows = _filter_valid_embeddings(embeddings)
    sc = embeddings.sparkSession.sparkContext
    ship_package(sc)
    cells_bc = sc.broadcast(_fit_cells(rows, shard_vectors, sample_values))
    assigned = _assign_cells(rows, cells_bc.value, 1, "placed-vectors")
    part_counts = assigned.groupBy(_CELL_KEY).agg(
        ceil(F.count("*") / shard_vectors).alias("parts")
    )
    shards = (
        join_lookup(assigned, part_counts, _CELL_KEY)
        .withColumn("part", _dealt("parts"))
        .groupBy(_SHARD_KEY)
    )
    return materialize_table(
        shards.applyInArrow(
            lambda shard: _build_shard(shard, cells_bc.value), _INDEX_SCHEMA
        ),
        "vector-index",
    )


def _scan(
    vectors: np.ndarray, queries: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, node) indices of each query's top `count` nodes by brute force, including ties within rounding."""
    products = (queries / np.abs(queries).max(axis=1, keepdims=True)) @ (
        vectors / np.abs(vectors).max()
    ).T
    threshold = np.sort(products, axis=1)[:, -count:][:, :1]
    return np.nonzero(products >= threshold - 1e-9 * np.abs(threshold))


def _search_shard(
    shard: dict[str, pa.Scalar],
    block_ids: np.ndarray,
    block: np.ndarray,
    k: int,
    beam: int | None,
    skip_own_id: bool,
) -> Batches:
    """Yield the top `k` hits in one shard for each query in `block`. Use brute force if `beam` is None."""
    vectors = np.frombuffer(shard["vectors"].as_buffer(), "<f8").reshape(
        -1, shard["dimensions"].as_py()
    )
    graph = HnswGraph(
        _scale_to_float32(vectors),
        np.frombuffer(shard["neighbours"].as_buffer(), "<i4"),
    )
    ids = shard["vec_ids"].values.to_numpy()
    id_counts = shard["id_counts"].values.to_numpy()
    exact = beam is None
    n_candidates = max(beam or 0, k + 1)
    if not exact:
        sample = _scale_to_float32(
            block[:: math.ceil(len(block) / TRIAL_QUERIES)], axis=1
        )
        beam = graph.sufficient_beam(sample, k + 1, n_candidates, RECALL)
    for start in range(0, len(block), _QUERY_BATCH_SIZE):
        query_ids, queries = (
            block_ids[start : start + _QUERY_BATCH_SIZE],
            block[start : start + _QUERY_BATCH_SIZE],
        )
        if exact:
            query_idx, nodes = _scan(vectors, queries, k + 1)
        else:
            candidates = graph.search(_scale_to_float32(queries, axis=1), beam)[
                :, :n_candidates
            ]
            query_idx, nodes = (
                np.nonzero(candidates >= 0)[0],
                candidates[candidates >= 0],
            )
        # Sum in a fixed order so that identical vectors get exactly the same score in every shard.
        scores = sum(
            q[query_idx] * v[nodes] for q, v in zip(queries.T, vectors.T, strict=True)
        )

        hit_counts = np.minimum(id_counts[nodes], k + 1)
        hits = ids[
            np.repeat(lengths_to_offsets(id_counts)[nodes], hit_counts)
            + positions_within_runs(hit_counts)
        ]
        query_idx, scores = np.repeat(query_idx, hit_counts), np.repeat(
            scores, hit_counts
        )
        order = np.lexsort((hits, -scores, query_idx))
        if skip_own_id:
            order = order[hits[order] != query_ids[query_idx[order]]]
        order = order[positions_within_runs(np.bincount(query_idx[order])) < k]
        yield pa.record_batch(
            {
                "query_id": query_ids[query_idx[order]],
                "vec_id": hits[order],
                "score": scores[order],
            }
        )


def _load_cells(index: DataFrame) -> Cells | None:
    """Load the non-empty cells of an index, or return None if it has no centroids."""
    if not (
        stored := sorted(index.select("cell", "centre").dropna().distinct().collect())
    ):
        return None
    cell_ids, centroids = zip(*stored, strict=True)
    return Cells(
        np.array(cell_ids, np.int32),
        np.stack([np.frombuffer(centroid, "<f4") for centroid in centroids]),
    )


def _estimate_nprobe(index: DataFrame, queries: DataFrame, cells: Cells, k: int) -> int:
    """Estimate how many cells to probe, using one index scan to find the exact top `k` for a sample of queries."""
    sample = _sample_vectors(queries, cells.dimensions, ROUTE_TRIAL_QUERIES)
    if not len(sample):
        return len(cells.numbers)

    def scan(batches: Batches) -> Batches:
        for shard in _iter_rows(batches):
            for hits in _search_shard(
                shard, np.arange(len(sample)), sample, k, beam=None, skip_own_id=False
            ):
                yield hits.append_column("cell", pa.repeat(shard["cell"], len(hits)))

    hits = map_batches(
        index.filter(col("dimensions") == cells.dimensions),
        scan,
        f"{_HITS_SCHEMA}, cell INT",
    )
    nearest = (
        hits.select("query_id", "cell", _rank()).filter(col("rank") <= k).toArrow()
    )
    return cells.sufficient_visits(
        sample, nearest["query_id"].to_numpy(), nearest["cell"].to_numpy(), ROUTE_RECALL
    )


def route_queries(
    index: DataFrame, queries: DataFrame, k: int, everywhere: bool = False
) -> DataFrame:
    """Emit each valid query once per `cell` to probe for its `k` nearest neighbours. `everywhere` probes all cells."""
    rows = _filter_valid_embeddings(queries)
    cells = _load_cells(index)
    nprobe = len(cells.numbers) if cells else 1
    if nprobe > 1 and not everywhere:
        nprobe = _estimate_nprobe(index, rows, cells, k + 1)
    return _assign_cells(rows, cells, nprobe, "routed-queries")


def _join_query_blocks(index: DataFrame, routed_queries: DataFrame) -> DataFrame:
    """Join each shard to every block of `queries` routed to its cell."""
    block_counts = routed_queries.groupBy(_CELL_KEY).agg(
        ceil(F.count("*") / BLOCK_QUERIES).alias("blocks")
    )
    query_blocks = (
        join_lookup(routed_queries, block_counts, _CELL_KEY)
        .groupBy(*_CELL_KEY, _dealt("blocks").alias("block"))
        .agg(sort_array(collect_list(struct("vec_id", "embedding"))).alias("queries"))
        .join(index.select(_SHARD_KEY), _CELL_KEY)
    )
    block_index = explode(sequence(lit(0).cast("long"), col("blocks") - 1))
    shards = join_lookup(index, block_counts, _CELL_KEY).withColumn(
        "block", block_index
    )
    return shards.join(query_blocks.hint("merge"), [*_SHARD_KEY, "block"])


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int = SEARCH_BEAM,
    skip_own_id: bool = True,
    exact: bool = False,
) -> DataFrame:
    """Return each query's top `k` neighbours as `query_id`, `rank` (1-based), `vec_id` and `score`.

    The score is the inner product of the original vectors in double precision, and ties go to the
    smaller id. Queries only match vectors of the same dimensionality, and `skip_own_id` excludes the
    query's own id. Queries that `build_index` would skip return no rows. Duplicate ids on either side
    yield one row per id pair, with its highest score. An empty index returns no rows. `beam` is the
    initial beam width; unstructured high-dimensional vectors may need ten times as much. With `exact`,
    every shard is searched by brute force instead, which gives the ground truth for comparison.
    """

    def search(batches: Batches) -> Batches:
        for row in _iter_rows(batches):
            block = row["queries"].values
            ids = block.field("vec_id").to_numpy()
            vectors = _to_matrix(block.field("embedding"), row["dimensions"].as_py())
            yield from _search_shard(
                row, ids, vectors, k, None if exact else beam, skip_own_id
            )

    return (
        map_batches(
            _join_query_blocks(
                index, route_queries(index, queries, k, everywhere=exact)
            ),
            search,
            _HITS_SCHEMA,
        )
        .repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select("query_id", _rank(), "vec_id", "score")
        .filter(col("rank") <= k)
    )
