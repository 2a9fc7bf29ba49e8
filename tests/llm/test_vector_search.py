import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.llm import queries, vector_search
from skyledger.llm.hnsw import HnswGraph
from skyledger.llm.vector_search import (
    SEARCH_BEAM,
    SHARD_VECTORS,
    build_index,
    route_queries,
    search_index,
)
from tests.llm.samples import to_multiset, make_df, add_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id LONG, embedding ARRAY<DOUBLE>"


@pytest.mark.parametrize(
    "shape", ["sphere", "uneven lengths", "tight clusters", "one side"]
)
def test_full_shard_reaches_90_percent_recall(shape):
    rng = np.random.default_rng(10)
    vectors = rng.normal(size=(SHARD_VECTORS + 200, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "uneven lengths":
        vectors *= rng.lognormal(0, 0.7, (len(vectors), 1))
    if shape == "tight clusters":
        vectors = 0.3 * vectors + vectors[rng.integers(0, 60, len(vectors))]
    if shape == "one side":
        vectors = np.abs(vectors)
    query_vectors, indexed_vectors = np.split(vectors.astype(np.float32), [200])
    approximate = HnswGraph.build(indexed_vectors).search(query_vectors, SEARCH_BEAM)[
        :, :20
    ]
    nearest = np.argsort(-query_vectors @ indexed_vectors.T)[:, :20]
    assert (approximate[:, :, None] == nearest[:, None, :]).any(axis=2).mean() >= 0.9


def test_approximate_and_exact_recall_on_full_high_dimensional_shards(spark, tmp_path):
    rng = np.random.default_rng(12)
    vectors_by_dim = {}
    for dimensions in (384, 768):
        vectors_by_dim[dimensions] = vectors = rng.normal(
            size=(SHARD_VECTORS, dimensions)
        ).astype(np.float32)
        embedding_array = pa.ListArray.from_arrays(
            np.arange(SHARD_VECTORS + 1) * dimensions, vectors.ravel()
        )
        ids = dimensions * SHARD_VECTORS + np.arange(SHARD_VECTORS)
        pq.write_table(
            pa.table({"vec_id": ids, "embedding": embedding_array}),
            tmp_path / f"{dimensions}.parquet",
        )
    embeddings_df = spark.read.parquet(str(tmp_path))
    index_df = build_index(embeddings_df, 2 * SHARD_VECTORS)
    queries_df = embeddings_df.filter("vec_id % 128 = 0")
    approximate, exact = (
        to_multiset(
            search_index(index_df, queries_df, 20, exact=is_exact)["query_id", "vec_id"]
        )
        for is_exact in (False, True)
    )
    for dimensions, vectors in vectors_by_dim.items():
        first_id = dimensions * SHARD_VECTORS
        nearest = np.argsort(-vectors[::128].astype(float) @ vectors.T)[
            :, 1:21
        ].tolist()
        expected = {
            (first_id + 128 * i, first_id + neighbour)
            for i, neighbours in enumerate(nearest)
            for neighbour in neighbours
        }
        assert expected <= exact.keys() and len(
            expected & approximate.keys()
        ) >= 0.9 * len(expected)


def make_unit_vectors(count, clusters=0):
    rng = np.random.default_rng(count)
    vectors = rng.normal(size=(count, 32))
    if clusters:
        vectors = 0.2 * vectors + vectors[rng.integers(0, clusters, count)]
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_knn_pairs(vectors, k):
    dot_products = vectors[::20] @ vectors.T
    dot_products[np.arange(len(dot_products)), np.arange(0, len(vectors), 20)] = -np.inf
    return {
        (20 * i, neighbour)
        for i, neighbours in enumerate(np.argsort(-dot_products)[:, :k].tolist())
        for neighbour in neighbours
    }


@pytest.mark.parametrize("count", [6000, 12_000])
def test_queries_on_clustered_data_probe_few_cells_regardless_of_table_size(
    spark, count
):
    vectors = make_unit_vectors(count, clusters=count // 100)
    embeddings_df = make_df(spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
    index_df = build_index(embeddings_df, shard_vectors=500)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    assert to_multiset(index_df.selectExpr("explode(vec_ids)")) == {
        (vec_id,): 1 for vec_id in range(count)
    }
    assert index_df.count() >= count / 500
    assert (
        route_queries(index_df, queries_df, 10).join(index_df, "cell").count()
        <= 3 * count / 20
    )
    expected = brute_force_knn_pairs(vectors, 10)
    assert len(
        expected
        & to_multiset(
            search_index(index_df, queries_df, 10)["query_id", "vec_id"]
        ).keys()
    ) >= 0.95 * len(expected)


def test_unclustered_data_reaches_target_recall_and_is_partitioned_by_dimension(spark):
    vectors = make_unit_vectors(4000) * np.random.default_rng(1).lognormal(
        0, 0.5, (4000, 1)
    )
    embeddings_df = make_df(
        spark,
        [*enumerate(vectors.tolist()), (5000, [1.0]), (5001, [2.0]), (5020, None)],
        EMBEDDINGS_SCHEMA,
    )
    index_df = build_index(embeddings_df, shard_vectors=400, sample_values=4096)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    assert index_df.filter("dimensions = 32").select("cell").distinct().count() == 8
    approximate, exact = (
        to_multiset(
            search_index(index_df, queries_df, 10, exact=is_exact)["query_id", "vec_id"]
        )
        for is_exact in (False, True)
    )
    assert exact.keys() == brute_force_knn_pairs(vectors, 10) | {(5000, 5001)}
    assert (5000, 5001) in approximate and len(exact & approximate) >= 0.95 * len(exact)


def test_handles_invalid_rows_ties_and_fewer_than_k_candidates(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (3, [2.0, -1.0]),
        (4, [-1e30, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows += [
        *enumerate(invalid_vectors, 10),
        (None, [9.0, 9.0]),
        (20, [1.0, 2.0, 3.0]),
        (21, [1.0, 1.0, 1.0]),
        (22, [4.0]),
    ]
    embeddings_df = add_conflicting_columns(
        make_df(spark, rows, EMBEDDINGS_SCHEMA), "cell", "part", "score", "dimensions"
    )
    neighbours_df = search_index(
        build_index(embeddings_df),
        embeddings_df.filter("vec_id = 0 OR vec_id >= 10"),
        k=20,
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        *[(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, 2.0), (0, 4, 4, -1e30)],
        *[(20, 1, 21, 6.0), (21, 1, 20, 6.0)],
    ]


def test_duplicate_vectors_across_shards_are_ranked_by_id(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 10)
    vectors = np.random.default_rng(11).normal(size=(900, 16))
    vectors[::3] = 2 * vectors[0]
    embeddings_df = make_df(spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
    neighbours_df = search_index(
        build_index(embeddings_df, shard_vectors=200),
        embeddings_df.filter("vec_id % 30 = 0"),
        k=5,
    )
    expected = [
        (query_id, vec_id)
        for query_id in range(0, 900, 30)
        for vec_id in sorted({0, 3, 6, 9, 12, 15} - {query_id})[:5]
    ]
    assert [
        (row.query_id, row.vec_id)
        for row in neighbours_df.orderBy("query_id", "rank").collect()
    ] == expected


def test_empty_input_returns_no_neighbours(spark):
    empty_df = make_df(spark, [], EMBEDDINGS_SCHEMA)
    assert search_index(build_index(empty_df), empty_df, k=3).count() == 0


def test_search_on_sample_embeddings_has_exact_scores_and_high_recall(
    spark, sample_tables
):
    table = pq.read_table(f"{sample_tables}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    neighbours = queries.nearest_vectors(spark, sample_tables).collect()
    assert len(neighbours) == 20 * len(vectors[::20])
    assert all(
        row.score == pytest.approx(dot_products[row.query_id, row.vec_id], abs=1e-12)
        for row in neighbours
    )
    assert (
        np.mean(
            [
                row.vec_id in np.argsort(-dot_products[row.query_id])[:20]
                for row in neighbours
            ]
        )
        >= 0.99
    )
