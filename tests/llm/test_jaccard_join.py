import random
from itertools import combinations

import numpy as np
import pytest

from skyledger.llm import jaccard_join, queries, sparse
from skyledger.llm.jaccard_join import remove_near_duplicates, similar_documents
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    to_multiset,
    apply_random_edits,
    make_df,
    run_sql,
    add_conflicting_columns,
    words,
)


def brute_force_components(rows, shingle_size=5, threshold_percent=80):
    """Compare all pairs and return each row's ID, shingle count, connected component ID and link count."""
    token_lists = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for tokens in token_lists
    ]
    components = [{index} for index in range(len(rows))]
    link_counts = [0] * len(rows)
    for i, j in combinations(range(len(rows)), 2):
        if shingle_sets[i] and 100 * len(
            shingle_sets[i] & shingle_sets[j]
        ) >= threshold_percent * len(shingle_sets[i] | shingle_sets[j]):
            link_counts[i], link_counts[j], merged = (
                link_counts[i] + 1,
                link_counts[j] + 1,
                components[i] | components[j],
            )
            for member in merged:
                components[member] = merged
    component_ids = [
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components
    ]
    return [
        (row[0], len(shingles), *rest)
        for row, shingles, *rest in zip(
            rows, shingle_sets, component_ids, link_counts, strict=True
        )
    ]


def make_near_duplicate_corpus(seed):
    """Generate near-threshold clusters of varying sizes, edit chains, exact duplicates and texts sharing a passage."""
    rng = random.Random(seed)
    passage, texts = words(rng, 60), []
    for size in (2, 2, 3, 5, 12, 90):
        original = words(rng, rng.randrange(40, 160))
        texts += [
            apply_random_edits(rng, original, rng.randrange(6)) for _ in range(size)
        ]
    for _ in range(30):
        texts.append(apply_random_edits(rng, texts[-1], 2))
        texts.insert(0, passage + words(rng, rng.randrange(25)))
    texts += [words(rng, 30)] * 40 + [
        words(rng, rng.randrange(7), vocabulary=3) for _ in range(30)
    ]
    rng.shuffle(texts)
    return [(index, " ".join(text)) for index, text in enumerate(texts)]


@pytest.mark.parametrize(
    ("length", "percent", "block_rows"), [(5, 80, 8), (2, 55, 256)]
)
def test_components_match_brute_force(spark, length, percent, block_rows):
    rows = make_near_duplicate_corpus(block_rows)
    result_df = similar_documents(
        make_df(spark, rows), length, percent, block_rows=block_rows
    )
    assert to_multiset(result_df) == to_multiset(
        [row[:3] for row in brute_force_components(rows, length, percent)]
    )


def test_counts_links_for_edge_cases_and_at_exact_threshold(spark):
    distinct_tokens = [f"t{index}" for index in range(14)]
    long_tokens = words(random.Random(6), 60_000)
    rows = make_near_duplicate_corpus(7) + [
        (1000 + index, text) for index, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    # Jaccard similarities of 8/10 and 7/8 meet the threshold; 7/10 does not.
    rows += [
        (2000 + num_tokens, " ".join(distinct_tokens[:num_tokens]))
        for num_tokens in (11, 12, 14)
    ]
    rows += [
        (None, "ONE"),
        (None, "alone"),
        (3000, "É a"),
        (3001, "é a"),
        (3002, "twice"),
        (3002, "twice"),
    ]
    rows += [
        (4000, " ".join(long_tokens)),
        (4001, " ".join(long_tokens[:50_000])),
        (4002, " ".join(long_tokens[25_000:])),
    ]
    documents_df = add_conflicting_columns(
        make_df(spark, rows), "node", "size", "component_id"
    )
    assert to_multiset(
        similar_documents(documents_df, count_links=True, block_rows=16)
    ) == to_multiset(brute_force_components(rows))


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    original = [f"t{index}" for index in range(200)]
    assignment_counts = []
    original_multiply = jaccard_join._multiply
    rows = [
        (
            index,
            " ".join(
                [*original[: index % 200], f"own{index}", *original[index % 200 :]]
            ),
        )
        for index in range(1500)
    ]
    monkeypatch.setattr(
        jaccard_join,
        "_multiply",
        lambda df, *args: assignment_counts.append(df.count())
        or original_multiply(df, *args),
    )
    result_df = similar_documents(make_df(spark, rows), block_rows=32)
    assert to_multiset(result_df.select("component_id")) == {(0,): 1500}
    assert sum(assignment_counts) < 2 * len(rows)


def test_prunes_templated_pages_below_threshold_before_multiplication(
    spark, monkeypatch
):
    template = [f"t{index}" for index in range(174)]
    assignment_counts = []
    original_multiply = jaccard_join._multiply
    rows = [
        (index, " ".join([*template, *(f"own{index}-{pos}" for pos in range(30))]))
        for index in range(2000)
    ]
    monkeypatch.setattr(
        jaccard_join,
        "_multiply",
        lambda df, *args: assignment_counts.append(df.count())
        or original_multiply(df, *args),
    )
    result_df = similar_documents(make_df(spark, [*rows, (2000, f"{rows[7][1]} more")]))
    assert to_multiset(result_df.filter("doc_id != component_id")) == {
        (2000, 201, 7): 1
    }
    assert sum(assignment_counts) == 2


def test_keeps_one_row_per_component_with_all_columns(spark):
    text = " ".join(f"t{index}" for index in range(50))
    rows = [
        (5, text),
        (3, text + " more"),
        (None, text),
        (7, "twice"),
        (7, "twice"),
        (7, "other"),
        (8, None),
        (9, " "),
    ]
    documents_df = add_conflicting_columns(
        make_df(spark, [*rows, (None, "alone")]), "key", "row", "count"
    )
    deduplicated_df = remove_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [rows[1], *rows[4:], (None, "alone")]
    )


def test_empty_input_returns_no_rows(spark):
    assert similar_documents(make_df(spark, [])).count() == 0


def test_weighted_overlaps_match_matrix_product_for_sparse_and_dense_columns():
    rng = np.random.default_rng(8)
    weights = rng.integers(1, 9, 2500)
    densities = np.where(np.arange(2500) % 2, 0.5, 0.01)
    left = rng.random((90, 2500)) < densities
    right = rng.random((70, 2500)) < densities
    blocks = [
        sparse.Block(len(matrix), *np.nonzero(matrix), weights[np.nonzero(matrix)[1]])
        for matrix in (left, right)
    ]
    assert np.array_equal(sparse.weighted_overlaps(*blocks), (left * weights) @ right.T)


def test_sample_corpus_matches_reference_sql(spark, sample_tables):
    expected = run_sql(queries.get_reference_sql("near_copy_groups"), sample_tables)
    assert to_multiset(queries.near_copy_groups(spark, sample_tables)) == to_multiset(
        expected
    )


def test_prunes_rows_sharing_only_a_phrase_before_building_matrix(spark, monkeypatch):
    candidate_counts = []
    original_matrix_rows = jaccard_join._matrix_rows

    def spy_matrix_rows(entries_df, sets_df, percent):
        candidate_counts.append(sets_df.count())
        return original_matrix_rows(entries_df, sets_df, percent)

    monkeypatch.setattr(jaccard_join, "_matrix_rows", spy_matrix_rows)
    texts = [
        "as a matter of fact " + " ".join(f"w{doc_id}x{pos}" for pos in range(20))
        for doc_id in range(30)
    ]
    result_df = jaccard_join.similar_documents(
        make_df(spark, list(enumerate([*texts, f"{texts[0]} indeed"])))
    )
    assert {row.doc_id: row.component_id for row in result_df.collect()} == {
        doc_id: doc_id % 30 for doc_id in range(31)
    }
    assert candidate_counts == [2]
