"""Test phrase counts and collocations against brute-force n-gram counts. All texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import edge_blocks, queries
from skyledger.llm.collocations import (
    best_collocations,
    find_collocations,
    score_phrases,
)
from skyledger.llm.edge_blocks import Edges
from skyledger.llm.hashing import SortedKeys
from skyledger.llm.phrase_graph import PATH_EDGES, build_phrase_graph
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_df,
    run_sql,
    add_conflicting_columns,
    words,
)

TEXTS_SCHEMA = "lang STRING, text STRING"


def reference_ngram_counts(rows: list[tuple], max_order: int = 4) -> Counter:
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0a-\x0d]", (text or "").encode().lower().decode()
        ):
            tokens = re.findall(r"[^ \t]+", segment)
            spans = (
                (start, start + size)
                for start in range(len(tokens))
                for size in range(max_order + 1)
            )
            counts.update(
                ("und" if lang is None else lang, *tokens[start:end])
                for start, end in spans
                if end <= len(tokens)
            )
    return counts


def reference_collocations(counts: Counter, min_count: int) -> list[tuple]:
    candidates = {
        (key[0], key[1:]): count
        for key, count in counts.items()
        if len(key) > 2 and count >= min_count
    }
    fragments = {
        (lang, longer_phrase[start:end])
        for (lang, longer_phrase), count in candidates.items()
        for start in range(len(longer_phrase))
        for end in range(start + 2, len(longer_phrase) + bool(start))
        if 100 * count >= 80 * candidates[lang, longer_phrase[start:end]]
    }
    collocations = []
    for (lang, phrase), phrase_count in candidates.items():
        split_counts = [
            (counts[lang, *phrase[:k]], counts[lang, *phrase[k:]])
            for k in range(1, len(phrase))
        ]
        score, _, weakest_split = min(
            (2_000_000 * phrase_count // sum(split), k, split)
            for k, split in enumerate(split_counts)
        )
        if (lang, phrase) not in fragments:
            collocations.append(
                (
                    lang,
                    " ".join(phrase),
                    phrase_count,
                    *weakest_split,
                    counts[(lang,)],
                    score,
                )
            )
    return collocations


def make_corpus(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    separators = [" "] * 12 + [
        "\t",
        "  ",
        ". ",
        ",",
        "\n",
        "\r\x0b",
        "?!",
        "\xa0",
        " Hot Pair ",
    ]
    texts = [
        "".join(word + rng.choice(separators) for word in words(rng, 60, 12))
        for _ in range(120)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "A stock sentence that is only ever said whole",
        "la " * 40,
        "ÉTÉ été Été",
    ] * 9
    return [(rng.choice(["en", "en", "a b\n", "", None]), text) for text in texts]


@pytest.mark.parametrize(
    ("order", "min_count", "routing_sample"),
    [(4, 3, 1.0), (4, 1, 0.0), (2, 5, 0.5), (6, 2, 1.0)],
)
def test_phrase_counts_are_exact_regardless_of_edge_routing(
    spark, order, min_count, routing_sample
):
    rows = make_corpus(order)
    graph = build_phrase_graph(
        make_df(spark, rows, TEXTS_SCHEMA),
        order,
        min_count,
        routing_sample=routing_sample,
    )
    expected = {
        key: count
        for key, count in reference_ngram_counts(rows, order).items()
        if count >= min_count or len(key) == 1
    }
    actual = [
        ((lang, *tokens), count) for lang, tokens, count in graph.counts().collect()
    ]
    assert to_multiset(actual) == to_multiset(list(expected.items()))


def test_unary_paths_are_compacted_and_end_at_merges_and_branches(spark):
    long_phrase = [f"w{index}" for index in range(PATH_EDGES + 13)]
    rows = [
        ("en", " ".join(long_phrase)),
        ("en", "a b c d e f g h i j"),
        ("en", "x d e f g"),
        ("de", "a b c d e f"),
    ] * 2
    paths = build_phrase_graph(make_df(spark, rows, TEXTS_SCHEMA), 4, 2).paths.collect()
    short_paths = {
        ("en", "a b c d e f", 2),
        ("en", "x d e f", 2),
        ("en", "d e f g", 4),
        ("en", "e f g h i j", 2),
    }
    split_paths = {
        ("en", " ".join(part), 2)
        for part in (long_phrase[: PATH_EDGES + 3], long_phrase[PATH_EDGES:])
    }
    assert {
        (lang, " ".join(path), weight) for lang, path, weight in paths
    } == short_paths | split_paths | {("de", "a b c d e f", 2)}


def test_chunking_serialization_and_early_merges_preserve_edge_weights(monkeypatch):
    monkeypatch.setattr(edge_blocks, "EDGES_AT_ONCE", 37)
    monkeypatch.setattr(edge_blocks, "HELD_BYTES", 500)
    rows = [(lang or "und", text or "") for lang, text in make_corpus(1)]
    chunks = Edges.of_texts(
        pa.record_batch(list(zip(*rows, strict=True)), ["lang", "text"]), 4
    )
    merged = (
        Edges.of_blocks(edges.blocks(edges.prefix_hashes()[0] % 5) for edges in chunks)
        .rows()
        .to_pylist()
    )
    edge_weights = {
        (row["lang"], *row["words"]): row["weight"]
        for row in merged
        if len(row["words"]) == 4
    }
    assert edge_weights == {
        key: count
        for key, count in reference_ngram_counts(rows).items()
        if len(key) == 5
    }


def test_hot_prefix_is_spread_across_buckets():
    text = ". ".join(f"hot pair w{index} end" for index in range(4000))
    (edges,) = Edges.of_texts(pa.record_batch({"lang": ["en"], "text": [text]}), 4)
    prefixes, counts = np.unique(edges.prefix_hashes()[:-1], return_counts=True)
    balanced, skewed = (
        edges.routes(SortedKeys(hot_keys))[0] % 32
        for hot_keys in (prefixes[counts > 100], prefixes[:0])
    )
    assert (
        np.bincount(skewed.astype(int)).max() > 4000
        and np.bincount(balanced.astype(int)).max() < 500
    )


def test_handles_edge_cases_long_texts_duplicates_and_conflicting_columns(spark):
    rows = [
        *make_corpus(2),
        (
            "en",
            "over and over again " * 100_000
            + "the very end. The very END;the very end",
        ),
    ]
    documents_df = add_conflicting_columns(
        make_df(spark, rows, TEXTS_SCHEMA),
        "words",
        "weight",
        "count",
        "a",
        "bucket",
        "phrase",
        "rank",
    )
    result_df = find_collocations(documents_df, min_count=3)
    expected = reference_collocations(reference_ngram_counts(rows), 3)
    assert to_multiset(result_df) == to_multiset(expected)

    expected_top = []
    for lang in {row[0] for row in expected}:
        ranked = sorted(
            (row for row in expected if row[0] == lang),
            key=lambda row: (-row[6], -row[2], row[1].encode()),
        )
        expected_top += [
            (lang, rank, *row[1:]) for rank, row in enumerate(ranked[:15], start=1)
        ]
    assert to_multiset(best_collocations(result_df, 15)) == to_multiset(expected_top)


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    large_count = 4 * 10**18
    counts = Counter(
        {
            ("en",): 2 * large_count + 9,
            ("en", "a"): large_count + 7,
            ("en", "b"): 2 * large_count,
            ("en", "a", "b"): large_count - 1,
        }
    )
    rows = [(key[0], key[1:], count) for key, count in counts.items()]
    scored_df = score_phrases(
        make_df(spark, rows, "lang STRING, words ARRAY<STRING>, count LONG")
    )
    assert to_multiset(scored_df) == to_multiset(reference_collocations(counts, 30))


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", " ., ")]])
def test_input_without_words_returns_no_phrases(spark, rows):
    assert (
        best_collocations(
            find_collocations(make_df(spark, rows, TEXTS_SCHEMA)), 5
        ).collect()
        == []
    )


def test_top_collocations_query_matches_reference_sql(spark, sample_tables):
    expected = run_sql(queries.get_reference_sql("top_collocations"), sample_tables)
    assert expected and to_multiset(
        queries.top_collocations(spark, sample_tables)
    ) == to_multiset(expected)
