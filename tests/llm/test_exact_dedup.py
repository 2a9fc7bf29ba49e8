import random

import pytest

from skyledger.llm import queries
from skyledger.llm.exact_dedup import find_exact_duplicates
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_df,
    run_sql,
    add_conflicting_columns,
)


def expected_groups(rows):
    for doc_id, text in rows:
        group = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(group), doc_id == keep_id


@pytest.mark.parametrize("first_digit_bytes", [2, 256])
def test_duplicate_groups_match_brute_force(spark, first_digit_bytes):
    rng, long_text = random.Random(5), "é" * 40_000
    texts = ["".join(rng.choices("aé\x00", k=rng.randrange(5))) for _ in range(150)]
    # Texts that end exactly on a radix digit boundary, or differ only in their last byte.
    texts += [
        *EDGE_CASE_TEXTS,
        "x" * 256,
        "x" * 256,
        "x" * 257,
        "x" * 34,
        "x" * 34,
        long_text + "a",
        long_text + "a",
        long_text + "b",
        long_text,
    ]
    rows = [
        *enumerate(texts),
        (None, "one"),
        (None, "nameless"),
        (900, "twice"),
        (900, "twice"),
    ]
    rows += [
        (901, "AA same end"),
        (902, "AA same end"),
        (903, "BB same end"),
        (902, "BB same end"),
    ]
    documents_df = add_conflicting_columns(
        make_df(spark, rows), "bucket", "digit", "rest", "row", "kept"
    )
    result_df = find_exact_duplicates(documents_df, first_digit_bytes)
    assert result_df.columns == [
        "doc_id",
        "bucket",
        "digit",
        "rest",
        "row",
        "a.b c",
        "keep_id",
        "group_size",
        "kept",
    ]
    assert to_multiset(
        result_df.select("doc_id", "keep_id", "group_size", "kept")
    ) == to_multiset(list(expected_groups(rows)))


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(make_df(spark, [])).count() == 0


def test_sample_corpus_matches_reference_sql(spark, sample_tables):
    expected = run_sql(queries.get_reference_sql("exact_copy_groups"), sample_tables)
    assert to_multiset(queries.exact_copy_groups(spark, sample_tables)) == to_multiset(
        expected
    )
