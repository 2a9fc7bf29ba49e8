import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from skyledger.llm import line_dedup, queries
from skyledger.llm.line_dedup import remove_duplicate_lines
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    to_multiset,
    apply_random_edits,
    make_df,
    add_conflicting_columns,
    words,
)


def brute_force_line_dedup(rows, threshold_percent=80):
    """Deduplicate lines by comparing each with every earlier line that shares a word with it."""
    sizes, inverted_index = [], defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            tokens = set(re.findall(r"[^ \t\r]+", line))
            overlaps = Counter(
                line_id for token in tokens for line_id in inverted_index[token]
            )
            if not any(
                100 * overlap
                >= threshold_percent * (len(tokens) + sizes[line_id] - overlap)
                for line_id, overlap in overlaps.items()
            ):
                retained_lines.append(line)
            for token in tokens:
                inverted_index[token].append(len(sizes))
            sizes.append(len(tokens))
        yield doc_id, text and "\n".join(retained_lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("percent", [80, 50])
def test_candidate_filters_have_no_false_negatives(spark, percent):
    rng, lines = random.Random(percent), []
    for _ in range(120):
        original = words(rng, rng.choice([1, 4, 5, 10, 15, 40, 400]), vocabulary=3000)
        lines += [
            apply_random_edits(rng, original, rng.randrange(len(original) // 3 + 2))
            for _ in range(rng.choice([1, 2, 9]))
        ]
    rng.shuffle(lines)
    rows = [(index, "\n".join(map(" ".join, lines[index::70]))) for index in range(70)]
    rows += [(100 + index, text) for index, text in enumerate(EDGE_CASE_TEXTS * 2)] + [
        (None, "one\nnew")
    ]
    assert to_multiset(
        remove_duplicate_lines(make_df(spark, rows), percent)
    ) == to_multiset(list(brute_force_line_dedup(rows, percent)))


@pytest.mark.parametrize("percent", [80, 50])
def test_hot_token_skew_handling_has_no_false_negatives(spark, monkeypatch, percent):
    monkeypatch.setattr(line_dedup, "LANE_ENTRIES", 6)
    monkeypatch.setattr(line_dedup, "CROWD_SAMPLE", 0.5)
    rng, vocabulary, lines = (
        random.Random(percent),
        [f"w{index}" for index in range(90)],
        [],
    )
    for size in [1, 2, 3, 5, 12, 19, 20, 22, 24, 25, 27, 31] * 12:
        original = rng.sample(vocabulary, size)
        lines += [
            original,
            rng.sample(original, -(-size * percent // 100)),
            apply_random_edits(rng, original, 3, 90),
        ]
    lines += [apply_random_edits(rng, lines[12], 1, 90) for _ in range(60)]
    rows = list(enumerate(map(" ".join, rng.sample(lines, len(lines)))))
    assert to_multiset(
        remove_duplicate_lines(make_df(spark, rows), percent)
    ) == to_multiset(list(brute_force_line_dedup(rows, percent)))


def test_handwritten_cases_with_duplicate_rows_and_conflicting_columns(spark):
    long_line = " ".join(f"t{index}" for index in range(30_000))
    rows = [
        (1, "a b c d\n\nd c b a a"),
        (2, "a b c d e\nA B C D\n\na b c"),
        # This matches only the removed first line of document 2.
        (3, "a b c d e f"),
        (4, "twice\na\tb c d\r"),
        (4, "twice\na\tb c d\r"),
        (5, long_line),
        (6, f"kept\n{long_line} more"),
    ]
    result_df = remove_duplicate_lines(
        add_conflicting_columns(
            make_df(spark, rows), "document", "row", "numbers", "lines_removed"
        )
    )
    assert result_df.columns == [
        "doc_id",
        "document",
        "row",
        "numbers",
        "a.b c",
        "text",
        "lines_removed",
    ]
    assert to_multiset(
        result_df.select("doc_id", "text", "lines_removed")
    ) == to_multiset(
        [
            (1, "a b c d\n", 1),
            (2, "A B C D\n\na b c", 1),
            (3, "", 1),
            *[(4, "twice", 1)] * 2,
            (5, long_line, 0),
            (6, "kept", 1),
        ]
    )


def test_scans_input_once_for_hashing_and_once_for_verification(spark):
    rows_read = spark.sparkContext.accumulator(0)
    rows = [(1, "a b c d"), (2, "a b c d e\nd c b a")]

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    documents_df = make_df(spark, rows)
    persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    result_df = remove_duplicate_lines(
        documents_df.mapInArrow(count_rows, documents_df.schema)
    )
    assert rows_read.value == 2 * len(
        rows
    ), "one pass to hash the words, and one to verify the suspects"
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_before
    assert to_multiset(result_df) == to_multiset([(1, "a b c d", 0), (2, "", 2)])


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_lines(make_df(spark, [])).count() == 0


def test_small_sample_corpus_matches_brute_force(spark, sample_tables):
    data_dir = sample_tables.replace("sf0.01", "sf0.001")
    table = pq.read_table(f"{data_dir}/documents.parquet")
    rows = list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
    assert to_multiset(queries.deduplicated_lines(spark, data_dir)) == to_multiset(
        list(brute_force_line_dedup(rows))
    )
