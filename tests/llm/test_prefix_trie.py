"""Tests for the prefix trie against a dictionary-based reference implementation. All turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, size, when

from skyledger.llm.parentheses import Parentheses
from skyledger.llm.prefix_trie import build_prefix_trie, number_turns
from tests.llm.samples import to_multiset, make_df, add_conflicting_columns

TURNS_SCHEMA = "conv_id LONG, turn LONG, role STRING, text STRING"


def make_turn_rows(conversations: dict[int, list[tuple]]) -> list[tuple]:
    return [
        (conv_id, turn, *message)
        for conv_id, messages in conversations.items()
        for turn, message in enumerate(messages)
    ]


def reference_trie(conversations: dict[int, list[tuple]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, messages in sorted(conversations.items()):
        for depth in range(len(messages) + 1):
            ids_by_prefix[tuple(messages[:depth])].append(conv_id)
            children[tuple(messages[:depth])].update(messages[depth : depth + 1])
    sizes = {
        prefix: len(prefix[-1][1].encode()) if prefix else 0 for prefix in ids_by_prefix
    }
    nodes = []
    for prefix, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(prefix)] == prefix]
        ending_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        position = (
            ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
        )
        counts = (
            len(ids),
            len(children[prefix]),
            sum(not children[node] for node in subtree),
        )
        saved_tokens = sum(
            (len(ids_by_prefix[node]) - 1) * sizes[node] for node in subtree
        )
        nodes.append(
            (
                *position,
                *counts,
                saved_tokens,
                sizes[prefix],
                sha256(ending_ids.encode()).hexdigest(),
            )
        )
    return nodes


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([1, 1, 1, 0, 0, -1, -3, -200]), max_size=900),
    st.integers(0, 300),
)
def test_parentheses_subtrees_and_leaves_match_stack_reference(
    depth_deltas, initial_depth
):
    depths = list(range(initial_depth + 1))
    for delta in depth_deltas:
        depths.append(max(depths[-1] + delta, 0))
    forest, opens = Parentheses.of_depths(np.array(depths))
    sequence = "".join(
        "(" + ")" * (depth + 1 - next_depth)
        for depth, next_depth in zip(depths, [*depths[1:], 0], strict=True)
    )
    stack, close_by_open = [], {}
    for position, char in enumerate(sequence):
        if char == "(":
            stack.append(position)
        else:
            close_by_open[stack.pop()] = position
    closes = forest.find_close(opens)
    assert dict(zip(opens.tolist(), closes.tolist(), strict=True)) == close_by_open
    assert forest.excess(opens).tolist() == depths
    leaf_counts = forest.leaves.rank(closes) - forest.leaves.rank(opens)
    assert leaf_counts.tolist() == [
        sequence.count("()", start, close_by_open[start] + 1)
        for start in opens.tolist()
    ]


@pytest.mark.parametrize(
    ("band_turns", "shard_segments"), [(256, 4096), (256, 3), (2, 1), (3, 7)]
)
def test_nodes_are_independent_of_shard_and_band_sizes(
    spark, band_turns, shard_segments
):
    rng = random.Random(band_turns + shard_segments)
    messages = [("user", "hi"), ("user", "né 🙂"), ("us", "erhi"), ("assistant", "")]
    conversations = {
        conv_id: rng.choices(
            messages, [12, 2, 1, 1], k=rng.choice([0, 1, 2, 3, 3, 3, 4, 6, 9, 10])
        )
        for conv_id in rng.sample(range(-50, 2000), 200)
    }
    turns_df = make_df(spark, make_turn_rows(conversations), TURNS_SCHEMA)
    ids_df = make_df(spark, [(conv_id,) for conv_id in conversations], "conv_id LONG")
    trie = build_prefix_trie(
        turns_df, all_ids=ids_df, band_turns=band_turns, shard_segments=shard_segments
    )
    assert to_multiset(trie.with_ending_digests()) == to_multiset(
        reference_trie(conversations)
    )
    assert trie.endings.agg(F.max(size("conv_ids"))).first()[0] <= shard_segments


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = "é" * 2_000_000
    rows = [
        (1, 0, "user", long_text),
        (1, None, None, None),
        (2, 5, "", ""),
        (2, 9000, "user", long_text),
        (None, 0, "a", "b"),
    ]
    rows += [(3, 0, "user", "again")] * 2
    conversations = {
        1: [("", ""), ("user", long_text)],
        2: [("", ""), ("user", long_text)],
        3: [("user", "again")] * 2,
    }
    conflicting_df = add_conflicting_columns(
        make_df(spark, rows, TURNS_SCHEMA),
        "place",
        "stretch",
        "start",
        "digest",
        "size",
        "depth",
        "path",
    )
    assert to_multiset(
        build_prefix_trie(conflicting_df).with_ending_digests()
    ) == to_multiset(reference_trie(conversations))

    tied_df = make_df(
        spark,
        [(1, 0, "a", "x"), (1, 0, "b", "y"), (2, 7, "b", "y"), (2, 7, "a", "x")],
        TURNS_SCHEMA,
    )
    nodes_df = build_prefix_trie(tied_df, tokens=lit(10)).nodes
    assert to_multiset(
        nodes_df.select("depth", "n_convs", "saved_tokens")
    ) == to_multiset([(0, 2, 20), (1, 2, 20), (2, 2, 10)])


def test_long_conversations_that_diverge_near_the_end(spark):
    length, turn = 20_000, col("id") % 20_000
    text = when(turn < length - 2, "same").otherwise(col("id").cast("string"))
    turns_df = spark.range(2 * length).select(
        floor(col("id") / length), turn, lit("user"), text
    )
    nodes = build_prefix_trie(
        turns_df.toDF("conv_id", "turn", "role", "text")
    ).nodes.collect()
    shared_nodes = {node.depth: node for node in nodes if node.n_convs == 2}
    assert len(nodes) == length + 3 and sorted(shared_nodes) == list(range(length - 1))
    assert all(
        (node.n_leaves, node.saved_tokens) == (2, 4 * (length - 1 - max(depth, 1)))
        for depth, node in shared_nodes.items()
    )
    assert [depth for depth, node in shared_nodes.items() if node.n_children != 1] == [
        length - 2
    ]


def test_turns_are_numbered_consecutively_across_range_buckets(spark):
    turns = [None, -9000, -1, 0, 4095, 4096, 4097, 10**15]
    turns_df = make_df(
        spark,
        [
            (conv_id, turn, "user", "")
            for conv_id in (1, 2)
            for turn in turns[conv_id - 1 :]
        ],
        TURNS_SCHEMA,
    )
    expected = [
        (conv_id, turn, position)
        for conv_id in (1, 2)
        for position, turn in enumerate(turns[conv_id - 1 :])
    ]
    assert to_multiset(
        number_turns(turns_df).select("conv_id", "turn", "place")
    ) == to_multiset(expected)


def test_empty_input_produces_no_nodes(spark):
    assert (
        build_prefix_trie(make_df(spark, [], TURNS_SCHEMA))
        .with_ending_digests()
        .collect()
        == []
    )
