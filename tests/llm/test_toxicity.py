import math
import random
import re
import string
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length

from skyledger.llm import queries, toxicity
from skyledger.llm.ftrl import FtrlProximal
from skyledger.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    train_toxicity_model,
    training_sample,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_df,
    add_conflicting_columns,
    words,
)

LABELS_SCHEMA = "doc_id LONG, toxic INT"


def make_labelled_corpus():
    """Return synthetic texts and labels where toxicity depends only on the order of two words, one word apart."""
    rng, rows = random.Random(12), []
    for index in range(600):
        pair = ["zork", "blarg"] if index % 5 == 0 else ["blarg", "zork"]
        rows.append(
            (
                index,
                " ".join(
                    [*words(rng, 20), pair[0], f"own{index}", pair[1], *words(rng, 20)]
                ),
            )
        )
    return rows, [(index, int(index % 5 == 0)) for index in range(400)]


@pytest.fixture(scope="module")
def model(spark):
    rows, labels = make_labelled_corpus()
    labels += [(0, 1), (0, 0), (1, None), (None, 1), (9999, 1)]
    return train_toxicity_model(
        make_df(spark, [*rows, rows[0], (2, None), (None, "x")]),
        make_df(spark, labels, LABELS_SCHEMA),
    )


def test_ftrl_single_step_follows_update_rule():
    learner = FtrlProximal(3, alpha=1.0, beta=1.0, l1=1.0, l2=1.0)
    learner.learn(np.array([0, 1]), np.array([8.0, 1.0]), label=1)
    weights, intercept = learner.model()
    # The gradients are -4 and -0.5; only the first exceeds l1, and gives (4 - 1) / ((1 + 4) / 1 + 1).
    assert (weights.tolist(), intercept) == ([0.5, 0.0, 0.0], 0.0)


def test_ftrl_multiple_steps_match_published_algorithm():
    alpha = 0.3
    beta = 1.0
    l1 = 2.0
    l2 = 1.0
    rng = random.Random(5)
    learner = FtrlProximal(30, 0.0, alpha, beta, l1, l2)
    z = defaultdict(float)
    n = defaultdict(float)

    def compute_weight(feature):
        if abs(z[feature]) <= l1:
            return 0.0
        return -(z[feature] - math.copysign(l1, z[feature])) / (
            (beta + math.sqrt(n[feature])) / alpha + l2
        )

    for _ in range(300):
        example = {feature: rng.uniform(0.5, 2) for feature in rng.sample(range(30), 5)}
        label = int(min(example) < 3)
        learner.learn(np.array(list(example)), np.array(list(example.values())), label)
        example["intercept"] = 1.0
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(
                        compute_weight(feature) * value
                        for feature, value in example.items()
                    )
                )
            )
            - label
        )
        for feature, value in example.items():
            gradient = error * value
            z[feature] += (
                gradient
                - compute_weight(feature)
                * (math.sqrt(n[feature] + gradient**2) - math.sqrt(n[feature]))
                / alpha
            )
            n[feature] += gradient**2
    weights, intercept = learner.model()
    assert [*weights, intercept] == pytest.approx(
        [compute_weight(feature) for feature in [*range(30), "intercept"]]
    )
    assert 3 <= np.count_nonzero(weights) < 30


def reference_features(text):
    """Return the word, stem and skip-gram features of a text, ordered by feature type and then position."""
    tokens = re.findall(rf"[^\s{re.escape(string.punctuation)}]+", text, re.ASCII)
    tokens = [word.strip("«»“”").lower() for word in tokens]
    stems = [("stem", length, word[:length]) for length in (4, 5) for word in tokens]
    skip_grams = [
        ("pair", gap, *pair)
        for gap in (1, 2, 3)
        for pair in zip(tokens, tokens[gap:], strict=False)
    ]
    return [*tokens, *stems, *skip_grams]


def test_features_and_scores_match_python_reference(spark):
    rng = random.Random(6)
    vocabulary = "Zork zork, zorking «blarg» BLARGS a a-b Été été! x\ty “rain”".split(
        " "
    )
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(12))) for _ in range(80)]
    hashed_features = set()
    for text in texts:
        hashes = np.concatenate(
            [
                group_hashes
                for group_hashes, _ in toxicity._hash_features(pa.array([text]))
            ]
        )
        hashed_features |= set(
            zip(hashes.tolist(), reference_features(text), strict=True)
        )
    assert (
        len(hashed_features)
        == len(dict(hashed_features))
        == len({feature for _, feature in hashed_features})
    )

    hashes, features = zip(
        *sorted(rng.sample(sorted(hashed_features), len(hashed_features) // 2)),
        strict=True,
    )
    weights = {feature: rng.uniform(-1, 1) for feature in features}
    fixed_model = ToxicityModel(
        np.array(hashes, np.uint64), np.array(list(weights.values())), -0.5
    )
    margins = [
        sum(weights.get(feature, 0) for feature in set(reference_features(text))) - 0.5
        for text in texts
    ]
    scored = sorted(fixed_model.score(make_df(spark, list(enumerate(texts)))).collect())
    assert [row.score for row in scored] == pytest.approx(
        [1 / (1 + math.exp(-margin)) for margin in margins]
    )


def test_learns_skip_gram_with_sparse_weights(spark, model):
    scored = model.score(make_df(spark, make_labelled_corpus()[0][400:])).collect()
    assert [row.doc_id for row in scored if row.score >= THRESHOLD] == list(
        range(400, 600, 5)
    )
    assert 0 < len(model.weights) < 50


def test_edge_case_rows_are_scored_without_truncation(spark, model):
    long_text = " ".join(words(random.Random(13), 100_000))
    non_toxic_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (30, "zork"),
        (30, "zork"),
        (31, "x blarg"),
        (32, long_text),
    ]
    documents_df = add_conflicting_columns(
        make_df(spark, [*non_toxic_rows, (40, f"{long_text} ZORK, you «blarg»!")]),
        "score",
        "row",
    )
    assert all(0 <= row.score <= 1 for row in model.score(documents_df).collect())
    filtered_df = model.remove_toxic(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(
        non_toxic_rows
    )


def test_model_trained_on_empty_input_flags_nothing(spark):
    untrained_model = train_toxicity_model(
        make_df(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    assert untrained_model.score(make_df(spark, [])).count() == 0
    assert untrained_model.remove_toxic(make_df(spark, [(1, "anything")])).count() == 1


def test_training_sample_respects_row_and_byte_limits(spark):
    rows, labels = make_labelled_corpus()

    def collect_label_stats(*limits):
        sample_df = training_sample(
            make_df(spark, rows), make_df(spark, labels, LABELS_SCHEMA), *limits
        )
        return (
            sample_df.groupBy("toxic")
            .agg(count("*").alias("n"), F.sum(octet_length("text")).alias("bytes"))
            .collect()
        )

    assert [stats.n for stats in collect_label_stats(7, 10**6)] == [7, 7]
    assert all(700 < stats.bytes <= 1000 for stats in collect_label_stats(1000, 1000))


def test_long_texts_do_not_displace_short_texts_in_training_sample(spark):
    short_rows = [(index, f"short text {index}") for index in range(50)]
    long_rows = [(index, f"long{index} " * 1200) for index in range(50, 70)]
    labels_df = make_df(spark, [(index, 1) for index in range(70)], LABELS_SCHEMA)
    sample_df = training_sample(
        make_df(spark, short_rows + long_rows), labels_df, 1000, 10_000
    )
    assert to_multiset(sample_df.select(col("bytes") > 100)) == {
        (False,): 50,
        (True,): 1,
    }


def test_held_out_precision_and_recall_on_large_sample(spark, sample_tables):
    data_dir = sample_tables.replace("sf0.01", "sf0.1")
    scores = queries.toxicity_scores(spark, data_dir).toArrow()
    rows = scores.join(
        pq.read_table(f"{data_dir}/labels.parquet"), "doc_id", join_type="inner"
    ).to_pylist()
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    held_out = pa.Table.from_pylist([row for row in rows if row["held_out"]])
    predicted = held_out["predicted"].to_numpy()
    toxic = held_out["toxic"].to_numpy()
    assert toxic[predicted == 1].mean() >= 0.95
    assert predicted[toxic == 1].mean() >= 0.9
