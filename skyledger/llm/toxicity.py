"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams, trained with FTRL-Proximal."""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    octet_length,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from skyledger.llm.batches import (
    Batches,
    lengths_to_offsets,
    map_batches,
    slice_text_batches,
)
from skyledger.llm.columns import columns_except, select_id_and_text, struct_except
from skyledger.llm.ftrl import FtrlProximal, logistic
from skyledger.llm.hashing import (
    GOLDEN_GAMMA,
    SortedKeys,
    hash_strings,
    mix64,
    split_words,
)
from skyledger.llm.tables import materialize_table
from skyledger.operators.rows import union_all

THRESHOLD = 0.3
# Per-label size limits for the training sample.
SAMPLE_DOCUMENTS = 5_000
SAMPLE_BYTES = 12 << 20
# Texts larger than this fraction of the byte limit are sampled only after all shorter ones.
LONG_TEXT_SHARE = 1 / 64
# Distances between paired words: bigrams, and skip-grams that skip one or two words.
PAIR_DISTANCES = (1, 2, 3)
# Prefix lengths for approximate stemming, so that inflected forms of a word share features.
STEM_LETTERS = (4, 5)
EPOCHS = 8

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_OTHER_PUNCTUATION = "¡«»¿–—‘’‚“”„…"
_SLICE_BYTES = 2 << 20


def _hash_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (feature hashes, text indices) for the full texts, one feature type at a time."""
    normalized = [
        text.translate(_PUNCTUATION_TO_SPACE)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    vocab, word_indices, text_indices = split_words(
        pa.array(normalized, pa.large_binary()).view(pa.large_string())
    )
    vocab = pc.utf8_lower(pc.utf8_trim(vocab, _OTHER_PUNCTUATION))
    word_hashes = hash_strings(vocab)[word_indices]
    yield word_hashes, text_indices
    for stem_length in STEM_LETTERS:
        stems = pc.utf8_slice_codeunits(vocab, 0, stem_length).dictionary_encode()
        yield mix64(hash_strings(stems.dictionary) + stem_length)[
            stems.indices.to_numpy()
        ][word_indices], text_indices
    for distance in PAIR_DISTANCES:
        is_same_text = text_indices[:-distance] == text_indices[distance:]
        pair_hashes = (word_hashes[:-distance] + distance) * GOLDEN_GAMMA + word_hashes[
            distance:
        ]
        yield pair_hashes[is_same_text], text_indices[distance:][is_same_text]


def _match_features(texts: pa.Array, keys: SortedKeys) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature index) matches against `keys` as two arrays, sorted by text index."""
    pairs = []
    for hashes, text_indices in _hash_features(texts):
        matched_indices, key_indices = keys.find(hashes)
        pairs.append(text_indices[matched_indices].astype(np.int64) << 32 | key_indices)
    pairs = np.unique_counts(np.concatenate(pairs)).values
    return pairs >> 32, (pairs & 0xFFFFFFFF).astype(np.int32)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: the sorted hashes of features with non-zero weights, their weights, and the intercept."""

    hashes: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a toxicity `score` from 0 to 1, based only on each row's full `text`, without a shuffle.

        A null or empty text is scored on the intercept alone. All rows, including duplicates, and all columns
        are preserved, except that an existing `score` is overwritten. Empty input produces empty output.
        """
        packed_df = documents.select(
            struct_except(documents, "text", "score").alias("row"), "text"
        )
        # Safe to broadcast: the model has at most one weight per feature of its bounded training sample.
        model_broadcast = documents.sparkSession.sparkContext.broadcast(
            (self.hashes, self.weights, self.intercept)
        )

        def add_scores(batches: Batches) -> Batches:
            hashes, weights, intercept = model_broadcast.value
            keys = SortedKeys(hashes)
            for batch in slice_text_batches(batches, _SLICE_BYTES):
                text_indices, features = _match_features(
                    batch["text"].fill_null(""), keys
                )
                margins = intercept + np.bincount(
                    text_indices, weights[features], len(batch)
                )
                yield batch.append_column("score", pa.array(logistic(margins)))

        schema = StructType(list(packed_df.schema)).add("score", "double")
        return map_batches(packed_df, add_scores, schema).select(
            "row.*", "text", "score"
        )

    def remove_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below `threshold`, with their columns unchanged."""
        packed_df = documents.select(
            struct_except(documents, "text").alias("row"), "text"
        )
        clean_df = self.score(packed_df).filter(col("score") < threshold)
        return clean_df.select("row.*", "text").select(columns_except(documents))


def _iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    return (
        batch["text"]
        for batch in slice_text_batches(
            [pa.record_batch({"text": texts})], _SLICE_BYTES
        )
    )


def training_sample(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Sample distinct texts and their `toxic` labels by hash, up to `max_documents` and `max_bytes` per label.

    Very long texts are ordered last, so that a single one cannot exhaust the byte limit or truncate the sample.
    """
    is_long = octet_length("text") > max_bytes * LONG_TEXT_SHARE
    sort_key = shiftright(xxhash64("text"), 1) + when(is_long, 1 << 62).otherwise(
        -1 << 62
    )
    labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    clean_df, toxic_df = (
        labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
        for label in (0, 1)
    )
    candidates_df = materialize_table(
        select_id_and_text(documents)
        .filter(octet_length("text") <= max_bytes)
        .join(broadcast(clean_df.union(toxic_df)), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumns({"draw": sort_key, "bytes": octet_length("text")}),
        "labelled",
    )
    samples = []
    for label in (0, 1):
        class_df = candidates_df.filter(col("toxic") == label)
        sizes = (
            class_df.select("draw", "bytes")
            .orderBy("draw")
            .limit(max_documents)
            .collect()
        )
        num_within_limit = np.searchsorted(
            np.cumsum([size for _, size in sizes]), max_bytes, "right"
        )
        samples.append(
            class_df.filter(col("draw") <= sizes[num_within_limit - 1].draw)
            if sizes
            else class_df
        )
    return union_all(*samples)


def _repeated_features(texts: pa.Array) -> np.ndarray:
    """Return the sorted hashes of the features that occur more than once."""
    hash_counts = (
        np.unique_counts(hashes)
        for chunk in _iter_text_slices(texts)
        for hashes, _ in _hash_features(chunk)
    )
    hashes = np.concatenate(
        [
            np.zeros(0, np.uint64),
            *(np.repeat(values, np.minimum(n, 2)) for values, n in hash_counts),
        ]
    )
    hashes.sort()
    return np.unique_counts(hashes[1:][hashes[1:] == hashes[:-1]]).values


def _feature_indices_per_text(texts: pa.Array, keys: SortedKeys) -> list[np.ndarray]:
    features_per_text = []
    for chunk in _iter_text_slices(texts):
        text_indices, features = _match_features(chunk, keys)
        features_per_text += [
            features[start:end]
            for start, end in pairwise(
                lengths_to_offsets(np.bincount(text_indices, minlength=len(chunk)))
            )
        ]
    return features_per_text


def _log_count_ratios(
    clean_features: list[np.ndarray],
    toxic_features: list[np.ndarray],
    num_features: int,
) -> np.ndarray:
    """Compute each feature's log-count ratio (Wang and Manning, ACL 2012), used as its value when present.

    Two standard errors are subtracted and the result is clipped at zero, so that neutral words contribute
    nothing and a long clean text does not accumulate a toxic score.
    """
    clean_counts, toxic_counts = np.zeros((2, num_features), np.int32)
    for counts, features_per_text in (
        (clean_counts, clean_features),
        (toxic_counts, toxic_features),
    ):
        for features in features_per_text:
            counts[features] += 1
    ratio = ((toxic_counts + 0.01) / (len(toxic_features) + 1)) / (
        (clean_counts + 1) / (len(clean_features) + 1)
    )
    return np.maximum(
        np.log(ratio) - 2 * np.sqrt(1 / (toxic_counts + 0.01) + 1 / (clean_counts + 1)),
        0,
    )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Training runs sequentially in a single task, on at most `sample_documents` full texts and `sample_bytes`
    bytes per label. Scores reflect the class balance of that sample, where the minority class is overrepresented.
    Texts are deduplicated and treated as toxic if any duplicate is labelled toxic. Null labels and ids are
    ignored. If there are no labels, every text gets the same low score.
    """

    def fit_sample(batches: Batches) -> Batches:
        if batches := list(batches):
            sample = pa.Table.from_batches(batches).sort_by("draw")
            model = fit(
                *(
                    sample["text"]
                    .filter(pc.equal(sample["toxic"], label))
                    .combine_chunks()
                    for label in (0, 1)
                )
            )
            params = {
                "hashes": model.hashes.view(np.int64),
                "weights": model.weights,
                "intercept": model.intercept,
            }
            yield pa.record_batch({name: [value] for name, value in params.items()})

    sample_df = training_sample(
        documents, labels, sample_documents, sample_bytes
    ).coalesce(1)
    model_rows = map_batches(
        sample_df,
        fit_sample,
        "hashes ARRAY<LONG>, weights ARRAY<DOUBLE>, intercept DOUBLE",
    ).collect()
    hashes, weights, intercept = (
        model_rows[0] if model_rows else ([], [], _log_odds(0, 0))
    )
    return ToxicityModel(
        np.array(hashes, np.int64).view(np.uint64), np.array(weights), intercept
    )


def _log_odds(n_toxic: int, n_clean: int) -> float:
    """Return the log-odds that a text is toxic, smoothed with a 10% prior."""
    return math.log((n_toxic + 1) / (n_clean + 9))


def fit(clean_texts: pa.Array, toxic_texts: pa.Array) -> ToxicityModel:
    """Fit a model on in-memory texts."""
    keys = SortedKeys(_repeated_features(toxic_texts))
    clean_features = _feature_indices_per_text(clean_texts, keys)
    toxic_features = _feature_indices_per_text(toxic_texts, keys)
    values = _log_count_ratios(clean_features, toxic_features, len(keys.keys))
    examples = [
        (features[values[features] > 0], label)
        for label, features_per_text in enumerate((clean_features, toxic_features))
        for features in features_per_text
    ]
    optimizer = FtrlProximal(
        len(values), intercept=_log_odds(len(toxic_features), len(clean_features))
    )
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for index in rng.permutation(len(examples)):
            features, label = examples[index]
            optimizer.learn(features, values[features], label)
    weights, intercept = optimizer.model()
    nonzero_indices = np.flatnonzero(weights)
    return ToxicityModel(
        keys.keys[nonzero_indices],
        weights[nonzero_indices] * values[nonzero_indices],
        intercept,
    )
