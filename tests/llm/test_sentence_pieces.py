import random
import time
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from skyledger.llm import queries, viterbi
from skyledger.llm.sentence_pieces import (
    SPACE_MARK,
    decode_documents,
    encode_documents,
    load_model,
)
from skyledger.llm.tokenizing import tokenizer_file
from skyledger.llm.viterbi import UNKNOWN, Segmenter, code_points
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_df,
    add_conflicting_columns,
)

MODEL = tokenizer_file(queries.PIECE_MODEL)
REFERENCE_PROCESSOR = SentencePieceProcessor(model_file=MODEL)
TEXT_FRAGMENTS = [
    *" \n\r.-=*aeint1é漢🧪",
    "  ",
    " " * 15,
    "the",
    "ing",
    "aaaa",
    "----",
    ");",
]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_ids_match_sentencepiece_and_round_trip(texts):
    ids = load_model(MODEL).encode(pa.array(texts))
    assert load_model(MODEL).decode(ids).to_pylist() == texts
    for text, actual_ids in zip(texts, ids.to_pylist(), strict=True):
        assert SPACE_MARK in text or actual_ids == REFERENCE_PROCESSOR.encode(text)


@pytest.mark.parametrize("alphabet", ["=", " ", "acgt"])
def test_megabyte_without_word_boundaries_matches_sentencepiece_within_time_limit(
    alphabet,
):
    text = "".join(random.Random(5).choices(alphabet, k=1 << 20))
    model = load_model(MODEL)
    start = time.perf_counter()
    ids = model.encode(pa.array([text]))
    assert time.perf_counter() - start < 30
    assert ids[0].as_py() == REFERENCE_PROCESSOR.encode(text)


@pytest.mark.parametrize("by_merges", [False, True])
def test_batched_and_unbatched_segmentation_match(monkeypatch, by_merges):
    rng = random.Random(6)
    pieces = sorted(
        {*"abc", *("".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(60))}
    )
    scores = -np.array(rng.sample(range(len(pieces)), len(pieces)), float)
    segmenter = Segmenter(
        {piece: index for index, piece in enumerate(pieces)}, scores, by_merges
    )
    lengths = np.array([1, 400, 3, 9, 77])
    characters = code_points(
        "".join(rng.choices("abc?", [9, 9, 9, 1], k=lengths.sum()))
    )
    batched_result = segmenter.segment(characters, lengths)
    monkeypatch.setattr(viterbi, "LONGEST_IN_BATCH", 2)
    monkeypatch.setattr(viterbi, "PROBES_AT_ONCE", 7)
    assert np.array_equal(segmenter.segment(characters, lengths), batched_result)


def test_unigram_segmentation_finds_highest_scoring_path():
    rng = random.Random(4)
    pieces = sorted(
        {*"abc", *("".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(40))}
    )
    scores = np.array([-rng.uniform(1, 9) for _ in pieces])

    @cache
    def compute_best_score(word):
        path_scores = (
            scores[index] + compute_best_score(word[len(piece) :])
            for index, piece in enumerate(pieces)
            if word.startswith(piece)
        )
        return max(path_scores) if word else 0.0

    words = ["".join(rng.choices("abc", k=rng.randint(1, 14))) for _ in range(300)]
    segmenter = Segmenter(
        {piece: index for index, piece in enumerate(pieces)}, scores, by_merges=False
    )
    path, _ = segmenter.segment(
        code_points("".join(words)), np.array([len(word) for word in words])
    )
    assert "".join(pieces[index] for index in path) == "".join(words)
    assert scores[path].sum() == pytest.approx(sum(map(compute_best_score, words)))
    assert segmenter.segment(code_points("a?"), np.array([2]))[0].tolist() == [
        pieces.index("a"),
        UNKNOWN,
    ]


def test_edge_case_documents_round_trip(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, f"a{SPACE_MARK}b"),
        (21, "x"),
        (21, "x"),
    ]
    rows += [(22, "ab" * 1500), (23, "a very long text " * 30_000)]
    encoded_df = encode_documents(
        add_conflicting_columns(make_df(spark, rows), "ids", "round_trip"),
        MODEL,
        verify=True,
    )
    assert all(row.round_trip for row in encoded_df.collect())
    assert to_multiset(decode_documents(encoded_df, MODEL)) == to_multiset(
        [(doc_id, text or "") for doc_id, text in rows]
    )
    assert (
        decode_documents(encode_documents(make_df(spark, []), MODEL), MODEL).count()
        == 0
    )


def test_decode_handles_control_ids_nulls_and_invalid_utf8():
    ids = pa.array(
        [
            [1, *REFERENCE_PROCESSOR.encode("hi"), None, 2],
            None,
            [REFERENCE_PROCESSOR.piece_to_id("<0xFF>")],
        ],
        pa.list_(pa.int32()),
    )
    assert load_model(MODEL).decode(ids).to_pylist() == ["hi", "", "�"]


def test_sample_corpus_ids_match_sentencepiece(spark, sample_tables):
    table = pq.read_table(f"{sample_tables}/documents.parquet").sort_by("doc_id")
    encoded = (
        queries.sentence_piece_ids(spark, sample_tables).toArrow().sort_by("doc_id")
    )
    assert encoded["ids"].to_pylist() == REFERENCE_PROCESSOR.encode(
        table["text"].to_pylist()
    )
    assert all(encoded["round_trip"].to_pylist())
