import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm import queries
from skyledger.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    chunk_documents,
    pack_documents,
    pack_chunks,
)
from skyledger.llm.tokenizing import CachedWordEncoder, load_encoder, tokenizer_file
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_df,
    add_conflicting_columns,
    words,
)

TOKENIZER = tokenizer_file(queries.PACKING_TOKENIZER)
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'!aZé1 ́  \x85\x1fΣ",
    "'s",
    "'re",
    "  ",
    "<|endoftext|>",
    "word",
]


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, queries.EXPORT_TOKENIZER])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = load_encoder(tokenizer_file(name))

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
            | st.text(),
            max_size=6,
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        for index, text in enumerate(texts):
            assert (
                ids[offsets[index] : offsets[index + 1]].tolist()
                == tokenizer.encode(text, add_special_tokens=False).ids
            )

    assert_ids_match()


def test_cache_eviction_does_not_change_token_ids():
    def encode_as_bytes(word_array):
        return pa.array(
            [list(word.encode()) for word in word_array.to_pylist()],
            pa.list_(pa.int32()),
        )

    encoder = CachedWordEncoder(
        lambda data: data == ord(" "), encode_as_bytes, memory_bytes=500
    )
    rng = random.Random(1)
    for _ in range(30):
        text = " ".join(words(rng, 40))
        assert bytes(encoder.encode(pa.array([text]))[0].tolist()) == text.encode()


def reference_best_fit(lengths, capacity, max_open_bins):
    """Return each item's offset in its bin, using a linear best-fit search over the open bins."""
    free_spaces, offsets = [], []
    for length in lengths:
        free_space = min(
            (space for space in free_spaces if space >= length), default=capacity
        )
        offsets.append(capacity - free_space)
        if free_space < capacity:
            free_spaces.remove(free_space)
        if free_space > length:
            if len(free_spaces) == max_open_bins:
                free_spaces.remove(min(free_spaces))
            free_spaces.append(free_space - length)
    return offsets


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 6))
def test_bitset_packer_matches_reference_best_fit(lengths, max_open_bins):
    packer = BestFitPacker(20, max_open_bins)
    assert [packer.place(length)[1] for length in lengths] == reference_best_fit(
        lengths, 20, max_open_bins
    )


def test_closes_fullest_bin_first():
    packer = BestFitPacker(10, open_bins=2)
    assert [packer.place(length) for length in (6, 9, 7, 1, 4)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
        (0, 6),
    ]
    with pytest.raises(ValueError, match="cannot go"):
        packer.place(11)


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_index, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def filled_sequences(chunks, capacity):
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def test_edge_case_documents_are_chunked_packed_and_assembled_losslessly(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
        (51, "a " * 63),
        (52, "long text " * 9000),
    ]
    packed_df = pack_documents(
        add_conflicting_columns(make_df(spark, rows), "piece", "length", "lot"),
        TOKENIZER,
        1,
        capacity=64,
    )
    chunks = packed_df.collect()
    assert to_multiset([chunk[:5] for chunk in chunks]) == to_multiset(
        list(expected_pieces(rows, 64))
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert {
        sequence_id: len(ids) // 4 for sequence_id, ids in sequences.items()
    } == filled_sequences(chunks, 64)
    assert all(
        sequences[chunk.sequence_id][4 * chunk.offset :].startswith(chunk.ids)
        for chunk in chunks
    )


def test_chunk_placement_is_independent_of_partitioning(spark):
    rng = random.Random(2)
    chunks_df = make_df(
        spark,
        [(index, rng.randint(1, 30), 7) for index in range(400)],
        "id LONG, length LONG, offset LONG",
    )
    packed_rows = pack_chunks(chunks_df, lots=3, capacity=30).collect()
    filled_sequences(packed_rows, 30)
    assert to_multiset(packed_rows) == to_multiset(
        pack_chunks(chunks_df.repartition(5), lots=3, capacity=30)
    )


def test_empty_input_returns_no_chunks(spark):
    assert (
        chunk_documents(make_df(spark, []), TOKENIZER, 1).count()
        == pack_documents(make_df(spark, []), TOKENIZER, 1).count()
        == 0
    )


def test_sample_corpus_packs_within_one_sequence_of_lower_bound(spark, sample_tables):
    table = pq.read_table(f"{sample_tables}/documents.parquet")
    expected = expected_pieces(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True), 4096
    )
    chunks = queries.packed_pieces(spark, sample_tables).collect()
    assert to_multiset([chunk[:5] for chunk in chunks]) == to_multiset(
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected]
    )
    sequence_lengths = filled_sequences(chunks, 4096)
    assert len(sequence_lengths) <= -(-sum(sequence_lengths.values()) // 4096) + 1
