import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from skyledger.llm import queries, rans
from skyledger.llm.token_files import read_token_files, write_token_files
from skyledger.llm.tokenizing import tokenizer_file
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_df,
    add_conflicting_columns,
    words,
)

TOKENIZER = tokenizer_file(queries.EXPORT_TOKENIZER)


def make_skewed_ids(count, vocab_size=200_000):
    return (np.random.default_rng(count).zipf(1.2, count) % vocab_size).astype("<u4")


@pytest.mark.parametrize("vocabulary", [1, 2, 200_000])
@pytest.mark.parametrize(
    "count", [1, rans.LANES + 1, rans.BLOCK_TOKENS, 2 * rans.BLOCK_TOKENS + 1]
)
def test_rans_round_trip_preserves_ids(count, vocabulary):
    ids = make_skewed_ids(count, vocabulary)
    assert np.array_equal(
        rans.decode(rans.EncodedTokens.from_bytes(rans.encode(ids).to_bytes()), count),
        ids,
    )


def test_encoded_size_is_close_to_entropy():
    ids = make_skewed_ids(300_000, 5000)
    counts = np.unique_counts(ids).counts
    assert (
        rans.encode(ids).words.nbytes * 8
        < 1.01 * -(counts * np.log2(counts / len(ids))).sum()
    )


def test_corruption_is_detected_and_isolated_to_one_block():
    ids = make_skewed_ids(3 * rans.BLOCK_TOKENS + 77)
    encoded = rans.encode(ids)
    encoded.words[encoded.word_starts[1] + 5] ^= (
        1 << 9
    )  # Flip one bit to corrupt block 1.
    with pytest.raises(rans.CorruptBlockError, match="block 1"):
        rans.decode(encoded, len(ids))
    for start, stop in (
        (3, rans.BLOCK_TOKENS),
        (2 * rans.BLOCK_TOKENS + 9, len(ids)),
        (len(ids) - 2, len(ids) - 1),
    ):
        assert np.array_equal(
            rans.decode(encoded, len(ids), start, stop), ids[start:stop]
        )


def expected_documents(rows):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    offset = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        yield doc_id, offset, len(ids), ids.tobytes()
        offset += len(ids)


def test_edge_case_documents_round_trip_in_id_order(spark, tmp_path):
    rng = random.Random(3)
    rows = [
        (rng.randrange(100, 400), " ".join(words(rng, rng.randrange(60))))
        for _ in range(200)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        (2**40, "very long " * 40_000),
    ]
    path = str(tmp_path / "tokens")
    write_token_files(
        add_conflicting_columns(make_df(spark, rows), "shard", "start"),
        path,
        TOKENIZER,
        0,
        segment_text_bytes=2000,
    )
    expected = list(expected_documents(rows))
    assert to_multiset(read_token_files(spark, path)) == to_multiset(expected)
    assert to_multiset(read_token_files(spark, path, (-5, 180))) == to_multiset(
        [row for row in expected[1:] if row[0] <= 180]
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(make_df(spark, rows), path, TOKENIZER, 0)


def test_empty_corpus_round_trips(spark, tmp_path):
    write_token_files(make_df(spark, []), str(tmp_path / "tokens"), TOKENIZER, 0)
    assert read_token_files(spark, str(tmp_path / "tokens")).count() == 0


def test_sample_corpus_round_trips(spark, sample_tables):
    table = pq.read_table(f"{sample_tables}/documents.parquet")
    expected = expected_documents(
        list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True))
    )
    assert to_multiset(queries.token_file_index(spark, sample_tables)) == to_multiset(
        [(*row[:3], zlib.crc32(row[3])) for row in expected]
    )
