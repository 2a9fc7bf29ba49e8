import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from skyledger.llm import queries
from skyledger.llm.tables import materialize_table
from skyledger.llm.tokenizing import tokenizer_file
from tests.llm.samples import to_multiset, make_df, add_conflicting_columns

CORPUS_SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"


def prose(rng, num_words):
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(num_words)
    )


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(index, int(index < 20)) for index in range(100)]
    make_df(spark, labels, "doc_id LONG, toxic INT").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)


def test_each_stage_applies_its_changes_and_preserves_other_data(spark, folder):
    rng = random.Random(14)
    # The toxic term and the credential are synthetic.
    toxic_rows = [
        (index, f"{prose(rng, 15)} zorkblarg {prose(rng, 15)}")
        for index in (*range(20), 200)
    ]
    clean_rows = [(index, prose(rng, 30)) for index in range(20, 100)]
    clean_rows += [
        (201, None),
        (202, ""),
        (None, prose(rng, 9)),
        (203, prose(rng, 20_000)),
    ]
    unique_line = prose(rng, 12)
    duplicate_row = (204, prose(rng, 30))
    rewrapped_text = clean_rows[1][1].replace(" ", "\n", 15)
    dirty_rows = [
        (205, f"{clean_rows[0][1]}\n{unique_line}"),
        (206, "log in with password=" + "7c1e9a40b25fd8e3a6"),
    ]
    rows = [
        *toxic_rows,
        *clean_rows,
        duplicate_row,
        duplicate_row,
        *dirty_rows,
        (207, clean_rows[2][1]),
        (208, rewrapped_text),
    ]
    documents_df = make_df(
        spark,
        [
            (doc_id, text, None, None, text and len(text) or None)
            for doc_id, text in rows
        ],
        CORPUS_SCHEMA,
    )
    documents_df = add_conflicting_columns(
        documents_df, "score", "lines_removed", "secrets", "rest", "row"
    )
    input_dtypes = documents_df.dtypes
    removed_counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = materialize_table(stage(spark, documents_df, folder), name)
        assert documents_df.dtypes == input_dtypes
        removed_counts.append(len(rows) - documents_df.count())
    assert removed_counts == [21, 22, 24, 24]

    expected = [
        *clean_rows,
        duplicate_row,
        (205, unique_line),
        (206, "log in with password=[REDACTED]"),
    ]
    assert to_multiset(documents_df.select("doc_id", "text")) == to_multiset(expected)
    assert documents_df.filter(
        "NOT (n_chars <=> char_length(text) AND score = 'extra' AND secrets = 'extra')"
    ).isEmpty()
    chunks = (
        corpus_pipeline.pack_sequences(spark, documents_df, folder)
        .orderBy("piece")
        .collect()
    )
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.PACKING_TOKENIZER))
    for doc_id, text in expected:
        ids = np.frombuffer(
            b"".join(chunk.ids for chunk in chunks if chunk.doc_id == doc_id), "<u4"
        )
        assert ids.tolist() == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]


@pytest.mark.parametrize("count", [0, 100])
def test_full_run_packs_retained_documents_and_drops_intermediate_tables(
    spark, folder, tables_left, count
):
    rng = random.Random(15)
    # The toxic term is synthetic.
    texts = [f"{prose(rng, 30)}{' zorkblarg' * (index < 20)}" for index in range(count)]
    texts += [text.replace(" ", "\n", 15) for text in texts[-1:]]
    rows = [(index, text, "en", "web", len(text)) for index, text in enumerate(texts)]
    make_df(spark, rows, CORPUS_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert sorted(
        chunk.doc_id for chunk in corpus_pipeline.run(spark, folder).collect()
    ) == list(range(20, count))
    assert tables_left() == ["packing"]
