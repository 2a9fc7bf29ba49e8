"""Tests for chat formatting. All conversations are synthetic."""

import random
from hashlib import sha256

from pyspark.sql.functions import col

from skyledger.llm.chat import (
    audit_formatted,
    format_conversations,
    parse_conversation,
    extract_loss_text,
)
from tests.llm.samples import EDGE_CASE_TEXTS, make_df, add_conflicting_columns

TURNS_SCHEMA = "conv_id LONG, turn LONG, role STRING, text STRING"
MARKUP_FRAGMENTS = [
    '<turn role="user">\n',
    "\n</turn>\n",
    "\n<more/>\n",
    '">\n',
    "&lt;",
    "&amp;lt;",
    "&",
    "<",
    '"',
    "\n",
    "🙂",
    "\\",
]


def test_merges_consecutive_rows_with_same_role_into_one_turn(spark):
    rows = [
        (1, 2, "assistant", "1 < 2"),
        (1, 0, "user", "Hi"),
        (1, 1, "user", "é?"),
        (1, 3, "assistant", None),
    ]
    (conv,) = format_conversations(make_df(spark, rows, TURNS_SCHEMA)).collect()
    assert conv.formatted == (
        '<turn role="user">\nHi\n<more/>\né?\n</turn>\n<turn role="assistant">\n1 &lt; 2\n<more/>\n\n</turn>\n'
    )
    assert [tuple(span) for span in conv.loss_spans] == [(65, 8), (82, 0)]
    assert [tuple(span) for span in conv.loss_byte_spans] == [(66, 8), (83, 0)]


def test_rows_and_loss_text_round_trip(spark):
    rng = random.Random(9)

    def make_markup():
        return "".join(rng.choices(MARKUP_FRAGMENTS, k=rng.randrange(5)))

    def make_row(conv_id):
        role = rng.choice(["user", "assistant", "assistant", None, make_markup()])
        return (
            conv_id,
            rng.choice([None, *range(9)]),
            role,
            rng.choice([make_markup(), rng.choice(EDGE_CASE_TEXTS)]),
        )

    rows = [make_row(rng.choice([None, *range(40)])) for _ in range(300)] + [
        make_row(99) for _ in range(3000)
    ]
    rows += [*rows[:20], (100, 0, "assistant", "very long " * 100_000)]
    conversations = format_conversations(
        add_conflicting_columns(
            make_df(spark, rows, TURNS_SCHEMA), "rows", "part", "formatted"
        )
    ).withColumns(
        {
            "rows": parse_conversation(col("formatted")),
            "learned": extract_loss_text(col("formatted"), col("loss_byte_spans")),
        }
    )
    conversations = conversations.collect()
    assert len(conversations) == len({conv_id for conv_id, *_ in rows})
    for conv in conversations:
        conv_rows = [
            (turn is None, turn or 0, role or "", text or "")
            for key, turn, role, text in rows
            if key == conv.conv_id
        ]
        expected = [(role, text) for *_, role, text in sorted(conv_rows)]
        loss_texts = [text for role, text in expected if role == "assistant"]
        assert [tuple(parsed_row) for parsed_row in conv.rows] == expected
        assert conv.learned == "".join(loss_texts)
        span_texts = [
            conv.formatted[start : start + length] for start, length in conv.loss_spans
        ]
        assert span_texts == [
            text.replace("&", "&amp;").replace("<", "&lt;") for text in loss_texts
        ]


def test_splits_long_conversation_into_parts(spark):
    turns_df = make_df(
        spark, [(1, turn, "user", str(turn)) for turn in range(10)], TURNS_SCHEMA
    )
    parts_df = format_conversations(turns_df, turns_per_part=4).select(
        "part", parse_conversation(col("formatted")).text
    )
    assert dict(parts_df.collect()) == {0: list("0123"), 1: list("4567"), 2: list("89")}


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(make_df(spark, [], TURNS_SCHEMA)).count() == 0


def test_audit_digests_match_input(spark):
    turns = [
        ("user", "\n</turn>\n"),
        ("assistant", "1 < 2 🙂"),
        ("assistant", ""),
        ("", "x"),
        ("assistant", "&amp;"),
    ]
    formatted_df = format_conversations(
        make_df(
            spark, [(7, index, *turn) for index, turn in enumerate(turns)], TURNS_SCHEMA
        )
    )
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "1 < 2 🙂&amp;"
    digests = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
    expected = (
        7,
        len(turns),
        digests[0],
        len(loss_text),
        digests[1],
        len(formatted_df.first().formatted),
    )
    assert tuple(audit_formatted(formatted_df).first()) == expected
