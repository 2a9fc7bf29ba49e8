"""Format conversations as training text with a loss mask, using only native Spark expressions.

    <turn role="user">
    First question
    <more/>
    A second row of the same role
    </turn>
    <turn role="assistant">
    The answer
    </turn>

Consecutive rows with the same role are merged into one turn, separated by a delimiter. `&` and `<` are
XML-escaped, so text cannot be mistaken for a delimiter and every row round-trips exactly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    char_length,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    get,
    lit,
    octet_length,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from skyledger.llm.columns import let, text_or_empty, exclusive_prefix_sums

BEFORE_ROLE = '<turn role="'
AFTER_ROLE = '">\n'
BETWEEN_ROWS = "\n<more/>\n"
END_OF_TURN = "\n</turn>\n"
_TEXT_ESCAPES = (("&", "&amp;"), ("<", "&lt;"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ('"', "&quot;"))


def _escape(text: Column, escapes: Sequence[tuple[str, str]]) -> Column:
    for raw, escaped in escapes:
        text = replace(text, lit(raw), lit(escaped))
    return text


def _unescape(text: Column, escapes: Sequence[tuple[str, str]]) -> Column:
    return _escape(text, [(escaped, raw) for raw, escaped in reversed(escapes)])


def _merge_consecutive_roles(rows: Column) -> Column:
    """Merge consecutive sorted rows with the same role into turns, each a struct of `role` and `texts`."""
    indices = sequence(lit(0), size(rows))
    turn_offsets = F.filter(
        indices, lambda i: ~get(rows, i).role.eqNullSafe(get(rows, i - 1).role)
    )

    def build_turn(start: Column, end: Column) -> Column:
        return struct(
            rows[start].role.alias("role"),
            F.slice(rows, start + 1, end - start).text.alias("texts"),
        )

    return let(
        turn_offsets,
        lambda offsets: zip_with(
            F.slice(offsets, 1, size(offsets) - 1),
            F.slice(offsets, 2, size(offsets) - 1),
            build_turn,
        ),
    )


def _build_segments(turn: Column, loss_roles: Sequence[str]) -> Column:
    """Build one segment per text in a turn: the escaped body, its delimiters and a loss mask flag."""
    opening_tag = concat(
        lit(BEFORE_ROLE), _escape(turn.role, _ROLE_ESCAPES), lit(AFTER_ROLE)
    )
    return transform(
        turn.texts,
        lambda text, i: struct(
            when(i == 0, opening_tag).otherwise(BETWEEN_ROWS).alias("before"),
            _escape(text, _TEXT_ESCAPES).alias("body"),
            when(i == size(turn.texts) - 1, END_OF_TURN).otherwise("").alias("after"),
            turn.role.isin(*loss_roles).alias("learned"),
        ),
    )


def _render_segment(segment: Column) -> Column:
    return concat(segment.before, segment.body, segment.after)


def _loss_spans(segments: Column, length_fn) -> Column:
    """Return the spans of the rendered text that contribute to the loss, in the units of `length_fn`."""

    def build_span(segment: Column, offset: Column) -> Column:
        start = offset + length_fn(segment.before)
        length = length_fn(segment.body).cast("long")
        return when(
            segment.learned, struct(start.alias("start"), length.alias("length"))
        )

    offsets = exclusive_prefix_sums(
        transform(segments, lambda segment: length_fn(_render_segment(segment)))
    )
    return array_compact(zip_with(segments, offsets, build_span))


def format_conversations(
    rows: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as training text, ignoring other columns.

    Returns `conv_id`, `part`, the `formatted` text and its loss mask: the zero-based `start` and `length`
    of each text from `loss_roles`, as `loss_spans` in code points and `loss_byte_spans` in UTF-8 bytes.

    Rows are ordered by `turn` (nulls last), with ties broken by role and text. Duplicates are kept. A null
    role or text is treated as empty, and rows with a null `conv_id` form one conversation.

    Each conversation becomes a single string, so it must fit in a task's memory. For larger ones, set
    `turns_per_part` to split by turn number into independently formatted parts; otherwise `part` is 0.
    Empty input produces empty output.
    """
    part = (
        floor(col("turn") / turns_per_part) if turns_per_part else lit(0).cast("long")
    )
    row = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        text_or_empty("role"),
        text_or_empty(),
    )
    turns = let(sort_array("rows"), _merge_consecutive_roles)
    segments = col("segments")
    return (
        rows.select("conv_id", part.alias("part"), row.alias("row"))
        .groupBy("conv_id", "part")
        .agg(collect_list("row").alias("rows"))
        .withColumn(
            "segments",
            flatten(transform(turns, lambda turn: _build_segments(turn, loss_roles))),
        )
        .select(
            "conv_id",
            "part",
            array_join(transform(segments, _render_segment), "").alias("formatted"),
            _loss_spans(segments, char_length).alias("loss_spans"),
            _loss_spans(segments, octet_length).alias("loss_byte_spans"),
        )
    )


def parse_conversation(formatted: Column) -> Column:
    """Parse a formatted conversation back into an ordered array of `role` and `text` structs."""

    def parse_turn(role_and_body: Column) -> Column:
        role = _unescape(
            substr(role_and_body[0], lit(len(BEFORE_ROLE) + 1)), _ROLE_ESCAPES
        )
        texts = split(role_and_body[1], BETWEEN_ROWS)
        return transform(
            texts,
            lambda text: struct(
                role.alias("role"), _unescape(text, _TEXT_ESCAPES).alias("text")
            ),
        )

    turns = array_remove(split(formatted, END_OF_TURN), "")
    return flatten(
        transform(turns, lambda turn: let(split(turn, AFTER_ROLE, 2), parse_turn))
    )


def extract_loss_text(formatted: Column, byte_spans: Column) -> Column:
    """Return the text selected by the loss mask, unescaped and concatenated without separators."""

    def extract_spans(data: Column) -> Column:
        return transform(
            byte_spans,
            lambda span: substr(data, span.start + 1, span.length).cast("string"),
        )

    return _unescape(
        array_join(let(formatted.cast("binary"), extract_spans), ""), _TEXT_ESCAPES
    )


def audit_formatted(conversations_df: DataFrame) -> DataFrame:
    """Parse formatted conversations and return counts and SHA-256 checksums of their rows and loss text."""
    formatted = col("formatted")
    parsed_df = conversations_df.select(
        "conv_id",
        parse_conversation(formatted).alias("rows"),
        extract_loss_text(formatted, col("loss_byte_spans")).alias("learned"),
        char_length(formatted).cast("long").alias("formatted_chars"),
    )
    serialized_rows = transform(
        "rows", lambda row: concat(row.role, lit("\n"), row.text, lit("\n"))
    )
    return parsed_df.select(
        "conv_id",
        size("rows").cast("long").alias("n_turns"),
        sha2(array_join(serialized_rows, ""), 256).alias("turns_sha256"),
        char_length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
