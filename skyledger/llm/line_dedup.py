"""Corpus-wide removal of exact and near-duplicate lines, keeping the first occurrence.

Implements an exact set-similarity join (Xiao, Wang, Lin and Yu, WWW 2008) using only Spark expressions.
Each line's words are sorted by global frequency, rarest first, and candidates are selected with prefix,
positional and length filters. Only lines that pass these filters are tokenized again to verify their
Jaccard similarity.

Both joins are semi-joins, since one earlier match is enough to remove a line. Pairs are never materialized,
so the cost of a large cluster of similar lines is close to linear in its size. Words are compared by hash.
To handle skew from hot tokens, common in tables and logs, short lines must also share a second token, and
any join keys that remain hot are salted into buckets (lanes) of bounded size.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    first,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from skyledger.functions.numbers import array_literal
from skyledger.llm.columns import let, struct_except
from skyledger.llm.tables import materialize_table
from skyledger.operators.rows import join_lookup

SIMILARITY_PERCENT = 80
# Number of hash slots for counting words. Their frequency levels are sent to every task. Any fixed word
# order gives the same result, but one closer to the true frequency order produces fewer candidates.
FREQUENCY_SLOTS = 1 << 18
# Grouping several slots under one key, and using contiguous keys, keeps the aggregate's hash table
# small and free of collisions.
_KEY_SHIFT = 3
_SLOTS_PER_KEY = 1 << _KEY_SHIFT
_LEVEL_SHIFT = 56
# Target entries per salt bucket, and the sample fraction used to detect tokens that exceed it.
# Sampling affects only the join strategy, not which lines match.
LANE_ENTRIES, CROWD_SAMPLE = 4096, 1 / 32
# Lines up to this size have few enough prefix token pairs to enumerate.
SHORT_LINE_WORDS = 24
# Composite key of a word set: its 64-bit hash, bitmap sketch and size.
_SET_COLUMNS = ["set", "low_bits", "high_bits", "size"]
# Hashes have high cardinality, so Parquet would build a dictionary only to discard it.
_HASH_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}


def _words(line: Column) -> Column:
    """Split a line into words. Consecutive separators produce empty strings.

    Checks for tabs and carriage returns first, since searching is much cheaper than replacing.
    """
    normalized = replace(replace(line, lit("\t"), lit(" ")), lit("\r"), lit(" "))
    return split(
        when(line.contains("\t") | line.contains("\r"), normalized).otherwise(line), " "
    )


def _frequency_slot(word_hash: Column) -> Column:
    return word_hash.bitwiseAND(FREQUENCY_SLOTS - 1)


def _build_frequency_levels(lines: DataFrame) -> Column:
    """Build an array literal that maps each slot to a log-scaled word frequency level below 128."""
    slot = _frequency_slot(col("hash"))
    slot_bit = call_function(
        "shiftleft", lit(1), slot.bitwiseAND(_SLOTS_PER_KEY - 1).cast("int")
    )
    # Summing bits as doubles avoids both branching and overflow checks.
    counters = [
        F.sum(shiftright("own_bit", bit).bitwiseAND(1).cast("double"))
        for bit in range(_SLOTS_PER_KEY)
    ]
    counts = (
        lines.select(explode("hashes").alias("hash"))
        .select(shiftright(slot, _KEY_SHIFT).alias("key"), slot_bit.alias("own_bit"))
        .groupBy("key")
        .agg(*counters)
    )
    levels = [0] * FREQUENCY_SLOTS
    for key, *slot_counts in counts.collect():
        start = key << _KEY_SHIFT
        levels[start : start + _SLOTS_PER_KEY] = [
            int(count * count).bit_length() for count in slot_counts
        ]
    return array_literal(levels, "ARRAY<BIGINT>")


def _word_hashes(line: Column) -> Column:
    """Return the hashes of a line's distinct words."""
    hashes = transform(_words(line), lambda word: xxhash64(word))
    return array_remove(array_distinct(hashes), xxhash64(lit("")))


def _frequency_ordered_token(word_hash: Column, frequency_levels: Column) -> Column:
    """Encode a word so that rare words sort first: frequency level in the high bits, hash in the low bits."""
    level = frequency_levels[_frequency_slot(word_hash)]
    return shiftleft(level, _LEVEL_SHIFT).bitwiseOR(
        shiftrightunsigned(word_hash, 64 - _LEVEL_SHIFT)
    )


def _parity_bits(tokens: Column, half: int) -> Column:
    """Return half of a 128-bit sketch in which each token flips one bit (Sandes, Teodoro and Melo, 2020)."""
    bit_masks = [*(1 << bit for bit in range(63)), -1 << 63]
    zeros = [0] * 64
    masks = array_literal(
        zeros + bit_masks if half else bit_masks + zeros, "ARRAY<BIGINT>"
    )
    return aggregate(
        tokens,
        lit(0).cast("long"),
        lambda acc, token: acc.bitwiseXOR(masks[token.bitwiseAND(127)]),
    )


def _truncate_token(token: Column) -> Column:
    return token.bitwiseAND(0x7FFFFFFF).cast("int")


@contextmanager
def _materialize_line_hashes(keyed: DataFrame) -> Iterator[DataFrame]:
    """Persist each line's `hashes` to disk within the context. Rereading is much cheaper than splitting again."""
    lines = keyed.select(
        "document", posexplode(split("text", "\n")).alias("number", "line")
    )
    hashed = lines.select(
        "document", "number", _word_hashes(col("line")).alias("hashes")
    )
    try:
        yield hashed.persist(StorageLevel.DISK_ONLY)
    finally:
        hashed.unpersist(blocking=True)


def _build_line_signatures(lines: DataFrame, percent: int) -> DataFrame:
    """Compute the filter inputs for each line: `size`, `prefix`, `next` token, bitmap sketch and set hash."""
    tokens = col("tokens")
    size = col("size")
    levels = _build_frequency_levels(lines)
    prefix_size = floor(size * (100 - percent) / 100).cast("int") + 1
    # Spark sorts an array without boxing only if its elements are non-nullable.
    encoded = transform(
        "hashes",
        lambda word_hash: coalesce(_frequency_ordered_token(word_hash, levels), lit(0)),
    )
    return lines.select(
        "document",
        "number",
        sort_array(encoded).alias("tokens"),
        F.size("hashes").alias("size"),
    ).select(
        struct("document", "number").alias("place"),
        xxhash64(tokens).alias("set"),
        _parity_bits(tokens, 0).alias("low_bits"),
        _parity_bits(tokens, 1).alias("high_bits"),
        size,
        transform(F.slice(tokens, 1, prefix_size), _truncate_token).alias("prefix"),
        when(size <= SHORT_LINE_WORDS, _truncate_token(get(tokens, prefix_size))).alias(
            "next"
        ),
    )


def _sizes() -> tuple[Column, Column]:
    """Return the sizes of lines `a` and `b` as doubles, which stay exact and avoid overflow checks in joins."""
    return col("a.size").cast("double"), col("b.size").cast("double")


def _meets_threshold(overlap: Column, percent: int) -> Column:
    """Check whether lines `a` and `b` meet the similarity threshold given `overlap` shared words."""
    a_size, b_size = _sizes()
    return (100.0 + percent) * overlap >= percent * (a_size + b_size)


def _passes_bitmap_filter(percent: int) -> Column:
    """Check whether the sketches allow a match. Each differing bit implies a word found in only one line."""
    a_size, b_size = _sizes()
    low, high = (
        bit_count(col(f"a.{half}").bitwiseXOR(col(f"b.{half}")))
        for half in ("low_bits", "high_bits")
    )
    return (100 + percent) * (low.cast("double") + high) <= (100 - percent) * (
        a_size + b_size
    )


def _probe(
    left: DataFrame, right: DataFrame, match: Column, how: str = "left_semi"
) -> DataFrame:
    """Join `left` (alias `a`) to `right` (alias `b`) on token and `match`, using a semi-join by default."""
    return left.alias("a").join(
        right.alias("b").hint("merge"), (col("a.token") == col("b.token")) & match, how
    )


def _find_hot_tokens(entries: DataFrame, sample: float = 1) -> DataFrame:
    """Find tokens that need multiple salt buckets (`lanes`). `sample` is the sampling fraction of `entries`."""
    num_buckets = ceil(F.count("*") / (sample * LANE_ENTRIES)).alias("lanes")
    return materialize_table(
        entries.groupBy("token").agg(num_buckets).filter("lanes > 1"), "crowded"
    )


def _filter_matching_entries(
    entries: DataFrame, match: Column, columns: list[str]
) -> DataFrame:
    """Select `columns` from entries that match an entry with the same token, salting hot tokens to handle skew.

    Each entry probes its own salt bucket first and is replicated to the others only if it finds no match.
    That is rare in a cluster of similar lines, so the cluster is distributed without being copied to every bucket.
    """
    if (hot_tokens := _find_hot_tokens(entries)).isEmpty():
        return _probe(entries, entries, match).select(columns)
    unskewed = entries.join(hot_tokens, "token", "left_anti")
    bucket_match = (col("a.lane") == col("b.lane")) & match
    salted = entries.join(hot_tokens, "token").withColumn("lane", pmod("set", "lanes"))
    other_buckets = array_remove(sequence(lit(0), col("lanes") - 1), col("lane"))
    replicated = _probe(salted, salted, bucket_match, "left_anti").withColumn(
        "lane", explode(other_buckets)
    )
    salted_matches = _probe(salted, salted, bucket_match).union(
        _probe(replicated, salted, bucket_match)
    )
    return (
        _probe(unskewed, unskewed, match)
        .select(columns)
        .union(salted_matches.select(columns).distinct())
    )


def _prefix_entries(sets: DataFrame, *extra_columns: Column) -> DataFrame:
    # These columns are never null. Marking them non-nullable removes null checks from the join's inner loop.
    non_nullable = (coalesce(name, lit(0)).alias(name) for name in _SET_COLUMNS)
    return sets.select(
        *non_nullable, *extra_columns, posexplode("prefix").alias("position", "token")
    )


def _token_pair_entries(
    sets: DataFrame, hot_tokens: DataFrame, percent: int
) -> DataFrame:
    """Build join entries for `hot_tokens`. In short lines, each hot token is paired with each following token.

    The second token that similar lines share is at most one position past their prefixes. The single-token key
    is still needed to match longer lines, or when one shared word may meet the threshold.
    """
    size = col("size")
    position = col("position")
    token = col("token")
    extended = when(
        size <= SHORT_LINE_WORDS, array_compact(array_append("prefix", col("next")))
    )
    entries = _prefix_entries(sets, extended.otherwise(array()).alias("extended")).join(
        hot_tokens, "token", "left_semi"
    )

    def build_pair_key(second_token: Column, offset: Column) -> Column:
        return struct(
            (position + offset).alias("position"),
            F.hash(token, second_token).alias("token"),
        )

    pairs = transform(
        F.slice("extended", position + 2, SHORT_LINE_WORDS), build_pair_key
    )
    needs_single_token = (100 * size > percent * SHORT_LINE_WORDS) | (
        percent * size <= 100
    )
    join_keys = when(
        needs_single_token, concat(pairs, array(struct(position, token)))
    ).otherwise(pairs)
    return entries.select(*_SET_COLUMNS, inline(join_keys))


def _find_candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Find the prefix tokens on which each set joins another set and passes all filters."""
    a_size, b_size = _sizes()
    length_filter = 100 * least(a_size, b_size) >= percent * greatest(a_size, b_size)
    position_filter = _meets_threshold(
        least(a_size - col("a.position"), b_size - col("b.position")), percent
    )
    match = (
        _passes_bitmap_filter(percent)
        & (col("a.set") != col("b.set"))
        & length_filter
        & position_filter
    )
    entries = _prefix_entries(sets)
    columns = [*_SET_COLUMNS, "token"]
    if (
        hot_tokens := _find_hot_tokens(
            _prefix_entries(sets.sample(CROWD_SAMPLE, seed=0)), CROWD_SAMPLE
        )
    ).isEmpty():
        return _probe(entries, entries, match).select(columns)
    unskewed = entries.join(hot_tokens, "token", "left_anti")
    paired = _token_pair_entries(sets, hot_tokens, percent)
    return (
        _probe(unskewed, unskewed, match)
        .select(columns)
        .union(_filter_matching_entries(paired, match, columns))
    )


def _select_verification_tokens(candidates: DataFrame) -> DataFrame:
    """Select the `tokens` to verify each set on, keeping one token per distinct group of candidate sets."""
    fingerprint = struct(F.count("*"), F.min("set"), *map(bit_xor, _SET_COLUMNS)).alias(
        "company"
    )
    representatives = (
        candidates.groupBy("token")
        .agg(fingerprint)
        .groupBy("company")
        .agg(F.min("token").alias("token"))
    )
    deduplicated = join_lookup(
        candidates, representatives.select("token"), ["token"], "left_semi"
    )
    return deduplicated.groupBy(*_SET_COLUMNS).agg(collect_set("token").alias("tokens"))


def _verify_candidates(
    keyed: DataFrame, candidates: DataFrame, percent: int
) -> DataFrame:
    """Return the `place` of each candidate line that meets the Jaccard threshold with an earlier line."""
    candidates_by_doc = candidates.groupBy("place.document").agg(
        collect_list(struct("*")).alias("suspects")
    )

    def with_line(candidate: Column) -> Column:
        return candidate.withField("line", col("lines")[candidate.place.number])

    lines = materialize_table(
        keyed.join(candidates_by_doc.hint("shuffle_hash"), "document")
        .select("suspects", explode(array(split("text", "\n"))).alias("lines"))
        .select(inline(transform("suspects", with_line)))
        .select(*candidates.columns, _word_hashes(col("line")).alias("words")),
        "suspects",
    )
    entries = lines.withColumn("token", explode("tokens")).drop("tokens")
    is_earlier_candidate = _passes_bitmap_filter(percent) & (
        col("b.place") < col("a.place")
    )
    is_similar = _meets_threshold(
        F.size(array_intersect("a.words", "b.words")), percent
    )
    return _filter_matching_entries(
        entries, is_earlier_candidate & is_similar, ["place"]
    )


def _document_key() -> Column:
    """Build a key that sorts documents by id, nulls last, with a text hash as the tiebreaker for duplicate ids."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    return struct(doc_id.alias("id"), xxhash64("text").alias("text")).alias("document")


def _find_duplicate_positions(keyed: DataFrame, percent: int) -> DataFrame:
    """Return the `place` of every line that matches an earlier one. A position may appear more than once."""
    with _materialize_line_hashes(keyed) as hashed:
        lines = materialize_table(
            _build_line_signatures(hashed, percent), "lines", **_HASH_WRITE_OPTIONS
        ).filter(col("size") > 0)
    # Deduplicate identical sets with an aggregation, so only the first occurrence enters the similarity join.
    aggregations = [F.min("place").alias("place"), F.count("*").alias("copies")]
    aggregations += [first(name).alias(name) for name in ("prefix", "next")]
    sets = materialize_table(
        lines.groupBy(*_SET_COLUMNS).agg(*aggregations),
        "line-sets",
        **_HASH_WRITE_OPTIONS,
    )
    repeated_sets = sets.filter(col("copies") > 1).select(
        *_SET_COLUMNS, col("place").alias("first")
    )
    duplicates = (
        lines.join(repeated_sets.hint("shuffle_hash"), _SET_COLUMNS)
        .filter(col("place") != col("first"))
        .select("place")
    )

    candidates = materialize_table(
        _find_candidates(sets, percent), "candidates", **_HASH_WRITE_OPTIONS
    )
    candidate_lines = sets.select(*_SET_COLUMNS, "place").join(
        _select_verification_tokens(candidates).hint("shuffle_hash"), _SET_COLUMNS
    )
    return duplicates.union(_verify_candidates(keyed, candidate_lines, percent))


def remove_duplicate_lines(
    documents: DataFrame, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Remove each line whose set of words has a Jaccard similarity of at least `percent` with an earlier line.

    Lines are split on line feeds and ordered by `doc_id`, then by line number. An earlier line counts
    as a match even if it is itself removed. Words are split on spaces, tabs and carriage returns and
    compared without normalization. Blank lines are always kept.

    Every row is returned with its other columns, the updated `text`, and `lines_removed`, which replaces
    any existing column of that name. Null text stays null, and null ids sort last. Rows with the same id
    and text are treated as one document and get the same result; other rows sharing an id are ordered by
    text hash. Lines and texts may have any length. Empty input produces empty output.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    keyed = documents.select(
        _document_key(),
        "text",
        struct_except(documents, "text", "lines_removed").alias("row"),
    )
    duplicate_positions = _find_duplicate_positions(keyed.drop("row"), percent)
    removals = duplicate_positions.groupBy("place.document").agg(
        collect_set("place.number").alias("numbers")
    )
    removals = materialize_table(removals, "removals")

    def join_retained_lines(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), F.size(lines) - 1), "numbers")
        return array_join(transform(retained_indices, lambda index: lines[index]), "\n")

    text = when(col("numbers").isNull(), col("text")).otherwise(
        let(split("text", "\n"), join_retained_lines)
    )
    removed_count = zeroifnull(array_size("numbers"))
    return (
        keyed.join(removals.hint("shuffle_hash"), "document", "left")
        .withColumns({"text": text, "lines_removed": removed_count})
        .select("row.*", "text", "lines_removed")
    )
