"""Collocation extraction: score frequent phrases by their minimum Dice coefficient over all two-way splits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat_ws,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from skyledger.llm.phrase_graph import build_phrase_graph
from skyledger.operators.rows import join_lookup

MAX_PHRASE_WORDS = 4
MIN_COUNT = 30
# A phrase is a fragment if a single longer phrase accounts for at least this percentage of its occurrences.
FRAGMENT_PERCENT = 80
MAX_SCORE = 1_000_000
_TOP_K_BUCKETS = 1024


def _widen_count(col_name: str) -> Column:
    """Cast a count column to decimal to avoid overflow in multiplication."""
    return col(col_name).cast("decimal(20, 0)")


def _find_weakest_splits(candidates_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    split_pos = col("cut")
    splits_df = candidates_df.withColumn(
        "cut", explode(sequence(lit(1), size("words") - 1))
    ).withColumns(
        {
            "first": F.slice("words", 1, split_pos),
            "rest": F.slice("words", split_pos + 1, size("words")),
        }
    )
    score = call_function(
        "div",
        _widen_count("a") * (2 * MAX_SCORE),
        _widen_count("l") + _widen_count("r"),
    ).alias("score")
    return (
        splits_df.join(counts_df.toDF("lang", "first", "l"), ["lang", "first"])
        .join(counts_df.toDF("lang", "rest", "r"), ["lang", "rest"])
        .groupBy("lang", "words", "a")
        .agg(F.min(struct(score, "cut", "l", "r")).alias("weakest"))
        .select("lang", "words", "a", "weakest.*")
    )


def _drop_fragments(candidates_df: DataFrame, fragment_percent: int) -> DataFrame:
    """Drop phrases for which a single longer phrase accounts for at least `fragment_percent` of occurrences.

    A phrase is never more frequent than its subphrases, so checking one-word extensions on each side is enough.
    """
    subphrase_len = size("words") - 1
    subphrases = explode(
        array(F.slice("words", 1, subphrase_len), F.slice("words", 2, subphrase_len))
    ).alias("words")
    by_subphrase = (
        candidates_df.filter(subphrase_len > 1)
        .select("lang", subphrases, "a")
        .groupBy("lang", "words")
    )
    joined_df = candidates_df.join(
        by_subphrase.agg(F.max("a").alias("longer")), ["lang", "words"], "left"
    )
    return joined_df.filter(
        col("longer").isNull()
        | (_widen_count("longer") * 100 < _widen_count("a") * fragment_percent)
    ).drop("longer")


def score_phrases(
    counts_df: DataFrame, fragment_percent: int = FRAGMENT_PERCENT
) -> DataFrame:
    """Score the multi-word phrases in the output of `PhraseGraph.counts`; see `find_collocations`."""
    counts_df = counts_df.select("lang", "words", "count")
    candidates_df = counts_df.filter(size("words") > 1).withColumnRenamed("count", "a")
    totals_df = (
        counts_df.filter(size("words") == 0)
        .groupBy("lang")
        .agg(F.sum("count").alias("n"))
    )
    scored_df = join_lookup(
        _find_weakest_splits(
            _drop_fragments(candidates_df, fragment_percent), counts_df
        ),
        totals_df,
        ["lang"],
    )
    return scored_df.select(
        "lang", concat_ws(" ", "words").alias("phrase"), "a", "l", "r", "n", "score"
    )


def find_collocations(
    documents_df: DataFrame,
    max_words: int = MAX_PHRASE_WORDS,
    min_count: int = MIN_COUNT,
    fragment_percent: int = FRAGMENT_PERCENT,
) -> DataFrame:
    """Find each `phrase` of 2 to `max_words` words with at least `min_count` occurrences per `lang`.

    Fragments of longer phrases are excluded. `a` is the phrase count, `n` is the language's total word count,
    and `l` and `r` are the counts of the left and right parts of a split. `score` is 2a / (l + r) in integer
    millionths for the lowest-scoring split, with ties broken by the earliest split.

    A null text is treated as empty and a null language as `und`. Duplicate rows are all counted, other columns
    are ignored, and texts are never truncated. Empty input produces empty output.
    """
    return score_phrases(
        build_phrase_graph(documents_df, max_words, min_count).counts(),
        fragment_percent,
    )


def best_collocations(scored_df: DataFrame, top_k: int) -> DataFrame:
    """Return the `top_k` phrases per language with a 1-based `rank`, ordered by score, count, then phrase bytes.

    A partial top-k runs within hash buckets first, so no single task sorts all of a language's phrases.
    """

    def take_top_k(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            desc("score"), desc("a"), "phrase"
        )
        return df.withColumn("rank", row_number().over(window).cast("long")).filter(
            col("rank") <= top_k
        )

    bucket_top_df = take_top_k(
        scored_df, "lang", pmod(xxhash64("phrase"), lit(_TOP_K_BUCKETS))
    )
    return take_top_k(bucket_top_df, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )
