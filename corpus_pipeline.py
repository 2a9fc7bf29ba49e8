"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last return the columns of `documents`.
Those stages pass through extra columns, regardless of name, and preserve nulls in any column.
Texts are never truncated, and an empty input table produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, crc32

from skyledger.llm import queries
from skyledger.llm.columns import columns_except, struct_except
from skyledger.llm.jaccard_join import remove_near_duplicates
from skyledger.llm.line_dedup import remove_duplicate_lines
from skyledger.llm.packing import pack_documents
from skyledger.llm.secret_examples import generate_example_findings
from skyledger.llm.secret_scan import scan_secrets, train_secret_forest
from skyledger.llm.tables import read_table, materialize_stage
from skyledger.llm.tokenizing import tokenizer_file


def _stash_columns(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select `text` and `required_columns`, and nest all columns except `text` in `rest` to avoid name collisions."""
    return docs.select(
        "text", *required_columns, struct_except(docs, "text").alias("rest")
    )


def _restore_columns(transformed: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the columns of `docs`, using the transformed text and recomputing `n_chars`."""
    n_chars = char_length("text").cast("long")
    return (
        transformed.select("text", "rest.*")
        .withColumn("n_chars", n_chars)
        .select(columns_except(docs))
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on `labels`. Null and empty texts are also scored."""
    return queries.fit_toxicity_model(spark, docs, sf_dir).remove_toxic(docs)


def drop_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence. Drop a document only if this leaves it blank.

    Texts that were already null or blank are kept, as are both copies of a duplicated row.
    """
    cleaned = remove_duplicate_lines(_stash_columns(docs, "doc_id"))
    return _restore_columns(
        cleaned.filter((col("lines_removed") == 0) | col("text").rlike(r"\S")), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Null and blank texts are not clustered."""
    return remove_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker. No rows are dropped, and null texts stay null."""
    forest = train_secret_forest(generate_example_findings(spark))
    return _restore_columns(
        scan_secrets(_stash_columns(docs, "source"), forest, "source"), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and sequence position. A null text yields only the end token."""
    packed = pack_documents(
        docs, tokenizer_file(queries.PACKING_TOKENIZER), queries.PACKING_END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_duplicate_lines),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet in the shared directory.

    Once a stage's output is written, its intermediate tables and the previous output are deleted, leaving only the last.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream_stages, (name, stage) = stages
        return materialize_stage(
            spark, lambda: stage(spark, run_stages(upstream_stages), sf_dir), name
        )

    return run_stages(STAGES)
