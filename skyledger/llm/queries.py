"""Queries that run each corpus operator with its production settings on the tables in a data directory."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2, size

from skyledger.llm import packing, toxicity
from skyledger.llm.collocations import best_collocations, find_collocations
from skyledger.llm.columns import select_id_and_text
from skyledger.llm.exact_dedup import find_exact_duplicates
from skyledger.llm.html_extraction import train_main_text_model
from skyledger.llm.jaccard_join import similar_documents
from skyledger.llm.line_dedup import remove_duplicate_lines
from skyledger.llm.page_examples import generate_example_pages
from skyledger.llm.secret_examples import generate_example_findings
from skyledger.llm.secret_scan import scan_secrets, train_secret_forest
from skyledger.llm.sentence_pieces import encode_documents
from skyledger.llm.tables import read_table
from skyledger.llm.token_files import read_token_files, write_token_files
from skyledger.llm.tokenizing import tokenizer_file
from skyledger.llm.vector_search import build_index, search_index
from skyledger.scratch import new_scratch_path

PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
EXPORT_TOKENIZER = "byte_bpe_50k.json"
EXPORT_END_ID = 0
PIECE_MODEL = "piece_bpe_32k.model"
QUERY_EVERY, NEIGHBOURS = 20, 20
PHRASES_PER_LANGUAGE = 2000


def get_reference_sql(name: str) -> str:
    """Return the reference DuckDB SQL for the query `name`."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def fit_toxicity_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on 75% of `labels`, holding out the rest for evaluation."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~_is_held_out())
    return toxicity.train_toxicity_model(documents, labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, its prediction, and whether its label was held out from training."""
    documents = select_id_and_text(read_table(spark, data_dir, "documents"))
    scored = fit_toxicity_model(spark, documents, data_dir).score(documents)
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4,096-token sequences and return each chunk's position and token id checksum."""
    documents = read_table(spark, data_dir, "documents")
    chunks = packing.chunk_documents(
        documents, tokenizer_file(PACKING_TOKENIZER), PACKING_END_ID
    )
    chunks = chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_chunks(chunks, packing.compute_num_shards(documents))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and report the number removed from each document."""
    return remove_duplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    encoded = encode_documents(
        read_table(spark, data_dir, "documents"),
        tokenizer_file(PIECE_MODEL),
        verify=True,
    )
    return encoded.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", "round_trip"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every 20th embedding, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(embeddings),
        embeddings.filter(col("vec_id") % QUERY_EVERY == 0),
        NEIGHBOURS,
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a Jaccard threshold of 0.8."""
    return similar_documents(read_table(spark, data_dir, "documents"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the group's retained document, and a text hash for auditing."""
    documents = select_id_and_text(read_table(spark, data_dir, "documents")).withColumn(
        "text_sha256", sha2("text", 256)
    )
    return find_exact_duplicates(documents).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset, length and checksum."""
    path = new_scratch_path(spark, "tokens")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_token_files(documents, path, tokenizer_file(EXPORT_TOKENIZER), EXPORT_END_ID)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def redacted_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its secrets redacted, along with their locations."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return scan_secrets(
        documents, train_secret_forest(generate_example_findings(spark)), "source"
    ).drop("source")


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two to four words per language, with the counts used to score them."""
    return best_collocations(
        find_collocations(read_table(spark, data_dir, "documents")),
        PHRASES_PER_LANGUAGE,
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text, removing boilerplate such as menus, ads and comments."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return train_main_text_model(generate_example_pages(spark)).extract(pages)
