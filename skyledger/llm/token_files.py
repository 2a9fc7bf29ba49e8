"""Entropy-coded storage format for a tokenized corpus, sorted by ascending `doc_id`.

`PATH/segments` has one record per segment, a sequence of whole documents totalling a few million tokens:

    shard, shard_start           the `doc_id` range partition, and the segment's token offset within it
    first_doc_id, last_doc_id    min/max ids, used for file skipping on read
    n_tokens, doc_ids, lengths   the index that locates each document in the segment
    symbols, frequencies         the frequency table shared by the segment's blocks
    states, word_starts          a decoder checkpoint for each block
    checksums, words             the CRC-32 of each block's token ids, and the encoded ids; see `rans`

`PATH/shards` stores each shard's global token offset. It is written last, so a corpus without it is
incomplete. Segments are stored as uncompressed Parquet, which Spark can commit on any file system.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skyledger.llm import rans
from skyledger.llm.batches import (
    Batches,
    binary_array,
    lengths_to_offsets,
    list_array,
    map_batches,
    slice_text_batches,
)
from skyledger.llm.columns import select_id_and_text
from skyledger.llm.tokenizing import tokenize_texts

SEGMENT_TEXT_BYTES = 8 << 20
SEGMENTS_PER_FILE = 16
_SEGMENTS_SCHEMA = (
    "shard INT, shard_start LONG, first_doc_id LONG, last_doc_id LONG, n_tokens LONG, "
    "doc_ids ARRAY<LONG>, lengths ARRAY<LONG>, "
    + ", ".join(f"{field} BINARY" for field in rans.EncodedTokens._fields)
)
_SHARDS_SCHEMA = "shard INT, tokens_before LONG"


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    segment_text_bytes: int = SEGMENT_TEXT_BYTES,
) -> None:
    """Tokenize each `text`, append `eos_id`, and write the token ids to the new directory `path`.

    A null or empty text produces only `eos_id`. Every row is written, sorted by `doc_id` (nulls first)
    and then by `text`. Other columns are ignored, and empty input produces an empty corpus.
    Executors read the tokenizer from `tokenizer_path`.
    """

    def encode_segments(batches: Batches) -> Batches:
        tokens_written = 0
        for batch in slice_text_batches(batches, segment_text_bytes):
            ids, offsets = tokenize_texts(batch["text"], tokenizer_path, eos_id)
            metadata = {
                "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "shard_start": [tokens_written],
                "first_doc_id": [pc.min(batch["doc_id"])],
                "last_doc_id": [pc.max(batch["doc_id"])],
                "n_tokens": [len(ids)],
                "doc_ids": list_array(batch["doc_id"], [0, len(batch)]),
                "lengths": list_array(np.diff(offsets), [0, len(batch)]),
            }
            yield pa.record_batch(
                metadata
                | {name: [value] for name, value in rans.encode(ids).to_bytes().items()}
            )
            tokens_written += len(ids)

    sorted_df = (
        select_id_and_text(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    segments_df = map_batches(sorted_df, encode_segments, _SEGMENTS_SCHEMA)
    segments_df.write.options(
        compression="none", maxRecordsPerFile=SEGMENTS_PER_FILE
    ).parquet(f"{path}/segments")

    # The unpartitioned window is safe because its input has only one row per write task above.
    totals_df = (
        _read_segments(documents.sparkSession, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    shard_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    totals_df.select("shard", shard_offset.alias("tokens_before")).write.parquet(
        f"{path}/shards"
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{path}/segments")


def _decode_segment(
    segment: dict, shard_offset: int, id_range: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    doc_ids = pa.array(segment["doc_ids"], pa.int64())
    offsets = lengths_to_offsets(segment["lengths"])
    if id_range:
        non_null_ids = doc_ids.drop_null().to_numpy()
        start = doc_ids.null_count + np.searchsorted(non_null_ids, id_range[0], "left")
        end = doc_ids.null_count + np.searchsorted(non_null_ids, id_range[1], "right")
        doc_ids = doc_ids[start:end]
        offsets = offsets[start : end + 1]
    if len(doc_ids):
        ids = rans.decode(
            rans.EncodedTokens.from_bytes(segment),
            segment["n_tokens"],
            offsets[0],
            offsets[-1],
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": shard_offset + segment["shard_start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": binary_array(ids, offsets - offsets[0]),
            }
        )


def read_token_files(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Decode a corpus to `doc_id`, `start` (global token offset), `n_tokens` and `ids`, without a shuffle.

    `ids` is a binary column of little-endian 32-bit token ids. If `id_range` (inclusive) is given, only
    the blocks containing those documents are decoded. A corrupt block fails the job.
    """
    shard_offsets = dict(
        spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards").collect()
    )
    segments_df = _read_segments(spark, path)
    if id_range:
        segments_df = segments_df.filter(
            (col("last_doc_id") >= id_range[0]) & (col("first_doc_id") <= id_range[1])
        )

    def decode_segments(batches: Batches) -> Batches:
        for batch in batches:
            for index in range(len(batch)):
                (segment,) = batch.slice(index, 1).to_pylist()
                yield from _decode_segment(
                    segment, shard_offsets[segment["shard"]], id_range
                )

    return map_batches(
        segments_df,
        decode_segments,
        "doc_id LONG, start LONG, n_tokens LONG, ids BINARY",
    )
