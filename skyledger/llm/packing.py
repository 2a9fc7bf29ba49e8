"""Pack tokenized documents into training sequences using bounded-space best-fit bin packing.

`chunk_documents` splits documents into chunks, `pack_chunks` assigns each a sequence and offset, and
`assemble_sequences` concatenates their token ids. Ids are serialized as 4-byte little-endian integers.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from skyledger.llm.batches import (
    Batches,
    binary_array,
    lengths_to_offsets,
    map_batches,
    positions_within_runs,
    slice_text_batches,
)
from skyledger.llm.columns import select_id_and_text, struct_except
from skyledger.llm.tokenizing import tokenize_texts

SEQUENCE_LENGTH = 4096
MAX_OPEN_BINS = 4096
# Each shard leaves about one partially filled sequence out of several thousand.
DOCUMENTS_PER_SHARD = 8192
_SHARD_SHIFT = 32


class BestFitPacker:
    """Online best-fit bin packing with at most `open_bins` bins open (Csirik and Johnson, Algorithmica 2001).

    A bitmask has bit `n` set while any open bin has remaining capacity `n`. The best fit for an item is
    the lowest set bit at or above its length, and the fullest bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, open_bins: int):
        self._capacity = capacity
        self._open_bins = open_bins
        self._bins_by_room: dict[int, list[int]] = defaultdict(list)
        self._rooms = self._open = self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset within it."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens cannot go into a sequence of {self._capacity}"
            )
        if self._rooms >> length:
            bin_id, free_space = self._take_tightest(length)
        else:
            bin_id, free_space = self._opened, self._capacity
            self._opened += 1
        if free_space > length:
            if self._open == self._open_bins:
                self._take_tightest(1)
            self._bins_by_room[free_space - length].append(bin_id)
            self._rooms |= 1 << (free_space - length)
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take_tightest(self, length: int) -> tuple[int, int]:
        fit_mask = self._rooms >> length
        free_space = length + (fit_mask & -fit_mask).bit_length() - 1
        bins = self._bins_by_room[free_space]
        if len(bins) == 1:
            self._rooms ^= 1 << free_space
        self._open -= 1
        return bins.pop(), free_space


def chunk_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and split only documents longer than `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document), `length`
    and `ids`. Null or empty text yields one chunk containing only `eos_id`. Rows with a null or duplicate
    `doc_id` are included. Other columns are ignored. Executors load the tokenizer from `tokenizer_path`.
    """

    def chunk_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            token_ids, offsets = tokenize_texts(batch["text"], tokenizer_path, eos_id)
            doc_lengths = np.diff(offsets)
            chunk_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_indices = positions_within_runs(chunk_counts)
            chunk_lengths = np.minimum(
                doc_lengths[doc_indices] - chunk_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": chunk_lengths,
                    "ids": binary_array(token_ids, lengths_to_offsets(chunk_lengths)),
                }
            )

    return map_batches(
        select_id_and_text(documents),
        chunk_batches,
        "doc_id LONG, piece INT, start LONG, length LONG, ids BINARY",
    )


def compute_num_shards(documents: DataFrame) -> int:
    """Return the number of shards to use when packing these documents."""
    return max(1, math.ceil(documents.count() / DOCUMENTS_PER_SHARD))


def pack_chunks(
    chunks: DataFrame,
    lots: int,
    capacity: int = SEQUENCE_LENGTH,
    open_bins: int = MAX_OPEN_BINS,
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows that have a `length`, replacing any existing columns of those names.

    Chunks are hash-partitioned into `lots` shards, each packed independently, longest chunk first. The
    result depends only on the input rows, so task retries produce the same assignments. A length
    that is null or outside 1 to `capacity` raises an error.
    """
    chunks = chunks.drop("sequence_id", "offset")
    schema = (
        StructType(list(chunks.schema)).add("sequence_id", "long").add("offset", "long")
    )

    def pack_partition(batches: Batches) -> Batches:
        current_shard, packer = None, None
        for batch in batches:
            rows = pa.RecordBatch.from_struct_array(batch["row"])
            sequence_ids, offsets = [], []
            for shard, length in zip(
                batch["lot"].to_pylist(),
                rows["length"].fill_null(0).to_pylist(),
                strict=True,
            ):
                if shard != current_shard:
                    current_shard = shard
                    packer = BestFitPacker(capacity, open_bins)
                bin_id, offset = packer.place(length)
                sequence_ids.append(shard << _SHARD_SHIFT | bin_id)
                offsets.append(offset)
            assignments = [
                pa.array(sequence_ids, pa.int64()),
                pa.array(offsets, pa.int64()),
            ]
            yield pa.record_batch([*rows.columns, *assignments], names=schema.names)

    sharded = (
        chunks.select(struct_except(chunks).alias("row"))
        .withColumn("draw", xxhash64("row"))
        .withColumn("lot", pmod("draw", lit(lots)))
        .repartition(lots, "lot")
        .sortWithinPartitions("lot", desc("row.length"), "draw")
    )
    return map_batches(sharded, pack_partition, schema)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = SEQUENCE_LENGTH,
    open_bins: int = MAX_OPEN_BINS,
) -> DataFrame:
    """Split documents with `chunk_documents` and pack them with `pack_chunks`. Empty input produces empty output."""
    chunks = chunk_documents(documents, tokenizer_path, eos_id, capacity)
    return pack_chunks(chunks, compute_num_shards(documents), capacity, open_bins)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, plus its chunks' `doc_ids` and `offsets` for the attention mask."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
