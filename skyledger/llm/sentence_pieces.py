"""SentencePiece encoding and decoding. The library is only used to read the model; see `viterbi` for segmentation."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from skyledger.llm.batches import (
    Batches,
    binary_array,
    lengths_to_offsets,
    list_array,
    map_batches,
    slice_text_batches,
    utf8_bytes,
)
from skyledger.llm.columns import select_id_and_text
from skyledger.llm.tokenizing import CachedWordEncoder
from skyledger.llm.viterbi import UNKNOWN, Segmenter, code_points

SPACE_MARK = "▁"
_SLICE_BYTES = 4 << 20


class PieceModel:
    """A lossless unigram or BPE model. Requires byte fallback and no normalization other than a leading space."""

    def __init__(self, path: str):
        processor = SentencePieceProcessor(model_file=path)
        vocab_ids = range(processor.vocab_size())
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        probe = " Ａ  ﬁ\n"
        if processor.unk_id() in self._byte_ids or processor.normalize(
            probe
        ) != f" {probe}".replace(" ", SPACE_MARK):
            raise ValueError(f"{path} rewrites its input or has no byte fallback")

        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        regular_ids = (
            piece_id
            for piece_id in vocab_ids
            if not any(check(piece_id) for check in special_checks)
        )
        piece_to_id = {
            processor.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in regular_ids
        }
        scores = np.array(
            [processor.get_score(piece_id) for piece_id in vocab_ids], np.float32
        )
        # Infer the model type from the scores: BPE merge ranks are integers, unigram log probabilities are not.
        self._segmenter = Segmenter(
            piece_to_id, scores, by_merges=bool(np.all(scores == np.round(scores)))
        )

        id_to_bytes = {
            piece_id: piece.encode() for piece, piece_id in piece_to_id.items()
        }
        id_to_bytes |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self._byte_ids.tolist())
        }
        self._spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in vocab_ids], pa.binary()
        )
        # It is safe to split at a character boundary if no piece contains the byte pair that spans it.
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        for piece_bytes in id_to_bytes.values():
            self._may_cut[list(piece_bytes[:-1]), list(piece_bytes[1:])] = False
        self._encoder = CachedWordEncoder(self._word_starts, self._encode_words)

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        starts = np.zeros(len(data), bool)
        starts[1:] = self._may_cut.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
        return starts

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        characters = code_points(utf8_bytes(words)[0].tobytes().decode())
        lengths = pc.utf8_length(words).to_numpy()
        pieces, ends = self._segmenter.segment(characters, lengths)
        unknown = characters[ends[pieces == UNKNOWN]]
        counts = np.ones(len(pieces), np.int64)
        counts[pieces == UNKNOWN] = 1 + np.searchsorted([0x7F, 0x7FF, 0xFFFF], unknown)
        ids = np.repeat(pieces, counts)
        ids[ids == UNKNOWN] = self._byte_ids[
            np.frombuffer(unknown.tobytes().decode("utf-32-le").encode(), np.uint8)
        ]
        return list_array(
            ids,
            lengths_to_offsets(counts)[
                np.searchsorted(ends, lengths_to_offsets(lengths))
            ],
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. An empty text produces an empty list."""
        texts = texts.cast(pa.string())
        prefixed_texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
        )
        return list_array(*self._encoder.encode(prefixed_texts))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, skipping control ids and replacing invalid UTF-8 with U+FFFD."""
        data, offsets = utf8_bytes(self._spellings.take(ids.flatten()).fill_null(b""))
        texts = binary_array(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )
        return pa.array(
            [
                text.removeprefix(b" ").decode(errors="replace")
                for text in texts.to_pylist()
            ],
            pa.string(),
        )


@lru_cache(maxsize=1)
def load_model(path: str) -> PieceModel:
    """Load a `.model` file, caching the result per process."""
    return PieceModel(path)


def encode_documents(
    documents: DataFrame, model_path: str, verify: bool = False
) -> DataFrame:
    """Return `doc_id` and the token `ids` of each full `text`, without a shuffle.

    Executors read the model from `model_path`. The ids match the SentencePiece library's, except that
    a literal U+2581 is preserved through byte fallback, whereas the library converts it to a space.
    `verify` adds a `round_trip` column indicating whether the ids decode back to the text.

    A null or empty text has no ids. Rows with a null or duplicate `doc_id` are kept, other columns are
    ignored, and empty input produces empty output. Text with no split points takes a few seconds per megabyte.
    """

    def encode_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            model = load_model(model_path)
            result = {"doc_id": batch["doc_id"], "ids": model.encode(batch["text"])}
            if verify:
                result["round_trip"] = pc.equal(
                    model.decode(result["ids"]), batch["text"]
                )
            yield pa.record_batch(result)

    schema = "doc_id LONG, ids ARRAY<INT>" + (", round_trip BOOLEAN" if verify else "")
    return map_batches(select_id_and_text(documents), encode_batches, schema)


def decode_documents(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Return `doc_id` and the `text` decoded from `ids`. Nulls decode as empty; out-of-vocabulary ids fail the job."""

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": load_model(model_path).decode(batch["ids"]),
                }
            )

    df = encoded_df.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("ids").cast("array<int>").alias("ids"),
    )
    return map_batches(df, decode_batches, "doc_id LONG, text STRING")
