"""Encode documents as SentencePiece ids and decode them back to text.

Both directions run in a single pass without a shuffle; segmentation is implemented in ``viterbi``.
The ids match the SentencePiece library, except for U+2581 in unnormalised text: SentencePiece
treats it as a space, while this module treats it as an out-of-vocabulary character.

A model with byte fallback and no normalisation round-trips every text exactly. Other models lose
information through normalisation, or collapse each run of out-of-vocabulary characters into one
unknown id.

Models must be unigram or BPE models that mark the starts of words and have no user-defined or
unused pieces.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.batches import (
    to_binary_array,
    decode_code_points,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    mark_run_starts,
    is_utf8_start_byte,
    iter_text_blocks,
)
from tallyhouse.llm.corpus import doc_id, sanitized_text
from tallyhouse.llm.piece_model import (
    BPE,
    BYTE,
    SPACE_SYMBOL,
    UNIGRAM,
    UNKNOWN,
    UNUSED,
    USER_DEFINED,
    PieceModel,
)
from tallyhouse.llm.viterbi import NO_PIECE, StreamingViterbi

# Encoding uses roughly 50 times the block size in memory.
ENCODING_BLOCK_BYTES = 1 << 20


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if the ids decode back to the text. Null or empty text produces no ids,
    and malformed UTF-8 is read as U+FFFD. Texts are never truncated. Null document ids and
    duplicate rows pass through, and empty input produces empty output.
    """
    unsupported = model.algorithm not in (UNIGRAM, BPE) or {USER_DEFINED, UNUSED} & {
        *model.kinds
    }
    if unsupported or model.marks_word_ends:
        raise ValueError(
            "give a unigram or BPE model with plain pieces that mark word starts"
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(model)
        decoder = _Decoder(model)
        for block in iter_text_blocks(batches, ENCODING_BLOCK_BYTES):
            ids = encoder(block["text"])
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "ids": ids,
                    "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
                    "round_trip": pc.equal(decoder(ids), block["text"]),
                }
            )

    return docs.select(
        doc_id(), sanitized_text().cast("binary").alias("text")
    ).mapInArrow(
        encode_batches, "doc_id long, ids array<int>, n_tokens long, round_trip boolean"
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    A null list decodes to an empty string and control ids are skipped. Null or out-of-range ids
    decode as the unknown piece, and invalid UTF-8 bytes as U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _Decoder(model)
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": decoder(batch["ids"])}
            )

    decoded = encoded.select(doc_id(), "ids").mapInArrow(
        decode_batches, "doc_id long, text binary"
    )
    return decoded.withColumn("text", sanitized_text())


class _Encoder:
    """Encodes texts as lists of token ids.

    All Viterbi paths converge between two bytes that are never adjacent within a piece. Texts are
    split at these boundaries, and each distinct segment in a block is encoded only once.
    """

    def __init__(self, model: PieceModel) -> None:
        self._search = StreamingViterbi(model)
        self._normalizer = model.normalizer and SentencePieceProcessor(
            model_proto=model.normalizer
        )
        # A normaliser adds the leading space itself.
        self._adds_space = model.adds_space and not model.normalizer
        self._has_bytes = BYTE in model.kinds
        self._byte_ids = np.zeros(256, np.int32)
        for piece_id, (piece, kind) in enumerate(
            zip(model.pieces, model.kinds, strict=True)
        ):
            if kind == BYTE:
                self._byte_ids[int(piece[1:-1], 16)] = piece_id
        # 0xFF never occurs in valid UTF-8, so it is a safe delimiter between pieces.
        vocab_bytes = np.frombuffer(
            b"\xff".join(map(str.encode, model.text_ids())), np.uint8
        )
        self._separates = np.tile(is_utf8_start_byte(np.arange(256)), 256)
        self._separates[_byte_pairs(vocab_bytes)] = False

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(self._normalized(texts))
        if self._adds_space:
            is_nonempty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
            offsets = offsets + lengths_to_offsets(is_nonempty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separates.take(_byte_pairs(data))
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._encode_each(segments.dictionary).take(segments.indices)
        ids, offsets = (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )
        if not self._has_bytes:
            keep_mask = (ids != self._search.unknown) | mark_run_starts(
                ids, lengths_to_parent_indices(np.diff(offsets))
            )
            ids = ids[keep_mask]
            offsets = lengths_to_offsets(keep_mask)[offsets]
        return to_list_array(ids, offsets)

    def _normalized(self, texts: pa.Array) -> pa.Array:
        if self._normalizer is None:
            return texts
        normalized = [
            self._normalizer.normalize(text.decode()) for text in texts.to_pylist()
        ]
        return pc.replace_substring(
            pa.array(normalized, pa.string()), SPACE_SYMBOL, " "
        )

    def _encode_each(self, segments: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(segments)
        is_start_byte = is_utf8_start_byte(data)
        ids = self._search.segment(*decode_code_points(segments))[
            np.cumsum(is_start_byte) - 1
        ]
        is_byte_fallback = (ids == self._search.unknown) & self._has_bytes
        ids[is_byte_fallback] = self._byte_ids[data[is_byte_fallback]]
        keep_mask = is_byte_fallback | (is_start_byte & (ids != NO_PIECE))
        return to_list_array(ids[keep_mask], lengths_to_offsets(keep_mask)[offsets])


class _Decoder:
    """Decodes lists of token ids into text bytes."""

    def __init__(self, model: PieceModel) -> None:
        self._surfaces = pa.array(model.surfaces(), pa.binary())
        self._unknown = model.kinds.index(UNKNOWN)
        self._adds_space = model.adds_space

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown
        )
        data, offsets = flatten_bytes(self._surfaces.take(valid_ids))
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        texts = to_binary_array(data, offsets[lengths_to_offsets(lengths)])
        if not self._adds_space:
            return texts
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_slice(texts, 1, len(data)), texts
        )


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]
