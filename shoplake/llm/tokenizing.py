"""SentencePiece encoding and decoding using shared-prefix Viterbi search, without a shuffle.

Each task pre-tokenizes a batch of texts into boundary-marked words, splitting wherever no vocabulary piece can span the
split. Only distinct words are segmented, in sorted order, and their ids are then gathered for all occurrences at once.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from shoplake.llm.batches import (
    to_binary_array,
    list_array,
    lengths_to_offsets,
    text_bytes,
    split_batches_by_bytes,
)
from shoplake.llm.corpus import unique_column_name
from shoplake.llm.piece_model import WORD_MARK, PieceModel, Segmenter

DEFAULT_MODEL = "piece_bpe_32k.model"

_SLICE_BYTES = 5 << 20


def load_model(path: str | Path | None = None) -> PieceModel:
    """Load a local model file, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory."""
    return PieceModel.load(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))


def encode(
    docs: DataFrame, model: PieceModel, *, text: str = "text", into: str = "ids"
) -> DataFrame:
    """Encode each full text into token ids matching the SentencePiece library, adding or replacing column ``into``.

    Null text yields null and empty text an empty array. Strings such as ``</s>`` are treated as ordinary text. As in
    the library, U+2581 is read as a space; with byte fallback and no normalisation, everything else round-trips.
    """

    @arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_Encoder(model).encode, _split_text_batches(batches))

    # Mark the UDF nondeterministic so texts are encoded once, however many downstream expressions use the ids.
    return docs.withColumn(into, encode_texts.asNondeterministic()(text))


def decode(
    docs: DataFrame, model: PieceModel, *, ids: str = "ids", into: str = "text"
) -> DataFrame:
    """Decode each array of token ids into text, adding or replacing column ``into``.

    A null array decodes to null. Control ids produce no text, null or out-of-vocabulary ids decode as the unknown
    piece, and invalid UTF-8 bytes become U+FFFD.
    """

    @arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_Decoder(model).decode, batches)

    return docs.withColumn(into, decode_ids(ids))


def encode_verified(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``ids`` as in :func:`encode`, plus a ``round_trip`` flag for whether :func:`decode` reproduces ``text``.

    Both steps run in one Python worker to avoid serialising the ids to the JVM and back.
    """

    @arrow_udf("ids array<int>, round_trip boolean")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(model)
        decoder = _Decoder(model)
        for texts in _split_text_batches(batches):
            ids = encoder.encode(texts)
            round_trip_ok = pc.equal(decoder.decode(ids), texts).fill_null(True)
            yield pa.StructArray.from_arrays(
                [ids, round_trip_ok], ["ids", "round_trip"]
            )

    result_col = unique_column_name(docs, "both")
    encoded = docs.withColumn(
        result_col, encode_and_decode.asNondeterministic()("text")
    )
    return encoded.withColumns(
        {name: col(result_col)[name] for name in ("ids", "round_trip")}
    ).drop(result_col)


def _split_text_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    record_batches = (pa.record_batch({"text": texts}) for texts in batches)
    return (
        batch["text"] for batch in split_batches_by_bytes(record_batches, _SLICE_BYTES)
    )


class _Decoder:
    def __init__(self, model: PieceModel):
        self._surfaces = pa.array(model.surfaces, pa.binary())
        self._unknown_id = model.unknown_id
        self._drops_space = np.zeros(len(model.surfaces), bool)
        self._drops_space[
            [token_id for piece, token_id in model.ids.items() if piece.startswith(" ")]
        ] = model.adds_space

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        data, offsets = text_bytes(self._surfaces.take(ids))
        bounds = offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        first_nonempty = np.searchsorted(offsets, bounds[:-1], side="right") - 1
        starts = bounds[:-1] + np.append(self._drops_space[ids], False)[first_nonempty]
        texts = [
            str(data[start:end], "utf-8", "replace")
            for start, end in zip(starts, bounds[1:])
        ]
        return pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)


class _Encoder:
    def __init__(self, model: PieceModel):
        self._model = model
        self._segmenter = Segmenter(model.scores, model.is_bpe)
        self._normaliser = model.normaliser and sentencepiece.SentencePieceProcessor(
            model_proto=model.normaliser
        )
        # Allow a split between two bytes unless they belong to the same character or are adjacent in any piece.
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        data = np.frombuffer(
            b"\xff".join(piece.encode() for piece in model.ids), np.uint8
        )
        self._may_cut[data[:-1], data[1:]] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = text_bytes(self._marked(texts))
        is_word_start = np.ones(len(data) + 1, bool)
        is_word_start[1:-1] = self._may_cut[data[:-1], data[1:]]
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = to_binary_array(data, word_offsets).dictionary_encode()

        order = pc.sort_indices(words.dictionary).to_numpy()
        encoded_distinct = self._ids_of(
            words.dictionary.take(order).cast(pa.string()).to_pylist()
        )
        encoded_words = encoded_distinct.take(
            pa.array(np.argsort(order), pa.int32()).take(words.indices)
        )
        first_word_idx = np.searchsorted(word_offsets, text_offsets)
        ids = encoded_words.values.to_numpy()
        offsets = encoded_words.offsets.to_numpy()[first_word_idx]
        if not self._model.byte_ids:
            ids, offsets = self._with_unknowns_joined(ids, offsets)
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids, mask=texts.is_null()
        )

    def _marked(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string()).fill_null("")
        if self._normaliser:
            texts = pa.array(
                [self._normaliser.normalize(text) for text in texts.to_pylist()],
                pa.string(),
            )
        elif self._model.adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        return pc.replace_substring(texts, WORD_MARK, " ")

    def _ids_of(self, sorted_words: list[str]) -> pa.ListArray:
        piece_to_id = self._model.ids
        byte_ids = self._model.byte_ids
        ids, offsets = [], [0]
        for pieces in self._segmenter.segment(sorted_words):
            for piece in pieces:
                if piece in piece_to_id:
                    ids.append(piece_to_id[piece])
                else:
                    ids += (
                        [byte_ids[byte] for byte in piece.encode()]
                        if byte_ids
                        else [self._model.unknown_id]
                    )
            offsets.append(len(ids))
        return list_array(offsets, np.array(ids, np.int32))

    def _with_unknowns_joined(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse consecutive unknown tokens within each text into one, for models without byte fallback."""
        is_unknown = ids == self._model.unknown_id
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = ~(is_unknown[1:] & is_unknown[:-1])
        keep_mask[offsets] = True
        return ids[keep_mask[:-1]], lengths_to_offsets(keep_mask)[offsets]
