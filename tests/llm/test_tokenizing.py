"""Tests that encoding matches SentencePiece and decoding restores the text. The vocabularies are synthetic."""

import os
import random
from itertools import product
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from shoplake.llm.piece_model import Segmenter
from shoplake.llm.queries import document_tokens
from shoplake.llm.tokenizing import (
    DEFAULT_MODEL,
    decode,
    encode,
    encode_verified,
    load_model,
)
from tests.llm.support import (
    edge_case_documents,
    read_corpus_table,
    table,
    with_clashing_columns,
)

FRAGMENTS = [
    *"  aeht.\n\r\t",
    "the",
    "    ",
    "ing",
    "é",
    "é",
    "ﬁ",
    "梦",
    "𐍈",
    "🙂",
    "\x00",
]
FRAGMENTS += ["</s>", "<0x41>", "====", ");"]


def load_reference_tokenizer() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


def toy_scores(rng: random.Random, alphabet: str) -> dict[str, float]:
    ngrams = [
        "".join(piece)
        for length in (2, 3, 4)
        for piece in product(alphabet, repeat=length)
    ]
    return {
        piece: -float(rng.randrange(1, 12))
        for piece in (*alphabet, *rng.sample(ngrams, len(ngrams) // 2))
    }


def test_sample_corpus_matches_sentencepiece_and_round_trips(spark, zones):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in read_corpus_table(zones["sample"], "documents")
    }
    expected = {
        doc_id: (ids, len(ids), True)
        for doc_id, ids in zip(
            texts, load_reference_tokenizer().encode(list(texts.values()))
        )
    }
    assert {
        row.doc_id: row[1:] for row in document_tokens(spark, zones["sample"]).collect()
    } == expected


def test_edge_case_texts_match_sentencepiece_and_round_trip(spark):
    rng = random.Random(1)
    model = load_model()
    processor = load_reference_tokenizer()
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(1_000)
    ] + [" " * 999, "a▁b ▁"]
    docs = with_clashing_columns(
        table(spark, "documents", [*edge_case_documents(), *enumerate(texts)])
    )
    rows = decode(
        encode(docs, model, into="key"), model, ids="key", into="size"
    ).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert row.key == (None if row.text is None else processor.encode(row.text))
        assert row.size == (row.text and row.text.replace("▁", " "))


@pytest.mark.parametrize("kind", ["UNIGRAM", "BPE"])
def test_models_with_tied_scores_normalisation_and_no_byte_fallback(
    spark, tmp_path, kind
):
    rng, proto = random.Random(kind), ModelProto()
    proto.trainer_spec.model_type = TrainerSpec.ModelType.Value(kind)
    proto.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for piece, score in toy_scores(rng, "ab▁").items():
        proto.pieces.add(piece=piece, score=score)
    (tmp_path / "toy.model").write_bytes(proto.SerializeToString())
    model = load_model(tmp_path / "toy.model")
    processor = SentencePieceProcessor(model_proto=proto.SerializeToString())

    texts = [
        "".join(rng.choices("aaaabbbb  ?é", k=rng.randrange(30))) for _ in range(1_000)
    ]
    for row in decode(
        encode(table(spark, "documents", enumerate(texts)), model), model, into="back"
    ).collect():
        assert row.ids == processor.encode(row.text)
        assert row.back == processor.decode(row.ids)


def test_segmentation_is_optimal_for_words_with_shared_prefixes():
    def compute_best_score(word: str) -> float:
        prefixes = [piece for piece in scores if word.startswith(piece)]
        return max(
            (
                scores[piece] + compute_best_score(word[len(piece) :])
                for piece in prefixes
            ),
            default=0,
        )

    scores = toy_scores(random.Random(3), "ab")
    words = sorted(
        "".join(word) for length in range(1, 9) for word in product("ab", repeat=length)
    )
    for word, pieces in zip(
        words, Segmenter(scores, is_bpe=False).segment(words), strict=True
    ):
        assert "".join(pieces) == word and sum(
            map(scores.get, pieces)
        ) == compute_best_score(word)


def test_decodes_control_unknown_and_invalid_byte_tokens(spark):
    hello_ids = load_reference_tokenizer().encode("Hello")
    invalid_byte_id = load_reference_tokenizer().piece_to_id("<0xFF>")
    id_sequences = [
        [1, *hello_ids, 2],
        [*hello_ids, -5, None, 10**6],
        [invalid_byte_id],
        [],
        None,
    ]
    decoded_df = decode(
        table(spark, "place int, ids array<int>", enumerate(id_sequences)), load_model()
    ).orderBy("place")
    assert [row.text for row in decoded_df.collect()] == [
        "Hello",
        "Hello" + 3 * " ⁇ ",
        "�",
        "",
        None,
    ]


def test_round_trip_check_flags_only_literal_word_boundary_marker(spark):
    docs = with_clashing_columns(
        table(spark, "documents", [*edge_case_documents(), (7, "a▁b")])
    )
    assert [
        row.doc_id
        for row in encode_verified(docs, load_model()).collect()
        if not row.round_trip
    ] == [7]


def test_empty_input_returns_no_rows(spark):
    assert encode(table(spark, "documents", []), load_model()).collect() == []
