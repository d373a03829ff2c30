"""SentencePiece vocabulary loading and Viterbi segmentation of boundary-marked words.

Sorted words are the leaves of a trie in depth-first order. The search keeps its forward-pass results on a stack, one
entry per character, so the prefix a word shares with the previous word is not recomputed.

In a unigram model, a path's score is the sum of its piece scores. In a BPE model, the merges produce the unique path in
which every pair of adjacent pieces stays separate when encoded in isolation (Berglund and van der Merwe, "Formalizing
BPE Tokenization", 2023). The same forward pass finds it by checking whether each transition is allowed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import inf
from pathlib import Path

from sentencepiece import sentencepiece_model_pb2

WORD_MARK = "▁"
"""The vocabulary's symbol for a word's leading space. Internally, a literal space is used as the marker."""

_UNKNOWN_PENALTY = 10


@dataclass(frozen=True)
class PieceModel:
    """The parts of a SentencePiece model needed for encoding and decoding."""

    is_bpe: bool
    scores: dict[str, float]
    ids: dict[str, int]
    unknown_id: int
    byte_ids: list[int]
    """The token id of each byte; empty if the model has no byte fallback."""
    surfaces: list[bytes]
    """The decoded bytes of each token id."""
    adds_space: bool
    normaliser: bytes | None
    """The serialised model, if it requires normalisation beyond marking spaces."""

    @classmethod
    def load(cls, path: str | Path) -> "PieceModel":
        serialised = Path(path).read_bytes()
        proto = sentencepiece_model_pb2.ModelProto.FromString(serialised)
        trainer = proto.trainer_spec
        normaliser = proto.normalizer_spec
        piece_types = proto.SentencePiece
        if (
            trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
            or trainer.treat_whitespace_as_suffix
        ):
            raise ValueError(
                f"{path} is not a unigram or BPE model that marks the starts of words."
            )
        if any(
            piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for piece in proto.pieces
        ):
            raise ValueError(
                f"{path} has user-defined or unused pieces, which are not supported."
            )

        def decode_piece(piece) -> bytes:
            if piece.type == piece_types.BYTE:
                return bytes.fromhex(piece.piece[3:5])
            text_by_type = {
                piece_types.NORMAL: piece.piece.replace(WORD_MARK, " "),
                piece_types.UNKNOWN: trainer.unk_surface,
            }
            return text_by_type.get(piece.type, "").encode()

        def get_piece_ids(piece_type: int) -> list[int]:
            return [
                piece_id
                for piece_id, piece in enumerate(proto.pieces)
                if piece.type == piece_type
            ]

        surfaces = [decode_piece(piece) for piece in proto.pieces]
        ids = {
            surfaces[piece_id].decode(): piece_id
            for piece_id in get_piece_ids(piece_types.NORMAL)
        }
        return cls(
            is_bpe=trainer.model_type == trainer.BPE,
            scores={
                piece: proto.pieces[piece_id].score for piece, piece_id in ids.items()
            },
            ids=ids,
            unknown_id=get_piece_ids(piece_types.UNKNOWN)[0],
            byte_ids=sorted(get_piece_ids(piece_types.BYTE), key=surfaces.__getitem__),
            surfaces=surfaces,
            adds_space=normaliser.add_dummy_prefix,
            normaliser=(
                serialised
                if normaliser.precompiled_charsmap
                or normaliser.remove_extra_whitespaces
                else None
            ),
        )


class Segmenter:
    """Segments words into pieces, caching states and merge results for later words."""

    def __init__(self, scores: dict[str, float], is_bpe: bool):
        self._scores, self._is_bpe = scores, is_bpe
        self._unknown_score = min(scores.values(), default=0) - _UNKNOWN_PENALTY
        self._beginnings = {
            piece[:length] for piece in scores for length in range(1, len(piece) + 1)
        }
        self._states: dict[str, tuple[str, dict, list]] = {}
        self._verdicts: dict[str, dict[str, bool]] = {}
        self._histories: dict[str, list[tuple[str, str, float]]] = {}

    def segment(self, words: Iterable[str]) -> Iterator[list[str]]:
        """Yield each word's pieces. An out-of-vocabulary character is its own piece. Sorted input is fastest."""
        states = [self._state("")]
        last_pieces = [""]
        best_scores = [0.0]
        is_bpe, prev_word = self._is_bpe, ""
        for word in words:
            shared_depth = 1
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                shared_depth += 1
            del (
                states[shared_depth:],
                last_pieces[shared_depth:],
                best_scores[shared_depth:],
            )
            for next_char in word[shared_depth - 1 :]:
                suffix, transitions, _ = states[-1]
                state = transitions.get(next_char) or transitions.setdefault(
                    next_char, self._state(suffix + next_char)
                )
                states.append(state)
                if is_bpe:
                    for piece, length, _, allowed_after in state[2]:
                        allowed = allowed_after.get(prev_piece := last_pieces[-length])
                        if allowed is None:
                            allowed = allowed_after[prev_piece] = self._stay_apart(
                                prev_piece, piece
                            )
                        if allowed:
                            break
                else:
                    score, _, piece = max(
                        (best_scores[-length] + piece_score, length, piece)
                        for piece, length, piece_score, _ in state[2]
                    )
                    best_scores.append(score)
                last_pieces.append(piece)
            pieces, end, prev_word = [], len(word), word
            while end:
                pieces.append(piece := last_pieces[end])
                end -= len(piece)
            yield pieces[::-1]

    def _state(self, suffix: str) -> tuple[str, dict, list]:
        """Return the longest suffix that may start a piece, its cached transitions and the pieces it ends with."""
        while len(suffix) > 1 and suffix not in self._beginnings:
            suffix = suffix[1:]
        if suffix not in self._states:
            candidates = [
                (
                    piece,
                    len(piece),
                    self._scores.get(piece, self._unknown_score),
                    self._verdicts.setdefault(piece, {"": True}),
                )
                for piece in (suffix[start:] for start in range(len(suffix)))
                if (piece in self._scores or len(piece) == 1)
                and (not self._is_bpe or self._history(piece)[-1][0] == piece)
            ]
            self._states[suffix] = (suffix, {}, candidates)
        return self._states[suffix]

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first part, last part, next merge score) for each step of BPE merging a piece's characters."""
        if piece not in self._histories:
            parts, steps = list(piece), []
            while not steps or steps[-1][2] > -inf:
                scores = [
                    self._scores.get(a + b, -inf) for a, b in zip(parts, parts[1:])
                ] or [-inf]
                steps.append((parts[0], parts[-1], max(scores)))
                merge_index = scores.index(max(scores))
                parts[merge_index : merge_index + 2] = [
                    "".join(parts[merge_index : merge_index + 2])
                ]
            self._histories[piece] = steps
        return self._histories[piece]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return True if no merge crosses the pieces' boundary. Merges run best score first, leftmost on ties."""
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        (_, left_end, left_score), (right_start, _, right_score) = next(
            left_steps
        ), next(right_steps)
        while True:
            boundary_score = self._scores.get(left_end + right_start, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -inf:
                return True
            if left_score >= right_score:
                _, left_end, left_score = next(left_steps)
            else:
                right_start, _, right_score = next(right_steps)
