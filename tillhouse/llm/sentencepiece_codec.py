"""SentencePiece encoding and decoding, using shared-prefix Viterbi segmentation.

Normalised text is split into words that start with the space marker, and no piece crosses a word boundary.
Each task sorts its distinct uncached words. Iterating over that list is a depth-first traversal of their
trie: the lattice is truncated to the prefix shared with the previous word and extended from there.

A unigram model scores a path by summing its piece scores. BPE scores are merge ranks, so their sum is not
meaningful. For BPE, the correct path is the only one in which re-merging the characters of any two
adjacent pieces reproduces those pieces (see Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023), so all other transitions are rejected. In both cases the ids match SentencePiece's.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tillhouse.llm.columns import encode_utf8
from tillhouse.llm.workers import WordCache, with_computed_columns

SPACE_MARK = "▁"

_MARKED_WORD = re.compile(f"{SPACE_MARK}+[^{SPACE_MARK}]*|[^{SPACE_MARK}]+")
_Piece = ModelProto.SentencePiece
# In a unigram model, an unknown character scores this much below the rarest piece.
_UNKNOWN_PENALTY = 10.0
_CACHE_SIZE = 1 << 18


@dataclass(frozen=True, eq=False)
class PieceModel:
    """Vocabulary and settings from a SentencePiece ``.model`` file, used for encoding and decoding."""

    serialized: bytes
    is_bpe: bool
    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: list[int]
    unknown_id: int
    surfaces: np.ndarray
    adds_leading_space: bool

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a unigram or BPE model. Models with user-defined pieces or pieces that span words are rejected."""
        serialized = Path(path).read_bytes()
        proto = ModelProto.FromString(serialized)
        vocab = {
            piece.piece: piece_id
            for piece_id, piece in enumerate(proto.pieces)
            if piece.type == _Piece.NORMAL
        }
        if (
            proto.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
            or any(
                piece.type in (_Piece.USER_DEFINED, _Piece.UNUSED)
                for piece in proto.pieces
            )
            or not proto.normalizer_spec.escape_whitespaces
            or not all(map(_MARKED_WORD.fullmatch, vocab))
        ):
            raise ValueError(
                f"{path} is not a plain unigram or BPE model whose pieces stay within words"
            )
        return cls(
            serialized=serialized,
            is_bpe=proto.trainer_spec.model_type == TrainerSpec.BPE,
            scores={
                piece: proto.pieces[piece_id].score for piece, piece_id in vocab.items()
            },
            ids=vocab,
            byte_ids=[
                piece_id
                for piece_id, piece in enumerate(proto.pieces)
                if piece.type == _Piece.BYTE
            ],
            unknown_id=proto.trainer_spec.unk_id,
            surfaces=np.array(
                [
                    _decode_piece(piece, proto.trainer_spec.unk_surface)
                    for piece in proto.pieces
                ],
                object,
            ),
            adds_leading_space=proto.normalizer_spec.add_dummy_prefix,
        )

    @cached_property
    def encoder(self) -> tuple[Callable[[str], str], WordCache]:
        """The normaliser and encoded-word cache, reused by each worker for the duration of the job."""
        return SentencePieceProcessor(model_proto=self.serialized).normalize, WordCache(
            TrieViterbi(self).encode
        )

    def spell(self, ids: np.ndarray) -> bytes:
        """Decode ``ids`` to UTF-8 bytes, stripping the leading space added during encoding."""
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id
        ).astype(np.intp)
        return b"".join(self.surfaces[valid_ids].tolist()).removeprefix(
            b" " if self.adds_leading_space else b""
        )


def encode(
    docs: DataFrame,
    model: PieceModel,
    text_col: str = "text",
    ids_col: str = "ids",
    verify: bool = False,
) -> DataFrame:
    """Encode each full text as piece ids in ``ids_col``, replacing any existing column of that name.

    With ``verify``, the ids are decoded in the same pass, and ``round_trip`` flags whether they reproduce the text.

    Null or empty text produces an empty array. Out-of-vocabulary characters fall back to byte pieces, or to the
    unknown piece if the model has none. Rows are encoded independently, so duplicates do not affect the result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def encode_batches(batches: Iterator[list[bytes]]) -> Iterator[Iterable[tuple]]:
        normalize, cache = broadcast_model.value.encoder
        for texts in batches:
            words = split_marked_words(
                [normalize(text.decode(errors="replace")) for text in texts]
            )
            id_arrays = [np.frombuffer(ids, np.int32) for ids in cache.join(words)]
            round_trip_flags = (
                broadcast_model.value.spell(ids) == text
                for ids, text in zip(id_arrays, texts)
            )
            yield zip(id_arrays, round_trip_flags) if verify else zip(id_arrays)

    return with_computed_columns(
        docs,
        encode_utf8(text_col),
        f"`{ids_col}` array<int>{', round_trip boolean' * verify}",
        encode_batches,
    )


def decode(
    df: DataFrame, model: PieceModel, ids_col: str = "ids", text_col: str = "text"
) -> DataFrame:
    """Decode each array of ids into ``text_col``, replacing any existing column of that name.

    Null arrays and control pieces decode to empty text. Null or unknown ids decode as the unknown piece, and
    invalid UTF-8 bytes become U+FFFD. A literal space marker in the original text decodes as a space.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def decode_batches(batches: Iterator[list[np.ndarray]]) -> Iterator[list[tuple]]:
        for id_arrays in batches:
            yield [
                (broadcast_model.value.spell(ids).decode(errors="replace"),)
                for ids in id_arrays
            ]

    return with_computed_columns(
        df, F.coalesce(ids_col, F.array()), f"`{text_col}` string", decode_batches
    )


def split_marked_words(texts: list[str]) -> pa.ListArray:
    """Split each normalised text before every run of space markers.

    Normalised text contains no plain spaces, so a space is safe to use as the delimiter.
    """
    delimited = [
        text.replace(SPACE_MARK, f" {SPACE_MARK}").replace(f"{SPACE_MARK} ", SPACE_MARK)
        for text in texts
    ]
    return pc.split_pattern(pa.array(delimited, pa.large_string()), " ")


class TrieViterbi:
    """Segments sorted words, tracking the best score and last piece at each depth of the current trie path."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._scores = model.scores
        self._packed_ids = {
            piece: array("i", [piece_id]).tobytes()
            for piece, piece_id in model.ids.items()
        }
        self._beginnings = {
            piece[:end] for piece in model.ids for end in range(1, len(piece) + 1)
        }
        self._unknown_score = min(model.scores.values()) - _UNKNOWN_PENALTY
        self._advance = lru_cache(_CACHE_SIZE)(self._advance)
        self._stay_apart = lru_cache(_CACHE_SIZE)(self._stay_apart)
        self.nodes_visited = 0

    def encode(self, words: list[str]) -> Iterator[bytes]:
        """Yield each word's ids as packed 32-bit integers. Sorted input maximises prefix reuse."""
        select_step = self._merged_step if self._model.is_bpe else self._likeliest_step
        path: list[tuple[float, str]] = [(0.0, "")]
        suffixes, previous_word = [""], ""
        for word in words:
            depth = 0
            max_prefix_len = min(len(word), len(previous_word))
            while depth < max_prefix_len and word[depth] == previous_word[depth]:
                depth += 1
            del path[depth + 1 :], suffixes[depth + 1 :]
            for character in word[depth:]:
                suffix, candidates = self._advance(suffixes[-1] + character)
                suffixes.append(suffix)
                path.append(select_step(path, candidates))
            self.nodes_visited += len(word) - depth
            previous_word = word
            yield self._trace_back(path)

    def _advance(self, text: str) -> tuple[str, list[str]]:
        """Return the longest suffix of ``text`` that is a piece prefix, and candidate final pieces, longest first."""
        suffixes = [text[start:] for start in range(len(text))]
        longest_match = next(
            (suffix for suffix in suffixes if suffix in self._beginnings), ""
        )
        return longest_match, [
            suffix for suffix in suffixes if suffix in self._scores or len(suffix) == 1
        ]

    def _likeliest_step(
        self, path: list[tuple[float, str]], candidates: list[str]
    ) -> tuple[float, str]:
        best = (-math.inf, "")
        for piece in candidates:
            score = path[-len(piece)][0] + self._scores.get(piece, self._unknown_score)
            if score > best[0]:
                best = (score, piece)
        return best

    def _merged_step(
        self, path: list[tuple[float, str]], candidates: list[str]
    ) -> tuple[float, str]:
        """Select the valid BPE transition. Exactly one exists, so the last candidate needs no check."""
        for piece in candidates:
            if len(piece) == 1 or self._stay_apart(path[-len(piece)][1], piece):
                break
        return 0.0, piece

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE merges, applied in rank order, reproduce these two pieces. ``left`` may be empty."""
        parts = list(left + right)
        while len(parts) > 1:
            scores = [
                self._scores.get(first + second, -math.inf)
                for first, second in zip(parts, parts[1:])
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            index = scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts[-1] == right

    def _trace_back(self, path: list[tuple[float, str]]) -> bytes:
        ids = []
        depth = len(path) - 1
        in_unknown_run = False
        while depth:
            piece = path[depth][1]
            depth -= len(piece)
            packed_id = self._packed_ids.get(piece)
            if packed_id:
                ids.append(packed_id)
            elif self._model.byte_ids:
                ids.append(
                    array(
                        "i", [self._model.byte_ids[byte] for byte in piece.encode()]
                    ).tobytes()
                )
            elif not in_unknown_run:
                ids.append(array("i", [self._model.unknown_id]).tobytes())
            in_unknown_run = not packed_id
        return b"".join(reversed(ids))


def _decode_piece(piece: _Piece, unknown_surface: str) -> bytes:
    if piece.type == _Piece.BYTE:
        return bytes([int(piece.piece.strip("<>"), 16)])
    surface = {_Piece.CONTROL: "", _Piece.UNKNOWN: unknown_surface}.get(
        piece.type, piece.piece
    )
    return surface.replace(SPACE_MARK, " ").encode()
