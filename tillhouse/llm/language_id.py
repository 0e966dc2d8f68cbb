"""Language identification using unigram models that sum over all segmentations.

Each language has its own probabilities for the pieces of a shared, fixed vocabulary. A word's likelihood is
the sum, over all its segmentations, of the product of the piece probabilities, computed with the forward
algorithm. The probabilities are fitted by expectation maximisation (EM), with one Spark pass over the distinct
words per iteration. Words and pieces are compared as UTF-8, and every byte is a piece, so any script works.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.columns import encode_utf8
from tillhouse.llm.sampling import sample_per_class
from tillhouse.llm.workers import (
    WordCache,
    ship_library,
    batch_by_size,
    split_words,
    with_computed_columns,
)
from tillhouse.scratch import materialize

UNDETERMINED = "und"

# Longer runs of letters are split into several words to bound the lattice size.
_WORD = r"\p{L}[\p{L}\p{M}]{0,255}"
_LATTICE_BYTES = 1 << 17
# Smoothing: total pseudocount added to each language, based on the piece distribution pooled over all languages.
_PRIOR_PIECES = 200.0


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``log_probs`` has shape ``(len(pieces), len(languages))``."""

    languages: list[str]
    pieces: list[bytes]
    log_probs: np.ndarray


def read_vocabulary(model_path: str) -> list[str]:
    """Return the pieces of a SentencePiece model, with a leading space on word-initial pieces."""
    model = SentencePieceProcessor(model_file=model_path)
    return [
        model.id_to_piece(piece_id).replace("▁", " ") for piece_id in range(len(model))
    ]


def train_language_model(
    docs: DataFrame,
    vocabulary: Sequence[str],
    id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
    documents_per_language: int = 10_000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a model on a sample of about ``documents_per_language`` full texts per language, or all if there are fewer.

    Rows with a null language or no letters are ignored. If no rows remain, the model has no languages.
    """
    ship_library(docs.sparkSession)
    valid_pieces = (
        piece
        for piece in vocabulary
        if regex.fullmatch(r" ?[\p{L}\p{M}]+", piece) and piece == piece.lower()
    )
    pieces = sorted(
        {piece.encode() for piece in valid_pieces}
        | {bytes([byte]) for byte in range(256)}
    )

    language = F.col(language_col).cast("string")
    sample = sample_per_class(docs, language, F.col(id_col), documents_per_language)
    word = F.explode(F.regexp_extract_all(F.lower(text_col), F.lit(_WORD), 0))
    words = sample.select(language.alias("language"), word.alias("word"))
    word_counts = materialize(words.groupBy("language", "word").count())
    languages = sorted(
        row.language for row in word_counts.select("language").distinct().collect()
    )

    model = LanguageModel(
        languages, pieces, np.full((len(pieces), len(languages)), -np.log(len(pieces)))
    )
    for _ in range(iterations if languages else 0):
        expected = _compute_expected_counts(word_counts, model)
        pooled = (expected / expected.sum(axis=0)).mean(axis=1, keepdims=True)
        smoothed = expected + _PRIOR_PIECES * (pooled + 1 / len(pieces)) / 2
        model = LanguageModel(
            languages, pieces, np.log(smoothed / smoothed.sum(axis=0))
        )
    return model


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score``, the predicted language and its posterior given the full text.

    The prior is uniform, and ties are broken alphabetically. A text that is null or has no letters gets ``und``
    with score 0, as does every text if the model has no languages. Only the text column is read.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batches(text_batches: Iterator[list[bytes]]) -> Iterator[list[tuple]]:
        languages = broadcast_model.value.languages
        log_probs = broadcast_model.value.log_probs
        matcher = build_piece_matcher(broadcast_model.value.pieces)
        find_words = regex.compile(_WORD).findall

        def score_words(words: list[str]) -> Iterator[bytes]:
            for block in batch_by_size(words, _LATTICE_BYTES):
                yield from map(
                    np.ndarray.tobytes,
                    Lattice(matcher, block).log_likelihoods(log_probs),
                )

        def score_tokens(tokens: list[str]) -> list[bytes]:
            return word_cache.join(
                pa.array(
                    map(find_words, map(str.lower, tokens)), pa.list_(pa.large_string())
                )
            )

        def predict_language(word_scores: bytes) -> tuple[str, float]:
            if not word_scores:
                return UNDETERMINED, 0.0
            totals = np.frombuffer(word_scores).reshape(-1, len(languages)).sum(axis=0)
            return languages[totals.argmax()], 1 / np.exp(totals - totals.max()).sum()

        # A whitespace-delimited token may contain punctuation, so it can hold any number of words.
        token_cache = WordCache(score_tokens)
        word_cache = WordCache(score_words)
        for texts in text_batches:
            yield list(
                map(
                    predict_language,
                    token_cache.join(
                        split_words([text.decode(errors="replace") for text in texts])
                    ),
                )
            )

    return with_computed_columns(
        docs, encode_utf8(text_col), "lang_pred string, score double", predict_batches
    )


def build_piece_matcher(pieces: Sequence[bytes]) -> ahocorasick.Automaton:
    """Build an Aho-Corasick matcher for bytes decoded as Latin-1. Each match value packs the piece id and length."""
    matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for piece_id, piece in enumerate(pieces):
        matcher.add_word(piece.decode("latin-1"), piece_id << 8 | len(piece))
    matcher.make_automaton()
    return matcher


class Lattice:
    """Segmentation lattice for a batch of words. Nodes are byte boundaries, and each piece occurrence is an edge."""

    def __init__(self, matcher: ahocorasick.Automaton, words: Sequence[str]):
        # The newline gives each word its own final node.
        content = "".join(f" {word}\n" for word in words).encode()
        is_newline = np.frombuffer(content, np.uint8) == ord("\n")
        matches = np.fromiter(
            chain.from_iterable(matcher.iter(content.decode("latin-1"))), np.int64
        ).reshape(-1, 2)
        end_positions, packed = matches[~is_newline[matches[:, 0]]].T
        self.pieces = packed >> 8
        self.words = np.cumsum(is_newline)[end_positions]
        self._heads = end_positions + 1
        self._tails = self._heads - (packed & 255)
        self._last_nodes = np.flatnonzero(is_newline)
        self._first_nodes = np.append(0, self._last_nodes[:-1] + 1)

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return log-likelihoods with one row per word and one column per language."""
        return self._forward(log_probs[self.pieces])[self._last_nodes]

    def edge_shares(self, edge_log_probs: np.ndarray) -> np.ndarray:
        """Return each edge's posterior probability given its word, using the forward-backward algorithm."""
        forward = self._forward(edge_log_probs)
        backward = self._sweep(
            edge_log_probs, self._heads, self._tails, self._last_nodes
        )
        log_joint = forward[self._tails] + edge_log_probs + backward[self._heads]
        return np.exp(log_joint - forward[self._last_nodes][self.words])

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        return self._sweep(weights, self._tails, self._heads, self._first_nodes)

    def _sweep(
        self,
        weights: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        origins: np.ndarray,
    ) -> np.ndarray:
        """Return the log-sum-exp of all path weights from each word's origin to each node, vectorized across words."""
        log_sums = np.full((self._last_nodes[-1] + 1, *weights.shape[1:]), -np.inf)
        log_sums[origins] = 0.0
        distances = np.abs(targets - origins[self.words])
        order = np.lexsort((targets, distances))
        for edges in np.split(order, np.flatnonzero(np.diff(distances[order])) + 1):
            nodes = targets[edges]
            group_starts = np.flatnonzero(np.diff(nodes, prepend=-1))
            log_sums[nodes[group_starts]] = np.logaddexp.reduceat(
                log_sums[sources[edges]] + weights[edges], group_starts
            )
        return log_sums


def _compute_expected_counts(
    word_counts: DataFrame, model: LanguageModel
) -> np.ndarray:
    """Return the expected count of each piece per language under the current model (the EM E-step)."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(model)

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        log_probs = broadcast_model.value.log_probs
        matcher = build_piece_matcher(broadcast_model.value.pieces)
        lang_index = {
            language: i for i, language in enumerate(broadcast_model.value.languages)
        }
        totals = np.zeros(log_probs.size)
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for block in batch_by_size(rows, _LATTICE_BYTES, lambda row: len(row[1])):
            languages, words, occurrences = zip(*block)
            lattice = Lattice(matcher, words)
            cells = (
                lattice.pieces * len(lang_index)
                + np.array([lang_index[name] for name in languages])[lattice.words]
            )
            edge_counts = (
                lattice.edge_shares(log_probs.ravel()[cells])
                * np.array(occurrences)[lattice.words]
            )
            totals += np.bincount(cells, edge_counts, totals.size)
        yield pa.record_batch(
            [np.flatnonzero(totals), totals[totals != 0]], ["cell", "uses"]
        )

    # Collects at most one row per piece and language to the driver.
    cell_counts = (
        word_counts.mapInArrow(compute_partition_counts, "cell bigint, uses double")
        .groupBy("cell")
        .agg(F.sum("uses"))
        .toArrow()
    )
    expected = np.zeros(model.log_probs.size)
    expected[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()
    return expected.reshape(model.log_probs.shape)
