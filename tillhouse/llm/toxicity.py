"""Toxicity classification with a subsequence-kernel SVM trained on labelled sentences.

Each sentence is represented by its highest-scoring word, known as the witness in multiple-instance
learning (Andrews et al., "Support Vector Machines for Multiple-Instance Learning", 2002). Training
alternates between selecting witnesses in a Spark pass and fitting the SVM on them.

A label may apply to a sentence or a whole document. All sentences of a clean text are negative examples.
In a toxic text, only sentences that currently score as toxic are positive examples; the rest are ignored.
Finally, logistic calibration maps a text's top margins to a probability, so that one ambiguous word does
not necessarily flag a long text.

Insults do not always align with whitespace, so the fitted SVM also scores concatenated adjacent words, the
punctuation-separated parts of a token, and all short substrings of a long run of letters. Some of these many
candidates resemble an insult by chance, so they count only if their margin exceeds a confidence threshold.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice, pairwise, product

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.calibration import fit_calibration_curve
from tillhouse.llm.columns import encode_utf8
from tillhouse.llm.pair_bound import PairBound
from tillhouse.llm.sampling import sample_per_class
from tillhouse.llm.string_kernel import KernelSVM, SubsequenceKernel
from tillhouse.llm.workers import (
    WordCache,
    batch_by_size,
    split_words,
    with_computed_columns,
)
from tillhouse.scratch import materialize

Scorer = Callable[[Sequence[str]], np.ndarray]

_SENTENCE_END = re.compile(rb"[.!?]\s|\n")
_NOT_A_LETTER = regex.compile(r"[^\p{L}\p{M}]+")
# Four or more single letters separated by spaces, as in "f o o l".
_SPELLED_OUT = re.compile(r" \w(?: \w){3,}(?!\w)")
# Longer words are split into segments of this length and take the maximum segment score.
_MAX_SEGMENT_LETTERS = 64
_SEGMENT = re.compile(f".{{1,{_MAX_SEGMENT_LETTERS}}}")
# Runs of letters longer than all of these lengths are also scanned with a sliding window of each length.
_SUBSTRING_LENGTHS = range(3, 17)
_CANDIDATE_BATCH_CHARS = 1 << 18
_SEED_NGRAM_LENGTH = 5
_STRAY_CHARACTER = "*"
# In the first iteration, a sentence of a toxic text is positive if it scores above this fraction of the text's maximum.
_NEAR_WORST = 0.5
# Seed n-gram scores up to this value occur by chance, and count only if the corpus has no stronger n-grams.
_CHANCE_STRENGTH = 2.0
# Margin threshold for later iterations. A lower value would let false positives resembling insults reinforce each other.
_CONFIDENT_MARGIN = 0.5
# Calibration prior: only the top-scoring word matters, and a word on the SVM margin has a probability of 98%.
_PRIOR_SLOPES = (4.0, 0.0, 0.0)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Training samples about ``texts_per_label`` full texts per label, or all of them if there are fewer. Each of
    the ``iterations`` selects at most ``witnesses_per_label`` distinct words per label for the SVM.
    """

    texts_per_label: int = 6_000
    witnesses_per_label: int = 1_000
    landmarks: int = 600
    iterations: int = 3
    cost: float = 10.0
    kernel: SubsequenceKernel = SubsequenceKernel()


@dataclass(frozen=True)
class ToxicityModel:
    """A calibrated SVM. A text's log-odds of being toxic are ``intercept + dot(slopes, margins)``."""

    machine: KernelSVM | None
    slopes: tuple[float, ...] = ()
    intercept: float = 0.0


def train_toxicity_model(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a toxicity model on sentences or documents labelled 1 (toxic) or 0 (clean).

    Rows with a null label or no letters are ignored, and texts are deduplicated per label. If either label
    has no rows left, or no word discriminates between the labels, the returned model scores all texts 0.
    """
    label = F.col(label_col).cast("boolean")
    sample = sample_per_class(labelled, label, F.col(id_col), config.texts_per_label)
    texts = sample.filter(F.col(text_col).rlike(r"\p{L}")).select(
        F.col(text_col).alias("text"), label.alias("toxic")
    )
    texts = materialize(texts.distinct())
    word_counts = _count_words_by_label(texts)
    limit = config.witnesses_per_label

    common_words = (
        word_counts.filter("in_clean > 0")
        .select("word", "in_clean")
        .orderBy(F.desc("in_clean"), "word")
    )
    seed_ngrams = _select_seed_ngrams(word_counts, limit)
    clean = Counter(dict(common_words.take(limit)))
    noise_floor = min(
        _CHANCE_STRENGTH, _NEAR_WORST * max(seed_ngrams.values(), default=0.0)
    )
    scorer = partial(_score_by_seed_ngrams, seed_ngrams)
    threshold = F.greatest(_NEAR_WORST * F.col("worst"), F.lit(noise_floor))
    for _ in range(config.iterations):
        toxic, hard_negatives = _select_training_words(
            texts, word_counts, scorer, threshold, limit
        )
        clean = Counter(hard_negatives) | clean
        if not toxic or not clean:
            return ToxicityModel(None)
        svm = _fit_svm(toxic, clean, config)
        scorer = svm.margins
        threshold = F.lit(_CONFIDENT_MARGIN)
    scored = _with_margins(texts, F.col("text"), svm).filter("margins IS NOT NULL")
    examples = (
        scored.select("margins", "toxic")
        .orderBy(F.xxhash64("margins"))
        .take(2 * config.texts_per_label)
    )
    *slopes, intercept = fit_calibration_curve(
        *map(np.array, zip(*examples)), _PRIOR_SLOPES
    )
    return ToxicityModel(svm, tuple(slopes), intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add the columns ``score`` (the probability that the whole text is toxic), ``worst_word`` and ``margins``.

    ``margins`` holds the highest word margin, the second highest, and the next one after the top 0.5%.
    Existing columns with these names are replaced. Null texts and texts without letters score 0, with null
    ``worst_word`` and ``margins``. Scores depend only on the text, so duplicate rows get the same score.
    """
    if model.machine is None:
        null_columns = {
            "worst_word": F.lit(None).cast("string"),
            "margins": F.lit(None).cast("array<double>"),
        }
        return docs.withColumns({**null_columns, "score": F.lit(0.0)})
    log_odds = (
        sum(slope * F.col("margins")[i] for i, slope in enumerate(model.slopes))
        + model.intercept
    )
    scored = _with_margins(docs, F.col(text_col), model.machine)
    return scored.withColumn(
        "score", F.coalesce(1 / (1 + F.exp(-log_odds)), F.lit(0.0))
    )


class _WordScanner:
    """Finds the highest-scoring word of each text, caching the score of each distinct word."""

    def __init__(self, scorer: Scorer):
        def compute_packed_scores(words: list[str]) -> Iterator[bytes]:
            return map(np.float64.tobytes, _score_words(scorer, words))

        word_cache = WordCache(compute_packed_scores)
        self._cache = WordCache(
            lambda tokens: word_cache.join(
                split_words(list(map(_strip_non_letters, tokens)))
            )
        )

    def read(self, texts: list[bytes]) -> list[tuple[str | None, list[float] | None]]:
        tokenized = split_words(list(map(_normalise, texts)))
        return list(map(self._worst, tokenized, self._cache.join(tokenized)))

    @staticmethod
    def _worst(
        tokens: pa.ListScalar, packed: bytes
    ) -> tuple[str | None, list[float] | None]:
        return _summarise_margins(
            np.frombuffer(packed),
            lambda index: _strip_non_letters(tokens[index].as_py()),
        )


class _ObfuscationScanner:
    """Like ``_WordScanner``, but also detects insults that are split by whitespace or attached to other words."""

    def __init__(self, svm: KernelSVM, bound: PairBound):
        self._machine, self._bound = svm, bound
        self._figure_type = np.dtype([("margin", "f8"), ("half", bound.half_type)])

    def read(
        self, text_batches: Iterator[list[bytes]]
    ) -> Iterator[list[tuple[str | None, list[float] | None]]]:
        cache = WordCache(partial(self._token_figures, WordCache(self._word_figures)))
        return map(partial(self._read_slice, cache), text_batches)

    def _read_slice(
        self, cache: WordCache, texts: list[bytes]
    ) -> list[tuple[str | None, list[float] | None]]:
        tokenized = split_words(list(map(_normalise, texts)))
        tokens = tokenized.flatten()
        offsets = tokenized.offsets.to_numpy()
        stats = np.frombuffer(b"".join(cache.join(tokenized)), self._figure_type)
        margins, joined_words = stats["margin"].copy(), {}
        left_idx, right_idx = self._pairs_in_reach(stats["half"], offsets)
        candidates = map(
            _generate_joined_candidates,
            tokens.take(left_idx).tolist(),
            tokens.take(right_idx).tolist(),
        )
        for pair_idx, (margin, word) in sorted(
            self._sure(candidates).items(), key=lambda item: -item[1][0]
        ):
            token_indices = [left_idx[pair_idx], right_idx[pair_idx]]
            # Replace both tokens with the joined word to avoid counting one insult twice.
            if margin > margins[token_indices].max() and joined_words.keys().isdisjoint(
                token_indices
            ):
                margins[token_indices] = margin, -np.inf
                joined_words.update(dict.fromkeys(token_indices, word))

        def get_word(start: int, index: int) -> str:
            return joined_words.get(start + index) or self._worst_reading(
                tokens[start + index].as_py()
            )

        return [
            _summarise_margins(margins[start:end], partial(get_word, start))
            for start, end in pairwise(offsets.tolist())
        ]

    def _pairs_in_reach(
        self, bound_terms: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices of adjacent words in a text whose joined margin has an upper bound above the threshold."""
        word_idx = np.flatnonzero(bound_terms["size"])
        is_candidate = (
            self._bound.greatest_margins(bound_terms.take(word_idx)) > _CONFIDENT_MARGIN
        )
        left_idx = word_idx[:-1][is_candidate]
        right_idx = word_idx[1:][is_candidate]
        in_same_text = np.searchsorted(offsets, left_idx, "right") == np.searchsorted(
            offsets, right_idx, "right"
        )
        return left_idx[in_same_text], right_idx[in_same_text]

    def _word_figures(self, words: list[str]) -> list[bytes]:
        stats = np.empty(len(words), self._figure_type)
        stats["margin"], stats["half"] = _score_words(
            self._machine.margins, words
        ), self._bound.halves(words)
        return stats.view(f"V{stats.itemsize}").tolist()

    def _token_figures(self, word_cache: WordCache, tokens: list[str]) -> list[bytes]:
        words = list(map(_strip_non_letters, tokens))
        (packed,) = word_cache.join(pa.array([words], pa.list_(pa.large_string())))
        stats = np.frombuffer(bytearray(packed), self._figure_type)
        compound_idx = np.flatnonzero(list(map(_is_compound, tokens, words)))
        for group_idx, (margin, _) in self._sure(
            _generate_substring_candidates(tokens[i]) for i in compound_idx
        ).items():
            stats["margin"][compound_idx[group_idx]] = max(
                margin, stats["margin"][compound_idx[group_idx]]
            )
        # A compound token can join its neighbours in several ways, so its pairs are never pruned.
        stats["half"]["as_first"][compound_idx] = stats["half"]["as_second"][
            compound_idx
        ] = np.inf
        return stats.view(f"V{stats.itemsize}").tolist()

    def _sure(self, groups: Iterable[Iterable[str]]) -> dict[int, tuple[float, str]]:
        """Map each group index to its top ``(margin, candidate)``, if that margin exceeds ``_CONFIDENT_MARGIN``."""
        candidates = (
            (group_idx, word)
            for group_idx, group in enumerate(groups)
            for word in group
        )
        top_matches = {}
        for batch in batch_by_size(
            candidates, _CANDIDATE_BATCH_CHARS, lambda candidate: len(candidate[1])
        ):
            words = pa.array([word for _, word in batch]).dictionary_encode()
            margins = self._machine.margins(words.dictionary.tolist())[
                words.indices.to_numpy()
            ]
            for i in np.flatnonzero(margins > _CONFIDENT_MARGIN):
                group_idx, word = batch[i]
                top_matches[group_idx] = max(
                    (margins[i], word), top_matches.get(group_idx, ())
                )
        return top_matches

    def _worst_reading(self, token: str) -> str:
        word = _strip_non_letters(token)
        if _is_compound(token, word) and (
            top_matches := self._sure([_generate_substring_candidates(token)])
        ):
            return max(
                top_matches[0], (_score_words(self._machine.margins, [word])[0], word)
            )[1]
        return word


def _score_words(scorer: Scorer, words: list[str]) -> np.ndarray:
    segments = [
        _SEGMENT.findall(word) if len(word) > _MAX_SEGMENT_LETTERS else [word]
        for word in words
    ]
    offsets = np.cumsum([0, *map(len, segments[:-1])])
    scores = np.maximum.reduceat(scorer(list(chain.from_iterable(segments))), offsets)
    return np.where(list(map(bool, words)), scores, -np.inf)


def _summarise_margins(
    margins: np.ndarray, get_word: Callable[[int], str]
) -> tuple[str | None, list[float] | None]:
    ranked = np.sort(margins[margins > -np.inf])[::-1]
    if not len(ranked):
        return None, None
    return (
        get_word(int(margins.argmax())),
        ranked.take([0, 1, 1 + len(ranked) // 200], mode="clip").tolist(),
    )


def _split_token(token: str) -> list[str]:
    return (
        [token] if token.isalpha() else list(filter(None, _NOT_A_LETTER.split(token)))
    )


def _is_compound(token: str, letters: str) -> bool:
    return letters not in token or len(letters) > _SUBSTRING_LENGTHS[-1]


def _generate_substring_candidates(token: str) -> Iterator[str]:
    parts = _split_token(token)
    yield from parts
    yield from map("".join, pairwise(parts))
    for part in parts:
        if len(part) > _SUBSTRING_LENGTHS[-1]:
            yield from (
                part[i : i + size]
                for size in _SUBSTRING_LENGTHS
                for i in range(len(part) - size + 1)
            )


def _generate_joined_candidates(first: str, second: str) -> Iterable[str]:
    if (joined := first + second).isalpha():
        return [joined]
    left_parts = _split_token(first)
    right_parts = _split_token(second)
    return map(
        "".join,
        product(
            {"".join(left_parts), left_parts[-1]},
            {"".join(right_parts), right_parts[0]},
        ),
    )


def _normalise(text: bytes) -> str:
    padded = " " + text.decode(errors="replace").lower().replace("\n", "\n ").replace(
        "\N{NO-BREAK SPACE}", " "
    )
    return _SPELLED_OUT.sub(lambda letters: " " + letters[0].replace(" ", ""), padded)


def _strip_non_letters(token: str) -> str:
    return token if token.isalpha() else _NOT_A_LETTER.sub("", token)


def _with_margins(df: DataFrame, text: Column, svm: KernelSVM) -> DataFrame:
    model_bc = df.sparkSession.sparkContext.broadcast((svm, PairBound(svm)))
    schema = "worst_word string, margins array<double>"
    return with_computed_columns(
        df,
        encode_utf8(text),
        schema,
        lambda text_batches: _ObfuscationScanner(*model_bc.value).read(text_batches),
    )


def _count_words_by_label(texts: DataFrame) -> DataFrame:
    """Return each word's document frequency in toxic and in clean texts."""
    letters_only = F.regexp_replace(F.lower("text"), r"[^\p{L}\p{M}\s\xa0]+", "")
    words = texts.select(
        "toxic",
        F.explode(F.array_distinct(F.split(letters_only, r"[\s\xa0]+"))).alias("word"),
    )
    doc_frequencies = (
        F.count_if("toxic").alias("in_toxic"),
        F.count_if(~F.col("toxic")).alias("in_clean"),
    )
    return materialize(words.filter("word != ''").groupBy("word").agg(*doc_frequencies))


def _select_seed_ngrams(word_counts: DataFrame, limit: int) -> dict[str, float]:
    """Return the character n-grams most specific to toxic texts, used to select witnesses before the first fit."""
    ngrams = F.regexp_extract_all(
        F.concat(F.lit(" "), "word", F.lit(" ")),
        F.lit(f"(?=(.{{{_SEED_NGRAM_LENGTH}}}))"),
    )
    toxic_ratio = F.sum("in_toxic") / (F.sum("in_clean") + 1)
    ngram_scores = (
        word_counts.withColumn("cue", F.explode(ngrams))
        .groupBy("cue")
        .agg(toxic_ratio.alias("strength"))
    )
    return dict(ngram_scores.orderBy(F.desc("strength"), "cue").take(limit))


def _score_by_seed_ngrams(cues: dict[str, float], words: Sequence[str]) -> np.ndarray:
    padded = (f" {word} " for word in words)
    return np.array(
        [
            max(
                cues.get(word[i : i + _SEED_NGRAM_LENGTH], 0.0)
                for i in range(len(word))
            )
            for word in padded
        ]
    )


def _select_training_words(
    texts: DataFrame,
    word_counts: DataFrame,
    scorer: Scorer,
    threshold: Column,
    limit: int,
) -> list[dict[str, int]]:
    """Return the most frequent toxic witnesses and the highest-scoring clean ones, each with its document count."""
    scorer_bc = texts.sparkSession.sparkContext.broadcast(scorer)

    def find_witnesses(text_batches: Iterator[list[bytes]]) -> Iterator[list[tuple]]:
        scanner = _WordScanner(scorer_bc.value)
        for batch in text_batches:
            sentences = list(map(_SENTENCE_END.split, batch))
            results = iter(
                scanner.read([sentence for text in sentences for sentence in text])
            )
            yield [
                (
                    [
                        *{
                            (word, margins[0])
                            for word, margins in islice(results, len(text))
                            if word
                        }
                    ],
                )
                for text in sentences
            ]

    scored = with_computed_columns(
        texts,
        encode_utf8("text"),
        "witnesses array<struct<word:string,margin:double>>",
        find_witnesses,
    )
    candidates = scored.select(
        "toxic", F.array_max("witnesses.margin").alias("worst"), F.inline("witnesses")
    )
    witnesses = materialize(
        candidates.filter(~F.col("toxic") | (F.col("margin") > threshold))
        .groupBy("toxic", "word")
        .agg(F.count("*").alias("count"), F.max("margin").alias("margin"))
    )
    # Filter label noise: a mislabelled text still yields a witness, but one that is more frequent in clean texts.
    toxic = witnesses.filter("toxic").join(
        word_counts.filter("in_clean > in_toxic"), "word", "left_anti"
    )
    ranked = (
        toxic.orderBy(F.desc("count"), "word"),
        witnesses.filter("NOT toxic").orderBy(F.desc("margin"), "word"),
    )
    return [dict(df.select("word", "count").take(limit)) for df in ranked]


def _fit_svm(
    toxic: dict[str, int], clean: dict[str, int], config: TrainingConfig
) -> KernelSVM:
    """Fit the SVM. Both inputs must list their most informative words first, as those become the landmarks."""
    top_toxic = list(toxic)[: config.landmarks // 2]
    # Augment each toxic landmark with a character inserted mid-word, so such obfuscations stay beyond the margin.
    augmented = {
        f"{word[: len(word) // 2]}{_STRAY_CHARACTER}{word[len(word) // 2 :]}": toxic[
            word
        ]
        for word in top_toxic
    }
    landmarks = list(dict.fromkeys([*top_toxic, *clean]))[: config.landmarks]
    examples = [*toxic.items(), *augmented.items(), *clean.items()]
    labels = np.where(np.arange(len(examples)) < len(examples) - len(clean), 1.0, -1.0)
    sample_weights = config.cost * np.sqrt([count for _, count in examples])
    return KernelSVM.fit(
        config.kernel, [word for word, _ in examples], labels, sample_weights, landmarks
    )
