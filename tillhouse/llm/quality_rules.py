"""Document quality filters: word-count heuristics followed by compression-ratio bands.

Natural text has a predictable compression ratio. Text far below the expected band is repetitive, and text
far above it is noise such as encoded binary data. The band is lower for longer texts because the compressor
has more context. Fixed-size chunks are also checked against the band, which catches documents whose
repetitive and random sections would otherwise average out.

The default bands are wide enough for any natural text. ``fit_limits`` tightens their lower bounds using the
ratio distribution for each text length in a given corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import hash128, encode_utf8
from tillhouse.llm.workers import with_computed_columns

_SYMBOLS = b"#*$%&|<>"
_LENGTH_BUCKETS_PER_DOUBLING = 4
# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "ratio double, min_ratio double, max_ratio double, repetitive_share double, incompressible_share double"
)


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for the document quality filters.

    ``bands`` lists (length in bytes, min ratio, max ratio), where the ratio is compressed size divided by
    original size at zstandard's ``level``. Bounds between two lengths are interpolated on a log scale. The
    defaults allow for scripts with two or three bytes per character, which compress better than Latin.
    ``corpus_floors`` is set by ``fit_limits`` and holds an additional minimum whole-text ratio for each length bucket,
    as a multiple of the band midpoint. The last entry also applies to all longer texts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[tuple[int, float, float], ...] = (
        (1, 0.00, 16.0),
        (64, 0.35, 1.25),
        (256, 0.30, 0.92),
        (1_024, 0.22, 0.74),
        (4_096, 0.17, 0.68),
        (16_384, 0.14, 0.66),
        (65_536, 0.12, 0.64),
    )
    level: int = 3
    chunk_bytes: int = 1_024
    max_bad_chunk_share: float = 0.35
    corpus_floors: tuple[float, ...] = ()


def fit_limits(
    docs: DataFrame,
    text_col: str = "text",
    limits: QualityLimits = QualityLimits(),
    num_stddevs: float = 5.0,
    min_relative_margin: float = 0.1,
    min_pool_size: int = 30,
    pool_fraction: float = 0.05,
) -> QualityLimits:
    """Return ``limits`` tightened to reject texts that compress far better than similar-length texts in ``docs``.

    Each length bucket's floor is ``num_stddevs`` robust standard deviations below the median ratio, with a margin
    of at least ``min_relative_margin`` times the median. Both statistics are estimated from the texts nearest in
    length: ``pool_fraction`` of all texts and at least ``min_pool_size``, or all of them if there are fewer. Sparse
    buckets therefore get a floor too, even if they contain only low-quality text. Ratios are normalised by their
    band midpoint so that they are comparable across lengths.

    Fitting uses all distinct, non-null texts that pass ``limits``, ignoring any previously fitted floors.
    """
    evaluated_df = evaluate_quality(
        docs.select(text_col), text_col, replace(limits, corpus_floors=())
    )
    valid_df = evaluated_df.filter("kept AND ratio IS NOT NULL")
    # Rounding bounds the cardinality, so the histogram stays small regardless of corpus size.
    relative_ratio = F.round(F.col("ratio") / _get_band_midpoint(), 3)
    distinct_df = valid_df.select(
        hash128(encode_utf8(text_col)), relative_ratio, _get_length_bucket(text_col)
    ).distinct()
    histogram = sorted(
        distinct_df.toDF("digest", "ratio", "step")
        .groupBy("ratio", "step")
        .count()
        .collect()
    )
    if not histogram:
        return replace(limits, corpus_floors=())
    ratios, buckets, counts = map(np.array, zip(*histogram))
    pool_size = max(min_pool_size, pool_fraction * counts.sum())

    def compute_floor(bucket: int) -> float:
        distances = np.abs(buckets - bucket)
        in_pool = distances <= np.searchsorted(
            np.bincount(distances, counts).cumsum(), pool_size
        )
        q1, median, q3 = _compute_quartiles(ratios[in_pool], counts[in_pool])
        return float(
            median
            - max(num_stddevs * (q3 - q1) / _NORMAL_IQR, min_relative_margin * median)
        )

    return replace(
        limits, corpus_floors=tuple(map(compute_floor, range(buckets.max() + 1)))
    )


def evaluate_quality(
    docs: DataFrame, text_col: str = "text", limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """Add whole-text quality metrics and the filter result, replacing columns of the same names.

    * ``n_words``, ``word_chars``: number of words (split on ASCII whitespace) and their total code points
    * ``n_symbols``: occurrences of ``# * $ % & | < >``
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line
    * ``n_repeat_words``: words covered by a word trigram that occurs more than once
    * ``ratio``, ``min_ratio``, ``max_ratio``: compression ratio and the band for the text's length; null if empty
    * ``repetitive_share``, ``incompressible_share``: fraction of bytes in chunks below and above their band
    * ``base_failed``: whether the text has too few words or too many repeated words
    * ``reason``, ``kept``: the first failed rule (null if none) and whether the text passed

    Null text is treated as empty and rejected as too short. Rows are evaluated independently, so ids and
    duplicate rows do not affect the result.
    """

    def compute_metrics(batches: Iterator[list[bytes]]) -> Iterator[list[tuple]]:
        meter = _CompressionMeter(limits)
        for texts in batches:
            yield [
                (*_compute_word_metrics(text), *meter.measure(text)) for text in texts
            ]

    too_short = F.col("n_words") < limits.min_words
    too_many_repeats = 100 * F.col(
        "n_repeat_words"
    ) > limits.max_repeat_percent * F.col("n_words")
    reason = (
        F.when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(F.col("ratio") < F.col("min_ratio"), "repetitive")
        .when(F.col("ratio") > F.col("max_ratio"), "incompressible")
        .when(
            F.col("repetitive_share") + F.col("incompressible_share")
            > limits.max_bad_chunk_share,
            "bad_chunks",
        )
    )
    metrics_df = with_computed_columns(
        docs, encode_utf8(text_col), _METRICS_SCHEMA, compute_metrics
    )
    bucket = F.least(_get_length_bucket(text_col), F.lit(len(limits.corpus_floors) - 1))
    corpus_floor = F.get(
        F.lit(list(limits.corpus_floors)).cast("array<double>"), bucket
    )
    metrics_df = metrics_df.withColumn(
        "min_ratio", F.greatest("min_ratio", corpus_floor * _get_band_midpoint())
    )
    return metrics_df.withColumns(
        {
            "base_failed": too_short | too_many_repeats,
            "reason": reason,
            "kept": reason.isNull(),
        }
    )


def _get_length_bucket(text_col: str) -> Column:
    return (_LENGTH_BUCKETS_PER_DOUBLING * F.log2(F.octet_length(text_col))).cast("int")


def _get_band_midpoint() -> Column:
    return (F.col("min_ratio") + F.col("max_ratio")) / 2


def _compute_quartiles(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the interpolated quartiles of ascending ``values`` with frequencies ``counts``."""
    ranks = np.array([0.25, 0.5, 0.75]) * (counts.sum() - 1)
    lower, upper = values[
        np.searchsorted(counts.cumsum(), [np.floor(ranks), np.ceil(ranks)], "right")
    ]
    return lower + (upper - lower) * (ranks % 1)


def _compute_word_metrics(text: bytes) -> tuple[int, int, int, int, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    starts = [start for start, trigram in enumerate(trigrams) if counts[trigram] > 1]
    return 3 + sum(
        min(3, next_start - start) for start, next_start in zip(starts, starts[1:])
    )


class _CompressionMeter:
    def __init__(self, limits: QualityLimits):
        self._compress = zstandard.ZstdCompressor(level=limits.level).compress
        self._chunk_bytes = limits.chunk_bytes
        lengths, self._least, self._greatest = np.array(sorted(limits.bands)).T.copy()
        self._log_lengths = np.log(lengths)

    def measure(self, text: bytes) -> tuple[float | None, ...]:
        """Return the whole-text ratio, its bounds, and the fractions of bytes in chunks below and above their band."""
        if not text:
            return None, None, None, 0.0, 0.0
        parts = [
            text,
            *(
                text[start : start + self._chunk_bytes]
                for start in range(0, len(text), self._chunk_bytes)
            ),
        ]
        sizes = np.array([len(part) for part in parts])
        ratios = np.array([len(self._compress(part)) for part in parts]) / sizes
        lower = np.interp(np.log(sizes), self._log_lengths, self._least)
        upper = np.interp(np.log(sizes), self._log_lengths, self._greatest)
        weights = sizes[1:] / len(text)
        return (
            ratios[0],
            lower[0],
            upper[0],
            weights @ (ratios < lower)[1:],
            weights @ (ratios > upper)[1:],
        )
