"""Candidate filters for an exact Jaccard join, applied to the sets within a single task.

See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (WWW 2008). Each set's tokens are
sorted in a global order, rarest first. Two sets can reach the threshold only if their prefixes share a
token. Each pair is verified by the task that owns its first shared token.

The threshold is an integer percentage, so all arithmetic is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# The suffix filter splits the tokens following the shared token into this many parts.
_SUFFIX_PARTS = 4


def in_probe_prefix(remaining, size, percent: int):
    """Return whether a token can be the first one shared with a smaller set.

    ``remaining`` counts that token and all tokens after it.
    """
    return 100 * remaining >= percent * size


def in_index_prefix(remaining, size, percent: int):
    """Like ``in_probe_prefix``, but against a larger set, which requires more overlap and so gives a shorter prefix."""
    return (100 + percent) * remaining >= 2 * percent * size


def reaches_threshold(overlap, size, other_size, percent: int):
    return 100 * overlap >= percent * (size + other_size - overlap)


@dataclass(frozen=True)
class TokenSets:
    """Token sets sorted by size. Set ``i`` is ``tokens[bounds[i]:bounds[i + 1]]``, in ascending order.

    Tokens unique to one set sort first; they are omitted from ``tokens`` but counted in ``sizes``.
    """

    sizes: np.ndarray
    bounds: np.ndarray
    tokens: np.ndarray


def find_similar_sets(
    sets: TokenSets, owned_tokens: np.ndarray, sides: np.ndarray | None, percent: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(set index, matching indices, overlap sizes)`` for each set that is similar to earlier sets.

    Only pairs whose first shared token is in ``owned_tokens`` are considered. If ``sides`` assigns each set
    to a join side, pairs from the same side are skipped.
    """
    vocabulary, tokens = np.unique(sets.tokens, return_inverse=True)
    is_owned = np.isin(vocabulary, owned_tokens)
    sizes, ends = sets.sizes, sets.bounds[1:]
    set_indices = np.repeat(np.arange(len(sizes)), np.diff(sets.bounds))
    remaining = ends[set_indices] - np.arange(len(tokens))
    probe_mask = in_probe_prefix(remaining, sizes[set_indices], percent)

    indexed = np.flatnonzero(in_index_prefix(remaining, sizes[set_indices], percent))
    postings = indexed[np.argsort(tokens[indexed], kind="stable")]
    posting_keys = tokens[postings] * len(sizes) + set_indices[postings]
    token_keys = set_indices * len(vocabulary) + tokens
    bitmaps = np.zeros((len(sizes), len(vocabulary) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (set_indices, tokens // 64),
        np.uint64(1) << (tokens % 64).astype(np.uint64),
    )

    for probe, (start, end) in enumerate(zip(sets.bounds, ends)):
        prefix = tokens[start:end][probe_mask[start:end]]
        low, high = (
            np.searchsorted(posting_keys, prefix * len(sizes) + limit)
            for limit in (0, probe)
        )
        hits = postings[_concat_ranges(low, high)]
        if not len(hits):
            continue
        candidates, first_hit = np.unique(set_indices[hits], return_index=True)
        candidate_pos = hits[first_hit]
        probe_pos = start + np.searchsorted(prefix, tokens[candidate_pos])

        owns_pair = is_owned[tokens[candidate_pos]] & (
            True if sides is None else sides[candidates] != sides[probe]
        )
        length_ok = 100 * sizes[candidates] >= percent * sizes[probe]
        max_overlap = np.minimum(remaining[probe_pos], remaining[candidate_pos])
        position_ok = reaches_threshold(
            max_overlap, sizes[probe], sizes[candidates], percent
        )
        candidates, candidate_pos, probe_pos = (
            values[owns_pair & length_ok & position_ok]
            for values in (candidates, candidate_pos, probe_pos)
        )
        if not len(candidates):
            continue

        # Suffix filter: split both suffixes at the same pivots. Each part's overlap is bounded by its shorter side.
        probe_splits = (
            probe_pos
            + remaining[probe_pos]
            * np.arange(_SUFFIX_PARTS + 1)[:, None]
            // _SUFFIX_PARTS
        )
        pivots = np.searchsorted(
            token_keys, candidates * len(vocabulary) + tokens[probe_splits[1:-1]]
        )
        candidate_splits = np.vstack((candidate_pos, pivots, ends[candidates]))
        max_overlap = np.minimum(
            np.diff(probe_splits, axis=0), np.diff(candidate_splits, axis=0)
        ).sum(axis=0)
        candidates = candidates[
            reaches_threshold(max_overlap, sizes[probe], sizes[candidates], percent)
        ]

        nonzero_cols = np.flatnonzero(bitmaps[probe])
        overlaps = np.bitwise_count(
            bitmaps[np.ix_(candidates, nonzero_cols)] & bitmaps[probe, nonzero_cols]
        ).sum(axis=1, dtype=np.int64)
        is_similar = reaches_threshold(
            overlaps, sizes[probe], sizes[candidates], percent
        )
        if is_similar.any():
            yield probe, candidates[is_similar], overlaps[is_similar]


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, end)`` into a single array."""
    lengths = ends - starts
    return np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
