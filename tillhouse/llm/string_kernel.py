"""A support vector machine (SVM) with a string subsequence kernel, using the Nyström approximation.

The kernel (Lodhi et al., "Text Classification using String Kernels", 2002) compares two strings by their
common subsequences, with a decay penalty for each skipped character, so ``id-iot`` and ``idxiot`` remain
similar to ``idiot``. Occurrences with large gaps have negligible weight and are dropped, which makes the
cost linear in string length. Strings are padded with a space on each side, and the kernel is normalised.

Nyström landmarks (Williams and Seeger, 2001) map the kernel to a few hundred features for a linear SVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd

from tillhouse.llm.workers import batch_by_size

_BLOCK_CHARS = 1 << 14
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The row index within a block, the subsequence hash and the skip count are packed into one sortable integer.
_HASH_BITS, _SKIP_BITS = 45, 3
_NEWTON_STEPS = 50


class SparseVectors(NamedTuple):
    """Sparse unit vectors in COO format: string ``rows[i]`` has ``weights[i]`` for subsequence hash ``keys[i]``."""

    rows: np.ndarray
    keys: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel on subsequences of the given ``lengths`` with up to ``max_skipped`` skips, each penalised by ``decay``."""

    lengths: tuple[int, ...] = (3, 4)
    max_skipped: int = 2
    decay: float = 0.7

    def occurrences(self, strings: Sequence[str]) -> SparseVectors:
        blocks, row_offset = [], 0
        for block in batch_by_size(strings, _BLOCK_CHARS):
            vectors = self._in_block(block)
            blocks.append(vectors._replace(rows=vectors.rows + row_offset))
            row_offset += len(block)
        return SparseVectors(*map(np.concatenate, zip(*blocks)))

    def gram(self, strings: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
        """Return the Gram matrix between ``strings`` (rows) and ``landmarks`` (columns)."""
        landmark_vecs = self.occurrences(landmarks)
        string_vecs = self.occurrences(strings)
        order = np.argsort(string_vecs.keys)
        rows, keys, weights = (values[order] for values in string_vecs)
        matrix = np.zeros((len(landmarks), len(strings)))
        spans = zip(
            np.searchsorted(keys, landmark_vecs.keys),
            np.searchsorted(keys, landmark_vecs.keys, "right"),
        )
        for landmark, weight, (start, end) in zip(
            landmark_vecs.rows, landmark_vecs.weights, spans
        ):
            matrix[landmark, rows[start:end]] += weight * weights[start:end]
        return matrix.T

    def _in_block(self, strings: Sequence[str]) -> SparseVectors:
        code_points = np.frombuffer(
            f" {'  '.join(strings)} ".encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        rows = np.repeat(
            np.arange(len(strings), dtype=np.uint64),
            [len(string) + 2 for string in strings],
        )
        packed = []
        for length in self.lengths:
            for skipped in range(self.max_skipped + 1):
                last_offset = length + skipped - 1
                starts = np.flatnonzero(rows[:-last_offset] == rows[last_offset:])
                chars = [
                    code_points[starts + offset] for offset in range(last_offset + 1)
                ]
                row_and_skip = rows[starts] << np.uint64(
                    _HASH_BITS + _SKIP_BITS
                ) | np.uint64(skipped)
                for inner_offsets in combinations(range(1, last_offset), length - 2):
                    hashes = chars[0] * _HASH_MULTIPLIER
                    for offset in (*inner_offsets, last_offset):
                        hashes = (hashes + chars[offset]) * _HASH_MULTIPLIER
                    packed.append(
                        row_and_skip
                        | hashes >> np.uint64(64 - _HASH_BITS) << np.uint64(_SKIP_BITS)
                    )

        sorted_packed = np.sort(np.concatenate(packed)).view(np.int64)
        cells = sorted_packed >> _SKIP_BITS
        is_first = np.diff(cells, prepend=-1) != 0
        decays = self.decay ** np.arange(1 << _SKIP_BITS)
        weights = np.bincount(
            np.cumsum(is_first) - 1, decays[sorted_packed & (len(decays) - 1)]
        )
        cells = cells[is_first]
        rows = cells >> _HASH_BITS
        norms = np.sqrt(np.bincount(rows, weights**2))
        return SparseVectors(
            rows, cells & ((1 << _HASH_BITS) - 1), weights / norms[rows]
        )


@dataclass(frozen=True)
class KernelSVM:
    """A fitted SVM whose weighted landmark vectors are summed into one weight per subsequence."""

    kernel: SubsequenceKernel
    keys: pd.Index
    weights: np.ndarray
    bias: float
    landmarks: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        strings: Sequence[str],
        labels: np.ndarray,
        sample_weights: np.ndarray,
        landmarks: Sequence[str],
    ) -> KernelSVM:
        """Fit on strings labelled 1 or -1, using squared hinge loss weighted by ``sample_weights``."""
        eigenvalues, eigenvectors = np.linalg.eigh(kernel.gram(landmarks, landmarks))
        above_tolerance = eigenvalues > 1e-6 * eigenvalues.max()
        whitening = eigenvectors[:, above_tolerance] / np.sqrt(
            eigenvalues[above_tolerance]
        )
        features = np.column_stack(
            (kernel.gram(strings, landmarks) @ whitening, np.ones(len(strings)))
        )
        coef = _fit_linear_svm(features, labels, sample_weights)

        landmark_vecs = kernel.occurrences(landmarks)
        keys, columns = np.unique(landmark_vecs.keys, return_inverse=True)
        weights = np.bincount(
            columns, landmark_vecs.weights * (whitening @ coef[:-1])[landmark_vecs.rows]
        )
        return cls(kernel, pd.Index(keys), weights, float(coef[-1]), tuple(landmarks))

    def margins(self, strings: Sequence[str]) -> np.ndarray:
        """Return the decision function value for each string. Positive values predict label 1."""
        weights = np.append(
            self.weights, 0.0
        )  # Subsequences in no landmark get index -1, which maps to this zero.
        block_scores = []
        for block in batch_by_size(strings, _BLOCK_CHARS):
            vecs = self.kernel.occurrences(block)
            block_scores.append(
                np.bincount(
                    vecs.rows,
                    vecs.weights * weights[self.keys.get_indexer(vecs.keys)],
                    len(block),
                )
            )
        return np.concatenate(block_scores) + self.bias

    def subsequence_weights(self) -> dict[str, float]:
        """Return ``weights`` keyed by subsequence text instead of by hash."""
        subsequences = {
            first + "".join(rest)
            for padded in (f" {landmark} " for landmark in self.landmarks)
            for length in self.kernel.lengths
            for i, first in enumerate(padded)
            for rest in combinations(
                padded[i + 1 : i + length + self.kernel.max_skipped], length - 1
            )
        }
        weights = dict(zip(self.keys.tolist(), self.weights.tolist()))
        return {
            subsequence: weights[_key(subsequence)]
            for subsequence in sorted(subsequences)
        }


def _key(subsequence: str) -> int:
    hashed = 0
    for character in subsequence:
        hashed = (hashed + ord(character)) * int(_HASH_MULTIPLIER) % (1 << 64)
    return hashed >> (64 - _HASH_BITS)


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a linear SVM by Newton's method on the primal problem; see Keerthi and DeCoste (2005)."""

    def loss(coef: np.ndarray) -> float:
        return (
            coef @ coef
            + sample_weights @ np.maximum(0, 1 - labels * (features @ coef)) ** 2
        )

    coef = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        is_support = labels * (features @ coef) < 1
        weighted = features[is_support].T * sample_weights[is_support]
        hessian = np.eye(len(coef)) + weighted @ features[is_support]
        step = np.linalg.solve(hessian, weighted @ labels[is_support]) - coef
        while loss(coef + step) > loss(coef):
            step /= 2
        coef += step
        if np.abs(step).max() < 1e-6:
            break
    return coef
