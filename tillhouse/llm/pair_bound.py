"""An upper bound on a kernel SVM's margin for two concatenated strings, at a fraction of the kernel's cost.

Each subsequence of a pair lies in the first string, in the second, or across the boundary. The first two cases
are summed once per string, and the third needs only the few characters around the boundary. Weights come from
lookup tables in which rare characters share an entry holding the maximum of their weights. The sum is divided
by the minimum possible norm for a string of the combined length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import combinations

import numpy as np

from tillhouse.llm.string_kernel import KernelSVM

_TABLE_CELLS = 1 << 21
_BLOCK_STRINGS = 1 << 13
# Tolerance that exceeds the rounding error of the single-precision sums.
_ROUNDING = 1e-3


class PairBound:
    def __init__(self, svm: KernelSVM):
        kernel = svm.kernel
        weights = svm.subsequence_weights()
        self._bias = svm.bias
        # Character offsets and decay factor for each subsequence pattern.
        self._shapes = [
            ((0, *rest), kernel.decay ** (rest[-1] + 1 - length))
            for length in kernel.lengths
            for rest in combinations(range(1, length + kernel.max_skipped), length - 1)
        ]
        self._reach = max(kernel.lengths) + kernel.max_skipped - 1
        self._radix = min(256, int(_TABLE_CELLS ** (1 / max(kernel.lengths))))
        boundary_fields = [(name, "u1", (self._reach,)) for name in ("start", "end")]
        self.half_type = np.dtype(
            [("as_first", "f4"), ("as_second", "f4"), ("size", "i4"), *boundary_fields]
        )

        # Code 0 is for characters absent from every landmark; all rare characters share the last code.
        code_points = [
            ord(character) for character, _ in Counter("".join(weights)).most_common()
        ]
        self._codes = np.zeros(max(code_points) + 2, np.int32)
        self._codes[code_points] = np.minimum(
            1 + np.arange(len(code_points)), self._radix - 1
        )
        self._tables = {
            length: np.zeros(self._radix**length, np.float32)
            for length in kernel.lengths
        }
        for length, table in self._tables.items():
            table_weights = {
                text: weight for text, weight in weights.items() if len(text) == length
            }
            codes = self._encoded("".join(table_weights)).reshape(-1, length)
            values = np.array(list(table_weights.values()))
            cells = codes @ self._radix ** np.arange(length)
            is_shared = (codes == self._radix - 1).any(axis=1)
            table[cells[~is_shared]] = values[~is_shared]
            np.maximum.at(table, cells[is_shared], values[is_shared])

    def halves(self, strings: Sequence[str]) -> np.ndarray:
        """Precompute the inputs to the bound as one ``half_type`` record per string."""
        block_starts = range(0, len(strings), _BLOCK_STRINGS)
        return np.concatenate(
            [
                self._halves(strings[start : start + _BLOCK_STRINGS])
                for start in block_starts
            ]
        )

    def greatest_margins(self, halves: np.ndarray) -> np.ndarray:
        """Return an upper bound on the margin for the concatenation of each adjacent pair in ``halves``."""
        totals = halves["as_first"][:-1] + halves["as_second"][1:]
        for start in range(0, len(totals), _BLOCK_STRINGS):
            totals[start : start + _BLOCK_STRINGS] += self._across_seams(
                halves[start : start + _BLOCK_STRINGS + 1]
            )
        padded_sizes = (halves["size"][:-1] + halves["size"][1:] + 2).astype(np.float32)
        # The norm is smallest when no subsequence repeats.
        min_squared_norms = sum(
            decay**2 * np.maximum(0, padded_sizes - offsets[-1])
            for offsets, decay in self._shapes
        )
        return (
            np.maximum(totals, 0) / np.sqrt(min_squared_norms) + self._bias + _ROUNDING
        )

    def _halves(self, strings: Sequence[str]) -> np.ndarray:
        separator = "\0" * self._reach
        sizes = np.array(list(map(len, strings)))
        codes = self._encoded(
            f"{separator} " + f" {separator} ".join(strings) + f" {separator}"
        )
        trailing_pads = np.cumsum(sizes + self._reach + 2) - 1
        leading_pads = trailing_pads - sizes - 1
        digits = self._digits(codes)
        num_positions = len(codes) - self._reach
        sums_by_start, sums_by_end = np.zeros((2, len(codes)))
        for offsets, decay in self._shapes:
            cells = sum(
                digit[offset : offset + num_positions]
                for digit, offset in zip(digits, offsets)
            )
            weights = decay * self._tables[len(offsets)].take(cells)
            sums_by_start[:num_positions] += weights
            sums_by_end[trailing_pads] += weights[trailing_pads - offsets[-1]]
        totals = np.add.reduceat(sums_by_start, leading_pads)
        steps = np.arange(self._reach)
        halves = np.empty(len(strings), self.half_type)
        halves["as_first"], halves["as_second"] = (
            totals - sums_by_end[trailing_pads],
            totals - sums_by_start[leading_pads],
        )
        halves["start"] = codes[leading_pads[:, None] + 1 + steps]
        halves["end"] = codes[trailing_pads[:, None] - self._reach + steps]
        halves["size"] = sizes
        return halves

    def _across_seams(self, halves: np.ndarray) -> np.ndarray:
        digits = self._digits(
            np.vstack((halves["end"][:-1].T, halves["start"][1:].T)).astype(
                np.int32, order="C"
            )
        )
        return sum(
            decay
            * self._tables[len(offsets)].take(
                sum(digit[start + offset] for digit, offset in zip(digits, offsets))
            )
            for offsets, decay in self._shapes
            for start in range(self._reach - offsets[-1], self._reach)
        )

    def _digits(self, codes: np.ndarray) -> list[np.ndarray]:
        return [codes * self._radix**power for power in range(max(self._tables))]

    def _encoded(self, text: str) -> np.ndarray:
        return self._codes.take(
            np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
        )
