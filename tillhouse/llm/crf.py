"""A binary linear-chain conditional random field (CRF); see Lafferty, McCallum and Pereira (2001).

A chain is a sequence of items, each represented as a list of feature names.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np

Chain = Sequence[Sequence[str]]


@dataclass(frozen=True)
class LinearChainCRF:
    """A fitted CRF. ``weights`` score features for the True label; ``transitions[a][b]`` scores label b after a."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def decode(self, chain: Chain) -> list[bool]:
        """Return the most likely label sequence using Viterbi decoding. Ties resolve to False."""
        (neg_to_neg, neg_to_pos), (pos_to_neg, pos_to_pos) = self.transitions
        neg, pos, backpointers = 0.0, 0.0, []
        for index, features in enumerate(chain):
            if index:
                backpointers.append(
                    (
                        pos + pos_to_neg > neg + neg_to_neg,
                        pos + pos_to_pos > neg + neg_to_pos,
                    )
                )
                neg, pos = max(neg + neg_to_neg, pos + pos_to_neg), max(
                    neg + neg_to_pos, pos + pos_to_pos
                )
            pos += sum(map(self.weights.get, features, repeat(0.0)))
        labels = [pos > neg] if chain else []
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


def fit_crf(
    chains: Sequence[Chain],
    labels: Sequence[Sequence[bool]],
    sample_weights: Sequence[float],
    l2: float,
    steps: int = 150,
) -> LinearChainCRF:
    """Fit a CRF with AdaGrad, maximising the conditional likelihood with chains weighted by ``sample_weights``."""
    vocab: dict[str, int] = {}
    items = [item for chain in chains for item in chain]
    feature_ids = np.array(
        [vocab.setdefault(name, len(vocab)) for item in items for name in item]
    )
    item_ids = np.repeat(np.arange(len(items)), [len(item) for item in items])
    lengths = np.array([len(chain) for chain in chains])
    mask = np.arange(lengths.max()) < lengths[:, None]
    item_weights = mask * np.array(sample_weights)[:, None]

    targets = np.zeros(mask.shape, int)
    targets[mask] = [label for chain in labels for label in chain]
    transition_counts = np.bincount(
        (2 * targets[:, :-1] + targets[:, 1:]).ravel(), item_weights[:, 1:].ravel(), 4
    )

    parameters = np.zeros(len(vocab) + 4)
    sum_squared_gradients = np.full_like(parameters, 1e-8)
    scores = np.zeros(mask.shape)
    for _ in range(steps):
        scores[mask] = np.bincount(item_ids, parameters[feature_ids], len(items))
        marginals, pair_marginals = compute_marginals(
            scores, parameters[-4:].reshape(2, 2), mask
        )
        errors = (item_weights * (marginals - targets))[mask]
        transition_errors = (
            np.einsum("ct,ctab->ab", item_weights[:, 1:], pair_marginals).ravel()
            - transition_counts
        )
        gradient = (
            np.append(np.bincount(feature_ids, errors[item_ids]), transition_errors)
            + l2 * parameters
        )
        sum_squared_gradients += gradient**2
        parameters -= 0.5 * gradient / np.sqrt(sum_squared_gradients)
    return LinearChainCRF(
        dict(zip(vocab, parameters.tolist())), parameters[-4:].reshape(2, 2).tolist()
    )


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on padded chains. Return each item's P(True) and the marginals of adjacent label pairs."""
    emissions = (1 + np.tanh(np.clip(scores, -30, 30)[..., None] * [-0.5, 0.5])) / 2
    exp_transitions = np.exp(transitions)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for t in range(1, scores.shape[1]):
        forward[:, t] = _normalise(
            forward[:, t - 1] @ exp_transitions * emissions[:, t], 1
        )
    for t in range(scores.shape[1] - 1, 0, -1):
        backward_message = _normalise(
            (emissions[:, t] * backward[:, t]) @ exp_transitions.T, 1
        )
        backward[:, t - 1] = np.where(mask[:, t, None], backward_message, 1.0)
    pair_weights = (
        forward[:, :-1, :, None]
        * exp_transitions
        * (emissions * backward)[:, 1:, None, :]
    )
    return _normalise(forward * backward, 2)[..., 1], _normalise(pair_weights, (2, 3))


def _normalise(weights: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)
