"""Calibrate classifier margins into probabilities using a small set of noisy labels.

Implements Platt scaling with two extensions. The slopes are regularised towards a prior instead of zero, so a
small training set preserves the classifier's decision boundary. The fit also estimates the fraction of negative
examples mislabelled as positive, so that label noise does not flatten the curve.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_SLOPE_PENALTY, _INTERCEPT_PENALTY = 1.0, 0.1
_INITIAL_MISLABEL_RATE = 0.01
# Damp the Newton updates: full steps overshoot when the classes are nearly separable.
_STEPS, _STEP_SIZE = 300, 0.3


def fit_calibration_curve(
    margins: np.ndarray, labels: np.ndarray, prior_slopes: Sequence[float]
) -> list[float]:
    """Fit the positive-class log-odds and return one slope per column of ``margins``, followed by the intercept."""
    features = np.column_stack((margins, np.ones(len(margins))))
    prior = np.array([*prior_slopes, 0.0])
    penalty = np.diag([_SLOPE_PENALTY] * len(prior_slopes) + [_INTERCEPT_PENALTY])
    coefficients = prior.copy()
    mislabel_rate = _INITIAL_MISLABEL_RATE
    for _ in range(_STEPS):
        probs = (1 + np.tanh(features @ coefficients / 2)) / 2
        posteriors = labels * probs / (probs + mislabel_rate * (1 - probs))
        mislabel_rate = ((labels - posteriors).sum() + 0.5) / (
            (1 - posteriors).sum() + 1
        )
        gradient = features.T @ (probs - posteriors) + penalty @ (coefficients - prior)
        hessian = (features.T * probs * (1 - probs)) @ features + penalty
        coefficients -= _STEP_SIZE * np.linalg.solve(hessian, gradient)
    return coefficients.tolist()
