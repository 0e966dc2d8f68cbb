import numpy as np
import pytest

from tillhouse.llm.calibration import fit_calibration_curve


@pytest.mark.parametrize("mislabelled", [0.0, 0.05])
def test_large_sample_recovers_true_coefficients(mislabelled):
    rng = np.random.default_rng(0)
    margins = rng.uniform(-3, 3, (20_000, 2))
    is_positive = rng.random(len(margins)) < 1 / (1 + np.exp(1 - margins @ [2, 1]))
    labels = is_positive | (rng.random(len(margins)) < mislabelled)
    assert fit_calibration_curve(margins, labels, [4.0, 0.0]) == pytest.approx(
        [2, 1, -1], abs=0.15
    )


def test_small_sample_preserves_decision_boundary():
    slope, intercept = fit_calibration_curve(
        np.array([[-1.0], [-1.0], [2.0]]), np.array([False, False, True]), [4.0]
    )
    assert slope > 3.5 and abs(intercept / slope) < 0.25


@pytest.mark.parametrize("margin", [-1.0, 0.0, 1.0, 3.0])
def test_uninformative_margins_give_rare_label_low_probability(margin):
    slope, intercept = fit_calibration_curve(
        np.full((5000, 1), margin), np.arange(5000) % 10 == 0, [4.0]
    )
    assert -10 < slope * margin + intercept < -2
