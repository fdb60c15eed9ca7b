"""Finite-difference checks for analytic gradients."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pytest


def assert_gradients_match(
    weights: dict[str, np.ndarray], loss_and_gradients: Callable
) -> None:
    """Check each gradient against central differences along its own and a random direction."""
    _, gradients = loss_and_gradients()
    for name, array in weights.items():
        grad_norm = float(np.linalg.norm(gradients[name]))
        noise = np.random.default_rng(0).normal(size=array.shape) * (
            gradients[name] != 0
        )
        for direction in (gradients[name] / grad_norm, noise / np.linalg.norm(noise)):
            original, losses = array.copy(), []
            for step in (2e-3, -2e-3):
                array[...] = original + step * direction
                losses.append(float(loss_and_gradients()[0]))
            array[...] = original
            expected = float((gradients[name] * direction).sum())
            tolerance = 0.02 * grad_norm + 1e-4
            assert (losses[0] - losses[1]) / 4e-3 == pytest.approx(
                expected, abs=tolerance
            ), name
