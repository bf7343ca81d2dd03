"""The Adam optimiser (Kingma and Ba, 2015), used to train small models on bounded samples."""

from collections.abc import Sequence

import numpy as np


class Adam:
    """Updates ``weights`` in place. The learning rate decays linearly from ``rate`` to zero over ``steps`` updates."""

    def __init__(self, weights: Sequence[np.ndarray], rate: float, steps: int):
        self._weights = weights
        self._rate = rate
        self._steps = steps
        self._taken = 0
        self._means = [np.zeros_like(weight) for weight in weights]
        self._squares = [np.zeros_like(weight) for weight in weights]

    def update(self, gradients: Sequence[np.ndarray]) -> None:
        """Perform one optimisation step. ``gradients`` must be in the same order as the weights."""
        learning_rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        for weight, gradient, first_moment, second_moment in zip(
            self._weights, gradients, self._means, self._squares
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._taken)) + 1e-8
            weight -= (
                learning_rate * first_moment / (1 - 0.9**self._taken) / denominator
            )
