"""The Adam optimizer (Kingma and Ba, 2015) for a flat parameter array."""

import numpy as np


class Adam:
    """Adam optimizer that updates `parameters` in place."""

    FIRST_DECAY, SECOND_DECAY, FLOOR = 0.9, 0.99, 1e-8

    def __init__(self, parameters: np.ndarray) -> None:
        self._parameters = parameters
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._steps = 0

    def step(self, gradient: np.ndarray, lr: float) -> np.ndarray:
        """Apply one optimization step and return each parameter's effective learning rate."""
        self._steps += 1
        # A tiny offset stops the moments of unused parameters from becoming slow subnormal floats.
        gradient = gradient + 1e-15
        self._mean += (1 - self.FIRST_DECAY) * (gradient - self._mean)
        self._square += (1 - self.SECOND_DECAY) * (gradient * gradient - self._square)
        effective_lr = lr / (
            np.sqrt(self._square / (1 - self.SECOND_DECAY**self._steps)) + self.FLOOR
        )
        self._parameters -= (
            effective_lr * self._mean / (1 - self.FIRST_DECAY**self._steps)
        )
        return effective_lr
