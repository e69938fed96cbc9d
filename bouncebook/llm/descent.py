"""Stochastic gradient descent for the small models that score documents."""

from collections.abc import Callable, Sequence

import numpy as np

_MOMENTUM, _MEMORY = 0.9, 0.999


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values.astype(np.float64))


def minimize(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[np.ndarray], Sequence[np.ndarray]],
    l1_penalties: Sequence[np.ndarray | float],
    num_examples: int,
    num_steps: int,
    learning_rate: float = 0.1,
    batch_size: int = 256,
) -> None:
    """Optimize ``parameters`` in place with Adam, applying an L1 penalty as a proximal step.

    ``gradient_fn`` takes a batch of example indices and returns the gradient of their mean loss
    for each parameter array. The result is deterministic.
    """
    rng = np.random.default_rng(0)
    first_moments = [np.zeros_like(param) for param in parameters]
    second_moments = [np.zeros_like(param) for param in parameters]
    for step in range(1, num_steps + 1):
        batch = rng.choice(num_examples, min(batch_size, num_examples), replace=False)
        decayed_rate = learning_rate * min(1.0, 2 * (1 - (step - 1) / num_steps))
        for param, gradient, first_moment, second_moment, penalty in zip(
            parameters,
            gradient_fn(batch),
            first_moments,
            second_moments,
            l1_penalties,
            strict=True,
        ):
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _MEMORY) * (gradient**2 - second_moment)
            step_size = decayed_rate / (
                np.sqrt(second_moment / (1 - _MEMORY**step)) + 1e-8
            )
            param -= step_size * first_moment / (1 - _MOMENTUM**step)
            param -= np.clip(param, -step_size * penalty, step_size * penalty)
