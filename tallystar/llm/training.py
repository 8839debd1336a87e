"""Gradient steps for the small numpy models."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def fit(params: list[np.ndarray], gradients: Callable[[np.ndarray], list[np.ndarray]], rows: int,
        steps: int, rate: float, batch: int = 64, seed: int = 1) -> None:
    """Change ``params`` in place by Adam, on random batches of row numbers.

    ``gradients`` takes the rows of a batch. The step size falls to zero linearly.
    """
    rng = np.random.default_rng(seed)
    mean, square = ([np.zeros_like(p) for p in params] for _ in range(2))
    order = np.zeros(0, np.int64)
    for step in range(1, steps + 1):
        while len(order) < batch:
            order = np.concatenate([order, rng.permutation(rows)])
        chosen, order = order[:batch], order[batch:]
        now = rate * (1 - step / (steps + 1))
        for p, g, m, s in zip(params, gradients(chosen), mean, square, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= now * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)
