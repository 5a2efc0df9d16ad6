"""Shared training utilities: bounded deterministic sampling, cross-validation folds and optimizers."""

from collections import deque
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, crc32

from gridwright.functions.numbers import deterministic_uniform
from gridwright.plans.skew import LookupTable

_MEMORY, _TOLERANCE = 6, 0.01
_STEP_LENGTHS = [4.0**-n for n in range(10)]


def fold_id(n_folds: int) -> Column:
    """Return a document's fold: the CRC-32 of its doc_id as a string, modulo ``n_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def balanced_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows with a non-null ``doc_id`` and ``label``, using an equal quota per label.

    Rows are sampled by a hash of their ID, so the result does not depend on input partitioning.
    """
    valid_df = df.filter("doc_id IS NOT NULL AND label IS NOT NULL")
    counts = LookupTable(
        valid_df.groupBy("label").agg(count("*").alias("label_rows")), ["label"]
    )
    quota = max_rows / max(counts.table.count(), 1)
    approx_rank = deterministic_uniform("doc_id", seed=0) * col("label_rows")
    return (
        counts.attach_to(valid_df)
        .filter(approx_rank < quota)
        .orderBy(approx_rank, "doc_id")
        .limit(max_rows)
        .drop("label_rows")
    )


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015). The learning rate decays linearly to zero over ``steps``."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, steps: int
    ):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = learning_rate
        self._steps = steps
        self._done = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        learning_rate = self._rate * (1 - self._done / self._steps)
        self._done += 1
        learning_rate *= (1 - 0.999**self._done) ** 0.5 / (1 - 0.9**self._done)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    lower_bounds: np.ndarray,
) -> np.ndarray:
    """Minimize a positive loss with projected L-BFGS, subject to elementwise ``lower_bounds``.

    ``objective`` returns the loss and its gradient; the array passed to it is later modified in place. Stops when
    the last six steps together reduce the loss by less than 1%, or when no step reduces it.
    """
    params, (loss, gradient) = initial_params.copy(), objective(initial_params)
    history = deque(maxlen=_MEMORY)
    losses = deque([np.inf], maxlen=_MEMORY)
    while losses[0] - loss > _TOLERANCE * loss:
        free = np.flatnonzero((params > lower_bounds) | (gradient < 0))
        if not gradient[free].any():
            break
        direction = _lbfgs_direction(
            gradient[free], (step.at(free) for step in history)
        )
        previous_params = params[free]
        for step_length in _STEP_LENGTHS:
            params[free] = np.maximum(
                previous_params + step_length * direction, lower_bounds[free]
            )
            trial_loss, trial_gradient = objective(params)
            if trial_loss < loss:
                history.append(
                    _Step.of(
                        free, params[free] - previous_params, trial_gradient - gradient
                    )
                )
                losses.append(loss)
                loss, gradient = trial_loss, trial_gradient
                break
        else:
            params[free] = previous_params
            if not history:
                break
            history.clear()
    return params


class _Step(NamedTuple):
    """An L-BFGS history entry.

    ``move`` holds the nonzero parameter deltas, ``places`` their indices, and ``change`` the dense gradient delta.
    """

    places: np.ndarray
    move: np.ndarray
    change: np.ndarray

    @classmethod
    def of(
        cls, indices: np.ndarray, step: np.ndarray, grad_delta: np.ndarray
    ) -> "_Step":
        nonzero = step != 0
        index_dtype = np.min_scalar_type(len(grad_delta))
        return cls(
            indices[nonzero].astype(index_dtype),
            step[nonzero].astype(np.float32),
            grad_delta.astype(np.float32),
        )

    def at(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        dense_step = np.zeros_like(self.change)
        dense_step[self.places] = self.move
        return dense_step[indices], self.change[indices]


def _lbfgs_direction(
    gradient: np.ndarray, history: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the descent direction from past steps and gradient deltas using the L-BFGS two-loop recursion."""
    pairs = [
        (step, grad_delta, curvature)
        for step, grad_delta in history
        if (curvature := (step * grad_delta).sum()) > 1e-16
    ]
    if not pairs:
        return -gradient / np.square(gradient).sum() ** 0.5
    direction, alphas = -gradient, []
    for step, grad_delta, curvature in reversed(pairs):
        alphas.append((step * direction).sum() / curvature)
        direction -= alphas[-1] * grad_delta
    _, grad_delta, curvature = pairs[-1]
    direction *= curvature / np.square(grad_delta).sum()
    for (step, grad_delta, curvature), alpha in zip(pairs, reversed(alphas)):
        direction += (alpha - (grad_delta * direction).sum() / curvature) * step
    return direction
