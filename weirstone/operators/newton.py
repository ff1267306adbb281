"""Newton solver for maximum-likelihood logistic regression, with one pass over the cached examples per step.

Each step is solved by preconditioned conjugate gradient. The preconditioner uses the exact Hessian for the first
``DENSE_SLOTS`` slots and its diagonal for the rest, so models within that size need no additional passes. The
objective is unregularised and is the same for any number of slots.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from weirstone.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

DENSE_SLOTS = 512
MAX_STEPS = 100
MAX_CONJUGATE_STEPS = 50
# A step is stalled if its predicted improvement in mean log-likelihood is below this threshold.
STALL_TOLERANCE = 1e-8
# Weights that are still changing after this many stalled steps are diverging.
MAX_STALLED_STEPS = 8


class Examples(NamedTuple):
    """Sparse rows of (slot, value) pairs, each with a label of -1 or 1 and a normalised sample weight."""

    slots: np.ndarray
    values: np.ndarray
    signs: np.ndarray
    shares: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return (self.values * weights[self.slots]).sum(axis=1)

    def by_slot(self, terms: np.ndarray, dim: int) -> np.ndarray:
        return np.bincount(self.slots.ravel(), terms.ravel(), dim)

    def curvatures(self, weights: np.ndarray) -> np.ndarray:
        odds = np.exp(-np.abs(self.times(weights)))
        return self.shares * odds / (1 + odds) ** 2


def maximise_likelihood(
    blocks: RDD, dim: int, numeric_idx: slice
) -> tuple[np.ndarray, bool]:
    """Fit blocks of ``Examples`` arrays, returning the weights and whether they converged to a finite maximum.

    No finite maximum exists under complete separation, or separation by the slots in ``numeric_idx``. A category
    seen with only one class is not treated as separation: its weight grows until further gains are negligible.
    """
    weights = np.zeros(dim)
    step = np.zeros(dim)
    best_loss = np.inf
    stalled_steps = 0
    for _ in range(MAX_STEPS):
        loss, gradient, diagonal, dense = _sum_over_blocks(
            blocks, partial(_compute_derivatives, weights=weights + step)
        )
        if not loss <= best_loss * (1 + 1e-12):
            step = step / 2
            continue
        weights = weights + step
        best_loss = loss
        solve = _build_preconditioner(diagonal, dense)
        step = (
            solve(-gradient)
            if len(dense) == dim
            else _solve_conjugate_gradient(blocks, weights, -gradient, solve)
        )
        stalled_steps = stalled_steps + 1 if -gradient @ step < STALL_TOLERANCE else 0
        if stalled_steps and np.all(
            np.abs(step[numeric_idx])
            <= 1e-4 * np.maximum(np.abs(weights[numeric_idx]), 1)
        ):
            # With separable classes, the next step would still remove a large fraction of the remaining loss.
            return weights + step, bool(-gradient @ step < loss / 10)
        if stalled_steps == MAX_STALLED_STEPS:
            break
    return weights, False


def _sum_over_blocks(blocks: RDD, block_fn: Callable[[Examples], tuple]) -> tuple:
    partial_sums = blocks.map(lambda arrays: block_fn(Examples(*arrays)))
    return partial_sums.treeReduce(lambda left, right: tuple(map(np.add, left, right)))


def _compute_derivatives(examples: Examples, weights: np.ndarray) -> tuple:
    """Return the loss, the gradient, the Hessian diagonal and the Hessian's leading dense block."""
    dim = len(weights)
    dense_dim = min(len(weights), DENSE_SLOTS)
    margins = examples.signs * examples.times(weights)
    logit_gradients = (
        -examples.shares * examples.signs * np.exp(-np.logaddexp(0, margins))
    )
    weighted_values = examples.values * examples.curvatures(weights)[:, None]
    indices = np.minimum(examples.slots, dense_dim)
    dense = np.zeros((dense_dim + 1) ** 2)
    for index, value in zip(indices.T, examples.values.T, strict=True):
        flat_indices = index[:, None] * (dense_dim + 1) + indices
        dense += np.bincount(
            flat_indices.ravel(), (value[:, None] * weighted_values).ravel(), len(dense)
        )
    return (
        examples.shares @ np.logaddexp(0, -margins),
        examples.by_slot(examples.values * logit_gradients[:, None], dim),
        examples.by_slot(examples.values * weighted_values, dim),
        dense.reshape(dense_dim + 1, -1)[:dense_dim, :dense_dim],
    )


def _hessian_vector_product(
    examples: Examples, weights: np.ndarray, direction: np.ndarray
) -> tuple:
    weighted_projection = examples.curvatures(weights) * examples.times(direction)
    return (
        examples.by_slot(examples.values * weighted_projection[:, None], len(weights)),
    )


def _build_preconditioner(
    diagonal: np.ndarray, dense: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build an approximate inverse Hessian. Unidentifiable directions, such as a constant feature, get a zero step."""
    scale = np.divide(
        1, np.sqrt(diagonal), out=np.zeros_like(diagonal), where=diagonal > 1e-200
    )
    head, tail = np.split(scale, [len(dense)])
    inverse = np.outer(head, head) * np.linalg.pinv(
        dense * np.outer(head, head), rcond=1e-13, hermitian=True
    )
    return lambda vector: np.concatenate(
        [inverse @ vector[: len(dense)], tail**2 * vector[len(dense) :]]
    )


def _solve_conjugate_gradient(
    blocks: RDD,
    weights: np.ndarray,
    residual: np.ndarray,
    precondition: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    step = np.zeros(len(weights))
    direction = precondition(residual)
    norm_sq = initial_norm_sq = residual @ direction
    for _ in range(MAX_CONJUGATE_STEPS):
        if norm_sq <= max(1e-4 * initial_norm_sq, 1e-20):
            break
        (hvp,) = _sum_over_blocks(
            blocks,
            partial(_hessian_vector_product, weights=weights, direction=direction),
        )
        step_size = norm_sq / (direction @ hvp)
        step = step + step_size * direction
        residual = residual - step_size * hvp
        norm_sq, prev_norm_sq = residual @ precondition(residual), norm_sq
        direction = precondition(residual) + norm_sq / prev_norm_sq * direction
    return step
