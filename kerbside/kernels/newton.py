"""Batched Newton's method for fitting several small logistic regression models."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MAX_PASSES = 200
# The gain and rounding tolerances are relative to the objective value.
_SMALL_GAIN_TOLERANCE = 1e-9
_ZERO_GAIN_TOLERANCE = 1e-40
_ROUNDING_TOLERANCE = 1e-12
_NEGLIGIBLE_LOSS = 1e-6
_SUFFICIENT_DECREASE = 1e-4
_COLLINEARITY_TOLERANCE = 1e-13


class Loss(NamedTuple):
    """Total loss, gradient and Hessian of m models with d weights: shapes (m,), (m, d) and (m, d, d)."""

    value: np.ndarray
    gradient: np.ndarray
    hessian: np.ndarray

    @property
    def curvature(self) -> np.ndarray:
        return np.linalg.diagonal(self.hessian)

    def convex(self) -> "Loss":
        """Return this loss with the Hessian's negative eigenvalues clipped to zero."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.hessian)
        return self._replace(
            hessian=self.hessian
            - (eigenvectors * np.minimum(eigenvalues, 0)[:, None, :]) @ eigenvectors.mT
        )

    def moved_by(self, step: np.ndarray) -> "Loss":
        """Return the second-order Taylor approximation of this loss after adding `step` to the weights."""
        gradient_delta = (self.hessian @ step[..., None])[..., 0]
        return Loss(
            self.value + np.vecdot(step, self.gradient + gradient_delta / 2),
            self.gradient + gradient_delta,
            self.hessian,
        )


class OptimisationResult(NamedTuple):
    """The fitted `weights`, their penalised `objective` and their unpenalised `loss`."""

    weights: np.ndarray
    objective: np.ndarray
    loss: Loss


def minimise(
    loss_fn: Callable[[np.ndarray], Loss],
    prior_mean: np.ndarray,
    prior_precision: np.ndarray,
    initial_weights: np.ndarray | None = None,
) -> OptimisationResult:
    """Minimise each model's loss plus `(w - prior_mean)' prior_precision (w - prior_mean) / 2`.

    `loss_fn` is called once per iteration for all models. If a step overshoots, the line search
    backtracks to the intersection of the tangents at its endpoints. If that happens after a warm start
    from `initial_weights`, the solver restarts from zero, where no row has an extreme loss.

    A small expected gain does not prove convergence: a single outlier can dominate the curvature
    and mask the gain from all other rows. The curvature must therefore have stabilised as well.
    """

    def add_penalty(weights: np.ndarray, loss: Loss) -> Loss:
        penalty_gradient = (prior_precision @ (weights - prior_mean)[..., None])[..., 0]
        return Loss(
            loss.value + np.vecdot(weights - prior_mean, penalty_gradient) / 2,
            loss.gradient + penalty_gradient,
            loss.hessian + prior_precision,
        )

    weights = (
        np.zeros_like(prior_mean) if initial_weights is None else initial_weights.copy()
    )
    loss = loss_fn(weights)
    step_size = np.ones(len(prior_mean))
    curvature_stable = np.full(len(prior_mean), False)
    for _ in range(MAX_PASSES):
        objective = add_penalty(weights, loss)
        step = step_size[:, None] * _solve_newton_step(
            objective.hessian, objective.gradient
        )
        gain = np.vecdot(objective.gradient, step)
        active = (
            gain
            > objective.value
            * np.where(curvature_stable, _SMALL_GAIN_TOLERANCE, _ZERO_GAIN_TOLERANCE)
        ) & (objective.value > _NEGLIGIBLE_LOSS)
        if not active.any():
            return OptimisationResult(weights, objective.value, loss)

        trial_weights = weights - active[:, None] * step
        trial_loss = loss_fn(trial_weights)
        trial_objective = add_penalty(trial_weights, trial_loss)
        accepted = active & (
            trial_objective.value
            <= objective.value * (1 + _ROUNDING_TOLERANCE) - _SUFFICIENT_DECREASE * gain
        )
        rejected = active & ~accepted
        trial_slope = -np.vecdot(trial_objective.gradient, step)
        if initial_weights is not None and rejected.any():
            return minimise(loss_fn, prior_mean, prior_precision)
        step_size[rejected] *= np.clip(
            (objective.value - trial_objective.value + trial_slope)[rejected]
            / (gain + trial_slope)[rejected],
            0.01,
            0.9,
        )
        step_size[accepted] = 1.0
        curvature_stable[accepted] = np.isclose(
            trial_objective.curvature, objective.curvature, rtol=0.1
        ).all(axis=1)[accepted]
        for current, updated in zip((weights, *loss), (trial_weights, *trial_loss)):
            current[accepted] = updated[accepted]
    raise ArithmeticError(f"the logistic fit did not converge in {MAX_PASSES} passes")


def _solve_newton_step(hessian: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    """Solve for the Newton step with the Hessian scaled to a unit diagonal, ignoring collinear directions."""
    scale = np.sqrt(np.linalg.diagonal(hessian))
    scale = np.where(scale > 0, scale, 1.0)
    inverse = np.linalg.pinv(
        hessian / scale[:, :, None] / scale[:, None, :],
        rcond=_COLLINEARITY_TOLERANCE,
        hermitian=True,
    )
    return (inverse @ (gradient / scale)[..., None])[..., 0] / scale


def grouped_loss(
    features: np.ndarray,
    n_rows: np.ndarray,
    n_positive: np.ndarray,
    weights: np.ndarray,
) -> Loss:
    """Compute the log loss over g groups of identical rows: `features` is (g, d), `n_rows` (g,), `n_positive` (m, g)."""
    margin = weights @ features.T
    positive_loss = np.logaddexp(0, -margin)
    negative_loss = np.logaddexp(0, margin)
    return Loss(
        (n_positive * positive_loss + (n_rows - n_positive) * negative_loss).sum(
            axis=1
        ),
        (n_rows * np.exp(-positive_loss) - n_positive) @ features,
        np.einsum(
            "mg,gi,gj->mij",
            n_rows * np.exp(-positive_loss - negative_loss),
            features,
            features,
        ),
    )
