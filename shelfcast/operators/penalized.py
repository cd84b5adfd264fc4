"""Elastic net solver that computes linear model coefficients from a correlation matrix of any size."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shelfcast.operators.scatter import SymmetricMatrix

MAX_DIRECT_WIDTH = 1024
"""Largest linear system to solve by factorisation. Larger ones use conjugate gradients, with the same result."""

# Directions in which standardised features vary less than this are treated as exactly collinear.
_RANK_TOLERANCE = 1e-11
# Stopping tolerances and the maximum violation accepted in a result, all relative to the target.
_RESIDUAL_TOLERANCE = 1e-14
_OPTIMALITY_TOLERANCE = 1e-10
_MAX_OPTIMALITY_VIOLATION = 1e-5
_STEPS_PER_CHECK = 50
_MAX_STEPS = 100_000


class ConvergenceError(ArithmeticError):
    """Raised when the solver fails to converge."""


def solve_elastic_net(
    correlation: np.ndarray | SymmetricMatrix, target: np.ndarray, l1: float, l2: float
) -> np.ndarray:
    """Return the ``w`` that minimises ``w'Cw / 2 - target'w + l1 * sum|w| + l2 * sum(w^2) / 2``.

    Nested categories make ``C`` singular. The minimum-norm solution is returned, so the result
    does not depend on feature order. Raises ``ConvergenceError`` if the result does not satisfy
    the KKT optimality conditions.
    """
    if not target.any():
        return np.zeros(len(target))
    if len(target) <= MAX_DIRECT_WIDTH and not isinstance(correlation, np.ndarray):
        correlation = correlation.dense()
    problem = _ElasticNetProblem(correlation, target, l1, l2)
    weights = problem.find_signs() if l1 else problem.given_signs(np.ones(len(target)))
    if not (violation := problem.violation(weights)) <= _MAX_OPTIMALITY_VIOLATION:
        raise ConvergenceError(
            f"the linear fit stopped {violation:.3g} short of optimal"
        )
    return weights


@dataclass(frozen=True, eq=False)
class _ElasticNetProblem:
    correlation: np.ndarray | SymmetricMatrix
    target: np.ndarray
    l1: float
    l2: float

    def curve(self, weights: np.ndarray) -> np.ndarray:
        return self.correlation @ weights + self.l2 * weights

    def violation(self, weights: np.ndarray) -> float:
        """Return the largest KKT violation of ``weights``, relative to the target; at most zero at a minimum."""
        neg_gradient = self.target - self.curve(weights)
        violations = np.where(
            weights == 0,
            np.abs(neg_gradient) - self.l1,
            np.abs(neg_gradient - self.l1 * np.sign(weights)),
        )
        return violations.max() / np.abs(self.target).max()

    def find_signs(self) -> np.ndarray:
        """Solve for the weights, using accelerated proximal gradient descent (FISTA) to find the active set.

        With fixed signs the problem is a linear system, so an exact solve is tried whenever they change.
        """
        step_size = 1 / self._greatest_curvature()
        weights = extrapolated = signs = np.zeros(len(self.target))
        momentum_steps = 0
        for _ in range(_MAX_STEPS // _STEPS_PER_CHECK):
            for _ in range(_STEPS_PER_CHECK):
                updated = extrapolated + step_size * (
                    self.target - self.curve(extrapolated)
                )
                thresholded = np.sign(updated) * np.maximum(
                    np.abs(updated) - step_size * self.l1, 0
                )
                momentum_steps = (
                    0
                    if (extrapolated - thresholded) @ (thresholded - weights) > 0
                    else momentum_steps + 1
                )
                weights, extrapolated = thresholded, thresholded + momentum_steps / (
                    momentum_steps + 3
                ) * (thresholded - weights)
            prev_signs, signs = signs, np.sign(weights)
            exact_candidates = (
                [] if np.array_equal(prev_signs, signs) else [self.given_signs(signs)]
            )
            for candidate in (*exact_candidates, weights):
                if self.violation(candidate) <= _OPTIMALITY_TOLERANCE:
                    return candidate
        return weights

    def given_signs(self, signs: np.ndarray) -> np.ndarray:
        """Return the minimum-norm solution, assuming the coefficients have the given signs."""
        active = signs != 0
        rhs = active * (self.target - self.l1 * signs)
        if not isinstance(self.correlation, np.ndarray):
            return self._conjugate_gradients(active, rhs)
        hessian = self.correlation[np.ix_(active, active)] + self.l2 * np.eye(
            np.count_nonzero(active)
        )
        weights = np.zeros(len(rhs))
        if self.l2 > _RANK_TOLERANCE**0.5:
            weights[active] = np.linalg.solve(hessian, rhs[active])
        else:
            weights[active] = np.linalg.lstsq(
                hessian, rhs[active], rcond=_RANK_TOLERANCE
            )[0]
        return weights

    def _conjugate_gradients(self, active: np.ndarray, rhs: np.ndarray) -> np.ndarray:
        """Solve the linear system on the active set by conjugate gradients.

        Starting from zero keeps the iterates orthogonal to the null space, giving the minimum-norm solution.
        """
        weights = np.zeros(len(rhs))
        residual = rhs
        direction = rhs
        best_weights = weights
        best_residual_sq = rhs @ rhs
        for _ in range(_MAX_STEPS):
            hessian_product = active * self.curve(direction)
            if direction @ hessian_product <= _RANK_TOLERANCE * (direction @ direction):
                break
            prev_residual_sq = residual @ residual
            step_size = prev_residual_sq / (direction @ hessian_product)
            weights = weights + step_size * direction
            residual = residual - step_size * hessian_product
            direction = residual + (residual @ residual) / prev_residual_sq * direction
            if residual @ residual < best_residual_sq:
                best_weights = weights
                best_residual_sq = residual @ residual
            if best_residual_sq <= _RESIDUAL_TOLERANCE**2 * (rhs @ rhs):
                break
        return best_weights

    def _greatest_curvature(self) -> float:
        """Estimate the Hessian's largest eigenvalue, with a margin because power iteration converges from below."""
        vector = np.random.default_rng(0).normal(size=len(self.target))
        for _ in range(_STEPS_PER_CHECK):
            vector = self.curve(vector / np.linalg.norm(vector))
        return 1.1 * float(np.linalg.norm(vector))
