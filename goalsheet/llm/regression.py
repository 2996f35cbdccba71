"""L2-regularised logistic regression on a bounded sample, using a truncated Newton method.

Spark's logistic regression standardises every feature before optimising. That discards informative
feature scaling, and on collinear n-grams it needs a thousand iterations, each a Spark job. Newton
steps solved by conjugate gradients (Lin, Weng and Keerthi, 2008) preserve the scaling.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np

# The fit has converged once a Newton step's expected decrease in regularised loss is below this.
_TOLERANCE = 1e-4
# Conjugate gradients stop once the residual norm falls to this fraction of the gradient norm.
_CG_TOLERANCE = 0.1
# The line search halves the step until it achieves this fraction of the expected decrease.
_ARMIJO_FACTOR = 0.01
# The Hessian omits the lowest-curvature rows, up to a total of this fraction of the L2 penalty.
_NEGLIGIBLE_CURVATURE = 0.5


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


@dataclass(frozen=True)
class ScaledSets:
    """A sparse matrix with one row per set of feature indices and values taken from ``scales``.

    An implicit last column of ones represents the intercept. Matrix products do not copy the sets.
    """

    sets: Sequence[np.ndarray]
    scales: np.ndarray

    def _sums(self, feature_values: np.ndarray) -> np.ndarray:
        return np.array([feature_values.take(indices).sum() for indices in self.sets])

    def times(self, coefficients: np.ndarray) -> np.ndarray:
        return self._sums(coefficients[:-1] * self.scales) + coefficients[-1]

    def transposed_times(self, row_values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.scales))
        for indices, value in zip(self.sets, row_values):
            np.add.at(sums, indices, value)
        return np.append(sums * self.scales, row_values.sum())

    def squared_norms(self) -> np.ndarray:
        return self._sums(self.scales**2) + 1

    def where(self, mask: np.ndarray) -> "ScaledSets":
        return ScaledSets(list(compress(self.sets, mask)), self.scales)


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve ``matvec(x) = rhs`` for a positive definite linear operator."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    sq_norm = rhs @ rhs
    threshold = _CG_TOLERANCE**2 * sq_norm
    while sq_norm > threshold:
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_sq_norm = sq_norm
        sq_norm = residual @ residual
        direction = residual + sq_norm / prev_sq_norm * direction
    return solution


def _newton_step(
    features: ScaledSets,
    curvatures: np.ndarray,
    penalties: np.ndarray,
    gradient: np.ndarray,
) -> np.ndarray:
    """Compute the Newton step, skipping well-classified rows that barely affect the Hessian."""
    contributions = curvatures * features.squared_norms()
    sorted_contributions = np.sort(contributions)
    cutoff = np.searchsorted(
        np.cumsum(sorted_contributions[:-1]), _NEGLIGIBLE_CURVATURE * penalties.max()
    )
    is_active = contributions >= sorted_contributions[cutoff]
    features, curvatures = features.where(is_active), curvatures[is_active]

    def hessian_vector_product(vector: np.ndarray) -> np.ndarray:
        return (
            features.transposed_times(curvatures * features.times(vector))
            + penalties * vector
        )

    return _conjugate_gradients(hessian_vector_product, -gradient)


def fit_logistic(
    features: ScaledSets,
    labels: np.ndarray,
    weights: np.ndarray,
    l2_penalty: float,
    max_iterations: int,
) -> np.ndarray | None:
    """Return the coefficients followed by the intercept, or None if not converged in ``max_iterations``.

    Minimises the weighted log loss plus ``l2_penalty`` times half the sum of squared coefficients.
    """
    signs = 2.0 * labels - 1
    penalties = np.append(np.full(len(features.scales), l2_penalty), 0)

    def loss(params: np.ndarray, margins: np.ndarray) -> float:
        return weights @ np.logaddexp(0, -signs * margins) + penalties @ params**2 / 2

    params, margins = np.zeros(len(penalties)), np.zeros(len(labels))
    for _ in range(max_iterations):
        probabilities = sigmoid(margins)
        gradient = (
            features.transposed_times(weights * (probabilities - labels))
            + penalties * params
        )
        step = _newton_step(
            features, weights * probabilities * sigmoid(-margins), penalties, gradient
        )
        expected_decrease = -gradient @ step
        margin_step = features.times(step)
        step_size = 1.0
        if expected_decrease < _TOLERANCE:
            return params + step
        current_loss = loss(params, margins)
        min_decrease = _ARMIJO_FACTOR * expected_decrease
        while (
            loss(params + step_size * step, margins + step_size * margin_step)
            > current_loss - step_size * min_decrease
        ):
            step_size /= 2
        params, margins = params + step_size * step, margins + step_size * margin_step
    return None
