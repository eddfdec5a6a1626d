"""L1-regularised (lasso) logistic regression on a bounded table of aggregated counts."""

from __future__ import annotations

import numpy as np

# Convergence tolerance: the maximum allowed violation of any weight's optimality condition.
_TOLERANCE = 1e-6

_MAX_ROUNDS = 1000
_STEPS_PER_ROUND = 2000
_MIN_CURVATURE = 1e-5


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return (1 + np.tanh(margins / 2)) / 2


def fit_lasso(
    features: np.ndarray, positives: np.ndarray, totals: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit the model and return the intercept followed by the feature weights.

    Row ``features[i]`` represents ``totals[i]`` examples, of which ``positives[i]`` have label 1.

    The objective matches Spark ML's ``LogisticRegression`` with ``elasticNetParam=1``, which runs a job per iteration
    and needs hundreds of iterations on highly correlated features such as rules. Here, each round minimises a
    quadratic approximation of the loss by greedy coordinate descent.
    """
    sample_weights = totals / totals.sum()
    feature_stds = np.sqrt(
        sample_weights @ np.square(features - sample_weights @ features)
    )
    design_matrix = np.column_stack(
        [np.ones(len(features)), features * (feature_stds > _TOLERANCE)]
    )
    penalties = np.append(0, penalty * feature_stds)
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_ROUNDS):
        probs = logistic(design_matrix @ weights)
        gradient = (sample_weights * (probs - positives / totals)) @ design_matrix
        if (
            np.abs(weights - _soft_threshold(weights - gradient, penalties)).max()
            <= _TOLERANCE
        ):
            return weights
        hessian = (
            design_matrix.T
            * (sample_weights * np.maximum(probs * (1 - probs), _MIN_CURVATURE))
            @ design_matrix
        )
        hessian_diag = np.maximum(hessian.diagonal(), np.finfo(float).tiny)
        for _ in range(_STEPS_PER_ROUND):
            deltas = (
                _soft_threshold(hessian_diag * weights - gradient, penalties)
                / hessian_diag
                - weights
            )
            best_index = np.argmax(hessian_diag * deltas**2)
            weights[best_index] += deltas[best_index]
            gradient += hessian[best_index] * deltas[best_index]
    raise ArithmeticError(
        f"the lasso had not converged after {_MAX_ROUNDS} rounds; raise the penalty"
    )


def _soft_threshold(values: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    return values - np.minimum(np.maximum(values, -thresholds), thresholds)
