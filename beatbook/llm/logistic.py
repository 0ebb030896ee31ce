"""Logistic regression on a bounded sample of sparse rows, without feature scaling.

MLlib always optimises over standardised features, regardless of its settings. With rare features and a penalty on
the raw coefficients it takes many hundreds of passes to converge, compared with a few dozen without scaling.
"""

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from beatbook.llm.labels import sigmoid

_TOLERANCE = 1e-9
_LBFGS_HISTORY_SIZE = 10


def fit_logistic(batch: pa.RecordBatch, n_features: int, l2: float) -> np.ndarray:
    """Fit to rows of ``label``, ``features`` (indices) and ``values``; return the coefficients, then the intercept.

    The objective is the class-balanced mean log loss plus ``l2 / 2`` times the sum of squared coefficients.
    """
    labels = batch["label"].to_numpy()
    row_idx = batch["features"].value_parent_indices().to_numpy()
    col_idx = batch["features"].flatten().to_numpy()
    values = batch["values"].flatten().to_numpy()
    sample_weights = 0.5 / np.bincount(labels)[labels]

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        coef = params[:-1]
        log_odds = params[-1] + np.bincount(
            row_idx, values * coef[col_idx], len(labels)
        )
        loss = (
            sample_weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + l2 / 2 * coef @ coef
        )
        errors = sample_weights * (sigmoid(log_odds) - labels)
        return loss, np.append(
            np.bincount(col_idx, values * errors[row_idx], n_features) + l2 * coef,
            errors.sum(),
        )

    return _minimise_lbfgs(loss_and_gradient, np.zeros(n_features + 1))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex objective with L-BFGS until the predicted relative decrease is within tolerance."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    while True:
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        for param_delta, grad_delta in list(history)[-1:]:
            step = step * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step = step + param_delta * (
                alpha - grad_delta @ step / (param_delta @ grad_delta)
            )

        if not -gradient @ step > _TOLERANCE * loss:
            return params
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step = step / 2
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
