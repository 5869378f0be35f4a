"""A small logistic regression for calibrating scores on a bounded sample."""

from __future__ import annotations

import numpy as np


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 30) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Newton steps on standardised columns; returns centre, scale and weights (the last is the intercept).

    Without rows of both labels the weights only hold the smoothed base rate.
    """
    centre, scale = (x.mean(axis=0), x.std(axis=0) + 1e-9) if len(x) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
    z = np.column_stack([(x - centre) / scale, np.ones(len(x))])
    w = np.zeros(z.shape[1])
    rate = (y.sum() + 0.5) / (len(y) + 1)
    w[-1] = np.log(rate / (1 - rate))
    if 0 < y.sum() < len(y):
        ridge = np.diag([penalty] * x.shape[1] + [1e-6])
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
            step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + ridge, z.T @ (y - p) - ridge @ w)
            w += step * min(1, 4 / (np.abs(step).max() + 1e-9))
            if np.abs(step).max() < 1e-6:
                break
    return centre, scale, w


def log_odds(model: tuple[np.ndarray, np.ndarray, np.ndarray], x: np.ndarray) -> np.ndarray:
    centre, scale, w = model
    return (x - centre) / scale @ w[:-1] + w[-1]
