"""Linear classifiers over hashed byte n-grams of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FEATURES = 1 << 16


def grams(data: np.ndarray, width: int) -> np.ndarray:
    """Hash, below ``FEATURES``, of the ``width`` bytes that begin at each place; ``width`` is at most 4."""
    code = data[: len(data) - width + 1].astype(np.uint32)
    for i in range(1, width):
        code = code << np.uint32(8) | data[i: len(code) + i]
    return (code + np.uint32(width)) * np.uint32(2654435761) >> np.uint32(16)


def fit_hinge(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, cost: float = 1.0, passes: int = 30) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear support vector machine, by dual coordinate descent.

    ``rows`` holds (feature numbers, values) of each example and ``labels`` its sign.  They are
    used as they are, so 16-bit numbers and 32-bit values keep large samples small.
    Classes weigh the same in total.  Every step solves one example's dual variable
    exactly while the others stay (Hsieh et al., 2008); it ends when no step moves one
    noticeably.
    """
    weights, bias, alpha, order = np.zeros(FEATURES), 0.0, np.zeros(len(rows)), np.random.default_rng(0)
    norms = np.array([1 + float(v @ v) for _, v in rows])
    shares = {s: max(1, int((labels == s).sum())) for s in (-1, 1)}
    most = np.array([cost * len(rows) / (2 * shares[int(s)]) for s in labels])
    for _ in range(passes):
        moved = 0.0
        for k in order.permutation(len(rows)).tolist():
            i, v = rows[k]
            s = labels[k]
            new = min(max(alpha[k] - (s * (weights[i] @ v + bias) - 1) / norms[k], 0.0), most[k])
            if (step := new - alpha[k]):
                weights[i] += step * s * v
                bias += step * s
                alpha[k] = new
                moved = max(moved, abs(step) * norms[k])
        if moved < 0.01:
            break
    return weights, float(bias)


def fit_logistic(x: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Coefficients (last one the constant) that turn the columns of ``x`` into the odds of label 1, by Newton steps.

    ``weights`` says how many examples each row stands for; only their ratios count.
    """
    weights = weights * (len(weights) / max(1e-12, weights.sum()))
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (weights * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w))
        step = np.linalg.solve(curve, x.T @ (weights * (labels - p)) - 0.01 * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def chance(x):
    """The logistic function."""
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def parts(at: np.ndarray) -> Iterator[tuple[int, int]]:
    """Begin and end of each text."""
    return zip(at[:-1].tolist(), at[1:].tolist())
