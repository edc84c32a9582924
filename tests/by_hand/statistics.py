"""Reference implementations of standard statistics and optimisers."""

import math

import numpy as np


def normality_test(values) -> tuple:
    """Run the D'Agostino-Pearson test and return (n, skew, kurt, k2, p_value, is_normal)."""
    n = len(values)
    if n < 8 or min(values) == max(values):
        return n, None, None, None, None, None
    m2, m3, m4 = (
        float(((np.array(values) - np.mean(values)) ** k).mean()) for k in (2, 3, 4)
    )
    skew, b2 = m3 / m2**1.5, m4 / m2**2

    y = skew * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta2 = (
        3
        * (n**2 + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w = math.sqrt(math.sqrt(2 * (beta2 - 1)) - 1)
    ratio = y / math.sqrt(2 / (w**2 - 1))
    z1 = math.log(ratio + math.sqrt(ratio**2 + 1)) / math.sqrt(math.log(w))

    x = (b2 - 3 * (n - 1) / (n + 1)) / math.sqrt(
        24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    )
    beta1 = (
        (6 * (n**2 - 5 * n + 2) / ((n + 7) * (n + 9))) ** 2
        * 6
        * (n + 3)
        * (n + 5)
        / (n * (n - 2) * (n - 3))
    )
    a = 6 + 8 / math.sqrt(beta1) * (2 / math.sqrt(beta1) + math.sqrt(1 + 4 / beta1))
    z2 = (
        1 - 2 / (9 * a) - math.cbrt((1 - 2 / a) / (1 + x * math.sqrt(2 / (a - 4))))
    ) * math.sqrt(9 * a / 2)

    p = math.exp(-(z1**2 + z2**2) / 2)
    return n, skew, b2 - 3, z1**2 + z2**2, p if p >= 1e-12 else 0.0, p >= 0.05


def log_density(x: np.ndarray, mean: np.ndarray, covariance: np.ndarray) -> np.ndarray:
    """Return the multivariate normal log density of each row, up to an additive constant."""
    diffs = x - mean
    return (
        -(
            np.einsum("ij,ij->i", diffs @ np.linalg.inv(covariance), diffs)
            + np.linalg.slogdet(covariance)[1]
        )
        / 2
    )


def minimize_hinge_objective(x: np.ndarray, y: np.ndarray, penalty: float) -> float:
    """Return the minimum of mean hinge loss plus penalty * |w|^2, using iterative majorisation."""
    design = np.c_[x, np.ones(len(x))] * y[:, None]
    ridge = np.diag([penalty * len(x)] * x.shape[1] + [0.0])
    w = np.zeros(design.shape[1])
    for _ in range(3000):
        residual = np.maximum(np.abs(1 - design @ w), 1e-9)
        w = np.linalg.solve(
            design.T / (4 * residual) @ design + ridge,
            design.T @ ((1 + residual) / (4 * residual)),
        )
    return np.maximum(0, 1 - design @ w).mean() + penalty * w[:-1] @ w[:-1]


def logistic_objective(x, y, weights, intercept, penalty: str, c: float) -> float:
    margins = x @ weights + intercept
    penalty_term = (
        np.abs(weights).sum() if penalty == "l1" else np.square(weights).sum() / 2
    )
    return c * (np.logaddexp(0, margins) - y * margins).sum() + penalty_term


def minimize_logistic_objective(
    x: np.ndarray, y: np.ndarray, penalty: str, c: float
) -> float:
    """Return the minimum of `logistic_objective`, using iterative majorisation."""
    design = np.c_[x, np.ones(len(x))]
    w = np.full(design.shape[1], 0.01)
    hessian_bound = c * design.T @ design / 4
    for _ in range(3000):
        ridge = np.r_[
            (
                1 / np.maximum(np.abs(w[:-1]), 1e-10)
                if penalty == "l1"
                else np.ones(x.shape[1])
            ),
            0,
        ]
        gradient = c * design.T @ (1 / (1 + np.exp(-design @ w)) - y) + ridge * w
        w = w - np.linalg.solve(hessian_bound + np.diag(ridge), gradient)
    return logistic_objective(x, y, w[:-1], w[-1], penalty, c)
