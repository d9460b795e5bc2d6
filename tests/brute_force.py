"""Naive in-memory NumPy reference implementations used to verify the library's results."""

import math
from fractions import Fraction
from statistics import NormalDist

import numpy as np
import pandas as pd


def split_sizes(
    n: int, test_percent: int = 20, validate_percent: int = 30
) -> dict[str, int]:
    n_test = -(-n * test_percent // 100)
    n_validate = -(-(n - n_test) * validate_percent // 100)
    sizes = {"train": n - n_test - n_validate, "validate": n_validate, "test": n_test}
    return {name: size for name, size in sizes.items() if size}


def remove_outliers(df: pd.DataFrame, columns) -> pd.DataFrame:
    for name in columns:
        q1, q3 = np.nanquantile(df[name], [0.25, 0.75])
        iqr_margin = 1.5 * (q3 - q1)
        df = df[df[name].between(q1 - iqr_margin, q3 + iqr_margin, inclusive="neither")]
    return df


def z_scores(df: pd.DataFrame, train: pd.DataFrame | None = None) -> pd.DataFrame:
    train = df if train is None else train
    varies = train.nunique() > 1
    return (df - train.mean().where(varies, train.min())) / train.std(ddof=0).where(
        varies, 1
    )


def least_squares(x: pd.DataFrame, y: pd.Series) -> tuple[float, pd.Series]:
    centered = (x - x.mean()) * (x.nunique() > 1)
    weights = pd.Series(
        np.linalg.lstsq(centered, y - y.mean(), rcond=None)[0], x.columns
    )
    return y.mean() - x.mean() @ weights, weights


def exact_least_squares(columns, y) -> pd.DataFrame:
    """Compute coefficients, standard errors and sequential sums of squares using rationals."""
    data = np.array(
        [[Fraction(v) for v in values] for values in ([1] * len(y), *columns, y)]
    )
    gram, k, sequential_ss = data @ data.T, len(data) - 1, []
    for i in range(k):
        pivot, column = gram[i, i], gram[:, i].copy()
        sequential_ss.append(column[-1] ** 2 / pivot)
        gram = gram - np.outer(column, column) / pivot
        gram[i], gram[:, i], gram[i, i] = column / pivot, column / pivot, -1 / pivot
    variance = gram[-1, -1] / (len(y) - k)
    result = {
        "coefficient": gram[:-1, -1],
        "std_error": [math.sqrt(-variance * gram[i, i]) for i in range(k)],
        "ess_added": [None, *sequential_ss[1:]],
        "f_added": [None, *[ss / variance for ss in sequential_ss[1:]]],
    }
    return pd.DataFrame(result).astype(float)


def ridge(x: np.ndarray, y: np.ndarray, penalty: float) -> tuple[float, np.ndarray]:
    centered = x - x.mean(axis=0)
    weights = np.linalg.solve(
        centered.T @ centered + penalty * np.eye(x.shape[1]), centered.T @ y
    )
    return y.mean() - x.mean(axis=0) @ weights, weights


def assert_lasso_optimum(x, y, intercept, weights, alpha: float, within: float) -> None:
    """Assert that the solution satisfies the lasso optimality (KKT) conditions."""
    x = np.asarray(x, float)
    weights = np.asarray(weights)
    residuals = np.asarray(y) - intercept - x @ weights
    neg_gradient = residuals @ (x - x.mean(axis=0)) / len(x)
    assert (
        abs(residuals.mean()) <= within and np.abs(neg_gradient).max() <= alpha + within
    )
    assert (
        np.abs(neg_gradient - alpha * np.sign(weights))[weights != 0].max(initial=0)
        <= within
    )


def best_tree_sse(x: np.ndarray, y: np.ndarray, depth: int) -> float:
    """Return the SSE of a greedy regression tree that searches all splits of all features."""
    y, best_gain, left_mask = y - y.mean(), 0.0, None
    for values in x.T if depth else ():
        order = np.argsort(values)
        left_sizes = np.arange(1, len(y))
        gains = np.cumsum(y[order])[:-1] ** 2 / (left_sizes * (len(y) - left_sizes))
        gains *= np.diff(values[order]) > 0
        if gains.max(initial=0) > best_gain:
            best_gain, left_mask = gains.max(), values <= values[order][gains.argmax()]
    if left_mask is None:
        return float(y @ y)
    return sum(
        best_tree_sse(x[mask], y[mask], depth - 1) for mask in (left_mask, ~left_mask)
    )


def lasso(x: pd.DataFrame, y: pd.Series, alpha: float) -> pd.Series:
    """Fit lasso by accelerated proximal gradient descent with restarts. `x` must be centered."""
    gram = (x.T @ x / len(x)).to_numpy()
    cov_xy = (x.T @ (y - y.mean()) / len(x)).to_numpy()
    step = 1 / np.linalg.norm(gram, 2)
    weights = lookahead = np.zeros(len(cov_xy))
    n_steps = 0
    for _ in range(20_000):
        candidate = lookahead + step * (cov_xy - gram @ lookahead)
        updated = np.sign(candidate) * np.maximum(np.abs(candidate) - step * alpha, 0)
        if np.abs(updated - lookahead).max() <= 1e-15 * np.abs(updated).max():
            break
        n_steps = 0 if (lookahead - updated) @ (updated - weights) > 0 else n_steps + 1
        weights, lookahead = updated, updated + n_steps / (n_steps + 3) * (
            updated - weights
        )
    return pd.Series(updated, x.columns)


def tweedie_gradient(
    x: pd.DataFrame, y: pd.Series, intercept, weights, power, alpha
) -> np.ndarray:
    """Return the gradient of half the mean deviance plus the L2 penalty (zero at the optimum)."""
    eta = intercept + x.to_numpy() @ weights
    grad_eta = eta - y if power == 0 else (np.exp(eta) - y) * np.exp(eta) ** (1 - power)
    return np.array(
        [grad_eta.mean(), *(x.T @ grad_eta / len(x) + alpha * np.asarray(weights))]
    )


def tweedie(x: pd.DataFrame, y: pd.Series, power: float) -> tuple[float, np.ndarray]:
    """Fit an unpenalized log-link Tweedie GLM by iteratively reweighted least squares."""
    design = np.column_stack([np.ones(len(x)), x])
    mu = ((y + y.mean()) / 2).to_numpy()
    for _ in range(300):
        sqrt_w = mu ** (1 - power / 2)
        response = np.log(mu) + (y - mu) / mu
        solution = np.linalg.lstsq(
            design * sqrt_w[:, None], response * sqrt_w, rcond=None
        )[0]
        mu = np.sqrt(mu * np.exp(design @ solution))
    return solution[0], solution[1:]


def linear_tweedie(x: pd.DataFrame, y: pd.Series, p, alpha) -> tuple[np.ndarray, float]:
    """Return coefficients and mean deviance for power `p` < 0 by derivative-free compass search."""
    design, y = np.column_stack([np.ones(len(x)), x]), y.to_numpy()
    saturated = np.maximum(y, 0) ** (2 - p) / ((1 - p) * (2 - p))

    def deviance(coefficients: np.ndarray) -> float:
        if (mu := design @ coefficients).min() <= 0:
            return np.inf
        return 2 * np.mean(
            saturated - y * mu ** (1 - p) / (1 - p) + mu ** (2 - p) / (2 - p)
        )

    def loss(coefficients: np.ndarray) -> float:
        return deviance(coefficients) / 2 + alpha / 2 * (coefficients[1:] ** 2).sum()

    axes = np.eye(design.shape[1])
    best, step = y.mean() * axes[0], 1.0
    while step > 1e-9:
        candidate = min([best, *(best + step * axes), *(best - step * axes)], key=loss)
        best, step = candidate, step / 2 if candidate is best else step
    return best, deviance(best)


def f_scores(x: pd.DataFrame, y: pd.Series) -> pd.Series:
    r2, n = x.corrwith(y) ** 2, x[y.notna()].count()
    return (r2 / (1 - r2) * (n - 2)).sort_index()


def recursive_feature_elimination(
    x: pd.DataFrame, y: pd.Series, keep: int, fit=None
) -> pd.DataFrame:
    fit = fit or (lambda features, target: least_squares(features, target)[1])
    result = pd.DataFrame({"ranking": 1}, index=sorted(x.columns))
    while x.shape[1] > keep:
        least_important = fit(x, y).abs().round(7).sort_index(ascending=False).idxmin()
        result.loc[least_important, "ranking"] = x.shape[1] - keep + 1
        x = x.drop(columns=least_important)
    return result.assign(coefficient=fit(x, y))


def rmse(actual: pd.Series, predicted) -> float:
    return math.sqrt(((actual - predicted) ** 2).mean())


def quantile_knots(train: pd.Series) -> np.ndarray:
    ordered = np.sort(train.dropna())
    n_knots = min(1000, len(ordered))
    lower_idx, remainder = np.divmod(
        np.arange(n_knots) * (len(ordered) - 1), n_knots - 1
    )
    upper_values = ordered[np.minimum(lower_idx + 1, len(ordered) - 1)]
    return ordered[lower_idx] + (upper_values - ordered[lower_idx]) * remainder / (
        n_knots - 1
    )


def inverse_quantile_transform(shares: pd.Series, train: pd.Series) -> np.ndarray:
    knots = quantile_knots(train)
    return np.interp(shares, np.linspace(0, 1, len(knots)), knots)


def normal_cdf(scores: pd.Series) -> pd.Series:
    return scores.map(NormalDist().cdf).mask(
        scores.abs() >= 5.199338, scores.clip(0, 1)
    )


def quantile_transform(values: pd.Series, train: pd.Series) -> pd.Series:
    knots = quantile_knots(train)
    probabilities = np.linspace(0, 1, len(knots))
    forward = np.interp(values, knots, probabilities)
    backward = np.interp(-values, -knots[::-1], probabilities[::-1])
    midranks = pd.Series((forward + backward) / 2, values.index)
    return midranks.mask(values >= knots[-1], 1).mask(values <= knots[0], 0)


def normal_scores(shares: pd.Series) -> pd.Series:
    scores = shares.clip(1e-9, 1 - 1e-9).map(NormalDist().inv_cdf, na_action="ignore")
    return scores.clip(-5.199338, 5.199338)


def box_cox(x, power):
    return (x**power - 1) / power


def yeo_johnson(x, power):
    shifted_abs = 1 + np.abs(x)
    return np.where(
        x >= 0, box_cox(shifted_abs, power), -box_cox(shifted_abs, 2 - power)
    )


def is_best_power(transform, x: pd.Series, power: float, within: float = 2e-6) -> bool:
    """Check that `power` maximizes the log-likelihood. By concavity, a local check is enough."""
    x = x.dropna().to_numpy(np.longdouble)
    log_x = np.log(x) if transform is box_cox else np.sign(x) * np.log1p(np.abs(x))

    def log_likelihood(candidate: float):
        return (candidate - 1) * log_x.mean() - np.log(
            transform(x, candidate).var()
        ) / 2

    neighbors = [
        neighbor for neighbor in (power - within, power + within) if abs(neighbor) <= 5
    ]
    return all(
        log_likelihood(neighbor) < log_likelihood(power) for neighbor in neighbors
    )


def assign_bins(values: pd.Series, bins: int) -> pd.Series:
    scaled = bins * (values - values.min()) / (values.max() - values.min())
    return np.floor(scaled).clip(upper=bins - 1).astype(int)


def density(values: pd.Series) -> pd.DataFrame:
    values = values.dropna().to_numpy()
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    x = np.linspace(values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200)
    kernels = np.exp(-(((x[:, None] - values) / bandwidth) ** 2) / 2)
    densities = kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
    return pd.DataFrame({"x": x, "bandwidth": bandwidth, "density": densities})


def is_near_quantile(
    values: pd.Series, estimate: float, p: float, error: float = 0.001
) -> bool:
    n = values.count()
    return (
        values.min() <= estimate <= values.max()
        and (values < estimate).sum() <= (p + error) * n + 1
        and (values <= estimate).sum() >= (p - error) * n - 1
    )
