"""Unpenalised logistic regression by Newton steps over Spark aggregates.

Each Newton step is one aggregate pass over the rows computing the gradient,
the information matrix sum(w x x') and the log-likelihood; only those (k + k^2
+ 1 numbers for k features) reach the driver, where the k x k system is solved.
The rows are read from a cached, column-rescaled copy, so the plan of every
step is the same small plan with new coefficient literals and lineage does not
grow with the number of steps.

Columns are divided by their root mean square before fitting (not centred:
without an intercept, centring would change the model) and the estimates are
mapped back afterwards; on raw race times beside single-digit features this
takes the condition number of the information matrix from about 1e13 to 1e3.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Z_975 = 1.959963984540054


@dataclass
class LogitFit:
    names: list[str]
    coef: np.ndarray
    cov: np.ndarray
    n: int
    y_mean: float
    ll: float
    ll_null: float
    rank: int
    converged: bool
    iterations: int
    mean_w: float
    mean_w12p_x: np.ndarray

    @property
    def std_err(self) -> np.ndarray:
        return np.sqrt(np.diag(self.cov))


def _log1p_exp(eta: Column) -> Column:
    """log(1 + exp(eta)) without overflow."""
    return F.when(eta > 0, eta + F.log1p(F.exp(-eta))).otherwise(F.log1p(F.exp(eta)))


def _linear(beta, cols) -> Column:
    expr = F.lit(0.0)
    for b, c in zip(beta, cols):
        expr = expr + F.lit(float(b)) * F.col(c)
    return expr


def _step_aggregates(rows: DataFrame, beta, cols, y: str):
    k = len(cols)
    eta = _linear(beta, cols)
    staged = rows.select(*cols, y, eta.alias("_eta"))
    p = 1.0 / (1.0 + F.exp(-F.col("_eta")))
    w = p * (1.0 - p)
    aggs = [F.sum((F.col(y) - p) * F.col(c)).alias(f"g{j}") for j, c in enumerate(cols)]
    aggs += [F.sum(w * F.col(cols[a]) * F.col(cols[b])).alias(f"h{a}_{b}") for a in range(k) for b in range(a, k)]
    aggs.append(F.sum(F.col(y) * F.col("_eta") - _log1p_exp(F.col("_eta"))).alias("ll"))
    r = staged.agg(*aggs).first()
    grad = np.array([r[f"g{j}"] for j in range(k)], dtype=float)
    info = np.zeros((k, k))
    for a in range(k):
        for b in range(a, k):
            info[a, b] = info[b, a] = r[f"h{a}_{b}"]
    return grad, info, float(r["ll"])


def _no_fit(names: list[str], n: int, y_mean: float) -> LogitFit:
    """What is known when the likelihood has no finite maximum."""
    k, nan = len(names), float("nan")
    return LogitFit(names, np.full(k, nan), np.full((k, k), nan), n, y_mean, nan, nan, 0, False, 0, nan, np.full(k, nan))


def fit_logit(df: DataFrame, features, y: str, intercept: bool = False, max_iter: int = 100,
              tol: float = 1e-8) -> LogitFit:
    """Maximum-likelihood logit of ``y`` (0/1) on ``features`` over all rows of ``df``.

    Without rows, or without a finite maximum, as with one class only, the result is
    not ``converged`` and its estimates mean nothing.
    """
    names = list(features) + (["intercept"] if intercept else [])
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in features], F.col(y).cast("double").alias(y))
    if intercept:
        rows = rows.withColumn("intercept", F.lit(1.0))
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("ym"),
                     *[F.sqrt(F.avg(F.col(c) * F.col(c))).alias(f"r{j}") for j, c in enumerate(names)]).first()
    n = int(stats["n"])
    if n == 0:
        return _no_fit(names, n, float("nan"))
    rms = np.array([stats[f"r{j}"] or 1.0 for j in range(len(names))], dtype=float)
    rms[rms == 0] = 1.0
    scaled_cols = [f"_z{j}" for j in range(len(names))]
    scaled = rows.select(*[(F.col(c) / F.lit(float(s))).alias(z) for c, s, z in zip(names, rms, scaled_cols)],
                         F.col(y)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        k = len(names)
        beta = np.zeros(k)
        converged, it = False, 0
        grad, info, ll = _step_aggregates(scaled, beta, scaled_cols, y)
        gram = scaled.agg(*[F.sum(F.col(scaled_cols[a]) * F.col(scaled_cols[b])).alias(f"q{a}_{b}")
                            for a in range(k) for b in range(a, k)]).first()
        q = np.zeros((k, k))
        for a in range(k):
            for b in range(a, k):
                q[a, b] = q[b, a] = gram[f"q{a}_{b}"]
        rank = int(np.linalg.matrix_rank(q))
        full_rank = rank == k
        for it in range(1, max_iter + 1):
            # A rank-deficient design (a constant feature beside the intercept)
            # has no unique maximum; take minimum-norm steps instead.
            try:
                delta = np.linalg.solve(info, grad) if full_rank else np.linalg.lstsq(info, grad, rcond=None)[0]
            except np.linalg.LinAlgError:  # all probabilities have reached 0 or 1
                return _no_fit(names, n, float(stats["ym"]))
            beta = beta + delta
            grad, info, ll = _step_aggregates(scaled, beta, scaled_cols, y)
            if not np.all(np.isfinite(beta)):
                break
            if np.max(np.abs(delta)) < tol:
                converged = True
                break
        eta = _linear(beta, scaled_cols)
        p = 1.0 / (1.0 + F.exp(-eta))
        w = p * (1.0 - p)
        moments = scaled.agg(F.avg(w).alias("mw"),
                             *[F.avg(w * (1.0 - 2.0 * p) * F.col(z)).alias(f"m{j}") for j, z in enumerate(scaled_cols)]
                             ).first()
    finally:
        scaled.unpersist()
    if not converged:
        return _no_fit(names, n, float(stats["ym"]))
    cov_scaled = np.linalg.inv(info) if full_rank else np.linalg.pinv(info)
    coef = beta / rms
    cov = cov_scaled / np.outer(rms, rms)
    mean_w12p_x = np.array([moments[f"m{j}"] for j in range(k)], dtype=float) * rms
    ym = float(stats["ym"])
    ll_null = n * (ym * math.log(ym) + (1 - ym) * math.log(1 - ym)) if 0 < ym < 1 else 0.0
    if converged and (not np.all(np.isfinite(cov)) or np.any(np.diag(cov) < 0)):
        converged = False
    return LogitFit(names, coef, cov, n, ym, ll, ll_null, rank, converged, it, float(moments["mw"]), mean_w12p_x)


def normal_two_sided_p(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0))


def chi2_upper_tail(x: float, dof: int) -> float:
    """P(X > x) for a chi-square variable with ``dof`` degrees of freedom.

    For whole numbers of degrees this is a finite sum: Poisson terms for even ones,
    and for odd ones the normal tail with terms at half steps.
    """
    if dof <= 0:
        return float("nan")
    if x <= 0:
        return 1.0
    half, odd = x / 2, dof % 2
    powers = [k + odd / 2 for k in range(dof // 2)]
    return odd * math.erfc(math.sqrt(half)) + sum(math.exp(p * math.log(half) - half - math.lgamma(p + 1)) for p in powers)


def inference_rows(fit: LogitFit, with_interval: bool = True) -> list[tuple]:
    """Per coefficient: estimate, standard error, z, two-sided p and (optionally) 95% bounds."""
    out = []
    for name, b, se in zip(fit.names, fit.coef, fit.std_err):
        z = b / se
        row = (name, float(b), float(se), float(z), normal_two_sided_p(z))
        if with_interval:
            row += (float(b - Z_975 * se), float(b + Z_975 * se))
        out.append(row)
    return out


def fit_stats_row(fit: LogitFit) -> tuple:
    lr = 2.0 * (fit.ll - fit.ll_null)
    dof = fit.rank - 1
    pseudo = 1.0 - fit.ll / fit.ll_null if fit.ll_null != 0 else float("nan")
    return (fit.n, fit.ll, fit.ll_null, pseudo, lr, dof, chi2_upper_tail(lr, dof))


def marginal_effect_rows(fit: LogitFit) -> list[tuple]:
    """Average marginal effects with delta-method errors, every feature continuous."""
    k = len(fit.names)
    jac = np.eye(k) * fit.mean_w + np.outer(fit.coef, fit.mean_w12p_x)
    cov = jac @ fit.cov @ jac.T
    effects = fit.coef * fit.mean_w
    out = []
    for j, name in enumerate(fit.names):
        se = math.sqrt(cov[j, j])
        z = effects[j] / se
        out.append((name, float(effects[j]), se, float(z), normal_two_sided_p(z)))
    return out
