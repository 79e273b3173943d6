"""How many months after suitable weather a district's cases rise.

Every lag's model is fitted to the same months, so their deviances compare.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelskill.functions import nan_to_null
from panelskill.operators.latent import _whole_series, spread_groups
from panelskill.operators.series import DEFAULT_START, forecast_districts
from panelskill.plans.climate import scaled_climate
from panelskill.sources import tables
from panelskill.storage import ship_package

MAX_LAG = 6
NEWTON_STEPS = 200
# A curve whose information is this uneven runs off to infinity in one direction.
SINGULAR = 1e-13
DEPENDENT = 1e-9
# Deviances this close, relative to their size, count as equal.
EQUAL = 1e-9
# Districts are fitted side by side while they have no more months than this.
MONTHS_TOGETHER = 6_000
SCAN = "fcode string, lag int, n_rows long, beta double, deviance double, deviance_without double, is_best boolean"


def poisson_fits(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients (fits, columns) and deviances of y[k] ~ Poisson(exp(x[k] b)) for every k, all at once.

    A fit has ``n[k]`` rows, followed by rows of zeros.  Both results are NaN where it
    has no unique finite maximum.
    """
    coefficients, deviances = np.full((len(x), x.shape[2]), np.nan), np.full(len(x), np.nan)
    live = np.flatnonzero((n >= x.shape[2]) & (y.sum(axis=1) > 0))
    if not len(live):
        return coefficients, deviances
    # In perpendicular columns the steps don't depend on how alike the given ones are.
    q, r = np.linalg.qr(x[live])
    independent = np.abs(np.diagonal(r, axis1=1, axis2=2)) > DEPENDENT * np.linalg.norm(x[live], axis=1)
    independent = independent.all(axis=1)
    live, q, r = live[independent], q[independent], r[independent]
    real, y = np.arange(y.shape[1]) < n[live, None], y[live]
    eta = np.where(real, np.log(y.sum(axis=1) / n[live])[:, None], 0.0)
    b = _times(eta, q)
    likelihood = (y * eta - np.exp(eta)).sum(axis=1)
    for _ in range(NEWTON_STEPS):
        mu = np.exp(eta)
        spread, axes = np.linalg.eigh((q * mu[:, :, None]).transpose(0, 2, 1) @ q)
        regular = spread[:, 0] > SINGULAR * spread[:, -1]
        if not regular.all():
            live, q, r, b, y, real, mu, likelihood, spread, axes = (
                values[regular] for values in (live, q, r, b, y, real, mu, likelihood, spread, axes))
        if not len(live):
            break
        step = _times(_times(_times(y - mu, q), axes) / spread, axes.transpose(0, 2, 1))
        change = np.abs(_times(step, q.transpose(0, 2, 1))).max(axis=1)
        open_ = np.flatnonzero(change > EQUAL)
        while len(open_):
            tried = _times(b[open_] + step[open_], q[open_].transpose(0, 2, 1))
            with np.errstate(over="ignore"):
                reached = (y[open_] * tried - np.exp(tried)).sum(axis=1)
            better = reached >= likelihood[open_] - 1e-12 * np.abs(likelihood[open_])
            likelihood[open_[better]] = reached[better]
            open_ = open_[~better]
            step[open_] /= 2
            change[open_] /= 2
            open_ = open_[change[open_] > EQUAL]
        b = b + step
        eta = _times(b, q.transpose(0, 2, 1))
        done = change <= EQUAL
        if done.any():
            cases, mu = y[done], np.exp(eta[done])
            logs = np.log(np.where(cases > 0, cases, 1.0)) - np.where(cases > 0, eta[done], 0.0)
            deviance = 2 * np.where(real[done], cases * logs - cases + mu, 0.0).sum(axis=1)
            # What rounding leaves of a perfect fit counts as none.
            deviances[live[done]] = np.where(deviance > 1e-12 * cases.sum(axis=1), deviance, 0.0)
            coefficients[live[done]] = np.linalg.solve(r[done], b[done][:, :, None])[:, :, 0]
            live, q, r, b, y, real, eta, likelihood = (values[~done] for values in (live, q, r, b, y, real, eta, likelihood))
            if not len(live):
                break
    return coefficients, deviances


def _times(rows: np.ndarray, matrices: np.ndarray) -> np.ndarray:
    """Each row times its own matrix."""
    return (rows[:, None, :] @ matrices)[:, 0]


def poisson_fit(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float] | None:
    """Coefficients and deviance of y ~ Poisson(exp(x b)); None without a unique finite maximum."""
    b, deviance = poisson_fits(x[None], y[None], np.array([len(y)]))
    return None if np.isnan(deviance[0]) else (b[0], float(deviance[0]))


def _used_months(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Cases, and constant, season and climate at every lag, of the months that have them all."""
    order = np.argsort(rows["t"].to_numpy(), kind="stable")
    climate, y, sin12, cos12 = (
        rows[name].to_numpy(float, na_value=np.nan)[order] for name in ("climate_scale", "obs_dengue_cases", "sin12", "cos12"))
    columns = np.full((len(y), 3 + MAX_LAG + 1), np.nan)
    columns[:, 0], columns[:, 1], columns[:, 2] = 1.0, sin12, cos12
    for lag in range(min(MAX_LAG + 1, len(y))):
        columns[lag:, 3 + lag] = climate[:len(y) - lag]
    used = ~np.isnan(y) & ~np.isnan(columns[:, 3:]).any(axis=1)
    return y[used], columns[used]


def _scan_together(districts: list[tuple[str, np.ndarray, np.ndarray]]) -> pd.DataFrame:
    """The fits of several districts (key and ``_used_months``) at every lag."""
    lags, n = MAX_LAG + 1, np.array([len(y) for _, y, _ in districts])
    cases, columns = np.zeros((len(n), n.max())), np.zeros((len(n), n.max(), 3 + lags))
    for k, (_, y, x) in enumerate(districts):
        cases[k, :n[k]], columns[k, :n[k]] = y, x
    _, without = poisson_fits(columns[:, :, :3], cases, n)
    designs = np.stack([columns[:, :, [0, 1, 2, 3 + lag]] for lag in range(lags)], axis=1).reshape(lags * len(n), columns.shape[1], 4)
    b, deviances = poisson_fits(designs, np.repeat(cases, lags, axis=0), np.repeat(n, lags))
    deviances = deviances.reshape(-1, lags)
    # A comparison with NaN is never true, so a lag without a fit isn't the best one.
    equal = deviances <= np.fmin.reduce(deviances, axis=1, keepdims=True) * (1 + EQUAL)
    return pd.DataFrame({
        "fcode": np.repeat(np.array([key for key, _, _ in districts], object), lags), "lag": np.tile(np.arange(lags), len(n)),
        "n_rows": np.repeat(n, lags), "beta": b[:, -1], "deviance": deviances.ravel(), "deviance_without": np.repeat(without, lags),
        "is_best": (equal & (np.cumsum(equal, axis=1) == 1)).ravel(),
    })


def _scan_sorted(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The fits of all districts of a task, whose rows come sorted by district."""
    waiting, longest = [], 0
    for rows in _whole_series(frames):
        months = _used_months(rows)
        if waiting and max(longest, len(months[0])) * (len(waiting) + 1) > MONTHS_TOGETHER:
            yield _scan_together(waiting)
            waiting, longest = [], 0
        waiting.append((rows["fcode"].iloc[0], *months))
        longest = max(longest, len(months[0]))
    if waiting:
        yield _scan_together(waiting)


def _scan(rows: pd.DataFrame) -> pd.DataFrame:
    """The fits of one district at every lag."""
    return next(_scan_sorted([rows]))


def lag_scan(panel: DataFrame, districts: DataFrame, start: str = DEFAULT_START) -> DataFrame:
    """One row per district and lag: the effect of the climate that many rows earlier, and how well it fits.

    A district without usable months has ``n_rows`` 0 and no fit.  A series is
    as long as its calendar, and a task fits many of them side by side.
    """
    ship_package(panel.sparkSession)
    rows = scaled_climate(panel, districts, start).select("fcode", "t", "obs_dengue_cases", "sin12", "cos12", "climate_scale")
    n = max(int(panel.sparkSession.conf.get("spark.sql.shuffle.partitions")), panel.sparkSession.sparkContext.defaultParallelism)
    spread = spread_groups(rows, "fcode", n).drop("_bucket").sortWithinPartitions("fcode")
    fits = spread.mapInPandas(_scan_sorted, SCAN)
    # Python marks a missing fit as NaN.
    fits = fits.withColumns({name: nan_to_null(name) for name in ("beta", "deviance", "deviance_without")})
    every = districts.select("fcode", F.explode(F.sequence(F.lit(0), F.lit(MAX_LAG))).alias("lag"))
    return every.join(fits, ["fcode", "lag"], "left").select(
        "fcode", "lag", F.coalesce("n_rows", F.lit(0).cast("long")).alias("n_rows"), "beta", "deviance", "deviance_without",
        F.coalesce("is_best", F.lit(False)).alias("is_best"))


def climate_lag_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tests the climate model's fixed lag against its alternatives, district by district."""
    districts = forecast_districts(tables.load_forecasts(spark, data_dir))
    return lag_scan(tables.load_climate_panel(spark, data_dir), districts)
