"""Exponential smoothing fits, vectorised over many series and a parameter grid.

The kernels take a ``(series, time)`` matrix with NaN for missing values and
evaluate every grid point for every series at once, so each Spark task fits
a whole batch of SKUs with one loop over time.

Models (error-correction form, ``e = y - fitted``, a missing ``y`` gives
``e = 0``):

* additive trend (Holt 1957): fitted ``l + b``; ``l += b + alpha e``;
  ``b += alpha beta e``; start from the least-squares line of y on t = 1..n;
  forecast ``l + h b``.
* additive season without trend (Winters 1960): fitted ``l + s[t mod m]``;
  ``l += alpha e``; ``s[t mod m] += gamma e``; start with ``l`` = mean of the
  first cycle and ``s`` = mean deviation from each full cycle's mean;
  forecast ``l + s[(n + h - 1) mod m]``.

The grid is 0.0, 0.1, ..., 1.0 per parameter (``alpha + gamma <= 1`` for the
seasonal model). The least squared error, rounded to 4 decimals, wins; ties
go to the smaller alpha, then the smaller second parameter.
"""

from __future__ import annotations

import numpy as np

GRID_STEPS = 10


def _grid(pairs_allowed) -> tuple[np.ndarray, np.ndarray]:
    a, b = [], []
    for i in range(GRID_STEPS + 1):
        for j in range(GRID_STEPS + 1):
            if pairs_allowed(i, j):
                a.append(i / GRID_STEPS)
                b.append(j / GRID_STEPS)
    return np.array(a), np.array(b)


TREND_ALPHA, TREND_BETA = _grid(lambda i, j: True)
SEASON_ALPHA, SEASON_GAMMA = _grid(lambda i, j: i + j <= GRID_STEPS)


def _least_squares_start(y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = y.shape[1]
    t = np.arange(1, n + 1, dtype=float)[None, :]
    ok = ~np.isnan(y)
    cnt = ok.sum(axis=1)
    tm = np.where(ok, t, 0.0).sum(axis=1) / cnt
    ym = np.where(ok, y, 0.0).sum(axis=1) / cnt
    dt = np.where(ok, t - tm[:, None], 0.0)
    dy = np.where(ok, y - ym[:, None], 0.0)
    slope = (dt * dy).sum(axis=1) / (dt * dt).sum(axis=1)
    return ym - slope * tm, slope


def _pick(sse: np.ndarray) -> np.ndarray:
    # argmin returns the first minimum; the grid is ordered by alpha, then the
    # second parameter, so ties go to the smaller values.
    return np.argmin(np.round(sse, 4), axis=1)


def fit_trend(y: np.ndarray, horizon: int):
    """Additive-trend fits of equal-length series ``y`` (rows with >= 2 values).

    Returns ``(forecast[series, h], alpha[series], beta[series])``.
    """
    level0, slope0 = _least_squares_start(y)
    g = TREND_ALPHA.size
    level = np.repeat(level0[:, None], g, axis=1)
    slope = np.repeat(slope0[:, None], g, axis=1)
    alpha = TREND_ALPHA[None, :]
    alpha_beta = (TREND_ALPHA * TREND_BETA)[None, :]
    sse = np.zeros_like(level)
    for t in range(y.shape[1]):
        obs = y[:, t:t + 1]
        e = np.where(np.isnan(obs), 0.0, obs - (level + slope))
        level = level + slope + alpha * e
        slope = slope + alpha_beta * e
        sse += e * e
    best = _pick(sse)
    rows = np.arange(y.shape[0])
    lv, sl = level[rows, best], slope[rows, best]
    steps = np.arange(1, horizon + 1, dtype=float)[None, :]
    return lv[:, None] + steps * sl[:, None], TREND_ALPHA[best], TREND_BETA[best]


def fit_season(y: np.ndarray, horizon: int, season: int):
    """Additive-season fits (no trend) of equal-length series with n >= 2 seasons.

    Returns ``(forecast[series, h], alpha[series], gamma[series])``.
    """
    n_series, n = y.shape
    cycles = n // season
    with np.errstate(invalid="ignore"), _quiet_nanmean():
        level0 = np.nanmean(y[:, :season], axis=1)
        full = y[:, :cycles * season].reshape(n_series, cycles, season)
        cycle_mean = np.nanmean(full, axis=2)
        dev = full - cycle_mean[:, :, None]
        s0 = np.nanmean(dev, axis=1)
    s0 = np.where(np.isnan(s0), 0.0, s0)
    g = SEASON_ALPHA.size
    level = np.repeat(level0[:, None], g, axis=1)
    seas = np.repeat(s0[:, None, :], g, axis=1)
    alpha = SEASON_ALPHA[None, :]
    gamma = SEASON_GAMMA[None, :]
    sse = np.zeros_like(level)
    for t in range(n):
        k = t % season
        obs = y[:, t:t + 1]
        e = np.where(np.isnan(obs), 0.0, obs - level - seas[:, :, k])
        level = level + alpha * e
        seas[:, :, k] = seas[:, :, k] + gamma * e
        sse += e * e
    best = _pick(sse)
    rows = np.arange(n_series)
    lv = level[rows, best]
    idx = (n + np.arange(1, horizon + 1) - 1) % season
    fc = lv[:, None] + seas[rows, best][:, idx]
    return fc, SEASON_ALPHA[best], SEASON_GAMMA[best]


class _quiet_nanmean:
    """Silences numpy's warning for an all-missing slice; its NaN is handled."""

    def __enter__(self):
        import warnings

        self._w = warnings.catch_warnings()
        self._w.__enter__()
        warnings.simplefilter("ignore", category=RuntimeWarning)

    def __exit__(self, *exc):
        return self._w.__exit__(*exc)
