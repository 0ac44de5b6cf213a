"""Per-series models on a cumulative daily series.

:func:`forecast` takes one series' training values ``y`` (consecutive days,
oldest first) and returns the cumulative forecast for the next ``horizon``
days. A model is fitted once for ``CHUNK`` days ahead and gives a function from
the last values to the next ones; longer horizons take the forecast of one
chunk as input for the next. They run inside Spark tasks, one call per series, on arrays of a few
hundred values; Spark partitions and schedules the series.

* ``nlinear``: subtract the window's last value, map the 7 inputs linearly
  (ridge, with intercept) to the 14 outputs, add the value back
  (Zeng et al., "Are Transformers Effective for Time Series Forecasting?", 2023).
* ``dlinear``: split the window into a moving-average trend and the
  remainder and map each linearly; the two maps are fitted jointly.
* ``nhits``: multi-rate: the 14-day window is max-pooled at several rates;
  each level predicts a few knots of the residual left by the coarser levels,
  interpolated back to days (Challu et al., "N-HiTS", 2023), fitted by ridge.
* ``drift`` (needs no fit): the average daily increase over the training days, extended.

The first three also take ``channels``, one row per training day and one
column per channel (such as the week or the holiday), and read their last
``lags`` days beside those of the series.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CHUNK = 14  # days that a model forecasts at once
RIDGE = 0.1  # ridge penalty of the linear maps (the intercept is not penalized)
CHANNEL_RANGE = 0.05  # small, so that the ridge penalty holds back channels that explain little
DLINEAR_KERNEL = 3  # moving-average width of the DLinear trend
NHITS_POOLS = (7, 3, 1)  # max-pool widths of the multi-rate levels, coarse to fine
NHITS_KNOTS = (2, 5, 14)  # forecast knots per level, interpolated to daily values


def drift(y: np.ndarray, horizon: int) -> np.ndarray:
    """``last + step * (last - first) / (n - 1)``; flat when there is one value."""
    n = len(y)
    first, last = float(y[0]), float(y[-1])
    steps = np.arange(1, horizon + 1, dtype=float)
    if n == 1:
        return np.full(horizon, last)
    return last + steps * (last - first) / (n - 1)


def windows(y: np.ndarray, lags: int, horizon: int) -> tuple[np.ndarray, np.ndarray]:
    """All (inputs, targets) pairs: ``lags`` values in, the next ``horizon`` out."""
    frames = sliding_window_view(y, lags + horizon)
    return frames[:, :lags], frames[:, lags:]


def ridge(features: np.ndarray, targets: np.ndarray, penalty: float = RIDGE) -> np.ndarray:
    """Least squares with an unpenalized intercept column appended; returns the weights."""
    x = np.hstack([features, np.ones((features.shape[0], 1))])
    reg = penalty * np.eye(x.shape[1])
    reg[-1, -1] = 0.0
    gram = x.T @ x + reg
    return np.linalg.solve(gram + 1e-9 * np.eye(x.shape[1]), x.T @ targets)


def _apply(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return np.hstack([features, np.ones((features.shape[0], 1))]) @ weights


def channel_windows(channels: np.ndarray | None, lags: int, horizon: int) -> tuple[np.ndarray | None, np.ndarray | None]:
    """Channel values, scaled to 0..``CHANNEL_RANGE``, of every training window and of the last one; None without channels."""
    if channels is None or not channels.shape[1]:
        return None, None
    low, high = channels.min(axis=0), channels.max(axis=0)
    scaled = CHANNEL_RANGE * (channels - low) / np.where(high > low, high - low, 1)
    rows = sliding_window_view(scaled, lags, axis=0).reshape(len(channels) - lags + 1, -1)
    return rows[:-horizon], rows[-1:]


def _beside(features: np.ndarray, channels: np.ndarray | None) -> np.ndarray:
    return features if channels is None else np.hstack([features, channels])


Predict = Callable[[np.ndarray], np.ndarray]  # the next values from the last ones


def nlinear(y: np.ndarray, lags: int, horizon: int, channels: np.ndarray | None = None) -> Predict:
    x, t = windows(y, lags, horizon)
    seen, now = channel_windows(channels, lags, horizon)
    weights = ridge(_beside(x - x[:, -1:], seen), t - x[:, -1:])
    return lambda window: _apply(weights, _beside((window - window[-1])[None, :], now))[0] + window[-1]


def _trend(x: np.ndarray, kernel: int) -> np.ndarray:
    pad = kernel // 2
    padded = np.concatenate([np.repeat(x[:, :1], pad, axis=1), x, np.repeat(x[:, -1:], pad, axis=1)], axis=1)
    return sliding_window_view(padded, kernel, axis=1).mean(axis=2)


def dlinear(y: np.ndarray, lags: int, horizon: int, channels: np.ndarray | None = None) -> Predict:
    x, t = windows(y, lags, horizon)
    seen, now = channel_windows(channels, lags, horizon)

    def parts(x: np.ndarray) -> np.ndarray:
        trend = _trend(x, DLINEAR_KERNEL)
        return np.hstack([trend, x - trend])

    weights = ridge(_beside(parts(x), seen), t)
    return lambda window: _apply(weights, _beside(parts(window[None, :]), now))[0]


def _pool(x: np.ndarray, width: int) -> np.ndarray:
    n = x.shape[1]
    cols = [x[:, i:i + width].max(axis=1) for i in range(0, n, width)]
    return np.stack(cols, axis=1)


def _knot_index(horizon: int, knots: int) -> np.ndarray:
    return np.linspace(0, horizon - 1, knots)


def _interpolate(values: np.ndarray, horizon: int) -> np.ndarray:
    knots = values.shape[1]
    if knots == horizon:
        return values
    xs = _knot_index(horizon, knots)
    grid = np.arange(horizon)
    left = np.minimum(np.searchsorted(xs, grid, "right") - 1, knots - 2)
    slope = np.diff(values, axis=1) / np.diff(xs)
    found = slope[:, left] * (grid - xs[left]) + values[:, left]
    found[:, -1] = values[:, -1]
    return found


def nhits(y: np.ndarray, lags: int, horizon: int, channels: np.ndarray | None = None) -> Predict:
    x, t = windows(y, lags, horizon)
    seen, now = channel_windows(channels, lags, horizon)
    inputs, residual, levels = x - x[:, -1:], t - x[:, -1:], []
    for pool, knots in zip(NHITS_POOLS, NHITS_KNOTS, strict=True):
        idx = np.round(_knot_index(horizon, knots)).astype(int)
        pooled = _beside(_pool(inputs, pool), seen)
        weights = ridge(pooled, residual[:, idx])
        residual = residual - _interpolate(_apply(weights, pooled), horizon)
        levels.append((pool, weights))

    def predict(window: np.ndarray) -> np.ndarray:
        own = (window - window[-1])[None, :]
        found = [_interpolate(_apply(weights, _beside(_pool(own, pool), now)), horizon)[0] for pool, weights in levels]
        return np.sum(found, axis=0) + window[-1]

    return predict


MODELS = {
    "nlinear": (nlinear, None),
    "dlinear": (dlinear, None),
    "nhits": (nhits, 14),  # the multi-rate model reads 14 days whatever the input setting
}


def needed_days(model: str, lags: int, horizon: int) -> int:
    """Training days that a model needs for one example."""
    return (MODELS[model][1] or lags) + min(horizon, CHUNK)


def forecast(model: str, y: np.ndarray, lags: int, horizon: int, channels: np.ndarray | None = None) -> np.ndarray:
    """Fit a model and forecast ``horizon`` days, chunk by chunk."""
    fit, fixed_lags = MODELS[model]
    lags = fixed_lags or lags
    predict = fit(y, lags, min(horizon, CHUNK), channels)
    known = np.asarray(y[-lags:], dtype=float)
    while len(known) < lags + horizon:
        known = np.concatenate([known, predict(known[-lags:])])
    return known[lags : lags + horizon]
