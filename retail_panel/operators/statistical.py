"""Per-series statistical forecasting models.

A row is one store's series: a few thousand days at most, whatever the number
of stores, so parallelism grows with the number of series.  Smoothing goes from
day to day, which NumPy does for the windows of many stores at once.  The models:

* ``ses``          simple exponential smoothing (Brown 1956);
* ``holt``         additive-trend smoothing with a damped trend (Holt 1957);
* ``holt_winters`` additive trend and weekly season (Winters 1960);
* ``theta``        SES plus half the linear-trend slope (Assimakopoulos and
                   Nikolopoulos 2000);
* ``croston``      intermittent demand: smoothed sizes over smoothed
                   intervals (Croston 1972);
* ``ar7``          autoregression on the last 7 days plus a weekly lag,
                   least squares on ``log1p`` values (Box and Jenkins 1970).

Smoothing parameters are picked from a small grid by in-sample one-step
squared error.  Gaps in the training window are filled with the window's
median, from training days only, so no test value leaks in.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

STAT_MODELS = ("ses", "holt", "holt_winters", "theta", "croston", "ar7")
SEASON = 7
_ALPHAS = (0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9)
_BETAS = (0.01, 0.05, 0.1, 0.2)
_GAMMAS = (0.05, 0.1, 0.3)
#: What is left of a damped trend from one day to the next.
PHI = 0.98

FORECAST_SCHEMA = "store_nbr long, fold int, model string, date date, h int, forecast double"
FORECAST_ARROW = pa.schema([("store_nbr", pa.int64()), ("fold", pa.int32()), ("model", pa.string()), ("date", pa.date32()),
                            ("h", pa.int32()), ("forecast", pa.float64())])
#: Stores whose series are smoothed together.
STORES_AT_ONCE = 128


class Smoothed(NamedTuple):
    """A series and its best smoothing states: level and weight, level and trend, and these with the last season."""

    y: np.ndarray
    ses: tuple[float, float]
    holt: tuple[float, float]
    holt_winters: tuple[float, float, np.ndarray] | None


def _ses(days: np.ndarray, running: np.ndarray) -> list[tuple[float, float]]:
    """Final level and smoothing weight with the smallest one-step error."""
    alphas = np.array(_ALPHAS)
    level = np.repeat(days[0][:, None], len(alphas), axis=1)
    sse = np.zeros_like(level)
    for v, k in zip(days[1:], running[1:], strict=True):
        err = v[:k, None] - level[:k]
        sse[:k] += err * err
        level[:k] += alphas * err
    return [(level[i, best], _ALPHAS[best]) for i, best in enumerate(np.argmin(sse, axis=1))]


def _holt(days: np.ndarray, running: np.ndarray, phi: float) -> list[tuple[float, float]]:
    """Final level and damped trend; the (alpha, beta) grid is searched in one pass."""
    a, b = (g.ravel() for g in np.meshgrid(_ALPHAS, _BETAS, indexing="ij"))
    level = np.repeat(days[0][:, None], len(a), axis=1)
    trend, sse = np.zeros_like(level), np.zeros_like(level)
    if len(days) > 1:
        trend[:running[1]] = (days[1] - days[0])[:running[1], None]
    for v, k in zip(days[1:], running[1:], strict=True):
        before, damped = level[:k], phi * trend[:k]
        pred = before + damped
        err = v[:k, None] - pred
        sse[:k] += err * err
        new_level = pred + a * err
        trend[:k] = damped + b * (new_level - before - damped)
        level[:k] = new_level
    return [(level[i, best], trend[i, best]) for i, best in enumerate(np.argmin(sse, axis=1))]


def _holt_winters(ys: list[np.ndarray], days: np.ndarray, running: np.ndarray,
                  m: int = SEASON) -> list[tuple[float, float, np.ndarray]]:
    """Final level, trend and last season of series with two seasons or more."""
    a, b, g = (x.ravel() for x in np.meshgrid((0.1, 0.3, 0.5), (0.01, 0.05), _GAMMAS, indexing="ij"))
    first = np.array([y[:m].mean() for y in ys])
    level = np.repeat(first[:, None], len(a), axis=1)
    trend = np.repeat(((np.array([y[m:2 * m].mean() for y in ys]) - first) / m)[:, None], len(a), axis=1)
    season = np.repeat((days[:m] - first)[:, :, None], len(a), axis=2)  # day t is kept at t % m
    sse = np.zeros_like(level)
    for t in range(m, len(days)):
        k = running[t]
        v, s_prev, before, slope = days[t, :k, None], season[t % m, :k], level[:k], trend[:k]
        ahead = before + slope
        err = v - (ahead + s_prev)
        sse[:k] += err * err
        new_level = a * (v - s_prev) + (1 - a) * ahead
        trend[:k] = b * (new_level - before) + (1 - b) * slope
        season[t % m, :k] = g * (v - new_level) + (1 - g) * s_prev
        level[:k] = new_level
    return [(level[i, best], trend[i, best], season[(len(ys[i]) + np.arange(m)) % m, i, best])
            for i, best in enumerate(np.argmin(sse, axis=1))]


def smoothed(ys: list[np.ndarray]) -> list[Smoothed]:
    """Smooth many series at once, day by day; each ends at its own length."""
    order = sorted(range(len(ys)), key=lambda i: -len(ys[i]))
    longest_first = [ys[i] for i in order]
    days = np.zeros((len(longest_first[0]), len(ys)))
    for i, y in enumerate(longest_first):
        days[:len(y), i] = y
    lengths = np.array([len(y) for y in longest_first])
    running = np.searchsorted(-lengths, -np.arange(len(days)), side="left")  # series with a value on day t
    seasonal = int((lengths >= 2 * SEASON).sum())
    winters = _holt_winters(longest_first[:seasonal], days[:, :seasonal], np.minimum(running, seasonal)) if seasonal else []
    found = zip(order, longest_first, _ses(days, running), _holt(days, running, PHI),
                [*winters, *[None] * (len(ys) - seasonal)], strict=True)
    return [Smoothed(*states) for _, *states in sorted(found, key=lambda one: one[0])]


def _states(series: Smoothed | np.ndarray) -> Smoothed:
    """A series given as plain values is smoothed by itself."""
    return series if isinstance(series, Smoothed) else smoothed([series])[0]


def fit_ses(series: Smoothed | np.ndarray, horizon: int) -> np.ndarray:
    return np.full(horizon, _states(series).ses[0])


def fit_holt(series: Smoothed | np.ndarray, horizon: int) -> np.ndarray:
    """Damped additive trend."""
    level, trend = _states(series).holt
    return level + np.cumsum(PHI ** np.arange(1, horizon + 1)) * trend


def fit_holt_winters(series: Smoothed | np.ndarray, horizon: int) -> np.ndarray:
    """Additive trend and weekly season; a series under two weeks has the trend only."""
    s = _states(series)
    if s.holt_winters is None:
        return fit_holt(s, horizon)
    level, trend, season = s.holt_winters
    h = np.arange(1, horizon + 1)
    return level + h * trend + season[(h - 1) % SEASON]


def fit_theta(series: Smoothed | np.ndarray, horizon: int) -> np.ndarray:
    y, (level, alpha), *_ = _states(series)
    n = len(y)
    t = np.arange(n, dtype=float)
    slope = np.polyfit(t, y, 1)[0] if n > 1 else 0.0
    h = np.arange(1, horizon + 1)
    return level + 0.5 * slope * (h - 1 + (1 - (1 - alpha) ** n) / alpha)


def fit_croston(series: Smoothed | np.ndarray, horizon: int, alpha: float = 0.1) -> np.ndarray:
    y = _states(series).y
    nz = np.flatnonzero(y > 0).tolist()
    if len(nz) == 0:
        return np.zeros(horizon)
    y = y.tolist()
    size, interval, last = y[nz[0]], float(nz[0] + 1), nz[0]
    for i in nz[1:]:
        size += alpha * (y[i] - size)
        interval += alpha * ((i - last) - interval)
        last = i
    return np.full(horizon, size / max(interval, 1.0))


def fit_ar7(series: Smoothed | np.ndarray, horizon: int, p: int = 7) -> np.ndarray:
    y = _states(series).y
    z = np.log1p(np.clip(y, 0, None))
    n = len(z)
    if n < 4 * p:
        return np.full(horizon, y[-1])
    rows = np.lib.stride_tricks.sliding_window_view(z[:-1], p)[:, ::-1]
    design = np.column_stack([np.ones(len(rows)), rows])
    coef, *_ = np.linalg.lstsq(design, z[p:], rcond=None)
    hist = list(z)
    out = []
    for _ in range(horizon):
        nxt = coef[0] + np.dot(coef[1:], np.array(hist[-p:][::-1]))
        nxt = float(np.clip(nxt, 0.0, 2.0 * z.max() + 1.0))
        hist.append(nxt)
        out.append(nxt)
    return np.expm1(np.array(out))


FITTERS = {
    "ses": fit_ses, "holt": fit_holt, "holt_winters": fit_holt_winters,
    "theta": fit_theta, "croston": fit_croston, "ar7": fit_ar7,
}


def forecast_series(series: list[np.ndarray], horizons: list[int], models=STAT_MODELS) -> list[np.ndarray | None]:
    """Forecasts of each series, one row per model; None for a series without a value.

    Gaps (NaN) are filled with the series median.  A model that cannot be
    fitted has NaN forecasts, so it stays visible and ranks last.
    """
    known = [i for i, values in enumerate(series) if not np.isnan(values).all()]
    found: list[np.ndarray | None] = [None] * len(series)
    if not known:
        return found
    filled = [np.where(np.isnan(series[i]), np.nanmedian(series[i]), series[i]) for i in known]
    for i, states in zip(known, smoothed(filled), strict=True):
        found[i] = np.full((len(models), horizons[i]), np.nan)
        for row, name in zip(found[i], models, strict=True):
            try:
                f = np.asarray(FITTERS[name](states, horizons[i]), dtype=float)
            except (ValueError, np.linalg.LinAlgError, FloatingPointError):
                continue
            if np.isfinite(f).all():
                row[:] = np.clip(f, 0.0, None)
    return found


def forecast_rows(keys: list[tuple[int, int, int]], series: list[np.ndarray], horizons: list[int],
                  models=STAT_MODELS) -> pd.DataFrame:
    """Rows of :data:`FORECAST_SCHEMA`; ``keys`` has each series' store, fold and cutoff (days since 1970)."""
    parts = [(key, f) for key, f in zip(keys, forecast_series(series, horizons, models), strict=True) if f is not None]
    sizes = [f.size for _, f in parts]
    store, fold, cutoff = (np.repeat(np.array([key[i] for key, _ in parts], dtype="int64"), sizes) for i in range(3))
    h = np.concatenate([np.tile(np.arange(1, f.shape[1] + 1), len(models)) for _, f in parts] or [np.zeros(0, int)])
    return pd.DataFrame({
        "store_nbr": store, "fold": fold.astype("int32"),
        "model": np.concatenate([np.repeat(np.array(models, dtype=object), f.shape[1]) for _, f in parts] or [np.zeros(0, object)]),
        "date": (cutoff + h).astype("datetime64[D]").astype(object), "h": h.astype("int32"),
        "forecast": np.concatenate([f.ravel() for _, f in parts] or [np.zeros(0)])})


def forecast_group(pdf: pd.DataFrame, horizon: int, models=STAT_MODELS) -> pd.DataFrame:
    """Fit every model on one (store, fold) training window and forecast.

    ``pdf`` holds ``store_nbr, fold, date, value, cutoff`` for the training
    days; the test days are ``cutoff + 1 .. cutoff + horizon``.
    """
    pdf = pdf.sort_values("date")
    first = pdf.iloc[0]
    cutoff = int(np.datetime64(first["cutoff"], "D").astype(int))
    return forecast_rows([(first["store_nbr"], first["fold"], cutoff)], [pdf["value"].to_numpy(dtype=float)], [horizon], models)


def forecast_stores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Forecast every window of stores that come as one row each.

    A row has ``store_nbr``, its ``days`` (day number and value, in order) and
    its ``windows`` (fold, last training day and last test day).
    """
    for batch in batches:
        for start in range(0, batch.num_rows, STORES_AT_ONCE):
            keys, series, horizons = [], [], []
            for store, days, windows in zip(*batch.slice(start, STORES_AT_ONCE).columns, strict=True):
                day, value = (days.values.field(i).to_numpy(zero_copy_only=False) for i in range(2))
                for window in windows.as_py():
                    if n := int(np.searchsorted(day, window["cutoff"], side="right")):
                        keys.append((store.as_py(), window["fold"], window["cutoff"]))
                        series.append(value[:n].astype(float))
                        horizons.append(window["test_end"] - window["cutoff"])
            yield pa.RecordBatch.from_pandas(forecast_rows(keys, series, horizons), FORECAST_ARROW, preserve_index=False)
