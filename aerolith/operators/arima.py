"""Automatic seasonal ARIMA per key, fitted in parallel over groups of monthly series.

Spark reduces the readings to one value per key and month; ``groupBy(keys).applyInPandas``
then fits each key's series (a few hundred points at most) in its own task.

The per-series kernel follows the outline of Hyndman and Khandakar (2008):

* regular differencing d by repeated KPSS level-stationarity tests (5% level);
* seasonal differencing D when the seasonal strength of a classical decomposition exceeds 0.64;
* ARMA(p, q)(P, Q) orders from a small grid by AICc, each candidate estimated by the
  Hannan-Rissanen two-stage regression (a long autoregression gives innovations, then one
  least-squares regression on lagged values and lagged innovations), keeping only
  stationary and invertible fits;
* forecasts by the recursion of the fitted equation and intervals from the psi weights of
  the full (differenced) model.

Constant or very short series fall back to a mean model, reported in ``status``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from aerolith.session import ship_package

Z80, Z95 = 1.2815515655446004, 1.959963984540054


def kpss_level(y: np.ndarray) -> float:
    """KPSS level-stationarity statistic with a Bartlett long-run variance."""
    n = len(y)
    e = y - y.mean()
    s = np.cumsum(e)
    lags = int(math.trunc(4 * (n / 100.0) ** 0.25))
    lrv = (e @ e) / n
    for k in range(1, lags + 1):
        lrv += 2 * (1 - k / (lags + 1.0)) * (e[k:] @ e[:-k]) / n
    if lrv <= 0:
        return 0.0
    return float((s @ s) / (n * n * lrv))


def choose_d(y: np.ndarray, max_d: int = 2, crit: float = 0.463) -> int:
    d = 0
    while d < max_d and len(y) > 10 and np.ptp(y) > 0 and kpss_level(y) > crit:
        y = np.diff(y)
        d += 1
    return d


def seasonal_strength(y: np.ndarray, m: int) -> float:
    """1 - var(remainder) / var(seasonal + remainder) of a classical additive decomposition."""
    n = len(y)
    if n < 2 * m + 1:
        return 0.0
    w = np.r_[0.5, np.ones(m - 1), 0.5] / m
    trend = np.convolve(y, w, mode="valid")
    off = m // 2
    detr = y[off:off + len(trend)] - trend
    idx = (np.arange(len(detr)) + off) % m
    means = np.array([detr[idx == k].mean() if np.any(idx == k) else 0.0 for k in range(m)])
    means -= means.mean()
    seas = means[idx]
    rem = detr - seas
    denom = np.var(seas + rem)
    return 0.0 if denom <= 0 else float(max(0.0, 1.0 - np.var(rem) / denom))


def _difference(y: np.ndarray, d: int, D: int, m: int) -> np.ndarray:
    for _ in range(D):
        y = y[m:] - y[:-m]
    for _ in range(d):
        y = np.diff(y)
    return y


def _lagmat(x: np.ndarray, lags: Sequence[int], start: int) -> np.ndarray:
    return np.column_stack([x[start - k:len(x) - k] for k in lags]) if lags else np.empty((len(x) - start, 0))


def _roots_ok(coefs: dict[int, float]) -> bool:
    """True when 1 - sum c_k z^k has all roots outside the unit circle."""
    if not coefs:
        return True
    order = max(coefs)
    poly = np.zeros(order + 1)
    poly[0] = 1.0
    for k, c in coefs.items():
        poly[k] -= c
    roots = np.roots(poly[::-1])
    return bool(np.all(np.abs(roots) > 1.0 + 1e-6))


def _ar_lags(p: int, P: int, m: int) -> list[int]:
    return sorted(set(range(1, p + 1)) | {m * k for k in range(1, P + 1)})


def fit_arma(w: np.ndarray, p: int, q: int, P: int, Q: int, m: int, const: bool,
             skip: int = 0) -> dict | None:
    """Hannan-Rissanen estimate of a subset ARMA on lags {1..p, m..mP} and {1..q, m..mQ}.

    The information criterion leaves out the first ``skip`` months, so that fits with different
    lags can be compared over the same ones.
    """
    n = len(w)
    ar, ma = _ar_lags(p, P, m), _ar_lags(q, Q, m)
    k = len(ar) + len(ma) + int(const)
    if n < max(ar + ma + [0]) + k + 8:
        return None
    mu = w.mean() if const else 0.0
    x = w - mu
    if ma:
        long = min(max(ar + ma) + 4, n // 3)
        if long < 1 or n - long < long + 5:
            return None
        xl = _lagmat(x, list(range(1, long + 1)), long)
        beta, *_ = np.linalg.lstsq(xl, x[long:], rcond=None)
        e = np.zeros(n)
        e[long:] = x[long:] - xl @ beta
        start = long + max(ma)
    else:
        e = np.zeros(n)
        start = max(ar) if ar else 0
    start = max(start, max(ar) if ar else 0)
    if n - start < k + 5:
        return None
    cols = [_lagmat(x, ar, start), _lagmat(e, ma, start)]
    design = np.column_stack(cols) if (ar or ma) else np.empty((n - start, 0))
    target = x[start:]
    coef = np.linalg.lstsq(design, target, rcond=None)[0] if design.shape[1] else np.empty(0)
    phi = {lag: float(c) for lag, c in zip(ar, coef[:len(ar)])}
    theta = {lag: float(c) for lag, c in zip(ma, coef[len(ar):])}
    if not _roots_ok(phi) or not _roots_ok({k_: -v for k_, v in theta.items()}):
        return None
    resid = _css_residuals(x, phi, theta)
    used = resid[max(ar + ma + [skip]):]
    sigma2 = float(used @ used / max(len(used) - k, 1))
    if not np.isfinite(sigma2):
        return None
    nn = len(used)
    loglik = -0.5 * nn * (math.log(2 * math.pi * max(sigma2, 1e-300)) + 1)
    kk = k + 1
    aicc = -2 * loglik + 2 * kk + (2 * kk * (kk + 1) / (nn - kk - 1) if nn - kk - 1 > 0 else np.inf)
    return {"phi": phi, "theta": theta, "mu": mu, "sigma2": sigma2, "aicc": float(aicc), "p": p, "q": q, "P": P, "Q": Q}


def _css_residuals(x: np.ndarray, phi: dict, theta: dict) -> np.ndarray:
    n = len(x)
    e = np.zeros(n)
    for t in range(n):
        pred = sum(c * x[t - k] for k, c in phi.items() if t - k >= 0)
        pred += sum(c * e[t - k] for k, c in theta.items() if t - k >= 0)
        e[t] = x[t] - pred
    return e


def _poly_mul(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.convolve(a, b)


def forecast_model(y: np.ndarray, model: dict, d: int, D: int, m: int, h: int) -> tuple[np.ndarray, np.ndarray]:
    """Point forecasts and their standard deviations for h steps."""
    phi, theta, mu = model["phi"], model["theta"], model["mu"]
    w = _difference(y, d, D, m)
    x = w - mu
    e = _css_residuals(x, phi, theta)
    xs, es = list(x), list(e)
    for _ in range(h):
        t = len(xs)
        val = sum(c * xs[t - k] for k, c in phi.items() if t - k >= 0)
        val += sum(c * es[t - k] for k, c in theta.items() if t - k >= 0)
        xs.append(val)
        es.append(0.0)
    wf = np.array(xs[len(x):]) + mu
    # Undo the differencing: regular first (innermost), then seasonal.
    levels = [y]
    for _ in range(D):
        levels.append(levels[-1][m:] - levels[-1][:-m])
    seasonal_base = levels[-1]
    reg = [seasonal_base]
    for _ in range(d):
        reg.append(np.diff(reg[-1]))
    cur = wf
    for j in range(d, 0, -1):
        hist = reg[j - 1]
        out, last = [], hist[-1]
        for v in cur:
            last = last + v
            out.append(last)
        cur = np.array(out)
    for j in range(D, 0, -1):
        hist = list(levels[j - 1])
        out = []
        for v in cur:
            nxt = hist[-m] + v
            hist.append(nxt)
            out.append(nxt)
        cur = np.array(out)
    # Psi weights of the full model: AR polynomial times (1 - B)^d (1 - B^m)^D.
    arp = np.zeros(max(phi) + 1 if phi else 1)
    arp[0] = 1.0
    for k, c in phi.items():
        arp[k] -= c
    for _ in range(d):
        arp = _poly_mul(arp, np.array([1.0, -1.0]))
    for _ in range(D):
        sd_ = np.zeros(m + 1)
        sd_[0], sd_[m] = 1.0, -1.0
        arp = _poly_mul(arp, sd_)
    map_ = np.zeros(max(theta) + 1 if theta else 1)
    map_[0] = 1.0
    for k, c in theta.items():
        map_[k] += c
    psi = np.zeros(h)
    for j in range(h):
        v = map_[j] if j < len(map_) else 0.0
        for i in range(1, min(j, len(arp) - 1) + 1):
            v -= arp[i] * psi[j - i]
        psi[j] = v
    sd = np.sqrt(model["sigma2"] * np.cumsum(psi ** 2))
    return cur, sd


#: The greatest ordinary and seasonal orders of a model.
MOST_LAGS, MOST_SEASONS = 5, 2


def search_orders(w: np.ndarray, m: int, const: bool) -> dict | None:
    """The ARMA fit with the least AICc that small steps lead to, or None if nothing fits.

    The search starts from a few models and moves to the best neighbour, one order or one pair of
    orders up or down by 1, as long as that improves the fit. All fits are scored on the same months.
    """
    seasons = min(MOST_SEASONS, max(0, (len(w) - 8) // (2 * m)))
    skip = max(MOST_LAGS if len(w) >= 8 * MOST_LAGS else 2, m * seasons)
    tried: dict[tuple[int, ...], dict | None] = {}

    def best_of(orders: Iterable[tuple[int, ...]]) -> dict | None:
        for o in orders:
            if o not in tried and max(o[:2]) <= min(MOST_LAGS, skip) and max(o[2:]) <= seasons and min(o) >= 0:
                tried[o] = fit_arma(w, *o, m, const, skip)
        return min((f for f in tried.values() if f is not None and np.isfinite(f["aicc"])), key=lambda f: f["aicc"], default=None)

    few = min(1, seasons)
    # The last start finds series that only long lags explain, to which small steps up don't lead.
    starts = [(0, 0, 0, 0), (1, 0, few, 0), (0, 1, 0, few), (2, 2, few, few), (1, 1, 0, 0), (min(MOST_LAGS, skip), 0, seasons, 0)]
    best, before = best_of(starts), None
    while best is not before:
        at, before = np.array([best[k] for k in "pqPQ"]), best
        moves = [(1, 0, 0, 0), (0, 1, 0, 0), (0, 0, 1, 0), (0, 0, 0, 1), (1, 1, 0, 0), (1, -1, 0, 0), (0, 0, 1, 1), (0, 0, 1, -1)]
        best = best_of(tuple((at + sign * np.array(move)).tolist()) for move in moves for sign in (1, -1))
    return best


def auto_arima(y: np.ndarray, m: int = 12) -> dict:
    """Choose d, D and ARMA orders by AICc; falls back to a mean model when nothing fits."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n < 3 or np.ptp(y) == 0:
        return {"phi": {}, "theta": {}, "mu": float(y.mean()) if n else float("nan"), "sigma2": 0.0 if n else float("nan"),
                "aicc": float("nan"), "p": 0, "q": 0, "P": 0, "Q": 0, "d": 0, "D": 0,
                "status": "constant" if n else "empty"}
    D = 1 if n >= 3 * m and seasonal_strength(y, m) > 0.64 else 0
    yd = _difference(y, 0, D, m)
    d = choose_d(yd)
    w = _difference(y, d, D, m)
    const = (d + D) <= 1
    best = search_orders(w, m, const)
    if best is None:
        mu = float(w.mean()) if len(w) else 0.0
        resid = w - mu
        best = {"phi": {}, "theta": {}, "mu": mu, "sigma2": float(resid @ resid / max(len(w) - 1, 1)),
                "aicc": float("nan"), "p": 0, "q": 0, "P": 0, "Q": 0}
        status = "mean model"
    else:
        status = "ok"
    best.update({"d": d, "D": D, "status": status})
    return best


def forecast_series(y: np.ndarray, h: int, m: int = 12) -> tuple[dict, np.ndarray, np.ndarray]:
    model = auto_arima(y, m)
    if model["status"] in ("constant", "empty"):
        mean = np.full(h, model["mu"])
        return model, mean, np.zeros(h)
    mean, sd = forecast_model(np.asarray(y, dtype=float), model, model["d"], model["D"], m, h)
    if not (np.all(np.isfinite(mean)) and np.all(np.isfinite(sd))):
        model = {**model, "phi": {}, "theta": {}, "status": "fallback to drift-free mean"}
        mean, sd = np.full(h, float(np.mean(y))), np.full(h, float(np.std(y, ddof=1) if len(y) > 1 else 0.0))
    return model, mean, sd


def fill_months(pdf: pd.DataFrame, month: str, value: str) -> pd.DataFrame:
    """Reindex to every month from first to last and fill gaps by linear interpolation."""
    s = pdf.set_index(pd.to_datetime(pdf[month]))[value].sort_index()
    full = pd.date_range(s.index.min(), s.index.max(), freq="MS")
    s = s.reindex(full).interpolate(method="linear")
    return pd.DataFrame({month: full, value: s.to_numpy(dtype=float)})


FORECAST_SCHEMA = ("Date date, Mean double, Lo80 double, Hi80 double, Lo95 double, Hi95 double")
FIT_SCHEMA = ("n_months int, p int, d int, q int, seasonal_p int, seasonal_d int, seasonal_q int, period int, ar map<int,double>, "
              "ma map<int,double>, mean double, sigma2 double, aicc double, status string")


def spread_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` into a fixed number of partitions for per-group model fits.

    Monthly series are small in bytes but each costs a model search, so adaptive execution
    would merge them into very few tasks by size. An explicit partition count (at least the
    cluster's cores and the shuffle partitions) is kept as it is, and ``groupBy(keys)`` reuses
    this partitioning without another exchange.
    """
    spark = df.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(parts, *keys)


def grouped_forecast(monthly: DataFrame, keys: Sequence[str], month: str, value: str, h: int = 24,
                     m: int = 12, min_months: int = 24) -> DataFrame:
    """Per key with at least ``min_months`` observed months: ``h`` monthly forecasts with 80% and 95% intervals."""
    ship_package(monthly.sparkSession)
    keys = list(keys)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        filled = fill_months(pdf, month, value)
        if pdf[value].notna().sum() < min_months:
            return pd.DataFrame(columns=keys + ["Date", "Mean", "Lo80", "Hi80", "Lo95", "Hi95"])
        _, mean, sd = forecast_series(filled[value].to_numpy(), h, m)
        last = filled[month].iloc[-1]
        dates = [(last + pd.DateOffset(months=i)).date() for i in range(1, h + 1)]
        out = pd.DataFrame({"Date": dates, "Mean": mean, "Lo80": mean - Z80 * sd, "Hi80": mean + Z80 * sd,
                            "Lo95": mean - Z95 * sd, "Hi95": mean + Z95 * sd})
        for k in keys:
            out.insert(0, k, pdf[k].iloc[0])
        return out[keys + ["Date", "Mean", "Lo80", "Hi80", "Lo95", "Hi95"]]

    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in monthly.schema.fields if f.name in keys)
    series = spread_groups(monthly.select(*keys, month, value), keys)
    return series.groupBy(*keys).applyInPandas(run, f"{key_schema}, {FORECAST_SCHEMA}")


def month_number(months: pd.Series) -> np.ndarray:
    """Months counted from year 0, so that differences are whole months."""
    at = pd.to_datetime(months)
    return (at.dt.year * 12 + at.dt.month).to_numpy()


def backtest_series(months: np.ndarray, values: np.ndarray, hidden: int, m: int, min_months: int) -> dict | None:
    """Forecast the last ``hidden`` months of a series from those before, and compare with what was observed.

    ``months`` are month numbers in order, gaps left out. Only months before the hidden ones reach the fit;
    gaps between them are filled linearly. If the series pauses before the hidden months, the
    forecast starts after the last month it has. The naive forecast repeats the latest earlier value of the same
    calendar month. Returns None if fewer than ``min_months`` months are left to learn from.
    """
    early = months <= months[-1] - hidden
    if early.sum() < min_months:
        return None
    past = np.arange(months[early][0], months[early][-1] + 1)
    filled = np.interp(past, months[early], values[early])
    ahead, actual = months[~early] - past[-1], values[~early]
    _, mean, sd = forecast_series(filled, int(ahead[-1]), m)
    mean, sd = mean[ahead - 1], sd[ahead - 1]
    same_month = filled[len(filled) - 1 - (-ahead) % m]
    return {"n_train": int(early.sum()), "n_test": len(actual), "mae": float(np.mean(np.abs(mean - actual))),
            "naive_mae": float(np.mean(np.abs(same_month - actual))),
            "within95": float(np.mean(np.abs(actual - mean) <= Z95 * sd))}


BACKTEST_SCHEMA = "n_train long, n_test long, mae double, naive_mae double, within95 double"


def grouped_backtest(monthly: DataFrame, keys: Sequence[str], month: str, value: str, hidden: int = 24,
                     m: int = 12, min_months: int = 24) -> DataFrame:
    """Per key with enough earlier months: errors of the forecasts of its last ``hidden`` months."""
    ship_package(monthly.sparkSession)
    keys = list(keys)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.dropna(subset=[month, value])
        pdf = pdf.assign(at=month_number(pdf[month])).sort_values("at")
        found = backtest_series(pdf["at"].to_numpy(), pdf[value].to_numpy(float), hidden, m, min_months) if len(pdf) else None
        return pd.DataFrame([{**{k: pdf[k].iloc[0] for k in keys}, **found}] if found else [],
                            columns=keys + [c.split()[0] for c in BACKTEST_SCHEMA.split(", ")])

    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in monthly.schema.fields if f.name in keys)
    series = spread_groups(monthly.select(*keys, month, value), keys)
    return series.groupBy(*keys).applyInPandas(run, f"{key_schema}, {BACKTEST_SCHEMA}")


def grouped_fit(monthly: DataFrame, keys: Sequence[str], month: str, value: str, m: int = 12,
                min_months: int = 3) -> DataFrame:
    """Per key: chosen orders, coefficients, innovation variance, AICc and a status."""
    ship_package(monthly.sparkSession)
    keys = list(keys)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        filled = fill_months(pdf, month, value)
        y = filled[value].to_numpy()
        if len(y) < min_months:
            model = {"phi": {}, "theta": {}, "mu": float(np.mean(y)), "sigma2": float("nan"), "aicc": float("nan"),
                     "p": 0, "q": 0, "P": 0, "Q": 0, "d": 0, "D": 0, "status": "too short"}
        else:
            model = auto_arima(y, m)
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update({"n_months": len(y), "p": model["p"], "d": model["d"], "q": model["q"], "seasonal_p": model["P"],
                    "seasonal_d": model["D"], "seasonal_q": model["Q"], "period": m, "ar": model["phi"], "ma": model["theta"],
                    "mean": model["mu"], "sigma2": model["sigma2"], "aicc": model["aicc"], "status": model["status"]})
        return pd.DataFrame([row])

    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in monthly.schema.fields if f.name in keys)
    series = spread_groups(monthly.select(*keys, month, value), keys)
    return series.groupBy(*keys).applyInPandas(run, f"{key_schema}, {FIT_SCHEMA}")


