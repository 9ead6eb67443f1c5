"""Model operators against brute-force numpy answers and simulated series with known coefficients.

All series in this file are made up for the test (seeded random draws).
"""
from __future__ import annotations

import datetime as dt
import itertools
import time

import numpy as np
import pandas as pd
import pytest
from pricecast.operators import correlation, trend
from pricecast.operators.calendar import monthly_spine
from pricecast.operators.linear import fit_predict

KEY = ("Region A", "Potatoes, 1 kg", "official")


def month(i: int) -> dt.date:
    return dt.date(2011 + i // 12, i % 12 + 1, 1)


def series_frame(spark, values_by_key, col="z"):
    rows = [(r, p, t, month(i), float(v) if v is not None else None)
            for (r, p, t), vals in values_by_key.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, f"region string, product string, type_price string, ymd date, {col} double")


def brute_acf(z, nlags):
    z = np.asarray(z, float)
    n, m = len(z), z.mean()
    c = [np.sum((z[: n - k] - m) * (z[k:] - m)) / n if k < n else 0.0 for k in range(nlags + 1)]
    return np.array(c) / c[0]


def brute_pacf(z, nlags):
    z = np.asarray(z, float)
    n, m = len(z), z.mean()
    g = np.array([np.sum((z[: n - k] - m) * (z[k:] - m)) / (n - k) for k in range(nlags + 1)])
    r = g / g[0]
    out = [1.0]
    for k in range(1, nlags + 1):
        T = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
        out.append(np.linalg.solve(T, r[1:k + 1])[-1])
    return np.array(out)


def test_acf_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    a = rng.normal(size=60).cumsum() * 0.1 + rng.normal(size=60)
    b = rng.normal(size=7)
    df = series_frame(spark, {KEY: a, ("Region B", "Milk, 1 l", "smpb"): b,
                              # odd rows: a constant series and a single value give no vector
                              ("Region C", "Milk, 1 l", "smpb"): [3.0] * 5,
                              ("Region D", "Milk, 1 l", "smpb"): [1.0]})
    got = {(r["region"]): np.array(r["acf"]) for r in correlation.acf(df, 10).collect()}
    assert set(got) == {"Region A", "Region B"}
    np.testing.assert_allclose(got["Region A"], brute_acf(a, 10), atol=1e-9)
    np.testing.assert_allclose(got["Region B"], brute_acf(b, 10), atol=1e-9)
    assert got["Region B"][0] == pytest.approx(1.0)


def test_pacf_matches_adjusted_yule_walker(spark):
    rng = np.random.default_rng(2)
    z = np.zeros(120)
    for t in range(1, 120):
        z[t] = 0.6 * z[t - 1] + rng.normal()
    got = correlation.pacf(series_frame(spark, {KEY: z}), 10).collect()[0]["pacf"]
    np.testing.assert_allclose(got, brute_pacf(z, 10), atol=1e-8)
    assert got[1] == pytest.approx(0.6, abs=0.15)


def test_trend_matches_polyfit(spark):
    rng = np.random.default_rng(3)
    days = np.array([month(i).toordinal() for i in range(48)], float)
    for degree in (1, 2):
        y = 5 + 0.002 * (days - days[0]) + (1e-6 * (days - days[0]) ** 2 if degree == 2 else 0) \
            + rng.normal(scale=0.05, size=48)
        y[[4, 9]] = np.nan  # missing months are left out of the fit
        df = series_frame(spark, {KEY: [None if np.isnan(v) else v for v in y]}, col="y")
        row = trend.trend_fit(df, degree).collect()[0]
        ok = ~np.isnan(y)
        want = np.polyfit(days[ok], y[ok], degree)[::-1]
        got = [row["b0"], row["b1"], row["b2"]][: degree + 1]
        fitted_got = np.polyval(got[::-1], days[ok])
        fitted_want = np.polyval(want[::-1], days[ok])
        np.testing.assert_allclose(fitted_got, fitted_want, atol=1e-6)
        assert row["n"] == ok.sum()


def simulate_ar(coefs: dict, n: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    y = np.zeros(n + 200)
    for t in range(max(coefs) , len(y)):
        y[t] = sum(c * y[t - l] for l, c in coefs.items()) + rng.normal()
    return y[200:]


def best_stump(X, y):
    """Exhaustive search of one split minimising squared error; returns the fitted values."""
    best = (np.sum((y - y.mean()) ** 2), np.full(len(y), y.mean()))
    for j in range(X.shape[1]):
        for thr in np.unique(X[:, j])[1:]:
            left = X[:, j] < thr
            pred = np.where(left, y[left].mean(), y[~left].mean())
            sse = np.sum((y - pred) ** 2)
            if sse < best[0] - 1e-12:
                best = (sse, pred)
    return best[1]


def test_linear_matches_lstsq():
    rng = np.random.default_rng(10)
    X = rng.normal(size=(30, 3))
    y = 1 + X @ [2.0, -1.0, 0.5] + rng.normal(scale=0.01, size=30)
    Xt = rng.normal(size=(5, 3))
    np.testing.assert_allclose(fit_predict(X, y, Xt), 1 + Xt @ [2.0, -1.0, 0.5], atol=0.05)
    Xn = np.column_stack([X, np.full(30, np.nan)])  # an all-missing feature is dropped
    np.testing.assert_allclose(fit_predict(Xn, y, np.column_stack([Xt, np.zeros(5)])),
                               fit_predict(X, y, Xt), atol=1e-9)


def test_calendar_takes_the_first_of_several_dates_in_a_month(spark):
    # Made-up weekly quotes.
    rows = [(*KEY, dt.date(2020, 1, 6), 10.0), (*KEY, dt.date(2020, 1, 20), 90.0), (*KEY, dt.date(2020, 3, 2), 14.0)]
    observed = spark.createDataFrame(rows, "region string, product string, type_price string, ymd date, price double")
    got = [(r["ymd"], r["price"], r["observed"]) for r in monthly_spine(observed).orderBy("ymd").collect()]
    assert got == [(dt.date(2020, 1, 1), 10.0, True), (dt.date(2020, 2, 1), 12.0, False), (dt.date(2020, 3, 1), 14.0, True)]


def test_trend_degrees_equal_a_stable_solver(spark, small_dir):
    from pricecast.plans import analysis, prices
    got = analysis.trend_degree_choice(spark, small_dir).toPandas().set_index(["region", "product", "type_price", "degree"])
    clean = prices.price_series_scan(spark, small_dir).where("price > 0").toPandas()
    n_rows = 0
    for key, own in clean.groupby(["region", "product", "type_price"]):
        own = own.sort_values("ymd")
        day = pd.to_datetime(own["ymd"])
        month = day.dt.year * 12 + day.dt.month
        train = (month <= month.max() - 12).to_numpy()
        x, price = (day - pd.Timestamp("2000-01-01")).dt.days.to_numpy(float), own["price"].to_numpy()
        y, best = 2 * (np.sqrt(price) - 1), {}
        for degree in range(1, 6):
            if train.sum() < degree + 2:
                continue
            trend = np.polynomial.Polynomial.fit(x[train], y[train], degree)(x)
            row = got.loc[(*key, degree)]
            n_rows += 1
            assert row["n"] == train.sum()
            assert np.isclose(row["rss"], ((y - trend)[train] ** 2).sum(), rtol=1e-6)
            if (trend[~train] / 2 + 1 < 0).any():
                assert np.isnan(row["mape"])
                continue
            best[degree] = np.mean(np.abs(price - (trend / 2 + 1) ** 2)[~train] / price[~train]) * 100
            assert np.isclose(row["mape"], best[degree], rtol=1e-6)
        assert [d for d in range(1, 6) if (*key, d) in got.index and got.loc[(*key, d)]["best"]] == ([min(best, key=best.get)] if best else [])
    assert n_rows == len(got) > 0
