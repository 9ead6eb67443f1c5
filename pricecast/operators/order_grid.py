"""Search of a grid of seasonal ARIMA orders for many short series at once, used inside Spark tasks.

Every order of the grid is fitted to every series by the two-stage regression of
``arima_core``. Its regressors are lags of the differenced series and of the
innovations, so all regressions of a series follow from one matrix of their
products. Orders are solved one after the other, each for a whole batch of series.
Those whose criterion comes close to the best, or that rounding could decide, are
then fitted again by ``arima_core`` itself, which makes the choice.
"""
from __future__ import annotations

from collections import defaultdict

import numpy as np

from pricecast.operators import arima_core as core

CRITERIA = ("aic", "bic", "hqic")
CLOSE = 1e-3  # criteria that differ by less are compared by a separate fit
BATCH = 64


def _mix(products: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum over the second axis with ``weights``, the first of which is 1; the last axis runs over the batch."""
    out = products[:, 0].copy()
    for j in range(1, len(weights)):
        out += weights[j] * products[:, j]
    return out


def _solve(square: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Least-squares coefficients from products of regressors, slightly damped as in ``arima_core``."""
    k = len(right)
    diagonal = np.arange(k)
    square[diagonal, diagonal] += square[diagonal, diagonal].sum(axis=0) * 1e-10 + 1e-12
    for i in range(k - 1):
        ratio = square[i + 1:, i] / square[i, i]
        square[i + 1:, i + 1:] -= ratio[:, None] * square[i, i + 1:]
        right[i + 1:] -= ratio * right[i]
    for i in range(k - 1, -1, -1):
        right[i] = (right[i] - (square[i, i + 1:] * right[i + 1:]).sum(axis=0)) / square[i, i]
    return right


def _regress(ww, we, ee, a: np.ndarray, b: np.ndarray, p: int, q: int) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients of ``p`` lags of the series and ``q`` of the innovations while the other factors ``a``, ``b`` stay fixed."""
    na, nb = len(a), len(b)
    half = _mix(ww[:p + 1, :na, :p + 1, :na], a)
    series = _mix(half.swapaxes(0, 1).swapaxes(1, 2), a)
    half = _mix(we[:p + 1, :na, :q + 1, :nb], a)  # series lag, innovation lag, fixed innovation lag
    both, with_e = _mix(half.transpose(1, 2, 0, 3), b), half[:, 0, 0]
    half = _mix(ee[:q + 1, :nb, :q + 1, :nb], b)
    errors, own_e = _mix(half.transpose(1, 2, 0, 3), b), half[:, 0, 0]
    square = np.empty((p + q, p + q, a.shape[1]))
    square[:p, :p], square[p:, p:] = series[1:, 1:], errors[1:, 1:]
    square[p:, :p] = both[1:, 1:]
    square[:p, p:] = both[1:, 1:].swapaxes(0, 1)
    found = _solve(square, np.concatenate([series[0, 1:] - both[0, 1:] + with_e[1:], both[1:, 0] - errors[0, 1:] + own_e[1:]]))
    return found[:p], found[p:]


def _stationary(c: np.ndarray, doubtful: np.ndarray) -> np.ndarray:
    """``arima_core.stationary`` for a batch; marks as ``doubtful`` what lies on the edge."""
    if not len(c):
        return c
    a, margin = -c, np.full(c.shape[1], np.inf)
    for m in range(len(c), 0, -1):  # all partial autocorrelations lie below 1 if and only if the factor is stationary
        r = a[m - 1]
        margin = np.minimum(margin, 1.0 - np.abs(r))
        a = (a[:m - 1] - r * a[:m - 1][::-1]) / (1.0 - r * r)
    doubtful |= ~(np.abs(margin) > 1e-6)
    wild = np.flatnonzero((margin <= 0) & np.isfinite(c).all(axis=0))
    if len(wild):
        companion = np.zeros((len(wild), len(c), len(c)))
        companion[:, 0] = c[:, wild].T
        companion[:, range(1, len(c)), range(len(c) - 1)] = 1.0
        rho = 0.98 / np.abs(np.linalg.eigvals(companion)).max(axis=1)
        c = c.copy()
        c[:, wild] *= rho ** np.arange(1, len(c) + 1)[:, None]
    return c


def _criteria(ws: list[np.ndarray], es: list[np.ndarray], starts: np.ndarray, terms: list[tuple[int, ...]], s: int):
    """Criteria (series, order, criterion) of the orders ``terms`` (p, q, P, Q), and which of them are doubtful.

    ``ws`` are differenced series, ``es`` their innovations; months from ``starts`` on are scored.
    Values before a series are zero, so shorter ones are filled up in front.
    """
    p, q, P, Q = (max(t[i] for t in terms) for i in range(4))
    lags = [[i + s * j for i in range(p + 1) for j in range(P + 1)], [i + s * j for i in range(q + 1) for j in range(Q + 1)]]
    lengths = np.array([len(w) for w in ws])
    size, n = len(ws), int(lengths.max())
    z = np.zeros((size, len(lags[0]) + len(lags[1]), n))
    for k, (w, e) in enumerate(zip(ws, es)):
        z[k, 0, n - len(w):], z[k, len(lags[0]), n - len(w):] = w, e
    for first, own in ((0, lags[0]), (len(lags[0]), lags[1])):
        for j, lag in enumerate(own):
            if 0 < lag < n:
                z[:, first + j, lag:] = z[:, first, :n - lag]
    g = np.ascontiguousarray((z @ z.swapaxes(1, 2)).transpose(1, 2, 0))
    m = len(lags[0])
    ww = g[:m, :m].reshape(p + 1, P + 1, p + 1, P + 1, size)
    we = g[:m, m:].reshape(p + 1, P + 1, q + 1, Q + 1, size)
    ee = g[m:, m:].reshape(q + 1, Q + 1, q + 1, Q + 1, size)
    plain, season = (ww, we, ee), tuple(x.transpose(1, 0, 3, 2, 4) for x in (ww, we, ee))
    one = np.ones((1, size))
    weights, doubtful = np.zeros((len(terms), len(lags[0]) + len(lags[1]), size)), np.zeros((len(terms), size), dtype=bool)
    for k, (p1, q1, P1, Q1) in enumerate(terms):
        phi, theta, seasonal_phi, seasonal_theta = (np.zeros((c, size)) for c in (p1, q1, P1, Q1))
        for _ in range(2 if (P1 or Q1) and (p1 or q1) else 1):
            if p1 or q1:
                phi, theta = _regress(*plain, np.concatenate([one, -seasonal_phi]), np.concatenate([one, seasonal_theta]), p1, q1)
            if P1 or Q1:
                seasonal_phi, seasonal_theta = _regress(*season, np.concatenate([one, -phi]), np.concatenate([one, theta]), P1, Q1)
        phi, seasonal_phi = _stationary(phi, doubtful[k]), _stationary(seasonal_phi, doubtful[k])
        theta, seasonal_theta = -_stationary(-theta, doubtful[k]), -_stationary(-seasonal_theta, doubtful[k])
        own = weights[k, :m].reshape(p + 1, P + 1, size)
        own[:p1 + 1, :P1 + 1] = np.concatenate([one, -phi])[:, None] * np.concatenate([one, -seasonal_phi])
        own = weights[k, m:].reshape(q + 1, Q + 1, size)
        own[:q1 + 1, :Q1 + 1] = -np.concatenate([one, theta])[:, None] * np.concatenate([one, seasonal_theta])
        own[0, 0] = 0.0
    z[np.broadcast_to((np.arange(n) < (n - lengths + starts)[:, None])[:, None], z.shape)] = 0.0
    eps = weights.transpose(2, 0, 1) @ z
    used = np.maximum(lengths - starts, 1)[:, None]
    sigma2 = np.einsum("ijk,ijk->ij", eps, eps) / used
    doubtful = doubtful.T | ~(sigma2 * used > 1e-9 * np.einsum("ik,ik->i", z[:, 0], z[:, 0])[:, None])
    k = np.array([sum(t) + 1 for t in terms])
    fit = used * (np.log(2 * np.pi * sigma2) + 1.0)
    return np.stack([fit + 2 * k, fit + k * np.log(used), fit + 2 * k * np.log(np.log(used))], axis=2), doubtful


def best_orders(series: list[np.ndarray], cells: list[tuple[int, ...]], score_from: int) -> list[dict]:
    """Per series the place in ``cells`` and value of the least aic, bic and hqic, and how many cells could be fitted.

    A cell is (p, d, q, P, D, Q, season length); the first one wins a tie. All are scored from month ``score_from`` on.
    """
    blocks = defaultdict(list)
    for i, (p, d, q, P, D, Q, ss) in enumerate(cells):
        if ss > 0 or not (P or D or Q):
            blocks[d, D, ss].append((i, (p, q, P, Q)))
    alike = defaultdict(list)  # blocks with the same orders besides their differences share a batch
    for (d, D, ss), members in blocks.items():
        alike[ss, tuple(t for _, t in members)].append((d, D, [i for i, _ in members]))
    out = []
    for at in range(0, len(series), BATCH):
        part = series[at:at + BATCH]
        values = np.full((len(part), len(cells), len(CRITERIA)), np.inf)
        doubtful = np.zeros((len(part), len(cells)), dtype=bool)
        innovations: list[dict] = [{} for _ in part]
        for (ss, terms), members in alike.items():
            s, rows = max(ss, 1), []
            needed = np.array([sum(t) for t in terms]) + 2
            for k, y in enumerate(part):
                for d, D, places in members if np.isfinite(y).all() else ():
                    poly = core.difference_poly(d, D, s)
                    w, start = core.apply_poly(y, poly), max(score_from - len(poly) + 1, 0)
                    if len(w) - start > needed.min() and w.any():  # a constant series has no variance to explain
                        innovations[k][d, D, s] = core.innovations(w, s)
                        rows.append((k, places, w, innovations[k][d, D, s], start))
            if rows:
                with np.errstate(all="ignore"):
                    found, edge = _criteria([r[2] for r in rows], [r[3] for r in rows], np.array([r[4] for r in rows]), list(terms), s)
                for (k, places, w, _, start), own, unsure in zip(rows, found, edge):
                    enough = len(w) - start > needed
                    values[k, places] = np.where(enough[:, None], own, np.inf)
                    doubtful[k, places] = unsure & enough
        for y, own, unsure, cache in zip(part, values, doubtful, innovations):
            own[unsure] = np.inf
            near = unsure | (own <= own.min(axis=0) + CLOSE).any(axis=1) & np.isfinite(own).all(axis=1)
            best = {}
            for i in np.flatnonzero(near):
                f = core.fit(y, cells[i], recursive=False, cache=cache, score_from=score_from)
                own[i] = [getattr(f, c) for c in CRITERIA] if f.ok else np.inf
                for c in CRITERIA if f.ok else ():
                    best[c] = min(best.get(c, (np.inf, i)), (getattr(f, c), i))
            fitted = int(np.isfinite(own[:, 0]).sum())
            out.append({"best": best, "cells_ok": fitted, "cells_failed": len(cells) - fitted})
    return out
