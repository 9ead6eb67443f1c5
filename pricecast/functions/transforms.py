"""Box-Cox transform, its inverse and differencing polynomials."""
from __future__ import annotations


from pyspark.sql import Column, functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def boxcox(c, lmbda: float) -> Column:
    """(x^l - 1)/l, or ln x for l = 0; null for negative x."""
    x = _c(c)
    if lmbda == 0:
        return F.when(x > 0, F.log(x)).when(x == 0, F.lit(None).cast("double"))
    return F.when(x >= 0, (F.pow(x, F.lit(float(lmbda))) - 1.0) / float(lmbda))


def inv_boxcox(c, lmbda: float) -> Column:
    """(l*y + 1)^(1/l), or exp y for l = 0; null where the base is negative."""
    y = _c(c)
    if lmbda == 0:
        return F.exp(y)
    base = y * float(lmbda) + 1.0
    return F.when(base >= 0, F.pow(base, F.lit(1.0 / float(lmbda))))


def inv_boxcox_col(y, lmbda) -> Column:
    """Inverse Box-Cox where lambda is itself a column (one per series/order)."""
    y, l = _c(y), _c(lmbda)
    base = y * l + 1.0
    return F.when(l == 0, F.exp(y)).when(base >= 0, F.pow(base, 1.0 / l))


def boxcox_col(x, lmbda) -> Column:
    """Box-Cox where lambda is a column."""
    x, l = _c(x), _c(lmbda)
    return F.when(l == 0, F.when(x > 0, F.log(x))).when(x >= 0, (F.pow(x, l) - 1.0) / l)


def difference_weights(d: int, seasonal_d: int = 0, season: int = 12) -> dict[int, int]:
    """Coefficients c_j of (1-B)^d (1-B^s)^D so that z_t = sum_j c_j y_{t-j}."""
    poly = {0: 1}
    factors = [(1, 1)] * d + [(season, 1)] * seasonal_d
    for lag, _ in factors:
        nxt: dict[int, int] = {}
        for j, c in poly.items():
            nxt[j] = nxt.get(j, 0) + c
            nxt[j + lag] = nxt.get(j + lag, 0) - c
        poly = {j: c for j, c in nxt.items() if c != 0}
    return dict(sorted(poly.items()))


__all__ = ["boxcox", "inv_boxcox", "inv_boxcox_col", "boxcox_col", "difference_weights"]
