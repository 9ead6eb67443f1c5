"""Least-squares polynomial trends of every series, fitted with window aggregates.

Day ordinals are near 7e5, so powers of the raw ordinal make the normal
equations hopeless; the fit runs on u = (x - mean x) / 365.25 and the
coefficients are converted back to the ordinal scale at the end. All sums are
window aggregates over the series partition, so the fit, the per-row trend and
the residual sum of squares share one shuffle.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from pricecast.functions.dates import ordinal_day

SERIES = ["region", "product", "type_price"]
YEAR = 365.25


def _det3(a, b, c, d, e, f, g, h, i) -> Column:
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def with_trend(rows: DataFrame, value: str = "y", degree: int = 2) -> DataFrame:
    """Add ``trend`` (fitted on rows with a non-null value) and the coefficients b0, b1, b2.

    Rows of series with fewer than degree + 1 fitted points get no coefficients.
    Also adds ``n`` (points used) and ``_u`` (scaled time).
    """
    if degree not in (1, 2):
        raise ValueError("degree must be 1 or 2")
    whole = Window.partitionBy(*SERIES)
    ok = F.col(value).isNotNull()
    x = ordinal_day("ymd").cast("double")
    df = (rows.withColumn("_x", x)
          .withColumn("_c", F.avg(F.when(ok, F.col("_x"))).over(whole))
          .withColumn("_u", (F.col("_x") - F.col("_c")) / YEAR))
    u, yv = F.col("_u"), F.col(value)
    s = {k: F.sum(F.when(ok, F.pow(u, k))).over(whole) for k in range(0, 5)}
    t = {k: F.sum(F.when(ok, yv * F.pow(u, k))).over(whole) for k in range(0, 3)}
    for k, e in s.items():
        df = df.withColumn(f"_s{k}", e)
    for k, e in t.items():
        df = df.withColumn(f"_t{k}", e)
    S = [F.col(f"_s{k}") for k in range(5)]
    T = [F.col(f"_t{k}") for k in range(3)]
    if degree == 2:
        det = _det3(S[0], S[1], S[2], S[1], S[2], S[3], S[2], S[3], S[4])
        a0 = _det3(T[0], S[1], S[2], T[1], S[2], S[3], T[2], S[3], S[4]) / det
        a1 = _det3(S[0], T[0], S[2], S[1], T[1], S[3], S[2], T[2], S[4]) / det
        a2 = _det3(S[0], S[1], T[0], S[1], S[2], T[1], S[2], S[3], T[2]) / det
    else:
        det = S[0] * S[2] - S[1] * S[1]
        a0 = (T[0] * S[2] - S[1] * T[1]) / det
        a1 = (S[0] * T[1] - S[1] * T[0]) / det
        a2 = F.lit(0.0)
    enough = F.col("_s0") >= degree + 1
    df = (df.withColumn("_a0", F.when(enough & (det != 0), a0))
          .withColumn("_a1", F.when(enough & (det != 0), a1))
          .withColumn("_a2", F.when(enough & (det != 0), a2)))
    c = F.col("_c")
    b2 = F.col("_a2") / (YEAR * YEAR)
    b1 = F.col("_a1") / YEAR - 2.0 * F.col("_a2") * c / (YEAR * YEAR)
    b0 = F.col("_a0") - F.col("_a1") * c / YEAR + F.col("_a2") * c * c / (YEAR * YEAR)
    trend = F.col("_a0") + F.col("_a1") * u + F.col("_a2") * u * u
    out = (df.withColumn("trend", trend).withColumn("b0", b0).withColumn("b1", b1)
           .withColumn("b2", b2).withColumn("n", F.col("_s0").cast("bigint")))
    return out.drop("_x", "_c", *[f"_s{k}" for k in range(5)], *[f"_t{k}" for k in range(3)],
                    "_a0", "_a1", "_a2")


def trend_fit(y_rows: DataFrame, degree: int = 2, value: str = "y") -> DataFrame:
    """Coefficients and residual sum of squares per series (same partitioning as the fit)."""
    t = with_trend(y_rows.where(F.col(value).isNotNull()), value, degree).where(F.col("b0").isNotNull())
    return t.groupBy(*SERIES).agg(
        F.first("n").alias("n"), F.first("b0").alias("b0"), F.first("b1").alias("b1"),
        F.first("b2").alias("b2"), F.sum(F.pow(F.col(value) - F.col("trend"), 2)).alias("rss"))


def detrend(rows: DataFrame, degree: int = 2, value: str = "y", zero_fill: float = 0.01) -> DataFrame:
    """value - trend per row; rows marked ``zero`` (landed price 0) get ``zero_fill``."""
    t = with_trend(rows, value, degree).where(F.col("b0").isNotNull())
    d = F.when(F.col("zero"), F.lit(zero_fill)).otherwise(F.col(value) - F.col("trend"))
    return t.withColumn("detrended", d)


def polynomial_trends(rows: DataFrame, value: str, degree: int, fitted: Column) -> DataFrame:
    """Add ``trend_1`` .. ``trend_{degree}``: least-squares polynomials of each series over the day number of ``ymd``.

    Only rows where ``fitted`` holds shape the trends; all rows get their values. The
    powers of time are replaced by polynomials that are orthogonal over the fitted days,
    each built from the two before it, so high degrees lose no precision and the first
    day doesn't matter. All sums are windows over one partitioning. With too few fitted
    days a trend is null.
    """
    whole = Window.partitionBy(*SERIES)

    def total(c: Column) -> Column:
        return F.sum(F.when(fitted, c)).over(whole)

    x, y = ordinal_day("ymd").cast("double"), F.col(value)
    df = rows.withColumn("_u", (x - F.avg(F.when(fitted, x)).over(whole)) / YEAR)
    df = df.withColumns({"_p0": F.lit(0.0), "_p1": F.lit(1.0), "_n0": F.lit(1.0), "_trend": F.lit(0.0)})
    for k in range(degree + 1):
        df = df.withColumns({"_n1": total(F.col("_p1") * F.col("_p1")), "_c": total(y * F.col("_p1")),
                             "_m": total(F.col("_u") * F.col("_p1") * F.col("_p1"))})
        norm = F.when(F.col("_n1") > 1e-12, F.col("_n1"))
        df = df.withColumn("_trend", F.col("_trend") + F.col("_c") / norm * F.col("_p1"))
        if k:
            df = df.withColumn(f"trend_{k}", F.col("_trend"))
        df = df.withColumns({"_p1": (F.col("_u") - F.col("_m") / norm) * F.col("_p1") - F.col("_n1") / F.col("_n0") * F.col("_p0"),
                             "_p0": F.col("_p1"), "_n0": norm})
    return df.drop("_u", "_p0", "_p1", "_n0", "_n1", "_c", "_m", "_trend")
