"""Autocorrelation and partial autocorrelation vectors of every series.

All 41 lagged products are issued in one select over the series window and
summed in one grouped aggregation on the same partitioning; only the final
Toeplitz solves for the partial autocorrelation (41 numbers per series) run
in a vectorised pandas UDF.
"""
from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.functions import pandas_udf

SERIES = ["region", "product", "type_price"]


def _lagged_sums(z_rows: DataFrame, nlags: int) -> DataFrame:
    whole = Window.partitionBy(*SERIES)
    w = Window.partitionBy(*SERIES).orderBy("ymd")
    df = (z_rows.withColumn("_zc", F.col("z") - F.avg("z").over(whole)))
    df = df.select(*SERIES, "_zc", *[F.lag("_zc", k).over(w).alias(f"_l{k}") for k in range(1, nlags + 1)])
    sums = [F.coalesce(F.sum(F.col("_zc") * F.col("_zc")), F.lit(0.0)).alias("_c0")]
    sums += [F.coalesce(F.sum(F.col("_zc") * F.col(f"_l{k}")), F.lit(0.0)).alias(f"_c{k}")
             for k in range(1, nlags + 1)]
    return df.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n"), *sums)


def acf(z_rows: DataFrame, nlags: int = 40) -> DataFrame:
    """acf_k = c_k / c_0 with c_k = sum (z_t - m)(z_{t+k} - m) / n; lags beyond the data give 0."""
    s = _lagged_sums(z_rows, nlags)
    arr = F.array(*[F.col(f"_c{k}") / F.col("_c0") for k in range(0, nlags + 1)])
    return (s.where((F.col("n") >= 2) & (F.col("_c0") != 0))
            .select(*SERIES, "n", arr.alias("acf")))


def _yule_walker_pacf(r: pd.Series) -> pd.Series:
    out = []
    for rv in r:
        rv = np.asarray(rv, dtype=float)
        k_max = len(rv) - 1
        vals = [1.0]
        for k in range(1, k_max + 1):
            idx = np.abs(np.subtract.outer(np.arange(k), np.arange(k)))
            toeplitz = rv[idx]
            try:
                phi = np.linalg.solve(toeplitz, rv[1:k + 1])
            except np.linalg.LinAlgError:
                phi = np.linalg.lstsq(toeplitz, rv[1:k + 1], rcond=None)[0]
            vals.append(float(phi[-1]))
        out.append(vals)
    return pd.Series(out)


def pacf(z_rows: DataFrame, nlags: int = 40) -> DataFrame:
    """Partial autocorrelation by adjusted Yule-Walker (autocovariance divided by n - k)."""
    s = _lagged_sums(z_rows, nlags)
    g = [F.col(f"_c{k}") / (F.col("n") - k) for k in range(0, nlags + 1)]
    r = F.array(*[gk / g[0] for gk in g])
    base = s.where((F.col("n") > nlags + 1) & (F.col("_c0") != 0)).select(*SERIES, "n", r.alias("_r"))
    return base.select(*SERIES, "n", pandas_udf(_yule_walker_pacf, "array<double>")("_r").alias("pacf"))
