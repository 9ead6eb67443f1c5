"""Model features of monthly price series, all by window functions over the series calendar.

Every lag or rolling statistic of one series is issued in a single ``select``
so that Spark plans one Window operator per partitioning; series calendars are
gap-free, so a row offset is a calendar-month offset.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from pricecast.functions.transforms import boxcox, difference_weights
from pricecast.operators.calendar import SERIES, monthly_spine, series_window

DEFAULT_LAGS = (1, 2, 3, 4, 12, 24)


def boxcox_rows(observed: DataFrame, lmbda: float = 0.5) -> DataFrame:
    """Observed rows with y = Box-Cox(price) and the round-trip value ``back``."""
    from pricecast.functions.transforms import inv_boxcox
    return (observed.withColumn("y", boxcox("price", lmbda))
            .withColumn("back", inv_boxcox("y", lmbda)))


def calendar_y(observed: DataFrame, lmbda: float = 0.5) -> DataFrame:
    """Box-Cox y on the interpolated calendar, null on months that were not observed."""
    spine = monthly_spine(observed)
    return spine.withColumn("y", F.when(F.col("observed"), boxcox("price", lmbda)))


def add_lags(df: DataFrame, col: str, lags: Sequence[int], horizon: int = 0,
             prefix: str | None = None, window=None) -> DataFrame:
    """lag_k = value ``k + horizon`` rows earlier in the series order."""
    w = window if window is not None else series_window()
    prefix = prefix if prefix is not None else "lag_"
    return df.select("*", *[F.lag(col, k + horizon).over(w).alias(f"{prefix}{k}") for k in lags])


def price_lags(observed: DataFrame, lags: Sequence[int] = DEFAULT_LAGS, horizon: int = 0,
               lmbda: float = 0.5) -> DataFrame:
    """Box-Cox lags in calendar months (null outside the calendar or on unobserved months)."""
    y = calendar_y(observed, lmbda)
    out = add_lags(y, "y", lags, horizon)
    return out.select(*SERIES, "ymd", "y", *[f"lag_{k}" for k in lags])


def missing_indicator(df: DataFrame, cols: Sequence[str], sentinel: float = -999.0) -> DataFrame:
    """Replace nulls by ``sentinel`` and keep a ``{col}_missing`` flag per feature.

    Tree learners that reject missing values can then split on the flag or on
    the sentinel, which is what a learner with native missing-value branches
    would do.
    """
    keep = [c for c in df.columns if c not in cols]
    exprs = []
    for c in cols:
        exprs += [F.coalesce(F.col(c), F.lit(float(sentinel))).alias(c),
                  F.col(c).isNull().alias(f"{c}_missing")]
    return df.select(*keep, *exprs)


def rolling_stats(observed: DataFrame, w: int = 3) -> DataFrame:
    """Trailing statistics over months L-1-w .. L-2 of the calendar (never L or L-1).

    Unobserved months are null and are skipped by every statistic; ``n``
    counts the values used.
    """
    spine = monthly_spine(observed)
    v = F.when(F.col("observed"), F.col("price"))
    frame = series_window().rowsBetween(-(w + 1), -2)
    return spine.withColumn("_v", v).select(
        *SERIES, "ymd",
        F.avg("_v").over(frame).alias("mean"),
        F.percentile("_v", F.lit(0.5)).over(frame).alias("median"),
        F.max("_v").over(frame).alias("max"),
        F.min("_v").over(frame).alias("min"),
        F.count("_v").over(frame).alias("n"))


def rolling_stat_lags(stats: DataFrame, n: int = 2, cols=("mean", "max", "min")) -> DataFrame:
    """Lags 1..n of rolling statistics in calendar months, missing as 0."""
    win = series_window()
    exprs = []
    for i in range(1, n + 1):
        exprs += [F.coalesce(F.lag(c, i).over(win), F.lit(0.0)).alias(f"{c}_{i}") for c in cols]
    return stats.select(*SERIES, "ymd", *exprs)


def month_profile(y_rows: DataFrame, exclude_last: bool = False, value: str = "y") -> DataFrame:
    """Month-of-year mean, max and min of a series value, optionally without its last month."""
    df = y_rows.where(F.col(value).isNotNull())
    if exclude_last:
        last = F.max("ymd").over(Window.partitionBy(*SERIES))
        df = df.withColumn("_last", last).where(F.col("ymd") < F.col("_last"))
    return df.groupBy(*SERIES, F.month("ymd").alias("month")).agg(
        F.avg(value).alias(f"mean_{value}"), F.max(value).alias(f"max_{value}"),
        F.min(value).alias(f"min_{value}"))


def attach_month_profile(y_rows: DataFrame, value: str = "y") -> DataFrame:
    """Every row with its series' month-of-year profile computed without the last month.

    Both windows are partitioned by the series (the second adds the month
    number), so the plan shuffles once.
    """
    last = F.max("ymd").over(Window.partitionBy(*SERIES))
    df = y_rows.withColumn("_ex", F.when(F.col("ymd") < last, F.col(value)))
    wm = Window.partitionBy(*SERIES, F.month("ymd"))
    return df.select(
        *SERIES, "ymd", value,
        F.avg("_ex").over(wm).alias(f"mean_{value}"),
        F.max("_ex").over(wm).alias(f"max_{value}"),
        F.min("_ex").over(wm).alias(f"min_{value}"))


def yearly_stats(observed: DataFrame, holdout: int = 12, years_back: int = 1) -> DataFrame:
    """Statistics of each training year Y, labelled year Y + ``years_back`` (the year they can feed).

    The last ``holdout`` calendar months of a series are not used. Standard
    deviation and variance are population statistics.
    """
    last = F.max("ymd").over(Window.partitionBy(*SERIES))
    train = (observed.withColumn("_last", last)
             .where(F.col("ymd") <= F.add_months("_last", -holdout)))
    p = F.col("price")
    return train.groupBy(*SERIES, (F.year("ymd") + years_back).alias("year")).agg(
        F.sum(p).alias("sum"), F.median(p).alias("median"), F.avg(p).alias("mean"),
        F.count(p).alias("length"), F.stddev_pop(p).alias("std"),
        F.var_pop(p).alias("variance"), F.max(p).alias("max"), F.min(p).alias("min"),
        F.sqrt(F.avg(p * p)).alias("rms"))


def differenced(observed: DataFrame, d: int = 1, seasonal_d: int = 0, season: int = 12,
                lmbda: float = 0.5) -> DataFrame:
    """z = (1-B)^d (1-B^s)^D y on the interpolated calendar; rows where z is defined."""
    spine = monthly_spine(observed).withColumn("y", boxcox("price", lmbda))
    weights = difference_weights(d, seasonal_d, season)
    win = series_window()
    z = None
    for j, c in weights.items():
        term = (F.col("y") if j == 0 else F.lag("y", j).over(win)) * float(c)
        z = term if z is None else z + term
    return spine.select(*SERIES, "ymd", z.alias("z")).where(F.col("z").isNotNull())
