"""Monthly currency-rate features for the price series.

Monthly rate tables have one row per calendar month, so their size is bounded
by the span of the calendar (a few hundred rows per decade) whatever the
volume of prices; joins against them are broadcast.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from pricecast.functions.dates import add_periods, month_index
from pricecast.operators.calendar import SERIES
from pricecast.operators.cleaning import daily_rates


def monthly_median(fx_rates: DataFrame, code: str = "USD", every: str = "month") -> DataFrame:
    """Median daily rate of each month (or week), labelled with the following one (m feeds m+1)."""
    daily = daily_rates(fx_rates, code)
    return daily.groupBy(add_periods(F.trunc("ymd", every), 1, every).alias("ymd")).agg(
        F.median("value_val").alias("value_val"), F.count(F.lit(1)).alias("days"))


def first_day_rates(fx_rates: DataFrame, code: str = "USD") -> DataFrame:
    """The rate quoted on the first day of each month (no row when that day has none)."""
    daily = daily_rates(fx_rates, code)
    return (daily.where(F.dayofmonth("ymd") == 1)
            .select("ymd", F.col("value_val").alias("first_day_rate")))


def join_monthly_rate(prices: DataFrame, monthly: DataFrame, first_day: DataFrame | None = None) -> DataFrame:
    """Left-join the monthly rate (and the first-day quote) on the price month."""
    out = prices.join(F.broadcast(monthly.select("ymd", "value_val")), "ymd", "left")
    if first_day is not None:
        out = out.join(F.broadcast(first_day), "ymd", "left")
    return out


def fx_lags(df: DataFrame, n: int = 3, col: str = "value_val", prefix: str = "fx_lag_") -> DataFrame:
    """Rate of the same series i calendar months earlier (null when that month has no row)."""
    df = df.withColumn("_m", month_index("ymd"))
    base = Window.partitionBy(*SERIES).orderBy("_m")
    exprs = [F.first(col).over(base.rangeBetween(-i, -i)).alias(f"{prefix}{i}") for i in range(1, n + 1)]
    return df.select("*", *exprs).drop("_m")


def scenario_path(fx_scenarios: DataFrame, scenario_id: int) -> DataFrame:
    """A user currency path: one value per month (a month given twice: the mean)."""
    return (fx_scenarios.where(F.col("scenario_id") == scenario_id)
            .groupBy(F.to_date("ymd").alias("ymd")).agg(F.avg("value_val").alias("value_val")))


def override_rates(base: DataFrame, path: DataFrame) -> DataFrame:
    """Monthly rates where the path replaces the base for the months it gives."""
    j = base.select("ymd", F.col("value_val").alias("_b")).join(
        path.select("ymd", F.col("value_val").alias("_p")), "ymd", "full")
    return j.select(
        "ymd", F.coalesce("_p", "_b").alias("value_val"),
        F.when(F.col("_p").isNotNull(), "scenario").otherwise("history").alias("source"))


def carry_forward(monthly: DataFrame, months: DataFrame) -> DataFrame:
    """A rate for every month in ``months``: the latest known rate at or before it.

    ``months`` holds distinct month starts (``ymd``); both sides are bounded by
    the calendar span, so the union and the single-partition window stay small.
    """
    m = months.select("ymd").distinct().withColumn("_rate", F.lit(None).cast("double"))
    allm = (monthly.select("ymd", F.col("value_val").alias("_rate"))
            .unionByName(m).groupBy("ymd").agg(F.max("_rate").alias("_rate")))
    w = Window.orderBy("ymd").rowsBetween(Window.unboundedPreceding, 0)
    return allm.select("ymd", F.last("_rate", ignorenulls=True).over(w).alias("value_val"))


def fill_both_ways(monthly: DataFrame, months: DataFrame) -> DataFrame:
    """A rate for every month in ``months``: its own, else that of the next month with one, else the last.

    Like ``carry_forward`` this sees one row per calendar month.
    """
    w = Window.orderBy("ymd")
    after = F.first("value_val", ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing))
    before = F.last("value_val", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return months.join(monthly.select("ymd", "value_val"), "ymd", "left").select("ymd", F.coalesce(after, before).alias("value_val"))
