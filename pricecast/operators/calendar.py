"""Monthly calendars of price series: gap-free spine, interpolation, hold-out split, folds.

The spine is generated from the observed rows themselves: each observed month
emits itself plus the missing months up to the next observation (found with
``lead`` over the series window), interpolating on the way. That needs one
shuffle by series and no calendar join; a series' calendar is bounded by its
span in months, so no group grows with the data volume.
"""
from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window, functions as F

from pricecast.functions.dates import add_periods, month_index, period_index

SERIES = ["region", "product", "type_price"]


def series_window(*extra):
    return Window.partitionBy(*SERIES, *extra).orderBy("ymd")


def monthly_spine(observed: DataFrame, value: str = "price", interpolate: bool = True,
                  carry: tuple[str, ...] = (), every: str = "month") -> DataFrame:
    """Gap-free monthly (or weekly, by ``every``) calendar per series, optionally interpolating by position.

    ``observed`` holds (region, product, type_price, ymd, value, *carry) with
    a non-null value unless ``interpolate`` is off. Of several dates in one
    month the first counts; months are labelled with their first day. Output: one row per series
    month from the first to the last input month with the value (linear
    interpolation between the neighbouring observed months, or null when
    ``interpolate`` is off), the ``carry`` columns on observed months only,
    and ``observed``.
    """
    w = series_window()
    o = (observed.select(*SERIES, "ymd", F.col(value).alias("_v"), *carry)
         .withColumn("_m", period_index("ymd", every))
         .withColumn("_pm", F.lag("_m").over(w)).where("_pm is null or _pm < _m").drop("_pm")
         .withColumn("_nm", F.lead("_m").over(w)))
    if interpolate:
        o = o.withColumn("_nv", F.lead("_v").over(w))
    gap = F.coalesce(F.col("_nm") - F.col("_m") - 1, F.lit(0))
    o = o.withColumn("_k", F.explode(F.sequence(F.lit(0), gap)))
    first = F.col("_k") == 0
    if interpolate:
        filled = F.col("_v") + (F.col("_nv") - F.col("_v")) * F.col("_k") / (F.col("_nm") - F.col("_m"))
        val = F.when(first, F.col("_v")).otherwise(filled)
    else:
        val = F.when(first, F.col("_v"))
    return o.select(
        *SERIES, add_periods(F.trunc("ymd", every), F.col("_k"), every).alias("ymd"), val.alias(value),
        *[F.when(first, F.col(c)).alias(c) for c in carry],
        first.alias("observed"))


def filled_calendar(observed: DataFrame, first: date, last: date, value: str = "price") -> DataFrame:
    """Every month from ``first`` to ``last`` for each series in ``observed`` (one row per month within them, none null).

    A month between two observed ones is interpolated by position; months before the
    first take its value and months after the last one keep that. ``filled`` tells which:
    ``no``, ``between``, ``before`` or ``after``. Each observed month makes the gap behind
    it, so there is one shuffle and no join with a calendar.
    """
    w = series_window()
    lo, hi = (d.year * 12 + d.month - 1 for d in (first, last))
    m = month_index("ymd")
    o = observed.select(*SERIES, m.alias("_m"), F.col(value).alias("_v"), F.lag(m).over(w).alias("_pm"),
                        F.lead(m).over(w).alias("_nm"), F.lead(value).over(w).alias("_nv"))
    start = F.when(F.col("_pm").isNull(), F.lit(lo)).otherwise(F.col("_m"))
    o = o.withColumn("_k", F.explode(F.sequence(start, F.coalesce(F.col("_nm") - 1, F.lit(hi)))))
    step = (F.col("_k") - F.col("_m")) / (F.col("_nm") - F.col("_m"))
    between = (F.col("_k") > F.col("_m")) & F.col("_nm").isNotNull()
    filled = (F.when(F.col("_k") == F.col("_m"), "no").when(F.col("_k") < F.col("_m"), "before")
               .when(between, "between").otherwise("after"))
    return o.select(*SERIES, F.make_date(F.floor(F.col("_k") / 12).cast("int"), F.col("_k") % 12 + 1, F.lit(1)).alias("ymd"),
                    F.when(between, F.col("_v") + (F.col("_nv") - F.col("_v")) * step).otherwise(F.col("_v")).alias(value), filled.alias("filled"))


def with_positions(spine: DataFrame) -> DataFrame:
    """Add 1-based ``position`` and series calendar length ``months`` to spine rows."""
    whole = Window.partitionBy(*SERIES)
    m = month_index("ymd")
    return (spine.withColumn("_m", m)
            .withColumn("_first", F.min("_m").over(whole))
            .withColumn("months", (F.max("_m").over(whole) - F.col("_first") + 1).cast("int"))
            .withColumn("position", (F.col("_m") - F.col("_first") + 1).cast("int"))
            .drop("_m", "_first"))


def holdout_split(spine: DataFrame, h: int = 12) -> DataFrame:
    """Mark the last ``h`` calendar months of each series 'test', the rest 'train'."""
    p = with_positions(spine)
    return p.withColumn(
        "segment", F.when(F.col("position") > F.col("months") - h, "test").otherwise("train"))


def tail_rows(observed: DataFrame, first_from_end: int, last_from_end: int) -> DataFrame:
    """Rows that are ``first_from_end``-th .. ``last_from_end``-th from the end of each series."""
    w = Window.partitionBy(*SERIES).orderBy(F.col("ymd").desc())
    rn = F.row_number().over(w)
    return (observed.withColumn("_rn", rn)
            .where(F.col("_rn").between(last_from_end, first_from_end)).drop("_rn"))


def skip_head(observed: DataFrame, n: int = 5) -> DataFrame:
    """Drop the first ``n`` observed months of every series."""
    rn = F.row_number().over(series_window())
    return observed.withColumn("_rn", rn).where(F.col("_rn") > n).drop("_rn")


def expanding_folds(observed: DataFrame, folds: int = 5) -> DataFrame:
    """Expanding-window CV with a one-row gap.

    Rows are numbered r = 0..n-1 in month order and k = floor(n / folds).
    Fold i (2..folds) trains on r < k(i-1) and tests on k(i-1) < r < k*i.
    Series with k < 2 give no rows.
    """
    w = series_window()
    r = F.row_number().over(w) - 1
    n = F.count(F.lit(1)).over(Window.partitionBy(*SERIES))
    df = (observed.withColumn("_r", r).withColumn("_k", F.floor(n / folds).cast("int"))
          .where(F.col("_k") >= 2)
          .withColumn("fold", F.explode(F.sequence(F.lit(2), F.lit(folds)))))
    lo = F.col("_k") * (F.col("fold") - 1)
    hi = F.col("_k") * F.col("fold")
    role = (F.when(F.col("_r") < lo, "train")
             .when((F.col("_r") > lo) & (F.col("_r") < hi), "test"))
    return (df.withColumn("role", role).where(F.col("role").isNotNull())
            .drop("_r", "_k"))


def kfold_assignment(observed: DataFrame, folds: int = 10, seed: int = 0) -> DataFrame:
    """Random fold per row from a seeded hash of the row key: reproducible and row-local."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in SERIES], F.col("ymd"))
    return observed.withColumn("fold", F.pmod(h, F.lit(folds)).cast("int"))
