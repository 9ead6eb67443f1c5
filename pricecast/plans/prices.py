"""Jobs on the clean monthly price history and its calendar features."""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from pricecast.functions import metrics as M
from pricecast.operators import calendar as cal
from pricecast.operators import cleaning, features
from pricecast.sources.tables import read_table

S = ["region", "product", "type_price"]


def _observed(spark, data_dir):
    return cleaning.observed_prices(read_table(spark, data_dir, "price_obs"))


def clean_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current price per (region, product, ymd, type_price); 0 becomes null."""
    return cleaning.clean_price_history(read_table(spark, data_dir, "price_obs"))


def series_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last observed month, observed months, gaps and zero prices per series."""
    return cleaning.series_inventory(read_table(spark, data_dir, "price_obs"))


def price_series_scan(spark: SparkSession, data_dir: str, region: str | None = None,
                      product: str | None = None, start=None, end=None,
                      closed: str = "both") -> DataFrame:
    """Clean observed prices of one or all series within a date range.

    ``closed='both'`` keeps start <= ymd <= end, ``'neither'`` start < ymd < end;
    a missing bound is open. Region and product match the trimmed names exactly.
    """
    df = _observed(spark, data_dir)
    if region is not None:
        df = df.where(F.col("region") == region)
    if product is not None:
        df = df.where(F.col("product") == product)
    if closed not in ("both", "neither"):
        raise ValueError("closed must be 'both' or 'neither'")
    if start is not None:
        s = F.lit(start).cast("date")
        df = df.where(F.col("ymd") >= s if closed == "both" else F.col("ymd") > s)
    if end is not None:
        e = F.lit(end).cast("date")
        df = df.where(F.col("ymd") <= e if closed == "both" else F.col("ymd") < e)
    return df.select(*S, "ymd", "price")


def price_spike_screen(spark: SparkSession, data_dir: str, factor: float = 5.0) -> DataFrame:
    """Mark prices over ``factor`` times both neighbours of their series, as a misplaced decimal point leaves them.

    ``near`` is the larger of the nearest earlier and later price; the first and
    last row take the two nearest on their one side, and series of fewer than three
    rows have none. ``sinks.outputs.write_screened`` stores suspects apart.
    """
    w = cal.series_window()
    one = F.coalesce(F.lag("price").over(w), F.lead("price", 2).over(w))
    two = F.coalesce(F.lead("price").over(w), F.lag("price", 2).over(w))
    rows = _observed(spark, data_dir).where("price > 0").select(*S, "ymd", "price", one.alias("one"), two.alias("two"))
    near = F.when(F.col("one").isNotNull() & F.col("two").isNotNull(), F.greatest("one", "two"))
    return (rows.select(*S, "ymd", "price", near.alias("near"))
            .withColumn("suspect", F.coalesce(F.col("price") > F.lit(factor) * F.col("near"), F.lit(False))))


def skip_series_head(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Observed prices without the first ``n`` months of every series."""
    return cal.skip_head(_observed(spark, data_dir), n).select(*S, "ymd", "price")


def boxcox_series(spark: SparkSession, data_dir: str, lmbda: float = 0.5) -> DataFrame:
    """Box-Cox y of every observed price and its inverse ``back`` as a round-trip check."""
    return features.boxcox_rows(_observed(spark, data_dir), lmbda).select(
        *S, "ymd", "price", "y", "back")


def monthly_spine_interpolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free monthly calendar per series, gaps filled by linear interpolation."""
    return cal.monthly_spine(_observed(spark, data_dir)).select(*S, "ymd", "price", "observed")


def holdout_split(spark: SparkSession, data_dir: str, h: int = 12) -> DataFrame:
    """Last ``h`` calendar months of each series are 'test', earlier months 'train'."""
    spine = cal.monthly_spine(_observed(spark, data_dir))
    return cal.holdout_split(spine, h).select(*S, "ymd", "segment", "position")


def holdout_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed prices 12th- to 7th-from-last of each series: the first half of the hold-out year."""
    return cal.tail_rows(_observed(spark, data_dir), 12, 7).select(*S, "ymd", "price")


def price_lags(spark: SparkSession, data_dir: str, lags: Sequence[int] = features.DEFAULT_LAGS,
               h: int = 0, lmbda: float = 0.5) -> DataFrame:
    """Box-Cox y and its lags in calendar months (lag k reads month k + h earlier)."""
    return features.price_lags(_observed(spark, data_dir), lags, h, lmbda)


def tree_missing_indicator(spark: SparkSession, data_dir: str, lags: Sequence[int] = (1, 12),
                           sentinel: float = -999.0) -> DataFrame:
    """Lag features with nulls replaced by a sentinel plus one missing flag per lag."""
    lag_df = features.price_lags(_observed(spark, data_dir), lags)
    cols = [f"lag_{k}" for k in lags]
    out = features.missing_indicator(lag_df, cols, sentinel)
    ordered = [x for k in lags for x in (f"lag_{k}", f"lag_{k}_missing")]
    return out.select(*S, "ymd", "y", *ordered)


def rolling_price_stats(spark: SparkSession, data_dir: str, w: int = 3) -> DataFrame:
    """Trailing mean/median/max/min over months L-1-w .. L-2 of each calendar month L."""
    return features.rolling_stats(_observed(spark, data_dir), w)


def rolling_stat_lags(spark: SparkSession, data_dir: str, n: int = 2, w: int = 3) -> DataFrame:
    """Lags 1..n of the rolling mean, max and min, missing as 0."""
    stats = features.rolling_stats(_observed(spark, data_dir), w)
    return features.rolling_stat_lags(stats, n)


def month_profile(spark: SparkSession, data_dir: str, exclude_last: bool = False,
                  lmbda: float = 0.5) -> DataFrame:
    """Month-of-year mean, max and min of each series' Box-Cox price."""
    y = features.boxcox_rows(_observed(spark, data_dir), lmbda)
    return features.month_profile(y, exclude_last).select(*S, "month", "mean_y", "max_y", "min_y")


def month_profile_attach(spark: SparkSession, data_dir: str, lmbda: float = 0.5) -> DataFrame:
    """Each Box-Cox row with its series' month profile computed without the last month."""
    y = features.boxcox_rows(_observed(spark, data_dir), lmbda)
    return features.attach_month_profile(y)


def yearly_stats(spark: SparkSession, data_dir: str, h: int = 12, years_back: int = 1) -> DataFrame:
    """Per series and training year: sum, median, mean, length, std, variance, max, min, rms.

    Each year's statistics are labelled with the year ``years_back`` later, the year they feed.
    """
    return features.yearly_stats(_observed(spark, data_dir), h, years_back)


def differenced_series(spark: SparkSession, data_dir: str, d: int = 1, D: int = 0, s: int = 12,
                       lmbda: float = 0.5) -> DataFrame:
    """Regular and seasonal differences of each interpolated Box-Cox series."""
    return features.differenced(_observed(spark, data_dir), d, D, s, lmbda)


def expanding_folds(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Expanding-window cross-validation folds with a one-row gap."""
    return cal.expanding_folds(_observed(spark, data_dir), folds).select(*S, "ymd", "fold", "role")


def kfold_assignment(spark: SparkSession, data_dir: str, folds: int = 10, seed: int = 0) -> DataFrame:
    """Seeded random fold of every observed row."""
    return cal.kfold_assignment(_observed(spark, data_dir), folds, seed).select(*S, "ymd", "fold")


def seasonal_naive_fitted(spine: DataFrame) -> DataFrame:
    """Same-month-last-year forecast on the interpolated calendar."""
    from pyspark.sql import Window
    w = Window.partitionBy(*S).orderBy("ymd")
    return spine.withColumn("fitted", F.lag("price", 12).over(w))


def seasonal_naive_accuracy(spark: SparkSession, data_dir: str, h: int = 12) -> DataFrame:
    """Hold-out MAPE, guarded MAPE, MAE, MSE, RMSE and bias of the seasonal-naive forecast."""
    spine = cal.monthly_spine(_observed(spark, data_dir))
    df = cal.holdout_split(seasonal_naive_fitted(spine), h)
    pairs = df.where((F.col("segment") == "test") & F.col("fitted").isNotNull() & F.col("price").isNotNull())
    return pairs.groupBy(*S).agg(
        F.count(F.lit(1)).alias("pairs"), M.mape("price", "fitted").alias("mape"),
        M.mape_guarded("price", "fitted").alias("mape_guarded"),
        M.mae("price", "fitted").alias("mae"), M.mse("price", "fitted").alias("mse"),
        M.rmse("price", "fitted").alias("rmse"), M.bias("price", "fitted").alias("bias"))


# ---------------------------------------------------------------- reference SQL

CLEAN_PRICE_ROWS_CTE = r"""
l AS (
  SELECT regexp_replace(replace(region, chr(160), ' '), '^\s+|\s+$', '', 'g') AS region,
         regexp_replace(replace(product, chr(160), ' '), '^\s+|\s+$', '', 'g') AS product,
         CAST(ymd AS DATE) AS ymd, type_price, price, loaded_at,
         region AS raw_region, product AS raw_product
  FROM price_obs),
ld AS (SELECT DISTINCT * FROM l),
lr AS (
  SELECT *, row_number() OVER (PARTITION BY region, product, ymd, type_price
                               ORDER BY loaded_at DESC, price DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY region, product, ymd, type_price) AS observations
  FROM ld),
clean AS (
  SELECT region, product, ymd, type_price, CASE WHEN price = 0 THEN NULL ELSE price END AS price,
         loaded_at, observations, price = 0 AS zero
  FROM lr WHERE rn = 1),
obs AS (SELECT region, product, type_price, ymd, price FROM clean WHERE price IS NOT NULL)
"""

CLEAN_PRICE_HISTORY_SQL = "WITH " + CLEAN_PRICE_ROWS_CTE + """
SELECT region, product, ymd, type_price, price, loaded_at, observations FROM clean
"""

SERIES_INVENTORY_SQL = "WITH " + CLEAN_PRICE_ROWS_CTE + """
SELECT region, product, type_price,
       min(CASE WHEN price IS NOT NULL THEN ymd END) AS first_month,
       max(CASE WHEN price IS NOT NULL THEN ymd END) AS last_month,
       count(price) AS months,
       coalesce(date_diff('month', min(CASE WHEN price IS NOT NULL THEN ymd END),
                          max(CASE WHEN price IS NOT NULL THEN ymd END)) + 1 - count(price), 0) AS gaps,
       count(CASE WHEN zero THEN 1 END) AS zeros
FROM clean GROUP BY region, product, type_price
"""

PRICE_SERIES_SCAN_SQL = "WITH " + CLEAN_PRICE_ROWS_CTE + """
SELECT region, product, type_price, ymd, price FROM obs
"""

# Reference SQL (DuckDB): prices over five times both neighbours.
PRICE_SPIKE_SCREEN_SQL = "WITH " + CLEAN_PRICE_ROWS_CTE + """
, n AS (SELECT *, row_number() OVER w AS i, count(*) OVER (PARTITION BY region, product, type_price) AS n,
               list(price) OVER (PARTITION BY region, product, type_price ORDER BY ymd
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS all_prices
        FROM obs WHERE price > 0 WINDOW w AS (PARTITION BY region, product, type_price ORDER BY ymd)),
m AS (SELECT *, CASE WHEN n < 3 THEN NULL
                     WHEN i = 1 THEN greatest(all_prices[2], all_prices[3])
                     WHEN i = n THEN greatest(all_prices[n - 1], all_prices[n - 2])
                     ELSE greatest(all_prices[i - 1], all_prices[i + 1]) END AS near FROM n)
SELECT region, product, type_price, ymd, price, near, coalesce(price > 5 * near, false) AS suspect FROM m
"""

SKIP_SERIES_HEAD_SQL = "WITH " + CLEAN_PRICE_ROWS_CTE + """
, r AS (SELECT *, row_number() OVER (PARTITION BY region, product, type_price ORDER BY ymd) AS rn FROM obs)
SELECT region, product, type_price, ymd, price FROM r WHERE rn > 5
"""

BOXCOX_SERIES_SQL = "WITH " + CLEAN_PRICE_ROWS_CTE + """
, b AS (SELECT *, CASE WHEN price >= 0 THEN (pow(price, 0.5) - 1) / 0.5 END AS y FROM obs)
SELECT region, product, type_price, ymd, price, y,
       CASE WHEN 0.5 * y + 1 >= 0 THEN pow(0.5 * y + 1, 2.0) END AS back FROM b
"""

SPINE_CTE = r"""
, om AS (SELECT *, year(ymd) * 12 + month(ymd) - 1 AS m FROM obs),
bounds AS (SELECT region, product, type_price, min(m) AS m0, max(m) AS m1 FROM om
           GROUP BY region, product, type_price),
cal AS (SELECT b.region, b.product, b.type_price, g.m
        FROM bounds b, LATERAL (SELECT unnest(generate_series(b.m0, b.m1)) AS m) g),
sj AS (SELECT c.region, c.product, c.type_price, c.m, o.price
       FROM cal c LEFT JOIN om o USING (region, product, type_price, m)),
nb AS (SELECT *,
         last_value(CASE WHEN price IS NOT NULL THEN m END IGNORE NULLS) OVER w1 AS pm,
         last_value(price IGNORE NULLS) OVER w1 AS pp,
         first_value(CASE WHEN price IS NOT NULL THEN m END IGNORE NULLS) OVER w2 AS nm,
         first_value(price IGNORE NULLS) OVER w2 AS np
       FROM sj
       WINDOW w1 AS (PARTITION BY region, product, type_price ORDER BY m
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
              w2 AS (PARTITION BY region, product, type_price ORDER BY m
                     ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
spine AS (
  SELECT region, product, type_price, m,
         make_date(CAST(floor(m / 12) AS INTEGER), CAST(m % 12 + 1 AS INTEGER), 1) AS ymd,
         CASE WHEN price IS NOT NULL THEN price
              ELSE pp + (np - pp) * (m - pm) / (nm - pm) END AS price,
         price IS NOT NULL AS observed
  FROM nb)
"""

MONTHLY_SPINE_INTERPOLATED_SQL = "WITH " + CLEAN_PRICE_ROWS_CTE + SPINE_CTE + """
SELECT region, product, type_price, ymd, price, observed FROM spine
"""

HOLDOUT_SPLIT_SQL = "WITH " + CLEAN_PRICE_ROWS_CTE + SPINE_CTE + """
, p AS (SELECT *, m - min(m) OVER (PARTITION BY region, product, type_price) + 1 AS position,
               max(m) OVER (PARTITION BY region, product, type_price)
                 - min(m) OVER (PARTITION BY region, product, type_price) + 1 AS months FROM spine)
SELECT region, product, type_price, ymd,
       CASE WHEN position > months - 12 THEN 'test' ELSE 'train' END AS segment,
       CAST(position AS INTEGER) AS position FROM p
"""

HOLDOUT_FACTS_SQL = "WITH " + CLEAN_PRICE_ROWS_CTE + """
, r AS (SELECT *, row_number() OVER (PARTITION BY region, product, type_price ORDER BY ymd DESC) AS rn FROM obs)
SELECT region, product, type_price, ymd, price FROM r WHERE rn BETWEEN 7 AND 12
"""

_LAGGED_Y = """
, yy AS (SELECT *, CASE WHEN observed AND price >= 0 THEN (pow(price, 0.5) - 1) / 0.5 END AS y FROM spine)
"""

PRICE_LAGS_SQL = "WITH " + CLEAN_PRICE_ROWS_CTE + SPINE_CTE + _LAGGED_Y + """
SELECT region, product, type_price, ymd, y,
  lag(y, 1) OVER w AS lag_1, lag(y, 2) OVER w AS lag_2, lag(y, 3) OVER w AS lag_3,
  lag(y, 4) OVER w AS lag_4, lag(y, 12) OVER w AS lag_12, lag(y, 24) OVER w AS lag_24
FROM yy WINDOW w AS (PARTITION BY region, product, type_price ORDER BY m)
"""

TREE_MISSING_INDICATOR_SQL = "WITH " + CLEAN_PRICE_ROWS_CTE + SPINE_CTE + _LAGGED_Y + """
, lg AS (SELECT *, lag(y, 1) OVER w AS l1, lag(y, 12) OVER w AS l12
         FROM yy WINDOW w AS (PARTITION BY region, product, type_price ORDER BY m))
SELECT region, product, type_price, ymd, y,
       coalesce(l1, -999.0) AS lag_1, l1 IS NULL AS lag_1_missing,
       coalesce(l12, -999.0) AS lag_12, l12 IS NULL AS lag_12_missing
FROM lg
"""

ROLLING_PRICE_STATS_SQL = "WITH " + CLEAN_PRICE_ROWS_CTE + SPINE_CTE + """
, v AS (SELECT *, CASE WHEN observed THEN price END AS pv FROM spine)
SELECT region, product, type_price, ymd,
       avg(pv) OVER w AS mean, median(pv) OVER w AS median,
       max(pv) OVER w AS max, min(pv) OVER w AS min, count(pv) OVER w AS n
FROM v WINDOW w AS (PARTITION BY region, product, type_price ORDER BY m
                    ROWS BETWEEN 4 PRECEDING AND 2 PRECEDING)
"""

ROLLING_STAT_LAGS_SQL = "WITH " + CLEAN_PRICE_ROWS_CTE + SPINE_CTE + """
, v AS (SELECT *, CASE WHEN observed THEN price END AS pv FROM spine),
st AS (SELECT region, product, type_price, ymd, m,
              avg(pv) OVER w AS mean, max(pv) OVER w AS max, min(pv) OVER w AS min
       FROM v WINDOW w AS (PARTITION BY region, product, type_price ORDER BY m
                           ROWS BETWEEN 4 PRECEDING AND 2 PRECEDING))
SELECT region, product, type_price, ymd,
  coalesce(lag(mean, 1) OVER w, 0) AS mean_1, coalesce(lag(max, 1) OVER w, 0) AS max_1,
  coalesce(lag(min, 1) OVER w, 0) AS min_1, coalesce(lag(mean, 2) OVER w, 0) AS mean_2,
  coalesce(lag(max, 2) OVER w, 0) AS max_2, coalesce(lag(min, 2) OVER w, 0) AS min_2
FROM st WINDOW w AS (PARTITION BY region, product, type_price ORDER BY m)
"""

_BOXCOX_OBS = """
, yb AS (SELECT *, CASE WHEN price >= 0 THEN (pow(price, 0.5) - 1) / 0.5 END AS y FROM obs)
"""

MONTH_PROFILE_SQL = "WITH " + CLEAN_PRICE_ROWS_CTE + _BOXCOX_OBS + """
SELECT region, product, type_price, CAST(month(ymd) AS INTEGER) AS month,
       avg(y) AS mean_y, max(y) AS max_y, min(y) AS min_y
FROM yb WHERE y IS NOT NULL GROUP BY region, product, type_price, month(ymd)
"""

MONTH_PROFILE_ATTACH_SQL = "WITH " + CLEAN_PRICE_ROWS_CTE + _BOXCOX_OBS + """
, lx AS (SELECT *, max(ymd) OVER (PARTITION BY region, product, type_price) AS last FROM yb),
pr AS (SELECT region, product, type_price, month(ymd) AS mo,
              avg(y) AS mean_y, max(y) AS max_y, min(y) AS min_y
       FROM lx WHERE ymd < last AND y IS NOT NULL GROUP BY region, product, type_price, month(ymd))
SELECT yb.region, yb.product, yb.type_price, yb.ymd, yb.y, pr.mean_y, pr.max_y, pr.min_y
FROM yb LEFT JOIN pr ON yb.region = pr.region AND yb.product = pr.product
  AND yb.type_price = pr.type_price AND month(yb.ymd) = pr.mo
"""

YEARLY_STATS_SQL = "WITH " + CLEAN_PRICE_ROWS_CTE + """
, lx AS (SELECT *, max(ymd) OVER (PARTITION BY region, product, type_price) AS last FROM obs),
tr AS (SELECT * FROM lx WHERE ymd <= last - INTERVAL 12 MONTH)
SELECT region, product, type_price, CAST(year(ymd) + 1 AS INTEGER) AS year,
       sum(price) AS sum, median(price) AS median, avg(price) AS mean, count(price) AS length,
       stddev_pop(price) AS std, var_pop(price) AS variance, max(price) AS max, min(price) AS min,
       sqrt(avg(price * price)) AS rms
FROM tr GROUP BY region, product, type_price, year(ymd)
"""

DIFFERENCED_SERIES_SQL = "WITH " + CLEAN_PRICE_ROWS_CTE + SPINE_CTE + """
, yy AS (SELECT *, CASE WHEN price >= 0 THEN (pow(price, 0.5) - 1) / 0.5 END AS y FROM spine),
zz AS (SELECT *, y - lag(y, 1) OVER (PARTITION BY region, product, type_price ORDER BY m) AS z FROM yy)
SELECT region, product, type_price, ymd, z FROM zz WHERE z IS NOT NULL
"""

EXPANDING_FOLDS_SQL = "WITH " + CLEAN_PRICE_ROWS_CTE + """
, r AS (SELECT *, row_number() OVER (PARTITION BY region, product, type_price ORDER BY ymd) - 1 AS r,
               CAST(floor(count(*) OVER (PARTITION BY region, product, type_price) / 5) AS INTEGER) AS k
        FROM obs),
f AS (SELECT r.*, CAST(g.fold AS INTEGER) AS fold FROM r, (SELECT unnest(generate_series(2, 5)) AS fold) g
      WHERE k >= 2)
SELECT region, product, type_price, ymd, fold,
       CASE WHEN r < k * (fold - 1) THEN 'train' ELSE 'test' END AS role
FROM f WHERE r < k * (fold - 1) OR (r > k * (fold - 1) AND r < k * fold)
"""

SEASONAL_NAIVE_ACCURACY_SQL = "WITH " + CLEAN_PRICE_ROWS_CTE + SPINE_CTE + """
, p AS (SELECT *, lag(price, 12) OVER (PARTITION BY region, product, type_price ORDER BY m) AS f,
               max(m) OVER (PARTITION BY region, product, type_price) AS mlast FROM spine),
t AS (SELECT * FROM p WHERE m > mlast - 12 AND f IS NOT NULL AND price IS NOT NULL)
SELECT region, product, type_price, count(*) AS pairs,
       avg(CASE WHEN price <> 0 THEN abs((price - f) / price) END) * 100 AS mape,
       avg(abs((price - f) / (price + 0.01))) * 100 AS mape_guarded,
       avg(abs(price - f)) AS mae, avg((price - f) * (price - f)) AS mse,
       sqrt(avg((price - f) * (price - f))) AS rmse, avg(price - f) AS bias
FROM t GROUP BY region, product, type_price
"""
