"""Jobs on transformed series: trends, detrending, autocorrelation, stored model orders."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pricecast.functions.dates import month_index
from pricecast.functions.text import clean_name
from pricecast.functions.transforms import boxcox, inv_boxcox
from pricecast.operators import calendar as cal
from pricecast.operators import cleaning, correlation, features, trend
from pricecast.plans.prices import CLEAN_PRICE_ROWS_CTE, SPINE_CTE
from pricecast.sources.tables import read_table

S = ["region", "product", "type_price"]
ORDER_COLS = ["p", "d", "q", "sp", "sd", "sq", "ss"]


def _y_rows(spark, data_dir, lmbda):
    return features.boxcox_rows(cleaning.observed_prices(read_table(spark, data_dir, "price_obs")), lmbda)


def trend_fit(spark: SparkSession, data_dir: str, degree: int = 2, lmbda: float = 0.5) -> DataFrame:
    """Polynomial trend of each Box-Cox series against the day ordinal, with its residual sum of squares."""
    return trend.trend_fit(_y_rows(spark, data_dir, lmbda), degree).select(*S, "n", "b0", "b1", "b2", "rss")


def trend_degree_choice(spark: SparkSession, data_dir: str, max_degree: int = 5, lmbda: float = 0.5, h: int = 12) -> DataFrame:
    """Trends of degree 1 to ``max_degree`` of every series, fitted without its last ``h`` months and scored on them.

    A degree needs two more training prices than it has powers. ``rss`` is on the Box-Cox
    scale, ``mape`` on that of prices and null where the trend has no price in a scored
    month. ``best`` marks the least ``mape``, the lower degree on a tie.
    """
    rows = cleaning.observed_prices(read_table(spark, data_dir, "price_obs")).where("price > 0").withColumn("y", boxcox("price", lmbda))
    month = month_index("ymd")
    rows = rows.withColumn("train", month <= F.max(month).over(Window.partitionBy(*S)) - h)
    trends = F.array(*[F.struct(F.lit(d).alias("degree"), F.col(f"trend_{d}").alias("trend")) for d in range(1, max_degree + 1)])
    rows = trend.polynomial_trends(rows, "y", max_degree, F.col("train")).select(*S, "train", "price", "y", F.inline(trends))
    test, price = ~F.col("train"), inv_boxcox("trend", lmbda)
    scored = rows.groupBy(*S, "degree").agg(
        F.count_if("train").alias("n"), F.sum(F.when(F.col("train"), F.pow(F.col("y") - F.col("trend"), 2))).alias("rss"),
        F.when(F.count_if(test & price.isNull()) == 0, F.avg(F.when(test, F.abs(F.col("price") - price) / F.col("price"))) * 100).alias("mape"))
    order = Window.partitionBy(*S).orderBy(F.col("mape").asc_nulls_last(), "degree")
    return (scored.where("n >= degree + 2").withColumn("best", (F.row_number().over(order) == 1) & F.col("mape").isNotNull())
            .select(*S, "degree", "n", "rss", "mape", "best"))


def detrended_rows(price_obs: DataFrame, degree: int = 2, lmbda: float = 0.5) -> DataFrame:
    """Observed months and months landed with price 0, with trend and detrended value."""
    rows = (cleaning.clean_price_rows(price_obs)
            .where(F.col("price").isNotNull() | F.col("zero"))
            .withColumn("y", boxcox("price", lmbda)))
    return trend.detrend(rows, degree)


def detrended_series(spark: SparkSession, data_dir: str, degree: int = 2, lmbda: float = 0.5) -> DataFrame:
    """Box-Cox price minus its polynomial trend; zero-price months get 0.01."""
    d = detrended_rows(read_table(spark, data_dir, "price_obs"), degree, lmbda)
    return d.select(*S, "ymd", "y", "trend", "detrended")


def monthly_first_resample(spark: SparkSession, data_dir: str, degree: int = 2, lmbda: float = 0.5) -> DataFrame:
    """First detrended value of each calendar month, labelled with the next month; empty months kept."""
    d = detrended_rows(read_table(spark, data_dir, "price_obs"), degree, lmbda)
    spine = cal.monthly_spine(d.select(*S, "ymd", "detrended"), "detrended", interpolate=False)
    return spine.select(*S, F.add_months("ymd", 1).alias("ymd"), F.col("detrended").alias("value"))


def _z(spark, data_dir, d, D, s, lmbda):
    return features.differenced(cleaning.observed_prices(read_table(spark, data_dir, "price_obs")),
                                d, D, s, lmbda)


def acf_vectors(spark: SparkSession, data_dir: str, d: int = 1, D: int = 0, s: int = 12,
                lmbda: float = 0.5, nlags: int = 40) -> DataFrame:
    """Autocorrelation at lags 0..40 of every differenced Box-Cox series."""
    return correlation.acf(_z(spark, data_dir, d, D, s, lmbda), nlags)


def pacf_vectors(spark: SparkSession, data_dir: str, d: int = 1, D: int = 0, s: int = 12,
                 lmbda: float = 0.5, nlags: int = 40) -> DataFrame:
    """Partial autocorrelation at lags 0..40 by adjusted Yule-Walker."""
    return correlation.pacf(_z(spark, data_dir, d, D, s, lmbda), nlags)


def stored_orders(sarima_orders: DataFrame) -> DataFrame:
    """Stored orders with trimmed names and lambda 0.5 where it was not recorded."""
    return sarima_orders.select(
        "run_id", clean_name("region").alias("region"), clean_name("product").alias("product"),
        "criterion", *ORDER_COLS, F.coalesce("lmbda", F.lit(0.5)).alias("lmbda"))


def orders_for_series(price_obs: DataFrame, sarima_orders: DataFrame) -> DataFrame:
    """Each observed series paired with every order stored for its region and product."""
    series = cleaning.observed_prices(price_obs).select(*S).distinct()
    return series.join(stored_orders(sarima_orders), ["region", "product"], "inner").select(
        *S, "run_id", "criterion", *ORDER_COLS, "lmbda")


def stored_orders_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean series paired with their stored seasonal ARIMA orders."""
    return orders_for_series(read_table(spark, data_dir, "price_obs"), read_table(spark, data_dir, "sarima_orders"))


def criteria_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of the aic, bic and hqic orders per run and series."""
    o = stored_orders(read_table(spark, data_dir, "sarima_orders"))
    size = F.col("p") + F.col("q") + F.col("sp") + F.col("sq")
    g = o.groupBy("run_id", "region", "product").agg(
        F.count(F.lit(1)).alias("criteria"),
        F.count_distinct(F.struct(*ORDER_COLS)).alias("_distinct"),
        F.min(size).alias("_min"),
        F.min(F.when(F.col("criterion") == "bic", size)).alias("_bic"))
    return g.select("run_id", "region", "product",
                    ((F.col("criteria") == 3) & (F.col("_distinct") == 1)).alias("same_all"),
                    F.coalesce(F.col("_bic") <= F.col("_min"), F.lit(False)).alias("bic_simplest"),
                    "criteria")


def _acf_sql() -> str:
    lags = ", ".join(f"lag(zc, {k}) OVER w AS l{k}" for k in range(1, 41))
    sums = ", ".join(f"coalesce(sum(zc * l{k}), 0) AS c{k}" for k in range(1, 41))
    arr = ", ".join(f"c{k} / c0" for k in range(1, 41))
    return ("WITH " + CLEAN_PRICE_ROWS_CTE + SPINE_CTE + """
, yy AS (SELECT *, CASE WHEN price >= 0 THEN (pow(price, 0.5) - 1) / 0.5 END AS y FROM spine),
zz AS (SELECT *, y - lag(y, 1) OVER (PARTITION BY region, product, type_price ORDER BY m) AS z FROM yy),
zd AS (SELECT region, product, type_price, m, z - avg(z) OVER (PARTITION BY region, product, type_price) AS zc
       FROM zz WHERE z IS NOT NULL),
zl AS (SELECT *, """ + lags + """ FROM zd WINDOW w AS (PARTITION BY region, product, type_price ORDER BY m)),
cs AS (SELECT region, product, type_price, count(*) AS n, sum(zc * zc) AS c0, """ + sums + """
       FROM zl GROUP BY region, product, type_price)
SELECT region, product, type_price, n, [1.0, """ + arr + """] AS acf FROM cs WHERE n >= 2 AND c0 <> 0
""")


# Autocorrelation vectors at lags 0..40 (d = 1, D = 0, lambda 0.5) stated in SQL.
ACF_VECTORS_SQL = _acf_sql()

STORED_ORDERS_ATTACH_SQL = "WITH " + CLEAN_PRICE_ROWS_CTE + r"""
, ser AS (SELECT DISTINCT region, product, type_price FROM obs),
so AS (SELECT run_id, regexp_replace(replace(region, chr(160), ' '), '^\s+|\s+$', '', 'g') AS region,
              regexp_replace(replace(product, chr(160), ' '), '^\s+|\s+$', '', 'g') AS product,
              criterion, p, d, q, sp, sd, sq, ss, coalesce(lmbda, 0.5) AS lmbda FROM sarima_orders)
SELECT ser.region, ser.product, ser.type_price, run_id, criterion, p, d, q, sp, sd, sq, ss, lmbda
FROM ser JOIN so ON ser.region = so.region AND ser.product = so.product
"""

CRITERIA_COMPARE_SQL = r"""
WITH so AS (SELECT run_id, regexp_replace(replace(region, chr(160), ' '), '^\s+|\s+$', '', 'g') AS region,
              regexp_replace(replace(product, chr(160), ' '), '^\s+|\s+$', '', 'g') AS product,
              criterion, p, d, q, sp, sd, sq, ss, p + q + sp + sq AS size FROM sarima_orders)
SELECT run_id, region, product,
       count(*) = 3 AND count(DISTINCT (p, d, q, sp, sd, sq, ss)) = 1 AS same_all,
       coalesce(min(CASE WHEN criterion = 'bic' THEN size END) <= min(size), false) AS bic_simplest,
       count(*) AS criteria
FROM so GROUP BY run_id, region, product
"""


def _det3_sql(a, b, c, d, e, f, g, h, i) -> str:
    return f"({a}*({e}*{i}-{f}*{h}) - {b}*({d}*{i}-{f}*{g}) + {c}*({d}*{h}-{e}*{g}))"


# Reference SQL (DuckDB): quadratic trend of the Box-Cox price (lambda 0.5) against the day ordinal,
# solved by Cramer's rule on time centred on the series mean and scaled to years.
DETRENDED_CTE = r"""
, dr AS (SELECT region, product, type_price, ymd, zero,
                CASE WHEN price >= 0 THEN (pow(price, 0.5) - 1) / 0.5 END AS y,
                CAST(date_diff('day', DATE '0001-01-01', ymd) + 1 AS DOUBLE) AS x
         FROM clean WHERE price IS NOT NULL OR zero),
dc AS (SELECT *, (x - avg(CASE WHEN y IS NOT NULL THEN x END)
                        OVER (PARTITION BY region, product, type_price)) / 365.25 AS u FROM dr),
ds AS (SELECT region, product, type_price,
              count(y) AS s0, sum(CASE WHEN y IS NOT NULL THEN u END) AS s1,
              sum(CASE WHEN y IS NOT NULL THEN u * u END) AS s2, sum(CASE WHEN y IS NOT NULL THEN u * u * u END) AS s3,
              sum(CASE WHEN y IS NOT NULL THEN u * u * u * u END) AS s4,
              sum(y) AS t0, sum(y * u) AS t1, sum(y * u * u) AS t2
       FROM dc GROUP BY region, product, type_price),
dk AS (SELECT *, """ + _det3_sql("s0", "s1", "s2", "s1", "s2", "s3", "s2", "s3", "s4") + r""" AS det,
              """ + _det3_sql("t0", "s1", "s2", "t1", "s2", "s3", "t2", "s3", "s4") + r""" AS n0,
              """ + _det3_sql("s0", "t0", "s2", "s1", "t1", "s3", "s2", "t2", "s4") + r""" AS n1,
              """ + _det3_sql("s0", "s1", "t0", "s1", "s2", "t1", "s2", "s3", "t2") + r""" AS n2
       FROM ds WHERE s0 >= 3),
det AS (SELECT dc.region, dc.product, dc.type_price, dc.ymd, dc.y,
               n0 / det + n1 / det * u + n2 / det * u * u AS trend,
               CASE WHEN zero THEN 0.01 ELSE y - (n0 / det + n1 / det * u + n2 / det * u * u) END AS detrended
        FROM dc JOIN dk USING (region, product, type_price) WHERE dk.det <> 0)
"""

DETRENDED_SERIES_SQL = "WITH " + CLEAN_PRICE_ROWS_CTE + DETRENDED_CTE + "SELECT * FROM det"

MONTHLY_FIRST_RESAMPLE_SQL = "WITH " + CLEAN_PRICE_ROWS_CTE + DETRENDED_CTE + r"""
, mb AS (SELECT region, product, type_price, min(ymd) AS m0, max(ymd) AS m1 FROM det
         GROUP BY region, product, type_price),
mc AS (SELECT mb.region, mb.product, mb.type_price, CAST(g.m AS DATE) AS m
       FROM mb, LATERAL (SELECT unnest(generate_series(mb.m0, mb.m1, INTERVAL 1 MONTH)) AS m) g)
SELECT mc.region, mc.product, mc.type_price, CAST(mc.m + INTERVAL 1 MONTH AS DATE) AS ymd, det.detrended AS value
FROM mc LEFT JOIN det ON det.region = mc.region AND det.product = mc.product
                      AND det.type_price = mc.type_price AND det.ymd = mc.m
"""
