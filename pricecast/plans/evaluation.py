"""Actual against fitted values of any model, per calendar month and segment: the data behind charts."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pricecast.operators import calendar as cal
from pricecast.operators import cleaning
from pricecast.plans.prices import CLEAN_PRICE_ROWS_CTE, SPINE_CTE, seasonal_naive_fitted
from pricecast.sources.tables import read_table

S = ["region", "product", "type_price"]


def evaluate_forecasts(forecasts: DataFrame, price_obs: DataFrame, h: int = 12) -> DataFrame:
    """Pair every forecast row (region, product, type_price, ymd, model, fitted) with the actual price.

    The actual is the interpolated price on the series' monthly calendar and the
    segment is 'test' for its last ``h`` months, else 'train'. Rows for months
    outside the calendar are dropped. ``mape`` is the mean |(a - f) / a| * 100
    over the rows of the same series, model and segment with a != 0; it is one
    window over a (series, model, segment) partition, so no group leaves Spark.
    """
    spine = cal.holdout_split(cal.monthly_spine(cleaning.observed_prices(price_obs)), h)
    actual = spine.select(*S, "ymd", "segment", F.col("price").alias("actual"))
    rows = forecasts.select(*S, F.col("ymd").cast("date").alias("ymd"), "model",
                            F.col("fitted").cast("double").alias("fitted")).join(actual, [*S, "ymd"])
    w = Window.partitionBy(*S, "model", "segment")
    err = F.when(F.col("actual") != 0, F.abs((F.col("actual") - F.col("fitted")) / F.col("actual")))
    return rows.select(*S, "model", "ymd", "segment", "actual", "fitted",
                       (F.avg(err).over(w) * 100.0).alias("mape"))


def seasonal_naive_forecasts(price_obs: DataFrame) -> DataFrame:
    """Same-month-last-year values of the interpolated calendar as a forecast table (model 'snaive')."""
    spine = cal.monthly_spine(cleaning.observed_prices(price_obs))
    return (seasonal_naive_fitted(spine).where(F.col("fitted").isNotNull())
            .select(*S, "ymd", F.lit("snaive").alias("model"), "fitted"))


def evaluation_table(spark: SparkSession, data_dir: str, h: int = 12) -> DataFrame:
    """Evaluation rows of the seasonal-naive model of every series over train and hold-out months."""
    price_obs = read_table(spark, data_dir, "price_obs")
    return evaluate_forecasts(seasonal_naive_forecasts(price_obs), price_obs, h)


# Reference SQL (DuckDB): the seasonal-naive evaluation rows.
EVALUATION_TABLE_SQL = "WITH " + CLEAN_PRICE_ROWS_CTE + SPINE_CTE + """
, p AS (SELECT *, lag(price, 12) OVER (PARTITION BY region, product, type_price ORDER BY m) AS fitted,
               max(m) OVER (PARTITION BY region, product, type_price) AS mlast FROM spine),
s AS (SELECT region, product, type_price, 'snaive' AS model, ymd,
             CASE WHEN m > mlast - 12 THEN 'test' ELSE 'train' END AS segment,
             price AS actual, fitted
      FROM p WHERE fitted IS NOT NULL)
SELECT *, avg(CASE WHEN actual <> 0 THEN abs((actual - fitted) / actual) END)
            OVER (PARTITION BY region, product, type_price, model, segment) * 100 AS mape
FROM s
"""
