"""Model jobs on the smallest tables: one row per key and the stated properties of every value."""
from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pricecast.operators.cleaning import observed_prices
from pricecast.plans import  prices, trees
from pricecast.sources.tables import read_table

S = ["region", "product", "type_price"]


def test_tree_run_rows(spark, small_dir):
    run = trees.tree_forecast_run(spark, small_dir, run_id="t1").cache()
    rows = run.collect()
    assert rows and all(r["run_id"] == "t1" and r["model"] == "gbt" for r in rows)
    assert all(math.isfinite(r["mean"]) and r["mean"] > 0 and r["up"] == 0 and r["botton"] == 0 for r in rows)
    per_series = run.groupBy(*S).agg(F.count(F.lit(1)).alias("n"), F.min("ymd_number").alias("lo"),
                                     F.max("ymd_number").alias("hi")).collect()
    assert all((r["n"], r["lo"], r["hi"]) == (12, 1, 12) for r in per_series)
    assert "lag:20" in rows[0]["comment_text"] and "depth:6" in rows[0]["comment_text"]


LINEAR_FEATURES_SQL = "WITH " + prices.CLEAN_PRICE_ROWS_CTE + prices.SPINE_CTE + """
, lx AS (SELECT *, max(ymd) OVER (PARTITION BY region, product, type_price) AS last FROM obs),
tr AS (SELECT * FROM lx WHERE ymd <= last - INTERVAL 12 MONTH),
ys AS (SELECT region, product, type_price, CAST(year(ymd) + 1 AS INTEGER) AS year,
              sum(price) AS sum, median(price) AS median, avg(price) AS mean, CAST(count(price) AS DOUBLE) AS length,
              stddev_pop(price) AS std, var_pop(price) AS variance, max(price) AS max, min(price) AS min,
              sqrt(avg(price * price)) AS rms
       FROM tr GROUP BY region, product, type_price, year(ymd)),
lg AS (SELECT *, lag(price, 12) OVER w AS lag_12, lag(price, 13) OVER w AS lag_13, lag(price, 14) OVER w AS lag_14
       FROM spine WINDOW w AS (PARTITION BY region, product, type_price ORDER BY m))
SELECT lg.region, lg.product, lg.type_price, lg.ymd, lg.price, lag_12, lag_13, lag_14,
       sum, median, mean, length, std, variance, max, min, rms
FROM lg JOIN ys ON ys.region = lg.region AND ys.product = lg.product AND ys.type_price = lg.type_price
               AND ys.year = year(lg.ymd)
"""
