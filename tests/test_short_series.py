"""Stored orders whose lags reach back before a short series: every job still forecasts it.

All prices, rates and orders in this file are made up for the test.
"""
from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from pricecast.plans import model_choice
from pricecast.sources.tables import read_table

ORDER = {"p": 4, "d": 1, "q": 0, "sp": 2, "sd": 1, "sq": 0, "ss": 12}
REGIONS = {"Region A": 24, "Region B": 36, "Region C": 54}  # months of each series


def month(i: int) -> dt.datetime:
    return dt.datetime(2011 + i // 12, i % 12 + 1, 1)


def prices(n: int) -> np.ndarray:
    return 50 + np.random.default_rng(n).normal(size=n).cumsum()


@pytest.fixture(scope="module")
def short_dir(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("short"))
    rows = [(r, "Milk, 1 l", month(i), float(v), "official", month(60)) for r, n in REGIONS.items() for i, v in enumerate(prices(n))]
    spark.createDataFrame(rows, "region string, product string, ymd timestamp, price double, type_price string, loaded_at timestamp").write.parquet(f"{path}/price_obs.parquet")
    rates = [("840", "USD", month(i) + dt.timedelta(9), 30.0 + i % 7, 1) for i in range(60)]
    spark.createDataFrame(rates, "num_code string, char_code string, date_calendar timestamp, value_val double, nominal int").write.parquet(f"{path}/fx_rates.parquet")
    orders = [("run", r, "Milk, 1 l", "aic", *ORDER.values(), 0.5) for r in REGIONS]
    spark.createDataFrame(orders, "run_id string, region string, product string, criterion string, "
                          + ", ".join(f"{c} int" for c in ORDER) + ", lmbda double").write.parquet(f"{path}/sarima_orders.parquet")
    return path


def test_every_stored_order_model_of_a_short_series(spark, short_dir):
    known = read_table(spark, short_dir, "price_obs").where("region = 'Region A'").select(*model_choice.S, F.to_date("ymd").alias("ymd"), "price")
    orders = model_choice.first_orders(read_table(spark, short_dir, "sarima_orders"))
    rates = read_table(spark, short_dir, "fx_rates").select(F.to_date(F.trunc("date_calendar", "month")).alias("ymd"), "value_val")
    rows = model_choice._stored_order_models(model_choice._with_future(known), orders, rates).collect()
    for model in ("sarima", "sarimax"):
        assert sorted(r["step"] for r in rows if r["model"] == model and np.isfinite(r["forecast"])) == list(range(1, 13))
