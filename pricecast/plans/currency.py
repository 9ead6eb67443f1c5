"""Jobs on official currency rates and their monthly features."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pricecast.operators import cleaning, currency
from pricecast.sources.tables import read_table

S = ["region", "product", "type_price"]


def fx_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rate per single unit of each currency."""
    return cleaning.fx_per_unit(read_table(spark, data_dir, "fx_rates")).select("char_code", "ymd", "rate")


def fx_monthly_median(spark: SparkSession, data_dir: str, code: str = "USD") -> DataFrame:
    """Monthly median rate of one currency labelled with the following month."""
    return currency.monthly_median(read_table(spark, data_dir, "fx_rates"), code).select("ymd", "value_val", "days")


def price_fx_join(spark: SparkSession, data_dir: str, code: str = "USD", how: str = "left") -> DataFrame:
    """Every observed price month with the monthly median rate and the first-day quote.

    ``how='left'`` keeps months without a rate; ``how='inner'`` keeps only the
    months whose first day has a quote (the exact-date join).
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    fx = read_table(spark, data_dir, "fx_rates")
    prices = cleaning.observed_prices(read_table(spark, data_dir, "price_obs"))
    out = currency.join_monthly_rate(prices, currency.monthly_median(fx, code),
                                     currency.first_day_rates(fx, code))
    if how == "inner":
        out = out.where(F.col("first_day_rate").isNotNull())
    return out.select(*S, "ymd", "price", "value_val", "first_day_rate")


def fx_lag_features(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Monthly rate of the same series 1..n calendar months earlier."""
    joined = price_fx_join(spark, data_dir)
    return currency.fx_lags(joined, n).select(*S, "ymd", *[f"fx_lag_{i}" for i in range(1, n + 1)])


def fx_scenario_override(spark: SparkSession, data_dir: str, scenario_id: int = 1,
                         code: str = "USD") -> DataFrame:
    """Monthly rates where a user scenario path replaces history for the months it gives."""
    base = currency.monthly_median(read_table(spark, data_dir, "fx_rates"), code)
    path = currency.scenario_path(read_table(spark, data_dir, "fx_scenarios"), scenario_id)
    return currency.override_rates(base, path)


_DAILY_USD = """
d AS (SELECT CAST(date_calendar AS DATE) AS ymd, max(value_val) AS value_val
      FROM fx_rates WHERE char_code = 'USD' AND value_val IS NOT NULL
      GROUP BY CAST(date_calendar AS DATE)),
mm AS (SELECT CAST(date_trunc('month', ymd) + INTERVAL 1 MONTH AS DATE) AS ymd,
              median(value_val) AS value_val, count(*) AS days
       FROM d GROUP BY date_trunc('month', ymd))
"""

FX_PER_UNIT_SQL = """
SELECT char_code, CAST(date_calendar AS DATE) AS ymd, max(value_val / nominal) AS rate
FROM fx_rates WHERE value_val IS NOT NULL AND nominal <> 0
GROUP BY char_code, CAST(date_calendar AS DATE)
"""

FX_MONTHLY_MEDIAN_SQL = "WITH " + _DAILY_USD + "SELECT ymd, value_val, days FROM mm"

FX_SCENARIO_OVERRIDE_SQL = "WITH " + _DAILY_USD + """
, p AS (SELECT CAST(ymd AS DATE) AS ymd, avg(value_val) AS v FROM fx_scenarios
        WHERE scenario_id = 1 GROUP BY CAST(ymd AS DATE))
SELECT coalesce(p.ymd, mm.ymd) AS ymd, coalesce(p.v, mm.value_val) AS value_val,
       CASE WHEN p.v IS NOT NULL THEN 'scenario' ELSE 'history' END AS source
FROM mm FULL OUTER JOIN p ON mm.ymd = p.ymd
"""


def _price_fx_sql(tail: str) -> str:
    from pricecast.plans.prices import CLEAN_PRICE_ROWS_CTE
    return "WITH " + CLEAN_PRICE_ROWS_CTE + ", " + _DAILY_USD + """
, j AS (SELECT o.region, o.product, o.type_price, o.ymd, o.price, mm.value_val,
               d.value_val AS first_day_rate
        FROM obs o LEFT JOIN mm ON o.ymd = mm.ymd LEFT JOIN d ON d.ymd = o.ymd)
""" + tail


PRICE_FX_JOIN_SQL = _price_fx_sql("SELECT * FROM j")

FX_LAG_FEATURES_SQL = _price_fx_sql("""
, jm AS (SELECT *, year(ymd) * 12 + month(ymd) - 1 AS m FROM j)
SELECT a.region, a.product, a.type_price, a.ymd,
       b1.value_val AS fx_lag_1, b2.value_val AS fx_lag_2, b3.value_val AS fx_lag_3
FROM jm a
LEFT JOIN jm b1 ON a.region = b1.region AND a.product = b1.product AND a.type_price = b1.type_price AND b1.m = a.m - 1
LEFT JOIN jm b2 ON a.region = b2.region AND a.product = b2.product AND a.type_price = b2.type_price AND b2.m = a.m - 2
LEFT JOIN jm b3 ON a.region = b3.region AND a.product = b3.product AND a.type_price = b3.type_price AND b3.m = a.m - 3
""")
