"""pricecast: price-series preparation, modelling and forecasting on Apache Spark.

The package lands regional price, currency-rate and station-weather feeds,
cleans and aligns them on a calendar, builds model features with DataFrame
windows and joins, and fits and forecasts every (region, product, source)
series at once.

Layout:
  sources/    readers for landed tables and raw feed documents
  functions/  Column-expression helpers (names, dates, Box-Cox, metrics)
  operators/  reusable DataFrame transformations (cleaning, calendar, features,
              correlation, trend, linear, seasonal ARIMA, boosted trees)
  plans/      named jobs: one function (spark, data_dir, **params) -> DataFrame
  streaming/  incremental maintenance of clean tables from landed streams
  sinks/      table writers (partitioned writes, upserts, wide projections)
"""

SERIES = ("region", "product", "type_price")
