"""Jobs that planners read: the complete monthly panel and forecasts of weekly quotes."""
from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, functions as F

from pricecast.operators import calendar as cal
from pricecast.operators import cleaning, currency, panel, weather
from pricecast.operators.panel import TreeSettings
from pricecast.plans.histories import all_reports
from pricecast.plans.ingest import ingest_fx_docs, ingest_price_sheet, union_price_sources
from pricecast.plans.trees import Sources, build_panel, forecast_run, region_days
from pricecast.session import materialize, new_run_dir
from pricecast.sinks.tables import write_table
from pricecast.sources.tables import read_table

S = ["region", "product", "type_price"]


def monthly_quotes(prices: DataFrame) -> DataFrame:
    """One price per series and month: that of its earliest dated row above 0."""
    return (prices.where("price > 0").groupBy(*S, F.trunc("ymd", "month").alias("ymd"))
            .agg(F.min_by("price", F.struct("ymd", "price")).alias("price")))


def panel_months(spark: SparkSession, first: date, last: date) -> DataFrame:
    """Every month from ``first`` to ``last``."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("ymd"))


def panel_prices(spark: SparkSession, data_dir: str, first: date, last: date) -> DataFrame:
    """Prices of every series of all sources on every month from ``first`` to ``last``, gaps filled."""
    inside = F.trunc("ymd", "month").between(F.lit(first), F.lit(last))
    return cal.filled_calendar(monthly_quotes(union_price_sources(spark, data_dir).where(inside)), first, last)


def panel_rates(spark: SparkSession, data_dir: str, first: date, last: date) -> DataFrame:
    """Median rate of each month quoted from ``first`` to ``last``, labelled with the following one."""
    return currency.monthly_median(ingest_fx_docs(spark, data_dir).where(F.trunc("date_calendar", "month").between(F.lit(first), F.lit(last))))


def planning_panel(spark: SparkSession, data_dir: str, first: date = date(2011, 1, 1), last: date = date(2020, 12, 1),
                   path: str | None = None) -> DataFrame:
    """Every series of all price sources on every month from ``first`` to ``last``, with currency rate and region weather.

    Prices and rates outside these months don't count. ``filled`` tells how a month without
    a price got one. The rate is the median of the month before; a month without one takes
    that of the next month which has one, else the last. Written to ``path`` and read back.
    """
    prices = panel_prices(spark, data_dir, first, last)
    rates = currency.fill_both_ways(panel_rates(spark, data_dir, first, last), panel_months(spark, first, last))
    stations = cleaning.clean_stations(read_table(spark, data_dir, "stations")).where(F.col("region").isNotNull())
    reports = all_reports(spark, data_dir).join(stations, "station_id", "left_semi")
    sums = panel.region_month_weather(stations, weather.season_index(weather.daily_weather(reports)))

    path = path or new_run_dir(spark, "planning-panel")
    rows = (prices.join(F.broadcast(rates), "ymd")  # one row per month of the period
            .join(sums, ["region", "ymd"], "left")
            .select(*S, "ymd", "price", "filled", F.col("value_val").alias("rate"), F.col("cumT").alias("cum_t"), F.col("cumR").alias("cum_r")))
    write_table(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


def weekly_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One price per series and week from the grain sheet, dated on Monday: that of the latest quote in the week."""
    return (ingest_price_sheet(spark, data_dir).where("price > 0").groupBy(*S, F.trunc("ymd", "week").alias("ymd"))
            .agg(F.max_by("price", "ymd").alias("price")))


def weekly_quote_forecast(spark: SparkSession, data_dir: str, run_id: str = "weekly-quotes", path: str | None = None) -> DataFrame:
    """Forecasts of every weekly grain quote series for 12 weeks after its last one, by boosted trees.

    Lags, rolling windows, rates and weather are those of the monthly tree run, counted in
    weeks; missing weeks are interpolated first. Series need two quoted weeks. The run is
    written with its settings and cross-validation error (see ``trees.forecast_run``).
    """
    st = TreeSettings(every="week")
    quotes = materialize(weekly_quotes(spark, data_dir))
    weeks = cal.monthly_spine(quotes, every="week").withColumn("zero", F.lit(False))
    stations, days = region_days(read_table(spark, data_dir, "stations"), all_reports(spark, data_dir))
    sources = Sources(quotes, ingest_fx_docs(spark, data_dir), stations, days)
    tables = build_panel(panel.series_frame(weeks, st, min_months=2), sources, st)
    run = forecast_run(tables, st, run_id, path or new_run_dir(spark, "weekly-quotes"))
    last = quotes.groupBy(*S).agg(F.max("ymd").alias("last_week"), F.max_by("price", "ymd").alias("last_price"))
    return run.join(last, S).select("region", "product", "ymd_number", "ymd_date", "last_week", "last_price", "mean")
