"""Cleaning of landed prices, rates, stations and weather observations.

Every collapse here is one grouped aggregation keyed by the natural key, so
Spark combines map-side before the shuffle; a key that repeats often (an
ingest re-run, a station reporting every few minutes) costs only its partial
aggregate, never a whole group in one task.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pricecast.functions.text import clean_name

SERIES = ["region", "product", "type_price"]
SENSOR_CODE = 999.9


def clean_price_rows(price_obs: DataFrame) -> DataFrame:
    """One current row per (region, product, ymd, type_price) with bookkeeping columns.

    The winner is the latest ``loaded_at``; a tie takes the larger price. A
    landed price of 0 means "not observed" and becomes null (``zero`` marks
    it). ``observations`` counts distinct landed rows of the key, so exact
    repeats from ingest re-runs count once.
    """
    landed = price_obs.select(
        clean_name("region").alias("region"), clean_name("product").alias("product"),
        F.to_date("ymd").alias("ymd"), "type_price", "price", "loaded_at",
        F.struct(F.col("region").alias("r"), F.col("product").alias("p"), "price", "loaded_at").alias("raw"))
    agg = landed.groupBy("region", "product", "ymd", "type_price").agg(
        F.max_by(F.struct("price", "loaded_at"), F.struct("loaded_at", "price")).alias("w"),
        F.count_distinct("raw").alias("observations"))
    return agg.select(
        "region", "product", "ymd", "type_price",
        F.when(F.col("w.price") != 0, F.col("w.price")).alias("price"),
        F.col("w.loaded_at").alias("loaded_at"), "observations",
        (F.col("w.price") == 0).alias("zero"))


def clean_price_history(price_obs: DataFrame) -> DataFrame:
    """Clean price history with the published columns."""
    return clean_price_rows(price_obs).select(
        "region", "product", "ymd", "type_price", "price", "loaded_at", "observations")


def observed_prices(price_obs: DataFrame) -> DataFrame:
    """Clean rows with a non-null price: the observed months of every series."""
    return (clean_price_rows(price_obs).where(F.col("price").isNotNull())
            .select("region", "product", "type_price", "ymd", "price"))


def series_inventory(price_obs: DataFrame) -> DataFrame:
    """Length, span, gaps and zero count of every clean series in one aggregation."""
    c = clean_price_rows(price_obs)
    g = c.groupBy(*SERIES).agg(
        F.min(F.when(F.col("price").isNotNull(), F.col("ymd"))).alias("first_month"),
        F.max(F.when(F.col("price").isNotNull(), F.col("ymd"))).alias("last_month"),
        F.count("price").alias("months"),
        F.count(F.when(F.col("zero"), 1)).alias("zeros"))
    span = F.months_between("last_month", "first_month").cast("bigint") + 1
    return g.select(*SERIES, "first_month", "last_month", "months",
                    F.coalesce(span - F.col("months"), F.lit(0)).cast("bigint").alias("gaps"),
                    "zeros")


def dealt_by_day(reports: DataFrame) -> DataFrame:
    """Landed weather reports with their ``day``, those of a station and day in one partition.

    Choosing the current reports and reducing them to daily means then share this one
    shuffle. A day of one station, with all its landings, has to be a small part of the rows.
    """
    return reports.withColumn("day", F.to_date("utc")).repartition("station_id", "day")


def report_keys(reports: DataFrame) -> list[str]:
    """Columns that name a weather report. The time comes first: it tells rows apart sooner than the station, so they sort faster."""
    return ["utc", "station_id", *(c for c in reports.columns if c == "day")]


def clean_weather_obs(weather_obs: DataFrame) -> DataFrame:
    """One row per (station_id, utc): latest landing wins, ties the larger t (nulls last).

    Remaining ties are broken by the larger r, then s (nulls last) so the
    result does not depend on row order. The sensor code 999.9 in t becomes
    null after the winner is chosen. Rows from ``dealt_by_day`` keep their ``day``.
    """
    # nulls are the least in a struct; the order holds every value, so each row travels once
    w = weather_obs.groupBy(*report_keys(weather_obs)).agg(
        F.max(F.struct("loaded_at", "t", "r", "s")).alias("w"),
        F.count(F.lit(1)).alias("copies"))
    t = F.col("w.t")
    return w.select("station_id", "utc", F.when(t != SENSOR_CODE, t).alias("t"),
                    F.col("w.r").alias("r"), F.col("w.s").alias("s"), "copies", *report_keys(weather_obs)[2:])


def clean_stations(stations: DataFrame) -> DataFrame:
    """One row per station: trimmed city, smallest non-null region."""
    return stations.groupBy("station_id").agg(
        F.min(clean_name("region")).alias("region"),
        F.min(clean_name("city")).alias("city"))


def daily_rates(fx_rates: DataFrame, code: str | None = None) -> DataFrame:
    """One rate per currency and date as landed (repeats collapse; differing values: the larger)."""
    df = fx_rates.where(F.col("value_val").isNotNull())
    if code is not None:
        df = df.where(F.col("char_code") == code)
    return df.groupBy("char_code", F.to_date("date_calendar").alias("ymd")).agg(
        F.max("value_val").alias("value_val"))


def fx_per_unit(fx_rates: DataFrame) -> DataFrame:
    """Daily rate per single currency unit: value_val / nominal, the larger on conflicts."""
    df = fx_rates.where(F.col("value_val").isNotNull() & (F.col("nominal") != 0))
    return df.groupBy("char_code", F.to_date("date_calendar").alias("ymd")).agg(
        F.max(F.col("value_val") / F.col("nominal")).alias("rate"))
