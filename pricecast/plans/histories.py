"""Written histories of prices and weather that grow by landings and are read in part."""
from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from pricecast.functions.text import clean_name
from pricecast.operators.cleaning import SENSOR_CODE, dealt_by_day, report_keys
from pricecast.plans.ingest import INGEST_WEATHER_PAGES_SQL
from pricecast.plans.prices import CLEAN_PRICE_ROWS_CTE
from pricecast.session import materialize, new_run_dir
from pricecast.sinks.landings import compact, landing_periods, merge_landing, read_landings
from pricecast.sources import feeds
from pricecast.sources.tables import read_table

PRICE_KEYS = ["region", "product", "ymd", "type_price"]
PRICE_SCHEMA = ("region string, product string, ymd date, type_price string, price double, loaded_at timestamp, "
                "observations bigint, year int")
WEATHER_SCHEMA = ("station_id string, utc timestamp, t double, r double, s double, loaded_at timestamp, page_id bigint, pos int, "
                  "year int, station_group int")
REJECT_SCHEMA = "page_id bigint, station_id string, pos int, reason string, time_text string"
STATION_GROUPS = 8


def _current_prices(rows: DataFrame) -> DataFrame:
    """The latest landed price of each key (the larger on a tie, null last) and how many rows landed for it."""
    g = rows.groupBy(*PRICE_KEYS).agg(F.max_by(F.struct("price", "loaded_at"), F.struct("loaded_at", "price")).alias("w"),
                                      F.sum("observations").alias("observations"))
    return g.select(*PRICE_KEYS, "w.price", "w.loaded_at", "observations", F.year("ymd").alias("year"))


def merge_prices(price_obs: DataFrame, path: str, landing: str) -> None:
    """Merge landed price rows into the price history at ``path``; ``landing`` names the delivery they came in."""
    rows = price_obs.select(clean_name("region").alias("region"), clean_name("product").alias("product"), F.to_date("ymd").alias("ymd"),
                            "type_price", "price", "loaded_at", F.lit(1).cast("long").alias("observations"))
    merge_landing(_current_prices(rows), path, landing, ["year"])


def read_prices(spark: SparkSession, path: str, years: Sequence[int] | None = None, regions: Sequence[str] | None = None,
                products: Sequence[str] | None = None) -> DataFrame:
    """The price history at ``path``, one row per series and date; a price of 0 is read as not observed.

    ``observations`` counts every landed row, exact repeats too. A choice of ``years`` reads
    only their partitions; ``regions`` and ``products`` are left out by the file reader.
    """
    rows = read_landings(spark, path, PRICE_SCHEMA)
    for column, chosen in (("year", years), ("region", regions), ("product", products)):
        if chosen is not None:
            rows = rows.where(F.col(column).isin(list(chosen)))
    return _current_prices(rows).select(*PRICE_KEYS, F.when(F.col("price") != 0, F.col("price")).alias("price"), "loaded_at", "observations")


def compact_prices(spark: SparkSession, path: str) -> None:
    """Join all landings of the price history at ``path`` so far, so that reads meet each key once."""
    compact(spark, path, PRICE_SCHEMA, _current_prices, ["year"])


def price_history_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The price history filled from all landed rows, one landing period after the other, and read back."""
    path = path or new_run_dir(spark, "price-history-table")
    for landing, rows in landing_periods(read_table(spark, data_dir, "price_obs"), "loaded_at"):
        merge_prices(rows, path, landing)
    return read_prices(spark, path)


def _current_weather(rows: DataFrame) -> DataFrame:
    """One report per station and time: observations before pages, then the latest landing or page, then the larger values."""
    # the order holds every value, so each row travels once
    order = F.struct("loaded_at", "page_id", (-F.col("pos")).alias("before"), "t", "r", "s")
    keys = report_keys(rows)
    g = rows.groupBy(*keys).agg(F.max(order).alias("w"))
    group = F.pmod(F.crc32(F.col("station_id").cast("binary")), F.lit(STATION_GROUPS)).cast("int")
    return g.select("station_id", "utc", "w.t", "w.r", "w.s", "w.loaded_at", "w.page_id", (-F.col("w.before")).alias("pos"), F.year("utc").alias("year"), group.alias("station_group"), *keys[2:])


def _read_as_reports(rows: DataFrame) -> DataFrame:
    """Published columns of the weather history; a sensor code is no temperature."""
    t = F.when(F.col("t") != SENSOR_CODE, F.col("t")).alias("t")
    return _current_weather(rows).select("station_id", "utc", t, "r", "s", "loaded_at", "page_id", *report_keys(rows)[2:])


def _obs_rows(weather_obs: DataFrame) -> DataFrame:
    return weather_obs.select("station_id", "utc", "t", "r", "s", "loaded_at", F.lit(None).cast("long").alias("page_id"), F.lit(None).cast("int").alias("pos"))


def _page_rows(pairs: DataFrame) -> DataFrame:
    return pairs.where("reason is null").select("station_id", "utc", "t", "r", "s", F.lit(None).cast("timestamp").alias("loaded_at"), "page_id", "pos")


def all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the weather history straight from the landed observations and archive pages, dealt by ``day``."""
    pairs = feeds.page_rows(read_table(spark, data_dir, "weather_pages"))
    return _read_as_reports(dealt_by_day(_obs_rows(read_table(spark, data_dir, "weather_obs")).unionByName(_page_rows(pairs))))


def merge_weather_obs(weather_obs: DataFrame, path: str, landing: str) -> None:
    """Merge landed station observations into the weather history at ``path``."""
    merge_landing(_current_weather(_obs_rows(weather_obs)), f"{path}/reports", landing, ["year", "station_group"])


def merge_weather_pages(pages: DataFrame, path: str, landing: str) -> None:
    """Merge archive pages into the weather history at ``path``: each row pair becomes a report or a reject with its reason."""
    pairs = materialize(feeds.page_rows(pages))
    merge_landing(_current_weather(_page_rows(pairs)), f"{path}/reports", landing, ["year", "station_group"])
    merge_landing(pairs.where("reason is not null").select("page_id", "station_id", "pos", "reason", "time_text"), f"{path}/rejects", landing, [])


def read_weather(spark: SparkSession, path: str, stations: Sequence[str] | None = None, datein: str | None = None,
                 dateout: str | None = None) -> DataFrame:
    """The weather history at ``path``, one row per station and time, sensor codes read as no temperature.

    ``stations`` and the times from ``datein`` to ``dateout`` (both included) choose rows and
    change none; only the partitions of their years and station groups are read.
    """
    rows = read_landings(spark, f"{path}/reports", WEATHER_SCHEMA)
    if stations is not None:
        groups = {zlib.crc32(s.encode()) % STATION_GROUPS for s in stations}
        rows = rows.where(F.col("station_group").isin(list(groups)) & F.col("station_id").isin(list(stations)))
    if datein is not None:
        first = F.lit(datein).cast("timestamp")
        rows = rows.where((F.col("utc") >= first) & (F.col("year") >= F.year(first)))
    if dateout is not None:
        last = F.lit(dateout).cast("timestamp")
        rows = rows.where((F.col("utc") <= last) & (F.col("year") <= F.year(last)))
    return _read_as_reports(rows)


def read_weather_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Row pairs of archive pages that could not become reports, with page and reason."""
    return read_landings(spark, f"{path}/rejects", REJECT_SCHEMA)


def compact_weather(spark: SparkSession, path: str) -> None:
    """Join all landings of the weather history at ``path`` so far, so that reads meet each report once."""
    compact(spark, f"{path}/reports", WEATHER_SCHEMA, _current_weather, ["year", "station_group"])


def fill_weather(spark: SparkSession, data_dir: str, path: str) -> None:
    """Fill the weather history at ``path`` from all landed observations and pages, one landing period after the other."""
    for landing, rows in landing_periods(read_table(spark, data_dir, "weather_obs"), "loaded_at"):
        merge_weather_obs(rows, path, landing)
    for landing, rows in landing_periods(read_table(spark, data_dir, "weather_pages"), "page_id"):
        merge_weather_pages(rows, path, landing)


def weather_history_table(spark: SparkSession, data_dir: str, path: str | None = None, stations: Sequence[str] | None = None,
                          datein: str | None = None, dateout: str | None = None) -> DataFrame:
    """The weather history filled from observations and archive pages and read back, whole or for some stations and dates."""
    path = path or new_run_dir(spark, "weather-history-table")
    fill_weather(spark, data_dir, path)
    return read_weather(spark, path, stations, datein, dateout)


# Reference SQL (DuckDB): the histories that any order and number of landings must give.
PRICE_HISTORY_TABLE_SQL = "WITH " + CLEAN_PRICE_ROWS_CTE + """
, landed AS (SELECT region, product, ymd, type_price, count(*) AS observations FROM l GROUP BY ALL)
SELECT region, product, ymd, type_price, clean.price, clean.loaded_at, landed.observations
FROM clean JOIN landed USING (region, product, ymd, type_price)
"""

WEATHER_HISTORY_TABLE_SQL = INGEST_WEATHER_PAGES_SQL.replace("SELECT station_id, utc, t, r, s FROM pv WHERE rn = 1", "") + """
, w AS (SELECT *, row_number() OVER (PARTITION BY station_id, utc
                                     ORDER BY loaded_at DESC, t DESC NULLS LAST, r DESC NULLS LAST, s DESC NULLS LAST) AS rn
        FROM weather_obs),
both_sources AS (SELECT station_id, utc, t, r, s, loaded_at, NULL::BIGINT AS page_id FROM w WHERE rn = 1
                 UNION ALL
                 SELECT station_id, utc, t, r, s, NULL, page_id FROM pv
                 WHERE rn = 1 AND (station_id, utc) NOT IN (SELECT (station_id, utc) FROM weather_obs))
SELECT * REPLACE (nullif(t, 999.9) AS t) FROM both_sources
"""
