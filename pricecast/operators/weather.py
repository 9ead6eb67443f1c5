"""Station weather: daily calendar, day-of-year normals, growing-season sums, scenarios.

Observations are reduced to one row per station and day by a grouped
aggregation first (map-side combined, so the station that reports every few
minutes only contributes partial sums); every later window runs over daily
rows, whose count per station is bounded by the calendar.
"""
from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, functions as F

from pricecast.functions.dates import season_of_month

GROW_FROM, GROW_TO = 4, 10  # growing season: 1 April .. 31 October


def daily_weather(clean_obs: DataFrame) -> DataFrame:
    """Daily means per station on a gap-free calendar, labelled with the following day.

    Day D (UTC) carries label D+1: the value is known at the start of the
    label day. Days without reports are present with null means and 0 reports.
    Reports that were dealt by ``day`` are reduced where they are.
    """
    date_of = F.col("day") if "day" in clean_obs.columns else F.to_date("utc")
    day = (clean_obs.groupBy("station_id", date_of.alias("_d")).agg(
        F.avg("t").alias("t_mean"), F.avg("r").alias("r_mean"),
        F.count(F.lit(1)).alias("reports")))
    w = Window.partitionBy("station_id").orderBy("_d")
    day = day.withColumn("_next", F.lead("_d").over(w))
    gap = F.coalesce(F.datediff(F.col("_next"), F.col("_d")) - 1, F.lit(0))
    day = day.withColumn("_k", F.explode(F.sequence(F.lit(0), gap)))
    first = F.col("_k") == 0
    return day.select(
        "station_id", F.date_add("_d", F.col("_k") + 1).alias("ymd"),
        F.when(first, F.col("t_mean")).alias("t_mean"),
        F.when(first, F.col("r_mean")).alias("r_mean"),
        F.when(first, F.col("reports")).otherwise(F.lit(0)).cast("bigint").alias("reports"))


def doy_climatology(daily: DataFrame) -> DataFrame:
    """Day-of-year normals of the daily means per station."""
    g = daily.groupBy("station_id", F.dayofyear("ymd").alias("doy")).agg(
        F.avg("t_mean").alias("t_norm"), F.avg("r_mean").alias("r_norm"),
        F.count("t_mean").alias("years"))
    return g.where(F.col("t_norm").isNotNull() | F.col("r_norm").isNotNull())


def season_index(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Growing-season counter and cumulative sums within the growing season.

    ``season`` counts 1 April and 1 November dates from the first label day
    (odd = growing for series that start in the dormant period); ``cum_t`` and
    ``cum_r`` run from 1 April of the year through the day while growing, else 0.
    ``by`` names further columns that tell a station's rows apart.
    """
    mon = F.month("ymd")
    growing = mon.between(GROW_FROM, GROW_TO)
    flag = ((F.dayofmonth("ymd") == 1) & ((mon == GROW_FROM) | (mon == GROW_TO + 1))).cast("int")
    ws = Window.partitionBy(*by, "station_id").orderBy("ymd").rowsBetween(Window.unboundedPreceding, 0)
    wy = (Window.partitionBy(*by, "station_id", F.year("ymd")).orderBy("ymd")
          .rowsBetween(Window.unboundedPreceding, 0))
    t = F.when(growing, F.coalesce(F.col("t_mean"), F.lit(0.0))).otherwise(0.0)
    r = F.when(growing, F.coalesce(F.col("r_mean"), F.lit(0.0))).otherwise(0.0)
    return daily.select(
        *by, "station_id", "ymd",
        F.sum(flag).over(ws).cast("int").alias("season"),
        growing.alias("growing"),
        F.when(growing, F.sum(t).over(wy)).otherwise(0.0).alias("cum_t"),
        F.when(growing, F.sum(r).over(wy)).otherwise(0.0).alias("cum_r"))


def weekly_shifts(n: int) -> list[int]:
    """The days back that ``n`` weekly lags reach: 1, 8, 15, ... below 7n."""
    return list(range(1, 7 * n, 7))


def with_weekly_lags(index: DataFrame, n: int, by: Sequence[str] = ()) -> DataFrame:
    """Add cum_t / cum_r of the day j days earlier for each weekly shift j; ``by`` names columns that tell a station's rows apart."""
    w = Window.partitionBy(*by, "station_id").orderBy("ymd")
    return index.select("*", *[F.lag(f"cum_{v}", j).over(w).alias(f"cum_{v}_{j}") for v in ("t", "r") for j in weekly_shifts(n)])


def weekly_lags(index: DataFrame, n: int = 4) -> DataFrame:
    """cum_t / cum_r of the day j days earlier for j = 1, 8, 15, ... below 7n."""
    lagged = with_weekly_lags(index, n)
    return lagged.select("station_id", "ymd", *[c for c in lagged.columns if c not in index.columns])


def season_percents(weather_scenarios: DataFrame, scenario_id: int) -> DataFrame:
    """Four seasons with the scenario's percents (100 where the scenario is silent)."""
    seasons = weather_scenarios.sparkSession.createDataFrame(
        [("winter",), ("spring",), ("summer",), ("autumn",)], "season string")
    sc = (weather_scenarios.where(F.col("scenario_id") == scenario_id)
          .groupBy("season").agg(F.first("t_pct").alias("t_pct"), F.first("r_pct").alias("r_pct")))
    return seasons.join(sc, "season", "left").select(
        "season", F.coalesce("t_pct", F.lit(100.0)).alias("t_pct"),
        F.coalesce("r_pct", F.lit(100.0)).alias("r_pct"))


def scenario_future(daily: DataFrame, climatology: DataFrame, percents: DataFrame | None = None,
                    months: int = 12, until: date | None = None) -> DataFrame:
    """Synthetic daily weather after each station's last label day, for ``months`` months and at least to ``until``.

    Values are day-of-year normals scaled by the scenario percent of the day's
    season (plain normals without ``percents``); a day without a normal gets null.
    """
    last = daily.groupBy("station_id").agg(F.max("ymd").alias("_last"))
    start = F.date_add("_last", 1)
    end = F.date_sub(F.add_months(start, months), 1)
    if until is not None:
        end = F.greatest(end, F.lit(until))
    days = last.select("station_id", F.explode(F.sequence(start, end)).alias("ymd"))
    days = days.withColumn("doy", F.dayofyear("ymd")).withColumn("season", season_of_month(F.month("ymd")))
    out = days.join(climatology.select("station_id", "doy", "t_norm", "r_norm"), ["station_id", "doy"], "left")
    if percents is None:
        return out.select("station_id", "ymd", F.col("t_norm").alias("t_mean"), F.col("r_norm").alias("r_mean"))
    out = out.join(F.broadcast(percents), "season", "left")  # one scenario: at most one row per season (four)
    return out.select("station_id", "ymd",
                      (F.col("t_norm") * (F.col("t_pct") / 100.0)).alias("t_mean"),
                      (F.col("r_norm") * (F.col("r_pct") / 100.0)).alias("r_mean"))


def weather_by_case(known: DataFrame, normals: DataFrame, percents: DataFrame) -> DataFrame:
    """Daily weather once for each ``weather_case``: what is known, then ``normals`` scaled by the percents of the case.

    ``percents`` has a row for each case and season; every task gets it whole, so it must stay a small table.
    """
    rows = (known.select("station_id", "ymd", "t_mean", "r_mean", F.lit(False).alias("_made"))
            .unionByName(normals.withColumn("_made", F.lit(True))))
    scaled = {v: F.when(F.col("_made"), F.col(v) * (F.col(pct) / 100.0)).otherwise(F.col(v)) for v, pct in (("t_mean", "t_pct"), ("r_mean", "r_pct"))}
    # dealt by station before they multiply, so that later steps per station and case move no row again
    return (rows.repartition("station_id").withColumn("season", season_of_month(F.month("ymd"))).join(F.broadcast(percents), "season")
            .select("weather_case", "station_id", "ymd", *[value.alias(v) for v, value in scaled.items()]))


def report_counts(weather_obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Landing-feed monitor: reports per station and month, duplicates, sensor codes, late rows."""
    g = weather_obs.groupBy("station_id", F.trunc(F.to_date("utc"), "month").alias("ymd")).agg(
        F.count(F.lit(1)).alias("landed"),
        F.countDistinct("utc").alias("distinct_times"),
        F.count(F.when(F.col("t") == 999.9, 1)).alias("sensor_codes"),
        F.count(F.when(F.col("loaded_at") > F.col("utc") + F.expr("INTERVAL 30 DAYS"), 1)).alias("late"))
    known = stations.select("station_id").distinct().withColumn("known", F.lit(True))
    return (g.join(known, "station_id", "left")
            .withColumn("known", F.coalesce("known", F.lit(False))))
