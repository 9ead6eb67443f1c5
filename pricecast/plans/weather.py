"""Jobs on station weather: cleaning, daily calendar, season sums, scenarios, feed monitoring."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pricecast.operators import cleaning, weather
from pricecast.plans.ingest import INGEST_WEATHER_PAGES_SQL
from pricecast.plans.prices import CLEAN_PRICE_ROWS_CTE
from pricecast.sources import feeds
from pricecast.sources.tables import read_table

S = ["region", "product", "type_price"]


def clean_weather_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One observation per station and time; latest landing wins; sensor code 999.9 removed."""
    return cleaning.clean_weather_obs(read_table(spark, data_dir, "weather_obs"))


def clean_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per weather station with trimmed names."""
    return cleaning.clean_stations(read_table(spark, data_dir, "stations"))


def _daily(spark, data_dir):
    return weather.daily_weather(cleaning.clean_weather_obs(cleaning.dealt_by_day(read_table(spark, data_dir, "weather_obs"))))


def weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean temperature and precipitation per station, labelled with the following day."""
    return _daily(spark, data_dir)


def weather_doy_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-of-year normals of daily temperature and precipitation per station."""
    return weather.doy_climatology(_daily(spark, data_dir))


def weather_season_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growing-season counter and cumulative temperature and precipitation."""
    return weather.season_index(_daily(spark, data_dir))


def weather_weekly_lags(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Weekly-step lags of cumulative growing-season weather."""
    return weather.weekly_lags(weather.season_index(_daily(spark, data_dir)), n)


def weather_scenario_future(spark: SparkSession, data_dir: str, scenario_id: int = 1,
                            h: int = 12) -> DataFrame:
    """Future daily weather from day-of-year normals scaled by a seasonal scenario."""
    daily = _daily(spark, data_dir)
    pct = weather.season_percents(read_table(spark, data_dir, "weather_scenarios"), scenario_id)
    return weather.scenario_future(daily, weather.doy_climatology(daily), pct, h)


def price_weather_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each observed price with the growing-season sums of its region's stations on day 1 of the month."""
    prices = cleaning.observed_prices(read_table(spark, data_dir, "price_obs"))
    st = (cleaning.clean_stations(read_table(spark, data_dir, "stations"))
          .where(F.col("region").isNotNull()).select("region", "station_id"))
    reports = read_table(spark, data_dir, "weather_obs").join(st, "station_id", "left_semi")
    daily = weather.daily_weather(cleaning.clean_weather_obs(cleaning.dealt_by_day(reports)))
    # prices are monthly and dated on the first of their month
    idx = weather.season_index(daily).where(F.dayofmonth("ymd") == 1).select("station_id", "ymd", "cum_t", "cum_r")
    out = prices.join(st, "region", "left").join(idx, ["station_id", "ymd"], "left")
    return out.select(*S, "ymd", "station_id", "price", "cum_t", "cum_r")


def station_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station that is listed or reports, with its region and the span of its weather.

    Reports are the distinct times over landed observations and archive pages;
    those without a value count too. ``sinks.outputs.append_stations`` adds the
    stations that a station table lacks.
    """
    times = (read_table(spark, data_dir, "weather_obs").select("station_id", "utc")
             .unionByName(feeds.weather_page_rows(read_table(spark, data_dir, "weather_pages")).select("station_id", "utc"))
             .distinct())
    seen = times.groupBy("station_id").agg(F.count("utc").alias("reports"), F.to_date(F.min("utc")).alias("first_day"),
                                           F.to_date(F.max("utc")).alias("last_day"))
    known = cleaning.clean_stations(read_table(spark, data_dir, "stations")).withColumn("listed", F.lit(True))
    return known.join(seen, "station_id", "full").select(
        "station_id", "region", "city", F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce("reports", F.lit(0)).alias("reports"), "first_day", "last_day")


def station_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per station and month with duplicate, sensor-code and late-landing counts."""
    return weather.report_counts(read_table(spark, data_dir, "weather_obs"),
                                 read_table(spark, data_dir, "stations")).select(
        "station_id", "ymd", "landed", "distinct_times", "sensor_codes", "late", "known")


CLEAN_WEATHER_CTE = """
wr AS (SELECT *, count(*) OVER (PARTITION BY station_id, utc) AS copies,
              row_number() OVER (PARTITION BY station_id, utc
                                 ORDER BY loaded_at DESC, t DESC NULLS LAST, r DESC NULLS LAST,
                                          s DESC NULLS LAST) AS rn
       FROM weather_obs),
cw AS (SELECT station_id, utc, CASE WHEN t = 999.9 THEN NULL ELSE t END AS t, r, s, copies
       FROM wr WHERE rn = 1),
dd AS (SELECT station_id, CAST(utc AS DATE) AS d, avg(t) AS t_mean, avg(r) AS r_mean, count(*) AS reports
       FROM cw GROUP BY station_id, CAST(utc AS DATE)),
bnd AS (SELECT station_id, min(d) AS d0, max(d) AS d1 FROM dd GROUP BY station_id),
days AS (SELECT b.station_id, CAST(g.d AS DATE) AS d FROM bnd b,
         LATERAL (SELECT unnest(generate_series(b.d0, b.d1, INTERVAL 1 DAY)) AS d) g),
daily AS (SELECT days.station_id, CAST(days.d + INTERVAL 1 DAY AS DATE) AS ymd, dd.t_mean, dd.r_mean,
                 coalesce(dd.reports, 0) AS reports
          FROM days LEFT JOIN dd USING (station_id, d))
"""

CLEAN_WEATHER_OBS_SQL = "WITH " + CLEAN_WEATHER_CTE + "SELECT * FROM cw"

CLEAN_STATIONS_SQL = r"""
SELECT station_id,
       min(regexp_replace(replace(region, chr(160), ' '), '^\s+|\s+$', '', 'g')) AS region,
       min(regexp_replace(replace(city, chr(160), ' '), '^\s+|\s+$', '', 'g')) AS city
FROM stations GROUP BY station_id
"""

# Reference SQL (DuckDB): listed and reporting stations with the span of their reports.
STATION_REGISTER_SQL = INGEST_WEATHER_PAGES_SQL.replace("SELECT station_id, utc, t, r, s FROM pv WHERE rn = 1", "") + r"""
, times AS (SELECT station_id, utc FROM weather_obs UNION SELECT station_id, utc FROM pv),
seen AS (SELECT station_id, count(*) AS reports, CAST(min(utc) AS DATE) AS first_day, CAST(max(utc) AS DATE) AS last_day
         FROM times GROUP BY station_id),
known AS (""" + CLEAN_STATIONS_SQL + """)
SELECT coalesce(k.station_id, s.station_id) AS station_id, region, city, k.station_id IS NOT NULL AS listed,
       coalesce(reports, 0) AS reports, first_day, last_day
FROM known k FULL JOIN seen s ON k.station_id = s.station_id
"""

WEATHER_DAILY_SQL = "WITH " + CLEAN_WEATHER_CTE + "SELECT * FROM daily"

WEATHER_DOY_CLIMATOLOGY_SQL = "WITH " + CLEAN_WEATHER_CTE + """
SELECT station_id, CAST(dayofyear(ymd) AS INTEGER) AS doy, avg(t_mean) AS t_norm, avg(r_mean) AS r_norm,
       count(t_mean) AS years
FROM daily GROUP BY station_id, dayofyear(ymd)
HAVING avg(t_mean) IS NOT NULL OR avg(r_mean) IS NOT NULL
"""

_SEASON = """
, si AS (SELECT station_id, ymd,
   CAST(sum(CASE WHEN day(ymd) = 1 AND month(ymd) IN (4, 11) THEN 1 ELSE 0 END)
        OVER (PARTITION BY station_id ORDER BY ymd) AS INTEGER) AS season,
   month(ymd) BETWEEN 4 AND 10 AS growing,
   CASE WHEN month(ymd) BETWEEN 4 AND 10 THEN sum(CASE WHEN month(ymd) BETWEEN 4 AND 10
        THEN coalesce(t_mean, 0) ELSE 0 END) OVER (PARTITION BY station_id, year(ymd) ORDER BY ymd)
        ELSE 0 END AS cum_t,
   CASE WHEN month(ymd) BETWEEN 4 AND 10 THEN sum(CASE WHEN month(ymd) BETWEEN 4 AND 10
        THEN coalesce(r_mean, 0) ELSE 0 END) OVER (PARTITION BY station_id, year(ymd) ORDER BY ymd)
        ELSE 0 END AS cum_r
 FROM daily)
"""

WEATHER_SEASON_INDEX_SQL = "WITH " + CLEAN_WEATHER_CTE + _SEASON + "SELECT * FROM si"

WEATHER_WEEKLY_LAGS_SQL = "WITH " + CLEAN_WEATHER_CTE + _SEASON + """
SELECT station_id, ymd,
  lag(cum_t, 1) OVER w AS cum_t_1, lag(cum_t, 8) OVER w AS cum_t_8,
  lag(cum_t, 15) OVER w AS cum_t_15, lag(cum_t, 22) OVER w AS cum_t_22,
  lag(cum_r, 1) OVER w AS cum_r_1, lag(cum_r, 8) OVER w AS cum_r_8,
  lag(cum_r, 15) OVER w AS cum_r_15, lag(cum_r, 22) OVER w AS cum_r_22
FROM si WINDOW w AS (PARTITION BY station_id ORDER BY ymd)
"""

STATION_REPORT_COUNTS_SQL = """
SELECT w.station_id, CAST(date_trunc('month', w.utc) AS DATE) AS ymd, count(*) AS landed,
       count(DISTINCT w.utc) AS distinct_times, count(CASE WHEN w.t = 999.9 THEN 1 END) AS sensor_codes,
       count(CASE WHEN w.loaded_at > w.utc + INTERVAL 30 DAY THEN 1 END) AS late,
       bool_or(k.station_id IS NOT NULL) AS known
FROM weather_obs w LEFT JOIN (SELECT DISTINCT station_id FROM stations) k ON w.station_id = k.station_id
GROUP BY w.station_id, date_trunc('month', w.utc)
"""


# Reference SQL (DuckDB): observed prices with the season sums of every station of their region.
PRICE_WEATHER_ATTACH_SQL = "WITH " + CLEAN_PRICE_ROWS_CTE + ", " + CLEAN_WEATHER_CTE + _SEASON + r"""
, st AS (SELECT station_id,
                min(regexp_replace(replace(region, chr(160), ' '), '^\s+|\s+$', '', 'g')) AS region
         FROM stations GROUP BY station_id),
sr AS (SELECT * FROM st WHERE region IS NOT NULL)
SELECT o.region, o.product, o.type_price, o.ymd, sr.station_id, o.price, si.cum_t, si.cum_r
FROM obs o LEFT JOIN sr ON o.region = sr.region
LEFT JOIN si ON si.station_id = sr.station_id AND si.ymd = o.ymd
"""

# Reference SQL (DuckDB): twelve months of synthetic days per station from day-of-year normals
# scaled by scenario 1's percents (winter Dec-Feb, spring Mar-May, summer Jun-Aug, autumn Sep-Nov).
WEATHER_SCENARIO_FUTURE_SQL = "WITH " + CLEAN_WEATHER_CTE + """
, clim AS (SELECT station_id, dayofyear(ymd) AS doy, avg(t_mean) AS t_norm, avg(r_mean) AS r_norm
           FROM daily GROUP BY station_id, dayofyear(ymd)),
lastd AS (SELECT station_id, max(ymd) + INTERVAL 1 DAY AS s FROM daily GROUP BY station_id),
fut AS (SELECT l.station_id, CAST(g.d AS DATE) AS ymd
        FROM lastd l, LATERAL (SELECT unnest(generate_series(l.s, l.s + INTERVAL 12 MONTH - INTERVAL 1 DAY,
                                                             INTERVAL 1 DAY)) AS d) g),
pct AS (SELECT season, first(t_pct) AS t_pct, first(r_pct) AS r_pct FROM weather_scenarios
        WHERE scenario_id = 1 GROUP BY season),
fs AS (SELECT *, CASE WHEN month(ymd) IN (12, 1, 2) THEN 'winter' WHEN month(ymd) IN (3, 4, 5) THEN 'spring'
                      WHEN month(ymd) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season FROM fut)
SELECT fs.station_id, fs.ymd, c.t_norm * coalesce(p.t_pct, 100) / 100 AS t_mean,
       c.r_norm * coalesce(p.r_pct, 100) / 100 AS r_mean
FROM fs LEFT JOIN clim c ON c.station_id = fs.station_id AND c.doy = dayofyear(fs.ymd)
LEFT JOIN pct p ON p.season = fs.season
"""
