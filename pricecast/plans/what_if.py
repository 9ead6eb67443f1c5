"""Forecasts under every pair of currency path and weather scenario, beside the forecast without one."""
from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pricecast.operators import currency, panel, weather
from pricecast.operators.panel import TreeSettings
from pricecast.plans.histories import all_reports
from pricecast.plans.planning import panel_months, panel_prices, panel_rates
from pricecast.plans.trees import region_days
from pricecast.session import materialize, new_run_dir
from pricecast.sinks.outputs import write_forecast_run
from pricecast.sources.tables import read_table

S = ["region", "product", "type_price"]
KNOWN = "known"  # the case without a scenario; all others are named after their scenario


def _cases(scenarios: DataFrame, name: str) -> DataFrame:
    """The cases of a scenario table, ``KNOWN`` among them."""
    known = scenarios.sparkSession.range(1).select(F.lit(KNOWN).alias(name))
    return known.unionByName(scenarios.select(F.col("scenario_id").cast("string").alias(name)).distinct())


def rates_by_case(known: DataFrame, fx_scenarios: DataFrame, first: date, last: date) -> DataFrame:
    """A monthly rate for each ``fx_case`` from ``first`` to ``last``: that of its path, else the known one, else the latest before."""
    path = (fx_scenarios.groupBy(F.col("scenario_id").cast("string").alias("fx_case"), F.to_date(F.trunc("ymd", "month")).alias("ymd"))
            .agg(F.avg("value_val").alias("given")))
    months = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH")))
    calendar = _cases(fx_scenarios, "fx_case").withColumn("ymd", months)
    own = F.coalesce("given", "value_val")
    before = Window.partitionBy("fx_case").orderBy("ymd").rowsBetween(Window.unboundedPreceding, 0)
    return (calendar.join(known, "ymd", "left").join(path, ["fx_case", "ymd"], "left")
            .select("fx_case", "ymd", F.last(own, ignorenulls=True).over(before).alias("value_val")))


def percents_by_case(weather_scenarios: DataFrame) -> DataFrame:
    """The percents of each ``weather_case`` in all four seasons; 100 where a scenario is silent."""
    given = (weather_scenarios.groupBy(F.col("scenario_id").cast("string").alias("weather_case"), "season")
             .agg(F.max("t_pct").alias("t_pct"), F.max("r_pct").alias("r_pct")))
    seasons = F.explode(F.array(*[F.lit(s) for s in ("winter", "spring", "summer", "autumn")]))
    return (_cases(weather_scenarios, "weather_case").withColumn("season", seasons).join(given, ["weather_case", "season"], "left")
            .fillna(100.0, ["t_pct", "r_pct"]))


def what_if_matrix(spark: SparkSession, data_dir: str, first: date = date(2011, 1, 1), last: date = date(2020, 12, 1),
                   run_id: str = "what-if", path: str | None = None) -> DataFrame:
    """Twelve-month forecasts of every series under each pair of currency path and weather scenario.

    One model is trained on the planning panel from ``first`` to ``last``, with the week
    number and weekly weather lags among its features; series need 24 priced months.
    ``base`` is the forecast with known rates, the last one kept, and day-of-year normals
    after each station's last day. ``mean`` takes the rates of the path in its months and
    normals scaled by the weather scenario, and ``change`` is its distance from ``base`` in
    percent. All pairs are forecast side by side in one pass. The run is written to ``path``
    with run id, settings text and run timestamp, and read back.
    """
    st = TreeSettings(weeks=4)
    whole = Window.partitionBy(*S)
    priced = (panel_prices(spark, data_dir, first, last).where("filled in ('no', 'between')")
              .withColumn("_n", F.count(F.when(F.col("filled") == "no", 1)).over(whole)).where("_n >= 24"))
    frame = materialize(panel.series_frame(priced.select(*S, "ymd", "price", F.lit(False).alias("zero")), st, min_months=0))
    profile = materialize(panel.month_profile_table(frame))
    start, end = frame.groupBy(*S).agg(F.max("ymd").alias("last")).agg(F.min("last"), F.add_months(F.max("last"), st.nforecast + 1)).first()

    quoted = materialize(panel_rates(spark, data_dir, first, last))
    filled = materialize(currency.fill_both_ways(quoted, panel_months(spark, first, last)))
    stations, days = region_days(read_table(spark, data_dir, "stations"), all_reports(spark, data_dir))
    sums = materialize(panel.region_weekly_weather(stations, weather.season_index(days), st))
    model = panel.fit_panel(panel.build_features(frame, st, filled, sums, profile), st)

    # months after the last quoted one are left to each path
    known = filled.where(F.col("ymd") <= F.lit(quoted.agg(F.max("ymd")).first()[0]))
    known = known.unionByName(quoted.select("ymd", "value_val").where(F.col("ymd") > F.lit(last)))
    rates = materialize(rates_by_case(known, read_table(spark, data_dir, "fx_scenarios"), first, end))
    normals = weather.scenario_future(days, weather.doy_climatology(days), until=end)
    needed = F.col("ymd") >= F.lit(date(start.year - 1, 1, 1))  # whole years, as sums and lags reach back
    percents = materialize(percents_by_case(read_table(spark, data_dir, "weather_scenarios")))
    daily = weather.weather_by_case(days.where(needed), normals.where(needed), percents)
    by_case = materialize(panel.region_weekly_weather(stations, weather.season_index(daily, ["weather_case"]), st))

    pairs = (rates.select("fx_case", "ymd").join(percents.where("season = 'winter'").select("weather_case"),
                                                 (F.col("fx_case") == KNOWN) == (F.col("weather_case") == KNOWN)))
    made = materialize(panel.recursive_forecast(model, frame, st, rates, by_case, profile, st.nforecast, cases=pairs))
    base = made.where(F.col("fx_case") == KNOWN).select(*S, "step", F.col("price").alias("base"))
    rows = made.where(F.col("fx_case") != KNOWN).join(base, [*S, "step"]).select(
        F.col("fx_case").cast("bigint").alias("fx_id"), F.col("weather_case").cast("bigint").alias("weather_id"), *S,
        F.col("step").cast("int").alias("step"), "ymd", "base", F.col("price").alias("mean"), ((F.col("price") / F.col("base") - 1) * 100).alias("change"))
    run = rows.select(F.lit(run_id).alias("run_id"), "*", F.lit(st.text()).alias("comment_text"))
    path = path or new_run_dir(spark, "what-if")
    write_forecast_run(spark, run, path)
    return spark.read.schema(run.schema).parquet(path).where(F.col("run_id") == run_id).select(rows.columns)
