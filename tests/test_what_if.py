"""Forecasts under scenarios: paths and percents that change nothing, independence of scenarios, and rates by hand."""
from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pricecast.plans import planning, what_if
from tests.compare import assert_same_rows

FX = "scenario_id bigint, ymd timestamp, value_val double"
WEATHER = "scenario_id bigint, season string, t_pct double, r_pct double"
FIRST, LAST = dt.date(2011, 1, 1), dt.date(2020, 12, 1)


def test_rates_of_a_path(spark):
    known = spark.createDataFrame([(dt.date(2020, m, 1), float(m)) for m in (1, 2, 3)], "ymd date, value_val double")
    path = [(5, dt.datetime(2020, 2, 1), 20.0), (5, dt.datetime(2020, 2, 9), 30.0), (5, dt.datetime(2020, 5, 1), 50.0)]
    got = what_if.rates_by_case(known, spark.createDataFrame(path, FX), dt.date(2020, 1, 1), dt.date(2020, 6, 1)).collect()
    assert [r.value_val for r in sorted(got) if r.fx_case == "5"] == [1, 25, 3, 3, 50, 50]
    assert [r.value_val for r in sorted(got) if r.fx_case == "known"] == [1, 2, 3, 3, 3, 3]
    assert len(got) == 12
    assert what_if.rates_by_case(known, spark.createDataFrame([], FX), FIRST, LAST).select("fx_case").distinct().count() == 1


def test_silent_scenarios_give_the_base_and_others_change_no_row(spark, small_dir, monkeypatch, tmp_path):
    newest = planning.panel_rates(spark, small_dir, FIRST, LAST).orderBy(F.desc("ymd")).first()
    as_known = [(1, dt.datetime(y, m, 1), newest.value_val) for y in (2021, 2022) for m in range(1, 13)]
    dearer = [(2, ymd, 2 * rate) for _, ymd, rate in as_known]
    scenarios = {"fx_scenarios": spark.createDataFrame(as_known, FX),
                 "weather_scenarios": spark.createDataFrame([(8, "summer", 100.0, 100.0)], WEATHER)}
    read = what_if.read_table
    monkeypatch.setattr(what_if, "read_table", lambda spark, data_dir, name: scenarios.get(name) or read(spark, data_dir, name))
    alone = what_if.what_if_matrix(spark, small_dir, run_id="a", path=str(tmp_path)).toPandas()
    assert len(alone) > 0 and (alone["mean"] == alone["base"]).all() and (alone["mean"] > 0).all()

    scenarios["fx_scenarios"] = spark.createDataFrame(as_known + dearer, FX)
    scenarios["weather_scenarios"] = spark.createDataFrame([(8, "summer", 100.0, 100.0), (9, "summer", 300.0, 10.0), (9, "spring", 300.0, 10.0)], WEATHER)
    both = what_if.what_if_matrix(spark, small_dir, run_id="b", path=str(tmp_path)).toPandas()
    assert len(both) == 4 * len(alone)
    assert_same_rows(both[(both["fx_id"] == 1) & (both["weather_id"] == 8)], alone)
    assert (both.loc[both["fx_id"] == 2, "change"] != 0).any()
    written = spark.read.parquet(str(tmp_path)).where("date_predict is not null and comment_text like '%weeks:4%'")
    assert {r.run_id: r["count"] for r in written.groupBy("run_id").count().collect()} == {"a": len(alone), "b": len(both)}


def test_days_are_dealt_by_station_before_they_multiply(spark):
    from pricecast.operators import weather
    days = spark.range(400).selectExpr("concat('s', id % 3) AS station_id", "date_add(DATE'2019-01-01', int(id div 3)) AS ymd",
                                       "double(id) AS t_mean", "1.0D AS r_mean")
    percents = spark.createDataFrame([(case, season, 100.0, 50.0) for case in "ab" for season in ("winter", "spring", "summer", "autumn")],
                                     "weather_case string, season string, t_pct double, r_pct double")
    daily = weather.weather_by_case(days, days.withColumn("ymd", F.add_months("ymd", 12)), percents)
    lagged = weather.with_weekly_lags(weather.season_index(daily, ["weather_case"]), 2, ["weather_case"])
    plan = lagged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "hashpartitioning(station_id" in plan
    assert lagged.count() == 1600
