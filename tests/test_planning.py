"""Planning jobs: complete panels, weekly forecasts, back-tests from past dates, stored models and the best model."""
from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from pricecast.plans import ingest, model_choice, planning, trees
from tests.compare import assert_same_rows

S = ["region", "product", "type_price"]


def _month(day: dt.date) -> int:
    return day.year * 12 + day.month


def test_panel_fills_every_month_of_the_period(spark, odd_dir):
    first, last = dt.date(2012, 3, 1), dt.date(2020, 12, 1)
    got = planning.planning_panel(spark, odd_dir, first, last).toPandas().sort_values([*S, "ymd"])
    prices = ingest.union_price_sources(spark, odd_dir).where("price > 0").toPandas()
    prices["month"] = prices["ymd"].map(_month)
    prices = prices[prices["month"].between(_month(first), _month(last))].sort_values("ymd").drop_duplicates([*S, "month"])
    months = np.arange(_month(first), _month(last) + 1)
    assert got[S].drop_duplicates().shape[0] == prices[S].drop_duplicates().shape[0]
    assert set(got["filled"]) == {"no", "between", "before", "after"}
    wanted = prices.groupby(S)
    for key, own in got.groupby(S):
        known = wanted.get_group(key)
        assert own["ymd"].map(_month).tolist() == months.tolist()
        assert np.allclose(own["price"], np.interp(months, known["month"], known["price"]))
        assert (own["filled"] == "no").tolist() == np.isin(months, known["month"]).tolist()

    rates = ingest.ingest_fx_docs(spark, odd_dir).where("char_code = 'USD' and value_val is not null").toPandas()
    rates["month"] = rates["date_calendar"].map(_month)
    medians = rates[rates["month"].between(months[0], months[-1])].groupby("month")["value_val"].median()
    for ymd, rate in got[["ymd", "rate"]].drop_duplicates().itertuples(index=False):
        later = medians[(medians.index >= _month(ymd) - 1) & (medians.index < months[-1])]
        assert rate == pytest.approx(later.iloc[0] if len(later) else medians[medians.index < months[-1]].iloc[-1])


def test_weekly_forecasts_follow_each_series(spark, small_dir, tmp_path):
    quotes = planning.weekly_quotes(spark, small_dir).toPandas()
    rows = planning.weekly_quote_forecast(spark, small_dir, "w1", str(tmp_path / "run")).toPandas()
    counts = quotes.groupby(["region", "product"]).agg(last=("ymd", "max"), n=("ymd", "size"))
    assert all(d.weekday() == 0 for d in quotes["ymd"])
    assert len(rows) == 12 * (counts["n"] >= 2).sum() > 0
    assert (np.isfinite(rows["mean"]) & (rows["mean"] > 0)).all()
    for r in rows.itertuples():
        assert r.last_week == counts.loc[(r.region, r.product), "last"]
        assert r.ymd_date == r.last_week + dt.timedelta(days=7 * r.ymd_number)
    stored = spark.read.parquet(str(tmp_path / "run/forecasts"))
    assert stored.where("run_id = 'w1' and date_predict is not null and comment_text like '%every:week%'").count() == len(rows)
    scores = spark.read.parquet(str(tmp_path / "run/cv_scores")).toPandas()
    assert set(scores["fold"]) == {2, 3, 4, 5} and (scores["cv_mape"] > 0).all()


def test_later_rows_change_no_forecast_from_a_past_date(spark, small_dir, monkeypatch):
    day = dt.date(2016, 5, 1)
    before = trees.planning_date_backtest(spark, small_dir, [day]).drop("actual", "ape", "mape_step").toPandas()
    assert len(before) > 0 and (before["mean"] > 0).all()
    assert set(before["ymd"]) == {dt.date(2016 + (m > 12), (m - 1) % 12 + 1, 1) for m in range(6, 18)}
    read = trees.read_table

    def changed(spark, data_dir, name):
        rows = read(spark, data_dir, name)
        time, value = {"price_obs": ("ymd", "price"), "fx_rates": ("date_calendar", "value_val"), "weather_obs": ("utc", "t")}.get(name, (None, None))
        if time is None:
            return rows
        rows = rows.where((F.to_date(time) <= F.lit(day)) | (F.dayofmonth(time) != 7))  # some later rows are gone, others differ
        return rows.withColumn(value, F.when(F.to_date(time) > F.lit(day), F.lit(3.0)).otherwise(F.col(value)))

    monkeypatch.setattr(trees, "read_table", changed)
    after = trees.planning_date_backtest(spark, small_dir, [day]).drop("actual", "ape", "mape_step").toPandas()
    assert_same_rows(after, before)


def test_stored_model_equals_a_fresh_one_on_the_same_data(spark, small_dir):
    day = dt.date(2016, 12, 1)
    rows = trees.stored_model_forecast(spark, small_dir, day, day).toPandas()
    assert len(rows) > 0 and (rows["mean"] == rows["mean_new"]).all()
    scored = rows.dropna(subset=["actual"])
    want = (abs(scored["actual"] - scored["mean"]) / scored["actual"]).groupby([scored[c] for c in S]).mean() * 100
    assert np.allclose(scored.groupby(S)["mape"].first(), want)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_best_model_is_never_worse_than_last_year(spark, folder, request, tmp_path):
    data_dir = request.getfixturevalue(folder)
    rows = model_choice.best_model_forecast(spark, data_dir, "r", str(tmp_path)).toPandas()
    prices = planning.monthly_quotes(ingest.union_price_sources(spark, data_dir)).toPandas()
    span = prices.groupby(S)["ymd"].agg(["min", "max"])
    long = span[span["max"].map(_month) - span["min"].map(_month) >= 12]
    assert len(rows) == 12 * len(long)
    assert (rows["mape"] <= rows["mape_naive"]).all() and (rows["mean"] > 0).all() and np.isfinite(rows["mean"]).all()
    for r in rows.itertuples():
        assert _month(r.ymd) == _month(long.loc[(r.region, r.product, r.type_price), "max"]) + r.step
    errors = spark.read.parquet(str(tmp_path / "errors")).toPandas()
    least = errors[errors["usable"]].groupby(S)["mape"].min()
    assert np.allclose(rows.groupby(S)["mape"].first(), least.loc[rows.groupby(S)["mape"].first().index])
    # the naive error by hand: the last twelve interpolated months against those a year before
    series = prices[(prices[S] == errors[S].iloc[0]).all(axis=1)].sort_values("ymd")
    months = np.arange(_month(series["ymd"].iloc[0]), _month(series["ymd"].iloc[-1]) + 1)
    p = np.interp(months, series["ymd"].map(_month), series["price"])
    ahead = np.arange(max(len(p) - 12, 12), len(p))
    naive = errors[(errors[S] == errors[S].iloc[0]).all(axis=1) & (errors["model"] == "seasonal_naive")]["mape"].iloc[0]
    assert naive == pytest.approx(np.mean(np.abs(p[ahead] - p[ahead - 12]) / p[ahead]) * 100)
