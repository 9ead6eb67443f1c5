"""Tables behind the tree models, against plain Python over the cleaned prices."""
from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from pricecast.operators import cleaning, weather
from pricecast.plans import trees
from pricecast.sources.tables import read_table

S = ["region", "product", "type_price"]


def _first_of_month(days: pd.Series) -> pd.Series:
    return pd.to_datetime(days).dt.to_period("M").dt.to_timestamp()


def _or(value, otherwise: float) -> float:
    return otherwise if value is None or pd.isna(value) else value


@pytest.fixture(scope="module")
def landed(spark, small_dir):
    """Dates of every series that landed with a price or with 0, which stands for none."""
    rows = cleaning.clean_price_rows(read_table(spark, small_dir, "price_obs")).where("price is not null or zero").toPandas()
    rows["day"] = pd.to_datetime(rows["ymd"]).map(pd.Timestamp.toordinal)
    return {k: g.sort_values("day") for k, g in rows.groupby(S)}


@pytest.fixture(scope="module")
def priced(landed):
    """Series with at least 24 prices."""
    return {k: g for k, g in landed.items() if g["price"].notna().sum() >= 24}


def test_cross_validation_scores_every_fold_of_long_series(spark, small_dir, priced):
    scores = trees.tree_cv_score(spark, small_dir).toPandas()
    assert set(scores.groupby(S).groups) == set(priced)
    for _, own in scores.groupby(S):
        assert sorted(own["fold"]) == [2, 3, 4, 5]
        assert np.allclose(own["cv_mape"], own["mape"].mean())


def test_panel_fit_reports_every_series(spark, small_dir, landed):
    fitted = trees.gbt_panel_fit(spark, small_dir)
    found = {(r.region, r["product"], r.type_price): r.rows for r in fitted.collect()}
    spans = {k: g["day"].between(*g.dropna(subset="price")["day"].agg(["min", "max"])) for k, g in landed.items()}
    assert found == {k: inside.sum() for k, inside in spans.items() if landed[k]["price"].count() >= 3}
    assert fitted.where("mape_in_sample is null or mape_in_sample < 0").isEmpty()


def test_reports_dealt_by_day_are_shuffled_once_and_give_the_same_days(spark):
    # made-up reports: one landed again, one landed twice at once, a sensor code, a day without reports
    rows = [("a", "2020-05-01 00:00", 5.0, 1.0, "2020-05-02"), ("a", "2020-05-01 00:00", 7.0, None, "2020-05-03"),
            ("a", "2020-05-01 12:00", 9.0, 2.0, "2020-05-02"), ("a", "2020-05-01 12:00", 11.0, 0.5, "2020-05-02"),
            ("a", "2020-05-03 23:59", 999.9, 3.0, "2020-05-04"), ("b", "2020-05-01 06:00", None, None, "2020-05-02")]
    obs = spark.createDataFrame(rows, "station_id string, utc string, t double, r double, loaded_at string").selectExpr(
        "station_id", "timestamp(utc) as utc", "t", "r", "0D as s", "timestamp(loaded_at) as loaded_at")
    days = weather.daily_weather(cleaning.clean_weather_obs(cleaning.dealt_by_day(obs)))
    got = {(r.station_id, str(r.ymd)): (r.t_mean, r.r_mean, r.reports) for r in days.collect()}
    assert got == {("a", "2020-05-02"): (9.0, 0.5, 2), ("a", "2020-05-03"): (None, None, 0), ("a", "2020-05-04"): (None, 3.0, 1),
                   ("b", "2020-05-02"): (None, None, 1)}
    assert sorted(days.collect()) == sorted(weather.daily_weather(cleaning.clean_weather_obs(obs)).collect())
    plan = days._jdf.queryExecution().sparkPlan().toString() + days._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[-1].count("Exchange hashpartitioning") == 2  # by station and day, then by station for the calendar
