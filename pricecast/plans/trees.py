"""Boosted-tree jobs over all series: feature table, panel fit, CV, recursive and scenario forecasts."""
from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from pricecast.operators.partitioning import spread_groups, stable_order
from pricecast.functions import metrics as M
from pricecast.functions.dates import add_periods
from pricecast.functions.transforms import boxcox
from pricecast.operators import calendar as cal
from pricecast.operators import cleaning, currency, features, panel, weather
from pricecast.operators.boosting import fill_missing, subset_forecasts
from pricecast.operators.panel import TreeSettings
from pricecast.operators.trend import polynomial_trends
from pricecast.plans.analysis import detrended_rows
from pricecast.session import materialize, new_run_dir
from pricecast.sinks.outputs import write_forecast_run
from pricecast.sources.tables import read_table

S = ["region", "product", "type_price"]
DATEIN = date(2011, 1, 1)
PLANNING_DATES = (date(2015, 12, 1), date(2016, 12, 1), date(2017, 12, 1))


@dataclass(frozen=True)
class Sources:
    """What the tree models read: landed prices and rates, and the daily weather of stations with a region."""
    price_obs: DataFrame
    fx_rates: DataFrame
    stations: DataFrame | None = None
    days: DataFrame | None = None


@dataclass(frozen=True)
class Panel:
    """Tables behind the features of every series: its frame, monthly rates, region weather and month profiles."""
    frame: DataFrame
    rates: DataFrame | None
    weather: DataFrame | None
    profile: DataFrame

    def features(self, st: TreeSettings) -> DataFrame:
        return panel.build_features(self.frame, st, self.rates, self.weather, self.profile)

    def forecast(self, model: PipelineModel, st: TreeSettings, steps: int, from_end: bool = False) -> DataFrame:
        return panel.recursive_forecast(model, self.frame, st, self.rates, self.weather, self.profile, steps, from_end)


def region_days(stations: DataFrame, reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stations with a region, and the daily weather of their ``reports`` (one per station and time)."""
    stations = cleaning.clean_stations(stations).where(F.col("region").isNotNull())
    return stations, materialize(weather.daily_weather(reports.join(stations, "station_id", "left_semi")))


def load_sources(spark: SparkSession, data_dir: str, use_weather: bool = True) -> Sources:
    """The landed tables in ``data_dir``; weather observations are reduced to days once."""
    prices, rates = read_table(spark, data_dir, "price_obs"), read_table(spark, data_dir, "fx_rates")
    if not use_weather:
        return Sources(prices, rates)
    return Sources(prices, rates, *region_days(read_table(spark, data_dir, "stations"),
                                               cleaning.clean_weather_obs(cleaning.dealt_by_day(read_table(spark, data_dir, "weather_obs")))))


def known_between(sources: Sources, datein: date, origin: date) -> Sources:
    """``sources`` as they stood on the day ``origin``: nothing dated later, or before ``datein``, is left.

    Days without reports after a station's last known one go too; they only show that it reported again.
    """
    def inside(column: str) -> Column:
        return F.to_date(column).between(F.lit(datein), F.lit(origin))

    days = sources.days
    if days is not None:
        days = days.where(F.date_sub("ymd", 1).between(F.lit(datein), F.lit(origin)))  # a day carries the next one's date
        last = F.max(F.when(F.col("reports") > 0, F.col("ymd"))).over(Window.partitionBy("station_id"))
        days = materialize(days.withColumn("_last", last).where("ymd <= _last").drop("_last"))
    return Sources(sources.price_obs.where(inside("ymd")), sources.fx_rates.where(inside("date_calendar")), sources.stations, days)


def build_panel(frame: DataFrame, sources: Sources, st: TreeSettings, horizon: int = 12, path: DataFrame | None = None,
                percents: DataFrame | None = None) -> Panel:
    """Side tables for the series in ``frame`` up to ``horizon`` months (or weeks) after it.

    Later rates keep the last known one; ``path`` replaces those of its months. After a
    station's last report its weather goes on with day-of-year normals, scaled by the
    season ``percents`` of a scenario.
    """
    frame = materialize(frame)
    rates = None
    if st.use_fx:
        base = currency.monthly_median(sources.fx_rates, every=st.every)
        if path is not None:
            base = currency.override_rates(base, path).select("ymd", "value_val")
        step = F.expr("INTERVAL 1 MONTH" if st.every == "month" else "INTERVAL 7 DAY")
        last = frame.agg(F.min("ymd").alias("first"), F.max("ymd").alias("m")).select(
            F.explode(F.sequence("first", add_periods("m", horizon + 1, st.every), step)).alias("ymd"))
        rates = currency.carry_forward(base, last)
    wtab = None
    if st.use_weather:
        days = sources.days.select("station_id", "ymd", "t_mean", "r_mean")
        until = frame.agg(add_periods(F.max("ymd"), horizon + 1, st.every)).first()[0]
        future = weather.scenario_future(days, weather.doy_climatology(days), percents, 1, until)
        wtab = panel.region_month_weather(sources.stations, weather.season_index(days.unionByName(future)), st.every)
    profile = panel.month_profile_table(frame)
    # Every training, CV and forecast step joins these tables again; cut their
    # lineage once so the weather and rate pipelines are not recomputed per step.
    return Panel(frame, *(None if t is None else materialize(t) for t in (rates, wtab, profile)))


def _inputs(spark, data_dir, st: TreeSettings, scenario_fx: int | None = None,
            scenario_weather: int | None = None, horizon: int = 12, holdout: int = 0) -> Panel:
    """Panel of all landed prices, with a currency path or a weather scenario if asked for."""
    sources = load_sources(spark, data_dir, st.use_weather)
    path = None if scenario_fx is None else currency.scenario_path(read_table(spark, data_dir, "fx_scenarios"), scenario_fx)
    pct = None if scenario_weather is None else weather.season_percents(read_table(spark, data_dir, "weather_scenarios"), scenario_weather)
    return build_panel(panel.history_frame(sources.price_obs, st, holdout=holdout), sources, st, horizon, path, pct)


def cli_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table of the tree forecast run: one row per series month with target and features."""
    st = TreeSettings()
    return _inputs(spark, data_dir, st).features(st).select(*S, "ymd", "target", "price", *panel.feature_columns(st))


def gbt_panel_fit(spark: SparkSession, data_dir: str, sentinel: float = -999.0, depth: int = 6,
                  rounds: int = 10, step: float = 0.3, seed: int = 0) -> DataFrame:
    """One boosted-tree regression over all series on lag 1 and 12 with missing flags and series identity.

    Target: detrended Box-Cox price (quadratic trend). Reports rows and in-sample guarded MAPE per series.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor
    obs = cleaning.observed_prices(read_table(spark, data_dir, "price_obs"))
    lags = features.missing_indicator(features.price_lags(obs, (1, 12)), ["lag_1", "lag_12"], sentinel)
    target = detrended_rows(read_table(spark, data_dir, "price_obs")).select(*S, "ymd", F.col("detrended").alias("target"))
    rows = (lags.join(target, [*S, "ymd"]).where(F.col("target").isNotNull())
            .withColumn("series_id", F.shiftrightunsigned(F.xxhash64(*S), 12).cast("double")))
    cols = ["series_id", "lag_1", "lag_12", "lag_1_missing", "lag_12_missing"]
    rows = rows.select("*", *[F.col(c).cast("double").alias(f"f_{c}") for c in cols])
    data = VectorAssembler(inputCols=[f"f_{c}" for c in cols], outputCol="features").transform(
        stable_order(rows, S, ["ymd"]))
    model = GBTRegressor(labelCol="target", maxDepth=depth, maxIter=rounds, stepSize=step, seed=seed).fit(data)
    pred = model.transform(data)
    return pred.groupBy(*S).agg(F.count(F.lit(1)).alias("rows"),
                                M.mape_guarded("target", "prediction").alias("mape_in_sample"))


def cross_validate(feats: DataFrame, st: TreeSettings, folds: int = 5) -> DataFrame:
    """Expanding-window CV of the panel model: guarded MAPE per series and fold, and their mean ``cv_mape``.

    Series with fewer than ``2 * folds`` targets have no folds.
    """
    rows = materialize(cal.expanding_folds(feats.where(F.col("target").isNotNull()), folds))
    scored = None
    for i in range(2, folds + 1):
        fold = rows.where(F.col("fold") == i)
        train = fold.where(F.col("role") == "train")
        if train.isEmpty():
            continue
        test = panel.fit_panel(train, st).transform(fold.where(F.col("role") == "test"))
        s = test.groupBy(*S).agg(M.mape_guarded("target", "prediction").alias("mape")).withColumn("fold", F.lit(i))
        scored = s if scored is None else scored.unionByName(s)
    if scored is None:
        scored = rows.limit(0).select(*S, F.lit(0.0).alias("mape"), "fold")
    w = Window.partitionBy(*S)
    return scored.select(*S, "fold", "mape", F.avg("mape").over(w).alias("cv_mape"))


def tree_cv_score(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Expanding-window CV of the panel tree model: guarded MAPE per series and fold, and their mean."""
    st = TreeSettings()
    return cross_validate(_inputs(spark, data_dir, st).features(st), st, folds)


def forecast_run(tables: Panel, st: TreeSettings, run_id: str, path: str) -> DataFrame:
    """Train on all rows of ``tables``, forecast every series and write the run.

    ``{path}/forecasts`` gets the forecasts with run id, settings text and run timestamp,
    ``{path}/cv_scores`` the cross-validation error of each series; a run id written again
    replaces its rows. Returns the written forecasts of the run.
    """
    feats = materialize(tables.features(st))
    fc = tables.forecast(panel.fit_panel(feats, st), st, st.nforecast)
    run = fc.select(F.lit(run_id).alias("run_id"), *S, F.col("step").cast("int").alias("ymd_number"),
                    F.col("ymd").alias("ymd_date"), F.col("price").alias("mean"), F.lit(0.0).alias("up"),
                    F.lit(0.0).alias("botton"), F.lit(st.text()).alias("comment_text"), F.lit("gbt").alias("model"))
    write_forecast_run(run.sparkSession, run, f"{path}/forecasts")
    write_forecast_run(run.sparkSession, cross_validate(feats, st).withColumn("run_id", F.lit(run_id)), f"{path}/cv_scores")
    return run.sparkSession.read.schema(run.schema).parquet(f"{path}/forecasts").where(F.col("run_id") == run_id).select(run.columns)


def _forecast(spark, data_dir, st, scenario_fx=None, scenario_weather=None):
    tables = _inputs(spark, data_dir, st, scenario_fx, scenario_weather, st.nforecast)
    return tables.forecast(panel.fit_panel(tables.features(st), st), st, st.nforecast)


def tree_forecast_run(spark: SparkSession, data_dir: str, run_id: str = "tree-run", path: str | None = None) -> DataFrame:
    """Twelve-month recursive forecast of every series with at least 24 observed months, written with its CV error."""
    st = TreeSettings()
    return forecast_run(_inputs(spark, data_dir, st), st, run_id, path or new_run_dir(spark, "tree-run"))


def _forecast_as_of(view: Sources, st: TreeSettings, origin: date) -> Panel:
    return build_panel(panel.history_frame(view.price_obs, st, origin=origin), view, st, st.nforecast)


def _with_actual(fc: DataFrame, price_obs: DataFrame) -> DataFrame:
    actual = cleaning.observed_prices(price_obs).select(*S, "ymd", F.col("price").alias("actual"))
    return fc.join(actual, [*S, "ymd"], "left")


def planning_date_backtest(spark: SparkSession, data_dir: str, planning_dates: Sequence[date] = PLANNING_DATES,
                           datein: date = DATEIN) -> DataFrame:
    """Forecasts of every series as of past planning dates, with the error of each step ahead.

    A model is trained for each date on nothing dated later. Every series with 24 prices
    by then is forecast for the 12 months after the date, however old its last price is.
    """
    st = TreeSettings()
    sources = load_sources(spark, data_dir)
    made = None
    for day in planning_dates:
        tables = _forecast_as_of(known_between(sources, datein, day), st, day)
        if tables.frame.isEmpty():
            continue
        fc = tables.forecast(panel.fit_panel(tables.features(st), st), st, st.nforecast, from_end=True)
        fc = materialize(fc.select(F.lit(day).alias("planning_date"), *S, F.col("step").cast("int").alias("step"), "ymd", F.col("price").alias("mean")))
        made = fc if made is None else made.unionByName(fc)
    if made is None:
        made = spark.createDataFrame([], "planning_date date, region string, product string, type_price string, step int, ymd date, mean double")
    rows = _with_actual(made, sources.price_obs).withColumn("ape", F.abs((F.col("actual") - F.col("mean")) / F.col("actual")) * 100)
    steps = rows.groupBy("planning_date", "step").agg(F.avg("ape").alias("mape_step"))
    return rows.join(steps, ["planning_date", "step"]).select("planning_date", *S, "step", "ymd", "mean", "actual", "ape", "mape_step")


def stored_model_forecast(spark: SparkSession, data_dir: str, trained_to: date = date(2016, 12, 1), known_to: date = date(2017, 12, 1),
                          datein: date = DATEIN, path: str | None = None) -> DataFrame:
    """Forecasts from ``known_to`` by a model stored at ``trained_to``, beside those of a model trained anew.

    The stored model is loaded from ``path`` and not trained again; it reads the data known
    by ``known_to`` only to build features. ``mape`` and ``mape_new`` compare both with the
    prices that followed.
    """
    st = TreeSettings()
    path = path or new_run_dir(spark, "tree-model")
    sources = load_sources(spark, data_dir)
    before = _forecast_as_of(known_between(sources, datein, trained_to), st, trained_to)
    panel.save_model(panel.fit_panel(before.features(st), st), st, path)

    tables = _forecast_as_of(known_between(sources, datein, known_to), st, known_to)
    stored, settings = panel.load_model(spark, path)
    fresh = panel.fit_panel(tables.features(st), st)
    old, new = (materialize(tables.forecast(m, s, s.nforecast, from_end=True).select(*S, F.col("step").cast("int").alias("step"), "ymd", F.col("price").alias(name)))
                for m, s, name in ((stored, settings, "mean"), (fresh, st, "mean_new")))
    rows = _with_actual(old.join(new, [*S, "step", "ymd"]), sources.price_obs)
    whole = Window.partitionBy(*S)  # twelve rows
    errors = [(F.avg(F.abs((F.col("actual") - F.col(mean)) / F.col("actual"))).over(whole) * 100).alias(name)
              for mean, name in (("mean", "mape"), ("mean_new", "mape_new"))]
    return rows.select(*S, "step", "ymd", "mean", "mean_new", "actual", *errors)


def fx_scenario_forecast(spark: SparkSession, data_dir: str, scenario_id: int = 1) -> DataFrame:
    """Recursive tree forecast with monthly rates from a user currency path."""
    fc = _forecast(spark, data_dir, TreeSettings(), scenario_fx=scenario_id)
    return fc.select(F.lit(scenario_id).cast("bigint").alias("scenario_id"), *S,
                     F.col("step").cast("int").alias("ymd_number"), F.col("ymd").alias("ymd_date"),
                     F.col("price").alias("mean"))


def weather_scenario_forecast(spark: SparkSession, data_dir: str, scenario_id: int = 1) -> DataFrame:
    """Recursive tree forecast with future weather from day-of-year normals scaled by a scenario."""
    fc = _forecast(spark, data_dir, TreeSettings(), scenario_weather=scenario_id)
    return fc.select(F.lit(scenario_id).cast("bigint").alias("scenario_id"), *S,
                     F.col("step").cast("int").alias("ymd_number"), F.col("ymd").alias("ymd_date"),
                     F.col("price").alias("mean"))


def fx_variant_compare(spark: SparkSession, data_dir: str, h: int = 12) -> DataFrame:
    """Hold-out MAPE of recursive tree forecasts with and without currency features.

    Both variants use price and rate inputs only (no weather), so the rate
    columns are the only difference between them. Trends, month profiles and
    models come from the months before the hold-out; rates of the hold-out are
    taken as known. A series whose price is missing right before the hold-out is
    forecast from its last priced month on and scored on the hold-out only.
    """
    spine = cal.monthly_spine(cleaning.observed_prices(read_table(spark, data_dir, "price_obs")))
    actual = materialize(cal.holdout_split(spine, h).where("segment = 'test'").select(*S, "ymd", F.col("price").alias("actual")))
    out = None
    for variant, use_fx in (("with_fx", True), ("without_fx", False)):
        st = TreeSettings(use_fx=use_fx, use_weather=False)
        tables = _inputs(spark, data_dir, st, horizon=h, holdout=h)
        model = panel.fit_panel(tables.features(st), st)
        ends = (actual.groupBy(*S).agg(F.max("ymd").alias("end"))
                .join(tables.frame.where("price is not null").groupBy(*S).agg(F.max("ymd").alias("last")), S))
        steps = ends.agg(F.max(F.months_between("end", "last")).cast("int")).first()[0] or h
        fc = tables.forecast(model, st, steps)
        j = fc.join(actual, [*S, "ymd"])
        s = j.groupBy(*S).agg(M.mape("actual", "price").alias("mape"),
                              F.count(F.lit(1)).cast("int").alias("months")).withColumn("variant", F.lit(variant))
        out = s if out is None else out.unionByName(s)
    return out.select(*S, "variant", "mape", "months")


# Settings grid of the per-series search: lags 1..lag-1, rate lags 1..lag_v-1, seasonal lag (0 = off),
# rolling window of prices and of rates (0 = off).
SETTING_GRID_FX = {"lag": [3, 5, 7, 9], "lag_v": [0, 1, 2, 3], "lag_s": [0, 12], "AvPr": [2, 4, 6],
                   "AvPrVal": [0, 2, 4]}
SETTING_GRID_NO_FX = {"lag": [3, 5, 7, 9], "lag_s": [0, 12], "AvPr": [2, 4, 6]}


def _detrended_by_training(frame: DataFrame, st: TreeSettings, h: int) -> DataFrame:
    """``frame`` with targets that leave out a trend fitted on all but the last ``h`` targets of each series."""
    newest = Window.partitionBy(*S).orderBy(F.desc("ymd"))
    rows = frame.withColumns({"_y": boxcox("price", st.lmbda), "_from_end": F.count("target").over(newest)})
    rows = polynomial_trends(rows, "_y", st.trend, F.col("_y").isNotNull() & (F.col("_from_end") > h))
    target = F.when(F.col("_y").isNotNull(), F.col("_y") - F.col(f"trend_{st.trend}")).otherwise(F.col("target"))
    return rows.withColumn("target", target).select(frame.columns)


def feature_setting_search(spark: SparkSession, data_dir: str, h: int = 12, depth: int = 7,
                           rounds: int = 10, eta: float = 0.3) -> DataFrame:
    """Best lag / rate-lag / seasonal-lag / rolling-window setting per series, with and without rates.

    A superset feature table is built once in Spark; each series then tries
    every setting as a column subset, trains on all but its last ``h``
    observed rows and scores guarded MAPE of the detrended target on them.
    The trend comes from the training rows too.
    """
    price_obs = read_table(spark, data_dir, "price_obs")
    st = TreeSettings(trend=2)
    frame = _detrended_by_training(panel.history_frame(price_obs, st, min_months=0), st, h)
    rates = currency.monthly_median(read_table(spark, data_dir, "fx_rates"))
    # one USD rate per calendar month: bounded by the span of the calendar, not by the data volume
    f = frame.join(F.broadcast(rates.select("ymd", F.col("value_val").alias("ValueVal"))), "ymd", "left")
    w = Window.partitionBy(*S).orderBy("ymd")
    obs_price = F.when(F.col("target").isNotNull(), F.col("price"))
    exprs = [F.lag("target", i).over(w).alias(f"lag_{i}") for i in range(1, 9)]
    exprs += [F.lag("target", 12).over(w).alias("lag_s12")]
    exprs += [F.lag("ValueVal", i).over(w).alias(f"lagV_{i}") for i in range(1, 3)]
    for win in sorted(set(SETTING_GRID_FX["AvPr"])):
        fr = w.rowsBetween(-(win + 1), -2)
        exprs += [F.avg(obs_price).over(fr).alias(f"mean_p{win}"),
                  F.percentile(obs_price, F.lit(0.5)).over(fr).alias(f"median_p{win}")]
    for win in [v for v in sorted(set(SETTING_GRID_FX["AvPrVal"])) if v]:
        fr = w.rowsBetween(-(win + 1), -2)
        exprs += [F.avg("ValueVal").over(fr).alias(f"mean_v{win}"),
                  F.percentile("ValueVal", F.lit(0.5)).over(fr).alias(f"median_v{win}")]
    table = f.select(*S, "ymd", "target", "ValueVal", *exprs).where(F.col("target").isNotNull())
    settings = ([("with_fx", dict(zip(SETTING_GRID_FX, v))) for v in itertools.product(*SETTING_GRID_FX.values())]
                + [("without_fx", dict(zip(SETTING_GRID_NO_FX, v), lag_v=0, AvPrVal=0))
                   for v in itertools.product(*SETTING_GRID_NO_FX.values())])

    def columns(variant, s):
        cols = [f"lag_{i}" for i in range(1, s["lag"])]
        cols += [f"lagV_{i}" for i in range(1, s["lag_v"])]
        if s["lag_s"]:
            cols.append("lag_s12")
        cols += [f"mean_p{s['AvPr']}", f"median_p{s['AvPr']}"]
        if variant == "with_fx":
            cols.append("ValueVal")
            if s["AvPrVal"]:
                cols += [f"mean_v{s['AvPrVal']}", f"median_v{s['AvPrVal']}"]
        return cols

    choice = ["lag", "lag_v", "lag_s", "AvPr", "AvPrVal"]
    out_cols = [*S, "variant", *choice, "mape", "settings_tried"]
    used = [columns(*setting) for setting in settings]
    names = [c for c in table.columns if any(c in cols for cols in used)]
    used = [tuple(map(names.index, cols)) for cols in used]
    subsets = sorted(set(used), key=len)  # settings that come to the same columns share a fit

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ymd")
        if len(pdf) <= h + 2:
            return pd.DataFrame(columns=out_cols)
        X, y = fill_missing(pdf[names].to_numpy(float)), pdf["target"].to_numpy(float)
        error = {}
        for at in range(0, len(subsets), 40):  # so few at a time that their arrays stay in the cache
            part = subsets[at:at + 40]
            for subset, p in zip(part, subset_forecasts(X[:-h], y[:-h], X[-h:], part, depth, rounds, eta)):
                error[subset] = float(np.mean(np.abs((y[-h:] - p) / (y[-h:] + 0.01))) * 100.0)
        found = []
        for variant in ("with_fx", "without_fx"):
            tried = [(error[subset], i) for i, subset in enumerate(used) if settings[i][0] == variant]
            mape, i = min(tried)
            found.append((*pdf[S].iloc[0], variant, *[settings[i][1][c] for c in choice], mape, len(tried)))
        return pd.DataFrame(found, columns=out_cols)

    return spread_groups(table, S).groupBy(*S).applyInPandas(
        search, "region string, product string, type_price string, variant string, lag int, lag_v int, lag_s int, "
                "AvPr int, AvPrVal int, mape double, settings_tried int")
