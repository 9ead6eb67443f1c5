"""Choice of the best forecast model for each series, and its forecasts."""
from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pricecast.functions.transforms import boxcox
from pricecast.operators import calendar as cal
from pricecast.operators import currency, features, panel
from pricecast.operators import sarima as sar
from pricecast.operators.boosting import SeriesBooster, fill_missing
from pricecast.operators.linear import fit_predict
from pricecast.operators.panel import TreeSettings
from pricecast.operators.partitioning import spread_groups
from pricecast.plans.analysis import ORDER_COLS, stored_orders
from pricecast.plans.ingest import ingest_fx_docs, union_price_sources
from pricecast.plans.planning import monthly_quotes
from pricecast.plans.sarima import backtest
from pricecast.plans.series_models import YEARLY, residual_forecast
from pricecast.plans.trees import Sources, build_panel
from pricecast.session import materialize, new_run_dir
from pricecast.sinks.outputs import write_forecast_run
from pricecast.sources.tables import read_table

S = ["region", "product", "type_price"]
MODELS = ["seasonal_naive", "sarima", "sarimax", "hybrid", "tree", "direct_tree", "linear"]
SCHEMA = "region string, product string, type_price string, model string, step int, forecast double"
H = 12


def first_orders(sarima_orders: DataFrame) -> DataFrame:
    """One stored order per region and product: aic before bic before hqic, then the smallest run id."""
    rank = F.when(F.col("criterion") == "aic", 0).when(F.col("criterion") == "bic", 1).otherwise(2)
    g = stored_orders(sarima_orders).groupBy("region", "product").agg(F.min_by(F.struct(*ORDER_COLS, "lmbda"), F.struct(rank, "run_id")).alias("o"))
    return g.select("region", "product", "o.*")


def _with_future(known: DataFrame) -> DataFrame:
    """``known`` months of every series with ``step`` 0, and the next ``H`` with steps 1 to ``H`` and no price."""
    ahead = (known.groupBy(*S).agg(F.max("ymd").alias("last")).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(H))))
             .select(*S, F.add_months("last", F.col("step")).alias("ymd"), F.lit(None).cast("double").alias("price"), "step"))
    return known.select(*S, "ymd", "price", F.lit(0).alias("step")).unionByName(ahead)


def _seasonal_naive(rows: DataFrame) -> DataFrame:
    year_ago = F.lag("price", H).over(cal.series_window())
    return rows.select(*S, F.lit("seasonal_naive").alias("model"), "step", year_ago.alias("forecast")).where("step > 0")


def _direct_models(known: DataFrame, rows: DataFrame, lmbda: float = 0.25) -> DataFrame:
    """Boosted trees and a least-squares fit per series on features that are known a year ahead."""
    tree_cols, line_cols = [f"y_{k}" for k in range(12, 24)], [*[f"lag_{k}" for k in (12, 13, 14)], *YEARLY]
    rows = features.add_lags(rows.withColumn("y", boxcox("price", lmbda)), "y", range(12, 24), prefix="y_")
    rows = features.add_lags(rows, "price", (12, 13, 14))
    years = features.yearly_stats(known, 0).withColumn("length", F.col("length").cast("double"))
    rows = rows.withColumn("year", F.year("ymd")).join(years, [*S, "year"], "left")

    def fit(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("ymd")
        past, ahead = own[own["step"] == 0], own[own["step"] > 0]
        trees = SeriesBooster(7, 10, 0.3).fit(fill_missing(past[tree_cols].to_numpy(float)), past["y"].to_numpy(float))
        found = {"direct_tree": sar.inv_boxcox_np(trees.predict(fill_missing(ahead[tree_cols].to_numpy(float))), lmbda, floor=0.0)}
        cols = [c for c in line_cols if own[c].notna().any()]
        usable = past.dropna(subset=cols)
        if len(usable):
            found["linear"] = fit_predict(usable[cols].to_numpy(float), usable["price"].to_numpy(float), ahead[cols].to_numpy(float))
        key = {c: own[c].iloc[0] for c in S}
        return pd.concat([pd.DataFrame({**key, "model": m, "step": ahead["step"], "forecast": f}) for m, f in found.items()])

    rows = rows.select(*S, "ymd", "step", "price", "y", *tree_cols, *line_cols)
    return spread_groups(rows, S).groupBy(*S).applyInPandas(fit, SCHEMA)


def _stored_order_models(rows: DataFrame, orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Seasonal ARIMA of the stored order, plain, with the currency rate, and with trees on its residuals.

    Rates after the first forecast month, which its own month before decides, keep that value.
    """
    rated = rows.join(F.broadcast(rates.select("ymd", "value_val")), "ymd", "left")  # one row per month
    rate = F.when(F.col("step") <= 1, F.col("value_val"))
    arrays = rated.groupBy(*S).agg(F.sort_array(F.collect_list(F.struct("ymd", "price", rate.alias("rate")))).alias("r"))
    series = arrays.select(*S, F.col("r.price").alias("prices"), F.col("r.rate").alias("rates")).join(orders, ["region", "product"])

    def fit(rec: dict) -> list[dict]:
        exog = sar.fill_rates(rec["rates"])
        prices, plain, known = backtest(rec, H)
        found = {"sarima": plain[known:]}
        if exog is not None:
            _, rated, _ = backtest(rec, H, exog[:, None])
            found["sarimax"] = rated[known:]
            if np.isfinite(rated[known:]).all():
                found["hybrid"] = rated[known:] + residual_forecast(prices, rated, known)
        key = {c: rec[c] for c in S}
        return [{**key, "model": m, "step": k + 1, "forecast": float(v)} for m, f in found.items() for k, v in enumerate(f)]

    return sar.map_rows(series, fit, SCHEMA)


def _panel_trees(known: DataFrame) -> DataFrame:
    """One boosted-tree model over all series on their own past; it reads no rates or weather, so none dated later."""
    st = TreeSettings(use_fx=False, use_weather=False)
    tables = build_panel(panel.series_frame(known.withColumn("zero", F.lit(False)), st, min_months=2), Sources(known, known), st)
    if tables.frame.isEmpty():
        return known.sparkSession.createDataFrame([], SCHEMA)
    fc = tables.forecast(panel.fit_panel(tables.features(st), st), st, H)
    return fc.select(*S, F.lit("tree").alias("model"), F.col("step").cast("int").alias("step"), F.col("price").alias("forecast"))


def all_forecasts(known: DataFrame, orders: DataFrame, rates: DataFrame) -> DataFrame:
    """The next ``H`` months of every gap-free monthly series by every model: series, ``model``, ``step``, ``forecast``."""
    rows = _with_future(known)
    return materialize(_seasonal_naive(rows).unionByName(_direct_models(known, rows)).unionByName(_stored_order_models(rows, orders, rates))
                       .unionByName(_panel_trees(known)))


def best_model_forecast(spark: SparkSession, data_dir: str, run_id: str = "best-model", path: str | None = None) -> DataFrame:
    """Forecasts of every series for its next twelve months by the model that did best on its last twelve.

    All price sources count. Every model forecasts the last twelve months from those before;
    its error is taken over the months that have a price a year earlier, so that the same
    months judge the seasonal-naive model. A model with a forecast that is missing or not
    above 0, then or in its refit, drops out. On a tie the earlier in ``MODELS`` wins.
    ``{path}/errors`` gets the error of every model, ``{path}/forecasts`` the forecasts.
    """
    months = cal.monthly_spine(monthly_quotes(union_price_sources(spark, data_dir)))
    last = F.max("ymd").over(Window.partitionBy(*S))
    months = months.select(*S, "ymd", "price", last.alias("last"), F.min("ymd").over(Window.partitionBy(*S)).alias("first"))
    months = materialize(months.where(F.col("first") <= F.add_months("last", -H)))
    orders = first_orders(read_table(spark, data_dir, "sarima_orders"))
    rates = materialize(currency.monthly_median(ingest_fx_docs(spark, data_dir)))

    cut = F.add_months("last", -H)
    tried = all_forecasts(months.where(F.col("ymd") <= cut), orders, rates)
    final = all_forecasts(months, orders, rates)
    tested = months.where(F.col("ymd") > cut).select(*S, F.months_between("ymd", cut).cast("int").alias("step"), F.col("price").alias("actual"),
                                                     (F.add_months("ymd", -H) >= F.col("first")).alias("scored"))
    good = F.col("forecast").isNotNull() & ~F.isnan("forecast") & (F.col("forecast") > 0) & (F.col("forecast") < float("inf"))
    naive = F.col("model") == "seasonal_naive"
    errors = tried.join(tested, [*S, "step"]).groupBy(*S, "model").agg(
        (F.avg(F.when(F.col("scored"), F.abs((F.col("actual") - F.col("forecast")) / F.col("actual")))) * 100).alias("mape"),
        F.bool_and(good | (naive & ~F.col("scored"))).alias("usable"))
    errors = materialize(errors.join(final.groupBy(*S, "model").agg(F.bool_and(good).alias("refits")), [*S, "model"])
                         .select(*S, "model", "mape", (F.col("usable") & F.col("refits")).alias("usable")))

    place = F.array_position(F.array(*map(F.lit, MODELS)), F.col("model"))
    best = errors.groupBy(*S).agg(F.min_by(F.struct("model", "mape"), F.when(F.col("usable"), F.struct("mape", place))).alias("w"),
                                  F.max(F.when(naive, F.col("mape"))).alias("mape_naive"))
    chosen = final.join(best.select(*S, "w.model", "w.mape", "mape_naive"), [*S, "model"]).join(months.select(*S, "last").distinct(), S)
    rows = chosen.select(*S, "step", F.add_months("last", F.col("step")).alias("ymd"), "model", F.col("forecast").alias("mean"), "mape", "mape_naive")
    path = path or new_run_dir(spark, "best-model")
    write_forecast_run(spark, errors.withColumn("run_id", F.lit(run_id)), f"{path}/errors")
    run = rows.withColumn("run_id", F.lit(run_id))
    write_forecast_run(spark, run, f"{path}/forecasts")
    return spark.read.schema(run.schema).parquet(f"{path}/forecasts").where(F.col("run_id") == run_id).drop("run_id")
