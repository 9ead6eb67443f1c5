"""Writers and streaming jobs: re-runs add no duplicates and streams agree with the batch jobs."""
from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricecast.plans import ingest, prices
from pricecast.sinks import outputs
from pricecast.sinks.tables import upsert
from pricecast.streaming import incremental
from tests.compare import assert_same_rows

KEYS = ["region", "product", "ymd", "type_price"]


def test_upsert_keeps_latest_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "t")
    schema = "k string, part int, v double, ts int"
    first = spark.createDataFrame([("a", 1, 1.0, 1), ("b", 1, 2.0, 1), ("c", 2, 3.0, 1)], schema)
    upsert(spark, first, path, ["part", "k"], ["ts"], ["part"])
    # a later version of "a", an exact repeat of "b" and an older version of "c"
    second = spark.createDataFrame([("a", 1, 9.0, 2), ("b", 1, 2.0, 1), ("c", 2, 0.0, 0)], schema)
    upsert(spark, second, path, ["part", "k"], ["ts"], ["part"])
    upsert(spark, second, path, ["part", "k"], ["ts"], ["part"])
    got = {r["k"]: r["v"] for r in spark.read.parquet(path).collect()}
    assert got == {"a": 9.0, "b": 2.0, "c": 3.0}


def test_clean_history_writer_rerun(spark, small_dir, tmp_path):
    path = str(tmp_path / "history")
    clean = prices.clean_price_history(spark, small_dir)
    outputs.write_clean_history(spark, clean, path)
    outputs.write_clean_history(spark, clean, path)
    back = spark.read.parquet(path).drop("year")
    assert back.count() == clean.count()
    assert back.select(*KEYS).distinct().count() == back.count()


def test_grid_docs_merge_rerun_adds_nothing(spark, small_dir, tmp_path):
    path = str(tmp_path / "prices")
    rows = ingest.ingest_grid_docs(spark, small_dir)
    ingest.merge_into_history(spark, rows, path, "fetched_at")
    n = spark.read.parquet(path).count()
    ingest.merge_into_history(spark, rows, path, "fetched_at")
    assert spark.read.parquet(path).count() == n == rows.select(*KEYS).distinct().count()


def test_price_stream_matches_batch_and_restarts(spark, small_dir, tmp_path):
    out = str(tmp_path / "stream")
    got = incremental.price_history_incremental(spark, small_dir, out)
    batch = prices.clean_price_history(spark, small_dir).select(*KEYS, "price", "loaded_at")
    assert_same_rows(got.toPandas(), batch.toPandas())
    # a restart with the same folder finds no new files and leaves the same table
    again = incremental.price_history_incremental(spark, small_dir, out)
    assert_same_rows(again.toPandas(), batch.toPandas())


def test_weather_stream_matches_batch_means(spark, small_dir, tmp_path):
    got = incremental.weather_monthly_incremental(spark, small_dir, str(tmp_path / "w"), max_files=1)
    from pricecast.plans import weather
    clean = weather.clean_weather_obs(spark, small_dir)
    want = (clean.groupBy("station_id", F.trunc(F.to_date("utc"), "month").alias("ymd"))
            .agg(F.avg("t").alias("t_mean"), F.sum("r").alias("r_sum"),
                 F.count(F.lit(1)).alias("reports")))
    assert_same_rows(got.toPandas(), want.toPandas())


def test_sheet_rows_append_to_history(spark, small_dir, tmp_path):
    path = str(tmp_path / "prices")
    sheet = ingest.ingest_price_sheet(spark, small_dir)
    outputs.append_sheet_prices(spark, sheet, path)
    outputs.append_sheet_prices(spark, sheet, path)
    back = spark.read.parquet(path)
    assert back.count() == sheet.count()
    assert {r[0] for r in back.select("type_price").distinct().collect()} <= {"smpb"}


def test_forecast_run_writer_replaces_same_run(spark, tmp_path):
    path = str(tmp_path / "runs")
    run = spark.createDataFrame(
        [("r1", "A", "P", "official", 1, dt.date(2020, 1, 1), 1.0)],
        "run_id string, region string, product string, type_price string, ymd_number int, "
        "ymd_date date, mean double")
    outputs.write_forecast_run(spark, run, path)
    outputs.write_forecast_run(spark, run, path)
    outputs.write_forecast_run(spark, run.withColumn("run_id", F.lit("r2")), path)
    back = spark.read.parquet(path)
    assert back.count() == 2 and back.where(F.col("date_predict").isNull()).count() == 0


def test_weather_stream_late_rows_and_restart(spark, small_dir, tmp_path):
    import pyarrow.parquet as pq
    land = tmp_path / "landing"
    land.mkdir()
    table = pq.read_table(f"{small_dir}/weather_obs.parquet").sort_by("loaded_at")
    n = table.num_rows
    cuts = [0, n // 2, (3 * n) // 4, n]
    # later files hold rows landed later, many of them for months an earlier batch already wrote
    for i in range(2):
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), str(land / f"weather_obs_{i}.parquet"))
    out = str(tmp_path / "monthly")
    incremental.weather_monthly_incremental(spark, str(land), out, max_files=1)
    # a restart after a third file lands picks up only that file
    pq.write_table(table.slice(cuts[2], cuts[3] - cuts[2]), str(land / "weather_obs_2.parquet"))
    got = incremental.weather_monthly_incremental(spark, str(land), out, max_files=1)
    from pricecast.plans import weather
    clean = weather.clean_weather_obs(spark, small_dir)
    want = (clean.groupBy("station_id", F.trunc(F.to_date("utc"), "month").alias("ymd"))
            .agg(F.avg("t").alias("t_mean"), F.sum("r").alias("r_sum"), F.count(F.lit(1)).alias("reports")))
    assert_same_rows(got.toPandas(), want.toPandas())


@pytest.mark.parametrize("compact_every", [50, 2])
def test_price_stream_revisions_over_batches(spark, small_dir, tmp_path, monkeypatch, compact_every):
    monkeypatch.setattr(incremental, "COMPACT_EVERY", compact_every)
    import pyarrow.parquet as pq
    land = tmp_path / "landing"
    land.mkdir()
    table = pq.read_table(f"{small_dir}/price_obs.parquet").sort_by("loaded_at")
    n = table.num_rows
    cuts = [0, n // 3, (2 * n) // 3, n]
    # later files carry revisions of keys an earlier batch already stored
    for i in range(2):
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), str(land / f"price_obs_{i}.parquet"))
    out = str(tmp_path / "history")
    incremental.price_history_incremental(spark, str(land), out, max_files=1)
    pq.write_table(table.slice(cuts[2], cuts[3] - cuts[2]), str(land / "price_obs_2.parquet"))
    got = incremental.price_history_incremental(spark, str(land), out, max_files=1)
    batch = prices.clean_price_history(spark, small_dir).select(*KEYS, "price", "loaded_at")
    assert_same_rows(got.toPandas(), batch.toPandas())


def test_corrected_lower_values_replace_old_ones(spark, tmp_path):
    day = dt.datetime(2020, 1, 1)
    for price in (10.0, 5.0):
        facts = spark.createDataFrame([("A", "P", "f", day, price)], "region string, product string, type_price string, ymd timestamp, price double")
        outputs.append_holdout_facts(spark, facts, str(tmp_path / "facts"))
        ingest.merge_rates(spark, spark.createDataFrame([("USD", day, price)], "char_code string, date_calendar timestamp, value_val double"), str(tmp_path / "rates"))
        ingest.append_weather(spark, spark.createDataFrame([("s", day, price)], "station_id string, utc timestamp, t double"), str(tmp_path / "weather"))
        band = spark.createDataFrame([(day, "A", "P", "f", "r", "aic", 1, day, price, price, price)],
                                     "planning_date timestamp, region string, product string, type_price string, run_id string, "
                                     "criterion string, h int, ymd timestamp, mean double, button double, up double")
        outputs.append_forecasts(spark, band, str(tmp_path / "bands"), "m")
    for name, column in (("facts", "price"), ("rates", "value_val"), ("weather", "t"), ("bands", "mean")):
        assert [r[column] for r in spark.read.parquet(str(tmp_path / name)).collect()] == [5.0], name


def test_station_table_gets_each_station_once(spark, tmp_path):
    # Made-up stations.
    from pricecast.sinks.outputs import append_stations
    schema, path = "station_id string, region string, city string", str(tmp_path / "stations")
    append_stations(spark, spark.createDataFrame([("a", "North", "X")], schema), path)
    for _ in range(2):
        append_stations(spark, spark.createDataFrame([("a", "North", "X"), ("b", None, None)], schema), path)
    assert sorted(r[0] for r in spark.read.parquet(path).collect()) == ["a", "b"]


def test_suspect_prices_go_to_quarantine(spark, small_dir, tmp_path):
    from pricecast.plans.prices import price_spike_screen
    from pricecast.sinks.outputs import write_screened
    screened = price_spike_screen(spark, small_dir, factor=2.0)
    history, quarantine = str(tmp_path / "history"), str(tmp_path / "quarantine")
    write_screened(screened, history, quarantine)
    kept, suspects = spark.read.parquet(history).count(), spark.read.parquet(quarantine).count()
    assert suspects == screened.where("suspect").count() and kept + suspects == screened.count()


def test_price_stream_reads_a_dataset_folder(spark, small_dir, tmp_path):
    land = str(tmp_path / "land")
    spark.read.parquet(f"{small_dir}/price_obs.parquet").repartition(3).write.parquet(f"{land}/price_obs.parquet")
    got = incremental.price_history_incremental(spark, land, str(tmp_path / "out"))
    batch = prices.clean_price_history(spark, small_dir).select(*KEYS, "price", "loaded_at")
    assert_same_rows(got.toPandas(), batch.toPandas())


def test_weather_stream_reads_a_dataset_folder(spark, small_dir, tmp_path):
    land = str(tmp_path / "land")
    spark.read.parquet(f"{small_dir}/weather_obs.parquet").repartition(3).write.parquet(f"{land}/weather_obs.parquet")
    got = incremental.weather_monthly_incremental(spark, land, str(tmp_path / "folder"))
    whole = incremental.weather_monthly_incremental(spark, small_dir, str(tmp_path / "file"))
    assert_same_rows(got.toPandas(), whole.toPandas())
