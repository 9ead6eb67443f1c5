"""History tables: landings in any order and number, merged again, combined, and read in part."""
from __future__ import annotations

import datetime as dt

from pricecast.plans import histories
from pricecast.sinks.landings import landing_periods
from pricecast.sources.tables import read_table
from tests.compare import assert_same_rows

PAGES = "page_id long, station_id string, period string, html string"


def test_price_landings_in_any_order_equal_one(spark, odd_dir, tmp_path):
    landed = read_table(spark, odd_dir, "price_obs")
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    histories.merge_prices(landed, whole, "all")
    want = histories.read_prices(spark, whole).toPandas()
    assert want["observations"].sum() == landed.count()

    landings = list(landing_periods(landed, "loaded_at", 4))
    for name, rows in [*landings[::-1], landings[1]]:
        histories.merge_prices(rows, parts, name)
    assert_same_rows(histories.read_prices(spark, parts).toPandas(), want)
    histories.compact_prices(spark, parts)
    histories.merge_prices(landings[2][1], parts, landings[2][0])  # again, after its landing was combined
    assert_same_rows(histories.read_prices(spark, parts).toPandas(), want)
    histories.merge_prices(landed.limit(0), parts, "empty")
    histories.compact_prices(spark, parts)
    assert_same_rows(histories.read_prices(spark, parts).toPandas(), want)

    some = histories.read_prices(spark, parts, years=[2015], regions=[want["region"].iloc[0]]).toPandas()
    assert 0 < len(some) < len(want)
    assert_same_rows(some, want[(want["region"] == want["region"].iloc[0]) & (want["ymd"].map(lambda d: d.year) == 2015)])


def test_weather_is_read_in_part(spark, odd_dir, tmp_path):
    path = str(tmp_path / "weather")
    histories.fill_weather(spark, odd_dir, path)
    whole = histories.read_weather(spark, path).toPandas()
    station = whole["station_id"].iloc[0]
    part = histories.read_weather(spark, path, [station], "2015-01-01 12:00:00", "2016-06-30")
    inside = whole["utc"].between("2015-01-01 12:00:00", "2016-06-30")
    assert_same_rows(part.toPandas(), whole[inside & (whole["station_id"] == station)])
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "station_group" in plan.split("PartitionFilters:")[1].split("PushedFilters")[0]
    histories.compact_weather(spark, path)
    assert_same_rows(histories.read_weather(spark, path).toPandas(), whole)


def test_each_page_pair_is_a_report_or_a_reject(spark, tmp_path):
    # Made-up pages: a time that doesn't exist, a time without data, the same time twice, and a page stored twice.
    def page(times, temperatures):
        data = ["<td></td>" * 5 + f"<td>{t}</td>" + "<td></td>" * 12 for t in temperatures]
        rows = ["".join(f"<tr>{r}</tr>" for r in part) for part in ([f"<td>{h}</td><td>{d}</td>" for h, d in times], data)]
        return f'<table class="archive-time">{rows[0]}</table><table class="archive-data">{rows[1]}</table>'

    first = page([(3, "01.08"), (3, "01.08"), (3, "31.02"), (6, "01.08")], [1.5, 2.5, 3.5])
    pages = spark.createDataFrame([(1, "s", "2020-08", first), (2, "s", "2020-08", page([(9, "01.08")], [999.9])), (3, "s", "2020-08", first)], PAGES)
    path = str(tmp_path / "weather")
    for landing, where in (("a", "page_id < 3"), ("b", "page_id = 3"), ("a", "page_id < 3")):
        histories.merge_weather_pages(pages.where(where), path, landing)
    obs = spark.createDataFrame([("s", dt.datetime(2020, 8, 1, 9), None, 0.5, None, dt.datetime(2020, 9, 1))],
                                "station_id string, utc timestamp, t double, r double, s double, loaded_at timestamp")
    histories.merge_weather_obs(obs, path, "obs")
    got = {(r.utc.hour, r.t, r.r, r.page_id) for r in histories.read_weather(spark, path).collect()}
    assert got == {(3, 1.5, None, 3), (9, None, 0.5, None)}
    rejects = sorted((r.page_id, r.pos, r.reason) for r in histories.read_weather_rejects(spark, path).collect())
    assert rejects == [(1, 2, "bad_time"), (1, 3, "unpaired"), (3, 2, "bad_time"), (3, 3, "unpaired")]
