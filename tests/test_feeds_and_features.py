"""Feed parsers on small hand-written documents, fold assignment and leakage of direct features.

The pages, rate documents and price rows below are made up for the test.
"""
from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pricecast.operators import features
from pricecast.plans import prices
from pricecast.sources import feeds


def page(time_rows, data_rows):
    def rows(cells_list):
        return "".join("<tr>" + "".join(f"<td> {c} </td>" for c in cells) + "</tr>" for cells in cells_list)
    return ('<html><body><table class="archive-time">' + rows(time_rows) + "</table>"
            '<table class="archive-data">' + rows(data_rows) + "</table></body></html>")


def data_row(t, r, s):
    cells = [""] * 18
    cells[5], cells[15], cells[17] = t, r, s
    return cells


def test_weather_pages_pair_rows_and_reject_bad_times(spark):
    html = page([["21", "31.12"], ["18", "31.12"], ["xx", "30.12"]],
                [data_row("-3.5", "0.2", "—"), data_row("<b>-1</b>", "", "12"), data_row("1", "1", "1")])
    older = page([["21", "31.12"]], [data_row("9.9", "9.9", "9.9")])
    pages = spark.createDataFrame(
        [(1, "/archive/1", "2020-12", older), (2, "/archive/1", "2020-12", html)],
        "page_id bigint, station_id string, period string, html string")
    got = {(r["utc"].replace(tzinfo=None), r["t"], r["r"], r["s"])
           for r in feeds.weather_page_rows(pages).collect()}
    assert got == {(dt.datetime(2020, 12, 31, 21), -3.5, 0.2, None),
                   (dt.datetime(2020, 12, 31, 18), -1.0, None, 12.0)}
    rejects = feeds.weather_page_rejects(pages).collect()
    assert [(r["page_id"], r["pos"], r["reason"]) for r in rejects] == [(2, 2, "bad_time")]


def rate_doc(date, value):
    return (f'<ValCurs Date="{date}" name="Foreign Currency Market">'
            f'<Valute ID="R01235"><NumCode>840</NumCode><CharCode>USD</CharCode><Nominal>1</Nominal>'
            f'<Name>US Dollar</Name><Value>{value}</Value></Valute></ValCurs>')


def test_rate_documents_use_the_quote_date(spark):
    docs = spark.createDataFrame(
        [(1, "04/01/2020", rate_doc("04.01.2020", "61,9057"), dt.datetime(2020, 1, 5)),
         # a weekend request answered with the last business day
         (2, "05/01/2020", rate_doc("04.01.2020", "61,9057"), dt.datetime(2020, 1, 6)),
         (3, "31/02/2020", "<Error>no such date</Error>", dt.datetime(2020, 3, 1))],
        "doc_id bigint, requested string, body string, fetched_at timestamp")
    rates = feeds.fx_doc_rates(docs).select("char_code", "date_calendar", "value_val", "nominal").distinct()
    assert [tuple(r) for r in rates.collect()] == [("USD", dt.datetime(2020, 1, 4), 61.9057, 1)]
    bad = {r["doc_id"]: r["reason"] for r in feeds.invalid_fx_requests(docs).collect()}
    assert bad == {2: "other_date", 3: "no_such_date"}


def test_kfold_is_reproducible_and_complete(spark, small_dir):
    a = prices.kfold_assignment(spark, small_dir, folds=10, seed=7)
    b = prices.kfold_assignment(spark, small_dir, folds=10, seed=7)
    c = prices.kfold_assignment(spark, small_dir, folds=10, seed=8)
    keys = ["region", "product", "type_price", "ymd"]
    n = prices.price_series_scan(spark, small_dir).count()
    assert a.count() == n and a.select(*keys).distinct().count() == n
    assert a.where((F.col("fold") < 0) | (F.col("fold") > 9)).count() == 0
    def differ(x, y):
        return (x.withColumnRenamed("fold", "f1").join(y.withColumnRenamed("fold", "f2"), keys)
                .where(F.col("f1") != F.col("f2")).count())
    assert differ(a, b) == 0
    assert differ(a, c) > 0
    # the fold of a row does not depend on the other rows
    assert differ(a.where(F.col("region") == a.first()["region"]), a) == 0


def test_direct_lags_do_not_see_the_future(spark):
    def frame(test_value):
        rows = [("R", "P", "official", dt.date(2015 + i // 12, i % 12 + 1, 1), 10.0 + i if i < 36 else test_value)
                for i in range(48)]
        return spark.createDataFrame(rows, "region string, product string, type_price string, ymd date, price double")
    lags = list(range(12, 24))
    a = features.price_lags(frame(1.0), lags, horizon=0).orderBy("ymd").collect()
    b = features.price_lags(frame(999.0), lags, horizon=0).orderBy("ymd").collect()
    cols = [f"lag_{k}" for k in lags]
    # rows of the last year (the hold-out) only see values at least 12 months old
    for ra, rb in zip(a[36:], b[36:]):
        assert [ra[c] for c in cols] == [rb[c] for c in cols]
    for ra, rb in zip(a[:36], b[:36]):
        assert [ra[c] for c in cols] == [rb[c] for c in cols]


def test_cell_report_counts_unreadable_cells(spark):
    # three time rows against two data rows; one temperature and one snow cell are not numbers
    html = page([["21", "31.12"], ["18", "31.12"], ["15", "31.12"]],
                [data_row("n/a", "0.2", "—"), data_row("-1", "", "12 cm")])
    pages = spark.createDataFrame([(5, "/archive/1", "2020-12", html)],
                                  "page_id bigint, station_id string, period string, html string")
    got = {(r["field"], r["bad"], r["unpaired"]) for r in feeds.weather_cell_report(pages).collect()}
    assert got == {("t", 1, 1), ("s", 1, 1)}
    rejects = {(r["pos"], r["reason"]) for r in feeds.weather_page_rejects(pages).collect()}
    assert rejects == {(2, "unpaired")}


def test_cells_may_hold_tabs_and_line_ends(spark):
    # Made-up page: values between line ends, tabs and tags, and two kinds of dashes.
    cells = ["x"] * 18
    cells[5], cells[15], cells[17] = "\n\t<b>5.2</b>\n", " &nbsp;—\t", "\n-\n"
    html = ('<table class="archive-time"><tr><td>\n3\n</td><td>\t01.08 </td></tr></table>'
            '<table class="archive-data"><tr>' + "".join(f"<td>{c}</td>" for c in cells) + "</tr></table>")
    pages = spark.createDataFrame([(1, "s", "2020-08", html)], "page_id long, station_id string, period string, html string")
    [row] = feeds.weather_page_rows(pages).collect()
    assert (row.utc.isoformat(), row.t, row.r, row.s) == ("2020-08-01T03:00:00", 5.2, None, None)
    assert [(r.field, r.bad) for r in feeds.weather_cell_report(pages).collect()] == [("s", 1)]
