"""Jobs that land raw feed documents as long tables and merge them into history."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pricecast.operators import cleaning
from pricecast.plans.prices import CLEAN_PRICE_ROWS_CTE
from pricecast.sinks.tables import stamped, upsert, write_table
from pricecast.sources import feeds
from pricecast.sources.tables import read_table


def statistics_feed(price_obs: DataFrame) -> str | None:
    """Tag under which the price history holds official statistics: the first besides the spreadsheet's, null if there is none."""
    return price_obs.where(F.col("type_price") != feeds.MONITORING_FEED).agg(F.min("type_price")).first()[0]


def ingest_grid_docs(spark: SparkSession, data_dir: str, feed: str | None = None) -> DataFrame:
    """Statistics-feed JSON grids as long monthly prices, one per (region, product, ymd).

    ``feed`` tags the rows; by default they get the tag that the price history uses.
    """
    feed = feed or statistics_feed(read_table(spark, data_dir, "price_obs"))
    return feeds.grid_prices(read_table(spark, data_dir, "price_grid_docs"),
                             read_table(spark, data_dir, "period_codes"), feed)


def grid_doc_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid cells that could not be read as a number, counted per document."""
    return feeds.grid_rejects(read_table(spark, data_dir, "price_grid_docs"),
                              read_table(spark, data_dir, "period_codes"))


def grid_feed_gaps(spark: SparkSession, data_dir: str, years: list[int] | None = None, regions: list[str] | None = None,
                   products: list[str] | None = None) -> DataFrame:
    """Months of the statistics feed that were priced, blank or never sent, per region, product and year.

    Every region and product that a document names is reported for every year that
    any document covers, so that gaps can be requested again. ``years``, ``regions``
    and ``products`` choose rows and change none.
    """
    docs = read_table(spark, data_dir, "price_grid_docs")
    named = "region is not null and product is not null"
    pairs = feeds.grid_objects(docs).where(named).select("region", "product").distinct()
    cells = feeds.grid_cells(docs, read_table(spark, data_dir, "period_codes")).where("known_period and ymd is not null")
    covered = [r[0] for r in cells.select(F.year("ymd")).distinct().collect()]  # calendar years: four digits
    wanted = [y for y in covered if years is None or y in years]
    months = cells.where(named).groupBy("region", "product", "ymd").agg(F.max(F.col("price").isNotNull()).alias("priced"))
    found = months.groupBy("region", "product", F.year("ymd").alias("year")).agg(
        F.count_if("priced").cast("int").alias("priced"), F.count_if(~F.col("priced")).cast("int").alias("blank"))
    rows = pairs.withColumn("year", F.explode(F.array(*map(F.lit, wanted)).cast("array<int>")))
    for column, chosen in (("region", regions), ("product", products)):
        if chosen is not None:
            rows = rows.where(F.col(column).isin(chosen))
    return (rows.join(found, ["region", "product", "year"], "left").fillna(0, ["priced", "blank"])
            .withColumn("missing", F.lit(12) - F.col("priced") - F.col("blank")))


def ingest_fx_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily XML rate documents parsed and merged with the landed rates."""
    return feeds.merged_rates(read_table(spark, data_dir, "fx_docs"), read_table(spark, data_dir, "fx_rates"))


def invalid_fx_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested days whose answer is not a quote for that day."""
    return feeds.invalid_fx_requests(read_table(spark, data_dir, "fx_docs"))


def ingest_weather_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly observations parsed from archive HTML pages."""
    return feeds.weather_page_rows(read_table(spark, data_dir, "weather_pages"))


def weather_page_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page rows that could not become observations, with the reason."""
    return feeds.weather_page_rejects(read_table(spark, data_dir, "weather_pages"))


def weather_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable data cells per page and field, with the count of unpaired rows."""
    return feeds.weather_cell_report(read_table(spark, data_dir, "weather_pages"))


def ingest_price_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly grain spreadsheet as long prices of its four products."""
    return feeds.sheet_prices(read_table(spark, data_dir, "price_sheet"))


def union_price_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """History, grid documents and the spreadsheet combined into one current price table.

    On a shared key a grid row replaces the history row only when it was
    fetched after the history row was landed.
    """
    hist = (cleaning.clean_price_rows(read_table(spark, data_dir, "price_obs"))
            .where(F.col("price").isNotNull())
            .select("region", "product", "ymd", "type_price", "price",
                    F.col("loaded_at").alias("_ts"), F.lit(1).alias("_prio"), F.lit("history").alias("source")))
    grid = ingest_grid_docs(spark, data_dir).select(
        "region", "product", "ymd", "type_price", "price", F.col("fetched_at").alias("_ts"),
        F.lit(0).alias("_prio"), F.lit("grid").alias("source"))
    sheet = ingest_price_sheet(spark, data_dir).select(
        "region", "product", "ymd", "type_price", "price", F.lit(None).cast("timestamp").alias("_ts"),
        F.lit(0).alias("_prio"), F.lit("sheet").alias("source"))
    allp = hist.unionByName(grid).unionByName(sheet)
    g = allp.groupBy("region", "product", "ymd", "type_price").agg(
        F.max_by(F.struct("price", "source"), F.struct("_ts", "_prio", "price")).alias("w"))
    return g.select("region", "product", "ymd", "type_price", F.col("w.price").alias("price"),
                    F.col("w.source").alias("source"))


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every list-item link of every landed web page, as the station list is scraped from index pages."""
    return feeds.link_list(read_table(spark, data_dir, "pages"))


def write_price_table(df: DataFrame, path: str) -> None:
    """Write the combined price table partitioned by source feed (a rerun replaces it)."""
    write_table(df, path, ["type_price"])


def merge_into_history(spark: SparkSession, rows: DataFrame, path: str, stamp: str) -> None:
    """Upsert long price rows into a history table keyed by series, month and feed.

    ``stamp`` names the column that orders versions (fetched_at or loaded_at).
    Only the years that ``rows`` touch are rewritten.
    """
    rows = rows.select("region", "product", "ymd", "type_price", "price", stamp, F.year("ymd").alias("year"))
    upsert(spark, rows, path, ["year", "region", "product", "ymd", "type_price"], [stamp, "price"], ["type_price", "year"])


def merge_rates(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Upsert rate rows by currency and date; a later write of a date replaces the earlier rate."""
    rows = stamped(rows).withColumn("year", F.year("date_calendar"))
    upsert(spark, rows, path, ["year", "char_code", "date_calendar"], ["written_at"], ["year"])


def append_weather(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Add parsed observations keyed by station and time; a later write replaces, never duplicates.

    Only the months that ``rows`` touch are rewritten.
    """
    rows = stamped(rows).withColumn("month", F.date_format("utc", "yyyy-MM"))
    upsert(spark, rows, path, ["month", "station_id", "utc"], ["written_at"], ["month"])


# Reference SQL (DuckDB): requests whose answer is not a quote for the requested day.
INVALID_FX_REQUESTS_SQL = r"""
WITH f AS (
  SELECT doc_id, requested, CAST(try_strptime(requested, '%d/%m/%Y') AS DATE) AS req,
         regexp_matches(body, '<ValCurs[\s>]') AS is_quote,
         CAST(try_strptime(regexp_extract(body, '<ValCurs[^>]*\sDate="([^"]*)"', 1), '%d.%m.%Y') AS DATE)
           AS quoted
  FROM fx_docs)
SELECT doc_id, requested,
       CASE WHEN req IS NULL THEN 'no_such_date' WHEN NOT is_quote THEN 'error' ELSE 'other_date' END AS reason,
       quoted
FROM f WHERE req IS NULL OR NOT is_quote OR quoted IS DISTINCT FROM req
"""

# Reference SQL (DuckDB): the weekly grain sheet as long rows of its four products
# (price_1 .. price_4 hold wheat class 4, food rye, wheat class 3 and feed maize, per tonne).
SHEET_ROWS_CTE = r"""
s AS (
  SELECT regexp_replace(replace(region, chr(160), ' '), '^\s+|\s+$', '', 'g') AS r0,
         price_1, price_2, price_3, price_4, CAST(ymd AS DATE) AS ymd
  FROM price_sheet),
names AS (SELECT upper(r0) AS u, coalesce(min(CASE WHEN r0 <> upper(r0) THEN r0 END), min(r0)) AS canon
          FROM s GROUP BY upper(r0)),
long AS (
  SELECT r0, ymd, 'Wheat, class 4, 1 t' AS product, price_1 AS price FROM s UNION ALL
  SELECT r0, ymd, 'Rye, food grade, 1 t', price_2 FROM s UNION ALL
  SELECT r0, ymd, 'Wheat, class 3, 1 t', price_3 FROM s UNION ALL
  SELECT r0, ymd, 'Maize, feed grade, 1 t', price_4 FROM s),
sheet AS (
  SELECT n.canon AS region, l.product, l.ymd, max(l.price) AS price, 'smpb' AS type_price
  FROM long l JOIN names n ON upper(l.r0) = n.u
  WHERE l.price IS NOT NULL AND l.price <> 0 AND l.ymd IS NOT NULL
  GROUP BY n.canon, l.product, l.ymd)
"""

INGEST_PRICE_SHEET_SQL = "WITH " + SHEET_ROWS_CTE + "SELECT * FROM sheet"

# Reference SQL (DuckDB): long monthly prices of the statistics-feed grid documents.
GRID_ROWS_CTE = r"""
j AS (
  SELECT doc_id, layout, fetched_at,
         unnest(from_json(body, '{"results":["MAP(VARCHAR, VARCHAR)"]}').results) AS o
  FROM price_grid_docs),
c AS (
  SELECT doc_id, fetched_at,
         regexp_replace(replace(o['dim11001'], chr(160), ' '), '^\s+|\s+$', '', 'g') AS region,
         regexp_replace(replace(CASE layout WHEN 'a' THEN o['dim11002'] WHEN 'b' THEN o['dim11003'] END,
                                chr(160), ' '), '^\s+|\s+$', '', 'g') AS product,
         unnest(map_entries(o)) AS e
  FROM j),
p AS (
  SELECT doc_id, fetched_at, region, product,
         CAST(regexp_extract(e.key, '^dim(\d{4})_(\d+)$', 1) AS INTEGER) AS yr,
         TRY_CAST(regexp_extract(e.key, '^dim(\d{4})_(\d+)$', 2) AS BIGINT) AS code,
         replace(regexp_replace(replace(e.value, chr(160), ''), '\s', '', 'g'), ',', '.') AS num
  FROM c WHERE regexp_matches(e.key, '^dim(\d{4})_(\d+)$')),
v AS (
  SELECT p.doc_id, p.fetched_at, p.region, p.product, make_date(p.yr, pc.month, 1) AS ymd,
         CAST(p.num AS DOUBLE) AS price
  FROM p JOIN period_codes pc ON pc.period_code = p.code
  WHERE regexp_matches(p.num, '^[-+]?(\d+\.?\d*|\.\d+)$') AND p.region IS NOT NULL AND p.product IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY region, product, ymd ORDER BY fetched_at DESC, doc_id DESC) AS rn
      FROM v),
grid AS (SELECT region, product, ymd, price,
         (SELECT DISTINCT type_price FROM price_obs WHERE type_price <> 'smpb') AS type_price, fetched_at
  FROM r WHERE rn = 1)
"""

# Reference SQL (DuckDB): priced, blank and missing months of every named pair and covered year.
GRID_FEED_GAPS_SQL = "WITH " + GRID_ROWS_CTE + r"""
, pairs AS (SELECT DISTINCT region, product FROM c WHERE region IS NOT NULL AND product IS NOT NULL),
cells AS (SELECT p.region, p.product, p.yr AS year, pc.month,
                 max(regexp_matches(p.num, '^[-+]?(\d+\.?\d*|\.\d+)$')) AS priced
          FROM p JOIN period_codes pc ON pc.period_code = p.code GROUP BY ALL),
years AS (SELECT DISTINCT year FROM cells)
SELECT region, product, year, CAST(count(CASE WHEN priced THEN 1 END) AS INTEGER) AS priced,
       CAST(count(CASE WHEN NOT coalesce(priced, month IS NULL) THEN 1 END) AS INTEGER) AS blank,
       CAST(12 - count(month) AS INTEGER) AS missing
FROM (SELECT * FROM pairs, years) LEFT JOIN cells USING (region, product, year)
GROUP BY region, product, year
"""

INGEST_GRID_DOCS_SQL = "WITH " + GRID_ROWS_CTE + "SELECT * FROM grid"

# Reference SQL (DuckDB): list-item links of every page in page order.
PAGE_LINKS_SQL = r"""
WITH p AS (
  SELECT page_id,
         regexp_extract_all(html, '(?s)<li[^>]*>\s*<a[^>]*href="([^"]*)"[^>]*>(.*?)</a>', 1) AS h,
         regexp_extract_all(html, '(?s)<li[^>]*>\s*<a[^>]*href="([^"]*)"[^>]*>(.*?)</a>', 2) AS t
  FROM pages)
SELECT page_id, CAST(i - 1 AS INTEGER) AS pos, h[i] AS href,
       regexp_replace(regexp_replace(regexp_replace(t[i], '<[^>]*>', '', 'g'), '&nbsp;|' || chr(160), ' ', 'g'), '^\s+|\s+$', '', 'g') AS text
FROM p, LATERAL (SELECT unnest(generate_series(1, len(h))) AS i) g
"""

# Reference SQL (DuckDB): rates of the valid XML documents merged with the landed rates; a document
# beats a landed value (later fetched_at, then larger doc_id), a landed null loses to any value.
INGEST_FX_DOCS_SQL = r"""
WITH d AS (
  SELECT doc_id, fetched_at, CAST(try_strptime(requested, '%d/%m/%Y') AS DATE) AS req,
         regexp_matches(body, '<ValCurs[\s>]') AS is_quote,
         CAST(try_strptime(regexp_extract(body, '<ValCurs[^>]*\sDate="([^"]*)"', 1), '%d.%m.%Y') AS TIMESTAMP)
           AS dc,
         regexp_extract_all(body, '(?s)<Valute[^>]*>(.*?)</Valute>', 1) AS vs
  FROM fx_docs),
v AS (SELECT doc_id, fetched_at, dc, unnest(vs) AS x FROM d WHERE req IS NOT NULL AND is_quote),
p AS (
  SELECT trim(regexp_extract(x, '<NumCode>(.*?)</NumCode>', 1)) AS num_code,
         trim(regexp_extract(x, '<CharCode>(.*?)</CharCode>', 1)) AS char_code, dc AS date_calendar,
         replace(regexp_replace(replace(regexp_extract(x, '<Value>(.*?)</Value>', 1), chr(160), ''), '\s', '', 'g'),
                 ',', '.') AS num,
         TRY_CAST(trim(regexp_extract(x, '<Nominal>(.*?)</Nominal>', 1)) AS INTEGER) AS nominal,
         fetched_at, doc_id
  FROM v),
a AS (
  SELECT num_code, char_code, date_calendar,
         CASE WHEN regexp_matches(num, '^[-+]?(\d+\.?\d*|\.\d+)$') THEN CAST(num AS DOUBLE) END AS value_val,
         nominal, 2 AS prio, fetched_at, doc_id FROM p
  UNION ALL
  SELECT trim(num_code), trim(char_code), date_calendar, value_val, nominal,
         CASE WHEN value_val IS NOT NULL THEN 1 ELSE 0 END, NULL, NULL FROM fx_rates),
r AS (SELECT *, row_number() OVER (PARTITION BY char_code, date_calendar
                                   ORDER BY prio DESC, fetched_at DESC NULLS LAST, doc_id DESC NULLS LAST,
                                            value_val DESC NULLS LAST, num_code DESC, nominal DESC) AS rn
      FROM a)
SELECT num_code, char_code, date_calendar, value_val, nominal FROM r WHERE rn = 1
"""

# Reference SQL (DuckDB): one current price per key over the clean history, the grid documents and
# the sheet; a grid row replaces a history row only when it was fetched after the row was landed.
UNION_PRICE_SOURCES_SQL = "WITH " + CLEAN_PRICE_ROWS_CTE + ", " + GRID_ROWS_CTE + ", " + SHEET_ROWS_CTE + """
, u AS (SELECT region, product, ymd, type_price, price, loaded_at AS ts, 1 AS prio, 'history' AS source
        FROM clean WHERE price IS NOT NULL
        UNION ALL SELECT region, product, ymd, type_price, price, fetched_at, 0, 'grid' FROM grid
        UNION ALL SELECT region, product, ymd, type_price, price, NULL, 0, 'sheet' FROM sheet),
ur AS (SELECT *, row_number() OVER (PARTITION BY region, product, ymd, type_price
                                    ORDER BY ts DESC NULLS LAST, prio DESC, price DESC) AS rn FROM u)
SELECT region, product, ymd, type_price, price, source FROM ur WHERE rn = 1
"""

# Reference SQL (DuckDB): row pairs of the archive pages; the n-th row of the time table with the
# n-th row of the data table, cells with tags and white space removed.
PAGE_PAIRS_CTE = r"""
pp AS (
  SELECT page_id, station_id, period,
         regexp_extract_all(regexp_extract(html, '(?s)<table[^>]*class="archive-time"[^>]*>(.*?)</table>', 1),
                            '(?s)<tr[^>]*>(.*?)</tr>', 1) AS tr,
         regexp_extract_all(regexp_extract(html, '(?s)<table[^>]*class="archive-data"[^>]*>(.*?)</table>', 1),
                            '(?s)<tr[^>]*>(.*?)</tr>', 1) AS dr
  FROM weather_pages),
pz AS (SELECT page_id, station_id, period, len(tr) AS n_time, len(dr) AS n_data, i, tr[i] AS t, dr[i] AS d
       FROM pp, LATERAL (SELECT unnest(generate_series(1, greatest(len(tr), len(dr)))) AS i) g),
pc AS (SELECT *,
         list_transform(regexp_extract_all(t, '(?s)<td[^>]*>(.*?)</td>', 1),
           lambda c: regexp_replace(regexp_replace(regexp_replace(c, '<[^>]*>', '', 'g'), '&nbsp;|' || chr(160), ' ', 'g'), '^\s+|\s+$', '', 'g')) AS tc,
         list_transform(regexp_extract_all(d, '(?s)<td[^>]*>(.*?)</td>', 1),
           lambda c: regexp_replace(regexp_replace(regexp_replace(c, '<[^>]*>', '', 'g'), '&nbsp;|' || chr(160), ' ', 'g'), '^\s+|\s+$', '', 'g')) AS dc
       FROM pz)
"""

INGEST_WEATHER_PAGES_SQL = "WITH " + PAGE_PAIRS_CTE + r"""
, pt AS (SELECT page_id, station_id, dc, i,
           try_strptime(printf('%04d-%02d-%02d %02d:00:00',
                               TRY_CAST(substr(period, 1, 4) AS INTEGER),
                               TRY_CAST(string_split(tc[2], '.')[2] AS INTEGER),
                               TRY_CAST(string_split(tc[2], '.')[1] AS INTEGER),
                               TRY_CAST(tc[1] AS INTEGER)), '%Y-%m-%d %H:%M:%S') AS utc
         FROM pc WHERE t IS NOT NULL AND d IS NOT NULL),
pv AS (SELECT *,
         CASE WHEN regexp_matches(dc[6], '^[-+]?(\d+\.?\d*|\.\d+)$') THEN CAST(dc[6] AS DOUBLE) END AS t,
         CASE WHEN regexp_matches(dc[16], '^[-+]?(\d+\.?\d*|\.\d+)$') THEN CAST(dc[16] AS DOUBLE) END AS r,
         CASE WHEN regexp_matches(dc[18], '^[-+]?(\d+\.?\d*|\.\d+)$') THEN CAST(dc[18] AS DOUBLE) END AS s,
         row_number() OVER (PARTITION BY station_id, utc ORDER BY page_id DESC, i) AS rn
       FROM pt WHERE utc IS NOT NULL)
SELECT station_id, utc, t, r, s FROM pv WHERE rn = 1
"""

WEATHER_REJECT_REPORT_SQL = "WITH " + PAGE_PAIRS_CTE + r"""
, f AS (SELECT page_id, CAST(abs(n_time - n_data) AS BIGINT) AS unpaired, unnest([
          {'field': 't', 'cell': dc[6]}, {'field': 'r', 'cell': dc[16]}, {'field': 's', 'cell': dc[18]}]) AS x
        FROM pc WHERE d IS NOT NULL)
SELECT page_id, x.field AS field, count(*) AS bad, max(unpaired) AS unpaired
FROM f
WHERE x.cell IS NOT NULL AND x.cell NOT IN ('', '—')
  AND NOT regexp_matches(x.cell, '^[-+]?(\d+\.?\d*|\.\d+)$')
GROUP BY page_id, x.field
"""
