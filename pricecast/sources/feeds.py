"""Parsers for raw feed documents landed as text columns.

Every document is parsed independently with built-in JSON/XML/regex
functions, so parsing is a narrow map over the document table; only the final
de-duplication by natural key shuffles.
"""
from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, functions as F

from pricecast.functions.text import clean_name, decimal_text, is_blank_cell, point_decimal, strip_tags

# Feed code of the spreadsheet's prices as it appears in the price history.
MONITORING_FEED = "smpb"


@dataclass(frozen=True)
class GridLayout:
    """Keys of the statistics-feed grid: region key and product key per document layout."""
    region_key: str = "dim11001"
    product_keys: dict = field(default_factory=lambda: {"a": "dim11002", "b": "dim11003"})
    period_pattern: str = r"^dim(\d{4})_(\d+)$"


def grid_objects(docs: DataFrame, layout: GridLayout = GridLayout()) -> DataFrame:
    """Every region-product object of every grid document, with its price cells as the map ``cells``."""
    j = docs.select("doc_id", "layout", "fetched_at",
                    F.from_json("body", "struct<results: array<map<string,string>>>").alias("j"))
    objs = j.select("doc_id", "layout", "fetched_at", F.explode("j.results").alias("o"))
    prod = None
    for lay, key in layout.product_keys.items():
        expr = F.col("o").getItem(key)
        prod = F.when(F.col("layout") == lay, expr) if prod is None else prod.when(F.col("layout") == lay, expr)
    return objs.select("doc_id", "fetched_at", clean_name(F.col("o").getItem(layout.region_key)).alias("region"),
                       clean_name(prod).alias("product"),
                       F.map_filter("o", lambda k, v: k.rlike(layout.period_pattern)).alias("cells"))


def grid_cells(docs: DataFrame, period_codes: DataFrame, layout: GridLayout = GridLayout()) -> DataFrame:
    """Every price cell of every grid document, parsed or not.

    Columns: doc_id, fetched_at, region, product, ymd, text, price (null when
    the text is empty, '-' or unparsable), known_period.
    """
    pat = layout.period_pattern
    cells = grid_objects(docs, layout).select("doc_id", "fetched_at", "region", "product", F.explode("cells").alias("key", "text"))
    codes = period_codes.select(F.col("period_code").alias("_code"), F.col("month").alias("_month"))
    cells = (cells.withColumn("_year", F.regexp_extract("key", pat, 1).cast("int"))
             .withColumn("_code", F.regexp_extract("key", pat, 2).try_cast("bigint"))
             .join(codes, "_code", "left"))
    return cells.select(
        "doc_id", "fetched_at", "region", "product",
        F.make_date("_year", "_month", F.lit(1)).alias("ymd"), "text",
        decimal_text("text").alias("price"), F.col("_month").isNotNull().alias("known_period"))


def grid_prices(docs: DataFrame, period_codes: DataFrame, feed: str,
                layout: GridLayout = GridLayout()) -> DataFrame:
    """Long monthly prices from grid documents, one per (region, product, ymd).

    Documents stored twice collapse; between disagreeing documents the later
    fetched_at wins, then the larger doc_id.
    """
    c = grid_cells(docs, period_codes, layout).where(
        F.col("price").isNotNull() & F.col("known_period") & F.col("region").isNotNull()
        & F.col("product").isNotNull())
    g = c.groupBy("region", "product", "ymd").agg(
        F.max_by(F.struct("price", "fetched_at"), F.struct("fetched_at", "doc_id")).alias("w"))
    return g.select("region", "product", "ymd", F.col("w.price").alias("price"),
                    F.lit(feed).alias("type_price"), F.col("w.fetched_at").alias("fetched_at"))


def grid_rejects(docs: DataFrame, period_codes: DataFrame, layout: GridLayout = GridLayout()) -> DataFrame:
    """Cells whose text is neither empty, '-' nor a number, counted per document."""
    c = grid_cells(docs, period_codes, layout)
    bad = c.where(F.col("price").isNull() & ~is_blank_cell("text") & F.col("text").isNotNull())
    return bad.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rejected"))


FX_XML_SCHEMA = ("struct<_Date:string, Valute:array<struct<NumCode:string, CharCode:string, "
                 "Nominal:string, Name:string, Value:string>>>")


def _fx_doc_fields(fx_docs: DataFrame) -> DataFrame:
    return fx_docs.select(
        "doc_id", "requested", "fetched_at", "body",
        F.try_to_date("requested", "dd/MM/yyyy").alias("req_date"),
        F.col("body").rlike(r"<ValCurs[\s>]").alias("is_quote"),
        F.try_to_date(F.regexp_extract("body", r'<ValCurs[^>]*\sDate="([^"]*)"', 1),
                      "dd.MM.yyyy").alias("quoted"))


def fx_doc_rates(fx_docs: DataFrame) -> DataFrame:
    """One row per currency of every valid rate document (Date attribute as the quote date)."""
    d = _fx_doc_fields(fx_docs).where(F.col("req_date").isNotNull() & F.col("is_quote"))
    x = d.select("doc_id", "fetched_at", "quoted", F.from_xml("body", FX_XML_SCHEMA).alias("x"))
    v = x.select("doc_id", "fetched_at", "quoted", F.explode("x.Valute").alias("v"))
    return v.select(
        F.trim("v.NumCode").alias("num_code"), F.trim("v.CharCode").alias("char_code"),
        F.col("quoted").cast("timestamp").alias("date_calendar"),
        decimal_text("v.Value").alias("value_val"),
        F.trim("v.Nominal").try_cast("int").alias("nominal"), "doc_id", "fetched_at")


def invalid_fx_requests(fx_docs: DataFrame) -> DataFrame:
    """Requests whose answer is not a quote for the requested day, with the reason."""
    d = _fx_doc_fields(fx_docs)
    reason = (F.when(F.col("req_date").isNull(), "no_such_date")
               .when(~F.col("is_quote"), "error")
               .when(F.col("quoted").isNull() | (F.col("quoted") != F.col("req_date")), "other_date"))
    return (d.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("doc_id", "requested", "reason", "quoted"))


def merged_rates(fx_docs: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Landed rates merged with parsed documents, one row per (char_code, date_calendar).

    Priority: document values (later fetched_at, then larger doc_id), then
    landed non-null values (the larger), then a landed null value.
    """
    docs = fx_doc_rates(fx_docs).select(
        "num_code", "char_code", "date_calendar", "value_val", "nominal",
        F.lit(2).alias("_prio"), "fetched_at", "doc_id")
    landed = fx_rates.select(
        F.trim("num_code").alias("num_code"), F.trim("char_code").alias("char_code"),
        "date_calendar", "value_val", "nominal",
        F.when(F.col("value_val").isNotNull(), 1).otherwise(0).alias("_prio"),
        F.lit(None).cast("timestamp").alias("fetched_at"), F.lit(None).cast("bigint").alias("doc_id"))
    allr = docs.unionByName(landed)
    g = allr.groupBy("char_code", "date_calendar").agg(F.max_by(
        F.struct("num_code", "value_val", "nominal"),
        F.struct("_prio", "fetched_at", "doc_id", "value_val", "num_code", "nominal")).alias("w"))
    return g.select(F.col("w.num_code").alias("num_code"), "char_code", "date_calendar",
                    F.col("w.value_val").alias("value_val"), F.col("w.nominal").alias("nominal"))


_TD = r"(?s)<td[^>]*>(.*?)</td>"
_TR = r"(?s)<tr[^>]*>(.*?)</tr>"


def _table(cls: str):
    return F.regexp_extract("html", r'(?s)<table[^>]*class="' + cls + r'"[^>]*>(.*?)</table>', 1)


def _cells(row_col):
    return F.transform(F.regexp_extract_all(row_col, F.lit(_TD), 1), lambda c: strip_tags(c))


WEATHER_CELLS = {"t": 5, "r": 15, "s": 17}


def page_pairs(pages: DataFrame) -> DataFrame:
    """Row pairs of every archive page: the n-th time row with the n-th data row.

    Columns: page_id, station_id, period, pos, time_cells, data_cells, n_time, n_data.
    A row without a partner has null on the missing side.
    """
    p = pages.select(
        "page_id", "station_id", "period",
        F.regexp_extract_all(_table("archive-time"), F.lit(_TR), 1).alias("_tr"),
        F.regexp_extract_all(_table("archive-data"), F.lit(_TR), 1).alias("_dr"))
    z = p.select("page_id", "station_id", "period", F.size("_tr").alias("n_time"),
                 F.size("_dr").alias("n_data"),
                 F.posexplode(F.arrays_zip(F.col("_tr").alias("t"), F.col("_dr").alias("d"))).alias("pos", "z"))
    return z.select("page_id", "station_id", "period", "pos", "n_time", "n_data",
                    F.when(F.col("z.t").isNotNull(), _cells("z.t")).alias("time_cells"),
                    F.when(F.col("z.d").isNotNull(), _cells("z.d")).alias("data_cells"))


def page_rows(pages: DataFrame) -> DataFrame:
    """Every row pair read as an observation; ``reason`` says why it can't be one, null if it is."""
    pr = page_pairs(pages)
    tc = F.col("time_cells")
    hour = F.get(tc, 0).try_cast("int")
    ddmm = F.split(F.get(tc, 1), r"\.")
    day, month = F.get(ddmm, 0).try_cast("int"), F.get(ddmm, 1).try_cast("int")
    year = F.substring("period", 1, 4).try_cast("int")
    utc = F.try_make_timestamp_ntz(year, month, day, hour, F.lit(0), F.lit(0)).cast("timestamp")
    vals = [point_decimal(F.get(F.col("data_cells"), i)).alias(name) for name, i in WEATHER_CELLS.items()]
    reason = (F.when(F.col("time_cells").isNull() | F.col("data_cells").isNull(), "unpaired")
               .when(F.col("utc").isNull(), "bad_time"))
    return (pr.select("page_id", "station_id", "pos", F.array_join("time_cells", " ").alias("time_text"), "time_cells", "data_cells",
                      utc.alias("utc"), *vals)
            .withColumn("reason", reason).drop("time_cells", "data_cells"))


def weather_page_rows(pages: DataFrame) -> DataFrame:
    """Hourly observations from archive pages, one per (station_id, utc); larger page_id wins, then the first pair."""
    g = page_rows(pages).where("reason is null").groupBy("station_id", "utc").agg(
        F.max_by(F.struct("t", "r", "s"), F.struct("page_id", -F.col("pos"))).alias("w"))
    return g.select("station_id", "utc", "w.t", "w.r", "w.s")


def weather_page_rejects(pages: DataFrame) -> DataFrame:
    """Pairs that could not become an observation, with page_id, position and reason."""
    return page_rows(pages).where("reason is not null").select("page_id", "station_id", "pos", "reason", "time_text")


def weather_cell_report(pages: DataFrame) -> DataFrame:
    """Per page and field: data cells that are neither blank nor a decimal, plus unpaired rows."""
    pr = page_pairs(pages).where(F.col("data_cells").isNotNull())
    fields = F.array(*[F.struct(F.lit(n).alias("field"), F.get(F.col("data_cells"), i).alias("cell"))
                       for n, i in WEATHER_CELLS.items()])
    c = pr.select("page_id", F.abs(F.col("n_time") - F.col("n_data")).cast("bigint").alias("unpaired"),
                  F.explode(fields).alias("f"))
    bad = (F.col("f.cell").isNotNull() & ~is_blank_cell("f.cell", ("—",))
           & point_decimal("f.cell").isNull())
    return (c.where(bad).groupBy("page_id", F.col("f.field").alias("field"))
            .agg(F.count(F.lit(1)).alias("bad"), F.max("unpaired").alias("unpaired")))


LINK_ITEM = r'(?s)<li[^>]*>\s*<a[^>]*href="([^"]*)"[^>]*>(.*?)</a>'


def link_list(pages: DataFrame, item_pattern: str = LINK_ITEM) -> DataFrame:
    """Links of the list items of every page: (page_id, pos, href, text), in page order.

    Archive index pages list their stations this way (href = station path,
    text = place name). Each page is parsed on its own, so this is a narrow
    map over the page table with no shuffle.
    """
    p = pages.select("page_id", F.regexp_extract_all("html", F.lit(item_pattern), 1).alias("_h"),
                     F.regexp_extract_all("html", F.lit(item_pattern), 2).alias("_t"))
    z = p.select("page_id", F.posexplode(F.arrays_zip(F.col("_h").alias("h"), F.col("_t").alias("t")))
                 .alias("pos", "z"))
    return z.select("page_id", "pos", F.col("z.h").alias("href"), strip_tags("z.t").alias("text"))


# Products of the four price columns of the grain spreadsheet, in column order.
SHEET_PRODUCTS = {
    "price_1": "Wheat, class 4, 1 t",
    "price_2": "Rye, food grade, 1 t",
    "price_3": "Wheat, class 3, 1 t",
    "price_4": "Maize, feed grade, 1 t",
}


def sheet_prices(sheet: DataFrame, products: dict | None = None, feed: str = MONITORING_FEED) -> DataFrame:
    """Long weekly prices from the wide spreadsheet.

    A region written in capitals takes the spelling of the same region written
    otherwise elsewhere in the sheet. Exact repeats collapse; two prices for one
    key keep the larger.
    """
    products = products or SHEET_PRODUCTS
    cols = list(products)
    long = (sheet.withColumn("region", clean_name("region"))
            .unpivot(["region", "ymd"], cols, "_col", "price")
            .where(F.col("price").isNotNull() & (F.col("price") != 0) & F.col("ymd").isNotNull()))
    mapping = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(products[c]))])
    spell = (sheet.select(clean_name("region").alias("region")).distinct()
             .groupBy(F.upper("region").alias("_up"))
             .agg(F.coalesce(F.min(F.when(F.col("region") != F.upper("region"), F.col("region"))),
                             F.min("region")).alias("_canon")))
    long = long.join(spell, F.upper(long["region"]) == spell["_up"], "left")
    g = long.groupBy(F.col("_canon").alias("region"), mapping[F.col("_col")].alias("product"),
                     F.to_date("ymd").alias("ymd")).agg(F.max("price").alias("price"))
    return g.select("region", "product", "ymd", "price", F.lit(feed).alias("type_price"))
