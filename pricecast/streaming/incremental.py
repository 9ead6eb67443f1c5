"""Streams of landed rows folded into clean tables with Structured Streaming.

Each micro-batch is merged with ``foreachBatch``. Prices are added to the history
as a landing named after the batch. Weather is upserted into a keyed store (only
the partitions it touches are rewritten), then the derived rows of the touched
months are recomputed from the store. Winners are chosen by a total order, so
replaying a batch after a failure or restart leaves the same tables, and the
stream's checkpoint makes sure no batch is lost.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pricecast.plans.histories import compact_prices, merge_prices, read_prices
from pricecast.plans.prices import CLEAN_PRICE_ROWS_CTE
from pricecast.plans.weather import CLEAN_WEATHER_CTE
from pricecast.session import new_run_dir, path_exists
from pricecast.sinks.tables import upsert
from pricecast.sources.tables import as_utc_timestamps

SENSOR_CODE = 999.9
COMPACT_EVERY = 50


def landed_stream(spark: SparkSession, data_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """Rows of a landed table as a file stream (new files are picked up as they land).

    Every file or dataset folder in ``data_dir`` whose name starts with the table name
    belongs to the table; the schema is read from the files already there.
    """
    files = f"{data_dir.rstrip('/')}/{table}*.parquet"
    r = spark.readStream.schema(spark.read.parquet(files).schema).option("latestFirst", "false")
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return as_utc_timestamps(r.parquet(files))


def _run(stream: DataFrame, fn, checkpoint: str) -> None:
    q = (stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def weather_month_means(store: DataFrame) -> DataFrame:
    """Monthly station means of a de-duplicated observation store (sensor codes dropped)."""
    t = F.when(F.col("t") != SENSOR_CODE, F.col("t"))
    return store.groupBy("station_id", F.col("month").alias("ymd")).agg(
        F.avg(t).alias("t_mean"), F.sum("r").alias("r_sum"), F.countDistinct("utc").alias("reports"))


def weather_monthly_batch(spark: SparkSession, batch: DataFrame, store_path: str, monthly_path: str) -> None:
    """Fold one batch of landed observations into the store and refresh the touched months."""
    rows = batch.select("station_id", "utc", "t", "r", "s", "loaded_at",
                        F.trunc(F.to_date("utc"), "month").alias("month"))
    order = [F.col("loaded_at"), F.col("t").isNotNull(), F.col("t"), F.col("r").isNotNull(), F.col("r"),
             F.col("s").isNotNull(), F.col("s")]
    upsert(spark, rows, store_path, ["month", "station_id", "utc"], order, ["month"])
    touched = rows.select("month").distinct()
    store = spark.read.parquet(store_path).join(touched, "month", "left_semi")
    monthly = weather_month_means(store)
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        monthly.write.mode("overwrite").partitionBy("ymd").parquet(monthly_path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)


def weather_monthly_incremental(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                max_files: int | None = None) -> DataFrame:
    """Monthly station means maintained from the landed observation stream.

    ``out_dir`` holds the store, the monthly table and the stream checkpoint;
    running again with the same ``out_dir`` resumes where the last run stopped.
    """
    out = out_dir or new_run_dir(spark, "weather-monthly")
    store, monthly = f"{out}/store", f"{out}/monthly"

    def fold(batch, _epoch):
        if not batch.isEmpty():
            weather_monthly_batch(spark, batch, store, monthly)

    _run(landed_stream(spark, data_dir, "weather_obs", max_files), fold, f"{out}/checkpoint")
    if not path_exists(spark, monthly):
        return spark.createDataFrame([], "station_id string, ymd date, t_mean double, r_sum double, reports bigint")
    return spark.read.parquet(monthly).select("station_id", F.col("ymd").cast("date").alias("ymd"),
                                              "t_mean", "r_sum", "reports")


def price_history_incremental(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """Clean price history maintained from the landed price stream (0 read as not observed).

    A batch adds its own rows to the history and rewrites none. Every ``COMPACT_EVERY``
    batches they are joined, so reads don't slow down as batches pile up.
    """
    out = out_dir or new_run_dir(spark, "price-history")
    hist = f"{out}/history"

    def fold(batch, epoch):
        if not batch.isEmpty():
            merge_prices(batch, hist, f"batch-{epoch}")
        if epoch % COMPACT_EVERY == COMPACT_EVERY - 1 and path_exists(spark, hist):
            compact_prices(spark, hist)

    _run(landed_stream(spark, data_dir, "price_obs", max_files), fold, f"{out}/checkpoint")
    if not path_exists(spark, hist):
        return spark.createDataFrame(
            [], "region string, product string, ymd date, type_price string, price double, loaded_at timestamp")
    return read_prices(spark, hist).drop("observations")


# Reference SQL (DuckDB): the batch results the streams must end with.
WEATHER_MONTHLY_INCREMENTAL_SQL = "WITH " + CLEAN_WEATHER_CTE + """
SELECT station_id, CAST(date_trunc('month', utc) AS DATE) AS ymd, avg(t) AS t_mean, sum(r) AS r_sum,
       count(DISTINCT utc) AS reports
FROM cw GROUP BY station_id, date_trunc('month', utc)
"""

PRICE_HISTORY_INCREMENTAL_SQL = "WITH " + CLEAN_PRICE_ROWS_CTE + """
SELECT region, product, ymd, type_price, price, loaded_at FROM clean
"""
