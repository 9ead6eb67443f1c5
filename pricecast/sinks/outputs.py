"""Writers that store each job's result the way its consumers read it.

Every writer is safe to re-run: keyed tables go through ``upsert`` (the
winner of a key is chosen by a total order, exact repeats collapse), and
append-only tables are keyed by the run that produced them, so writing the
same run twice replaces its rows instead of doubling them.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pricecast.session import path_exists
from pricecast.sinks.tables import stamped, upsert, wide_vector, write_table

SERIES = ["region", "product", "type_price"]


def write_clean_history(spark: SparkSession, clean: DataFrame, path: str) -> None:
    """Upsert the clean price history; a later ``loaded_at`` (then larger price) replaces an older version."""
    rows = clean.select("region", "product", "ymd", "type_price", "price", "loaded_at", "observations",
                        F.year("ymd").alias("year"))
    upsert(spark, rows, path, ["year", "region", "product", "ymd", "type_price"],
           ["loaded_at", "price", "observations"], ["year"])


def append_sheet_prices(spark: SparkSession, sheet_rows: DataFrame, path: str) -> None:
    """Add unpivoted spreadsheet prices (feed ``smpb``) to the price history keyed by series and date.

    Re-sending a quote keeps the larger price, as the sheet reader does.
    """
    rows = sheet_rows.select("region", "product", "ymd", "price", F.lit("smpb").alias("type_price"))
    upsert(spark, rows, path, ["type_price", "region", "product", "ymd"], ["price"], ["type_price"])


def append_holdout_facts(spark: SparkSession, facts: DataFrame, path: str) -> None:
    """Add hold-out actuals to the facts table; a series month stored again keeps its latest price."""
    rows = facts.select(*SERIES, "ymd", "price", F.year("ymd").alias("year"))
    upsert(spark, stamped(rows), path, ["year", *SERIES, "ymd"], ["written_at"], ["year"])


def write_wide_vectors(vectors: DataFrame, path: str, array_col: str = "acf", size: int = 41) -> None:
    """Write one row per series with the vector spread over columns a0..a{size-1} (overwrites)."""
    write_table(wide_vector(vectors, array_col, "a", size), path)


def append_forecasts(spark: SparkSession, band: DataFrame, path: str, model: str) -> None:
    """Add forecast band rows under a model name, keyed by planning date, series, run, criterion and step.

    Writing the same planning date and model again replaces those rows.
    """
    rows = band.withColumn("model", F.lit(model))
    keys = ["model", "planning_date", *SERIES, "run_id", "criterion", "h"]
    upsert(spark, stamped(rows), path, keys, ["written_at"], ["model", "planning_date"])


def write_forecast_run(spark: SparkSession, run: DataFrame, path: str) -> None:
    """Store a forecast run stamped with the run timestamp; the run id partitions the table.

    A run id written again replaces its own partition and leaves other runs alone.
    """
    rows = run.withColumn("date_predict", F.current_timestamp())
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        rows.write.mode("overwrite").partitionBy("run_id").parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)


def append_orders(spark: SparkSession, orders: DataFrame, path: str) -> None:
    """Add the orders of a search to the stored orders; a run id written again replaces its rows of the same series."""
    upsert(spark, stamped(orders), path, ["run_id", *SERIES, "criterion"], ["written_at"], ["run_id"])


def write_screened(screened: DataFrame, history_path: str, quarantine_path: str) -> None:
    """Write suspect prices to a quarantine table and the others as the history for models (both are replaced)."""
    write_table(screened.where("suspect").drop("suspect"), quarantine_path)
    write_table(screened.where("not suspect").select(*SERIES, "ymd", "price"), history_path)


def append_stations(spark: SparkSession, register: DataFrame, path: str) -> None:
    """Add the stations that the table at ``path`` lacks; a rerun adds none twice."""
    new = register.select("station_id", "region", "city")
    if path_exists(spark, path):
        new = new.join(spark.read.parquet(path).select("station_id"), "station_id", "left_anti")
    write_table(new, path, mode="append")
