"""Writing result tables.

Upserts re-write only the partitions that new rows touch (dynamic partition
overwrite). The merged rows are checkpointed into the session's shared
checkpoint folder first, so the write never reads the files it replaces, and
re-running a batch after a failure produces the same table: the winner of
every key is chosen deterministically and exact repeats collapse.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from pricecast.session import path_exists, work_dir


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Write ``df`` as parquet, optionally partitioned; overwrite makes reruns idempotent."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def upsert(spark: SparkSession, new_rows: DataFrame, path: str, keys: Sequence[str],
           order: Sequence[str], partition_by: Sequence[str]) -> None:
    """Merge ``new_rows`` into the parquet table at ``path`` by ``keys``.

    For every key the row with the greatest ``order`` tuple wins (existing or
    new). Partition columns must be part of the key, so a key never moves
    between partitions; only partitions present in ``new_rows`` are rewritten.
    """
    missing = [c for c in partition_by if c not in keys]
    if missing:
        raise ValueError(f"partition columns {missing} must be key columns")
    cols = new_rows.columns
    if path_exists(spark, path):
        old = spark.read.parquet(path).select(*cols)
        touched = new_rows.select(*partition_by).distinct()
        candidates = old.join(touched, list(partition_by), "left_semi").unionByName(new_rows)
    else:
        candidates = new_rows
    rest = [c for c in cols if c not in keys]
    merged = candidates.groupBy(*keys).agg(
        F.max_by(F.struct(*rest), F.struct(*order, *rest)).alias("_w"))
    merged = merged.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in rest]).select(*cols)
    work_dir(spark)
    merged = merged.checkpoint(eager=True)
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        merged.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)


def wide_vector(df: DataFrame, array_col: str, prefix: str = "a", size: int = 41) -> DataFrame:
    """Project an array column into ``size`` columns a0..a{size-1} for row-oriented consumers."""
    keep = [c for c in df.columns if c != array_col]
    return df.select(*keep, *[F.col(array_col)[i].alias(f"{prefix}{i}") for i in range(size)])


def stamped(rows: DataFrame) -> DataFrame:
    """``rows`` with the time of this write, so that a later write of a key replaces an earlier one."""
    return rows.withColumn("written_at", F.current_timestamp())
