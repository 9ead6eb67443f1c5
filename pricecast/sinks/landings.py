"""History tables that grow by landings, each of which counts once however often it is merged.

A landing is stored as the partial result of its own rows, in a partition of its
own, so merging it writes only its rows and writing it again replaces them. A
read combines the partial results by key. ``compact`` replaces all landings so
far by their combination when reads get slow.
"""
from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from pricecast.session import path_exists

COMBINED = "combined-"


def landing_periods(rows: DataFrame, column: str, periods: int = 3) -> Iterator[tuple[str, DataFrame]]:
    """``rows`` in ``periods`` landings of equal length by the number or timestamp ``column``, named after their place.

    Refilling a history in the same periods gives the same landings.
    """
    at = F.unix_micros(column) if dict(rows.dtypes)[column] == "timestamp" else F.col(column).cast("long")
    first, last = rows.agg(F.min(at), F.max(at)).first()
    if first is None:  # nothing landed yet
        first = last = 0
    length = (last - first) // periods + 1
    for k in range(periods):
        yield f"{column}-{k + 1}-of-{periods}", rows.where(at.between(first + k * length, first + (k + 1) * length - 1))


def _combined(spark: SparkSession, path: str) -> dict[str, str]:
    """Landings that a combination has replaced, and that combination."""
    log = f"{path}/_combined"
    return {r["landing"]: r["combined"] for r in spark.read.parquet(log).collect()} if path_exists(spark, log) else {}


def merge_landing(rows: DataFrame, path: str, landing: str, partition_by: Sequence[str]) -> None:
    """Add the partial results ``rows`` of one landing; merging it again, or after a stop half way, changes nothing."""
    spark = rows.sparkSession
    if landing not in _combined(spark, path):
        (rows.withColumn("landing", F.lit(landing)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("landing", *partition_by).parquet(path))


def read_landings(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Partial results (``schema``) of all landings at ``path``; choosing by partition columns reads only their files."""
    replaced = _combined(spark, path)  # one row per landing
    landing = F.col("landing")
    current = ~landing.startswith(COMBINED) | landing.isin(list(replaced.values()))
    return (spark.read.schema(f"{schema}, landing string").parquet(path)
            .where(current & ~landing.isin(list(replaced))).drop("landing"))


def compact(spark: SparkSession, path: str, schema: str, combine: Callable[[DataFrame], DataFrame], partition_by: Sequence[str]) -> None:
    """Write the combination of all landings so far as one, which then stands for them.

    It counts from the moment its last line is logged, so a stop before that leaves the
    table as it was. The files of replaced landings may be deleted once no reader uses them.
    """
    replaced = _combined(spark, path)
    stored = {r[0] for r in spark.read.schema(f"{schema}, landing string").parquet(path).select("landing").distinct().collect()}
    current = {n for n in stored - set(replaced) if not n.startswith(COMBINED) or n in replaced.values()}
    if current:
        name = COMBINED + uuid.uuid4().hex
        merge_landing(combine(read_landings(spark, path, schema)), path, name, partition_by)
        log = spark.createDataFrame([(n, name) for n in sorted(current)], "landing string, combined string")
        log.coalesce(1).write.mode("append").parquet(f"{path}/_combined")
