"""Landed tables: one parquet dataset per table name under a data folder.

Only the columns a job selects are read (Catalyst prunes the scan), and
filters on the returned DataFrames reach the parquet reader.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import TimestampNTZType


def as_utc_timestamps(df: DataFrame) -> DataFrame:
    """Read wall-clock timestamps as UTC instants (``timestamp``), leaving other columns as they are.

    Landed files store UTC times without a zone flag, which Spark reads as
    ``timestamp_ntz``; every job works on ``timestamp`` in a UTC session.
    """
    ntz = {f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)}
    if not ntz:
        return df
    return df.select(*[F.col(c).cast("timestamp").alias(c) if c in ntz else F.col(c) for c in df.columns])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The landed table ``name`` stored as ``{data_dir}/{name}.parquet``, timestamps as UTC instants."""
    return as_utc_timestamps(spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet"))
