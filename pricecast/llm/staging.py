"""Intermediate tables in the session's shared work folder, and files that tasks read and write there."""
from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame

from pricecast.session import new_run_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs the tasks it ran and not the whole lineage.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path behind a shared folder given as a URI or an absolute path."""
    return fs.FileSystem.from_uri(uri)
