"""Spreading CPU-heavy per-series work over every task slot.

Model fits run in pandas UDFs whose cost is in Python, not in the bytes
shuffled. Adaptive execution sizes shuffle partitions by bytes, so a few
kilobytes of series arrays would collapse into one task and run serially. An
explicit partition count is kept as given, so these helpers ask for enough
partitions to occupy every core.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def task_slots(df: DataFrame, per_core: int = 2) -> int:
    """Partitions that keep every core busy with a little slack for uneven groups."""
    return max(1, df.sparkSession.sparkContext.defaultParallelism * per_core)


def spread_rows(df: DataFrame, per_core: int = 2) -> DataFrame:
    """Round-robin rows over all task slots (for row-wise model work in mapInPandas)."""
    return df.repartition(task_slots(df, per_core))


def spread_groups(df: DataFrame, keys: Sequence[str], per_core: int = 2) -> DataFrame:
    """Hash-partition by ``keys`` over all task slots; a following groupBy on the same keys reuses it."""
    return df.repartition(task_slots(df, per_core), *keys)


def stable_order(df: DataFrame, keys: Sequence[str], order: Sequence[str], partitions: int = 8) -> DataFrame:
    """Fix which rows share a partition and their order inside it.

    Learners that sample per partition (tree split candidates) then see the
    same rows in the same order on every run and every cluster, so a fixed seed
    gives the same model; shuffle output alone arrives in no fixed order. Another
    number of ``partitions`` may give another model.
    """
    return df.repartition(partitions, *keys).sortWithinPartitions(*keys, *order)
