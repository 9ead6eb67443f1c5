"""Reproducible global shuffle into shards by a keyed permutation of row numbers."""
from __future__ import annotations

import math
import struct

import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from pricecast.llm.staging import stage

ROUNDS = 6


def _sides(n_rows: int) -> tuple[int, int]:
    """Two near equal numbers whose product is ``n_rows`` or just above."""
    a = math.isqrt(max(n_rows, 1) - 1) + 1
    return a, -(-max(n_rows, 1) // a)


def _mix(value: int, key: int) -> int:
    """What ``xxhash64(value, key)`` gives in SQL, for two longs."""
    h = xxhash.xxh64_intdigest(struct.pack("<q", value), 42)
    h = xxhash.xxh64_intdigest(struct.pack("<q", key), h)
    return h - (1 << 64) if h >> 63 else h


def _permute(x: int, a: int, b: int, seed: int) -> int:
    left, right = x % a, x // a
    for k in range(ROUNDS):
        left, right = right, (left + _mix(right, seed + k)) % (b if k % 2 else a)
    return left + a * right


def position(row: int, n_rows: int, seed: int = 0) -> int:
    """Where row number ``row`` of ``n_rows`` goes: shard ``position % shards``, slot ``position // shards``."""
    a, b = _sides(n_rows)
    row = _permute(row, a, b, seed)
    while row >= n_rows:
        row = _permute(row, a, b, seed)
    return row


def _longest_walk(n_rows: int, seed: int) -> int:
    """Most permutation steps any row needs.

    A walk leaves the row numbers only through the few (under the square root
    of ``n_rows``) spare numbers of the domain, so following those tells.
    """
    a, b = _sides(n_rows)
    steps: dict[int, int] = {}
    for spare in range(n_rows, a * b):
        chain = []
        while spare >= n_rows and spare not in steps and spare not in chain[:1]:
            chain.append(spare)
            spare = _permute(spare, a, b, seed)
        known = steps.get(spare, 0)
        for k, x in enumerate(reversed(chain)):
            steps[x] = known + k + 1
    return 1 + max(steps.values(), default=0)


def numbered(rows: DataFrame, order: list[str], name: str = "row") -> DataFrame:
    """``rows`` with a gapless global row number in ``order``, from 0.

    One range shuffle sorts the rows; a task's rows then follow those of all
    earlier tasks, whose counts form a table of one row per task. Rows equal in
    ``order`` are told apart by where they were read, which also spreads a
    value that most rows share.
    """
    rows = rows.withColumn("_read", F.monotonically_increasing_id())
    keys = [*order, "_read"]
    placed = stage(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_read")
                   .withColumn("_at", F.monotonically_increasing_id()), "numbered")
    placed = placed.withColumn("_task", F.shiftright("_at", 33))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("_task").agg(F.count("*").alias("_n"))
    starts = counts.select("_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return (placed.join(F.broadcast(starts), "_task")  # one row per task of the sort
            .withColumn(name, F.col("_start") + F.col("_at").bitwiseAND((1 << 33) - 1))
            .drop("_task", "_at", "_start"))


def _round(left: Column, right: Column, key: int, size: int) -> Column:
    return F.pmod(left + F.pmod(F.xxhash64(right, F.lit(key).cast("long")), F.lit(size)), F.lit(size))


def shard_rows(rows: DataFrame, order: list[str], n_shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``: a keyed shuffle whose shards differ by one row at most.

    Row numbers in ``order`` pass through a Feistel permutation of a domain just
    above the row count; numbers that land outside walk on until they are inside.
    ``position`` computes the same place for any row number without Spark. The
    result depends on the rows, ``order`` and ``seed`` only, not on files or tasks;
    rows that are equal in ``order`` may swap places. An empty table stays empty.
    ``rows`` must not have columns named ``shard`` or ``slot``.
    """
    out = numbered(rows, order, "_x")
    n_rows = out.count()
    a, b = _sides(n_rows)
    for step in range(_longest_walk(n_rows, seed) if n_rows else 0):
        out = out.withColumns({"_l": F.pmod("_x", F.lit(a)), "_r": F.expr(f"_x div {a}")})
        for k in range(ROUNDS):
            out = out.withColumns({"_l": F.col("_r"), "_r": _round(F.col("_l"), F.col("_r"), seed + k, b if k % 2 else a)})
        moved = F.col("_l") + F.lit(a) * F.col("_r")
        out = out.withColumn("_x", F.when(F.col("_x") < n_rows, F.col("_x")).otherwise(moved) if step else moved)
    return (out.withColumns({"shard": F.pmod("_x", F.lit(n_shards)).cast("int"),
                             "slot": F.expr(f"_x div {n_shards}")})
            .drop("_x", "_l", "_r"))


def shard_documents(docs: DataFrame, n_shards: int = 40, seed: int = 0) -> DataFrame:
    """Shard and slot of every document of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16 for its record
    header), ``text_crc32``, ``shard`` and ``slot``. Only these small columns are
    shuffled, never the texts. A null text has no bytes and checksum 0; null and
    repeated doc_ids and repeated rows each get a slot of their own; other
    columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_rows(rows, ["doc_id", "text_crc32", "size"], n_shards, seed)
