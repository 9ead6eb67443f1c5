"""Mixing document sources to target weights by random replication."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from pricecast.llm.staging import stage

SMALL_TABLE_ROWS = 10_000


def _poisson_steps(mean: Column) -> Column:
    """P(count <= k) for k = 0, 1, ... up to where double precision ends.

    Works on logarithms, so that large means do not underflow.
    """
    last = F.ceil(mean + F.lit(12) * F.sqrt(mean) + F.lit(40)).cast("int")
    first = F.exp(-mean)
    start = F.struct((-mean).alias("log_p"), first.alias("sum"), F.array(first).alias("steps"))

    def add(acc: Column, k: Column) -> Column:
        log_p = acc["log_p"] + F.log(mean) - F.log(k.cast("double"))
        total = acc["sum"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("sum"), F.concat(acc["steps"], F.array(total)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), last), start, add, lambda acc: acc["steps"])


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, smoothing: float = 0.5) -> DataFrame:
    """Mean number of copies per document of each source: ``source``, ``chars``, ``rate``.

    The copies together have about as many characters as ``docs``. A source's
    share of them is its entry in ``weights`` over their sum (a source without an
    entry gets none); without ``weights`` it is proportional to the source's
    characters to the power ``smoothing``, which lifts small sources.
    """
    sizes = stage(docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("chars")), "source-sizes")
    if weights is None:
        target = F.pow(F.col("chars").cast("double"), F.lit(smoothing))
    else:
        target = F.lit(0.0)
        for source, weight in weights.items():
            target = F.when(F.col("source") == source, F.lit(float(weight))).otherwise(target)
    chars, targets = sizes.agg(F.sum("chars"), F.sum(target)).first()
    scale = chars / targets if targets else 0.0
    return sizes.withColumn("rate", target * F.lit(scale) / F.col("chars"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, smoothing: float = 0.5, seed: int = 0) -> DataFrame:
    """``docs`` replicated so that sources have their target weights, in a new global order.

    Each document's number of copies is drawn from a Poisson distribution whose
    mean is its source's repetition rate (``repetition_rates``), by inverting the
    distribution at a number hashed from ``seed``, doc_id and text: a rerun gives
    the same copies, and equal rows get equal counts. Copies are shuffled over all
    partitions and sorted by a hash within them.

    Needs ``doc_id``, ``text`` and ``source`` and returns the columns of ``docs``,
    whatever their names. A null source is a source of its own (without an entry
    in ``weights``); a null or empty text counts as one character; an empty table
    stays empty.
    """
    steps = F.when(F.col("rate") > 0, _poisson_steps(F.col("rate"))).otherwise(F.array().cast("array<double>"))
    rates = stage(repetition_rates(docs, weights, smoothing).select(F.col("source").alias("_source"), steps.alias("_steps")), "rates")
    small = rates.limit(SMALL_TABLE_ROWS + 1).count() <= SMALL_TABLE_ROWS
    rows = docs.select(F.struct("*").alias("_doc"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("_key"))
    draw = F.shiftrightunsigned("_key", 11) * F.lit(2.0 ** -53)
    copies = (rows.join(F.broadcast(rates) if small else rates, F.col("_doc.source").eqNullSafe(F.col("_source")))
              .withColumn("_draw", draw)
              .withColumn("_copies", F.size(F.filter("_steps", lambda p: p <= F.col("_draw"))))
              .select("_doc", "_key", F.posexplode(F.array_repeat(F.lit(0), F.col("_copies"))).alias("_copy", "_none"))
              .select("_doc", F.xxhash64("_key", "_copy").alias("_place")))
    return copies.repartition("_place").sortWithinPartitions("_place").select("_doc.*")
