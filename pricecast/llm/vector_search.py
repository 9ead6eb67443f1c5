"""Exact search for the largest inner products with a pivot-distance index."""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from pricecast.llm.staging import stage

BLOCK_ROWS = 16_384
QUERY_ROWS = 32_768
SLICE_ROWS = 1_024
VISIT_ROWS = 8_192
LARGEST = 2.0 ** 62
_SLACK = 1e-6


def _lift(x: np.ndarray, top: float) -> np.ndarray:
    """Vectors with one more coordinate, so that all have squared length ``top``.

    Among them the nearest to a query is that with the largest inner product.
    """
    return np.column_stack([x, np.sqrt(np.maximum(top - np.einsum("ij,ij->i", x, x), 0))])


def _distances(q: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = np.einsum("ij,ij->i", q, q)[:, None] + np.einsum("ij,ij->i", pivots, pivots) - 2 * q @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def _top(scores: np.ndarray, names: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest scores of each row with their names, equal scores by smaller name."""
    row, at = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, -k:].min(axis=1)[:, None])
    order = np.lexsort((names[row, at], -scores[row, at], row))
    row, at = row[order], at[order]
    first = np.searchsorted(row, np.arange(len(scores)))
    chosen = first[:, None] + np.arange(k)
    return scores[row[chosen], at[chosen]], names[row[chosen], at[chosen]]


def _repeated(times: np.ndarray, rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each index of ``times`` that often, with a count from 0 beside it, in parts of up to ``rows``."""
    ends = np.cumsum(times)
    for start in range(0, int(times.sum()), rows):
        at = np.arange(start, min(start + rows, ends[-1]))
        index = np.searchsorted(ends, at, side="right")
        yield index, at - ends[index] + times[index]


def _search(points: pd.DataFrame, queries: pd.DataFrame, k: int, top: float) -> pd.DataFrame:
    """Best ``k`` points of one index block for each query of one query block that visits it.

    Queries are scored in slices of similar distance to the pivot, so that memory
    for scores doesn't grow with their number.
    """
    if not len(points) or not len(queries):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    points, queries = points.sort_values(["radius", "vec_id"]), queries.sort_values(["away", "query_id"])
    ids, radius = points["vec_id"].to_numpy(), points["radius"].to_numpy()
    x = np.stack(points["vector"].to_numpy()).astype(np.float64)
    return pd.concat([_search_slice(ids, radius, x, queries[s:s + SLICE_ROWS], k, top) for s in range(0, len(queries), SLICE_ROWS)])


def _search_slice(ids: np.ndarray, radius: np.ndarray, x: np.ndarray, queries: pd.DataFrame, k: int, top: float) -> pd.DataFrame:
    """Best ``k`` of the points ``x``, sorted by distance to their pivot, for each query.

    Points are read in slices, nearest to the queries' own distance first. A slice
    is skipped for queries whose distance to the pivot differs from it by more than
    that to their k-th best so far.
    """
    q = np.stack(queries["vector"].to_numpy()).astype(np.float64)
    q_ids, away = queries["query_id"].to_numpy(), queries["away"].to_numpy()
    reach2 = np.einsum("ij,ij->i", q, q) + top
    floor = queries["floor"].to_numpy().astype(np.float64)
    best_score = np.full((len(q), k), -np.inf)
    best_id = np.full((len(q), k), np.iinfo(np.int64).max)
    slices = [slice(s, s + SLICE_ROWS) for s in range(0, len(x), SLICE_ROWS)]
    middle = np.median(away)
    for part in sorted(slices, key=lambda s: max(radius[s][0] - middle, middle - radius[s][-1])):
        bound = np.sqrt(np.maximum(reach2 - 2 * np.maximum(floor, best_score[:, -1]), 0)) + _SLACK
        near = np.flatnonzero(np.maximum(radius[part][0] - away, away - radius[part][-1]) <= bound)
        if not len(near):
            continue
        score = q[near] @ x[part].T
        score[q_ids[near][:, None] == ids[part]] = -np.inf
        scores = np.concatenate([best_score[near], score], axis=1)
        names = np.concatenate([best_id[near], np.broadcast_to(ids[part], score.shape)], axis=1)
        best_score[near], best_id[near] = _top(scores, names, k)
    row, at = np.nonzero(np.isfinite(best_score))
    return pd.DataFrame({"query_id": q_ids[row], "vec_id": best_id[row, at], "score": np.clip(best_score[row, at], -LARGEST, LARGEST).astype(np.int64)})


def largest_inner_products(points: DataFrame, queries: DataFrame, k: int = 5, n_pivots: int = 32, n_rings: int = 4,
                           sample_rows: int = 4_096) -> DataFrame:
    """For each of ``queries`` the ``k`` rows of ``points`` with the largest inner product, exactly.

    Both tables have ``vec_id`` and ``vector``, an array of integers without nulls.
    Vectors of each length are searched apart, those without components not at all.
    Scores are exact while squared lengths stay below 2**53. ``sample_rows`` points, the first by hash of vec_id, supply
    the pivots, ring bounds and each query's first lower bound. Every point is keyed
    by its nearest pivot and its distance to it, in a space where the largest inner
    product is the smallest distance. Rings of that order are cut into blocks of
    about ``BLOCK_ROWS``; a query visits those that the triangle inequality cannot
    rule out. Queries are cut into blocks of about ``QUERY_ROWS``, and each meets its
    own copy of the points, so no task holds all queries.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller vec_id. A row never matches its own vec_id; fewer than ``k`` points give
    fewer rows; of rows with one vec_id only the least vector counts; null vec_ids
    take no part.
    """
    clean = [t.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>")).where("vec_id is not null")
             .groupBy("vec_id").agg(F.min("vector").alias("vector")) for t in (points, queries)]
    points, queries = stage(clean[0], "points"), clean[1]
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    tops = points.where(F.size("vector") > 0).groupBy(F.size("vector").alias("length")).agg(F.max(square).alias("top")).collect()
    found = None
    for length, top in sorted(tops):
        own = [t.where(F.size("vector") == length) for t in (points, queries)] if len(tops) > 1 else (points, queries)
        rows = _search_length(*own, top, k, n_pivots, n_rings, sample_rows)
        found = rows if found is None else found.unionByName(rows)
    if found is None:
        return points.limit(0).select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score"))
    return found


def _search_length(points: DataFrame, queries: DataFrame, top: float, k: int, n_pivots: int, n_rings: int, sample_rows: int) -> DataFrame:
    """``largest_inner_products`` among vectors of one length, the largest squared length being ``top``."""
    sample = points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toPandas()
    sample_ids = sample["vec_id"].to_numpy()
    sample_x = np.stack(sample["vector"].to_numpy()).astype(np.float64)
    lifted = _lift(sample_x, top)
    # Of equal pivots only the first would get points.
    pivots = lifted[np.sort(np.unique(sample_x, axis=0, return_index=True)[1])[:n_pivots]]
    from_pivots = _distances(lifted, pivots)
    nearest, distance = from_pivots.argmin(axis=1), from_pivots.min(axis=1)
    # Rounding can leave a pivot beside another one without sample rows.
    edges = np.array([np.quantile(own if len(own := distance[nearest == p]) else [0.0], np.arange(1, n_rings) / n_rings)
                      for p in range(len(pivots))])

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            away = _distances(_lift(np.array(batch.column("vector").to_pylist(), dtype=np.float64), top), pivots)
            pivot, radius = away.argmin(axis=1), away.min(axis=1)
            ring = pivot * n_rings + (radius[:, None] > edges[pivot]).sum(axis=1)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("vec_id", "vector")), pa.array(ring.astype(np.int32)), pa.array(radius)],
                                             ["vec_id", "vector", "ring", "radius"])

    keyed = stage(points.mapInArrow(key, "vec_id bigint, vector array<bigint>, ring int, radius double"), "keyed-points")
    # At most n_pivots * n_rings rows, whatever the number of points.
    rings = keyed.groupBy("ring").agg(F.min("radius").alias("low"), F.max("radius").alias("high"), F.count("*").alias("n")).toPandas()
    ring_ids, low, high = (rings[c].to_numpy() for c in ("ring", "low", "high"))
    ring_blocks = -(-rings["n"].to_numpy() // BLOCK_ROWS)
    blocks = dict(zip(ring_ids.tolist(), ring_blocks.tolist()))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(s, SLICE_ROWS) for b in batches for s in range(0, b.num_rows, SLICE_ROWS)):
            ids = batch.column("vec_id").to_numpy()
            q = np.array(batch.column("vector").to_pylist(), dtype=np.float64)
            score = q @ sample_x.T
            score[ids[:, None] == sample_ids] = -np.inf
            floor = np.sort(score, axis=1)[:, -k] if len(sample_ids) >= k else np.full(len(q), -np.inf)
            bound = np.sqrt(np.maximum(np.einsum("ij,ij->i", q, q) + top - 2 * floor, 0)) + _SLACK
            away = _distances(np.column_stack([q, np.zeros(len(q))]), pivots)[:, ring_ids // n_rings]
            row, ring = np.nonzero(np.maximum(low - away, away - high) <= bound[:, None])
            for at, block in _repeated(ring_blocks[ring], VISIT_ROWS):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row[at]]), batch.column("vector").take(pa.array(row[at])), pa.array(ring_ids[ring[at]].astype(np.int32)),
                     pa.array(block.astype(np.int32)), pa.array(away[row[at], ring[at]]), pa.array(floor[row[at]])],
                    ["query_id", "vector", "ring", "block", "away", "floor"])

    queries = queries.where(F.size("vector") > 0)
    query_blocks = max(1, -(-queries.count() // QUERY_ROWS))
    visits = (queries.mapInArrow(visit, "query_id bigint, vector array<bigint>, ring int, block int, away double, floor double")
              .withColumn("query_block", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int")))
    n_blocks = F.lit(1)
    for ring, n in blocks.items():
        if n > 1:
            n_blocks = F.when(F.col("ring") == ring, F.lit(n)).otherwise(n_blocks)
    placed = (keyed.withColumn("block", F.pmod(F.xxhash64("vec_id"), n_blocks).cast("int"))
              .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))
    keys = ["ring", "block", "query_block"]
    found = (placed.groupBy(*keys).cogroup(visits.groupBy(*keys))
             .applyInPandas(lambda x, q: _search(x, q, k, top), "query_id bigint, vec_id bigint, score bigint"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantized(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector`` of floor(scale * x) for each component x; unusable vectors are left out.

    Unusable are null vectors and those with null or non-finite components.
    """
    x = F.col("embedding").cast("array<double>")
    fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return embeddings.where(fine).select("vec_id", F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))
