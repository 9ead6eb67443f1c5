"""Near-duplicate embeddings by random-hyperplane signs and exact cosine."""
from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from pricecast.llm.components import connected_components, spanning_labels
from pricecast.llm.staging import stage

BLOCK_ROWS = 2_048
GROUP_ROWS = 16_384


def usable(column: str) -> Column:
    """True for vectors with only finite components, not all of them zero."""
    vector = F.col(column)
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _signatures(vectors: DataFrame, n_tables: int, n_bits: int, seed: int) -> DataFrame:
    """One bucket number per table: the vector's length and on which side of ``n_bits`` random planes it lies."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").to_pylist()
            codes = [None] * len(vectors)
            for dim in {len(v) for v in vectors}:
                rows = [k for k, v in enumerate(vectors) if len(v) == dim]
                planes = np.random.default_rng(seed).standard_normal((dim, n_tables * n_bits))
                above = np.array([vectors[k] for k in rows], dtype=np.float64) @ planes > 0
                for k, code in zip(rows, above.reshape(len(rows), n_tables, n_bits) @ (1 << np.arange(n_bits)) + (dim << n_bits)):
                    codes[k] = code.tolist()
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("first", "copies", "vector")), pa.array(codes, pa.list_(pa.int64()))],
                                             ["first", "copies", "vector", "codes"])

    numbers = vectors.schema["vector"].dataType.simpleString()
    return vectors.mapInArrow(sign, f"first bigint, copies bigint, vector {numbers}, codes array<bigint>")


def hash_tables(n_vectors: int, threshold: float, bucket_rows: int, missed: float) -> tuple[int, int]:
    """Number of tables and of bits in each, for buckets of about ``bucket_rows`` evenly spread vectors.

    More vectors get more bits. Each bit parts a pair of cosine c with probability
    arccos(c)/pi, so more bits need more tables until a pair right at ``threshold`` shares
    no bucket with probability ``missed`` at most.
    """
    n_bits = max(4, math.ceil(math.log2(max(1, n_vectors) / bucket_rows)))
    together = (1 - math.acos(threshold) / math.pi) ** n_bits
    return (1 if together == 1 else math.ceil(math.log(missed) / math.log1p(-together))), n_bits


def _compare(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links within the bucket pieces of one group: for each linked row its root and number of linked vectors.

    All rows are of one table and vector length. A pair that shares buckets of several
    tables counts in the first of them.
    """
    keys = ["code", "left", "right"]
    rows = rows.sort_values(keys, ignore_index=True)
    unit = np.stack(rows["vector"].to_numpy()).astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    earlier = np.stack(rows["earlier"].to_numpy())
    first, copies, block, left, right = (rows[c].to_numpy() for c in ("first", "copies", "block", "left", "right"))
    edges = np.flatnonzero((rows[keys] != rows[keys].shift()).any(axis=1).to_numpy())
    out = [pd.DataFrame({"a": [], "b": [], "n_links": []}, dtype="int64")]
    for start, stop in zip(edges, [*edges[1:], len(rows)]):
        one, two = (start + np.flatnonzero(block[start:stop] == side[start]) for side in (left, right))
        size = stop - start
        links = np.zeros(size, dtype=np.int64)
        label = every = np.arange(size)
        for s in range(0, len(one), 256):
            x, y = np.nonzero(unit[one[s:s + 256]] @ unit[two].T >= threshold)
            x, y = one[s + x], two[y]
            if left[start] == right[start]:
                x, y = x[x < y], y[x < y]
            fresh = ~(earlier[x] == earlier[y]).any(axis=1)
            x, y = x[fresh], y[fresh]
            if len(x):
                links += np.bincount(x - start, copies[y], size).astype(np.int64) + np.bincount(y - start, copies[x], size).astype(np.int64)
                label = spanning_labels(np.concatenate([every, x - start]), np.concatenate([label, y - start]), size)
        hit = np.flatnonzero(links)
        if len(hit):
            out.append(pd.DataFrame({"a": first[start + hit], "b": first[start + label[hit]], "n_links": links[hit]}))
    return pd.concat(out)


def near_vectors(vectors: DataFrame, threshold: float = 0.95, bucket_rows: int = 64, missed: float = 1e-4, seed: int = 0) -> DataFrame:
    """Near-duplicate groups of ``vectors`` (``vec_id``, ``embedding``) by cosine similarity.

    Every vector falls into one bucket per table by the signs of random projections;
    vectors that share a bucket are compared in double precision, and pairs of
    ``threshold`` or more are links. Bits and tables follow the number of vectors (see
    ``hash_tables``): in a table ten times as large, each one meets about twice as many
    others. A pair right at the threshold is missed with probability ``missed``, closer
    ones less often. Nothing below the threshold is linked.

    Returns a row per row of ``vectors``: ``vec_id``, ``n_links`` (other vectors
    linked with it), ``component_id`` (smallest vec_id reachable by links) and
    ``kept`` (vec_id = component_id). Equal vectors are compared once and link with
    each other. Buckets of over ``BLOCK_ROWS`` vectors are split into blocks that
    meet pairwise, so a very large group spreads over tasks. Null, zero and
    non-finite vectors and those with null components link with nothing; vectors
    of different lengths never link; a null vec_id takes part but names no group
    unless all its vectors lack one; other columns are ignored.
    """
    number = "float" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "double"
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{number}>").alias("vector"))
    rows = rows.withColumn("vector", F.when(usable("vector"), F.transform("vector", lambda x: x + F.lit(0).cast(number))))  # no -0.0
    rows = stage(rows.withColumn("row", F.monotonically_increasing_id()), "vectors")
    same = stage(rows.where("vector is not null").groupBy("vector")
                 .agg(F.min("row").alias("first"), F.count("*").alias("copies"), F.min("vec_id").alias("least_id")), "distinct-vectors")
    n_vectors = same.count()
    n_tables, n_bits = hash_tables(n_vectors, threshold, bucket_rows, missed)
    signed = stage(_signatures(same.select("first", "copies", "vector"), n_tables, n_bits, seed), "signed-vectors")

    bucketed = signed.select("first", F.posexplode("codes").alias("table", "code"))
    crowded = (bucketed.groupBy("table", "code").count().where(F.col("count") > BLOCK_ROWS)
               .select("table", "code", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")))
    n_groups = 1 + n_vectors // GROUP_ROWS
    placed = (signed.select("*", F.posexplode("codes").alias("table", "code"))
              .withColumn("earlier", F.slice("codes", 1, F.col("table"))).drop("codes").join(crowded, ["table", "code"], "left")
              .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .withColumn("block", F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")})
              .withColumn("group", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("code"), F.lit(n_groups)))
                          .otherwise(F.xxhash64("code", "left", "right")))
              .withColumn("length", F.size("vector")))
    links = stage(placed.groupBy("table", "length", "group").applyInPandas(lambda rows: _compare(rows, threshold), "a bigint, b bigint, n_links bigint"), "vector-links")

    groups = connected_components(links).select(F.col("node").alias("first"), "component")
    counts = links.groupBy(F.col("a").alias("first")).agg(F.sum("n_links").alias("other_links"))
    same = (same.join(groups, "first", "left").join(counts, "first", "left")
            .withColumn("component", F.coalesce("component", "first")))
    least = same.groupBy("component").agg(F.min("least_id").alias("component_id"))
    found = same.join(least, "component").select("vector", "component_id", (F.coalesce("other_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    own = F.coalesce("component_id", "vec_id")
    return (rows.join(found, "vector", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), own.alias("component_id"),
                    F.coalesce(F.col("vec_id") == own, F.lit(False)).alias("kept")))
