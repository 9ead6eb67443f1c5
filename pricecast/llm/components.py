"""Distributed connected components."""
from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from pricecast.llm.staging import stage


def spanning_labels(x: np.ndarray, y: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0..n-1 joined by the links (x[i], y[i]): the smallest node of each one's group."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[x], label[y])
        before = label.copy()
        np.minimum.at(label, before[x], low)
        np.minimum.at(label, before[y], low)
        label = label[label]
        if np.array_equal(label, before):
            return label


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has a link.

    ``links`` holds two long columns ``a`` and ``b``; repeated links, links in
    both directions and links of a node with itself are fine. Returns ``node``
    and ``component`` with one row per linked node except the smallest of each
    group, which stands for itself; an empty table gives an empty table.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller ones too. The smallest
    neighbour comes from an aggregate that is joined back, so a node with very
    many links never has to fit in one task. Each pass is written to the shared
    work folder.
    """
    links = stage(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
                  .where("node > to").distinct(), "components")
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("low"))
        large = (both.join(least, "node").where("to > node")
                 .select(F.col("to").alias("node"), F.least("node", "low").alias("to")).distinct())
        least = large.groupBy("node").agg(F.min("to").alias("low"))
        small = large.join(least, "node").where("to > low").select(F.col("to").alias("node"), F.col("low").alias("to"))
        links = stage(small.unionByName(least.select("node", F.col("low").alias("to"))).distinct(), "components")
        before, state = state, _state(links)
        if state == before:
            break
    return links.select("node", F.col("to").alias("component"))
