"""Connected components of links between rows, with the graph spread over the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from shelfwise.session import checkpoint_dir


def cut(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that later steps never recompute it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def forest(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For nodes 0 to ``size`` linked pairwise by ``a`` and ``b``: the least node each can reach."""
    label = np.arange(size)
    while len(a):
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low != high
        if not apart.any():
            break
        a, b = a[apart], b[apart]
        np.minimum.at(label, high[apart], low[apart])
        while (label[label] != label).any():
            label = label[label]
    return label


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its least reachable node, for every node that has a link.

    ``links`` has the columns ``a`` and ``b``.  In turn, every node passes its least neighbour on
    to its larger neighbours, then to its smaller ones, until each component is a star around its
    least node.  A node with very many links is summed up before it is shuffled, and the joins
    back are plain equi-joins, which adaptive execution splits where they are skewed.
    """
    edges = cut(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                .distinct())
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u <> v").distinct())
        large = cut(large)
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = cut(small.union(least.select("u", F.col("m").alias("v"))).where("u <> v").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        state = now
