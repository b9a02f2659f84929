"""Connected components of a graph given as an edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.store import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the smallest node around it."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return (
        both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(least.select("a", F.col("low").alias("b"))).where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` (its smallest node) for every node that has an edge.

    ``edges`` holds pairs of long ids in its first two columns, in any order and
    possibly repeated; pairs with a null or with two equal ids are ignored.
    Alternates the large-star and small-star steps of Kiveris et al. (2014),
    which need a few rounds even for long chains, until the edges stay as they
    are. No step gathers a component in one task: minima are pre-aggregated and
    joins are left to Spark, which splits large keys.
    """
    a, b = edges.columns[:2]
    now = edges.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b"))
    now = stored(now.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        now = stored(_small_star(_large_star(now)), "edges")
    roots = now.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def smallest_connected(near: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the smallest index connected to each row."""
    label = np.arange(len(near))
    while True:
        least = np.minimum(np.where(near, label, len(near)).min(axis=1), label)
        least = least[least]
        if (least == label).all():
            return label
        label = least
