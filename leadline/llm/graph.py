"""Connected components of link graphs, on Spark for whole corpora and in numpy for one block."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.session import reliable_checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected links ``(a, b)``.

    ``component`` is the smallest node id reachable. Each round points every node's larger
    neighbours, then the node and its smaller neighbours, to the smallest neighbour (large and
    small stars), which takes few rounds even for long chains. No node's links meet in one
    task: neighbourhood minima are partially aggregated before the shuffle, and adaptive
    execution splits the joins of a node with many links. Every round is checkpointed.
    """
    pair = [F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")]
    links = reliable_checkpoint(edges.where("a != b").select(*pair).distinct())
    state = _state(links)
    while True:
        both = links.union(links.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (both.where("v > u").join(low, "u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(low.select("u", "m")).distinct())
        links = reliable_checkpoint(small)
        before, state = state, _state(links)
        if before == state:
            break
    return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(links.select("v", "v").distinct()))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first())


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes, the smallest node index reachable over the links ``a[i] - b[i]``."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, label[a], low)
        np.minimum.at(after, label[b], low)
        after = after[after]
        if np.array_equal(after, label):
            return label
        label = after
