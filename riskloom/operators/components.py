"""Connected components of graphs that only Spark's storage can hold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import written


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of some edges that isn't the smallest of its component, and that smallest node."""
    nodes, code = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = code[:len(a)], code[len(a):]
    root = np.arange(len(nodes))
    while not np.array_equal(root[x], root[y]):
        np.minimum.at(root, np.maximum(root[x], root[y]), np.minimum(root[x], root[y]))
        while not np.array_equal(root, root[root]):
            root = root[root]
    below = root != np.arange(len(nodes))
    return nodes[below], nodes[root[below]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Node and component (the smallest node reachable) for every node of ``edges`` (a, b: long).

    Edges with a null end and loops link nothing.  Tasks first shrink their own
    edges to trees; then each node hands its neighbours the smallest node it
    knows, over larger and smaller neighbours in turn, until nothing changes.
    The number of turns grows with the logarithm of a component's size, and
    each result is written to the shared folder.
    """
    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch([pa.array(x) for x in forest(*(c.to_numpy() for c in batch.columns))],
                                      names=["a", "b"])

    edges = edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b")
    tree = written(edges.mapInArrow(shrink, "a long, b long").distinct(), "components")
    state = _state(tree)
    while state[0]:
        least = tree.union(tree.select("b", "a")).groupBy("a").agg(F.min("b").alias("m"))
        # A node without a smaller neighbour keeps its neighbours.  Written, so that the join can split a very common b.
        smaller = written(least.where("m < a").select(F.col("a").alias("b"), "m"), "components")
        larger = (tree.join(smaller, "b", "left").select("a", F.coalesce("m", "b").alias("b")).distinct())
        larger = written(larger, "components")
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        joined = larger.join(least, "a")
        tree = written(least.select("a", F.col("m").alias("b"))
                       .union(joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
                       .distinct(), "components")
        before, state = state, _state(tree)
        if state == before:
            break
    return (tree.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(tree.select("b", "b").distinct()))


def _state(tree: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(tree.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
