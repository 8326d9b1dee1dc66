"""Candidate pairs of similarity joins, gathered into clusters and compared in blocks.

Items that share a key may be similar.  Pairs are never listed: items of a key
are connected by a tree, the trees of all keys give clusters, and each item then
travels to its cluster once, to be compared exactly with the others there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.components import connected_components
from riskloom.llm.tables import written

#: Rows of one key whose signatures a task compares; it holds no more of them at a time than these and a batch.
KEY_ROWS = 10_000


def spread(links, count: int) -> Iterator[tuple[int, int]]:
    """A tree over each set of connected items; ``links(i, others)`` says which of ``others`` link to ``i``.

    Each item is compared only with those not reached yet.
    """
    left = np.arange(count)
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            item = queue.pop()
            found = links(item, left)
            for other in left[found].tolist():
                yield item, other
                queue.append(other)
            left = left[~found]


def candidate_clusters(rows: DataFrame, similar: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Clusters (node, component) that hold all possibly similar items with a common key together.

    ``rows`` has key, node (both long) and signature (64-bit numbers as
    binary); ``similar(one, many)`` says which of many signatures may belong to
    items similar to that of one.  Rows are sorted by key and node, so a very
    common key is spread over tasks.  The items of a key are connected by
    signatures.  Only those of a task's first and last key, which other tasks
    may hold too, and of keys with over ``KEY_ROWS`` rows are all connected.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, undivided = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            signature = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint64).reshape(batch.num_rows, -1)
            part = batch.column(0).to_numpy(), batch.column(1).to_numpy(), signature
            undivided = part[0][0] if held is None else undivided
            part = part if held is None else tuple(np.concatenate(both) for both in zip(held, part))
            last = int(np.searchsorted(part[0], part[0][-1]))
            if len(part[0]) - last > KEY_ROWS:
                yield _edges(*(column[:last] for column in part), undivided, similar)
                undivided = part[0][-1]
                yield _edges(*(column[last:] for column in part), undivided, similar)
                last = len(part[0])
            else:
                yield _edges(*(column[:last] for column in part), undivided, similar)
            held = tuple(column[last:] for column in part)
        if held is not None and len(held[0]):
            yield _edges(*held, held[0][0], similar)

    found = written(rows.select("key", "node", "signature").repartitionByRange("key", "node")
                    .sortWithinPartitions("key", "node").mapInArrow(link, "a long, b long, key long"), "candidates")
    ends = found.where("key is not null")  # a few rows of each task, and one for each part of a very common key
    return written(connected_components(found.where("key is null").select("a", "b").union(
        ends.join(ends.groupBy("key").agg(F.min("a").alias("first")), "key").select("a", "first"))), "clusters")


def _edges(key: np.ndarray, node: np.ndarray, signature: np.ndarray, undivided: int,
           similar: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> pa.RecordBatch:
    """Edges (a, b) among the rows of each key; also (a, key) for the key ``undivided``, all of whose rows are connected."""
    a, b, shared = [], [], []
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.empty(0, int)
    for first, end in zip(starts.tolist(), [*starts[1:].tolist(), len(key)]):
        of = node[first:end]
        if key[first] == undivided:
            a += of[:-1].tolist()
            b += of[1:].tolist()
            shared.append(of[0])
        elif end - first > 1:
            some = signature[first:end]
            for i, j in spread(lambda i, others: similar(some[i], some[others]), end - first):
                a.append(of[i])
                b.append(of[j])
    return pa.record_batch([pa.array([*a, *shared], pa.int64()), pa.array([*b, *(None for _ in shared)], pa.int64()),
                            pa.array([*(None for _ in a), *(undivided for _ in shared)], pa.int64())],
                           names=["a", "b", "key"])


def comparison_blocks(members: DataFrame, most: int, alone: bool) -> DataFrame:
    """Add ``blocks``, an array of (low, high), to ``members`` (node, component, size).

    A cluster of up to ``most`` in size is one block (0, 0).  A larger one is
    cut into parts, and there is a block for every two parts; with ``alone``
    also one for each part by itself.  Any two members meet in a block.
    """
    parts = members.groupBy("component").agg(F.ceil(F.sum("size") / F.lit(most)).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), "parts").cast("int")
    every = F.sequence(F.lit(0), F.col("parts") - 1)

    def block(other: Column) -> Column:
        return F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high"))

    return members.join(parts, "component").select("node", "component", F.when(
        F.col("parts") <= 1, F.array(F.struct(F.lit(0).alias("low"), F.lit(0).alias("high")))).otherwise(
            F.transform(every if alone else F.array_remove(every, own), block)).alias("blocks"), own.alias("part"))
