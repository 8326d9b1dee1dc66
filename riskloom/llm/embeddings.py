"""Near-duplicate embeddings by spherical-cap filters.

The filter directions are a product code: after a random rotation a vector is
cut into two halves, and every pair of a direction for the one half and one for
the other is a filter.  A vector is listed under all filters whose cap it lies
in, which sorting finds without trying each pair.  Vectors at a small angle
share filters; those that do are compared by exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.clusters import candidate_clusters, comparison_blocks, spread
from riskloom.operators.components import connected_components
from riskloom.llm.tables import written

#: Rotations, least directions per half, and the share of its best filter's score at which a vector is within a cap.
#: Of 1,500 pairs at a cosine of 0.9 in 64 dimensions, all shared a filter, with 512, 2,048 and 6,000 directions.
CODES, DIRECTIONS, CAP = 6, 512, 0.93
#: Vectors for which the least directions suffice; beyond, filters grow in number with the vectors.
FEW_VECTORS = 50_000
#: With 512 signs, chance makes no chains of vectors far below the cosine asked for.
SIGN_BITS = 512
#: Rows of vectors that one task compares at a time.
BLOCK_VECTORS = 4_000


class CapFilters:
    """The filters for vectors of one dimension; the same in every task."""

    def __init__(self, dimension: int, directions: int = DIRECTIONS):
        rng = np.random.default_rng(dimension)
        half = (dimension + 1) // 2
        self.width, self.count = 2 * half, directions
        self.rotations = [np.linalg.qr(rng.normal(size=(self.width, self.width)))[0] for _ in range(CODES)]
        halves = rng.normal(size=(CODES, 2, directions, half))
        self.directions = halves / np.linalg.norm(halves, axis=-1, keepdims=True)
        self.planes = rng.normal(size=(dimension, SIGN_BITS))

    def keys(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Numbers of all filters whose cap holds each unit vector."""
        padded = np.zeros((len(vectors), self.width))
        padded[:, :vectors.shape[1]] = vectors
        out: list[list] = [[] for _ in vectors]
        for code, (rotation, (first, second)) in enumerate(zip(self.rotations, self.directions)):
            turned = padded @ rotation
            one, two = turned[:, :self.width // 2] @ first.T, turned[:, self.width // 2:] @ second.T
            order = np.argsort(-two, axis=1)
            for row, (a, b, by) in enumerate(zip(one, np.take_along_axis(two, order, axis=1), order)):
                least = CAP * (a.max() + b[0])
                some = np.flatnonzero(a + b[0] >= least)
                many = np.searchsorted(-b, a[some] - least, side="right")
                nth = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                out[row].append((code * self.count + np.repeat(some, many)) * self.count + by[nth])
        return [np.concatenate(k) for k in out]

    def signs(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits(vectors @ self.planes > 0, axis=1)


def most_different_signs(cosine: float) -> int:
    """Signs in which a pair at this cosine differs at most, but for one in about a million."""
    share = np.arccos(cosine) / np.pi
    return int(np.ceil(SIGN_BITS * share + 5 * np.sqrt(SIGN_BITS * share * (1 - share))))


def directions_for(count: int) -> int:
    """Directions per half for this many vectors: their pairs, the filters, grow in proportion."""
    return max(DIRECTIONS, math.ceil(DIRECTIONS * math.sqrt(count / FEW_VECTORS)))


def _filtered(vectors: DataFrame, directions: int) -> DataFrame:
    """Rows (keys, node, signature) of unit vectors (node, vector)."""
    def filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, CapFilters] = {}
        for whole in batches:
            for batch in (whole.slice(i, 250) for i in range(0, whole.num_rows, 250)):
                raw = [np.frombuffer(v, np.float64) for v in batch.column(1).to_pylist()]
                keys: list = [None] * len(raw)
                signs: list = [None] * len(raw)
                sizes = np.array([len(v) for v in raw])
                for size in set(sizes.tolist()):
                    if size not in known:
                        known[size] = CapFilters(size, directions)
                    caps = known[size]
                    at = np.flatnonzero(sizes == size)
                    some = np.stack([raw[i] for i in at])
                    for i, k, s in zip(at, caps.keys(some), caps.signs(some)):
                        keys[i], signs[i] = k, s.tobytes()
                yield pa.record_batch([pa.array(keys, pa.list_(pa.int64())), batch.column(0),
                                       pa.array(signs, pa.binary())], names=["keys", "node", "signature"])

    return vectors.mapInArrow(filters, "keys array<long>, node long, signature binary")


def _unit_vectors(table: DataFrame) -> DataFrame:
    """vec_id and vector (unit length, as binary doubles); null where a vector can't be compared."""
    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for values in batch.column(1):
                v = None
                if values.is_valid and len(values) and values.values.null_count == 0:
                    v = np.asarray(values.values, np.float64)
                    largest = np.abs(v).max()
                    v = v / largest if np.isfinite(largest) and largest > 0 else None
                out.append(None if v is None else (v / np.sqrt(v @ v)).tobytes())
            yield pa.record_batch([batch.column(0), pa.array(out, pa.binary())], names=["vec_id", "vector"])

    return table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(
        units, "vec_id long, vector binary")


def _compare(cosine: float):
    """Links within one block: rows (a, b, 0) are a tree over linked vectors, rows (a, null, n) count a's links."""
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        low, high = group["low"].iloc[0], group["high"].iloc[0]
        size = group["vector"].map(len).to_numpy()
        node, weight, part = (group[c].to_numpy() for c in ("node", "copies", "part"))
        out = []
        for n in np.unique(size):  # vectors of different dimensions are not comparable
            at = np.flatnonzero(size == n)
            x = np.frombuffer(b"".join(group["vector"].iloc[at]), np.float64).reshape(len(at), -1)
            linked, links = np.empty((len(at), len(at)), bool), np.empty(len(at), np.int64)
            for i in range(0, len(at), 256):
                rows = slice(i, i + 256)
                np.greater_equal(x[rows] @ x.T, cosine, out=linked[rows])
                if low != high:
                    linked[rows] &= part[at][rows, None] != part[at]
                np.fill_diagonal(linked[rows, i:], False)
                links[rows] = linked[rows] @ weight[at]
            tree = np.array(list(spread(lambda i, others: linked[i, others], len(at))), np.int64).reshape(-1, 2)
            out.append(pd.DataFrame({"a": node[at][tree[:, 0]], "b": node[at][tree[:, 1]], "n": 0}))
            out.append(pd.DataFrame({"a": node[at], "b": None, "n": links}))
        return pd.concat(out).astype({"b": "Int64"})

    return compare


def vector_clusters(vectors: DataFrame, cosine: float) -> DataFrame:
    """Clusters (node, component) of unit vectors (node, vector) that share a filter and most signs."""
    most = most_different_signs(cosine)
    rows = _filtered(vectors, directions_for(vectors.count())).select(F.explode("keys").alias("key"), "node", "signature")
    return candidate_clusters(rows, lambda one, many: np.bitwise_count(one ^ many).sum(axis=-1) <= most)


def near_embeddings(table: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine`` and group them, directly or through others.

    ``table`` has vec_id and embedding (an array of numbers), besides any other
    columns.  Null, empty and zero vectors, and those with null or non-finite
    components, are linked with nothing.  Equal directions are one vector with
    a number of copies until the end.  Returns vec_id, n_links (other rows
    linked directly), component_id (the smallest vec_id reachable) and kept
    (whether that is the row's own).
    """
    vectors = written(_unit_vectors(table), "unit-vectors")
    classes = written(vectors.where("vector is not null").groupBy("vector")
                      .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vector-classes")
    clusters = vector_clusters(classes.select("node", "vector"), cosine)
    blocks = comparison_blocks(clusters.withColumn("size", F.lit(1)), BLOCK_VECTORS, alone=True)
    found = written(blocks.join(classes, "node")
                    .select("component", F.explode("blocks").alias("block"), "part", "node", "copies", "vector")
                    .select("component", "block.low", "block.high", "part", "node", "copies", "vector")
                    .groupBy("component", "low", "high").applyInPandas(_compare(cosine), "a long, b long, n long"),
                    "vector-links")
    counts = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("links"))
    groups = connected_components(found.where("b is not null").select("a", "b"))
    of_class = classes.join(counts, "node", "left").join(groups, "node", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "vec_id")
    return vectors.join(of_class, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
