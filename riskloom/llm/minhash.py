"""Near-duplicate documents by b-bit MinHash over word shingles.

Of each minimum only the lowest ``BITS`` bits are kept, packed into a signature
of 40 bytes.  Documents whose minima agree in a whole band become candidates;
counting equal bits, corrected for agreement by chance, estimates their
similarity.  Groups of candidates are then compared on their full shingle sets,
so every link reported is exact.

Documents with equal shingle sets are one class from the start, and groups are
compared in blocks of bounded size, so neither thousands of copies nor one very
large group of near copies ends up in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.clusters import candidate_clusters, comparison_blocks, spread
from riskloom.operators.components import connected_components
from riskloom.llm.tables import written
from riskloom.llm.words import BLANK_SEPARATED, WordHasher, distinct, mix, word_shingles

BITS = 2
BANDS, ROWS = 32, 5
MINIMA = BANDS * ROWS
#: The share of equal minima falls this many standard deviations below the similarity about once in a million pairs.
SLACK = 5
#: Shingles of the documents that one task compares at a time.
BLOCK_SHINGLES = 1_000_000

_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(0, 1 << 32, (MINIMA, 1), np.uint32) | np.uint32(1)
_TERMS = _rng.integers(0, 1 << 32, (MINIMA, 1), np.uint32)
_BAND_FACTORS = _rng.integers(0, 1 << 63, ROWS, np.uint64) | np.uint64(1)
_LOW_BITS = np.uint64(0x5555555555555555)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the shingles under each hash function."""
    out = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(values), 512):
        np.minimum(out, (_FACTORS * values[i:i + 512] + _TERMS).min(axis=1), out=out)
    return out


def packed_bits(minimum: np.ndarray) -> np.ndarray:
    """The low bits of all minima, 32 to a number."""
    low = (minimum & np.uint32(3)).astype(np.uint64).reshape(-1, 32)
    return np.bitwise_or.reduce(low << np.arange(0, 64, 2, dtype=np.uint64), axis=1)


def band_keys(minimum: np.ndarray) -> np.ndarray:
    """One key per band; equal where all minima of the band are equal."""
    rows = minimum.reshape(BANDS, ROWS).astype(np.uint64)
    return mix((rows * _BAND_FACTORS).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def estimated_similarity(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Share of equal minima between signatures, without the share that low bits agree by chance."""
    differ = one ^ many
    equal = 1 - np.bitwise_count((differ | differ >> np.uint64(1)) & _LOW_BITS).sum(axis=-1) / MINIMA
    chance = 0.5 ** BITS
    return (equal - chance) / (1 - chance)


def lowest_estimate(similarity: float) -> float:
    """The least estimate of pairs at this similarity.

    Low bits of unequal minima are not counted on to agree by chance: with a
    handful of shingles they may never do.
    """
    equal = similarity - SLACK * float(np.sqrt(similarity * (1 - similarity) / MINIMA))
    chance = 0.5 ** BITS
    return (equal - chance) / (1 - chance)


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, set_key (a digest of the shingle set; null if empty), signature and bands of every text."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHasher(BLANK_SEPARATED)
        for batch in batches:
            counts, keys, signatures, bands = [], [], [], []
            for text in words.texts(batch.column(1)):
                shingles = word_shingles(text, size)
                counts.append(len(shingles))
                if len(shingles) == 0:
                    keys.append(None)
                    signatures.append(None)
                    bands.append(None)
                    continue
                minimum = minima(shingles)
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                signatures.append(packed_bits(minimum).tobytes())
                bands.append(band_keys(minimum))
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                                   pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                                  names=["doc_id", "n_shingles", "set_key", "signature", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_key binary, signature binary, bands array<long>")


def _compare(similarity: float):
    """Exact links within one block of documents, as a tree over each connected set."""
    part, whole = round(similarity * 10_000), 10_000

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        sizes = np.array([len(s) for s in sets])
        values = np.concatenate(sets)
        universe = distinct(values)
        codes = np.searchsorted(universe, values)
        starts = np.concatenate([[0], np.cumsum(sizes)])
        present = np.zeros(len(universe), bool)

        def links(i: int, others: np.ndarray) -> np.ndarray:
            own = codes[starts[i]:starts[i + 1]]
            close = ((whole * np.minimum(sizes[others], sizes[i]) >= part * np.maximum(sizes[others], sizes[i])))
            some = others[close]
            if len(some):
                present[own] = True
                at = np.concatenate([codes[starts[k]:starts[k + 1]] for k in some])
                first = np.cumsum(sizes[some]) - sizes[some]
                both = np.add.reduceat(present[at].astype(np.int64), first)
                present[own] = False
                close[close] = whole * both >= part * (sizes[some] + sizes[i] - both)
            return close

        ids = group["node"].to_numpy()
        pairs = np.array(list(spread(links, len(sets))), np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    return compare


def _shingle_sets(members: DataFrame, size: int) -> DataFrame:
    """Replace ``text`` (the last column) by the document's sorted distinct shingles as ``shingles``."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHasher(BLANK_SEPARATED)
        for batch in batches:
            found = [word_shingles(t, size).tobytes() for t in words.texts(batch.columns[-1])]
            yield pa.record_batch([*batch.columns[:-1], pa.array(found, pa.binary())],
                                  names=[*batch.schema.names[:-1], "shingles"])

    fields = [f"{f.name} {f.dataType.simpleString()}" for f in members.schema.fields[:-1]]
    return members.mapInArrow(sets, ", ".join([*fields, "shingles binary"]))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group documents whose sets of word shingles are similar, directly or through others.

    ``docs`` has doc_id and text, besides any other columns.  Words are runs
    without white space, A-Z lower-cased; a text of fewer than
    ``shingle_words`` words is one shingle.  Two documents are linked if the
    Jaccard similarity of their sets is at least ``similarity``.  Null, empty
    and blank texts have no shingles and are linked with nothing.  Returns
    doc_id, n_shingles, component_id (the smallest doc_id reachable) and kept
    (whether that is the document itself).  Rows that repeat a doc_id with its
    text get equal results.
    """
    found = written(sketches(docs, shingle_words), "near-sketches")
    classes = written(found.where("set_key is not null").groupBy("set_key")
                      .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "near-classes")
    firsts = found.join(classes.select(F.col("first_id").alias("doc_id"), "set_key"), ["doc_id", "set_key"])
    least = lowest_estimate(similarity)
    clusters = candidate_clusters(firsts.select(F.explode("bands").alias("key"), F.col("doc_id").alias("node"), "signature"),
                                  lambda one, many: estimated_similarity(one, many) >= least)
    sizes = found.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("size")).distinct()
    blocks = comparison_blocks(clusters.join(sizes, "node"), BLOCK_SHINGLES, alone=False)
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    sets = _shingle_sets(blocks.join(texts, "node").select("node", "component", "blocks", "text"), shingle_words)
    links = (sets.select("node", "component", F.explode("blocks").alias("block"), "shingles")
             .select("node", "component", "block.low", "block.high", "shingles")
             .groupBy("component", "low", "high").applyInPandas(_compare(similarity), "a long, b long"))
    linked = connected_components(links)

    of_class = (classes.join(linked.withColumnRenamed("node", "first_id"), "first_id", "left")
                .where("copies > 1 or component is not null")
                .select("set_key", F.coalesce("component", "first_id").alias("component")))
    component = F.coalesce("component", "doc_id")
    return (found.select("doc_id", "n_shingles", "set_key").join(of_class, "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept")))
