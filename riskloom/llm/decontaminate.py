"""Find benchmark passages in documents by a prefix-filtered set join.

A benchmark window (13 words, or a shorter whole item) occurs in a document
only if all its word pairs do.  So each window is looked up by its rarest pair
alone, ranked by counts over all documents.  Where a document has that pair,
the window's place follows from the pair's; places that don't fit into the
document are dropped, and the rest are compared word for word.

The benchmark is searched in blocks of bounded size, however many items it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.words import ALPHANUMERIC, HashIndex, WordHasher, distinct, mix

BLOCK_WORDS = 2_000_000


class Windows(NamedTuple):
    """Windows of one block of items; the pairs that look them up are numbered by ``pairs``."""

    words: np.ndarray      # word hashes of all items in a row
    pairs: HashIndex       # prefix pairs
    first: np.ndarray      # per pair, its first entry in the three arrays below; and the end
    start: np.ndarray      # where a window starts in ``words``
    offset: np.ndarray     # words of the window before the pair
    length: np.ndarray     # words of the window
    item: np.ndarray       # number of the item
    items: list            # item ids as strings


def pair_keys(words: np.ndarray) -> np.ndarray:
    """A key per word for the word and its successor; the last word stands alone."""
    return mix(mix(words + np.uint64(1)) + np.append(words[1:], np.uint64(0)))


def item_blocks(benchmark: DataFrame) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and word hashes of the items, a bounded number of words at a time."""
    hasher, ids, texts = WordHasher(ALPHANUMERIC), [], []
    for row in benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").toLocalIterator():
        words = next(hasher.texts(pa.array([row[1]])))
        if len(words):
            ids.append(row[0])
            texts.append(words.copy())
        if sum(map(len, texts)) > BLOCK_WORDS:
            yield ids, texts
            ids, texts = [], []
    if ids:
        yield ids, texts


def pair_counts(docs: DataFrame, keys: np.ndarray, single: bool) -> np.ndarray:
    """How often each of the sorted ``keys`` stands in all documents; ``single``: some are of single words."""
    index = HashIndex()
    index.add(keys)
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, known = WordHasher(ALPHANUMERIC), shared.value
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for text in hasher.texts(batch.column(0)):
                if len(text):
                    found = known.find(np.append(_inner_pairs(text), mix(text)) if single else _inner_pairs(text))
                    numbers, n = np.unique(found[found >= 0], return_counts=True)
                    total[numbers] += n
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some), pa.array(total[some])], names=["pair", "n"])

    found = docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    out = np.zeros(len(keys), np.int64)
    rows = found.toPandas()  # at most one row per key of the block
    out[rows["pair"]] = rows["n"]
    return out


def rarest_pairs(ids: list, texts: list[np.ndarray], keys: np.ndarray, counts: np.ndarray, size: int) -> Windows:
    """Look windows up by their rarest pair; a window with a pair that no document has cannot occur."""
    at, rows = 0, []
    for item, words in enumerate(texts):
        length = min(size, len(words))
        n = counts[np.searchsorted(keys, _inner_pairs(words))]
        per_window = np.lib.stride_tricks.sliding_window_view(n, max(1, length - 1))
        rarest = per_window.argmin(axis=1)
        starts = np.flatnonzero(per_window.min(axis=1) > 0)
        rows.append(np.column_stack([starts + at, rarest[starts], np.full(len(starts), length),
                                     np.full(len(starts), item)]))
        at += len(words)
    words = np.concatenate(texts)
    start, offset, length, item = np.concatenate(rows).T
    key = np.where(length > 1, pair_keys(words)[start + offset], mix(words[start]))
    order = np.argsort(key, kind="stable")
    pairs = HashIndex()
    pairs.add(distinct(key))
    first = np.append(np.searchsorted(key[order], distinct(key)), len(key))
    return Windows(words, pairs, first, start[order], offset[order], length[order], item[order], ids)


def _inner_pairs(words: np.ndarray) -> np.ndarray:
    return pair_keys(words)[:-1] if len(words) > 1 else mix(words)


def occurrences(words: np.ndarray, bounds: np.ndarray, keys: np.ndarray, windows: Windows) -> np.ndarray:
    """(word position, window) of every window that stands in one of the texts in ``words``."""
    pair = windows.pairs.find(keys)
    at = np.flatnonzero(pair >= 0)
    begin, end = windows.first[pair[at]], windows.first[pair[at] + 1]
    many = end - begin
    at = np.repeat(at, many)
    window = np.arange(len(at)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(begin, many)
    start, length = at - windows.offset[window], windows.length[window]
    text = np.searchsorted(bounds, at, side="right") - 1
    fits = (start >= bounds[text]) & (start + length <= bounds[text + 1])
    start, length, window = start[fits], length[fits], window[fits]
    for k in range(int(length.max(initial=0))):
        inside = np.flatnonzero(length > k)
        same = np.ones(len(start), bool)
        same[inside] = words[start[inside] + k] == windows.words[windows.start[window[inside]] + k]
        start, length, window = start[same], length[same], window[same]
    return np.column_stack([start, window])


def _search(docs: DataFrame, windows: Windows, last: bool) -> DataFrame:
    """Add the hits of one block of items to ``spans`` and ``items``; the text goes on unless this is the last."""
    shared = docs.sparkSession.sparkContext.broadcast(windows)
    single = bool((windows.length == 1).any())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from riskloom.llm.words import byte_chunks

        hasher, known = WordHasher(ALPHANUMERIC), shared.value
        for batch in batches:
            spans, items, counts = batch.column(2).to_pylist(), batch.column(3).to_pylist(), []
            row = 0
            for data, ends in byte_chunks(batch.column(1)):
                words, bounds = hasher.chunk(data, ends)
                counts.append(np.diff(bounds))
                found = occurrences(words, bounds, pair_keys(words), known) if len(words) else np.empty((0, 2), int)
                if single and len(words):
                    found = np.concatenate([found, occurrences(words, bounds, mix(words), known)])
                text = np.searchsorted(bounds, found[:, 0], side="right") - 1
                order = np.argsort(text, kind="stable")
                for part in np.split(order, np.flatnonzero(np.diff(text[order])) + 1):
                    if len(part):
                        own = text[part[0]]
                        start, window = found[part, 0] - bounds[own], found[part, 1]
                        spans[row + own] = merged(spans[row + own], start, start + known.length[window])
                        names = {known.items[i] for i in known.item[window].tolist()} - {None}
                        items[row + own] = sorted(names.union(items[row + own]))
                row += len(bounds) - 1
            out = [batch.column(0), *([] if last else [batch.column(1)]), pa.array(spans, pa.list_(pa.list_(pa.int64()))),
                   pa.array(items, pa.list_(pa.string())), pa.array(np.concatenate(counts or [[]]), pa.int64())]
            yield pa.record_batch(out, names=["doc_id", *([] if last else ["text"]), "spans", "items", "n_words"])

    return docs.select("doc_id", "text", "spans", "items").mapInArrow(
        search, f"doc_id long, {'' if last else 'text string,'} spans array<array<bigint>>, items array<string>, n_words long")


def merged(spans: list, start: np.ndarray, end: np.ndarray) -> list:
    """Disjoint [start, end) word ranges that cover ``spans`` and the new ranges."""
    out: list = []
    for a, b in sorted([*map(tuple, spans), *zip(start.tolist(), end.tolist())]):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return out


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Words of documents that benchmark windows cover.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text, besides any
    other columns.  Words are runs of digits, letters and non-ASCII characters,
    A-Z lower-cased.  An item of fewer than ``window`` words is one window; a
    null text or one without words has none.  Returns one row per document:
    doc_id, n_words, n_hit (words within any occurrence of a window), items
    (sorted distinct ids, as strings, of the items found) and spans (disjoint
    word ranges [start, end) hit).
    """
    found = docs.select(F.col("doc_id").cast("long"), "text", F.expr("array() :: array<array<bigint>>").alias("spans"),
                        F.expr("array() :: array<string>").alias("items"))
    blocks = item_blocks(benchmark)
    block = next(blocks, ([None], [np.empty(0, np.uint64)]))
    while block:
        ids, texts = block
        block = next(blocks, None)
        if len(texts[0]):
            keys = distinct(np.concatenate([_inner_pairs(t) for t in texts]))
            windows = rarest_pairs(ids, texts, keys, pair_counts(docs, keys, min(map(len, texts)) == 1), window)
        else:
            none = np.empty(0, np.int64)
            windows = Windows(texts[0], HashIndex(), np.zeros(1, np.int64), none, none, none, none, ids)
        found = _search(found, windows, last=block is None)
    covered = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select("doc_id", "n_words", covered.alias("n_hit"), "items", "spans")


def is_contaminated(share: float = 0.05):
    """Whether hits cover at least ``share`` of a document's words."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(share) * F.col("n_words"))
