"""Pack tokenised documents into fixed-length training sequences with minimum bin slack.

The plan needs only how many pieces have each length, a table of at most
``capacity`` numbers whatever the corpus.  For one sequence at a time, a bitset
subset-sum search over the lengths still available finds the fullest feasible
combination; the combination is taken as often as its lengths allow and removed.
Pieces then find their places by length and rank, so they are numbered in
shards and never gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.tables import written
from riskloom.llm.token_ids import TextEncoder

#: Most pieces that one task numbers at a time, on average.
SHARD_ROWS = 500_000


def token_pieces(docs: DataFrame, definition: str, end_id: int, capacity: int,
                 specials_as_text: bool = False) -> DataFrame:
    """Encode whole texts and cut only those longer than ``capacity``.

    ``docs`` has doc_id and text; a null text is empty.  Every document ends
    with ``end_id``, so each has at least one piece.  Returns doc_id, piece
    (from 0), start (ids before the piece), length and token_ids (the ids as
    little-endian unsigned 32-bit integers).
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = TextEncoder(shared.value, specials_as_text).texts
        for batch in batches:
            rows, size = [], 0
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode_texts(batch.column(1))):
                ids = np.append(ids, end_id).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    rows.append((doc_id, piece, start, len(part), part.tobytes()))
                size += len(ids)
                if size > 250_000:
                    yield _piece_batch(rows)
                    rows, size = [], 0
            if rows:
                yield _piece_batch(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, piece int, start long, length long, token_ids binary")


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                           names=["doc_id", "piece", "start", "length", "token_ids"])


def fullest_combination(counts: np.ndarray, room: int) -> list[int]:
    """Lengths, longest first, whose sum comes closest to ``room`` without passing it.

    ``counts[n]`` pieces of length ``n`` are available.  Bit ``s`` of a bitset
    says that the lengths seen so far can sum to ``s``; the search stops as soon
    as the room can be filled exactly.
    """
    reach, steps = 1, []
    full = (1 << (room + 1)) - 1
    for length in np.flatnonzero(counts[:room + 1])[::-1].tolist():
        left, take = min(int(counts[length]), room // length), 1
        while left and not reach >> room & 1:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= reach << (length * take) & full
            left -= take
            take *= 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, []
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * take
            total -= length * take
    return sorted(chosen, reverse=True)


def packing_plan(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Where the pieces of every length go.

    ``counts[n]`` is the number of pieces of length ``n``.  Each row of the plan
    is (length, first rank, ranks, first sequence, pieces per sequence, offset):
    ``ranks`` pieces of that length from ``first rank`` on fill consecutive
    sequences, so many in each, side by side from ``offset``.
    """
    counts = counts.copy()
    used, rows, sequence = np.zeros_like(counts), [], 0
    longest = capacity
    while True:
        while longest and not counts[longest]:
            longest -= 1
        if not longest:
            return np.array(rows, np.int64).reshape(-1, 6)
        counts[longest] -= 1
        rest = fullest_combination(counts, capacity - longest)
        counts[longest] += 1
        runs = [(length, len(list(same))) for length, same in groupby([longest, *rest])]
        times = min(int(counts[length]) // many for length, many in runs)
        offset = 0
        for length, many in runs:
            rows.append((length, used[length], many * times, sequence, many, offset))
            used[length] += many * times
            counts[length] -= many * times
            offset += length * many
        sequence += times


def assign_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (doc_id, piece, length and any other columns).

    Lengths are 1 to ``capacity``.  Sequences hold at most ``capacity`` tokens
    without gaps.  ``pieces`` must read the same each time (a written table).
    Repeated rows are packed like any others; an empty table stays empty.
    """
    spark = pieces.sparkSession
    sizes = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(sizes)] = list(sizes.values())
    plan = packing_plan(counts, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    shared = spark.sparkContext.broadcast(plan)
    shards = 1 + int(counts.sum()) // SHARD_ROWS * 4 + 16

    sharded = pieces.withColumn("_shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)))
    before = Window.partitionBy("length").orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = (sharded.groupBy("length", "_shard").agg(F.count("*").alias("_n"))
             .select("length", "_shard", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base")))
    within = Window.partitionBy("length", "_shard").orderBy("doc_id", "piece")
    ranked = (sharded.withColumn("_rank", F.row_number().over(within) - 1)
              .join(bases, ["length", "_shard"])
              .select(*pieces.columns, (F.col("_rank") + F.col("_base")).alias("_rank")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        key = table[:, 0] << 48 | table[:, 1]
        for batch in batches:
            length, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "_rank"))
            row = table[np.searchsorted(key, length << 48 | rank, side="right") - 1]
            nth, slot = np.divmod(rank - row[:, 1], row[:, 4])
            columns = batch.columns[:-1] + [pa.array(row[:, 3] + nth), pa.array(row[:, 5] + slot * length)]
            yield pa.record_batch(columns, names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields]
    return ranked.mapInArrow(place, ", ".join([*fields, "sequence_id long", "offset long"]))


def pack_documents(docs: DataFrame, definition: str, end_id: int, capacity: int,
                   keep_ids: bool = True, specials_as_text: bool = False) -> DataFrame:
    """Encode ``docs`` and pack all pieces: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    ``ids_crc32`` is the checksum of a piece's ids, and ``token_ids`` are the
    ids themselves unless ``keep_ids`` is off.  ``specials_as_text`` encodes the
    strings of special tokens in a text as ordinary text.
    """
    columns = ["doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32")]
    if keep_ids:
        columns.append("token_ids")
    pieces = token_pieces(docs, definition, end_id, capacity, specials_as_text).select(*columns)
    return assign_sequences(written(pieces, "token-pieces"), capacity)
