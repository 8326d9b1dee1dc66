"""Token ids as length-delimited binary record files with an offset index.

A data file is a row of records.  Each record is

    length     8 bytes, little-endian: bytes of the payload
    checksum   4 bytes: masked CRC-32 of the length field
    payload    doc_id (8 bytes, signed) and the token ids (2 or 4 bytes each)
    checksum   4 bytes: masked CRC-32 of the payload

The index file beside it has one pair of 8-byte integers (doc_id, position of
the record) per document, so a shuffled reader seeks to any record.  Documents
are in ascending doc_id order within and across files.  A manifest table lists
the finished files; a file that a lost task left behind is not in it.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.tables import written
from riskloom.llm.token_ids import TextEncoder
from riskloom.session import fresh_dir

_HEAD, _CRC, _ID = struct.Struct("<Q"), struct.Struct("<I"), struct.Struct("<q")
_NULL_ID = -(1 << 63)


class DamagedRecord(ValueError):
    """A record's checksum does not match its bytes."""


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated and shifted so that checksums of data holding checksums stay meaningful."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    head = _HEAD.pack(len(payload))
    return b"".join((head, _CRC.pack(masked_crc(head)), payload, _CRC.pack(masked_crc(payload))))


def _exactly(stream, n: int) -> bytes:
    data = stream.read(n)
    if len(data) != n:
        raise DamagedRecord("the file ends within a record")
    return data


def read_frames(stream) -> Iterator[bytes]:
    """Payloads of all records; raises ``DamagedRecord`` on a wrong checksum or a cut-off record."""
    while head := stream.read(_HEAD.size):
        if len(head) != _HEAD.size or masked_crc(head) != _CRC.unpack(_exactly(stream, 4))[0]:
            raise DamagedRecord("the length field does not match its checksum")
        payload = _exactly(stream, _HEAD.unpack(head)[0])
        if masked_crc(payload) != _CRC.unpack(_exactly(stream, 4))[0]:
            raise DamagedRecord("the payload does not match its checksum")
        yield payload


def payload_of(doc_id: int | None, ids: np.ndarray, width: int) -> bytes:
    return _ID.pack(_NULL_ID if doc_id is None else doc_id) + ids.astype(f"<u{width}").tobytes()


def document_of(payload: bytes, width: int) -> tuple[int | None, np.ndarray]:
    doc_id = _ID.unpack_from(payload)[0]
    return None if doc_id == _NULL_ID else doc_id, np.frombuffer(payload, f"<u{width}", offset=_ID.size).astype("<u4")


def index_entry(payload: bytes, position: int) -> bytes:
    return payload[:_ID.size] + _HEAD.pack(position)


def write_token_files(docs: DataFrame, definition: str, end_id: int, path: str | None = None,
                      specials_as_text: bool = False) -> DataFrame:
    """Encode whole texts (null: empty), append ``end_id`` to each and write record files.

    ``docs`` has doc_id and text.  ``path`` is a folder that all executors
    reach; the default is a new one below the shared folder.  Returns the
    manifest: part, path, n_docs, n_tokens, width (bytes per id) and start (ids
    in all earlier files).  An empty table gives an empty manifest.
    ``specials_as_text`` encodes the strings of special tokens in a text as
    ordinary text.
    """
    spark = docs.sparkSession
    folder = path or fresh_dir(spark, "token-files")
    shared = spark.sparkContext.broadcast(definition)
    rows = docs.select(F.col("doc_id").cast("long"), "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        texts = TextEncoder(shared.value, specials_as_text)
        width = 2 if max(texts.largest_id, end_id) < 1 << 16 else 4
        store, root = FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}"
        n_docs = n_tokens = position = 0
        with store.open_output_stream(f"{root}/{name}.records") as data, \
                store.open_output_stream(f"{root}/{name}.index") as index:
            for batch in (b for some in ([first], batches) for b in some):
                for doc_id, ids in zip(batch.column(0).to_pylist(), texts.texts(batch.column(1))):
                    payload = payload_of(doc_id, np.append(ids, end_id), width)
                    index.write(index_entry(payload, position))
                    position += data.write(frame(payload))
                    n_docs += 1
                    n_tokens += len(ids) + 1
        yield pa.record_batch([[part], [f"{folder}/{name}"], [n_docs], [n_tokens], [width]],
                              names=["part", "path", "n_docs", "n_tokens", "width"])

    files = written(rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        write, "part long, path string, n_docs long, n_tokens long, width long"), "token-manifest")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def read_token_files(spark: SparkSession, manifest: DataFrame, folder: str | None = None) -> DataFrame:
    """Read record files back: doc_id, start (ids of all documents before it), n_tokens, token_ids.

    ``token_ids`` are little-endian unsigned 32-bit integers.  ``folder`` is
    where the files lie if they were moved since.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, width, start in zip(*(batch.column(i).to_pylist() for i in range(3))):
                store, name = FileSystem.from_uri(f"{folder}/{name.rsplit('/', 1)[1]}" if folder else name)
                rows, size = [], 0
                with store.open_input_stream(name + ".records", buffer_size=1 << 20) as stream:
                    for payload in read_frames(stream):
                        doc_id, ids = document_of(payload, width)
                        rows.append((doc_id, start, len(ids), ids.tobytes()))
                        start += len(ids)
                        size += len(ids)
                        if size > 250_000:
                            yield _token_batch(rows)
                            rows, size = [], 0
                if rows:
                    yield _token_batch(rows)

    files = manifest.select("path", "width", "start")
    return files.repartition(max(1, files.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, token_ids binary")


def read_shuffled(spark: SparkSession, manifest: DataFrame, seed: int) -> DataFrame:
    """All documents of the record files, in an order of ``seed`` within each file: doc_id and token_ids.

    A task holds a file's index only and fetches one record after the other by its position.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, width, part in zip(*(batch.column(i).to_pylist() for i in range(3))):
                store, name = FileSystem.from_uri(name)
                with store.open_input_stream(name + ".index") as stream:
                    positions = np.frombuffer(stream.read(), "<i8").reshape(-1, 2)[:, 1]
                with store.open_input_file(name + ".records") as records:
                    for position in np.random.default_rng([seed, part]).permutation(positions).tolist():
                        records.seek(position)
                        doc_id, ids = document_of(next(read_frames(records)), width)
                        yield pa.record_batch([pa.array([doc_id], pa.int64()), pa.array([ids.tobytes()], pa.binary())],
                                              names=["doc_id", "token_ids"])

    files = manifest.select("path", "width", "part")
    return files.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, token_ids binary")


def _token_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                           names=["doc_id", "start", "n_tokens", "token_ids"])
