"""Token ids in length-delimited binary record files with an offset index for shuffled reads.

A record is: length (8 bytes), masked CRC-32C of these 8 bytes, data, masked CRC-32C of the data;
all numbers are little-endian. This is the framing of TFRecord files. The data are the doc_id as
a signed 64-bit integer, the number of ids in 31 bits with a bit that says how wide they are, and
the ids: 16 bits each, or 32 if one of them needs more, filled up to 32 bits with a zero. Beside each
file, an index file holds the byte offset of every record as an unsigned 64-bit integer.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockmart.llm.shared import durable, in_python, slices
from dockmart.llm.tokens import default_tokenizer, encoder, read_model

POLYNOMIAL = 0x82F63B78
NO_ID = -(1 << 63)
FILES = "part long, path string, records long, tokens long"


def _shift_tables() -> list[np.ndarray]:
    """For each k, tables that move a checksum past 4 * 2**k zero bytes, by its four bytes."""
    byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte = np.where(byte & 1, (byte >> 1) ^ np.uint32(POLYNOMIAL), byte >> 1)
    shift = np.array([np.arange(256, dtype=np.uint32) << (8 * k) for k in range(4)])
    for _ in range(4):
        shift = byte[shift & 255] ^ (shift >> 8)
    tables = [shift]
    for _ in range(40):
        tables.append(_shifted(tables[-1], tables[-1]))
    return tables


def _shifted(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][(crc >> 8) & 255] ^ table[2][(crc >> 16) & 255] ^ table[3][crc >> 24]


SHIFTS = _shift_tables()


def crc32c(messages: list[np.ndarray]) -> np.ndarray:
    """CRC-32C of messages given as arrays of at least one little-endian 32-bit word.

    A checksum is linear, so halves are computed side by side and joined: words first, then pairs,
    and so on. Messages of similar length share the array operations.
    """
    result = np.zeros(len(messages), dtype=np.uint32)
    levels = np.array([(len(message) - 1).bit_length() for message in messages])
    for level in np.unique(levels):
        rows = np.flatnonzero(levels == level)
        words = np.zeros((len(rows), 1 << int(level)), dtype=np.uint32)
        for at, row in enumerate(rows):
            words[at, -len(messages[row]):] = messages[row]
            words[at, -len(messages[row])] ^= np.uint32(0xFFFFFFFF)
        crc = _shifted(words, SHIFTS[0])
        for k in range(int(level)):
            crc = _shifted(crc[:, 0::2], SHIFTS[k]) ^ crc[:, 1::2]
        result[rows] = crc[:, 0] ^ np.uint32(0xFFFFFFFF)
    return result


def masked(crc: np.ndarray) -> np.ndarray:
    """Checksums rotated and offset, so that a checksum of data holding checksums stays useful."""
    return ((crc >> 15) | (crc << 17)) + np.uint32(0xA282EAD8)


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a location given as Spark names it."""
    uri = path.replace("s3a://", "s3://", 1)
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("/") else uri.replace("file:", "file://", 1))


def payload(doc_id: int | None, ids: np.ndarray) -> np.ndarray:
    """The data of a record as 32-bit words."""
    wide = len(ids) > 0 and int(ids.max()) >= 1 << 16
    body = ids.astype("<u4") if wide else np.pad(ids.astype("<u2"), (0, len(ids) % 2)).view("<u4")
    key = np.array([NO_ID if doc_id is None else doc_id], dtype="<i8").view("<u4")
    return np.concatenate([key, np.array([len(ids) | wide << 31], dtype="<u4"), body])


def content(words: np.ndarray) -> tuple[int | None, np.ndarray]:
    """The doc_id and 32-bit ids in the data of a record."""
    doc_id, head = int(words[:2].view("<i8")[0]), int(words[2])
    ids = words[3:] if head >> 31 else words[3:].view("<u2")[:head].astype("<u4")
    return None if doc_id == NO_ID else doc_id, ids


def _frames(payloads: list[np.ndarray]) -> Iterator[bytes]:
    lengths = [np.array([4 * len(words), 0], dtype="<u4") for words in payloads]
    heads, bodies = masked(crc32c(lengths)), masked(crc32c(payloads))
    for words, head, body in zip(payloads, heads.tolist(), bodies.tolist(), strict=True):
        yield struct.pack("<QI", 4 * len(words), head) + words.tobytes() + struct.pack("<I", body)


def _write(batches: Iterator[pa.RecordBatch], folder: str, model: bytes) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId()
    store, root = storage(folder)
    path = f"{root}/part-{part:05d}-{uuid.uuid4().hex}"
    place = tokens = 0
    offsets: list[int] = []
    with store.open_output_stream(f"{path}.tfrecord") as out:
        for batch in slices(batches):
            payloads = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder(model).encode(batch.column("text")), strict=True):
                payloads.append(payload(doc_id, ids))
                tokens += len(ids)
            for frame in _frames(payloads):
                offsets.append(place)
                place += out.write(frame)
    with store.open_output_stream(f"{path}.index") as out:
        out.write(np.array(offsets, dtype="<u8").tobytes())
    values = [[part], [f"{folder}/{path.rpartition('/')[2]}"], [len(offsets)], [tokens]]
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in values], ["part", "path", "records", "tokens"])


def write_records(docs: DataFrame, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode documents and write them as record files in ascending order of doc_id.

    Each task writes one range of ids under a name of its own, so a repeated or speculative attempt
    never touches a finished file. Returns the list of the files that count, in order: ``part``,
    ``path`` (without the endings .tfrecord and .index), ``records``, ``tokens``. ``folder`` must be
    storage that all executors reach. A null text is empty, and every document ends with id 0. Rows
    without a doc_id come first; rows that share one are ordered by a hash of their texts.
    """
    store, root = storage(folder)
    store.create_dir(root)
    order = ["doc_id", F.xxhash64("text")]
    ranged = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    model = read_model(tokenizer or default_tokenizer())
    return durable(in_python(ranged, partial(_write, folder=folder, model=model), FILES))


def parse_record(data: bytes, at: int = 0) -> tuple[int | None, np.ndarray, int]:
    """The record at a byte offset: doc_id, ids, and the offset after it. Raises ValueError if it is damaged."""
    size, head = struct.unpack_from("<QI", data, at)
    (body,) = struct.unpack_from("<I", data, at + 12 + size)
    words = np.frombuffer(data, dtype="<u4", count=size // 4, offset=at + 12)
    found = masked(crc32c([np.frombuffer(data, dtype="<u4", count=2, offset=at), words])).tolist()
    if found != [head, body]:
        raise ValueError(f"damaged record at byte {at}")
    return *content(words), at + 16 + size


def read_one(path: str, number: int) -> tuple[int | None, np.ndarray]:
    """One record of a file by its number, through the index: for reads in shuffled order."""
    store, root = storage(path)
    with store.open_input_file(f"{root}.index") as index:
        index.seek(8 * number)
        (at,) = struct.unpack("<Q", index.read(8))
    with store.open_input_file(f"{root}.tfrecord") as file:
        file.seek(at)
        head = file.read(12)
        return parse_record(head + file.read(struct.unpack_from("<Q", head)[0] + 4))[:2]


def _checked(file: pa.NativeFile) -> Iterator[tuple[int | None, np.ndarray]]:
    """All records of a file in order, checked in groups of about 4 MB."""
    more = True
    while more:
        words, sums, held = [], [], 0
        while held < 4_000_000 and (more := len(head := file.read(12)) == 12):
            size = struct.unpack_from("<Q", head)[0]
            data = file.read(size + 4)
            words += [np.frombuffer(head, dtype="<u4", count=2), np.frombuffer(data, dtype="<u4", count=size // 4)]
            sums += [head[8:], data[size:]]
            held += size
        if words and masked(crc32c(words)).astype("<u4").tobytes() != b"".join(sums):
            raise ValueError("a record is damaged")
        yield from map(content, words[1::2])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    for batch in batches:
        for path, start in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist(), strict=True):
            store, root = storage(path)
            rows = []
            with store.open_input_stream(f"{root}.tfrecord") as file:
                for doc_id, ids in _checked(file):
                    rows.append((doc_id, start, len(ids), crc32(ids)))
                    start += len(ids)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)], names)


def read_summary(files: DataFrame) -> DataFrame:
    """Read record files back, one task a file: for each document its place in the token stream.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32`` of
    the ids as stored. Every checksum is verified; a damaged record fails the job.
    """
    # One row a file: the running sum needs a single task but never more rows than there are files.
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    listed = files.select("part", "path", F.coalesce(before, F.lit(0)).alias("before"))
    count = max(1, files.count())
    return in_python(listed.repartition(count, "part"), _read, "doc_id long, start long, n_tokens long, ids_crc32 long")
