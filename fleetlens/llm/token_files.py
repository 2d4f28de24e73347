"""Token-id files: ids in as few bits as the vocabulary needs, with random access.

A file holds the documents of one range of ids, in ascending order:

    magic 'IDB1', bits per id, ids per block        3 x uint32
    part, number in part, documents, ids            4 x uint64
    document ids                                    int64 each
    where each document's ids end                   uint64 each
    where each block begins among the packed bytes  uint64 each, one more for the end
    packed ids, lowest bit first

Each block begins at a whole byte, so any range of ids is unpacked from its
blocks alone. Spark's writer adds a line end after the last byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.llm.common import stored
from fleetlens.llm.token_ids import encoder

MAGIC = 0x31424449
BLOCK = 1 << 12
#: Ids after which a task begins the next file.
FILE_IDS = 1 << 22
#: Stands for a null document id.
NO_ID = -(1 << 63)


def pack(ids: np.ndarray, bits: int) -> bytes:
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    return np.packbits((ids[:, None] >> np.arange(bits, dtype=np.uint32)) & 1, bitorder="little").tobytes()


def unpack(data: np.ndarray, bits: int, n: int) -> np.ndarray:
    if bits in (8, 16, 32):
        return data[:n * bits // 8].view(f"<u{bits // 8}").astype(np.uint32)
    ones = np.unpackbits(data, count=n * bits, bitorder="little").reshape(n, bits)
    return ones.astype(np.uint32) @ (np.uint32(1) << np.arange(bits, dtype=np.uint32))


def to_file(doc_ids: list[int], each: list[bytes], vocabulary: int, part: int, number: int) -> bytes:
    """One file's bytes; each: a document's ids as little-endian uint32."""
    bits = max(1, (vocabulary - 1).bit_length())
    ids = np.frombuffer(b"".join(each), "<u4")
    blocks = [pack(ids[i:i + BLOCK], bits) for i in range(0, len(ids), BLOCK)]
    return b"".join([
        np.array([MAGIC, bits, BLOCK], "<u4").tobytes(), np.array([part, number, len(doc_ids), len(ids)], "<u8").tobytes(),
        np.array(doc_ids, "<i8").tobytes(), np.cumsum([len(x) // 4 for x in each], dtype="<u8").tobytes(),
        np.cumsum([0, *map(len, blocks)], dtype="<u8").tobytes(), *blocks])


class TokenFile:
    """Reads a file's bytes, which may be a memory map."""

    def __init__(self, data):
        data = np.frombuffer(data, np.uint8)
        magic, self.bits, self.block = (int(x) for x in data[:12].view("<u4"))
        if magic != MAGIC:
            raise ValueError("not a token-id file")
        self.part, self.number, docs, self.n_ids = (int(x) for x in data[12:44].view("<u8"))
        at = 44 + 8 * docs
        self.doc_ids, self.ends = data[44:at].view("<i8"), data[at:at + 8 * docs].view("<u8")
        at, blocks = at + 8 * docs, -(-self.n_ids // self.block) + 1
        self.offsets, self.packed = data[at:at + 8 * blocks].view("<u8"), data[at + 8 * blocks:]

    def ids(self, begin: int, end: int) -> np.ndarray:
        """Ids from `begin` up to `end` of this file."""
        if begin >= end:
            return np.empty(0, np.uint32)
        first, last = begin // self.block, (end - 1) // self.block
        n = min(self.n_ids, (last + 1) * self.block) - first * self.block
        data = self.packed[int(self.offsets[first]):int(self.offsets[last + 1])]
        # All blocks but a file's last hold whole bytes, so they unpack as one.
        return unpack(data, self.bits, n)[begin - first * self.block:end - first * self.block]


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, add `end_id` after it, and write the files under the new folder `path`.

    definition: content of a `tokenizers` JSON file. A null text counts as
    empty; an empty table gives no file with documents. The files' names don't
    tell their order; part and number in the file do.
    """
    end = np.array([end_id], "<u4").tobytes()

    def files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, size = TaskContext.get().partitionId(), 0, 0
        doc_ids, each = [], []

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([to_file(doc_ids, each, max(encode.vocabulary, end_id + 1), part, number)], pa.binary())], ["file"])

        with encoder(definition) as encode:
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    doc_ids.append(doc_id)
                    each.append(encode.encode(text.as_py() or "") + end)
                    size += len(each[-1]) // 4
                    if size >= FILE_IDS:
                        yield out()
                        number, size, doc_ids, each = number + 1, 0, [], []
            if doc_ids:
                yield out()

    rows = docs.select(F.coalesce(F.col(id_col), F.lit(NO_ID)).alias("doc_id"), F.col(text_col).alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(files, "file binary")
     .select(F.col("file").cast("string")).write.option("maxRecordsPerFile", 1).text(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents in the files of a folder: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                f = TokenFile(content.as_buffer())
                starts = np.concatenate([[0], f.ends[:-1]]).astype(np.int64)
                sums = np.empty(len(starts), np.int64)
                for i, (a, b) in enumerate(zip(starts.tolist(), f.ends.tolist())):
                    sums[i] = crc32(f.ids(a, b).tobytes())
                yield pa.RecordBatch.from_pydict({
                    "part": np.full(len(starts), f.part), "number": np.full(len(starts), f.number), "doc_id": f.doc_ids,
                    "start": starts, "n_tokens": f.ends.astype(np.int64) - starts, "ids_crc32": sums})

    files = spark.read.format("binaryFile").load(path).filter("length > 1").select("content")
    rows = stored(files.mapInArrow(documents, "part long, number long, doc_id long, start long, n_tokens long, ids_crc32 long"), "token-documents")
    # One row for each file, to learn how many ids lie in the files before it.
    before = rows.groupBy("part", "number").agg(F.sum("n_tokens").alias("n")).selectExpr(
        "part", "number", "coalesce(sum(n) over (order by part, number rows between unbounded preceding and 1 preceding), 0) as before")
    return rows.join(before, ["part", "number"]).select(
        F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
