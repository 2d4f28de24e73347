"""Training sequences whose lengths are powers of two, each from one document.

A document of n tokens is cut into pieces as the binary digits of n say, after
as many full-length pieces as fit. Pieces of equal length form a bucket, from
which batches are taken. No piece needs padding, and attention never crosses
from one document into another.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from zlib import crc32

import pyarrow as pa
import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from fleetlens.llm.common import BATCH_BYTES, stored
from fleetlens.llm.token_ids import encoder


def piece_lengths(n: int, longest: int) -> list[int]:
    """Powers of two, falling, that add up to n; longest: a power of two."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(docs: DataFrame, definition: str, longest: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Cut every document into sequences of up to `longest` tokens.

    Returns one row for each piece: doc_id, start (the document's tokens before
    it), length, ids_crc32, doc_tokens (all tokens of the document with
    `end_id`), sequence_id, offset (always 0: a piece is a sequence) and, unless
    left out, ids. Sequences are numbered without gaps from the longest to the
    shortest, so each bucket is one range of numbers. A null text is empty and
    gives one piece with the end id alone; an empty table gives no rows.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, count = TaskContext.get().partitionId(), Counter()
        with encoder(definition) as encode:
            for batch in batches:
                rows, held = [], 0
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids, start = encode.encode(text.as_py() or "") + end, 0
                    for n in piece_lengths(len(ids) // 4, longest):
                        own = ids[4 * start:4 * (start + n)]
                        rows.append((doc_id, start, n, crc32(own), len(ids) // 4, part, count[n], own if with_ids else None))
                        count[n] += 1
                        start += n
                        held += 4 * n * with_ids + 64
                        if held > BATCH_BYTES:
                            yield table(rows)
                            rows, held = [], 0
                yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 8
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:7]), pa.array(columns[7], pa.binary())], names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "nth", "ids"]
    found = docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(pieces, ", ".join(f"{n} long" for n in names[:7]) + ", ids binary")
    found = stored(found if with_ids else found.drop("ids"), "pieces")
    # One row for each task and length, to learn how many sequences come before.
    before = found.groupBy("length", "part").agg(F.count("*").alias("n")).selectExpr(
        "length", "part", "coalesce(sum(n) over (order by length desc, part rows between unbounded preceding and 1 preceding), 0) as before")
    return found.join(before, ["length", "part"]).select(
        *names[:5], (F.col("before") + F.col("nth")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"), *names[7:] * with_ids)
