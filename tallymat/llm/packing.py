"""Packing tokenised documents into sequences of a fixed number of tokens.

A document longer than a sequence is cut into full sequences and one shorter
first piece.  Only the lengths of the pieces decide how they are packed, and
there are no more lengths than tokens in a sequence.  So Spark counts the
pieces of each length, a small plan says which lengths share a sequence and how
often, and every piece finds its place by its rank among pieces of its length.
Neither the pieces nor their number ever reach one task.

The plan looks up exact complements: the lengths left over in a sequence are
filled by one, two or three pieces that fit exactly, as long as such pieces
remain.  What is left is placed best fit, the longest piece that fits first.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymat.llm.bpe import LibraryCodec, codec_for
from tallymat.llm.store import small_batches, stored

CAPACITY = 1024
END_ID = 2

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, _task int, _rank long"
_PLAN = "length long, first long, last long, first_sequence long, offset long"


def _exact_fill(gap: int, left: np.ndarray) -> tuple[int, ...] | None:
    """One, two or three available lengths that add up to ``gap``, longest first; None if there are none."""
    if left[gap]:
        return (gap,)

    def pair(total: int, left: np.ndarray) -> tuple[int, int] | None:
        low = np.arange(1, total // 2 + 1)
        fits = (left[low] > 0) & (left[total - low] > (2 * low == total))
        return (total - int(low[fits][-1]), int(low[fits][-1])) if fits.any() else None

    if gap > 1 and (found := pair(gap, left)):
        return found
    for first in np.flatnonzero(left[: max(gap - 1, 0)])[::-1].tolist():
        left[first] -= 1
        found = pair(gap - first, left)
        left[first] += 1
        if found:
            return (first, *found)
    return None


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Where pieces go, from the number of pieces of each length.

    Each row sends the pieces with ranks ``first`` to ``last`` of one ``length`` to consecutive
    sequences from ``first_sequence`` on, each at ``offset``.  Every step uses up a length, so the
    rows are bounded by the capacity, whatever the number of pieces.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    used, rows, sequence = np.zeros_like(left), [], 0
    while left.any():
        longest = int(np.flatnonzero(left)[-1])
        left[longest] -= 1
        lengths, gap = [longest], capacity - longest
        while gap:
            fill = _exact_fill(gap, left)
            if fill is None:
                fitting = np.flatnonzero(left[: gap + 1])
                if not len(fitting):
                    break
                fill = (int(fitting[-1]),)
            for x in fill:
                left[x] -= 1
            lengths += fill
            gap -= sum(fill)
        times = 1 + min(int(left[x]) // lengths.count(x) for x in set(lengths))
        offset = 0
        for x in lengths:
            rows.append((x, used[x], used[x] + times - 1, sequence, offset))
            used[x] += times
            left[x] -= times - 1
            offset += x
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "last", "first_sequence", "offset"], dtype="int64")


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text), end each document with ``end_id`` and cut it to pieces.

    Pieces hold ``capacity`` tokens, but for a document's first, which has what is left over.
    ``start`` counts the document's ids before the piece; ``ids_crc32`` covers its little-endian
    unsigned 32-bit ids.  ``_task`` and ``_rank`` number the pieces of each length in each task.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches):
        codec, task = codec_for(shared.value, LibraryCodec), TaskContext.get().partitionId()
        ranks = np.zeros(capacity + 1, np.int64)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = codec.encode(text.as_py()).tobytes() + end
                n, start, piece = len(ids) // 4, 0, 0
                while start < n:
                    length = (n - start) % capacity or capacity
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), task, ranks[length]))
                    ranks[length] += 1
                    start, piece = start + length, piece + 1
            if rows:
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int32() if k in (1, 5) else pa.int64()) for k, c in enumerate(columns)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "_task", "_rank"],
                )

    return docs.select("doc_id", "text").mapInArrow(cut, _PIECES)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pack all of ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    Null and empty texts hold just the end id; repeated rows and null doc_ids are packed like others.
    """
    spark = docs.sparkSession
    # Stored once, so that a lost executor can't change the ranks that the plan counts on.
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id), "pieces")
    per_task = pieces.groupBy("length", "_task").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    per_task = stored(per_task.withColumn("_before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "piece-counts")
    # At most one row per possible length.
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = packing_plan(counts, capacity)
    plan = spark.createDataFrame(plan, _PLAN) if len(plan) else spark.createDataFrame([], _PLAN)
    rank = F.col("_before") + F.col("_rank")
    return (
        pieces.join(per_task.drop("n"), ["length", "_task"])
        .withColumn("_rank", rank)
        .join(F.broadcast(plan.withColumnRenamed("length", "_length")), (F.col("length") == F.col("_length")) & F.col("_rank").between(F.col("first"), F.col("last")))
        .select(
            "doc_id", "piece", "start", "length", "ids_crc32",
            (F.col("first_sequence") + F.col("_rank") - F.col("first")).alias("sequence_id"), "offset",
        )
    )
