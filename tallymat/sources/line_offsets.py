"""Lines of text files with their byte offsets, where several tasks may read one file.

Spark cuts a large file into blocks.  A block's task knows how many bytes lie between its own
lines, but not where its first line starts in the file.  So the bytes and lines of every block
are added up first, and their running sums, one row for each block, give each block's start.
Then the lines are read again and numbered from there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Blocks whose starts are broadcast (about 200 bytes each); beyond it, lines are joined with them by a shuffle.
BROADCAST_BLOCKS = 1_000_000
BOM = "\ufeff"


def _running(new_block: np.ndarray, amounts: np.ndarray, carried: int) -> np.ndarray:
    """The sum of the earlier ``amounts`` of each one's block; the first block begins with ``carried``."""
    before = np.cumsum(amounts) - amounts
    starts = np.maximum.accumulate(np.where(new_block, np.arange(len(amounts)), -1))
    return before - np.where(starts >= 0, before[starts], -carried)


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of each block with the bytes and lines before them in it.  A record ends at LF and may hold lone CRs."""
    last, n_bytes, n_lines = None, 0, 0
    for batch in batches:
        if not len(batch):
            continue
        path, block, records = batch.columns
        keys = [pc.fill_null(pc.not_equal(c.slice(1), c.slice(0, len(c) - 1)), True).to_numpy(zero_copy_only=False) for c in (path, block)]
        new_record_block = np.concatenate([[(path[0].as_py(), block[0].as_py()) != last], keys[0] | keys[1]])
        crlf = pc.ends_with(records, "\r")
        lines = pc.split_pattern(pc.if_else(crlf, pc.utf8_slice_codeunits(records, 0, -1), records), "\r")
        record = pc.list_parent_indices(lines).to_numpy()
        lines = pc.list_flatten(lines)
        first = np.diff(record, prepend=-1) > 0
        final = np.append(first[1:], True)
        # Each line ends in one byte, the last of a record in two where that is CRLF.
        width = pc.binary_length(lines).to_numpy().astype(np.int64) + 1 + (final & crlf.to_numpy(zero_copy_only=False)[record])
        new_block = first & new_record_block[record]
        offset, number = _running(new_block, width, n_bytes), _running(new_block, np.ones(len(width), np.int64), n_lines)
        last, n_bytes, n_lines = (path[-1].as_py(), block[-1].as_py()), int(offset[-1] + width[-1]), int(number[-1] + 1)
        yield pa.record_batch(
            [path.take(pa.array(record)), block.take(pa.array(record)), pa.array(offset), pa.array(number), lines],
            names=["file_path", "block", "offset", "number", "line"],
        )


def read_lines_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """``file_path, line_no, byte_offset, line`` for every line of every file under ``path``.

    Lines end at LF, CRLF or a lone CR.  Files are cut at LFs only: one that has none is read by a single
    task.  A byte order mark stays part of its first line.
    """
    records = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_size").alias("file_size"), "value",
    )
    inner = F.when(F.endswith("value", F.lit("\r")), F.expr("left(value, length(value) - 1)")).otherwise(F.col("value"))
    sums = records.groupBy("file_path", "block").agg(
        F.sum(F.octet_length("value") + 1).alias("n_bytes"), F.sum(1 + F.length(inner) - F.length(F.replace(inner, F.lit("\r"), F.lit("")))).alias("n_lines"),
        F.max("file_size").alias("file_size"),
    )
    whole_file = Window.partitionBy("file_path")
    earlier = whole_file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda amount: F.coalesce(F.sum(amount).over(earlier), F.lit(0))
    # The reader leaves out a byte order mark.  The lines of its file then miss three bytes, less one if the last has no end.
    marked = (F.col("file_size") - F.sum("n_bytes").over(whole_file)).isin(2, 3)
    starts = sums.select(
        "file_path", "block", before("n_bytes").alias("first_byte"), before("n_lines").alias("first_line"), marked.alias("marked")
    )
    if starts.count() <= BROADCAST_BLOCKS:
        starts = F.broadcast(starts)
    lines = records.select("file_path", "block", "value").mapInArrow(
        _number_lines, "file_path string, block long, offset long, number long, line string"
    )
    line_no, offset = F.col("first_line") + F.col("number"), F.col("first_byte") + F.col("offset")
    return lines.join(starts, ["file_path", "block"]).select(
        "file_path", line_no.alias("line_no"),
        F.when(F.col("marked") & (line_no > 0), offset + 3).otherwise(offset).alias("byte_offset"),
        F.when(F.col("marked") & (line_no == 0), F.concat(F.lit(BOM), "line")).otherwise(F.col("line")).alias("line"),
    )
