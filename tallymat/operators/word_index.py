"""An index from words to the lines that hold them, stored so that a lookup reads little of it.

Rows are stored in order of word, file and line.  Every file and row group of the table then holds
a narrow range of words, and Parquet's statistics tell a reader which ones to skip.  The order
goes on within a word, so a word that is in most lines fills many files instead of one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymat.functions.tokens import tokens
from tallymat.operators.text import file_lines

# Bytes of a row group: lookups read whole ones, so they are smaller than Parquet's usual 128 MB.
ROW_GROUP_BYTES = 16 << 20


def index_words(files: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``word, id, byte_offset, cnt``: how often each line of each text holds each of its words.

    A line is named by the byte offset where it starts, and ``id_col`` names one text each.  The words
    of a line are sorted and counted by themselves, so no task holds more than a line's words.
    """
    at = lambda k: F.get(F.col("_words"), k)
    words = file_lines(files, id_col, text_col).select(id_col, "byte_offset", F.sort_array(tokens("line")).alias("_words"))
    size = F.size("_words")
    first = F.filter(F.sequence(F.lit(0), size - 1), lambda k: (k == 0) | (at(k) != at(k - 1)))
    runs = words.where(size > 0).select("*", first.alias("_first"))
    following = F.concat(F.slice("_first", 2, F.size("_first")), F.array(size))
    counted = F.zip_with("_first", following, lambda k, end: F.struct(at(k).alias("word"), (end - k).cast("long").alias("cnt")))
    return runs.select(id_col, "byte_offset", F.explode(counted).alias("_c")).select("_c.word", id_col, "byte_offset", "_c.cnt")


def store_index(index: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write an index to a new folder ``path`` in the order that lookups profit from."""
    keys = [c for c in index.columns if c != "cnt"]
    ranged = index.repartitionByRange(partitions, *keys) if partitions else index.repartitionByRange(*keys)
    ranged.sortWithinPartitions(*keys).write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)


def look_up(spark: SparkSession, path: str, words: Sequence[str]) -> DataFrame:
    """The index rows of ``words``; files and row groups without them aren't read."""
    return spark.read.parquet(path).where(F.col("word").isin(list(words)))
