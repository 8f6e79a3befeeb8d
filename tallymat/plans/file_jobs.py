"""File-to-file jobs: read text files from a folder, write text results to a new folder.

These are the whole programs a user runs from the command line
(``python -m tallymat <job> ...``): word counts in three orders, tokens per
line byte offset, the two matrix multiplications and the operand generator.
Output folders must not exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymat.operators.blocked import matmul_blocked
from tallymat.operators.matrix import (
    left_operand,
    matmul,
    merge_duplicate_cells,
    problem_shapes,
    right_operand,
)
from tallymat.operators.ordering import order_key_text, with_position
from tallymat.operators.text import line_token_counts, tokens_by_offset, word_count
from tallymat.sources.cells import read_matrix_cells
from tallymat.sources.counts import read_counts, write_counts
from tallymat.sources.generator import generate_matrix_pair
from tallymat.sources.line_offsets import read_lines_with_offsets
from tallymat.sources.sinks import cell_line, tagged_cell_line, write_key_value_text, write_lines
from tallymat.sources.text import read_lines

SCHEMA = "problem_id long, m long, n long, p long, row_groups int, col_groups int, seed long"


def word_count_sorted_by_word(spark: SparkSession, src: str, out: str) -> DataFrame:
    """``word<TAB>count`` lines in ascending byte order of word."""
    ranked = with_position(word_count(read_lines(spark, src), "line"), [F.col("word")])
    write_key_value_text(ranked, out, "word", "cnt")
    return ranked


def word_histogram_sorted_by_word(spark: SparkSession, src: str, out: str) -> DataFrame:
    """``count<TAB>word`` lines, still in ascending byte order of word."""
    ranked = with_position(word_count(read_lines(spark, src), "line"), [F.col("word")])
    write_key_value_text(ranked, out, "cnt", "word")
    return ranked


def word_histogram_sorted_by_frequency(
    spark: SparkSession, src: str, out: str, shards: int | None = None, counts_format: str = "parquet"
) -> DataFrame:
    """Two stages: store unsorted counts at ``<out>/out1``, then write ``<out>/out2``.

    ``out2`` holds ``count<TAB>word`` lines, most frequent first; with
    ``shards``, one folder per ``count mod shards``, each descending.
    ``counts_format`` is ``parquet`` or ``sequence`` for the stored stage.
    """
    write_counts(word_count(read_lines(spark, src), "line"), f"{out}/out1", counts_format)
    counts = read_counts(spark, f"{out}/out1", fmt=counts_format)
    order = [F.col("cnt").desc(), F.col("word")]
    if shards:
        ranked = with_position(counts.withColumn("shard", (F.col("cnt") % shards).cast("int")), order, ["shard"])
        write_key_value_text(ranked, f"{out}/out2", "cnt", "word", partition_by=["shard"])
    else:
        ranked = with_position(counts, order)
        write_key_value_text(ranked, f"{out}/out2", "cnt", "word")
    return ranked


def tokens_by_line_offset_files(spark: SparkSession, src: str, out: str) -> DataFrame:
    """``offset<TAB>tokens`` lines: tokens of all lines starting at each byte offset, offsets as text."""
    counts = tokens_by_offset(line_token_counts(read_lines_with_offsets(spark, src)))
    ranked = with_position(counts, [order_key_text("byte_offset")])
    write_key_value_text(ranked, out, "byte_offset", "n_tokens")
    return ranked


def _file_operands(spark: SparkSession, src: str, m: int, n: int, p: int, k: int = 1, l_: int = 1):
    problems = spark.createDataFrame([(0, m, n, p, k, l_, None)], SCHEMA)
    good = read_matrix_cells(spark, src, m, n, p).select(F.lit(0).cast("long").alias("problem_id"), "tag", "i", "j", "v")
    return merge_duplicate_cells(good).select("problem_id", "tag", "i", "j", "v"), problem_shapes(problems)


def matrix_multiply_files(spark: SparkSession, src: str, out: str, m: int, n: int, p: int) -> DataFrame:
    """``row,col,value`` lines of ``A x B`` read from tagged coordinate lines; fails on a bad line."""
    merged, _ = _file_operands(spark, src, m, n, p)
    product = matmul(left_operand(merged), right_operand(merged))
    write_lines(product, out, cell_line())
    return product


def matrix_multiply_tiled_files(spark: SparkSession, src: str, out: str, m: int, n: int, p: int, k: int, l_: int) -> DataFrame:
    """``A x B`` on a K x L grid of output tiles with the dense tile kernel, cropped to m x p."""
    merged, shapes = _file_operands(spark, src, m, n, p, k, l_)
    product = matmul_blocked(left_operand(merged), right_operand(merged), shapes)
    write_lines(product, out, cell_line())
    return product


def generate_operand_files(spark: SparkSession, out: str, m: int, n: int, p: int, seed: int = 0) -> DataFrame:
    """Seeded dense A (m x n) and B (n x p) written as ``tag,row,col,value`` lines."""
    cells = generate_matrix_pair(spark, m, n, p, seed)
    write_lines(cells, out, tagged_cell_line())
    return cells
