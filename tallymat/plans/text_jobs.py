"""Text jobs over a table of text files (``file_id, job_dir, path, body, modified_at``).

Each job takes the session and the folder holding ``text_files.parquet`` (or
``documents.parquet``) and returns its result as a DataFrame.  Jobs that write
files also take an output folder; by default a new folder under the work
directory (see :mod:`tallymat.session`).  Writers fail if the folder exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymat.functions.tokens import split_lines, token_count, tokens
from tallymat.operators.ordering import order_key_text, with_position
from tallymat.operators.text import (
    count_shard,
    distinct_files,
    file_lines,
    line_token_counts,
    tokenize,
    tokens_by_offset,
    word_count,
    words,
)
from tallymat.session import read_table, work_dir
from tallymat.sources.counts import read_counts, write_counts
from tallymat.sources.sinks import write_key_value_text

def by_frequency():
    """Count descending, then word ascending in UTF-8 byte order."""
    return [F.col("cnt").desc(), F.col("word").asc()]


def load_files(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """The text files table with one row per file and only ``cols``."""
    files = read_table(spark, data_dir, "text_files")
    return distinct_files(files.select("file_id", *cols))


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table as texts: ``doc_id, text``."""
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


# ---------------------------------------------------------------- lines


def read_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every file: ``file_id, line_no, line``."""
    files = load_files(spark, data_dir, "body")
    return files.select(
        "file_id", F.posexplode(split_lines("body")).alias("line_no", "line")
    ).withColumn("line_no", F.col("line_no").cast("long"))


def lines_with_byte_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with the byte offset where it starts in its file."""
    return file_lines(load_files(spark, data_dir, "body"), "file_id", "body").select(
        "file_id", "line_no", "byte_offset", "line"
    )


def tokens_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every line, with the line's byte offset."""
    lines = file_lines(load_files(spark, data_dir, "body"), "file_id", "body")
    return line_token_counts(lines).select("file_id", "line_no", "byte_offset", "n_tokens")


def _offset_counts(spark: SparkSession, data_dir: str, by=()) -> DataFrame:
    cols = ["body", *by]
    lines = file_lines(load_files(spark, data_dir, *cols), "file_id", "body", keep=by)
    return tokens_by_offset(line_token_counts(lines), by=by)


def tokens_by_line_offset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tokens summed per line byte offset across all files, offsets ordered as text.

    Writes ``offset<TAB>count`` lines in that order to ``out_dir``.
    """
    counts = _offset_counts(spark, data_dir)
    ranked = with_position(counts, [order_key_text("byte_offset")])
    write_key_value_text(ranked, out_dir or work_dir(spark, "tokens_by_line_offset"), "byte_offset", "n_tokens")
    return ranked.select("byte_offset", "n_tokens", "pos")


def tokens_by_line_offset_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens summed per line byte offset, in numeric offset order."""
    ranked = with_position(_offset_counts(spark, data_dir), [F.col("byte_offset")])
    return ranked.select("byte_offset", "n_tokens", "pos")


def tokens_by_line_offset_per_directory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The offset job once per input directory; one output folder per directory."""
    counts = _offset_counts(spark, data_dir, by=["job_dir"])
    ranked = with_position(counts, [order_key_text("byte_offset")], groups=["job_dir"])
    write_key_value_text(
        ranked,
        out_dir or work_dir(spark, "tokens_by_line_offset_per_directory"),
        "byte_offset",
        "n_tokens",
        partition_by=["job_dir"],
    )
    return ranked.select("job_dir", "byte_offset", "n_tokens", "pos")


def tokens_by_line_offset_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens summed per line byte offset over the documents table, offsets as text."""
    lines = file_lines(load_documents(spark, data_dir), "doc_id", "text")
    counts = tokens_by_offset(line_token_counts(lines))
    ranked = with_position(counts, [order_key_text("byte_offset")])
    return ranked.select("byte_offset", "n_tokens", "pos")


# ---------------------------------------------------------------- tokens and counts


def tokenize_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence: ``file_id, tok_no, word``."""
    return tokenize(load_files(spark, data_dir, "body"), "body", keep=["file_id"])


def all_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, cnt`` over all files."""
    return word_count(load_files(spark, data_dir, "body"), "body")


def word_count_by_word(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word counts in ascending byte order of word, written as ``word<TAB>count``."""
    ranked = with_position(all_word_counts(spark, data_dir), [F.col("word")])
    write_key_value_text(ranked, out_dir or work_dir(spark, "word_count_by_word"), "word", "cnt")
    return ranked.select("word", "cnt", "pos")


def word_histogram_by_word(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Histogram written count first (``count<TAB>word``) but ordered by word."""
    ranked = with_position(all_word_counts(spark, data_dir), [F.col("word")])
    write_key_value_text(ranked, out_dir or work_dir(spark, "word_histogram_by_word"), "cnt", "word")
    return ranked.select("cnt", "word", "pos")


def store_word_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the unsorted count table and return it as read back from storage."""
    path = out_dir or work_dir(spark, "store_word_counts")
    write_counts(all_word_counts(spark, data_dir), path)
    return read_counts(spark, path)


def word_histogram_by_frequency(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The sorted word histogram, most frequent first, via a stored count stage.

    Stage one stores the unsorted counts (``<out>/counts``); stage two reads
    them back, sorts by count descending then word, and writes
    ``count<TAB>word`` lines to ``<out>/histogram``.
    """
    base = out_dir or work_dir(spark, "word_histogram_by_frequency")
    write_counts(all_word_counts(spark, data_dir), f"{base}/counts")
    stored = read_counts(spark, f"{base}/counts")
    ranked = with_position(stored, by_frequency())
    write_key_value_text(ranked, f"{base}/histogram", "cnt", "word")
    return ranked.select("cnt", "word", "pos")


def word_histogram_sharded(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, shards: int = 3
) -> DataFrame:
    """The histogram as the frequency job lays it out: files by count mod 3, each descending.

    Each shard is a folder ``shard=<s>`` whose part files, in name order, hold
    that shard's lines in order.
    """
    counts = all_word_counts(spark, data_dir).withColumn("shard", (F.col("cnt") % shards).cast("int"))
    ranked = with_position(counts, by_frequency(), groups=["shard"])
    write_key_value_text(
        ranked, out_dir or work_dir(spark, "word_histogram_sharded"), "cnt", "word", partition_by=["shard"]
    )
    return ranked.select("shard", "cnt", "word", "pos")


def word_histogram_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frequency-sorted histogram over the documents table."""
    counts = word_count(load_documents(spark, data_dir), "text")
    return with_position(counts, by_frequency()).select("cnt", "word", "pos")


# ---------------------------------------------------------------- per directory


def word_count_per_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """``job_dir, word, cnt``: the counting job once per input directory."""
    return word_count(load_files(spark, data_dir, "job_dir", "body"), "body", by=["job_dir"])


def top_words_per_directory(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each directory, ties by word.

    The rank filter lets Spark keep only the top ``k`` per directory in every
    task before the shuffle, so a large directory sends few rows.
    """
    counts = word_count_per_directory(spark, data_dir)
    w = Window.partitionBy("job_dir").orderBy(*by_frequency())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("job_dir", "rank", "word", "cnt")
    )


def sorted_histogram_per_directory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The frequency-sorted histogram once per directory; one folder per directory."""
    counts = word_count_per_directory(spark, data_dir)
    ranked = with_position(counts, by_frequency(), groups=["job_dir"])
    write_key_value_text(
        ranked,
        out_dir or work_dir(spark, "sorted_histogram_per_directory"),
        "cnt",
        "word",
        partition_by=["job_dir"],
    )
    return ranked.select("job_dir", "cnt", "word", "pos")


def distinct_words_per_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ``n_files``, ``n_tokens`` and ``n_distinct`` per directory."""
    files = load_files(spark, data_dir, "job_dir", "body")
    per_dir = files.groupBy("job_dir").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum(token_count("body")).alias("n_tokens")
    )
    distinct = (
        words(files, "body", ["job_dir"]).select("job_dir", "word").distinct()
        .groupBy("job_dir").agg(F.count(F.lit(1)).alias("n_distinct"))
    )
    return per_dir.join(distinct, "job_dir", "left").select(
        "job_dir",
        F.col("n_files").cast("long"),
        F.col("n_tokens").cast("long"),
        F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
    )


def approx_distinct_words(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct words per directory (1% standard error)."""
    files = load_files(spark, data_dir, "job_dir", "body")
    toks = files.select("job_dir", F.explode_outer(tokens("body")).alias("word"))
    return toks.groupBy("job_dir").agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("n_distinct_est")
    )


# ---------------------------------------------------------------- per file and per word


def file_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, tokens, distinct tokens and UTF-8 bytes, computed inside each row."""
    files = load_files(spark, data_dir, "job_dir", "body")
    toks = tokens("body")
    return files.select(
        "file_id",
        "job_dir",
        F.size(split_lines("body")).cast("long").alias("n_lines"),
        F.size(toks).cast("long").alias("n_tokens"),
        F.size(F.array_distinct(toks)).cast("long").alias("n_distinct"),
        F.coalesce(F.octet_length("body"), F.lit(0)).cast("long").alias("n_bytes"),
    )


def word_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word: files holding it and total occurrences.

    Files are hash-partitioned by ``file_id`` after de-duplication, so the
    per-file count needs no shuffle; only per-file pairs are shuffled by word.
    """
    files = load_files(spark, data_dir, "body")
    per_file = words(files, "body", ["file_id"]).groupBy("file_id", "word").agg(
        F.count(F.lit(1)).alias("c")
    )
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("c").cast("long").alias("cnt")
    )


def word_count_frequency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many distinct words occur exactly ``cnt`` times, for every count."""
    return all_word_counts(spark, data_dir).groupBy("cnt").agg(
        F.count(F.lit(1)).alias("n_words")
    )


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words with their counts and ranks.

    Counts are exact (well inside any error bound); the top-k is a
    ``TakeOrderedAndProject``: each task keeps its best ``k`` rows and only
    those are merged, with no global sort.
    """
    top = all_word_counts(spark, data_dir).orderBy(*by_frequency()).limit(k)
    w = Window.orderBy(*by_frequency())
    return top.select(
        "word", F.col("cnt").alias("cnt_est"), F.row_number().over(w).alias("rank")
    )


def approx_word_count_quantiles(
    spark: SparkSession, data_dir: str, qs=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of the per-word counts (rank error about 1/accuracy)."""
    counts = all_word_counts(spark, data_dir)
    est = counts.agg(F.percentile_approx("cnt", list(qs), accuracy).alias("vals"))
    qcol = F.array(*[F.lit(float(q)) for q in qs])
    return est.select(F.posexplode(F.arrays_zip(qcol.alias("q"), F.col("vals").alias("v")))).select(
        F.col("col.q").alias("q"), F.col("col.v").cast("long").alias("cnt_q")
    )


__all__ = [
    "count_shard",
    "read_text_lines",
    "lines_with_byte_offsets",
    "tokens_per_line",
    "tokens_by_line_offset",
    "tokens_by_line_offset_numeric",
    "tokens_by_line_offset_per_directory",
    "tokens_by_line_offset_documents",
    "tokenize_files",
    "word_count_by_word",
    "word_histogram_by_word",
    "store_word_counts",
    "word_histogram_by_frequency",
    "word_histogram_sharded",
    "word_histogram_documents",
    "word_count_per_directory",
    "top_words_per_directory",
    "sorted_histogram_per_directory",
    "distinct_words_per_directory",
    "approx_distinct_words",
    "file_statistics",
    "word_document_frequency",
    "word_count_frequency_profile",
    "approx_top_words",
    "approx_word_count_quantiles",
]
