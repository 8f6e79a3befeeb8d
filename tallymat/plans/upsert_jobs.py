"""Per-directory word counts maintained by merging daily batches into a stored table.

The stored table is merge-on-read: every batch (a UTC day of ``modified_at``)
is stored as its own partition ``day=<d>`` of per-``(job_dir, word)`` counts
and latest modification times.  Writing uses dynamic partition overwrite, so
merging a batch replaces only that batch's partition: re-running a merged
batch rewrites identical rows and changes nothing, and other batches are
never touched.  Reading the table adds the counts of all batches per
``(job_dir, word)`` and keeps the latest ``last_seen``.  :func:`compact`
folds the merged batches into one base partition to keep reads cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymat.operators.text import distinct_files, words
from tallymat.session import read_table, work_dir

BASE = "base"
# Tasks that share the words of one directory and day.
WORD_PARTS = 16


def utc_day(at: str) -> Column:
    """The UTC day of a timestamp in any session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(at)) / 86_400).cast("int"))


def batch_counts(files: DataFrame) -> DataFrame:
    """``day, job_dir, word, cnt, last_seen`` of a set of files (any number of days)."""
    dated = distinct_files(files).select(
        utc_day("modified_at").cast("string").alias("day"), "job_dir", "body", "modified_at"
    )
    return (
        words(dated, "body", ["day", "job_dir", "modified_at"])
        .groupBy("day", "job_dir", "word")
        .agg(F.count(F.lit(1)).alias("cnt"), F.max("modified_at").alias("last_seen"))
    )


def merge_batches(files: DataFrame, table: str) -> None:
    """Merge the files' daily batches into the stored table at ``table``.

    Each day present in ``files`` replaces its own partition; all other
    partitions stay as they are.  A batch is all files of its day, so pass
    every file of each day being merged.
    """
    (
        batch_counts(files)
        .repartition("day", "job_dir", F.pmod(F.xxhash64("word"), F.lit(WORD_PARTS)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(table)
    )


def read_merged(spark: SparkSession, table: str) -> DataFrame:
    """The current table: ``job_dir, word, cnt, last_seen`` over all merged batches."""
    return spark.read.parquet(table).groupBy("job_dir", "word").agg(
        F.sum("cnt").cast("long").alias("cnt"), F.max("last_seen").alias("last_seen")
    )


def compact(spark: SparkSession, table: str, compacted: str) -> DataFrame:
    """Write the merged state of ``table`` as a single base partition at ``compacted``."""
    read_merged(spark, table).withColumn("day", F.lit(BASE)).write.partitionBy("day").parquet(compacted)
    return read_merged(spark, compacted)


def directory_word_count_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge every daily batch of text files into a stored per-directory count table.

    The first half of the days is merged, then all days (re-merging the first
    half changes nothing), and the final table is read back.
    """
    table = out_dir or work_dir(spark, "directory_word_count_upsert")
    files = read_table(spark, data_dir, "text_files").select("file_id", "job_dir", "body", "modified_at")
    middle = files.agg(F.percentile_approx(utc_day("modified_at"), 0.5).alias("d")).first().d
    if middle is None:  # no files: nothing to merge
        return batch_counts(files).select("job_dir", "word", "cnt", "last_seen")
    merge_batches(files.where(utc_day("modified_at") < F.lit(middle)), table)
    merge_batches(files, table)
    return read_merged(spark, table)


DIRECTORY_WORD_COUNT_UPSERT_SQL = r"""
WITH files AS (SELECT DISTINCT ON (file_id) * FROM text_files),
toks AS (SELECT job_dir, modified_at, unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS word FROM files)
SELECT job_dir, word, count(*)::BIGINT AS cnt, max(modified_at) AS last_seen FROM toks GROUP BY ALL"""
