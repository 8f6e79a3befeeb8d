"""Jobs over stored count runs (``run_id, shard, cnt, word, written_at``).

These are the second stage of the frequency-sorted histogram and the checks
and merges that come before it.  Stored rows are read with their declared
schema; counts are taken as stored, negative (wrapped) ones included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymat.operators.ordering import with_position
from tallymat.operators.text import count_shard
from tallymat.session import table_path, work_dir
from tallymat.sources.counts import STORED_COUNTS_SCHEMA, read_counts
from tallymat.sources.sinks import write_key_value_text

def by_frequency():
    """Count descending, then word ascending in UTF-8 byte order."""
    return [F.col("cnt").desc(), F.col("word").asc()]
RECORD_COLS = ["run_id", "shard", "cnt", "word", "written_at"]


def load_stored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_counts(spark, table_path(data_dir, "stored_counts"), STORED_COUNTS_SCHEMA)


def histogram_from_stored_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Each run's stored records sorted by count descending, then word.

    Writes ``count<TAB>word`` lines to one folder per run (``run_id=<r>``).
    A large run is spread over several range partitions and part files.
    """
    recs = load_stored_counts(spark, data_dir).select("run_id", "cnt", "word")
    ranked = with_position(recs, by_frequency(), groups=["run_id"])
    write_key_value_text(
        ranked.sortWithinPartitions("run_id", "pos"),
        out_dir or work_dir(spark, "histogram_from_stored_counts"),
        "cnt",
        "word",
        partition_by=["run_id"],
    )
    return ranked.select("run_id", "cnt", "word", "pos")


def sharded_histogram_from_stored_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, shards: int = 3
) -> DataFrame:
    """Stored records re-sorted into the files a hash partitioner on the count gives.

    Writes one folder per run and shard, each descending by count.
    """
    recs = load_stored_counts(spark, data_dir).select(
        "run_id", count_shard("cnt", shards).alias("shard"), "cnt", "word"
    )
    ranked = with_position(recs, by_frequency(), groups=["run_id", "shard"])
    write_key_value_text(
        ranked.sortWithinPartitions("run_id", "shard", "pos"),
        out_dir or work_dir(spark, "sharded_histogram_from_stored_counts"),
        "cnt",
        "word",
        partition_by=["run_id", "shard"],
    )
    return ranked.select("run_id", "shard", "cnt", "word", "pos")


def merge_stored_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One total per word over all runs; retried (identical) rows count once.

    The merged totals are written as a Parquet table and returned as read back.
    """
    recs = load_stored_counts(spark, data_dir).dropDuplicates(RECORD_COLS)
    merged = recs.groupBy("word").agg(
        F.sum("cnt").cast("long").alias("cnt"), F.countDistinct("run_id").alias("n_runs")
    )
    path = out_dir or work_dir(spark, "merge_stored_counts")
    merged.write.parquet(path)
    return spark.read.parquet(path)


def stored_counts_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: retried rows, distinct and multiply-held words, wrapped and wide counts."""
    recs = load_stored_counts(spark, data_dir).groupBy(*RECORD_COLS).agg(
        F.count(F.lit(1)).alias("copies")
    )
    per_run = recs.groupBy("run_id").agg(
        F.sum("copies").alias("n_rows"),
        F.sum(F.col("copies") - 1).alias("n_repeated"),
        F.sum(F.when(F.col("cnt") < 0, F.col("copies")).otherwise(0)).alias("n_negative"),
        F.sum(F.when(F.col("cnt") > 2147483647, F.col("copies")).otherwise(0)).alias("n_over_int32"),
        F.sum("cnt").alias("total"),
    )
    per_word = recs.groupBy("run_id", "word").agg(F.count(F.lit(1)).alias("n_rec"))
    words = per_word.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_words"),
        F.count(F.when(F.col("n_rec") > 1, 1)).alias("n_multi"),
    )
    return per_run.join(words, "run_id").select(
        "run_id",
        *[F.col(c).cast("long").alias(c) for c in
          ["n_rows", "n_repeated", "n_words", "n_multi", "n_negative", "n_over_int32", "total"]],
    )


HISTOGRAM_FROM_STORED_COUNTS_SQL = """
SELECT run_id, cnt, word, row_number() OVER (PARTITION BY run_id ORDER BY cnt DESC, word) AS pos
FROM stored_counts"""

SHARDED_HISTOGRAM_FROM_STORED_COUNTS_SQL = """
WITH s AS (
  SELECT run_id, cnt, word,
    ((xor(cnt, cnt >> 32) & 2147483647) % 3)::INTEGER AS shard
  FROM stored_counts)
SELECT run_id, shard, cnt, word,
       row_number() OVER (PARTITION BY run_id, shard ORDER BY cnt DESC, word) AS pos FROM s"""

MERGE_STORED_COUNTS_SQL = """
SELECT word, sum(cnt)::BIGINT AS cnt, count(DISTINCT run_id)::BIGINT AS n_runs
FROM (SELECT DISTINCT run_id, shard, cnt, word, written_at FROM stored_counts) GROUP BY word"""

STORED_COUNTS_INTEGRITY_REPORT_SQL = """
WITH r AS (SELECT run_id, shard, cnt, word, written_at, count(*) AS copies FROM stored_counts
           GROUP BY ALL),
w AS (SELECT run_id, count(*) AS n_words, count(*) FILTER (WHERE n_rec > 1) AS n_multi
      FROM (SELECT run_id, word, count(*) AS n_rec FROM r GROUP BY ALL) GROUP BY run_id)
SELECT r.run_id, sum(copies)::BIGINT AS n_rows, sum(copies - 1)::BIGINT AS n_repeated,
       any_value(w.n_words)::BIGINT AS n_words, any_value(w.n_multi)::BIGINT AS n_multi,
       sum(CASE WHEN cnt < 0 THEN copies ELSE 0 END)::BIGINT AS n_negative,
       sum(CASE WHEN cnt > 2147483647 THEN copies ELSE 0 END)::BIGINT AS n_over_int32,
       sum(cnt)::BIGINT AS total
FROM r JOIN w ON r.run_id = w.run_id GROUP BY r.run_id"""
