"""Jobs that compare words, directories and days over a table of text files or a log feed.

Each takes the session and the folder holding the tables and returns its result as a DataFrame.
Word counts are stored once under ``spark.checkpoint.dir`` where a job reads them several times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymat.functions.tokens import split_lines, tokens
from tallymat.operators.word_index import index_words, store_index
from tallymat.operators.word_statistics import collocations, distinctive_words, more_frequent, similarity, word_pairs
from tallymat.plans.text_jobs import load_files, word_count_per_directory
from tallymat.session import ensure_checkpoint_dir, read_table, work_dir


def _kept(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def word_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """For every word the files and lines that hold it, stored in ``out_dir`` for lookups by word.

    ``tallymat.operators.word_index.look_up`` reads a word's rows from that folder.
    """
    path = out_dir or work_dir(spark, "word_index")
    store_index(index_words(load_files(spark, data_dir, "body"), "file_id", "body"), path)
    return spark.read.parquet(path)


def directory_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike each two input directories are in their word counts."""
    return similarity(_kept(word_count_per_directory(spark, data_dir)), "job_dir").withColumnsRenamed({"a": "dir_a", "b": "dir_b"})


def distinctive_words_per_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a directory uses significantly more than all others."""
    return distinctive_words(_kept(word_count_per_directory(spark, data_dir)), "job_dir")


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word pairs that follow each other on a line far more often than by chance."""
    lines = load_files(spark, data_dir, "body").select(F.explode(split_lines("body")).alias("line"))
    return collocations(_kept(word_pairs(lines)))


def word_bursts_per_day(spark: SparkSession, data_dir: str, days_before: int = 7) -> DataFrame:
    """Words of the log feed that are significantly more frequent on a day than in the days before.

    A message counts once, as first delivered, on the UTC day when it was written.
    """
    feed = read_table(spark, data_dir, "line_stream")
    messages = feed.groupBy("seq").agg(F.min_by(F.struct("event_time", "line"), "arrival_time").alias("m")).select("m.*")
    # Days are counted from 1970, which gives the UTC date in any session time zone.
    day = F.floor(F.unix_micros("event_time") / 86_400_000_000).cast("int")
    counts = _kept(messages.select(day.alias("day"), F.explode(tokens("line")).alias("word")).groupBy("day", "word").agg(F.count(F.lit(1)).alias("a")))
    before = Window.partitionBy("word").orderBy("day").rangeBetween(-days_before, -1)
    of_day = counts.groupBy("day").agg(F.sum("a").alias("n"))
    later = F.explode(F.sequence(F.col("day") + 1, F.col("day") + days_before))
    of_days_before = of_day.select(later.alias("day"), "n").groupBy("day").agg(F.sum("n").alias("r"))
    rows = counts.withColumn("b", F.coalesce(F.sum("a").over(before), F.lit(0))).join(of_day, "day").join(of_days_before, "day")
    return more_frequent(rows).select(
        F.date_from_unix_date("day").alias("day"), "word", F.col("a").alias("cnt"), F.col("b").alias("cnt_before"), "score"
    )
