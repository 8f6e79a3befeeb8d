"""Text file sources: the lines or whole texts of the files in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row ``line`` per line of every file under ``path``; LF, CRLF and CR end a line.

    Large files are split across tasks by Spark's line reader.
    """
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file under ``path``: ``file_path, body`` (the whole file as text)."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("body")
    )
