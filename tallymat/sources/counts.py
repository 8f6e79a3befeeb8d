"""Stored count tables: the intermediate a counting stage leaves for a sort stage.

Counts are stored as Parquet with a declared schema by default, so a later
job reads back exactly the rows and types that were written; a Hadoop
SequenceFile form (``count -> word``) is available for counts below 2^31.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COUNTS_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("cnt", T.LongType())]
)

STORED_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("shard", T.IntegerType()),
        T.StructField("cnt", T.LongType()),
        T.StructField("word", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)


INT32_MAX = 2**31 - 1


def write_counts(counts: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Store a ``word, cnt`` table at a new ``path`` (fails if it exists).

    ``fmt="sequence"`` writes a Hadoop SequenceFile of ``count -> word``
    records for tools that read that layout.  Its rows pass through Python and
    PySpark writes small integer keys as 32-bit ``IntWritable``, so counts
    must fit in 32 bits; Parquet (the default) has neither limit.
    """
    table = counts.select(counts["word"].cast("string"), counts["cnt"].cast("long"))
    if fmt == "parquet":
        table.write.parquet(path)
    elif fmt == "sequence":
        too_wide = table.where((F.col("cnt") > INT32_MAX) | (F.col("cnt") < -INT32_MAX - 1)).limit(1).count()
        if too_wide:
            raise ValueError("a count does not fit the 32-bit key of the SequenceFile form; use Parquet")
        table.rdd.map(lambda r: (int(r.cnt), r.word)).saveAsSequenceFile(path)
    else:
        raise ValueError(f"unknown count format {fmt!r}")


def read_counts(
    spark: SparkSession, path: str, schema: T.StructType = COUNTS_SCHEMA, fmt: str = "parquet"
) -> DataFrame:
    """Read a stored count table with its declared schema (Parquet or SequenceFile)."""
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "sequence":
        pairs = spark.sparkContext.sequenceFile(path)
        return spark.createDataFrame(pairs.map(lambda kv: (kv[1], int(kv[0]))), COUNTS_SCHEMA)
    raise ValueError(f"unknown count format {fmt!r}")
