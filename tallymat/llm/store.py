"""How text jobs hold data: intermediate tables in the shared folder, small batches in Python workers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallymat.session import checkpoint_root


_made: dict[str, str] = {}


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    Cuts the lineage: what was stored stays the same when executors are lost.
    """
    path = f"{checkpoint_root(df.sparkSession)}/tallymat/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    _made[os.path.basename(path)] = path
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(*tables: DataFrame) -> None:
    """Remove the files of ``tables``, each as ``stored`` returned it in this process.

    Nothing that is still to be computed may read them.
    """
    for table in tables:
        name = os.path.basename(os.path.dirname(table.inputFiles()[0]))
        folder = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(_made.pop(name))
        folder.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(spark: SparkSession) -> None:
    """Send rows to Python workers 500 at a time unless the session sets another number than Spark's 10,000.

    Texts, pages and their shingle sets are long, and both sides of the transfer hold a batch whole.
    """
    if spark.conf.get(BATCH_ROWS, "10000") == "10000":
        spark.conf.set(BATCH_ROWS, "500")
