"""Session helpers: the shared work folder and the checkpoint directory.

Jobs that cut lineage (``DataFrame.checkpoint``) or write intermediate tables
use the folder named by ``spark.checkpoint.dir``.  On a cluster that folder is
shared storage; the library never invents a machine-local one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WORK_DIR_CONF = "tallymat.work.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir`` (or the context's checkpoint folder).

    Fails when neither is set.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of job ``name``.

    The parent is ``tallymat.work.dir`` when set, else ``<spark.checkpoint.dir>/tallymat``.
    The folder itself is not created; writers create it and fail if it exists.
    """
    base = spark.conf.get(WORK_DIR_CONF, None) or f"{checkpoint_root(spark)}/tallymat"
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str):
    return spark.read.parquet(table_path(data_dir, name))
