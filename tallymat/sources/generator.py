"""Seeded dense operands, generated on the cluster.

Cell ``(i, j)`` of operand ``tag`` of a problem with seed ``s`` has value
``int(first 8 hex digits of md5('s,tag,i,j'), 16) mod modulus``: a pure
function of the coordinates, so the values do not depend on partitioning,
task order or retries.  Rows are produced by exploding row ranges, then
column ranges after a hash repartition, so a large operand is generated by
many tasks and no array larger than one dimension is built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymat.operators.matrix import A_TAG, B_TAG


def cell_value(seed: Column, tag: Column, i: Column, j: Column, modulus: int = 16) -> Column:
    digest = F.md5(F.concat_ws(",", seed.cast("string"), tag, i.cast("string"), j.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % modulus).cast("double")


def generate_matrices(problems: DataFrame, modulus: int = 16, partitions: int | None = None) -> DataFrame:
    """Dense A (m x n, tag '0') and B (n x p, tag '1') for problems with a seed.

    ``problems`` needs ``problem_id, m, n, p, seed``.  Returns
    ``problem_id, tag, i, j, v``.
    """
    spark = problems.sparkSession
    n_part = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    seeded = problems.where(F.col("seed").isNotNull()).select(
        "problem_id", F.col("m").cast("long"), F.col("n").cast("long"), F.col("p").cast("long"), "seed"
    )
    a = seeded.select(
        "problem_id", "seed", F.lit(A_TAG).alias("tag"), F.col("m").alias("rows"), F.col("n").alias("cols")
    )
    b = seeded.select(
        "problem_id", "seed", F.lit(B_TAG).alias("tag"), F.col("n").alias("rows"), F.col("p").alias("cols")
    )
    rows = (
        a.unionByName(b)
        .where((F.col("rows") > 0) & (F.col("cols") > 0))
        .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1)).alias("i"))
        .repartition(n_part, "problem_id", "tag", "i")
    )
    cells = rows.select(
        "problem_id", "seed", "tag", "i",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("cols") - 1)).alias("j"),
    )
    return cells.select(
        "problem_id", "tag", "i", "j",
        cell_value(F.col("seed"), F.col("tag"), F.col("i"), F.col("j"), modulus).alias("v"),
    )


def generate_matrix_pair(
    spark: SparkSession, m: int, n: int, p: int, seed: int = 0, modulus: int = 16
) -> DataFrame:
    """Seeded dense A (m x n, tag '0') and B (n x p, tag '1') as ``tag, i, j, v``."""
    problems = spark.createDataFrame([(0, m, n, p, seed)], "problem_id long, m long, n long, p long, seed long")
    return generate_matrices(problems, modulus).select("tag", "i", "j", "v")
