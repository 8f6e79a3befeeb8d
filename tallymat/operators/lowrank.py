"""Rank-r factors of sparse operands by randomized subspace iteration.

For each problem's A (m x n), ``A ~ U V^T`` with U (m x r) orthonormal and
``V = A^T U``.  Start from a seeded random ``Omega`` (n x r); ``Y = A Omega``;
then ``q`` times ``Z = A^T Q``, ``Y = A Z``, orthonormalising after every
product.  Each product is a sparse join on the shared index and a sum, so
the work is distributed like any product of this library; a row of a factor is one
array, so its r values travel together.  Orthonormalising
needs only the r x r Gram matrix of each problem; its inverse square root
(eigen-decomposition, with tiny eigenvalues dropped so rank-deficient inputs
work) is computed per problem on that tiny table.  With U orthonormal,
``|A - U V^T|^2 = |A|^2 - |V|^2``, so the fit is reported without forming
``U V^T``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tallymat.session import ensure_checkpoint_dir

# Transforms of all problems together are broadcast while they hold at most this many values.
BROADCAST_VALUES = 1_000_000


@F.pandas_udf(ArrayType(DoubleType()))
def _transform(grams: pd.Series) -> pd.Series:
    """``G^-1/2`` of each Gram matrix, both as the rows of a matrix one after the other."""

    def one(values) -> np.ndarray:
        r = int(round(len(values) ** 0.5))
        g = np.asarray(values, dtype=float).reshape(r, r)
        lam, vec = np.linalg.eigh((g + g.T) / 2)
        keep = lam > max(lam.max(), 0.0) * 1e-12
        return (vec * np.where(keep, 1.0 / np.sqrt(np.where(keep, lam, 1.0)), 0.0)).ravel()

    return grams.map(one)


def orthonormalize(y: DataFrame, index: str, rank: int, broadcast: bool = True) -> DataFrame:
    """Columns of each problem's ``y`` (``problem_id, index, y``, an array of ``rank`` values) made orthonormal.

    ``broadcast`` sends the per-problem transforms to every task; pass
    False when all of them together are not known to be small.
    """
    at = lambda name, k: F.get(F.col(name), F.lit(k))
    columns = range(rank)
    gram = y.groupBy("problem_id").agg(F.array(*[F.sum(at("y", c) * at("y", d)) for c in columns for d in columns]).alias("g"))
    t = gram.select("problem_id", _transform("g").alias("t"))
    return y.join(F.broadcast(t) if broadcast else t, "problem_id").select(
        "problem_id", index, F.array(*[sum(at("y", c) * at("t", c * rank + d) for c in columns) for d in columns]).alias("y")
    )


def _product(a: DataFrame, x: DataFrame, shared: str, kept: str, rank: int) -> DataFrame:
    """``A X`` or ``A^T X``: cells ``problem_id, i, k, v`` times the rows ``problem_id, shared, y``."""
    sums = [F.sum(F.col("v") * F.get(F.col("y"), F.lit(c))) for c in range(rank)]
    return a.join(x, ["problem_id", shared]).groupBy("problem_id", kept).agg(F.array(*sums).alias("y"))


def low_rank_factors(a: DataFrame, shapes: DataFrame, rank: int = 4, iterations: int = 3, seed: int = 0):
    """Factors ``U`` (``problem_id, i, c, u``) and ``V`` (``problem_id, k, c, v``) with a fit summary.

    ``a``: ``problem_id, i, k, v`` (merged cells); ``shapes``: ``problem_id, n``.
    The summary has ``problem_id, norm, residual, rel_error``.
    """
    ensure_checkpoint_dir(a.sparkSession)
    few = shapes.count() * rank * rank <= BROADCAST_VALUES
    noise = [F.xxhash64("problem_id", "k", F.lit(c).cast("long"), F.lit(seed)).cast("double") / float(2**63) for c in range(rank)]
    omega = shapes.select(
        "problem_id",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("k"),
    ).select("problem_id", "k", F.array(*noise).alias("y"))
    a = a.checkpoint()
    q = orthonormalize(_product(a, omega, "k", "i", rank).checkpoint(), "i", rank, few)
    for _ in range(iterations):
        z = orthonormalize(_product(a, q, "i", "k", rank).checkpoint(), "k", rank, few)
        q = orthonormalize(_product(a, z, "k", "i", rank).checkpoint(), "i", rank, few)
    q = q.checkpoint()
    v = _product(a, q, "i", "k", rank).checkpoint()
    norm = a.groupBy("problem_id").agg(F.sum(F.col("v") * F.col("v")).alias("a2"))
    squares = F.aggregate("y", F.lit(0.0), lambda total, x: total + x * x)
    kept = v.groupBy("problem_id").agg(F.sum(squares).alias("v2"))
    summary = norm.join(kept, "problem_id", "left").select(
        "problem_id",
        F.sqrt("a2").alias("norm"),
        F.sqrt(F.greatest(F.col("a2") - F.coalesce("v2", F.lit(0.0)), F.lit(0.0))).alias("residual"),
    ).withColumn("rel_error", F.when(F.col("norm") > 0, F.col("residual") / F.col("norm")).otherwise(F.lit(0.0)))
    return (
        q.select("problem_id", "i", F.posexplode("y").alias("c", "u")).withColumn("c", F.col("c").cast("long")),
        v.select("problem_id", "k", F.posexplode("y").alias("c", "v")).withColumn("c", F.col("c").cast("long")),
        summary,
    )
