"""Positions under a total order, computed without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task,
and a window partitioned by a hot group puts that group in one task.  Here the
rows are range-partitioned on (group, order), so Spark's sampler spreads even a
hot group over many balanced partitions.  Each partition numbers its own rows,
and a small table of per-partition counts turns local numbers into positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymat.session import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1
# The per-(partition, group) offset table is broadcast while it has at most this
# many rows; it holds one row per partition plus one per group.
BROADCAST_OFFSET_ROWS = 2_000_000


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_position(
    df: DataFrame,
    order: Sequence[Column | str],
    groups: Sequence[str] = (),
    name: str = "pos",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1-based place of each row within its group under ``order``.

    Rows come back range-partitioned and sorted by (groups, order), so writing
    the result keeps that order inside and across part files.
    Ties under ``order`` get distinct consecutive positions in an arbitrary order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    keys = [F.col(g) for g in groups] + [_as_col(c) for c in order]
    # Without an explicit count, adaptive execution sizes the range partitions from the data.
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    sorted_rows = (
        ranged
        .sortWithinPartitions(*keys)
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    # The stored copy fixes partition ids and row numbers, so the counting pass
    # and the final pass (and any recomputation after a lost executor) agree.
    sorted_rows = sorted_rows.checkpoint(eager=True)
    sorted_rows = sorted_rows.withColumn("_part", F.shiftright("_seq", 33)).withColumn(
        "_local", F.col("_seq").bitwiseAND(F.lit(_LOW_BITS))
    )

    grp = list(groups)
    stats = sorted_rows.groupBy("_part", *grp).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    w = Window.partitionBy(*grp).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    # Stored once: the size check and the join below then read this small table, not the sorted rows.
    offsets = offsets.checkpoint(eager=True)

    small = offsets.count() <= BROADCAST_OFFSET_ROWS
    joined = sorted_rows.join(F.broadcast(offsets) if small else offsets, ["_part", *grp])
    out = joined.withColumn(
        name, (F.col("_before") + F.col("_local") - F.col("_first") + 1).cast("long")
    ).select(*df.columns, name)
    if not small:
        out = out.orderBy(*[F.col(g) for g in grp], F.col(name))
    return out


def order_key_text(c) -> Column:
    """Sort key that orders numbers by their decimal text ('0' < '12' < '6')."""
    return _as_col(c).cast("string")
