"""Dense tiled product: one NumPy matrix product per output tile.

Each output tile (r, c) needs A's row band r (all inner indices) and B's
column band c.  A cells are replicated to the L tiles of their row band and B
cells to the K tiles of their column band; one group per tile hands both
panels to one Arrow-batched Python function that fills two dense panels and
multiplies them.  This is the right plan for dense operands: the shuffle
carries ``m*n*L + n*p*K`` cells instead of the ``m*n*p`` products of a join.
The inner index is cut into bands too: a tile takes them one after the other, in
ascending order, and adds each to its running sums.  Memory per task is the
output tile and two panels of at most ``PANEL_VALUES`` values, however large n is; choose the
grid with :func:`~tallymat.operators.matrix.tile_bands` so the tile fits.  Cells travel as arrays
per operand row or column and band, so the Python side receives few, wide rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymat.operators import matrix

# Output cells that leave a tile in one table.
CELLS_AT_ONCE = 500_000
TILE_SCHEMA = "problem_id long, i long, j long, v double"


def _add_band(tile: np.ndarray, paired: np.ndarray | None, side: np.ndarray, line: np.ndarray, ks: np.ndarray, vs: np.ndarray, width: int) -> None:
    """Add one band of inner indices to ``tile``, and to ``paired`` the cells where it pairs an A with a B cell.

    The arrays hold the band's cells: their operand (0 or 1), line in the tile, inner index in the band and
    value.  Like a join, this adds a term only where both cells are present, so an infinite value meets no absent zero.
    """
    shapes = (tile.shape[0], width), (tile.shape[1], width)
    panels, seen = [np.zeros(x, tile.dtype) for x in shapes], [np.zeros(x, np.float32) for x in shapes]
    for k in (0, 1):
        cells = line[side == k], ks[side == k]
        panels[k][cells], seen[k][cells] = vs[side == k], 1
    if paired is not None:
        paired |= seen[0] @ seen[1].T > 0
    finite = all(np.isfinite(panel).all() for panel in panels)
    if finite and tile.dtype == np.float64:
        tile += panels[0] @ panels[1].T
        return
    # Terms in ascending inner index, rounded to 32 bits for float32; absent pairs add an exact 0.
    with np.errstate(invalid="ignore", over="ignore"):
        for k in range(width):
            terms = np.multiply.outer(panels[0][:, k], panels[1][:, k])
            if not finite:
                terms[np.multiply.outer(seen[0][:, k], seen[1][:, k]) == 0] = 0
            tile += terms


class _Tile:
    """An output tile that takes its bands of inner indices one after the other."""

    def __init__(self, row, pairs_only: bool, float32: bool):
        self.pid, self.r0, self.c0, self.width = row.problem_id, row.rt * row.rb, row.ct * row.cb, row.kb
        shape = max(0, min(row.rb, row.m - self.r0)), max(0, min(row.cb, row.p - self.c0))
        self.values = np.zeros(shape, np.float32 if float32 else np.float64)
        self.paired = np.zeros(shape, bool) if pairs_only else None
        self.held: list[pd.DataFrame] = []

    def finish_band(self) -> None:
        lines = pd.concat(self.held)
        self.held = []
        if self.values.size:
            lengths = lines["ks"].map(len).to_numpy()
            side = np.repeat(lines["side"].to_numpy(), lengths)
            line = np.repeat(lines["x"].to_numpy(), lengths) - np.where(side == 0, self.r0, self.c0)
            ks, vs = (np.concatenate(lines[c].to_numpy()) for c in ("ks", "vs"))
            _add_band(self.values, self.paired, side, line, ks.astype(np.int64), vs.astype(np.float64), self.width)

    def cells(self) -> Iterator[pd.DataFrame]:
        rows_at_once = max(1, CELLS_AT_ONCE // max(self.values.shape[1], 1))
        for at in range(0, self.values.shape[0], rows_at_once):
            values = self.values[at : at + rows_at_once]
            keep = np.ones(values.shape, bool) if self.paired is None else self.paired[at : at + rows_at_once]
            i, j = np.nonzero(keep)
            yield pd.DataFrame(
                {"problem_id": np.int64(self.pid), "i": i + self.r0 + at, "j": j + self.c0, "v": values[keep].astype(np.float64)}
            )


def _vectors(cells: DataFrame, line: str, grid: DataFrame) -> DataFrame:
    """One row per operand line (an A row or a B column) and inner band: inner indices in the band, and values.

    No array is longer than a band, however long a line is.
    """
    kb = grid.select("problem_id", "kb")
    return cells.join(kb, "problem_id").groupBy("problem_id", line, F.expr("k div kb").alias("kt")).agg(
        F.collect_list(F.struct((F.col("k") % F.col("kb")).alias("k"), "v")).alias("kv")
    ).select("problem_id", F.col(line).alias("x"), "kt", F.col("kv.k").alias("ks"), F.col("kv.v").alias("vs"))


def matmul_blocked(
    a: DataFrame, b: DataFrame, grid: DataFrame, pairs_only: bool = False, float32: bool = False
) -> DataFrame:
    """All cells of every tile that received input, cropped to m x p.

    With ``pairs_only``, only cells where some inner index pairs an A cell with
    a B cell are returned (the cells a join product has), found by also
    multiplying the two presence patterns.  With ``float32``, values are
    32-bit and each cell is summed from 0 in ascending inner index, each term
    rounded to 32 bits (the value is returned as a double holding that float).

    ``a``: ``problem_id, i, k, v``; ``b``: ``problem_id, k, j, v`` (merged, one
    cell per coordinate, absent cells 0).  ``grid``: ``problem_id, m, n, p,
    row_bands, col_bands, rb, cb`` as :func:`~tallymat.operators.matrix.problem_shapes`
    gives, with ``rb = ceil(m / row_bands)`` and ``cb = ceil(p / col_bands)``.
    Cells are first gathered into A rows and B columns, cut at the bands of inner
    indices, so a tile receives ``rows + cols`` array rows for each band, not every cell.
    """
    inner_band = F.greatest(F.lit(1), F.floor(F.lit(matrix.PANEL_VALUES) / F.greatest("rb", "cb")))
    grid = grid.withColumn("kb", F.least(F.greatest(F.col("n"), F.lit(1)), inner_band).cast("long"))
    shape_cols = ["kt", "m", "p", "rb", "cb", "kb"]
    ga = _vectors(a, "i", grid).join(grid, "problem_id").select(
        "problem_id",
        F.expr("x div rb").alias("rt"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("col_bands") - 1)).alias("ct"),
        F.lit(0).alias("side"),
        "x",
        "ks",
        "vs",
        *shape_cols,
    )
    gb = _vectors(b, "j", grid).join(grid, "problem_id").select(
        "problem_id",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("row_bands") - 1)).alias("rt"),
        F.expr("x div cb").alias("ct"),
        F.lit(1).alias("side"),
        "x",
        "ks",
        "vs",
        *shape_cols,
    )
    # Operand rows are few but stand for much work, so adaptive execution must not merge their partitions.
    partitions = int(a.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    vectors = ga.unionByName(gb).repartition(partitions, "problem_id", "rt", "ct")

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, tile = None, None
        for batch in batches:
            for key, lines in batch.groupby(["problem_id", "rt", "ct", "kt"]):
                if tile and key != at:
                    tile.finish_band()
                if tile and key[:3] != at[:3]:
                    yield from tile.cells()
                    tile = None
                tile = tile or _Tile(lines.iloc[0], pairs_only, float32)
                tile.held.append(lines)
                at = key
        if tile:
            tile.finish_band()
            yield from tile.cells()

    return vectors.sortWithinPartitions("problem_id", "rt", "ct", "kt").mapInPandas(multiply, TILE_SCHEMA)


def product_by_density(merged: DataFrame, valid_ids: DataFrame, problems: DataFrame, float32: bool = False) -> DataFrame:
    """The product of the problems ``valid_ids``, each by the method that its density calls for.

    Sparse problems use the join (salted for hot problems); dense ones use
    the dense tile kernel on a grid sized to a memory budget, keeping only
    cells with a matching pair so both methods return the same cells.
    With ``float32`` both methods sum 32-bit terms in ascending inner index.
    """
    per_problem, shapes = matrix.per_problem, matrix.problem_shapes
    advice = per_problem(matrix.method_advice(merged, valid_ids, shapes(problems)).checkpoint(), problems)
    terms = advice.where(F.col("method") == "join").agg(F.sum(F.col("join_terms").cast("double"))).first()[0] or 0
    by_join = advice.where(F.col("method") == "join").select("problem_id")
    by_tiles = advice.where(F.col("method") == "tiles").select(
        "problem_id", F.col("row_bands").alias("_rows"), F.col("col_bands").alias("_cols")
    )
    a, b = matrix.left_operand(merged), matrix.right_operand(merged)
    a_join, b_join = (x.join(by_join, "problem_id", "left_semi") for x in (a, b))
    joined = matrix.matmul_float32(a_join, b_join) if float32 else matrix.matmul(a_join, b_join, terms=terms)
    grid = per_problem(
        shapes(
            problems.join(by_tiles, "problem_id").drop("row_groups", "col_groups")
            .withColumnRenamed("_rows", "row_groups").withColumnRenamed("_cols", "col_groups")
        ),
        problems,
    )
    a_tile, b_tile = (x.join(by_tiles.select("problem_id"), "problem_id", "left_semi") for x in (a, b))
    tiled = matmul_blocked(a_tile, b_tile, grid, pairs_only=True, float32=float32)
    if float32:
        tiled = tiled.withColumn("v", F.col("v").cast("float"))
    return joined.unionByName(tiled)
