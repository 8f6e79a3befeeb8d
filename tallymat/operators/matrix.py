"""Matrix operators over coordinate cells.

Operands are stored as cells ``problem_id, tag, i, j, v``: tag ``'0'`` is the
left operand A (m x n), tag ``'1'`` the right operand B (n x p); indices are
0-based.  Shapes come from a problems table ``problem_id, m, n, p, row_groups,
col_groups``.  Many problems are multiplied in one pass: every key includes
``problem_id``.

Design notes for scale:

* The product ``C = A x B`` is an equi-join on the inner index followed by a
  sum; the partial aggregate after the join runs before the shuffle, so the
  ``m*n*p`` products are never shuffled one by one.  A hot problem is split by
  salting its A rows and replicating B to each salt, and AQE's skew-join
  handling splits any remaining heavy partition.
* Products over the full output grid (absent cells as 0 on a tile grid, or as
  a fill value) are generated row by row: the sparse product is grouped per
  output row and each row emits its own cells with higher-order functions,
  so the m x p grid is never shuffled or joined.
* The problems table is a dimension table; Spark broadcasts it when its
  measured size is under the broadcast threshold and shuffles it otherwise.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

A_TAG = "0"
B_TAG = "1"


# ---------------------------------------------------------------- shapes and routing


def problem_shapes(problems: DataFrame) -> DataFrame:
    """Shape and tile grid per problem: ``m, n, p, row_bands, col_bands, rb, cb``.

    ``row_bands`` (K) and ``col_bands`` (L) are the requested row/column groups
    (1 when unset); a row band
    holds ``ceil(m/K)`` rows and a column band ``ceil(p/L)`` columns.
    """
    k = F.coalesce(F.col("row_groups").cast("long"), F.lit(1))
    l_ = F.coalesce(F.col("col_groups").cast("long"), F.lit(1))
    return problems.select(
        "problem_id",
        F.col("m").cast("long").alias("m"),
        F.col("n").cast("long").alias("n"),
        F.col("p").cast("long").alias("p"),
        k.alias("row_bands"),
        l_.alias("col_bands"),
    ).withColumns(
        {
            "rb": F.expr("(m + row_bands - 1) div row_bands"),
            "cb": F.expr("(p + col_bands - 1) div col_bands"),
        }
    )


# Per-problem tables (ids, shapes, salts) are broadcast while the problems table has at most this many rows.
BROADCAST_PROBLEMS = 2_000_000
# Dense per-problem column sums are broadcast while all problems together have at most this many columns.
BROADCAST_COLUMN_SUMS = 8_000_000


def per_problem(table: DataFrame, problems: DataFrame) -> DataFrame:
    """``table`` (at most one row per problem) marked for broadcast when the problems table is small.

    The bound is the row count of ``problems``, so the broadcast size is known
    before the join; beyond it the join shuffles instead.
    """
    return F.broadcast(table) if problems.count() <= BROADCAST_PROBLEMS else table


def known_tags(cells: DataFrame) -> DataFrame:
    """Cells whose tag is exactly ``'0'`` or ``'1'``; other tags are dropped."""
    return cells.where(F.col("tag").isin(A_TAG, B_TAG))


def split_operands(cells: DataFrame) -> DataFrame:
    """Route cells to operand ``'A'`` (tag '0') or ``'B'`` (tag '1'); drop other tags."""
    return known_tags(cells).select(
        "problem_id",
        F.when(F.col("tag") == A_TAG, F.lit("A")).otherwise(F.lit("B")).alias("operand"),
        "i",
        "j",
        "v",
    )


def in_shape(tag="tag", i="i", j="j") -> Column:
    """True when a cell's indices lie inside its operand's declared shape.

    Needs ``m, n, p`` columns: A cells need ``i < m, j < n``, B cells ``i < n, j < p``.
    """
    ti, tj = F.col(i), F.col(j)
    rows = F.when(F.col(tag) == A_TAG, F.col("m")).otherwise(F.col("n"))
    cols = F.when(F.col(tag) == A_TAG, F.col("n")).otherwise(F.col("p"))
    return (ti >= 0) & (ti < rows) & (tj >= 0) & (tj < cols)


def assign_tiles(cells: DataFrame, problems: DataFrame) -> DataFrame:
    """Band of each cell on the output tile grid and its index inside the band.

    A cells are banded by row (band ``ceil(m/K)``), B cells by column (band
    ``ceil(p/L)``); ``tile * band + local`` gives the index back.  Cells whose
    problem has no problems row are dropped.
    """
    shaped = known_tags(cells).join(per_problem(problem_shapes(problems), problems), "problem_id")
    is_a = F.col("tag") == A_TAG
    index = F.when(is_a, F.col("i")).otherwise(F.col("j"))
    band = F.when(is_a, F.col("rb")).otherwise(F.col("cb"))
    return shaped.select("problem_id", "tag", "i", "j", "v", index.alias("_x"), band.alias("_b")).select(
        "problem_id",
        "tag",
        "i",
        "j",
        "v",
        F.expr("_x div _b").alias("tile"),
        (F.col("_x") % F.col("_b")).alias("local"),
    )


# ---------------------------------------------------------------- merging and validation


# Cells that one task merges, about: it holds them all in memory.
CELLS_PER_MERGE = 500_000


def _by_coordinate(cells: DataFrame) -> GroupedData:
    """Kept cells grouped by coordinate, about ``CELLS_PER_MERGE`` to a task however many there are.

    Few coordinates repeat, so sums before the shuffle would save nothing: they would only
    hold most cells of a large input split in memory.
    """
    keys = ["problem_id", "tag", "i", "j"]
    tasks = max(cells.sparkSession.sparkContext.defaultParallelism, math.ceil(cells.count() / CELLS_PER_MERGE))
    return known_tags(cells).repartition(tasks, *keys).groupBy(*keys)


def merge_duplicate_cells(cells: DataFrame) -> DataFrame:
    """One cell per coordinate of each operand: the product of the repeated values.

    ``v`` is null when any repeat is null; ``n_rows`` counts the repeats.
    """
    return _by_coordinate(cells).agg(
        F.when(F.count("v") == F.count(F.lit(1)), F.product("v")).alias("v"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def problem_status(cells: DataFrame, problems: DataFrame) -> DataFrame:
    """Whether each stored problem can be multiplied, and if not why.

    A stored problem is one with cells.  It fails when it has no problems row,
    a kept cell has a null value, or an index lies outside its declared shape.
    Returns ``problem_id, valid, reason`` (reason null when valid).
    """
    kept = known_tags(cells).join(per_problem(problem_shapes(problems), problems), "problem_id", "left")
    counts = kept.groupBy("problem_id").agg(
        F.sum(F.col("v").isNull().cast("int")).alias("n_null"),
        F.sum((~F.coalesce(in_shape(), F.lit(False))).cast("int")).alias("n_out"),
    )
    rows = per_problem(problems.select("problem_id", F.lit(True).alias("has_row")), problems)
    all_stored = cells.select("problem_id").distinct().join(rows, "problem_id", "left")
    status = all_stored.join(counts, "problem_id", "left")
    reason = (
        F.when(F.col("has_row").isNull(), F.lit("no problems row"))
        .when(F.col("n_null") > 0, F.lit("null value"))
        .when(F.col("n_out") > 0, F.lit("index outside declared shape"))
    )
    # A problem with a problems row whose cells all carry unknown tags has nothing to multiply but does not fail.
    return status.select(
        "problem_id",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


def valid_merged_cells(cells: DataFrame, problems: DataFrame) -> DataFrame:
    """Merged cells of valid problems with their shape columns.

    Returns ``problem_id, tag, i, j, v`` with the columns of :func:`problem_shapes`.  The valid
    problem ids are a small table (one row per problem) joined as a semi-join.
    """
    status = per_problem(problem_status(cells, problems).where("valid").select("problem_id"), problems)
    merged = merge_duplicate_cells(cells).drop("n_rows").join(status, "problem_id", "left_semi")
    return merged.join(per_problem(problem_shapes(problems), problems), "problem_id")


def left_operand(merged: DataFrame) -> DataFrame:
    """A as ``problem_id, i, k, v`` (k = inner index)."""
    return merged.where(F.col("tag") == A_TAG).select("problem_id", "i", F.col("j").alias("k"), "v")


def right_operand(merged: DataFrame) -> DataFrame:
    """B as ``problem_id, k, j, v`` (k = inner index)."""
    return merged.where(F.col("tag") == B_TAG).select("problem_id", F.col("i").alias("k"), "j", "v")


# ---------------------------------------------------------------- products


def hot_problem_salts(a: DataFrame, cells_per_salt: int = 2_000_000) -> DataFrame:
    """Salt count per problem: one salt per ``cells_per_salt`` cells of A.

    One row per problem, so the table is small and bounded by the problem count.
    """
    return a.groupBy("problem_id").agg(F.count(F.lit(1)).alias("_na")).select(
        "problem_id",
        F.greatest(F.lit(1), F.ceil(F.col("_na") / cells_per_salt))
        .cast("int")
        .alias("n_salt"),
    )


# Terms that one task of a join computes, about: it holds most of their sums in memory.
TERMS_PER_TASK = 2_000_000


def matmul(a: DataFrame, b: DataFrame, salts: DataFrame | None = None, terms: float | None = None) -> DataFrame:
    """``C[i,j] = sum_k A[i,k] * B[k,j]`` over cells present in both operands.

    ``a`` is ``problem_id, i, k, v`` and ``b`` is ``problem_id, k, j, v``.  A
    cell of C exists when some k has both A[i,k] and B[k,j]; zero sums are kept.
    A's rows of a hot problem are spread over ``n_salt`` join keys and B is
    replicated to each, splitting the problem's inner indices across many
    tasks.  ``salts`` (``problem_id, n_salt``) defaults to :func:`hot_problem_salts`.
    With ``terms``, the number of products to compute, the join gets a task for every ``TERMS_PER_TASK``
    of them: few operand cells can stand for very many.
    """
    salts = hot_problem_salts(a) if salts is None else salts
    # Each problem listed here fills more than one salt with A cells, so the table stays far smaller than A.
    hot = F.broadcast(salts.where("n_salt > 1"))
    n_salt = F.coalesce("n_salt", F.lit(1))
    av = a.select("problem_id", "i", "k", F.col("v").alias("va"))
    bv = b.select("problem_id", "k", "j", F.col("v").alias("vb"))
    av = av.join(hot, "problem_id", "left").withColumn("salt", F.pmod(F.xxhash64("i"), n_salt).cast("int")).drop("n_salt")
    bv = bv.join(hot, "problem_id", "left").withColumn("salt", F.explode(F.sequence(F.lit(0), n_salt - 1))).drop("n_salt")
    keys = ["problem_id", "k", "salt"]
    if terms is not None:
        tasks = max(a.sparkSession.sparkContext.defaultParallelism, math.ceil(terms / TERMS_PER_TASK))
        av, bv = (x.repartition(tasks, *keys) for x in (av, bv))
    return (
        av.join(bv, keys)
        .groupBy("problem_id", "i", "j")
        .agg(F.sum(F.col("va") * F.col("vb")).alias("v"))
    )


def merge_duplicate_cells_float32(cells: DataFrame) -> DataFrame:
    """Like :func:`merge_duplicate_cells` with values rounded to 32-bit floats first
    and repeats multiplied in 32-bit float arithmetic.  Returns ``v`` as float."""
    return _by_coordinate(cells).agg(
        F.when(
            F.count("v") == F.count(F.lit(1)),
            F.aggregate(
                F.collect_list(F.col("v").cast("float")),
                F.lit(1.0).cast("float"),
                lambda acc, x: acc * x,
            ),
        ).alias("v")
    )


def matmul_float32(a: DataFrame, b: DataFrame) -> DataFrame:
    """Product in 32-bit floats: each term ``A*B`` rounded, summed from 0 in ascending k.

    The terms of each output cell are collected (at most n of them, bounded by
    the declared inner dimension), sorted by k and folded in float arithmetic.
    """
    av = a.select("problem_id", "i", "k", F.col("v").cast("float").alias("va"))
    bv = b.select("problem_id", "k", "j", F.col("v").cast("float").alias("vb"))
    terms = av.join(bv, ["problem_id", "k"]).select(
        "problem_id", "i", "j", F.struct("k", (F.col("va") * F.col("vb")).alias("t")).alias("kt")
    )
    return terms.groupBy("problem_id", "i", "j").agg(
        F.aggregate(
            F.array_sort(F.collect_list("kt")),
            F.lit(0.0).cast("float"),
            lambda acc, x: acc + x["t"],
        ).alias("v")
    )


def product_rows(product: DataFrame) -> DataFrame:
    """Cells of a product grouped per output row: ``problem_id, i, cells``.

    ``cells`` is the row's ``(j, v)`` structs sorted by j; a row holds at most
    ``p`` cells, bounded by the declared shape.
    """
    return product.groupBy("problem_id", "i").agg(
        F.array_sort(F.collect_list(F.struct("j", "v"))).alias("cells")
    )


def _gap_columns(cols: Column, lo: Column, hi: Column) -> Column:
    """Columns of ``[lo, hi)`` not in the sorted array ``cols`` (all inside the range)."""
    starts = F.concat(F.array(lo), F.transform(cols, lambda c: c + 1))
    ends = F.concat(cols, F.array(hi))
    return F.flatten(
        F.zip_with(
            starts,
            ends,
            lambda s, e: F.when(s < e, F.sequence(s, e - 1)).otherwise(F.array().cast("array<long>")),
        )
    )


def output_rows(shapes: DataFrame) -> DataFrame:
    """Every output row ``problem_id, i`` (i < m) of every problem in ``shapes``.

    Rows are generated per problem and then hash-partitioned, so the cells a
    row emits later are spread over all tasks.
    """
    return shapes.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("m") - 1)).alias("i")).where(
        F.col("m") > 0
    )


def filled_product(
    merged: DataFrame, shapes: DataFrame, fill: float = 1.0, partitions: int | None = None, product: DataFrame | None = None
) -> DataFrame:
    """Product over the full m x p grid where an absent operand cell counts as ``fill``.

    With ``a' = a - fill`` and ``b' = b - fill`` on present cells (0 elsewhere),
    ``sum_k a*b = n*fill^2 + fill*(rowsum a'(i) + colsum b'(j)) + (a' x b')(i,j)``;
    only the sparse ``a' x b'`` needs a join.  ``merged`` holds merged cells of
    valid problems; ``shapes`` the problems to emit.  ``product`` is the sparse ``a' x b'`` when the caller has it already.
    """
    spark = merged.sparkSession
    n_part = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    f = F.lit(float(fill))
    a = left_operand(merged).withColumn("v", F.col("v") - f)
    b = right_operand(merged).withColumn("v", F.col("v") - f)
    rows_prod = product_rows(matmul(a, b) if product is None else product)
    row_sums = a.groupBy("problem_id", "i").agg(F.sum("v").alias("rowsum"))
    col_sums = b.groupBy("problem_id", "j").agg(F.sum("v").alias("colsum"))
    rows = (
        output_rows(shapes.select("problem_id", "m", "n", "p").where(F.col("p") > 0))
        .repartition(n_part, "problem_id", "i")
        .join(row_sums, ["problem_id", "i"], "left")
        .join(rows_prod, ["problem_id", "i"], "left")
    )
    cells = F.coalesce(F.col("cells"), F.array().cast("array<struct<j:bigint,v:double>>"))
    base = F.col("n").cast("double") * f * f + f * F.coalesce(F.col("rowsum"), F.lit(0.0))
    gap_cols = _gap_columns(F.transform(cells, lambda x: x["j"]), F.lit(0).cast("long"), F.col("p"))

    total_cols = shapes.agg(F.sum("p")).first()[0] or 0
    if total_cols <= BROADCAST_COLUMN_SUMS:
        # Every problem's column sums as one dense array: sum(p) values in all, broadcast.
        all_cols = shapes.select(
            "problem_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("p") - 1)).alias("j")
        ).where(F.col("p") > 0)
        dense_cols = (
            all_cols.join(col_sums, ["problem_id", "j"], "left")
            .groupBy("problem_id")
            .agg(F.array_sort(F.collect_list(F.struct("j", F.coalesce("colsum", F.lit(0.0)).alias("s")))).alias("_cs"))
            .select("problem_id", F.transform("_cs", lambda x: x["s"]).alias("colsums"))
        )
        rows = rows.join(F.broadcast(dense_cols), "problem_id", "left")

        def colsum(j):
            return F.coalesce(F.get(F.col("colsums"), j.cast("int")), F.lit(0.0))

        gaps = F.transform(gap_cols, lambda j: F.struct(j.alias("j"), (base + f * colsum(j)).alias("v")))
        hits = F.transform(
            cells, lambda x: F.struct(x["j"].alias("j"), (base + f * colsum(x["j"]) + x["v"]).alias("v"))
        )
        return rows.select("problem_id", "i", F.explode(F.concat(gaps, hits)).alias("c")).select(
            "problem_id", "i", F.col("c.j").alias("j"), F.col("c.v").alias("v")
        )
    # Too many columns to broadcast: emit cells first, then add each column's sum by a
    # join on (problem, column), which spreads every problem over many tasks.
    partial = F.concat(
        F.transform(gap_cols, lambda j: F.struct(j.alias("j"), base.alias("v"))),
        F.transform(cells, lambda x: F.struct(x["j"].alias("j"), (base + x["v"]).alias("v"))),
    )
    emitted = rows.select("problem_id", "i", F.explode(partial).alias("c")).select(
        "problem_id", "i", F.col("c.j").alias("j"), F.col("c.v").alias("v")
    )
    return emitted.join(col_sums, ["problem_id", "j"], "left").select(
        "problem_id", "i", "j", (F.col("v") + f * F.coalesce(F.col("colsum"), F.lit(0.0))).alias("v")
    )


def matmul_filled(a: DataFrame, b: DataFrame, m: int, n: int, p: int, fill: float = 1.0) -> DataFrame:
    """``A x B`` of one m x n by n x p pair over the full grid, an absent cell counting as ``fill``.

    ``a``: ``i, k, v``; ``b``: ``k, j, v`` (one cell per coordinate).
    Returns ``i, j, v``; see :func:`filled_product` for many problems at once.
    """
    spark = a.sparkSession
    merged = a.select(F.lit(0).cast("long").alias("problem_id"), F.lit(A_TAG).alias("tag"), "i", F.col("k").alias("j"), "v")
    merged = merged.unionByName(
        b.select(F.lit(0).cast("long").alias("problem_id"), F.lit(B_TAG).alias("tag"), F.col("k").alias("i"), "j", "v")
    )
    shapes = spark.createDataFrame([(0, m, n, p)], "problem_id long, m long, n long, p long")
    return filled_product(merged, shapes, fill).select("i", "j", "v")


def tiled_product(
    merged: DataFrame, shapes: DataFrame, partitions: int | None = None, product: DataFrame | None = None
) -> DataFrame:
    """Product on each problem's K x L tile grid: every cell of every tile that
    received input, cropped to m x p, with absent cells as 0.  See :func:`tiled_rows`.
    """
    return row_cells(tiled_rows(merged, shapes, partitions, product))


def tiled_rows(
    merged: DataFrame, shapes: DataFrame, partitions: int | None = None, product: DataFrame | None = None
) -> DataFrame:
    """The rows of :func:`tiled_product` with only their sparse ``cells``; :func:`zero_columns` gives the others.

    A tile (r, c) received input when A has a cell in row band r or B has a
    cell in column band c.  A row in a band holding A cells therefore spans all
    p columns; other rows span only the column bands holding B cells.
    ``product`` is the sparse product of ``merged`` when the caller has it already.
    """
    spark = merged.sparkSession
    n_part = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    a = left_operand(merged)
    b = right_operand(merged)
    rows_prod = product_rows(matmul(a, b) if product is None else product)
    a_bands = a.join(shapes.select("problem_id", "rb"), "problem_id").groupBy("problem_id").agg(
        F.collect_set(F.expr("i div rb")).alias("a_bands")
    )
    b_ranges = (
        b.join(shapes.select("problem_id", "cb", "p"), "problem_id")
        .select("problem_id", F.expr("j div cb").alias("c"), "cb", "p")
        .distinct()
        .groupBy("problem_id")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        (F.col("c") * F.col("cb")).alias("lo"),
                        F.least((F.col("c") + 1) * F.col("cb"), F.col("p")).alias("hi"),
                    )
                )
            ).alias("b_ranges")
        )
    )
    # One row per problem with at most K (or L) entries: broadcast while all entries together are few.
    entries = shapes.agg(F.sum(F.col("row_bands").cast("double") + F.col("col_bands"))).first()[0] or 0
    few = entries <= BROADCAST_PROBLEMS
    rows = (
        output_rows(shapes.select("problem_id", "m", "p", "rb").where(F.col("p") > 0))
        .join(F.broadcast(a_bands) if few else a_bands, "problem_id", "left")
        .join(F.broadcast(b_ranges) if few else b_ranges, "problem_id", "left")
        .withColumn(
            "full_row",
            F.coalesce(F.array_contains(F.col("a_bands"), F.expr("i div rb")), F.lit(False)),
        )
        .where(F.col("full_row") | (F.coalesce(F.size("b_ranges"), F.lit(0)) > 0))
        .repartition(n_part, "problem_id", "i")
        .join(rows_prod, ["problem_id", "i"], "left")
    )
    cells = F.coalesce(F.col("cells"), F.array().cast("array<struct<j:bigint,v:double>>"))
    return rows.select("problem_id", "i", "p", "full_row", "b_ranges", cells.alias("cells"))


def zero_columns() -> Column:
    """Columns of a row of :func:`tiled_rows` that hold a 0 for want of a matching pair."""
    return F.when(
        F.col("full_row"),
        _gap_columns(F.transform("cells", lambda x: x["j"]), F.lit(0).cast("long"), F.col("p")),
    ).otherwise(
        F.flatten(F.transform(F.col("b_ranges"), lambda r: F.sequence(r["lo"], r["hi"] - 1)))
    )


def row_cells(rows: DataFrame) -> DataFrame:
    """All cells ``problem_id, i, j, v`` of the rows that :func:`tiled_rows` returns.

    A row is cut into spans of columns with one value, so a run of zeros is a single range until it is emitted.
    """
    columns = F.transform("cells", lambda x: x["j"])
    gaps = F.zip_with(
        F.concat(F.array(F.lit(0).cast("long")), F.transform(columns, lambda j: j + 1)),
        F.concat(columns, F.array("p")),
        lambda lo, hi: F.struct(lo.alias("lo"), hi.alias("hi"), F.lit(0.0).alias("v")),
    )
    bands = F.transform("b_ranges", lambda r: F.struct(r["lo"].alias("lo"), r["hi"].alias("hi"), F.lit(0.0).alias("v")))
    hits = F.transform("cells", lambda x: F.struct(x["j"].alias("lo"), (x["j"] + 1).alias("hi"), x["v"].alias("v")))
    spans = rows.select("problem_id", "i", F.explode(F.concat(F.when(F.col("full_row"), gaps).otherwise(bands), hits)).alias("s"))
    return spans.where("s.lo < s.hi").select(
        "problem_id", "i", F.explode(F.sequence(F.col("s.lo"), F.col("s.hi") - 1)).alias("j"), F.col("s.v").alias("v")
    )


# Dense tiles win once a join would compute more than 1/DENSE_SPEEDUP of the dense terms:
# BLAS multiplies dense panels far faster than a join produces one row per term.
DENSE_SPEEDUP = 100
# Values that each operand panel and the output of one tile may hold (8 bytes each).
PANEL_VALUES = 4_000_000
# Operand rows or columns of a tile at least, so that a long inner index doesn't copy each of them to very many tiles.
LEAST_LINES = 64
# Below this many dense-equivalent terms (10^7 join terms) a join is quicker than starting tiles in Python.
# Both give the same cells and values, so this only picks the plan.
TILE_MIN_TERMS = 1_000_000_000
# Reported for shapes whose dense terms don't fit 64 bits.
MOST_TERMS = (1 << 63) - 1


def tile_bands() -> tuple[Column, Column]:
    """Row and column bands of a shape ``m, n, p`` whose tiles stay within memory.

    The output tile holds at most ``PANEL_VALUES`` values, and so do both operand panels as long as
    ``LEAST_LINES`` operand rows do.  Beyond that, tiles take the inner index in bands.
    """
    panel = F.lit(PANEL_VALUES) / F.greatest(F.col("n"), F.lit(1))
    lines = F.greatest(F.lit(LEAST_LINES), F.floor(F.least(panel, F.lit(math.sqrt(PANEL_VALUES)))))

    def bands(size: str) -> Column:
        return F.greatest(F.lit(1), F.ceil(F.col(size) / lines)).cast("long")

    return bands("m"), bands("p")


def method_advice(merged: DataFrame, valid_ids: DataFrame, shapes: DataFrame) -> DataFrame:
    """Per valid problem: cell counts, join terms, dense terms, method and tile grid.

    ``join_terms`` (``sum_k`` A cells in column k times B cells in row k) is
    the exact number of products a join computes; ``dense_terms = m*n*p``.
    ``method`` is ``tiles`` when ``join_terms * DENSE_SPEEDUP`` exceeds ``dense_terms``
    and reaches ``TILE_MIN_TERMS``, else ``join``;
    ``row_bands``/``col_bands`` are those of :func:`tile_bands`.  Only per-index and per-problem counts are built.
    """
    row_bands, col_bands = tile_bands()
    a, b = left_operand(merged), right_operand(merged)
    per_k = a.groupBy("problem_id", "k").agg(F.count(F.lit(1)).alias("_ca")).join(
        b.groupBy("problem_id", "k").agg(F.count(F.lit(1)).alias("_cb")), ["problem_id", "k"]
    )
    terms = per_k.groupBy("problem_id").agg(F.sum(F.col("_ca") * F.col("_cb")).alias("join_terms"))
    counts = merged.groupBy("problem_id").agg(
        F.sum((F.col("tag") == A_TAG).cast("long")).alias("n_cells_a"),
        F.sum((F.col("tag") == B_TAG).cast("long")).alias("n_cells_b"),
    )
    out = (
        valid_ids.join(shapes, "problem_id")
        .join(counts, "problem_id", "left")
        .join(terms, "problem_id", "left")
        .select(
            "problem_id",
            F.coalesce("n_cells_a", F.lit(0)).cast("long").alias("n_cells_a"),
            F.coalesce("n_cells_b", F.lit(0)).cast("long").alias("n_cells_b"),
            F.coalesce("join_terms", F.lit(0)).cast("long").alias("join_terms"),
            # Declared shapes may be so large that the product of the three passes 64 bits.
            F.coalesce(F.try_multiply(F.try_multiply("m", "n"), F.col("p")), F.lit(MOST_TERMS)).alias("dense_terms"),
            row_bands.alias("row_bands"),
            col_bands.alias("col_bands"),
        )
    )
    equivalent = F.col("join_terms").cast("double") * DENSE_SPEEDUP
    dense = (equivalent > F.col("dense_terms")) & (equivalent >= TILE_MIN_TERMS)
    method = F.when(dense, "tiles").otherwise("join")
    return out.select(
        "problem_id", "n_cells_a", "n_cells_b", "join_terms", "dense_terms", method.alias("method"), "row_bands", "col_bands"
    )
