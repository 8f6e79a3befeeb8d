"""Matrix jobs over stored operand cells and operand text lines.

Stored problems come from ``operand_cells`` (``problem_id, tag, i, j, v,
loaded_at``) with shapes in ``problems``.  Text problems come from
``cell_lines`` (``problem_id, path, line_no, line``).  A problem that would
make the multiplication fail yields no product rows; jobs that report
failures write ``problem_id, reason`` rows to ``<out>/failures``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymat.operators.blocked import matmul_blocked, product_by_density
from tallymat.operators.float32_tiles import padded_cells, padded_tile_rows
from tallymat.operators.lowrank import low_rank_factors
from tallymat.operators.matrix import (
    A_TAG,
    B_TAG,
    DENSE_SPEEDUP,
    assign_tiles as assign_tiles_op,
    filled_product,
    hot_problem_salts,
    in_shape,
    left_operand,
    matmul,
    merge_duplicate_cells as merge_duplicate_cells_op,
    merge_duplicate_cells_float32,
    method_advice,
    per_problem,
    problem_shapes,
    problem_status,
    right_operand,
    split_operands as split_operands_op,
    TILE_MIN_TERMS,
    row_cells,
    tile_bands,
    tiled_product,
    tiled_rows,
    zero_columns,
)
from tallymat.session import ensure_checkpoint_dir, read_table, work_dir
from tallymat.sources.cells import classify_cell_lines
from tallymat.sources.generator import generate_matrices
from tallymat.sources.sinks import cell_line, java_float_text, tagged_cell_line, write_lines, write_row_lines

HOT_PROBLEM = 777


def load_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "operand_cells").select("problem_id", "tag", "i", "j", "v")


def load_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "problems")


def _write_failures(status: DataFrame, path: str) -> None:
    status.where(~F.col("valid")).select("problem_id", "reason").write.parquet(path)


def _stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as Parquet and read back, so later uses don't compute it again."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class OperandProblems:
    """Validity and merged operands of ``problems`` whose cells are ``cells`` (``problem_id, tag, i, j, v``)."""

    def __init__(self, cells: DataFrame, problems: DataFrame, float32: bool = False):
        self.cells = cells
        self.problems = problems
        # Read by every later step, so computed once: one row per problem.
        ensure_checkpoint_dir(cells.sparkSession)
        self.status = problem_status(self.cells, self.problems).checkpoint()
        # One row per problem: broadcast so the cells are never shuffled by problem.
        valid_ids = per_problem(self.status.where("valid").select("problem_id"), self.problems)
        merge = merge_duplicate_cells_float32 if float32 else merge_duplicate_cells_op
        merged = merge(self.cells).select("problem_id", "tag", "i", "j", "v")
        # Merged cells feed several products and counts: store them once, as a table of
        # which each use reads only its columns, instead of re-merging every cell.
        self.merged = _stored(merged.join(valid_ids, "problem_id", "left_semi"), work_dir(cells.sparkSession, "merged"))
        self.shapes = per_problem(problem_shapes(self.problems).join(valid_ids, "problem_id", "left_semi"), self.problems)

    @property
    def a(self) -> DataFrame:
        return left_operand(self.merged)

    @property
    def b(self) -> DataFrame:
        return right_operand(self.merged)

    def product(self, float32: bool = False) -> DataFrame:
        """The product of every valid problem, by the method its density calls for.

        See :func:`~tallymat.operators.blocked.product_by_density`.
        """
        return product_by_density(self.merged, self.status.where("valid").select("problem_id"), self.problems, float32)

    def report_failures(self, out: str) -> None:
        _write_failures(self.status, f"{out}/failures")


class StoredProblems(OperandProblems):
    """The stored problems of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, float32: bool = False):
        super().__init__(load_cells(spark, data_dir), load_problems(spark, data_dir), float32)


# ---------------------------------------------------------------- routing, tiles, merging, checks


def split_operands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell routed to operand A or B; unknown tags dropped, everything else kept."""
    return split_operands_op(load_cells(spark, data_dir))


def assign_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band and in-band index of every cell on its problem's output tile grid."""
    return assign_tiles_op(load_cells(spark, data_dir), load_problems(spark, data_dir))


def merge_duplicate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated coordinates merged into the product of their values, with repeat counts."""
    return merge_duplicate_cells_op(load_cells(spark, data_dir))


def operand_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table-delivered problem: foreign tags, null values, out-of-shape and repeated cells."""
    problems = load_problems(spark, data_dir).where(F.col("input_format") == "table")
    shapes = problem_shapes(problems)
    cells = load_cells(spark, data_dir).join(per_problem(shapes.select("problem_id", "m", "n", "p"), problems), "problem_id")
    kept = F.col("tag").isin(A_TAG, B_TAG)
    per_coord = cells.where(kept).groupBy("problem_id", "tag", "i", "j").agg(F.count(F.lit(1)).alias("c"))
    repeated = per_coord.groupBy("problem_id").agg(F.sum(F.col("c") - 1).alias("n_repeated"))
    counts = cells.groupBy("problem_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum((~kept).cast("long")).alias("n_foreign_tag"),
        F.sum((kept & F.col("v").isNull()).cast("long")).alias("n_null_value"),
        F.sum((kept & ~in_shape()).cast("long")).alias("n_out_of_range"),
    )
    out = shapes.select("problem_id").join(counts, "problem_id", "left").join(repeated, "problem_id", "left")
    z = F.lit(0).cast("long")
    out = out.select(
        "problem_id",
        *[F.coalesce(F.col(c), z).cast("long").alias(c)
          for c in ["n_rows", "n_foreign_tag", "n_null_value", "n_out_of_range", "n_repeated"]],
    )
    return out.withColumn("valid", (F.col("n_null_value") == 0) & (F.col("n_out_of_range") == 0))


def operand_row_col_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row sums of A and column sums of B of every valid stored problem."""
    sp = StoredProblems(spark, data_dir)
    rows = sp.a.groupBy("problem_id", F.col("i").alias("k")).agg(
        F.sum("v").alias("total"), F.count(F.lit(1)).alias("n_cells")
    ).withColumn("operand", F.lit("A"))
    cols = sp.b.groupBy("problem_id", F.col("j").alias("k")).agg(
        F.sum("v").alias("total"), F.count(F.lit(1)).alias("n_cells")
    ).withColumn("operand", F.lit("B"))
    return rows.unionByName(cols).select("problem_id", "operand", "k", "total", "n_cells")


# ---------------------------------------------------------------- products of stored problems


def multiply_stored_problems(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sparse product of every valid stored problem, written as a Parquet table."""
    out = out_dir or work_dir(spark, "multiply_stored_problems")
    sp = StoredProblems(spark, data_dir)
    sp.report_failures(out)
    return _stored(sp.product(), f"{out}/product")


def top_matches_per_row(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every row of each stored problem's A, the ``k`` columns of its product with the highest values.

    Ties go to the first column.  Each task keeps only the best ``k`` cells of a
    row before the shuffle, so the product itself is neither stored nor moved whole.
    """
    best = Window.partitionBy("problem_id", "i").orderBy(F.col("v").desc(), F.col("j"))
    ranked = StoredProblems(spark, data_dir).product().withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("problem_id", "i", "rank", "j", "v")


def hot_problem_skew_product(
    spark: SparkSession, data_dir: str, problem_id: int = HOT_PROBLEM, out_dir: str | None = None
) -> DataFrame:
    """Product of the one shared problem holding a large share of all cells.

    The problem's A rows are salted over many join keys (B is replicated to
    each salt), so its inner indices do not pin the work to a few tasks.
    """
    out = out_dir or work_dir(spark, "hot_problem_skew_product")
    cells = load_cells(spark, data_dir).where(F.col("problem_id") == problem_id)
    problems = load_problems(spark, data_dir).where(F.col("problem_id") == problem_id)
    status = problem_status(cells, problems).where("valid").select("problem_id")
    merged = merge_duplicate_cells_op(cells).join(status, "problem_id", "left_semi")
    a, b = left_operand(merged), right_operand(merged)
    salts = hot_problem_salts(a, cells_per_salt=4096)
    return _stored(matmul(a, b, salts).select("i", "j", "v"), out)


def multiply_stored_tiled(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All cells of the tiles that received input, on each problem's requested grid."""
    out = out_dir or work_dir(spark, "multiply_stored_tiled")
    sp = StoredProblems(spark, data_dir)
    sp.report_failures(out)
    return tiled_product(sp.merged, sp.shapes, product=sp.product())


def matmul_filled_absent_as_one(
    spark: SparkSession, data_dir: str, fill: float = 1.0, out_dir: str | None = None
) -> DataFrame:
    """Product over the full m x p grid where an absent operand cell counts as ``fill``."""
    out = out_dir or work_dir(spark, "matmul_filled_absent_as_one")
    sp = StoredProblems(spark, data_dir)
    sp.report_failures(out)
    shifted = sp.merged.withColumn("v", F.col("v") - F.lit(float(fill)))
    product = product_by_density(shifted, sp.status.where("valid").select("problem_id"), sp.problems)
    return filled_product(sp.merged, sp.shapes, fill, product=product)


def matmul_float32(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Product in 32-bit float arithmetic summed in ascending inner index."""
    out = out_dir or work_dir(spark, "matmul_float32")
    sp = StoredProblems(spark, data_dir, float32=True)
    sp.report_failures(out)
    return sp.product(float32=True)


def product_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid problem: number of product cells and the sum of all products.

    The total is ``sum_k colsum_A(k) * rowsum_B(k)``, which needs no product.
    """
    sp = StoredProblems(spark, data_dir)
    n_cells = sp.product().groupBy("problem_id").agg(F.count(F.lit(1)).alias("n_cells"))
    col_a = sp.a.groupBy("problem_id", "k").agg(F.sum("v").alias("ca"))
    row_b = sp.b.groupBy("problem_id", "k").agg(F.sum("v").alias("rb_"))
    total = col_a.join(row_b, ["problem_id", "k"]).groupBy("problem_id").agg(
        F.sum(F.col("ca") * F.col("rb_")).alias("total")
    )
    valid = sp.status.where("valid").select("problem_id")
    return valid.join(n_cells, "problem_id", "left").join(total, "problem_id", "left").select(
        "problem_id",
        F.coalesce("n_cells", F.lit(0)).cast("long").alias("n_cells"),
        F.coalesce("total", F.lit(0.0)).alias("total"),
    )


def product_row_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row totals of each product as ``sum_k A[i,k] * rowsum_B(k)``; the product is never built."""
    sp = StoredProblems(spark, data_dir)
    row_b = sp.b.groupBy("problem_id", "k").agg(F.sum("v").alias("sb"))
    return sp.a.join(row_b, ["problem_id", "k"]).groupBy("problem_id", "i").agg(
        F.sum(F.col("v") * F.col("sb")).alias("total")
    )


def product_tile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells and total of the product per output tile of the requested grid."""
    sp = StoredProblems(spark, data_dir)
    grid = sp.shapes.select("problem_id", "rb", "cb")
    return (
        sp.product()
        .join(grid, "problem_id")
        .groupBy("problem_id", F.expr("i div rb").alias("row_tile"), F.expr("j div cb").alias("col_tile"))
        .agg(F.count(F.lit(1)).alias("n_cells"), F.sum("v").alias("total"))
    )


def export_product_cells(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each product written as ``row,col,value`` lines, one folder per problem.

    Values are written as 32-bit floats in Java's text form (``23.0``, ``1.0E7``).
    """
    out = out_dir or work_dir(spark, "export_product_cells")
    sp = StoredProblems(spark, data_dir)
    cells = _stored(sp.product(), f"{out}/product")
    write_lines(cells, f"{out}/cells", cell_line(), partition_by=["problem_id"])
    return cells.select("problem_id", cell_line().alias("line"))


def product_method_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid stored problem: the work of a join product versus dense tiles, and the method to use.

    ``join_terms = sum_k cells of A in column k * cells of B in row k`` is
    exactly the number of products the join computes; ``dense_terms = m*n*p``
    is what dense tiles compute.  See :func:`~tallymat.operators.matrix.method_advice`.
    """
    sp = StoredProblems(spark, data_dir)
    return method_advice(sp.merged, sp.status.where("valid").select("problem_id"), problem_shapes(sp.problems))


def operand_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """``A^4`` of every valid square problem as ``(A x A) x (A x A)``.

    A cell exists when a path of four present cells joins i to j; sums that
    cancel to zero are kept, like every product of this library.
    """
    sp = StoredProblems(spark, data_dir)
    square = sp.shapes.where(F.col("m") == F.col("n")).select("problem_id")
    a = sp.a.join(square, "problem_id", "left_semi")
    a2 = matmul(a, a.select("problem_id", F.col("i").alias("k"), F.col("k").alias("j"), "v")).checkpoint()
    a2_left = a2.select("problem_id", "i", F.col("j").alias("k"), "v")
    a2_right = a2.select("problem_id", F.col("i").alias("k"), "j", "v")
    return matmul(a2_left, a2_right)


def operand_power_iteration(
    spark: SparkSession, data_dir: str, iterations: int = 20, checkpoint_every: int = 4
) -> DataFrame:
    """Dominant direction of each valid square A by normalised repeated products.

    ``x_0 = 1/sqrt(n)``; ``x_{t+1} = A x_t / |A x_t|``; a zero ``A x_t`` stops the
    iteration with ``x = 0``.  Returns every entry ``i < n`` of ``x_iterations`` and
    ``lambda = |A x_{iterations-1}|``.  The vector is kept sparse (zero entries
    are dropped) and its lineage is cut every few steps with a checkpoint.
    """
    ensure_checkpoint_dir(spark)
    sp = StoredProblems(spark, data_dir)
    square = sp.shapes.where(F.col("m") == F.col("n")).select("problem_id", "n")
    a = sp.a.join(square.select("problem_id"), "problem_id", "left_semi").checkpoint()
    x = square.select(
        "problem_id",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("k"),
        (F.lit(1.0) / F.sqrt(F.col("n").cast("double"))).alias("x"),
    ).where(F.col("n") > 0)
    lam = square.select("problem_id", F.lit(0.0).alias("lam"))
    for t in range(iterations):
        y = a.join(x, ["problem_id", "k"]).groupBy("problem_id", "i").agg(
            F.sum(F.col("v") * F.col("x")).alias("y")
        )
        norms = y.groupBy("problem_id").agg(F.sqrt(F.sum(F.col("y") * F.col("y"))).alias("lam"))
        x = (
            y.join(per_problem(norms.where(F.col("lam") > 0), sp.problems), "problem_id")
            .select("problem_id", F.col("i").alias("k"), (F.col("y") / F.col("lam")).alias("x"))
            .where(F.col("x") != 0)
        )
        lam = square.select("problem_id").join(norms, "problem_id", "left").select(
            "problem_id", F.coalesce("lam", F.lit(0.0)).alias("lam")
        )
        if (t + 1) % checkpoint_every == 0 and t + 1 < iterations:
            x = x.checkpoint()
    idx = square.select("problem_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("i")).where(
        F.col("n") > 0
    )
    return (
        idx.join(x.select("problem_id", F.col("k").alias("i"), "x"), ["problem_id", "i"], "left")
        .join(per_problem(lam, sp.problems), "problem_id", "left")
        .select("problem_id", "i", F.coalesce("x", F.lit(0.0)).alias("x"), F.coalesce("lam", F.lit(0.0)).alias("lambda"))
    )


def sampled_matrix_product(
    spark: SparkSession, data_dir: str, samples: int = 64, seed: int = 0
) -> DataFrame:
    """Approximate product from a sample of inner indices, with unbiased scaling.

    Inner index k of a problem is kept with probability
    ``pi_k = min(1, samples * w_k / sum w)``, ``w_k = |A[:,k]| * |B[k,:]|`` (the
    norm-proportional choice that minimises the expected error), decided by a
    hash of (problem, k, seed) so the sample is repeatable.  Kept terms are
    divided by ``pi_k``; with ``samples >= n`` every k is kept and the result is
    exact.  Returns ``problem_id, i, j, v`` for output cells that got a term.
    """
    sp = StoredProblems(spark, data_dir)
    a, b = sp.a, sp.b
    na = a.groupBy("problem_id", "k").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("na"))
    nb = b.groupBy("problem_id", "k").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("nb"))
    w = na.join(nb, ["problem_id", "k"]).select("problem_id", "k", (F.col("na") * F.col("nb")).alias("w"))
    tot = w.groupBy("problem_id").agg(F.sum("w").alias("wsum"), F.count(F.lit(1)).alias("nk"))
    pi = F.when(F.col("wsum") > 0, F.least(F.lit(1.0), F.lit(float(samples)) * F.col("w") / F.col("wsum"))).otherwise(
        F.least(F.lit(1.0), F.lit(float(samples)) / F.col("nk"))
    )
    u = F.pmod(F.xxhash64("problem_id", "k", F.lit(seed)), F.lit(1 << 30)).cast("double") / float(1 << 30)
    kept = w.join(per_problem(tot, sp.problems), "problem_id").select("problem_id", "k", pi.alias("pi")).where((u < F.col("pi")) & (F.col("pi") > 0))
    a_s = a.join(kept, ["problem_id", "k"]).select("problem_id", "i", "k", (F.col("v") / F.col("pi")).alias("v"))
    b_s = b.join(kept.select("problem_id", "k"), ["problem_id", "k"], "left_semi")
    return matmul(a_s, b_s)


def operand_low_rank_factorization(
    spark: SparkSession, data_dir: str, rank: int = 4, iterations: int = 3, out_dir: str | None = None
) -> DataFrame:
    """Rank-``rank`` factors ``A ~ U V^T`` of every valid stored A, by repeated sparse products.

    Writes the factors to ``<out>/u`` and ``<out>/v`` and returns the fit per
    problem: ``problem_id, rank, norm, residual, rel_error`` (Frobenius norms).
    """
    out = out_dir or work_dir(spark, "operand_low_rank_factorization")
    sp = StoredProblems(spark, data_dir)
    u, v, summary = low_rank_factors(sp.a, sp.shapes.select("problem_id", "n"), rank, iterations)
    u.write.parquet(f"{out}/u")
    v.write.parquet(f"{out}/v")
    summary.write.parquet(f"{out}/fit")
    return spark.read.parquet(f"{out}/fit").select("problem_id", F.lit(rank).alias("rank"), "norm", "residual", "rel_error")


# ---------------------------------------------------------------- text problems


def text_cell_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Classified lines of text-delivered problems and those problems."""
    problems = load_problems(spark, data_dir).where(F.col("input_format") == "text")
    lines = read_table(spark, data_dir, "cell_lines").join(problems.select("problem_id"), "problem_id", "left_semi")
    return classify_cell_lines(lines, problems), problems


def parse_operand_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed cells of every good line; bad lines quarantined with their reason.

    Writes ``<out>/cells`` (good cells, a Parquet table, returned as read back)
    and ``<out>/quarantine`` (``problem_id, path, line_no, line, reason``).
    """
    out = out_dir or work_dir(spark, "parse_operand_lines")
    problems = load_problems(spark, data_dir)
    classified = classify_cell_lines(read_table(spark, data_dir, "cell_lines"), problems)
    classified.where(F.col("status") == "bad").select("problem_id", "path", "line_no", "line", "reason").write.parquet(
        f"{out}/quarantine"
    )
    classified.where(F.col("status") == "good").select(
        "problem_id", "path", "line_no", "tag", "i", "j", "v"
    ).write.parquet(f"{out}/cells")
    return spark.read.parquet(f"{out}/cells")


def text_problem_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text problem: lines, dropped lines, bad lines, repeated good coordinates."""
    classified, problems = text_cell_lines(spark, data_dir)
    per = classified.groupBy("problem_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum((F.col("status") == "dropped").cast("long")).alias("n_dropped"),
        F.sum((F.col("status") == "bad").cast("long")).alias("n_bad"),
    )
    rep = (
        classified.where(F.col("status") == "good")
        .groupBy("problem_id", "tag", "i", "j")
        .agg(F.count(F.lit(1)).alias("c"))
        .groupBy("problem_id")
        .agg(F.sum(F.col("c") - 1).alias("n_repeated"))
    )
    z = F.lit(0).cast("long")
    out = problems.select("problem_id").join(per, "problem_id", "left").join(rep, "problem_id", "left")
    return out.select(
        "problem_id",
        *[F.coalesce(F.col(c), z).cast("long").alias(c) for c in ["n_lines", "n_dropped", "n_bad", "n_repeated"]],
    ).withColumn("valid", F.col("n_bad") == 0)


class TextProblems:
    """Merged operands of the valid text-delivered problems."""

    def __init__(self, spark: SparkSession, data_dir: str, float32: bool = False):
        ensure_checkpoint_dir(spark)
        classified, problems = text_cell_lines(spark, data_dir)
        # Read for the failures and for the cells: parsed once.
        columns = ["problem_id", "status", "reason", "tag", "i", "j", "v", "v32"]
        classified = classified.where(F.col("status") != "dropped").select(*columns).checkpoint()
        bad = per_problem(
            classified.where(F.col("status") == "bad").groupBy("problem_id").agg(F.first("reason").alias("reason")),
            problems,
        )
        self.failures = bad
        value = F.col("v32").alias("v") if float32 else F.col("v")
        good = classified.where(F.col("status") == "good").select("problem_id", "tag", "i", "j", value)
        merge = merge_duplicate_cells_float32 if float32 else merge_duplicate_cells_op
        merged = merge(good).select("problem_id", "tag", "i", "j", "v")
        self.merged = _stored(merged.join(bad, "problem_id", "left_anti"), work_dir(spark, "merged"))
        self.problems = problems
        self.shapes = per_problem(problem_shapes(problems).join(bad, "problem_id", "left_anti"), problems)

    def product(self) -> DataFrame:
        """The product of every valid problem, by the method its density calls for."""
        return product_by_density(self.merged, self.shapes.select("problem_id"), self.problems)

    def report_failures(self, out: str) -> None:
        self.failures.write.parquet(f"{out}/failures")


def matrix_multiply_naive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse, validate and multiply every text problem; ``row,col,value`` lines per problem."""
    out = out_dir or work_dir(spark, "matrix_multiply_naive")
    tp = TextProblems(spark, data_dir)
    tp.report_failures(out)
    result = _stored(tp.product(), f"{out}/product")
    write_lines(result, f"{out}/cells", cell_line(), partition_by=["problem_id"])
    return result


def matrix_multiply_tiled(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each text problem on its requested tile grid: all cells of tiles that received input."""
    out = out_dir or work_dir(spark, "matrix_multiply_tiled")
    tp = TextProblems(spark, data_dir)
    tp.report_failures(out)
    # Only cells with a matching pair are stored; the zeros of a row follow from its tiles.
    rows = _stored(tiled_rows(tp.merged, tp.shapes), f"{out}/rows")
    zeros = F.transform(zero_columns(), lambda j: F.concat(F.col("i"), F.lit(","), j, F.lit(",0.0")))
    lines = F.concat(zeros, F.transform("cells", lambda c: cell_line("i", c["j"], c["v"])))
    write_row_lines(rows, f"{out}/cells", lines, F.col("p"))
    return row_cells(rows)


def matrix_multiply_reference_tiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The tiled job's exact output: padded whole tiles, absent cells as 1, 32-bit arithmetic.

    Values are parsed and merged as 32-bit floats; ``row,col,value`` lines in
    Java float text form are written per problem.
    """
    out = out_dir or work_dir(spark, "matrix_multiply_reference_tiles")
    tp = TextProblems(spark, data_dir, float32=True)
    tp.report_failures(out)
    rows = _stored(padded_tile_rows(left_operand(tp.merged), right_operand(tp.merged), tp.shapes), f"{out}/rows")
    line = lambda v, k: F.concat(F.col("i"), F.lit(","), F.col("first") + k, F.lit(","), java_float_text(v))
    write_row_lines(rows, f"{out}/cells", F.transform("vs", line), F.size("vs"))
    return padded_cells(rows)


# ---------------------------------------------------------------- generated operands


def generate_operands(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Seeded dense operands of every problem with a seed, also written as tagged lines."""
    out = out_dir or work_dir(spark, "generate_operands")
    cells = generate_matrices(load_problems(spark, data_dir))
    write_lines(cells, out, tagged_cell_line(), partition_by=["problem_id"])
    return cells


def generate_and_multiply(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Generate each seeded problem's operands and multiply them tile by tile.

    Generated operands are dense, so a join computes all of their terms.  Problems that have as many as
    :func:`~tallymat.operators.matrix.method_advice` asks for use the tile kernel, on a grid that keeps
    every tile within memory; for smaller ones a join gives the same cells sooner.  Results are written as ``row,col,value`` lines per problem.
    """
    out = out_dir or work_dir(spark, "generate_and_multiply")
    problems = load_problems(spark, data_dir).where(F.col("seed").isNotNull())
    cells = generate_matrices(problems)
    a, b = left_operand(cells), right_operand(cells)
    dense_terms = F.col("m").cast("double") * F.col("n") * F.col("p")
    large = per_problem(problems.where(dense_terms * DENSE_SPEEDUP >= TILE_MIN_TERMS).select("problem_id"), problems)
    # Below that bound no problem fills a second salt, so none is looked for.
    no_salts = spark.createDataFrame([], "problem_id long, n_salt int")
    joined = matmul(a.join(large, "problem_id", "left_anti"), b.join(large, "problem_id", "left_anti"), no_salts)
    a, b = (x.join(large, "problem_id", "left_semi") for x in (a, b))
    # The grid is read separately so it does not share lineage with the generated cells.
    seeded = load_problems(spark, data_dir).where(F.col("seed").isNotNull())
    row_bands, col_bands = tile_bands()
    grid = problem_shapes(seeded.withColumns({"row_groups": row_bands, "col_groups": col_bands}))
    tiled = matmul_blocked(a, b, per_problem(grid, seeded))
    result = _stored(tiled.unionByName(joined), f"{out}/product")
    write_lines(result, f"{out}/cells", cell_line(), partition_by=["problem_id"])
    return result
