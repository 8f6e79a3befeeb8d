"""Operand parsing, merging, validation and the products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from tallymat.operators.blocked import matmul_blocked
from tallymat.operators.matrix import (
    filled_product,
    left_operand,
    matmul,
    matmul_float32,
    merge_duplicate_cells,
    merge_duplicate_cells_float32,
    problem_shapes,
    right_operand,
    tiled_product,
)
from tallymat.plans import matrix_jobs, matrix_sql, problem_runs
from tallymat.sources.generator import generate_matrices

A = [[1, 2, 3], [4, 5, 6], [7, 8, 9]]
B = [[3, 4, 5], [1, 2, 7], [6, 8, 9]]
CELLS = "problem_id long, tag string, i long, j long, v double"
PROBLEMS = "problem_id long, m long, n long, p long, row_groups int, col_groups int, seed long"


def cells_of(a, b, pid=1, drop=()):
    rows = [(pid, "0", i, j, float(a[i][j])) for i in range(len(a)) for j in range(len(a[0])) if (i, j) not in drop]
    rows += [(pid, "1", i, j, float(b[i][j])) for i in range(len(b)) for j in range(len(b[0]))]
    return rows


def grid(rows):
    return {(r.i, r.j): r.v for r in rows}


def test_tiles_crop_uneven_grid(spark):
    problems = spark.createDataFrame([(1, 3, 3, 3, 2, 2, None)], PROBLEMS)
    merged = merge_duplicate_cells(spark.createDataFrame(cells_of(A, B), CELLS))
    c = tiled_product(merged, problem_shapes(problems)).collect()
    assert len(c) == 9 and grid(c)[(2, 2)] == 172
    blocked = matmul_blocked(left_operand(merged), right_operand(merged), problem_shapes(problems)).collect()
    assert grid(blocked) == grid(c)


def test_tiles_without_input_are_not_written(spark):
    # A has cells only in row band 0 and B only in column band 0, on a 2 x 2 grid of a 4 x 4 product.
    rows = [(1, "0", 0, 0, 1.0), (1, "1", 0, 1, 2.0)]
    problems = spark.createDataFrame([(1, 4, 4, 4, 2, 2, None)], PROBLEMS)
    c = grid(tiled_product(merge_duplicate_cells(spark.createDataFrame(rows, CELLS)), problem_shapes(problems)).collect())
    # Tiles (0,0), (0,1) and (1,0) received input; tile (1,1) did not.
    assert len(c) == 12 and (3, 3) not in c and c[(0, 1)] == 2.0 and c[(2, 0)] == 0.0


def test_absent_cells_as_one_and_padding(spark):
    shapes = problem_shapes(spark.createDataFrame([(1, 3, 3, 3, None, None, None)], PROBLEMS))
    merged = merge_duplicate_cells(spark.createDataFrame(cells_of(A, B, drop={(0, 1)}), CELLS))
    c = grid(filled_product(merged, shapes).collect())
    assert [c[(0, j)] for j in range(3)] == [22, 30, 39]
    padded = problem_shapes(spark.createDataFrame([(1, 4, 3, 4, None, None, None)], PROBLEMS))
    full = grid(filled_product(merge_duplicate_cells(spark.createDataFrame(cells_of(A, B), CELLS)), padded).collect())
    assert [[full[(i, j)] for j in range(4)] for i in range(4)] == [
        [23, 32, 46, 6], [53, 74, 109, 15], [83, 116, 172, 24], [10, 14, 21, 3]]


def test_filled_product_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    m, n, p = 5, 4, 6
    rows = [(1, "0", i, k, float(rng.integers(-3, 4))) for i in range(m) for k in range(n) if rng.random() < 0.4]
    rows += [(1, "1", k, j, float(rng.integers(-3, 4))) for k in range(n) for j in range(p) if rng.random() < 0.4]
    shapes = problem_shapes(spark.createDataFrame([(1, m, n, p, None, None, None)], PROBLEMS))
    got = grid(filled_product(merge_duplicate_cells(spark.createDataFrame(rows, CELLS)), shapes, fill=1.0).collect())
    a, b = np.ones((m, n)), np.ones((n, p))
    for _, t, i, j, v in rows:
        (a if t == "0" else b)[i, j] = v
    want = a @ b
    assert len(got) == m * p and all(got[(i, j)] == want[i, j] for i in range(m) for j in range(p))


def test_duplicates_multiply_and_float32(spark):
    merged = merge_duplicate_cells(spark.createDataFrame(cells_of(A, B) + [(1, "0", 0, 1, 2.0)], CELLS))
    c = grid(matmul(left_operand(merged), right_operand(merged)).collect())
    assert [c[(0, j)] for j in range(3)] == [25, 36, 60]
    rows = [(1, "0", 0, 0, 16777216.0), (1, "0", 0, 1, 1.0), (1, "0", 0, 2, 1.0)] + [(1, "1", k, 0, 1.0) for k in range(3)]
    m32 = merge_duplicate_cells_float32(spark.createDataFrame(rows, CELLS))
    assert matmul_float32(left_operand(m32), right_operand(m32)).collect()[0].v == 16777216.0
    m64 = merge_duplicate_cells(spark.createDataFrame(rows, CELLS))
    assert matmul(left_operand(m64), right_operand(m64)).collect()[0].v == 16777218.0


def test_generator_is_seeded_and_partition_free(spark):
    problems = spark.createDataFrame([(1, 2, 2, 2, None, None, 0)], PROBLEMS)
    for parts in (1, 5):
        cells = {(r.tag, r.i, r.j): r.v for r in generate_matrices(problems, partitions=parts).collect()}
        assert [[cells[("0", i, j)] for j in range(2)] for i in range(2)] == [[8, 14], [11, 3]]
        assert [[cells[("1", i, j)] for j in range(2)] for i in range(2)] == [[7, 7], [9, 3]]


@pytest.mark.parametrize("shape", [(7, 5, 9, 3, 2), (10, 1, 4, 4, 1), (3, 8, 2, 1, 3)])
def test_join_and_tiles_match_numpy(spark, shape):
    m, n, p, k, l_ = shape
    rng = np.random.default_rng(m * 100 + p)
    a, b = rng.integers(0, 16, (m, n)).astype(float), rng.integers(0, 16, (n, p)).astype(float)
    merged = merge_duplicate_cells(spark.createDataFrame(cells_of(a.tolist(), b.tolist()), CELLS))
    shapes = problem_shapes(spark.createDataFrame([(1, m, n, p, k, l_, None)], PROBLEMS))
    want = a @ b
    for rows in (matmul(left_operand(merged), right_operand(merged)).collect(),
                 tiled_product(merged, shapes).collect(),
                 matmul_blocked(left_operand(merged), right_operand(merged), shapes).collect()):
        g = grid(rows)
        assert len(g) == m * p and all(g[(i, j)] == want[i, j] for i in range(m) for j in range(p))


GRID_JOBS = {"multiply_stored_tiled", "matmul_filled_absent_as_one", "matrix_multiply_tiled"}
EXACT = sorted(n[:-4].lower() for n in dir(matrix_sql) if n.endswith("_SQL") and n[:-4].lower() not in GRID_JOBS)


@pytest.mark.parametrize("name", EXACT)
def test_matrix_job_matches_sql(spark, small_dir, name):
    job = getattr(matrix_jobs, name, None) or getattr(problem_runs, name)
    assert_same_rows(job(spark, small_dir), duck(getattr(matrix_sql, name.upper() + "_SQL"), small_dir))


@pytest.fixture(scope="module")
def small_shapes_dir(small_dir, tmp_path_factory):
    """The sf0.001 matrix tables cut to problems whose output grid has at most 200,000 cells."""
    out = tmp_path_factory.mktemp("small-shapes")
    keep = "(SELECT problem_id FROM problems WHERE m * p <= 200000)"
    for table in ("problems", "operand_cells", "cell_lines"):
        duck(f"COPY (SELECT * FROM {table} WHERE problem_id IN {keep}) TO '{out}/{table}.parquet' (FORMAT parquet)", small_dir)
    return str(out)


@pytest.mark.parametrize("name", sorted(GRID_JOBS))
def test_grid_job_checksums_match_sql(spark, small_shapes_dir, name):
    folder = small_shapes_dir
    df = getattr(matrix_jobs, name)(spark, folder)
    agg = df.groupBy("problem_id").agg(
        F.count(F.lit(1)).alias("c"), F.sum("v").alias("s"), F.sum(F.col("v") * (F.col("i") + 1)).alias("si"),
        F.sum(F.col("v") * (F.col("j") + 1)).alias("sj"), F.countDistinct("i", "j").alias("cd"))
    sql = ("WITH q AS (" + getattr(matrix_sql, name.upper() + "_SQL") + ") SELECT problem_id, count(*) AS c, sum(v) AS s, "
           "sum(v * (i + 1)) AS si, sum(v * (j + 1)) AS sj, count(DISTINCT (i, j)) AS cd FROM q GROUP BY problem_id")
    assert_same_rows(agg, duck(sql, folder), tol=1e-7)


def test_power_iteration_matches_numpy(spark, small_dir):
    got = matrix_jobs.operand_power_iteration(spark, small_dir).toPandas()
    cells = duck(matrix_sql._STORED + "SELECT a.problem_id, a.i, a.k, a.v, s.n FROM a JOIN shapes s USING (problem_id) WHERE s.m = s.n", small_dir)
    for pid, grp in got.groupby("problem_id"):
        n = len(grp)
        a = np.zeros((n, n))
        sub = cells[cells.problem_id == pid]
        a[sub.i.to_numpy(), sub.k.to_numpy()] = sub.v.to_numpy()
        x = np.full(n, 1 / np.sqrt(n))
        lam = 0.0
        for _ in range(20):
            y = a @ x
            lam = float(np.linalg.norm(y))
            x = y / lam if lam > 0 else np.zeros(n)
        grp = grp.sort_values("i")
        assert np.allclose(grp.x.to_numpy(), x, atol=1e-9) and np.allclose(grp["lambda"].iloc[0], lam, rtol=1e-9)


def test_sampled_product_is_exact_when_every_index_is_kept(spark, small_dir):
    exact = matrix_jobs.multiply_stored_problems(spark, small_dir).toPandas()
    sampled = matrix_jobs.sampled_matrix_product(spark, small_dir, samples=1_000_000).toPandas()
    both = exact.merge(sampled, on=["problem_id", "i", "j"], how="left", suffixes=("", "_s"))
    # Inner indices of zero weight contribute nothing and are never sampled.
    assert len(sampled) == both.v_s.notna().sum()
    assert np.allclose(both.v_s.fillna(0.0), both.v, atol=1e-9)
    rough = matrix_jobs.sampled_matrix_product(spark, small_dir, samples=8).toPandas()
    m = exact.merge(rough, on=["problem_id", "i", "j"], how="left", suffixes=("", "_s")).fillna(0.0)
    assert np.linalg.norm(m.v_s - m.v) < np.linalg.norm(m.v)


def test_low_rank_factors_recover_a_low_rank_operand(spark):
    from tallymat.operators.lowrank import low_rank_factors

    rng = np.random.default_rng(11)
    m, n, r = 30, 20, 3
    exact = rng.normal(size=(m, r)) @ rng.normal(size=(r, n))
    noisy = rng.normal(size=(12, 9))
    rows = [(1, int(i), int(k), float(exact[i, k])) for i in range(m) for k in range(n)]
    rows += [(2, int(i), int(k), float(noisy[i, k])) for i in range(12) for k in range(9)]
    a = spark.createDataFrame(rows, "problem_id long, i long, k long, v double")
    shapes = spark.createDataFrame([(1, n), (2, 9)], "problem_id long, n long")
    u, v, fit = low_rank_factors(a, shapes, rank=r, iterations=3)
    fit = {row.problem_id: row for row in fit.collect()}
    assert fit[1].rel_error < 1e-6
    best = np.sqrt((np.linalg.svd(noisy, compute_uv=False)[r:] ** 2).sum()) / np.linalg.norm(noisy)
    assert best - 1e-9 <= fit[2].rel_error <= best * 1.3
    U = np.zeros((m, r)); V = np.zeros((n, r))
    for row in u.where("problem_id = 1").collect():
        U[row.i, row.c] = row.u
    for row in v.where("problem_id = 1").collect():
        V[row.k, row.c] = row.v
    assert np.allclose(U @ V.T, exact, atol=1e-6)


def test_adaptive_product_uses_tiles_for_large_dense_problems(spark, monkeypatch):
    import tallymat.operators.matrix as mx
    from tallymat.operators.matrix import method_advice

    monkeypatch.setattr(mx, "TILE_MIN_TERMS", 1)
    rng = np.random.default_rng(5)
    a = rng.integers(0, 16, (6, 5)).astype(float)
    b = rng.integers(0, 16, (5, 4)).astype(float)
    rows = cells_of(a.tolist(), b.tolist()) + [(2, "0", 0, 3, 1.0), (2, "1", 3, 2, 2.0)]
    merged = merge_duplicate_cells(spark.createDataFrame(rows, CELLS))
    shapes = problem_shapes(spark.createDataFrame([(1, 6, 5, 4, None, None, None), (2, 9, 9, 9, None, None, None)], PROBLEMS))
    ids = spark.createDataFrame([(1,), (2,)], "problem_id long")
    advice = {r.problem_id: r for r in method_advice(merged, ids, shapes).collect()}
    assert advice[1].method == "tiles" and advice[1].join_terms == 6 * 5 * 4
    assert advice[2].method == "join" and advice[2].join_terms == 1
    sparse_pair = matmul_blocked(left_operand(merged), right_operand(merged),
                                 shapes.where("problem_id = 2"), pairs_only=True).collect()
    assert [(r.i, r.j, r.v) for r in sparse_pair] == [(0, 2, 2.0)]


def test_dense_float32_tiles_equal_the_ordered_fold(spark):
    rng = np.random.default_rng(9)
    m, n, p = 7, 33, 5
    a = rng.uniform(-1, 1, (m, n)).astype(np.float32)
    b = rng.uniform(-1, 1, (n, p)).astype(np.float32)
    a[0, :] = 0
    a[1, 3] = 16777216.0
    rows = cells_of(a.tolist(), b.tolist())
    rows = [r for r in rows if not (r[1] == "0" and r[2] == 2 and r[3] % 2 == 0)]
    m32 = merge_duplicate_cells_float32(spark.createDataFrame(rows, CELLS))
    shapes = problem_shapes(spark.createDataFrame([(1, m, n, p, 2, 2, None)], PROBLEMS))
    tiles = {(r.i, r.j): np.float32(r.v) for r in matmul_blocked(left_operand(m32), right_operand(m32), shapes,
                                                                   pairs_only=True, float32=True).collect()}
    joined = {(r.i, r.j): np.float32(r.v) for r in matmul_float32(left_operand(m32), right_operand(m32)).collect()}
    assert tiles.keys() == joined.keys()
    assert all(tiles[c].view(np.int32) == joined[c].view(np.int32) or (tiles[c] == 0 and joined[c] == 0) for c in joined)


def test_export_writes_every_product_cell(spark, small_dir, fresh_dir):
    import glob
    import os

    out = os.path.join(fresh_dir, "export")
    lines = matrix_jobs.export_product_cells(spark, small_dir, out_dir=out).collect()
    product = matrix_jobs.multiply_stored_problems(spark, small_dir).collect()
    assert len(lines) == len(product)
    want = {(r.problem_id, f"{r.i},{r.j}") for r in product}
    assert {(r.problem_id, r.line.rsplit(",", 1)[0]) for r in lines} == want
    for r in lines:
        value = r.line.rsplit(",", 1)[1]
        assert "." in value and np.float32(float(value)) == np.float32(float(value))
    written = set()
    for path in glob.glob(os.path.join(out, "cells", "problem_id=*", "part-*")):
        pid = int(path.split("problem_id=")[1].split(os.sep)[0])
        with open(path, encoding="utf-8") as fh:
            written |= {(pid, line) for line in fh.read().splitlines()}
    assert written == {(r.problem_id, r.line) for r in lines}


def test_tile_bands_bound_panels_and_output(spark):
    from tallymat.operators.matrix import LEAST_LINES, PANEL_VALUES, tile_bands

    sizes = [(20_000, 100, 20_000), (3_000_000, 3_000_000, 3_000_000), (1, 4_000_000, 1), (5, 5, 5)]
    shapes = spark.createDataFrame(sizes, "m long, n long, p long")
    for r in shapes.select("*", *(c.alias(x) for c, x in zip(tile_bands(), ("rows", "cols")))).collect():
        rb, cb = -(-r.m // r.rows), -(-r.p // r.cols)
        assert rb * cb <= PANEL_VALUES and (max(rb, cb) * r.n <= PANEL_VALUES or max(rb, cb) <= LEAST_LINES), r


def test_long_inner_dimension_is_multiplied_in_bands(spark, monkeypatch):
    import tallymat.operators.matrix as mx
    from tallymat.operators import blocked

    rng = np.random.default_rng(11)
    a, b = rng.integers(0, 9, (5, 203)).astype(float), rng.integers(0, 9, (203, 4)).astype(float)
    merged = merge_duplicate_cells(spark.createDataFrame(cells_of(a.tolist(), b.tolist()), CELLS))
    left, right = left_operand(merged), right_operand(merged)
    shapes = problem_shapes(spark.createDataFrame([(1, 5, 203, 4, 2, 1, None)], PROBLEMS))
    monkeypatch.setattr(mx, "PANEL_VALUES", 40)
    assert blocked._vectors(left, "i", shapes.withColumn("kb", F.lit(10))).agg(F.max(F.size("ks"))).first()[0] == 10
    whole = a @ b
    for float32 in (False, True):
        found = grid(matmul_blocked(left, right, shapes, float32=float32).collect())
        assert found == {(i, j): whole[i, j] for i in range(5) for j in range(4)}
    # 32-bit sums go on from one band to the next: 16777216 absorbs each later 1.
    a = np.ones((1, 203))
    a[0, 0] = 16777216
    ones = merge_duplicate_cells(spark.createDataFrame(cells_of(a.tolist(), np.ones((203, 1)).tolist()), CELLS))
    shapes = problem_shapes(spark.createDataFrame([(1, 1, 203, 1, None, None, None)], PROBLEMS))
    assert [r.v for r in matmul_blocked(left_operand(ones), right_operand(ones), shapes, float32=True).collect()] == [16777216.0]


def test_tiles_and_join_agree_on_infinite_values(spark):
    inf = float("inf")
    rows = [(1, "0", 0, 0, inf), (1, "0", 1, 1, 2.0), (1, "1", 0, 0, 3.0), (1, "1", 1, 1, -inf), (1, "1", 1, 0, 5.0)]
    merged = merge_duplicate_cells(spark.createDataFrame(rows, CELLS))
    left, right = left_operand(merged), right_operand(merged)
    shapes = problem_shapes(spark.createDataFrame([(1, 2, 2, 2, None, None, None)], PROBLEMS))
    joined = grid(matmul(left, right).collect())
    assert joined == {(0, 0): inf, (1, 0): 10.0, (1, 1): -inf}
    for float32 in (False, True):
        assert grid(matmul_blocked(left, right, shapes, pairs_only=True, float32=float32).collect()) == joined


def test_huge_sparse_problem_multiplies_beside_a_dense_one(spark, fresh_dir):
    import os

    side = 3_000_000
    cells = cells_of(A, B) + [(2, "0", 0, side - 1, 2.0), (2, "1", side - 1, 7, 4.0), (3, "2", 0, 0, 1.0)]
    spark.createDataFrame(cells, CELLS).write.parquet(os.path.join(fresh_dir, "operand_cells.parquet"))
    problems = [(1, 3, 3, 3, None, None, None), (2, side, side, side, None, None, None)]
    spark.createDataFrame(problems, PROBLEMS).write.parquet(os.path.join(fresh_dir, "problems.parquet"))
    product = matrix_jobs.multiply_stored_problems(spark, fresh_dir)
    assert [(r.i, r.j, r.v) for r in product.where("problem_id = 2").collect()] == [(0, 7, 8.0)]
    assert product.where("problem_id = 1").count() == 9
    # Problem 3 has no problems row, so it fails although only unknown tags are stored.
    assert {r.problem_id for r in matrix_jobs.product_checksums(spark, fresh_dir).collect()} == {1, 2}


def test_generated_products_by_tiles_and_by_join_agree(spark, small_dir, monkeypatch):
    want = duck(matrix_sql.GENERATE_AND_MULTIPLY_SQL, small_dir)
    assert_same_rows(matrix_jobs.generate_and_multiply(spark, small_dir), want)
    monkeypatch.setattr(matrix_jobs, "TILE_MIN_TERMS", 1)
    assert_same_rows(matrix_jobs.generate_and_multiply(spark, small_dir), want)


def test_filled_product_without_broadcast_matches(spark, monkeypatch):
    import tallymat.operators.matrix as mx

    monkeypatch.setattr(mx, "BROADCAST_COLUMN_SUMS", 0)
    shapes = problem_shapes(spark.createDataFrame([(1, 3, 3, 3, None, None, None)], PROBLEMS))
    merged = merge_duplicate_cells(spark.createDataFrame(cells_of(A, B, drop={(0, 1)}), CELLS))
    c = grid(filled_product(merged, shapes).collect())
    assert len(c) == 9 and [c[(0, j)] for j in range(3)] == [22, 30, 39]
    assert [c[(1, j)] for j in range(3)] == [53, 74, 109]


def test_salting_splits_a_hot_problem_without_changing_the_product(spark):
    from tallymat.operators.matrix import hot_problem_salts

    rng = np.random.default_rng(21)
    a = rng.integers(0, 9, (40, 6)).astype(float)
    b = rng.integers(0, 9, (6, 5)).astype(float)
    merged = merge_duplicate_cells(spark.createDataFrame(cells_of(a.tolist(), b.tolist()), CELLS))
    left, right = left_operand(merged), right_operand(merged)
    salts = hot_problem_salts(left, cells_per_salt=25)
    assert salts.collect()[0].n_salt == 10  # 240 A cells, 25 per salt
    salted = grid(matmul(left, right, salts).collect())
    plain = grid(matmul(left, right).collect())
    assert salted == plain and len(plain) == 40 * 5
