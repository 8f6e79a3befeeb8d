"""What jobs keep in memory, send to every task and leave on disk."""

import glob
import os

import numpy as np
from pyspark.sql import functions as F

from tallymat.operators import lowrank, matrix
from tallymat.operators.word_index import index_words
from tallymat.plans import matrix_jobs

CELLS = "problem_id long, tag string, i long, j long, v double"


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def written(spark, out):
    lines = spark.read.text(f"{out}/cells").select("problem_id", F.split("value", ",").alias("x"))
    return lines.select("problem_id", F.col("x")[0].cast("long"), F.col("x")[1].cast("long"), F.col("x")[2].cast("float"))


def check_dense_text(spark, small_dir, out, job):
    result = job(spark, small_dir, out)
    cells = result.select("problem_id", "i", "j", F.col("v").cast("float"))
    assert cells.exceptAll(written(spark, out)).isEmpty()
    n = result.count()
    assert written(spark, out).count() == n
    stored = sum(os.path.getsize(f) for f in glob.glob(f"{out}/**/part-*", recursive=True))
    assert stored < 5 * n + 100_000


def test_tiled_text_is_whole_and_small(spark, small_dir, fresh_dir):
    check_dense_text(spark, small_dir, f"{fresh_dir}/out", matrix_jobs.matrix_multiply_tiled)


def test_padded_tile_text_is_whole_and_small(spark, small_dir, fresh_dir):
    check_dense_text(spark, small_dir, f"{fresh_dir}/out", matrix_jobs.matrix_multiply_reference_tiles)


def test_merging_holds_no_cells_before_the_shuffle(spark):
    for merge in (matrix.merge_duplicate_cells, matrix.merge_duplicate_cells_float32):
        text = plan(merge(spark.createDataFrame([(1, "0", 0, 0, 2.0), (1, "0", 0, 0, 3.0)], CELLS)))
        assert text.index("Exchange") > text.rindex("Aggregate")


def test_more_cells_are_merged_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(matrix, "CELLS_PER_MERGE", 10)
    cells = spark.range(400).selectExpr("id % 3 problem_id", "string(id % 2) tag", "id i", "id j", "2D v")
    merged = matrix.merge_duplicate_cells(cells)
    assert merged.rdd.getNumPartitions() == 40
    assert merged.count() == 400


def test_uses_of_merged_cells_read_only_their_columns(spark, small_dir):
    text = plan(matrix_jobs.StoredProblems(spark, small_dir).a.groupBy("problem_id").count())
    assert "ReadSchema: struct<problem_id:bigint,tag:string>" in text


def test_join_has_tasks_for_its_terms(spark, monkeypatch):
    monkeypatch.setattr(matrix, "TERMS_PER_TASK", 100)
    a = spark.range(70).selectExpr("1L problem_id", "id i", "0L k", "2D v")
    b = spark.range(70).selectExpr("1L problem_id", "0L k", "id j", "3D v")
    product = matrix.matmul(a, b, terms=4900)
    assert plan(product).count(", 49), REPARTITION_BY_NUM") == 2
    assert product.where("v = 6").count() == 4900


def test_a_run_of_zeros_is_one_range(spark):
    schema = "problem_id long, i long, p long, full_row boolean, b_ranges array<struct<lo:long,hi:long>>, cells array<struct<j:long,v:double>>"
    rows = spark.createDataFrame([(1, 0, 5, True, None, [(0, 2.0), (3, 0.0)]), (1, 1, 5, True, [(0, 2)], []), (1, 2, 5, False, [(0, 2), (4, 5)], [])], schema)
    cells = matrix.row_cells(rows)
    assert plan(cells).count("Generate explode") == 2
    want = [(1, 0, j, 2.0 if j == 0 else 0.0) for j in range(5)] + [(1, 1, j, 0.0) for j in range(5)] + [(1, 2, j, 0.0) for j in (0, 1, 4)]
    assert sorted(map(tuple, cells.collect())) == want


def test_generated_problem_of_many_terms_is_not_joined(spark, fresh_dir, monkeypatch):
    spark.sql("select 1L problem_id, 220L m, 220L n, 220L p, 5L seed, 1 row_groups, 1 col_groups").write.parquet(f"{fresh_dir}/problems.parquet")
    join, joined = matrix_jobs.matmul, []
    monkeypatch.setattr(matrix_jobs, "matmul", lambda a, *more: joined.append(a.count()) or join(a, *more))
    assert matrix_jobs.generate_and_multiply(spark, fresh_dir, f"{fresh_dir}/out").count() == 220 * 220
    assert joined == [0]


def test_text_problems_are_parsed_once_and_multiplied_by_density(spark, small_dir, fresh_dir, monkeypatch):
    by_density, seen = matrix_jobs.product_by_density, []
    monkeypatch.setattr(matrix_jobs, "product_by_density", lambda *a: seen.append(a) or by_density(*a))
    matrix_jobs.matrix_multiply_naive(spark, small_dir, f"{fresh_dir}/out")
    assert len(seen) == 1
    assert "cell_lines" not in plan(matrix_jobs.TextProblems(spark, small_dir).failures)


def test_exported_product_is_stored_as_numbers(spark, small_dir, fresh_dir):
    lines = matrix_jobs.export_product_cells(spark, small_dir, f"{fresh_dir}/out")
    assert spark.read.parquet(f"{fresh_dir}/out/product").columns == ["problem_id", "i", "j", "v"]
    text = spark.read.text(f"{fresh_dir}/out/cells").select("problem_id", F.col("value").alias("line"))
    assert lines.exceptAll(text).isEmpty() and text.exceptAll(lines).isEmpty()


def test_index_counts_a_line_by_itself(spark):
    index = index_words(spark.createDataFrame([(1, "b a b\nb"), (2, None)], "id long, text string"), "id", "text")
    assert "Aggregate" not in plan(index)
    assert sorted(map(tuple, index.collect())) == [("a", 1, 0, 1), ("b", 1, 0, 2), ("b", 1, 6, 1)]


def test_a_transform_is_one_row_for_each_problem(spark):
    y = np.random.default_rng(0).normal(size=(30, 3))
    rows = spark.createDataFrame([(1, k, v.tolist()) for k, v in enumerate(y)], "problem_id long, k long, y array<double>")
    result = lowrank.orthonormalize(rows, "k", 3)
    assert plan(result).count("Join") == 1
    q = np.array([r.y for r in result.orderBy("k").collect()])
    assert np.allclose(q.T @ q, np.eye(3))
