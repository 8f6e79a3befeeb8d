"""Edge inputs: empty tables, null and empty bodies, problems without cells."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tallymat.operators.ordering import with_position
from tallymat.plans import matrix_jobs, text_jobs

TS = dt.datetime(2026, 3, 2, 12, 0, 0)


def write_tables(spark, folder, files, problems=(), cells=()):
    spark.createDataFrame(files, "file_id long, job_dir string, path string, body string, modified_at timestamp").write.parquet(
        os.path.join(folder, "text_files.parquet"))
    spark.createDataFrame(list(problems), "problem_id long, name string, m long, n long, p long, row_groups int, "
                          "col_groups int, seed long, input_format string, submitted_at timestamp").write.parquet(
        os.path.join(folder, "problems.parquet"))
    spark.createDataFrame(list(cells), "problem_id long, tag string, i long, j long, v double, loaded_at timestamp").write.parquet(
        os.path.join(folder, "operand_cells.parquet"))


def test_positions_of_an_empty_frame(spark):
    empty = spark.createDataFrame([], "word string, cnt long")
    assert with_position(empty, [F.col("cnt").desc(), F.col("word")]).count() == 0


def test_text_jobs_on_null_and_empty_bodies(spark, fresh_dir):
    # Made-up listing: a null body, an empty body, a blank body and a repeated row.
    files = [(1, "d", "p1", None, TS), (2, "d", "p2", "", TS), (3, "e", "p3", " \t\n", TS), (3, "e", "p3", " \t\n", TS)]
    write_tables(spark, fresh_dir, files)
    assert text_jobs.word_count_by_word(spark, fresh_dir).count() == 0
    assert text_jobs.tokens_by_line_offset(spark, fresh_dir).count() == 0
    stats = {r.file_id: (r.n_lines, r.n_tokens, r.n_bytes) for r in text_jobs.file_statistics(spark, fresh_dir).collect()}
    assert stats == {1: (0, 0, 0), 2: (0, 0, 0), 3: (1, 0, 3)}
    dirs = {r.job_dir: (r.n_files, r.n_tokens, r.n_distinct) for r in text_jobs.distinct_words_per_directory(spark, fresh_dir).collect()}
    assert dirs == {"d": (2, 0, 0), "e": (1, 0, 0)}
    est = {r.job_dir: r.n_distinct_est for r in text_jobs.approx_distinct_words(spark, fresh_dir).collect()}
    assert est == {"d": 0.0, "e": 0.0}


def test_matrix_jobs_with_failed_and_empty_problems(spark, fresh_dir):
    problems = [(1, "a", 2, 2, 2, None, None, None, "table", TS), (2, "b", 2, 2, 2, None, None, None, "table", TS),
                (3, "c", 2, 2, 2, 2, 2, None, "table", TS)]
    # Problem 1 has a null value, problem 2 an index outside its shape, problem 3 only an unknown tag.
    cells = [(1, "0", 0, 0, None, TS), (1, "1", 0, 0, 1.0, TS), (2, "0", 0, 5, 1.0, TS), (3, "2", 0, 0, 1.0, TS),
             (9, "0", 0, 0, 1.0, TS)]
    write_tables(spark, fresh_dir, [(1, "d", "p", "x", TS)], problems, cells)
    assert matrix_jobs.multiply_stored_problems(spark, fresh_dir).count() == 0
    assert matrix_jobs.matmul_filled_absent_as_one(spark, fresh_dir).count() == 4  # problem 3: 2 x 2 grid of n = 2
    assert {r.problem_id: r.n_cells for r in matrix_jobs.product_checksums(spark, fresh_dir).collect()} == {3: 0}
    report = {r.problem_id: (r.valid, r.n_null_value, r.n_out_of_range, r.n_foreign_tag)
              for r in matrix_jobs.operand_validation_report(spark, fresh_dir).collect()}
    assert report == {1: (False, 1, 0, 0), 2: (False, 0, 1, 0), 3: (True, 0, 0, 1)}


def test_advice_for_a_shape_beyond_64_bits(spark):
    from tallymat.operators.matrix import method_advice

    cells = spark.createDataFrame([(1, "0", 0, 0, 2.0), (1, "1", 0, 0, 3.0)], "problem_id long, tag string, i long, j long, v double")
    shapes = spark.createDataFrame([(1, 3_000_000, 3_000_000, 3_000_000)], "problem_id long, m long, n long, p long")
    row = method_advice(cells, shapes.select("problem_id"), shapes).first()
    assert row["method"] == "join" and row["join_terms"] == 1 and row["dense_terms"] == 2**63 - 1


def test_upsert_of_an_empty_table(spark, fresh_dir):
    from tallymat.plans.upsert_jobs import directory_word_count_upsert

    schema = "file_id long, job_dir string, path string, body string, modified_at timestamp"
    spark.createDataFrame([], schema).write.parquet(f"{fresh_dir}/text_files.parquet")
    assert directory_word_count_upsert(spark, fresh_dir).count() == 0
