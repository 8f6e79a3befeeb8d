"""Submitted problems are worked through once each, also across stopped runs."""

import os

from conftest import assert_same_rows, duck
from tallymat.plans import matrix_jobs, matrix_sql
from tallymat.plans.problem_runs import Ledger, run_problems, run_submitted_problems


def _tables(spark):
    problems = spark.createDataFrame(
        [(1, 2, 2, 2, "text"), (2, 2, 2, 2, "table"), (3, 1, 1, 1, "text"), (4, 1, 1, 1, "table"), (5, 1, 1, 1, "table"), (6, 1, 1, 1, "text")],
        "problem_id long, m long, n long, p long, input_format string",
    ).selectExpr("*", "cast(null as int) row_groups", "cast(null as int) col_groups")
    lines = [(1, "f", 0, "0,0,0,2"), (1, "f", 1, "1,0,1,3"), (1, "f", 2, ""), (3, "f", 0, "0,0,x,1"), (4, "f", 0, "broken"), (6, "f", 0, "2,0,0,1")]
    cells = [(2, "0", 0, 0, 1.0), (2, "1", 0, 0, 4.0), (2, "1", 0, 1, -4.0), (4, "0", 0, 0, None), (1, "0", 9, 9, 1.0), (None, "0", 0, 0, 1.0)]
    return (
        problems,
        spark.createDataFrame(cells, "problem_id long, tag string, i long, j long, v double"),
        spark.createDataFrame(lines, "problem_id long, path string, line_no long, line string"),
    )


EXPECTED = {1: ("done", 1, 6.0), 2: ("done", 2, 0.0), 3: ("failed", None, None), 4: ("failed", None, None), 5: ("done", 0, 0.0), 6: ("done", 0, 0.0)}


def test_stopped_run_goes_on_where_it_ended(spark, fresh_dir):
    tables, ledger = _tables(spark), Ledger(spark, os.path.join(fresh_dir, "ledger"))
    left = run_problems(ledger, *tables, step_cells=2, most_steps=2)
    first = {r.problem_id: r.step for r in ledger.outcomes().collect()}
    assert left > 0 and 0 < len(first) < len(EXPECTED)
    # Cells of a step that was stopped before its outcomes were written don't count.
    spark.createDataFrame([(1, 7, 7, 7.0)], "problem_id long, i long, j long, v double").write.parquet(f"{ledger.path}/products/step=stopped")
    assert run_problems(ledger, *tables, step_cells=2) == 0
    rows = ledger.outcomes().collect()
    assert {r.problem_id: (r.status, r.n_cells, r.total) for r in rows} == EXPECTED and len(rows) == len(EXPECTED)
    assert all(r.step == first.get(r.problem_id, r.step) for r in rows)
    assert all((r.reason is not None) == (r.status == "failed") for r in rows)
    assert sorted(map(tuple, ledger.products().collect())) == [(1, 0, 1, 6.0), (2, 0, 0, 4.0), (2, 0, 1, -4.0)]
    # Nothing is left to do, and nothing is done twice.
    assert run_problems(ledger, *tables) == 0 and ledger.outcomes().count() == len(EXPECTED)


def test_outcomes_and_products_match_sql(spark, small_dir, fresh_dir):
    out = os.path.join(fresh_dir, "ledger")
    assert_same_rows(run_submitted_problems(spark, small_dir, out), duck(matrix_sql.RUN_SUBMITTED_PROBLEMS_SQL, small_dir))
    stored = matrix_jobs.load_problems(spark, small_dir).where("input_format = 'table'").select("problem_id")
    cells = Ledger(spark, out).products().join(stored, "problem_id", "left_semi").select("problem_id", "i", "j", "v")
    expected = duck(f"SELECT * FROM ({matrix_sql.MULTIPLY_STORED_PROBLEMS_SQL}) SEMI JOIN (FROM problems WHERE input_format = 'table') USING (problem_id)", small_dir)
    assert_same_rows(cells, expected)
