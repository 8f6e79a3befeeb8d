"""Working through submitted multiplications, with a ledger of what is finished.

A problem is multiplied once.  A run takes the problems without an outcome, delivered as
text lines or as typed cells, and works through them in steps.  Each step writes its
product cells first and the outcomes of its problems last, as a single file, so a step that
was stopped midway left no outcome: the next run does it again, and readers of the
ledger never see its cells.
"""

from __future__ import annotations

import math
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymat.operators.matrix import per_problem
from tallymat.plans.matrix_jobs import OperandProblems, load_cells, load_problems
from tallymat.session import ensure_checkpoint_dir, read_table, work_dir
from tallymat.sources.cells import classify_cell_lines

# Operand cells multiplied in one step: what a stopped run can lose.
STEP_CELLS = 1_000_000_000

_OUTCOMES = "problem_id long, status string, reason string, n_cells long, total double, step string"
_PRODUCTS = "problem_id long, i long, j long, v double, step string"


class Ledger:
    """Outcomes and product cells of finished problems, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _read(self, table: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{table}")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def outcomes(self) -> DataFrame:
        """One row per finished problem: ``status`` is done, or failed with a ``reason`` and without totals."""
        return self._read("outcomes", _OUTCOMES)

    def products(self) -> DataFrame:
        """``problem_id, i, j, v`` of all problems that are done."""
        steps = self.outcomes().select("step").distinct()
        return self._read("products", _PRODUCTS).join(steps, "step", "left_semi").drop("step")

    def record(self, step: str, problems: DataFrame, product: DataFrame, failures: DataFrame) -> None:
        """Store the ``product`` of ``problems``, then their outcomes; ``failures`` are ``problem_id, reason``."""
        target = f"{self.path}/products/step={step}"
        product.select("problem_id", "i", "j", "v").write.parquet(target)
        cells = self.spark.read.schema("problem_id long, v double").parquet(target)
        totals = cells.groupBy("problem_id").agg(F.count(F.lit(1)).alias("n_cells"), F.sum("v").alias("total"))
        done = F.col("reason").isNull()
        outcomes = problems.select("problem_id").join(failures, "problem_id", "left").join(totals, "problem_id", "left").select(
            "problem_id",
            F.when(done, "done").otherwise("failed").alias("status"),
            "reason",
            F.when(done, F.coalesce("n_cells", F.lit(0))).alias("n_cells"),
            F.when(done, F.coalesce("total", F.lit(0.0))).alias("total"),
        )
        # One file appears at once or not at all; it has one short row per problem of the step.
        outcomes.repartition(1).write.parquet(f"{self.path}/outcomes/step={step}")


def operand_rows(problems: DataFrame, cells: DataFrame, lines: DataFrame) -> DataFrame:
    """``problem_id, tag, i, j, v, reason``: the cells of ``problems``, from the form that each was delivered in.

    A line that can't be read is a row with a ``reason``.
    """
    as_text = F.coalesce(F.col("input_format") == "text", F.lit(False))
    text, table = problems.where(as_text), problems.where(~as_text)
    ids = lambda some: per_problem(some.select("problem_id"), problems)
    read = classify_cell_lines(lines.join(ids(text), "problem_id", "left_semi"), text).where(F.col("status") != "dropped")
    reason = F.when(F.col("status") == "bad", F.coalesce("reason", F.lit("unreadable line")))
    columns = ["problem_id", "tag", "i", "j", "v"]
    typed = cells.join(ids(table), "problem_id", "left_semi").select(*columns, F.lit(None).cast("string").alias("reason"))
    return read.select(*columns, reason.alias("reason")).unionByName(typed)


def run_problems(
    ledger: Ledger, problems: DataFrame, cells: DataFrame, lines: DataFrame, step_cells: int = STEP_CELLS, most_steps: int | None = None
) -> int:
    """Multiply all ``problems`` that the ledger has no outcome for; returns the number of steps that are left.

    ``step_cells`` is about how many operand cells a step takes; a problem is never split over
    steps.  With ``most_steps`` the run ends after so many, and a later one goes on from there.
    """
    spark = ledger.spark
    ensure_checkpoint_dir(spark)
    finished = per_problem(ledger.outcomes().select("problem_id"), problems)
    pending = problems.join(finished, "problem_id", "left_anti").checkpoint()
    if pending.isEmpty():
        return 0
    rows = operand_rows(pending, cells, lines)
    steps = max(1, math.ceil(rows.count() / step_cells))
    step = F.pmod(F.xxhash64("problem_id"), F.lit(steps)).cast("int")
    # Laid out by step once, so that no step reads the cells of another.
    layout = work_dir(spark, "operands")
    rows.withColumn("step", step).write.partitionBy("step").parquet(layout)
    stored = spark.read.schema("problem_id long, tag string, i long, j long, v double, reason string, step int").parquet(layout)
    run = uuid.uuid4().hex[:12]
    now = steps if most_steps is None else min(steps, most_steps)
    for k in range(now):
        mine = pending.where(step == k)
        rows = stored.where(F.col("step") == k)
        unreadable = rows.where("reason is not null").groupBy("problem_id").agg(F.min("reason").alias("reason"))
        readable = rows.where("reason is null").join(per_problem(unreadable, pending), "problem_id", "left_anti")
        work = OperandProblems(readable.select("problem_id", "tag", "i", "j", "v"), mine)
        failures = work.status.where(~F.col("valid")).select("problem_id", "reason").unionByName(unreadable)
        ledger.record(f"{run}-{k}", mine, work.product(), failures)
    return steps - now


def run_submitted_problems(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The outcome of every submitted problem; those that ``out_dir`` already has outcomes for aren't multiplied again.

    Product cells, and the reason of each failure, stay in the ledger under ``out_dir``.
    """
    ledger = Ledger(spark, out_dir or work_dir(spark, "run_submitted_problems"))
    run_problems(ledger, load_problems(spark, data_dir), load_cells(spark, data_dir), read_table(spark, data_dir, "cell_lines"))
    return ledger.outcomes().select("problem_id", "status", "n_cells", "total")
