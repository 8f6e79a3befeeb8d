"""Physical plan properties: pruned scans, pushed filters, no Python in hot paths, no single-partition shuffles."""

import contextlib
import io

from pyspark.sql import functions as F

from tallymat.operators.matrix import left_operand, matmul, merge_duplicate_cells, right_operand
from tallymat.operators.ordering import with_position
from tallymat.plans import matrix_jobs, text_jobs


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_word_count_is_jvm_only_and_reads_two_columns(spark, small_dir):
    text = plan(text_jobs.all_word_counts(spark, small_dir))
    assert "EvalPython" not in text and "ArrowEvalPython" not in text
    bodies = [line for line in text.splitlines() if line.startswith("ReadSchema:") and "body" in line]
    assert len(bodies) == 1 and bodies[0].startswith("ReadSchema: struct<file_id:bigint,body:string")
    assert "job_dir" not in bodies[0] and "modified_at" not in bodies[0]
    assert "HashAggregate" in text  # partial and final aggregation around the shuffle


def test_join_product_is_jvm_only_with_pushed_tag_filter(spark, small_dir):
    cells = matrix_jobs.load_cells(spark, small_dir)
    merged = merge_duplicate_cells(cells)
    text = plan(matmul(left_operand(merged), right_operand(merged)))
    assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text
    assert "PushedFilters: [IsNotNull(tag), In(tag, [0,1])" in text
    assert "loaded_at" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_positions_avoid_single_partition_exchanges(spark, small_dir):
    counts = text_jobs.all_word_counts(spark, small_dir)
    ranked = with_position(counts, [F.col("cnt").desc(), F.col("word")])
    lines = plan(ranked).splitlines()
    # Only the per-partition counts (one row per partition) may meet in one task.
    for n, line in enumerate(lines):
        if line.startswith("Arguments: SinglePartition"):
            assert lines[n - 1].startswith("Input [") and "_part" in lines[n - 1]
    sorted_plan = plan(counts.repartitionByRange(8, F.col("cnt").desc(), "word"))
    assert "rangepartitioning" in sorted_plan


def test_top_words_limit_groups_before_the_shuffle(spark, small_dir):
    text = plan(text_jobs.top_words_per_directory(spark, small_dir))
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "SinglePartition" not in text
