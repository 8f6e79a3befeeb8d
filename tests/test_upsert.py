"""Daily batches merged into the per-directory count table."""

import os

from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from tallymat.plans import upsert_jobs


def test_upsert_matches_sql(spark, small_dir):
    assert_same_rows(upsert_jobs.directory_word_count_upsert(spark, small_dir),
                     duck(upsert_jobs.DIRECTORY_WORD_COUNT_UPSERT_SQL, small_dir))


def test_remerging_a_batch_changes_nothing(spark, fresh_dir):
    # Made-up files over two days; the second copy of file 1 is a repeated listing row.
    rows = [(1, "d1", "a b a", "2026-03-02 10:00:00"), (1, "d1", "a b a", "2026-03-02 10:00:00"),
            (2, "d1", "b c", "2026-03-03 09:00:00"), (3, "d2", "a", "2026-03-03 23:59:59"), (4, "d2", None, "2026-03-03 01:00:00")]
    files = spark.createDataFrame(rows, "file_id long, job_dir string, body string, modified_at string").withColumn(
        "modified_at", F.to_timestamp("modified_at"))
    table = os.path.join(fresh_dir, "table")
    upsert_jobs.merge_batches(files.where(F.col("file_id") == 1), table)
    upsert_jobs.merge_batches(files, table)
    once = sorted(tuple(r) for r in upsert_jobs.read_merged(spark, table).select("job_dir", "word", "cnt").collect())
    # A batch is all files of one UTC day; merging it again rewrites the same partition.
    upsert_jobs.merge_batches(files.where(F.to_date("modified_at") == F.lit("2026-03-03")), table)
    again = sorted(tuple(r) for r in upsert_jobs.read_merged(spark, table).select("job_dir", "word", "cnt").collect())
    assert once == again == [("d1", "a", 2), ("d1", "b", 2), ("d1", "c", 1), ("d2", "a", 1)]
