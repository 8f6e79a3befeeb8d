"""Word index, distinctive words, collocations, bursts and similar directories."""

import os

import pytest

from conftest import assert_same_rows, duck
from tallymat.operators.word_index import index_words, look_up, store_index
from tallymat.operators import word_statistics
from tallymat.plans import corpus_jobs, corpus_sql

NAMES = sorted(n[:-4].lower() for n in dir(corpus_sql) if n.endswith("_SQL"))


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.01")
    expected = duck(getattr(corpus_sql, name.upper() + "_SQL"), folder)
    assert len(expected)
    assert_same_rows(getattr(corpus_jobs, name)(spark, folder), expected)


def test_index_of_lines(spark):
    files = spark.createDataFrame([(1, "é b\r\n\nc\rb e b"), (2, None), (3, "")], "file_id long, body string")
    rows = sorted(map(tuple, index_words(files, "file_id", "body").collect()))
    assert rows == [("b", 1, 0, 1), ("b", 1, 9, 2), ("c", 1, 7, 1), ("e", 1, 9, 1), ("é", 1, 0, 1)]


def _rows_scanned(df) -> int:
    """Rows that the file scan of ``df`` handed on, from the metrics of its executed plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    plan = plan.executedPlan() if "AdaptiveSparkPlan" in plan.nodeName() else plan
    return plan.collectLeaves().head().metrics().apply("numOutputRows").value()


def test_lookup_skips_most_of_the_index(spark, fresh_dir):
    # Made-up text: "common" is in every line, all other words in one.
    body = "\n".join(f"w{k:05d} common" for k in range(20_000))
    path = os.path.join(fresh_dir, "index")
    store_index(index_words(spark.createDataFrame([(1, body)], "file_id long, body string"), "file_id", "body"), path, partitions=10)
    assert look_up(spark, path, ["w01234"]).count() == 1
    assert _rows_scanned(look_up(spark, path, ["w01234"])) <= 40_000 / 8
    common = look_up(spark, path, ["common"])
    assert common.count() == 20_000
    # The common word's rows are in order and fill several files.
    assert len({r[0] for r in common.selectExpr("input_file_name()").distinct().collect()}) >= 4


def test_common_words_are_split_over_tasks(spark, monkeypatch):
    rows = [(f"d{k}", w, (k * len(w)) % 5 + 1) for k in range(30) for w in ("a", "bb", "ccc") if (k + len(w)) % 4]
    counts = spark.createDataFrame(rows + [("twin", w, c) for d, w, c in rows if d == "d7"], "dir string, word string, cnt long")
    whole = word_statistics.similarity(counts, "dir").toPandas()
    monkeypatch.setattr(word_statistics, "HOLDERS_IN_TASK", 4)
    assert_same_rows(word_statistics.similarity(counts, "dir"), whole)
    assert whole[(whole.a == "d7") & (whole.b == "twin")].cosine.tolist() == [1.0]


def test_one_directory_has_no_distinctive_words(spark):
    counts = spark.createDataFrame([("d", "a", 1000), ("d", "b", 1)], "job_dir string, word string, cnt long")
    assert word_statistics.distinctive_words(counts, "job_dir").count() == 0
    alone = counts.union(spark.createDataFrame([("e", "a", 1000), ("e", "only", 50)], counts.schema))
    assert [r.word for r in word_statistics.distinctive_words(alone, "job_dir").collect()] == ["only"]
