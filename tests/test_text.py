"""Tokens, lines, byte offsets, orders and text sinks."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from tallymat.functions.tokens import split_lines, tokens
from tallymat.operators.ordering import order_key_text, with_position
from tallymat.operators.text import file_lines, line_token_counts, tokens_by_offset, word_count
from tallymat.plans import text_jobs, text_sql


def test_token_delimiters(spark):
    # Made-up text mixing every delimiter with vertical tab and no-break space inside a token.
    df = spark.createDataFrame([(1, ' a\tb\x0bc\xa0d  A a,\f"q"\r'), (2, ""), (3, "   "), (4, None)], "id long, t string")
    got = {r.id: r.toks for r in df.select("id", tokens("t").alias("toks")).collect()}
    assert got[1] == ["a", "b\x0bc\xa0d", "A", "a,", '"q"']
    assert got[2] == [] and got[3] == [] and got[4] == []


def test_lines_and_offsets(spark):
    df = spark.createDataFrame([(1, "é b\r\n\nc\rd e f"), (2, "x\n"), (3, ""), (4, None), (5, "\n\n")], "id long, t string")
    lines = file_lines(df, "id", "t").orderBy("id", "line_no").collect()
    one = [(r.line, r.byte_offset) for r in lines if r.id == 1]
    assert one == [("é b", 0), ("", 6), ("c", 7), ("d e f", 9)]
    assert [(r.line, r.byte_offset) for r in lines if r.id == 2] == [("x", 0)]
    assert [(r.line, r.byte_offset) for r in lines if r.id == 5] == [("", 0), ("", 1)]
    assert not [r for r in lines if r.id in (3, 4)]
    assert df.select(F.size(split_lines("t")).alias("n")).collect()[0].n == 4


def test_offset_counts_text_order(spark):
    df = spark.createDataFrame(
        [(1, "1 2 3\n4 5 6\n7 8 9\n"), (2, "3 4 5\n1 2 7\n6 8 9\n"), (3, "é b\r\n\nc\rd e f")], "id long, t string"
    )
    counts = tokens_by_offset(line_token_counts(file_lines(df.where("id < 3"), "id", "t")))
    ranked = with_position(counts, [order_key_text("byte_offset")]).orderBy("pos").collect()
    assert [(r.byte_offset, r.n_tokens) for r in ranked] == [(0, 6), (12, 6), (6, 6)]
    single = tokens_by_offset(line_token_counts(file_lines(df.where("id = 3"), "id", "t")))
    assert sorted((r.byte_offset, r.n_tokens) for r in single.collect()) == [(0, 2), (7, 1), (9, 3)]


def test_positions_split_a_hot_group(spark):
    # One group holds most rows; positions must still be exact and consecutive.
    rows = [("hot", i % 97, f"w{i:05d}") for i in range(3000)] + [("cold", i, f"c{i}") for i in range(20)]
    df = spark.createDataFrame(rows, "g string, cnt long, word string")
    ranked = with_position(df, [F.col("cnt").desc(), F.col("word")], ["g"], partitions=16).toPandas()
    pdf = df.toPandas().sort_values(["g", "cnt", "word"], ascending=[True, False, True])
    pdf["pos"] = pdf.groupby("g").cumcount() + 1
    merged = ranked.merge(pdf, on=["g", "word"], suffixes=("", "_exp"))
    assert len(merged) == len(rows) and (merged.pos == merged.pos_exp).all()


SQL_JOBS = sorted(name[:-4].lower() for name in dir(text_sql) if name.endswith("_SQL"))


@pytest.mark.parametrize("name", SQL_JOBS)
def test_text_job_matches_sql(spark, small_dir, name):
    assert_same_rows(getattr(text_jobs, name)(spark, small_dir), duck(getattr(text_sql, name.upper() + "_SQL"), small_dir))


def test_approximate_text_jobs(spark, small_dir):
    est = text_jobs.approx_distinct_words(spark, small_dir).toPandas()
    exact = text_jobs.distinct_words_per_directory(spark, small_dir).toPandas()
    m = est.merge(exact, on="job_dir")
    assert len(m) == len(exact)
    assert ((m.n_distinct_est - m.n_distinct).abs() <= 0.05 * m.n_distinct).all()
    counts = text_jobs.all_word_counts(spark, small_dir).toPandas()
    top = text_jobs.approx_top_words(spark, small_dir).toPandas()
    kth = counts.cnt.sort_values(ascending=False).iloc[min(99, len(counts) - 1)]
    assert set(counts[counts.cnt > kth].word) <= set(top.word)
    assert list(top["rank"]) == list(range(1, len(top) + 1))
    exact = counts.set_index("word").cnt
    assert (abs(top.cnt_est.to_numpy() - exact[top.word].to_numpy()) <= 0.01 * exact[top.word].to_numpy()).all()
    qs = text_jobs.approx_word_count_quantiles(spark, small_dir).toPandas()
    values = counts.cnt.sort_values().reset_index(drop=True)
    for q, v in zip(qs.q, qs.cnt_q):
        ranks = values.index[values == v]
        assert len(ranks) and min(abs(r + 1 - q * len(values)) for r in ranks) <= 0.01 * len(values) + 1


def test_stored_counts_read_back(spark, small_dir, fresh_dir):
    back = text_jobs.store_word_counts(spark, small_dir, os.path.join(fresh_dir, "counts"))
    assert back.schema.simpleString() == "struct<word:string,cnt:bigint>"
    assert back.count() == text_jobs.all_word_counts(spark, small_dir).count()


def test_named_orders(spark):
    from tallymat.operators.text import histogram_by_frequency, histogram_by_word, histogram_sharded, sort_by_offset, sort_by_word

    counts = word_count(spark.createDataFrame([(1, "d d d d b b b c c a B")], "id long, t string"), "t")
    assert [r.word for r in sort_by_word(counts).orderBy("pos").collect()] == ["B", "a", "b", "c", "d"]
    assert [r.cnt for r in histogram_by_word(counts).orderBy("pos").collect()] == [1, 1, 3, 2, 4]
    assert [r.word for r in histogram_by_frequency(counts).orderBy("pos").collect()] == ["d", "b", "c", "B", "a"]
    assert sorted((r.shard, r.pos, r.word) for r in histogram_sharded(counts).collect())[0] == (0, 1, "b")
    offs = spark.createDataFrame([(0, 6), (6, 6), (12, 6)], "byte_offset long, n_tokens long")
    assert [r.byte_offset for r in sort_by_offset(offs).orderBy("pos").collect()] == [0, 12, 6]
    assert [r.byte_offset for r in sort_by_offset(offs, as_text=False).orderBy("pos").collect()] == [0, 6, 12]
