"""Property tests: tokenizer and line splitter against plain Python on random text."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tallymat.functions.tokens import split_lines, tokens
from tallymat.operators.text import file_lines

# Random text over letters, punctuation and every kind of space or line end the inputs can hold.
ALPHABET = st.sampled_from(list("ab Z,\"'é漢") + [" ", "\t", "\n", "\r", "\f", "\x0b", "\xa0", "　", "﻿", "\r\n"])
TEXTS = st.lists(st.lists(ALPHABET, max_size=40).map("".join), min_size=1, max_size=25)


def python_lines(text):
    parts = re.split(r"\r\n|\r|\n", text)
    return parts[:-1] if parts[-1] == "" else parts


@settings(max_examples=5, deadline=None)
@given(TEXTS)
def test_tokens_and_lines_match_python(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "id long, t string")
    got = {r.id: (r.toks, r.lines) for r in df.select("id", tokens("t").alias("toks"), split_lines("t").alias("lines")).collect()}
    for i, text in enumerate(texts):
        assert got[i][0] == re.findall(r"[^ \t\n\r\f]+", text)
        assert got[i][1] == python_lines(text)
    offsets = {}
    for r in file_lines(df, "id", "t").collect():
        offsets.setdefault(r.id, []).append((r.line_no, r.byte_offset, r.line))
    for i, text in enumerate(texts):
        rows = sorted(offsets.get(i, []))
        data = text.encode("utf-8")
        for line_no, off, line in rows:
            assert data[off : off + len(line.encode("utf-8"))] == line.encode("utf-8")
        assert [line for _, _, line in rows] == python_lines(text)


def test_bom_stays_in_the_first_token(spark):
    df = spark.createDataFrame([(1, "﻿a b\r\nc")], "id long, t string")
    row = df.select(tokens("t").alias("toks")).collect()[0]
    assert row.toks == ["﻿a", "b", "c"]
    assert [r.byte_offset for r in file_lines(df, "id", "t").orderBy("line_no").collect()] == [0, 8]


@settings(max_examples=4, deadline=None)
@given(st.integers(1, 9), st.integers(1, 9), st.floats(0.1, 0.9), st.integers(0, 10_000))
def test_times_identity_is_the_same_matrix(spark, m, n, density, seed):
    import numpy as np

    from tallymat.operators.matrix import left_operand, matmul, merge_duplicate_cells, right_operand

    rng = np.random.default_rng(seed)
    a_cells = [(1, "0", i, k, float(rng.integers(-9, 10))) for i in range(m) for k in range(n) if rng.random() < density]
    eye = [(1, "1", k, k, 1.0) for k in range(n)]
    merged = merge_duplicate_cells(spark.createDataFrame(a_cells + eye, "problem_id long, tag string, i long, j long, v double"))
    got = {(r.i, r.j): r.v for r in matmul(left_operand(merged), right_operand(merged)).collect()}
    assert got == {(i, k): v for _, _, i, k, v in a_cells}


def test_results_do_not_depend_on_partitioning(spark):
    from pyspark.sql import functions as F

    from tallymat.operators.ordering import with_position
    from tallymat.operators.text import word_count

    # Made-up lines with many ties in count.
    texts = [(i, " ".join(f"w{(i * 7 + j) % 53}" for j in range(i % 11 + 1))) for i in range(400)]
    df = spark.createDataFrame(texts, "id long, t string")
    results = []
    for parts in (1, 3, 16):
        ranked = with_position(word_count(df.repartition(parts), "t"), [F.col("cnt").desc(), F.col("word")], partitions=parts)
        results.append(sorted(tuple(r) for r in ranked.collect()))
    assert results[0] == results[1] == results[2]
