"""Whole file-to-file jobs on small folders built by the tests."""

import os

import pytest

from tallymat.operators.text import file_lines
from tallymat.plans import file_jobs
from tallymat.sources.line_offsets import read_lines_with_offsets
from tallymat.sources.text import read_files


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def read_parts(folder):
    lines = []
    for root, _, files in sorted(os.walk(folder)):
        for name in sorted(files):
            if name.startswith("part-"):
                with open(os.path.join(root, name), encoding="utf-8") as fh:
                    lines += fh.read().splitlines()
    return lines


def test_word_count_jobs(spark, fresh_dir):
    src = os.path.join(fresh_dir, "in")
    write(src, "input", "red fox Red hen\nred owl fox red\n")
    file_jobs.word_count_sorted_by_word(spark, src, os.path.join(fresh_dir, "a"))
    assert read_parts(os.path.join(fresh_dir, "a")) == ["Red\t1", "fox\t2", "hen\t1", "owl\t1", "red\t3"]
    write(os.path.join(fresh_dir, "in2"), "input", "d d d d b b b c c a B")
    file_jobs.word_histogram_sorted_by_frequency(spark, os.path.join(fresh_dir, "in2"), os.path.join(fresh_dir, "b"))
    assert read_parts(os.path.join(fresh_dir, "b", "out2")) == ["4\td", "3\tb", "2\tc", "1\tB", "1\ta"]
    file_jobs.word_histogram_sorted_by_word(spark, os.path.join(fresh_dir, "in2"), os.path.join(fresh_dir, "c"))
    assert read_parts(os.path.join(fresh_dir, "c")) == ["1\tB", "1\ta", "3\tb", "2\tc", "4\td"]
    with pytest.raises(Exception):
        file_jobs.word_count_sorted_by_word(spark, src, os.path.join(fresh_dir, "a"))


def test_offsets_job(spark, fresh_dir):
    src = os.path.join(fresh_dir, "in")
    write(src, "mat1", "1 2 3\n4 5 6\n7 8 9\n")
    write(src, "mat2", "3 4 5\n1 2 7\n6 8 9\n")
    file_jobs.tokens_by_line_offset_files(spark, src, os.path.join(fresh_dir, "out"))
    assert read_parts(os.path.join(fresh_dir, "out")) == ["0\t6", "12\t6", "6\t6"]


def test_offsets_in_split_files_match_whole_files(spark, fresh_dir):
    """Made-up files with every line end, cut into blocks of 2 KB."""
    src = os.path.join(fresh_dir, "in")
    line = lambda k: f"é{k} " * (k % 7)
    for name, end in {"lf": "\n", "crlf": "\r\n", "cr": "\r", "mixed": "\r\n\r\r\n\n"}.items():
        write(src, name, "".join(line(k) + end for k in range(900)))
        write(src, f"{name} open", "\ufeff" + end.join(line(k) for k in range(900)) + "z")
        write(src, f"{name} marked", "\ufeff" + end + "a" + end)
    write(src, "empty", "")
    write(src, "one", "é b\r\n\nc\rd e f")
    expected = file_lines(read_files(spark, src), "file_path", "body").collect()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    try:
        found = read_lines_with_offsets(spark, src)
        assert found.rdd.getNumPartitions() > 30
        found = found.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(tuple(r) for r in found) == sorted(tuple(r) for r in expected)


def test_multiply_jobs(spark, fresh_dir):
    a = [[1, 2, 3], [4, 5, 6], [7, 8, 9]]
    b = [[3, 4, 5], [1, 2, 7], [6, 8, 9]]
    text = "".join(f"0,{i},{j},{a[i][j]}\n" for i in range(3) for j in range(3))
    text += "".join(f"1,{i},{j},{b[i][j]}\n" for i in range(3) for j in range(3))
    src = os.path.join(fresh_dir, "in")
    write(src, "mat", text + "\n2,0,0,5\ntag,row,col,value\n")
    file_jobs.matrix_multiply_files(spark, src, os.path.join(fresh_dir, "naive"), 3, 3, 3)
    file_jobs.matrix_multiply_tiled_files(spark, src, os.path.join(fresh_dir, "tiled"), 3, 3, 3, 2, 2)
    want = {"0,0,23.0", "0,1,32.0", "0,2,46.0", "1,0,53.0", "1,1,74.0", "1,2,109.0", "2,0,83.0", "2,1,116.0", "2,2,172.0"}
    assert set(read_parts(os.path.join(fresh_dir, "naive"))) == want
    assert set(read_parts(os.path.join(fresh_dir, "tiled"))) == want
    write(os.path.join(fresh_dir, "bad"), "mat", "0,0,0\n")
    with pytest.raises(ValueError):
        file_jobs.matrix_multiply_files(spark, os.path.join(fresh_dir, "bad"), os.path.join(fresh_dir, "x"), 3, 3, 3)


def test_generate_job(spark, fresh_dir):
    file_jobs.generate_operand_files(spark, os.path.join(fresh_dir, "g"), 2, 2, 2, 0)
    assert sorted(read_parts(os.path.join(fresh_dir, "g"))) == sorted(
        ["0,0,0,8", "0,0,1,14", "0,1,0,11", "0,1,1,3", "1,0,0,7", "1,0,1,7", "1,1,0,9", "1,1,1,3"])


def test_command_line_runs_a_job(fresh_dir):
    import subprocess
    import sys

    src = os.path.join(fresh_dir, "in")
    write(src, "input", "b a b\r\nc\n")
    out = os.path.join(fresh_dir, "out")
    cmd = [sys.executable, "-m", "tallymat", "--master", "local[2]",
           "--conf", f"spark.checkpoint.dir={os.path.join(fresh_dir, 'ckpt')}", "--conf", "spark.ui.enabled=false",
           "wordcount", src, out]
    done = subprocess.run(cmd, capture_output=True, text=True, timeout=300, env=os.environ.copy())
    assert done.returncode == 0, done.stderr[-2000:]
    assert read_parts(out) == ["a\t1", "b\t2", "c\t1"]
    again = subprocess.run(cmd, capture_output=True, text=True, timeout=300, env=os.environ.copy())
    assert again.returncode == 1  # the output folder exists


def test_histogram_through_a_sequence_file_stage(spark, fresh_dir):
    write(os.path.join(fresh_dir, "in"), "input", "d d d d b b b c c a B")
    file_jobs.word_histogram_sorted_by_frequency(
        spark, os.path.join(fresh_dir, "in"), os.path.join(fresh_dir, "h"), counts_format="sequence")
    assert read_parts(os.path.join(fresh_dir, "h", "out2")) == ["4\td", "3\tb", "2\tc", "1\tB", "1\ta"]
