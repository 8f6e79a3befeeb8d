"""Stored count runs and the count partitioner."""

import pytest

from conftest import assert_same_rows, duck
from tallymat.operators.text import count_shard
from tallymat.plans import count_jobs


def java_long_partition(x, n=3):
    """A 64-bit key's file under a hash partitioner, computed step by step in Python."""
    folded = (x ^ ((x % (1 << 64)) >> 32)) & 0xFFFFFFFF
    signed = folded - (1 << 32) if folded >= (1 << 31) else folded
    return (signed & 0x7FFFFFFF) % n


def test_count_shard_matches_partitioner(spark):
    values = [0, 1, 2, 3, 5, 2147483647, 2147483648, 4294967296, 4294967297, -1, -2, -2147483648, 9_000_000_000_123]
    df = spark.createDataFrame([(v,) for v in values], "cnt long")
    got = [r.s for r in df.select(count_shard("cnt").alias("s")).collect()]
    assert got == [java_long_partition(v) for v in values]
    assert got[:5] == [0, 1, 2, 0, 2]


@pytest.mark.parametrize("name", sorted(n[:-4].lower() for n in dir(count_jobs) if n.endswith("_SQL")))
def test_count_job_matches_sql(spark, small_dir, name):
    assert_same_rows(getattr(count_jobs, name)(spark, small_dir), duck(getattr(count_jobs, name.upper() + "_SQL"), small_dir))


def test_counts_round_trip_in_both_formats(spark, fresh_dir):
    import os

    import pytest

    from tallymat.sources.counts import read_counts, write_counts

    counts = spark.createDataFrame([("a", 3), ('"q"', 1), ("é", 2147483647)], "word string, cnt long")
    for fmt in ("parquet", "sequence"):
        path = os.path.join(fresh_dir, fmt)
        write_counts(counts, path, fmt)
        back = read_counts(spark, path, fmt=fmt)
        assert back.schema.simpleString() == "struct<word:string,cnt:bigint>"
        assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in counts.collect())
    wide = spark.createDataFrame([("big", 2**31)], "word string, cnt long")
    with pytest.raises(ValueError):
        write_counts(wide, os.path.join(fresh_dir, "wide"), "sequence")
