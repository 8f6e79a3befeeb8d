"""Hard negatives against a plain comparison of all rows, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymat.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def by_hand(whole, labels, anchors):
    found, ids = [], np.arange(len(whole))
    for a in anchors:
        scores = (whole @ whole[a]).astype(int)
        order = np.lexsort((ids, -scores))
        for p in [k for k in order if k != a and labels[k] == labels[a]][:5]:
            inside = [k for k in order if labels[k] != labels[a] and 50 * scores[p] <= 100 * scores[k] <= 95 * scores[p]]
            found += [(a, p, rank, n, scores[p], scores[n]) for rank, n in enumerate(inside[:3], 1)]
    return sorted(found)


@pytest.mark.parametrize("block_values", [1 << 20, 700])
def test_matches_brute_force(spark, monkeypatch, block_values):
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", block_values)
    random = np.random.default_rng(6)
    x = (random.normal(size=(500, 6)) * random.choice([0.2, 1, 3], (500, 1))).round(1)
    x[40:90], x[100] = x[40], 0
    labels = np.where(random.random(500) < 0.4, 7, random.integers(0, 5, 500))
    rows = [(k, v.tolist(), int(label), "x") for k, (v, label) in enumerate(zip(x, labels))]
    odd = [(1000, None, 1, ""), (1050, [], 1, ""), (1100, [None] * 6, 1, ""), (1150, [float("nan")] * 6, 1, ""), (1200, [1.0], 1, "")]
    odd += [(1250, [9.0] * 6, None, ""), (None, [9.0] * 6, 1, ""), rows[50]]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 25 == 0)
    whole = np.floor(256 * x.astype(np.float32).astype(float))
    assert sorted(map(tuple, found.collect())) == by_hand(whole, labels, range(0, 500, 25))


def test_only_feasible_rows_are_scored():
    random = np.random.default_rng(7)
    vectors = random.normal(size=(2000, 16)) * random.choice([1, 2], (2000, 1))
    bucket = hard_negatives.Bucket(np.arange(2000), np.zeros(2000), vectors)
    scores = vectors @ vectors[3]
    closest = np.linalg.norm(vectors[3]) * bucket.longest
    for least in (-1, 0, 0.2 * closest, 0.5 * closest, 0.9 * closest):
        rows = bucket.candidates(vectors[3], least)
        assert set(np.flatnonzero(scores >= least)) <= set(rows)
    assert len(rows) < 200


def test_no_rows(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
