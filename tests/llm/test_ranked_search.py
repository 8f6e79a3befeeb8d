"""Ranked search against a plain scoring of every document, on rows made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np

from tallymat.llm import ranked_search

SCHEMA = "doc_id long, text string, score long"


def by_hand(docs, items, k):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counted = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in docs if doc_id is not None and terms(text)]
    n_docs, total = len(counted), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    wanted = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(terms(text))
    found = []
    for item_id, own in wanted.items():
        scores = []
        for doc_id, c in counted:
            m = 10 + 90 * c.total() * n_docs // total
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
            scores.append((-sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in own if c[t]), doc_id))
        found += [(item_id, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return sorted(found)


def test_matches_scoring_every_document(spark, monkeypatch):
    draw = random.Random(3)
    words = [f"w{k}" for k in range(60)]
    text = lambda n: " ".join(words[min(int(draw.expovariate(0.15)), 59)].title() for _ in range(n))
    docs = [(k, text(draw.choice([1, 5, 30])), 0) for k in range(600)] + [(1000 + k, "W1 w2, w59", 0) for k in range(30)]
    docs += [(2000, None, 0), (2001, "", 0), (2002, "w1 " * 30_000, 0), (None, "w1", 0), (2003, "É-w1 é", 0)]
    items = [(k, text(12)) for k in range(25)] + [(90, "w59"), (91, None), (92, "unheard"), (93, "é"), (94, "w3"), (94, "w4 w4")]
    found = lambda: sorted(map(tuple, ranked_search.rank_documents(tables[0], tables[1], 7).collect()))
    tables = spark.createDataFrame(docs, SCHEMA).repartition(3), spark.createDataFrame(items, "item_id long, text string")
    assert found() == by_hand(docs, items, 7)
    # Searching the items in several batches changes nothing.
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", 400)
    assert found() == by_hand(docs, items, 7)


def test_lists_in_small_windows(monkeypatch):
    monkeypatch.setattr(ranked_search, "WINDOW", 16)
    monkeypatch.setattr(ranked_search, "ACCUMULATED", 40)
    random_numbers = np.random.default_rng(4)
    for _ in range(30):
        held = random_numbers.random((500, 12)) < random_numbers.random(12) ** 2
        docs, terms = np.nonzero(held)
        scores = random_numbers.integers(1, 20, len(docs)) * random_numbers.integers(1, 9, 12)[terms]
        ids = random_numbers.permutation(500)
        best = ranked_search.Best(5, np.empty(0, np.int64), np.empty(0, np.int64))
        ranked_search.search(ranked_search.Index(ids, terms, docs, scores), np.arange(2, 14), best)
        sums = np.bincount(docs, scores * (terms >= 2), minlength=500).astype(int)
        order = [d for d in np.lexsort((ids, -sums)) if sums[d]][:5]
        assert (best.doc_ids.tolist(), best.scores.tolist()) == (ids[order].tolist(), sums[order].tolist())


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.rank_documents(docs, items).count() == 0
    assert ranked_search.rank_documents(spark.createDataFrame([(1, "a", 0)], SCHEMA), items.filter("item_id > 1")).count() == 0
