"""Ranked lexical search: short posting lists term at a time, long ones document at a time.

Each task holds an inverted index of some of the documents.  For each item it first adds up
the item's short posting lists in accumulators.  These then act as one more posting list with
a known highest score, next to the long lists.  All of them are walked together in windows of
documents.  A window is skipped when the highest scores of the lists in it can't reach the
item's kth best document so far, and lists that can't lift a document that far by themselves
are only probed for documents found in the others.  Nothing that could be in the top k is skipped.

Items are searched in batches with a bounded amount of text, so the terms that a task knows
stay few however many items there are.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymat.llm.store import small_batches, stored
from tallymat.llm.words import words

# Bytes of item text searched in one pass over the documents.
ITEM_BYTES = 8 << 20
# Postings of one index in a task, beyond which it is searched and a new one begun.
POSTINGS = 2_000_000
# Postings that an item's accumulators add up at most.
ACCUMULATED = 4096
# Documents in one window.
WINDOW = 2048


@dataclass
class Postings:
    """Documents (numbers in ascending order) with their scores, and for each window its start and highest score."""

    docs: np.ndarray
    scores: np.ndarray
    starts: np.ndarray
    highest: np.ndarray


def windowed(docs: np.ndarray, scores: np.ndarray, windows: int) -> Postings:
    starts = np.searchsorted(docs, np.arange(windows + 1) * WINDOW)
    highest = np.zeros(windows, np.int64)
    full = np.flatnonzero(np.diff(starts))
    if len(full):
        highest[full] = np.maximum.reduceat(scores, starts[full])
    return Postings(docs, scores, starts, highest)


class Index:
    """An inverted index: the postings of each term, sorted by document."""

    def __init__(self, doc_ids: np.ndarray, terms: np.ndarray, docs: np.ndarray, scores: np.ndarray):
        order = np.argsort(terms, kind="stable")
        self.doc_ids, self.docs, self.scores = doc_ids, docs[order], scores[order]
        self.terms, self.starts = np.unique(terms[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(terms))
        self.windows = -(-len(doc_ids) // WINDOW)
        self._long: dict[int, Postings] = {}

    def long_list(self, at: int) -> Postings:
        if at not in self._long:
            own = slice(self.starts[at], self.ends[at])
            self._long[at] = windowed(self.docs[own], self.scores[own], self.windows)
        return self._long[at]

    def lists_of(self, terms: np.ndarray) -> list[Postings]:
        """The long lists of ``terms``, and one that holds the sums of the short ones."""
        at = np.searchsorted(self.terms, terms)
        at = at[self.terms[np.minimum(at, len(self.terms) - 1)] == terms]
        at = at[np.argsort(self.ends[at] - self.starts[at], kind="stable")]
        short = int(np.searchsorted(np.cumsum(self.ends[at] - self.starts[at]), ACCUMULATED, "right"))
        lists = [self.long_list(k) for k in at[short:]]
        if short:
            places = np.concatenate([np.arange(self.starts[k], self.ends[k]) for k in at[:short]])
            places = places[np.argsort(self.docs[places], kind="stable")]
            docs, first = np.unique(self.docs[places], return_index=True)
            lists.append(windowed(docs, np.add.reduceat(self.scores[places], first), self.windows))
        return lists


@dataclass
class Best:
    """An item's ``k`` best documents so far; equal scores go to smaller ids."""

    k: int
    doc_ids: np.ndarray
    scores: np.ndarray

    @property
    def least(self) -> int:
        """The score that a document needs to get in, or to be looked at for its id."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        doc_ids, scores = np.concatenate([self.doc_ids, doc_ids]), np.concatenate([self.scores, scores])
        order = np.lexsort((doc_ids, -scores))[: self.k]
        self.doc_ids, self.scores = doc_ids[order], scores[order]


def search(index: Index, terms: np.ndarray, best: Best) -> None:
    """Add the documents of ``index`` that belong to the item's ``best``."""
    lists = index.lists_of(terms)
    if not lists:
        return
    highest = np.array([one.highest for one in lists])
    for window in np.argsort(-highest.sum(axis=0), kind="stable"):
        most = highest[:, window]
        least = best.least
        if most.sum() < least:
            break  # Windows come by the most that a document in them can reach.
        order = np.argsort(most, kind="stable")
        together = np.cumsum(most[order])
        probed = int(np.searchsorted(together, least, "left"))
        base = window * WINDOW
        found = np.zeros(WINDOW, np.int64)
        part = lambda one: slice(one.starts[window], one.starts[window + 1])
        for k in order[probed:]:
            own = part(lists[k])
            found[lists[k].docs[own] - base] += lists[k].scores[own]
        docs = np.flatnonzero(found)
        for place in range(probed - 1, -1, -1):
            docs = docs[found[docs] + together[place] >= least]
            own = part(lists[order[place]])
            there, scores = lists[order[place]].docs[own], lists[order[place]].scores[own]
            if not len(docs) or not len(there):
                continue
            at = np.minimum(np.searchsorted(there, docs + base), len(there) - 1)
            found[docs] += np.where(there[at] == docs + base, scores[at], 0)
        docs = docs[found[docs] >= least]
        best.add(index.doc_ids[docs + base], found[docs])


def _count_terms(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """doc_id, n (all terms with repeats), and the ``known`` terms of each text with their numbers of occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, terms, times, ends = [], [], [], [0]
            for text in batch.column(1):
                all_words = words(text.as_py())
                found = Counter(map(known.get, all_words))
                found.pop(None, None)
                n.append(len(all_words))
                terms += found.keys()
                times += found.values()
                ends.append(len(terms))
            at = pa.array(ends, pa.int32())
            yield pa.record_batch(
                [batch.column(0), pa.array(n, pa.int64()), pa.ListArray.from_arrays(at, pa.array(terms, pa.int32())),
                 pa.ListArray.from_arrays(at, pa.array(times, pa.int64()))],
                names=["doc_id", "n", "terms", "times"],
            )

    return docs.mapInArrow(count, "doc_id long, n long, terms array<int>, times array<long>")


def _search_items(counted: DataFrame, items: list[tuple[int, np.ndarray]], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The best ``k`` documents of each partition for each item: item_id, doc_id, score."""

    def indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[Index]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column(2).flatten())
            if size >= POSTINGS:
                yield build(held)
                held, size = [], 0
        if size:
            yield build(held)

    def build(held: list[pa.RecordBatch]) -> Index:
        table = pa.Table.from_batches(held).combine_chunks()
        column = lambda name: table[name].combine_chunks()
        long = lambda array: array.to_numpy(zero_copy_only=False).astype(np.int64)
        own = np.repeat(np.arange(len(table)), np.diff(long(column("terms").offsets)))
        terms, times = long(column("terms").flatten()), long(column("times").flatten())
        length = 10 + 90 * long(column("n")) * n_docs // n_terms
        scores = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * length[own]))
        return Index(long(column("doc_id")), terms, own, scores)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k, np.empty(0, np.int64), np.empty(0, np.int64)) for _ in items]
        for index in indexes(batches):
            for own, (_, terms) in zip(best, items):
                search(index, terms, own)
        for own, (item_id, _) in zip(best, items):
            if len(own.doc_ids):
                yield pa.record_batch(
                    [np.full(len(own.doc_ids), item_id), own.doc_ids, own.scores], names=["item_id", "doc_id", "score"]
                )

    return counted.mapInArrow(run, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of ``docs`` (doc_id, text) that match each of ``items`` (item_id, text) best.

    Returns item_id, rank (from 1), doc_id and score, highest scores first and ties by doc_id; documents that share
    no term with the item aren't listed.  A document's score adds up its item's terms, once each: rare terms and
    frequent use count more, and long documents less.  All of it is whole-number arithmetic, so results are the same
    on any partitioning.  Null texts have no terms.  Rows without an id take no part, rows that repeat an item_id
    are one item with all their terms, and rows that repeat a doc_id are documents of their own.
    """
    spark = docs.sparkSession
    small_batches(spark)
    docs = docs.filter("doc_id is not null").selectExpr("cast(doc_id as long) doc_id", "text")
    items = items.filter("item_id is not null").selectExpr("cast(item_id as long) item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches = size // ITEM_BYTES + 1
    found = []
    for batch in range(batches):
        known: dict[bytes, int] = {}
        terms_of: dict[int, set[int]] = {}
        for row in items.filter(F.pmod(F.xxhash64("item_id"), F.lit(batches)) == batch).toLocalIterator():
            terms_of.setdefault(row.item_id, set()).update(known.setdefault(w, len(known)) for w in words(row.text))
        counted = stored(_count_terms(docs, known), "counted-terms")
        n_docs, n_terms = counted.filter("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first()
        # One row for each known term at most.
        holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
        weights = np.zeros(len(known), np.int64)
        for term, count in zip(holding["term"], holding["count"]):
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(count) + 1)))
        own_terms = [(item_id, np.array(sorted(terms), np.int64)) for item_id, terms in terms_of.items()]
        found.append(_search_items(counted, own_terms, weights, n_docs, n_terms, k))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    ranked = reduce(DataFrame.union, found).withColumn("rank", rank).filter(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
