"""Passages that repeat across documents, wherever they stand in a text.

Repeated passages seldom begin where a line does.  So anchors of ``LENGTH`` words are chosen
by a text's content: among every ``WINDOW`` places in a row, the one whose words hash lowest.
Two texts that share ``LENGTH + WINDOW - 1`` words in a row always share an anchor, and so do
passages of over 50 words that share 80 percent of their runs of ``SHINGLE`` words: the changed
words leave at least one run of 25.

Each document is compared with the first one that has the same anchor.  From there the common
run is followed word by word in both texts, and over changed words as long as the whole stays
similar enough.  All that share an anchor share its words, so none hides another's copy.
Matched passages form components, of which the first document's stays.  Repeats inside one
document aren't touched.
"""

from __future__ import annotations

from itertools import takewhile

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymat.llm.components import connected_components
from tallymat.llm.store import small_batches, stored

WINDOW = 5
LENGTH = 21
SHINGLE = 5
# Words in a row that may be changed, added or left out between two common runs.
CHANGED = 3
# Up to so many ids are sent to all tasks to pick out their texts.
SENT_IDS = 2_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(64, 0xD6E8FEB86659FD93, np.uint64))
# Words to pass over in both texts, fewest first.
_STEPS = sorted(((a, b) for a in range(CHANGED + 1) for b in range(CHANGED + 1) if a or b), key=lambda s: (max(s), abs(s[0] - s[1])))

# A passage's first word and the one after its last, and its bytes.
_PLACE = "struct<word: int, word_end: int, start: int, end: int>"
_PLACE_TYPE = pa.struct([(name, pa.int32()) for name in ("word", "word_end", "start", "end")])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _ODD
    return x ^ (x >> np.uint64(29))


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word, lower-case in A-Z; words are parted by ASCII white space."""
    signs = np.frombuffer(text.lower(), np.uint8)
    inside = np.concatenate([[False], (signs != 32) & ((signs < 9) | (signs > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, ends, np.empty(0, np.uint64)
    at = np.arange(len(signs))
    at[starts[0] :] -= np.repeat(starts, np.diff(starts, append=len(signs)))
    # Words longer than the table of powers reuse it with a factor for each round.
    weight = _POWERS[at & 63] + (at >> 6).astype(np.uint64) * _ODD
    summed = np.add.reduceat(np.where(inside[1:-1], signs.astype(np.uint64) + np.uint64(1), np.uint64(0)) * weight, starts)
    return starts, ends, _mix(summed)


def _runs(hashes: np.ndarray, words: int) -> np.ndarray:
    """A hash of each run of ``words`` words."""
    n = len(hashes) - words + 1
    runs = np.zeros(n, np.uint64)
    for k in range(words):
        runs = _mix(runs + hashes[k : k + n])
    return runs

def anchors(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Number of the first word and digest of each anchor chosen by content."""
    words = word_hashes(text.encode("utf-8", "replace"))[2]
    if len(words) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    digests = _runs(words, LENGTH)
    windows = sliding_window_view(digests, min(WINDOW, len(digests)))
    chosen = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    return chosen, digests[chosen]


def document_anchors(docs: DataFrame) -> DataFrame:
    """All anchors of ``docs`` (doc_id, text): doc_id, word (number of the first one) and digest."""

    def cut(batches):
        for batch in batches:
            found = [anchors(t.as_py() or "") for t in batch.column(1)]
            ids = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            if len(ids):
                word, digest = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(ids)), pa.array(word, pa.int32()), pa.array(digest.view(np.int64))], names=["doc_id", "word", "digest"]
                )

    rows = docs.filter("doc_id is not null and text is not null").select("doc_id", "text")
    return rows.mapInArrow(cut, "doc_id long, word int, digest long")


def _equal(a: np.ndarray, b: np.ndarray) -> int:
    """How many words ``a`` and ``b`` have in common from their beginning."""
    n, at, step = min(len(a), len(b)), 0, 32
    while at < n:
        differ = a[at : min(at + step, n)] != b[at : min(at + step, n)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 4 * step
    return n


def _follow(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int]]:
    """Common runs (place in ``a``, in ``b``, words) from the beginning on, over a few changed words each time."""
    runs, i, j = [(0, 0, _equal(a, b))], 0, 0
    while True:
        i, j = i + runs[-1][2], j + runs[-1][2]
        for x, y in _STEPS:
            if i + x + SHINGLE <= len(a) and j + y + SHINGLE <= len(b) and a[i + x] == b[j + y]:
                if (n := _equal(a[i + x :], b[j + y :])) >= SHINGLE:
                    i, j = i + x, j + y
                    runs.append((i, j, n))
                    break
        else:
            return runs


def common_passages(a: np.ndarray, b: np.ndarray, seeds: list[tuple[int, int]], percent: int) -> list[tuple[int, int, int, int]]:
    """Passages that word hashes ``a`` and ``b`` share around ``seeds``, anchors' places in both: first word and end in each."""
    found: list[tuple[int, int, int, int]] = []
    for i, j in sorted(seeds):
        if any(s <= i and i + LENGTH <= e and t <= j and j + LENGTH <= f for s, e, t, f in found) or _equal(a[i : i + LENGTH], b[j : j + LENGTH]) < LENGTH:
            continue
        after = [(i + x, j + y, n) for x, y, n in _follow(a[i:], b[j:])]
        before = [(i - x - n, j - y - n, n) for x, y, n in _follow(a[:i][::-1], b[:j][::-1])]
        x, y, n = before[0]
        runs = np.array([*before[:0:-1], (x, y, n + after[0][2]), *after[1:]])
        start, end = runs[:, :2], runs[:, :2] + runs[:, 2:]
        # Of all stretches of runs around the seed that are similar enough, the longest.
        common = np.concatenate([[0], np.cumsum(runs[:, 2] - SHINGLE + 1)])
        seed = len(before) - 1
        shared = common[None, seed + 1 :] - common[: seed + 1, None]
        union = (end[None, seed:] - start[: seed + 1, None]).sum(axis=2) - 2 * (SHINGLE - 1) - shared
        first, last = np.unravel_index(np.where(100 * shared >= percent * union, shared, -1).argmax(), shared.shape)
        found.append((int(start[first, 0]), int(end[seed + last, 0]), int(start[first, 1]), int(end[seed + last, 1])))
    return found


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """doc_id and text of the documents in ``ids`` (doc_id), a stored table."""
    ids = F.broadcast(ids) if ids.count() <= SENT_IDS else ids
    return docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")


def _matches(docs: DataFrame, percent: int) -> DataFrame:
    """Passages of a document (a) that the first document with one of their anchors (b) has too."""
    found = document_anchors(docs)
    classes = found.groupBy("digest").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last"), F.min_by("word", "doc_id").alias("there"))
    classes = stored(classes.filter("b < last").drop("last"), "shared-anchors")
    pairs = found.join(classes, "digest").filter("doc_id != b").groupBy(F.col("doc_id").alias("a"), "b").agg(F.collect_set(F.struct("word", "there")).alias("seeds"))
    pairs = stored(pairs, "anchored-pairs")
    texts = lambda side: _texts_of(docs, stored(pairs.select(F.col(side).alias("doc_id")).distinct(), "anchored-ids")).toDF(side, f"text_{side}")

    @F.arrow_udf(f"array<struct<a: {_PLACE}, b: {_PLACE}>>")
    def compare(texts_a: pa.Array, texts_b: pa.Array, seeds: pa.Array) -> pa.Array:
        rows, last, known = [], None, None
        for text_a, text_b, some in zip(texts_a, texts_b, seeds):
            # Many documents in a row may be compared with the same one.
            if known is None or text_b != last:
                last, known = text_b, word_hashes(text_b.as_py().encode("utf-8", "replace"))
            own = word_hashes(text_a.as_py().encode("utf-8", "replace"))
            at = lambda words, s, e: {"word": s, "word_end": e, "start": int(words[0][s]), "end": int(words[1][e - 1])}
            passages = common_passages(own[2], known[2], [(s["word"], s["there"]) for s in some.as_py()], percent)
            rows.append([{"a": at(own, s, e), "b": at(known, t, f)} for s, e, t, f in passages])
        return pa.array(rows, pa.list_(pa.struct([("a", _PLACE_TYPE), ("b", _PLACE_TYPE)])))

    both = pairs.join(texts("a"), "a").join(texts("b"), "b")
    found = both.select("a", "b", F.explode(compare("text_a", "text_b", "seeds")).alias("at"))
    return stored(found.select("a", "b", F.col("at.a").alias("at_a"), F.col("at.b").alias("at_b")).distinct(), "matches")


def _same_place(places: list[dict]) -> list[dict]:
    """``places`` with one start and end for all that begin and end within a few words of each other."""
    groups: list[list[dict]] = []
    for p in sorted(places, key=lambda p: (p["word"], p["word_end"])):
        close = takewhile(lambda g: p["word"] - g[0]["word"] <= SHINGLE, reversed(groups))
        if (group := next((g for g in close if abs(p["word_end"] - g[0]["word_end"]) <= SHINGLE), None)) is None:
            groups.append(group := [])
        group.append(p)
    return [p | {"start": g[0]["start"], "end": max(q["end"] for q in g)} for g in groups for p in g]


def repeated_passages(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Where passages of ``docs`` (doc_id, text) repeat.

    Returns one row for each passage of 21 words or more that another document repeats: doc_id, start, end (bytes of
    the UTF-8 text), keep_doc_id (smallest doc_id of its component), removed (false in that document).
    Texts without a repeated passage have no row, nor have null texts, texts of fewer than 21 words and rows
    without doc_id.  Rows that repeat a doc_id with the same text count as one document.
    """
    small_batches(docs.sparkSession)
    matches = _matches(docs, percent)
    sides = matches.select(F.col("a").alias("doc_id"), F.col("at_a").alias("at")).union(matches.select("b", "at_b")).distinct()

    @F.arrow_udf(f"array<{_PLACE}>")
    def grouped(places: pa.Array) -> pa.Array:
        return pa.array([_same_place(p.as_py()) for p in places], pa.list_(_PLACE_TYPE))

    places = sides.groupBy("doc_id").agg(F.sort_array(F.collect_list("at")).alias("places")).select("doc_id", F.explode(grouped("places")).alias("p"))
    places = stored(places.select("doc_id", "p.*", F.xxhash64("doc_id", "p.start", "p.end").alias("node")), "places")
    named = lambda side: places.select("doc_id", "word", "word_end", "node").toDF(side, f"word_{side}", f"end_{side}", f"node_{side}")
    ends = [F.col(f"at_{side}.{c}").alias(f"{name}_{side}") for side in "ab" for c, name in (("word", "word"), ("word_end", "end"))]
    links = (
        matches.select("a", "b", *ends).join(named("a"), ["a", "word_a", "end_a"]).join(named("b"), ["b", "word_b", "end_b"])
        .select("node_a", "node_b")
    )
    found = places.select("doc_id", "start", "end", "node").distinct().join(connected_components(links), "node")
    found = stored(found, "passages")
    keep = found.groupBy("component").agg(F.min("doc_id").alias("keep_doc_id"))
    return found.join(keep, "component").select("doc_id", "start", "end", "keep_doc_id", (F.col("doc_id") != F.col("keep_doc_id")).alias("removed"))


def remove_passages(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with each repeated passage left only in its first document.

    Texts that lose nothing stay as they are; a text that loses everything becomes empty.
    """
    spans = repeated_passages(docs, percent).filter("removed").groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("_spans"))

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([without(t.as_py(), s.as_py()) if s.is_valid else t.as_py() for t, s in zip(texts, spans)], pa.string())

    changed = docs.join(spans, "doc_id", "left")
    return changed.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(cut("text", "_spans"))).select(*docs.columns)


def without(text: str | None, spans: list[dict]) -> str | None:
    """``text`` without ``spans`` of bytes, given in order."""
    if text is None:
        return None
    whole, kept, at = text.encode("utf-8", "replace"), [], 0
    for span in spans:
        kept.append(whole[at : span["start"]])
        at = max(at, span["end"])
    return b"".join([*kept, whole[at:]]).decode("utf-8", "ignore").strip()
