"""Hard negatives for training embeddings, by pruning on sorted coordinates.

For an anchor, its positives are the rows of its own label that score highest, and a positive's
hard negatives are the best rows of other labels that score within a share of the positive's score.
Rows are laid out by label and length and cut into blocks of bounded size, which split a label
that holds any share of them.  A block is read once, and all anchors that may find something in it
pass by.  In it, buckets of rows of similar length keep every coordinate as a sorted list.  A row can
only reach a score if its direction is close to the anchor's, so each of the anchor's largest
coordinates leaves a feasible range of values in its list.  Rows inside all ranges are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymat.llm.store import small_batches, stored
from tallymat.operators.ordering import with_position

# Vector components in one block (with 64 to a vector, 16,384 rows), and rows in one bucket of it.
BLOCK_VALUES = 1 << 20
BUCKET = 2_048
# An anchor's coordinates whose ranges are intersected.
FOCUS = 4


class Bucket:
    """Rows of similar length, with each coordinate of their directions as a sorted list."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        lengths = np.linalg.norm(vectors, axis=1)
        self.longest = float(lengths.max())
        directions = vectors / np.where(lengths, lengths, 1)[:, None]
        self.order = np.argsort(directions, axis=0).T.copy()
        self.sorted = np.take_along_axis(directions, self.order.T, axis=0).T.copy()

    def candidates(self, vector: np.ndarray, least: float) -> np.ndarray:
        """Numbers of the rows that can reach the score ``least`` with ``vector``, and of some that can't."""
        length = float(np.linalg.norm(vector))
        if least <= 0:
            return np.arange(len(self.ids))
        # The smallest cosine with which even the longest row reaches the score, less what rounding may take.
        cosine = least / max(length * self.longest, 1e-300) - 1e-9
        if cosine > 1:
            return np.empty(0, np.int64)
        focus = np.argsort(-np.abs(vector))[:FOCUS]
        # A direction within the angle of that cosine has its coordinate within the same angle of the anchor's.
        angle, own = np.arccos(max(cosine, 0.0)), np.arccos(np.clip(vector[focus] / length, -1, 1))
        lows = np.cos(np.minimum(own + angle, np.pi)) - 1e-9
        highs = np.cos(np.maximum(own - angle, 0)) + 1e-9
        inside = np.zeros(len(self.ids), np.int8)
        for f, low, high in zip(focus, lows, highs):
            inside[self.order[f, slice(*np.searchsorted(self.sorted[f], [low, high]))]] += 1
        return np.flatnonzero(inside == len(focus))


def best_in_ranges(scores: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> list[np.ndarray]:
    """For each range of scores, the places of the ``k`` highest scores in it, ties to smaller ids."""
    order = np.lexsort((ids, -scores))
    falling = -scores[order]
    starts, ends = np.searchsorted(falling, -high, "left"), np.searchsorted(falling, -low, "right")
    return [order[start : min(end, start + k)] for start, end in zip(starts, ends)]


def search_block(
    buckets: list[Bucket], anchor_id: int, label, vector: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, same_label: bool
) -> list[tuple[int, int, int]]:
    """(number of the range, row id, score): the ``k`` best rows of a block in each range of scores from ``low`` to ``high``.

    Only rows with the anchor's label count, or only those with others.
    """
    least = low.copy()
    scores, ids = np.empty(0), np.empty(0, np.int64)
    for bucket in buckets:
        rows = bucket.candidates(vector, least.min())
        rows = rows[(bucket.labels[rows] == label) == same_label]
        rows = rows[bucket.ids[rows] != anchor_id]
        new = bucket.vectors[rows] @ vector
        inside = (new >= least.min()) & (new <= high.max())
        if not inside.any():
            continue
        scores, ids = np.concatenate([scores, new[inside]]), np.concatenate([ids, bucket.ids[rows[inside]]])
        best = best_in_ranges(scores, ids, low, high, k)
        # A range that holds k rows only takes better ones from now on, or equal ones with smaller ids.
        least = np.array([scores[b[-1]] if len(b) == k else start for b, start in zip(best, low)])
        left = np.unique(np.concatenate(best))
        scores, ids = scores[left], ids[left]
    best = best_in_ranges(scores, ids, low, high, k)
    return [(at, int(ids[row]), int(scores[row])) for at, rows in enumerate(best) for row in rows]


def _buckets(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> list[Bucket]:
    order = np.argsort(-np.linalg.norm(vectors, axis=1), kind="stable")
    cuts = [order[at : at + BUCKET] for at in range(0, len(order), BUCKET)]
    return [Bucket(ids[rows], labels[rows], vectors[rows]) for rows in cuts]


def _search(data: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """Rows (anchor_id, place, vec_id, score) found in each block of ``data`` by the ``anchors`` sent there.

    ``anchors`` have block, vec_id, label, vector, and arrays low and high; place counts their ranges from 0.
    """
    empty = F.lit(None).cast("array<double>")
    columns = ["block", "vec_id", "label", "vector", "low", "high"]
    rows = data.withColumns({"low": empty, "high": empty}).select(*columns, F.lit(False).alias("is_anchor"))
    rows = rows.union(anchors.select(*columns, F.lit(True).alias("is_anchor")))

    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, buckets = None, [], {}
        for batch in batches:
            # One run for each block, kind of row and number of components: rows are sorted by them.
            size = pa.compute.list_value_length(batch["vector"]).to_numpy(zero_copy_only=False)
            keys = np.stack([batch["block"].to_numpy(), batch["is_anchor"].to_numpy(zero_copy_only=False), size])
            cuts = [0, *(np.flatnonzero(np.diff(keys).any(axis=0)) + 1).tolist(), len(batch)]
            found: list[tuple] = []
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                if part["block"][0].as_py() != block:
                    block, held, buckets = part["block"][0].as_py(), [], {}
                ids, labels = part["vec_id"].to_numpy(), part["label"].to_numpy(zero_copy_only=False)
                if not part["is_anchor"][0].as_py():
                    held.append((ids, labels, matrix(part["vector"])))
                    continue
                for length in {h[2].shape[1] for h in held}:
                    buckets[length] = _buckets(*map(np.concatenate, zip(*(h for h in held if h[2].shape[1] == length))))
                held = []
                for at, vector in enumerate(matrix(part["vector"])):
                    low, high = (part[name][at].values.to_numpy() for name in ("low", "high"))
                    best = search_block(buckets.get(len(vector), []), ids[at], labels[at], vector, low, high, k, same_label)
                    found += [(ids[at], *row) for row in best]
            if found:
                yield pa.record_batch([np.array(c, np.int64) for c in zip(*found)], names=["anchor_id", "place", "vec_id", "score"])

    dealt = rows.repartition("block").sortWithinPartitions("block", "is_anchor", F.size("vector"))
    return dealt.mapInArrow(search, "anchor_id long, place long, vec_id long, score long")


def _share(score: str, percent: int) -> str:
    """SQL for ``percent`` of a whole-number score, rounded down."""
    return f"(({score}) * {percent} - pmod(({score}) * {percent}, 100L)) div 100"


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, scale: int = 256
) -> DataFrame:
    """Hard negatives for each anchor among ``vectors`` (vec_id, embedding, label) and each of its best ``positives``.

    Components count as floor(scale * component), and scores are inner products, exact up to 2**53.  An anchor's
    positives are the rows of its label with the highest scores, and a positive's negatives the ``negatives`` best rows
    of other labels that score ``least`` to ``most`` percent of its score.  Ties go to smaller ids.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    Rows without vec_id or label take no part, nor do vectors that are null, empty or hold null or non-finite
    components.  Rows that repeat a vec_id count once, and vectors of another length don't match.
    """
    small_batches(vectors.sparkSession)
    usable = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    whole = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale).cast("double"))
    rows = (
        vectors.filter("vec_id is not null and label is not null and size(embedding) > 0").filter(usable)
        .select("vec_id", F.struct("label", whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).alias("row"))
        .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")
        .withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v)))
    )
    placed = stored(with_position(rows, [F.size("vector"), F.col("label"), F.desc("length"), F.col("vec_id")]), "placed-vectors")
    n, widest = placed.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    in_block = max(1, BLOCK_VALUES // widest)
    data = placed.withColumn("block", F.floor((F.col("pos") - 1) / in_block))
    blocks = data.groupBy("block").agg(
        F.min("label").alias("first_label"), F.max("label").alias("last_label"), F.max("length").alias("longest")
    )
    every = F.sequence(F.lit(0), F.lit(max(0, n - 1) // in_block))

    def sent(anchors: DataFrame) -> DataFrame:
        """The anchors once for each block, with what the block holds."""
        return anchors.select("*", F.explode(every).alias("block")).join(blocks, "block")

    any_score = lambda end: F.array(F.lit(end).cast("double"))
    anchors = placed.filter("is_anchor").select("vec_id", "label", "vector", "length")
    own = sent(anchors).filter("label between first_label and last_label")
    own = own.withColumns({"low": any_score("-infinity"), "high": any_score("infinity")})
    rank = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))
    best = _search(data, own, positives, same_label=True).withColumn("rank", rank("anchor_id")).filter(F.col("rank") <= positives)
    ranges = best.select(
        F.col("anchor_id").alias("vec_id"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.expr(f"-{_share('-score', least)}").cast("double").alias("low"), F.expr(_share("score", most)).cast("double").alias("high"),
    ).filter("low <= high")
    # At most ``positives`` for each anchor.
    ranges = ranges.groupBy("vec_id").agg(F.sort_array(F.collect_list(F.struct("positive_id", "positive_score", "low", "high"))).alias("ranges"))
    ranges = stored(ranges, "score-ranges")
    others = sent(anchors.join(ranges, "vec_id")).withColumns({"low": F.col("ranges.low"), "high": F.col("ranges.high")})
    # No row of the block is long enough where this fails.
    reached = F.col("length") * F.col("longest") * (1 + 1e-9) >= F.array_min("low")
    others = others.filter(reached & ~((F.col("first_label") == F.col("label")) & (F.col("last_label") == F.col("label"))))
    found = _search(data, others, negatives, same_label=False).withColumn("rank", rank("anchor_id", "place")).filter(F.col("rank") <= negatives)
    positive = F.get("ranges", F.col("place").cast("int"))
    return found.join(ranges.withColumnRenamed("vec_id", "anchor_id"), "anchor_id").select(
        "anchor_id", positive["positive_id"].alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        positive["positive_score"].alias("positive_score"), F.col("score").alias("negative_score"),
    )
