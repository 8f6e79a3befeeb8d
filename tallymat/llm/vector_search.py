"""Exact top-k search by inner product, with cover trees over queries and data.

Vectors are dealt to blocks of bounded size, and each pair of a query block and a
data block is searched by one task.  A tree over each block covers its points by balls
around some of them.  The inner products of two balls are bounded by their centres and
covering radii, so a pair of nodes is passed over when that bound is below the worst
kth score of the queries in it.  Only what is certain to be outside the top k is skipped.
Vectors without clusters leave little to pass over, so leaves are large and the pairs
that remain are scored by matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Components that a block of data vectors holds at most, and a fourth as many for queries.
BLOCK_VALUES = 1 << 22
# Smaller tables are still divided into blocks of this many rows, up to so many blocks, to occupy more tasks.
LEAST_ROWS = 8192
SPREAD = 16
# Nodes of at most this many points aren't divided further, nor are nodes deeper than this.
LEAF = 4096
DEPTH = 6
# Rows and columns of one matrix of scores.
QUERIES_AT_ONCE = 1024
POINTS_AT_ONCE = 8192
# A child covers at most this share of its parent's radius, in at most this many children at once.
SHRINK = 0.7
CHILDREN = 48

_FOUND = "query_id long, vec_id long, score long"


@dataclass
class Node:
    """Points (row numbers) within ``radius`` of the point ``centre``."""

    points: np.ndarray
    centre: int
    radius: float
    children: list[Node] = field(default_factory=list)


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    away = np.einsum("ij,ij->i", points, points) - 2 * (points @ centre) + centre @ centre
    return np.sqrt(np.maximum(away, 0))


def cover_tree(x: np.ndarray, points: np.ndarray, centre: int, depth: int = 0) -> Node:
    """A tree over ``points``, rows of ``x``: each level's centres are points that earlier ones don't cover."""
    own = x[points]
    away = _distances(own, x[centre])
    node = Node(points, centre, float(away.max()))
    if len(points) <= LEAF or depth == DEPTH or node.radius == 0:
        return node
    owner, nearest = np.zeros(len(points), np.int64), away
    centres = [centre]
    while nearest.max() > SHRINK * node.radius and len(centres) < CHILDREN:
        centres.append(int(points[nearest.argmax()]))
        new = _distances(own, x[centres[-1]])
        closer = new < nearest
        owner[closer], nearest = len(centres) - 1, np.minimum(new, nearest)
    if len(centres) > 1:
        node.children = [cover_tree(x, points[owner == k], c, depth + 1) for k, c in enumerate(centres) if (owner == k).any()]
    return node


def _batches(leaves: list[Node], most: np.ndarray):
    """The points of ``leaves``, the most promising leaf first, with the highest bound ``most`` among those left."""
    held, size, bound = [], 0, -np.inf
    for at in np.argsort(-most):
        for start in range(0, len(leaves[at].points), POINTS_AT_ONCE):
            part = leaves[at].points[start : start + POINTS_AT_ONCE]
            if held and size + len(part) > POINTS_AT_ONCE:
                yield np.concatenate(held), bound
                held, size = [], 0
            bound = bound if held else most[at]
            held.append(part)
            size += len(part)
    if held:
        yield np.concatenate(held), bound


def search_block(q: np.ndarray, q_ids: np.ndarray, x: np.ndarray, x_ids: np.ndarray, k: int):
    """Rows (query id, data id, score) holding each query's ``k`` best in ``x``, ties to smaller ids.

    A query is never its own result.  ``q`` and ``x`` hold whole numbers.
    """
    q_norm, x_norm = np.linalg.norm(q, axis=1), np.linalg.norm(x, axis=1)
    if (q_norm.max() + x_norm.max()) ** 2 < 1 << 23:
        q, x = q.astype(np.float32), x.astype(np.float32)  # still exact, and twice as fast
    queries = cover_tree(q, np.arange(len(q)), 0)
    data = cover_tree(x, np.arange(len(x)), 0)
    # One more than k is kept, as a query may find itself.
    kept = k + 1
    worst = np.full(len(q), -np.inf, q.dtype)
    found = []

    def bounds(a: Node, nodes: list[Node]) -> np.ndarray:
        at, radius = [n.centre for n in nodes], np.array([n.radius for n in nodes])
        most = x[at].astype(np.float64) @ q[a.centre] + q_norm[a.centre] * radius + a.radius * (x_norm[at] + radius)
        # A margin for rounded distances.
        return most + 1e-5 * (q_norm[a.centre] + a.radius) * (x_norm[at] + radius) + 1e-2

    def visit(a: Node, nodes: list[Node]) -> None:
        near, least = [], worst[a.points].min()
        while nodes:
            most = bounds(a, nodes)
            left = [n for n, m in zip(nodes, most) if m >= least]
            near += [n for n in left if not n.children]
            nodes = [c for n in left for c in n.children]
        if a.children:
            for child in a.children:
                visit(child, near)
        elif near:
            most = bounds(a, near)
            for start in range(0, len(a.points), QUERIES_AT_ONCE):
                compare(a.points[start : start + QUERIES_AT_ONCE], near, most)

    def compare(rows: np.ndarray, leaves: list[Node], most: np.ndarray) -> None:
        """Score leaves from the most promising one on, until none can reach the worst kth score."""
        own, low = q[rows], worst[rows]
        i, j, score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, q.dtype)
        for points, bound in _batches(leaves, most):
            if bound < low.min():
                break
            scores = own @ x[points].T
            if not len(i) and len(points) > kept:
                low = np.maximum(low, np.partition(scores, -kept, axis=1)[:, -kept])
            new_i, new_j = np.divmod(np.flatnonzero(scores >= low[:, None]), len(points))
            i, j = np.concatenate([i, new_i]), np.concatenate([j, points[new_j]])
            score = np.concatenate([score, scores[new_i, new_j]])
            order = np.lexsort((x_ids[j], -score, i))
            i, j, score = i[order], j[order], score[order]
            place = np.arange(len(i)) - np.searchsorted(i, i)
            last = place == kept - 1
            low[i[last]] = score[last]
            i, j, score = i[place < kept], j[place < kept], score[place < kept]
        worst[rows] = low
        other = q_ids[rows[i]] != x_ids[j]
        i, j, score = i[other], j[other], score[other]
        best = np.arange(len(i)) - np.searchsorted(i, i) < k
        found.append((q_ids[rows[i[best]]], x_ids[j[best]], score[best].astype(np.int64)))

    visit(queries, [data])
    return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.int64),) * 3


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks])
    return values.astype(np.float64).reshape(len(column), -1)


def top_k(vectors: DataFrame, is_query: Column, k: int, scale: int = 64) -> DataFrame:
    """Each query's ``k`` rows of ``vectors`` (vec_id, embedding) with the highest inner product.

    Components count as floor(scale * component).  Returns query_id, rank (from 1), vec_id, score; ties go
    to the smaller vec_id.  Vectors that are null, empty or hold null or non-finite components take no part,
    nor do rows without vec_id; rows that repeat a vec_id count once, and vectors of another length don't match.
    Scores are exact up to 2**53.
    """
    usable = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    whole = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale))
    rows = (
        vectors.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable)
        .select("vec_id", whole.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
        .groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("is_query").alias("is_query"))
        .withColumn("length", F.size("vector"))
    )
    n, n_queries, longest = vectors.select(F.count(F.lit(1)), F.count_if(is_query), F.max(F.size("embedding"))).first()
    most_rows = max(1, BLOCK_VALUES // max(longest or 1, 1))
    data_blocks = max(-(-n // most_rows), min(-(-n // LEAST_ROWS), SPREAD), 1)
    query_blocks = max(-(-n_queries * 4 // most_rows), 1)
    deal = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    queries = rows.filter("is_query").select("vec_id", "vector", "length", deal(query_blocks).alias("a"), every(data_blocks).alias("b"))
    data = rows.select("vec_id", "vector", "length", deal(data_blocks).alias("b"), every(query_blocks).alias("a"))

    def search(queries: pa.Table, data: pa.Table) -> pa.Table:
        if not len(queries) or not len(data):
            found = (np.empty(0, np.int64),) * 3
        else:
            found = search_block(
                _matrix(queries["vector"]), queries["vec_id"].to_numpy(), _matrix(data["vector"]), data["vec_id"].to_numpy(), k
            )
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    keys = ["a", "b", "length"]
    found = queries.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInArrow(search, _FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
