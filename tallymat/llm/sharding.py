"""Shards chosen by weighted hash draws down a tree of regions, racks and shards.

At each level a row draws a number for every child from its key and the child's
name, scaled by the child's weight, and goes down to the smallest.  A child whose
weight grows only wins rows, and all other draws stay the same, so rows move only
into subtrees whose weight grew.  A new shard in a region of its own takes rows
only into itself.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymat.llm.store import stored

# region -> rack -> shard -> weight
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]

EIGHT_SHARDS: Tree = {
    "region-0": {"rack-0": {0: 1.0, 1: 1.0}, "rack-1": {2: 1.0, 3: 1.0}},
    "region-1": {"rack-2": {4: 1.0, 5: 1.0}, "rack-3": {6: 1.0, 7: 1.0}},
}
NINE_SHARDS: Tree = {**EIGHT_SHARDS, "region-2": {"rack-4": {8: 1.0}}}


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, Mapping) else float(node)


def _draw(key: Column, name: str, weight: float) -> Column:
    """An exponential draw with rate ``weight``: the smallest of several is each one's in proportion to its weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(uniform) / F.lit(weight)


def choose_shard(key: Column, tree, path: str = "") -> Column:
    """The shard that ``key`` descends to; equal keys, nulls too, share a shard."""
    children = [(f"{path}/{name}", name, child) for name, child in tree.items() if _weight(child) > 0]
    draws = {name: _draw(key, place, _weight(child)) for place, name, child in children}
    smallest = F.least(*draws.values()) if len(draws) > 1 else None
    chosen = None
    for place, name, child in reversed(children):
        below = choose_shard(key, child, place) if isinstance(child, Mapping) else F.lit(int(name))
        chosen = below if chosen is None else F.when(draws[name] == smallest, below).otherwise(chosen)
    return chosen


def assign_shards(docs: DataFrame, tree: Tree = EIGHT_SHARDS, grown: Tree = NINE_SHARDS) -> DataFrame:
    """Put every row of ``docs`` (doc_id, text) into a shard by its doc_id.

    Returns doc_id, size (UTF-8 bytes of the text plus 1; null text: 1), text_crc32, law ('key'),
    shard, slot (gapless from 0 in each shard) and grown_shard, the row's shard in the ``grown`` tree.
    Rows with a null doc_id share a shard.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select(
            "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
            choose_shard(F.col("doc_id"), tree).alias("shard"), choose_shard(F.col("doc_id"), grown).alias("grown_shard"),
            F.monotonically_increasing_id().alias("_row"),
        ),
        "shard-rows",
    )
    # A shard may hold any share of the rows, so its slots are counted in sections of about a million rows.
    section = F.shiftright("_row", 20)
    rows = rows.withColumn("_section", section)
    sections = rows.groupBy("shard", "_section").count()
    earlier = Window.partitionBy("shard").orderBy("_section").rowsBetween(Window.unboundedPreceding, -1)
    starts = sections.select("shard", "_section", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("shard", "_section").orderBy("_row"))
    return (
        rows.withColumn("_place", place)
        .join(starts, ["shard", "_section"])
        .select(
            "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
            (F.col("_start") + F.col("_place") - 1).alias("slot"), "grown_shard",
        )
    )
