"""Exact copies of texts, found by sorting the texts.

Texts are range-partitioned by their first characters and a hash, with splitters
that Spark samples, and sorted inside each partition, on disk where memory ends.
Equal texts then lie next to each other, and whole neighbouring texts are
compared.  The row with the largest identifier of each group stays.

A few texts may have very many copies.  No more than ``SPREAD_TEXTS`` texts can
each hold one in ``SPREAD_TEXTS`` of all rows, so the copies of that many of the
most frequent texts are spread over ``SPREAD`` places in the order each, and the
places' results, at most one row for each place, are put together at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymat.llm.store import stored

# A text outside this many most frequent ones has less than one in this many of all rows.
SPREAD_TEXTS = 1000
# Places in the order that the copies of a frequent text are dealt to.
SPREAD = 64
# Characters of a text that its place in the order begins with; the splitters that Spark samples stay small.
PREFIX = 32


def exact_groups(docs: DataFrame, text: Column | None = None, doc_id: str = "doc_id") -> DataFrame:
    """Groups of equal texts, one row per input row.

    ``text`` is the normalised text to compare, column ``text`` as it is by default; null counts as
    empty.  Returns doc_id, keep_id (largest doc_id of the group), group_size, kept, text_sha256.
    Of rows that repeat the largest doc_id just one is kept.  A group without any doc_id keeps one row
    with a null keep_id.
    """
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(F.col("text") if text is None else text, F.lit("")).alias("text")
    ).withColumn("hash", F.xxhash64("text"))
    frequent = (
        rows.groupBy("hash").count().filter("count > 1").orderBy(F.desc("count"), "hash").limit(SPREAD_TEXTS)
        .select(F.col("hash").alias("_hash"))
    )
    order = ["prefix", "hash", "place"]
    placed = (
        rows.join(F.broadcast(frequent), F.col("hash") == F.col("_hash"), "left")
        .select(
            "doc_id", "text", "hash", F.substring("text", 1, PREFIX).alias("prefix"),
            F.when(F.col("_hash").isNotNull(), F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD))).otherwise(-1).alias("place"),
        )
        .repartitionByRange(*order)
    )
    # Range partitions already hold the rows of a group together, so this window sorts without another shuffle.
    group = Window.partitionBy(*order, "text")
    ordered = group.orderBy(F.col("doc_id").desc_nulls_last())
    found = placed.select(
        "doc_id", "hash", "place",
        F.sha2("text", 256).alias("text_sha256"),
        F.first("doc_id").over(ordered).alias("keep_id"),
        F.count(F.lit(1)).over(group).alias("group_size"),
        F.row_number().over(ordered).alias("nth"),
    )
    found = stored(found, "text-order")
    # One row for each place of a frequent text: SPREAD_TEXTS * SPREAD rows at most.
    merged = Window.partitionBy("text_sha256")
    whole = found.filter("place >= 0 and nth = 1").select(
        "text_sha256", "place",
        F.max("keep_id").over(merged).alias("_keep_id"),
        F.sum("group_size").over(merged).alias("_group_size"),
        F.row_number().over(merged.orderBy(F.col("keep_id").desc_nulls_last(), "place")).alias("_first_place"),
    )
    return found.join(F.broadcast(whole), ["text_sha256", "place"], "left").select(
        "doc_id",
        F.coalesce("_keep_id", "keep_id").alias("keep_id"),
        F.coalesce("_group_size", "group_size").alias("group_size"),
        ((F.col("nth") == 1) & (F.coalesce("_first_place", F.lit(1)) == 1)).alias("kept"),
        "text_sha256",
    )
