"""Near copies of texts, by one-permutation MinHash.

One hash of each shingle fills all bins of a signature; an empty bin borrows from a
bin that a hash of its number picks, so that signatures agree in a bin as often as their
sets overlap.  Bands of bins put similar texts into common buckets.  Each bucket
links its members to one of them only, a star, so the pairs to compare grow with the
number of rows, not with its square.  Links are confirmed on the whole sets.

A star can miss a link between two members that are both unlike its centre.  So buckets
that still hold several groups are looked at once more: the members outside the bucket's
largest group are compared with all others, in blocks inside the tasks, and only the
links found leave them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymat.llm.components import connected_components
from tallymat.llm.store import discard, small_batches, stored

BANDS = 42
ROWS = 7
# Members of a bucket that are compared with as many others in one block.
BLOCK = 256
# Bands choose their buckets' centres in this many different orders.
ORDERS = 4

_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words, lower-case in A-Z; of all words if there are fewer."""
    found = text.encode("utf-8", "replace").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    words = min(words, len(found))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    n = len(hashes) - words + 1
    runs = np.full(n, words, np.uint64)
    for k in range(words):
        runs = (runs ^ hashes[k : k + n]) * _ODD
        runs ^= runs >> np.uint64(31)
    return np.unique(runs * np.uint64(0xD6E8FEB86659FD93))


def _probes(bins: int, tries: int = 64) -> np.ndarray:
    """For each bin, the bins it borrows from in turn while it is empty."""
    return np.random.default_rng(1).integers(0, bins, (tries, bins))


def signature(hashes: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """The smallest hash in each bin, the bins being equal ranges of hashes; ``hashes`` are sorted."""
    bins = probes.shape[1]
    at = ((hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    full, values = np.zeros(bins, bool), np.zeros(bins, np.uint64)
    full[at[first]], values[at[first]] = True, hashes[first]
    source = np.arange(bins)
    empty = np.flatnonzero(~full)
    for tries in probes:
        if not len(empty):
            break
        source[empty] = tries[empty]
        empty = empty[~full[source[empty]]]
    source[empty] = at[first[0]]
    return values[source]


def band_keys(values: np.ndarray, bands: int) -> np.ndarray:
    """One hash for each band of a signature."""
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in values.reshape(bands, -1).T:
        keys = (keys ^ column) * _ODD
        keys ^= keys >> np.uint64(29)
    return keys


def signatures(docs: DataFrame, words: int, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """doc_id, n_shingles, a digest of the whole set (two longs) and the band keys of each text."""

    def sign(batches):
        probes = _probes(bands * rows)
        for batch in batches:
            n, digests, keys = [], [], []
            for text in batch.column(1):
                found = shingles(text.as_py() or "", words)
                n.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                if len(found):
                    keys.append(band_keys(signature(found, probes), bands))
            ends = np.cumsum([0, *(bands * (k > 0) for k in n)], dtype=np.int32)
            digest = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            flat = np.concatenate([*keys, np.empty(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(digest[:, 0]), pa.array(digest[:, 1]), pa.ListArray.from_arrays(ends, flat)],
                names=["doc_id", "n_shingles", "a", "b", "bands"],
            )

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, a long, b long, bands array<long>")


def near_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of ``docs`` (doc_id, text) linked by shingle sets that share at least ``percent`` of their union.

    Returns one row per input row: doc_id, n_shingles, component_id (smallest doc_id reachable over links),
    kept (doc_id = component_id).  Texts without words, null ones too, are linked with nothing.  Rows with equal
    sets are one class and equal doc_ids one document.  Rows without doc_id join the group of an equal set; with
    none, they keep a null component_id and are kept.
    """
    small_batches(docs.sparkSession)
    signed = stored(signatures(docs, words), "signatures")
    classes = signed.filter("n_shingles > 0").groupBy("a", "b").agg(F.min("doc_id").alias("node"))
    classes = stored(classes, "set-classes")
    single = signed.join(classes.filter("node is not null").select("a", "b", F.col("node").alias("doc_id")), ["a", "b", "doc_id"], "left_semi")
    single = stored(single.select("doc_id", "n_shingles", "bands"), "single-sets")
    members = single.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("size"), F.posexplode("bands").alias("band", "key"))
    members = members.withColumn("order", F.xxhash64("node", F.col("band") % ORDERS))
    centres = members.groupBy("key").agg(
        F.min(F.struct("order", "node", "size")).alias("first"), F.min("node").alias("least"), F.max("node").alias("most")
    ).filter("least < most").select("key", F.col("first.node").alias("centre"), F.col("first.size").alias("centre_size"))
    # Most buckets hold one member; only the rest is looked at from here on.
    shared = stored(members.join(centres, "key").select("key", "node", "size", "centre", "centre_size"), "shared-buckets")
    # The smaller set can't share more than all of itself.
    alike = 100 * F.least("size", "centre_size") >= percent * F.greatest("size", "centre_size")
    pairs = shared.filter("node != centre").filter(alike).select("node", "centre").distinct()
    links = confirm(stored(pairs, "candidates"), docs, words, percent)
    found = stored(connected_components(links), "groups")
    missed = missed_links(shared, found, docs, words, percent)
    found = connected_components(found.toDF("a", "b").union(missed))
    named = classes.join(found, "node", "left").select("a", "b", F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (
        signed.join(named, ["a", "b"], "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def shingle_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """doc_id and whole set of the documents whose ids are in ``wanted`` (doc_id)."""

    @F.arrow_udf("array<long>")
    def whole_set(texts: pa.Array) -> pa.Array:
        sets = [shingles(t.as_py() or "", words).view(np.int64) for t in texts]
        ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([*sets, np.empty(0, np.int64)]))

    # Once stored, the ids' size is known before the join is planned, so that few of them don't shuffle all texts.
    ids = stored(wanted.distinct(), "wanted-ids")
    rows = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    return stored(rows.select("doc_id", whole_set("text").alias("set")), "sets")


def confirm(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The rows of ``pairs`` (two doc_ids), a stored table, whose whole shingle sets are similar enough."""
    a, b = pairs.columns
    sets = shingle_sets(docs, pairs.select(F.explode(F.array(a, b)).alias("doc_id")), words)
    common = F.size(F.array_intersect("set_a", "set_b"))
    links = (
        pairs.join(sets.toDF(a, "set_a"), a)
        .join(sets.toDF(b, "set_b"), b)
        .filter(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common))
        .select(a, b)
    )
    links = stored(links, "confirmed")
    discard(sets, pairs)
    return links


def missed_links(members: DataFrame, groups: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between members (node, key) of one bucket that ``groups`` (node, component) still keep apart.

    Buckets of two are passed over: their only pair has been compared.
    """
    placed = members.select("node", "key").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = placed.groupBy("key", "component").count().groupBy("key").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("count").alias("n"), F.max(F.struct("count", "component")).alias("largest")
    )
    mixed = sizes.filter("groups > 1 and n > 2").select(
        "key", F.col("largest.component").alias("largest"),
        F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"),
        F.ceil((F.col("n") - F.col("largest.count")) / BLOCK).cast("int").alias("stray_blocks"),
    )
    rows = stored(placed.join(mixed, "key"), "mixed-buckets")
    deal = lambda blocks: F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    strays = rows.filter("component != largest").select(
        "key", deal("stray_blocks").alias("a"), every("blocks").alias("b"), F.lit(True).alias("stray"), "node", "component"
    )
    others = rows.select("key", every("stray_blocks").alias("a"), deal("blocks").alias("b"), F.lit(False).alias("stray"), "node", "component")
    sets = shingle_sets(docs, rows.select(F.col("node").alias("doc_id")), words).withColumnRenamed("doc_id", "node")
    block = F.xxhash64("key", "a", "b").alias("block")
    dealt = strays.union(others).join(sets, "node").select(block, "stray", "node", "component", "set")

    def compare(batches):
        held: list[pa.RecordBatch] = []

        def finish():
            found = _links_in_block(pa.Table.from_batches(held), percent) if held else None
            held.clear()
            return [found] if found is not None and found.num_rows else []

        for batch in batches:
            blocks = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                if held and held[0].column(0)[0].as_py() != blocks[start]:
                    yield from finish()
                held.append(batch.slice(start, end - start))
        yield from finish()

    links = dealt.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "a long, b long").distinct()
    links = stored(links, "missed-links")
    discard(sets, rows)
    return links


def _links_in_block(rows: pa.Table, percent: int) -> pa.RecordBatch:
    """One link for each two groups of the block that have one: a stray and another member."""
    stray = rows["stray"].to_numpy()
    node, component = rows["node"].to_numpy(), rows["component"].to_numpy()
    sets = [s for chunk in rows["set"].chunks for s in (x.values.to_numpy() for x in chunk)]
    a, b = np.flatnonzero(stray), np.flatnonzero(~stray)
    links: dict[tuple[int, int], tuple[int, int]] = {}
    if len(a) and len(b):
        size = np.array([len(sets[k]) for k in b])
        flat, owner = np.concatenate([sets[k] for k in b]), np.repeat(np.arange(len(b)), size)
        order = np.argsort(flat, kind="stable")
        flat, owner = flat[order], owner[order]
        for k in a:
            low, high = np.searchsorted(flat, sets[k], "left"), np.searchsorted(flat, sets[k], "right")
            many = high - low
            at = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
            common = np.bincount(owner[at], minlength=len(b))
            alike = (100 * common >= percent * (len(sets[k]) + size - common)) & (component[b] != component[k])
            for j in b[alike]:
                links.setdefault((component[k], component[j]), (node[k], node[j]))
    pairs = np.array(list(links.values()), np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])
