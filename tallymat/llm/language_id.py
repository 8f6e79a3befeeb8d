"""The language of a text, from filters that know the languages of each letter sequence.

A sample of labelled texts gives, for every n-gram of letters, the languages it is
usual in.  A bit-sliced Bloom filter holds them: each slot has one bit for every
language, and the slots of an n-gram, combined by AND, return all its languages at
once.  For each language the n-grams of a text that it knows are counted, less those
that the filter claims by chance.  The language with the most wins.
"""

from __future__ import annotations

import sys
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymat.llm.store import small_batches

N = 3
UNKNOWN = "und"
# Labelled texts of each language that the filter is learned from, at most.
SAMPLE_TEXTS = 2000
# An n-gram belongs to each language where it is at least this often as frequent as where it is most frequent.
USUAL = 0.35
SLOTS = 1 << 20
PROBES = 3
# Texts are looked at together until they have this many characters.
BLOCK_CHARS = 1 << 18


class LanguageFilter(NamedTuple):
    languages: list[str]
    slots: np.ndarray  # (SLOTS, bytes for one bit a language)
    chance: np.ndarray  # per language: the share of unknown n-grams that the filter claims


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of lower-case letters of ``texts``, and where each text's begin (one more at the end).

    Other signs count as one gap between words; an n-gram may hold a gap, but not start a text's middle twice.
    """
    codes = np.frombuffer(("\0" + "\0".join(texts).lower() + "\0").encode("utf-32-le", "replace"), "<u4")
    if len(codes) != sum(map(len, texts)) + len(texts) + 1:  # some letters become two in lower case
        texts = [t.lower() for t in texts]
        codes = np.frombuffer(("\0" + "\0".join(texts) + "\0").encode("utf-32-le", "replace"), "<u4")
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    letter = _letters()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[starts] = True
    place = np.cumsum(keep) - 1
    kept = np.where(letter, codes, 0)[keep].astype(np.uint64)
    gram = np.zeros(max(len(kept) - N + 1, 0), np.uint64)
    for k in range(N):
        gram = gram * np.uint64(0x9E3779B97F4A7C15) + kept[k : len(kept) - N + 1 + k] + np.uint64(1)
    gram ^= gram >> np.uint64(29)
    gram *= np.uint64(0xBF58476D1CE4E5B9)
    gram ^= gram >> np.uint64(32)
    return gram, np.minimum(place[starts], len(gram))


def _slots_of(grams: np.ndarray) -> list[np.ndarray]:
    return [(grams >> np.uint64(20 * k)).astype(np.int64) & (SLOTS - 1) for k in range(PROBES)]


def build_filter(grams: np.ndarray, members: np.ndarray, languages: list[str]) -> LanguageFilter:
    """A filter of ``grams``; ``members`` has a row for each and a true value for each of its languages."""
    if not languages:
        return LanguageFilter([], np.zeros((SLOTS, 1), np.uint8), np.zeros(0))
    bits = np.packbits(members, axis=1, bitorder="little")
    slots = np.zeros((SLOTS, max(bits.shape[1], 1)), np.uint8)
    for at in _slots_of(grams):
        np.bitwise_or.at(slots, at, bits)
    full = np.unpackbits(slots, axis=1, bitorder="little", count=len(languages)).mean(axis=0)
    return LanguageFilter(languages, slots, full**PROBES)


def predict(texts: list[str], known: LanguageFilter) -> tuple[list[str], np.ndarray]:
    """Language and score of each text; the score is the share of its n-grams that the language knows."""
    grams, at = ngrams(texts)
    found = known.slots[_slots_of(grams)[0]]
    for slots in _slots_of(grams)[1:]:
        found &= known.slots[slots]
    total = np.maximum(np.diff(at), 1)
    share = np.zeros((len(texts), len(known.languages)))
    for k, chance in enumerate(known.chance):
        hits = np.concatenate([[0], np.cumsum(found[:, k // 8] >> (k % 8) & 1, dtype=np.int64)])
        share[:, k] = ((hits[at[1:]] - hits[at[:-1]]) / total - chance) / max(1 - chance, 1e-9)
    share = np.clip(share, 0, 1)
    best = share.argmax(axis=1)
    names = [known.languages[k] for k in best]
    return names, share[np.arange(len(texts)), best]


def sample_ids(rows: DataFrame, most: int) -> DataFrame:
    """The doc_ids of ``most`` rows of each lang, those whose ids hash lowest.

    Rows are ranked in each input partition, then in eight parts, and only the first of those all together.
    """
    found = rows.select("doc_id", "lang", F.spark_partition_id().alias("part"))
    nth = F.row_number().over(Window.partitionBy("lang", "part").orderBy(F.xxhash64("doc_id"), "doc_id"))
    for part in (F.col("part"), F.col("part") % 8, F.lit(0)):
        found = found.withColumn("part", part).withColumn("nth", nth).filter(F.col("nth") <= most)
    return found.select("doc_id").distinct()


def learn_languages(docs: DataFrame, usable: Column | None = None, sample_texts: int = SAMPLE_TEXTS) -> LanguageFilter:
    """A filter from ``docs`` (doc_id, text, lang), using up to ``sample_texts`` texts of each language.

    ``usable`` says which rows may be learned from.  Rows without text or lang are passed over.
    """
    small_batches(docs.sparkSession)
    rows = docs.filter("text is not null and lang is not null and doc_id is not null")
    rows = rows.filter(usable) if usable is not None else rows
    sample = rows.join(F.broadcast(sample_ids(rows, sample_texts)), "doc_id", "left_semi").select("lang", "text")

    def count(batches):
        for batch in batches:
            langs, texts = np.array(batch.column(0).to_pylist(), object), batch.column(1).to_pylist()
            for lang in dict.fromkeys(langs):
                grams, _ = ngrams([texts[k] for k in np.flatnonzero(langs == lang)])
                gram, n = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(gram)), pa.array(gram.view(np.int64)), pa.array(n)], names=["lang", "gram", "n"]
                )

    counts = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("gram", "lang").agg(F.sum("n").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    usual = (
        counts.withColumn("share", share)
        .withColumn("most", F.max("share").over(Window.partitionBy("gram")))
        .filter((F.col("n") > 2) & (F.col("share") >= USUAL * F.col("most")))
        .groupBy("gram").agg(F.collect_list("lang").alias("langs"))
        .toPandas()
    )
    languages = sorted({lang for langs in usual["langs"] for lang in langs})
    members = np.zeros((len(usual), len(languages)), bool)
    for k, langs in enumerate(usual["langs"]):
        members[k, [languages.index(lang) for lang in langs]] = True
    return build_filter(usual["gram"].to_numpy(np.int64).view(np.uint64), members, languages)


def identify_languages(docs: DataFrame, known: LanguageFilter) -> DataFrame:
    """Add (or replace) lang_pred and score, from column ``text`` alone.

    Texts that are null or have no letter get 'und' and 0; ties go to the language first by name.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(known)

    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        langs, scores, block, size = [], [], [], 0

        def finish():
            if block:
                names, found = predict(block, shared.value) if shared.value.languages else ([UNKNOWN] * len(block), np.zeros(len(block)))
                letters = [any(c.isalpha() for c in t) for t in block]
                langs.extend(n if some else UNKNOWN for n, some in zip(names, letters))
                scores.extend(np.where(letters, found, 0.0).tolist())
                block.clear()

        for t in texts:
            block.append(t.as_py() or "")
            size += len(block[-1])
            if size >= BLOCK_CHARS:
                finish()
                size = 0
        finish()
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    found = docs.withColumn("_language", identify(F.col("text")))
    return found.withColumns({"lang_pred": F.col("_language.lang"), "score": F.col("_language.score")}).drop("_language")
