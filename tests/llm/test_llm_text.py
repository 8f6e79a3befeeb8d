"""Text operators against brute force, on small rows that the tests make up."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tallymat.llm import bpe, exact_dedup, language_id, near_dedup, packing, passage_dedup, sharding

ODD_TEXTS = [
    None, "", " ", "  two  spaces ", "a \n b", "x\n \ny", "it's 's  'll", "<|endoftext|>a <|endoftext|>", "½ ² Ⅷ 12", "日本 語", "é\x85 b",
    "a\0 b", "no" * 3000, "tail ", "\t \t", "😀 👩‍🚀 ok",
]


def words(n, seed, size=4000):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(size)}" for _ in range(n))


def frame(spark, texts, first=0):
    rows = [(first + k, t, "extra") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, component string")


def test_encoding_matches_the_tokenizers_library(spark):
    content = bpe.tokenizer_json()
    library = Tokenizer.from_str(content)
    coded = bpe.decode_ids(bpe.encode_texts(frame(spark, ODD_TEXTS), content), content)
    for row in coded.collect():
        expected = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == expected
        assert row["decoded"] == (row["text"] or "")
        assert bpe.codec_for(content, bpe.LibraryCodec).encode(row["text"]).tolist() == expected
    blanks = " " * 3_000_000 + "a"
    found = bpe.codec_for(content, bpe.LibraryCodec).encode(blanks).tolist()
    assert found == library.encode(blanks, add_special_tokens=False).ids
    assert bpe.encode_texts(frame(spark, []), content).count() == 0


def test_packing_places_every_token_once(spark):
    texts = [*ODD_TEXTS, *(words(n, n) for n in (5, 40, 300, 900, 2500)), words(300, 300)]
    content = bpe.tokenizer_json()
    found = packing.pack_documents(frame(spark, texts), content).toPandas()
    codec = bpe.codec_for(content)
    for doc_id, pieces in found.sort_values("piece").groupby("doc_id"):
        assert pieces["length"].sum() == len(codec.encode(texts[doc_id])) + 1
        assert (pieces["start"] == pieces["length"].cumsum() - pieces["length"]).all()
        assert (pieces["length"].iloc[1:] == 1024).all()
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
        assert sequence["length"].sum() <= 1024
    assert packing.pack_documents(frame(spark, []), content).count() == 0


def test_packing_plan_fills_gaps_exactly():
    plan = packing.packing_plan({6: 3, 4: 3, 5: 4, 3: 2, 2: 2, 10: 1}, capacity=10)
    assert (plan["first_sequence"] + plan["last"] - plan["first"]).max() + 1 == 7


def test_exact_groups_keep_the_largest_id(spark):
    texts = ["same", "same", "other", None, "", "same ", "same", "Same"]
    found = {r["doc_id"]: r for r in exact_dedup.exact_groups(frame(spark, texts)).collect()}
    assert [found[k]["keep_id"] for k in range(8)] == [6, 6, 2, 4, 4, 5, 6, 7]
    assert [found[k]["group_size"] for k in range(8)] == [3, 3, 1, 2, 2, 1, 3, 1]
    assert sorted(k for k, r in found.items() if r["kept"]) == [2, 4, 5, 6, 7]
    nulls = spark.createDataFrame([(None, "x"), (None, "x"), (3, "y"), (3, "y")], "doc_id long, text string")
    assert sum(r["kept"] for r in exact_dedup.exact_groups(nulls).collect()) == 2
    assert exact_dedup.exact_groups(frame(spark, [])).count() == 0


def test_repeated_rows_lose_no_text(spark):
    texts = [words(60, 900 + k) for k in range(4)]
    near = f"{texts[0]} more"
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (2, texts[2]), (3, texts[1]), (None, texts[3]), (None, texts[3]), (4, near), (4, words(60, 950))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.char_length("text").cast("long"))
    kept = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert sorted(r["text"] for r in kept.collect()) == sorted({text for _, text in rows})
    for stage in (corpus_pipeline.drop_near_copies, corpus_pipeline.cut_repeated_passages):
        left = stage(spark, kept, "").collect()
        assert {r["text"] for r in left} >= {text for _, text in rows} - {near} and near not in {r["text"] for r in left}


def test_a_new_shard_only_takes_rows(spark):
    found = sharding.assign_shards(frame(spark, [str(k) for k in range(3000)] + [None])).toPandas()
    moved = found[found["shard"] != found["grown_shard"]]
    assert len(moved) and (moved["grown_shard"] == 8).all()
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard))) and 300 < len(shard) < 460
    assert found.set_index("doc_id").loc[3000, "size"] == 1


def test_near_groups_match_brute_force(spark):
    pick, texts = random.Random(3), [None, "", "one", "One", "a b", words(60, 1)]
    for seed in range(12):
        base = words(60, 100 + seed).split()
        for _ in range(6):
            copy = list(base)
            for at in pick.sample(range(60), pick.randrange(6)):
                copy[at] = f"new{pick.randrange(10**6)}"
            texts.append(" ".join(copy))
    found = {r["doc_id"]: r for r in near_dedup.near_groups(frame(spark, texts), words=2).collect()}

    def pairs(text):
        split = (text or "").lower().split()
        return set(zip(split, split[1:])) if len(split) > 1 else {tuple(split)} - {()}

    sets = [pairs(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    assert [found[k]["component_id"] for k in range(len(texts))] == component
    assert [found[k]["n_shingles"] for k in range(len(texts))] == [len(s) for s in sets]
    assert near_dedup.near_groups(frame(spark, [])).count() == 0


def test_repeated_passage_stays_in_its_first_document(spark):
    passage = words(60, 7)
    texts = [words(80, k) for k in range(20, 26)]
    clean = [*texts[3:], None, "", "short text"]
    texts = [f"{t[:200]} {passage} {t[200:]}" for t in texts[:3]] + clean
    docs = frame(spark, texts)
    cut = {r["doc_id"]: r["text"] for r in passage_dedup.remove_passages(docs).collect()}
    assert cut[0] == texts[0] and [cut[k] for k in range(3, len(texts))] == clean
    for k in (1, 2):
        assert passage not in cut[k] and cut[k].startswith(texts[k][:100]) and cut[k].endswith(texts[k][-100:])
    assert {r["doc_id"] for r in passage_dedup.repeated_passages(docs).collect()} == {0, 1, 2}
    assert passage_dedup.repeated_passages(frame(spark, [])).count() == 0


def test_repeated_passages_go_whole(spark):
    passage = words(51, 7)
    texts = [f"{words(60 + k, 30 + k)} {passage} {words(50, 60 + k)}" for k in range(5)]
    cut = {r["doc_id"]: r["text"].split() for r in passage_dedup.remove_passages(frame(spark, texts)).collect()}
    assert cut == {0: texts[0].split()} | {k: f"{words(60 + k, 30 + k)} {words(50, 60 + k)}".split() for k in range(1, 5)}


def test_passages_with_one_changed_word_are_found(spark):
    passage = words(52, 7).split()
    changed = [[*passage[:k], "other", *passage[k + 1 :]] for k in range(5, 47)]
    texts = [f"{words(40, 100 + k)} {' '.join(p)} {words(40, 200 + k)}" for k, p in enumerate([passage, *changed])]
    cut = {r["doc_id"]: r["text"].split() for r in passage_dedup.remove_passages(frame(spark, texts)).collect()}
    assert cut == {0: texts[0].split()} | {k: f"{words(40, 100 + k)} {words(40, 200 + k)}".split() for k in range(1, 43)}


def test_a_common_phrase_hides_no_passage(spark):
    phrase, passage = words(25, 5), words(40, 6)
    texts = [f"{words(40, 300 + k)} {phrase} {words(40, 400 + k)}" for k in range(20)]
    texts += [f"{words(40, 500 + k)} {phrase} {passage} {words(40, 600 + k)}" for k in range(2)]
    cut = {r["doc_id"]: r["text"] for r in passage_dedup.remove_passages(frame(spark, texts)).collect()}
    assert passage in cut[20] and cut[21].split() == f"{words(40, 501)} {words(40, 601)}".split()
    assert phrase in cut[0] and not any(phrase in cut[k] for k in range(1, 22))


def test_language_of_held_out_texts(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).filter("lang is not null and text is not null")
    known = language_id.learn_languages(docs, docs["doc_id"] % 2 == 0)
    found = language_id.identify_languages(docs.filter("doc_id % 2 = 1"), known).toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.95
    odd = language_id.identify_languages(frame(spark, [None, "", "123 !!"]), known).collect()
    assert [(r["lang_pred"], r["score"]) for r in odd] == [("und", 0.0)] * 3


def test_language_samples_are_ranked_in_parts_first(spark):
    rows = spark.range(3000, numPartitions=6).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "de").otherwise("en").alias("lang"))
    found = language_id.sample_ids(rows, 20)
    hashed = rows.withColumn("hash", F.xxhash64("doc_id")).toPandas().sort_values("hash")
    assert sorted(r["doc_id"] for r in found.collect()) == sorted(hashed.groupby("lang").head(20)["doc_id"])
    assert "hashpartitioning(lang" in (plan := found._jdf.queryExecution().toString()) and ", part" in plan


def test_languages_without_labelled_texts(spark):
    schema = "doc_id long, text string, lang string, score double, lang_pred string"
    for rows in ([], [(1, "Ein Text", None, 1.0, "x"), (2, None, "de", 1.0, "x")]):
        docs = spark.createDataFrame(rows, schema)
        found = language_id.identify_languages(docs.select("doc_id", "text"), language_id.learn_languages(docs)).collect()
        assert [(r["doc_id"], r["lang_pred"], r["score"]) for r in found] == [(r[0], "und", 0.0) for r in rows]
        assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == len(rows)


def test_language_stage_keeps_the_columns_of_documents(spark):
    rows = [(k, "the words of this text " * 5 if k % 2 else "die Worte dieses Textes " * 5, "en" if k % 2 else "de", -7.0, "mine") for k in range(40)]
    docs = spark.createDataFrame([*rows, (90, "12 34", "en", -7.0, "mine")], "doc_id long, text string, lang string, score double, lang_pred string")
    assert sorted(map(tuple, corpus_pipeline.keep_known_languages(spark, docs, "").collect())) == rows
