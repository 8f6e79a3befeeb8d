"""Jobs over stored tables: each takes the session and the tables' folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymat.llm import (
    bpe, class_lm, exact_dedup, hard_negatives, language_id, licence_scan, near_dedup, packing, page_text, passage_dedup,
    ranked_search, sharding, vector_search,
)
from tallymat.session import read_table


def encode_and_decode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    tokenizer = bpe.tokenizer_json()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = bpe.decode_ids(bpe.encode_texts(docs, tokenizer).drop("text"), tokenizer)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces packed into sequences of at most 1024 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), bpe.tokenizer_json())


def exact_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the copy of its text that stays and the number of copies."""
    return exact_dedup.exact_groups(read_table(spark, data_dir, "documents"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to eight shards, and to the same eight with one more."""
    return sharding.assign_shards(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document; a quarter of the documents is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    known = language_id.learn_languages(docs, ~held_out)
    found = language_id.identify_languages(docs.withColumn("held_out", held_out), known)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches among all embeddings for each whose vec_id is divisible by 20."""
    return vector_search.top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def near_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by pairs of words: links join texts that share 80 percent of them."""
    return near_dedup.near_groups(read_table(spark, data_dir, "documents"), words=2, percent=80)


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place where a passage of one document repeats in another, and the place that stays."""
    return passage_dedup.repeated_passages(read_table(spark, data_dir, "documents"))


def main_text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    found = page_text.extract_text(pages, page_text.learn_labeller(pages))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def score_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document's text is under a model of word classes; a fifth is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return class_lm.score_texts(read_table(spark, data_dir, "documents"), held_out)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices of each document and how freely its text may be reused under them."""
    return licence_scan.scan_licences(read_table(spark, data_dir, "documents"))


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=10)


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three hard negatives for each of the five best positives of every fiftieth embedding.

    Every seventh embedding moves to the next of ten labels first, which stands for labels that are wrong.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, data_dir, "embeddings").withColumn("label", label)
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0)
