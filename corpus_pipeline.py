"""From raw documents to packed training sequences, one stage after another.

Each stage takes the session, the documents its predecessor kept and the folder of the source
tables, and returns a DataFrame.  Between stages the documents are stored as Parquet.  All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymat.llm import bpe, exact_dedup, language_id, near_dedup, packing, passage_dedup
from tallymat.llm.store import stored
from tallymat.session import read_table

# A text whose best language knows a smaller share of its letter sequences is in none of them.
LEAST_LANGUAGE_SCORE = 0.25


def _own_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with the doc_id as ``_doc_id``, and in its place an id for each text where several rows repeat one."""
    repeated = docs.groupBy("doc_id").count().filter("doc_id is not null and count > 1")
    repeated = stored(repeated.select("doc_id", F.lit(True).alias("_repeated")), "repeated-ids")
    # Far above other ids, so that documents with an id of their own stay first.
    own = F.xxhash64("doc_id", "text").bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62)
    rows = docs.withColumn("_doc_id", F.col("doc_id")).join(repeated, "doc_id", "left")
    return rows.withColumn("doc_id", F.when(F.col("_repeated"), own).otherwise(F.col("doc_id"))).drop("_repeated")


def _given_ids(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` with the ids that ``_own_ids`` found."""
    return docs.withColumn("doc_id", F.col("_doc_id")).select(*columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and texts in none of the labelled languages.

    Without any labelled text there are no languages to compare with, and all documents stay.
    """
    languages = language_id.learn_languages(docs)
    if not languages.languages:
        return docs
    found = language_id.identify_languages(docs.select("text", F.struct("*").alias("row")), languages)
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return found.filter(known).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each text."""
    row = lambda digest: F.concat_ws(" ", digest, F.col("doc_id").cast("string")).alias("_row")
    kept = exact_dedup.exact_groups(docs).filter("kept").select(row(F.col("text_sha256")))
    rows = docs.select("*", row(F.sha2(F.coalesce("text", F.lit("")), 256)))
    # Rows that repeat both the text and its doc_id are still there after the join.
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    rows = _own_ids(docs)
    dropped = near_dedup.near_groups(rows).filter("not kept").select("doc_id").distinct()
    return _given_ids(rows.join(dropped, "doc_id", "left_anti"), docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave passages that repeat across documents in the first of them only; drop texts that have nothing else."""
    cut = _given_ids(passage_dedup.remove_passages(_own_ids(docs)), docs.columns).filter("text != ''")
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1024 tokens."""
    return packing.pack_documents(docs, bpe.tokenizer_json())


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
