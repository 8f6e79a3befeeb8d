"""Text operators: files, lines, tokens, word counts and offset counts.

All are lazy ``DataFrame -> DataFrame`` functions built from Spark
expressions.  Counting is a ``groupBy`` whose partial aggregate runs before
the shuffle (the map-side combine), so a word or directory that holds a large
share of the tokens is pre-summed in every task and never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymat.functions.offsets import prefix_offsets
from tallymat.functions.tokens import line_ends, split_lines, token_count, tokens


# Repeated ids are broadcast, with the place of a row, while there are at most this many (about 200 bytes each).
BROADCAST_REPEATED_IDS = 1_000_000


def distinct_files(files: DataFrame, id_col: str = "file_id") -> DataFrame:
    """One row per file: listing rows that repeat an id are copies of one file.

    De-duplicating on the id alone would shuffle and sort every body.  The row
    to keep of each repeated id is found first, from the id column and the
    rows' places in the table.  When those ids are few enough to broadcast
    (checked by counting them), one scan of the bodies drops all other copies.
    Otherwise, or when ``files`` isn't read from a table, all of it is
    de-duplicated by id.  Rows without an id stay.
    """
    has_id = F.col(id_col).isNotNull()
    by_id = files.where(has_id).dropDuplicates([id_col]).unionByName(files.where(~has_id))
    try:
        placed = files.withColumn("_place", F.struct("_metadata.file_path", "_metadata.row_index"))
    except AnalysisException:
        return by_id
    repeated = (
        placed.where(has_id)
        .groupBy(id_col)
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_kept"))
        .where("_n > 1")
        .drop("_n")
    )
    if repeated.count() > BROADCAST_REPEATED_IDS:
        return by_id
    placed = placed.join(F.broadcast(repeated), id_col, "left")
    return placed.where(F.col("_kept").isNull() | (F.col("_kept") == F.col("_place"))).select(*files.columns)


def tokenize(df: DataFrame, text_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per token: ``keep`` columns, ``tok_no`` (0-based) and ``word``."""
    return df.select(
        *keep, F.posexplode(tokens(text_col)).alias("tok_no", "word")
    ).withColumn("tok_no", F.col("tok_no").cast("long"))


def words(df: DataFrame, text_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per token occurrence, ``keep`` columns and ``word``; no positions."""
    return df.select(*keep, F.explode(tokens(text_col)).alias("word"))


def word_count(df: DataFrame, text_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact 64-bit count per distinct token (per ``by`` group): ``by..., word, cnt``."""
    return words(df, text_col, by).groupBy(*by, "word").agg(F.count(F.lit(1)).alias("cnt"))


def file_lines(
    files: DataFrame, id_col: str, text_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Lines of every text with their byte offsets.

    Returns ``id, keep..., line_no, byte_offset, line``.  The offset of a line is
    the number of UTF-8 bytes before it in its text: the byte lengths of the
    earlier lines plus their line ends.  Offsets are computed inside the row
    of each text, so no line is shuffled.
    """
    lines = split_lines(text_col)
    widths = F.zip_with(
        lines,
        line_ends(text_col),
        lambda ln, end: F.octet_length(ln) + F.coalesce(F.octet_length(end), F.lit(0)),
    )
    per_text = files.select(id_col, *keep, lines.alias("_lines"), widths.alias("_w"))
    per_text = per_text.select(
        id_col, *keep, "_lines", prefix_offsets(F.col("_w")).alias("_offs")
    )
    return per_text.select(
        id_col,
        *keep,
        F.posexplode(F.arrays_zip(F.col("_lines").alias("l"), F.col("_offs").alias("o"))).alias(
            "line_no", "z"
        ),
    ).select(
        id_col,
        *keep,
        F.col("line_no").cast("long").alias("line_no"),
        F.col("z.o").alias("byte_offset"),
        F.col("z.l").alias("line"),
    )


def line_token_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``n_tokens``: the token count of each line."""
    return lines.withColumn("n_tokens", token_count(line_col))


def tokens_by_offset(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum of tokens of all lines starting at the same byte offset (per ``by``).

    Lines without tokens contribute nothing, so an offset whose lines hold no
    token has no row.  Input needs ``byte_offset`` and ``n_tokens``.
    """
    return (
        lines.where(F.col("n_tokens") > 0)
        .groupBy(*by, "byte_offset")
        .agg(F.sum("n_tokens").cast("long").alias("n_tokens"))
    )


def count_shard(cnt_col: str = "cnt", shards: int = 3):
    """Output file of a count under a hash partitioner keyed by a 64-bit count.

    The hash of a 64-bit key is the low 32 bits of ``x XOR (x >>> 32)`` read as a
    signed int; the file is ``(hash AND 0x7fffffff) mod shards``.  For counts
    from 0 to 2^31 - 1 this is ``cnt mod shards``.
    """
    x = F.col(cnt_col)
    folded = x.bitwiseXOR(F.shiftrightunsigned(x, 32))
    # Masking with 0x7fffffff keeps the low 31 bits: the signed int with its sign cleared.
    return (folded.bitwiseAND(F.lit(0x7FFFFFFF)) % shards).cast("int")


def sort_by_word(counts: DataFrame) -> DataFrame:
    """``word, cnt, pos`` in ascending UTF-8 byte order of word."""
    from tallymat.operators.ordering import with_position

    return with_position(counts, [F.col("word")]).select("word", "cnt", "pos")


def histogram_by_word(counts: DataFrame) -> DataFrame:
    """``cnt, word, pos``: count first, still ordered by word."""
    return sort_by_word(counts).select("cnt", "word", "pos")


def histogram_by_frequency(counts: DataFrame) -> DataFrame:
    """``cnt, word, pos``: most frequent first, ties by word."""
    from tallymat.operators.ordering import with_position

    return with_position(counts, [F.col("cnt").desc(), F.col("word")]).select("cnt", "word", "pos")


def histogram_sharded(counts: DataFrame, shards: int = 3) -> DataFrame:
    """``shard, cnt, word, pos``: shard = count mod ``shards``, descending within each shard."""
    from tallymat.operators.ordering import with_position

    sharded = counts.withColumn("shard", (F.col("cnt") % shards).cast("int"))
    return with_position(sharded, [F.col("cnt").desc(), F.col("word")], ["shard"]).select("shard", "cnt", "word", "pos")


def sort_by_offset(offset_counts: DataFrame, as_text: bool = True) -> DataFrame:
    """``byte_offset, n_tokens, pos``: offsets ordered as decimal text ('0' < '12' < '6') or as numbers."""
    from tallymat.operators.ordering import order_key_text, with_position

    key = order_key_text("byte_offset") if as_text else F.col("byte_offset")
    return with_position(offset_counts, [key]).select("byte_offset", "n_tokens", "pos")


def count_tokens(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``n_tokens``: the number of tokens of ``text_col`` (0 for null); the tokens are not kept."""
    return df.withColumn("n_tokens", token_count(text_col))


def lines_with_offsets(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, line_no, byte_offset, line`` for every line of every text of a table."""
    return file_lines(df, id_col, text_col)
