"""Words and word pairs that are more frequent somewhere than chance explains, and texts alike in their words.

Frequencies are compared by the log-likelihood ratio: twice the sum of ``observed * ln(observed /
expected)``.  It stays reliable for rare words, where other tests overrate single occurrences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymat.functions.tokens import tokens

# The ratio that chance reaches once in a thousand cases.
SIGNIFICANT = 10.83
# Holders of one word that a task pairs with all others.
HOLDERS_IN_TASK = 2_000


def likelihood_ratio(*observed_expected: tuple[Column, Column]) -> Column:
    """Twice the sum of ``o * ln(o / e)``; terms with nothing observed are 0."""
    return 2 * sum(F.when(o > 0, o * F.ln(o / e)).otherwise(0.0) for o, e in observed_expected)


def more_frequent(counts: DataFrame) -> DataFrame:
    """Rows of ``counts`` that are significantly more frequent here than elsewhere, with ``expected`` and ``score``.

    ``a`` and ``b`` count the word here and elsewhere, ``n`` and ``r`` all words here and elsewhere.
    """
    a, b, n, r = (F.col(c).cast("double") for c in "abnr")
    here, elsewhere = n * (a + b) / (n + r), r * (a + b) / (n + r)
    scored = counts.withColumns({"expected": here, "score": likelihood_ratio((a, here), (b, elsewhere))})
    return scored.where((F.col("a") > F.col("expected")) & (F.col("score") >= SIGNIFICANT))


def distinctive_words(counts: DataFrame, group: str) -> DataFrame:
    """Words that a group uses more than all others: ``group, word, cnt, expected, score`` from ``group, word, cnt``."""
    in_group = counts.groupBy(group).agg(F.sum("cnt").alias("n"))
    everywhere = counts.groupBy("word").agg(F.sum("cnt").alias("all_of_word"))
    total = counts.agg(F.sum("cnt")).scalar()
    rows = counts.join(everywhere, "word").join(in_group, group).withColumns(
        {"a": F.col("cnt"), "b": F.col("all_of_word") - F.col("cnt"), "r": total - F.col("n")}
    )
    return more_frequent(rows).select(group, "word", "cnt", "expected", "score")


def word_pairs(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``word, next_word, cnt``: how often a word directly follows another on a line."""
    found = tokens(line_col)
    pairs = F.arrays_zip(F.slice(found, 1, F.size(found) - 1).alias("x"), F.slice(found, 2, F.size(found)).alias("y"))
    pairs = lines.where(F.size(found) > 1).select(F.explode(pairs).alias("p"))
    return pairs.groupBy(F.col("p.x").alias("word"), F.col("p.y").alias("next_word")).agg(F.count(F.lit(1)).alias("cnt"))


def collocations(pairs: DataFrame, least: int = 2) -> DataFrame:
    """Pairs of ``word_pairs`` that occur ``least`` times or more and significantly more often than by chance.

    Adds ``expected``, the count if words followed each other at random, and ``score``.
    """
    starting = pairs.groupBy("word").agg(F.sum("cnt").cast("double").alias("f"))
    ending = pairs.groupBy("next_word").agg(F.sum("cnt").cast("double").alias("s"))
    total = pairs.agg(F.sum("cnt")).scalar().cast("double")
    rows = pairs.where(F.col("cnt") >= least).join(starting, "word").join(ending, "next_word").withColumn("n", total)
    a, f, s, n = (F.col(c) for c in ("cnt", "f", "s", "n"))
    score = likelihood_ratio(
        (a, f * s / n), (f - a, f * (n - s) / n), (s - a, (n - f) * s / n), (n - f - s + a, (n - f) * (n - s) / n)
    )
    return (
        rows.withColumns({"expected": f * s / n, "score": score})
        .where((a > F.col("expected")) & (F.col("score") >= SIGNIFICANT))
        .select("word", "next_word", "cnt", "expected", "score")
    )


def similarity(counts: DataFrame, group: str) -> DataFrame:
    """Cosine similarity of all pairs of groups that share a word, from ``group, word, cnt``.

    This multiplies the table of counts by its own transpose, one half of it.  Each
    task adds up its products for a pair of groups before the shuffle.  A word that many groups
    hold is dealt to several tasks, so that no task pairs more than ``HOLDERS_IN_TASK`` of
    them with all others.  Returns ``a, b, n_shared, dot, cosine`` with ``a < b``.
    """
    holders = counts.groupBy("word").agg(F.ceil(F.count(F.lit(1)) / HOLDERS_IN_TASK).cast("int").alias("parts"), F.count(F.lit(1)).alias("held"))
    cells = counts.join(holders.where("held > 1"), "word").select("word", F.col(group).alias("g"), F.col("cnt").cast("double").alias("c"), "parts")
    left = cells.select("word", F.pmod(F.xxhash64("g"), "parts").cast("int").alias("part"), F.col("g").alias("a"), F.col("c").alias("c_a"))
    right = cells.select("word", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("g").alias("b"), F.col("c").alias("c_b"))
    pairs = (
        left.join(right, ["word", "part"]).where("a < b")
        .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_shared"), F.sum(F.col("c_a") * F.col("c_b")).alias("dot"))
    )
    squares = counts.groupBy(group).agg(F.sum(F.col("cnt").cast("double") * F.col("cnt")).alias("square"))
    square = lambda side: squares.toDF(side, f"square_{side}")
    # One root of the product: the root of a square is exact, so equal groups get exactly 1.
    cosine = F.col("dot") / F.sqrt(F.col("square_a") * F.col("square_b"))
    return pairs.join(square("a"), "a").join(square("b"), "b").select("a", "b", "n_shared", "dot", cosine.alias("cosine"))
