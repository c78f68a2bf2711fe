"""Likely misspellings: rare words one letter away from a frequent one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Words of at least four letters, none of them upper-case or title-case.
PLAIN_WORD = r"\A[\p{Ll}\p{Lm}\p{Lo}]{4,}\z"


def spelling_suggestions(counts: DataFrame, factor: int = 10) -> DataFrame:
    """``(word, n, suggestion, suggestion_n)`` for each plain word of ``counts`` (``word``, ``n``)
    that becomes one at least ``factor`` times as frequent when one letter is added, left out or
    replaced. The most frequent such word is suggested, if tied the first in code point order.

    Words meet where they are equal but for one letter, never in pairs of all words. Those that differ
    in the letter at one place share the rest and that place, and the best of them is the suggestion
    for all others. A word with a letter left out meets the word that is spelled like that. A word of k
    letters has 2k + 1 keys, and a key is shared by no more words than there are letters for each place.
    """
    words = counts.where(F.col("word").rlike(PLAIN_WORD)).select("word", "n")
    shorter = F.expr("""transform(sequence(1, char_length(word)), i ->
        struct(i as place, concat(substring(word, 1, i - 1), substring(word, i + 1)) as rest))""")
    rests = words.select("word", "n", F.explode(shorter).alias("left")).select("word", "n", "left.place", "left.rest")
    # The most frequent first, then in code point order.
    rank = F.struct((-F.col("n")).alias("less"), "word")

    replaced = rests.select("word", "n", F.min(rank).over(Window.partitionBy("rest", "place")).alias("best"))
    added = rests.select("word", "n", "rest", F.lit(True).alias("longer")).union(
        words.select("word", "n", F.col("word").alias("rest"), F.lit(False)))
    alike = Window.partitionBy("rest")
    added = added.select("word", "n", F.when(F.col("longer"), F.min(F.when(~F.col("longer"), rank)).over(alike)).otherwise(
        F.min(F.when(F.col("longer"), rank)).over(alike)).alias("best"))
    return (
        replaced.union(added).where(-F.col("best.less") >= factor * F.col("n"))
        .groupBy("word", "n").agg(F.min("best").alias("best"))
        .select("word", "n", F.col("best.word").alias("suggestion"), (-F.col("best.less")).alias("suggestion_n"))
    )
