"""Corpus operators: tokens, palindromes and word frequencies.

Every count is a grouped ``count`` that Spark runs as a partial (map-side)
aggregate, a shuffle on the word, and a final aggregate; a very common word
such as ``the`` therefore reaches the shuffle as one row per task, not one per
occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyho.functions.text import is_palindrome, tokens


def tokenize(df: DataFrame, text_col: str = "text", keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence: ``(*keep, pos, word)``, ``pos`` 1-based
    within the line. NULL, empty and all-separator lines give no rows."""
    return df.select(
        *keep, F.posexplode(tokens(F.col(text_col))).alias("pos", "word")
    ).withColumn("pos", (F.col("pos") + 1).cast("int"))


def words(df: DataFrame, text_col: str = "text", keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """``(*keep, word)``: token occurrences without positions."""
    return df.select(*keep, F.explode(tokens(F.col(text_col))).alias("word"))


def filter_palindromes(df: DataFrame, word_col: str = "word") -> DataFrame:
    """Keep rows whose word equals its reverse by code points."""
    return df.where(is_palindrome(F.col(word_col)))


def word_count(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, n)``: occurrences of each distinct token."""
    return words(df, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def palindrome_count(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, n)``: occurrences of each palindromic token. The palindrome test
    runs before the shuffle, so only palindromes are exchanged."""
    return (
        filter_palindromes(words(df, text_col))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def word_count_by_group(df: DataFrame, group_col: str, text_col: str = "text") -> DataFrame:
    """``(group_col, word, n)``: occurrences of each token within each group
    (for example a book). A group holding a large share of the lines still
    splits into many (group, word) keys, and partial aggregation shrinks each
    task's output before the shuffle."""
    return (
        words(df, text_col, keep=[group_col])
        .groupBy(group_col, "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def word_weights_by_group(df: DataFrame, group_col: str, text_col: str = "text") -> DataFrame:
    """``(group_col, word, n, groups, weight)``: how characteristic a token is of a
    group: its count there times the natural logarithm of all groups with tokens over
    the ``groups`` that use it. A token found in every group weighs 0.

    The lines are read and counted once. Both the groups of a word and the number of
    all groups are taken from these counts; they ask for ``n > 0`` and a word, which always
    hold, so that Spark sees the same plan needed each time and reuses the counts. A very
    common word has a row in every group, which the join may spread over tasks."""
    counts = word_count_by_group(df, group_col, text_col).where("word is not null")
    used = counts.groupBy("word").agg(F.count_if(F.col("n") > 0).alias("groups"))
    total = counts.where("n > 0").select(F.count_distinct(group_col)).scalar()
    return counts.join(used, "word").select(
        group_col, "word", "n", "groups", (F.col("n") * F.ln(total / F.col("groups"))).alias("weight")
    )


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """``(rank, word, n)``: the ``k`` most frequent words of a ``(word, n)``
    table, by count descending then word bytes ascending. Spark keeps a k-row
    heap per task (``TakeOrderedAndProject``); only those k-row heaps meet in
    one task, so the single-partition rank below sees at most k rows."""
    order = [F.col("n").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "word",
        "n",
    )


def corpus_token_stats(df: DataFrame, text_col: str = "text") -> DataFrame:
    """One row: ``lines`` (including NULL ones), ``tokens``, ``distinct_words``,
    ``palindromes`` and ``distinct_palindromes``.

    One pass: each line contributes one marker row (so lines without tokens are
    counted), words are aggregated per word, then a global aggregate runs over
    the per-word rows with partial aggregation in each task."""
    per_token = df.select(
        F.posexplode_outer(tokens(F.col(text_col))).alias("pos", "word")
    )
    per_word = per_token.groupBy("word").agg(
        F.count("word").alias("n"),
        F.count_if(F.coalesce(F.col("pos"), F.lit(0)) == 0).alias("line_marks"),
    )
    pal = is_palindrome(F.col("word"))
    return per_word.agg(
        F.coalesce(F.sum("line_marks"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("tokens"),
        F.count("word").cast("bigint").alias("distinct_words"),
        F.coalesce(F.sum(F.when(pal, F.col("n"))), F.lit(0)).cast("bigint").alias("palindromes"),
        F.count_if(pal).cast("bigint").alias("distinct_palindromes"),
    )


def approx_distinct_words(df: DataFrame, text_col: str = "text", sketch_bits: int = 14) -> DataFrame:
    """One row: ``distinct_words``, estimated by a HyperLogLog sketch of
    2^``sketch_bits`` registers (standard error 0.8% at 14 bits; small corpora come
    out exact). Each task builds a sketch of fixed size; no word is shuffled."""
    sketch = F.hll_sketch_agg("word", sketch_bits)
    return words(df, text_col).agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("distinct_words")
    )


def heavy_hitters(
    df: DataFrame, text_col: str = "text", min_fraction: float = 0.005
) -> DataFrame:
    """``(word, est_n)``: every token whose count is at least ``min_fraction`` of
    all tokens, with its count.

    Counts come from the partially aggregated word count, so they are exact (an
    estimate with zero error); the total is a scalar subquery over the same
    aggregate, which Spark plans once and reuses. No word list is collected."""
    counts = word_count(df, text_col)
    total = counts.select(F.sum("n")).scalar()
    return counts.where(F.col("n") >= F.lit(min_fraction) * total).select(
        "word", F.col("n").cast("double").alias("est_n")
    )
