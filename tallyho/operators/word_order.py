"""Which words follow each other in a text, and where each word stands.

Texts come as lines. The lines of one group, such as a book, form one sequence of words in
the order of their ids, and line breaks don't interrupt it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.functions.text import tokens
from tallyho.operators.text import tokenize

#: Bits by which line ids are cut into slices, and these into slices of slices. Ids are unique,
#: so no slice holds more than 2^20 lines and no slice of slices more than 2^22 slices.
SLICE_BITS = (20, 42)
#: Bits by which positions in a line are cut into stretches, whose lists are collected one by one:
#: a very long line may repeat a word any number of times.
STRETCH_BITS = 10


def pairs_across_lines(
    lines: DataFrame, group_col: str, line_col: str, slice_bits: tuple[int, ...] = SLICE_BITS
) -> DataFrame:
    """``(word, next_word)`` for each line of ``lines`` that another one follows in its group:
    the line's ``last`` word and the next line's ``first``.

    A group's lines are not sorted in one task. Each slice of their ids is, and hands on only
    its first and last word, which are put together in the same way, slice by slice.
    """
    ends = lines.select(F.col(group_col).alias("of"), F.col(line_col).alias("at"), "first", "last")
    found = []
    for bits in (*slice_bits, None):
        part = ["of"] if bits is None else ["of", F.shiftright("at", bits)]
        in_order = Window.partitionBy(*part).orderBy("at")
        ends = ends.select("*", F.lead("first").over(in_order).alias("next"), F.lag("last").over(in_order).alias("before"))
        found.append(ends.where("next is not null").select(F.col("last").alias("word"), F.col("next").alias("next_word")))
        # What is left of a slice: its first row and its last one, which may be the same.
        ends = (
            ends.where("next is null or before is null").groupBy(*part)
            .agg(F.min("at").alias("at"), F.min_by("first", "at").alias("first"), F.max_by("last", "at").alias("last"))
            .select("of", "at", "first", "last")
        )
    return reduce(DataFrame.union, found)


def word_pair_counts(
    df: DataFrame, group_col: str, line_col: str, text_col: str = "text",
    slice_bits: tuple[int, ...] = SLICE_BITS,
) -> DataFrame:
    """``(word, next_word, n)``: how often a word is directly followed by another one.

    ``line_col`` holds whole numbers, unique within a group, that give the order of its lines.
    NULL and blank lines neither add pairs nor interrupt the sequence. Pairs within a line are
    counted where the line is read; only the two outer words of each line are shuffled with
    their place.
    """
    words = df.select(group_col, line_col, tokens(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    following = F.slice("words", 2, F.size("words"))
    inside = (
        words.where(F.size("words") > 1)
        .select(F.explode(F.arrays_zip(F.slice("words", 1, F.size("words") - 1).alias("word"),
                                       following.alias("next_word"))).alias("pair"))
        .select("pair.word", "pair.next_word")
    )
    ends = words.select(group_col, line_col, F.get("words", F.lit(0)).alias("first"), F.element_at("words", -1).alias("last"))
    across = pairs_across_lines(ends, group_col, line_col, slice_bits)
    return inside.union(across).groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("n"))


def word_index(df: DataFrame, line_col: str, keep: list[str] | tuple[str, ...] = (), text_col: str = "text",
               buckets: int = 64) -> DataFrame:
    """``(bucket, word, line_col, *keep, positions)``: the places of a word in each line that
    holds it, counting the line's words from 1.

    The rows are clustered for storage: by ``bucket``, a hash of the word that ``bucket_of``
    gives, then by word and line. A very common word spans several tasks, as its lines are
    cut into ranges too. ``line_col`` names a line, and the columns ``keep`` belong to it.

    Each task sorts its places once, in the order they are stored in, and collects each list
    from neighbours. Grouping by hash would keep and sort them several times over.
    """
    places = tokenize(df, text_col, keep=[line_col, *keep]).withColumn("bucket", bucket_of(F.col("word"), buckets))
    order = ["bucket", "word", line_col]
    dealt = places.repartitionByRange(*order).withColumn("stretch", F.shiftright("pos", STRETCH_BITS))
    stretches = _collected(dealt, [*order, *keep, "stretch"], "pos", by="pos")
    lists = _collected(stretches, [*order, *keep], "pos", by="stretch")
    return lists.select(*order, *keep, F.flatten("pos").alias("positions")).sortWithinPartitions(*order)


def _collected(rows: DataFrame, key: list[str], col: str, by: str) -> DataFrame:
    """One row for each ``key``, with all its values of ``col`` as a list in the order of ``by``.
    Every row of a key carries the whole list until one is left, so a key should have few rows."""
    in_order = Window.partitionBy(*key).orderBy(by)
    all_rows = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return rows.withColumns({
        "nth": F.row_number().over(in_order), col: F.collect_list(col).over(all_rows),
    }).where("nth = 1").drop("nth")


def bucket_of(word: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int")
