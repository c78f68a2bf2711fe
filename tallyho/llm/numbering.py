"""Gapless row numbers within large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: the row's position in its ``group``, from 0 and without gaps.

    A window over the group alone would sort a group that holds a third of all rows in
    one task. Rows are therefore cut by a hash of ``order`` into as many slices as the
    session has shuffle partitions; each slice is numbered by itself and starts where
    the slices before it end. ``order`` should tell rows apart; rows equal in it are
    numbered in any order. ``df`` is evaluated twice, so pass a stored one if it is costly.
    """
    slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Columns without nulls: the window and the join then share one shuffle of the rows.
    cut = df.withColumns({
        "__named": F.coalesce(F.col(group).cast("string"), F.lit("")), "__none": F.col(group).isNull(),
        "__slice": F.pmod(F.xxhash64(*order), F.lit(slices)),
    })
    cell = ["__named", "__none", "__slice"]
    before = Window.partitionBy("__named", "__none").orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        cut.groupBy(*cell).agg(F.count("*").alias("__rows"))
        .select(*cell, F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    )
    return (
        cut.withColumn("__row", F.row_number().over(Window.partitionBy(*cell).orderBy(*order)))
        .join(starts, cell).withColumn(name, F.col("__start") + F.col("__row") - 1)
        .drop(*cell, "__row", "__start")
    )
