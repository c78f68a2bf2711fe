"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for each node of ``links``.

    ``links`` has two columns of numbers, in either direction, repeats allowed; nodes
    without a link to another node don't appear in the result. Alternates two steps until
    nothing changes: each node hands its larger neighbours to the smallest one it knows,
    then its smaller neighbours. The number of rounds grows with the logarithm of the
    longest path. Each round ends in a checkpoint, which cuts the lineage and survives
    lost executors; only a count and a checksum reach the driver.
    """
    one, two = links.columns
    edges = (
        links.select(F.greatest(one, two).alias("u"), F.least(one, two).alias("v"))
        .where("u <> v").distinct().checkpoint()
    )
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        state = now
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy(F.col("u").alias("w")).agg(F.least("w", F.min("v")).alias("m"))
        large = (
            both.where("v > u").join(least, F.col("u") == F.col("w"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        )
        lowest = large.groupBy(F.col("u").alias("w")).agg(F.min("v").alias("m"))
        edges = (
            large.join(lowest, F.col("u") == F.col("w"))
            .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                      F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v").where("u <> v").distinct().checkpoint()
        )
