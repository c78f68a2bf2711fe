"""Seats of a district in proportion to the parties' votes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def allocate_seats(votes: DataFrame, seats: int = 100, area_col: str = "district") -> DataFrame:
    """``(area, party_id, votes, seats)`` from one row of ``votes`` per area and party.

    A party's seats cost it votes / 1, votes / 2 and so on, and the ``seats`` highest of an
    area's quotients win; equal ones go to the party with more votes, then to the lower id. That
    is what filling one seat after another gives. Quotients are exact enough to tell
    unequal ones apart up to 2^52 / ``seats`` votes. NULL is an area of its own.
    """
    best = Window.partitionBy(area_col).orderBy(F.desc("quotient"), F.desc("votes"), "party_id")
    claims = votes.select(area_col, "party_id", "votes", F.explode(F.sequence(F.lit(1), F.lit(seats))).alias("nth"))
    return (
        claims.withColumn("quotient", F.col("votes") / F.col("nth"))
        .withColumn("turn", F.row_number().over(best))
        .groupBy(area_col, "party_id", "votes").agg(F.count_if(F.col("turn") <= seats).cast("int").alias("seats"))
    )


def district_votes(ballots: DataFrame, counties: DataFrame, parties: DataFrame) -> DataFrame:
    """``(district, party_id, votes)``: every ballot of a known county and party counts. The
    lookup tables meet counts of ballots, not the ballots themselves."""
    counts = ballots.groupBy("county_id", "party_id").agg(F.count("*").alias("n"))
    return (
        counts.join(parties, "party_id", "left_semi").join(counties.select("county_id", "district"), "county_id")
        .groupBy("district", "party_id").agg(F.sum("n").alias("votes"))
    )
