"""Certified results: one vote per voter, doubtful voters set aside, sums per area."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def checked_voters(ballots: DataFrame, counties: DataFrame, parties: DataFrame) -> DataFrame:
    """``(voter_id, year, county_id, party_id, reason)``: one row per voter and year.

    A vote stands, with a NULL ``reason``, when the voter's ballots of the year name one
    county and one party, both listed in the lookup tables. Repeated ballots change nothing
    and NULL codes name nothing. Otherwise ``reason`` is the first that applies of ``no
    county``, ``several counties``, ``unknown county`` and the same three for the party; where
    there are several codes, the smallest is shown. One aggregate, combined in each task
    before its only shuffle.
    """
    named = ballots.groupBy("voter_id", "year").agg(
        F.min("county_id").alias("county_id"), F.max("county_id").alias("last_county"),
        F.min("party_id").alias("party_id"), F.max("party_id").alias("last_party"),
    )
    known = (
        named.join(counties.select("county_id", F.lit(True).alias("county_listed")).distinct(), "county_id", "left")
        .join(parties.select("party_id", F.lit(True).alias("party_listed")).distinct(), "party_id", "left")
    )
    reason = (
        F.when(F.col("county_id").isNull(), "no county")
        .when(F.col("county_id") != F.col("last_county"), "several counties")
        .when(F.col("county_listed").isNull(), "unknown county")
        .when(F.col("party_id").isNull(), "no party")
        .when(F.col("party_id") != F.col("last_party"), "several parties")
        .when(F.col("party_listed").isNull(), "unknown party")
    )
    return known.select("voter_id", "year", "county_id", "party_id", reason.alias("reason"))


def results_by_area(votes: DataFrame, counties: DataFrame) -> DataFrame:
    """``(year, level, district, county_id, party_id, votes, share)`` at three levels:
    ``county``, ``district`` and ``country``.

    ``votes`` has one row per voter and year. They are summed per county first; the three levels
    come from these sums in one aggregate. Counties without a district form one together.
    ``share`` is a party's part of all votes of the same year and area.
    """
    sums = votes.groupBy("year", "county_id", "party_id").agg(F.count(F.lit(1)).alias("votes"))
    area = ["year", "level", "district", "county_id"]
    level = F.when(F.grouping("district") == 1, "country").when(F.grouping("county_id") == 1, "district").otherwise("county")
    levels = [["year", "party_id"], ["year", "district", "party_id"], ["year", "district", "county_id", "party_id"]]
    return (
        sums.join(counties.select("county_id", "district"), "county_id")
        .groupingSets([[F.col(c) for c in columns] for columns in levels], "year", "district", "county_id", "party_id")
        .agg(level.alias("level"), F.sum("votes").alias("votes"))
        .withColumn("share", F.col("votes") / F.sum("votes").over(Window.partitionBy(*area)))
        .select(*area, "party_id", "votes", "share")
    )
