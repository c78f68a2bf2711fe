"""County-level shares and leading parties.

Each operator first aggregates ballots to one row per (county, year, party) with
map-side partial aggregation; the windows that follow see at most one row per
party in a county and year, however many ballots the county holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyho.operators.tallies import with_group_share


def _cells(ballots: DataFrame) -> DataFrame:
    return (
        ballots.where(F.col("county_id").isNotNull())
        .groupBy("county_id", "year", "party_id")
        .agg(F.count(F.lit(1)).alias("votes"))
    )


def party_share_by_county(ballots: DataFrame) -> DataFrame:
    """``(county_id, year, party_id, votes, share)``: each party's share of all
    ballots of its county and year (spoiled ones included, NULL party as its own
    row). Rows with NULL county are left out."""
    return with_group_share(_cells(ballots), ["county_id", "year"]).select(
        "county_id", "year", "party_id", "votes", "share"
    )


def county_leaders_by_year(ballots: DataFrame) -> DataFrame:
    """``(county_id, year, party_id, votes, share)`` of the non-NULL party or
    parties with the most ballots in each county and year; ties give several
    rows; a county and year with only spoiled ballots gives none."""
    return (
        with_group_share(_cells(ballots), ["county_id", "year"])
        .where(F.col("party_id").isNotNull() & (F.col("votes") == F.col("top")))
        .select("county_id", "year", "party_id", "votes", "share")
    )


def share_swing(ballots: DataFrame, before: int = 2006, after: int = 2008) -> DataFrame:
    """``(county_id, party_id, share_before, share_after, swing_points)`` for
    counties with ballots in both years: each party's share of the county's
    ballots per year (0 when absent that year) and the change in points."""
    is_before = F.col("year") == F.lit(before)
    is_after = F.col("year") == F.lit(after)
    cells = (
        ballots.where(F.col("county_id").isNotNull() & F.col("year").isin(before, after))
        .groupBy("county_id", "party_id")
        .agg(F.count_if(is_before).alias("vb"), F.count_if(is_after).alias("va"))
    )
    w = Window.partitionBy("county_id")
    with_totals = cells.withColumn("tb", F.sum("vb").over(w)).withColumn("ta", F.sum("va").over(w))
    share_b = F.col("vb") / F.col("tb")
    share_a = F.col("va") / F.col("ta")
    return (
        with_totals.where((F.col("tb") > 0) & (F.col("ta") > 0))
        .select("county_id", "party_id", share_b.alias("share_before"),
                share_a.alias("share_after"))
        .withColumn("swing_points", (F.col("share_after") - F.col("share_before")) * 100.0)
    )


def _leader_sets(ballots: DataFrame) -> DataFrame:
    """``(county_id, year, leaders)``: the sorted leading parties per county and year."""
    return (
        county_leaders_by_year(ballots)
        .groupBy("county_id", "year")
        .agg(F.array_sort(F.collect_list("party_id")).alias("leaders"))
    )


def flipped_counties(ballots: DataFrame, before: int = 2006, after: int = 2008) -> DataFrame:
    """``(county_id, leaders_before, leaders_after)`` for counties with leaders
    in both years whose leader sets differ."""
    sets = _leader_sets(ballots.where(F.col("year").isin(before, after)))
    paired = sets.groupBy("county_id").agg(
        F.first(F.when(F.col("year") == F.lit(before), F.col("leaders")), ignorenulls=True)
        .alias("leaders_before"),
        F.first(F.when(F.col("year") == F.lit(after), F.col("leaders")), ignorenulls=True)
        .alias("leaders_after"),
    )
    return paired.where(
        F.col("leaders_before").isNotNull() & F.col("leaders_after").isNotNull()
        & (F.col("leaders_before") != F.col("leaders_after"))
    )


def party_county_wins(ballots: DataFrame) -> DataFrame:
    """``(year, party_id, counties, tied_counties)``: counties each party leads
    per year, and how many of those it shares with another leader."""
    leaders = county_leaders_by_year(ballots)
    w = Window.partitionBy("county_id", "year")
    return (
        leaders.withColumn("_n", F.count(F.lit(1)).over(w))
        .groupBy("year", "party_id")
        .agg(F.count(F.lit(1)).alias("counties"),
             F.count_if(F.col("_n") > 1).alias("tied_counties"))
    )
