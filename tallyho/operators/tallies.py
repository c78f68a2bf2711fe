"""Single-election and whole-table ballot tallies.

A tally counts ballot rows, not voters: repeated rows and a voter's conflicting
second ballot each count. NULL county or party values form their own groups.
Every tally is a grouped count with map-side partial aggregation, so a county
holding a large share of all ballots reaches the shuffle as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BALLOT_ROW_COLUMNS = ("voter_id", "county_id", "party_id", "year", "cast_at", "received_at")


def _count(name: str):
    return F.count(F.lit(1)).alias(name)


def of_year(ballots: DataFrame, year: int | None) -> DataFrame:
    """Rows of one election year (the filter reaches the Parquet scan); all rows
    when ``year`` is None."""
    return ballots if year is None else ballots.where(F.col("year") == F.lit(year))


def party_totals(ballots: DataFrame, year: int | None = 2008) -> DataFrame:
    """``(party_id, votes)``: ballot rows per party in one election."""
    return of_year(ballots, year).groupBy("party_id").agg(_count("votes"))


def county_party_counts(ballots: DataFrame, year: int | None = 2006) -> DataFrame:
    """``(county_id, party_id, votes)``: ballot rows per county and party;
    cells without ballots are absent."""
    return of_year(ballots, year).groupBy("county_id", "party_id").agg(_count("votes"))


def county_party_year_counts(ballots: DataFrame) -> DataFrame:
    """``(county_id, party_id, year, votes)`` over all years."""
    return ballots.groupBy("county_id", "party_id", "year").agg(_count("votes"))


def voter_party_year_counts(ballots: DataFrame) -> DataFrame:
    """``(voter_id, party_id, year, ballots)``: a count above one is a repeated
    ballot; two rows for one voter and year are conflicting ballots."""
    return ballots.groupBy("voter_id", "party_id", "year").agg(_count("ballots"))


def election_winner(ballots: DataFrame, year: int | None = 2008) -> DataFrame:
    """``(party_id, votes)`` of the party or parties with the most votes.

    Spoiled (NULL party) ballots never win. The maximum is a scalar subquery
    over the same aggregate (planned once and reused), so no step gathers all
    parties into one task."""
    totals = party_totals(ballots, year).where(F.col("party_id").isNotNull())
    top = totals.select(F.max("votes")).scalar()
    return totals.where(F.col("votes") == top)


def with_group_share(cells: DataFrame, group_cols: list[str]) -> DataFrame:
    """Add ``total`` (sum of ``votes`` over ``group_cols``), ``share`` and
    ``top`` (highest ``votes`` of a non-NULL party in the group).

    ``cells`` is an already aggregated table with one row per party in a group,
    so each window partition holds at most the number of parties."""
    w = Window.partitionBy(*group_cols)
    return (
        cells.withColumn("total", F.sum("votes").over(w))
        .withColumn("top", F.max(F.when(F.col("party_id").isNotNull(), F.col("votes"))).over(w))
        .withColumn("share", F.col("votes") / F.col("total"))
    )


def monolithic_counties(
    ballots: DataFrame, year: int | None = 2006, min_share: float = 0.0
) -> DataFrame:
    """``(county_id, party_id, votes, share)``: each county's leading party or
    parties and their share of all the county's ballots (spoiled ones included),
    keeping shares at or above ``min_share``. Rows with NULL county are left out."""
    cells = (
        of_year(ballots, year)
        .where(F.col("county_id").isNotNull())
        .groupBy("county_id", "party_id")
        .agg(_count("votes"))
    )
    return (
        with_group_share(cells, ["county_id"])
        .where(F.col("party_id").isNotNull() & (F.col("votes") == F.col("top"))
               & (F.col("share") >= F.lit(min_share)))
        .select("county_id", "party_id", "votes", "share")
    )


def party_totals_named(ballots: DataFrame, parties: DataFrame) -> DataFrame:
    """``(year, party_id, votes, code, name)``: totals per year and party with
    the party's labels as stored; NULL labels for NULL or unknown codes.

    The totals are aggregated before the join, so the join sees one row per
    (year, party) and the party table, both small."""
    totals = ballots.groupBy("year", "party_id").agg(_count("votes"))
    labels = parties.select("party_id", "code", "name")
    return totals.join(labels, "party_id", "left").select(
        "year", "party_id", "votes", "code", "name"
    )


def orphan_codes(ballots: DataFrame, counties: DataFrame, parties: DataFrame) -> DataFrame:
    """``(year, kind, code, ballots)``: county and party codes used on ballots
    but missing from the lookup tables, with how many ballot rows carry them.

    Ballots are scanned once and summed per (year, county, party). Each sum then
    counts for its county and for its party, and one anti-join against the codes of
    both lookup tables leaves the unknown ones."""
    used = (
        ballots.groupBy("year", "county_id", "party_id").agg(_count("cell"))
        .select("year", "cell", F.inline(F.array(
            F.struct(F.lit("county").alias("kind"), F.col("county_id").alias("code")),
            F.struct(F.lit("party").alias("kind"), F.col("party_id").alias("code")),
        )))
        .where(F.col("code").isNotNull())
        .groupBy("year", "kind", "code").agg(F.sum("cell").alias("ballots"))
    )
    known = counties.select(F.lit("county").alias("kind"), F.col("county_id").alias("code")).union(
        parties.select(F.lit("party"), "party_id")
    )
    return used.join(known, ["kind", "code"], "left_anti").select("year", "kind", "code", "ballots")


def ballot_dedup(ballots: DataFrame) -> DataFrame:
    """Every distinct ballot row once (all six columns compared, NULL equal to
    NULL). Runs as a partial distinct per task, then one shuffle."""
    return ballots.select(*BALLOT_ROW_COLUMNS).dropDuplicates()


def conflicting_voters(ballots: DataFrame) -> DataFrame:
    """``(voter_id, year, parties, ballots)``: voters naming two or more
    different parties in one election, with the sorted distinct parties and the
    voter's row count that year (spoiled and repeated rows included).

    One aggregate, combined in each task before its only shuffle."""
    return (
        ballots.groupBy("voter_id", "year")
        .agg(F.array_sort(F.collect_set("party_id")).alias("parties"), _count("ballots"))
        .where(F.size("parties") >= 2)
    )


def approx_distinct_voters_by_county(ballots: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """``(county_id, year, voters)``: distinct voters per county and year (NULL
    county as its own group), repeated and conflicting ballots counted once.

    Estimated by a HyperLogLog sketch of 2^``sketch_bits`` registers per group
    (standard error 0.8% at 14 bits; small groups come out exact). Tasks merge
    their sketches, so a county with many ballots shuffles no more than others."""
    return ballots.groupBy("county_id", "year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("voter_id", sketch_bits)).cast("double").alias("voters")
    )


def late_ballot_counts(ballots: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """``(year, county_id, ballots, late_ballots, late_share)``: per election and
    county (NULL county as its own group), how many ballots reached the tally
    more than ``late_after_hours`` after they were cast. One grouped aggregate
    with partial aggregation; the delay is computed per row in generated code."""
    delay_seconds = F.col("received_at").cast("double") - F.col("cast_at").cast("double")
    late = delay_seconds > F.lit(late_after_hours * 3600.0)
    return (
        ballots.groupBy("year", "county_id")
        .agg(_count("ballots"), F.count_if(late).alias("late_ballots"))
        .withColumn("late_share", F.col("late_ballots") / F.col("ballots"))
    )


def running_totals(ballots: DataFrame) -> DataFrame:
    """``(year, hour_start, party_id, votes_so_far, leading)``: how each party's total
    grew, for every whole UTC hour in which ballots of the year reached the tally and
    every party that has any in that year. ``leading`` marks the party or parties with
    the highest total so far. Spoiled ballots don't count.

    Ballots are summed per hour first. The totals run over these sums, whose number
    depends on the hours and parties, not on the ballots."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / 3600) * 3600)
    hourly = (
        ballots.where("party_id is not null")
        .groupBy("year", hour.alias("hour_start"), "party_id").agg(_count("votes"))
    )
    so_far = Window.partitionBy("year", "party_id").orderBy("hour_start")
    grid = (
        hourly.withColumn("parties", F.collect_set("party_id").over(Window.partitionBy("year")))
        .groupBy("year", "hour_start")
        .agg(F.first("parties").alias("parties"),
             F.map_from_entries(F.collect_list(F.struct("party_id", "votes"))).alias("votes"))
        .select("year", "hour_start", "votes", F.explode("parties").alias("party_id"))
    )
    totals = grid.select(
        "year", "hour_start", "party_id",
        F.sum(F.coalesce(F.col("votes")[F.col("party_id")], F.lit(0))).over(so_far).alias("votes_so_far"),
    )
    most = F.max("votes_so_far").over(Window.partitionBy("year", "hour_start"))
    return totals.withColumn("leading", F.col("votes_so_far") == most)
