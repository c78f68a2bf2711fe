"""Checks of a count: ballots drawn for a recount by hand, and suspicious runs of ballots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keyed_ballots(ballots: DataFrame, year: int) -> DataFrame:
    """One election's different ballots ``(county_id, voter_id, party_id)`` with its ``year`` and their
    ``slice``: the first two digits of the digest that decides their turn in the draw.

    A slice of a county is in one partition. Once these rows are stored, they can be drawn from without being shuffled again.
    """
    return (
        ballots.where((F.col("year") == year) & F.col("county_id").isNotNull())
        .select("county_id", "voter_id", "party_id").distinct()
        .withColumn("year", F.lit(year)).withColumn("slice", F.substring(_digest(), 1, 2))
        .repartition("county_id", "slice")
    )


def _digest() -> Column:
    return F.sha2(F.concat(F.col("year").cast("string"), F.lit(":"), F.col("voter_id").cast("string")), 256)


def audit_draw(keyed: DataFrame, factor: int = 7) -> DataFrame:
    """``(county_id, draw_no, voter_id, party_id)``: the ballots of ``keyed_ballots`` to recheck.

    A county draws ``factor`` ballots divided by the winner's lead as a share of all ballots,
    rounded up, and all of them where that is more than there are or the lead is zero. Ballots without
    a party count for the total only. The order of the digests can't be steered, and anyone can repeat it.

    Each slice of digests is numbered by itself from where the slices before it end, so that a
    large county isn't sorted in one task. Slices after the last drawn ballot aren't sorted at all.
    """
    # One pass counts the ballots of each party and those of each slice.
    counts = keyed.groupingSets(
        [["county_id", "party_id"], ["county_id", "slice"]], "county_id", "party_id", "slice"
    ).agg(F.count("*").alias("n"), (F.grouping("slice") == 0).alias("of_slice"))
    county = Window.partitionBy("county_id")
    earlier = county.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    in_slice = F.when(F.col("of_slice"), F.col("n"))
    of_party = F.when(~F.col("of_slice") & F.col("party_id").isNotNull(), F.col("n"))
    lead = F.coalesce(F.get("strongest", F.lit(0)), F.lit(0)) - F.coalesce(F.get("strongest", F.lit(1)), F.lit(0))
    needed = F.expr(f"({factor} * total + lead - 1) div lead")
    starts = (
        counts.withColumns({
            "total": F.sum(in_slice).over(county), "start": F.coalesce(F.sum(in_slice).over(earlier), F.lit(0)),
            "strongest": F.sort_array(F.collect_list(of_party).over(county), asc=False),
        })
        .where("of_slice").withColumn("lead", lead)
        .withColumn("drawn", F.when(F.col("lead") == 0, F.col("total")).otherwise(F.least("total", needed)))
        .where("start < drawn").select("county_id", "slice", "start", "drawn")
    )
    turn = Window.partitionBy("county_id", "slice").orderBy("digest", "voter_id", F.asc_nulls_first("party_id"))
    # A merge would sort all ballots to find the few slices that are drawn from.
    return (
        keyed.join(starts.hint("shuffle_hash"), ["county_id", "slice"]).withColumn("digest", _digest())
        .withColumn("draw_no", F.col("start") + F.row_number().over(turn)).where("draw_no <= drawn")
        .select("county_id", "draw_no", "voter_id", "party_id")
    )


def ballot_streaks(ballots: DataFrame, slice_seconds: int = 60) -> DataFrame:
    """``(year, county_id, party_id, run_length, first_cast_at, last_cast_at)``: each party's
    longest unbroken run of ballots in a county's order of casting, the earliest of equally long ones.

    Repeated rows are one ballot. Ballots cast at the same time follow each other by voter, then
    party. One without a party ends a run.

    Runs are found within slices of ``slice_seconds``, so that a large county isn't sorted in one
    task. Only the first and last run of a slice can go on in another one, and these are joined up
    afterwards: at most two for each slice of time, however many ballots a county has.
    """
    place = ["year", "county_id"]
    order = ["cast_at", "voter_id", F.asc_nulls_first("party_id")]
    sliced = (
        ballots.where("county_id is not null").select(*place, "cast_at", "voter_id", "party_id").distinct()
        .withColumn("slice", F.floor(F.unix_micros("cast_at") / (slice_seconds * 1_000_000)))
    )
    cell = Window.partitionBy(*place, "slice")
    turn = cell.orderBy(*order)
    starts = (F.row_number().over(turn) == 1) | ~F.col("party_id").eqNullSafe(F.lag("party_id").over(turn))
    runs = (
        sliced.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(turn))
        .groupBy(*place, "slice", "run", "party_id").agg(
            F.count("*").alias("n"), F.min(F.struct("cast_at", "voter_id")).alias("first"), F.max("cast_at").alias("last"))
        .withColumn("border", (F.col("run") == 1) | (F.col("run") == F.max("run").over(cell)))
    )
    along = Window.partitionBy(*place).orderBy("slice", "run")
    goes_on = F.col("party_id").eqNullSafe(F.lag("party_id").over(along)) & (F.col("slice") != F.lag("slice").over(along))
    joined = (
        runs.where("border").withColumn("goes_on", F.coalesce(goes_on, F.lit(False)))
        .withColumn("whole", F.sum((~F.col("goes_on")).cast("int")).over(along))
        .groupBy(*place, "whole", "party_id").agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
    )
    columns = [*place, "party_id", "n", "first", "last"]
    longest = F.min(F.struct((-F.col("n")).alias("n"), "first", "last")).alias("best")
    return (
        runs.where("not border").select(columns).union(joined.select(columns)).where("party_id is not null")
        .groupBy(*place, "party_id").agg(longest)
        .select(*place, "party_id", (-F.col("best.n")).alias("run_length"),
                F.col("best.first.cast_at").alias("first_cast_at"), F.col("best.last").alias("last_cast_at"))
    )
