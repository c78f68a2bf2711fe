"""Two-election operators: stacking snapshots, aligning counts, swings, and
voters who changed party or county.

Pairing design: instead of reducing each year separately and joining, every
per-voter question is one ``groupBy('voter_id')`` over the rows of both years
with year-filtered ``min``/``max`` aggregates. A voter's choice in a year is
defined when the minimum and maximum non-NULL party that year agree (exactly one
distinct party). That is one shuffle, keyed by voter, with partial aggregation
absorbing repeated ballots, and the result never depends on arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _count(name: str):
    return F.count(F.lit(1)).alias(name)


def union_snapshots(snapshots: dict[int, DataFrame]) -> DataFrame:
    """``(voter_id, county_id, party_id, year)``: the ballot sets of several
    elections stacked (bag union), each row tagged with its set's year."""
    frames = [
        df.select("voter_id", "county_id", "party_id").withColumn("year", F.lit(int(year)))
        for year, df in snapshots.items()
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def of_years(ballots: DataFrame, before: int, after: int) -> DataFrame:
    """Rows of the two compared years; the filter reaches the Parquet scan."""
    return ballots.where(F.col("year").isin(before, after))


def pair_period_counts(
    ballots: DataFrame, before: int = 2006, after: int = 2008,
    group_cols: tuple[str, ...] = ("county_id", "party_id"),
) -> DataFrame:
    """``(*group_cols, votes_before, votes_after)``: each cell's ballot count in
    both years, 0 where a year has none.

    A zero-filled full outer join done as one conditional aggregate: one shuffle
    with partial aggregation instead of two aggregates and a join."""
    is_before = F.col("year") == F.lit(before)
    is_after = F.col("year") == F.lit(after)
    return of_years(ballots, before, after).groupBy(*group_cols).agg(
        F.count_if(is_before).alias("votes_before"),
        F.count_if(is_after).alias("votes_after"),
    )


def pair_period_sums(
    counts: DataFrame, before: int = 2006, after: int = 2008, value_col: str = "votes",
    group_cols: tuple[str, ...] = ("county_id", "party_id"),
) -> DataFrame:
    """Like :func:`pair_period_counts`, but over an already aggregated
    ``(*group_cols, year, value_col)`` table, such as a saved per-year tally."""
    def total(y: int):
        return F.coalesce(F.sum(F.when(F.col("year") == F.lit(y), F.col(value_col))), F.lit(0))

    return of_years(counts, before, after).groupBy(*group_cols).agg(
        total(before).cast("bigint").alias("votes_before"),
        total(after).cast("bigint").alias("votes_after"),
    )


def with_swing(counts: DataFrame) -> DataFrame:
    """Add ``swing_pct`` to a ``(..., votes_before, votes_after)`` table."""
    return counts.withColumn(
        "swing_pct", swing_percent(F.col("votes_before"), F.col("votes_after"))
    )


def swing_percent(votes_before: Column, votes_after: Column) -> Column:
    """Percentage change of a count: the difference divided by the earlier count
    as a double, times 100, truncated toward zero (22 -> 25 gives 13, 16 -> 15
    gives -6, 50 -> 79 gives 57). NULL when the earlier count is 0."""
    ratio = (votes_after - votes_before).cast("double") / votes_before.cast("double")
    return F.when(votes_before > 0, (ratio * 100.0).cast("bigint"))


def vote_swing(ballots: DataFrame, before: int = 2006, after: int = 2008) -> DataFrame:
    """``(county_id, party_id, votes_before, votes_after, swing_pct)`` for every
    cell present in either year."""
    return with_swing(pair_period_counts(ballots, before, after))


def flag_swings(
    ballots: DataFrame, before: int = 2006, after: int = 2008, threshold_pct: int = 50
) -> DataFrame:
    """Cells of :func:`vote_swing` whose count grew by strictly more than
    ``threshold_pct`` percent; NULL swings are never flagged."""
    return vote_swing(ballots, before, after).where(F.col("swing_pct") > F.lit(threshold_pct))


def swing_outliers(
    ballots: DataFrame, before: int = 2006, after: int = 2008, k: float = 3.0
) -> DataFrame:
    """``(county_id, party_id, swing_pct, party_median, deviation, mad)``: cells
    whose swing is far from the same party's swing elsewhere.

    For each party, ``party_median`` is the median swing over all counties with
    a defined swing and ``mad`` the median absolute deviation from it; a cell is
    reported when ``|swing_pct - party_median| > k * mad`` (and ``mad > 0``). A
    robust screen that adapts to a statewide trend, where :func:`flag_swings`
    uses a fixed threshold. The medians are exact and run as window aggregates
    over the aggregated cells, at most one row per county and party."""
    swings = vote_swing(ballots, before, after).where(F.col("swing_pct").isNotNull())
    by_party = Window.partitionBy("party_id")
    centred = swings.withColumn(
        "party_median", F.median(F.col("swing_pct").cast("double")).over(by_party)
    ).withColumn("deviation", F.abs(F.col("swing_pct") - F.col("party_median")))
    spread = centred.withColumn("mad", F.median("deviation").over(by_party))
    return spread.where(
        (F.col("mad") > 0) & (F.col("deviation") > F.lit(k) * F.col("mad"))
    ).select("county_id", "party_id", "swing_pct", "party_median", "deviation", "mad")


def voter_sides(
    ballots: DataFrame, before: int = 2006, after: int = 2008, value_col: str = "party_id",
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per voter seen in either year: ``(voter_id, before_value,
    after_value, *extra)``, where a side's value is the single distinct
    non-NULL ``value_col`` of that year's rows, NULL when there is none or more
    than one."""
    v = F.col(value_col)
    year = F.col("year")

    def side(y: int, name: str) -> list[Column]:
        chosen = F.when((year == F.lit(y)) & v.isNotNull(), v)
        return [F.min(chosen).alias(f"_{name}_lo"), F.max(chosen).alias(f"_{name}_hi")]

    aggs = side(before, "b") + side(after, "a")
    extra = extra or {}
    aggs += [expr.alias(name) for name, expr in extra.items()]
    grouped = of_years(ballots, before, after).groupBy("voter_id").agg(*aggs)
    return grouped.select(
        "voter_id",
        F.when(F.col("_b_lo") == F.col("_b_hi"), F.col("_b_lo")).alias("before_value"),
        F.when(F.col("_a_lo") == F.col("_a_hi"), F.col("_a_lo")).alias("after_value"),
        *extra.keys(),
    )


def pair_voter_choices(ballots: DataFrame, before: int = 2006, after: int = 2008) -> DataFrame:
    """``(voter_id, from_party, to_party)`` for voters with a defined choice in
    both years (exactly one distinct non-NULL party each year); stayers included."""
    return (
        voter_sides(ballots, before, after)
        .where(F.col("before_value").isNotNull() & F.col("after_value").isNotNull())
        .select("voter_id", F.col("before_value").alias("from_party"),
                F.col("after_value").alias("to_party"))
    )


def party_switchers(ballots: DataFrame, before: int = 2006, after: int = 2008) -> DataFrame:
    """Paired voters whose two choices differ as numbers."""
    return pair_voter_choices(ballots, before, after).where(
        F.col("from_party") != F.col("to_party")
    )


def transition_counts(ballots: DataFrame, before: int = 2006, after: int = 2008) -> DataFrame:
    """``(from_party, to_party, voters)``: switchers per ordered party pair (the
    transition matrix without its diagonal)."""
    return (
        party_switchers(ballots, before, after)
        .groupBy("from_party", "to_party")
        .agg(_count("voters"))
    )


def full_transition_matrix(ballots: DataFrame, before: int = 2006, after: int = 2008) -> DataFrame:
    """``(from_party, to_party, voters)`` over all paired voters, stayers on the
    diagonal included."""
    return (
        pair_voter_choices(ballots, before, after)
        .groupBy("from_party", "to_party")
        .agg(_count("voters"))
    )


def transition_shares(ballots: DataFrame, before: int = 2006, after: int = 2008) -> DataFrame:
    """``(from_party, to_party, voters, share)``: the full transition matrix with
    each row normalized, ``share`` being the fraction of the earlier party's
    paired voters who chose ``to_party`` later (stayers on the diagonal). The
    window runs over the aggregated matrix, at most one row per party pair."""
    matrix = full_transition_matrix(ballots, before, after)
    total = F.sum("voters").over(Window.partitionBy("from_party"))
    return matrix.withColumn("share", F.col("voters") / total)


def switcher_total(ballots: DataFrame, before: int = 2006, after: int = 2008) -> DataFrame:
    """Exactly one row ``(voters)``: the number of switchers (0 when none)."""
    return party_switchers(ballots, before, after).agg(_count("voters"))


def net_party_flow(ballots: DataFrame, before: int = 2006, after: int = 2008) -> DataFrame:
    """``(party_id, gained, lost, net)`` for every party some switcher left or
    joined. Built from the transition matrix (at most one row per party pair),
    each pair crediting its destination and debiting its origin."""
    pairs = transition_counts(ballots, before, after)
    moves = pairs.select(
        F.inline(F.array(
            F.struct(F.col("to_party").alias("party_id"), F.col("voters").alias("gained"),
                     F.lit(0).cast("bigint").alias("lost")),
            F.struct(F.col("from_party").alias("party_id"), F.lit(0).cast("bigint").alias("gained"),
                     F.col("voters").alias("lost")),
        ))
    )
    return (
        moves.groupBy("party_id")
        .agg(F.sum("gained").alias("gained"), F.sum("lost").alias("lost"))
        .withColumn("net", F.col("gained") - F.col("lost"))
    )


def unpaired_voters(ballots: DataFrame, before: int = 2006, after: int = 2008) -> DataFrame:
    """``(voter_id, year, ballots)``: voters with rows in exactly one of the two
    years (any party, NULL included) and their number of rows that year."""
    n_before = F.count_if(F.col("year") == F.lit(before)).alias("_nb")
    n_after = F.count_if(F.col("year") == F.lit(after)).alias("_na")
    per_voter = of_years(ballots, before, after).groupBy("voter_id").agg(n_before, n_after)
    return per_voter.where((F.col("_nb") == 0) | (F.col("_na") == 0)).select(
        "voter_id",
        F.when(F.col("_nb") > 0, F.lit(before)).otherwise(F.lit(after)).cast("int").alias("year"),
        F.greatest("_nb", "_na").alias("ballots"),
    )


def county_transition_counts(ballots: DataFrame, before: int = 2006, after: int = 2008) -> DataFrame:
    """``(county_id, from_party, to_party, voters)``: switchers per county of the
    earlier election. A switcher's county is the single distinct non-NULL county
    of their earlier-year rows, else NULL. Same single voter-keyed shuffle as the
    other pairings, with the county computed in the same aggregate."""
    in_before = (F.col("year") == F.lit(before)) & F.col("county_id").isNotNull()
    county_b = F.when(in_before, F.col("county_id"))
    sides = voter_sides(
        ballots, before, after,
        extra={"_cb_lo": F.min(county_b), "_cb_hi": F.max(county_b)},
    )
    return (
        sides.where(F.col("before_value").isNotNull() & F.col("after_value").isNotNull()
                    & (F.col("before_value") != F.col("after_value")))
        .select(
            F.when(F.col("_cb_lo") == F.col("_cb_hi"), F.col("_cb_lo")).alias("county_id"),
            F.col("before_value").alias("from_party"),
            F.col("after_value").alias("to_party"),
        )
        .groupBy("county_id", "from_party", "to_party")
        .agg(_count("voters"))
    )


def county_movers(ballots: DataFrame, before: int = 2006, after: int = 2008) -> DataFrame:
    """``(voter_id, county_before, county_after)``: voters whose single distinct
    non-NULL county differs between the two years."""
    return (
        voter_sides(ballots, before, after, value_col="county_id")
        .where(F.col("before_value").isNotNull() & F.col("after_value").isNotNull()
               & (F.col("before_value") != F.col("after_value")))
        .select("voter_id", F.col("before_value").alias("county_before"),
                F.col("after_value").alias("county_after"))
    )


def county_turnout_change(ballots: DataFrame, before: int = 2006, after: int = 2008) -> DataFrame:
    """``(county_id, ballots_before, ballots_after, change)``: ballot rows per
    county in each year (0 when none) and their difference."""
    counts = pair_period_counts(ballots, before, after, group_cols=("county_id",))
    return counts.select(
        "county_id",
        F.col("votes_before").alias("ballots_before"),
        F.col("votes_after").alias("ballots_after"),
        (F.col("votes_after") - F.col("votes_before")).alias("change"),
    )
