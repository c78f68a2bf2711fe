"""Ballot tallies and two-election pairing on a hand-built fixture."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyho.operators import leaders, snapshots, tallies

# Made-up voters for the test: (voter_id, county_id, party in 2006, party in 2008);
# None = did not vote.
VOTERS = [
    (1, 100, 1, 1),
    (2, 100, 1, 2),
    (3, 100, 2, 2),
    (4, 100, 3, 1),
    (5, 200, 3, 3),
    (6, 200, 3, 3),
    (7, 200, 3, 2),
    (8, 200, 1, None),
    (9, 200, None, 2),
]

SCHEMA = "voter_id long, county_id int, party_id int, year int"


def fixture_ballots(spark, extra=()):
    rows = []
    for voter, county, p06, p08 in VOTERS:
        if p06 is not None:
            rows.append((voter, county, p06, 2006))
        if p08 is not None:
            rows.append((voter, county, p08, 2008))
    return spark.createDataFrame(rows + list(extra), SCHEMA)


def _order(value):
    return (1, 0) if value is None else (0, value)


def rows(df, *cols):
    """Result rows as sorted tuples; NULLs sort last."""
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()),
                  key=lambda t: tuple(_order(v) for v in t))


def test_party_totals(spark):
    assert rows(tallies.party_totals(fixture_ballots(spark), 2008)) == [(1, 2), (2, 4), (3, 2)]


def test_county_party_counts(spark):
    assert rows(tallies.county_party_counts(fixture_ballots(spark), 2006)) == [
        (100, 1, 2), (100, 2, 1), (100, 3, 1), (200, 1, 1), (200, 3, 3)
    ]


def test_county_counts_roll_up_to_party_totals(spark):
    b = fixture_ballots(spark)
    rolled = tallies.county_party_counts(b, 2008).groupBy("party_id").agg(
        F.sum("votes").alias("votes"))
    assert rows(rolled) == rows(tallies.party_totals(b, 2008))


def test_vote_swing(spark):
    got = rows(snapshots.vote_swing(fixture_ballots(spark)))
    assert got == [
        (100, 1, 2, 2, 0), (100, 2, 1, 2, 100), (100, 3, 1, 0, -100), (200, 1, 1, 0, -100),
        (200, 2, 0, 2, None), (200, 3, 3, 2, -33),
    ]


@pytest.mark.parametrize("before,after,expected", [(22, 25, 13), (16, 15, -6), (50, 79, 57), (3, 0, -100)])
def test_swing_percent_truncates_after_double_division(spark, before, after, expected):
    df = spark.createDataFrame([(before, after)], "b long, a long")
    got = df.select(snapshots.swing_percent(F.col("b"), F.col("a")).alias("s")).collect()[0].s
    assert got == expected


def test_swing_percent_null_without_earlier_count(spark):
    df = spark.createDataFrame([(0, 5)], "b long, a long")
    assert df.select(snapshots.swing_percent(F.col("b"), F.col("a")).alias("s")).collect()[0].s is None


def test_flag_swings(spark):
    assert rows(snapshots.flag_swings(fixture_ballots(spark), threshold_pct=50)) == [(100, 2, 1, 2, 100)]


def test_flag_swings_is_strict(spark):
    ballots = spark.createDataFrame(
        [(i, 1, 1, 2006) for i in range(2)] + [(i, 1, 1, 2008) for i in range(3)], SCHEMA)
    assert snapshots.flag_swings(ballots, threshold_pct=50).count() == 0


def test_party_switchers(spark):
    assert rows(snapshots.party_switchers(fixture_ballots(spark))) == [(2, 1, 2), (4, 3, 1), (7, 3, 2)]


def test_transition_counts(spark):
    assert rows(snapshots.transition_counts(fixture_ballots(spark))) == [(1, 2, 1), (3, 1, 1), (3, 2, 1)]


def test_swapping_years_transposes(spark):
    b = fixture_ballots(spark)
    fwd = rows(snapshots.transition_counts(b, 2006, 2008))
    back = rows(snapshots.transition_counts(b, 2008, 2006))
    assert sorted((t, f, n) for f, t, n in fwd) == back


def test_election_winner(spark):
    assert rows(tallies.election_winner(fixture_ballots(spark), 2008)) == [(2, 4)]


def test_election_winner_ties_and_spoiled(spark):
    b = spark.createDataFrame(
        [(1, 1, 1, 2008), (2, 1, 2, 2008), (3, 1, None, 2008), (4, 1, None, 2008),
         (5, 1, None, 2008)], SCHEMA)
    assert rows(tallies.election_winner(b, 2008)) == [(1, 1), (2, 1)]


def test_monolithic_counties(spark):
    got = rows(tallies.monolithic_counties(fixture_ballots(spark), 2006))
    assert got == [(100, 1, 2, 0.5), (200, 3, 3, 0.75)]


def test_monolithic_counties_min_share_and_spoiled_total(spark):
    b = spark.createDataFrame(
        [(1, 7, 1, 2006), (2, 7, 1, 2006), (3, 7, 2, 2006), (4, 7, None, 2006)], SCHEMA)
    assert rows(tallies.monolithic_counties(b, 2006)) == [(7, 1, 2, 0.5)]
    assert tallies.monolithic_counties(b, 2006, min_share=0.6).count() == 0


def test_switcher_total(spark):
    assert rows(snapshots.switcher_total(fixture_ballots(spark))) == [(3,)]


def test_switcher_total_zero(spark):
    b = spark.createDataFrame([(1, 1, 1, 2006), (1, 1, 1, 2008)], SCHEMA)
    assert rows(snapshots.switcher_total(b)) == [(0,)]


def test_direction_does_not_depend_on_row_order(spark):
    b = fixture_ballots(spark)
    shuffled = b.orderBy(F.rand(7)).repartition(4)
    assert rows(snapshots.party_switchers(shuffled)) == rows(snapshots.party_switchers(b))


def test_unpaired_voters_left_out_of_pairs(spark):
    b = fixture_ballots(spark)
    paired = {r.voter_id for r in snapshots.pair_voter_choices(b).collect()}
    assert 8 not in paired and 9 not in paired
    assert rows(snapshots.unpaired_voters(b)) == [(8, 2006, 1), (9, 2008, 1)]


def test_repeated_ballot_counts_twice_but_pairs_once(spark):
    b = fixture_ballots(spark, extra=[(1, 100, 1, 2008)])
    assert dict(rows(tallies.party_totals(b, 2008)))[1] == 3
    assert [r for r in rows(snapshots.pair_voter_choices(b)) if r[0] == 1] == [(1, 1, 1)]


def test_conflicting_ballots_undefine_choice(spark):
    b = fixture_ballots(spark, extra=[(2, 100, 3, 2008)])
    assert 2 not in {r.voter_id for r in snapshots.pair_voter_choices(b).collect()}
    vpy = [r for r in rows(tallies.voter_party_year_counts(b)) if r[0] == 2 and r[2] == 2008]
    assert vpy == [(2, 2, 2008, 1), (2, 3, 2008, 1)]
    assert rows(tallies.conflicting_voters(b)) == [(2, 2008, [2, 3], 2)]


def test_spoiled_extra_ballot_keeps_choice(spark):
    b = fixture_ballots(spark, extra=[(2, 100, None, 2008)])
    assert (2, 1, 2) in rows(snapshots.pair_voter_choices(b))
    assert tallies.conflicting_voters(b).count() == 0


def test_large_equal_codes_are_not_a_change(spark):
    b = spark.createDataFrame([(1, 1, 1000, 2006), (1, 1, 1000, 2008)], SCHEMA)
    assert snapshots.party_switchers(b).count() == 0


def test_other_codes_and_years_are_plain_values(spark):
    b = spark.createDataFrame([(1, 1, 2001, 1996), (1, 1, 3, 2012)], SCHEMA)
    assert rows(snapshots.party_switchers(b, 1996, 2012)) == [(1, 2001, 3)]


def test_net_flow_matches_count_change_among_paired(spark):
    b = fixture_ballots(spark)
    flow = {r.party_id: r.net for r in snapshots.net_party_flow(b).collect()}
    pairs = snapshots.pair_voter_choices(b).collect()
    for party in {p for r in pairs for p in (r.from_party, r.to_party)}:
        change = sum(r.to_party == party for r in pairs) - sum(r.from_party == party for r in pairs)
        assert flow.get(party, 0) == change
    assert sum(flow.values()) == 0


def test_full_matrix_off_diagonal_is_transition_counts(spark):
    b = fixture_ballots(spark)
    full = rows(snapshots.full_transition_matrix(b))
    assert [r for r in full if r[0] != r[1]] == rows(snapshots.transition_counts(b))
    assert sum(r[2] for r in full) == snapshots.pair_voter_choices(b).count()


def test_county_transition_counts_sum_to_transitions(spark):
    b = fixture_ballots(spark, extra=[(7, 100, 3, 2006)])
    by_county = snapshots.county_transition_counts(b).collect()
    summed = {}
    for _, f, t, n in by_county:
        summed[(f, t)] = summed.get((f, t), 0) + n
    assert sorted((f, t, n) for (f, t), n in summed.items()) == rows(snapshots.transition_counts(b))


def test_county_transition_two_counties_is_null(spark):
    b = fixture_ballots(spark, extra=[(7, 100, 3, 2006)])
    got = [r for r in rows(snapshots.county_transition_counts(b)) if r[1:3] == (3, 2)]
    assert got == [(None, 3, 2, 1)]


def test_county_movers(spark):
    b = spark.createDataFrame(
        [(1, 100, 1, 2006), (1, 200, 1, 2008), (2, 100, 1, 2006), (2, 100, 2, 2008),
         (3, None, 1, 2006), (3, 300, 1, 2008)], SCHEMA)
    assert rows(snapshots.county_movers(b)) == [(1, 100, 200)]


def test_county_turnout_change(spark):
    assert rows(snapshots.county_turnout_change(fixture_ballots(spark))) == [
        (100, 4, 4, 0), (200, 4, 4, 0)]


def test_leaders_shares_and_flips(spark):
    b = fixture_ballots(spark)
    lead = rows(leaders.county_leaders_by_year(b))
    assert lead == [(100, 2006, 1, 2, 0.5), (100, 2008, 1, 2, 0.5), (100, 2008, 2, 2, 0.5),
                    (200, 2006, 3, 3, 0.75), (200, 2008, 2, 2, 0.5), (200, 2008, 3, 2, 0.5)]
    assert rows(leaders.flipped_counties(b)) == [(100, [1], [1, 2]), (200, [3], [2, 3])]
    assert rows(leaders.party_county_wins(b)) == [
        (2006, 1, 1, 0), (2006, 3, 1, 0), (2008, 1, 1, 1), (2008, 2, 2, 2), (2008, 3, 1, 1)]
    shares = leaders.party_share_by_county(b)
    totals = shares.groupBy("county_id", "year").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-12 for r in totals)


def test_share_swing(spark):
    got = {(r.county_id, r.party_id): r.swing_points
           for r in leaders.share_swing(fixture_ballots(spark)).collect()}
    assert got[(100, 3)] == pytest.approx(-25.0)
    assert got[(200, 2)] == pytest.approx(50.0)


def test_orphan_codes(spark):
    b = spark.createDataFrame(
        [(1, 100, 1, 2006), (2, 999, 9, 2006), (3, 999, None, 2008), (4, None, 9, 2008)], SCHEMA)
    counties = spark.createDataFrame([(100, "A")], "county_id int, county_name string")
    parties = spark.createDataFrame([(1, "X", "Ex")], "party_id int, code string, name string")
    assert rows(tallies.orphan_codes(b, counties, parties)) == [
        (2006, "county", 999, 1), (2006, "party", 9, 1), (2008, "county", 999, 1),
        (2008, "party", 9, 1)]


def test_party_totals_named_keeps_labels_as_stored(spark):
    b = spark.createDataFrame([(1, 1, 1, 2006), (2, 1, None, 2006), (3, 1, 7, 2006)], SCHEMA)
    parties = spark.createDataFrame([(1, "blu", "  Blue é ")], "party_id int, code string, name string")
    assert rows(tallies.party_totals_named(b, parties), "year", "party_id", "votes", "code", "name") == \
        [(2006, 1, 1, "blu", "  Blue é "), (2006, 7, 1, None, None), (2006, None, 1, None, None)]


def test_ballot_dedup(spark):
    import datetime as dt

    t = dt.datetime(2006, 1, 1)
    rows_in = [(1, 1, 1, 2006, t, t), (1, 1, 1, 2006, t, t), (1, None, None, 2006, t, t),
               (1, None, None, 2006, t, t), (1, 1, 2, 2006, t, t)]
    b = spark.createDataFrame(rows_in, SCHEMA + ", cast_at timestamp, received_at timestamp")
    assert tallies.ballot_dedup(b).count() == 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_voters_within_five_percent(spark, folder, sf01_dir, odd_dir):
    from tallyho.plans import elections
    from tallyho.plans.tables import read_table

    data_dir = sf01_dir if folder == "sf0.01" else odd_dir
    exact = {
        (r.county_id, r.year): r.n
        for r in read_table(spark, data_dir, "ballots").groupBy("county_id", "year")
        .agg(F.count_distinct("voter_id").alias("n")).collect()
    }
    est = {(r.county_id, r.year): r.voters
           for r in elections.approx_distinct_voters_by_county(spark, data_dir).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_distinct_small_groups_exact_and_null_group(spark):
    data = [(v, c, 1, 2006) for c in (1, 2) for v in range(c * 7)]
    data += [(5, None, 1, 2006), (5, None, 2, 2006), (1, 1, 1, 2006)]
    b = spark.createDataFrame(data, SCHEMA)
    got = rows(tallies.approx_distinct_voters_by_county(b))
    assert got == [(1, 2006, 7.0), (2, 2006, 14.0), (None, 2006, 1.0)]


def test_swing_outliers_flags_the_cell_against_the_trend(spark):
    # made-up counts: party 1 grows 6-15% everywhere except county 5, which triples
    data = []
    voter = 0
    for county, (before, after) in enumerate([(10, 11), (20, 23), (50, 53), (40, 45), (10, 30)], start=1):
        for year, n in ((2006, before), (2008, after)):
            for _ in range(n):
                voter += 1
                data.append((voter, county, 1, year))
    b = spark.createDataFrame(data, SCHEMA)
    got = snapshots.swing_outliers(b).collect()
    assert [(r.county_id, r.swing_pct) for r in got] == [(5, 200)]
    assert got[0].party_median == 12.0 and got[0].mad == 3.0


def test_conflicting_voters_with_missing_parties_and_years(spark):
    b = fixture_ballots(spark, extra=[(2, 100, 3, 2008), (2, 100, None, 2008), (4, 100, 1, None),
                                      (4, 100, 2, None), (5, 200, 3, 2006)])
    assert rows(tallies.conflicting_voters(b)) == [(2, 2008, [2, 3], 3), (4, None, [1, 2], 2)]


def test_orphan_codes_scan_ballots_once(spark, sf001_dir):
    from tallyho.plans import elections

    plan = elections.orphan_codes(spark, sf001_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("voter_id") == 1  # listed once, in the only scan of ballots


def test_building_a_query_starts_no_job(spark, sf001_dir):
    from tallyho.plans import corpus, elections

    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("building", "building")
    for query in (corpus.word_count, corpus.approx_distinct_words, elections.conflicting_voters,
                  elections.approx_distinct_voters_by_county, elections.orphan_codes):
        query(spark, sf001_dir)
    jobs = tracker.getJobIdsForGroup("building")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # Reading a Parquet footer for its schema is a job of one task.
    assert all(len(tracker.getJobInfo(j).stageIds) == 1 for j in jobs)
