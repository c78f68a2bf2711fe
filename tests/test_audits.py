"""Seats, audit draws, ballot runs and spelling suggestions on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tallyho.operators import audits, seats, spelling
from tallyho.plans import jobs

BALLOT = "voter_id long, county_id int, party_id int, year int, cast_at timestamp"


def test_seats_go_to_the_highest_quotients(spark):
    votes = spark.createDataFrame(
        [("a", 1, 50), ("a", 2, 30), ("a", 3, 10), (None, 4, 7), ("tie", 5, 9), ("tie", 6, 9), ("tie", 7, 3)],
        "district string, party_id int, votes long")
    won = {(r.district, r.party_id): r.seats for r in seats.allocate_seats(votes, 4).collect()}
    assert won == {("a", 1): 3, ("a", 2): 1, ("a", 3): 0, (None, 4): 4, ("tie", 5): 2, ("tie", 6): 2, ("tie", 7): 0}
    odd = {r.party_id: r.seats for r in seats.allocate_seats(votes.where("district = 'tie'"), 3).collect()}
    assert odd == {5: 2, 6: 1, 7: 0}


@pytest.mark.parametrize("slice_seconds", [1, 7, 1000])
def test_runs_go_on_across_slices(spark, slice_seconds):
    rng = random.Random(slice_seconds)
    start = dt.datetime(2008, 11, 4, 8)
    parties = [p for _ in range(60) for p in [rng.choice([1, 2, 3, None])] * rng.choice([1, 2, 9, 30])]
    rows = [(i, 5, p, 2008, start + dt.timedelta(seconds=i // 3)) for i, p in enumerate(parties)]
    expected, at = {}, 0
    for party, run in groupby(parties):
        size = len(list(run))
        if party is not None and size > expected.get(party, (0,))[0]:
            expected[party] = (size, rows[at][4], rows[at + size - 1][4])
        at += size
    ballots = spark.createDataFrame(rows + rows[:40], BALLOT)
    found = audits.ballot_streaks(ballots, slice_seconds).select(
        "party_id", "run_length", *[(F.unix_seconds(c)).alias(c) for c in ("first_cast_at", "last_cast_at")]).collect()
    seconds = {r.voter_id: r.s for r in ballots.select("voter_id", F.unix_seconds("cast_at").alias("s")).collect()}
    of_time = {row[4]: seconds[row[0]] for row in rows}
    assert {r.party_id: tuple(r)[1:] for r in found} == {p: (n, of_time[a], of_time[b]) for p, (n, a, b) in expected.items()}


def test_one_county_of_the_draw_is_read_by_itself(spark, scratch):
    ballots = spark.range(4000).selectExpr(
        "id as voter_id", "cast(id % 4 as int) as county_id", "cast(if(id % 10 < 6, 1, 2) as int) as party_id",
        "2008 as year", "timestamp'2008-11-04 09:00:00' as cast_at")
    path = jobs.draw_audit_job(ballots, f"{scratch}/draw", file_rows=10)
    drawn = spark.read.parquet(path)
    one = drawn.where("county_id = 2")
    assert sorted(r.draw_no for r in one.collect()) == list(range(1, one.count() + 1))
    assert "PartitionFilters: [isnotnull(county_id" in one._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert all("county_id=" in f for f in drawn.inputFiles())
    again = jobs.draw_audit_job(ballots.union(ballots).repartition(7), f"{scratch}/again")
    assert sorted(map(tuple, spark.read.parquet(again).collect())) == sorted(map(tuple, drawn.collect()))


def test_odd_ballots_are_drawn_from_stored_ones_without_shuffling_them(spark):
    # Made-up ballots: repeated ones, voters with several, no party, no voter, no county; a close county and one without parties.
    rng = random.Random(8)
    rows = [(rng.randrange(300), county, rng.choices([1, 2, 3, None], (9, 4, 1, 1))[0], 2008) for county in (1, 2, None) for _ in range(400)]
    rows += [(None, 1, 1, 2008), (None, 1, 2, 2008)] + [(v, 3, v % 2, 2008) for v in range(10)] + [(v, 4, None, 2008) for v in range(5)] + [(7, 5, 1, 2006)]
    expected = set()
    for county in (1, 2, 3, 4):
        cast = {(v, p) for v, c, p, year in rows if (c, year) == (county, 2008)}
        first, second = sorted([*Counter(p for _, p in cast if p is not None).values(), 0, 0], reverse=True)[:2]
        drawn = min(len(cast), -(-7 * len(cast) // (first - second))) if first > second else len(cast)
        # A ballot without a voter has a turn, but can't be drawn.
        turns = sorted(cast, key=lambda b: (b[0] is not None, b[0] is not None and sha256(f"2008:{b[0]}".encode()).hexdigest(), b[1] is not None, b[1] or 0))
        expected |= {(county, turn, v, p) for turn, (v, p) in enumerate(turns, 1) if v is not None and turn <= drawn}
    ballots = spark.createDataFrame(rows, "voter_id long, county_id int, party_id int, year int")
    keyed = audits.keyed_ballots(ballots, 2008).persist()
    drawn = audits.audit_draw(keyed)
    plan = drawn._jdf.queryExecution().executedPlan().toString()
    found = drawn.collect()
    keyed.unpersist()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    # They are read to count them and to draw from them, and neither sorted nor shuffled as a whole.
    assert plan.count("InMemoryTableScan") == 2 and "SortMergeJoin" not in plan


def test_suggestions_are_one_letter_away_and_far_more_frequent(spark):
    counts = [("house", 100), ("hause", 3), ("hose", 10), ("houses", 11), ("mouse", 40), ("housee", 1), ("huose", 1),
              ("House", 1), ("cat", 500), ("cats", 2), ("étoile", 30), ("etoile", 2), ("a" * 300, 1), ("a" * 301, 20)]
    found = spelling.spelling_suggestions(spark.createDataFrame(counts, "word string, n long")).collect()
    assert {r.word: (r.suggestion, r.suggestion_n) for r in found} == {
        "hause": ("house", 100), "hose": ("house", 100), "housee": ("house", 100), "huose": ("hose", 10), "etoile": ("étoile", 30), "a" * 300: ("a" * 301, 20)}
