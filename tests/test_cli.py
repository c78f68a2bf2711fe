"""The command-line launcher drives the same jobs."""

from __future__ import annotations

import os

from tallyho.cli import build_parser, run
from tests.test_files import BALLOTS_2006, BALLOTS_2008, read_part_lines, write_lines


def test_cli_word_count_and_party_change(spark, scratch):
    corpus = write_lines(os.path.join(scratch, "corpus"), "a.txt", ["a b a", "noon"])
    out = os.path.join(scratch, "wc")
    run(spark, build_parser().parse_args(["word-count", corpus, out]))
    assert read_part_lines(out) == ["a\t2", "b\t1", "noon\t1"]

    b06 = write_lines(os.path.join(scratch, "2006"), "p.tsv", BALLOTS_2006)
    b08 = write_lines(os.path.join(scratch, "2008"), "p.tsv", BALLOTS_2008)
    work = os.path.join(scratch, "change")
    args = ["party-change", b06, b08, work, "--drop-malformed", os.path.join(scratch, "q")]
    run(spark, build_parser().parse_args(args))
    assert read_part_lines(os.path.join(work, "transitions")) == ["1 2\t1", "3 1\t1", "3 2\t1"]

    totals = os.path.join(scratch, "totals")
    run(spark, build_parser().parse_args(["party-totals", b06, totals]))
    assert read_part_lines(totals) == ["1\t3", "2\t1", "3\t4"]


def test_cli_palindromes_county_tally_and_swing(spark, scratch):
    corpus = write_lines(os.path.join(scratch, "corpus"), "a.txt", ["noon did Did", "x noon,"])
    pal = os.path.join(scratch, "pal")
    run(spark, build_parser().parse_args(["palindromes", corpus, pal]))
    assert read_part_lines(pal) == ["did\t1", "noon\t1", "x\t1"]

    b06 = write_lines(os.path.join(scratch, "2006"), "p.tsv", BALLOTS_2006)
    b08 = write_lines(os.path.join(scratch, "2008"), "p.tsv", BALLOTS_2008)
    tally = os.path.join(scratch, "tally")
    run(spark, build_parser().parse_args(["county-tally", b06, tally]))
    assert read_part_lines(tally) == ["100 1\t2", "100 2\t1", "100 3\t1", "200 1\t1", "200 3\t3"]

    work = os.path.join(scratch, "swing")
    args = ["swing", b06, b08, work, "--years", "2006", "2008",
            "--drop-malformed", os.path.join(scratch, "q")]
    run(spark, build_parser().parse_args(args))
    assert read_part_lines(os.path.join(work, "swing")) == [
        "100 1\t0", "100 2\t100", "100 3\t-100", "200 1\t-100", "200 3\t-33"]


def test_cli_load_ballots(spark, scratch):
    b06 = write_lines(os.path.join(scratch, "2006"), "p.tsv", BALLOTS_2006)
    b08 = write_lines(os.path.join(scratch, "2008"), "p.tsv", BALLOTS_2008)
    out = os.path.join(scratch, "loaded")
    run(spark, build_parser().parse_args(["load-ballots", out, "--year", "2006", b06,
                                          "--year", "2008", b08]))
    typed = spark.read.parquet(os.path.join(out, "ballots"))
    assert typed.columns == ["line_id", "voter_id", "county_id", "party_id", "year"]
    assert typed.count() == 16
    assert typed.select("line_id").distinct().count() == 16
    bad = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert [(r.line, r.reason, r.election_year) for r in bad] == [
        ("voter\tcounty\tparty", "bad_voter", 2008)]
    assert bad[0].file_name.endswith("p.tsv")


def test_operators_run_on_the_loaded_table(spark, scratch):
    from pyspark.sql import functions as F

    from tallyho.operators import snapshots, tallies

    b06 = write_lines(os.path.join(scratch, "2006"), "p.tsv", BALLOTS_2006)
    b08 = write_lines(os.path.join(scratch, "2008"), "p.tsv", BALLOTS_2008)
    out = os.path.join(scratch, "loaded")
    run(spark, build_parser().parse_args(["load-ballots", out, "--year", "2006", b06,
                                          "--year", "2008", b08]))
    typed = spark.read.parquet(os.path.join(out, "ballots"))
    pairs = sorted(tuple(r) for r in snapshots.transition_counts(typed).collect())
    assert pairs == [(1, 2, 1), (3, 1, 1), (3, 2, 1)]
    plan = tallies.party_totals(typed, 2008)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(year" in plan
    assert tallies.party_totals(typed, 2008).agg(F.sum("votes")).collect()[0][0] == 8


def test_cli_stream_once_and_resume(spark, scratch):
    from tallyho.streaming import live

    src = os.path.join(scratch, "incoming")
    write_lines(src, "a.txt", ["a b a"])
    out, ck = os.path.join(scratch, "changes"), os.path.join(scratch, "ck")
    args = ["stream", "word-count", src, out, ck, "--once"]
    run(spark, build_parser().parse_args(args))
    write_lines(src, "b.txt", ["b c"])
    run(spark, build_parser().parse_args(args))
    got = sorted(tuple(r) for r in live.read_latest(spark, out, ["word"]).collect())
    assert got == [("a", 2), ("b", 2), ("c", 1)]


def test_cli_stream_ballot_tallies(spark, scratch):
    import datetime as dt

    from tallyho.streaming import live

    # made-up ballots, one row repeated
    t = dt.datetime(2008, 11, 4, 10, 0)
    rows = [(1, 100, 1, 2008, t, t), (1, 100, 1, 2008, t, t), (2, 100, 2, 2008, t, t)]
    schema = "voter_id long, county_id int, party_id int, year int, cast_at timestamp, received_at timestamp"
    src = os.path.join(scratch, "incoming")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(src)
    dedup_out = os.path.join(scratch, "rows")
    run(spark, build_parser().parse_args(
        ["stream", "dedup", src, dedup_out, os.path.join(scratch, "ck1"), "--once"]))
    assert live.read_first_sightings(spark, dedup_out).count() == 2
    totals_out = os.path.join(scratch, "totals")
    run(spark, build_parser().parse_args(
        ["stream", "party-totals", src, totals_out, os.path.join(scratch, "ck2"), "--once"]))
    got = sorted(tuple(r) for r in live.read_latest(spark, totals_out, ["year", "party_id"]).collect())
    assert got == [(2008, 1, 2), (2008, 2, 1)]


def test_cli_stream_watermarked_hourly_tally(spark, scratch):
    import datetime as dt

    # made-up ballots in two hours far apart, so the first hour closes
    early, late = dt.datetime(2008, 11, 4, 9, 5), dt.datetime(2008, 11, 4, 20, 5)
    rows = [(1, 100, 1, 2008, early, early), (2, 100, 1, 2008, late, late)]
    schema = "voter_id long, county_id int, party_id int, year int, cast_at timestamp, received_at timestamp"
    src = os.path.join(scratch, "incoming")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(src)
    out = os.path.join(scratch, "windows")
    run(spark, build_parser().parse_args(
        ["stream", "hourly-tally", src, out, os.path.join(scratch, "ck"), "--once",
         "--lateness", "2 hours"]))
    got = [(r.window_start.hour, r.ballots) for r in spark.read.parquet(out).collect()]
    assert got == [(9, 1)]


def test_cli_stream_switchers_with_a_later_conflict(spark, scratch):
    import datetime as dt

    from tallyho.streaming import live

    # made-up ballots: voter 1 switches, then a conflicting 2008 ballot arrives later
    t = dt.datetime(2008, 11, 4, 10, 0)
    schema = "voter_id long, county_id int, party_id int, year int, cast_at timestamp, received_at timestamp"
    src = os.path.join(scratch, "incoming")
    first = [(1, 100, 1, 2006, t, t), (1, 100, 2, 2008, t, t), (2, 100, 3, 2006, t, t),
             (2, 100, 1, 2008, t, t)]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(os.path.join(src, "a"))
    out, ck = os.path.join(scratch, "choices"), os.path.join(scratch, "ck")
    args = ["stream", "switchers", os.path.join(src, "*"), out, ck, "--once"]
    run(spark, build_parser().parse_args(args))
    state = live.read_latest(spark, out, ["voter_id"])
    assert sorted(tuple(r) for r in live.switchers_from_choices(state).collect()) == [(1, 1, 2), (2, 3, 1)]
    spark.createDataFrame([(1, 100, 3, 2008, t, t)], schema).coalesce(1).write.parquet(
        os.path.join(src, "b"))
    run(spark, build_parser().parse_args(args))
    state = live.read_latest(spark, out, ["voter_id"])
    assert sorted(tuple(r) for r in live.switchers_from_choices(state).collect()) == [(2, 3, 1)]
