"""Laws that relate the table queries to each other, on real tables and on the
small copy full of NULLs, repeats and duplicate keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyho.operators import snapshots
from tallyho.operators import text as text_ops
from tallyho.plans import corpus, elections, results
from tallyho.plans.tables import read_table
from tallyho.sources.ballot_files import parse_ballot_lines


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, sf01_dir, odd_dir):
    return sf01_dir if request.param == "sf0.01" else odd_dir


def as_map(df, key_cols, value_col):
    return {tuple(r[c] for c in key_cols): r[value_col] for r in df.collect()}


def test_word_count_laws(spark, data_dir):
    counts = as_map(corpus.word_count(spark, data_dir), ["word"], "n")
    lines = read_table(spark, data_dir, "text_lines")
    assert sum(counts.values()) == text_ops.words(lines).count()
    pals = as_map(corpus.palindrome_count(spark, data_dir), ["word"], "n")
    assert pals == {k: v for k, v in counts.items() if k[0] == k[0][::-1]}
    by_book = corpus.word_count_by_book(spark, data_dir).groupBy("word").agg(F.sum("n").alias("n"))
    assert as_map(by_book, ["word"], "n") == counts
    stats = corpus.corpus_token_stats(spark, data_dir).collect()[0]
    assert stats.tokens == sum(counts.values()) and stats.distinct_words == len(counts)
    assert stats.lines == lines.count()


def test_tally_laws(spark, data_dir):
    ballots = read_table(spark, data_dir, "ballots")
    totals = as_map(elections.party_totals(spark, data_dir), ["party_id"], "votes")
    assert sum(totals.values()) == ballots.where("year = 2008").count()
    by_year = elections.county_party_year_counts(spark, data_dir)
    assert by_year.agg(F.sum("votes")).collect()[0][0] == ballots.count()
    rolled = by_year.where("year = 2008").groupBy("party_id").agg(F.sum("votes").alias("votes"))
    assert as_map(rolled, ["party_id"], "votes") == totals
    vpy = elections.voter_party_year_counts(spark, data_dir)
    assert vpy.agg(F.sum("ballots")).collect()[0][0] == ballots.count()


def test_pairing_laws(spark, data_dir):
    ballots = read_table(spark, data_dir, "ballots")
    fwd = as_map(snapshots.transition_counts(ballots, 2006, 2008), ["from_party", "to_party"], "voters")
    back = as_map(snapshots.transition_counts(ballots, 2008, 2006), ["from_party", "to_party"], "voters")
    assert fwd == {(t, f): n for (f, t), n in back.items()}
    assert sum(fwd.values()) == elections.switcher_total(spark, data_dir).collect()[0].voters

    full = as_map(elections.full_transition_matrix(spark, data_dir), ["from_party", "to_party"], "voters")
    assert {k: v for k, v in full.items() if k[0] != k[1]} == fwd
    assert sum(full.values()) == elections.pair_voter_choices(spark, data_dir).count()

    flow = as_map(elections.net_party_flow(spark, data_dir), ["party_id"], "net")
    assert sum(flow.values()) == 0
    pairs = elections.pair_voter_choices(spark, data_dir)
    gained = as_map(pairs.groupBy("to_party").count(), ["to_party"], "count")
    lost = as_map(pairs.groupBy("from_party").count(), ["from_party"], "count")
    for (party,), net in flow.items():
        assert net == gained.get((party,), 0) - lost.get((party,), 0)

    by_county = elections.county_transition_counts(spark, data_dir).groupBy(
        "from_party", "to_party").agg(F.sum("voters").alias("voters"))
    assert as_map(by_county, ["from_party", "to_party"], "voters") == fwd

    counts = snapshots.pair_period_counts(ballots, 2006, 2008)
    swapped = snapshots.pair_period_counts(ballots, 2008, 2006)
    assert as_map(counts, ["county_id", "party_id"], "votes_before") == \
        as_map(swapped, ["county_id", "party_id"], "votes_after")


def test_share_laws(spark, data_dir):
    shares = elections.party_share_by_county(spark, data_dir)
    sums = shares.groupBy("county_id", "year").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums)
    leaders = elections.county_leaders_by_year(spark, data_dir)
    wins = elections.party_county_wins(spark, data_dir)
    assert wins.agg(F.sum("counties")).collect()[0][0] == leaders.count()


def test_ballot_line_laws(spark, data_dir):
    lines = read_table(spark, data_dir, "ballot_lines")
    bad = results.ballot_quarantine(spark, data_dir).count()
    good = parse_ballot_lines(lines, on_malformed="drop").count()
    assert good + bad == lines.count()


def test_dedup_laws(spark, data_dir):
    ballots = read_table(spark, data_dir, "ballots")
    dedup = elections.ballot_dedup(spark, data_dir)
    assert dedup.count() == dedup.distinct().count()
    assert dedup.exceptAll(ballots.distinct()).count() == 0
    assert ballots.distinct().exceptAll(dedup).count() == 0


def test_sorted_county_tallies_are_in_key_byte_order(spark, data_dir):
    rows = elections.county_party_counts_sorted(spark, data_dir).collect()

    def key(r):
        return " ".join("" if v is None else str(v) for v in (r.county_id, r.party_id)).encode()

    keys = [key(r) for r in rows]
    assert keys == sorted(keys) and len(set(keys)) == len(keys)
