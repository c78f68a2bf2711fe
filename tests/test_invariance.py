"""Results do not depend on how the input is split into files or ordered."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyho.plans import corpus, elections, file_jobs, results
from tests.compare import normalized

QUERIES = [
    corpus.word_count, corpus.palindrome_count, corpus.corpus_token_stats,
    corpus.book_word_weights, elections.vote_swing, elections.transition_counts,
    elections.conflicting_voters, elections.county_leaders_by_year, elections.unpaired_voters,
    elections.tally_timeline, results.ballot_quarantine, file_jobs.word_pair_table,
    file_jobs.certified_results, file_jobs.spelling_table, file_jobs.seat_table, file_jobs.audit_draw,
    elections.ballot_streaks,
]


@pytest.fixture(scope="module")
def reshuffled_dir(spark, sf01_dir, tmp_path_factory):
    """The sf0.01 tables rewritten in random order as several files each."""
    out = str(tmp_path_factory.mktemp("reshuffled"))
    for name in ("text_lines", "ballots", "ballot_lines", "parties", "counties"):
        df = spark.read.parquet(f"{sf01_dir}/{name}.parquet")
        df.orderBy(F.rand(11)).repartition(5).write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_same_result_after_reshuffling(spark, sf01_dir, reshuffled_dir, query):
    assert normalized(query(spark, reshuffled_dir).collect()) == \
        normalized(query(spark, sf01_dir).collect())


def test_estimates_stay_near_the_exact_counts_after_reshuffling(spark, reshuffled_dir):
    """A sketch's estimate depends a little on the order in which it is filled."""
    words = corpus.word_count(spark, reshuffled_dir).count()
    assert corpus.approx_distinct_words(spark, reshuffled_dir).first()[0] == pytest.approx(words, rel=0.05)
    ballots = spark.read.parquet(f"{reshuffled_dir}/ballots.parquet")
    exact = {(r.county_id, r.year): r.voters for r in ballots.groupBy("county_id", "year").agg(
        F.count_distinct("voter_id").alias("voters")).collect()}
    found = {(r.county_id, r.year): r.voters for r in elections.approx_distinct_voters_by_county(spark, reshuffled_dir).collect()}
    assert found.keys() == exact.keys()
    assert all(found[key] == pytest.approx(n, rel=0.05) for key, n in exact.items())
