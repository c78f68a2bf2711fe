"""Every table query against its DuckDB twin, at two data sizes."""

from __future__ import annotations

import pytest

from tallyho.plans import corpus, elections, file_jobs, results
from tallyho.streaming import tables as streams
from tests.compare import assert_same

CASES = {
    "tokenize": (corpus.tokenize, corpus.TOKENS_SQL),
    "palindrome_tokens": (corpus.palindrome_tokens, corpus.PALINDROME_TOKENS_SQL),
    "word_count": (corpus.word_count, corpus.WORD_COUNT_SQL),
    "palindrome_count": (corpus.palindrome_count, corpus.PALINDROME_COUNT_SQL),
    "word_count_top_k": (corpus.word_count_top_k, corpus.WORD_COUNT_TOP_K_SQL),
    "word_count_by_book": (corpus.word_count_by_book, corpus.WORD_COUNT_BY_BOOK_SQL),
    "book_word_weights": (corpus.book_word_weights, corpus.BOOK_WORD_WEIGHTS_SQL),
    "corpus_token_stats": (corpus.corpus_token_stats, corpus.CORPUS_TOKEN_STATS_SQL),
    "documents_word_count": (corpus.documents_word_count, corpus.DOCUMENTS_WORD_COUNT_SQL),
    "approx_top_words": (corpus.approx_top_words, corpus.APPROX_TOP_WORDS_SQL),
    "word_count_lines": (corpus.word_count_lines, corpus.WORD_COUNT_LINES_SQL),
    "party_totals": (elections.party_totals, elections.PARTY_TOTALS_SQL),
    "county_party_counts": (elections.county_party_counts, elections.COUNTY_PARTY_COUNTS_SQL),
    "county_party_counts_sorted": (elections.county_party_counts_sorted, elections.SORT_BY_KEY_SQL),
    "county_party_year_counts": (elections.county_party_year_counts,
                                 elections.COUNTY_PARTY_YEAR_COUNTS_SQL),
    "voter_party_year_counts": (elections.voter_party_year_counts,
                                elections.VOTER_PARTY_YEAR_COUNTS_SQL),
    "election_winner": (elections.election_winner, elections.ELECTION_WINNER_SQL),
    "monolithic_counties": (elections.monolithic_counties, elections.MONOLITHIC_COUNTIES_SQL),
    "party_totals_named": (elections.party_totals_named, elections.PARTY_TOTALS_NAMED_SQL),
    "orphan_codes": (elections.orphan_codes, elections.ORPHAN_CODES_SQL),
    "ballot_dedup": (elections.ballot_dedup, elections.BALLOT_DEDUP_SQL),
    "conflicting_voters": (elections.conflicting_voters, elections.CONFLICTING_VOTERS_SQL),
    "union_snapshots": (elections.union_snapshots, elections.UNION_SNAPSHOTS_SQL),
    "pair_period_counts": (elections.pair_period_counts, elections.PAIR_PERIOD_COUNTS_SQL),
    "vote_swing": (elections.vote_swing, elections.VOTE_SWING_SQL),
    "flag_swings": (elections.flag_swings, elections.FLAG_SWINGS_SQL),
    "pair_voter_choices": (elections.pair_voter_choices, elections.PAIR_VOTER_CHOICES_SQL),
    "party_switchers": (elections.party_switchers, elections.PARTY_SWITCHERS_SQL),
    "transition_counts": (elections.transition_counts, elections.TRANSITION_COUNTS_SQL),
    "full_transition_matrix": (elections.full_transition_matrix,
                               elections.FULL_TRANSITION_MATRIX_SQL),
    "switcher_total": (elections.switcher_total, elections.SWITCHER_TOTAL_SQL),
    "net_party_flow": (elections.net_party_flow, elections.NET_PARTY_FLOW_SQL),
    "unpaired_voters": (elections.unpaired_voters, elections.UNPAIRED_VOTERS_SQL),
    "county_transition_counts": (elections.county_transition_counts,
                                 elections.COUNTY_TRANSITION_COUNTS_SQL),
    "county_movers": (elections.county_movers, elections.COUNTY_MOVERS_SQL),
    "county_turnout_change": (elections.county_turnout_change, elections.COUNTY_TURNOUT_CHANGE_SQL),
    "county_swing_outliers": (elections.county_swing_outliers,
                              elections.COUNTY_SWING_OUTLIERS_SQL),
    "transition_shares": (elections.transition_shares, elections.TRANSITION_SHARES_SQL),
    "late_ballot_counts": (elections.late_ballot_counts, elections.LATE_BALLOT_COUNTS_SQL),
    "tally_timeline": (elections.tally_timeline, elections.TALLY_TIMELINE_SQL),
    "party_share_by_county": (elections.party_share_by_county, elections.PARTY_SHARE_BY_COUNTY_SQL),
    "share_swing": (elections.share_swing, elections.SHARE_SWING_SQL),
    "county_leaders_by_year": (elections.county_leaders_by_year,
                               elections.COUNTY_LEADERS_BY_YEAR_SQL),
    "flipped_counties": (elections.flipped_counties, elections.FLIPPED_COUNTIES_SQL),
    "party_county_wins": (elections.party_county_wins, elections.PARTY_COUNTY_WINS_SQL),
    "read_ballots": (results.read_ballots, results.READ_BALLOTS_SQL),
    "ballot_quarantine": (results.ballot_quarantine, results.BALLOT_QUARANTINE_SQL),
    "read_county_party_votes": (results.read_county_party_votes, results.READ_KEY_VALUE_SQL),
    "merge_word_count_files": (results.merge_word_count_files, results.MERGE_WORD_COUNT_FILES_SQL),
    "result_file_validation": (results.result_file_validation, results.RESULT_FILE_VALIDATION_SQL),
    "transitions_from_switcher_files": (results.transitions_from_switcher_files,
                                        results.TRANSITIONS_FROM_SWITCHER_FILES_SQL),
    "word_count_files": (file_jobs.word_count_files, corpus.WORD_COUNT_SQL),
    "palindrome_count_files": (file_jobs.palindrome_count_files, corpus.PALINDROME_COUNT_SQL),
    "party_totals_files": (file_jobs.party_totals_files, results.PARTY_TOTALS_FROM_LINES_SQL),
    "county_tally_files": (file_jobs.county_tally_files,
                              results.COUNTY_PARTY_COUNTS_FROM_LINES_SQL),
    "swing_files": (file_jobs.swing_files, results.SWING_FROM_LINES_SQL),
    "party_change_files": (file_jobs.party_change_files, results.SWITCHERS_FROM_LINES_SQL),
    "ballot_load": (file_jobs.ballot_load, results.BALLOT_LOAD_SQL),
    "word_pair_table": (file_jobs.word_pair_table, file_jobs.WORD_PAIR_SQL),
    "word_index_table": (file_jobs.word_index_table, file_jobs.WORD_INDEX_SQL),
    "spelling_table": (file_jobs.spelling_table, file_jobs.SPELLING_SQL),
    "seat_table": (file_jobs.seat_table, file_jobs.SEATS_SQL),
    "audit_draw": (file_jobs.audit_draw, file_jobs.AUDIT_DRAW_SQL),
    "ballot_streaks": (elections.ballot_streaks, elections.BALLOT_STREAKS_SQL),
    "certified_results": (file_jobs.certified_results, file_jobs.CERTIFIED_RESULTS_SQL),
    "streaming_word_count": (streams.streaming_word_count, corpus.WORD_COUNT_SQL),
    "streaming_ballot_load": (streams.streaming_ballot_load, results.BALLOT_LOAD_SQL),
    "streaming_party_totals": (streams.streaming_party_totals, streams.STREAMING_PARTY_TOTALS_SQL),
    "streaming_county_party_counts": (streams.streaming_county_party_counts,
                                      elections.COUNTY_PARTY_YEAR_COUNTS_SQL),
    "streaming_ballot_dedup": (streams.streaming_ballot_dedup, elections.BALLOT_DEDUP_SQL),
    "streaming_party_switchers": (streams.streaming_party_switchers, elections.PARTY_SWITCHERS_SQL),
    "streaming_hourly_tally": (streams.streaming_hourly_tally, streams.STREAMING_HOURLY_TALLY_SQL),
    # These tables arrive in one batch, so no ballot is late for its window.
    "streaming_hourly_tally_watermarked": (streams.streaming_hourly_tally_watermarked,
                                           streams.STREAMING_HOURLY_TALLY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sf0001(name, spark, sf001_dir, duck_sf001):
    query, sql = CASES[name]
    assert_same(query(spark, sf001_dir), duck_sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sf001(name, spark, sf01_dir, duck_sf01):
    query, sql = CASES[name]
    assert_same(query(spark, sf01_dir), duck_sf01, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_odd_rows(name, spark, odd_dir, duck_odd):
    """The small copy with NULLs, repeated rows and repeated keys."""
    query, sql = CASES[name]
    assert_same(query(spark, odd_dir), duck_odd, sql)
