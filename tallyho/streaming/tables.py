"""Streaming queries over a data folder: ``f(spark, data_dir) -> DataFrame``.

Each reads its table as a file stream, runs the streaming query until all
available input is processed (``availableNow``), with its checkpoint and sink
in a fresh folder under the shared folder, and returns the final result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyho.plans.tables import table_path
from tallyho.session import fresh_path
from tallyho.sources.files import is_directory
from tallyho.streaming import live


def _table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``data_dir`` as a file stream: a folder table
    streams its files, a single-file table streams that one file."""
    path = table_path(data_dir, name)
    if is_directory(spark, path):
        return live.read_stream(spark, path)
    return live.read_stream(spark, data_dir.rstrip("/"), file_glob=f"{name}.parquet")


def _run_changelog(spark: SparkSession, updates: DataFrame, label: str, keys: list[str]) -> DataFrame:
    root = fresh_path(spark, label)
    live.start_changelog(updates, f"{root}/changes", f"{root}/checkpoint").awaitTermination()
    return live.read_latest(spark, f"{root}/changes", keys)


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, n)`` after the whole corpus has streamed in."""
    lines = _table_stream(spark, data_dir, "text_lines")
    return _run_changelog(spark, live.word_count_updates(lines), "stream-word-count", ["word"])


def streaming_party_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(year, party_id, votes)`` after all ballots have arrived."""
    ballots = _table_stream(spark, data_dir, "ballots")
    return _run_changelog(spark, live.party_total_updates(ballots), "stream-party-totals",
                          ["year", "party_id"])


def streaming_county_party_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(county_id, party_id, year, votes)`` after all ballots have arrived."""
    ballots = _table_stream(spark, data_dir, "ballots")
    return _run_changelog(spark, live.county_party_count_updates(ballots),
                          "stream-county-party-counts", ["county_id", "party_id", "year"])


def streaming_hourly_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(window_start, window_end, county_id, party_id, ballots)`` per hour of
    casting, late arrivals included."""
    ballots = _table_stream(spark, data_dir, "ballots")
    tally = _run_changelog(spark, live.hourly_tally_updates(ballots), "stream-hourly-tally",
                           ["window_start", "county_id", "party_id"])
    return tally.select("window_start", "window_end", "county_id", "party_id", "ballots")


def streaming_hourly_tally_watermarked(
    spark: SparkSession, data_dir: str, lateness: str = "2 hours"
) -> DataFrame:
    """Hourly tallies whose windows close ``lateness`` after their end (by the
    latest casting time seen); ballots arriving after that are not counted. The
    windows still open when the input ends are part of the result."""
    ballots = _table_stream(spark, data_dir, "ballots")
    tally = _run_changelog(spark, live.hourly_tally_updates(ballots, lateness=lateness),
                           "stream-hourly-tally-watermarked", ["window_start", "county_id", "party_id"])
    return tally.select("window_start", "window_end", "county_id", "party_id", "ballots")


def streaming_ballot_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct ballot row once, as appended by the dedup stream; copies
    of a row are combined map-side before the stateful shuffle."""
    ballots = _table_stream(spark, data_dir, "ballots")
    root = fresh_path(spark, "stream-ballot-dedup")
    live.start_first_sightings(live.row_sightings(ballots), f"{root}/rows",
                               f"{root}/checkpoint").awaitTermination()
    return live.read_first_sightings(spark, f"{root}/rows")


def streaming_party_switchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(voter_id, from_party, to_party)`` from the per-voter streaming state."""
    ballots = _table_stream(spark, data_dir, "ballots")
    choices = _run_changelog(spark, live.voter_choice_updates(ballots), "stream-party-switchers",
                             ["voter_id"])
    return live.switchers_from_choices(choices)


def streaming_ballot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_id, voter_id, county_id, party_id, year)`` as appended by the
    streaming loader."""
    lines = _table_stream(spark, data_dir, "ballot_lines")
    root = fresh_path(spark, "stream-ballot-load")
    live.start_ballot_load(lines, f"{root}/ballots", f"{root}/quarantine",
                           f"{root}/checkpoint").awaitTermination()
    return live.read_loaded_ballots(spark, f"{root}/ballots")


STREAMING_PARTY_TOTALS_SQL = """
SELECT year, party_id, CAST(count(*) AS BIGINT) AS votes FROM ballots GROUP BY year, party_id
"""

STREAMING_HOURLY_TALLY_SQL = """
SELECT date_trunc('hour', cast_at) AS window_start,
       date_trunc('hour', cast_at) + INTERVAL 1 HOUR AS window_end,
       county_id, party_id, CAST(count(*) AS BIGINT) AS ballots
FROM ballots
GROUP BY 1, 2, 3, 4
"""
