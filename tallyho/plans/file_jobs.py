"""The whole file jobs run over a data folder: ``f(spark, data_dir) -> DataFrame``.

Each runs its job from :mod:`tallyho.plans.jobs` into a fresh folder under the
session's shared folder (``spark.checkpoint.dir``) and returns the job's result
as read back from what it wrote, so the returned rows are exactly the files'
contents. Malformed ballot lines are dropped and set aside in a quarantine
folder next to the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.plans import jobs
from tallyho.plans.tables import read_table
from tallyho.session import fresh_path
from tallyho.sources.key_value import read_key_value

BEFORE = 2006
AFTER = 2008


def _ballot_lines(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    lines = read_table(spark, data_dir, "ballot_lines")
    return lines.where(F.col("election_year") == F.lit(year))


def word_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, n)`` as written by the word-count job over ``text_lines``."""
    out = fresh_path(spark, "word-count-job")
    jobs.count_words_job(read_table(spark, data_dir, "text_lines"), out)
    return read_key_value(spark, out, [("word", "string")], "n", line_sep="\n")


def palindrome_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, n)`` as written by the palindrome job over ``text_lines``."""
    out = fresh_path(spark, "palindrome-count-job")
    jobs.count_palindromes_job(read_table(spark, data_dir, "text_lines"), out)
    return read_key_value(spark, out, [("word", "string")], "n", line_sep="\n")


def party_totals_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(party_id, votes)`` as written by the party-total job over the later
    election's ballot files."""
    out = fresh_path(spark, "party-totals-job")
    jobs.party_totals_job(_ballot_lines(spark, data_dir, AFTER), out, on_malformed="drop",
                          quarantine_path=out + "-quarantine")
    return read_key_value(spark, out, [("party_id", "int")], "votes")


def county_tally_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(county_id, party_id, votes)`` as written by the county tally job over
    the earlier election's ballot files."""
    out = fresh_path(spark, "county-tally-job")
    jobs.county_party_counts_job(_ballot_lines(spark, data_dir, BEFORE), out,
                                 on_malformed="drop", quarantine_path=out + "-quarantine")
    return read_key_value(spark, out, [("county_id", "int"), ("party_id", "int")], "votes")


def swing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(county_id, party_id, votes_before, votes_after, swing_pct)`` of every
    cell, computed from the swing job's saved per-year tally (the written swing
    files hold the cells with a defined swing)."""
    work = fresh_path(spark, "swing-job")
    paths = jobs.swing_job(
        {BEFORE: _ballot_lines(spark, data_dir, BEFORE), AFTER: _ballot_lines(spark, data_dir, AFTER)},
        work, BEFORE, AFTER, on_malformed="drop", quarantine_root=work + "-quarantine",
    )
    return jobs.swing_from_counts(spark.read.parquet(paths["counts"]), BEFORE, AFTER)


def party_change_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(voter_id, from_party, to_party)`` as written to the switcher files of
    the voter-transition job."""
    work = fresh_path(spark, "party-change-job")
    paths = jobs.party_change_job(
        {BEFORE: _ballot_lines(spark, data_dir, BEFORE), AFTER: _ballot_lines(spark, data_dir, AFTER)},
        work, BEFORE, AFTER, on_malformed="drop", quarantine_root=work + "-quarantine",
    )
    switchers = read_key_value(
        spark, paths["switchers"],
        [("voter_id", "bigint"), ("from_party", "int"), ("to_party", "int")], "one",
    )
    return switchers.select("voter_id", "from_party", "to_party")


def ballot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_id, voter_id, county_id, party_id, year)``: the typed ballot
    table written by the load job over all raw ballot lines."""
    out = fresh_path(spark, "ballot-load")
    paths = jobs.load_ballots_job(read_table(spark, data_dir, "ballot_lines"), out)
    return spark.read.parquet(paths["ballots"])


def word_pair_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, next_word, n)`` as written by the word-pair job over ``text_lines``: how often
    a word is directly followed by another one in the same book."""
    out = fresh_path(spark, "word-pair-job")
    return spark.read.parquet(jobs.count_word_pairs_job(read_table(spark, data_dir, "text_lines"), out))


def word_index_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, line_id, book_id, positions)``: every entry of the index that the indexing job
    wrote over ``text_lines``."""
    out = fresh_path(spark, "word-index-job")
    jobs.index_words_job(read_table(spark, data_dir, "text_lines"), out)
    return spark.read.parquet(out).drop("bucket")


def certified_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(year, level, district, county_id, party_id, votes, share)`` as written by the
    certification job: one vote per voter, doubtful voters set aside."""
    tables = [read_table(spark, data_dir, name) for name in ("ballots", "counties", "parties")]
    return spark.read.parquet(jobs.certified_results_job(*tables, fresh_path(spark, "certified-results-job"))["results"])


def spelling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, n, suggestion, suggestion_n)`` as written by the spelling job over ``text_lines``:
    words one letter away from a far more frequent word."""
    out = fresh_path(spark, "spelling-job")
    return spark.read.parquet(jobs.suggest_spellings_job(read_table(spark, data_dir, "text_lines"), out))


def seat_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(district, party_id, votes, seats)`` as written by the seat job for the later election."""
    tables = [read_table(spark, data_dir, name) for name in ("ballots", "counties", "parties")]
    return spark.read.parquet(jobs.allocate_seats_job(*tables, fresh_path(spark, "seat-job"), AFTER))


def audit_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(county_id, draw_no, voter_id, party_id)`` as written by the audit job for the later
    election: the ballots to recheck by hand, more where the result was close."""
    schema = "county_id int, draw_no long, voter_id long, party_id int"
    out = jobs.draw_audit_job(read_table(spark, data_dir, "ballots"), fresh_path(spark, "audit-job"), AFTER)
    return spark.read.schema(schema).parquet(out).select("county_id", "draw_no", "voter_id", "party_id")


WORD_PAIR_SQL = r"""
WITH lines AS (
  SELECT book_id, line_id, regexp_extract_all(text, '[^ \t\n\r\f]+') AS words FROM text_lines
),
places AS (SELECT book_id, line_id, words, unnest(range(1, len(words) + 1)) AS pos FROM lines),
pairs AS (
  SELECT words[pos] AS word, lead(words[pos]) OVER (PARTITION BY book_id ORDER BY line_id, pos) AS next_word
  FROM places
)
SELECT word, next_word, CAST(count(*) AS BIGINT) AS n FROM pairs WHERE next_word IS NOT NULL GROUP BY ALL
"""

WORD_INDEX_SQL = r"""
WITH lines AS (
  SELECT book_id, line_id, regexp_extract_all(text, '[^ \t\n\r\f]+') AS words FROM text_lines
),
places AS (SELECT book_id, line_id, words, unnest(range(1, len(words) + 1)) AS pos FROM lines)
SELECT words[pos] AS word, line_id, book_id, list(CAST(pos AS INTEGER) ORDER BY pos) AS positions
FROM places GROUP BY ALL
"""

CERTIFIED_RESULTS_SQL = """
WITH voters AS (
  SELECT voter_id, year, min(county_id) AS county_id, min(party_id) AS party_id FROM ballots
  GROUP BY voter_id, year HAVING count(DISTINCT county_id) = 1 AND count(DISTINCT party_id) = 1
),
votes AS (
  SELECT v.year, c.district, v.county_id, v.party_id
  FROM voters v JOIN counties c USING (county_id) JOIN parties p USING (party_id)
),
summed AS (
  SELECT year, 'county' AS level, district, county_id, party_id, count(*) AS votes FROM votes GROUP BY ALL
  UNION ALL SELECT year, 'district', district, NULL, party_id, count(*) FROM votes GROUP BY ALL
  UNION ALL SELECT year, 'country', NULL, NULL, party_id, count(*) FROM votes GROUP BY ALL
)
SELECT *, CAST(votes AS DOUBLE) / CAST(sum(votes) OVER (PARTITION BY year, level, district, county_id) AS DOUBLE) AS share
FROM summed
"""

SPELLING_SQL = r"""
WITH tokens AS (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM text_lines),
words AS (
  SELECT word, count(*) AS n FROM tokens WHERE regexp_full_match(word, '[\p{Ll}\p{Lm}\p{Lo}]{4,}') GROUP BY word
),
places AS (SELECT word, n, unnest(range(1, length(word) + 1)) AS i FROM words),
rests AS (SELECT word, n, i, substr(word, 1, i - 1) || substr(word, i + 1) AS rest FROM places),
near AS (
  SELECT a.word, a.n, b.word AS suggestion, b.n AS suggestion_n FROM rests a JOIN rests b USING (rest, i)
  UNION SELECT a.word, a.n, b.word, b.n FROM rests a JOIN words b ON a.rest = b.word
  UNION SELECT b.word, b.n, a.word, a.n FROM rests a JOIN words b ON a.rest = b.word
)
SELECT word, n, suggestion, suggestion_n FROM near WHERE suggestion_n >= 10 * n
QUALIFY row_number() OVER (PARTITION BY word ORDER BY suggestion_n DESC, suggestion) = 1
"""

SEATS_SQL = """
WITH votes AS (
  SELECT c.district, b.party_id, count(*) AS votes
  FROM ballots b JOIN counties c USING (county_id)
  WHERE b.year = 2008 AND b.party_id IN (SELECT party_id FROM parties) GROUP BY ALL
),
claims AS (SELECT *, unnest(range(1, 101)) AS nth FROM votes),
turns AS (
  SELECT *, row_number() OVER (PARTITION BY district ORDER BY votes / nth DESC, votes DESC, party_id) AS turn FROM claims
)
SELECT district, party_id, votes, CAST(count(*) FILTER (WHERE turn <= 100) AS INTEGER) AS seats
FROM turns GROUP BY district, party_id, votes
"""

AUDIT_DRAW_SQL = """
WITH cast_ballots AS (
  SELECT DISTINCT county_id, voter_id, party_id FROM ballots WHERE year = 2008 AND county_id IS NOT NULL
),
parties_won AS (
  SELECT county_id, party_id, count(*) AS n,
         row_number() OVER (PARTITION BY county_id ORDER BY party_id IS NULL, count(*) DESC) AS place
  FROM cast_ballots GROUP BY county_id, party_id
),
leads AS (
  SELECT county_id, sum(n) AS total,
         coalesce(max(n) FILTER (WHERE place = 1 AND party_id IS NOT NULL), 0)
           - coalesce(max(n) FILTER (WHERE place = 2 AND party_id IS NOT NULL), 0) AS lead
  FROM parties_won GROUP BY county_id
),
turns AS (
  SELECT *, row_number() OVER (
    PARTITION BY county_id ORDER BY sha256('2008:' || voter_id), party_id NULLS FIRST) AS draw_no
  FROM cast_ballots
)
SELECT county_id, draw_no, voter_id, party_id FROM turns JOIN leads USING (county_id)
WHERE lead = 0 OR (draw_no - 1) * lead < 7 * total
"""
