"""Queries over raw ballot lines and key/value result lines in a data folder.

``ballot_lines`` holds raw TSV ballot files one line per row (``line_id``,
``election_year``, ``file_name``, ``line``); ``result_lines`` holds result files
of earlier counting jobs (``line_id``, ``file_name``, ``line``). The SQL
constants are DuckDB twins used as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators import result_files
from tallyho.plans.tables import read_table
from tallyho.session import fresh_path
from tallyho.sources.ballot_files import parse_ballot_lines, quarantine_ballot_lines
from tallyho.sources.key_value import parse_key_value, read_key_value, write_key_value


def _ballot_lines(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    lines = read_table(spark, data_dir, "ballot_lines")
    return lines if year is None else lines.where(F.col("election_year") == F.lit(year))


def _result_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "result_lines")


def read_ballots(spark: SparkSession, data_dir: str, year: int = 2008) -> DataFrame:
    """``(voter_id, county_id, party_id)`` from the valid lines of one
    election's ballot files, malformed lines dropped."""
    return parse_ballot_lines(_ballot_lines(spark, data_dir, year), on_malformed="drop")


def ballot_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_id, election_year, file_name, line, reason)`` for every malformed
    ballot line, with the first check it fails."""
    return quarantine_ballot_lines(
        _ballot_lines(spark, data_dir), keep=["line_id", "election_year", "file_name"]
    )


def read_county_party_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(county_id, party_id, votes)`` from the valid lines of the county tally
    result files; malformed lines dropped, repeated keys kept."""
    lines = result_files.in_folder(_result_lines(spark, data_dir), "county_party_votes")
    return parse_key_value(
        lines, [("county_id", "int"), ("party_id", "int")], value_col="votes",
        on_malformed="drop",
    )


def merge_word_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, n)``: word-count result files merged into one count per word,
    written back as ordered ``word<TAB>n`` files and read from them."""
    lines = result_files.in_folder(_result_lines(spark, data_dir), "word_counts")
    merged = result_files.merge_word_counts(lines)
    out = fresh_path(spark, "merged-word-counts")
    write_key_value(merged, out, ["word"], "n")
    return read_key_value(spark, out, [("word", "string")], "n", line_sep="\n")


def result_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_id, file_name, line)`` of every result line that does not fit
    its folder's key layout."""
    return result_files.invalid_result_lines(_result_lines(spark, data_dir)).select(
        "line_id", "file_name", "line"
    )


def transitions_from_switcher_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(from_party, to_party, voters)`` summed from switcher result files,
    written as ordered ``from to<TAB>voters`` files and read from them."""
    lines = result_files.in_folder(_result_lines(spark, data_dir), "voter_party_changes")
    pairs = result_files.transitions_from_switcher_lines(lines)
    out = fresh_path(spark, "switcher-transitions")
    write_key_value(pairs, out, ["from_party", "to_party"], "voters")
    return read_key_value(spark, out, [("from_party", "int"), ("to_party", "int")], "voters")


# DuckDB twins. A field is a valid number when it is a full match of ASCII
# digits (an optional leading minus for values) and TRY_CAST to the type works.

_BALLOT_FIELDS_SQL = """
SELECT *, string_split(line, chr(9)) AS p FROM ballot_lines
"""

_BALLOT_REASON_SQL = """
CASE
  WHEN len(p) < 3 THEN 'too_few_fields'
  WHEN NOT coalesce(regexp_full_match(p[1], '[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL, false)
    THEN 'bad_voter'
  WHEN NOT coalesce(regexp_full_match(p[2], '[0-9]+') AND TRY_CAST(p[2] AS INTEGER) IS NOT NULL, false)
    THEN 'bad_county'
  WHEN NOT coalesce(regexp_full_match(p[3], '[0-9]+') AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL, false)
    THEN 'bad_party'
END
"""

READ_BALLOTS_SQL = """
SELECT TRY_CAST(p[1] AS BIGINT) AS voter_id, TRY_CAST(p[2] AS INTEGER) AS county_id,
       TRY_CAST(p[3] AS INTEGER) AS party_id
FROM (SELECT *, """ + _BALLOT_REASON_SQL + """ AS reason FROM (""" + _BALLOT_FIELDS_SQL + """))
WHERE election_year = 2008 AND reason IS NULL
"""

BALLOT_QUARANTINE_SQL = """
SELECT line_id, election_year, file_name, line, reason
FROM (SELECT *, """ + _BALLOT_REASON_SQL + """ AS reason FROM (""" + _BALLOT_FIELDS_SQL + """))
WHERE reason IS NOT NULL
"""

BALLOT_LOAD_SQL = """
SELECT line_id, TRY_CAST(p[1] AS BIGINT) AS voter_id, TRY_CAST(p[2] AS INTEGER) AS county_id,
       TRY_CAST(p[3] AS INTEGER) AS party_id, election_year AS year
FROM (SELECT *, """ + _BALLOT_REASON_SQL + """ AS reason FROM (""" + _BALLOT_FIELDS_SQL + """))
WHERE reason IS NULL
"""

_KV_SQL = """
SELECT *, string_split(line, chr(9)) AS kv,
       string_split(string_split(line, chr(9))[1], ' ') AS k
FROM result_lines
"""


def _num(expr: str, type_name: str, signed: bool = False) -> str:
    pattern = "-?[0-9]+" if signed else "[0-9]+"
    return (f"coalesce(regexp_full_match({expr}, '{pattern}') "
            f"AND TRY_CAST({expr} AS {type_name}) IS NOT NULL, false)")


_VALUE_OK = "len(kv) = 2 AND " + _num("kv[2]", "BIGINT", signed=True)

READ_KEY_VALUE_SQL = f"""
SELECT TRY_CAST(k[1] AS INTEGER) AS county_id, TRY_CAST(k[2] AS INTEGER) AS party_id,
       TRY_CAST(kv[2] AS BIGINT) AS votes
FROM ({_KV_SQL})
WHERE starts_with(file_name, 'county_party_votes/')
  AND {_VALUE_OK} AND len(k) = 2 AND {_num('k[1]', 'INTEGER')} AND {_num('k[2]', 'INTEGER')}
"""

MERGE_WORD_COUNT_FILES_SQL = f"""
SELECT k[1] AS word, CAST(sum(TRY_CAST(kv[2] AS BIGINT)) AS BIGINT) AS n
FROM ({_KV_SQL})
WHERE starts_with(file_name, 'word_counts/')
  AND len(kv) = 2 AND {_num('kv[2]', 'BIGINT')} AND len(k) = 1 AND length(k[1]) > 0
GROUP BY k[1]
"""

TRANSITIONS_FROM_SWITCHER_FILES_SQL = f"""
SELECT TRY_CAST(k[2] AS INTEGER) AS from_party, TRY_CAST(k[3] AS INTEGER) AS to_party,
       CAST(sum(TRY_CAST(kv[2] AS BIGINT)) AS BIGINT) AS voters
FROM ({_KV_SQL})
WHERE starts_with(file_name, 'voter_party_changes/')
  AND {_VALUE_OK} AND len(k) = 3
  AND {_num('k[1]', 'BIGINT')} AND {_num('k[2]', 'INTEGER')} AND {_num('k[3]', 'INTEGER')}
GROUP BY 1, 2
"""

RESULT_FILE_VALIDATION_SQL = f"""
SELECT line_id, file_name, line
FROM ({_KV_SQL})
WHERE NOT coalesce(CASE split_part(file_name, '/', 1)
  WHEN 'word_counts' THEN {_VALUE_OK} AND len(k) = 1 AND length(k[1]) > 0
  WHEN 'county_party_votes' THEN {_VALUE_OK} AND len(k) = 2
    AND {_num('k[1]', 'INTEGER')} AND {_num('k[2]', 'INTEGER')}
  WHEN 'county_party_swing' THEN {_VALUE_OK} AND len(k) = 2
    AND {_num('k[1]', 'INTEGER')} AND {_num('k[2]', 'INTEGER')}
  WHEN 'voter_party_changes' THEN {_VALUE_OK} AND len(k) = 3
    AND {_num('k[1]', 'BIGINT')} AND {_num('k[2]', 'INTEGER')} AND {_num('k[3]', 'INTEGER')}
  ELSE false END, false)
"""

# Valid ballot lines of both elections as (voter_id, county_id, party_id, year):
# the input of the whole ballot jobs.
_VALID_BALLOTS_SQL = """
SELECT voter_id, county_id, party_id, year FROM (""" + BALLOT_LOAD_SQL + """)
"""

PARTY_TOTALS_FROM_LINES_SQL = """
SELECT party_id, CAST(count(*) AS BIGINT) AS votes
FROM (""" + _VALID_BALLOTS_SQL + """) WHERE year = 2008 GROUP BY party_id
"""

COUNTY_PARTY_COUNTS_FROM_LINES_SQL = """
SELECT county_id, party_id, CAST(count(*) AS BIGINT) AS votes
FROM (""" + _VALID_BALLOTS_SQL + """) WHERE year = 2006 GROUP BY county_id, party_id
"""

SWING_FROM_LINES_SQL = """
SELECT county_id, party_id, votes_before, votes_after,
       CASE WHEN votes_before > 0 THEN
         CAST(trunc(CAST(votes_after - votes_before AS DOUBLE) / CAST(votes_before AS DOUBLE) * 100.0)
              AS BIGINT)
       END AS swing_pct
FROM (
  SELECT county_id, party_id,
         CAST(count(*) FILTER (WHERE year = 2006) AS BIGINT) AS votes_before,
         CAST(count(*) FILTER (WHERE year = 2008) AS BIGINT) AS votes_after
  FROM (""" + _VALID_BALLOTS_SQL + """) WHERE year IN (2006, 2008) GROUP BY county_id, party_id
)
"""

SWITCHERS_FROM_LINES_SQL = """
SELECT voter_id, pb AS from_party, pa AS to_party
FROM (
  SELECT voter_id,
         count(DISTINCT party_id) FILTER (WHERE year = 2006) AS nb,
         min(party_id) FILTER (WHERE year = 2006) AS pb,
         count(DISTINCT party_id) FILTER (WHERE year = 2008) AS na,
         min(party_id) FILTER (WHERE year = 2008) AS pa
  FROM (""" + _VALID_BALLOTS_SQL + """) WHERE year IN (2006, 2008) GROUP BY voter_id
)
WHERE nb = 1 AND na = 1 AND pb <> pa
"""
