"""Ballot queries over a data folder: ``f(spark, data_dir) -> DataFrame``.

``ballots`` is the typed feed of both elections (``voter_id``, ``county_id``,
``party_id``, ``year``, ``cast_at``, ``received_at``); ``parties`` and
``counties`` are the lookup tables. Defaults follow the two elections in the
data: 2006 is the earlier one and 2008 the later one. The SQL constants state
the same results for DuckDB and serve as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators import audits, leaders, snapshots, tallies
from tallyho.plans.tables import read_table
from tallyho.sources.key_value import sort_by_key

BEFORE = 2006
AFTER = 2008


def _ballots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ballots")


def party_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes per party in the later election, every ballot row counted (who got how many votes)."""
    return tallies.party_totals(_ballots(spark, data_dir), AFTER)


def county_party_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes per county and party in the earlier election; cells without ballots are absent."""
    return tallies.county_party_counts(_ballots(spark, data_dir), BEFORE)


def county_party_counts_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earlier election's county tallies in byte order of ``county party``."""
    counts = tallies.county_party_counts(_ballots(spark, data_dir), BEFORE)
    return sort_by_key(counts, ["county_id", "party_id"])


def county_party_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes per county, party and year over the whole feed, keeping the year as a column."""
    return tallies.county_party_year_counts(_ballots(spark, data_dir))


def voter_party_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ballots per voter, party and year: exposes repeated and conflicting ballots before pairing."""
    return tallies.voter_party_year_counts(_ballots(spark, data_dir))


def election_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """The party or parties with the most votes in the later election; spoiled ballots never win."""
    return tallies.election_winner(_ballots(spark, data_dir), AFTER)


def monolithic_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each county's leading party in the earlier election with its share of all the county's ballots."""
    return tallies.monolithic_counties(_ballots(spark, data_dir), BEFORE, min_share=0.0)


def party_totals_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes per year and party with the party's code and name, for reports."""
    return tallies.party_totals_named(_ballots(spark, data_dir), read_table(spark, data_dir, "parties"))


def orphan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """County and party codes on ballots that the lookup tables do not know, with their ballot counts."""
    return tallies.orphan_codes(
        _ballots(spark, data_dir),
        read_table(spark, data_dir, "counties"),
        read_table(spark, data_dir, "parties"),
    )


def ballot_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ballot feed with exact repeated rows (replayed batches) removed."""
    return tallies.ballot_dedup(_ballots(spark, data_dir))


def conflicting_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voters who named two or more parties in one election, with those parties and their ballot count."""
    return tallies.conflicting_voters(_ballots(spark, data_dir))


def approx_distinct_voters_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct voters per county and year, estimated (exact for small counties)."""
    return tallies.approx_distinct_voters_by_county(_ballots(spark, data_dir))


def union_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two elections' ballot sets, read separately, stacked with their year."""
    ballots = _ballots(spark, data_dir)
    return snapshots.union_snapshots({
        BEFORE: ballots.where(F.col("year") == BEFORE).drop("year"),
        AFTER: ballots.where(F.col("year") == AFTER).drop("year"),
    })


def pair_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each county and party's ballot counts in both elections side by side, zero-filled."""
    return snapshots.pair_period_counts(_ballots(spark, data_dir), BEFORE, AFTER)


def vote_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage change of each county and party's count from the earlier to the later election."""
    return snapshots.vote_swing(_ballots(spark, data_dir), BEFORE, AFTER)


def flag_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """County and party cells whose count grew by more than 50%: a screen for suspicious jumps."""
    return snapshots.flag_swings(_ballots(spark, data_dir), BEFORE, AFTER, threshold_pct=50)


def pair_voter_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each voter's party in both elections, for voters with one clear choice in each."""
    return snapshots.pair_voter_choices(_ballots(spark, data_dir), BEFORE, AFTER)


def party_switchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voters whose party changed between the elections, with the direction of the change."""
    return snapshots.party_switchers(_ballots(spark, data_dir), BEFORE, AFTER)


def transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Switchers per ordered party pair: the transition matrix without its diagonal."""
    return snapshots.transition_counts(_ballots(spark, data_dir), BEFORE, AFTER)


def full_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired voters per ordered party pair, stayers included."""
    return snapshots.full_transition_matrix(_ballots(spark, data_dir), BEFORE, AFTER)


def switcher_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of voters who changed party (one row)."""
    return snapshots.switcher_total(_ballots(spark, data_dir), BEFORE, AFTER)


def net_party_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per party, switchers gained, lost and the net change."""
    return snapshots.net_party_flow(_ballots(spark, data_dir), BEFORE, AFTER)


def unpaired_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voters who voted in only one of the two elections and how many ballots they cast there."""
    return snapshots.unpaired_voters(_ballots(spark, data_dir), BEFORE, AFTER)


def county_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Switchers per county of the earlier election and party pair."""
    return snapshots.county_transition_counts(_ballots(spark, data_dir), BEFORE, AFTER)


def county_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voters who voted in a different county in the later election."""
    return snapshots.county_movers(_ballots(spark, data_dir), BEFORE, AFTER)


def county_turnout_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ballots per county in both elections and the change."""
    return snapshots.county_turnout_change(_ballots(spark, data_dir), BEFORE, AFTER)


def county_swing_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """County and party cells whose swing is more than three median absolute
    deviations from the party's median swing across counties."""
    return snapshots.swing_outliers(_ballots(spark, data_dir), BEFORE, AFTER, k=3.0)


def transition_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transition matrix normalized per earlier party: where each party's voters went."""
    return snapshots.transition_shares(_ballots(spark, data_dir), BEFORE, AFTER)


def tally_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each party's running total, hour by hour as ballots reached the tally, and who led."""
    return tallies.running_totals(read_table(spark, data_dir, "ballots"))


def ballot_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each party's longest unbroken run of ballots in each county's order of casting."""
    return audits.ballot_streaks(_ballots(spark, data_dir))


def late_ballot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ballots per year and county that reached the tally more than a day after casting."""
    return tallies.late_ballot_counts(_ballots(spark, data_dir), late_after_hours=24.0)


def party_share_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each party's share of its county's ballots per year."""
    return leaders.party_share_by_county(_ballots(spark, data_dir))


def share_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in each party's share of a county's ballots between the elections, in points."""
    return leaders.share_swing(_ballots(spark, data_dir), BEFORE, AFTER)


def county_leaders_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading party or parties of each county per year, with votes and share."""
    return leaders.county_leaders_by_year(_ballots(spark, data_dir))


def flipped_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties whose leading party changed between the elections."""
    return leaders.flipped_counties(_ballots(spark, data_dir), BEFORE, AFTER)


def party_county_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties led by each party per year, and how many of those are shared in a tie."""
    return leaders.party_county_wins(_ballots(spark, data_dir))


# DuckDB twins over the views ballots, parties and counties.

PARTY_TOTALS_SQL = """
SELECT party_id, CAST(count(*) AS BIGINT) AS votes FROM ballots WHERE year = 2008 GROUP BY party_id
"""

COUNTY_PARTY_COUNTS_SQL = """
SELECT county_id, party_id, CAST(count(*) AS BIGINT) AS votes
FROM ballots WHERE year = 2006 GROUP BY county_id, party_id
"""

COUNTY_PARTY_YEAR_COUNTS_SQL = """
SELECT county_id, party_id, year, CAST(count(*) AS BIGINT) AS votes
FROM ballots GROUP BY county_id, party_id, year
"""

VOTER_PARTY_YEAR_COUNTS_SQL = """
SELECT voter_id, party_id, year, CAST(count(*) AS BIGINT) AS ballots
FROM ballots GROUP BY voter_id, party_id, year
"""

ELECTION_WINNER_SQL = """
WITH t AS (
  SELECT party_id, CAST(count(*) AS BIGINT) AS votes
  FROM ballots WHERE year = 2008 AND party_id IS NOT NULL GROUP BY party_id
)
SELECT party_id, votes FROM t WHERE votes = (SELECT max(votes) FROM t)
"""

MONOLITHIC_COUNTIES_SQL = """
WITH c AS (
  SELECT county_id, party_id, count(*) AS votes
  FROM ballots WHERE year = 2006 AND county_id IS NOT NULL GROUP BY county_id, party_id
), t AS (
  SELECT county_id, sum(votes) AS total, max(votes) FILTER (WHERE party_id IS NOT NULL) AS top
  FROM c GROUP BY county_id
)
SELECT c.county_id, c.party_id, CAST(c.votes AS BIGINT) AS votes,
       CAST(c.votes AS DOUBLE) / CAST(t.total AS DOUBLE) AS share
FROM c JOIN t ON c.county_id = t.county_id
WHERE c.party_id IS NOT NULL AND c.votes = t.top
  AND CAST(c.votes AS DOUBLE) / CAST(t.total AS DOUBLE) >= 0.0
"""

PARTY_TOTALS_NAMED_SQL = """
SELECT b.year, b.party_id, b.votes, p.code, p.name
FROM (SELECT year, party_id, CAST(count(*) AS BIGINT) AS votes FROM ballots GROUP BY year, party_id) b
LEFT JOIN parties p ON p.party_id = b.party_id
"""

ORPHAN_CODES_SQL = """
SELECT year, 'county' AS kind, county_id AS code, CAST(count(*) AS BIGINT) AS ballots
FROM ballots b
WHERE county_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM counties c WHERE c.county_id = b.county_id)
GROUP BY year, county_id
UNION ALL
SELECT year, 'party' AS kind, party_id AS code, CAST(count(*) AS BIGINT) AS ballots
FROM ballots b
WHERE party_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM parties p WHERE p.party_id = b.party_id)
GROUP BY year, party_id
"""

BALLOT_DEDUP_SQL = """
SELECT DISTINCT voter_id, county_id, party_id, year, cast_at, received_at FROM ballots
"""

CONFLICTING_VOTERS_SQL = """
SELECT voter_id, year,
       CAST(list_sort(list_distinct(list(party_id) FILTER (WHERE party_id IS NOT NULL))) AS INTEGER[])
         AS parties,
       CAST(count(*) AS BIGINT) AS ballots
FROM ballots
GROUP BY voter_id, year
HAVING count(DISTINCT party_id) >= 2
"""

UNION_SNAPSHOTS_SQL = """
SELECT voter_id, county_id, party_id, 2006 AS year FROM ballots WHERE year = 2006
UNION ALL
SELECT voter_id, county_id, party_id, 2008 AS year FROM ballots WHERE year = 2008
"""

PAIR_PERIOD_COUNTS_SQL = """
SELECT county_id, party_id,
       CAST(count(*) FILTER (WHERE year = 2006) AS BIGINT) AS votes_before,
       CAST(count(*) FILTER (WHERE year = 2008) AS BIGINT) AS votes_after
FROM ballots WHERE year IN (2006, 2008)
GROUP BY county_id, party_id
"""

VOTE_SWING_SQL = """
SELECT county_id, party_id, votes_before, votes_after,
       CASE WHEN votes_before > 0 THEN
         CAST(trunc(CAST(votes_after - votes_before AS DOUBLE) / CAST(votes_before AS DOUBLE) * 100.0)
              AS BIGINT)
       END AS swing_pct
FROM (""" + PAIR_PERIOD_COUNTS_SQL + """)
"""

FLAG_SWINGS_SQL = """
SELECT * FROM (""" + VOTE_SWING_SQL + """) WHERE swing_pct > 50
"""

# Per voter: the number of distinct non-NULL parties and counties in each year.
_VOTER_SIDES_SQL = """
SELECT voter_id,
  count(DISTINCT party_id) FILTER (WHERE year = 2006) AS nb,
  min(party_id) FILTER (WHERE year = 2006) AS pb,
  count(DISTINCT party_id) FILTER (WHERE year = 2008) AS na,
  min(party_id) FILTER (WHERE year = 2008) AS pa,
  count(DISTINCT county_id) FILTER (WHERE year = 2006) AS ncb,
  min(county_id) FILTER (WHERE year = 2006) AS cb,
  count(DISTINCT county_id) FILTER (WHERE year = 2008) AS nca,
  min(county_id) FILTER (WHERE year = 2008) AS ca
FROM ballots WHERE year IN (2006, 2008)
GROUP BY voter_id
"""

PAIR_VOTER_CHOICES_SQL = """
SELECT voter_id, pb AS from_party, pa AS to_party
FROM (""" + _VOTER_SIDES_SQL + """) WHERE nb = 1 AND na = 1
"""

PARTY_SWITCHERS_SQL = """
SELECT * FROM (""" + PAIR_VOTER_CHOICES_SQL + """) WHERE from_party <> to_party
"""

TRANSITION_COUNTS_SQL = """
SELECT from_party, to_party, CAST(count(*) AS BIGINT) AS voters
FROM (""" + PARTY_SWITCHERS_SQL + """) GROUP BY from_party, to_party
"""

FULL_TRANSITION_MATRIX_SQL = """
SELECT from_party, to_party, CAST(count(*) AS BIGINT) AS voters
FROM (""" + PAIR_VOTER_CHOICES_SQL + """) GROUP BY from_party, to_party
"""

SWITCHER_TOTAL_SQL = """
SELECT CAST(count(*) AS BIGINT) AS voters FROM (""" + PARTY_SWITCHERS_SQL + """)
"""

NET_PARTY_FLOW_SQL = """
WITH sw AS (""" + PARTY_SWITCHERS_SQL + """)
SELECT party_id, CAST(sum(g) AS BIGINT) AS gained, CAST(sum(l) AS BIGINT) AS lost,
       CAST(sum(g) - sum(l) AS BIGINT) AS net
FROM (SELECT to_party AS party_id, 1 AS g, 0 AS l FROM sw
      UNION ALL SELECT from_party AS party_id, 0 AS g, 1 AS l FROM sw)
GROUP BY party_id
"""

UNPAIRED_VOTERS_SQL = """
SELECT voter_id, CAST(CASE WHEN nb > 0 THEN 2006 ELSE 2008 END AS INTEGER) AS year,
       CAST(greatest(nb, na) AS BIGINT) AS ballots
FROM (SELECT voter_id, count(*) FILTER (WHERE year = 2006) AS nb,
             count(*) FILTER (WHERE year = 2008) AS na
      FROM ballots WHERE year IN (2006, 2008) GROUP BY voter_id)
WHERE nb = 0 OR na = 0
"""

COUNTY_TRANSITION_COUNTS_SQL = """
SELECT CASE WHEN ncb = 1 THEN cb END AS county_id, pb AS from_party, pa AS to_party,
       CAST(count(*) AS BIGINT) AS voters
FROM (""" + _VOTER_SIDES_SQL + """)
WHERE nb = 1 AND na = 1 AND pb <> pa
GROUP BY 1, 2, 3
"""

COUNTY_MOVERS_SQL = """
SELECT voter_id, cb AS county_before, ca AS county_after
FROM (""" + _VOTER_SIDES_SQL + """) WHERE ncb = 1 AND nca = 1 AND cb <> ca
"""

COUNTY_TURNOUT_CHANGE_SQL = """
SELECT county_id,
       CAST(count(*) FILTER (WHERE year = 2006) AS BIGINT) AS ballots_before,
       CAST(count(*) FILTER (WHERE year = 2008) AS BIGINT) AS ballots_after,
       CAST(count(*) FILTER (WHERE year = 2008) - count(*) FILTER (WHERE year = 2006) AS BIGINT)
         AS change
FROM ballots WHERE year IN (2006, 2008) GROUP BY county_id
"""

_CELLS_SQL = """
SELECT county_id, year, party_id, count(*) AS votes
FROM ballots WHERE county_id IS NOT NULL GROUP BY county_id, year, party_id
"""

PARTY_SHARE_BY_COUNTY_SQL = """
WITH c AS (""" + _CELLS_SQL + """)
SELECT county_id, year, party_id, CAST(votes AS BIGINT) AS votes,
       CAST(votes AS DOUBLE) / CAST(sum(votes) OVER (PARTITION BY county_id, year) AS DOUBLE) AS share
FROM c
"""

COUNTY_LEADERS_BY_YEAR_SQL = """
WITH c AS (""" + _CELLS_SQL + """),
s AS (
  SELECT *, sum(votes) OVER (PARTITION BY county_id, year) AS total,
         max(votes) FILTER (WHERE party_id IS NOT NULL) OVER (PARTITION BY county_id, year) AS top
  FROM c
)
SELECT county_id, year, party_id, CAST(votes AS BIGINT) AS votes,
       CAST(votes AS DOUBLE) / CAST(total AS DOUBLE) AS share
FROM s WHERE party_id IS NOT NULL AND votes = top
"""

SHARE_SWING_SQL = """
WITH cells AS (
  SELECT county_id, party_id,
         count(*) FILTER (WHERE year = 2006) AS vb, count(*) FILTER (WHERE year = 2008) AS va
  FROM ballots WHERE county_id IS NOT NULL AND year IN (2006, 2008)
  GROUP BY county_id, party_id
), tot AS (
  SELECT county_id, sum(vb) AS tb, sum(va) AS ta FROM cells GROUP BY county_id
)
SELECT c.county_id, c.party_id,
       CAST(vb AS DOUBLE) / CAST(tb AS DOUBLE) AS share_before,
       CAST(va AS DOUBLE) / CAST(ta AS DOUBLE) AS share_after,
       (CAST(va AS DOUBLE) / CAST(ta AS DOUBLE) - CAST(vb AS DOUBLE) / CAST(tb AS DOUBLE)) * 100.0
         AS swing_points
FROM cells c JOIN tot t ON c.county_id = t.county_id
WHERE tb > 0 AND ta > 0
"""

_LEADER_SETS_SQL = """
SELECT county_id, year, list_sort(list(party_id)) AS leaders
FROM (""" + COUNTY_LEADERS_BY_YEAR_SQL + """)
GROUP BY county_id, year
"""

FLIPPED_COUNTIES_SQL = """
WITH l AS (""" + _LEADER_SETS_SQL + """)
SELECT b.county_id, CAST(b.leaders AS INTEGER[]) AS leaders_before,
       CAST(a.leaders AS INTEGER[]) AS leaders_after
FROM l b JOIN l a ON a.county_id = b.county_id AND b.year = 2006 AND a.year = 2008
WHERE b.leaders <> a.leaders
"""

PARTY_COUNTY_WINS_SQL = """
SELECT year, party_id, CAST(count(*) AS BIGINT) AS counties,
       CAST(count(*) FILTER (WHERE n_leaders > 1) AS BIGINT) AS tied_counties
FROM (SELECT *, count(*) OVER (PARTITION BY county_id, year) AS n_leaders
      FROM (""" + COUNTY_LEADERS_BY_YEAR_SQL + """))
GROUP BY year, party_id
"""

SORT_BY_KEY_SQL = COUNTY_PARTY_COUNTS_SQL

COUNTY_SWING_OUTLIERS_SQL = """
WITH s AS (SELECT * FROM (""" + VOTE_SWING_SQL + """) WHERE swing_pct IS NOT NULL),
m AS (SELECT party_id, median(CAST(swing_pct AS DOUBLE)) AS party_median FROM s GROUP BY party_id),
d AS (
  SELECT s.county_id, s.party_id, s.swing_pct, m.party_median,
         abs(s.swing_pct - m.party_median) AS deviation
  FROM s JOIN m ON s.party_id IS NOT DISTINCT FROM m.party_id
),
a AS (SELECT party_id, median(deviation) AS mad FROM d GROUP BY party_id)
SELECT d.county_id, d.party_id, d.swing_pct, d.party_median, d.deviation, a.mad
FROM d JOIN a ON d.party_id IS NOT DISTINCT FROM a.party_id
WHERE a.mad > 0 AND d.deviation > 3.0 * a.mad
"""

TRANSITION_SHARES_SQL = """
SELECT from_party, to_party, voters,
       CAST(voters AS DOUBLE) / CAST(sum(voters) OVER (PARTITION BY from_party) AS DOUBLE) AS share
FROM (""" + FULL_TRANSITION_MATRIX_SQL + """)
"""

LATE_BALLOT_COUNTS_SQL = """
SELECT year, county_id, CAST(count(*) AS BIGINT) AS ballots,
       CAST(count(*) FILTER (WHERE epoch(received_at) - epoch(cast_at) > 86400.0) AS BIGINT)
         AS late_ballots,
       CAST(count(*) FILTER (WHERE epoch(received_at) - epoch(cast_at) > 86400.0) AS DOUBLE)
         / CAST(count(*) AS DOUBLE) AS late_share
FROM ballots
GROUP BY year, county_id
"""

TALLY_TIMELINE_SQL = """
WITH hourly AS (
  SELECT year, to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, party_id, count(*) AS votes
  FROM ballots WHERE party_id IS NOT NULL GROUP BY ALL
),
grid AS (
  SELECT h.year, h.hour_start, p.party_id FROM (SELECT DISTINCT year, hour_start FROM hourly) h
  JOIN (SELECT DISTINCT year, party_id FROM hourly) p ON h.year = p.year
),
totals AS (
  SELECT year, hour_start, party_id, CAST(sum(coalesce(votes, 0)) OVER (
    PARTITION BY year, party_id ORDER BY hour_start) AS BIGINT) AS votes_so_far
  FROM grid LEFT JOIN hourly USING (year, hour_start, party_id)
)
SELECT *, votes_so_far = max(votes_so_far) OVER (PARTITION BY year, hour_start) AS leading FROM totals
"""

BALLOT_STREAKS_SQL = """
WITH b AS (SELECT DISTINCT year, county_id, cast_at, voter_id, party_id FROM ballots WHERE county_id IS NOT NULL),
places AS (
  SELECT *, row_number() OVER (PARTITION BY year, county_id ORDER BY cast_at, voter_id, party_id NULLS FIRST) AS place FROM b
),
runs AS (
  SELECT *, place - row_number() OVER (PARTITION BY year, county_id, party_id ORDER BY place) AS run FROM places
),
lengths AS (
  SELECT year, county_id, party_id, count(*) AS run_length, min(place) AS start,
         min(cast_at) AS first_cast_at, max(cast_at) AS last_cast_at
  FROM runs WHERE party_id IS NOT NULL GROUP BY year, county_id, party_id, run
)
SELECT year, county_id, party_id, run_length, first_cast_at, last_cast_at FROM lengths
QUALIFY row_number() OVER (PARTITION BY year, county_id, party_id ORDER BY run_length DESC, start) = 1
"""
