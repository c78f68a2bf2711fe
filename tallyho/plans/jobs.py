"""Whole file jobs: raw input in, ``key<TAB>value`` result files out.

Each job takes its raw lines as a DataFrame (``read_text_lines`` /
``spark.read.text`` for files, or a table of lines) and output paths. Outputs
appear only once complete (see :mod:`tallyho.sources.files`), existing outputs
are refused, and a failing stage raises, so later stages never run on a
failed one. Multi-stage jobs write their intermediate result as Parquet and
read it back, which cuts the plan's lineage at the stage boundary the way a
chained job would.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators import audits, certification, seats, snapshots, spelling, tallies, word_order
from tallyho.operators import text as text_ops
from tallyho.sources.ballot_files import BALLOT_COLUMNS, check_ballot_lines, parse_ballot_lines
from tallyho.sources.files import commit_output, path_exists
from tallyho.sources.key_value import read_key_value, write_key_value


def count_words_job(lines: DataFrame, output_path: str, text_col: str = "text") -> str:
    """Count every token of the corpus and write ordered ``word<TAB>n`` files."""
    return write_key_value(text_ops.word_count(lines, text_col), output_path, ["word"], "n")


def count_palindromes_job(lines: DataFrame, output_path: str, text_col: str = "text") -> str:
    """Count palindromic tokens and write ordered ``word<TAB>n`` files."""
    return write_key_value(text_ops.palindrome_count(lines, text_col), output_path, ["word"], "n")


def count_word_pairs_job(
    lines: DataFrame, output_path: str, book_col: str = "book_id", line_col: str = "line_id", text_col: str = "text",
) -> str:
    """Count how often each word is directly followed by each other one, across the line
    breaks of a book, and write a table of ``word``, ``next_word`` and ``n``."""
    pairs = word_order.word_pair_counts(lines, book_col, line_col, text_col)
    return commit_output(lines.sparkSession, output_path, lambda t: pairs.write.parquet(t))


def index_words_job(
    lines: DataFrame, output_path: str, keep: tuple[str, ...] = ("book_id",), line_col: str = "line_id",
    text_col: str = "text", buckets: int = 64,
) -> str:
    """Write an index of every line and position where a word occurs, one folder per
    ``bucket`` of words, for ``find_words`` to read. More ``buckets`` make a search read less;
    a bucket should hold at least one file of full size."""
    index = word_order.word_index(lines, line_col, keep, text_col, buckets)
    return commit_output(lines.sparkSession, output_path, lambda t: index.write.partitionBy("bucket").parquet(t))


def find_words(spark: SparkSession, index_path: str, words: list[str], buckets: int = 64) -> DataFrame:
    """The entries of some words in an index that ``index_words_job`` wrote with as many
    ``buckets``. Only these words' folders are opened, and in them only the row groups whose
    range of words holds one of them."""
    wanted = {w: word_order.bucket_of(F.lit(w), buckets) for w in words}
    index = spark.read.parquet(index_path)
    chosen = F.lit(False)
    for word, bucket in wanted.items():
        chosen = chosen | ((F.col("bucket") == bucket) & (F.col("word") == F.lit(word)))
    return index.where(chosen).drop("bucket")


def certified_results_job(
    ballots: DataFrame, counties: DataFrame, parties: DataFrame, output_root: str,
) -> dict[str, str]:
    """Count one vote per voter and year and write ``results`` per county, district and
    country, and ``set_aside``, the voters whose vote doesn't stand, with year and reason.

    Both tables are committed together. The ballots are read and grouped by voter once: the
    checked voters are kept on the executors' disks meanwhile, and a lost part is made again."""
    voters = certification.checked_voters(ballots, counties, parties).persist(StorageLevel.DISK_ONLY)
    standing = voters.where("reason is null")

    def write(target: str) -> None:
        voters.where("reason is not null").select("voter_id", "year", "reason").write.parquet(f"{target}/set_aside")
        certification.results_by_area(standing, counties).write.parquet(f"{target}/results")

    try:
        commit_output(ballots.sparkSession, output_root, write)
    finally:
        voters.unpersist()
    return {"results": f"{output_root}/results", "set_aside": f"{output_root}/set_aside"}


def suggest_spellings_job(lines: DataFrame, output_path: str, text_col: str = "text", factor: int = 10) -> str:
    """Write a table of the corpus's words that are one letter away from a word at least
    ``factor`` times as frequent, with that word. The words are counted once and stored meanwhile."""
    words = text_ops.word_count(lines, text_col).persist(StorageLevel.DISK_ONLY)
    found = spelling.spelling_suggestions(words, factor)
    try:
        return commit_output(lines.sparkSession, output_path, lambda t: found.write.parquet(t))
    finally:
        words.unpersist()


def allocate_seats_job(
    ballots: DataFrame, counties: DataFrame, parties: DataFrame, output_path: str, year: int = 2008, seats_each: int = 100,
) -> str:
    """Write a table of the seats that each party wins in each district in one election."""
    votes = seats.district_votes(ballots.where(F.col("year") == year), counties, parties)
    won = seats.allocate_seats(votes, seats_each)
    return commit_output(ballots.sparkSession, output_path, lambda t: won.write.parquet(t))


def draw_audit_job(ballots: DataFrame, output_path: str, year: int = 2008, factor: int = 7, file_rows: int = 1_000_000) -> str:
    """Write the ballots of one election to recheck by hand, one folder per ``county_id``, each
    in the order of the draw and in files of at most ``file_rows``. Different ballots are kept on the
    executors' disks meanwhile, and a lost part is made again."""
    keyed = audits.keyed_ballots(ballots, year).persist(StorageLevel.DISK_ONLY)
    drawn = audits.audit_draw(keyed, factor)
    part = F.floor((F.col("draw_no") - 1) / file_rows)
    laid_out = drawn.repartition("county_id", part).sortWithinPartitions("county_id", "draw_no")
    try:
        return commit_output(ballots.sparkSession, output_path, lambda t: laid_out.write.option(
            "maxRecordsPerFile", file_rows).partitionBy("county_id").parquet(t))
    finally:
        keyed.unpersist()


@contextmanager
def _parsed_ballots(
    lines: DataFrame, line_col: str, on_malformed: str, quarantine_path: str | None,
    keep: tuple[str, ...] = (),
) -> Iterator[DataFrame]:
    """Typed ballots from raw lines, for the length of a ``with`` block.

    With ``on_malformed='drop'`` and a ``quarantine_path`` the malformed lines are
    written there with their reasons, partitioned by ``keep``. The raw lines are
    then read and parsed once: the parsed rows are kept on the executors' disks
    until the block ends, and a lost part is parsed again."""
    if on_malformed != "drop" or quarantine_path is None:
        yield parse_ballot_lines(lines, line_col, on_malformed, keep=keep)
        return
    checked = check_ballot_lines(lines, line_col, keep).persist(StorageLevel.DISK_ONLY)
    try:
        bad = checked.where("reason is not null").select(*keep, line_col, "reason")
        commit_output(lines.sparkSession, quarantine_path,
                      lambda t: bad.write.mode("errorifexists").partitionBy(*keep).parquet(t))
        yield checked.where("reason is null").select(*keep, *BALLOT_COLUMNS)
    finally:
        checked.unpersist()


def party_totals_job(
    lines: DataFrame, output_path: str, line_col: str = "line",
    on_malformed: str = "fail", quarantine_path: str | None = None,
) -> str:
    """One election's ballot lines to ordered ``party<TAB>votes`` files."""
    with _parsed_ballots(lines, line_col, on_malformed, quarantine_path) as ballots:
        totals = tallies.party_totals(ballots, year=None)
        return write_key_value(totals, output_path, ["party_id"], "votes")


def county_party_counts_job(
    lines: DataFrame, output_path: str, line_col: str = "line",
    on_malformed: str = "fail", quarantine_path: str | None = None,
) -> str:
    """One election's ballot lines to ordered ``county party<TAB>votes`` files."""
    with _parsed_ballots(lines, line_col, on_malformed, quarantine_path) as ballots:
        counts = tallies.county_party_counts(ballots, year=None)
        return write_key_value(counts, output_path, ["county_id", "party_id"], "votes")


def _tagged(lines_by_year: dict[int, DataFrame], line_col: str) -> DataFrame:
    """The lines of several elections with ``year`` taken from which input a line
    came from."""
    parts = [lines.select(F.col(line_col).alias("line"), F.lit(int(year)).alias("year"))
             for year, lines in lines_by_year.items()]
    return reduce(DataFrame.unionByName, parts)


def swing_job(
    lines_by_year: dict[int, DataFrame], work_path: str, before: int = 2006, after: int = 2008,
    line_col: str = "line", on_malformed: str = "fail", quarantine_root: str | None = None,
) -> dict[str, str]:
    """Two elections' ballot lines (the year is given by which input a line comes
    from) to the percentage swing of each county and party cell.

    Stage 1 writes ``counts`` (county, party, year, votes) as Parquet. Stage 2
    reads it back and writes ``swing`` as ordered ``county party<TAB>swing``
    files, leaving out cells without an earlier count (no defined swing)."""
    spark = next(iter(lines_by_year.values())).sparkSession
    counts_path = f"{work_path}/counts"
    swing_path = f"{work_path}/swing"
    lines = _tagged(lines_by_year, line_col)
    with _parsed_ballots(lines, "line", on_malformed, quarantine_root, ("year",)) as ballots:
        counts = tallies.county_party_year_counts(ballots)
        commit_output(spark, counts_path, lambda t: counts.write.mode("errorifexists").parquet(t))
    swing = swing_from_counts(spark.read.parquet(counts_path), before, after)
    write_key_value(swing.where(F.col("swing_pct").isNotNull()), swing_path,
                    ["county_id", "party_id"], "swing_pct")
    return {"counts": counts_path, "swing": swing_path}


def swing_from_counts(counts: DataFrame, before: int = 2006, after: int = 2008) -> DataFrame:
    """``(county_id, party_id, votes_before, votes_after, swing_pct)`` from a saved
    ``(county_id, party_id, year, votes)`` tally."""
    return snapshots.with_swing(snapshots.pair_period_sums(counts, before, after))


def party_change_job(
    lines_by_year: dict[int, DataFrame], work_path: str, before: int = 2006, after: int = 2008,
    line_col: str = "line", on_malformed: str = "fail", quarantine_root: str | None = None,
) -> dict[str, str]:
    """Two elections' ballot lines to the voters who changed party.

    Stage 1 writes ``voter_counts`` (voter, party, year, ballots) as Parquet.
    Stage 2 reads it back and writes ``switchers`` as ordered
    ``voter from to<TAB>1`` files. Stage 3 reads those files back and writes
    ``transitions`` as ordered ``from to<TAB>voters`` files."""
    spark = next(iter(lines_by_year.values())).sparkSession
    counts_path = f"{work_path}/voter_counts"
    switchers_path = f"{work_path}/switchers"
    transitions_path = f"{work_path}/transitions"

    lines = _tagged(lines_by_year, line_col)
    with _parsed_ballots(lines, "line", on_malformed, quarantine_root, ("year",)) as ballots:
        counts = tallies.voter_party_year_counts(ballots)
        commit_output(spark, counts_path, lambda t: counts.write.mode("errorifexists").parquet(t))

    switchers = snapshots.party_switchers(spark.read.parquet(counts_path), before, after)
    write_key_value(switchers.withColumn("one", F.lit(1)), switchers_path,
                    ["voter_id", "from_party", "to_party"], "one")

    written = read_key_value(
        spark, switchers_path,
        [("voter_id", "bigint"), ("from_party", "int"), ("to_party", "int")], "n",
    )
    pairs = written.groupBy("from_party", "to_party").agg(F.sum("n").alias("voters"))
    write_key_value(pairs, transitions_path, ["from_party", "to_party"], "voters")
    return {"voter_counts": counts_path, "switchers": switchers_path,
            "transitions": transitions_path}


def load_ballots_job(
    lines: DataFrame, output_root: str, line_col: str = "line", year_col: str = "election_year",
    id_col: str = "line_id", resume: bool = False,
) -> dict[str, str]:
    """Load raw ballot lines into ``ballots`` (Parquet, partitioned by ``year``:
    ``id_col, voter_id, county_id, party_id, year``) and set malformed lines aside
    in ``quarantine`` (Parquet: ``id_col, year_col, file_name?, line, reason``).

    Both tables are committed together by one rename of ``output_root``. An existing
    output is refused, unless ``resume`` says that this is a rerun of the same load:
    then a load that was stopped before the rename starts afresh, and one that
    finished is left as it is, so each line is loaded once."""
    spark = lines.sparkSession
    out = {"ballots": f"{output_root}/ballots", "quarantine": f"{output_root}/quarantine"}
    if resume and path_exists(spark, output_root):
        return out
    extra = [c for c in ("file_name",) if c in lines.columns]
    checked = check_ballot_lines(lines, line_col, [id_col, year_col, *extra]).persist(StorageLevel.DISK_ONLY)
    typed = checked.where("reason is null").select(
        id_col, *BALLOT_COLUMNS, F.col(year_col).cast("int").alias("year"))
    bad = checked.where("reason is not null").select(id_col, year_col, *extra, line_col, "reason")

    def write(target: str) -> None:
        typed.write.mode("errorifexists").partitionBy("year").parquet(f"{target}/ballots")
        bad.write.mode("errorifexists").parquet(f"{target}/quarantine")

    try:
        commit_output(spark, output_root, write)
    finally:
        checked.unpersist()
    return out
