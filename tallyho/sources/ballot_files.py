"""Headerless tab-separated ballot files: ``voter<TAB>county<TAB>party``.

A line is valid when it has at least three TAB-separated fields and the first
three are non-empty runs of ASCII digits whose values fit ``bigint``, ``int`` and
``int``. Leading zeros are allowed; fields after the third are ignored. Headers,
blank or short lines, spaces, signs, non-ASCII digits and overflowing numbers
make a line malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.functions.parsing import digits_fit, fail_unless, field, parse_digits, split_all

BALLOT_COLUMNS = ("voter_id", "county_id", "party_id")

# Validation failures, in the order lines are checked.
REASONS = ("too_few_fields", "bad_voter", "bad_county", "bad_party")


def malformed_reason(line: Column) -> Column:
    """The first check a ballot line fails, or NULL when the line is valid."""
    parts = split_all(line, "\t")
    return (
        F.when(line.isNull() | (F.size(parts) < 3), F.lit("too_few_fields"))
        .when(~digits_fit(field(parts, 0), "bigint"), F.lit("bad_voter"))
        .when(~digits_fit(field(parts, 1), "int"), F.lit("bad_county"))
        .when(~digits_fit(field(parts, 2), "int"), F.lit("bad_party"))
    )


def _typed_fields(line: Column) -> list[Column]:
    parts = split_all(line, "\t")
    return [
        parse_digits(field(parts, 0), "bigint").alias("voter_id"),
        parse_digits(field(parts, 1), "int").alias("county_id"),
        parse_digits(field(parts, 2), "int").alias("party_id"),
    ]


def parse_ballot_lines(
    lines: DataFrame,
    line_col: str = "line",
    on_malformed: str = "fail",
    keep: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Typed ``(*keep, voter_id, county_id, party_id)`` rows from raw ballot lines.

    ``on_malformed='fail'`` (default) raises on the first malformed line;
    ``'drop'`` leaves malformed lines out (see :func:`quarantine_ballot_lines`
    for the set-aside rows). The check sits in a ``where`` before the projection,
    so selecting one output column still validates all three fields.
    """
    if on_malformed not in ("fail", "drop"):
        raise ValueError("on_malformed must be 'fail' or 'drop'")
    line = F.col(line_col)
    reason = malformed_reason(line)
    if on_malformed == "fail":
        checked = lines.where(
            fail_unless(
                reason.isNull(),
                F.concat(F.lit("malformed ballot line ("), reason, F.lit("): "),
                         F.coalesce(line, F.lit("<null>"))),
            )
        )
    else:
        checked = lines.where(reason.isNull())
    return checked.select(*keep, *_typed_fields(line))


def check_ballot_lines(
    lines: DataFrame, line_col: str = "line", keep: list[str] | tuple[str, ...] = ()
) -> DataFrame:
    """``(*keep, line, reason, voter_id, county_id, party_id)`` for every ballot
    line, parsed once for jobs that need both kinds: a valid line has typed fields
    and no ``line`` or ``reason``, a malformed one the reverse."""
    reason = malformed_reason(F.col(line_col))
    typed = [F.when(F.col("reason").isNull(), c).alias(n)
             for c, n in zip(_typed_fields(F.col(line_col)), BALLOT_COLUMNS)]
    bad = F.when(F.col("reason").isNotNull(), F.col(line_col)).alias(line_col)
    return lines.select(*keep, line_col, reason.alias("reason")).select(*keep, bad, "reason", *typed)


def quarantine_ballot_lines(
    lines: DataFrame, line_col: str = "line", keep: list[str] | tuple[str, ...] = ()
) -> DataFrame:
    """Malformed ballot lines with the first reason each fails:
    ``(*keep, line, reason)``."""
    reason = malformed_reason(F.col(line_col))
    return (
        lines.select(*keep, F.col(line_col), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def read_ballots(
    spark: SparkSession, path: str | list[str], on_malformed: str = "fail"
) -> DataFrame:
    """Scan ballot files (a file or a folder) into ``(voter_id, county_id, party_id)``."""
    raw = spark.read.text(path)
    return parse_ballot_lines(raw, line_col="value", on_malformed=on_malformed)


def read_ballot_snapshots(
    spark: SparkSession, paths_by_year: dict[int, str], on_malformed: str = "fail"
) -> DataFrame:
    """Ballot files of several elections, one path per year, stacked with a
    ``year`` column taken from which path a line came from."""
    frames = [
        read_ballots(spark, path, on_malformed).withColumn("year", F.lit(int(year)))
        for year, path in paths_by_year.items()
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def read_ballot_lines(spark: SparkSession, paths_by_year: dict[int, str]) -> DataFrame:
    """Raw lines of several elections' ballot files as
    ``(line_id, election_year, file_name, line)``, the input of the load job.

    ``file_name`` comes from the file metadata column; ``line_id`` is unique
    across all inputs and stable when a task is retried (it is derived from the
    input split and the row's position in it), though not consecutive."""
    frames = [
        spark.read.text(path).select(
            F.lit(int(year)).alias("election_year"),
            F.col("_metadata.file_path").alias("file_name"),
            F.col("value").alias("line"),
        )
        for year, path in paths_by_year.items()
    ]
    lines = frames[0]
    for frame in frames[1:]:
        lines = lines.unionByName(frame)
    return lines.select(F.monotonically_increasing_id().alias("line_id"), "*")
