"""Operators over ``key<TAB>value`` result lines written by earlier counting jobs:
merging word counts, checking files against their folder's key layout, and
re-running the last stage of the transition job from switcher files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.sources.key_value import key_value_valid, parse_key_value

# Key layout of each result folder: one (name, type) pair per space-joined field.
FOLDER_KEYS = {
    "word_counts": [("word", "string")],
    "county_party_votes": [("county_id", "int"), ("party_id", "int")],
    "county_party_swing": [("county_id", "int"), ("party_id", "int")],
    "voter_party_changes": [("voter_id", "bigint"), ("from_party", "int"), ("to_party", "int")],
}


def folder_of(file_name: Column) -> Column:
    """The folder part of a result file name: the text before the first slash."""
    return F.substring_index(file_name, "/", 1)


def in_folder(lines: DataFrame, folder: str, file_col: str = "file_name") -> DataFrame:
    """Lines of the files under ``folder/``."""
    return lines.where(F.col(file_col).startswith(folder + "/"))


def invalid_result_lines(lines: DataFrame, line_col: str = "line", file_col: str = "file_name") -> DataFrame:
    """Rows whose line does not fit its folder's key layout (see ``FOLDER_KEYS``);
    lines in folders of unknown layout are reported too. Values may be signed."""
    folder = folder_of(F.col(file_col))
    line = F.col(line_col)
    valid = F.lit(False)
    for name, schema in reversed(list(FOLDER_KEYS.items())):
        valid = F.when(folder == F.lit(name), key_value_valid(line, [t for _, t in schema])).otherwise(valid)
    return lines.where(~valid)


def merge_word_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(word, n)``: word-count lines from several part files or runs summed
    per word. Valid lines have one TAB, a non-empty key without spaces and an
    unsigned value fitting 64 bits; other lines are left out."""
    parsed = parse_key_value(
        lines, [("word", "string")], value_col="n", line_col=line_col,
        on_malformed="drop", signed_value=False,
    )
    return parsed.groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))


def transitions_from_switcher_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(from_party, to_party, voters)``: sum of the values of valid
    ``voter from to<TAB>n`` lines per party pair; invalid lines are left out and
    equal-party rows kept as they are."""
    parsed = parse_key_value(
        lines, FOLDER_KEYS["voter_party_changes"], value_col="n", line_col=line_col,
        on_malformed="drop",
    )
    return parsed.groupBy("from_party", "to_party").agg(F.sum("n").cast("bigint").alias("voters"))
