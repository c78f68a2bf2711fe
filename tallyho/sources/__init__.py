"""Readers and writers: plain text lines, ballot TSV files, key/value result files."""

from tallyho.sources.ballot_files import (
    malformed_reason,
    parse_ballot_lines,
    quarantine_ballot_lines,
    read_ballot_lines,
    read_ballot_snapshots,
    read_ballots,
)
from tallyho.sources.files import commit_output, path_exists
from tallyho.sources.key_value import (
    key_value_lines,
    parse_key_value,
    read_key_value,
    sort_by_key,
    write_key_value,
)
from tallyho.sources.text import read_text_lines

__all__ = [
    "commit_output",
    "key_value_lines",
    "malformed_reason",
    "parse_ballot_lines",
    "parse_key_value",
    "path_exists",
    "quarantine_ballot_lines",
    "read_ballot_lines",
    "read_ballot_snapshots",
    "read_ballots",
    "read_key_value",
    "read_text_lines",
    "sort_by_key",
    "write_key_value",
]
