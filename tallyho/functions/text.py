"""Column expressions for whitespace tokens and palindromes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five characters that separate tokens: space, TAB, LF, CR and form feed.
# Vertical tab, no-break space and every other character belong to tokens.
SEPARATORS = " \t\n\r\f"

# Java regex for one token: a maximal run of non-separator characters.
TOKEN_REGEX = r"[^ \t\n\r\f]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: str | Column) -> Column:
    """Array of the tokens of ``text``, in order; empty for NULL or blank text.

    Uses a regex extract rather than a split so that leading separators never
    yield an empty token. Runs inside whole-stage codegen.
    """
    return F.coalesce(
        F.regexp_extract_all(_col(text), F.lit(TOKEN_REGEX), 0),
        F.array().cast("array<string>"),
    )


def is_palindrome(word: str | Column) -> Column:
    """True when the word equals its reverse, compared by Unicode code points.

    Case-sensitive and punctuation-sensitive; Spark's ``reverse`` reverses code
    points, so a lone emoji qualifies and a letter followed by a combining mark
    does not.
    """
    w = _col(word)
    return w == F.reverse(w)
