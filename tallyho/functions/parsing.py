"""Column expressions that validate and parse fields of delimited text lines.

Spark's casts trim spaces and accept signs, so every numeric field is first
checked against an ASCII-digit pattern and only then range-checked with
``try_cast``. All checks are plain expressions and stay in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = r"\A[0-9]+\z"
SIGNED_DIGITS = r"\A-?[0-9]+\z"


def split_all(text: Column, sep: str) -> Column:
    """Split on a literal one-character separator, keeping empty fields."""
    pattern = sep if sep in (" ", "\t") else "\\Q" + sep + "\\E"
    return F.split(text, F.lit(pattern), -1)


def field(parts: Column, index: int) -> Column:
    """The ``index``-th (0-based) element of a split, NULL when absent."""
    return F.get(parts, index)


def digits_fit(value: Column, type_name: str, signed: bool = False) -> Column:
    """True when ``value`` is a run of ASCII digits (optionally with a leading
    minus) whose number fits ``type_name`` ('int' or 'bigint')."""
    pattern = SIGNED_DIGITS if signed else DIGITS
    return F.coalesce(
        value.rlike(pattern) & value.try_cast(type_name).isNotNull(), F.lit(False)
    )


def parse_digits(value: Column, type_name: str) -> Column:
    """The number in a field already checked with :func:`digits_fit`."""
    return value.try_cast(type_name)


def fail_unless(valid: Column, message: Column) -> Column:
    """A filter predicate that is true for valid rows and raises on the first
    invalid one. Put it in a ``where`` ahead of any projection, so column pruning
    cannot remove the check."""
    return F.when(valid, F.lit(True)).otherwise(F.raise_error(message))
