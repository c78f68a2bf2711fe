"""Key text as written in ``key<TAB>value`` result files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def joined_key(*cols: str | Column) -> Column:
    """Key fields as decimal text joined by single spaces; a NULL field is written
    as the empty string. Spark compares strings by their UTF-8 bytes, so ordering
    by this column gives the byte order of the written key."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    return F.concat_ws(" ", *parts)
