"""``key<TAB>integer`` result files, where a key of several fields is joined by
single spaces, as written by counting jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.functions.keys import joined_key
from tallyho.functions.parsing import digits_fit, fail_unless, field, parse_digits, split_all
from tallyho.sources.files import commit_output

NUMERIC_KEY_TYPES = ("int", "bigint")


def key_value_valid(
    line: Column, key_types: list[str], signed_value: bool = True
) -> Column:
    """True when ``line`` has exactly one TAB, an integer value fitting 64 bits
    after it and, before it, exactly ``len(key_types)`` fields separated by single
    spaces. Numeric key fields must be ASCII digits fitting their type; a
    ``string`` key field must be non-empty."""
    parts = split_all(line, "\t")
    key = field(parts, 0)
    value = field(parts, 1)
    key_parts = split_all(key, " ")
    checks = [
        line.isNotNull(),
        F.size(parts) == 2,
        digits_fit(value, "bigint", signed=signed_value),
        F.size(key_parts) == len(key_types),
    ]
    for i, type_name in enumerate(key_types):
        part = field(key_parts, i)
        if type_name in NUMERIC_KEY_TYPES:
            checks.append(digits_fit(part, type_name))
        else:
            checks.append(F.length(part) > 0)
    valid = checks[0]
    for check in checks[1:]:
        valid = valid & check
    return F.coalesce(valid, F.lit(False))


def parse_key_value(
    lines: DataFrame,
    key_schema: list[tuple[str, str]],
    value_col: str = "value",
    line_col: str = "line",
    on_malformed: str = "fail",
    signed_value: bool = True,
    keep: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Typed ``(*keep, *keys, value)`` rows from result-file lines.

    ``key_schema`` lists ``(name, type)`` for each space-joined key field, with
    type ``int``, ``bigint`` or ``string``. Values are ``bigint``, so counts above
    2^31 are kept exactly. Malformed lines fail the read by default or are left
    out with ``on_malformed='drop'``.
    """
    if on_malformed not in ("fail", "drop"):
        raise ValueError("on_malformed must be 'fail' or 'drop'")
    line = F.col(line_col)
    valid = key_value_valid(line, [t for _, t in key_schema], signed_value)
    if on_malformed == "fail":
        checked = lines.where(
            fail_unless(valid, F.concat(F.lit("malformed result line: "),
                                        F.coalesce(line, F.lit("<null>"))))
        )
    else:
        checked = lines.where(valid)
    parts = split_all(line, "\t")
    key_parts = split_all(field(parts, 0), " ")
    keys = []
    for i, (name, type_name) in enumerate(key_schema):
        part = field(key_parts, i)
        keys.append((parse_digits(part, type_name) if type_name in NUMERIC_KEY_TYPES
                     else part).alias(name))
    value = parse_digits(field(parts, 1), "bigint").alias(value_col)
    return checked.select(*keep, *keys, value)


def read_key_value(
    spark: SparkSession,
    path: str | list[str],
    key_schema: list[tuple[str, str]],
    value_col: str = "value",
    on_malformed: str = "fail",
    line_sep: str | None = None,
) -> DataFrame:
    """Scan result files (a file or a folder) into typed key columns and a value.

    Lines end with LF, CR or both, as files from elsewhere may have it. For files
    written by :func:`write_key_value` pass ``line_sep="\\n"``, which keeps a carriage
    return inside a key."""
    raw = spark.read.text(path, lineSep=line_sep)
    return parse_key_value(raw, key_schema, value_col, line_col="value",
                           on_malformed=on_malformed)


def sort_by_key(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Rows ordered by the UTF-8 bytes of their space-joined key text, so
    ``100 3`` precedes ``1000 1`` and ``10007`` precedes ``1010``. A NULL key
    field sorts as the empty string. Spark range-partitions the rows, so the
    order also holds across output partitions."""
    return df.orderBy(joined_key(*key_cols))


def key_value_lines(
    df: DataFrame, key_cols: list[str], value_col: str, num_files: int | None = None
) -> DataFrame:
    """``(line)`` rows: ``key<TAB>value``, unquoted, in key byte order across
    partitions. ``num_files`` fixes the number of range partitions."""
    keyed = df.select(joined_key(*key_cols).alias("_key"),
                      F.col(value_col).cast("string").alias("_value"))
    if num_files is None:
        ordered = keyed.orderBy("_key")
    else:
        ordered = keyed.repartitionByRange(num_files, "_key").sortWithinPartitions("_key")
    return ordered.select(F.concat_ws("\t", "_key", "_value").alias("line"))


def write_key_value(
    df: DataFrame,
    path: str,
    key_cols: list[str],
    value_col: str,
    num_files: int | None = None,
) -> str:
    """Write ``key<TAB>value`` text part files ordered by key bytes across all
    files. Nothing is quoted or escaped. Fails if ``path`` exists; the folder
    appears only once complete. ``num_files`` fixes the number of part files;
    by default the sort's range partitioning decides."""
    spark = df.sparkSession
    lines = key_value_lines(df, key_cols, value_col, num_files)

    def write(target: str) -> None:
        lines.write.mode("errorifexists").text(target)

    return commit_output(spark, path, write)
