"""Corpus queries over a data folder: ``f(spark, data_dir) -> DataFrame``.

``text_lines`` holds one row per line of plain-text books (``line_id``,
``book_id``, ``text``); ``documents`` holds whole multi-line documents. The
SQL constants state the same results for DuckDB over those tables and serve as
test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators import text as ops
from tallyho.plans.tables import read_table
from tallyho.session import fresh_path
from tallyho.sources.key_value import write_key_value


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_id, pos, word)``: every token occurrence with its 1-based position."""
    return ops.tokenize(_lines(spark, data_dir), keep=["line_id"])


def palindrome_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_id, pos, word)`` of the palindromic token occurrences; ``pos``
    counts all tokens of the line."""
    return ops.filter_palindromes(tokenize(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, n)`` over the whole corpus."""
    return ops.word_count(_lines(spark, data_dir))


def palindrome_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, n)`` of the palindromic tokens."""
    return ops.palindrome_count(_lines(spark, data_dir))


def word_count_top_k(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """``(rank, word, n)``: the ``k`` most frequent tokens."""
    return ops.top_words(ops.word_count(_lines(spark, data_dir)), k)


def word_count_by_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(book_id, word, n)``: token counts within each book."""
    return ops.word_count_by_group(_lines(spark, data_dir), "book_id")


def book_word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(book_id, word, n, books, weight)``: how characteristic each word is of each book: its
    count there, weighed by how few books use it."""
    return ops.word_weights_by_group(_lines(spark, data_dir), "book_id").withColumnRenamed("groups", "books")


def corpus_token_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of corpus totals: lines, tokens, distinct words, palindromes."""
    return ops.corpus_token_stats(_lines(spark, data_dir))


def documents_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, n)`` over the shared document collection; line breaks inside a
    document separate tokens like any other separator."""
    return ops.word_count(read_table(spark, data_dir, "documents"))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: estimated number of distinct tokens (HyperLogLog sketch)."""
    return ops.approx_distinct_words(_lines(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, est_n)``: tokens making up at least 0.5% of all tokens."""
    return ops.heavy_hitters(_lines(spark, data_dir), min_fraction=0.005)


def word_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line)``: the corpus word count written as ``word<TAB>n`` result files
    in key order under the shared folder, then read back line by line."""
    out = fresh_path(spark, "word-count-lines")
    write_key_value(ops.word_count(_lines(spark, data_dir)), out, ["word"], "n")
    return spark.read.text(out, lineSep="\n").select(F.col("value").alias("line"))


# DuckDB twins. The token pattern is the same character class as
# tallyho.functions.text.TOKEN_REGEX; reversing a string's code points uses
# string_split(w, '') because DuckDB's reverse() works on grapheme clusters.
TOKENS_SQL = r"""
SELECT line_id, CAST(pos AS INTEGER) AS pos, toks[pos] AS word
FROM (
  SELECT line_id, toks, unnest(range(1, len(toks) + 1)) AS pos
  FROM (SELECT line_id, regexp_extract_all(text, '[^ \t\n\r\f]+') AS toks FROM text_lines)
)
"""

PALINDROME_TOKENS_SQL = r"""
SELECT * FROM (""" + TOKENS_SQL + r""")
WHERE word = array_to_string(list_reverse(string_split(word, '')), '')
"""

WORD_COUNT_SQL = r"""
SELECT word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word
"""

PALINDROME_COUNT_SQL = r"""
SELECT word, n FROM (""" + WORD_COUNT_SQL + r""")
WHERE word = array_to_string(list_reverse(string_split(word, '')), '')
"""

WORD_COUNT_TOP_K_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM (""" + WORD_COUNT_SQL + r""")
ORDER BY n DESC, word
LIMIT 100
"""

WORD_COUNT_BY_BOOK_SQL = r"""
SELECT book_id, word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT book_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY book_id, word
"""

BOOK_WORD_WEIGHTS_SQL = r"""
WITH counts AS (""" + WORD_COUNT_BY_BOOK_SQL + r""")
SELECT book_id, word, n, CAST(count(*) OVER (PARTITION BY word) AS BIGINT) AS books,
       n * ln((SELECT CAST(count(DISTINCT book_id) AS DOUBLE) FROM counts) / count(*) OVER (PARTITION BY word)) AS weight
FROM counts
"""

CORPUS_TOKEN_STATS_SQL = r"""
WITH wc AS (""" + WORD_COUNT_SQL + r"""),
flagged AS (
  SELECT n, word = array_to_string(list_reverse(string_split(word, '')), '') AS pal FROM wc
)
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM text_lines) AS lines,
  CAST(coalesce(sum(n), 0) AS BIGINT) AS tokens,
  CAST(count(*) AS BIGINT) AS distinct_words,
  CAST(coalesce(sum(n) FILTER (WHERE pal), 0) AS BIGINT) AS palindromes,
  CAST(count(*) FILTER (WHERE pal) AS BIGINT) AS distinct_palindromes
FROM flagged
"""

DOCUMENTS_WORD_COUNT_SQL = r"""
SELECT word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents)
GROUP BY word
"""

APPROX_TOP_WORDS_SQL = r"""
WITH wc AS (""" + WORD_COUNT_SQL + r""")
SELECT word, CAST(n AS DOUBLE) AS est_n
FROM wc
WHERE CAST(n AS DOUBLE) >= CAST(0.005 AS DOUBLE) * (SELECT CAST(sum(n) AS DOUBLE) FROM wc)
"""

WORD_COUNT_LINES_SQL = r"""
SELECT word || chr(9) || CAST(n AS VARCHAR) AS line FROM (""" + WORD_COUNT_SQL + r""")
"""
