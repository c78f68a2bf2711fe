"""Tokens, palindromes and word counts on small hand-built corpora."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyho.operators import text as ops

# A made-up corpus with separators, punctuation and palindromes.
CORPUS = ["did Did did. did", 'a\tnoon  "5"', "", "*** a"]


def lines_df(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_id long, text string")


def as_dict(df):
    return {r["word"]: r["n"] for r in df.collect()}


def test_word_count_fixture(spark):
    got = as_dict(ops.word_count(lines_df(spark, CORPUS)))
    assert got == {'"5"': 1, "***": 1, "Did": 1, "a": 2, "did": 2, "did.": 1, "noon": 1}


def test_palindrome_count_fixture(spark):
    got = as_dict(ops.palindrome_count(lines_df(spark, CORPUS)))
    assert got == {'"5"': 1, "***": 1, "a": 2, "did": 2, "noon": 1}


def test_palindrome_count_is_word_count_filtered(spark):
    df = lines_df(spark, CORPUS + ["noon, level Level x"])
    words = as_dict(ops.word_count(df))
    pals = as_dict(ops.palindrome_count(df))
    assert pals == {w: n for w, n in words.items() if w == w[::-1]}


def test_blank_and_null_lines_give_no_tokens(spark):
    df = lines_df(spark, ["", "   \t  ", None, "\f\r\n"])
    assert ops.tokenize(df, keep=["line_id"]).count() == 0
    assert ops.word_count(df).count() == 0


def test_only_five_separators_split(spark):
    # vertical tab and no-break space belong to the token
    df = lines_df(spark, ["b\x0bc d"])
    assert [r.word for r in ops.tokenize(df).collect()] == ["b\x0bc d"]


def test_positions_and_rejoin_law(spark):
    text = "  one\ttwo \f three  "
    rows = ops.tokenize(lines_df(spark, [text]), keep=["line_id"]).orderBy("pos").collect()
    assert [(r.pos, r.word) for r in rows] == [(1, "one"), (2, "two"), (3, "three")]
    assert " ".join(r.word for r in rows) == "one two three"


def test_palindrome_code_points(spark):
    df = spark.createDataFrame(
        [("été",), ("\U0001F600",), ("Did",), ("é",), ("noon,",), ("***",)], "word string"
    )
    kept = {r.word for r in ops.filter_palindromes(df).collect()}
    assert kept == {"été", "\U0001F600", "***"}


def test_top_words_orders_by_count_then_bytes(spark):
    df = lines_df(spark, ["b a c b a z", "Z a"])
    rows = ops.top_words(ops.word_count(df), k=3).collect()
    assert [(r["rank"], r.word, r.n) for r in rows] == [(1, "a", 3), (2, "b", 2), (3, "Z", 1)]


def test_top_words_with_fewer_words_than_k(spark):
    rows = ops.top_words(ops.word_count(lines_df(spark, ["x y"])), k=10).collect()
    assert len(rows) == 2


def test_corpus_token_stats(spark):
    row = ops.corpus_token_stats(lines_df(spark, CORPUS + [None])).collect()[0]
    assert row.asDict() == {
        "lines": 5, "tokens": 9, "distinct_words": 7, "palindromes": 7,
        "distinct_palindromes": 5,
    }


def test_corpus_token_stats_empty(spark):
    row = ops.corpus_token_stats(lines_df(spark, [None, ""])).collect()[0]
    assert row.asDict() == {
        "lines": 2, "tokens": 0, "distinct_words": 0, "palindromes": 0,
        "distinct_palindromes": 0,
    }


def test_word_count_by_group_sums_to_word_count(spark):
    df = spark.createDataFrame(
        [(1, 1, "a b a"), (2, 2, "a c"), (3, 1, None)], "line_id long, book_id long, text string"
    )
    by_book = ops.word_count_by_group(df, "book_id")
    summed = {r.word: r.n for r in by_book.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    assert summed == as_dict(ops.word_count(df))


def test_counts_do_not_depend_on_partitioning(spark):
    df = lines_df(spark, CORPUS * 7)
    assert as_dict(ops.word_count(df.repartition(5))) == as_dict(ops.word_count(df.coalesce(1)))


def test_approx_distinct_words_close(spark, sf01_dir):
    from tallyho.plans import corpus

    exact = corpus.corpus_token_stats(spark, sf01_dir).collect()[0].distinct_words
    est = corpus.approx_distinct_words(spark, sf01_dir).collect()[0].distinct_words
    assert abs(est - exact) <= 0.05 * exact


def test_heavy_hitters_bounds(spark, sf01_dir):
    from tallyho.plans import corpus

    counts = {r.word: r.n for r in corpus.word_count(spark, sf01_dir).collect()}
    total = sum(counts.values())
    got = {r.word: r.est_n for r in corpus.approx_top_words(spark, sf01_dir).collect()}
    must = {w for w, n in counts.items() if n >= 0.005 * total}
    assert must <= set(got)
    assert all(counts[w] >= 0.0025 * total for w in got)
    assert all(abs(got[w] - counts[w]) <= 0.02 * counts[w] for w in got)


def test_approx_distinct_words_small_corpus_is_exact(spark):
    df = lines_df(spark, [" ".join(f"w{i}" for i in range(300)), "w1 w2 x"])
    assert ops.approx_distinct_words(df).collect()[0].distinct_words == 301.0
