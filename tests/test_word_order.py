"""Word pairs across line breaks, the stored word index, word weights, and their plans."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tallyho.operators import text, word_order
from tallyho.plans import jobs


@pytest.mark.parametrize("slice_bits", [(1, 2), (2, 5), (20, 42)])
def test_pairs_cross_lines_and_slices(spark, slice_bits):
    # Made-up lines: blank and NULL ones between others, gaps between ids, negative ids.
    rng = random.Random(5)
    rows = [(book, at, rng.choice(["", None, " \t", "a", "a b", " a b\tc a a "]))
            for book in (1, 2, None) for at in rng.sample(range(-40, 90), 60)] + [(3, 1, None), (4, -2 ** 63, "b"), (4, 2 ** 63 - 1, "c")]
    expected = Counter()
    for book in {r[0] for r in rows}:
        words = [w for _, _, line in sorted((r for r in rows if r[0] == book), key=lambda r: r[1]) for w in (line or "").split()]
        expected.update(zip(words, words[1:]))
    lines = spark.createDataFrame(rows, "book_id long, line_id long, text string")
    found = word_order.word_pair_counts(lines, "book_id", "line_id", slice_bits=slice_bits)
    assert {(r.word, r.next_word): r.n for r in found.collect()} == expected


def test_one_word_is_found_without_reading_the_whole_index(spark, sf001_dir, scratch):
    lines = spark.read.parquet(f"{sf001_dir}/text_lines.parquet")
    index = jobs.index_words_job(lines, f"{scratch}/index", buckets=64)
    found = jobs.find_words(spark, index, ["the"], buckets=64)
    rows = {(r.line_id, r.book_id): r.positions for r in found.collect()}
    assert rows == {
        (r.line_id, r.book_id): [i + 1 for i, w in enumerate(words) if w == "the"] for r in lines.collect()
        if "the" in (words := [w for w in (r.text or "").replace("\t", " ").replace("\f", " ").replace("\r", " ").replace("\n", " ").split(" ") if w])
    }
    plan = found._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    files = spark.read.parquet(index).select("_metadata.file_path").distinct().count()
    assert plan.metrics().apply("numFiles").value() <= files / 32
    assert {r.word for r in jobs.find_words(spark, index, ["the", "and", "no such word"]).collect()} == {"the", "and"}


def test_index_sorts_once_and_keeps_odd_lines(spark):
    # Made-up lines: a word on both sides of a stretch's end, repeated ids, NULL ids, books and texts.
    rows = [(1, 1, "a b a"), (1, 1, "b a"), (1, 2, "a"), (2, None, "a a"), (2, None, "c"), (None, 1, "a"), (None, 1, "b a"),
            (3, 1, None), (4, 1, " \t"), (5, 1, "x y x " * 1500)]
    expected = {}
    for line, book, text in rows:
        for at, word in enumerate((text or "").split(), 1):
            expected.setdefault((word, line, book), []).append(at)
    index = word_order.word_index(spark.createDataFrame(rows, "line_id long, book_id long, text string"), "line_id", ["book_id"])
    found = {(r.word, r.line_id, r.book_id): r.positions for r in index.collect()}
    assert found == {key: sorted(places) for key, places in expected.items()}
    assert index.count() == len(expected)
    plan = index._jdf.queryExecution().executedPlan().toString()
    plan = plan[:plan.find("Initial Plan")]
    assert plan.count("Sort [") == 1 and plan.count("Exchange") == 1 and "Aggregate" not in plan


def test_word_weights_read_the_lines_once(spark, sf001_dir):
    lines = spark.read.parquet(f"{sf001_dir}/text_lines.parquet")
    weights = text.word_weights_by_group(lines, "book_id")
    weights.collect()
    plan = weights._jdf.queryExecution().executedPlan().toString().split("Initial Plan")
    assert sum(part.count("FileScan") - part.count("ReusedExchange") for part in plan[:1]) <= 1
