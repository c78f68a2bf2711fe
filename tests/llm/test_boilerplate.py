"""Lines go if enough sites share them, and only from documents that hold more than them."""

import random
from collections import defaultdict

from tallyho.llm import boilerplate

# Made up for the test.
NOTICE = "All rights reserved by nobody."


def test_shared_lines_go_and_the_rest_stays(spark):
    rng = random.Random(1)
    rows = [(i, f"Own line {i} with several words of its own.\n {NOTICE}\n\nEnd {i} of it all, at last.", f"s{i % 12}", i) for i in range(40)]
    rows += [(100 + i, f"Only nine sites\nhave this first line {i} in common", f"s{i % 9}", 0) for i in range(30)]
    rows += [(200, NOTICE, "s1", 0), (201, None, "s1", 0), (202, "", None, 0), (203, "x" * 40 + "\n" + NOTICE, None, 0), (203, "other text", "s3", 0)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, key int").selectExpr("*", "1 as line", "2 as sites")
    found = boilerplate.remove_shared_lines(docs, min_sites=10, count_col="gone")
    assert found.columns == [*docs.columns, "gone"]
    expected = sorted((i, t.replace(f"\n {NOTICE}", "").replace(f"\n{NOTICE}", "") if t and t != NOTICE else t) for i, t, _, _ in rows
                      if t is not None)
    assert sorted((r.doc_id, r.text) for r in found.collect() if r.text is not None) == expected
    assert {r.gone for r in found.where("doc_id < 40").collect()} == {1}
    assert boilerplate.remove_shared_lines(docs.limit(0)).count() == 0


def test_each_place_of_a_shared_line_is_cut(spark):
    # Made up for the test: the shared line leads, ends, follows itself and stands between others.
    shapes = ["N\nown words\nN\nN\nmore own words\n", "own words first\nN", "N\n\nown words last", "only own words here"]
    rows = [(i, shapes[i % 4].replace("own", f"own {i}"), f"s{i}") for i in range(40)]
    rows += [(0, "another text of id 0\nwith lines\nof its own", "s0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = boilerplate.remove_shared_lines(docs, count_col="gone").collect()
    expected = [(i, "\n".join(line for line in t.split("\n") if line != "N"), t.split("\n").count("N")) for i, t, _ in rows]
    assert sorted((r.doc_id, r.text, r.gone) for r in found) == sorted(expected)


def test_short_documents_lose_notices_and_copies_stay_whole(spark):
    # Made up for the test: notices longer than what they accompany, and copies on many sites.
    rows = [(i, "\n".join([f"own {i}"] * (i % 7 + 1) + [NOTICE]), f"s{i}") for i in range(42)]
    story = [f"Line {n} of a story that many sites carry." for n in range(6)]
    copies = [(100 + i, [line + "!" * (n == i % 6) for n, line in enumerate(story)], f"s{i}") for i in range(30)]
    rows += [(i, "\n".join(lines), site) for i, lines, site in copies[:29]]
    rows += [(i, "\n".join([NOTICE, *lines]), site) for i, lines, site in copies[29:]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in boilerplate.remove_shared_lines(docs).collect()}
    assert found == {i: t.replace(f"\n{NOTICE}", "").replace(f"{NOTICE}\n", "") for i, t, _ in rows}


def test_template_pages_keep_only_their_bodies(spark):
    # Made up for the test: long navigation and footer around one short line that differs.
    top, end = ([f"{part} {n} of every page, the same on all sites" for n in range(5)] for part in ("Menu", "Footer"))
    rows = [(i, "\n".join([*top, f"body {i}", *end]), f"s{i % 20}") for i in range(60)]
    # The notice closes many copies of a story, and short documents elsewhere.
    story = "\n".join([*(f"Line {n} of a story that many sites carry." for n in range(6)), NOTICE])
    rows += [(100 + i, story, f"s{i}") for i in range(30)] + [(200 + i, f"own {i}\n{NOTICE}", f"s{i}") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in boilerplate.remove_shared_lines(docs).collect()}
    assert found == {i: f"body {i}" if i < 100 else story if i < 200 else f"own {i - 200}" for i, _, _ in rows}


def test_template_pages_of_which_most_have_the_same_body(spark):
    # Made up for the test: missing pages of many sites, all alike, and pages with a text of their own.
    top, end = ([f"{part} {n} of every page, the same on all sites" for n in range(5)] for part in ("Menu", "Footer"))
    rows = [(i, "\n".join([*top, "Page not found" if i < 60 else f"body {i}", *end]), f"s{i % 20}") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in boilerplate.remove_shared_lines(docs).collect()}
    assert found == {i: text if i < 60 else f"body {i}" for i, text, _ in rows}


def test_very_long_texts(spark):
    own = "\n".join(f"own line {i}" for i in range(60_000))
    docs = spark.createDataFrame([(i, f"own {i}\n{NOTICE}", f"s{i}") for i in range(12)] + [(99, f"{own}\n{NOTICE}", "s1")],
                                 "doc_id long, text string, source string")
    assert {r.doc_id: r.text for r in boilerplate.remove_shared_lines(docs).collect()} == {99: own} | {i: f"own {i}" for i in range(12)}


def test_spread_counts_distinct_sites_exactly_at_the_threshold(spark):
    rng = random.Random(2)
    sites = defaultdict(set)
    rows = []
    for i in range(3000):
        line, site = f"line {rng.randrange(60)}", f"site {rng.randrange(rng.choice([5, 60, 400]))}"
        sites[line].add(site)
        rows.append((i, line, site))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    least = sorted(map(len, sites.values()))[30]
    assert boilerplate.shared_lines(boilerplate.line_keys(docs, "doc_id", "source", "text"), least).count() == sum(len(s) >= least for s in sites.values())
