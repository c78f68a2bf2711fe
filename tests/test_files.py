"""Readers, writers and whole file jobs, as write-then-read round trips in a
fresh folder per test."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from tallyho.operators import text as text_ops
from tallyho.plans import jobs
from tallyho.sources import (
    commit_output,
    parse_ballot_lines,
    quarantine_ballot_lines,
    read_ballots,
    read_key_value,
    read_text_lines,
    write_key_value,
)

ERRORS = (PySparkException, Py4JJavaError)


def write_lines(folder: str, name: str, lines: list[str]) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))
    return path


def read_part_lines(folder: str) -> list[str]:
    """Lines of every part file, in part-file order."""
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                out.extend(fh.read().splitlines())
    return out


def test_read_ballots_keeps_leading_zeros_and_ignores_extra_fields(spark, scratch):
    path = write_lines(scratch, "b.tsv", ["3\t100\t1\textra", "0007\t0347\t02", "5\t1\t1\t"])
    got = sorted(tuple(r) for r in read_ballots(spark, path).collect())
    assert got == [(3, 100, 1), (5, 1, 1), (7, 347, 2)]


# Malformed ballot lines below are made up for the test.
@pytest.mark.parametrize("bad", ["", "2\t100", "4\t100\t", "voter\tcounty\tparty", "1 100\t1\t1",
                                 "-1\t100\t1", "1\t100\t 1", "1\t3000000000\t1", "1\t١٢\t1"])
def test_read_ballots_fails_on_malformed(spark, scratch, bad):
    path = write_lines(scratch, "b.tsv", ["1\t100\t1", bad])
    with pytest.raises(ERRORS):
        read_ballots(spark, path).collect()
    assert [tuple(r) for r in read_ballots(spark, path, on_malformed="drop").collect()] == [(1, 100, 1)]


def test_validation_survives_column_pruning(spark, scratch):
    path = write_lines(scratch, "b.tsv", ["1\t100\t1", "2\tx\t1"])
    with pytest.raises(ERRORS):
        read_ballots(spark, path).select("voter_id").collect()


def test_quarantine_reasons(spark):
    # made-up malformed and valid ballot lines
    lines = ["voter\tcounty\tparty", "", "1\t2", "1\t2\t", "12a\t1\t1", "1\t-5\t1",
             "1\t1\t3000000000", "1\t1\t1\tP", "007\t1\t1"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id long, line string")
    got = {r.line_id: r.reason for r in quarantine_ballot_lines(df, keep=["line_id"]).collect()}
    assert got == {0: "bad_voter", 1: "too_few_fields", 2: "too_few_fields", 3: "bad_party",
                   4: "bad_voter", 5: "bad_county", 6: "bad_party"}
    valid = parse_ballot_lines(df, on_malformed="drop", keep=["line_id"]).collect()
    assert sorted(r.line_id for r in valid) == [7, 8]


def test_read_key_value_keeps_big_values_and_fails_on_malformed(spark, scratch):
    # made-up result lines, the bad ones corrupted on purpose
    good = ["100 1\t3000000000", "100 2\t-6"]
    path = write_lines(scratch, "part-r-00000", good)
    schema = [("county_id", "int"), ("party_id", "int")]
    got = sorted(tuple(r) for r in read_key_value(spark, path, schema, "votes").collect())
    assert got == [(100, 1, 3000000000), (100, 2, -6)]
    for bad in ["100 1", "100 1\t2\t3", "100 1\t", "100 1\t2.5", "100 1 7\t2", ""]:
        path = write_lines(scratch, "bad-" + str(abs(hash(bad))), good + [bad])
        with pytest.raises(ERRORS):
            read_key_value(spark, path, schema, "votes").collect()
        assert read_key_value(spark, path, schema, "votes", on_malformed="drop").count() == 2


def test_write_key_value_unquoted_and_byte_ordered(spark, scratch):
    df = spark.createDataFrame([(7, 1), (100, 2), (1010, 3), (10007, 4)], "k int, v long")
    out = os.path.join(scratch, "out")
    write_key_value(df, out, ["k"], "v", num_files=3)
    assert read_part_lines(out) == ["100\t2", "10007\t4", "1010\t3", "7\t1"]
    words = spark.createDataFrame([('"5"', 1), ("é", 2), ("Z", 3), ("a b", 4)], "w string, n long")
    out2 = os.path.join(scratch, "out2")
    write_key_value(words, out2, ["w"], "n")
    assert read_part_lines(out2) == ['"5"\t1', "Z\t3", "a b\t4", "é\t2"]


def test_write_key_value_multi_field_key(spark, scratch):
    df = spark.createDataFrame([(1000, 1, 5), (100, 3, 6), (None, 2, 1)], "c int, p int, v long")
    out = os.path.join(scratch, "out")
    write_key_value(df, out, ["c", "p"], "v")
    assert read_part_lines(out) == [" 2\t1", "100 3\t6", "1000 1\t5"]


def test_write_refuses_existing_folder(spark, scratch):
    df = spark.createDataFrame([("a", 1)], "w string, n long")
    out = os.path.join(scratch, "out")
    write_key_value(df, out, ["w"], "n")
    with pytest.raises(FileExistsError):
        write_key_value(df, out, ["w"], "n")


def test_failed_write_leaves_no_output_and_rerun_completes(spark, scratch):
    out = os.path.join(scratch, "out")

    def failing(target: str) -> None:
        spark.createDataFrame([("a",)], "value string").write.text(target + "/part")
        raise RuntimeError("stopped half-way")

    with pytest.raises(RuntimeError):
        commit_output(spark, out, failing)
    assert not os.path.exists(out)
    df = spark.createDataFrame([("a", 1)], "w string, n long")
    write_key_value(df, out, ["w"], "n")
    assert read_part_lines(out) == ["a\t1"]
    # the abandoned staging folder is hidden from readers of the parent folder
    everything = spark.read.option("recursiveFileLookup", "true").text(scratch)
    assert [r.value for r in everything.collect()] == ["a\t1"]


def test_text_round_trip(spark, scratch):
    # form feed, vertical tab and no-break space stay inside lines
    texts = ["a\fb", "c\x0bd", " e\xa0f ", "", "repeat", "repeat"]
    folder = os.path.join(scratch, "txt")
    write_lines(folder, "one.txt", texts[:3])
    write_lines(folder, "two.txt", texts[3:])
    got = sorted(r.text for r in read_text_lines(spark, folder).collect())
    assert got == sorted(texts)
    single = sorted(r.text for r in read_text_lines(spark, os.path.join(folder, "one.txt")).collect())
    assert single == sorted(texts[:3])


def test_word_count_job(spark, scratch):
    folder = os.path.join(scratch, "corpus")
    write_lines(folder, "book.txt", ["did Did did. did", 'a\tnoon  "5"', "", "*** a"])
    out = os.path.join(scratch, "counts")
    jobs.count_words_job(read_text_lines(spark, folder), out)
    assert read_part_lines(out) == ['"5"\t1', "***\t1", "Did\t1", "a\t2", "did\t2", "did.\t1",
                                    "noon\t1"]
    with pytest.raises(FileExistsError):
        jobs.count_words_job(read_text_lines(spark, folder), out)
    pal = os.path.join(scratch, "pal")
    jobs.count_palindromes_job(read_text_lines(spark, folder), pal)
    assert read_part_lines(pal) == ['"5"\t1', "***\t1", "a\t2", "did\t2", "noon\t1"]


# Made-up ballot files for two elections; the header line in 2008 is malformed on purpose.
BALLOTS_2006 = ["1\t100\t1", "2\t100\t1", "3\t100\t2", "4\t100\t3", "5\t200\t3", "6\t200\t3",
                "7\t200\t3", "8\t200\t1"]
BALLOTS_2008 = ["1\t100\t1", "2\t100\t2", "3\t100\t2", "4\t100\t1", "5\t200\t3", "6\t200\t3",
                "7\t200\t2", "9\t200\t2", "voter\tcounty\tparty"]


def _year_lines(spark, scratch):
    f06 = write_lines(os.path.join(scratch, "in", "2006"), "part-0.tsv", BALLOTS_2006)
    f08 = write_lines(os.path.join(scratch, "in", "2008"), "part-0.tsv", BALLOTS_2008)
    return {
        2006: spark.read.text(f06).withColumnRenamed("value", "line"),
        2008: spark.read.text(f08).withColumnRenamed("value", "line"),
    }


def test_party_change_job(spark, scratch):
    lines = _year_lines(spark, scratch)
    with pytest.raises(ERRORS):
        jobs.party_change_job(lines, os.path.join(scratch, "strict"))
    work = os.path.join(scratch, "work")
    paths = jobs.party_change_job(lines, work, on_malformed="drop",
                                  quarantine_root=os.path.join(scratch, "q"))
    assert read_part_lines(paths["switchers"]) == ["2 1 2\t1", "4 3 1\t1", "7 3 2\t1"]
    assert read_part_lines(paths["transitions"]) == ["1 2\t1", "3 1\t1", "3 2\t1"]
    quarantined = spark.read.parquet(os.path.join(scratch, "q")).collect()
    assert [(r.line, r.reason, r.year) for r in quarantined] == [
        ("voter\tcounty\tparty", "bad_voter", 2008)]


def test_swing_job(spark, scratch):
    paths = jobs.swing_job(_year_lines(spark, scratch), os.path.join(scratch, "w"),
                           on_malformed="drop")
    assert read_part_lines(paths["swing"]) == ["100 1\t0", "100 2\t100", "100 3\t-100",
                                                "200 1\t-100", "200 3\t-33"]
    counts = spark.read.parquet(paths["counts"])
    assert counts.count() == 9


def test_party_totals_and_county_jobs(spark, scratch):
    lines = _year_lines(spark, scratch)
    out = os.path.join(scratch, "totals")
    jobs.party_totals_job(lines[2008], out, on_malformed="drop",
                          quarantine_path=os.path.join(scratch, "q08"))
    assert read_part_lines(out) == ["1\t2", "2\t4", "3\t2"]
    out2 = os.path.join(scratch, "county")
    jobs.county_party_counts_job(lines[2006], out2)
    assert read_part_lines(out2) == ["100 1\t2", "100 2\t1", "100 3\t1", "200 1\t1", "200 3\t3"]


def test_load_ballots_job_is_idempotent(spark, scratch):
    rows = [(i, 2006 if i < 4 else 2008, f"f{i % 2}", line)
            for i, line in enumerate(["1\t100\t1", "x\t1\t1", "2\t100\t2", "", "1\t100\t3",
                                      "1\t100\t3"])]
    lines = spark.createDataFrame(rows, "line_id long, election_year int, file_name string, line string")
    root = os.path.join(scratch, "load")
    paths = jobs.load_ballots_job(lines, root)
    loaded = sorted(tuple(r) for r in spark.read.parquet(paths["ballots"]).collect())
    assert loaded == [(0, 1, 100, 1, 2006), (2, 2, 100, 2, 2006), (4, 1, 100, 3, 2008),
                      (5, 1, 100, 3, 2008)]
    bad = sorted((r.line_id, r.reason) for r in spark.read.parquet(paths["quarantine"]).collect())
    assert bad == [(1, "bad_voter"), (3, "too_few_fields")]
    jobs.load_ballots_job(lines, root, resume=True)
    assert spark.read.parquet(paths["ballots"]).count() == 4
    with pytest.raises(FileExistsError):
        jobs.load_ballots_job(lines, root)


def test_keys_with_a_carriage_return_survive_write_and_read(spark, scratch):
    out = os.path.join(scratch, "counts")
    counts = spark.createDataFrame([("a\rb", 2), ("c\r", 1), ("d", 5)], "word string, n long")
    write_key_value(counts, out, ["word"], "n")
    read = read_key_value(spark, out, [("word", "string")], "n", line_sep="\n")
    assert sorted(tuple(r) for r in read.collect()) == [("a\rb", 2), ("c\r", 1), ("d", 5)]


def test_quarantine_and_tally_come_from_one_scan(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    source = spark.createDataFrame([("1\t100\t1",), ("made up",), ("2\t100\t1",)], "line string")
    lines = source.mapInArrow(counted, "line string")
    out = jobs.party_totals_job(lines, os.path.join(scratch, "t"), on_malformed="drop",
                                quarantine_path=os.path.join(scratch, "q"))
    assert read_part_lines(out) == ["1\t2"]
    assert [r.line for r in spark.read.parquet(os.path.join(scratch, "q")).collect()] == ["made up"]
    assert read.value == 3


def test_word_count_law(spark, scratch):
    df = spark.createDataFrame([("x y x",), ("y",)], "text string")
    counts = {r.word: r.n for r in text_ops.word_count(df).collect()}
    assert sum(counts.values()) == text_ops.words(df).count()


def test_read_ballot_snapshots_tags_years_from_paths(spark, scratch):
    from tallyho.sources import read_ballot_snapshots

    b06 = write_lines(os.path.join(scratch, "y06"), "p.tsv", BALLOTS_2006)
    b08 = write_lines(os.path.join(scratch, "y08"), "p.tsv", BALLOTS_2008)
    with pytest.raises(ERRORS):
        read_ballot_snapshots(spark, {2006: b06, 2008: b08}).collect()
    both = read_ballot_snapshots(spark, {2006: b06, 2008: b08}, on_malformed="drop")
    assert both.columns == ["voter_id", "county_id", "party_id", "year"]
    counts = {r.year: r["count"] for r in both.groupBy("year").count().collect()}
    assert counts == {2006: 8, 2008: 8}
