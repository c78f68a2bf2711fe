"""Streaming tallies: input arrives as files in several steps, the query is
stopped and restarted from its checkpoint between steps, and the final result
must equal the batch result over all input."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from tallyho.operators import snapshots, tallies
from tallyho.operators import text as text_ops
from tallyho.streaming import live
from tests.compare import normalized

BALLOT_SCHEMA = ("voter_id long, county_id int, party_id int, year int, "
                 "cast_at timestamp, received_at timestamp")


def stage_files(df, scratch: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` Parquet files and return their paths in order."""
    staging = os.path.join(scratch, "staging")
    df.repartition(parts).write.parquet(staging)
    return sorted(os.path.join(staging, f) for f in os.listdir(staging) if f.endswith(".parquet"))


def deliver(files: list[str], folder: str) -> None:
    os.makedirs(folder, exist_ok=True)
    for path in files:
        shutil.copy(path, folder)


def run_changelog(spark, folder, transform, root, keys, max_files=1):
    stream = live.read_stream(spark, folder, max_files_per_trigger=max_files)
    live.start_changelog(transform(stream), f"{root}/changes", f"{root}/checkpoint").awaitTermination()
    return live.read_latest(spark, f"{root}/changes", keys)


def test_party_totals_resume_without_double_counting(spark, scratch, sf001_dir):
    ballots = spark.read.parquet(f"{sf001_dir}/ballots.parquet")
    files = stage_files(ballots, scratch, 4)
    src, root = os.path.join(scratch, "src"), os.path.join(scratch, "q")
    deliver(files[:2], src)
    run_changelog(spark, src, live.party_total_updates, root, ["year", "party_id"])
    deliver(files[2:], src)
    final = run_changelog(spark, src, live.party_total_updates, root, ["year", "party_id"])
    expected = ballots.groupBy("year", "party_id").agg(F.count(F.lit(1)).alias("votes"))
    assert normalized(final.collect()) == normalized(expected.collect())


def test_word_count_stream_equals_batch(spark, scratch, sf001_dir):
    lines = spark.read.parquet(f"{sf001_dir}/text_lines.parquet")
    files = stage_files(lines, scratch, 3)
    src, root = os.path.join(scratch, "src"), os.path.join(scratch, "q")
    deliver(files[:1], src)
    run_changelog(spark, src, live.word_count_updates, root, ["word"])
    deliver(files[1:], src)
    final = run_changelog(spark, src, live.word_count_updates, root, ["word"])
    assert normalized(final.collect()) == normalized(text_ops.word_count(lines).collect())


def test_county_counts_and_hourly_tally_stream(spark, scratch, sf001_dir):
    ballots = spark.read.parquet(f"{sf001_dir}/ballots.parquet")
    files = stage_files(ballots, scratch, 3)
    src = os.path.join(scratch, "src")
    deliver(files, src)
    counts = run_changelog(spark, src, live.county_party_count_updates, os.path.join(scratch, "a"),
                           ["county_id", "party_id", "year"])
    assert normalized(counts.collect()) == normalized(tallies.county_party_year_counts(ballots).collect())
    hourly = run_changelog(spark, src, live.hourly_tally_updates, os.path.join(scratch, "b"),
                           ["window_start", "county_id", "party_id"])
    summed = hourly.groupBy("county_id", "party_id").agg(F.sum("ballots").alias("votes"))
    batch = ballots.groupBy("county_id", "party_id").agg(F.count(F.lit(1)).alias("votes"))
    assert normalized(summed.collect()) == normalized(batch.collect())


def _ballot_rows(spark, rows):
    return spark.createDataFrame(rows, BALLOT_SCHEMA)


def _write_step(spark, rows, folder, name):
    _ballot_rows(spark, rows).coalesce(1).write.parquet(os.path.join(folder, "_tmp_" + name))
    tmp = os.path.join(folder, "_tmp_" + name)
    for f in os.listdir(tmp):
        if f.endswith(".parquet"):
            shutil.move(os.path.join(tmp, f), os.path.join(folder, f"{name}.parquet"))


# Made-up ballots below are cast and received at invented times.
T0 = dt.datetime(2008, 11, 4, 9, 15)


def test_party_switchers_later_conflict_removes_voter(spark, scratch):
    src, root = os.path.join(scratch, "src"), os.path.join(scratch, "q")
    os.makedirs(src)
    _write_step(spark, [(1, 10, 1, 2006, T0, T0), (1, 10, 2, 2008, T0, T0),
                        (2, 10, 1, 2006, T0, T0), (2, 10, 3, 2008, T0, T0)], src, "step1")
    first = live.switchers_from_choices(
        run_changelog(spark, src, live.voter_choice_updates, root, ["voter_id"]))
    assert sorted(tuple(r) for r in first.collect()) == [(1, 1, 2), (2, 1, 3)]
    # a later conflicting 2008 ballot undefines voter 1's choice; a spoiled one keeps voter 2
    _write_step(spark, [(1, 10, 3, 2008, T0, T0), (2, 10, None, 2008, T0, T0)], src, "step2")
    final = live.switchers_from_choices(
        run_changelog(spark, src, live.voter_choice_updates, root, ["voter_id"]))
    assert sorted(tuple(r) for r in final.collect()) == [(2, 1, 3)]


def test_party_switchers_stream_equals_batch(spark, scratch, sf001_dir):
    ballots = spark.read.parquet(f"{sf001_dir}/ballots.parquet")
    src = os.path.join(scratch, "src")
    deliver(stage_files(ballots, scratch, 3), src)
    state = run_changelog(spark, src, live.voter_choice_updates, os.path.join(scratch, "q"),
                          ["voter_id"])
    got = live.switchers_from_choices(state)
    assert normalized(got.collect()) == normalized(snapshots.party_switchers(ballots).collect())


def test_dedup_stream_drops_replays_across_batches(spark, scratch):
    src, root = os.path.join(scratch, "src"), os.path.join(scratch, "q")
    os.makedirs(src)
    a = (1, 10, 1, 2006, T0, T0)
    b = (2, None, None, 2006, T0, T0)
    c = (1, 10, 2, 2006, T0, T0)
    _write_step(spark, [a, b, a], src, "step1")
    q = live.start_append(live.dedup_rows(live.read_stream(spark, src)), f"{root}/rows", f"{root}/ck")
    q.awaitTermination()
    _write_step(spark, [a, b, c], src, "step2")
    q = live.start_append(live.dedup_rows(live.read_stream(spark, src)), f"{root}/rows", f"{root}/ck")
    q.awaitTermination()
    got = spark.read.parquet(f"{root}/rows").collect()
    assert normalized(got) == normalized([a, b, c])


def test_first_sightings_pass_each_row_once_and_combine_copies(spark, scratch):
    src, root = os.path.join(scratch, "src"), os.path.join(scratch, "q")
    os.makedirs(src)
    a = (1, 10, 1, 2006, T0, T0)
    b = (2, None, None, 2006, T0, T0)
    c = (1, 10, 2, 2006, T0, T0)
    _write_step(spark, [a] * 50 + [b, b], src, "step1")

    def run():
        stream = live.read_stream(spark, src, max_files_per_trigger=1)
        live.start_first_sightings(live.row_sightings(stream), f"{root}/rows",
                                   f"{root}/ck").awaitTermination()

    run()
    _write_step(spark, [a, b, c, c], src, "step2")
    run()
    run()
    got = live.read_first_sightings(spark, f"{root}/rows").collect()
    assert normalized(got) == normalized([a, b, c])
    plan = live.row_sightings(spark.createDataFrame([a], BALLOT_SCHEMA))._jdf.queryExecution()
    physical = plan.executedPlan().toString()
    assert physical.index("Exchange") < physical.rindex("HashAggregate")


def test_watermarked_tally_drops_arrivals_after_allowance(spark, scratch):
    src, root = os.path.join(scratch, "src"), os.path.join(scratch, "q")
    os.makedirs(src)
    early = dt.datetime(2008, 11, 4, 9, 10)
    later = dt.datetime(2008, 11, 4, 15, 5)
    _write_step(spark, [(1, 10, 1, 2008, early, early), (2, 10, 1, 2008, later, later)], src, "s1")

    def run():
        stream = live.read_stream(spark, src, max_files_per_trigger=1)
        live.start_append(live.hourly_tally_updates(stream, lateness="2 hours"),
                          f"{root}/w", f"{root}/ck").awaitTermination()

    run()
    # cast in the 9:00 hour but arriving after the watermark passed 13:05: dropped
    _write_step(spark, [(3, 10, 1, 2008, early, later)], src, "s2")
    # a ballot far later moves the watermark past the 15:00 window, which closes
    far = dt.datetime(2008, 11, 5, 9, 0)
    _write_step(spark, [(4, 10, 1, 2008, far, far)], src, "s3")
    run()
    got = {(r.window_start.hour, r.ballots) for r in spark.read.parquet(f"{root}/w").collect()}
    assert got == {(9, 1), (15, 1)}


def test_ballot_load_stream_exactly_once(spark, scratch):
    src, root = os.path.join(scratch, "src"), os.path.join(scratch, "q")
    schema = "line_id long, election_year int, file_name string, line string"

    def step(rows, name):
        tmp = os.path.join(scratch, "_" + name)
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
        os.makedirs(src, exist_ok=True)
        for f in os.listdir(tmp):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(tmp, f), os.path.join(src, name + ".parquet"))

    def run():
        live.start_ballot_load(live.read_stream(spark, src), f"{root}/ballots",
                               f"{root}/quarantine", f"{root}/ck").awaitTermination()

    step([(1, 2006, "a", "1\t100\t1"), (2, 2006, "a", "voter\tcounty\tparty")], "one")
    run()
    run()
    step([(3, 2008, "b", "1\t100\t2"), (4, 2008, "b", "1\t100\t2")], "two")
    run()
    loaded = sorted(tuple(r) for r in live.read_loaded_ballots(spark, f"{root}/ballots").collect())
    assert loaded == [(1, 1, 100, 1, 2006), (3, 1, 100, 2, 2008), (4, 1, 100, 2, 2008)]
    bad = [(r.line_id, r.reason) for r in spark.read.parquet(f"{root}/quarantine").collect()]
    assert bad == [(2, "bad_voter")]


def test_watermarked_changelog_holds_open_windows_and_drops_late_ballots(spark, scratch):
    src, root = os.path.join(scratch, "src"), os.path.join(scratch, "q")
    os.makedirs(src)
    early, later = dt.datetime(2008, 11, 4, 9, 10), dt.datetime(2008, 11, 4, 15, 5)
    _write_step(spark, [(1, 10, 1, 2008, early, early), (2, 10, 1, 2008, later, later)], src, "s1")
    keys = ["window_start", "county_id", "party_id"]
    run_changelog(spark, src, lambda s: live.hourly_tally_updates(s, lateness="2 hours"), root, keys)
    _write_step(spark, [(3, 10, 1, 2008, early, later), (4, 10, 1, 2008, later, later)], src, "s2")
    final = run_changelog(spark, src, lambda s: live.hourly_tally_updates(s, lateness="2 hours"), root, keys)
    assert {(r.window_start.hour, r.ballots) for r in final.collect()} == {(9, 1), (15, 2)}


def test_streams_keep_state_in_rocksdb_in_any_session(spark, scratch, sf001_dir):
    from tallyho.streaming import tables

    spark.conf.unset("spark.sql.streaming.stateStore.providerClass")
    tables.streaming_party_totals(spark, sf001_dir).count()
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    src, root = os.path.join(scratch, "src"), os.path.join(scratch, "q")
    deliver(stage_files(spark.read.parquet(f"{sf001_dir}/text_lines.parquet"), scratch, 1), src)
    run_changelog(spark, src, live.word_count_updates, root, ["word"])
    state = [f for _, _, files in os.walk(f"{root}/checkpoint/state") for f in files]
    assert any(f.endswith((".zip", ".changelog")) for f in state)


def test_read_latest_keeps_latest_nulls(spark, scratch):
    sink = os.path.join(scratch, "changes")
    schema = "voter_id long, b_lo int, b_hi int"
    spark.createDataFrame([(1, 1, 1), (2, 3, 3)], schema).write.parquet(f"{sink}/batch=0")
    spark.createDataFrame([(1, None, None)], schema).write.parquet(f"{sink}/batch=1")
    spark.createDataFrame([(2, 2, 3)], schema).write.parquet(f"{sink}/batch=2")
    got = sorted(tuple(r) for r in live.read_latest(spark, sink, ["voter_id"]).collect())
    assert got == [(1, None, None), (2, 2, 3)]
