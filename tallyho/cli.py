"""Command-line launcher for the whole file jobs.

Run with ``spark-submit`` (or ``python -m tallyho.cli`` for a local session)::

    python -m tallyho.cli word-count   CORPUS_PATH OUTPUT
    python -m tallyho.cli palindromes  CORPUS_PATH OUTPUT
    python -m tallyho.cli party-totals BALLOTS_PATH OUTPUT [--drop-malformed QUARANTINE]
    python -m tallyho.cli county-tally BALLOTS_PATH OUTPUT [--drop-malformed QUARANTINE]
    python -m tallyho.cli swing        BEFORE_PATH AFTER_PATH WORK [--years 2006 2008]
    python -m tallyho.cli party-change BEFORE_PATH AFTER_PATH WORK [--years 2006 2008]
    python -m tallyho.cli load-ballots OUTPUT --year 2006 PATH --year 2008 PATH [--resume]
    python -m tallyho.cli stream TALLY INPUT_FOLDER OUTPUT CHECKPOINT [--once]
        TALLY: word-count, party-totals, county-party-counts, hourly-tally,
        switchers, dedup (INPUT_FOLDER holds Parquet ballot files, or text
        files for word-count)

Paths may be files or folders on any file system Spark can reach. Outputs must
not exist yet; each appears only once complete.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tallyho.plans import jobs
from tallyho.session import create_session
from tallyho.sources.ballot_files import read_ballot_lines
from tallyho.sources.text import read_text_lines
from tallyho.streaming import live


# Live tallies written as changelogs: stream transformation and the keys of its
# result (for read_latest). "dedup" appends first sightings instead.
STREAM_TALLIES = {
    "word-count": (live.word_count_updates, ["word"]),
    "party-totals": (live.party_total_updates, ["year", "party_id"]),
    "county-party-counts": (live.county_party_count_updates, ["county_id", "party_id", "year"]),
    "hourly-tally": (live.hourly_tally_updates, ["window_start", "county_id", "party_id"]),
    "switchers": (live.voter_choice_updates, ["voter_id"]),
}


def run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start one live tally; with ``--once`` stop after the files present now."""
    fmt = "text" if args.tally == "word-count" else "parquet"
    source = live.read_stream(spark, args.input, fmt=fmt,
                              max_files_per_trigger=args.max_files_per_trigger)
    if fmt == "text":
        source = source.withColumnRenamed("value", "text")
    if args.tally == "dedup":
        query = live.start_first_sightings(live.row_sightings(source), args.output,
                                           args.checkpoint, available_now=args.once)
    elif args.tally == "hourly-tally" and args.lateness:
        windows = live.hourly_tally_updates(source, lateness=args.lateness)
        query = live.start_append(windows, args.output, args.checkpoint,
                                  available_now=args.once)
    else:
        transform, _ = STREAM_TALLIES[args.tally]
        query = live.start_changelog(transform(source), args.output, args.checkpoint,
                                     available_now=args.once)
    query.awaitTermination()


def _lines(spark: SparkSession, path: str):
    return spark.read.text(path).withColumnRenamed("value", "line")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyho", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("word-count", "palindromes"):
        p = sub.add_parser(name)
        p.add_argument("input")
        p.add_argument("output")
    for name in ("party-totals", "county-tally"):
        p = sub.add_parser(name)
        p.add_argument("input")
        p.add_argument("output")
        p.add_argument("--drop-malformed", metavar="QUARANTINE", default=None,
                       help="drop malformed lines and write them with reasons to QUARANTINE")
    for name in ("swing", "party-change"):
        p = sub.add_parser(name)
        p.add_argument("before")
        p.add_argument("after")
        p.add_argument("work")
        p.add_argument("--years", nargs=2, type=int, default=[2006, 2008])
        p.add_argument("--drop-malformed", metavar="QUARANTINE", default=None)
    p = sub.add_parser("stream", help="run a live tally over files arriving in a folder")
    p.add_argument("tally", choices=sorted([*STREAM_TALLIES, "dedup"]))
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("checkpoint")
    p.add_argument("--once", action="store_true",
                   help="process the files present now, then stop")
    p.add_argument("--max-files-per-trigger", type=int, default=None)
    p.add_argument("--lateness", default=None,
                   help="hourly-tally only: close windows this long after their end "
                        "(for example '2 hours') and append each closed window once")
    p = sub.add_parser("load-ballots", help="typed ballots (by year) plus a quarantine, in one folder")
    p.add_argument("output")
    p.add_argument("--year", nargs=2, action="append", metavar=("YEAR", "PATH"), required=True)
    p.add_argument("--resume", action="store_true",
                   help="rerun of the same load: leave its output alone if it is complete")
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    mode = "drop" if getattr(args, "drop_malformed", None) else "fail"
    if args.command == "word-count":
        jobs.count_words_job(read_text_lines(spark, args.input), args.output)
    elif args.command == "palindromes":
        jobs.count_palindromes_job(read_text_lines(spark, args.input), args.output)
    elif args.command == "party-totals":
        jobs.party_totals_job(_lines(spark, args.input), args.output, on_malformed=mode,
                              quarantine_path=args.drop_malformed)
    elif args.command == "county-tally":
        jobs.county_party_counts_job(_lines(spark, args.input), args.output, on_malformed=mode,
                                     quarantine_path=args.drop_malformed)
    elif args.command == "stream":
        run_stream(spark, args)
    elif args.command == "load-ballots":
        paths = {int(year): path for year, path in args.year}
        jobs.load_ballots_job(read_ballot_lines(spark, paths), args.output, resume=args.resume)
    else:
        before, after = args.years
        by_year = {before: _lines(spark, args.before), after: _lines(spark, args.after)}
        job = jobs.swing_job if args.command == "swing" else jobs.party_change_job
        job(by_year, args.work, before, after, on_malformed=mode,
            quarantine_root=args.drop_malformed)


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = create_session(app_name=f"tallyho-{args.command}")
    try:
        run(spark, args)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
