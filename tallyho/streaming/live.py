"""Structured Streaming versions of the tallies.

Sources are file streams (Parquet or text folders); every query keeps its
progress and state in a checkpoint folder, so a stopped query resumes where it
left off without counting any input twice or losing any.

Running aggregates are emitted in update mode into a *changelog* folder: each
micro-batch writes the groups it changed into its own ``batch=N`` partition,
committed atomically once; a retried batch finds its folder and writes nothing,
so a retry never duplicates. The current table is the latest row per key over
the changelog (:func:`read_latest`), which costs one aggregate and never
rewrites unchanged groups. Deduplicated rows use the same
per-batch commits, keeping only rows first seen in the batch, and so do loaded
ballots. Windows appended when they close use Spark's exactly-once file sink.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyho.functions.text import tokens
from tallyho.operators.tallies import BALLOT_ROW_COLUMNS
from tallyho.sources.ballot_files import BALLOT_COLUMNS, check_ballot_lines
from tallyho.session import keep_state_on_disk
from tallyho.sources.files import commit_output, path_exists


def read_stream(
    spark: SparkSession, folder: str, fmt: str = "parquet", file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A file stream over the files of ``folder`` (only those matching
    ``file_glob`` when given), with the schema of the files already there, read
    from Parquet footers and never inferred from data rows. New files are picked
    up as they appear; ``max_files_per_trigger`` bounds each micro-batch."""
    reader = spark.readStream.format(fmt)
    batch_reader = spark.read.format(fmt)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
        batch_reader = batch_reader.option("pathGlobFilter", file_glob)
    if fmt == "parquet":
        reader = reader.schema(batch_reader.load(folder).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def start_changelog(
    updates: DataFrame, sink_path: str, checkpoint_path: str, available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Run an aggregating stream in update mode, writing each batch's changed
    groups to ``sink_path/batch=<id>``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        target = f"{sink_path}/batch={batch_id}"
        # A retried batch covers the same input and state version, so an
        # already committed folder for this id holds exactly its rows.
        if not path_exists(batch.sparkSession, target):
            commit_output(batch.sparkSession, target,
                          lambda t: batch.write.mode("errorifexists").parquet(t))

    keep_state_on_disk(updates.sparkSession)
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_batch)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_latest(spark: SparkSession, sink_path: str, key_cols: list[str]) -> DataFrame:
    """The current table of a changelog: for each key, the row of its latest
    batch. NULL key values form their own groups. A key has one row per batch, so
    taking ``max_by(column, batch)`` column by column picks one row; unlike a
    struct-valued ``max_by`` it runs as a hash aggregate in generated code."""
    log = spark.read.parquet(sink_path)
    value_cols = [c for c in log.columns if c not in key_cols and c != "batch"]
    return log.groupBy(*key_cols).agg(
        *[F.max_by(F.col(c), F.col("batch")).alias(c) for c in value_cols]
    )


def start_append(
    rows: DataFrame, sink_path: str, checkpoint_path: str, available_now: bool = True,
    partition_by: list[str] | None = None,
) -> StreamingQuery:
    """Run an append-only stream into a Parquet file sink (exactly once)."""
    keep_state_on_disk(rows.sparkSession)
    writer = (
        rows.writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .option("path", sink_path)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# Stream transformations. Each takes a streaming DataFrame and returns the rows
# to emit; the same functions work on a batch DataFrame.

def word_count_updates(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Running ``(word, n)`` over arriving text lines."""
    return (
        lines.select(F.explode(tokens(F.col(text_col))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def party_total_updates(ballots: DataFrame) -> DataFrame:
    """Running ``(year, party_id, votes)``."""
    return ballots.groupBy("year", "party_id").agg(F.count(F.lit(1)).alias("votes"))


def county_party_count_updates(ballots: DataFrame) -> DataFrame:
    """Running ``(county_id, party_id, year, votes)``."""
    return ballots.groupBy("county_id", "party_id", "year").agg(F.count(F.lit(1)).alias("votes"))


def hourly_tally_updates(
    ballots: DataFrame, time_col: str = "cast_at", lateness: str | None = None
) -> DataFrame:
    """``(window_start, window_end, county_id, party_id, ballots)`` per whole
    UTC hour of ``time_col``.

    Without ``lateness`` every window stays open, so a ballot arriving days late
    is still counted in its own hour (state is one row per hour, county and
    party). With ``lateness`` (for example ``"2 hours"``) a window closes once
    the watermark passes its end and later arrivals for it are dropped. An
    append-mode sink then emits each window once, when it closes; a changelog also
    holds the windows still open."""
    src = ballots if lateness is None else ballots.withWatermark(time_col, lateness)
    counted = src.groupBy(F.window(time_col, "1 hour").alias("w"), "county_id", "party_id").agg(
        F.count(F.lit(1)).alias("ballots")
    )
    return counted.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "county_id", "party_id", "ballots",
    )


def dedup_rows(ballots: DataFrame, lateness: str | None = None, time_col: str = "received_at") -> DataFrame:
    """Each distinct ballot row once, with Spark's streaming deduplication.
    Without ``lateness`` every seen row is kept as state (a replay may come any
    time later); with it, rows are remembered only for that long after
    ``time_col`` (bounded state). Rows are shuffled by content with no map-side
    combine; :func:`row_sightings` with :func:`start_first_sightings` combines
    copies before the shuffle."""
    rows = ballots.select(*BALLOT_ROW_COLUMNS)
    if lateness is None:
        return rows.dropDuplicates(list(BALLOT_ROW_COLUMNS))
    return rows.withWatermark(time_col, lateness).dropDuplicatesWithinWatermark(
        list(BALLOT_ROW_COLUMNS)
    )


def row_sightings(rows: DataFrame, columns: list[str] | tuple[str, ...] = BALLOT_ROW_COLUMNS) -> DataFrame:
    """Running ``(*columns, _first_seen, _last_seen)`` per distinct row: the
    micro-batch times at which the row was first and last seen (NULL equals
    NULL). ``current_timestamp()`` is constant within a micro-batch and recorded
    with its offsets, so a retried batch sees the same time. As an aggregate it
    combines identical rows map-side, so a burst of replayed copies reaches the
    shuffle as one row per task."""
    stamped = rows.select(*columns, F.current_timestamp().alias("_seen"))
    return stamped.groupBy(*columns).agg(
        F.min("_seen").alias("_first_seen"), F.max("_seen").alias("_last_seen")
    )


def start_first_sightings(
    sightings: DataFrame, sink_path: str, checkpoint_path: str, available_now: bool = True,
) -> StreamingQuery:
    """Append each distinct row once to ``sink_path``: in update mode a batch
    emits the rows it touched, and a row is new exactly when its first and last
    sighting are the same micro-batch. Each batch's new rows are committed once
    to ``sink_path/batch=<id>``; a retried batch finds its folder and writes
    nothing. (Two batches never share a timestamp: each starts after the
    previous one has run its jobs.)"""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        target = f"{sink_path}/batch={batch_id}"
        if path_exists(batch.sparkSession, target):
            return
        new = batch.where(F.col("_first_seen") == F.col("_last_seen")).drop(
            "_first_seen", "_last_seen")
        commit_output(batch.sparkSession, target,
                      lambda t: new.write.mode("errorifexists").parquet(t))

    keep_state_on_disk(sightings.sparkSession)
    writer = (
        sightings.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_batch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_first_sightings(spark: SparkSession, sink_path: str) -> DataFrame:
    """The rows appended by :func:`start_first_sightings`, without batch ids."""
    return spark.read.parquet(sink_path).drop("batch")


def voter_choice_updates(ballots: DataFrame, before: int = 2006, after: int = 2008) -> DataFrame:
    """Running per-voter state ``(voter_id, b_lo, b_hi, a_lo, a_hi)``: lowest and
    highest non-NULL party seen in each year. Four numbers per voter, kept by
    Spark's built-in streaming aggregation; a later conflicting ballot widens
    the range and so undefines the choice."""
    v = F.col("party_id")
    year = F.col("year")

    def pick(y: int):
        return F.when((year == F.lit(y)) & v.isNotNull(), v)

    return (
        ballots.where(year.isin(before, after))
        .groupBy("voter_id")
        .agg(F.min(pick(before)).alias("b_lo"), F.max(pick(before)).alias("b_hi"),
             F.min(pick(after)).alias("a_lo"), F.max(pick(after)).alias("a_hi"))
    )


def switchers_from_choices(choices: DataFrame) -> DataFrame:
    """``(voter_id, from_party, to_party)`` from the current voter choice state."""
    return choices.where(
        (F.col("b_lo") == F.col("b_hi")) & (F.col("a_lo") == F.col("a_hi"))
        & (F.col("b_lo") != F.col("a_lo"))
    ).select("voter_id", F.col("b_lo").alias("from_party"), F.col("a_lo").alias("to_party"))


def start_ballot_load(
    lines: DataFrame, table_path: str, quarantine_path: str, checkpoint_path: str,
    available_now: bool = True, line_col: str = "line", year_col: str = "election_year",
    id_col: str = "line_id",
) -> StreamingQuery:
    """Load arriving raw ballot lines: typed rows to ``table_path``
    (``batch=<id>/year=<year>``) and malformed lines with their reason to
    ``quarantine_path/batch=<id>``.

    Each batch is parsed once and feeds both. Its two folders are committed once; a
    retried batch writes only what is missing, so every line is loaded once."""
    extra = [c for c in ("file_name",) if c in lines.columns]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checked = check_ballot_lines(batch, line_col, [id_col, year_col, *extra]).persist(StorageLevel.DISK_ONLY)
        typed = checked.where("reason is null").select(
            id_col, *BALLOT_COLUMNS, F.col(year_col).cast("int").alias("year"))
        bad = checked.where("reason is not null").select(id_col, year_col, *extra, line_col, "reason")
        try:
            for rows, root, by in ((bad, quarantine_path, []), (typed, table_path, ["year"])):
                target = f"{root}/batch={batch_id}"
                if not path_exists(spark, target):
                    commit_output(spark, target, lambda t, rows=rows, by=by: (
                        rows.write.mode("errorifexists").partitionBy(*by).parquet(t)))
        finally:
            checked.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(write_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_loaded_ballots(spark: SparkSession, table_path: str) -> DataFrame:
    """The typed rows written by :func:`start_ballot_load`, without batch ids."""
    return spark.read.parquet(table_path).drop("batch")
