"""Approximate nearest neighbours by inner product, with balanced posting lists.

Vectors are clustered into lists of similar size, and those near a border are put into
each list they border on. A query walks a graph of the lists' centres and reads the lists
whose centres are not much farther away than the nearest one. How much farther is
calibrated against an exact search. Lists that hold many vectors are divided once more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyho.llm.centres import Centres, scaled, squares
from tallyho.llm.inner_lists import InnerLists
from tallyho.llm.vectors import matrix, usable_vectors

#: Vectors, at most, that the centres are fitted on, and for each centre.
SAMPLE_ROWS, SAMPLE_PER_LIST = 32_768, 8
#: Vectors that a list should hold. Lists that hold many more, as the sample allows no more centres,
#: are divided.
LIST_ROWS = 512
#: Lists that are compared together, so that a query gets one result from all of them; and
#: the most vectors and readings of a list by a query that one comparison takes.
TOGETHER, BLOCK_ROWS, BLOCK_READINGS = 16, 16_384, 65_536
#: Groups of lists, at most, whose sizes are sent to all tasks: 24 MB.
BROADCAST_GROUPS = 1_000_000
#: Queries, at most, and scores that are in memory at a time, and pairs whose exact score is summed at a time.
QUERIES_AT_ONCE, SCORES_AT_ONCE, SUMS_AT_ONCE = 256, 1 << 19, 4096
#: Queries that the reading distances are calibrated on, and the recall that lists and inner lists
#: must reach on them.
TRIALS, RECALL, INNER_RECALL = 200, 0.96, 0.98


def best_matches(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.Table:
    """The ``k`` rows of largest inner product for each query but itself, ties to the smaller id."""
    found = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    at_once = min(QUERIES_AT_ONCE, max(1, SCORES_AT_ONCE // max(1, len(rows))))
    for start in range(0, len(queries) if len(rows) else 0, at_once):
        keys, asking = query_ids[start:start + at_once], queries[start:start + at_once]
        scores = asking @ rows.T
        scores[keys[:, None] == ids] = -np.inf
        near = scores > -np.inf
        if len(rows) > k:
            least = np.partition(scores, -k, axis=1)[:, -k, None]
            near &= (scores >= least - 1e-9 * np.maximum(1.0, np.abs(least))) | ~np.isfinite(least)
        query, row = np.nonzero(near)
        # Sums in one fixed order, so that equal vectors score equally.
        exact = np.concatenate([np.zeros(0), *(
            (rows[row[at:at + SUMS_AT_ONCE]] * asking[query[at:at + SUMS_AT_ONCE]]).sum(1) for at in range(0, len(row), SUMS_AT_ONCE)
        )])
        order = np.lexsort((ids[row], -exact, query))
        query = query[order]
        top = np.arange(len(query)) - np.searchsorted(query, query) < k
        found.append((keys[query[top]], ids[row[order[top]]], exact[order[top]]))
    parts = [np.concatenate(x) for x in zip(*found)]
    return pa.table([pa.array(parts[0], pa.int64()), pa.array(parts[1], pa.int64()), pa.array(parts[2], pa.float64())],
                    ["query_id", "id", "score"])


def merged(tables: list[pa.Table], k: int) -> pa.Table:
    """The ``k`` best matches of each query from several lists that may share vectors."""
    table = pa.concat_tables(tables)
    query, key, score = (column.to_numpy() for column in table.columns)
    order = np.lexsort((key, -score, query))
    query, key = query[order], key[order]
    fresh = np.append(True, (query[1:] != query[:-1]) | (key[1:] != key[:-1]))[:len(order)]
    order, query = order[fresh], query[fresh]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return table.take(pa.array(order[place < k]))


def ranked(matches: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        matches.groupBy("query_id", "id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )


def exact_search(vectors: DataFrame, kind: str, query_ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """The true neighbours of a few queries: each task compares them with its own vectors."""
    shared = vectors.sparkSession.sparkContext.broadcast((query_ids, queries))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from best_matches(batch.column("id").to_numpy(), matrix(batch.column("vector"), kind),
                                        *shared.value, k).to_batches()

    return ranked(vectors.mapInArrow(compared, "query_id long, id long, score double"), k)


def search(
    stored: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` (the inner product in double
    precision) of the ``k`` nearest vectors of ``stored`` found for each of ``queries``, itself
    excluded by id; ties go to the smaller id. A repeated row is one vector, and one query.

    Vectors that are null, empty, zero or hold null or non-finite numbers take no part. All
    others must have one size. Every stored vector is indexed. The centres are fitted on at
    most ``SAMPLE_ROWS`` of them; with the graph, they are all that is broadcast.
    """
    vectors, kind = usable_vectors(stored, id_col, vector_col)
    vectors = vectors.checkpoint()
    asked, asked_kind = usable_vectors(queries, id_col, vector_col)
    total = vectors.count()
    out = "query_id long, rank int, id long, score double"
    if not total:
        return stored.sparkSession.createDataFrame([], out)

    def drawn(df: DataFrame, rows: int, of: int) -> pa.Table:
        share = min(1.0, 1.2 * rows / of)
        return df.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) <= share * (1 << 20)).limit(rows).toArrow()

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                most = (matrix(batch.column(0), kind) ** 2).sum(1).max()
                yield pa.record_batch([pa.array([float(np.sqrt(most))])], ["n"])

    longest = vectors.select("vector").mapInArrow(lengths, "n double").agg(F.max("n")).first()[0]
    sample = matrix(drawn(vectors, SAMPLE_ROWS, total).column("vector"), kind)
    centres = Centres.fit(sample, longest, max(1, min(total // LIST_ROWS, len(sample) // SAMPLE_PER_LIST)))
    shared = stored.sparkSession.sparkContext.broadcast(centres)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lists = shared.value.borders(matrix(batch.column("vector"), kind))
                yield batch.append_column("lists", pa.array(lists, pa.list_(pa.int32())))

    postings = vectors.mapInArrow(listed, "id long, size int, vector binary, lists array<int>").checkpoint()
    sizes = np.zeros(len(centres.points), np.int64)
    for row in postings.groupBy(F.get("lists", F.lit(0)).alias("list")).count().collect():
        sizes[row["list"]] = row["count"]
    asked = asked.checkpoint()
    trials = drawn(asked, TRIALS, max(1, asked.count()))
    inner, ratio, inner_ratio = InnerLists(postings, kind, centres, sizes, LIST_ROWS), 1.0, 1.0
    if trials.num_rows:
        tried = trials.column("id").to_numpy(), matrix(trials.column("vector"), asked_kind)
        true = exact_search(postings.select("id", "vector"), kind, *tried, k).join(postings, "id").checkpoint()
        ratio = calibrated(true, centres, *tried)
        inner_ratio = inner.calibrated(true, *tried, INNER_RECALL)

    def walked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lists = [shared.value.walk(row, ratio, sizes, k + 1) for row in matrix(batch.column("vector"), asked_kind)]
                yield batch.append_column("lists", pa.array(lists, pa.list_(pa.int32())))

    group = F.floor(F.col("list") / TOGETHER).alias("group")
    lists = inner.stored(postings.select("id", "vector", F.explode("lists").alias("list"))).select("*", group)
    reading = asked.mapInArrow(walked, "id long, size int, vector binary, lists array<int>").select("id", "vector", F.explode("lists").alias("list"))
    readings = inner.read(reading, asked_kind, lists, inner_ratio, k + 1).select("*", group).checkpoint()
    cuts = lists.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")).join(
        readings.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_READINGS).cast("int").alias("parts")), "group"
    ).checkpoint()
    cuts = cuts.hint("broadcast" if cuts.count() <= BROADCAST_GROUPS else "merge")

    def dealt(df: DataFrame, own: str, count: str, other: str, others: str) -> DataFrame:
        """Each row in a block of its own side, with every block of the other side. All tasks get
        the groups' sizes, so that no group meets in one task before it is cut. Only more groups than fit into
        a task are joined by a merge; Spark splits a large one there."""
        return df.join(cuts, "group").select(
            "group", F.pmod(F.xxhash64("id"), F.col(count)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(others) - 1)).alias(other), "list", "id", "vector",
        )

    def compared(rows: pa.Table, readings: pa.Table) -> pa.Table:
        found = [best_matches(np.zeros(0, int), np.zeros((0, 1)), np.zeros(0, int), np.zeros((0, 1)), k)]
        if rows.num_rows and readings.num_rows:
            ids, stored, of = rows.column("id").to_numpy(), matrix(rows.column("vector"), kind), rows.column("list").to_numpy()
            by, asking, reads = (readings.column("id").to_numpy(), matrix(readings.column("vector"), asked_kind),
                                 readings.column("list").to_numpy())
            for one in np.intersect1d(of, reads):
                found.append(best_matches(ids[of == one], stored[of == one], by[reads == one], asking[reads == one], k))
        return merged(found, k)

    keys = ["group", "block", "part"]
    matches = dealt(lists, "block", "blocks", "part", "parts").groupBy(*keys).cogroup(
        dealt(readings, "part", "parts", "block", "blocks").groupBy(*keys)
    ).applyInArrow(compared, "query_id long, id long, score double")
    return ranked(matches, k)


def calibrated(true: DataFrame, centres: Centres, ids: np.ndarray, queries: np.ndarray) -> float:
    """The smallest distance ratio at which the trial queries read lists that hold the share
    ``RECALL`` of their ``true`` neighbours."""
    rows = true.select("query_id", "lists").collect()
    position = {key: i for i, key in enumerate(ids.tolist())}
    far = np.sqrt(squares(scaled(queries, centres.norm), centres.points))
    far /= far.min(1, keepdims=True)
    needed = [far[position[row.query_id], row.lists].min() for row in rows]
    return float(np.quantile(needed, RECALL, method="higher")) + 1e-9 if needed else 1.0
