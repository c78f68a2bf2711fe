"""The second level of posting lists: a list that holds many vectors is divided around centres
of its own, so that lists stay short as the input grows.

The centres of a divided list are one row of a table. Vectors and queries meet them in chunks, so no
task holds a whole list, and neither tasks nor the driver hold the centres of all lists.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.centres import Centres, balanced_means, lifted, scaled, sliced
from tallyho.llm.vectors import matrix

#: A list is divided if that gives so many inner lists, and into no more than so many.
LEAST, MOST = 4, 4096
#: Vectors that each inner centre is fitted on.
SAMPLE_PER_LIST = 8
#: Vectors or queries that meet a list's centres in one task.
CHUNK_ROWS = 65_536


class InnerLists:
    """Numbers all lists from 0: a whole list has one number, a divided one a run of them.

    ``postings`` has ``id``, ``vector`` and ``lists``, the nearest list first; ``sizes`` counts the
    vectors by their nearest list. A list should hold ``list_rows`` of them.
    """

    def __init__(self, postings: DataFrame, kind: str, centres: Centres, sizes: np.ndarray, list_rows: int) -> None:
        self.kind, self.norm = kind, centres.norm
        self.shared = postings.sparkSession.sparkContext.broadcast(centres)
        inner = np.minimum(sizes // list_rows, MOST)
        inner[inner < LEAST] = 1
        first = inner.cumsum() - inner
        share = np.minimum(1.0, SAMPLE_PER_LIST * inner / np.maximum(sizes, 1))
        self.any = bool((inner > 1).any())
        rows = list(zip(range(len(inner)), first.tolist(), inner.tolist(), share.tolist()))
        self.numbers = F.broadcast(postings.sparkSession.createDataFrame(rows, "list int, first long, inner int, share double"))
        self.table = self._fitted(postings) if self.any else None

    def _fitted(self, postings: DataFrame) -> DataFrame:
        """``list`` and ``points``, its inner centres, of each divided list."""
        kind, norm = self.kind, self.norm

        def fitted(rows: pa.Table) -> pa.Table:
            vectors = lifted(matrix(rows.column("vector"), kind), norm)
            points = balanced_means(vectors, min(len(vectors), rows.column("inner")[0].as_py()))
            # Centres amid copies of one vector are equal but for rounding, and one of them will do.
            points = np.unique(points.astype("f4"), axis=0)
            return pa.table([rows.column("list")[:1], pa.array([points.tobytes()], pa.binary())], ["list", "points"])

        drawn = F.pmod(F.xxhash64("id", F.lit("inner")), F.lit(1 << 20)) < F.col("share") * (1 << 20)
        return (
            postings.select("id", "vector", F.get("lists", F.lit(0)).alias("list")).join(self.numbers, "list")
            .where((F.col("inner") > 1) & drawn).select("list", "inner", "vector")
            .groupBy("list").applyInArrow(fitted, "list int, points binary").checkpoint()
        )

    def _met(self, rows: DataFrame, centres: DataFrame, found: Callable[[pa.Table, np.ndarray, pa.Table], pa.Array], kind: str) -> DataFrame:
        """``rows`` of divided lists with a column ``found``, worked out beside the list's centres."""
        width = self.shared.value.points.shape[1]
        chunks = F.broadcast(rows.groupBy("list").agg(F.ceil(F.count("*") / CHUNK_ROWS).cast("int").alias("chunks")))

        def beside(part: pa.Table, given: pa.Table) -> pa.Table:
            part = part.drop_columns("chunk")
            if not part.num_rows:
                return part.append_column("found", pa.array([], pa.list_(pa.float64()) if kind == "array<double>" else pa.list_(pa.int32())))
            # A list of which no vector was drawn has one inner list.
            points = np.frombuffer(given.column("points")[0].as_py(), "f4").reshape(-1, width).astype(float) if given.num_rows else np.zeros((1, width))
            return part.append_column("found", found(part, points, given))

        dealt = rows.join(chunks, "list").withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int")).drop("chunks")
        sent = centres.join(chunks, "list").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).drop("chunks")
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
        return dealt.select(*rows.columns, "chunk").groupBy("list", "chunk").cogroup(sent.groupBy("list", "chunk")).applyInArrow(
            beside, f"{schema}, found {kind}")

    def _numbered(self, rows: DataFrame, met: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """``id``, ``vector`` and the number of each ``list`` that a row of a list goes to."""
        placed = rows.join(self.numbers, "list")
        whole = placed.where("inner = 1").select("id", "vector", F.col("first").alias("list"))
        if not self.any:
            return whole
        divided = met(placed.where("inner > 1").select("id", "vector", "list", "first"))
        return whole.union(divided.select("id", "vector", F.explode(F.transform("found", lambda at: F.col("first") + at)).alias("list")))

    def stored(self, rows: DataFrame) -> DataFrame:
        """Each vector of a list in the inner list of its nearest centre."""
        kind, norm = self.kind, self.norm

        def nearest(part: pa.Table, points: np.ndarray, _: pa.Table) -> pa.Array:
            found = [far.argmin(1) for far in sliced(lifted(matrix(part.column("vector"), kind), norm), points)]
            return pa.array(np.concatenate(found)[:, None].tolist(), pa.list_(pa.int32()))

        numbered = self._numbered(rows, lambda divided: self._met(divided, self.table, nearest, "array<int>"))
        return numbered.checkpoint() if self.any else numbered

    def read(self, rows: DataFrame, kind: str, stored: DataFrame, ratio: float, least: int) -> DataFrame:
        """The inner lists that each query reads of a list: those whose centres are at most ``ratio``
        times as far as the query's nearest list, and the nearest ones that hold ``least`` vectors."""
        shared, norm = self.shared, self.norm

        def near(part: pa.Table, points: np.ndarray, given: pa.Table) -> pa.Array:
            held = np.zeros(len(points), np.int64)
            for one in given.column("held")[0].as_py() if given.num_rows else []:
                held[one["at"]] = one["count"]
            queries = matrix(part.column("vector"), kind)
            reach, found = (ratio * shared.value.nearest(queries)) ** 2, []
            for far in sliced(scaled(queries, norm), points):
                order = far.argsort(1)
                before = held[order].cumsum(1) - held[order]
                close = np.take_along_axis(far, order, 1) <= reach[len(found):len(found) + len(far), None]
                found += [o[r].tolist() for o, r in zip(order, (close | (before < least)) & (held[order] > 0))]
            return pa.array(found, pa.list_(pa.int32()))

        def met(divided: DataFrame) -> DataFrame:
            runs = self.numbers.where("inner > 1").select(F.col("list").alias("of"), "first", "inner")
            held = (
                stored.groupBy("list").count().join(F.broadcast(runs), F.col("list").between(F.col("first"), F.col("first") + F.col("inner") - 1))
                .groupBy(F.col("of").alias("list"))
                .agg(F.collect_list(F.struct((F.col("list") - F.col("first")).cast("int").alias("at"), "count")).alias("held"))
            )
            return self._met(divided, self.table.join(held, "list"), near, "array<int>")

        return self._numbered(rows, met)

    def calibrated(self, true: DataFrame, query_ids: np.ndarray, queries: np.ndarray, recall: float) -> float:
        """The smallest ratio at which queries read inner lists that hold the share ``recall`` of
        their ``true`` neighbours (``query_id``, ``id``, ``vector``, ``lists``)."""
        if not self.any:
            return 1.0
        kind, norm = self.kind, self.norm
        position = {key: i for i, key in enumerate(query_ids.tolist())}
        asked, reach = scaled(queries, norm), self.shared.value.nearest(queries)

        def needed(part: pa.Table, points: np.ndarray, _: pa.Table) -> pa.Array:
            own = np.concatenate([far.argmin(1) for far in sliced(lifted(matrix(part.column("vector"), kind), norm), points)])
            at = [position[key] for key in part.column("query_id").to_pylist()]
            far = np.sqrt(((asked[at] - points[own]) ** 2).sum(1)) / reach[at]
            return pa.array(far[:, None].tolist(), pa.list_(pa.float64()))

        placed = true.select("query_id", "id", "vector", F.explode("lists").alias("list")).join(self.numbers, "list")
        divided = placed.where("inner > 1").select("query_id", "id", "vector", "list")
        far = self._met(divided, self.table, needed, "array<double>").groupBy("query_id", "id").agg(F.min(F.get("found", F.lit(0))).alias("far"))
        ratios = [row.far for row in far.collect()]
        return float(np.quantile(ratios, recall, method="higher")) + 1e-9 if ratios else 1.0
