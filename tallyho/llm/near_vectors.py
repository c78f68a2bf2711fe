"""Near-duplicate embeddings by counting collisions on sorted one-dimensional projections.

Two vectors of high cosine have similar values on almost every random projection. Vectors are
sorted by many projections. Each looks for others in the window around its own value, and a pair
that falls into the same window on enough projections is compared exactly.

A window on one projection holds a fixed share of all vectors, so each sorted projection is
first divided into cells: vectors on the same sides of several cuts. Each pair counts on the first sorted
projection on which it shares a cell and a window. How many sorted projections there are, and the count that
a pair needs, are both calibrated for recall.

A sorted cell is cut into stretches of several windows, and the start of each stretch is also
given to the one before, so windows cross the borders and no task holds a whole cell.

Large groups of near copies are found first. Vectors within half the allowed angle of one middle are
all linked with each other, so they are counted without comparing their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.components import smallest_reachable
from tallyho.llm.vectors import matrix, packed_vectors, unit

#: Projections whose windows are counted, and the half-width of a window in standard
#: deviations of the difference that two vectors at the threshold have on a projection.
PROJECTIONS, WINDOW = 32, 2.0
#: Places on a sorted projection are whole numbers, so many to a window; windows in a stretch.
STEPS, STRETCH = 1024, 6
#: Vectors that a cell should hold on average, and the most that are compared in one block.
CELL_ROWS, BLOCK_ROWS = 256, 1024
#: Vectors from which the middle of a large cell is taken, about.
MIDDLE_ROWS = 64
#: Pairs whose windows are counted at a time.
PAIRS = 1 << 16
#: Share of pairs at the threshold that the sorted projections, and again the count, may miss.
MISS = 0.0005
#: Vectors, at most, on which both are calibrated.
SAMPLE_ROWS = 4096


@dataclass
class Probe:
    """Sorted projections with their cuts, and counted projections, for vectors of one size."""

    cuts: np.ndarray  # tables x cuts x size
    middles: np.ndarray  # tables x cuts
    sorts: np.ndarray  # size x tables
    projections: np.ndarray  # size x projections
    width: float
    least: int

    @classmethod
    def calibrated(cls, rows: np.ndarray, total: int, cosine: float) -> Probe:
        """For ``total`` vectors like the unit vectors ``rows``. Each of these gets a partner
        at exactly the threshold; sorted projections are added until almost all pairs meet on one.
        Cuts halve the vectors with near copies counted once, so that they don't run through a crowd."""
        rng = np.random.default_rng(7)
        single = rows[~np.triu(rows @ rows.T >= cosine, 1).any(0)]
        size, spread = rows.shape[1], total * len(single) / len(rows)
        depth = max(0, int(np.ceil(np.log2(max(1, spread / CELL_ROWS)))))
        rows = rows[rng.integers(len(rows), size=SAMPLE_ROWS)]
        noise = rng.standard_normal(rows.shape)
        noise -= (noise * rows).sum(1, keepdims=True) * rows
        far = np.sqrt((noise * noise).sum(1, keepdims=True))
        partners = cosine * rows + np.sqrt(1 - cosine ** 2) * noise / np.maximum(far, 1e-12)
        width = max(WINDOW * np.sqrt(2 - 2 * cosine), 1e-3)
        cuts, middles, sorts, apart = [], [], [], np.ones(len(rows), bool)
        while apart.mean() > MISS:
            cut, sort = rng.standard_normal((depth, size)), rng.standard_normal(size)
            middle = np.median(single @ cut.T, axis=0)
            apart &= ((rows @ cut.T > middle) != (partners @ cut.T > middle)).any(1) | (np.abs((rows - partners) @ sort) > width)
            cuts.append(cut)
            middles.append(middle)
            sorts.append(sort)
        projections = rng.standard_normal((size, PROJECTIONS))
        met = (np.abs((rows - partners) @ projections) <= width).sum(1)
        return cls(np.array(cuts), np.array(middles), np.array(sorts).T, projections, width, int(np.quantile(met, MISS)))

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """The cell of each row for each sorted projection."""
        sides = np.einsum("tcd,nd->ntc", self.cuts, rows, optimize=True) > self.middles
        return (sides * (1 << np.arange(sides.shape[2], dtype=np.int64))).sum(2).astype("<i8")

    def places(self, rows: np.ndarray) -> np.ndarray:
        """The place of each row on each sorted projection."""
        return np.rint(rows @ self.sorts * (STEPS / self.width)).astype("<i8")


def window_pairs(places: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows at most a window apart, each once, some at a time: sorts the rows, and
    pairs each with those that follow within its window."""
    order = np.argsort(places, kind="stable")
    after = np.searchsorted(places[order], places[order] + STEPS, "right") - np.arange(len(order)) - 1
    step = max(1, PAIRS // max(1, len(order)))
    for start in range(0, len(order), step):
        count = after[start:start + step]
        one = np.repeat(np.arange(start, start + len(count)), count)
        nth = np.arange(len(one)) - np.repeat(np.cumsum(count) - count, count)
        yield order[one], order[one + 1 + nth]


def labels(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row of a link matrix reaches."""
    now = ids
    while True:
        least = np.minimum(now, np.where(linked, now, np.iinfo(np.int64).max).min(axis=1))
        if (least == now).all():
            return now
        now = least


def crowds(placed: DataFrame, kind: str, cosine: float) -> DataFrame:
    """``first`` and ``crowd`` of the vectors that lie within half the angle of ``cosine`` around the
    middle of a large cell. Any two of one crowd are at most the whole angle apart, so they are linked."""
    within = np.cos(np.arccos(cosine) / 2) + 1e-9
    keys = ["size", "table", "cell"]
    cells = placed.select("size", "first", F.posexplode("cells").alias("table", "cell"))
    large = cells.groupBy(*keys).agg(F.count("*").alias("held")).where(F.col("held") > BLOCK_ROWS)
    # Only the ids are shuffled to find the members of large cells; their vectors follow.
    inside = cells.join(large, keys).join(placed.select("first", "vector"), "first")

    def middle(table: pa.Table) -> pa.Table:
        rows = unit(matrix(table.column("vector"), kind))
        # Starts from the row with most others nearby, and leaves out those that are not.
        near = rows[(rows @ rows[(rows @ rows.T >= cosine).sum(1).argmax()]) >= cosine]
        return table.select(keys).slice(0, 1).append_column("middle", pa.array([near.mean(0).astype("<f8").tobytes()]))

    drawn = inside.where(F.pmod(F.xxhash64("first"), F.ceil(F.col("held") / MIDDLE_ROWS)) == 0)
    middles = drawn.groupBy(*keys).applyInArrow(middle, "size int, table int, cell long, middle binary")

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in set(sizes.tolist()):
                rows = batch.filter(pa.array(sizes == size))
                cosines = (unit(matrix(rows.column("vector"), kind)) * unit(matrix(rows.column("middle"), "<f8"))).sum(1)
                yield rows.filter(pa.array(cosines >= within)).select(["first", "held", "table", "cell"])

    found = inside.join(middles, keys).select("size", "vector", "middle", "first", "held", "table", "cell").mapInArrow(
        near, "first long, held long, table int, cell long")
    # Crowds that a cut divides are whole in another cell, most likely the largest.
    return found.groupBy("first").agg(F.max(F.struct("held", "table", "cell")).alias("most")).select(
        "first", F.struct("most.table", "most.cell").alias("crowd"))


def near_duplicates(
    df: DataFrame, cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``id``, ``n_links`` (other vectors of at least this ``cosine``, in double precision)
    and ``component`` (the smallest id that links reach) for each row of ``df``.

    Vectors that are null, empty, zero or hold null or non-finite numbers have no links, nor
    have vectors of different sizes with each other. Equal vectors are compared as one and
    counted as many, repeated rows included, each of which is returned. A large group of near
    copies costs about its rows where they lie within half the allowed angle of their middle. A looser
    one is compared in blocks, and each block returns a row for each of its vectors, not for each pair.
    """
    packed, kind = packed_vectors(df, id_col, vector_col)
    packed = packed.checkpoint()
    vectors = packed.where("vector is not null")
    distinct = vectors.groupBy("size", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")).checkpoint()
    probes = {}
    for size, total in distinct.groupBy("size").count().collect():
        own = distinct.where(F.col("size") == size).select("vector")
        every = max(1, total // SAMPLE_ROWS)
        sample = own.where(F.pmod(F.xxhash64("vector"), F.lit(every)) == 0).limit(SAMPLE_ROWS).toArrow()
        sample = sample if sample.num_rows else own.limit(SAMPLE_ROWS).toArrow()
        probes[size] = Probe.calibrated(unit(matrix(sample.column(0), kind)), total, cosine)
    shared = df.sparkSession.sparkContext.broadcast(probes)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in set(sizes.tolist()):
                rows = batch.filter(pa.array(sizes == size))
                numbers, probe = unit(matrix(rows.column("vector"), kind)), shared.value[size]
                for name, found in (("cells", probe.cells(numbers)), ("places", probe.places(numbers))):
                    rows = rows.append_column(name, pa.array(found.tolist(), pa.list_(pa.int64())))
                yield rows

    spots = distinct.mapInArrow(
        placed, "size int, vector binary, first long, copies long, cells array<long>, places array<long>").checkpoint()
    spots = spots.join(crowds(spots, kind, cosine), "first", "left").checkpoint()
    long = STRETCH * STEPS
    stretch = F.floor(F.col("at.places") / long)
    keys = ["size", "table", "cell", "stretch"]
    # The first window of a stretch is also a guest in the stretch before.
    sorted_rows = spots.select("*", F.posexplode(F.arrays_zip("cells", "places")).alias("table", "at")).select(
        "size", "vector", "first", "copies", "cells", "places", "crowd", "table", F.col("at.cells").alias("cell"),
        F.explode(F.when(F.pmod("at.places", F.lit(long)) <= STEPS, F.array(stretch, stretch - 1)).otherwise(F.array(stretch))).alias("stretch"),
        stretch.alias("home"),
    )
    # Large stretches are compared in blocks, each of one crowd or of none; a crowd's blocks don't meet each other.
    large = (
        sorted_rows.groupBy(*keys, "crowd").count()
        .groupBy(*keys).agg(F.sum("count").alias("held"), F.collect_list(
            F.struct("crowd", F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks"))).alias("packs"))
        .where(F.col("held") > BLOCK_ROWS).drop("held")
    )
    block = F.expr("""coalesce(aggregate(sequence(0, size(packs) - 1), 0L, (found, i) ->
        if(packs[i].crowd <=> crowd, shiftleft(cast(i as long), 32) + pmod(xxhash64(first), packs[i].blocks), found)), 0L)""")
    others = F.expr("""coalesce(flatten(transform(packs, (pack, i) -> if(pack.crowd = crowd, array(),
        transform(sequence(0L, pack.blocks - 1), b -> shiftleft(cast(i as long), 32) + b)))), array(0L))""")
    dealt = (
        sorted_rows.join(large, keys, "left").withColumn("own", block).withColumn("with", F.explode(others))
        .select("size", "vector", "first", "copies", "cells", "places", "table", "cell", "stretch",
                (F.col("home") != F.col("stretch")).alias("guest"),
                F.coalesce(F.col("crowd.table"), F.lit(-1)).alias("crowd_table"), F.col("crowd.cell").alias("crowd_cell"),
                "own", F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high"))
    )

    def compared(table: pa.Table) -> pa.Table:
        rows, at = unit(matrix(table.column("vector"), kind)), table.column("table")[0].as_py()
        ids, copies, guest, own, crowd = (table.column(c).to_numpy() for c in ("first", "copies", "guest", "own", "crowd_table"))
        crowd_cell = table.column("crowd_cell").fill_null(0).to_numpy()
        cells, places = (table.column(c).combine_chunks().flatten().to_numpy().reshape(len(rows), -1) for c in ("cells", "places"))
        probe, across = shared.value[table.column("size")[0].as_py()], table.column("low")[0] != table.column("high")[0]
        values = (rows @ probe.projections).astype("f4")
        linked = np.zeros((len(rows), len(rows)), bool)
        for one, two in window_pairs(places[:, at]):
            keep = ~(guest[one] & guest[two]) & ((crowd[one] < 0) | (crowd[one] != crowd[two]) | (crowd_cell[one] != crowd_cell[two]))
            if across:  # only pairs between the two blocks
                keep &= own[one] != own[two]
            one, two = one[keep], two[keep]
            keep = (np.abs(values[one] - values[two]) <= probe.width).sum(1) >= probe.least
            one, two = one[keep], two[keep]
            keep = (rows[one] * rows[two]).sum(1) >= cosine
            one, two = one[keep], two[keep]
            # A pair counts on the first sorted projection on which it meets.
            met = (cells[one, :at] == cells[two, :at]) & (np.abs(places[one, :at] - places[two, :at]) <= STEPS)
            one, two = one[~met.any(1)], two[~met.any(1)]
            linked[one, two] = linked[two, one] = True
        some = linked.any(1)
        return pa.table({"first": ids[some], "links": (linked @ copies)[some], "label": labels(linked, ids)[some]})

    found = (
        dealt.groupBy(*keys, "low", "high")
        .applyInArrow(compared, "first long, links long, label long").checkpoint()
    )
    members = spots.where("crowd is not null").select("size", "crowd", "first", "copies")
    whole = members.groupBy("size", "crowd").agg(F.sum("copies").alias("all"), F.min("first").alias("label"))
    crowded = members.join(whole, ["size", "crowd"]).select("first", (F.col("all") - F.col("copies")).alias("links"), "label")
    found = found.union(crowded)
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    reached = smallest_reachable(found.select("first", "label"))
    named = (
        distinct.join(links, "first", "left").join(reached, F.col("first") == F.col("node"), "left")
        .select("size", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "first").alias("component"))
    )
    alone = packed.where("vector is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    return vectors.join(named, ["size", "vector"]).select("id", "n_links", "component").union(alone)
