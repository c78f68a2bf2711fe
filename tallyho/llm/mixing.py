"""Interleaving sources at target weights by Pfair scheduling.

Each source's documents form blocks. In the ideal mixture all sources are served at once, in
proportion to their weights, until they are used up. A block may not start before the slot in
which the ideal reaches it, and must be done by the slot in which the ideal completes it.
Serving the earliest deadline among the blocks released keeps every source within one block
of the ideal at every slot, however long the mixture is.

A long mixture is cut into stretches of slots that tasks schedule by themselves. Which blocks
a stretch serves is settled first, by the same rule for all its slots at once. Next to a border a
block may then be served a little before its release, which costs up to one more block.
Blocks are therefore scheduled in halves.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_right
from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.numbering import number_within

#: Slots that one task schedules together.
STRETCH = 1 << 18
#: Blocks of a source whose slots are stored, and joined to its rows, together.
RUN = 1024
#: Slots up to which the schedule is broadcast: 32 MB.
BROADCAST_SLOTS = 4_000_000


class Ideal:
    """The mixture that serves all ``sources`` at once."""

    def __init__(self, sources: list[int], blocks: list[int], weights: list[float]) -> None:
        self.sources = sources = [i for i in sources if blocks[i]]
        self.blocks, self.slots = blocks, sum(blocks[i] for i in sources)
        # The weights as whole numbers, which keep the windows exact over any number of slots.
        exact = {i: Fraction(weights[i]) for i in sources}
        whole = math.lcm(*(w.denominator for w in exact.values()))
        self.unit = unit = {i: int(w * whole) for i, w in exact.items()}
        # After a time of n / unit a source with n blocks is used up, and the others go on faster.
        leaving = sorted(sources, key=lambda i: blocks[i] / unit[i])
        self.ends = [blocks[i] / unit[i] for i in leaving]
        self.gone = [0, *accumulate(blocks[i] for i in leaving)]
        self.left = [sum(unit.values()) - u for u in accumulate((unit[i] for i in leaving), initial=0)]

    def reaches(self, i: int, n: int) -> int:
        """The slot, times ``unit[i]``, at which ``n`` blocks of a source are served."""
        k = bisect_right(self.ends, n / self.unit[i])
        return self.gone[k] * self.unit[i] + self.left[k] * n

    def window(self, i: int, n: int) -> tuple[int, int, int, int]:
        """Release and deadline of a source's block ``n``, from 0; the source and the block."""
        return self.reaches(i, n) // self.unit[i], -(-self.reaches(i, n + 1) // self.unit[i]), i, n

    def whole_blocks(self, i: int, slot: int) -> int:
        """Blocks of a source that are completed by a slot."""
        return bisect_right(range(1, self.blocks[i] + 1), slot * self.unit[i], key=lambda n: self.reaches(i, n))

    def after(self, done: list[int], slot: int) -> list[int]:
        """Blocks of each source served by ``slot``, given those at an earlier border: all that are due,
        then the released ones of earliest deadline."""
        now = [max(n, self.whole_blocks(i, slot)) for i, n in zip(self.sources, done)]
        waiting = [(self.window(i, n), k) for k, (i, n) in enumerate(zip(self.sources, now)) if n < self.blocks[i]]
        ready = sorted((window[1], k) for window, k in waiting if window[0] < slot)
        for _, k in ready[:slot - sum(now)]:
            now[k] += 1
        return now


class Stretch(NamedTuple):
    """Slots from ``start`` on, and the blocks that each source has had before and after them."""

    phase: int
    start: int
    before: list[int]
    after: list[int]


def phases(blocks: list[int], weights: list[float]) -> list[Ideal]:
    """Sources with a weight; those of weight zero follow when all others are done, in proportion
    to their sizes."""
    return [Ideal([i for i, w in enumerate(weights) if w > 0], blocks, weights),
            Ideal([i for i, w in enumerate(weights) if not w > 0], blocks, [float(n) for n in blocks])]


def stretches(ideals: list[Ideal]) -> Iterator[Stretch]:
    for phase, ideal in enumerate(ideals):
        done = [0] * len(ideal.sources)
        for start in range(0, ideal.slots, STRETCH):
            after = ideal.after(done, min(start + STRETCH, ideal.slots))
            yield Stretch(phase, start, done, after)
            done = after


def turns(ideal: Ideal, start: int, before: list[int], after: list[int]) -> Iterator[tuple[int, int]]:
    """The source and its block that each slot of a stretch serves. Memory is bounded by the
    number of sources."""
    until = dict(zip(ideal.sources, after))
    waiting = [ideal.window(i, n) for i, n in zip(ideal.sources, before) if n < until[i]]
    heapq.heapify(waiting)
    ready: list[tuple[int, int, int]] = []
    for slot in range(start, start + sum(after) - sum(before)):
        while waiting and (waiting[0][0] <= slot or not ready):
            heapq.heappush(ready, heapq.heappop(waiting)[1:])
        _, i, n = heapq.heappop(ready)
        yield i, n
        if n + 1 < until[i]:
            heapq.heappush(waiting, ideal.window(i, n + 1))


def served(blocks: list[int], weights: list[float]) -> Iterator[int]:
    """The source that each slot serves, until all ``blocks`` are done."""
    ideals = phases(blocks, weights)
    for phase, *stretch in stretches(ideals):
        yield from (i for i, _ in turns(ideals[phase], *stretch))


def schedule(docs: DataFrame, names: list[str | None], blocks: list[int], weights: list[float]) -> DataFrame:
    """``__name``, ``__run`` and ``__turns``: the slots of each ``RUN`` blocks of a source.

    The driver works out the borders of the stretches, a step for each source and stretch. Tasks make the
    stretches, a step for each block.
    """
    ideals = phases(blocks, weights)
    offsets = [0, ideals[0].slots]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found: dict[tuple[int, int], list[int]] = {}
                for slot, (i, n) in enumerate(turns(ideals[row["phase"]], row["start"], row["before"], row["after"]),
                                              offsets[row["phase"]] + row["start"]):
                    found.setdefault((i, n // RUN), []).append(slot)
                yield pa.record_batch([pa.array([names[i] for i, _ in found], pa.string()), pa.array([r for _, r in found], pa.int64()),
                                       pa.array(found.values(), pa.list_(pa.int64()))], ["__name", "__run", "part"])

    spark, cut = docs.sparkSession, list(stretches(ideals))
    given = spark.createDataFrame(cut, "phase int, start long, before array<long>, after array<long>").repartition(max(1, len(cut)), "phase", "start")
    # A run that a border cuts comes in parts, each of later slots than the one before.
    return given.mapInArrow(rows, "__name string, __run long, part array<long>").groupBy("__name", "__run").agg(
        F.flatten(F.array_sort(F.collect_list("part"))).alias("__turns"))


def mix(
    docs: DataFrame,
    weights: dict[Any, float] | None = None,
    block_rows: int = 16,
    id_col: str = "doc_id",
    source_col: str = "source",
    slot_col: str = "slot",
    place_col: str = "place",
) -> DataFrame:
    """``docs`` with two more columns: the turn of the row's half block, and the row's place in the
    mixture, from 0. A source's last half block may leave some places free. At any turn, each source
    is within ``block_rows`` rows of its share.

    ``weights`` gives the share of blocks that each source should have while it lasts; by
    default the square root of its number of rows, which favours small sources. A source
    not named there, or a null one if it isn't, has weight zero and comes last. Every row is
    kept once: a source that is used up leaves, and the others keep their proportions.

    Only a count for each source reaches the driver. Within a source the order is a hash of
    the id. The schedule is sent to every task while it is small, which spares a shuffle of the texts.
    """
    named = docs.withColumn("__source", F.col(source_col).cast("string"))
    sizes = {r["__source"]: r["count"] for r in named.groupBy("__source").count().collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    share = {None if k is None else str(k): v for k, v in weights.items()} if weights is not None else {
        s: n ** 0.5 for s, n in sizes.items()
    }
    half = max(1, block_rows // 2)
    blocks = [-(-sizes[s] // half) for s in names]
    turns = schedule(docs, names, blocks, [share.get(s, 0) for s in names]).hint(
        "broadcast" if sum(blocks) <= BROADCAST_SLOTS else "merge"
    )
    block = F.floor(F.col("__nth") / half)
    slot = F.get("__turns", (F.col("__block") % RUN).cast("int"))
    return (
        number_within(named, "__source", [id_col], "__nth").withColumn("__block", block)
        .join(turns, F.col("__source").eqNullSafe(F.col("__name")) & (F.floor(F.col("__block") / RUN) == F.col("__run")))
        .select(*[f"`{c}`" for c in docs.columns], slot.alias(slot_col),
                (slot * half + F.col("__nth") % half).alias(place_col))
    )


def mixed_layout(docs: DataFrame, weights: dict[Any, float] | None = None, **columns: str) -> DataFrame:
    """``docs`` laid out in the order of ``mix``: a writer's files, and the rows in them,
    follow the mixture."""
    mixed = mix(docs, weights, slot_col="__slot", place_col="__place", **columns)
    return mixed.repartitionByRange("__place").sortWithinPartitions("__place").drop("__slot", "__place")
