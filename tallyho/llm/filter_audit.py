"""How document filters interact, for every order in which they could be applied.

Each document has a mask of the filters that it fails. The masks of a part of the corpus
form a decision diagram: a level for each filter, a branch for failing it and one for passing,
and on every node the number of documents below. In a diagram whose levels follow an order of
filters, the path that passes every filter shows what each of them removes in that order. The
orders are visited so that each differs from the one before by two neighbouring levels, which
are swapped in place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Weights = tuple[int, ...]


@dataclass(eq=False)
class Node:
    """Documents that took the same branches so far, as counts; the leaves have no branches."""

    weights: Weights
    fails: Node | None = None
    passes: Node | None = None


class Diagram:
    """A decision diagram in which equal nodes are stored once."""

    def __init__(self, masks: dict[int, Weights], filters: int):
        """``masks`` has the counts of each mask; bit i of a mask stands for filter i."""
        self.kinds = len(next(iter(masks.values())))
        self.stored: dict[tuple, Node] = {}
        self.order = list(range(filters))
        self.root = self._built(masks, 0)

    def _built(self, masks: dict[int, Weights], level: int) -> Node:
        if level == len(self.order):
            weights = masks.get(0, (0,) * self.kinds)
            return self.stored.setdefault(weights, Node(weights))
        sides = ({m >> 1: w for m, w in masks.items() if m & 1 == side} for side in (1, 0))
        return self._node(*(self._built(own, level + 1) for own in sides))

    def _node(self, fails: Node, passes: Node) -> Node:
        key = (id(fails), id(passes))
        if key not in self.stored:
            self.stored[key] = Node(tuple(a + b for a, b in zip(fails.weights, passes.weights)), fails, passes)
        return self.stored[key]

    def swap(self, level: int) -> None:
        """Exchange a level with the one below it."""
        done: dict[int, Node] = {}

        def swapped(node: Node, above: int) -> Node:
            if id(node) not in done:
                a, b = node.fails, node.passes
                done[id(node)] = self._node(swapped(a, above - 1), swapped(b, above - 1)) if above else self._node(
                    self._node(a.fails, b.fails), self._node(a.passes, b.passes))
            return done[id(node)]

        self.root = swapped(self.root, level)
        self.order[level:level + 2] = reversed(self.order[level:level + 2])

    def steps(self) -> Iterator[tuple[int, Weights, Weights]]:
        """Each filter in order, with the counts that it removes and those that it leaves."""
        node = self.root
        for which in self.order:
            yield which, node.fails.weights, node.passes.weights
            node = node.passes


def neighbour_swaps(n: int) -> list[int]:
    """Places of swaps, each with the next place, that visit all orders of ``n`` things once:
    the last thing wanders through each order of the others, to and fro."""
    if n < 2:
        return []
    up = list(range(n - 1))
    swaps = up[::-1]
    for turn, at in enumerate(neighbour_swaps(n - 1)):
        in_front = turn % 2 == 0
        swaps += [at + in_front, *(up if in_front else up[::-1])]
    return swaps


def audited(masks: dict[int, Weights], names: list[str]) -> list[dict]:
    """A row for each order of the filters and step of it."""
    diagram, rows = Diagram(masks, len(names)), []
    failing = [sum(w[0] for m, w in masks.items() if m >> i & 1) for i in range(len(names))]
    for at in [None, *neighbour_swaps(len(names))]:
        if at is not None:
            diagram.swap(at)
        order = "".join(names[i] for i in diagram.order)
        for step, (which, removed, left) in enumerate(diagram.steps(), 1):
            rows.append({
                "filter_order": order, "step": step, "filter": names[which], "kept": left[0], "removed": removed[0],
                "redundant": failing[which] - removed[0], "unique_fails": masks.get(1 << which, (0,))[0], "lost": removed[1:],
            })
    total = dict.fromkeys(names, 0)
    for row in rows:
        total[row["filter"]] += row["removed"]
    return [row | {"shapley": total[row["filter"]]} for row in rows]


def failure_masks(
    docs: DataFrame, filters: dict[str, Column], repeats: str | None, marks: dict[str, Column],
    part: Column, id_col: str, text_col: str,
) -> DataFrame:
    """``part``, ``mask``, ``docs`` and a count for each of ``marks``: how many documents of a part
    fail the same filters.

    Of equal texts, wherever they are, only the one of smallest id passes the filter ``repeats``.
    Copies are counted before they meet, so a text that a third of all documents share costs
    no more than others.
    """
    bits = [F.when(F.coalesce(fails, F.lit(False)), 1 << i).otherwise(0) for i, fails in enumerate(filters.values())]
    text = F.coalesce(F.col(text_col), F.lit(""))
    own = docs.select(
        part.alias("part"), sum(bits, F.lit(0)).alias("mask"), F.unhex(F.sha2(text, 256)).alias("text_key"), F.col(id_col).alias("id"),
        *[F.coalesce(mark, F.lit(False)).alias(name) for name, mark in marks.items()],
    )
    keys = ["part", "mask", *marks]
    if repeats is None:
        counted = own.groupBy(*keys).agg(F.count("*").alias("docs"))
    else:
        alike = own.groupBy("text_key", *keys).agg(F.count("*").alias("copies"), F.min("id").alias("first"))
        order = Window.partitionBy("text_key").orderBy(F.col("first").asc_nulls_last(), *keys)
        original = F.when(F.row_number().over(order) == 1, 1).otherwise(0)
        repeated = F.col("mask") + (1 << len(filters))
        counted = (
            alike.withColumn("original", original)
            .select("part", *marks, F.inline(F.array(
                F.struct("mask", F.col("original").cast("long").alias("docs")),
                F.struct(repeated.alias("mask"), (F.col("copies") - F.col("original")).alias("docs")),
            ))).where("docs > 0")
        )
    return counted.groupBy("part", "mask").agg(
        F.sum("docs").alias("docs"), *[F.sum(F.when(F.col(m), F.col("docs")).otherwise(0)).alias(m) for m in marks]
    )


def audit_filters(
    docs: DataFrame,
    filters: dict[str, Column],
    repeats: str | None = None,
    marks: dict[str, Column] | None = None,
    part_col: str = "lang",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """What each filter does at each step of every order of the filters, for each ``part`` of
    ``docs``.

    ``filters`` maps a one-letter name to the condition under which a document fails; a null
    condition counts as passed. ``repeats`` names one more filter, which fails every document
    whose text another one of smaller id has; null and empty texts are equal, rows that
    share the smallest id count as copies of one of them, and a null id is larger than others.
    ``marks`` are conditions on documents whose losses are counted: ``lost_<mark>``. A null part
    is the empty string.

    Returns ``part``, ``filter_order``, ``step`` (from 1), ``filter``, ``kept`` and ``removed``
    (documents left after the step, and removed by it), ``redundant`` (those that fail the filter
    but were removed before), ``unique_fails`` (those that fail no other), ``shapley`` (what the
    filter removes, summed over all orders) and the losses. The orders are n! for n filters.
    """
    marks = marks or {}
    counted, names = list(marks), [*filters, *([repeats] if repeats else [])]
    part = F.coalesce(F.col(part_col).cast("string"), F.lit(""))
    masks = failure_masks(docs, filters, repeats, marks, part, id_col, text_col)

    def of_part(table: pa.Table) -> pa.Table:
        counts = {row["mask"]: tuple(row[c] for c in ("docs", *counted)) for row in table.to_pylist()}
        own = {"part": table.column("part")[0].as_py()}
        rows = [own | row | {f"lost_{m}": n for m, n in zip(counted, row.pop("lost"))} for row in audited(counts, names)]
        return pa.Table.from_pylist(rows, schema)

    longs = ["kept", "removed", "redundant", "unique_fails", "shapley", *(f"lost_{m}" for m in counted)]
    schema = pa.schema([("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32()), ("filter", pa.string()),
                        *((name, pa.int64()) for name in longs)])
    return masks.groupBy("part").applyInArrow(
        of_part, "part string, filter_order string, step int, filter string, " + ", ".join(f"{name} long" for name in longs)
    )
