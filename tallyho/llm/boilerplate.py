"""Removing lines that many sites share: licence notices, headings, navigation.

A line's spread is the number of distinct sites it occurs on. It is counted by a
HyperLogLog sketch for each line hash, which merges across tasks; only lines whose
estimate lies near the threshold are counted exactly. All steps are DataFrame functions.

Lines are also shared where whole documents are copies of each other. In copies each line
has the same lines before and after it. On pages made from one template, the lines next to
the body do not: what stands on one side of them differs from page to page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Base-2 logarithm of a sketch's size; its standard error is 1.04 / sqrt(2 ** SKETCH_BITS).
SKETCH_BITS = 12
#: Estimates this close to the threshold, as a share of it, are replaced by exact counts:
#: three standard errors, and half a site for rounding.
MARGIN = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)
#: Tasks that share the occurrences of one line in a join.
SPREAD = 8
#: Where a line's usual neighbour stands at no more than this share of its occurrences, what stands
#: there instead is taken for the body of a page. Edited copies differ in fewer places.
SLOT = 2 / 3
#: Stands for a document's start or end among the neighbours of a line.
EDGE = 0


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _key(line: Column) -> Column:
    """A line's hash, without white space around it; null for a blank line."""
    bare = F.btrim(line, F.lit(" \t\r\f\v"))
    return F.when(bare != "", F.xxhash64(bare))


def _without(lines: Column, gone: Column) -> Column:
    """``lines`` without those at the sorted places ``gone``: the stretches between them,
    joined. The work is in proportion to the lines, however many go."""

    def stretch(i: Column) -> Column:
        start = F.coalesce(F.get(gone, i - 1) + 1, F.lit(0))
        return F.slice(lines, start + 1, F.coalesce(F.get(gone, i), F.size(lines)) - start)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(gone)), stretch))


def line_keys(docs: DataFrame, id_col: str, site_col: str, text_col: str) -> DataFrame:
    """``id``, ``site``, ``at`` (from 0), ``key``, ``before`` and ``after`` of each line of each
    document that isn't blank, stored once for the steps that need them. The last two are short
    hashes of the lines next to it, blank ones aside, and ``EDGE`` at the document's ends."""
    placed = F.filter(
        F.transform(F.transform(_lines(F.col(text_col)), _key), lambda key, at: F.struct(at.alias("at"), key.alias("key"))),
        lambda line: line["key"].isNotNull(),
    )
    short = F.transform("placed", lambda line: F.hash(line["key"]))
    edge = F.array(F.lit(EDGE))
    return (
        docs.select(F.col(id_col).alias("id"), F.col(site_col).cast("string").alias("site"), placed.alias("placed"))
        .where(F.size("placed") > 0).withColumn("short", short)
        .select("id", "site", F.explode(F.arrays_zip(
            F.col("placed"), F.concat(edge, "short").alias("before"),
            F.concat(F.slice("short", 2, F.size("short")), edge).alias("after"),
        )).alias("line"))
        .where("line.placed is not null")
        .select("id", "site", "line.placed.at", "line.placed.key", "line.before", "line.after").checkpoint()
    )


def occurrences(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """The ``lines`` whose key is in ``keys``, with the columns of both.

    A third of all documents may hold the same line, so its occurrences are dealt over
    several tasks and its row of ``keys`` is sent to each. Such keys occur on many sites,
    which keeps their copies fewer than the lines.
    """
    dealt = keys.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return lines.withColumn("part", F.pmod(F.hash("id"), F.lit(SPREAD))).join(dealt, ["key", "part"]).drop("part")


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``key`` of the ``lines`` (``id``, ``site``, ``key``) that occur on ``min_sites`` sites or more.

    Rows without a site count towards none.
    """
    seen = lines.where("site is not null").select("id", "site", "key")
    margin = min_sites * MARGIN + 0.5
    spread = (
        seen.groupBy("key").agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sketch"))
        .select("key", F.hll_sketch_estimate("sketch").alias("sites"))
        .where(F.col("sites") >= min_sites - margin).checkpoint()
    )
    near = F.col("sites") <= min_sites + margin
    exact = (
        occurrences(seen, spread.where(near).select("key"))
        .groupBy("key").agg(F.count_distinct("site").alias("sites"))
    )
    return spread.where(~near).union(exact).where(F.col("sites") >= min_sites).select("key")


def marked_copies(lines: DataFrame, shared: DataFrame) -> DataFrame:
    """The ``shared`` lines' ``key``, with the neighbours that more than half of a line's
    occurrences have, ``usual_before`` and ``usual_after``, or null, and whether the place may be a
    page's body, ``slot_before`` and ``slot_after``."""
    sides = occurrences(lines, shared).select("key", F.posexplode(F.array("before", "after")).alias("side", "near"))
    most = (
        sides.groupBy("key", "side", "near").count().groupBy("key", "side")
        .agg(F.max_by("near", "count").alias("near"), (F.max("count") / F.sum("count")).alias("share"))
    )
    return most.groupBy("key").agg(
        *[F.max(F.when((F.col("side") == i) & (F.col("share") > 0.5), F.col("near"))).alias(f"usual_{name}")
          for i, name in enumerate(("before", "after"))],
        *[F.max((F.col("side") == i) & (F.col("share") <= SLOT)).alias(f"slot_{name}")
          for i, name in enumerate(("before", "after"))],
    )


def remove_shared_lines(
    docs: DataFrame,
    min_sites: int = 10,
    most: float = 0.5,
    id_col: str = "doc_id",
    site_col: str = "source",
    text_col: str = "text",
    count_col: str | None = None,
) -> DataFrame:
    """``docs`` without the lines that occur on ``min_sites`` distinct sites or more.

    Lines that mostly have the same line before and the same line after them are copied. Where
    they make up more than the share ``most`` of a document's characters, and one of them stands
    next to its usual neighbour, it is a copy of a document that many sites carry. It keeps its copied
    lines, for near-duplicate removal to drop it or keep it whole, and loses its other shared
    lines. Pages of a template lose them all: one of their lines borders on a body that differs
    from page to page. A document that would lose
    all its text keeps it for the same reason. Lines compare without surrounding white space;
    blank lines stay. Null texts stay null, and repeated rows are all kept. With
    ``count_col``, a column of that name holds the number of lines removed.
    """
    keys = line_keys(docs, id_col, site_col, text_col)
    shared = marked_copies(keys, shared_lines(keys, min_sites))
    before, after = F.col("usual_before"), F.col("usual_after")
    line_before, line_after = (F.coalesce(side != EDGE, F.lit(False)) for side in (before, after))
    copied = before.isNotNull() & after.isNotNull() & (line_before | line_after)
    frame = (
        (before.isNull() & line_after) | (after.isNull() & line_before)
        | (copied & F.col("slot_before") & (F.col("before") != before)) | (copied & F.col("slot_after") & (F.col("after") != after))
    )
    in_place = copied & ((line_before & (F.col("before") == before)) | (line_after & (F.col("after") == after)))
    found = (
        occurrences(keys.drop("site"), shared)
        .select("id", "at", "key", copied.alias("copied"), in_place.alias("joined"), frame.alias("frame"))
        .groupBy(F.col("id").alias("__id"))
        .agg(F.sort_array(F.collect_set(F.struct("at", "key", "copied", "joined", "frame"))).alias("__shared"))
    )
    # Rows that share an id see each other's places; a line's own key tells whose it is.
    own = F.filter("__shared", lambda line: _key(F.get("__lines", line["at"])) == line["key"])
    length = F.aggregate(
        "__own", F.lit(0), lambda n, line: n + F.when(line["copied"], F.length(F.get("__lines", line["at"]))).otherwise(0)
    )
    joined = (
        docs.join(found, F.col(id_col).eqNullSafe(F.col("__id")), "left")
        .withColumn("__lines", F.when(F.col("__shared").isNotNull(), _lines(F.col(text_col))))
        .withColumn("__own", own)
        .withColumn("__copy", (length > most * F.length(text_col)) & F.exists("__own", lambda line: line["joined"])
                    & ~F.exists("__own", lambda line: line["frame"]))
        .withColumn("__cut", F.when(F.col("__copy"), F.filter("__own", lambda line: ~line["copied"])).otherwise(F.col("__own")))
        .withColumn("__gone", F.transform("__cut", lambda line: line["at"]))
        .withColumn("__new", F.array_join(_without(F.col("__lines"), F.col("__gone")), "\n"))
    )
    cut = F.col("__new").rlike(r"\S")
    columns = [
        F.when(cut, F.col("__new")).otherwise(F.col(text_col)).alias(c) if c == text_col else F.col(f"`{c}`")
        for c in docs.columns
    ]
    if count_col:
        columns.append(F.when(cut, F.size("__gone")).otherwise(0).alias(count_col))
    return joined.select(*columns)
